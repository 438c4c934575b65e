"""Column expressions and the Python regular-expression engine used inside Arrow-batched UDFs."""
