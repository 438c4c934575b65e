"""regatta: bulk regex search, rewrite and rollout planning over tables of repositories on Spark.

The library is a set of DataFrame-to-DataFrame functions.  ``regatta.sources`` reads and cleans the raw
inputs, ``regatta.functions`` holds column expressions and the Arrow-batched Python regex engine,
``regatta.operators`` holds the relational building blocks, ``regatta.plans`` composes them into the
end-to-end jobs that take ``(spark, root)`` and ``regatta.streaming`` holds the streaming monitor.
"""

__version__ = "0.1.0"
