"""Operators for preparing language-model training data: filtering, de-duplication, extraction, mixing and encoding.

Every operator takes and returns DataFrames.  Columns it adds replace input columns of the same name; all other
columns pass through.  ``queries`` holds one report per operator over a folder of tables.
"""
