"""Column expressions for labels, paths and refs.  All run inside the JVM and whole-stage codegen."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The code points Python's str.strip() removes (str.isspace()), as a Java regex class.  Spark's trim() removes
# only the space character, so tabs or no-break spaces would survive it.
PY_WHITESPACE = r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

# A path lies below a hidden directory when a segment other than the last starts with a dot.
HIDDEN_DIR_PATTERN = r"(^|/)\.[^/]*/"

BRANCH_PREFIX = "refs/heads/"


def py_strip(col: Column) -> Column:
    """Remove leading and trailing white space as Python's str.strip() does."""
    return F.regexp_replace(col, f"^{PY_WHITESPACE}+|{PY_WHITESPACE}+$", "")


def norm_label(col: Column) -> Column:
    """Strip and lower-case a label such as a mode or a repository kind."""
    return F.lower(py_strip(col))


def norm_provider(col: Column) -> Column:
    """Provider labels are stripped, lower-cased and lose every inner space: 'Azure DevOps' -> 'azuredevops'."""
    return F.replace(F.lower(py_strip(col)), F.lit(" "), F.lit(""))


def base_name(col: Column) -> Column:
    """Last '/'-separated segment after trailing slashes are removed, as a directory's base name."""
    return F.substring_index(F.regexp_replace(col, "/+$", ""), "/", -1)


def in_hidden_dir(path: Column) -> Column:
    return path.rlike(HIDDEN_DIR_PATTERN)


def hidden_dir(path: Column) -> Column:
    """The prefix of a path up to and including its first hidden directory, or null."""
    found = F.regexp_extract(path, r"^((?:[^/]*/)*?\.[^/]*)/", 1)
    return F.when(in_hidden_dir(path), found)


def top_dir(path: Column) -> Column:
    """First segment of a path, or the empty string for a file at the repository root."""
    return F.when(F.instr(path, "/") > 0, F.substring_index(path, "/", 1)).otherwise(F.lit(""))


def qualify_branch(ref: Column) -> Column:
    """Prefix 'refs/heads/' unless the ref already carries it."""
    return F.when(ref.startswith(BRANCH_PREFIX), ref).otherwise(F.concat(F.lit(BRANCH_PREFIX), ref))


def strip_prefix(col: Column, prefix: str) -> Column:
    """Remove one leading occurrence of a literal prefix."""
    return F.regexp_replace(col, "^\\Q" + prefix + "\\E", "")


def empty_to_null(col: Column) -> Column:
    return F.when(col == "", F.lit(None)).otherwise(col)


def utf8_length(col: Column) -> Column:
    """Length in bytes of a string encoded as UTF-8."""
    return F.octet_length(col).cast("bigint")
