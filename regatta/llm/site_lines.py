"""Drop lines that a site repeats on many of its pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regatta.llm.storage import stored

MAX_RATIO = 0.1
MIN_PAGES = 5


def _line_key(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def boilerplate_lines(pages: DataFrame, max_ratio: float = MAX_RATIO, min_pages: int = MIN_PAGES) -> DataFrame:
    """Per site, hashes of the lines on more than ``max_ratio`` of its pages and on ``min_pages`` pages or more.

    A page counts once for a line, however often it holds it.  At most (lines per page / ratio) lines of a site can pass.
    """
    lines = F.array_distinct(F.transform(F.filter(F.split("text", "\n"), lambda x: F.trim(x) != ""), _line_key))
    holding = pages.select("site", F.explode(lines).alias("line")).groupBy("site", "line").agg(F.count("*").alias("holding"))
    totals = pages.groupBy("site").agg(F.count("*").alias("pages"))
    frequent = holding.where(F.col("holding") >= min_pages).join(totals, "site")
    return frequent.where(F.col("holding") > max_ratio * F.col("pages")).groupBy("site").agg(F.collect_list("line").alias("lines"))


def drop_site_lines(docs: DataFrame, site: str = "source", max_ratio: float = MAX_RATIO, min_pages: int = MIN_PAGES) -> DataFrame:
    """Remove a site's boilerplate lines from ``text`` and add ``dropped_lines``, their number.

    Null texts stay null and count as pages; blank lines are kept.  Rows without a site form one site.  Lines are compared without the
    spaces around them.
    """
    key = F.coalesce(F.concat(F.lit("="), F.col(site).cast("string")), F.lit(""))
    known = stored(boilerplate_lines(docs.select(key.alias("site"), "text"), max_ratio, min_pages), "site-lines")
    known = known.select(F.col("site").alias("_site"), F.col("lines").alias("_lines"))
    joined = docs.withColumn("_site", key).join(known, "_site", "left")
    every = F.split("text", "\n")
    kept = F.filter(every, lambda x: (F.trim(x) == "") | ~F.array_contains("_lines", _line_key(x)))
    changed = joined.withColumn("_kept", F.when(F.col("_lines").isNotNull(), kept))
    return changed.withColumns(
        {
            "dropped_lines": F.coalesce(F.size(every) - F.size("_kept"), F.lit(0)).cast("long"),
            "text": F.coalesce(F.array_join("_kept", "\n"), F.col("text")),
        }
    ).drop("_site", "_lines", "_kept")
