"""Judge web captures by URL lists as they stood when the page was fetched."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regatta.llm.storage import stored


def _rest(url: Column) -> Column:
    """The URL in lower case without scheme, user and port, from the host on."""
    plain = F.regexp_replace(F.lower(url), r"^[a-z][a-z0-9+.-]*://(?:[^/?#]*@)?", "")
    return F.regexp_replace(plain, r"^([^/:?#]*):[0-9]*", "$1")


def _host(rest: Column) -> Column:
    return F.regexp_extract(rest, r"^([^/?#]*)", 1)


def validity_intervals(entries: DataFrame) -> DataFrame:
    """Turn dated list changes (list, pattern, action ``add`` or ``remove``, changed_at) into intervals of validity.

    An entry holds from an ``add`` until the next change of the same pattern in the same list, if there is one.  Of
    changes at one time a removal wins.  Rows with a null in any of these columns are no entries.
    """
    clean = entries.select("list", F.trim(_rest(F.col("pattern"))).alias("pattern"), "action", "changed_at").dropna().distinct()
    later = Window.partitionBy("list", "pattern").orderBy("changed_at", "action")
    spans = clean.withColumn("until", F.lead("changed_at").over(later)).where("action = 'add' and pattern <> ''")
    spans = spans.where("until is null or until > changed_at")
    return spans.select("list", "pattern", F.col("changed_at").alias("since"), "until")


def judge_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Add ``blocked_by``, the sorted names of the lists with an entry for the URL that was valid at ``fetched_at``.

    A pattern is a domain, which covers its subdomains, or a domain with the beginning of a path.  Each capture looks up the
    beginnings of its path that are as long as some entry of its domains, so the entries of a large domain are never held
    together.  A null URL or fetch time matches nothing and gives an empty list.
    """
    spans = validity_intervals(entries).withColumn("domain", _host(F.col("pattern")))
    spans = stored(spans.withColumn("path", F.expr("substring(pattern, length(domain) + 1)")).drop("pattern"), "url-lists")
    rest = _rest(F.col("url"))
    seen = captures.select("url", "fetched_at", _host(rest).alias("host"), rest.alias("rest")).dropna().where("host <> ''").distinct()

    labels = F.split("host", r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    lengths = spans.select("domain", F.length("path").alias("size")).distinct()
    known = seen.select("host").distinct().withColumn("domain", F.explode(domains)).join(lengths, "domain")
    known = stored(known.groupBy("host").agg(F.collect_list(F.struct("domain", "size")).alias("keys")), "url-keys")

    keyed = seen.join(known, "host").withColumn("path", F.expr("substring(rest, length(host) + 1)"))
    keyed = keyed.select("url", "fetched_at", "path", F.explode(F.expr("filter(keys, k -> k.size <= length(path))")).alias("k"))
    keyed = keyed.select("url", "fetched_at", "k.domain", F.expr("substring(path, 1, k.size)").alias("path"))
    active = keyed.join(spans, ["domain", "path"]).where("since <= fetched_at and (until is null or fetched_at < until)")
    blocked = active.groupBy(F.col("url").alias("_url"), F.col("fetched_at").alias("_fetched_at"))
    blocked = stored(blocked.agg(F.array_sort(F.collect_set("list")).alias("_lists")), "blocked-urls")

    joined = captures.join(blocked, (F.col("url") == F.col("_url")) & (F.col("fetched_at") == F.col("_fetched_at")), "left")
    names = F.coalesce("_lists", F.array().cast("array<string>"))
    return joined.withColumn("blocked_by", names).drop("_url", "_fetched_at", "_lists")
