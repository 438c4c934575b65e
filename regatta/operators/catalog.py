"""Repository listing: normalisation, report keys and acceptance."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regatta.functions.text import base_name, norm_label, norm_provider, py_strip

KINDS = ("local", "remote")


def repo_catalog(repositories: DataFrame) -> DataFrame:
    """Normalise kind, provider and owner, derive the report key and accept or reject every listed entry.

    The key is the remote's name as stored, or the base name of a local source.  Two accepted entries of one
    manifest with the same key would overwrite each other in the report, so both are rejected.
    """
    kind = norm_label(F.col("kind"))
    provider = norm_provider(F.col("provider"))
    repo_key = F.when(kind == "remote", F.col("name")).when(kind == "local", base_name(F.col("source")))
    early_reason = (
        F.when(F.col("name").isNull(), F.lit("missing_name"))
        .when(kind.isNull() | ~kind.isin(*KINDS), F.lit("bad_kind"))
        .when(F.col("provider").isNull(), F.lit("missing_provider"))
        .when(
            (provider == "github") & (F.col("domain").isNull() | F.col("owner").isNull()), F.lit("missing_field")
        )
        .when(
            (provider == "azuredevops") & (F.col("base_url").isNull() | F.col("project").isNull()),
            F.lit("missing_field"),
        )
    )
    same_key = Window.partitionBy("config_id", "repo_key")
    staged = repositories.select(
        "repo_id",
        "config_id",
        "listed_ord",
        repo_key.alias("repo_key"),
        kind.alias("kind"),
        provider.alias("provider"),
        py_strip(F.col("owner")).alias("owner"),
        "name",
        "source",
        "base_url",
        "project",
        "domain",
        early_reason.alias("early_reason"),
    )
    competing = F.count(F.when(F.col("early_reason").isNull(), F.lit(1))).over(same_key)
    reason = F.coalesce(
        F.col("early_reason"), F.when(competing > 1, F.lit("duplicate_key"))
    )
    return (
        staged.withColumn("reject_reason", reason)
        .withColumn("accepted", F.col("reject_reason").isNull())
        .drop("early_reason")
    )


CATALOG_COLUMNS = ["repo_id", "config_id", "repo_key", "kind", "provider", "owner", "accepted", "reject_reason"]


def duplicate_repo_keys(catalog: DataFrame) -> DataFrame:
    """Keys that more than one otherwise valid entry of a manifest would report under."""
    return (
        catalog.where(F.col("reject_reason").isNull() | (F.col("reject_reason") == "duplicate_key"))
        .groupBy("config_id", "repo_key")
        .agg(F.count(F.lit(1)).alias("n_entries"), F.sort_array(F.collect_list("repo_id")).alias("repo_ids"))
        .where(F.col("n_entries") > 1)
    )


def provider_breakdown(catalog: DataFrame) -> DataFrame:
    """Listed, accepted and rejected entries per manifest, normalised provider and kind."""
    return catalog.groupBy("config_id", "provider", "kind").agg(
        F.count(F.lit(1)).alias("n_listed"),
        F.count_if(F.col("accepted")).alias("n_accepted"),
        F.count_if(~F.col("accepted")).alias("n_rejected"),
    )
