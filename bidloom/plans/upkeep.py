"""Dimension maintenance: clean up stale rows, duplicates and uids after upserts, and rebuild overwritten history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidloom.functions.aggregates import ascending, first_row, newest_first
from bidloom.functions.predicates import not_null
from bidloom.operators.joins import lookup_join
from bidloom.operators.windows import DistributedWindow
from bidloom.plans.dimension import explode_category_tokens, mint_uids, get_stored_uids
from bidloom.tables import DIMENSION_ATTRIBUTES, DIMENSION_KEYS, DOMAIN_DIM, TIERS

KEPT = "kept"


def classify_retired_rows(stored: DataFrame, source: DataFrame) -> DataFrame:
    """Label each stored row with an ``outcome``: no_key, domain_gone, category_gone or kept."""
    source_domains = source.select(
        "domain_name", F.lit(True).alias("domain_listed")
    ).distinct()
    source_keys = (
        explode_category_tokens(source)
        .select(*DIMENSION_KEYS, F.lit(True).alias("key_listed"))
        .distinct()
    )
    outcome = (
        F.when(~not_null(*DIMENSION_KEYS), "no_key")
        .when(F.isnull("domain_listed"), "domain_gone")
        .when(F.isnull("key_listed"), "category_gone")
        .otherwise(KEPT)
    )
    joined = lookup_join(
        lookup_join(stored, source_keys, DIMENSION_KEYS, "left"),
        source_domains,
        "domain_name",
        "left",
    )
    return joined.select(*stored.columns, outcome.alias("outcome"))


def compacted(stored: DataFrame) -> DataFrame:
    """Deduplicate by dimension key, keeping the latest attributes and the earliest row's ``created_at`` and ``uid``.

    Rows with any null key are dropped. ``merged_rows`` holds the number of input rows per key.
    """
    recency_order = newest_first("last_modified_at") + ascending(*DIMENSION_ATTRIBUTES)
    return (
        stored.where(not_null(*DIMENSION_KEYS))
        .groupBy(*DIMENSION_KEYS)
        .agg(
            first_row(
                *DIMENSION_ATTRIBUTES, "last_modified_at", order=recency_order
            ).alias("newest"),
            first_row("created_at", "uid").alias("oldest"),
            F.count("*").alias("merged_rows"),
        )
        .select(*DIMENSION_KEYS, "newest.*", "oldest.*", "merged_rows")
        .select(*DOMAIN_DIM.columns, "merged_rows")
    )


def build_uid_assignments(stored: DataFrame, source: DataFrame) -> DataFrame:
    """Assign each domain a canonical ``uid``: its earliest stored uid (``kept_uid``), or else a generated one."""
    domain_rows = stored.select("domain_name", "uid", "created_at").unionByName(
        source.select("domain_name"), allowMissingColumns=True
    )
    earliest = first_row(
        "uid", order=[F.isnull("uid"), *ascending("created_at", "uid")]
    )
    return (
        domain_rows.where(not_null("domain_name"))
        .groupBy("domain_name", "uid")
        .agg(F.min("created_at").alias("created_at"))
        .groupBy("domain_name")
        .agg(F.count("uid").alias("stored_uids"), earliest["uid"].alias("kept_uid"))
        .withColumn("uid", F.col("kept_uid"))
        .transform(mint_uids, stored)
    )


def with_assigned_uids(stored: DataFrame, assignments: DataFrame) -> DataFrame:
    """Apply each domain's canonical uid to its stored rows and flag changed rows as ``reassigned``.

    Rows with a null domain keep their existing uid.
    """
    assigned_uids = assignments.select(
        "domain_name", F.col("uid").alias("assigned_uid")
    )
    uid = F.coalesce("assigned_uid", "uid")
    joined = lookup_join(stored, assigned_uids, "domain_name", "left")
    return joined.withColumns(
        {"uid": uid, "reassigned": ~F.equal_null(uid, "uid")}
    ).drop("assigned_uid")


def build_uid_remapping(stored: DataFrame, assignments: DataFrame) -> DataFrame:
    """Map each domain's replaced uids to its canonical uid."""
    previous_uids = get_stored_uids(stored).withColumnRenamed("uid", "replaced_uid")
    successor_uids = assignments.select(
        "domain_name", F.col("uid").alias("successor_uid")
    )
    return lookup_join(previous_uids, successor_uids, "domain_name").where(
        "replaced_uid != successor_uid"
    )


def build_taxonomy_history(edits: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each domain's taxonomy path, with version numbers and validity periods.

    Timestamp ties are broken by the highest ``edit_id``. Edits that leave the tiers unchanged create no new version.
    """
    window = DistributedWindow(["domain_name"], ["changed_at"])
    paths = window.split(
        edits.where(not_null("domain_name"))
        .groupBy("domain_name", "changed_at")
        .agg(F.max_by(F.struct(*TIERS), "edit_id").alias("path"))
    )
    with_previous_path = window.apply(paths, path_before=window.previous(F.col("path")))
    periods = window.apply(
        with_previous_path.where(~F.equal_null("path", "path_before")),
        version=window.row_number(),
        valid_to=window.following(F.col("changed_at")),
    )
    return periods.select(
        "domain_name",
        "version",
        "path.*",
        F.col("changed_at").alias("valid_from"),
        "valid_to",
    )
