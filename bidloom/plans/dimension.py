"""Build the next state of the domain dimension from the classification source."""

from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from bidloom.functions.aggregates import latest_edit
from bidloom.functions.ids import UNNAMED_DOMAIN_UUID, domain_uuid, is_name_based
from bidloom.functions.predicates import not_null
from bidloom.functions.text import split_list, strip_white_space
from bidloom.functions.times import insert_stamps, instant_literal
from bidloom.operators.joins import lookup_join, sieve
from bidloom.operators.merge import ACTION_COLUMN, INSERTED, Merge
from bidloom.sources.scratch import materialize, materialize_counted
from bidloom.tables import (
    CATEGORY_ATTRIBUTES,
    DIMENSION_ATTRIBUTES,
    DIMENSION_KEYS,
    TIERS,
)

BLOOM_BITS_PER_NEW_ROW = 16


def explode_category_tokens(source: DataFrame) -> DataFrame:
    """Explode the ``metacategory`` list into one row per trimmed token, stored in ``metacategory_id``.

    Empty and duplicate tokens are preserved, so a domain without categories keeps one row with an empty id.
    """
    exploded = source.withColumn(
        "metacategory_id", F.explode_outer(split_list("metacategory"))
    )
    return exploded.withColumn(
        "metacategory_id", strip_white_space("metacategory_id")
    ).drop("metacategory")


def key_categories_by_token(categories: DataFrame) -> DataFrame:
    """Add each category's uid as the string join key ``metacategory_id``, so ``07`` does not match ``7``."""
    return categories.withColumn("metacategory_id", F.col("uid").cast("string"))


def look_up_categories(tokens: DataFrame, categories: DataFrame) -> DataFrame:
    """Left join category attributes to tokens, producing one row per match and nulls for unknown tokens."""
    category_lookup = key_categories_by_token(categories).select(
        "metacategory_id", *CATEGORY_ATTRIBUTES
    )
    return lookup_join(tokens, category_lookup, "metacategory_id", "left")


def build_candidates(source: DataFrame, categories: DataFrame) -> DataFrame:
    """Build candidate dimension rows (two keys and seven attributes) from the source."""
    return look_up_categories(explode_category_tokens(source), categories).select(
        *DIMENSION_KEYS, *DIMENSION_ATTRIBUTES
    )


def get_top_tiers(source: DataFrame) -> DataFrame:
    """Return the minimum tier 1 taxonomy name for each non-null domain, or null if it has none."""
    named = source.where(not_null("domain_name"))
    return named.groupBy("domain_name").agg(
        F.min("iab2_tier_1_name").alias("iab2_tier_1_name")
    )


def get_stored_uids(stored: DataFrame) -> DataFrame:
    """Return the distinct non-null ``(domain_name, uid)`` pairs in the stored dimension."""
    return (
        stored.where(not_null("domain_name", "uid"))
        .select("domain_name", "uid")
        .distinct()
    )


def with_uids(
    rows: DataFrame, stored: DataFrame, new_uid: Column | None = None
) -> DataFrame:
    """Join each row to every stored uid of its domain. Unmatched rows get ``new_uid``, by default a generated uid."""
    related_uids, may_collide = stored, False
    if stored.select("uid").first() is not None:
        rows, row_count = materialize_counted(rows, "unidentified")
        related_uids, may_collide = _lookup_related_uids(
            rows, row_count, stored, minting=new_uid is None
        )
    joined = lookup_join(rows, get_stored_uids(related_uids), "domain_name", "left")
    if new_uid is not None:
        return joined.withColumn("uid", F.coalesce("uid", new_uid))
    # Collision handling costs two more scans of the dimension, so skip it unless a collision is possible.
    return mint_uids(joined, stored if may_collide else stored.limit(0))


def mint_uids(rows: DataFrame, stored: DataFrame) -> DataFrame:
    """Fill each null ``uid`` with a name-based UUID that does not collide with any stored uid.

    A row renamed in place retains the uid of its old name. If that name reappears, it is salted with a digest of all
    stored uids, which no earlier run can have used and which is stable across retries. Rows with a null name share
    one uid. A null ``uid`` is only allowed for domains with no stored uids, so a uid stored under its original name
    cannot cause a collision.
    """
    salt_rows = stored.where(
        not_null("domain_name") | (F.col("uid") != UNNAMED_DOMAIN_UUID)
    )
    salt = (
        salt_rows.select(F.xxhash64("uid").alias("digest"))
        .distinct()
        .select(F.bit_xor("digest"))
        .scalar()
    )
    renamed = stored.where(_is_renamed())
    reserved_uids = renamed.select(
        F.col("uid").alias("minted"), F.lit(True).alias("is_taken")
    ).distinct()
    generated = rows.withColumn(
        "minted", F.when(F.isnull("uid"), domain_uuid("domain_name"))
    )
    salted_uid = F.when(
        F.col("is_taken"), domain_uuid(F.concat_ws(" ", "domain_name", salt))
    )
    joined = lookup_join(generated, reserved_uids, "minted", "left")
    return joined.withColumn("uid", F.coalesce("uid", salted_uid, "minted")).drop(
        "minted", "is_taken"
    )


def build_dimension_merge(
    tokens: DataFrame,
    categories: DataFrame,
    stored: DataFrame,
    null_safe_changes: bool = False,
) -> Merge:
    """Build the merge that upserts candidates derived from :func:`explode_category_tokens` into the dimension."""
    look_up = partial(look_up_categories, categories=categories)
    return Merge(
        stored,
        tokens,
        DIMENSION_KEYS,
        DIMENSION_ATTRIBUTES,
        null_safe_changes,
        look_up=look_up,
    )


def build_insert_rows(
    merge: Merge, run_time: datetime, new_uid: Column | None = None
) -> DataFrame:
    """Return the unmatched candidates with uids and audit timestamps.

    Uids do not affect matching or updates, so they are joined only to these rows, before the category lookup.
    """
    stored = merge.whole_target()
    merge_with_uids = replace(
        merge, look_up=lambda tokens: merge.look_up(with_uids(tokens, stored, new_uid))
    )
    return merge_with_uids.new_rows().withColumns(insert_stamps(run_time))


def build_next_dimension(
    merge: Merge, run_time: datetime, new_uid: Column | None = None
) -> DataFrame:
    """Return all stored rows with updates applied, plus the inserted rows, each with its ``merge_action``."""
    existing = merge.stored_rows(
        on_update={"last_modified_at": instant_literal(run_time)}
    )
    return existing.unionByName(
        build_insert_rows(merge, run_time, new_uid).withColumn(
            ACTION_COLUMN, F.lit(INSERTED)
        )
    )


def find_conflicting_keys(merge: Merge) -> DataFrame:
    """Return the keys that would fail a strict refresh. A candidate counts once per stored uid of its domain."""
    uid_counts = (
        get_stored_uids(merge.whole_target())
        .groupBy("domain_name")
        .agg(F.count("*").alias("uids"))
    )
    weighted = lookup_join(merge.source, uid_counts, "domain_name", "left").fillna(
        {"uids": 1}
    )
    return replace(merge, source=weighted, weight="uids").ambiguous_keys()


def apply_source_edits(
    source: DataFrame, edits: DataFrame, snapshot_time: datetime, run_time: datetime
) -> DataFrame:
    """Update a source snapshot with the edits made since ``snapshot_time`` that arrived before ``run_time``.

    Each edit is a full row, so a domain's latest edit replaces all of its source rows.
    """
    eligible_edits = edits.where(
        not_null("domain_name")
        & (F.col("changed_at") >= instant_literal(snapshot_time))
        & (F.col("arrived_at") < instant_literal(run_time))
    )
    latest_edits = eligible_edits.groupBy("domain_name").agg(
        latest_edit("metacategory", *TIERS).alias("edit")
    )
    latest_edits = materialize(latest_edits.select("domain_name", "edit.*"), "edits")
    unchanged = lookup_join(
        source, latest_edits.select("domain_name"), "domain_name", "left_anti"
    )
    return unchanged.unionByName(latest_edits)


def _lookup_related_uids(
    rows: DataFrame, row_count: int, stored: DataFrame, minting: bool
) -> tuple[DataFrame, bool]:
    """Look up the stored uids relevant to ``row_count`` new rows in a single scan of the dimension.

    Return a superset of the stored names and uids for their domains, and a collision flag. The flag is true only
    when ``minting`` is set and a renamed row holds a uid that would be generated for one of the new rows.
    """
    domain_hash = F.hash("domain_name")
    observation = Observation()
    may_match = sieve(
        rows.select(domain_hash), domain_hash, BLOOM_BITS_PER_NEW_ROW * row_count
    )
    is_renamed = _is_renamed() if minting else F.lit(False)
    related_uids = stored.where(may_match | is_renamed).select(
        "domain_name", "uid", is_renamed.alias("is_renamed")
    )
    related_uids = materialize(
        related_uids.observe(observation, F.count_if("is_renamed").alias("renamed")),
        "related-uids",
    )
    if not observation.get["renamed"]:
        return related_uids, False
    generated_uids = rows.select(domain_uuid("domain_name").alias("uid"))
    reserved_uids = related_uids.where("is_renamed").select("uid").distinct()
    return (
        related_uids,
        not lookup_join(generated_uids, reserved_uids, "uid", "left_semi").isEmpty(),
    )


def _is_renamed() -> Column:
    return F.when(is_name_based("uid"), F.col("uid") != domain_uuid("domain_name"))
