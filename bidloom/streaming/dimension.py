"""Maintain a domain dimension from the stream of classification edits."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bidloom.functions.aggregates import first_row
from bidloom.functions.ids import domain_uuid
from bidloom.functions.predicates import not_null
from bidloom.plans.dimension import explode_category_tokens, look_up_categories
from bidloom.sources.mart import Draft, Mart
from bidloom.streaming.live import LiveTable
from bidloom.streaming.sink import start_stream
from bidloom.tables import (
    CATEGORY_ATTRIBUTES,
    DIMENSION_KEYS,
    DOMAIN_DIM,
    INTEGER,
    AUDIT_COLUMNS,
    TIERS,
    Table,
    fields,
)


def _get_latest_versions(rows: DataFrame) -> DataFrame:
    version = F.struct(*rows.drop(*DIMENSION_KEYS, "created_at").columns)
    merged = rows.groupBy(*DIMENSION_KEYS).agg(
        F.min("created_at").alias("created_at"),
        F.max_by(version, F.struct("last_modified_at", "edit_id")).alias("latest"),
    )
    return merged.select(*DIMENSION_KEYS, "created_at", "latest.*")


# Extends the dimension schema with the id of the edit that produced each row.
LIVE_DOMAIN_DIM = LiveTable(
    Table("live_domain_dim", DOMAIN_DIM.fields + fields(INTEGER, "edit_id")),
    DIMENSION_KEYS,
    _get_latest_versions,
)


def upsert_edits(
    mart: Mart, edits: DataFrame, categories: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Start a stream that upserts the latest edit for each domain and category pair. Pairs are never deleted.

    Edits are ordered by event time, so a late-arriving edit cannot overwrite a newer one.
    """
    deduped_categories = categories.groupBy("uid").agg(
        first_row(*CATEGORY_ATTRIBUTES).alias("first")
    )

    def upsert_batch(txn: Draft, batch: DataFrame) -> None:
        audit_cols = [F.col("changed_at").alias(name) for name in AUDIT_COLUMNS]
        exploded = explode_category_tokens(batch).select(
            *DIMENSION_KEYS, *TIERS, *audit_cols, "edit_id"
        )
        enriched = look_up_categories(
            _get_latest_versions(exploded), deduped_categories.select("uid", "first.*")
        )
        LIVE_DOMAIN_DIM.add(txn, enriched.withColumn("uid", domain_uuid("domain_name")))

    return start_stream(
        mart,
        LIVE_DOMAIN_DIM,
        edits.where(not_null("domain_name")),
        upsert_batch,
        interval,
    )
