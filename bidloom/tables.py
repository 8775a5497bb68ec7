"""Names, schemas and column groups of the tables that the jobs read and write.

No table has a primary key: every column is nullable and duplicate rows are possible.
"""

from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from bidloom.functions.ratios import KPIS

TEXT = StringType()
INTEGER = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()
RATIO = DoubleType()
MONEY = DecimalType(18, 6)
MONEY_TOTAL = DecimalType(28, 6)


@dataclass(frozen=True)
class Table:
    """A table definition: name, ordered fields and, for output tables, an optional partition column."""

    name: str
    fields: tuple[StructField, ...]
    partition_by: str | None = None

    @property
    def schema(self) -> StructType:
        return StructType(list(self.fields))

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    def pick(self, *names: str) -> tuple[StructField, ...]:
        """Return the named fields for reuse in another table definition."""
        return tuple(self.schema[name] for name in names)


def fields(data_type: DataType, *names: str) -> tuple[StructField, ...]:
    """Build nullable fields of the given type."""
    return tuple(StructField(name, data_type) for name in names)


def is_money(name: str) -> bool:
    """Return whether a measure is monetary, based on its currency suffix. All other measures are counts."""
    return name.endswith("_usd")


def measure_fields(money_type: DecimalType, *names: str) -> tuple[StructField, ...]:
    """Build measure fields, using ``money_type`` for monetary amounts and ``INTEGER`` for counts."""
    return tuple(
        StructField(name, money_type if is_money(name) else INTEGER) for name in names
    )


TIERS = ("iab2_tier_1_name", "iab2_tier_2_name", "iab2_tier_3_name", "iab2_tier_4_name")
CATEGORY_ATTRIBUTES = (
    "metacategory_name",
    "metacategory_description",
    "metacategory_code",
)
DIMENSION_KEYS = ("domain_name", "metacategory_id")
DIMENSION_ATTRIBUTES = CATEGORY_ATTRIBUTES + TIERS
AUDIT_COLUMNS = ("created_at", "last_modified_at")

FACT_KEY_FIELDS = (
    fields(TEXT, "domain_name")
    + fields(DATE, "report_day")
    + fields(TEXT, "channel", "media_subtype", "country")
    + fields(INTEGER, "device_type_id", "publisher_account_id")
)
FACT_KEYS = tuple(field.name for field in FACT_KEY_FIELDS)
SLICE_KEYS = ("video_placement", "is_direct")
CPR_MEASURES = (
    "clicks",
    "impressions_with_click_macro",
    "market_impressions",
    "market_requests",
    "all_requests",
    "exchange_fills",
    "private_market_impressions",
    "demand_partner_spend_usd",
    "publisher_revenue_usd",
)
BID_MEASURES = (
    "video_completes",
    "video_starts",
    "viewables",
    "viewability_measures",
    "fills",
    "non_zero_bids",
    "impressions",
    "deal_volume",
    "non_zero_bids_value_usd",
    "bid_spend_usd",
)

# Current classification of each site or app; `metacategory` is a comma-separated list of category ids.
DOMAIN_SOURCE = Table(
    "domain_source", fields(TEXT, "domain_name", "metacategory", *TIERS)
)

# Change feed for the classification; each row is a complete new version of one domain's source row.
DOMAIN_SOURCE_EDITS = Table(
    "domain_source_edits",
    fields(INTEGER, "edit_id")
    + DOMAIN_SOURCE.fields
    + fields(TIMESTAMP, "changed_at", "arrived_at"),
)

METACATEGORY_DIM = Table(
    "metacategory_dim", fields(INTEGER, "uid") + fields(TEXT, *CATEGORY_ATTRIBUTES)
)

# One row per domain and category; `uid` is the domain's surrogate key.
DOMAIN_DIM = Table(
    "domain_dim",
    fields(TEXT, *DIMENSION_KEYS, *DIMENSION_ATTRIBUTES)
    + fields(TIMESTAMP, *AUDIT_COLUMNS)
    + fields(TEXT, "uid"),
)

# Domains included in reporting. Maintained externally and not derived from the dimension.
DOMAIN_REGISTRY = Table(
    "domain_registry",
    fields(TEXT, "domain_name")
    + fields(INTEGER, "id")
    + fields(TEXT, "app_name", "source_table"),
)

DEVICE_TYPE_DIM = Table(
    "device_type_dim", fields(INTEGER, "id") + fields(TEXT, "type_name")
)

# Daily delivery and revenue ("CPR") facts. The grain is the seven fact keys plus placement and sales path.
CPR_DAILY = Table(
    "cpr_daily",
    FACT_KEY_FIELDS
    + fields(INTEGER, "video_placement")
    + fields(BOOLEAN, "is_direct")
    + measure_fields(MONEY, *CPR_MEASURES)
    + fields(TIMESTAMP, "arrived_at"),
)

BID_DAILY = Table(
    "bid_daily",
    FACT_KEY_FIELDS
    + measure_fields(MONEY, *BID_MEASURES)
    + fields(TIMESTAMP, "arrived_at"),
)

# Raw lines from CSV exports that contain additional bid rows.
BID_EXPORT_LINES = Table(
    "bid_export_lines",
    fields(INTEGER, "line_id") + fields(TEXT, "file_name", "raw_line"),
)

# The reporting table: 11 dimension columns, 17 summed measures, 9 ratios and 2 audit timestamps.
DOMAIN_PERFORMANCE = Table(
    "domain_performance",
    fields(TEXT, "domain_name", "domain_id", "app_name")
    + CPR_DAILY.pick(
        "report_day", "channel", "media_subtype", "country", "video_placement"
    )
    + fields(TEXT, "device_type", "publisher_account_id")
    + fields(BOOLEAN, "is_direct")
    + fields(INTEGER, "clicks", "impressions_with_click_macro")
    + fields(MONEY_TOTAL, "demand_partner_spend_usd", "publisher_revenue_usd")
    + fields(INTEGER, "market_requests", "all_requests", "private_market_impressions")
    + measure_fields(MONEY_TOTAL, *BID_MEASURES)
    + fields(RATIO, *KPIS)
    + fields(TIMESTAMP, *AUDIT_COLUMNS),
    partition_by="report_day",
)

DIMENSION_INPUTS = (DOMAIN_SOURCE, METACATEGORY_DIM, DOMAIN_DIM)
PERFORMANCE_INPUTS = (CPR_DAILY, BID_DAILY, DOMAIN_REGISTRY, DEVICE_TYPE_DIM)
INPUTS = (*DIMENSION_INPUTS, *PERFORMANCE_INPUTS, DOMAIN_SOURCE_EDITS, BID_EXPORT_LINES)
