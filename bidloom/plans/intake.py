"""Checks that bid rows pass on their way in: parsing export lines, and rules for impossible rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from bidloom.tables import (
    BID_DAILY,
    BID_MEASURES,
    DATE,
    FACT_KEYS,
    INTEGER,
    MONEY,
    TEXT,
    is_money,
)

OK = "ok"
EXPORT_FIELDS = BID_DAILY.pick(*FACT_KEYS, *BID_MEASURES)
EXPORT_HEADER_START = "domain_name,report_day,"

# How the export writes each type. Casts alone would also accept padding, exponents and partial dates.
EXPORT_FORMATS = {
    TEXT: r"[^,]++",
    DATE: r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
    INTEGER: r"-?[0-9]++",
    MONEY: r"-?[0-9]{1,12}(?:\.[0-9]{1,6})?",
}
EXPORT_LINE = (
    r"\A"
    + ",".join(f"(?:{EXPORT_FORMATS[field.dataType]})?" for field in EXPORT_FIELDS)
    + r"\z"
)

# What makes a bid row impossible, in the order in which reasons are listed. Negative amounts are refunds.
BID_VALIDATION_RULES = {
    "missing_key": "coalesce(domain_name, '') = '' OR report_day IS NULL OR publisher_account_id IS NULL",
    "negative_count": " OR ".join(
        f"{name} < 0" for name in BID_MEASURES if not is_money(name)
    ),
    "fills_over_bids": "fills > non_zero_bids",
    "impressions_over_fills": "impressions > fills",
    "viewables_over_measures": "viewables > viewability_measures",
    "completes_over_starts": "video_completes > video_starts",
}


def parse_export(lines: DataFrame) -> DataFrame:
    """Every line with its ``status`` and, if that is ok, its 17 typed values. No line raises an error.

    The other statuses are blank, header, bad_field_count and bad_value. An empty field is a null.
    """
    line = F.col("raw_line")
    values = {
        field.name: _cast_field_sql(f"get(cells, {index})", field)
        for index, field in enumerate(EXPORT_FIELDS)
    }
    # A well-formed field can still be a day that the calendar lacks, or a number beyond 64 bits.
    out_of_range = " OR ".join(
        f"get(cells, {index}) != '' AND {values[field.name]} IS NULL"
        for index, field in enumerate(EXPORT_FIELDS)
        if field.dataType in (DATE, INTEGER)
    )
    status = (
        F.when(line == "", "blank")
        .when(line.startswith(EXPORT_HEADER_START), "header")
        .when(F.size("cells") != len(EXPORT_FIELDS), "bad_field_count")
        .when(~line.rlike(EXPORT_LINE) | F.expr(out_of_range), "bad_value")
        .otherwise(OK)
    )
    return (
        lines.withColumn("cells", _evaluate_once(F.split(line, ",")))
        .withColumn("status", _evaluate_once(status))
        .withColumn(
            "cells", _evaluate_once(F.when(F.col("status") == OK, F.col("cells")))
        )
        .selectExpr(
            *lines.columns,
            "status",
            *(f"{value} AS {name}" for name, value in values.items()),
        )
    )


def get_violated_rules() -> Column:
    """The comma-separated names of the rules that a bid row breaks. A comparison with a null breaks none."""
    return F.concat_ws(
        ",",
        *(
            F.when(F.expr(broken), rule)
            for rule, broken in BID_VALIDATION_RULES.items()
        ),
    )


def _cast_field_sql(cell: str, field: StructField) -> str:
    return (
        f"nullif({cell}, '')"
        if field.dataType == TEXT
        else f"try_cast({cell} AS {field.dataType.simpleString()})"
    )


def _evaluate_once(value: Column) -> Column:
    """The value as a generator's one row. A plain column would be computed anew wherever it is used."""
    return F.explode(F.array(value))
