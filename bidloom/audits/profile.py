"""Column profiling for input tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from bidloom.functions.text import WHITE_SPACE
from bidloom.tables import INTEGER, MONEY, TEXT, Table

# Statistic name -> (SQL template, applicable column types). None means all types.
STATISTICS = {
    "row_count": ("count(*)", None),
    "null_count": ("count(*) - count({})", None),
    "blank_count": ("count_if(trim(LEADING white_space FROM {}) = '')", [TEXT]),
    "max_length": ("max(length({}))", [TEXT]),
    "negative_count": ("count_if({} < 0)", [INTEGER, MONEY]),
}


def column_profile(table: Table, df: DataFrame) -> DataFrame:
    """Compute one row of statistics per column in a single pass. Statistics that don't apply to its type are null."""
    column_exprs = ", ".join(map(_column_statistics_sql, table.fields))
    profile = df.withColumn("white_space", F.lit(WHITE_SPACE)).selectExpr(
        f"array({column_exprs}) AS columns"
    )
    return profile.select(F.lit(table.name).alias("table_name"), F.inline("columns"))


def _column_statistics_sql(field: StructField) -> str:
    stat_exprs = (
        f"bigint({template.format(field.name) if types is None or field.dataType in types else 'NULL'}) AS {name}"
        for name, (template, types) in STATISTICS.items()
    )
    return f"struct('{field.name}' AS column_name, {', '.join(stat_exprs)})"
