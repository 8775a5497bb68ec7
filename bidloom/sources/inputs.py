"""Read and validate input tables using their declared schemas.

A *location* is a folder that holds one ``<table>.parquet`` file or directory per table, or
``catalog:<database>`` for tables and views in the session's catalog.
"""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from bidloom.sources.files import HadoopFileSystem
from bidloom.sources.footers import read_file_schemas
from bidloom.tables import Table

CATALOG_PREFIX = "catalog:"


class SchemaError(ValueError):
    """Raised when an input table is missing or does not match its declared schema."""


def parquet_path(location: str, table: Table) -> str | None:
    """Return the table's Parquet path, or None for a catalog location."""
    return (
        None
        if location.startswith(CATALOG_PREFIX)
        else f"{location.rstrip('/')}/{table.name}.parquet"
    )


def table_exists(spark: SparkSession, location: str, table: Table) -> bool:
    """Return whether the table exists at the location."""
    if path := parquet_path(location, table):
        return HadoopFileSystem(spark, path).exists(path)
    return spark.catalog.tableExists(_catalog_name(location, table))


def read_table(spark: SparkSession, location: str, table: Table) -> DataFrame:
    """Read a table, selecting its declared columns in order."""
    if path := parquet_path(location, table):
        return spark.read.schema(table.schema).parquet(path).selectExpr(*table.columns)
    return spark.table(_catalog_name(location, table)).selectExpr(*table.columns)


def read_tables(spark: SparkSession, location: str, *tables: Table) -> list[DataFrame]:
    """Read multiple tables from one location, in the order given."""
    return [read_table(spark, location, table) for table in tables]


def stream_table(
    spark: SparkSession, location: str, table: Table, files_per_batch: int = 1000
) -> DataFrame:
    """Read the table's existing and newly arriving files as a streaming DataFrame."""
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    path = parquet_path(location, table)
    if path is None:
        return reader.table(_catalog_name(location, table)).selectExpr(*table.columns)
    if HadoopFileSystem(spark, path).is_file(path):
        # The file source requires a directory or a glob, so match a single file with a glob.
        folder, _, name = path.rpartition("/")
        path = f"{folder}/{{{name}}}"
    return reader.schema(table.schema).parquet(path).selectExpr(*table.columns)


def check_tables(
    spark: SparkSession,
    location: str,
    *tables: Table,
    days: Collection[date] | None = None,
) -> None:
    """Raise :class:`SchemaError` listing all missing tables and any missing or mistyped columns in their files.

    Reading with a declared schema would fill a missing column with nulls, so a job would silently publish
    incorrect results. Extra columns are allowed. For tables partitioned by ``report_day``, only the files
    for the given ``days`` are checked.
    """
    errors = [
        error
        for table in tables
        for error in _find_schema_errors(spark, location, table, days)
    ]
    if errors:
        raise SchemaError("; ".join(errors))


def _find_schema_errors(
    spark: SparkSession, location: str, table: Table, days: Collection[date] | None
) -> list[str]:
    if not table_exists(spark, location, table):
        return [f"table {table.name} is missing from {location}"]
    if path := parquet_path(location, table):
        schemas = read_file_schemas(spark, path, days)
    else:
        schemas = [(location, spark.table(_catalog_name(location, table)).dtypes)]
    errors = {}
    for source, dtypes in schemas:
        actual_types = {name.lower(): data_type for name, data_type in dtypes}
        for field in table.fields:
            expected_type = field.dataType.simpleString()
            if field.name not in actual_types:
                errors.setdefault(f"{table.name}.{field.name} is missing", source)
            elif actual_types[field.name] != expected_type:
                errors.setdefault(
                    f"{table.name}.{field.name} is {actual_types[field.name]}, not {expected_type}",
                    source,
                )
    return [f"{error} ({source})" for error, source in errors.items()]


def _catalog_name(location: str, table: Table) -> str:
    return f"{location.removeprefix(CATALOG_PREFIX)}.{table.name}"
