"""Helpers for building small test inputs and comparing results."""

import inspect
import io
import math
import re
import threading
from collections import Counter
from collections.abc import Callable, Iterable, Mapping
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, datetime
from itertools import takewhile
from pathlib import Path
from types import ModuleType

import duckdb
import pyarrow
import pyarrow.parquet
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from bidloom.tables import INPUTS, Table

# Standard output is shared by all threads, so only one may capture it at a time.
STDOUT_LOCK = threading.Lock()

# Spark configs that give small inputs the same query plans as very large ones.
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
SHUFFLE_JOIN_CONF = {
    **NO_COALESCE_CONF,
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
}
NO_AQE_CONF = {**SHUFFLE_JOIN_CONF, "spark.sql.adaptive.enabled": "false"}


def create_arrow_table(table: Table, rows: Iterable[Mapping]) -> pyarrow.Table:
    """Build an Arrow table with the schema of ``table``, filling missing columns with nulls."""
    return pyarrow.Table.from_pylist(list(rows), to_arrow_schema(table.schema))


def create_df(spark: SparkSession, table: Table, *rows: Mapping) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(table, rows), table.schema)


def add_parquet_file(location: Path, table: Table, rows: Iterable[Mapping]) -> None:
    """Atomically add a Parquet file to the table directory so a running stream never reads a partial file."""
    table_dir = location / f"{table.name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_name = f"part-{len(list(table_dir.iterdir()))}.parquet"
    pyarrow.parquet.write_table(create_arrow_table(table, rows), location / file_name)
    (location / file_name).rename(table_dir / file_name)


def write_inputs(
    location: Path, rows_by_table: Mapping[Table, Iterable[Mapping]]
) -> str:
    """Write all input tables to ``location`` and return its path. Omitted tables are written empty."""
    for table in INPUTS:
        add_parquet_file(location, table, rows_by_table.get(table, []))
    return str(location)


def collect_records(df: DataFrame) -> list[dict]:
    """Collect the rows as dictionaries, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    return _sort_rows(
        tuple(row.values())
        for row in collect_records(df.select(*columns or df.columns))
    )


def run_duckdb_query(location: str | Path, sql: str) -> pyarrow.Table:
    """Run a SQL query in DuckDB against the input tables at ``location``."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for table in INPUTS:
            path = Path(location) / f"{table.name}.parquet"
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table.name)
        return connection.sql(sql).arrow().read_all()


def assert_matches(actual_df: DataFrame, expected: pyarrow.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order. Only doubles have a rounding tolerance."""
    actual = actual_df.toArrow()
    assert actual.column_names == expected.column_names
    assert list(map(_plain_type, actual.schema.types)) == list(
        map(_plain_type, expected.schema.types)
    )
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _normalize_rows(actual), _normalize_rows(expected)
    ):
        assert all(
            map(_close, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"


def get_physical_plan(df: DataFrame) -> str:
    with STDOUT_LOCK, redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    assert output.getvalue().startswith("== Physical Plan ==")
    return output.getvalue()


@contextmanager
def executed_plans(spark: SparkSession):
    """Yield a list, populated on exit with the initial physical plan of each query or write in the ``with`` block."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    listener_bus = spark._jsc.sc().listenerBus()

    def iter_executions_newest_first():
        listener_bus.waitUntilEmpty()
        executions = status_store.executionsList()
        return (executions.apply(i) for i in reversed(range(executions.size())))

    last_execution_id = next(
        (execution.executionId() for execution in iter_executions_newest_first()), -1
    )
    plans = []
    with settings(spark, {"spark.sql.ui.explainMode": "formatted"}):
        yield plans
    for execution in takewhile(
        lambda execution: execution.executionId() > last_execution_id,
        iter_executions_newest_first(),
    ):
        tree, _, details = execution.physicalPlanDescription().partition("\n\n")
        node_ids = set(
            re.findall(
                r" \((\d+)\)",
                re.sub(r"(?s)== Final Plan ==.*?== Initial Plan ==", "", tree),
            )
        )
        plans.append(
            "".join(
                node
                for node in re.split(r"(?m)^\(", details)
                if node.partition(")")[0] in node_ids
            )
        )


@contextmanager
def shuffled(spark: SparkSession):
    """Yield a counter, populated on exit with the shuffle ``rows`` and ``bytes`` written by the ``with`` block.

    ``scanned`` is the number of rows the block reads from files.
    """
    sc, metrics = spark.sparkContext, Counter()
    status_store = sc._jsc.sc().statusStore()
    tracker = sc.statusTracker()

    def get_next_job_id():
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        jobs = status_store.jobsList(None)
        return jobs.head().jobId() + 1 if jobs.nonEmpty() else 0

    first_job_id = get_next_job_id()
    yield metrics
    stage_ids = {
        stage_id
        for job_id in range(first_job_id, get_next_job_id())
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    # Spark evicts skipped stages from the status store first, so ignore stages that are no longer tracked.
    for stage in map(
        status_store.lastStageAttempt, filter(tracker.getStageInfo, stage_ids)
    ):
        metrics.update(
            rows=stage.shuffleWriteRecords(),
            bytes=stage.shuffleWriteBytes(),
            scanned=stage.inputRecords(),
        )


def get_max_partition_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition of the final stage."""
    partition_counts = Counter(
        df.withColumn("task", F.spark_partition_id()).toArrow()["task"].to_pylist()
    )
    return max(partition_counts.values()) / partition_counts.total()


def discover_queries(*modules: ModuleType) -> dict[str, Callable]:
    """Return the public query functions, ``(spark, location) -> DataFrame``, defined in the modules, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and function.__annotations__.get("return") is DataFrame
    }


@contextmanager
def settings(spark: SparkSession, overrides: Mapping[str, str]):
    """Override the Spark session config for the duration of a ``with`` block."""
    original_conf = {key: spark.conf.get(key) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def _plain_type(data_type: pyarrow.DataType) -> str:
    return "timestamp" if pyarrow.types.is_timestamp(data_type) else str(data_type)


def _normalize_rows(table: pyarrow.Table) -> list[tuple]:
    def normalize_timestamp(value):
        return (
            value.replace(tzinfo=UTC)
            if isinstance(value, datetime) and not value.tzinfo
            else value
        )

    return _sort_rows(
        tuple(map(normalize_timestamp, row.values())) for row in table.to_pylist()
    )


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(value):
        return value is None, (
            float(f"{value:.6g}") if isinstance(value, float) else value
        )

    return sorted(rows, key=lambda row: tuple(map(sort_key, row)))


def _close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-11, abs_tol=1e-12)
    return got == wanted
