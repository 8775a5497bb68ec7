import tempfile
from datetime import date
from types import SimpleNamespace

import pytest

from bidloom.audits.queries import validate_inputs
from bidloom.jobs.queries import refresh_domain_dim
from bidloom.sources.inputs import SchemaError, check_tables, read_table
from bidloom.sources.scratch import scratch_path
from bidloom.tables import (
    BID_DAILY,
    DEVICE_TYPE_DIM,
    DIMENSION_INPUTS,
    INTEGER,
    TEXT,
    Table,
    fields,
)
from tests.support import add_parquet_file, values


def test_reports_all_schema_errors(spark, tmp_path):
    add_parquet_file(tmp_path, Table("device_type_dim", fields(TEXT, "id")), [])
    with pytest.raises(SchemaError) as error:
        validate_inputs(spark, str(tmp_path))
    error.match("device_type_dim.id is string, not bigint")
    error.match("device_type_dim.type_name is missing")
    error.match("table bid_daily is missing")


@pytest.mark.parametrize(
    ("columns", "problem"),
    [
        (fields(INTEGER, "id"), "type_name is missing"),
        (fields(TEXT, "id", "type_name"), "id is string, not bigint"),
    ],
)
def test_schema_error_identifies_invalid_file(spark, tmp_path, columns, problem):
    for table in (
        DEVICE_TYPE_DIM,
        Table(DEVICE_TYPE_DIM.name, columns),
        DEVICE_TYPE_DIM,
    ):
        add_parquet_file(tmp_path, table, [{}])
    with pytest.raises(
        SchemaError, match=f"device_type_dim.{problem} .*part-1.parquet"
    ):
        check_tables(spark, str(tmp_path), DEVICE_TYPE_DIM)


def test_validates_only_requested_partitions(spark, locations, tmp_path):
    bids = read_table(spark, locations["odd"], BID_DAILY)
    path = str(tmp_path / "bid_daily.parquet")
    for df in (bids, bids.where("report_day = '2025-04-07'").drop("bid_spend_usd")):
        df.write.partitionBy("report_day").parquet(path, mode="append")
    check_tables(spark, str(tmp_path), BID_DAILY, days=[date(2025, 4, 6)])
    with pytest.raises(SchemaError, match="bid_daily.bid_spend_usd is missing"):
        check_tables(spark, str(tmp_path), BID_DAILY, days=[date(2025, 4, 7)])


def test_ignores_column_case_order_and_extra_columns(spark, tmp_path):
    stored_table = Table(
        "device_type_dim", fields(TEXT, "note", "TYPE_NAME") + fields(INTEGER, "Id")
    )
    add_parquet_file(tmp_path, stored_table, [{"TYPE_NAME": "Phone", "Id": 1}])
    check_tables(spark, str(tmp_path), DEVICE_TYPE_DIM)
    assert values(read_table(spark, str(tmp_path), DEVICE_TYPE_DIM)) == [(1, "Phone")]


def test_reads_fact_table_partitioned_by_day(spark, locations, tmp_path):
    bids = read_table(spark, locations["odd"], BID_DAILY)
    bids.write.partitionBy("report_day").parquet(str(tmp_path / "bid_daily.parquet"))
    check_tables(spark, str(tmp_path), BID_DAILY)
    assert values(read_table(spark, str(tmp_path), BID_DAILY)) == values(bids)


def test_reads_inputs_from_catalog(spark, sample_data):
    input_dir = str(sample_data / "sf0.001")
    for table in DIMENSION_INPUTS:
        read_table(spark, input_dir, table).createOrReplaceGlobalTempView(table.name)
    check_tables(spark, "catalog:global_temp", *DIMENSION_INPUTS)
    assert values(refresh_domain_dim(spark, "catalog:global_temp")) == values(
        refresh_domain_dim(spark, input_dir)
    )


def cluster_session(conf):
    return SimpleNamespace(
        conf=conf,
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )


def test_scratch_path_uses_checkpoint_dir():
    session = cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
    assert scratch_path(session, "edges").startswith("hdfs:///shared/bidloom/edges-")


def test_scratch_path_falls_back_to_temp_dir_in_local_mode(tmp_path, monkeypatch):
    monkeypatch.setattr(tempfile, "tempdir", str(tmp_path))
    dirs = [None]
    context = SimpleNamespace(
        master="local[8]",
        getCheckpointDir=lambda: dirs[-1],
        setCheckpointDir=dirs.append,
    )
    assert scratch_path(
        SimpleNamespace(conf={}, sparkContext=context), "edges"
    ).startswith(str(tmp_path))


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(cluster_session({}), "edges")
