import shutil
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from bidloom.sources.mart import ConcurrentCommitError, Mart, get_partition_values
from bidloom.tables import DATE, INTEGER, Table, fields
from tests.support import create_df, get_physical_plan, values

PARTITIONED_TABLE = Table(
    "daily", fields(DATE, "day") + fields(INTEGER, "n"), partition_by="day"
)
UNPARTITIONED_TABLE = Table("flat", PARTITIONED_TABLE.fields)
MONDAY = date(2025, 4, 7)
TUESDAY = date(2025, 4, 8)


def rows(mart, *pairs):
    return create_df(
        mart.spark, PARTITIONED_TABLE, *({"day": day, "n": n} for day, n in pairs)
    )


@pytest.fixture
def loaded(mart):
    txn = mart.begin()
    txn.append(PARTITIONED_TABLE, rows(mart, (MONDAY, 1), (TUESDAY, 2), (None, 3)))
    txn.commit()
    return mart


def test_unwritten_table_reads_as_empty(mart):
    assert mart.read(PARTITIONED_TABLE).schema == PARTITIONED_TABLE.schema
    assert mart.read(PARTITIONED_TABLE).isEmpty()


def test_commit_is_atomic_across_tables(mart):
    txn = mart.begin()
    assert [
        txn.append(table, rows(mart, (MONDAY, 1)))
        for table in (PARTITIONED_TABLE, UNPARTITIONED_TABLE)
    ] == [1, 1]
    assert values(txn.read(PARTITIONED_TABLE)) == [(MONDAY, 1)]
    assert (
        values(mart.read(PARTITIONED_TABLE))
        == values(mart.read(UNPARTITIONED_TABLE))
        == []
    )
    txn.commit()
    assert (
        values(mart.read(PARTITIONED_TABLE))
        == values(mart.read(UNPARTITIONED_TABLE))
        == [(MONDAY, 1)]
    )


def test_self_overwrite_preserves_snapshot_isolation(loaded):
    snapshot_df = loaded.read(PARTITIONED_TABLE)
    files = set(Path(loaded.root.removeprefix("file:")).rglob("*"))
    txn = loaded.begin()
    txn.overwrite(
        PARTITIONED_TABLE,
        txn.read(PARTITIONED_TABLE).selectExpr(
            "int(n * 10) AS n", "day", "'dropped' AS extra"
        ),
    )
    txn.commit()
    assert values(loaded.read(PARTITIONED_TABLE)) == [
        (MONDAY, 10),
        (TUESDAY, 20),
        (None, 30),
    ]
    assert (
        values(snapshot_df)
        == values(loaded.snapshot(1).read(PARTITIONED_TABLE))
        == [(MONDAY, 1), (TUESDAY, 2), (None, 3)]
    )
    assert all(path.exists() for path in files)


def test_replace_clears_partitions_without_new_rows_and_preserves_unlisted_ones(loaded):
    unchanged_files = loaded.read(PARTITIONED_TABLE, [TUESDAY]).inputFiles()
    txn = loaded.begin()
    txn.replace(PARTITIONED_TABLE, rows(loaded, (None, 9)), [MONDAY, None])
    txn.commit()
    assert values(loaded.read(PARTITIONED_TABLE)) == [(TUESDAY, 2), (None, 9)]
    assert loaded.read(PARTITIONED_TABLE, [TUESDAY]).inputFiles() == unchanged_files


def test_compaction_rewrites_only_fragmented_partitions(loaded):
    txn = loaded.begin()
    txn.append(PARTITIONED_TABLE, rows(loaded, (MONDAY, 4), (None, 5)))
    expected = values(txn.read(PARTITIONED_TABLE))
    unchanged_files = txn.read(PARTITIONED_TABLE, [TUESDAY]).inputFiles()
    txn.consolidate(PARTITIONED_TABLE, most_folders=1)
    assert values(txn.read(PARTITIONED_TABLE)) == expected
    assert len(txn.folders[PARTITIONED_TABLE.name]) == 3
    assert txn.read(PARTITIONED_TABLE, [TUESDAY]).inputFiles() == unchanged_files


def test_unused_folders_lists_only_replaced_and_abandoned_writes(loaded):
    replaced_dirs = [
        path
        for path in loaded.snapshot().folders[PARTITIONED_TABLE.name]
        if path.endswith(str(MONDAY))
    ]
    abandoned_txn = loaded.begin()
    txn = loaded.begin()
    abandoned_txn.append(UNPARTITIONED_TABLE, rows(loaded, (MONDAY, 4)))
    txn.append(UNPARTITIONED_TABLE, rows(loaded, (MONDAY, 5)))
    txn.replace(PARTITIONED_TABLE, rows(loaded, (MONDAY, 6)), [MONDAY])
    txn.commit()
    open_txn = loaded.begin()
    open_txn.append(UNPARTITIONED_TABLE, rows(loaded, (MONDAY, 7)))
    assert (
        loaded.snapshot().unused_folders()
        == replaced_dirs + abandoned_txn.folders[UNPARTITIONED_TABLE.name]
    )


@pytest.mark.parametrize(
    "alias", [shutil.copytree, lambda root, link: link.symlink_to(root)]
)
def test_copied_or_symlinked_mart_has_same_data_and_no_unused_folders(
    loaded, tmp_path, alias
):
    expected = values(loaded.read(PARTITIONED_TABLE))
    alias(tmp_path / "mart", tmp_path / "elsewhere")
    relocated_mart = Mart(loaded.spark, str(tmp_path / "elsewhere"))
    assert values(relocated_mart.read(PARTITIONED_TABLE)) == expected
    assert all(
        "/elsewhere/" in file
        for file in relocated_mart.read(PARTITIONED_TABLE).inputFiles()
    )
    assert relocated_mart.snapshot().unused_folders() == []


def test_partition_discovery_and_pruning(loaded):
    assert set(
        get_partition_values(PARTITIONED_TABLE, loaded.read(PARTITIONED_TABLE))
    ) == {"2025-04-07", "2025-04-08", None}
    assert "PartitionFilters: [isnotnull(day" in get_physical_plan(
        loaded.read(PARTITIONED_TABLE).where("day = '2025-04-07'")
    )


def test_task_failure_does_not_expose_partial_write(loaded):
    df = loaded.spark.range(0, 8, 1, 8)
    failing_df = df.selectExpr(
        "DATE '2025-04-07' AS day", "if(id < 7, id, raise_error('lost')) AS n"
    )
    with pytest.raises(PySparkException):
        loaded.begin().append(PARTITIONED_TABLE, failing_df)
    assert loaded.read(PARTITIONED_TABLE).count() == 3


def test_stale_transaction_cannot_commit(mart):
    slow_txn, fast_txn = mart.begin(), mart.begin()
    fast_txn.marks["winner"] = "fast"
    fast_txn.commit()
    with pytest.raises(ConcurrentCommitError):
        slow_txn.commit()
    assert mart.snapshot().marks == {"winner": "fast"}


def test_latest_version_increments_with_each_commit(mart):
    for version in range(1, 20):
        mart.begin().commit()
        assert mart.latest_version() == version
