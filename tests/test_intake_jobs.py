from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from bidloom.jobs import intake
from bidloom.plans.intake import parse_export
from bidloom.sources.exports import read_export_lines
from bidloom.sources.inputs import read_table
from bidloom.tables import BID_DAILY, BID_EXPORT_LINES
from tests.support import NO_COALESCE_CONF, executed_plans, create_df, settings, values


def test_parse_export_returns_status_and_values(spark):
    # Synthetic export lines, most of them intentionally malformed.
    def make_line(day="2025-04-14", count="-07", amount="1.5"):
        return f" a.example,{day},,,NA,,,,,,,{count},,,,,{amount}"

    null_fields = (None,) * 5
    expected = {
        make_line(): ("ok", " a.example", date(2025, 4, 14), "NA", -7, Decimal("1.5")),
        "," * 16: ("ok", *null_fields),
        "": ("blank", *null_fields),
        "domain_name,report_day,": ("header", *null_fields),
        make_line() + ",": ("bad_field_count", *null_fields),
        make_line(day="2025-02-30"): ("bad_value", *null_fields),
        make_line(count=str(2**63)): ("bad_value", *null_fields),
        make_line(count=" 7"): ("bad_value", *null_fields),
        make_line(amount="1.5\n"): ("bad_value", *null_fields),
        make_line(amount="0.1234567"): ("bad_value", *null_fields),
    }
    parsed = parse_export(
        create_df(spark, BID_EXPORT_LINES, *({"raw_line": line} for line in expected))
    )
    actual = values(
        parsed,
        "raw_line",
        "status",
        "domain_name",
        "report_day",
        "country",
        "fills",
        "bid_spend_usd",
    )
    assert {row[0]: row[1:] for row in actual} == expected


def test_line_ids_are_sequential_across_file_splits(spark, tmp_path):
    raw_lines = [f"line {i}" * (i % 3) for i in range(400)] + ["last"]
    for file_name in ("a.csv", "b.csv"):
        (tmp_path / file_name).write_text("\r\n".join(raw_lines))
    with settings(
        spark, {**NO_COALESCE_CONF, "spark.sql.files.maxPartitionBytes": "1000"}
    ):
        lines = read_export_lines(spark, str(tmp_path))
    assert [
        row[1:] for row in values(lines, "file_name", "line_id", "raw_line")
    ] == list(enumerate(raw_lines, 1)) * 2


def test_ingest_deduplicates_lines_across_overlapping_batches(spark, mart, locations):
    lines = read_table(spark, locations["odd"], BID_EXPORT_LINES)
    inserted = [
        intake.ingest_export(mart, batch).inserted
        for batch in (lines.where("line_id > 40"), lines, lines)
    ]
    assert inserted[0] > 0 and inserted[1] > 0 and inserted[2] == 0
    stored_ids = [
        values(mart.read(table), "line_id")
        for table in (intake.EXPORTED_BIDS, intake.EXPORT_QUARANTINE)
    ]
    assert sorted(stored_ids[0] + stored_ids[1]) == values(lines, "line_id")


def test_union_of_clean_and_quarantined_rows_equals_input(spark, mart, locations):
    bids = read_table(spark, locations["odd"], BID_DAILY)
    day = date(2025, 4, 7)
    intake.quarantine_bids(
        mart, bids.where(f"report_day IS DISTINCT FROM '{day}' OR fills > 1")
    )
    intake.quarantine_bids(mart, bids, [day])
    clean = mart.read(intake.CLEAN_BIDS)
    quarantined = mart.read(intake.BID_QUARANTINE).drop("reasons")
    assert not clean.isEmpty() and not quarantined.isEmpty()
    assert values(clean.union(quarantined)) == values(bids)


def test_ingest_parses_new_file_once_without_scanning_target_tables(
    spark, mart, locations
):
    lines = read_table(spark, locations["odd"], BID_EXPORT_LINES)
    first_result = intake.ingest_export(mart, lines)
    with executed_plans(spark) as plans:
        assert (
            intake.ingest_export(mart, lines.withColumn("file_name", F.lit("new.csv")))
            == first_result
        )
    assert sum("split(raw_line" in plan for plan in plans) == 1
    scanned_paths = "".join(
        line
        for plan in plans
        for line in plan.splitlines()
        if line.startswith("Location")
    )
    assert intake.LOADED_FILES.name in scanned_paths
    assert (
        intake.EXPORTED_BIDS.name not in scanned_paths
        and intake.EXPORT_QUARANTINE.name not in scanned_paths
    )


@pytest.mark.parametrize(
    ("job", "source", "target"),
    [
        (intake.ingest_export, BID_EXPORT_LINES, intake.EXPORTED_BIDS),
        (intake.quarantine_bids, BID_DAILY, intake.CLEAN_BIDS),
    ],
)
def test_writes_one_file_per_day_from_many_input_partitions(
    spark, mart, locations, job, source, target
):
    job(mart, read_table(spark, locations["sample"], source).repartition(16))
    target_df = mart.read(target)
    assert (
        len(target_df.inputFiles()) == target_df.select("report_day").distinct().count()
    )
