import sys
import uuid
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from bidloom.functions.ids import domain_uuid
from bidloom.functions.ratios import safe_divide
from bidloom.functions.text import (
    WHITE_SPACE,
    bare_domain,
    split_list,
    strip_white_space,
)
from bidloom.functions.times import days_late, first_midnight, hour_start, utc_day
from bidloom.steps.dimension import generate_uuid, statement_timestamp
from bidloom.tables import BID_DAILY, DOMAIN_SOURCE
from tests.support import create_df, collect_records, settings, values


def apply_to_texts(spark, function, texts):
    df = create_df(spark, DOMAIN_SOURCE, *({"domain_name": text} for text in texts))
    return dict(df.select("domain_name", function("domain_name")).collect())


def test_white_space_matches_unicode_definition():
    # Python treats the four information separators as whitespace, but Unicode does not.
    spaces = {
        chr(code_point)
        for code_point in range(sys.maxunicode)
        if chr(code_point).isspace()
    }
    assert set(WHITE_SPACE) == spaces - set("\x1c\x1d\x1e\x1f")


def test_strip_white_space_preserves_inner_and_zero_width_spaces(spark):
    zero_width = "\N{ZERO WIDTH SPACE}"
    expected = {
        f"{WHITE_SPACE}a b{WHITE_SPACE}": "a b",
        WHITE_SPACE: "",
        zero_width: zero_width,
    }
    assert apply_to_texts(spark, strip_white_space, expected) == expected


def test_split_list_preserves_empty_items(spark):
    expected = {None: [""], "": [""], "1,": ["1", ""], ",,": ["", "", ""]}
    assert apply_to_texts(spark, split_list, expected) == expected


def test_split_list_does_not_treat_separator_as_regex(spark):
    assert apply_to_texts(spark, lambda text: split_list(text, "|"), ["ab|c"]) == {
        "ab|c": ["ab", "c"]
    }


def test_bare_domain_strips_each_prefix_and_suffix_once(spark):
    expected = {
        " HTTPS://WWW.A.Example./x/y ": "a.example",
        "www.www.a..": "www.a.",
        "http://http://a": "http:",
        "www.": "",
        "\ta.\n": "\ta.\n",
        "İΣ.ÄÖ": "İΣ.ÄÖ".lower(),
    }
    assert apply_to_texts(spark, bare_domain, expected) == expected


def test_domain_uuids_match_uuid5_and_are_unique(spark):
    names = ["", "ü😀", *(f"{i}.example" for i in range(100))]
    uids = apply_to_texts(spark, domain_uuid, [None, *names])
    assert [uids[name] for name in names] == [
        str(uuid.uuid5(uuid.NAMESPACE_DNS, name)) for name in names
    ]
    assert len({uuid.UUID(value) for value in uids.values()}) == len(uids)


def test_random_uids_are_unique_per_row(spark, locations):
    rows = collect_records(generate_uuid(spark, locations["odd"]))
    assert {uuid.UUID(row["random_uid"]).version for row in rows} == {4}
    assert len({row["random_uid"] for row in rows}) == len(rows)
    assert (
        len({row["name_based_uid"] for row in rows})
        == len({row["domain_name"] for row in rows})
        < len(rows)
    )


@pytest.mark.parametrize(
    ("amount", "count", "quotient"),
    [("0.000001", 3, 1e-6 / 3), ("1", 0, None), ("1", None, None), (None, 1, None)],
)
def test_safe_division(spark, amount, count, quotient):
    df = create_df(
        spark, BID_DAILY, {"bid_spend_usd": amount and Decimal(amount), "fills": count}
    )
    assert values(df.select(safe_divide("bid_spend_usd", "fills"))) == [(quotient,)]


@pytest.mark.parametrize("zone", ["UTC", "Asia/Kathmandu", "America/Los_Angeles"])
def test_date_arithmetic_ignores_session_time_zone(spark, zone):
    deadline = datetime(2025, 4, 8, 6, tzinfo=UTC)
    microsecond = timedelta(microseconds=1)
    midnight = deadline + timedelta(hours=18)
    arrivals = [
        deadline - microsecond,
        deadline,
        midnight,
        deadline + timedelta(days=1),
    ]
    df = create_df(
        spark,
        BID_DAILY,
        *({"report_day": date(2025, 4, 7), "arrived_at": ts} for ts in arrivals),
    )
    with settings(spark, {"spark.sql.session.timeZone": zone}):
        derived_columns = [
            function("arrived_at") for function in (hour_start, utc_day, first_midnight)
        ]
        result = values(
            df.select(*derived_columns, days_late("report_day", "arrived_at")).toDF(
                *"abcd"
            )
        )
    assert result == [
        (deadline - timedelta(hours=1), date(2025, 4, 8), date(2025, 4, 9), 0),
        (deadline, date(2025, 4, 8), date(2025, 4, 9), 1),
        (midnight, date(2025, 4, 9), date(2025, 4, 9), 1),
        (arrivals[3], date(2025, 4, 9), date(2025, 4, 10), 2),
    ]


def test_statement_timestamp_is_evaluated_once_per_query(spark, locations):
    start_time = datetime.now(UTC)
    rows = collect_records(
        statement_timestamp(spark, locations["sample"]).where(
            F.isnotnull("days_unchanged")
        )
    )
    (checked_at,) = {row["checked_at"] for row in rows}
    assert start_time <= checked_at <= datetime.now(UTC)
