"""Test the dimension refresh against hand-computed results. Each case uses a separate domain."""

import uuid
from collections import Counter
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from bidloom.functions.ids import UNNAMED_DOMAIN_UUID
from bidloom.jobs import upkeep
from bidloom.jobs.dimension import (
    BLOCKING_KEYS,
    DIMENSION_CONFLICTS,
    AmbiguousMerge,
    catch_up_dimension,
    import_dimension,
    refresh_dimension,
)
from bidloom.jobs.drills import Stopped, FaultInjectingMart
from bidloom.plans.dimension import mint_uids, with_uids
from bidloom.sources.inputs import read_tables
from bidloom.sources.mart import Mart
from bidloom.tables import (
    DIMENSION_INPUTS,
    DOMAIN_DIM,
    DOMAIN_SOURCE,
    DOMAIN_SOURCE_EDITS,
    METACATEGORY_DIM,
)
from tests.support import create_df, collect_records, settings, shuffled, values

THEN = datetime(2025, 1, 1, tzinfo=UTC)
NOW = datetime(2025, 4, 8, 6, tzinfo=UTC)
DAY = timedelta(days=1)
COMPARED_COLUMNS = (
    "metacategory_id",
    "metacategory_name",
    "iab2_tier_4_name",
    "uid",
    "created_at",
    "last_modified_at",
)


def old(category_id, category_name, tier=None, uid="u"):
    return category_id, category_name, tier, uid, THEN, THEN


def make_updated_row(category_id, category_name, tier=None, uid="u"):
    return category_id, category_name, tier, uid, THEN, NOW


def new(category_id, category_name, uid="minted"):
    return category_id, category_name, None, uid, NOW, NOW


# Each case holds the existing rows, the source rows as (category list, tier 4 name), and the expected rows.
CASES = {
    "new domain": ([], [("1, 2", None)], [new("1", "News"), new("2", "Sport")]),
    "null list": ([], [(None, None)], [new("", None)]),
    "trailing comma": ([], [("1,", None)], [new("", None), new("1", "News")]),
    "unknown tokens": (
        [],
        [("01,99,x", None)],
        [new("01", None), new("99", None), new("x", None)],
    ),
    "other white space": ([], [("\t1\N{NO-BREAK SPACE}\n", None)], [new("1", "News")]),
    "repeated new token": ([], [("1,1", None)], [new("1", "News")] * 2),
    "unchanged": ([old("1", "News")], [("1", None)], [old("1", "News")]),
    "change overwrites with null": (
        [old("1", "Old", "x")],
        [("1", None)],
        [make_updated_row("1", "News")],
    ),
    "change from null alone": ([old("1", None)], [("1", None)], [old("1", None)]),
    "category swapped": (
        [old("1", "News")],
        [("2", None)],
        [old("1", "News"), new("2", "Sport", "u")],
    ),
    "stored null uid": (
        [old("1", "News", uid=None)],
        [("2", None)],
        [old("1", "News", uid=None), new("2", "Sport")],
    ),
    "two stored uids": (
        [old("1", "News"), old("2", "Sport", uid="v")],
        [("1,2,99", None)],
        [
            old("1", "News"),
            old("2", "Sport", uid="v"),
            new("99", None, "u"),
            new("99", None, "v"),
        ],
    ),
    "equal changers": (
        [old("1", "Old")] * 2,
        [("1,1", None)],
        [make_updated_row("1", "News")] * 2,
    ),
    "one of two changes": (
        [old("1", "News", "x")],
        [("1", "x"), ("1", "y")],
        [make_updated_row("1", "News", "y")],
    ),
    "disagreement": (
        [old("1", "News", "x")],
        [("1", "x"), ("1", "y"), ("1", "z")],
        [old("1", "News", "x")],
    ),
    None: ([old("1", "News")], [("1", None)], [new("1", "News"), old("1", "News")]),
}


def prepare_cases(mart, *cases):
    """Seed the mart with the cases' dimension rows and return the source and category DataFrames."""
    existing_rows = [
        {"domain_name": case, **dict(zip(COMPARED_COLUMNS, row))}
        for case in cases
        for row in CASES[case][0]
    ]
    source_rows = [
        {"domain_name": case, "metacategory": category_list, "iab2_tier_4_name": tier}
        for case in cases
        for category_list, tier in CASES[case][1]
    ]
    txn = mart.begin()
    txn.overwrite(DOMAIN_DIM, create_df(mart.spark, DOMAIN_DIM, *existing_rows))
    txn.commit()
    category_rows = [
        {"uid": 1, "metacategory_name": "News"},
        {"uid": 2, "metacategory_name": "Sport"},
    ]
    return create_df(mart.spark, DOMAIN_SOURCE, *source_rows), create_df(
        mart.spark, METACATEGORY_DIM, *category_rows
    )


def get_case_rows(mart, case):
    def mask_uuid(value):
        return (
            "minted"
            if isinstance(value, str) and len(value) == 36 and uuid.UUID(value)
            else value
        )

    rows = values(mart.read(DOMAIN_DIM), "domain_name", *COMPARED_COLUMNS)
    return [tuple(map(mask_uuid, row[1:])) for row in rows if row[0] == case]


@pytest.fixture(scope="module")
def refreshed(spark, tmp_path_factory):
    mart = Mart(spark, str(tmp_path_factory.mktemp("mart")))
    assert refresh_dimension(mart, *prepare_cases(mart, *CASES), NOW) == (16, 4)
    return mart


@pytest.mark.parametrize("case", CASES)
def test_refresh_produces_expected_rows(refreshed, case):
    assert get_case_rows(refreshed, case) == CASES[case][2]


def test_conflicting_updates_are_reported(refreshed):
    conflicts = values(
        refreshed.read(DIMENSION_CONFLICTS),
        "domain_name",
        "iab2_tier_4_name",
        "run_time",
    )
    assert conflicts == [("disagreement", "y", NOW), ("disagreement", "z", NOW)]


def test_null_safe_changes_populate_late_arriving_category(mart):
    refresh_dimension(
        mart,
        *prepare_cases(mart, "change from null alone"),
        NOW,
        null_safe_changes=True,
    )
    assert get_case_rows(mart, "change from null alone") == [
        make_updated_row("1", "News")
    ]


@pytest.mark.parametrize(("random_uids", "distinct"), [(False, 1), (True, 2)])
def test_new_domain_gets_single_uid_unless_random_uids_enabled(
    mart, random_uids, distinct
):
    refresh_dimension(
        mart,
        *prepare_cases(mart, "new domain"),
        NOW,
        new_uid=F.uuid() if random_uids else None,
    )
    assert len(set(values(mart.read(DOMAIN_DIM), "uid"))) == distinct


def test_strict_refresh_fails_atomically_until_source_is_deduplicated(mart):
    source_df, categories_df = prepare_cases(mart, "equal changers", "new domain")
    rows_before = values(mart.read(DOMAIN_DIM))
    with pytest.raises(AmbiguousMerge):
        refresh_dimension(mart, source_df, categories_df, NOW, strict=True)
    assert values(mart.read(BLOCKING_KEYS)) == [("equal changers", "1", 2, 2)]
    assert values(mart.read(DOMAIN_DIM)) == rows_before

    assert refresh_dimension(
        mart, source_df.replace("1,1", "1"), categories_df, NOW, strict=True
    ) == (2, 2)
    assert mart.read(BLOCKING_KEYS).isEmpty()


def test_run_is_applied_exactly_once(mart, tmp_path):
    inputs = prepare_cases(mart, None, "change overwrites with null")
    rows_before = values(mart.read(DOMAIN_DIM))
    with pytest.raises(Stopped):
        refresh_dimension(FaultInjectingMart(mart), *inputs, NOW)
    assert len(list(tmp_path.glob("mart/domain_dim/write=*"))) == 2
    assert values(mart.read(DOMAIN_DIM)) == rows_before

    assert refresh_dimension(mart, *inputs, NOW + timedelta(minutes=5)) == (1, 1)
    assert refresh_dimension(mart, *inputs, NOW + timedelta(minutes=10)) == (0, 0)
    assert mart.latest_version() == 2
    # A new run has nothing to update, but reinserts the null domain because a null join key never matches.
    assert refresh_dimension(
        mart, *inputs, NOW + timedelta(hours=1), run_id="by hand"
    ) == (1, 0)


def test_refresh_preserves_identities_and_is_idempotent_on_deduplicated_source(
    spark, mart, locations
):
    source_df, categories_df, dim_df = read_tables(
        spark, locations["odd"], *DIMENSION_INPUTS
    )
    deduplicated_inputs = [
        create_df(
            spark,
            table,
            *{
                row[key]: row for row in collect_records(df) if row[key] is not None
            }.values(),
        )
        for table, df, key in (
            (DOMAIN_SOURCE, source_df, "domain_name"),
            (METACATEGORY_DIM, categories_df, "uid"),
        )
    ]
    import_dimension(mart, locations["odd"])
    assert all(refresh_dimension(mart, *deduplicated_inputs, NOW + DAY))
    identity_columns = ("domain_name", "metacategory_id", "uid", "created_at")
    assert Counter(values(dim_df, *identity_columns)) <= Counter(
        values(mart.read(DOMAIN_DIM), *identity_columns)
    )
    assert refresh_dimension(mart, *deduplicated_inputs, NOW + 2 * DAY) == (0, 0)


def create_large_dimension(spark, num_domains):
    """Return domain names and a dimension DataFrame with one row per domain, as a previous refresh would write it."""
    names = [
        f"{uuid.uuid5(uuid.NAMESPACE_OID, str(i))}.example" for i in range(num_domains)
    ]
    rows = [
        {
            "domain_name": name,
            **dict(
                zip(
                    COMPARED_COLUMNS,
                    old("1", "News", "x", str(uuid.uuid5(uuid.NAMESPACE_DNS, name))),
                )
            ),
        }
        for name in names
    ]
    return names, create_df(spark, DOMAIN_DIM, *rows)


def test_refresh_does_not_shuffle_unchanged_rows(spark, mart):
    names, dim_df = create_large_dimension(spark, 20_000)
    source_df, categories_df = prepare_cases(
        mart, "category swapped", "one of two changes"
    )
    txn = mart.begin()
    txn.append(DOMAIN_DIM, dim_df)
    txn.commit()
    source_rows = [
        {"domain_name": name, "metacategory": "1", "iab2_tier_4_name": "x"}
        for name in names
    ]
    source_df = source_df.union(create_df(spark, DOMAIN_SOURCE, *source_rows))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "4k"}), shuffled(
        spark
    ) as metrics:
        assert refresh_dimension(mart, source_df, categories_df, NOW) == (1, 1)
    assert 0 < metrics["bytes"] < 250 * len(names)
    assert dim_df.exceptAll(mart.read(DOMAIN_DIM)).isEmpty()
    assert get_case_rows(mart, "category swapped") == CASES["category swapped"][2]


def test_uid_generation_avoids_renamed_row_collision_without_shuffling_other_uids(
    spark,
):
    names, dim_df = create_large_dimension(spark, 20_000)
    new_df = create_df(
        spark, DOMAIN_DIM, {"domain_name": names[0]}, {"domain_name": "new.example"}
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}), shuffled(
        spark
    ) as metrics:
        uids = dict(
            values(
                mint_uids(new_df, dim_df.replace(names[0], "renamed.example")),
                "domain_name",
                "uid",
            )
        )
    assert uids["new.example"] == str(uuid.uuid5(uuid.NAMESPACE_DNS, "new.example"))
    assert uuid.UUID(uids[names[0]]) and (uids[names[0]],) not in values(dim_df, "uid")
    assert 0 < metrics["bytes"] < 36 * len(names)


@pytest.mark.parametrize("has_renamed_row", [False, True])
def test_refresh_scans_dimension_four_times_and_tokens_twice(
    spark, mart, has_renamed_row
):
    names, dim_df = create_large_dimension(spark, 20_000)
    source_df, categories_df = prepare_cases(mart, "category swapped", "new domain")
    txn = mart.begin()
    txn.append(
        DOMAIN_DIM,
        dim_df.replace(names.pop(), "renamed.example") if has_renamed_row else dim_df,
    )
    txn.commit()
    source_rows = [
        {"domain_name": name, "metacategory": "1", "iab2_tier_4_name": "x"}
        for name in names
    ]
    with shuffled(spark) as metrics:
        assert refresh_dimension(
            mart,
            source_df.union(create_df(spark, DOMAIN_SOURCE, *source_rows)),
            categories_df,
            NOW,
        ) == (3, 0)
    assert 0 < metrics["scanned"] < 6.5 * len(names)


@pytest.mark.parametrize(
    ("holder", "name"),
    [("b.example", "a.example"), (None, "a.example"), ("b.example", None)],
)
def test_uid_collision_is_avoided_with_null_names_and_duplicate_rows(
    spark, holder, name
):
    existing_uid = (
        str(uuid.uuid5(uuid.NAMESPACE_DNS, name)) if name else UNNAMED_DOMAIN_UUID
    )
    existing_rows = [
        {"domain_name": holder, "uid": existing_uid},
        {"domain_name": "c.example", "uid": "u"},
        {},
    ]
    dim_df = create_df(spark, DOMAIN_DIM, *existing_rows * 2)
    new_df = create_df(
        spark, DOMAIN_DIM, *[{"domain_name": name}, {"domain_name": "new.example"}] * 2
    )
    uid_assignments = values(
        with_uids(new_df.drop("uid"), dim_df), "domain_name", "uid"
    )
    assert uid_assignments == values(mint_uids(new_df, dim_df), "domain_name", "uid")
    assert len(uid_assignments) == 4 and not {existing_uid, None} & {
        uid for _, uid in uid_assignments
    }


def test_empty_source_leaves_dimension_unchanged(mart):
    source_df, categories_df = prepare_cases(mart, "unchanged", None)
    rows_before = values(mart.read(DOMAIN_DIM))
    for day, empty_df in enumerate(
        [source_df.limit(0), source_df.where("domain_name = 'absent'")]
    ):
        assert refresh_dimension(mart, empty_df, categories_df, NOW + day * DAY) == (
            0,
            0,
        )
    assert values(mart.read(DOMAIN_DIM)) == rows_before


def test_catch_up_resumes_after_last_committed_run(spark, mart):
    source_df, categories_df = prepare_cases(mart, "null list")
    edit = {
        "edit_id": 1,
        "domain_name": "null list",
        "metacategory": "2",
        "changed_at": NOW,
        "arrived_at": NOW,
    }
    catch_up_args = (
        source_df,
        create_df(spark, DOMAIN_SOURCE_EDITS, edit),
        categories_df,
        NOW,
        [NOW, NOW + DAY],
    )
    with pytest.raises(Stopped):
        catch_up_dimension(FaultInjectingMart(mart, after_commits=1), *catch_up_args)
    assert catch_up_dimension(mart, *catch_up_args) == (1, 0)
    assert values(mart.read(DOMAIN_DIM), "metacategory_id", "created_at") == [
        ("", NOW),
        ("2", NOW + DAY),
    ]
    assert mart.read(DOMAIN_DIM).select("uid").distinct().count() == 1


def test_out_of_order_run_is_skipped(spark, mart):
    source_df, categories_df = prepare_cases(mart, "one of two changes")
    refresh_dimension(
        mart, source_df.where("iab2_tier_4_name = 'y'"), categories_df, NOW + DAY
    )
    latest_rows = values(mart.read(DOMAIN_DIM))
    stale_df = source_df.where("iab2_tier_4_name = 'x'")
    assert refresh_dimension(mart, stale_df, categories_df, NOW, run_id="by hand") == (
        0,
        0,
    )
    empty_edits_df = create_df(spark, DOMAIN_SOURCE_EDITS)
    assert catch_up_dimension(
        mart, stale_df, empty_edits_df, categories_df, NOW, [NOW, NOW + DAY]
    ) == (0, 0)
    assert values(mart.read(DOMAIN_DIM)) == latest_rows


def test_domain_gets_new_uid_when_previous_uids_belong_to_renamed_rows(mart):
    source_df, categories_df = prepare_cases(mart, "null list")
    for day in range(3):
        refresh_dimension(mart, source_df, categories_df, NOW + day * DAY)
        txn = mart.begin()
        txn.overwrite(
            DOMAIN_DIM, txn.read(DOMAIN_DIM).replace("null list", f"renamed {day}")
        )
        txn.commit()
    upkeep.repair_uids(mart, source_df)
    assigned_uids = values(mart.read(upkeep.DOMAIN_UIDS), "uid")
    assert len(assigned_uids) == len(set(assigned_uids)) == 4


def test_pruning_archives_retired_rows_once(mart):
    source_df, _ = prepare_cases(
        mart, "unchanged", "category swapped", "disagreement", None
    )
    for _ in range(2):
        upkeep.prune_dimension(mart, source_df.where("domain_name != 'disagreement'"))
    assert values(mart.read(DOMAIN_DIM), "domain_name") == [("unchanged",)]
    archived_rows = values(
        mart.read(upkeep.DIMENSION_ARCHIVE), "domain_name", "outcome"
    )
    assert archived_rows == [
        ("category swapped", "category_gone"),
        ("disagreement", "domain_gone"),
        (None, "no_key"),
    ]


def test_compaction_deduplicates_by_key(mart):
    prepare_cases(mart, "equal changers", None)
    upkeep.compact_dimension(mart)
    assert values(mart.read(DOMAIN_DIM), *COMPARED_COLUMNS) == [old("1", "Old")]


def test_repair_keeps_one_uid_per_domain_and_maps_replaced_uids(mart):
    source_df, _ = prepare_cases(mart, "two stored uids", "stored null uid", None)
    assert upkeep.repair_uids(mart, source_df).updated == 2
    assert get_case_rows(mart, "two stored uids") == [
        old("1", "News"),
        old("2", "Sport"),
    ]
    assert get_case_rows(mart, "stored null uid") == [old("1", "News", uid="minted")]
    assert get_case_rows(mart, None) == [old("1", "News")]
    assert values(mart.read(upkeep.UID_SUCCESSORS)) == [("two stored uids", "v", "u")]
