"""Small synthetic datasets for testing edge cases.

Values are sampled from short lists, so duplicate keys and ties are common. Every nullable column contains nulls,
some rows are duplicated, and the data is skewed: one domain accounts for about a third of each table.
"""

import random
from datetime import UTC, date, datetime, time, timedelta
from decimal import Decimal

from bidloom.tables import (
    BID_DAILY,
    BID_EXPORT_LINES,
    BID_MEASURES,
    CATEGORY_ATTRIBUTES,
    CPR_DAILY,
    CPR_MEASURES,
    DEVICE_TYPE_DIM,
    DOMAIN_DIM,
    DOMAIN_REGISTRY,
    DOMAIN_SOURCE,
    DOMAIN_SOURCE_EDITS,
    METACATEGORY_DIM,
    TIERS,
    Table,
    is_money,
)

REGISTERED = [
    "hot.example",
    "a.example",
    "b.example",
    "ab.example",
    "ü.example",
    "😀.example",
    "￿.example",
    "",
]
DOMAIN_VARIANTS = [
    "A.example",
    " https://www.b.example./x",
    "aab.example",
    "ba.example",
    "x",
    ".example",
    "hot.example\n",
]
DOMAINS = ["hot.example"] * 7 + REGISTERED + DOMAIN_VARIANTS
CATEGORY_UIDS = [0, 1, 2, 3, 7, -5, 2**53 + 1]
TOKENS = [
    *map(str, CATEGORY_UIDS * 2),
    "",
    " 1",
    "2\t",
    " 3　",
    "07",
    "7.0",
    "7.00",
    "n/a",
    "9" * 40,
]
DAYS = (
    [date(2025, 3, 24) + timedelta(days=n) for n in range(21)]
    + [date(2025, 4, 7)] * 6
    + [date(1969, 12, 30)]
)
DELAYS = [timedelta(hours=h) for h in (-3, 25, 26, 27, 30, 54, 700)] + [
    timedelta(hours=30, microseconds=-1)
]
COUNTS = [0, 0, 1, 2, 5, 100, 400, 3000, -1]
AMOUNTS = [
    Decimal(text)
    for text in ("0", "0", "0.000001", "0.005", "1.5", "2.25", "-1.5", "310.125")
]
EDIT_TIMES = [
    datetime(2025, 4, day, hour, tzinfo=UTC)
    for day in (1, 7, 8, 9, 12)
    for hour in (0, 6)
]
VALID_LINE_FIELDS = (
    "a.example,2025-04-14,WEB,VIDEO,NA,1,7,1,2,3,4,5,6,7,8,1.5,-0.000001".split(",")
)
EDGE_CASE_FIELDS = [
    *(
        "",
        " 1",
        "+1",
        "1.0",
        "1e3",
        "-",
        "-0",
        "007",
        "١",
        "1\n",
        '"1"',
        "1.",
        ".5",
        "0.1234567",
        "1" * 13,
    ),
    *(str(2**63), str(2**63 - 1), str(-(2**63)), "0" * 30 + "1", "999999999999.999999"),
    *(
        "2025-02-29",
        "2024-02-29",
        "2025-4-7",
        "2025-04-07 ",
        "0000-01-01",
        "1500-03-01",
        "9999-12-31",
    ),
]


def generate_edge_case_rows(seed: int = 1) -> dict[Table, list[dict]]:
    """Generate edge-case rows for every input table."""
    rng = random.Random(seed)

    def sample_value(choices, null_rate=0.06):
        return None if rng.random() < null_rate else rng.choice(choices)

    def make_rows_with_duplicates(count, make_row):
        rows = [make_row() for _ in range(count)]
        return rows + rng.sample(rows, count // 8)

    def make_string_fields(columns):
        return {name: sample_value(["A"] * 8 + ["a", ""], 0.2) for name in columns}

    def make_source_row(domains):
        category_csv = ",".join(rng.choices(TOKENS, k=rng.randint(1, 4)))
        return {
            "domain_name": sample_value(domains),
            "metacategory": sample_value([category_csv]),
            **make_string_fields(TIERS),
        }

    def make_dimension_row():
        timestamps = {
            name: sample_value(EDIT_TIMES[:3], 0.2)
            for name in ("created_at", "last_modified_at")
        }
        keys = {
            "domain_name": sample_value(DOMAINS[:14] + long_tail_domains[10:]),
            "metacategory_id": sample_value(["", "1", "2", "7", "gone"]),
        }
        return {
            **keys,
            **make_string_fields(CATEGORY_ATTRIBUTES + TIERS),
            **timestamps,
            "uid": sample_value(["u", "u", "v"], 0.3),
        }

    def make_edit_row():
        changed_at = rng.choice(EDIT_TIMES)
        arrived_at = changed_at + timedelta(days=rng.choice([0, 1, 3]))
        return {
            "edit_id": next(edit_ids),
            **make_source_row(DOMAINS),
            "changed_at": changed_at,
            "arrived_at": arrived_at,
        }

    def make_group_key():
        return {
            "domain_name": sample_value(DOMAINS),
            "report_day": sample_value(DAYS),
            "channel": sample_value(["WEB", "WEB", "web"]),
            "media_subtype": sample_value(["VIDEO", "VIDEO", "BANNER", ""]),
            "country": sample_value(["US", "US", "NA"]),
            "device_type_id": sample_value([1, 2, 3, 4, 99]),
            "publisher_account_id": sample_value([1, 1, 2, 3, -4, 2**62]),
        }

    def make_fact_row(measures):
        keys = rng.choice(group_keys)
        arrived_at = datetime.combine(
            keys["report_day"] or DAYS[0], time(), UTC
        ) + rng.choice(DELAYS)
        measure_values = {
            name: sample_value(AMOUNTS if is_money(name) else COUNTS, 0.15)
            for name in measures
        }
        extra_dimensions = {
            "video_placement": sample_value([0, 1], 0.4),
            "is_direct": sample_value([True, False]),
        }
        return {**keys, **extra_dimensions, **measure_values, "arrived_at": arrived_at}

    def make_registry_row():
        names = {
            "domain_name": sample_value(REGISTERED * 2 + long_tail_domains),
            "app_name": sample_value(["one", "two"], 0.4),
        }
        return {
            **names,
            "id": sample_value(range(45)),
            "source_table": sample_value(["sites", "apps"]),
        }

    long_tail_domains = [f"site{n}.example" for n in range(40)]
    edit_ids = iter(rng.sample(range(1000), 1000))
    group_keys = [make_group_key() for _ in range(500)]
    lines = [
        ",".join(VALID_LINE_FIELDS[:i] + [field] + VALID_LINE_FIELDS[i + 1 :])
        for i in (0, 1, 6, 16)
        for field in EDGE_CASE_FIELDS
    ]
    lines += [
        "",
        " ",
        "," * 16,
        "," * 17,
        "domain_name,report_day,channel",
        "domain_name,report_day",
        lines[0],
    ]
    device_types = [
        (1, "Phone"),
        (2, "Phone"),
        (2, "Phone"),
        (3, "TV"),
        (3, "Stick"),
        (3, None),
        (4, None),
        (None, "?"),
    ]
    return {
        DOMAIN_SOURCE: make_rows_with_duplicates(
            400,
            lambda: make_source_row(
                ["hot.example"] * 200 + DOMAINS + long_tail_domains[:30]
            ),
        ),
        METACATEGORY_DIM: make_rows_with_duplicates(
            12,
            lambda: {
                "uid": sample_value(CATEGORY_UIDS),
                **make_string_fields(CATEGORY_ATTRIBUTES),
            },
        ),
        DOMAIN_DIM: make_rows_with_duplicates(200, make_dimension_row),
        DOMAIN_SOURCE_EDITS: make_rows_with_duplicates(80, make_edit_row),
        DOMAIN_REGISTRY: make_rows_with_duplicates(90, make_registry_row),
        DEVICE_TYPE_DIM: [
            {"id": type_id, "type_name": name} for type_id, name in device_types
        ],
        CPR_DAILY: make_rows_with_duplicates(700, lambda: make_fact_row(CPR_MEASURES)),
        BID_DAILY: make_rows_with_duplicates(700, lambda: make_fact_row(BID_MEASURES)),
        BID_EXPORT_LINES: [
            {"line_id": line_id, "file_name": f"{line_id % 2}.csv", "raw_line": line}
            for line_id, line in enumerate(lines)
        ],
    }
