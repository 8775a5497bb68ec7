"""Fingerprints for recovering the paragraph-level diff between two versions of a text.

A fingerprint is an invertible Bloom lookup table (Goodrich and Mitzenmacher, 2011) of the set of a text's paragraph
digests. Each digest is added to one cell in each of three rows, and a cell stores a count, the XOR of its digests and
the XOR of their checksums. Subtracting two tables cancels all common paragraphs. The result is decoded by peeling:
a digest is recovered from a pure cell (one holding a single digest), and removing it can make other cells pure.
Everything is a row-level built-in expression, so no shuffle is needed.

A paragraph is a line containing at least one word, and its digest is ``xxhash64`` of that line. Paragraph order and
duplicates are ignored, and null or empty text has no paragraphs.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidloom.llm.columns import WORD_PATTERN, indexes, let, or_empty

NUM_HASHES = 3
GROWTH_FACTOR = 4
# Enough attempts for the final table to have more cells than any text has bytes.
MAX_ATTEMPTS = 16
# Peeling that has not finished within this many passes fails and triggers a retry with a larger table.
MAX_PEEL_PASSES = 24


def fingerprint(text: Column | str, width: int = 8) -> Column:
    """Serialize a ``3 * width`` cell table as the width, then ``cell:count:digests:checks`` per non-empty cell."""

    def serialize_cell(cell: Column) -> Column:
        return F.concat_ws(
            ":",
            cell["cell"],
            cell["count"],
            F.hex(cell["digests"]),
            F.hex(cell["checks"]),
        )

    return F.concat_ws(
        ",",
        F.lit(str(width)),
        F.transform(
            _build_table(_paragraph_digests(text), F.lit(width).cast("long")),
            serialize_cell,
        ),
    )


def subtract_fingerprints(old: Column, new: Column) -> Column:
    """Compute ``(decoded, width, removed, added)`` from two serialized fingerprints, without the original texts.

    ``removed`` and ``added`` are paragraph digests. They are complete if ``decoded``, which requires the versions to
    differ in fewer than about ``2 * width`` paragraphs. Returns null if either input is null or the widths differ.
    """
    old_width, new_width = (
        F.substring_index(side, ",", 1).cast("long") for side in (old, new)
    )
    return F.when(
        old_width == new_width,
        let(
            old_width,
            lambda width: _peel(
                _subtract_tables(_parse_fingerprint(old), _parse_fingerprint(new)),
                width,
            ),
        ),
    )


def diff_texts(old: Column | str, new: Column | str, width: int = 8) -> Column:
    """Return ``(decoded, width, removed, added, likeness)`` for two texts, retrying with larger tables until decoded.

    ``likeness`` is the Jaccard similarity of the two paragraph sets, or 1 if both are empty.
    """

    def compare(old_digests: Column, new_digests: Column) -> Column:
        def try_decode(acc: Column, table_width: Column) -> Column:
            diff_table = _subtract_tables(
                _build_table(old_digests, table_width),
                _build_table(new_digests, table_width),
            )
            return F.when(acc["decoded"], acc).otherwise(_peel(diff_table, table_width))

        def with_similarity(diff: Column) -> Column:
            intersection_size = F.size(old_digests) - F.size(diff["removed"])
            union_size = F.size(old_digests) + F.size(diff["added"])
            return diff.withField(
                "likeness",
                F.coalesce(F.try_divide(intersection_size, union_size), F.lit(1.0)),
            )

        widths = F.array(
            *(
                F.lit(width * GROWTH_FACTOR**retry).cast("long")
                for retry in range(MAX_ATTEMPTS)
            )
        )
        initial = F.lit(None).cast(
            "struct<decoded: boolean, width: long, removed: array<long>, added: array<long>>"
        )
        return F.aggregate(widths, initial, try_decode, with_similarity)

    return let(
        _paragraph_digests(old),
        lambda old_digests: let(
            _paragraph_digests(new), lambda digests: compare(old_digests, digests)
        ),
    )


def compare_versions(
    versions: DataFrame, text_col: str, other_cols: Sequence[str], width: int = 8
) -> DataFrame:
    """Add ``fingerprint`` for ``text_col``, and ``<col>_fingerprint`` and ``<col>_difference`` for ``other_cols``.

    Existing columns with these names are replaced; other columns and all rows are preserved. Null text is treated as
    empty.
    """
    new_columns = {"fingerprint": fingerprint(text_col, width)}
    for other_col in other_cols:
        new_columns[f"{other_col}_fingerprint"] = fingerprint(other_col, width)
        new_columns[f"{other_col}_difference"] = diff_texts(text_col, other_col, width)
    return versions.withColumns(new_columns)


def _paragraph_digests(text: Column | str) -> Column:
    paragraphs = F.filter(
        F.split(or_empty(text), "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return F.array_distinct(
        F.transform(paragraphs, lambda paragraph: F.xxhash64(paragraph))
    )


def _make_cell(
    cell_id: Column, count: Column, digests: Column, checksums: Column
) -> Column:
    return F.struct(
        cell_id.alias("cell"),
        count.alias("count"),
        digests.alias("digests"),
        checksums.alias("checks"),
    )


def _checksum(digest: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(digest), 16)


def _cell_updates(digest: Column, count: Column, width: Column) -> Column:
    """Return the cell updates that insert (``count`` = 1) or delete (``count`` = -1) a digest."""
    cell_ids = (
        row * width + F.pmod(F.xxhash64(digest, F.lit(row)), width)
        for row in range(NUM_HASHES)
    )
    return F.array(
        *(_make_cell(cell_id, count, digest, _checksum(digest)) for cell_id in cell_ids)
    )


def _build_table(digests: Column, width: Column) -> Column:
    return _sum_by_cell(
        F.flatten(
            F.transform(digests, lambda digest: _cell_updates(digest, F.lit(1), width))
        )
    )


def _subtract_tables(table: Column, other: Column) -> Column:
    negated = F.transform(
        other,
        lambda cell: _make_cell(
            cell["cell"], -cell["count"], cell["digests"], cell["checks"]
        ),
    )
    return _sum_by_cell(F.concat(table, negated))


def _sum_by_cell(entries: Column) -> Column:
    """Aggregate entries by cell and drop empty cells. The table is sparse, so the cost is independent of its width."""

    def merge_entry(acc: Column, entry: Column) -> Column:
        xors = (acc[name].bitwiseXOR(entry[name]) for name in ("digests", "checks"))
        return _make_cell(acc["cell"], acc["count"] + entry["count"], *xors)

    def aggregate_sorted(sorted_entries: Column) -> Column:
        def is_boundary(i: Column) -> Column:
            return ~F.get(sorted_entries, i)["cell"].eqNullSafe(
                F.get(sorted_entries, i - 1)["cell"]
            )

        def sum_groups(offsets: Column) -> Column:
            def sum_group(i: Column) -> Column:
                rest = F.slice(
                    sorted_entries, offsets[i] + 2, offsets[i + 1] - offsets[i] - 1
                )
                return F.aggregate(rest, sorted_entries[offsets[i]], merge_entry)

            return F.transform(indexes(F.size(offsets) - 1), sum_group)

        return let(
            F.filter(F.sequence(F.lit(0), F.size(sorted_entries)), is_boundary),
            sum_groups,
        )

    cells = let(F.sort_array(entries), aggregate_sorted)
    return F.filter(
        cells,
        lambda cell: (cell["count"] != 0)
        | (cell["digests"] != 0)
        | (cell["checks"] != 0),
    )


def _peel(table: Column, width: Column) -> Column:
    """Decode the table by peeling. Each pass extracts and removes the digests of all pure cells."""

    def make_state(
        cells: Column, removed: Column, added: Column, made_progress: bool
    ) -> Column:
        fields = {
            "cells": cells,
            "removed": removed,
            "added": added,
            "moving": F.lit(made_progress),
        }
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    def peel_once(state: Column, _: Column) -> Column:
        def get_pure_digests(count: int) -> Column:
            pure = F.filter(
                state["cells"],
                lambda c: (c["count"] == count)
                & (c["checks"] == _checksum(c["digests"])),
            )
            return F.array_distinct(pure["digests"])

        def invert_updates(digests: Column, count: int) -> Column:
            return F.flatten(
                F.transform(
                    digests, lambda digest: _cell_updates(digest, F.lit(-count), width)
                )
            )

        def remove_digests(removed: Column, added: Column) -> Column:
            cells = _sum_by_cell(
                F.concat(
                    state["cells"],
                    invert_updates(removed, 1),
                    invert_updates(added, -1),
                )
            )
            peeled = make_state(
                cells,
                F.concat(state["removed"], removed),
                F.concat(state["added"], added),
                True,
            )
            unchanged = make_state(
                state["cells"], state["removed"], state["added"], False
            )
            return F.when(F.size(removed) + F.size(added) > 0, peeled).otherwise(
                unchanged
            )

        next_state = let(
            get_pure_digests(1),
            lambda removed: let(
                get_pure_digests(-1), lambda added: remove_digests(removed, added)
            ),
        )
        return F.when(state["moving"], next_state).otherwise(state)

    def finalize(state: Column) -> Column:
        sides = (F.sort_array(state[side]).alias(side) for side in ("removed", "added"))
        return F.struct(
            (F.size(state["cells"]) == 0).alias("decoded"), width.alias("width"), *sides
        )

    empty = F.array().cast("array<long>")
    return F.aggregate(
        indexes(F.lit(MAX_PEEL_PASSES)),
        make_state(table, empty, empty, True),
        peel_once,
        finalize,
    )


def _parse_fingerprint(serialized: Column) -> Column:
    def parse_cell(parts: Column) -> Column:
        digests, checksums = (F.conv(parts[i], 16, -10).cast("long") for i in (2, 3))
        return _make_cell(
            parts[0].cast("long"), parts[1].cast("int"), digests, checksums
        )

    cells = F.filter(F.split(serialized, ","), lambda _, i: i > 0)
    return F.transform(F.transform(cells, lambda cell: F.split(cell, ":")), parse_cell)
