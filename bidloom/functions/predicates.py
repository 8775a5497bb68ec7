"""Predicates shared by the plans. They follow SQL's three-valued logic."""

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


def not_null(*names: str) -> Column:
    """Return true if all named columns are non-null."""
    return F.expr(" AND ".join(f"`{name}` IS NOT NULL" for name in names))


def any_nonzero(*names: str) -> Column:
    """Return true if any named column is neither null nor zero. Negative values count."""
    return F.expr(" OR ".join(f"`{name}` != 0" for name in names))


def on_days(days: Collection[date] | None) -> Column:
    """Match rows on the given report days, or all rows if ``days`` is None."""
    return F.lit(True) if days is None else F.col("report_day").isin(*days)


def differs(
    old: str, new: str, fields: Sequence[str], null_safe: bool = False
) -> Column:
    """Return true if two struct columns differ in any of the given fields.

    A change to or from null counts as a difference only with ``null_safe``.
    """
    comparison = "IS DISTINCT FROM" if null_safe else "!="
    return F.expr(
        " OR ".join(
            f"`{old}`.`{field}` {comparison} `{new}`.`{field}`" for field in fields
        )
    )
