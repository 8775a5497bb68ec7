"""Aggregate expressions. All support map-side partial aggregation, which reduces skewed groups before the shuffle."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from bidloom.tables import MONEY_TOTAL, is_money


def as_money(amount: Column) -> Column:
    """Cast an amount to the type used for all published monetary totals."""
    return amount.cast(MONEY_TOTAL)


def or_zero(name: str) -> Column:
    """Replace nulls in the column with zero."""
    return F.expr(f"coalesce({name}, 0) AS {name}")


def total(name: str, expr: str | None = None) -> Column:
    """Sum a SQL expression (default: the column ``name``), aliased as ``name``. Null if all values are null."""
    return _cast_and_alias(f"sum({expr or name})", name)


def total_or_zero(name: str, expr: str | None = None) -> Column:
    """Sum like :func:`total`, treating nulls as zero."""
    return _cast_and_alias(f"coalesce(sum({expr or name}), 0)", name)


def totals(*names: str) -> list[Column]:
    """Return one :func:`total` per measure."""
    return [total(name) for name in names]


def totals_or_zero(*names: str) -> list[Column]:
    """Return one :func:`total_or_zero` per measure."""
    return [total_or_zero(name) for name in names]


def ascending(*names: str) -> list[Column]:
    """Return sort keys for :func:`first_row`: ascending, nulls last."""
    return [key for name in names for key in (F.isnull(name), F.col(name))]


def newest_first(timestamp_col: str) -> list[Column]:
    """Return sort keys for :func:`first_row`: timestamp descending, nulls last."""
    return [F.isnull(timestamp_col), -F.unix_micros(timestamp_col)]


def first_row(*names: str, order: list[Column] | None = None) -> Column:
    """Return the named columns of the group's first row as a struct, ordering by those columns by default."""
    return F.min_by(F.struct(*names), F.struct(*(order or ascending(*names))))


def latest_edit(*names: str) -> Column:
    """Return the named columns of the latest edit as a struct, ordering by ``changed_at``, then ``edit_id``."""
    return F.max_by(F.struct(*names), F.struct("changed_at", "edit_id"))


def _cast_and_alias(sum_expr: str, name: str) -> Column:
    typed_expr = (
        f"CAST({sum_expr} AS {MONEY_TOTAL.simpleString()})"
        if is_money(name)
        else sum_expr
    )
    return F.expr(f"{typed_expr} AS {name}")
