"""Cursor-based filtering and ordering for incremental extraction."""

from dataclasses import dataclass
from typing import Any, Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, col, desc_nulls_last, lit
from pyspark.sql.types import DataType

from ordertrail.operators.ranking import number_rows
from ordertrail.schemas import TIMESTAMP


@dataclass(frozen=True)
class Cursor:
    """An extraction window on one field, from `last_value` (inclusive) to `end_value` (exclusive).

    Adjacent windows therefore have no overlaps or gaps. `end_value` is optional, and no filter is
    applied if `last_value` is None. Bounds are Python values or their string representations.

    A forward cursor advances to greater values and a backward cursor to smaller ones. `row_order`
    is relative to that direction: 'asc' follows it, 'desc' reverses it, and None leaves rows
    unordered.
    """

    field: str
    last_value: Any = None
    end_value: Any = None
    direction: Literal["forward", "backward"] = "forward"
    row_order: Literal["asc", "desc"] | None = None
    data_type: DataType = TIMESTAMP

    def __post_init__(self):
        if self.direction not in ("forward", "backward"):
            raise ValueError(
                f"A cursor moves 'forward' or 'backward', not {self.direction!r}"
            )
        if self.row_order not in ("asc", "desc", None):
            raise ValueError(
                f"The row order is 'asc', 'desc' or None, not {self.row_order!r}"
            )

    def literal(self, value: Any) -> Column:
        """Return a literal of the cursor's type, cast from a string to avoid time zone shifts."""
        return lit(str(value)).cast(self.data_type)

    def window(self) -> Column:
        """Return the window's filter condition in a form that supports predicate pushdown."""
        if self.last_value is None:
            return lit(True)
        value = col(self.field)
        is_forward = self.direction == "forward"
        start = self.literal(self.last_value)
        start_condition = value >= start if is_forward else value <= start
        if self.end_value is None:
            return start_condition
        end = self.literal(self.end_value)
        return start_condition & (value < end if is_forward else value > end)

    def sort_order(self) -> Column:
        """Return the sort expression for the cursor field, with nulls last."""
        is_ascending = (self.direction == "forward") == (self.row_order != "desc")
        return (
            asc_nulls_last(self.field) if is_ascending else desc_nulls_last(self.field)
        )


def extract_rows(
    df: DataFrame,
    cursor: Cursor | None = None,
    *,
    where: Column | None = None,
    limit: int | None = None,
    key: tuple[str, ...] = (),
    per: tuple[str, ...] = (),
) -> DataFrame:
    """Return the rows in the cursor's window that also match `where`.

    If a row order or limit is set, add a `row_rank` column, partitioned by the `per` columns and
    ordered by the cursor field, then `key`. The absolute value of `limit` is used; 0 or None means
    no limit.
    """
    if cursor is not None:
        df = df.filter(cursor.window())
    if where is not None:
        df = df.filter(where)
    if not limit and (cursor is None or cursor.row_order is None):
        return df
    order_by = list(key) if cursor is None else [cursor.sort_order(), *key]
    if not order_by:
        raise ValueError(
            "A limit needs a cursor or a key, or it would pick arbitrary rows"
        )
    return number_rows(df, per, order_by, abs(limit) if limit else None)
