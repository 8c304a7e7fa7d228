"""Join helpers that keep broadcasts bounded."""

from __future__ import annotations

import weakref

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_ROW_COUNTS: "weakref.WeakKeyDictionary[DataFrame, int]" = weakref.WeakKeyDictionary()


def row_count(df: DataFrame) -> int:
    """``df.count()``, computed once per DataFrame object (inputs are
    immutable tables, so the count cannot change while the object lives)."""
    n = _ROW_COUNTS.get(df)
    if n is None:
        n = df.count()
        _ROW_COUNTS[df] = n
    return n


def broadcast_if_bounded(df: DataFrame, bound: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast ``df`` when ``bound``, a table with at least as many rows as
    ``df`` can have, holds at most ``max_rows`` rows.

    Used for per-employee frames, which never exceed the employee table; its
    row count comes from Parquet metadata, so the check reads no column data.
    """
    if row_count(bound) <= max_rows:
        return F.broadcast(df)
    return df


# Row bound for lookup tables that do not grow with the log (positions,
# translations, schedules and their hours).
DIMENSION_ROWS = 1_000_000


def fixed_dimension(df: DataFrame, table: DataFrame, max_rows: int = DIMENSION_ROWS) -> DataFrame:
    """Broadcast a frame derived from the lookup table ``table`` when that
    table has at most ``max_rows`` rows (a footer count, taken once); above
    the bound the join is left to the planner."""
    return broadcast_if_bounded(df, table, max_rows)
