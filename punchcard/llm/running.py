"""Running totals over groups of any size.

A window over one large group would put it into one task. Here every group is
cut into slices along its order; the slices' totals are summed first, and each
row adds the total of the slices before its own to its running total within it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_totals(df: DataFrame, group: str, part: str, order: list[Column], sums: dict[str, str]) -> DataFrame:
    """Add to each row, for every entry ``new: old`` of ``sums``, the total of
    column ``old`` over the rows of its ``group`` that come before it.

    ``part`` is a column whose values rise along ``order`` within a group and
    hold a bounded number of rows each; ``group`` and ``part`` are never null."""
    slices = df.groupBy(group, part).agg(*(F.sum(old).alias(f"_{new}") for new, old in sums.items()))
    before = Window.partitionBy(group).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    starts = slices.select(group, part, *(F.coalesce(F.sum(f"_{new}").over(before), F.lit(0)).alias(f"_{new}") for new in sums))
    inside = Window.partitionBy(group, part).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    out = df.join(starts, [group, part])
    return out.withColumns({new: F.col(f"_{new}") + F.coalesce(F.sum(old).over(inside), F.lit(0))
                            for new, old in sums.items()}).drop(*(f"_{new}" for new in sums))
