"""Swipe-level operators: business day, period, de-duplication and sequencing.

A *swipe* is one log row. Its business day (``work_day``) is the calendar date
of ``event_at`` minus the cutoff, and visits are built from ``event_minute``,
the swipe time cut to the minute. ``direction`` copies the log type:
1 is IN, 2 is OUT, anything else (or NULL) is neither.

Sequencing numbers the swipes of each employee-day in time order. Each
employee-day is one window partition, except for *hot* days (a shared card
that fires all day long): those are split into time chunks and the few values
that cross a chunk boundary are carried over from a small per-chunk summary,
so no task has to hold a whole hot day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from punchcard.functions import timecols as tc
from punchcard.model import Policy
from punchcard.sources.storage import cut_lineage

DAY = ["employee_id", "work_day"]
CHUNK = "_chunk"
PART = DAY + [CHUNK]

LOG_COLUMNS = ["id", "employee_id", "event_at", "event_on", "employee_turnstile_log_type_id", "loaded_at"]


def distinct_ids(log: DataFrame) -> DataFrame:
    """One row per log id (a re-sent export repeats whole rows)."""
    return log.dropDuplicates(["id"])


def assign_work_day(log: DataFrame, cutoff: int, use_stored_date: bool = False) -> DataFrame:
    """Add ``work_day``, ``week_day``, ``event_minute`` and ``direction`` to log rows.

    With ``use_stored_date`` the gate's stored ``event_on`` is the day instead.
    """
    work_day = F.col("event_on") if use_stored_date else tc.business_day("event_at", cutoff)
    return (log
            .withColumn("work_day", work_day)
            .withColumn("week_day", tc.weekday_name("work_day"))
            .withColumn("event_minute", tc.truncate_to_minute("event_at"))
            .withColumn("direction", F.col("employee_turnstile_log_type_id")))


def period_bounds(start: dt.date, end: dt.date, cutoff: int) -> tuple[dt.datetime, dt.datetime]:
    """Half-open ``event_at`` range of the business days ``start`` to ``end``."""
    shift = dt.timedelta(minutes=cutoff)
    lo = dt.datetime.combine(start, dt.time()) + shift
    hi = dt.datetime.combine(end + dt.timedelta(days=1), dt.time()) + shift
    return lo, hi


def select_period(rows: DataFrame, start: dt.date | None, end: dt.date | None, cutoff: int,
                  use_stored_date: bool = False) -> DataFrame:
    """Keep rows whose business day lies in ``[start, end]``.

    The test is written on the raw ``event_at`` (or ``event_on``) so that it
    reaches the Parquet scan as a pushed range filter.
    """
    if start is None and end is None:
        return rows
    if use_stored_date:
        cond = F.lit(True)
        if start is not None:
            cond = cond & (F.col("event_on") >= tc.date_literal(start))
        if end is not None:
            cond = cond & (F.col("event_on") <= tc.date_literal(end))
        return rows.where(cond)
    lo, hi = period_bounds(start or dt.date(1, 1, 1), end or dt.date(9998, 12, 30), cutoff)
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col("event_at") >= tc.ntz_literal(lo))
    if end is not None:
        cond = cond & (F.col("event_at") < tc.ntz_literal(hi))
    return rows.where(cond)


def dedupe_swipes(swipes: DataFrame) -> DataFrame:
    """One swipe per employee, minute and type: the earliest, ties to the smallest id.

    Gate double-fires land in the same minute under new ids. NULL types form
    one group.
    """
    keys = ["employee_id", "event_minute", "employee_turnstile_log_type_id"]
    if "event_minute" not in swipes.columns:
        swipes = swipes.withColumn("event_minute", tc.truncate_to_minute("event_at"))
    others = [c for c in swipes.columns if c not in keys]
    picked = F.min(F.struct(F.col("event_at").alias("_o1"), F.col("id").alias("_o2"),
                            *[F.col(c) for c in others]))
    return (swipes.groupBy(*keys).agg(picked.alias("_pick"))
            .select(*keys, *[F.col(f"_pick.{c}").alias(c) for c in others])
            .select(*swipes.columns))


def employee_counts(swipes: DataFrame) -> DataFrame:
    """Swipes per employee: far fewer rows than days, and no day has more."""
    return swipes.groupBy("employee_id").agg(F.count(F.lit(1)).alias("_rows"))


def day_counts(swipes: DataFrame) -> DataFrame:
    """Swipes per employee-day (map-side combined, so a hot day costs one row
    per task before the shuffle)."""
    return swipes.groupBy(*DAY).agg(F.count(F.lit(1)).alias("_rows"))


def _hot_days(counts: DataFrame, policy: Policy) -> DataFrame:
    """Employee-days with more than ``hot_day_rows`` swipes and their chunk width.
    """
    limit = policy.hot_day_rows
    width = F.greatest(F.lit(1), F.floor(F.lit(1440 * limit) / F.col("_rows"))).cast("int")
    return (counts.where(F.col("_rows") > limit)
            .select(*DAY, width.alias("_chunk_minutes")))


def _with_chunks(swipes: DataFrame, hot: DataFrame) -> DataFrame:
    """The swipes of the hot days, with their time chunk."""
    offset = tc.minutes_between(F.col("work_day").cast("timestamp_ntz"), F.col("event_minute"))
    return (swipes.join(hot, DAY)
            .withColumn(CHUNK, F.floor(offset / F.col("_chunk_minutes")).cast("int"))
            .drop("_chunk_minutes"))


def lead_ignoring_nulls(value_sql: str, order_sql: str, partition: list[str]) -> Column:
    """The next value that is not NULL in the partition's order."""
    return F.expr(f"lead({value_sql}, 1) IGNORE NULLS OVER "
                  f"(PARTITION BY {', '.join(partition)} ORDER BY {order_sql})")


def _chunk_carry(rows: DataFrame) -> DataFrame:
    """Per hot chunk: swipes before it, the day's size, and neighbours across its edges."""
    is_in = F.col("direction") == 1
    is_out = F.col("direction") == 2
    first = F.min(F.struct("event_at", "id", "event_minute", "direction")).alias("_first")
    last_out = F.max(F.when(is_out, F.struct("event_at", "id", "event_minute"))).alias("_last_out")
    summary = (rows.groupBy(*PART)
               .agg(F.count(F.lit(1)).alias("_n"), first,
                    F.min(F.when(is_in, F.col("event_minute"))).alias("_first_in"), last_out))
    cw = Window.partitionBy(*DAY).orderBy(CHUNK)
    before = cw.rowsBetween(Window.unboundedPreceding, -1)
    step = summary.select(
        *PART, "_n", "_first_in",
        F.col("_first.event_minute").alias("_chunk_first_minute"),
        F.col("_first.direction").alias("_chunk_first_direction"),
        (F.row_number().over(cw) == 1).alias("_first_chunk"),
        # The chunk's latest OUT other than its own first swipe.
        F.when(F.struct(F.col("_last_out.event_at"), F.col("_last_out.id"))
               != F.struct(F.col("_first.event_at"), F.col("_first.id")),
               F.col("_last_out.event_minute")).alias("_last_out_tail"),
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"),
        F.sum("_n").over(Window.partitionBy(*DAY)).alias("_day_count"),
        F.lead("_first.event_minute").over(cw).alias("_next_chunk_minute"),
        F.lead("_first.direction").over(cw).alias("_next_chunk_direction"),
        F.lead("_n").over(cw).isNotNull().alias("_has_next_chunk"),
        lead_ignoring_nulls("_first_in", CHUNK, DAY).alias("_next_chunk_in"),
    )
    # The day's first swipe never counts as an earlier OUT (it cannot close a visit).
    out_eff = F.coalesce(F.col("_last_out_tail"),
                         F.when(~F.col("_first_chunk") & (F.col("_chunk_first_direction") == 2),
                                F.col("_chunk_first_minute")))
    return step.select(
        *PART, "_before", "_day_count", "_first_chunk", "_chunk_first_minute", "_chunk_first_direction",
        "_next_chunk_minute", "_next_chunk_direction", "_has_next_chunk", "_next_chunk_in",
        F.last(out_eff, ignorenulls=True).over(before).alias("_carry_out"))


def sequence_swipes(swipes: DataFrame, policy: Policy, dedupe_ids: bool = True,
                    counts: DataFrame | None = None, hot_possible: bool = True, mark_busy: bool = False) -> DataFrame:
    """Number each employee-day's swipes in time order and find their neighbours.

    Input: swipes with ``employee_id``, ``work_day``, ``id``, ``event_at``,
    ``event_minute``, ``direction``. Adds ``seq`` (1..n by ``event_at`` then
    ``id``), ``day_count`` (n, all types), ``has_next``, ``next_direction``,
    ``next_minute`` (swipe i+1), ``next_in_minute`` (the first IN after i) and
    ``prev_out_minute`` (the latest OUT among positions 2..i); with ``mark_busy``
    also ``busy``, whether the day was split.

    ``dedupe_ids`` drops repeated log ids after the shuffle, where copies of a
    row always meet (they sort next to each other, so a ``lag`` finds them);
    ``policy.dedupe`` also drops same-minute double swipes. ``counts`` may pass
    in the ``employee_counts`` of these or more swipes, so that other steps can
    share that aggregation.

    ``hot_possible=False`` states that no day can exceed ``policy.hot_day_rows``
    (for example because the whole log is smaller), which skips the check.
    Days are counted only for employees with more swipes than that in all.
    Only days with more than ``policy.hot_day_rows`` swipes are split into time
    chunks and materialized; all others take one shuffle and one sorted pass of
    window functions.
    """
    if policy.hot_day_rows is not None and hot_possible:
        some = _of_busy_employees(swipes, counts, policy)
        hot, n = (None, 0) if some is None else _few(_hot_days(day_counts(some), policy), policy)
        if n:
            out = (_sequenced(swipes.join(hot, DAY, "left_anti").select(*swipes.columns), policy, dedupe_ids, None)
                   .unionByName(_sequenced(swipes, policy, dedupe_ids, hot)))
            return out if mark_busy else out.drop("busy")
    out = _sequenced(swipes, policy, dedupe_ids, None)
    return out if mark_busy else out.drop("busy")


def _few(rows: DataFrame, policy: Policy) -> tuple[DataFrame, int]:
    """Materialized rows, to be broadcast unless they are many, and their number."""
    rows = cut_lineage(rows)
    n = rows.count()
    return (F.broadcast(rows) if n <= policy.hot_day_broadcast_rows else rows), n


def _of_busy_employees(swipes: DataFrame, counts: DataFrame | None, policy: Policy) -> DataFrame | None:
    """The swipes of the employees who could have a hot day, or None without such employees."""
    counts = counts if counts is not None else employee_counts(swipes)
    busy, n = _few(counts.where(F.col("_rows") > policy.hot_day_rows).select("employee_id"), policy)
    return swipes.join(busy, "employee_id", "left_semi") if n else None


def _sequenced(swipes: DataFrame, policy: Policy, dedupe_ids: bool, hot: DataFrame | None) -> DataFrame:
    """``sequence_swipes`` for the ``hot`` days alone, in time chunks, or for
    all days of ``swipes`` when ``hot`` is None."""
    if hot is None:
        # One window partition per employee-day; the windows' own exchange is
        # the only shuffle.
        part = DAY
        s = swipes
    else:
        part = PART
        s = _with_chunks(swipes, hot).repartition(*PART)
    w = Window.partitionBy(*part).orderBy("event_at", "id")
    if dedupe_ids:
        s = (s.withColumn("_repeat", F.coalesce(F.lag("id").over(w) == F.col("id"), F.lit(False)))
             .where(~F.col("_repeat")).drop("_repeat"))
    if policy.dedupe:
        minute = Window.partitionBy(*part, "event_minute", "employee_turnstile_log_type_id").orderBy("event_at", "id")
        s = (s.withColumn("_in_minute", F.row_number().over(minute))
             .where(F.col("_in_minute") == 1).drop("_in_minute"))

    order_sql = "event_at, id"
    s = s.select(
        "*",
        F.row_number().over(w).alias("_lseq"),
        F.count(F.lit(1)).over(Window.partitionBy(*part)).alias("_lcount"),
        F.lead("direction").over(w).alias("_ldir"),
        F.lead("event_minute").over(w).alias("_lminute"),
        lead_ignoring_nulls("CASE WHEN direction = 1 THEN event_minute END", order_sql, part).alias("_lnext_in"),
    )
    s = s.withColumn("_lprev_out", F.last(
        F.when((F.col("direction") == 2) & (F.col("_lseq") >= 2), F.col("event_minute")), ignorenulls=True)
        .over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))

    if hot is not None:
        # The carry is a self-join of the windowed swipes: materialize them once.
        s = cut_lineage(s)
        s = s.join(_chunk_carry(s), PART, "left")
    else:
        s = s.select("*", *[F.lit(None).alias(c) for c in (
            "_before", "_day_count", "_first_chunk", "_chunk_first_minute", "_chunk_first_direction",
            "_next_chunk_minute", "_next_chunk_direction", "_has_next_chunk", "_next_chunk_in", "_carry_out")])

    chunk_last = F.col("_lseq") == F.col("_lcount")
    carried_first_out = F.when(~F.col("_first_chunk") & (F.col("_chunk_first_direction") == 2),
                               F.col("_chunk_first_minute"))
    out = s.select(
        *[c for c in s.columns if not c.startswith("_")],
        (F.col("_lseq") + F.coalesce(F.col("_before"), F.lit(0))).cast("int").alias("seq"),
        F.coalesce(F.col("_day_count"), F.col("_lcount")).cast("long").alias("day_count"),
        F.when(chunk_last, F.coalesce(F.col("_has_next_chunk"), F.lit(False)))
         .otherwise(F.lit(True)).alias("has_next"),
        F.when(chunk_last, F.col("_next_chunk_direction")).otherwise(F.col("_ldir")).alias("next_direction"),
        F.when(chunk_last, F.col("_next_chunk_minute")).otherwise(F.col("_lminute")).alias("next_minute"),
        F.coalesce(F.col("_lnext_in"), F.col("_next_chunk_in")).alias("next_in_minute"),
        F.coalesce(F.col("_lprev_out"), carried_first_out, F.col("_carry_out")).alias("prev_out_minute"),
        F.lit(hot is not None).alias("busy"),  # a constant, so that a filter on it drops the other days' plan
    )
    return out
