"""Visit operators: pairing, closing lone entries, clipping, validity, minutes,
the lunch rule and lateness.

A *visit* is an (enter, exit) pair of minute-truncated times. Each visit
carries three exits: ``exit_at`` (used for minutes), ``shown_exit_at`` (what
reports print; NULL for a live visit) and ``clipped_exit_minute`` (the exit
moved into working hours, as a minute of the day).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from punchcard.functions import timecols as tc
from punchcard.model import Policy
from punchcard.operators.swipes import DAY, lead_ignoring_nulls

IN, OUT = 1, 2
# What a visit takes over from its swipe, where there is such a column.
CARRIED = ("work_schedule_id", "busy")
# Lunch-rule bucket of visits without an entry: after all others.
NO_ENTRY = 2**31 - 1


def pair_visits(seq: DataFrame) -> DataFrame:
    """Candidate visits from sequenced swipes (``sequence_swipes``).

    For swipe i and its successor i+1 in the same day:

    * IN then OUT: enter i, exit i+1.
    * IN then anything else or nothing: enter i, exit the next IN after i, else open.
    * not IN then OUT: enter the latest OUT among positions 2..i, exit i+1.
    * otherwise no visit.

    So the time between two INs or two OUTs counts as presence. One row per
    swipe with an entry; ``lone`` marks a day whose only swipe is an IN.
    """
    is_in = F.col("direction") == IN
    next_out = F.col("has_next") & (F.col("next_direction") == OUT)
    enter = F.when(is_in, F.col("event_minute")).when(next_out, F.col("prev_out_minute"))
    exit_ = (F.when(is_in & next_out, F.col("next_minute"))
             .when(is_in, F.col("next_in_minute"))
             .when(next_out, F.col("next_minute")))
    keep = [c for c in CARRIED if c in seq.columns]
    return (seq.select("employee_id", "work_day", "seq", *keep,
                       enter.alias("enter_at"), exit_.alias("exit_at"),
                       ((F.col("day_count") == 1) & is_in).alias("lone"))
            .where(F.col("enter_at").isNotNull()))


def _as_of_date(policy: Policy):
    return tc.date_literal(policy.as_of.date()) if policy.as_of is not None else None


def close_lone_entries(visits: DataFrame, policy: Policy) -> DataFrame:
    """Close a past day's lone IN at ``e``, using the weekday's own end ``r``.

    If ``tod(e) < r`` the exit is the calendar date of ``e`` at ``r``; if
    ``r < tod(e) < office_out`` it is that date at office close; otherwise
    the exit is ``e`` itself, a zero-length visit that validity drops. The
    clipped exit is ``r``, office close or ``tod(e)`` and is not clipped again.
    Days on or after the report clock's date are left to ``accrue_live_visits``.
    Needs ``resolve_schedule`` columns.
    """
    t = tc.minute_of_day("enter_at")
    r = F.col("raw_end_minute")
    day = F.col("enter_at").cast("date")
    today = _as_of_date(policy)
    past = F.lit(True) if today is None else (F.col("work_day") < today)
    lone = F.col("lone") & past
    exit_ = (F.when(t < r, tc.day_at_minute(day, r))
             .when((r < t) & (t < F.lit(policy.office_out)), tc.day_at_minute(day, policy.office_out))
             .otherwise(F.col("enter_at")))
    clipped = (F.when(t < r, r).when((r < t) & (t < F.lit(policy.office_out)), F.lit(policy.office_out))
               .otherwise(t))
    v = visits if "clipped_exit_minute" in visits.columns else visits.withColumn("clipped_exit_minute", F.lit(None).cast("int"))
    v = v if "shown_exit_at" in v.columns else v.withColumn("shown_exit_at", F.col("exit_at"))
    v = v if "lone_closed" in v.columns else v.withColumn("lone_closed", F.lit(False))
    return (v.withColumn("exit_at", F.when(lone, exit_).otherwise(F.col("exit_at")))
            .withColumn("shown_exit_at", F.when(lone, exit_).otherwise(F.col("shown_exit_at")))
            .withColumn("clipped_exit_minute", F.when(lone, clipped.cast("int")).otherwise(F.col("clipped_exit_minute")))
            .withColumn("lone_closed", F.col("lone_closed") | lone))


def accrue_live_visits(visits: DataFrame, policy: Policy) -> DataFrame:
    """Count a lone IN on the report clock's date up to the clock.

    The exit used for minutes is ``as_of``; the shown exit stays NULL and the
    clipped exit is ``tod(as_of)``. Later days stay open.
    """
    v = visits if "clipped_exit_minute" in visits.columns else visits.withColumn("clipped_exit_minute", F.lit(None).cast("int"))
    v = v if "shown_exit_at" in v.columns else v.withColumn("shown_exit_at", F.col("exit_at"))
    v = v if "lone_closed" in v.columns else v.withColumn("lone_closed", F.lit(False))
    if policy.as_of is None:
        return v
    clock = tc.ntz_literal(policy.as_of)
    live = F.col("lone") & (F.col("work_day") == _as_of_date(policy))
    return (v.withColumn("exit_at", F.when(live, clock).otherwise(F.col("exit_at")))
            .withColumn("shown_exit_at", F.when(live, F.lit(None).cast("timestamp_ntz")).otherwise(F.col("shown_exit_at")))
            .withColumn("clipped_exit_minute",
                        F.when(live, F.lit(policy.as_of.hour * 60 + policy.as_of.minute))
                        .otherwise(F.col("clipped_exit_minute")).cast("int"))
            .withColumn("lone_closed", F.col("lone_closed") | live))


def clip_to_schedule(visits: DataFrame, policy: Policy) -> DataFrame:
    """Move entry and exit into working hours, comparing minutes of the day.

    ``clipped_enter = min(max(tod(enter), begin), end)``. With ``x = tod(exit)``,
    the clipped exit is ``end`` if ``x >= end`` or (night rule) ``x <= cutoff``;
    else ``begin`` if ``x <= begin`` (early-exit rule); else ``x``. NULL in
    gives NULL out; exits set by lone-entry closing are kept.
    """
    b, e = F.col("begin_minute"), F.col("end_minute")
    t = tc.minute_of_day("enter_at")
    x = tc.minute_of_day("exit_at")
    enter = F.when(t.isNotNull(), F.least(F.greatest(t, b), e))
    hi = x >= e
    if policy.night_exit_to_end:
        hi = hi | (x <= F.lit(policy.cutoff))
    exit_ = F.when(x.isNull(), F.lit(None)).when(hi, e)
    if policy.raise_early_exit:
        exit_ = exit_.when(x <= b, b)
    exit_ = exit_.otherwise(x)
    v = visits if "lone_closed" in visits.columns else visits.withColumn("lone_closed", F.lit(False))
    v = v if "shown_exit_at" in v.columns else v.withColumn("shown_exit_at", F.col("exit_at"))
    v = v if "clipped_exit_minute" in v.columns else v.withColumn("clipped_exit_minute", F.lit(None).cast("int"))
    return (v.withColumn("clipped_enter_minute", enter.cast("int"))
            .withColumn("clipped_exit_minute",
                        F.when(F.col("lone_closed"), F.col("clipped_exit_minute")).otherwise(exit_).cast("int")))


def valid_visits(visits: DataFrame, keep_open: bool = False) -> DataFrame:
    """Keep visits with an entry and a different exit; ``keep_open`` also keeps
    visits with no exit."""
    # The exit is referenced once: filters are pushed below the projections
    # that compute it, and each use would repeat its whole expression.
    # A NULL exit makes the comparison NULL, which keep_open decides.
    cond = F.col("enter_at").isNotNull() & F.coalesce(F.col("exit_at") != F.col("enter_at"), F.lit(keep_open))
    return visits.where(cond)


def visit_minutes(visits: DataFrame) -> DataFrame:
    """Actual minutes (enter to exit) and in-schedule minutes (clipped exit
    minus clipped entry); NULL for an open visit."""
    return (visits.withColumn("period_minute", tc.minutes_between("enter_at", "exit_at"))
            .withColumn("period_minute_schedule",
                        (F.col("clipped_exit_minute") - F.col("clipped_enter_minute")).cast("int")))


def deduct_lunch(candidates: DataFrame, policy: Policy, split: bool = False) -> DataFrame:
    """Charge the unused part of a lunch break to the visit before it.

    Over each employee-day's distinct candidate visits ordered by entry (NULLs
    last), then exit: when a visit exits at or before ``lunch_latest_exit``,
    the next one enters at or after ``lunch_earliest_return`` and the gap is 0
    to ``lunch_minutes`` minutes, the first visit's ``period_minute`` loses
    ``lunch_minutes - gap``. An open next visit counts as a return. Adds
    ``lunch_charge`` and adjusts ``period_minute`` (run after ``visit_minutes``).

    One ordered pass finds the next distinct visit: rows that repeat the one
    before them are skipped. With ``split`` that pass runs within buckets of
    ``lunch_bucket_minutes`` of entry time, and the next visit after a bucket's
    last one is the earliest entry of the next non-empty bucket, taken from a
    small per-bucket summary; so a busy card's day is not ordered in one task.
    """
    part, rows = DAY, candidates
    if split:
        offset = tc.minutes_between(F.col("work_day").cast("timestamp_ntz"), "enter_at")
        part = DAY + ["_bucket"]
        rows = rows.withColumn("_bucket", F.coalesce(F.floor(offset / policy.lunch_bucket_minutes).cast("int"), F.lit(NO_ENTRY)))
    w = Window.partitionBy(*part).orderBy(F.col("enter_at").asc_nulls_last(), F.col("exit_at").asc_nulls_last())
    visit = F.struct("enter_at", "exit_at")
    follows = (rows.withColumn("_new_enter", F.when(~F.lag(visit).over(w).eqNullSafe(visit), F.col("enter_at")))
               .withColumn("_next_enter", lead_ignoring_nulls("_new_enter", "enter_at NULLS LAST, exit_at NULLS LAST", part)))
    if split:
        firsts = rows.groupBy(*part).agg(F.min("enter_at").alias("_first"))
        following = F.lead("_first").over(Window.partitionBy(*DAY).orderBy("_bucket"))
        follows = (follows.join(firsts.select(*part, following.alias("_next_first")), part)
                   .withColumn("_next_enter", F.coalesce("_next_enter", "_next_first")))
    gap = tc.minutes_between("exit_at", "_next_enter")
    charge = F.when((tc.minute_of_day("exit_at") <= F.lit(policy.lunch_latest_exit))
                    & (tc.minute_of_day("_next_enter") >= F.lit(policy.lunch_earliest_return))
                    & (gap >= 0) & (gap <= F.lit(policy.lunch_minutes)),
                    F.lit(policy.lunch_minutes) - gap)
    return (follows.withColumn("lunch_charge", F.coalesce(charge.cast("int"), F.lit(0)))
            .withColumn("period_minute", (F.col("period_minute") - F.col("lunch_charge")).cast("int"))
            .select(*candidates.columns, "lunch_charge"))


def late_mask(policy: Policy):
    """Column telling whether a visit was entered after the start override."""
    if policy.is_late is None or (policy.is_late and policy.start_override is None):
        return F.lit(False)
    if not policy.is_late:
        return F.lit(True)
    return tc.minute_of_day("enter_at") > F.lit(policy.start_override)


def late_visits(visits: DataFrame, policy: Policy) -> DataFrame:
    """Visits entered after the start override (strict, on the raw entry).

    With the flag off every visit is kept; with the flag on and no override,
    or a NULL flag, none is. ``late_scope='day'`` keeps every visit of a day
    that has a late one.
    """
    m = late_mask(policy)
    if policy.late_scope == "day" and policy.is_late:
        any_late = F.max(m.cast("int")).over(Window.partitionBy(*DAY)) == 1
        return visits.where(any_late)
    return visits.where(m)


def trailing_exit_rows(seq: DataFrame) -> DataFrame:
    """The extra open row some versions print after a day's last exit.

    It appears for each employee-day where every IN is directly followed by an
    OUT and an OUT lies at position 2 or later; it enters at the day's last OUT.
    """
    is_in = F.coalesce(F.col("direction") == IN, F.lit(False))
    is_out = F.coalesce(F.col("direction") == OUT, F.lit(False))
    # A NULL type is neither IN nor OUT, so it never counts as the OUT after an IN.
    followed = ~is_in | (F.col("has_next") & F.coalesce(F.col("next_direction") == OUT, F.lit(False)))
    keep = [c for c in CARRIED if c in seq.columns]
    return (seq.groupBy(*DAY)
            .agg(F.bool_and(followed).alias("_all_followed"),
                 F.max(F.when(is_out & (F.col("seq") >= 2), F.col("event_minute"))).alias("_last_out"),
                 F.max("seq").alias("_max_seq"), *(F.first(c).alias(c) for c in keep))
            .where(F.col("_all_followed") & F.col("_last_out").isNotNull())
            .select(*DAY, (F.col("_max_seq") + 1).cast("int").alias("seq"),
                    *keep,
                    F.col("_last_out").alias("enter_at"), F.lit(None).cast("timestamp_ntz").alias("exit_at"),
                    F.lit(False).alias("lone")))
