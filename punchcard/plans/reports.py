"""Attendance reports assembled from the operators.

Every report is the same pipeline under different options (see ``Policy``):

    log -> business day -> period -> roster swipes -> sequence -> pair
        -> schedule -> close lone entries -> accrue live visits -> clip
        -> minutes [-> lunch] -> validity [-> lateness] -> summary / detail

Data crosses the cluster at the sequencing shuffle (by employee, day and
chunk), the per-day aggregation (partial aggregation first), the absentee
anti-join (on distinct employee ids) and the final sort. Dimension lookups are
broadcast after a row-count check: fixed-size ones against their table, the
roster against the employee table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punchcard.functions import timecols as tc
from punchcard.functions.joins import broadcast_if_bounded, fixed_dimension, row_count
from punchcard.model import Policy, Tables
from punchcard.operators import roster as ro
from punchcard.operators import swipes as sw
from punchcard.operators import visits as vi
from punchcard.operators.summary import format_report, summarize_days
from punchcard.sources.storage import cut_lineage, stored

SUMMARY_REPORT_COLUMNS = [
    "employee_id", "employee_name", "position_id", "position_name", "start_on", "event_on", "week_day",
    "enter_at", "exit_at", "enter_at_schedule", "exit_at_schedule", "period_minute", "period_minute_schedule",
    "period_minute_total", "enter_count", "exit_count"]

DETAIL_REPORT_COLUMNS = [
    "employee_id", "event_on", "week_day", "enter_at", "exit_at", "period_minute", "enter_at_schedule",
    "exit_at_schedule", "period_minute_schedule"]

WIDE_DETAIL_COLUMNS = [
    "employee_id", "employee_name", "position_id", "position_name", "start_on", "event_on", "week_day",
    "enter_at_schedule", "exit_at_schedule", "enter_at", "exit_at", "period_minute", "period_minute_schedule"]


def period_swipes(t: Tables, policy: Policy) -> DataFrame:
    """Swipes of known card holders whose business day lies in the period."""
    s = sw.select_period(t.log, policy.period_start, policy.period_end, policy.cutoff, policy.use_stored_date)
    s = sw.assign_work_day(s, policy.cutoff, policy.use_stored_date)
    s = s.where(F.col("employee_id").isNotNull())
    if policy.use_stored_date:
        s = s.where(F.col("event_on").isNotNull())
    return s


PIPELINE_COLUMNS = ["id", "employee_id", "event_at", "employee_turnstile_log_type_id", "work_day",
                    "event_minute", "direction", "work_schedule_id"]


def roster_swipes(t: Tables, policy: Policy, roster: DataFrame) -> DataFrame:
    """Period swipes of roster employees, carrying the employee's schedule id
    and only the columns the pipeline reads.

    A roster too large to broadcast shuffles the log by employee; the rows are
    then dealt out by employee and day, so that one card's history spreads over
    many tasks instead of staying where the join put it."""
    schedules = roster.select("employee_id", "work_schedule_id")
    swipes = period_swipes(t, policy)
    if row_count(t.employee) <= policy.broadcast_rows:
        return swipes.join(F.broadcast(schedules), "employee_id", "inner").select(*PIPELINE_COLUMNS)
    return swipes.join(schedules, "employee_id", "inner").select(*PIPELINE_COLUMNS).repartition("employee_id", "work_day")


def hot_days_possible(t: Tables, policy: Policy) -> bool:
    """Whether some employee-day could exceed ``policy.hot_day_rows`` swipes.

    The log's row count bounds every day's size; on a Parquet table it is read
    from the file footers, so small logs skip the day-count pass entirely.
    """
    return policy.hot_day_rows is not None and row_count(t.log) > policy.hot_day_rows


def sequenced_swipes(t: Tables, policy: Policy, roster: DataFrame, counts: DataFrame | None = None) -> DataFrame:
    possible = counts is not None or hot_days_possible(t, policy)
    return sw.sequence_swipes(roster_swipes(t, policy, roster), policy, counts=counts, hot_possible=possible, mark_busy=policy.lunch)


def swipe_counts(t: Tables, policy: Policy) -> DataFrame | None:
    """Swipes per employee in the period, or None when no day can be hot. They
    feed both the search for hot days and the absentee test, so they are
    materialized once in the checkpoint folder and the log is aggregated once
    for both."""
    if not hot_days_possible(t, policy):
        return None
    return cut_lineage(sw.employee_counts(period_swipes(t, policy)))


def swiped(t: Tables, policy: Policy, roster: DataFrame, counts: DataFrame | None) -> DataFrame:
    """Rows carrying the ``employee_id`` of every roster employee who swiped in
    the period: the swipe counts when they exist, else the period's swipes."""
    if counts is not None:
        return counts
    return roster_swipes(t, policy, roster.select("employee_id", "work_schedule_id")).select("employee_id")


def visit_candidates(t: Tables, policy: Policy, roster: DataFrame, counts: DataFrame | None = None) -> DataFrame:
    """Candidate visits with schedule, lone-entry closing, clipping and minutes,
    before validity filtering (the lunch rule reads this stage)."""
    return measured_visits(t, policy, sequenced_swipes(t, policy, roster, counts))


def measured_visits(t: Tables, policy: Policy, seq: DataFrame) -> DataFrame:
    """``visit_candidates`` from sequenced swipes that carry ``work_schedule_id``."""
    v = vi.pair_visits(seq)
    if policy.trailing_exit_row:
        v = v.unionByName(vi.trailing_exit_rows(seq))
    v = ro.resolve_schedule(v, ro.schedule_hours(t.work_schedule_day_hour), policy,
                            bound=t.work_schedule_day_hour)
    if policy.require_schedule:
        v = v.where(F.col("has_schedule_row"))
    v = (v.withColumn("shown_exit_at", F.col("exit_at"))
         .withColumn("clipped_exit_minute", F.lit(None).cast("int"))
         .withColumn("lone_closed", F.lit(False)))
    if policy.close_lone:
        v = vi.accrue_live_visits(vi.close_lone_entries(v, policy), policy)
    v = vi.visit_minutes(vi.clip_to_schedule(v, policy))
    if policy.lunch:
        # Only days that were split to be sequenced are split again; all others take one pass.
        v = (vi.deduct_lunch(v.where(~F.col("busy")), policy)
             .unionByName(vi.deduct_lunch(v.where("busy"), policy, split=True)))
    return v.drop("busy")


def attendance_visits(t: Tables, policy: Policy, roster: DataFrame | None = None,
                      counts: DataFrame | None = None) -> DataFrame:
    """Valid visits with minutes for the roster employees (open ones with ``keep_open``)."""
    roster = roster if roster is not None else ro.roster_for(t, policy)
    return vi.valid_visits(visit_candidates(t, policy, roster, counts), policy.keep_open)


def attendance_days(t: Tables, policy: Policy, roster: DataFrame | None = None,
                    counts: DataFrame | None = None, visits: DataFrame | None = None) -> DataFrame:
    """Typed per-day summary (``summarize_days``) of roster employees, after lateness."""
    v = visits
    if v is None:
        roster = roster if roster is not None else ro.roster_for(t, policy)
        v = attendance_visits(t, policy, roster.select("employee_id", "work_schedule_id"), counts)
    if policy.is_late is not False and policy.late_scope == "day":
        return summarize_days(v.withColumn("_late", vi.late_mask(policy)), focus="_late")
    if policy.is_late is not False:
        v = v.where(vi.late_mask(policy))
    return summarize_days(v)


def roster_labels(t: Tables, policy: Policy, roster: DataFrame) -> DataFrame:
    """Per roster employee: name, chosen position and its display name, start date."""
    names = ro.localize_positions(t.job_position, t.position_translate, policy.language_id)
    return (roster.join(fixed_dimension(names, t.job_position), "position_id", "left")
            .select("employee_id", "employee_name", "position_id", "position_name", "start_on",
                    "organization_id", "work_schedule_id"))


def _with_labels(rows: DataFrame, labels: DataFrame, t: Tables, policy: Policy) -> DataFrame:
    return rows.join(broadcast_if_bounded(labels, t.employee, policy.broadcast_rows), "employee_id", "inner")


def label_days(days: DataFrame, labels: DataFrame, t: Tables, policy: Policy) -> DataFrame:
    """Typed per-day rows joined to the roster labels."""
    return _with_labels(days, labels, t, policy)


def absentee_rows(labels: DataFrame, swipes: DataFrame) -> DataFrame:
    """One row per roster employee with no swipe in the period (``swipes``
    carries the employee ids that swiped): labels, NULL day, times and
    minutes, counts 0."""
    absent = ro.absent_employees(labels, swipes)
    rows = absent.select(*labels.columns,
                         F.lit(0).cast("long").alias("enter_count"), F.lit(0).cast("long").alias("exit_count"))
    for c, kind in (("work_day", "date"), ("first_enter_at", "timestamp_ntz"), ("last_exit_at", "timestamp_ntz"),
                    ("first_enter_minute_schedule", "int"), ("last_exit_minute_schedule", "int"),
                    ("period_minute", "int"), ("period_minute_schedule", "int"), ("period_minute_total", "int")):
        rows = rows.withColumn(c, F.lit(None).cast(kind))
    return rows


def daily_summary_rows(t: Tables, policy: Policy, include_absent: bool = True, counts: DataFrame | None = None,
                       visits: DataFrame | None = None) -> DataFrame:
    """Typed daily summary with labels, plus absentee rows; unsorted, with
    ``work_day`` and ``organization_id`` kept for derived reports. ``counts`` and
    ``visits`` may pass in the period's ``swipe_counts`` and ``attendance_visits``."""
    roster = ro.roster_for(t, policy)
    labels = roster_labels(t, policy, roster)
    counts = counts if counts is not None else swipe_counts(t, policy)
    days = label_days(attendance_days(t, policy, roster, counts, visits), labels, t, policy)
    if include_absent and policy.is_late is False:
        days = days.unionByName(absentee_rows(labels, swiped(t, policy, roster, counts)))
    return days


def ordered(rows: DataFrame, *order) -> DataFrame:
    """``rows`` globally sorted by ``order``.

    A global sort samples its input before it sorts it, which would run the
    whole pipeline twice; the unsorted rows (far fewer than the swipes) are
    written to the checkpoint folder first, so both passes read them.
    """
    return stored(rows, "report").orderBy(*order)


def summary_text(rows: DataFrame) -> DataFrame:
    """Text columns of the daily summary, and the business day."""
    return format_report(rows).withColumn("start_on", tc.format_date("start_on")).select(*SUMMARY_REPORT_COLUMNS, "work_day")


def render_summary(rows: DataFrame) -> DataFrame:
    """Text columns of the daily summary, ordered by business day, absentees last."""
    return (ordered(summary_text(rows), F.col("work_day").asc_nulls_last(), F.col("employee_id"))
            .select(*SUMMARY_REPORT_COLUMNS))


def daily_attendance(t: Tables, policy: Policy) -> DataFrame:
    """Attendance summary per roster employee and business day, plus one row for
    each roster employee with no swipe in the period (NULL day, counts 0)."""
    return render_summary(daily_summary_rows(t, policy))


def visit_detail(t: Tables, policy: Policy) -> DataFrame:
    """One row per visit of the roster employees, ordered by entry time.

    Open visits show no exit and 0 minutes; a live visit shows no exit but
    counts its minutes up to the report clock.
    """
    v = attendance_visits(t, policy)
    if not policy.keep_open:
        v = v.where(F.col("shown_exit_at").isNotNull())  # a live visit has no exit yet
    v = v.select(
        "employee_id", F.col("work_day").alias("event_on"),
        tc.weekday_name("work_day").alias("week_day"),
        tc.format_clock("enter_at").alias("enter_at"),
        tc.format_clock("shown_exit_at").alias("exit_at"),
        F.coalesce(F.col("period_minute"), F.lit(0)).cast("int").alias("period_minute"),
        tc.format_minutes("clipped_enter_minute").alias("enter_at_schedule"),
        tc.format_minutes("clipped_exit_minute").alias("exit_at_schedule"),
        F.coalesce(F.col("period_minute_schedule"), F.lit(0)).cast("int").alias("period_minute_schedule"),
        F.col("enter_at").alias("_enter"), F.col("exit_at").alias("_exit"))
    return ordered(v, "_enter", "employee_id", F.col("_exit").asc_nulls_last()).drop("_enter", "_exit")


def wide_visit_detail(t: Tables, policy: Policy) -> DataFrame:
    """Per-visit rows with employee and position labels and raw times."""
    roster = ro.roster_for(t, policy)
    labels = roster_labels(t, policy, roster)
    v = attendance_visits(t, policy, roster.select("employee_id", "work_schedule_id"))
    v = v.select("employee_id", "work_day", "enter_at", "exit_at", "clipped_enter_minute",
                 "clipped_exit_minute", "period_minute", "period_minute_schedule")
    rows = _with_labels(v, labels.drop("work_schedule_id"), t, policy).select(
        "employee_id", "employee_name", "position_id", "position_name", "start_on",
        F.col("work_day").alias("event_on"), tc.weekday_name("work_day").alias("week_day"),
        tc.format_minutes("clipped_enter_minute").alias("enter_at_schedule"),
        tc.format_minutes("clipped_exit_minute").alias("exit_at_schedule"),
        tc.format_clock("enter_at").alias("enter_at"), tc.format_clock("exit_at").alias("exit_at"),
        F.col("period_minute").cast("int").alias("period_minute"),
        F.col("period_minute_schedule").cast("int").alias("period_minute_schedule"),
        F.col("enter_at").alias("_enter"), F.col("exit_at").alias("_exit"))
    return ordered(rows, "employee_id", "_enter", F.col("_exit").asc_nulls_last()).drop("_enter", "_exit")


def night_shifts(hours: DataFrame) -> DataFrame:
    """Per schedule, ``nights``: the weekdays whose hours end before they begin,
    each with the second of the day midway between end and begin."""
    midway = (F.col("begin_minute") + F.col("end_minute")) * 30
    return (hours.where(F.col("end_minute") < F.col("begin_minute")).groupBy(F.col("schedule_id").alias("work_schedule_id"))
            .agg(F.map_from_entries(F.collect_list(F.struct("day_number", midway))).alias("nights")))


def attendance_by_shift(t: Tables, policy: Policy) -> DataFrame:
    """Worked minutes of night-shift staff by the date on which the shift starts.

    A shift takes the swipes of 24 hours from midway between the end and the begin
    of its hours; a later shift comes first. Its swipes are paired as those of a
    business day are. A lone entry before the shift's end lasts until then."""
    hours = ro.schedule_hours(t.work_schedule_day_hour)
    roster = ro.roster_for(t, policy).select("employee_id", "work_schedule_id")
    staff = roster.join(fixed_dimension(night_shifts(hours), t.work_schedule_day_hour), "work_schedule_id")
    if row_count(t.employee) <= policy.broadcast_rows:
        staff = F.broadcast(staff)
    today = F.col("event_at").cast("date")
    yesterday = F.date_sub(today, 1)
    second = F.hour("event_at") * 3600 + F.minute("event_at") * 60 + F.second("event_at")
    shift = (F.when(second >= F.try_element_at("nights", tc.iso_weekday(today)), today)
             .when(second < F.try_element_at("nights", tc.iso_weekday(yesterday)), yesterday))
    s = (sw.assign_work_day(t.log, policy.cutoff).join(staff, "employee_id").withColumn("work_day", shift)
         .where(F.col("work_day").isNotNull()).select(*PIPELINE_COLUMNS).repartition("employee_id", "work_day"))
    v = vi.pair_visits(sw.sequence_swipes(s, policy, hot_possible=hot_days_possible(t, policy)))
    v = ro.resolve_schedule(v, hours, policy, bound=t.work_schedule_day_hour)
    begin, end = tc.day_at_minute("work_day", F.col("begin_minute")), tc.day_at_minute("work_day", F.col("end_minute") + 1440)
    v = v.withColumn("exit_at", F.when(F.col("lone") & (F.col("enter_at") < end), end).otherwise(F.col("exit_at")))
    inside = F.greatest(F.lit(0), tc.minutes_between(F.greatest("enter_at", begin), F.least("exit_at", end)))
    return (vi.valid_visits(v).groupBy("work_schedule_id", "employee_id", F.col("work_day").alias("shift_on"))
            .agg(F.min("enter_at").alias("first_enter_at"), F.max("exit_at").alias("last_exit_at"),
                 F.sum(tc.minutes_between("enter_at", "exit_at")).cast("int").alias("period_minute"),
                 F.sum(inside).cast("int").alias("period_minute_schedule")))


def day_mismatch_audit(log: DataFrame, cutoff: int) -> DataFrame:
    """Swipes whose stored date is not their business day, with the shifted time.
    Copies of a row are equal, so they are dropped after the test."""
    shifted = tc.shift_minutes("event_at", -cutoff)
    return (sw.distinct_ids(log.where(F.col("event_on").isNotNull() & (F.col("event_on") != shifted.cast("date"))))
            .select(*sw.LOG_COLUMNS, shifted.alias("shifted_at")))
