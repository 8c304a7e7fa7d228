"""Analytics derived from the attendance pipeline.

Inputs are the typed frames the reports produce: per-day summary rows
(``reports.daily_summary_rows``), valid visits, sequenced swipes and the
roster. Each function is a DataFrame transformation; none collects data.

Joins to small lookup frames carry no broadcast hint here: adaptive query
execution sees their real size at run time and broadcasts them when small.

Skew: organization 1 holds about a third of the employees and one shared card
a tenth of the swipes. Grouped counts therefore rely on partial (map-side)
aggregation, top-k rankings are computed per salted slice of an organization
before the final pick, and no step builds a cross product or all pairs of a
group.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from punchcard.functions import timecols as tc
from punchcard.operators.roster import live_on
from punchcard.operators.swipes import DAY
from punchcard.sources.storage import cut_lineage, stored

# Slices per organization for the two-stage top-k ranking.
RANK_SLICES = 64
# Visits of one employee that are ordered in one pass.
BUSY_VISITS = 1_000_000


def _null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str) -> DataFrame:
    """Join on ``keys`` treating NULL as a value (a NULL organization is a group)."""
    r = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = reduce(lambda a, b: a & b, [left[k].eqNullSafe(r[f"_r_{k}"]) for k in keys])
    return left.join(r, cond, how).drop(*[f"_r_{k}" for k in keys])


def month_label(d: Column | str) -> Column:
    """Calendar month of a date as 'yyyy-MM'."""
    d = tc.col(d)
    return F.format_string("%04d-%02d", F.year(d), F.month(d))


def iso_week_label(d: Column | str) -> Column:
    """ISO year and week of a date as 'YYYY-Www' (the ISO year is the year of
    the week's Thursday)."""
    d = tc.col(d)
    thursday = F.date_add(d, (F.lit(4) - tc.iso_weekday(d)).cast("int"))
    return F.format_string("%04d-W%02d", F.year(thursday), F.weekofyear(d))


# ------------------------------------------------------------ per-day totals

def monthly_employee_totals(days: DataFrame) -> DataFrame:
    """Per employee and calendar month of the business day: days present and
    summed minutes."""
    return (days.groupBy("employee_id", month_label("work_day").alias("month"))
            .agg(F.count(F.lit(1)).alias("days_present"),
                 F.sum("period_minute").cast("long").alias("period_minute"),
                 F.sum("period_minute_schedule").cast("long").alias("period_minute_schedule")))


def weekly_hours_by_employee(days: DataFrame) -> DataFrame:
    """Per employee and ISO week of the business day: minutes and days present."""
    return (days.groupBy("employee_id", iso_week_label("work_day").alias("iso_week"))
            .agg(F.sum("period_minute").cast("long").alias("minutes"),
                 F.count(F.lit(1)).alias("days")))


def overtime_minutes(days: DataFrame) -> DataFrame:
    """Minutes worked outside (overtime) or missing inside (undertime) the
    schedule window, per employee-day."""
    diff = F.col("period_minute") - F.col("period_minute_schedule")
    return days.select("employee_id", "work_day",
                       F.greatest(diff, F.lit(0)).cast("int").alias("overtime"),
                       F.greatest(-diff, F.lit(0)).cast("int").alias("undertime"))


def early_departure_days(days: DataFrame, hours: DataFrame, office_out: int,
                         end_override: int | None = None) -> DataFrame:
    """Days whose shown last exit lies on the business day's calendar date and
    before that day's end of working hours. ``days`` needs ``work_schedule_id``."""
    h = hours.select(F.col("schedule_id").alias("work_schedule_id"),
                     F.col("day_number").alias("_dn"), F.col("end_minute").alias("_row_end"))
    d = days.where(F.col("last_exit_at").isNotNull()).withColumn("_dn", tc.iso_weekday("work_day"))
    d = d.join(h, ["work_schedule_id", "_dn"], "left")
    end = F.coalesce(*([F.lit(end_override)] if end_override is not None else []), F.col("_row_end"),
                     F.lit(office_out)).cast("int")
    t = tc.minute_of_day("last_exit_at")
    return (d.withColumn("end_minute", end)
            .where((F.col("last_exit_at").cast("date") == F.col("work_day")) & (t < F.col("end_minute")))
            .select("employee_id", "work_day", tc.format_clock("last_exit_at").alias("exit_at"), "end_minute",
                    (F.col("end_minute") - t).cast("int").alias("minutes_early")))


# ------------------------------------------------------------- headcounts

def organization_daily_headcount(days: DataFrame, roster: DataFrame) -> DataFrame:
    """Per organization and business day: present employees, roster size and
    the difference."""
    present = (days.groupBy("organization_id", "work_day")
               .agg(F.count_distinct("employee_id").alias("present")))
    size = roster.groupBy("organization_id").agg(F.count(F.lit(1)).alias("roster_size"))
    out = _null_safe_join(present, size, ["organization_id"], "left")
    return out.select("organization_id", "work_day", "present",
                      F.coalesce(F.col("roster_size"), F.lit(0)).cast("long").alias("roster_size"),
                      (F.coalesce(F.col("roster_size"), F.lit(0)) - F.col("present")).cast("long").alias("absent"))


def approx_daily_headcount(swipes: DataFrame, employees: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct employees swiping per organization and business day
    (HyperLogLog++, relative standard deviation ``rsd``)."""
    e = employees.select(F.col("id").alias("employee_id"), "organization_id")
    return (swipes.join(e, "employee_id", "inner")
            .groupBy("organization_id", "work_day")
            .agg(F.approx_count_distinct("employee_id", rsd).cast("long").alias("approx_employees")))


def approx_minutes_percentiles(days: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of daily worked minutes per
    organization; the rank error is at most 1/``accuracy`` of the rows."""
    p = F.percentile_approx("period_minute", [0.5, 0.9], accuracy)
    return (days.groupBy("organization_id")
            .agg(F.count(F.lit(1)).alias("rows"), p.alias("_p"))
            .select("organization_id", "rows", F.col("_p")[0].cast("int").alias("p50"),
                    F.col("_p")[1].cast("int").alias("p90")))


def hourly_on_site_count(visits: DataFrame, roster: DataFrame) -> DataFrame:
    """Per organization, calendar date and hour, the employees with a valid
    visit overlapping that hour by at least one minute.

    The hours of an employee's date are the bits of one number, to which each
    visit adds its own. So a date takes one row of an employee, not one per hour.
    """
    last = F.greatest("enter_at", tc.shift_minutes("exit_at", -1))
    v = visits.where(F.col("exit_at") > F.col("enter_at")).select("employee_id", "enter_at", last.alias("_last"))
    first_on, last_on = F.col("enter_at").cast("date"), F.col("_last").cast("date")
    v = v.select("employee_id", "enter_at", "_last", F.explode(F.sequence(first_on, last_on)).alias("date"))
    v = v.select("employee_id", "date", F.when(first_on == F.col("date"), F.hour("enter_at")).otherwise(0).alias("_from"),
                 F.when(last_on == F.col("date"), F.hour("_last")).otherwise(23).alias("_to"))
    days = v.groupBy("employee_id", "date").agg(F.expr("bit_or(shiftleft(1, _to + 1) - shiftleft(1, _from))").alias("_hours"))
    counts = F.array(*(F.sum(F.shiftright("_hours", h).bitwiseAND(1)) for h in range(24)))
    return (days.join(roster.select("employee_id", "organization_id"), "employee_id", "inner")
            .groupBy("organization_id", "date").agg(counts.alias("_counts"))
            .select("organization_id", "date", F.posexplode("_counts").alias("hour", "on_site")).where("on_site > 0"))


# ---------------------------------------------------------------- rankings

def late_arrival_ranking(days: DataFrame, threshold: int, top: int = 10) -> DataFrame:
    """Top ``top`` employees per organization by days whose first entry is
    after ``threshold`` (minute of day); ties go to the smaller employee id.

    The ranking runs in two stages: the top ``top`` of each salted slice of an
    organization, then the top ``top`` of those candidates, so a large
    organization is never ranked in one task.
    """
    late = (days.where(tc.minute_of_day("first_enter_at") > F.lit(threshold))
            .groupBy("organization_id", "employee_id").agg(F.count(F.lit(1)).alias("late_days")))
    order = [F.desc("late_days"), F.asc("employee_id")]
    sliced = late.withColumn("_slice", F.pmod(F.xxhash64("employee_id"), F.lit(RANK_SLICES)))
    local = (sliced.withColumn("_r", F.row_number().over(Window.partitionBy("organization_id", "_slice")
                                                          .orderBy(*order)))
             .where(F.col("_r") <= top))
    final = local.withColumn("rank", F.row_number().over(Window.partitionBy("organization_id").orderBy(*order)))
    return final.where(F.col("rank") <= top).select("organization_id", F.col("rank").cast("int"), "employee_id",
                                                    F.col("late_days").cast("long"))


# ----------------------------------------------------------------- absences

def scheduled_workdays(roster: DataFrame, hours: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Every (employee, date) in ``[start, end]`` whose ISO weekday has a row in
    the employee's schedule, on or after the assignment's start.

    The dates of one weekday are generated per (employee, weekday) row with a
    seven-day ``sequence``, so no calendar is cross-joined with the roster.
    """
    days = hours.select(F.col("schedule_id").alias("work_schedule_id"), "day_number").distinct()
    lo = F.greatest(tc.date_literal(start), F.col("start_on"))
    # First date on or after lo with the wanted ISO weekday.
    first = F.date_add(lo, F.pmod(F.col("day_number") - tc.iso_weekday(lo), F.lit(7)).cast("int"))
    r = roster.select("employee_id", "work_schedule_id", "start_on").join(days, "work_schedule_id")
    r = r.where(first <= tc.date_literal(end))
    return r.select("employee_id", F.explode(
        F.sequence(first, tc.date_literal(end), F.expr("INTERVAL 7 DAYS"))).alias("work_day"))


def absence_days(workdays: DataFrame, days: DataFrame) -> DataFrame:
    """Scheduled workdays with no summary row for the employee."""
    present = days.select("employee_id", "work_day")
    return (workdays.join(present, ["employee_id", "work_day"], "left_anti")
            .select("employee_id", "work_day", tc.weekday_name("work_day").alias("week_day")))


def absence_streaks(workdays: DataFrame, days: DataFrame) -> DataFrame:
    """Maximal runs of consecutive scheduled workdays that are all absences.

    Gaps and islands: along each employee's scheduled days, the number of
    days so far minus the number of absences so far is constant inside a run
    of absences. A window per employee holds at most one row per day of the
    period.
    """
    present = days.select("employee_id", "work_day", F.lit(True).alias("_present"))
    w = workdays.join(present, ["employee_id", "work_day"], "left")
    order = Window.partitionBy("employee_id").orderBy("work_day")
    w = (w.withColumn("_absent", F.col("_present").isNull())
         .withColumn("_n", F.row_number().over(order))
         .withColumn("_a", F.sum(F.col("_absent").cast("int")).over(order.rowsBetween(Window.unboundedPreceding, 0))))
    return (w.where(F.col("_absent"))
            .groupBy("employee_id", (F.col("_n") - F.col("_a")).alias("_island"))
            .agg(F.min("work_day").alias("first_day"), F.max("work_day").alias("last_day"),
                 F.count(F.lit(1)).alias("days"))
            .select("employee_id", "first_day", "last_day", "days"))


def position_attendance_summary(days: DataFrame, roster: DataFrame, positions: DataFrame,
                                absentees: DataFrame) -> DataFrame:
    """Per chosen position: roster size, present employee-days, mean worked
    minutes and absent employees."""
    size = roster.groupBy("position_id").agg(F.count(F.lit(1)).alias("employees"))
    present = days.groupBy("position_id").agg(F.count(F.lit(1)).alias("days_present"),
                                              F.avg("period_minute").alias("avg_period_minute"))
    absent = absentees.groupBy("position_id").agg(F.count(F.lit(1)).alias("absent_employees"))
    return (size.join(present, "position_id", "left").join(absent, "position_id", "left")
            .join(positions, "position_id", "left")
            .select("position_id", "position_name", "employees",
                    F.coalesce(F.col("days_present"), F.lit(0)).cast("long").alias("days_present"),
                    F.col("avg_period_minute").cast("double").alias("avg_period_minute"),
                    F.coalesce(F.col("absent_employees"), F.lit(0)).cast("long").alias("absent_employees")))


def attendance_calendar_pivot(days: DataFrame, roster: DataFrame, month_start: dt.date) -> DataFrame:
    """Employee-by-day matrix of worked minutes for one month (columns d01 to
    the month's last day) with the month's total; every roster employee gets
    a row."""
    nxt = (month_start.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    n = (nxt - month_start).days
    labels = [f"d{i:02d}" for i in range(1, n + 1)]
    m = days.where((F.col("work_day") >= tc.date_literal(month_start)) & (F.col("work_day") < tc.date_literal(nxt)))
    grid = (m.withColumn("_d", F.format_string("d%02d", F.dayofmonth("work_day")))
            .groupBy("employee_id").pivot("_d", labels).agg(F.first("period_minute")))
    totals = m.groupBy("employee_id").agg(F.sum("period_minute").cast("long").alias("total"))
    return (roster.select("employee_id").join(grid, "employee_id", "left").join(totals, "employee_id", "left")
            .select("employee_id", *[F.col(c).cast("int").alias(c) for c in labels], "total"))


# ------------------------------------------------------------ visit shapes

def continuous_presence_spans(visits: DataFrame, most: int = BUSY_VISITS) -> DataFrame:
    """Merge each employee's visits that overlap or touch into spans, across
    business days.

    A visit opens a span when it starts after every earlier exit. An employee's
    visits are ordered in one pass; those of a card with more than ``most`` visits
    are ordered within one hour of entry at a time, so they never meet in one task."""
    v = stored(visits.where("employee_id is not null and enter_at is not null").select("employee_id", "enter_at", "exit_at"), "visits")
    busy = cut_lineage(v.groupBy("employee_id").agg(F.count("*").alias("_n")).where(F.col("_n") > most).select("employee_id"))
    if busy.isEmpty():
        v = _span_starts(v)
    else:  # few cards: each has more than ``most`` visits
        v = (_span_starts(v.join(F.broadcast(busy), "employee_id", "left_anti"))
             .unionByName(_busy_span_starts(v.join(F.broadcast(busy), "employee_id", "left_semi"))))
    return (v.groupBy("employee_id", "span_start").agg(F.max("exit_at").alias("span_end"), F.count(F.lit(1)).alias("visits"))
            .withColumn("minutes", tc.minutes_between("span_start", "span_end").cast("long")))


def _span_starts(v: DataFrame) -> DataFrame:
    """The visits with the start of their span."""
    order = Window.partitionBy("employee_id").orderBy("enter_at", "exit_at")
    last_exit = F.max("exit_at").over(order.rowsBetween(Window.unboundedPreceding, -1))
    v = v.withColumn("_opens", F.when(F.coalesce(F.col("enter_at") > last_exit, F.lit(True)), F.col("enter_at")))
    start = F.max("_opens").over(order.rowsBetween(Window.unboundedPreceding, 0))
    return v.select("employee_id", "exit_at", start.alias("span_start"))


def _busy_span_starts(v: DataFrame) -> DataFrame:
    """``_span_starts`` within one hour of entry at a time. The latest exit and the latest
    opening of earlier hours come from a summary with one row per hour."""
    v = cut_lineage(v.withColumn("_hour", tc.truncate_to_hour("enter_at")))
    part = ["employee_id", "_hour"]
    order = Window.partitionBy(*part).orderBy("enter_at", "exit_at")
    earlier = Window.partitionBy("employee_id").orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    exits = v.groupBy(*part).agg(F.max("exit_at").alias("_exit")).select(*part, F.max("_exit").over(earlier).alias("_exit"))
    last_exit = F.greatest("_exit", F.max("exit_at").over(order.rowsBetween(Window.unboundedPreceding, -1)))
    opens = F.when(F.coalesce(F.col("enter_at") > last_exit, F.lit(True)), F.col("enter_at"))
    v = v.join(exits, part).withColumn("_opens", opens).drop("_exit")
    starts = v.groupBy(*part).agg(F.max("_opens").alias("_start")).select(*part, F.max("_start").over(earlier).alias("_start"))
    start = F.coalesce(F.max("_opens").over(order.rowsBetween(Window.unboundedPreceding, 0)), "_start")
    return v.join(starts, part).select("employee_id", "exit_at", start.alias("span_start"))


def shared_persons(roster: DataFrame, employees: DataFrame) -> DataFrame:
    """(employee_id, person_id) of the roster employees whose person has another
    roster employee too; employees without a person never match."""
    e = employees.select(F.col("id").alias("employee_id"), "person_id").where(F.col("person_id").isNotNull()).distinct()
    e = e.join(roster.select("employee_id"), "employee_id", "left_semi")
    several = e.groupBy("person_id").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    return e.join(several, "person_id", "left_semi").select("employee_id", "person_id")


def double_presence_spans(visits: DataFrame, persons: DataFrame) -> DataFrame:
    """Times when visits of two or more employee records of one person are under way.

    Each record's visits are merged first. The number of records present then
    changes at their starts and ends, which are summed per minute, so a person has
    at most one row for each minute of the period. ``persons`` has employee_id and
    person_id."""
    present = continuous_presence_spans(visits.where(F.col("exit_at") > F.col("enter_at")))
    present = cut_lineage(present.join(persons, "employee_id").select("person_id", "employee_id", "span_start", "span_end"))
    ends = F.explode(F.array(F.struct(F.col("span_start").alias("at"), F.lit(1).alias("n")),
                             F.struct(F.col("span_end").alias("at"), F.lit(-1).alias("n"))))
    changes = present.select("person_id", ends.alias("_e")).groupBy("person_id", F.col("_e.at").alias("at")).agg(F.sum("_e.n").alias("n"))
    order = Window.partitionBy("person_id").orderBy("at")
    double = changes.withColumn("double", F.sum("n").over(order) > 1)
    turns = (double.withColumn("_was", F.coalesce(F.lag("double").over(order), F.lit(False)))
             .where(F.col("double") != F.col("_was")))
    spans = (turns.withColumn("end", F.lead("at").over(order)).where("double")
             .select(F.col("person_id").alias("_p"), F.col("at").alias("start"), "end"))
    overlaps = (F.col("person_id") == F.col("_p")) & (F.col("span_start") < F.col("end")) & (F.col("span_end") > F.col("start"))
    return (spans.join(present, overlaps).groupBy("person_id", F.col("start").alias("span_start"), F.col("end").alias("span_end"))
            .agg(F.array_sort(F.collect_set("employee_id")).alias("employee_ids"))
            .select("person_id", "span_start", "span_end", tc.minutes_between("span_start", "span_end").cast("long").alias("minutes"), "employee_ids"))


def night_shift_visits(visits: DataFrame) -> DataFrame:
    """Valid visits whose exit is on a later calendar date than their entry,
    split at the first midnight."""
    midnight = F.date_add(F.col("enter_at").cast("date"), 1).cast("timestamp_ntz")
    before = tc.minutes_between("enter_at", midnight)
    return (visits.where(F.col("exit_at").cast("date") > F.col("enter_at").cast("date"))
            .select("employee_id", "work_day", "enter_at", "exit_at",
                    before.alias("minutes_before_midnight"),
                    (F.col("period_minute") - before).cast("int").alias("minutes_after_midnight")))


def unpaired_swipes(swipes: DataFrame, visits: DataFrame) -> DataFrame:
    """IN and OUT swipes whose minute is neither the entry nor the exit of a
    valid visit of their employee-day; 'double' when an earlier swipe of the
    same employee, minute and type exists, else 'unmatched'."""
    used = (visits.select(*DAY, F.explode(F.array("enter_at", "exit_at")).alias("event_minute"))
            .where(F.col("event_minute").isNotNull()).distinct())
    inout = swipes.where(F.col("direction").isin(1, 2))
    first = Window.partitionBy("employee_id", "event_minute", "direction").orderBy("event_at", "id")
    return (inout.join(used, DAY + ["event_minute"], "left_anti")
            .withColumn("_n", F.row_number().over(first))
            .select("id", "employee_id", "work_day", "event_at", F.col("direction").cast("int"),
                    F.when(F.col("_n") > 1, F.lit("double")).otherwise(F.lit("unmatched")).alias("reason")))


def lone_entry_outcomes(lone: DataFrame, as_of: dt.datetime, office_out: int) -> DataFrame:
    """How the report closes each lone-IN day (rows after ``close_lone_entries``
    and ``accrue_live_visits``, with ``raw_end_minute``)."""
    today = tc.date_literal(as_of.date())
    t = tc.minute_of_day("enter_at")
    r = F.col("raw_end_minute")
    outcome = (F.when(F.col("work_day") > today, F.lit("future"))
               .when(F.col("work_day") == today, F.lit("live"))
               .when(t < r, F.lit("schedule_end"))
               .when((r < t) & (t < F.lit(office_out)), F.lit("office_close"))
               .otherwise(F.lit("dropped")))
    return lone.select("employee_id", "work_day", "enter_at", "exit_at", outcome.alias("outcome"))


# --------------------------------------------------------- reconciliations

def detail_summary_reconciliation(summary_days: DataFrame, detail_visits: DataFrame) -> DataFrame:
    """Employee-days where the summary's minutes and the detail's summed minutes
    differ, or only one side has the day."""
    s = summary_days.select(*DAY, F.col("period_minute").alias("summary_minutes"))
    d = (detail_visits.groupBy(*DAY)
         .agg(F.sum(F.coalesce(F.col("period_minute"), F.lit(0))).cast("long").alias("detail_minutes")))
    j = s.join(d, DAY, "full_outer")
    return (j.where(~F.col("summary_minutes").cast("long").eqNullSafe(F.col("detail_minutes")))
            .select(*DAY, F.col("summary_minutes").cast("int"), "detail_minutes"))


def double_swipe_report(swipes: DataFrame) -> DataFrame:
    """Per employee-day, swipes (distinct ids) and how many same-minute repeats
    of the same type de-duplication removes; only days with removals.

    The first aggregation is keyed by minute and type, so even a busy card's
    day spreads over many tasks; copies of a log row share their group and are
    counted once."""
    groups = (swipes.groupBy(*DAY, "event_minute", "employee_turnstile_log_type_id")
              .agg(F.count_distinct("id").alias("_n")))
    return (groups.groupBy(*DAY).agg(F.sum("_n").cast("long").alias("swipes"), F.count(F.lit(1)).alias("_groups"))
            .select(*DAY, "swipes", (F.col("swipes") - F.col("_groups")).cast("long").alias("removed"))
            .where(F.col("removed") > 0))


def orphan_card_report(log: DataFrame, employees: DataFrame, cutoff: int) -> DataFrame:
    """Per employee id that is NULL or names no employee: distinct swipes,
    first and last swipe and distinct business days."""
    known = employees.select(F.col("id").alias("employee_id"))
    orphans = log.join(known, "employee_id", "left_anti")
    return (orphans.groupBy("employee_id")
            .agg(F.count_distinct("id").alias("swipes"), F.min("event_at").alias("first_event_at"),
                 F.max("event_at").alias("last_event_at"),
                 F.count_distinct(tc.business_day("event_at", cutoff)).alias("days")))


def unreported_employees(swipes: DataFrame, employees: DataFrame, assignments: DataFrame, reported: DataFrame,
                         on: dt.date) -> DataFrame:
    """Known employees with ``swipes`` in the period but no row in the daily
    summary (``reported``), and the first reason that applies: no assignment, all
    deleted, none started before ``on``, none live on it, or no valid visit."""
    days = swipes.groupBy(*DAY).agg(F.count_distinct("id").alias("_n"), F.max("event_at").alias("_last"))
    seen = (days.groupBy("employee_id")
            .agg(F.sum("_n").alias("swipes"), F.count(F.lit(1)).alias("days"), F.max("_last").alias("last_event_at"))
            .join(employees.select(F.col("id").alias("employee_id")), "employee_id", "left_semi")
            .join(reported.select("employee_id"), "employee_id", "left_anti"))
    kept = F.coalesce(~F.col("is_deleted"), F.lit(False))
    early = F.coalesce(F.col("start_on") < tc.date_literal(on), F.lit(False))
    status = assignments.groupBy("employee_id").agg(
        F.bool_or(kept).alias("_kept"), F.bool_or(kept & early).alias("_started"),
        F.bool_or(F.coalesce(live_on(on), F.lit(False))).alias("_live"))
    reason = (F.when(F.col("_kept").isNull(), "no_assignment").when(~F.col("_kept"), "deleted")
              .when(~F.col("_started"), "not_started").when(~F.col("_live"), "ended").otherwise("no_valid_visit"))
    return seen.join(status, "employee_id", "left").select("employee_id", reason.alias("reason"), "swipes", "days", "last_event_at")


def swipe_pattern_profile(seq: DataFrame, cutoff: int) -> DataFrame:
    """Per business day: employee-days, clean and repaired pairings, lone
    entries, other swipes, swipes before the cutoff and same-minute repeats.
    ``seq`` comes from ``sequence_swipes``."""
    d, nd = F.col("direction"), F.col("next_direction")
    has_next = F.col("has_next")
    repeat = F.row_number().over(Window.partitionBy(*DAY, "event_minute", "employee_turnstile_log_type_id")
                                 .orderBy("event_at", "id")) > 1

    def n(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("long")

    flagged = seq.withColumn("_repeat", repeat)
    return (flagged.groupBy("work_day").agg(
        F.count_distinct("employee_id").alias("employee_days"),
        n((d == 1) & has_next & (nd == 2)).alias("in_out"),
        n((d == 1) & has_next & (nd == 1)).alias("in_in"),
        n((d == 2) & (F.col("seq") >= 2) & has_next & (nd == 2)).alias("out_out"),
        n((F.col("day_count") == 1) & (d == 1)).alias("lone_in"),
        n(~F.coalesce(d.isin(1, 2), F.lit(False))).alias("other"),
        n(tc.minute_of_day("event_at") < F.lit(cutoff)).alias("before_cutoff"),
        n(F.col("_repeat")).alias("same_minute")))


def late_swipe_impact(before: DataFrame, after: DataFrame, late_counts: DataFrame) -> DataFrame:
    """Report rows (keyed by employee and event_on text) that differ between a
    run without late-loaded swipes and one with all swipes."""
    cols = [c for c in before.columns if c not in ("employee_id", "event_on")]
    b = before.select("employee_id", "event_on", F.struct(*cols).alias("_b"))
    a = after.select(F.col("employee_id").alias("_aid"), F.col("event_on").alias("_aon"), F.struct(*cols).alias("_a"))
    j = b.join(a, b["employee_id"].eqNullSafe(a["_aid"]) & b["event_on"].eqNullSafe(a["_aon"]), "full_outer")
    j = j.select(F.coalesce("employee_id", "_aid").alias("employee_id"), F.coalesce("event_on", "_aon").alias("event_on"),
                 "_b", "_a").where(~F.col("_b").eqNullSafe(F.col("_a")))
    lc = late_counts.select(F.col("employee_id").alias("_lid"), F.col("event_on").alias("_lon"), "late_swipes")
    j = j.join(lc, (j["employee_id"] == lc["_lid"]) & (j["event_on"] == lc["_lon"]), "left")
    return j.select("employee_id", "event_on",
                    F.col("_b.period_minute").alias("period_minute_before"),
                    F.col("_a.period_minute").alias("period_minute_after"),
                    F.col("_b.enter_count").alias("enter_count_before"),
                    F.col("_a.enter_count").alias("enter_count_after"),
                    F.coalesce(F.col("late_swipes"), F.lit(0)).cast("long").alias("late_swipes"))


def gate_traffic_profile(log: DataFrame) -> DataFrame:
    """Swipes and distinct card holders per hour of day and swipe type over the
    whole log (repeated log rows counted once), to size gate capacity. Partial
    aggregation keeps the shuffle to one row per (task, hour, type, holder)."""
    return (log.groupBy(F.hour("event_at").cast("int").alias("hour"),
                        F.col("employee_turnstile_log_type_id").cast("int").alias("direction"))
            .agg(F.count_distinct("id").alias("swipes"), F.count_distinct("employee_id").alias("employees")))
