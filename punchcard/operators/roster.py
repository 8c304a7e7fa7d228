"""HR operators: roster, position names, schedules and absentees.

These inputs are dimension-sized. Positions, translations and schedules do not
grow with the log and are broadcast; the roster grows with the workforce and
is broadcast only after a size check.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from punchcard.functions import timecols as tc
from punchcard.functions.joins import fixed_dimension
from punchcard.model import Policy, Tables

ROSTER_COLUMNS = ["employee_id", "organization_id", "employee_name", "assignment_id",
                  "position_id", "work_schedule_id", "start_on"]


def live_on(on: dt.date, test: str = "live"):
    """Predicate for an assignment valid on ``on``: strictly started before it,
    ending after it or open; with ``test='live'`` also not deleted (NULL counts
    as deleted). ``test='any'`` accepts every assignment."""
    if test == "any":
        return F.lit(True)
    d = tc.date_literal(on)
    cond = (F.col("start_on") < d) & (F.col("end_on").isNull() | (F.col("end_on") > d))
    if test == "live":
        cond = cond & (F.col("is_deleted") == F.lit(False))
    return cond


def choose_assignment(assignments: DataFrame, *more_keys: str) -> DataFrame:
    """One assignment per employee (and further keys): latest start, then highest
    position, schedule and id. A max over a struct, so it aggregates map-side."""
    best = F.max(F.struct("start_on", "position_id", "work_schedule_id", F.col("id")))
    return (assignments.groupBy("employee_id", *more_keys).agg(best.alias("_a"))
            .select("employee_id", *more_keys,
                    F.col("_a.id").alias("assignment_id"),
                    F.col("_a.position_id").alias("position_id"),
                    F.col("_a.work_schedule_id").alias("work_schedule_id"),
                    F.col("_a.start_on").alias("start_on")))


def active_roster(t: Tables, on: dt.date, org_id: int | None = None, name: str | None = None,
                  test: str = "live") -> DataFrame:
    """Employees with a valid assignment on ``on`` and the assignment the reports use.

    The employee must exist; ``employee_name`` comes from the person record
    (NULL if there is none). ``name`` keeps names containing it
    case-insensitively, with ``%`` and ``_`` acting as wildcards.
    """
    a = t.employee_manage.dropDuplicates(["id"])
    if test != "any":
        a = a.where(live_on(on, test))
    chosen = choose_assignment(a)
    emp = t.employee.select(F.col("id").alias("employee_id"), "person_id", "organization_id")
    person = t.person.select(F.col("id").alias("person_id"), F.col("full_name").alias("employee_name"))
    r = (chosen.join(emp, "employee_id", "inner")
         .join(person, "person_id", "left"))
    if org_id is not None:
        r = r.where(F.col("organization_id") == F.lit(org_id))
    if name is not None:
        r = r.where(F.ilike(F.col("employee_name"), F.concat(F.lit("%"), F.lit(name), F.lit("%"))))
    return r.select(*ROSTER_COLUMNS)


def assignment_days(t: Tables, first: dt.date, last: dt.date) -> DataFrame:
    """The assignment that counts for each employee on each day from ``first`` to
    ``last``: one in force from its start to the day before its end, not deleted."""
    begin = F.greatest(F.col("start_on"), tc.date_literal(first))
    end = F.least(F.date_sub("end_on", 1), tc.date_literal(last))  # an open end is NULL, which least() skips
    known = t.employee.select(F.col("id").alias("employee_id"))
    a = (t.employee_manage.dropDuplicates(["id"])
         .where((F.col("is_deleted") == F.lit(False)) & F.col("start_on").isNotNull() & (begin <= end))
         .join(known, "employee_id", "left_semi")
         .withColumn("work_day", F.explode(F.sequence(begin, end))))
    return choose_assignment(a, "work_day")


def roster_for(t: Tables, policy: Policy) -> DataFrame:
    return active_roster(t, policy.roster_date, policy.org_id, policy.name_filter, policy.assignment_test)


def localize_positions(positions: DataFrame, translations: DataFrame, language_id: int | None) -> DataFrame:
    """Display name per position: the language's ``short_name`` translation with
    the smallest id, else the stored short name."""
    base = positions.select(F.col("id").alias("position_id"), "short_name")
    if language_id is None:
        return base.select("position_id", F.col("short_name").alias("position_name"))
    tr = (translations
          .where((F.col("language_id") == F.lit(language_id)) & (F.col("column_name") == F.lit("short_name")))
          .groupBy(F.col("owner_id").alias("position_id"))
          .agg(F.min(F.struct("id", "translate_text")).alias("_t")))
    return (base.join(fixed_dimension(tr, translations), "position_id", "left")
            .select("position_id", F.coalesce(F.col("_t.translate_text"), F.col("short_name")).alias("position_name")))


def schedule_hours(day_hours: DataFrame, schedules: DataFrame | None = None) -> DataFrame:
    """Working hours per (schedule, ISO weekday) in minutes; the row with the
    smallest id wins when a weekday has two."""
    g = (day_hours.groupBy(F.col("owner_id").alias("schedule_id"), "day_number")
         .agg(F.min(F.struct("id", "begin_at", "end_at")).alias("_r"), F.count(F.lit(1)).alias("duplicate_rows")))
    out = g.select("schedule_id", "day_number",
                   tc.parse_clock_minutes("_r.begin_at").alias("begin_minute"),
                   tc.parse_clock_minutes("_r.end_at").alias("end_minute"),
                   "duplicate_rows")
    if schedules is not None:
        known = schedules.select(F.col("id").alias("schedule_id"), F.lit(True).alias("known_schedule")).distinct()
        out = (out.join(fixed_dimension(known, schedules), "schedule_id", "left")
               .withColumn("known_schedule", F.coalesce(F.col("known_schedule"), F.lit(False))))
    return out


def resolve_schedule(rows: DataFrame, hours: DataFrame, policy: Policy,
                     schedule_col: str = "work_schedule_id", bound: DataFrame | None = None) -> DataFrame:
    """Attach ``begin_minute``, ``end_minute``, ``raw_end_minute`` and
    ``has_schedule_row`` for each row's schedule and business-day weekday.

    Begin and end take the override, else the weekday row, else office hours.
    ``bound`` (the schedule-hours table) lets the hours be broadcast after a
    size check; without it the join is left to the planner.
    """
    h = hours.select(
        F.col("schedule_id").alias("_sid"), F.col("day_number").alias("_dn"),
        F.col("begin_minute").alias("_row_begin"), F.col("end_minute").alias("_row_end"),
        F.lit(True).alias("_has_row"))
    if bound is not None:
        h = fixed_dimension(h, bound)
    joined = rows.join(h, (F.col(schedule_col) == F.col("_sid"))
                       & (tc.iso_weekday("work_day") == F.col("_dn")), "left")

    def pick(override, row, office):
        return F.coalesce(*( [F.lit(override)] if override is not None else []), F.col(row), F.lit(office))

    return (joined
            .withColumn("begin_minute", pick(policy.start_override, "_row_begin", policy.office_in).cast("int"))
            .withColumn("end_minute", pick(policy.end_override, "_row_end", policy.office_out).cast("int"))
            .withColumn("raw_end_minute", F.col("_row_end").cast("int"))
            .withColumn("has_schedule_row", F.coalesce(F.col("_has_row"), F.lit(False)))
            .drop("_sid", "_dn", "_row_begin", "_row_end", "_has_row"))


def absent_employees(roster: DataFrame, period_swipes: DataFrame) -> DataFrame:
    """Roster members with no swipe at all in the period (any type)."""
    swiped = period_swipes.select("employee_id").where(F.col("employee_id").isNotNull()).distinct()
    return roster.join(swiped, "employee_id", "left_anti")


def assignment_history(employee_manage: DataFrame, employee: DataFrame) -> DataFrame:
    """Non-deleted assignments with overlaps flagged.

    Two assignments of an employee overlap when their half-open date ranges
    ``[start_on, end_on)`` intersect (NULL end is open). Per employee, sorted
    by start, an assignment overlaps an earlier one iff it starts before the
    running maximum end of those before it, and a later one iff the next start
    is before its own end; a window pass finds both without pairing rows.
    """
    a = (employee_manage.dropDuplicates(["id"]).where(F.col("is_deleted") == F.lit(False)))
    far = tc.date_literal(dt.date(9999, 12, 31))
    end = F.coalesce(F.col("end_on"), far)
    w = Window.partitionBy("employee_id").orderBy("start_on", "id")
    a = a.withColumn("_end", end)
    a = (a.withColumn("_max_end_before", F.max("_end").over(w.rowsBetween(Window.unboundedPreceding, -1)))
         .withColumn("_min_start_after", F.min("start_on").over(w.rowsBetween(1, Window.unboundedFollowing))))
    overlaps = (F.coalesce(F.col("_max_end_before") > F.col("start_on"), F.lit(False))
                | F.coalesce(F.col("_min_start_after") < F.col("_end"), F.lit(False)))
    known = employee.select(F.col("id").alias("employee_id"), F.lit(True).alias("_known"))
    return (a.join(known, "employee_id", "left")
            .select(F.col("id").alias("assignment_id"), "employee_id", "position_id", "work_schedule_id",
                    "start_on", F.col("end_on").alias("valid_to"), overlaps.alias("overlaps"),
                    F.coalesce(F.col("_known"), F.lit(False)).alias("known_employee")))


def assignment_overlaps(employee_manage: DataFrame, employee: DataFrame, on: dt.date) -> DataFrame:
    """Employees with two or more live assignments on ``on``, the count, the
    assignment the reports choose and all live ids in ascending order."""
    a = employee_manage.dropDuplicates(["id"]).where(live_on(on, "live"))
    known = employee.select(F.col("id").alias("employee_id"))
    best = F.max(F.struct("start_on", "position_id", "work_schedule_id", F.col("id")))
    return (a.join(known, "employee_id", "left_semi")
            .groupBy("employee_id")
            .agg(F.count(F.lit(1)).alias("live_count"), best.alias("_best"),
                 F.array_sort(F.collect_list("id")).alias("assignment_ids"))
            .where(F.col("live_count") >= 2)
            .select("employee_id", "live_count", F.col("_best.id").alias("chosen_assignment_id"),
                    "assignment_ids"))
