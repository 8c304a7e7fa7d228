"""Worked cases of the roster, position-name, schedule, quarantine and absence
rules on hand-built rows (made up for the tests)."""

from __future__ import annotations

import datetime as dt

from punchcard.operators import roster as ro
from punchcard.plans import analytics as an
from punchcard.sources import ingest
from punchcard.sources.tables import SCHEMAS
from tests.builders import IN, swipe, tables

D = dt.date


def _df(spark, name, rows):
    return spark.createDataFrame(rows, SCHEMAS[name])


def test_roster_liveness_and_choice(spark):
    on = D(2024, 3, 31)
    assignments = [
        (1, 1, 10, 5, D(2024, 3, 31), None, False),   # starts on the date: not live
        (2, 2, 10, 5, D(2024, 1, 1), D(2024, 3, 31), False),  # ends on the date: not live
        (3, 3, 10, 5, D(2024, 1, 1), None, None),     # NULL delete flag: excluded
        (4, 4, 10, 5, D(2024, 1, 1), None, False),
        (5, 4, 12, 5, D(2024, 1, 1), None, False),    # same start, higher position wins
        (6, 4, 30, 5, D(2023, 1, 1), None, False),    # earlier start loses
        (7, 5, 10, 5, D(2024, 1, 1), None, False),
        (7, 5, 10, 5, D(2024, 1, 1), None, False),    # repeated row counts once
        (8, 9, 10, 5, D(2024, 1, 1), None, False),    # employee 9 does not exist
    ]
    employees = tuple((e, e, 1) for e in range(1, 6))
    t = tables(spark, [], employees=employees, persons=tuple((e, f"P{e}") for e in range(1, 6)),
               assignments=assignments)
    got = {r.employee_id: (r.assignment_id, r.position_id) for r in ro.active_roster(t, on).collect()}
    assert got == {4: (5, 12), 5: (7, 10)}
    dates_only = {r.employee_id for r in ro.active_roster(t, on, test="dates").collect()}
    assert dates_only == {3, 4, 5}


def test_position_names(spark):
    positions = _df(spark, "job_position", [(1, "Clerk", "Clerk 1"), (2, "Guard", "Guard 2"), (3, None, "X")])
    translations = _df(spark, "position_translate", [
        (10, 1, 2, "short_name", "Kassir"), (9, 1, 2, "short_name", "Bukhgalter"),   # smallest id wins
        (11, 2, 2, "short_name", None),                                              # NULL text falls back
        (12, 2, None, "short_name", "never"), (13, 3, 2, "full_name", "not short")])
    got = {r.position_id: r.position_name for r in ro.localize_positions(positions, translations, 2).collect()}
    assert got == {1: "Bukhgalter", 2: "Guard", 3: None}
    plain = {r.position_id: r.position_name for r in ro.localize_positions(positions, translations, None).collect()}
    assert plain == {1: "Clerk", 2: "Guard", 3: None}


def test_schedule_rows(spark):
    hours = _df(spark, "work_schedule_day_hour", [
        (2, 7, 1, "08:30:00", "17:00:00"), (1, 7, 1, "08:00:00", "17:00:00"),
        (3, 8, 2, "20:00:00", "08:00:00"), (4, 8, 3, "09:00:00", None)])
    schedules = _df(spark, "work_schedule", [(7, "Day")])
    got = {(r.schedule_id, r.day_number): (r.begin_minute, r.end_minute, r.duplicate_rows, r.known_schedule)
           for r in ro.schedule_hours(hours, schedules).collect()}
    assert got == {(7, 1): (480, 1020, 2, True), (8, 2): (1200, 480, 1, False), (8, 3): (540, None, 1, False)}


def test_quarantine_reasons_in_order(spark):
    rows = [swipe("2024-02-05 09:00:00", IN, employee=None, row_id=1),
            swipe("2024-02-05 09:00:00", None, employee=99, row_id=2),
            swipe("2024-02-05 09:00:00", 7, employee=7, row_id=3),
            swipe("2024-02-05 09:00:00", IN, employee=7, row_id=4)]
    t = tables(spark, rows)
    got = {r.id: r.reason for r in ingest.classify(t.log, t.employee, 420).collect()}
    assert got == {1: "no_employee", 2: "unknown_employee", 3: "bad_type", 4: None}


def test_absence_streaks_skip_unscheduled_days(spark):
    # Schedule Monday, Wednesday, Friday; present on Monday 5 Feb only.
    roster = spark.createDataFrame([(7, 5, D(2024, 1, 1))], "employee_id long, work_schedule_id int, start_on date")
    hours = spark.createDataFrame([(5, 1, 540, 1080), (5, 3, 540, 1080), (5, 5, 540, 1080)],
                                  "schedule_id int, day_number int, begin_minute int, end_minute int")
    workdays = an.scheduled_workdays(roster, hours, D(2024, 2, 5), D(2024, 2, 16))
    assert sorted(r.work_day.day for r in workdays.collect()) == [5, 7, 9, 12, 14, 16]
    days = spark.createDataFrame([(7, D(2024, 2, 5)), (7, D(2024, 2, 12))], "employee_id long, work_day date")
    got = sorted((r.first_day.day, r.last_day.day, r.days) for r in an.absence_streaks(workdays, days).collect())
    assert got == [(7, 9, 2), (14, 16, 2)]


def test_names_on_the_employee_table(spark):
    from punchcard import jobs
    from punchcard.plans import reports
    from punchcard.sources.tables import split_employee_names

    named = spark.createDataFrame([(7, "Anna Test", 1)], "id long, full_name string, organization_id int")
    employee, person = split_employee_names(named)
    t = tables(spark, [swipe("2024-02-05 09:00:00", IN), swipe("2024-02-05 18:00:00", 2)])
    t = t.replace(employee=employee, person=person)
    (row,) = [r for r in reports.daily_attendance(t, jobs.STANDARD).collect() if r.event_on]
    assert (row.employee_name, row.period_minute) == ("Anna Test", 540)
