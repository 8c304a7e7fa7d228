"""Posted changes of monthly totals add up to the totals and are never posted twice."""

from __future__ import annotations

import datetime as dt

import pytest

from punchcard import jobs
from punchcard.plans import expected_sql, payroll, reports
from punchcard.sources.storage import new_table_path
from tests.builders import EMPLOYEE, IN, OUT, swipe, tables
from tests.helpers import assert_same, duck, rows, sql_rows

FEBRUARY, MARCH, APRIL = dt.date(2024, 2, 1), dt.date(2024, 3, 1), dt.date(2024, 4, 1)


def test_late_swipes_change_a_paid_month_once(spark):
    log = [swipe("2024-01-10 09:00", IN), swipe("2024-01-10 12:00", OUT),
           swipe("2024-01-10 13:00", IN, loaded="2024-02-03 08:00"), swipe("2024-01-10 15:00", OUT, loaded="2024-02-03 08:00"),
           swipe("2024-01-11 10:00", IN, loaded="2024-05-01 00:00"), swipe("2024-01-11 11:00", OUT, loaded="2024-05-01 00:00")]
    t, path = tables(spark, log), new_table_path(spark, "changes")
    want = [(FEBRUARY, EMPLOYEE, "2024-01", 1, 180, 180)]
    payroll.post_monthly_changes(t, jobs.STANDARD, FEBRUARY, path)
    assert sorted(map(tuple, payroll.read_monthly_changes(spark, path).collect())) == want
    want.append((MARCH, EMPLOYEE, "2024-01", 0, 120, 120))
    for _ in range(2):
        payroll.post_monthly_changes(t, jobs.STANDARD, MARCH, path)
        payroll.post_monthly_changes(t, jobs.STANDARD, FEBRUARY, path)
        assert sorted(map(tuple, payroll.read_monthly_changes(spark, path).collect())) == want
    april = dt.date(2024, 4, 2)
    payroll.post_monthly_changes(t, jobs.STANDARD, april, path)  # nothing new
    with pytest.raises(ValueError):
        payroll.post_monthly_changes(t, jobs.STANDARD, APRIL, path)
    payroll.post_monthly_changes(t, jobs.STANDARD, dt.date(2024, 4, 8), path, take_rest=True)
    want.append((dt.date(2024, 4, 8), EMPLOYEE, "2024-01", 1, 60, 60))
    assert sorted(map(tuple, payroll.read_monthly_changes(spark, path).collect())) == want


def test_changes_add_up_to_the_totals(spark, odd):
    changes = jobs.monthly_totals_from_changes(spark, odd)
    total = changes.groupBy("employee_id", "month").sum("days_change", "minute_change", "minute_schedule_change")
    assert_same(rows(total), rows(jobs.monthly_employee_totals(spark, odd)))


def test_closing_a_month_again_replaces_it_alone(spark):
    day = [swipe("2024-01-10 09:00", IN, row_id=1), swipe("2024-01-10 12:00", OUT, row_id=2), swipe("2024-01-10 10:00", 3, row_id=3),
           swipe("2024-01-10 11:00", None, row_id=4), swipe("2024-01-11 11:00", IN, employee=None, row_id=5), swipe("2024-01-12 11:00", IN, employee=99, row_id=6)]
    path = new_table_path(spark, "closed")
    payroll.close_month(tables(spark, [*day, day[0], day[0], swipe("2024-02-05 11:00", OUT, row_id=7)]), jobs.STANDARD, 2024, 1, path)
    payroll.close_month(tables(spark, [swipe("2024-02-05 11:00", OUT, row_id=7)]), jobs.STANDARD, 2024, 2, path)
    february = ("2024-02", "unused", 1, 1)
    got = {tuple(r) for r in payroll.read_month_outcomes(spark, path).collect()}
    assert got >= {february, ("2024-01", "copy", 2, 1), ("2024-01", "no_employee", 1, 0), ("2024-01", "unknown_employee", 1, 1), ("2024-01", "bad_type", 1, 1)}
    assert sum(r[2] for r in got) == 9 and len(spark.read.parquet(f"{path}/quarantine").where("id is not null").collect()) == 3
    payroll.close_month(tables(spark, day[:2]), jobs.STANDARD, 2024, 1, path)
    assert {tuple(r) for r in payroll.read_month_outcomes(spark, path).collect()} == {february, ("2024-01", "used", 2, 1)}
    assert spark.read.parquet(f"{path}/quarantine").where("id is not null").count() == 0


def test_month_close_on_dirty_tables(spark, odd):
    cols, expected = sql_rows(duck(odd), expected_sql.ATTENDANCE_MONTH_CLOSE)
    closed = jobs.attendance_month_close(spark, odd)
    assert closed.columns == cols
    assert_same(rows(closed), expected)


def test_closing_a_month_pairs_its_swipes_once(spark, monkeypatch):
    pair, calls = reports.attendance_visits, []
    monkeypatch.setattr(reports, "attendance_visits", lambda *args, **kw: calls.append(args) or pair(*args, **kw))
    t = tables(spark, [swipe("2024-01-10 09:00", IN), swipe("2024-01-10 12:00", OUT)])
    path = new_table_path(spark, "closed-once")
    payroll.close_month(t, jobs.STANDARD, 2024, 1, path)
    assert len(calls) == 1
    assert [r.period_minute for r in spark.read.parquet(f"{path}/attendance").collect()] == [180]


def test_the_first_run_takes_every_day_whole(spark, monkeypatch):
    monkeypatch.setattr(payroll, "touched_days", lambda *args: 1 / 0)
    t, path = tables(spark, [swipe("2024-01-10 09:00", IN), swipe("2024-01-10 12:00", OUT)]), new_table_path(spark, "changes")
    payroll.post_monthly_changes(t, jobs.STANDARD, FEBRUARY, path)
    assert [tuple(r) for r in payroll.read_monthly_changes(spark, path).collect()] == [(FEBRUARY, EMPLOYEE, "2024-01", 1, 180, 180)]
