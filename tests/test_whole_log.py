"""Pipeline steps cover every business day of the log, not only the report
period. The swipes are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from punchcard import Policy, jobs
from punchcard.operators import roster as ro
from punchcard.operators import swipes as sw
from punchcard.plans import reports
from punchcard.plans.table_functions import register_table_functions
from punchcard.sources.tables import SCHEMAS
from tests.builders import IN, OUT, swipe, tables
from tests.helpers import assert_same, rows

BEFORE, INSIDE, AFTER = "2023-12-29", "2024-02-05", "2024-04-02"  # working days


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    log = [swipe(f"{d} {t}", k) for d in (BEFORE, INSIDE, AFTER) for t, k in (("09:30:00", IN), ("12:00:00", OUT))]
    log += [swipe(f"{d} 10:00:00", IN) for d in ("2023-12-28", "2024-02-06", "2024-04-03")]
    home = str(tmp_path_factory.mktemp("tables"))
    t = tables(spark, log)
    for name in SCHEMAS:
        getattr(t, "log" if name == "employee_turnstile_log" else name).write.parquet(f"{home}/{name}.parquet")
    return home


@pytest.mark.parametrize("job,day", [("clip_to_schedule", "work_day"), ("valid_visits", "work_day"), ("visit_minutes", "work_day"),
                                     ("deduct_lunch", "work_day"), ("late_visits", "work_day"), ("summarize_days", "work_day")])
def test_days_outside_the_period(spark, folder, job, day):
    got = {str(r[day]) for r in getattr(jobs, job)(spark, folder).collect()}
    assert {BEFORE, INSIDE, AFTER} <= got


def test_lone_entries_close_on_past_days_alone(spark, folder):
    got = {str(r.work_day): (r.exit_at, r.clipped_exit_minute) for r in jobs.close_lone_entries(spark, folder).collect()}
    assert got == {"2023-12-28": (dt.datetime(2023, 12, 28, 18), 1080), "2024-02-06": (dt.datetime(2024, 2, 6, 18), 1080), "2024-04-03": (None, None)}


def test_closed_detail_has_no_live_visit(spark):
    t = tables(spark, [swipe("2024-03-29 09:00:00", IN)])
    live = jobs.CLOSED_DETAIL.replace(as_of=dt.datetime(2024, 3, 29, 15))
    assert reports.visit_detail(t, live).count() == 0
    assert [r.period_minute for r in reports.visit_detail(t, live.replace(keep_open=True)).collect()] == [360]


def test_the_clock_is_now_unless_set(spark):
    today = dt.datetime.now().replace(hour=0, minute=0, second=0, microsecond=0)
    assert Policy().as_of >= today and Policy().roster_date >= today.date()
    gone = [(1, 7, 11, 5, dt.date(2020, 1, 1), None, True)]  # deleted
    assert ro.roster_for(tables(spark, [], assignments=gone), Policy()).count() == 0


def test_registered_clock_serves_calls_without_one(spark):
    t = tables(spark, [swipe("2024-03-29 09:00:00", IN)])
    clock = dt.datetime(2024, 3, 29, 15)
    register_table_functions(spark, t, clock)
    got = spark.sql("SELECT * FROM visit_report(DATE'2024-01-01', DATE'2024-03-31', NULL, NULL, NULL, NULL, '09:00', '18:00', '07:00')")
    assert_same(rows(got), rows(reports.visit_detail(t, jobs.DETAIL.replace(as_of=clock))), "live visit")


def test_only_busy_days_are_cut_into_chunks(spark):
    log = [swipe(f"2024-02-05 {h:02}:{m:02}:00", 1 + m % 2) for h in range(8, 18) for m in range(0, 60, 5)]
    log += [swipe(f"2024-02-{d:02} 09:00:00", IN) for d in range(6, 20)]
    s = sw.assign_work_day(tables(spark, log).log, 420)
    for limit in (0, 100):  # busy days joined or broadcast
        cut = sw.sequence_swipes(s, jobs.STANDARD.replace(hot_day_rows=20, hot_day_broadcast_rows=limit))
        assert_same(rows(cut), rows(sw.sequence_swipes(s, jobs.STANDARD.replace(hot_day_rows=None))), "chunks")


def test_a_large_roster_does_not_keep_a_card_in_one_task(spark):
    t = tables(spark, [swipe("2024-02-05 09:00:00", IN)])
    policy = jobs.STANDARD.replace(broadcast_rows=0)
    plan = reports.roster_swipes(t, policy, ro.roster_for(t, policy))._jdf.queryExecution().optimizedPlan().toString()
    assert "RepartitionByExpression [employee_id" in plan.splitlines()[0] and "work_day" in plan.splitlines()[0]
    assert reports.daily_attendance(t, policy).where(F.col("event_on").isNotNull()).count() == 1


def test_days_are_counted_for_busy_employees_alone(spark, monkeypatch):
    log = [swipe(f"2024-02-{d:02} {h:02}:00:00", 1 + h % 2, e) for e in (7, 8) for d in range(5, 5 + e) for h in (9, 12)]
    s, counted = sw.assign_work_day(tables(spark, log).log, 420), []
    day_counts = sw.day_counts
    monkeypatch.setattr(sw, "day_counts", lambda some: counted.append(some) or day_counts(some))
    assert sw.sequence_swipes(s, jobs.STANDARD.replace(hot_day_rows=16)).count() == 30 and not counted
    assert sw.sequence_swipes(s, jobs.STANDARD.replace(hot_day_rows=15)).count() == 30
    assert {r.employee_id for r in counted[0].select("employee_id").collect()} == {8}
