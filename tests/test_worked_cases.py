"""Worked cases of the attendance rules on hand-built swipes (a Monday in
February 2024, schedule 09:00-18:00, report clock 2024-03-31 23:59)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from punchcard import jobs
from punchcard.functions import timecols as tc
from punchcard.operators import roster as ro
from punchcard.operators import swipes as sw
from punchcard.operators import visits as vi
from punchcard.plans import reports
from tests.builders import IN, OTHER, OUT, swipe, tables

DAY = "2024-02-05"


def summary(spark, rows, policy=jobs.STANDARD, **kw):
    out = reports.daily_attendance(tables(spark, rows, **kw), policy).where(F.col("event_on").isNotNull())
    return [r.asDict() for r in out.collect()]


def detail(spark, rows, policy=jobs.DETAIL):
    return [r.asDict() for r in reports.visit_detail(tables(spark, rows), policy).collect()]


def test_open_visit_is_listed_with_zero_minutes(spark):
    rows = [swipe(f"{DAY} 09:00:00", IN), swipe(f"{DAY} 12:00:00", OUT), swipe(f"{DAY} 13:00:00", IN)]
    got = [(r["enter_at"], r["exit_at"], r["period_minute"]) for r in detail(spark, rows)]
    assert got == [("09:00:00", "12:00:00", 180), ("13:00:00", None, 0)]


def test_same_minute_double_in(spark):
    rows = [swipe(f"{DAY} 09:00:05", IN), swipe(f"{DAY} 09:00:40", IN)]
    assert detail(spark, rows, jobs.CLOSED_DETAIL) == []
    got = [(r["enter_at"], r["exit_at"], r["period_minute"]) for r in detail(spark, rows)]
    assert got == [("09:00:00", "18:00:00", 540)]
    deduped = summary(spark, rows, jobs.STANDARD.replace(dedupe=True))
    assert [(r["enter_at"], r["exit_at"], r["period_minute"]) for r in deduped] == [("09:00:00", "18:00:00", 540)]
    assert summary(spark, rows) == []


def test_two_visits_summary_and_lateness(spark):
    rows = [swipe(f"{DAY} 09:00:00", IN), swipe(f"{DAY} 13:00:00", OUT),
            swipe(f"{DAY} 13:30:00", IN), swipe(f"{DAY} 18:00:00", OUT)]
    (s,) = summary(spark, rows)
    assert (s["period_minute"], s["period_minute_schedule"], s["period_minute_total"]) == (510, 510, 540)
    assert (s["enter_count"], s["exit_count"], s["enter_at"], s["exit_at"]) == (2, 2, "09:00:00", "18:00:00")
    assert (s["event_on"], s["week_day"], s["start_on"], s["position_name"]) == (
        "05.02.2024", "Monday", "01.01.2023", "Ingenieur")
    (late,) = summary(spark, rows, jobs.LATE)
    assert (late["period_minute"], late["period_minute_schedule"], late["period_minute_total"]) == (270, 270, 270)
    assert (late["enter_count"], late["exit_count"]) == (1, 1)
    (day,) = summary(spark, rows, jobs.LATE_DAY_SCOPE)
    assert (day["period_minute"], day["period_minute_schedule"], day["period_minute_total"]) == (510, 510, 270)
    assert (day["enter_count"], day["exit_count"]) == (1, 1)
    (lunch,) = summary(spark, rows, jobs.LUNCH_SUMMARY)
    assert (lunch["period_minute"], lunch["period_minute_schedule"], lunch["period_minute_total"]) == (480, 510, 540)


def test_lunch_charges(spark):
    policy = jobs.STANDARD.replace(lunch=True)
    t = tables(spark, [swipe(f"{DAY} 09:00:00", IN), swipe(f"{DAY} 13:00:00", OUT),
                       swipe(f"{DAY} 13:30:00", IN), swipe(f"{DAY} 18:00:00", OUT)])
    v = reports.attendance_visits(t, policy).orderBy("enter_at").collect()
    assert [(r.period_minute, r.lunch_charge) for r in v] == [(210, 30), (270, 0)]
    t = tables(spark, [swipe(f"{DAY} 09:00:00", IN), swipe(f"{DAY} 13:00:00", IN), swipe(f"{DAY} 18:00:00", OUT)])
    v = reports.attendance_visits(t, policy).orderBy("enter_at").collect()
    assert [(r.period_minute, r.lunch_charge) for r in v] == [(240 - 60, 60), (300, 0)]


def test_clipping_and_minutes(spark):
    cases = {
        ("07:30", "08:00"): (540, 540, 30, 0),
        ("17:00", "02:00"): (1020, 1080, 540, 60),
        ("08:50", "18:10"): (540, 1080, 560, 540),
        ("19:00", "20:00"): (1080, 1080, 60, 0),
    }
    for (a, b), expected in cases.items():
        exit_day = "2024-02-06" if b < a else DAY
        t = tables(spark, [swipe(f"{DAY} {a}:00", IN), swipe(f"{exit_day} {b}:00", OUT)])
        (v,) = reports.attendance_visits(t, jobs.STANDARD).collect()
        assert (v.clipped_enter_minute, v.clipped_exit_minute, v.period_minute, v.period_minute_schedule) == \
            expected, (a, b)
    # A visit wholly between midnight and the cutoff earns the full scheduled day.
    t = tables(spark, [swipe("2024-02-06 01:00:00", IN), swipe("2024-02-06 02:00:00", OUT)])
    (v,) = reports.attendance_visits(t, jobs.STANDARD).collect()
    assert (v.work_day, v.clipped_enter_minute, v.clipped_exit_minute) == (dt.date(2024, 2, 5), 540, 1080)


def test_early_exit_not_raised(spark):
    rows = [swipe(f"{DAY} 07:30:00", IN), swipe(f"{DAY} 08:00:00", OUT)]
    (s,) = summary(spark, rows, jobs.STANDARD.replace(raise_early_exit=False))
    assert (s["period_minute"], s["period_minute_schedule"], s["period_minute_total"]) == (30, -60, 30)


def _pairs(spark, kinds):
    rows = [swipe(f"{DAY} {9 + i:02d}:00:00", k) for i, k in enumerate(kinds)]
    seq = sw.sequence_swipes(sw.assign_work_day(tables(spark, rows).log, 420), jobs.STANDARD)
    got = vi.pair_visits(seq).orderBy("seq").collect()
    return [(r.seq, r.enter_at.hour, r.exit_at.hour if r.exit_at else None) for r in got]


def test_pairing_repairs(spark):
    assert _pairs(spark, [OUT, OUT, OUT]) == [(2, 10, 11)]
    assert _pairs(spark, [IN, OTHER, OUT, OUT, IN]) == [(1, 9, 13), (3, 11, 12), (5, 13, None)]
    assert _pairs(spark, [IN, IN, OUT]) == [(1, 9, 10), (2, 10, 11)]
    assert _pairs(spark, [IN, None, OUT]) == [(1, 9, None)]


def test_lone_entries(spark):
    # IN at 02:00 on the next calendar morning belongs to the previous business
    # day and closes at 18:00 on its own calendar date.
    t = tables(spark, [swipe("2024-02-06 02:00:00", IN)])
    (v,) = reports.attendance_visits(t, jobs.STANDARD).collect()
    assert (v.work_day, v.exit_at, v.clipped_exit_minute) == (dt.date(2024, 2, 5), dt.datetime(2024, 2, 6, 18, 0), 1080)
    # After the schedule end but before office close: closed at office close.
    hours = [(500 + d, 5, d, "09:00:00", "16:00:00") for d in range(1, 6)]
    t = tables(spark, [swipe(f"{DAY} 17:00:00", IN)], hours=hours)
    (v,) = reports.attendance_visits(t, jobs.STANDARD).collect()
    assert (v.exit_at, v.clipped_exit_minute) == (dt.datetime(2024, 2, 5, 18, 0), 1080)
    # After office close: zero length, dropped.
    t = tables(spark, [swipe(f"{DAY} 19:00:00", IN)])
    assert reports.attendance_visits(t, jobs.STANDARD).count() == 0
    # Today's lone entry counts to the clock but shows no exit.
    t = tables(spark, [swipe("2024-03-31 09:00:00", IN)])
    (s,) = [r for r in reports.daily_attendance(t, jobs.STANDARD).collect() if r.event_on]
    assert (s.enter_at, s.exit_at, s.period_minute, s.exit_count) == ("09:00:00", None, 899, 0)


def test_trailing_exit_row(spark):
    rows = [swipe(f"{DAY} 09:00:00", IN), swipe(f"{DAY} 18:00:00", OUT)]
    got = detail(spark, rows, jobs.DETAIL.replace(trailing_exit_row=True))
    assert [(r["enter_at"], r["exit_at"], r["period_minute"]) for r in got] == [
        ("09:00:00", "18:00:00", 540), ("18:00:00", None, 0)]
    rows = [swipe(f"{DAY} 09:00:00", IN), swipe(f"{DAY} 10:00:00", None), swipe(f"{DAY} 11:00:00", IN),
            swipe(f"{DAY} 12:00:00", OUT)]
    got = detail(spark, rows, jobs.DETAIL.replace(trailing_exit_row=True))
    assert [(r["enter_at"], r["exit_at"], r["period_minute"]) for r in got] == [
        ("09:00:00", "11:00:00", 120), ("11:00:00", "12:00:00", 60)]


def test_absentee_row(spark):
    t = tables(spark, [swipe(f"{DAY} 09:00:00", IN, employee=8)],
               employees=((7, 70, 1), (8, 80, 1)), persons=((70, "Anna"), (80, "Boris")))
    out = reports.daily_attendance(t, jobs.STANDARD).collect()
    assert out[-1].employee_id == 7 and out[-1].event_on is None and out[-1].enter_count == 0
    assert [r.employee_id for r in out[:-1]] == [8]


def test_name_search_wildcards_and_cyrillic(spark):
    people = ((1, "Ann"), (2, "Alan Amner"), (3, "Alan"), (4, "ИВАНОВ Иван"), (5, None))
    employees = tuple((i, i, 1) for i, _ in people)
    t = tables(spark, [], employees=employees, persons=people)
    names = {r.employee_name for r in ro.active_roster(t, dt.date(2024, 3, 31), name="a_n").collect()}
    assert names == {"Ann", "Alan Amner"}
    names = {r.employee_name for r in ro.active_roster(t, dt.date(2024, 3, 31), name="ов").collect()}
    assert names == {"ИВАНОВ Иван"}


def test_business_day_and_period_bounds(spark):
    rows = [swipe("2024-02-05 07:00:00", IN), swipe("2024-02-05 06:59:59", IN),
            swipe("2024-03-01 06:59:00", OUT), swipe("2024-02-01 06:59:00", OUT)]
    t = tables(spark, rows)
    days = {r.event_at.strftime("%m-%d %H:%M:%S"): r.work_day.isoformat()
            for r in sw.assign_work_day(t.log, 420).collect()}
    assert days["02-05 07:00:00"] == "2024-02-05" and days["02-05 06:59:59"] == "2024-02-04"
    kept = {r.event_at.strftime("%m-%d %H:%M") for r in
            sw.select_period(t.log, dt.date(2024, 2, 1), dt.date(2024, 2, 29), 420).collect()}
    assert "03-01 06:59" in kept and "02-01 06:59" not in kept


def test_day_mismatch_audit(spark):
    rows = [swipe("2024-02-05 04:59:00", IN), swipe("2024-02-05 05:00:00", IN)]
    got = reports.day_mismatch_audit(tables(spark, rows).log, 300).collect()
    assert [r.event_at.strftime("%H:%M") for r in got] == ["04:59"]


def test_format_minutes(spark):
    df = spark.createDataFrame([(1080,), (1500,), (None,), (-30,)], "m int")
    got = [r.f for r in df.select(tc.format_minutes("m").alias("f")).collect()]
    assert got == ["18:00:00", "25:00:00", None, "-1:30:00"]


def test_report_order_and_absentee_nullability(spark, sf0001):
    from punchcard.sources.tables import load_tables
    t = load_tables(spark, sf0001)
    report = reports.daily_attendance(t.replace(log=t.log.where(F.col("employee_id") != 1000)), jobs.STANDARD)
    fields = {f.name: f.nullable for f in report.schema.fields}
    assert fields["week_day"] and fields["event_on"]
    got = report.collect()
    days = [dt.datetime.strptime(r.event_on, "%d.%m.%Y").date() if r.event_on else None for r in got]
    present = [d for d in days if d is not None]
    assert present == sorted(present)
    assert all(d is None for d in days[len(present):])
    visits = reports.attendance_visits(t, jobs.DETAIL).select("enter_at").collect()
    enters = sorted(r.enter_at for r in visits)
    detail = reports.visit_detail(t, jobs.DETAIL).collect()
    assert [r.enter_at for r in detail] == [e.strftime("%H:%M:%S") for e in enters]
