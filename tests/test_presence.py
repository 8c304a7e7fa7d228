"""Hand-worked cases of presence spans, night shifts and the employees that a
report leaves out. The swipes are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
import re

from punchcard import jobs
from punchcard.operators import roster as ro
from punchcard.plans import analytics as an
from punchcard.plans import reports
from tests.builders import IN, OTHER, OUT, swipe, tables, ts
from tests.helpers import rows

VISITS = "employee_id long, enter_at timestamp_ntz, exit_at timestamp_ntz"


def visits(spark, *rows):
    return spark.createDataFrame([(e, ts(f"2024-02-{a}"), ts(f"2024-02-{b}")) for e, a, b in rows], VISITS)


def clock(t):
    return f"{t:%d %H:%M}"


def test_visits_that_touch_or_overlap_are_one_span(spark):
    v = visits(spark, (7, "05 09:00", "05 12:30"), (7, "05 09:10", "05 09:20"), (7, "05 12:30", "05 13:00"), (7, "05 13:01", "05 14:00"),
               (7, "05 22:00", "06 08:00"), (7, "06 07:30", "06 07:40"), (7, "06 08:00", "06 09:00"), (8, "05 10:00", "05 11:00"))
    got = sorted((r.employee_id, clock(r.span_start), clock(r.span_end), r.visits, r.minutes) for r in an.continuous_presence_spans(v).collect())
    assert got == [(7, "05 09:00", "05 13:00", 3, 240), (7, "05 13:01", "05 14:00", 1, 59), (7, "05 22:00", "06 09:00", 3, 660), (8, "05 10:00", "05 11:00", 1, 60)]


def test_thousands_of_separate_visits_stay_separate(spark):
    start = dt.datetime(2024, 2, 5)
    rows = [(7, start + dt.timedelta(minutes=3 * i), start + dt.timedelta(minutes=3 * i + 2)) for i in range(5000)]
    got = an.continuous_presence_spans(spark.createDataFrame(rows, VISITS)).collect()
    assert len(got) == 5000 and {(r.visits, r.minutes) for r in got} == {(1, 2)}


def test_double_presence(spark):
    persons = spark.createDataFrame([(1, 50), (2, 50), (3, 50), (4, 60), (5, 60)], "employee_id long, person_id long")
    v = visits(spark, (1, "05 09:00", "05 11:00"), (2, "05 10:00", "05 12:00"), (3, "05 11:00", "05 13:00"),  # 10:00 to 12:00 without a gap
               (1, "05 23:00", "06 02:00"), (1, "05 23:30", "06 01:00"), (2, "05 23:50", "06 00:10"),
               (4, "05 09:00", "05 10:00"), (5, "05 10:00", "05 11:00"), (5, "05 09:30", "05 09:20"))  # touch only; ends before it starts
    got = sorted((r.person_id, clock(r.span_start), clock(r.span_end), r.minutes, r.employee_ids) for r in an.double_presence_spans(v, persons).collect())
    assert got == [(50, "05 10:00", "05 12:00", 120, [1, 2, 3]), (50, "05 23:50", "06 00:10", 20, [1, 2])]


def test_shared_persons_need_two_records_on_the_roster(spark):
    t = tables(spark, [], employees=[(1, 50, 1), (2, 50, 1), (3, None, 1), (4, None, 1), (5, 60, 1)])
    got = an.shared_persons(ro.roster_for(t, jobs.STANDARD), t.employee).collect()
    assert sorted((r.employee_id, r.person_id) for r in got) == [(1, 50), (2, 50)]


def test_night_shifts_count_on_the_date_they_start(spark):
    nights = [(1, 5, 1, "20:00:00", "08:00:00"), (2, 5, 2, "20:00:00", "08:00:00"), (3, 5, 4, "09:00:00", "18:00:00")]
    log = [swipe("2024-02-05 19:30:00", IN), swipe("2024-02-06 08:15:00", OUT),  # Monday's shift
           swipe("2024-02-06 14:00:00", IN),  # Tuesday's, never left
           swipe("2024-02-07 14:00:00", IN), swipe("2024-02-08 09:00:00", IN)]  # in no night shift
    got = reports.attendance_by_shift(tables(spark, log, hours=nights), jobs.WHOLE_LOG).collect()
    assert sorted((str(r.shift_on), clock(r.first_enter_at), clock(r.last_exit_at), r.period_minute, r.period_minute_schedule) for r in got) == [
        ("2024-02-05", "05 19:30", "06 08:15", 765, 720), ("2024-02-06", "06 14:00", "07 08:00", 1080, 720)]


def test_reasons_for_missing_employees(spark):
    old, end = dt.date(2023, 1, 1), dt.date(2024, 3, 31)
    assignments = [(1, 1, 11, 5, old, None, False), (3, 3, 11, 5, old, None, None), (4, 4, 11, 5, end, None, False), (5, 5, 11, 5, old, end, False),
                   (6, 6, 11, 5, old, None, False), (7, 6, 11, 5, old, None, True)]
    log = [swipe(f"2024-02-05 {h}:00:00", k, e) for e in range(1, 7) for h, k in (("09", IN), ("12", OUT)) if e != 6]
    log += [swipe("2024-02-05 09:00:00", OTHER, 6, row_id=900)] * 2 + [swipe("2024-02-07 09:00:00", OTHER, 6), swipe("2024-02-05 09:00:00", IN, 99)]
    t = tables(spark, log, employees=[(e, e, 1) for e in range(1, 7)], assignments=assignments)
    got = an.unreported_employees(reports.period_swipes(t, jobs.STANDARD), t.employee, t.employee_manage, reports.attendance_days(t, jobs.STANDARD), end).collect()
    assert sorted((r.employee_id, r.reason, r.swipes, r.days) for r in got) == [
        (2, "no_assignment", 2, 1), (3, "deleted", 2, 1), (4, "not_started", 2, 1), (5, "ended", 2, 1), (6, "no_valid_visit", 2, 2)]


def test_hours_on_site_take_a_row_per_employee_and_date(spark):
    v = visits(spark, (7, "05 09:10", "05 11:00"), (7, "05 10:00", "05 10:30"), (8, "05 10:59", "05 11:01"), (8, "05 23:30", "07 01:00"), (9, "05 10:00", "05 09:00"))
    roster = spark.createDataFrame([(7, 1), (8, 1), (9, 1)], "employee_id long, organization_id int")
    counts = an.hourly_on_site_count(v, roster)
    want = [(5, 9, 1), (5, 10, 2), (5, 11, 1), (5, 23, 1), *((6, h, 1) for h in range(24)), (7, 0, 1)]
    assert sorted((r.date.day, r.hour, r.on_site) for r in counts.collect()) == want
    grouped = re.findall(r"Aggregate \[([^]]*)]", counts._jdf.queryExecution().optimizedPlan().toString())
    assert [len(keys.split(", ")) for keys in grouped] == [2, 2]  # hours are no groups of their own


def test_busy_cards_have_the_same_spans(spark):
    r, start = random.Random(5), dt.datetime(2024, 2, 5)
    enters = [(r.choice([7, 7, 8]), start + dt.timedelta(minutes=r.randrange(3000))) for _ in range(120)]
    v = spark.createDataFrame([(e, at, at + dt.timedelta(minutes=r.randrange(1, 60))) for e, at in enters], VISITS)
    plain = rows(an.continuous_presence_spans(v))
    assert rows(an.continuous_presence_spans(v, most=0)) == plain
    assert rows(an.continuous_presence_spans(v, most=60)) == plain
