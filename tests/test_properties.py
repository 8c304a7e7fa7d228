"""Properties: splitting hot employee-days gives the same results, pairing
matches a direct model on every short swipe sequence, and results do not
depend on input order or partitioning."""

from __future__ import annotations

import datetime as dt
import itertools

from pyspark.sql import functions as F

from punchcard import jobs
from punchcard.operators import swipes as sw
from punchcard.operators import visits as vi
from punchcard.plans import reports
from punchcard.sources.tables import load_tables
from punchcard.sources.tables import SCHEMAS
from tests.helpers import assert_same, rows

IN, OUT, OTHER = 1, 2, 3


def test_hot_day_split_matches_single_partition(spark, sf0001):
    t = load_tables(spark, sf0001)
    for base in (jobs.STANDARD, jobs.DETAIL):
        whole = base.replace(hot_day_rows=None)
        split = base.replace(hot_day_rows=8)
        seq_whole = sw.sequence_swipes(sw.assign_work_day(t.log.where("employee_id IS NOT NULL"), 420), whole)
        seq_split = sw.sequence_swipes(sw.assign_work_day(t.log.where("employee_id IS NOT NULL"), 420), split)
        cols = ["id", "seq", "day_count", "has_next", "next_direction", "next_minute", "next_in_minute",
                "prev_out_minute"]
        assert_same(rows(seq_split.select(*cols)), rows(seq_whole.select(*cols)), "sequence")
        assert_same(rows(reports.visit_detail(t, split)), rows(reports.visit_detail(t, whole)), "detail")
    assert_same(rows(reports.daily_attendance(t, jobs.STANDARD.replace(hot_day_rows=8))),
                rows(reports.daily_attendance(t, jobs.STANDARD.replace(hot_day_rows=None))), "summary")


def model_pairs(kinds):
    """The pairing table applied directly to one day's sequence of types."""
    out = []
    n = len(kinds)
    for i, k in enumerate(kinds):
        nxt = kinds[i + 1] if i + 1 < n else None
        has_next = i + 1 < n
        if k == IN:
            if has_next and nxt == OUT:
                out.append((i + 1, i, i + 1))
            else:
                later_in = [j for j in range(i + 1, n) if kinds[j] == IN]
                out.append((i + 1, i, later_in[0] if later_in else None))
        elif has_next and nxt == OUT:
            outs = [j for j in range(1, i + 1) if kinds[j] == OUT]
            if outs:
                out.append((i + 1, outs[-1], i + 1))
    return out


def test_pairing_matches_model_exhaustively(spark):
    kinds_all = [seq for length in range(1, 7) for seq in itertools.product((IN, OUT, OTHER), repeat=length)]
    data = []
    for emp, kinds in enumerate(kinds_all):
        for i, k in enumerate(kinds):
            at = dt.datetime(2024, 2, 5, 8, 0) + dt.timedelta(minutes=10 * i)
            data.append((emp * 10 + i, emp, at, at.date(), k, at))
    log = spark.createDataFrame(data, SCHEMAS["employee_turnstile_log"])
    seq = sw.sequence_swipes(sw.assign_work_day(log, 420), jobs.STANDARD.replace(hot_day_rows=None))
    got = {}
    for r in vi.pair_visits(seq).collect():
        start = dt.datetime(2024, 2, 5, 8, 0)
        pos = lambda ts: None if ts is None else int((ts - start).total_seconds() // 600)
        got.setdefault(r.employee_id, []).append((r.seq, pos(r.enter_at), pos(r.exit_at)))
    for emp, kinds in enumerate(kinds_all):
        assert sorted(got.get(emp, [])) == model_pairs(list(kinds)), kinds


def test_order_and_partitioning_do_not_matter(spark, sf0001):
    t = load_tables(spark, sf0001)
    shuffled = t.replace(log=t.log.repartition(7, F.rand(3)).orderBy(F.rand(5)))
    assert_same(rows(reports.daily_attendance(shuffled, jobs.STANDARD)),
                rows(reports.daily_attendance(t, jobs.STANDARD)), "summary")


def test_detail_minutes_sum_to_deduped_summary(spark, sf0001):
    t = load_tables(spark, sf0001)
    days = reports.attendance_days(t, jobs.STANDARD.replace(dedupe=True)).select(
        "employee_id", "work_day", "period_minute")
    detail = (reports.attendance_visits(t, jobs.DETAIL).groupBy("employee_id", "work_day")
              .agg(F.sum(F.coalesce("period_minute", F.lit(0))).cast("int").alias("period_minute")))
    assert_same(rows(days), rows(detail.join(days.select("employee_id", "work_day"), ["employee_id", "work_day"],
                                             "left_semi")), "minutes")


def test_lunch_split_matches_whole_day(spark, sf0001):
    t = load_tables(spark, sf0001)
    policy = jobs.STANDARD.replace(lunch=True, hot_day_rows=None)
    candidates = reports.visit_candidates(t, policy.replace(lunch=False), t.employee_manage.select(
        "employee_id", "work_schedule_id").dropDuplicates(["employee_id"]))
    whole = vi.deduct_lunch(candidates, policy, split=False)
    split = vi.deduct_lunch(candidates, policy.replace(lunch_bucket_minutes=7), split=True)
    cols = ["employee_id", "work_day", "seq", "period_minute", "lunch_charge"]
    assert_same(rows(split.select(*cols)), rows(whole.select(*cols)), "lunch")
    assert whole.where("lunch_charge > 0").count() > 0


def test_lunch_charge_of_repeated_and_open_visits(spark):
    def at(text):
        return text and dt.datetime.fromisoformat(f"2024-02-05 {text}")

    # Made up: the morning visit is listed twice, and the visit after lunch is still open.
    data = [(7, dt.date(2024, 2, 5), i, at(a), at(b), 200) for i, (a, b) in enumerate(
        [("09:00", "12:30"), ("09:00", "12:30"), ("12:50", None), ("12:50", None), ("15:00", "15:10")])]
    visits = spark.createDataFrame(data, "employee_id long, work_day date, seq int, enter_at timestamp_ntz, "
                                         "exit_at timestamp_ntz, period_minute int")
    for split in (False, True):
        got = {r.seq: (r.lunch_charge, r.period_minute) for r in vi.deduct_lunch(visits, jobs.STANDARD, split).collect()}
        assert got == {0: (40, 160), 1: (40, 160), 2: (0, 200), 3: (0, 200), 4: (0, 200)}


def test_in_out_only_logs_have_disjoint_visits(spark):
    import random

    rng = random.Random(7)
    data, next_id = [], 1
    for emp in range(40):
        for day in range(5):
            at = dt.datetime(2024, 2, 5 + day, 7, 30)
            for _ in range(rng.randint(1, 9)):
                at += dt.timedelta(minutes=rng.randint(1, 180))
                data.append((next_id, emp, at, at.date(), rng.choice((IN, OUT)), at))
                next_id += 1
    log = spark.createDataFrame(data, SCHEMAS["employee_turnstile_log"])
    employees = spark.createDataFrame([(e, e, 1) for e in range(40)], SCHEMAS["employee"])
    persons = spark.createDataFrame([(e, f"P{e}") for e in range(40)], SCHEMAS["person"])
    assignments = spark.createDataFrame([(e, e, 1, 1, dt.date(2023, 1, 1), None, False) for e in range(40)],
                                        SCHEMAS["employee_manage"])
    empty = {n: spark.createDataFrame([], SCHEMAS[n]) for n in ("job_position", "position_translate",
                                                                "work_schedule", "work_schedule_day_hour")}
    from punchcard.model import Tables
    t = Tables(log=log, employee=employees, person=persons, employee_manage=assignments, **empty)
    policy = jobs.STANDARD.replace(hot_day_rows=None)
    visits = reports.attendance_visits(t, policy).select("employee_id", "work_day", "enter_at", "exit_at").collect()
    by_day = {}
    for v in visits:
        by_day.setdefault((v.employee_id, v.work_day), []).append((v.enter_at, v.exit_at))
    assert by_day
    for spans in by_day.values():
        spans.sort()
        for (_, end), (start, _) in zip(spans, spans[1:]):
            assert end <= start, spans
    for d in reports.attendance_days(t, policy).collect():
        assert d.period_minute <= d.period_minute_total
