"""Working-time limits against a count of every minute, and headcounts against exact ones."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from punchcard import jobs
from punchcard.plans import workforce as wf
from punchcard.sources.storage import new_table_path
from tests.test_presence import VISITS

MONDAY = dt.datetime(2024, 1, 1)


def over_limit(stays: list[tuple[int, int]], window: int, limit: int) -> list[tuple[int, int, int]]:
    """Spans over the limit, from the load at every minute."""
    at_work = np.zeros(max(b for _, b in stays) + window + 2, int)
    for a, b in stays:
        at_work[a:b] = 1
    total = np.concatenate(([0], np.cumsum(at_work)))
    load = np.array([total[t] - total[max(0, t - window)] for t in range(len(total))])
    out, start = [], None
    for t in range(1, len(load)):
        if load[t] > limit and load[t - 1] <= limit:
            start = t - 1
        if load[t] <= limit and load[t - 1] > limit:
            out.append((start, t, int(load[start:t + 1].max())))
    return out


def test_hours_within_any_seven_days(spark):
    r = random.Random(2)
    stays = {7: [(d * 1440 + 480, d * 1440 + 1080) for d in range(5)]}  # Monday to Friday, 08:00 to 18:00
    stays |= {e: [(a := r.randrange(40_000), a + r.randrange(-30, 900)) for _ in range(60)] for e in range(10, 30)}
    stays = {e: [(a, b) for a, b in s] for e, s in stays.items()}
    rows = [(e, MONDAY + dt.timedelta(minutes=a), MONDAY + dt.timedelta(minutes=b)) for e, s in stays.items() for a, b in s]
    got = wf.rolling_hours_limit(spark.createDataFrame(rows, VISITS)).collect()
    minute = dt.timedelta(minutes=1)
    found = sorted((x.employee_id, (x.over_from - MONDAY) // minute, (x.over_to - MONDAY) // minute, x.peak_minutes) for x in got)
    assert found == sorted((e, *x) for e, s in stays.items() for x in over_limit(s, 10_080, 2880))
    assert [(f"{x.over_from:%a %H:%M}", f"{x.over_to:%a %H:%M}", x.peak_minutes) for x in got if x.employee_id == 7] == [("Fri 16:00", "Mon 10:00", 3000)]


@pytest.fixture(scope="module")
def swipes(spark, sf001):
    return jobs._known_swipes(jobs._log(spark, sf001), jobs.STANDARD.cutoff)


def test_headcounts_of_periods_from_daily_sketches(spark, sf001, swipes):
    employees, path = jobs._tables(spark, sf001).employee, new_table_path(spark, "headcounts")
    wf.store_headcounts(swipes, employees, path)
    wf.store_headcounts(swipes.where("work_day < '2024-01-10'"), employees, path)  # again
    got = {tuple(r)[:3]: r.approx_employees for r in wf.period_headcount(spark, path, jobs.PERIOD_START, jobs.PERIOD_END).collect()}
    assert len({k[1:] for k in got}) == 1 + 13 + 3
    org = employees.select(F.col("id").alias("employee_id"), "organization_id")
    for start, end in ((jobs.PERIOD_START, jobs.PERIOD_END), (dt.date(2024, 2, 1), dt.date(2024, 2, 29)), (dt.date(2024, 1, 8), dt.date(2024, 1, 14))):
        exact = swipes.where(F.col("work_day").between(start, end)).join(org, "employee_id").groupBy("organization_id").agg(F.count_distinct("employee_id").alias("n"))
        for r in exact.collect():
            assert abs(got[r.organization_id, start, end] - r.n) <= 0.05 * r.n


def test_forecast_beats_last_week_and_ignores_later_days(spark, sf001, swipes):
    employees = jobs._tables(spark, sf001).employee
    got = {(r.organization_id, r.date): r for r in wf.expected_headcount(swipes, employees, jobs.FORECAST_FROM, jobs.PERIOD_END).collect()}
    assert {d for _, d in got} == {jobs.FORECAST_FROM + dt.timedelta(days=i) for i in range(28)}
    assert all((r.present is None) == (d > jobs.PERIOD_END) and r.expected >= 0 for (_, d), r in got.items())
    later = [(k, r) for k, r in got.items() if r.present is not None and k[1] >= jobs.FORECAST_FROM + dt.timedelta(days=7)]
    smooth = sum((r.expected - r.present) ** 2 for _, r in later)
    naive = sum((got[o, d - dt.timedelta(days=7)].present - r.present) ** 2 for (o, d), r in later)
    assert smooth < naive
    monday = dt.date(2024, 3, 18)
    early = wf.expected_headcount(swipes.where(F.col("work_day") < monday), employees, jobs.FORECAST_FROM, monday - dt.timedelta(days=1)).collect()
    assert all(abs(r.expected - got[r.organization_id, r.date].expected) < 1e-9 for r in early)
