"""Approximate queries stay within their promised error of exact answers."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from punchcard import jobs
from punchcard.plans import reports
from punchcard.sources.tables import load_tables


def test_daily_headcount_within_five_percent(spark, sf001):
    approx = {(r.organization_id, r.work_day): r.approx_employees
              for r in jobs.approx_daily_headcount(spark, sf001).collect()}
    t = load_tables(spark, sf001)
    s = jobs._known_swipes(t.log, 420).join(t.employee.select(F.col("id").alias("employee_id"), "organization_id"),
                                            "employee_id")
    exact = {(r.organization_id, r.work_day): r.n for r in
             s.groupBy("organization_id", "work_day").agg(F.count_distinct("employee_id").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(approx[k] - n) <= 0.05 * n, (k, approx[k], n)


def test_minute_percentiles_rank_within_one_percent(spark, sf001):
    got = {r.organization_id: r for r in jobs.approx_minutes_percentiles(spark, sf001).collect()}
    days = reports.daily_summary_rows(load_tables(spark, sf001), jobs.STANDARD, include_absent=False)
    by_org = {}
    for r in days.select("organization_id", "period_minute").collect():
        by_org.setdefault(r.organization_id, []).append(r.period_minute)
    assert got.keys() == by_org.keys()
    for org, values in by_org.items():
        values.sort()
        n = len(values)
        assert got[org].rows == n
        for p, v in ((0.5, got[org].p50), (0.9, got[org].p90)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, (org, v)
            assert min(abs(rk - target) for rk in ranks) <= max(1, 0.01 * n), (org, p, v)
