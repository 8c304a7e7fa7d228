"""Physical plans: the period reaches the Parquet scan, only needed columns are
read, swipes are shuffled once, and no plan holds a nested-loop or cartesian
join, a Python UDF or a window without a partition."""

from __future__ import annotations

import re

import pytest

from punchcard import jobs
from punchcard.plans import analytics as an
from punchcard.plans import reports
from punchcard.sources.tables import load_tables
from tests.helpers import rows

FORBIDDEN = ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython",
             "SinglePartition")


def plan_text(df, capsys) -> str:
    df.explain(mode="formatted")
    return capsys.readouterr().out


@pytest.fixture(scope="module")
def tables(spark, sf0001):
    return load_tables(spark, sf0001)


def _frames(t):
    roster = reports.ro.roster_for(t, jobs.STANDARD)
    return {
        "summary": reports.daily_summary_rows(t, jobs.STANDARD),
        "detail": reports.attendance_visits(t, jobs.DETAIL),
        "lunch": reports.attendance_visits(t, jobs.LUNCH_SUMMARY),
        "calendar": reports.attendance_visits(t, jobs.CALENDAR_DETAIL),
        "spans": an.continuous_presence_spans(reports.attendance_visits(t, jobs.STANDARD)),
        "ranking": an.late_arrival_ranking(reports.daily_summary_rows(t, jobs.STANDARD, include_absent=False), 540),
        "hourly": an.hourly_on_site_count(reports.attendance_visits(t, jobs.STANDARD, roster), roster),
    }


def test_no_forbidden_operators(tables, capsys):
    for name, df in _frames(tables).items():
        text = plan_text(df, capsys)
        for op in FORBIDDEN:
            assert op not in text, (name, op)
        for spec in re.findall(r"Window \[.*?\], \[(.*?)\]", text):
            assert spec.strip(), (name, "window without partition")


def test_period_is_pushed_to_the_scan_and_columns_pruned(tables, capsys):
    text = plan_text(reports.attendance_days(tables, jobs.STANDARD), capsys)
    scans = [line for line in text.splitlines() if "PushedFilters" in line and "event_at" in line]
    assert any("GreaterThanOrEqual(event_at" in s and "LessThan(event_at" in s for s in scans), scans
    log_schema = [line for line in text.splitlines() if "ReadSchema" in line and "event_at" in line]
    assert log_schema and all("loaded_at" not in s and "event_on" not in s for s in log_schema), log_schema


@pytest.mark.parametrize("policy", [jobs.STANDARD, jobs.LUNCH_SUMMARY], ids=["standard", "lunch"])
def test_swipes_are_shuffled_once(tables, capsys, policy):
    text = plan_text(reports.attendance_days(tables, policy), capsys)
    assert "SortMergeJoin" not in text
    exchanges = re.findall(r"Exchange\s*\nInput \[\d+\]: \[([^\]]*)\]\nArguments: hashpartitioning\(([^)]*)\)",
                           text)
    day_shuffles = [args for cols, args in exchanges if "event_at" in cols]
    assert len(day_shuffles) == 1, exchanges
    assert day_shuffles[0].startswith("employee_id") and "work_day" in day_shuffles[0]


def test_lunch_splits_busy_days_alone(tables, capsys):
    """A log that could hold busy days but has none takes one pass; with some, only those are ordered in buckets."""
    def visits(most):
        return reports.attendance_visits(tables, jobs.LUNCH_SUMMARY.replace(hot_day_rows=most))
    largest = reports.sw.day_counts(reports.period_swipes(tables, jobs.LUNCH_SUMMARY)).agg({"_rows": "max"}).first()[0]
    none, some = plan_text(visits(largest), capsys), plan_text(visits(largest - 1), capsys)
    assert "_bucket" not in none and "Union" not in none
    assert "_bucket" in some
    assert rows(visits(8)) == rows(visits(None))
