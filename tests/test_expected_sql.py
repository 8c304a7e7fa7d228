"""Every query that has expected-result SQL returns exactly the SQL's rows and columns."""

from __future__ import annotations

import pytest

from punchcard import jobs
from punchcard.plans import expected_sql
from tests.helpers import assert_same, duck, rows, sql_rows

NAMES = sorted(n for n in expected_sql.QUERIES if hasattr(jobs, n))


@pytest.fixture(scope="module")
def small_con(sf0001):
    return duck(sf0001)


@pytest.fixture(scope="module")
def odd_con(odd):
    return duck(odd)


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql_small(spark, sf0001, small_con, name):
    df = getattr(jobs, name)(spark, sf0001)
    cols, expected = sql_rows(small_con, expected_sql.QUERIES[name])
    assert df.columns == cols
    assert_same(rows(df), expected, name)


ODD_NAMES = ["daily_attendance", "visit_detail", "visit_detail_with_trailing_row", "lunch_adjusted_attendance",
             "calendar_day_visits", "lunch_adjusted_visits", "late_attendance_day_scope", "assignment_history",
             "assignment_overlap_report", "sequence_swipes", "pair_visits", "orphan_card_report",
             "double_swipe_report", "swipe_pattern_profile", "unpaired_swipes", "organization_daily_headcount",
             "swipe_quarantine", "day_mismatch_audit"]


@pytest.mark.parametrize("name", ODD_NAMES)
def test_matches_sql_on_dirty_tables(spark, odd, odd_con, name):
    df = getattr(jobs, name)(spark, odd)
    _, expected = sql_rows(odd_con, expected_sql.QUERIES[name])
    assert_same(rows(df), expected, name)
