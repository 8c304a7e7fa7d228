"""The SQL table functions equal the DataFrame reports, per employee too."""

from __future__ import annotations

from pyspark.sql import functions as F

from punchcard import jobs
from punchcard.plans import reports
from punchcard.plans.table_functions import register_table_functions
from punchcard.sources.tables import load_tables
from tests.helpers import assert_same, rows

CALL = ("DATE'2024-01-01', DATE'2024-03-31', {org}, {emp}, NULL, NULL, '09:00', '18:00', '07:00', "
        "TIMESTAMP_NTZ'2024-03-31 23:59:00'")


def test_visit_report_for_one_employee(spark, sf0001):
    t = load_tables(spark, sf0001)
    register_table_functions(spark, t)
    detail = reports.visit_detail(t, jobs.DETAIL)
    emp, org = (t.employee.join(detail.select(F.col("employee_id").alias("id")).distinct(), "id")
                .orderBy("id").select("id", "organization_id").first())
    one = spark.sql(f"SELECT * FROM visit_report({CALL.format(org=org, emp=emp)})")
    assert_same(rows(one), rows(detail.where(F.col("employee_id") == emp)), "one employee")
    assert one.count() > 0
    other_org = spark.sql(f"SELECT * FROM visit_report({CALL.format(org=(org or 0) + 1000, emp=emp)})")
    assert other_org.count() == 0
    unknown = spark.sql(f"SELECT * FROM visit_report({CALL.format(org='NULL', emp=-1)})")
    assert unknown.count() == 0


def test_attendance_report_lateness_equals_late_summary(spark, sf0001):
    t = load_tables(spark, sf0001)
    register_table_functions(spark, t)
    late = spark.sql("SELECT * FROM attendance_report(DATE'2024-01-01', DATE'2024-03-31', NULL, 2, '09:00', NULL, "
                     "NULL, '09:00', '18:00', '07:00', true, TIMESTAMP_NTZ'2024-03-31 23:59:00')")
    assert_same(rows(late), rows(reports.daily_attendance(t, jobs.LATE)), "late")


def test_busy_days_are_ordered_in_chunks(spark, sf0001):
    """With a bound of eight swipes most days are split, and both reports stay as they are."""
    t = load_tables(spark, sf0001)
    register_table_functions(spark, t, hot_day_rows=8)
    one = spark.sql(f"SELECT * FROM visit_report({CALL.format(org='NULL', emp='NULL')})")
    assert_same(rows(one), rows(reports.visit_detail(t, jobs.DETAIL)), "visits")
    days = spark.sql("SELECT * FROM attendance_report(DATE'2024-01-01', DATE'2024-03-31', NULL, 2, NULL, NULL, "
                     "NULL, '09:00', '18:00', '07:00', false, TIMESTAMP_NTZ'2024-03-31 23:59:00')")
    assert_same(rows(days), rows(reports.daily_attendance(t, jobs.STANDARD)), "days")
