"""Ingestion, merge, incremental refresh and publishing write the tables they
promise, and running them again changes nothing."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from punchcard import jobs
from punchcard.plans import reports
from punchcard.sources import ingest
from punchcard.sources.storage import new_table_path
from punchcard.sources.tables import load_tables, table_path
from tests.helpers import assert_same, rows


def _local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def test_ingest_splits_good_and_bad_rows(spark, sf0001):
    t = load_tables(spark, sf0001)
    home = new_table_path(spark, "ingest-test")
    log = ingest.read_log_files(spark, table_path(sf0001, "employee_turnstile_log"))
    ingest.ingest(log, t.employee, 420, f"{home}/swipes", f"{home}/quarantine")
    good = ingest.read_swipe_table(spark, f"{home}/swipes")
    bad = ingest.read_quarantine(spark, f"{home}/quarantine")
    assert good.count() == good.select("id").distinct().count()
    assert bad.count() == bad.select("id").distinct().count()
    all_ids = t.log.select("id").distinct()
    assert good.select("id").union(bad.select("id")).count() == all_ids.count()
    assert good.join(bad, "id").count() == 0
    assert {r.reason for r in bad.select("reason").distinct().collect()} <= set(ingest.REASONS)
    assert good.where(~F.col("employee_turnstile_log_type_id").isin(1, 2, 3)).count() == 0
    assert any(name.startswith("work_day=") for name in os.listdir(_local(f"{home}/swipes")))
    before = rows(good)
    ingest.ingest(log, t.employee, 420, f"{home}/swipes", f"{home}/quarantine")
    assert_same(rows(ingest.read_swipe_table(spark, f"{home}/swipes")), before, "rerun")


def test_merge_equals_full_load_and_is_idempotent(spark, sf0001):
    t = load_tables(spark, sf0001)
    full_home, home = new_table_path(spark, "full"), new_table_path(spark, "merged")
    ingest.ingest(t.log, t.employee, 420, f"{full_home}/swipes", f"{full_home}/quarantine")
    early = t.log.where(F.col("loaded_at") < F.lit("2024-03-01").cast("timestamp_ntz"))
    late = t.log.where(F.col("loaded_at") >= F.lit("2024-03-01").cast("timestamp_ntz"))
    ingest.ingest(early, t.employee, 420, f"{home}/swipes", f"{home}/quarantine")
    ingest.merge(late, t.employee, 420, f"{home}/swipes", f"{home}/quarantine")
    expected = rows(ingest.read_swipe_table(spark, f"{full_home}/swipes"))
    assert_same(rows(ingest.read_swipe_table(spark, f"{home}/swipes")), expected, "merged")
    ingest.merge(late, t.employee, 420, f"{home}/swipes", f"{home}/quarantine")
    assert_same(rows(ingest.read_swipe_table(spark, f"{home}/swipes")), expected, "merged twice")
    assert_same(rows(ingest.read_quarantine(spark, f"{home}/quarantine")),
                rows(ingest.read_quarantine(spark, f"{full_home}/quarantine")), "quarantine")


def test_catalog_tables_give_the_same_report(spark, sf0001):
    from punchcard.sources.tables import SCHEMAS, load_catalog_tables
    files = load_tables(spark, sf0001)
    for name in SCHEMAS:
        spark.read.parquet(table_path(sf0001, name)).createOrReplaceTempView(name)
    catalog = load_catalog_tables(spark)
    assert_same(rows(reports.daily_attendance(catalog, jobs.STANDARD)),
                rows(reports.daily_attendance(files, jobs.STANDARD)), "catalog")


def test_late_swipe_impact_sorts_no_report(spark, sf0001, monkeypatch):
    monkeypatch.setattr(reports, "ordered", lambda *args: 1 / 0)
    assert jobs.late_swipe_impact(spark, sf0001).count() > 0
