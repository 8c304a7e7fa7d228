"""Stored tables take late rows, survive a stop and accept a merge after a clean
load. The swipes are made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from punchcard.jobs import STANDARD
from punchcard.sources import ingest, storage
from tests.builders import IN, OUT, swipe, tables
from tests.helpers import assert_same, rows


def test_merge_after_a_load_without_rejects(spark, tmp_path):
    home, employee = str(tmp_path), tables(spark, []).employee
    ingest.ingest(tables(spark, [swipe("2024-02-05 09:00:00", IN)]).log, employee, 420, f"{home}/swipes", f"{home}/bad")
    batch = tables(spark, [swipe("2024-02-05 18:00:00", OUT), swipe("2024-02-05 19:00:00", None)]).log
    ingest.merge(batch, employee, 420, f"{home}/swipes", f"{home}/bad")
    assert ingest.read_swipe_table(spark, f"{home}/swipes").count() == 2
    assert ingest.read_quarantine(spark, f"{home}/bad").count() == 1


def test_a_stopped_replacement_is_finished_later(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "table")
    old = spark.range(6).select("id", (F.col("id") % 3).cast("int").alias("day"), F.lit("old").alias("value"))
    old.write.partitionBy("day").parquet(path)
    new = spark.read.parquet(path).where("day < 2").withColumn("value", F.lit("new"))

    def stop(*args):  # after Spark has removed the old partitions
        spark.createDataFrame([(99, "half", 0), (99, "half", 1)], "id long, value string, day int").write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path)
        raise KeyboardInterrupt
    with monkeypatch.context() as m:
        m.setattr(storage, "_apply", stop)
        with pytest.raises(KeyboardInterrupt):
            storage.replace_partitions(new, path, "day")
    storage.finish_replacements(spark, path)
    want = old.withColumn("value", F.when(F.col("day") < 2, "new").otherwise("old")).select("id", "value", "day")
    assert_same(rows(spark.read.parquet(path).select("id", "value", "day")), rows(want), "finished")
    storage.finish_replacements(spark, path)
    assert spark.read.parquet(path).count() == 6


def test_replaced_partitions_are_written_whole(spark, tmp_path):
    path = str(tmp_path / "table")
    rows_of_days = spark.range(0, 40, 1, 4).select("id", (F.col("id") % 2).cast("int").alias("day"))
    storage.replace_partitions(rows_of_days, path, "day")
    assert len(spark.read.parquet(path).inputFiles()) == 2  # one task sorts and writes each day
