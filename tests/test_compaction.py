"""Merging a streamed table's small files changes no row for any reader. The rows are made up."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StructField, StructType

from punchcard.sources.storage import new_table_path
from punchcard.streaming import compaction

SCHEMA = StructType([StructField("id", LongType()), StructField("work_day", DateType())])
DAYS = [dt.date(2024, 1, d) for d in range(1, 6)]


def write(spark, path, batch, ids):
    """A micro-batch as the stream writes it, over all days."""
    rows = spark.createDataFrame([(i, DAYS[i % 5]) for i in ids], SCHEMA).withColumn("batch_id", F.lit(batch).cast("long"))
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("work_day", "batch_id").parquet(path)


def ids(df):
    return Counter(r.id for r in df.select("id").collect())


def test_readers_see_every_row_once(spark):
    path = new_table_path(spark, "small-files")
    finished = F.col("work_day") < "2024-01-04"

    def table():
        return compaction.batch_rows(spark, path, SCHEMA)
    for b in range(4):
        write(spark, path, b, range(b * 20, b * 20 + 20))
    early = table()
    assert compaction.compact(spark, path, SCHEMA, finished) == 3
    merged = table()
    assert len([f for f in merged.inputFiles() if "-merged/" in f]) == 3  # one file for each finished day
    assert ids(early) == ids(merged) == Counter(range(80))
    assert merged.where("work_day = '2024-01-01' and batch_id < 2").isEmpty()  # the merged rows carry the last batch merged
    assert compaction.compact(spark, path, SCHEMA, finished) == 0  # again, with nothing new

    write(spark, path, 3, range(60, 90))  # the last batch runs again after a stop, with more rows
    write(spark, path, 4, [100])  # a late row for the first day
    assert ids(table()) == Counter([*range(90), 100])
    write(spark, path, 5, [101])
    assert compaction.compact(spark, path, SCHEMA, finished) == 3
    assert ids(table()) == Counter([*range(90), 100, 101])
    gone = compaction.replaced_folders(spark, path, "2200-01-01").collect()
    assert {(r.work_day, r.batch_id) for r in gone} >= {(d, b) for d in DAYS[:3] for b in range(4)}
    assert all(r.work_day in DAYS[:3] and r.batch_id <= 4 for r in gone)
    assert compaction.replaced_folders(spark, path, "2000-01-01").isEmpty()


def test_a_merge_that_stopped_changes_nothing(spark):
    path = new_table_path(spark, "small-files")
    for b in range(3):
        write(spark, path, b, range(b * 20, b * 20 + 20))
    half = spark.createDataFrame([(0, DAYS[0], 1)], "id long, work_day date, up_to long")  # written, but never noted
    half.write.partitionBy("work_day", "up_to").parquet(f"{path}-merged")
    assert ids(compaction.batch_rows(spark, path, SCHEMA)) == Counter(range(60))
    assert compaction.compact(spark, path, SCHEMA, F.lit(True)) == 5
    assert ids(compaction.batch_rows(spark, path, SCHEMA)) == Counter(range(60))
