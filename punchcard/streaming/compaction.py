"""Merging the small files that a stream leaves in a table, while it goes on.

A stream writes each micro-batch to folders of its own, ``<day>/<batch_id>``. After
months that is a great many small files. ``compact`` writes the rows of finished days
once more, in few large files beside the table, and then notes in a ledger up to which
batch each day is merged. That note is one file, so it is either there or not:

* A reader that started before it reads the small files, which stay where they are.
* A reader that starts after it reads the merged rows, and the small files of later
  batches only, so late rows of a merged day are taken in as ever.
* A run that stops before it has changed nothing; the next one writes the same again.
"""

from __future__ import annotations

import math

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from punchcard.functions import timecols as tc

LEDGER = "day date, up_to long, noted_at timestamp"
# Rows of one merged file.
FILE_ROWS = 20_000_000


def _merged_up_to(spark: SparkSession, path: str, day: str) -> Column | None:
    """The batch up to which the rows of a day are merged (-1: none), as an expression
    that prunes folders. The ledger has a row for each finished day and merge."""
    try:
        ledger = spark.read.schema(LEDGER).parquet(f"{path}-merged-days")
    except AnalysisException:  # nothing was ever merged
        return None
    known = ledger.groupBy("day").agg(F.max("up_to").alias("up_to")).collect()
    pairs = [x for r in known for x in (tc.date_literal(r.day), F.lit(r.up_to).cast("long"))]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), F.col(day)), F.lit(-1)) if pairs else None


def batch_rows(spark: SparkSession, path: str, schema: StructType, day: str = "work_day") -> DataFrame:
    """Every row of a streamed table once, with the batch_id that wrote or merged it."""
    schema = StructType([f for f in schema.fields if f.name != "batch_id"])
    rows = spark.read.schema(StructType([*schema.fields, StructField("batch_id", LongType())])).parquet(path)
    up_to = _merged_up_to(spark, path, day)
    if up_to is None:
        return rows
    merged = spark.read.schema(StructType([*schema.fields, StructField("up_to", LongType())])).parquet(f"{path}-merged")
    return rows.where(F.col("batch_id") > up_to).unionByName(merged.where(F.col("up_to") == up_to).withColumnRenamed("up_to", "batch_id"))


def compact(spark: SparkSession, path: str, schema: StructType, finished: Column, day: str = "work_day") -> int:
    """Merge the small files of the days for which ``finished`` holds. Returns how many
    days were merged: those with new batches since the last time.

    The latest batch may still be under way, so it is left for the next run."""
    rows = batch_rows(spark, path, schema, day)
    last = spark.read.parquet(path).agg(F.max("batch_id")).first()[0]
    if last is None:
        return 0
    up_to = _merged_up_to(spark, path, day)
    settled = rows.where(finished & (F.col("batch_id") < last))
    new = settled if up_to is None else settled.where(F.col("batch_id") > up_to)
    days = new.groupBy(day).agg(F.count(F.lit(1)).alias("_n")).select(day)
    chosen = [r[0] for r in days.collect()]  # calendar days
    if not chosen:
        return 0
    some = settled.where(F.col(day).isin(chosen))
    parts = math.ceil(some.count() / len(chosen) / FILE_ROWS)
    (some.withColumn("up_to", F.lit(last - 1).cast("long")).drop("batch_id")
     .repartition(day, F.pmod(F.xxhash64(*(c for c in schema.names if c != day)), F.lit(parts)))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(day, "up_to").parquet(f"{path}-merged"))
    (spark.createDataFrame([(d, last - 1) for d in chosen], "day date, up_to long").withColumn("noted_at", F.current_timestamp())
     .coalesce(1).write.mode("append").parquet(f"{path}-merged-days"))
    return len(chosen)


def replaced_folders(spark: SparkSession, path: str, unread_since: str, day: str = "work_day") -> DataFrame:
    """The (day, batch_id) folders of small files that were merged before
    ``unread_since``, a time before which every reader still running has started.
    Nothing reads them any more, so they can be deleted with the tools of the storage."""
    ledger = spark.read.schema(LEDGER).parquet(f"{path}-merged-days").where(F.col("noted_at") < F.lit(unread_since).cast("timestamp"))
    merged = ledger.groupBy(F.col("day").alias(day)).agg(F.max("up_to").alias("up_to"))
    return spark.read.parquet(path).select(day, "batch_id").distinct().join(merged, day).where("batch_id <= up_to").select(day, "batch_id")
