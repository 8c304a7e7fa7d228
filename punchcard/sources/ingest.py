"""Ingestion of raw gate-log files into a clean swipe table.

The clean table holds one row per good log id, partitioned by business day
(``work_day``); rejected rows go to a quarantine table with one reason each,
partitioned by the date they were loaded. Both writes replace whole
partitions, so re-running a load or a merge never duplicates an id.

Shuffle plan: copies of a log row are identical, so they share business day
and load date. De-duplication shuffles on (business day, id bucket); that one
exchange both removes copies and groups rows for the day-partitioned write,
so each task writes a few large files instead of one file per day.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from punchcard.functions import timecols as tc
from punchcard.functions.joins import broadcast_if_bounded, row_count
from punchcard.operators.swipes import LOG_COLUMNS
from punchcard.sources.storage import finish_replacements, replace_partitions, stored
from punchcard.sources.tables import LOG_SCHEMA

# Swipe types a gate can record: 1 IN, 2 OUT, 3 other passage.
VALID_TYPES = (1, 2, 3)
# Rejection reasons, in the order they are tested.
REASONS = ("no_employee", "unknown_employee", "bad_type")

SWIPE_COLUMNS = LOG_COLUMNS + ["work_day"]
# Log rows per id bucket: each (business day, bucket) becomes one task and one file.
ROWS_PER_BUCKET = 50_000_000
QUARANTINE_COLUMNS = ["id", "employee_id", "event_at", "reason"]
SWIPE_SCHEMA = StructType([*LOG_SCHEMA.fields, StructField("work_day", DateType())])
QUARANTINE_SCHEMA = "id long, employee_id long, event_at timestamp_ntz, reason string, loaded_on date"


def read_log_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Raw log files read with the declared log schema (never inferred)."""
    return spark.read.schema(LOG_SCHEMA).parquet(*([paths] if isinstance(paths, str) else paths))


def classify(log: DataFrame, employees: DataFrame, cutoff: int, max_broadcast_rows: int = 2_000_000) -> DataFrame:
    """Log rows with ``work_day``, ``loaded_on`` and ``reason`` (NULL when the
    row is good, else the first failed test)."""
    known = employees.select(F.col("id").alias("employee_id"), F.lit(True).alias("_known")).distinct()
    rows = log.join(broadcast_if_bounded(known, employees, max_broadcast_rows), "employee_id", "left")
    t = F.col("employee_turnstile_log_type_id")
    reason = (F.when(F.col("employee_id").isNull(), F.lit(REASONS[0]))
              .when(F.col("_known").isNull(), F.lit(REASONS[1]))
              .when(t.isNull() | ~t.isin(*VALID_TYPES), F.lit(REASONS[2])))
    return rows.select(*log.columns, tc.business_day("event_at", cutoff).alias("work_day"),
                       F.col("loaded_at").cast("date").alias("loaded_on"), reason.alias("reason"))


def distinct_by_id(rows: DataFrame, partition_col: str, buckets: int, first: Column | None = None) -> DataFrame:
    """Keep one row per id, the lowest by ``first``, with one shuffle on (partition
    column, id bucket). Each task sorts its rows, which can spill, and the write by
    partition uses the same order."""
    w = Window.partitionBy(partition_col, "_bucket", "id").orderBy(F.lit(0) if first is None else first)
    return (rows.withColumn("_bucket", F.pmod(F.xxhash64("id"), F.lit(buckets)))
            .repartition(partition_col, "_bucket")
            .withColumn("_copy", F.row_number().over(w)).where("_copy = 1")
            .drop("_bucket", "_copy"))


def good_rows(classified: DataFrame, buckets: int = 8) -> DataFrame:
    return distinct_by_id(classified.where(F.col("reason").isNull()), "work_day", buckets).select(*SWIPE_COLUMNS)


def bad_rows(classified: DataFrame, buckets: int = 8) -> DataFrame:
    return (distinct_by_id(classified.where(F.col("reason").isNotNull()), "loaded_on", buckets)
            .select(*QUARANTINE_COLUMNS, "loaded_on"))


def _write(rows: DataFrame, path: str, partition_col: str) -> None:
    rows.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(partition_col).parquet(path)


def id_buckets(log: DataFrame) -> int:
    """Buckets per business day for a log of this size (a footer row count)."""
    return max(1, math.ceil(row_count(log) / ROWS_PER_BUCKET))


def ingest(log: DataFrame, employees: DataFrame, cutoff: int, table_path: str, quarantine_path: str,
           buckets: int | None = None) -> None:
    """Load log rows into the clean swipe table and the quarantine, replacing
    both. Running it again over the same files yields the same tables."""
    buckets = buckets or id_buckets(log)
    classified = classify(log, employees, cutoff)
    _write(good_rows(classified, buckets), table_path, "work_day")
    _write(bad_rows(classified, buckets), quarantine_path, "loaded_on")


def merge(batch: DataFrame, employees: DataFrame, cutoff: int, table_path: str, quarantine_path: str,
          buckets: int | None = None) -> None:
    """Upsert a batch of log rows by id into existing tables.

    Only the business days (and load dates) the batch touches are rewritten:
    their stored rows are unioned with the batch, the incoming row wins for an
    id already present, and the partitions are replaced. Merging the same
    batch again rewrites the same partitions with the same rows.
    """
    classified = stored(classify(batch, employees, cutoff), "classified")
    good = F.col("reason").isNull()
    _merge_into(classified.where(good).select(*SWIPE_COLUMNS), table_path, "work_day", buckets)
    _merge_into(classified.where(~good).select(*QUARANTINE_COLUMNS, "loaded_on"), quarantine_path, "loaded_on", buckets)


def _merge_into(incoming: DataFrame, path: str, partition_col: str, buckets: int | None) -> None:
    spark = incoming.sparkSession
    finish_replacements(spark, path)
    # One row per calendar day (or load date) in the batch.
    touched = incoming.select(partition_col).distinct()
    table = spark.read.schema(incoming.schema).parquet(path)  # also when no file is there yet
    buckets = buckets or id_buckets(table.unionByName(incoming))
    # Copies of a row share its day, so those that are stored meet the incoming one in the same task.
    rows = (incoming.withColumn("_stored", F.lit(False))
            .unionByName(table.join(F.broadcast(touched), partition_col, "left_semi").withColumn("_stored", F.lit(True))))
    replace_partitions(distinct_by_id(rows, partition_col, buckets, F.col("_stored")).select(*incoming.columns), path, partition_col)


def read_swipe_table(spark: SparkSession, table_path: str) -> DataFrame:
    return spark.read.schema(SWIPE_SCHEMA).parquet(table_path)


def read_quarantine(spark: SparkSession, quarantine_path: str) -> DataFrame:
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(quarantine_path).select(*QUARANTINE_COLUMNS)
