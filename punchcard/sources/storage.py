"""Where jobs keep intermediate and published tables.

Everything is written under the folder the cluster names in
``spark.checkpoint.dir`` (a location every executor can reach), never under a
machine-local temporary folder.
"""

from __future__ import annotations

import math
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def checkpoint_dir(spark: SparkSession) -> str:
    """The checkpoint folder of the session, in storage that all executors share.

    It is ``spark.checkpoint.dir`` as the cluster sets it. Where that is unset,
    a session that runs inside one machine gets a temporary folder; on a cluster
    it is an error, because executors cannot read each other's local folders.
    """
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if not configured:
            if not re.fullmatch(r"local(\[.*\])?", sc.master):
                raise RuntimeError("set spark.checkpoint.dir to a folder that every executor can reach")
            configured = tempfile.mkdtemp(prefix="punchcard-")
        sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint folder and drop its lineage,
    so later stages neither recompute it nor lose it with an executor."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def new_table_path(spark: SparkSession, name: str) -> str:
    """A fresh folder for a table written by this run."""
    return f"{checkpoint_dir(spark).rstrip('/')}/tables/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a compressed table in the shared folder and read it back.

    Later stages then start from the written rows, whatever happens to the
    executors that made them."""
    spark = df.sparkSession
    path = new_table_path(spark, name)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def table_home(spark: SparkSession, name: str) -> str:
    """Stable location of a published table under the shared checkpoint
    folder, so that publishing again replaces it."""
    base = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir(spark)
    return f"{base.rstrip('/')}/published/{name}"


JOURNAL = "change string, number long, applied boolean"
# Changed rows per part of each partition: a part is sorted and written by one task.
ROWS_PER_PART = 50_000_000


def replace_partitions(rows: DataFrame, path: str, partition_col: str) -> None:
    """Replace the partitions of the table at ``path`` that ``rows`` touch.

    ``rows`` may read the table itself. They are written beside it first and noted
    in a journal; if the job stops while Spark replaces the partitions, the next
    ``finish_replacements`` does it again from that copy."""
    spark, change = rows.sparkSession, uuid.uuid4().hex
    finish_replacements(spark, path)
    rows = rows.select(*(c for c in rows.columns if c != partition_col), partition_col)  # last, where recovery finds it
    rows.write.parquet(f"{path}-changes/{change}")
    number = _journal(spark, path).count()
    _note(spark, path, change, number, False)
    _apply(spark, path, change, rows.schema, partition_col)
    _note(spark, path, change, number, True)


def finish_replacements(spark: SparkSession, path: str) -> None:
    """Complete replacements of partitions that a stopped job left half done.
    Jobs call this before they read a table that they are about to change."""
    open_changes = _journal(spark, path).groupBy("change", "number").agg(F.max("applied").alias("applied")).where("not applied")
    for r in open_changes.orderBy("number").collect():  # one at most, unless the replacement keeps failing
        staged = spark.read.parquet(f"{path}-changes/{r.change}")
        _apply(spark, path, r.change, staged.schema, staged.columns[-1])
        _note(spark, path, r.change, r.number, True)


def _apply(spark: SparkSession, path: str, change: str, schema, partition_col: str) -> None:
    staged = spark.read.schema(schema).parquet(f"{path}-changes/{change}")
    # Files are read in large splits of many partitions each, which one task would have to sort.
    part = F.pmod(F.xxhash64(*staged.columns), F.lit(math.ceil(staged.count() / ROWS_PER_PART) or 1))
    (staged.repartition(partition_col, part)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(partition_col).parquet(path))


def _note(spark: SparkSession, path: str, change: str, number: int, applied: bool) -> None:
    spark.createDataFrame([(change, number, applied)], JOURNAL).coalesce(1).write.mode("append").parquet(f"{path}-journal")


def _journal(spark: SparkSession, path: str) -> DataFrame:
    spark.createDataFrame([], JOURNAL).write.mode("append").parquet(f"{path}-journal")  # so that there is one to read
    return spark.read.schema(JOURNAL).parquet(f"{path}-journal")
