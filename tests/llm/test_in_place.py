from __future__ import annotations

import pandas as pd
from pyspark.sql import functions as F

from punchcard.llm import in_place


def looked_up(made, rows):
    """A column function that gives each row its decision."""
    decisions = in_place.store_decisions(made, rows)

    def decision(file: pd.Series, row: pd.Series) -> pd.Series:
        return pd.Series(decisions.find(file, row))
    return F.pandas_udf(decision, "binary")


def test_each_row_gets_its_own_decision(spark, tmp_path, monkeypatch):
    """Several files and row groups, read in pieces; a third of the rows has no decision."""
    monkeypatch.setattr(in_place, "SHELF_ROWS", 2_000)
    monkeypatch.setattr(in_place, "WINDOW_ROWS", 700)
    path = str(tmp_path / "rows")
    rows = spark.range(30_000).select(F.col("id").alias("doc_id"), F.col("id").cast("string").alias("text"), F.lit("mine").alias("_metadata"))
    rows.repartition(5).write.option("parquet.block.size", 20_000).parquet(path)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "50k")
    try:
        docs = in_place.placed(spark.read.parquet(path), "doc_id", "text")
        made = docs.where("doc_id % 3 > 0").select("file", "row", F.encode("text", "utf-8").alias("decision"))
        decision = looked_up(made, 30_000)
        got = docs.select("doc_id", F.decode(decision("file", "row"), "utf-8").alias("d"))
        assert got.count() == 30_000
        assert got.where("(doc_id % 3 = 0 and d is not null) or (doc_id % 3 > 0 and not d <=> string(doc_id))").isEmpty()
        assert got.where("d is not null").count() == 20_000
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_rows_that_are_not_stored_and_no_decisions(spark):
    docs = in_place.placed(spark.createDataFrame([(1, "a"), (None, None)], "doc_id long, text string"), "doc_id")
    decision = looked_up(docs.where("false").select("file", "row", F.lit(b"").alias("decision")), 2)
    assert sorted((r.doc_id or 0, r.d) for r in docs.select("doc_id", decision("file", "row").alias("d")).collect()) == [(0, None), (1, None)]
