"""Token totals by source, language and tokenizer version, kept up to date by changes.

The totals are sums, so each batch of changes adds its own signed sums: a new
document counts up, a deleted one counts down, a revised count does both. A batch
is one folder of the table, named for the batch; committing it again replaces that
folder, so a job that died can simply run again.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from punchcard.llm.tokens import tokenizer

KEYS = ["source", "lang", "tokenizer"]
SCHEMA = "source string, lang string, tokenizer string, documents long, tokens long"


def count_tokens(docs: DataFrame, ranks_file: str) -> DataFrame:
    """doc_id, source, lang, text_hash, n_bytes and n_tokens of each row; a null text has no bytes and no tokens."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        t = tokenizer(ranks_file)
        for b in batches:
            n = pa.array([len(t.encode(x.as_py())) // 2 for x in b.column(5)], pa.int64())
            yield pa.RecordBatch.from_arrays([*b.columns[:5], n], ["doc_id", "source", "lang", "text_hash", "n_bytes", "n_tokens"])
    text = F.col("text").cast("string")
    return docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), F.col("lang").cast("string"), F.sha2(text, 256),
                       F.coalesce(F.octet_length(text), F.lit(0)).cast("long"), text).mapInArrow(
        run, "doc_id long, source string, lang string, text_hash string, n_bytes long, n_tokens long")


def inserted(counts: DataFrame, version: str, tokens: str = "n_tokens") -> DataFrame:
    """Changes for documents that arrive, from rows with source, lang and a token count (null: none)."""
    return counts.select("source", "lang", F.lit(version).alias("tokenizer"), F.lit(1).cast("long").alias("documents"),
                         F.coalesce(tokens, F.lit(0)).cast("long").alias("tokens"))


def deleted(counts: DataFrame, version: str, tokens: str = "n_tokens") -> DataFrame:
    """Changes for documents that go, with the counts they had."""
    return inserted(counts, version, tokens).withColumns({c: -F.col(c) for c in ("documents", "tokens")})


def revised(counts: DataFrame, version: str, old: str, new: str) -> DataFrame:
    """Changes for documents whose count was ``old`` and is ``new``."""
    return deleted(counts, version, old).union(inserted(counts, version, new))


def commit(table: str, batch: str, changes: DataFrame) -> None:
    """Add a batch of changes to the table, or replace it if it was committed before."""
    if not re.fullmatch(r"[\w-]+", batch):
        raise ValueError(f"not a batch name: {batch!r}")
    sums = changes.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
    sums.write.mode("overwrite").parquet(f"{table}/batch={batch}")


def totals(spark: SparkSession, table: str) -> DataFrame:
    """source, lang, tokenizer, documents, tokens over all batches; null keys are
    groups of their own, and groups that are back at nothing are left out."""
    sums = spark.read.schema(SCHEMA).parquet(table).groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
    return sums.where("documents <> 0 or tokens <> 0")
