"""Ready-to-run corpus jobs taking ``(spark, folder)``; the folder holds the
tables as ``<name>.parquet``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from punchcard.llm import (balanced_shards, decontaminate, filter_audit, pivot_vectors, repeated_text, shared_lines, simhash, source_mix,
                           token_totals, toxicity, training_order)
from punchcard.sources.storage import new_table_path, stored


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicate_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Documents grouped by SimHash fingerprints of four-word shingles within four bits."""
    return simhash.simhash_groups(_table(spark, folder, "documents"), shingle=4, max_bits=4)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words that each document keeps once passages of 13 words or more from earlier documents are removed."""
    cut = repeated_text.remove_repeated_text(_table(spark, folder, "documents"), length=13)
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """All documents mixed by source: weights 5, 2, 1 in turn, 1.5 times the words, at most two epochs."""
    return source_mix.mixed_documents(_table(spark, folder, "documents"), weights=(5, 2, 1), share=1.5, most=2.0)


def byte_balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 40 shards of nearly equal bytes, equal texts together."""
    placed = balanced_shards.shard_documents(_table(spark, folder, "documents"), shards=40)
    return placed.select("*", F.lit("bytes").alias("law"), F.lit(None).cast("int").alias("grown_shard"))


def held_out(doc_id: str = "doc_id") -> Column:
    """A fixed quarter of the documents, whose labels no model sees."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string")), F.lit(4)) == 2


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.Model:
    """A model learned from the labelled documents that are not held out."""
    return toxicity.train(toxicity.labelled_texts(docs, labels.where(~held_out())))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of a toxic label for every document, with the toxic passages."""
    docs = _table(spark, folder, "documents")
    model = toxicity_model(docs, _table(spark, folder, "labels"))
    scored = docs.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), toxicity.toxicity(docs["text"], model).alias("t"))
    return scored.select("doc_id", "held_out", "t.score", (F.col("t.score") >= 0.3).cast("int").alias("predicted"), "t.segments")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that occur in documents, with the place and the measures of each match."""
    return decontaminate.contaminated_passages(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings grouped by cosine of 0.9 or more."""
    return pivot_vectors.near_vectors(_table(spark, folder, "embeddings"), cosine=0.9)


def _ranks_file() -> str:
    """The multilingual vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def training_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents written as token shards in random order; each record as read
    back from its shard, with the documents that it holds."""
    index, shards = training_order.write_training_order(_table(spark, folder, "documents"), _ranks_file())
    return training_order.shard_records(shards).join(index, "slot")


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token totals by source and language after three batches: documents arrive
    with a count estimated from their bytes, exact counts revise it, and exact
    copies of earlier documents go."""
    docs, version, table = _table(spark, folder, "documents"), "byte-bpe-multi-50k", new_table_path(spark, "token-totals")
    estimate = F.ceil(F.coalesce(F.octet_length("text"), F.lit(0)) / 4)
    token_totals.commit(table, "arrival", token_totals.inserted(docs.withColumn("_estimate", estimate), version, "_estimate"))
    counts = stored(token_totals.count_tokens(docs, _ranks_file()), "token-counts")
    token_totals.commit(table, "exact-counts", token_totals.revised(counts.withColumn("estimate", F.ceil(F.col("n_bytes") / 4)), version, "estimate", "n_tokens"))
    texts = counts.where("text_hash is not null")
    first = texts.groupBy("text_hash").agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "source", "lang", "n_tokens")).alias("first"))
    token_totals.commit(table, "copies", token_totals.deleted(texts, version).union(token_totals.inserted(first.select("first.*"), version)))
    return token_totals.totals(spark, table)


def common_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What each document keeps once lines that ten documents or more share are removed."""
    cut = shared_lines.remove_common_lines(_table(spark, folder, "documents"), min_docs=10, min_chars=1)
    return cut.select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))


def filter_order_audit(spark: SparkSession, folder: str) -> DataFrame:
    """What five quality filters remove from each language at each place of every order."""
    counts = filter_audit.failure_counts(spark, f"{folder}/documents.parquet", _table(spark, folder, "labels"))
    return filter_audit.filter_interactions(counts)
