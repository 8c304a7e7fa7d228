"""Near-duplicate documents by SimHash fingerprints and pivot distance tables.

A fingerprint sums up a text in 64 bits, and similar texts differ in few of
them. Fingerprints are compared through a table of their Hamming distances to
fixed reference fingerprints, kept separately for each of ``BLOCKS`` bit ranges:

* two fingerprints within ``max_bits`` bits have equal distances in at least
  ``BLOCKS - max_bits`` ranges, so equal table entries find every candidate;
* by the triangle inequality their distances to every reference differ by at
  most ``max_bits``; pairs with a larger coordinate difference are discarded;
* the survivors' bits are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from punchcard.llm.components import connected_components
from punchcard.sources.storage import stored

SEED = 42
BLOCKS = 7
# First bit of each range, and the end.
EDGES = [64 * i // BLOCKS for i in range(BLOCKS + 1)]
REFERENCES = [xxhash.xxh64_intdigest(f"reference {i}".encode()) for i in range(8)]
# Fingerprints with one table key that are compared in one piece of work.
TILE = 2048


def fingerprint(text: str | None, shingle: int = 4) -> int:
    """Each bit is the majority of that bit over the hashes of all word
    shingles, repeats included, in ASCII lower case. A text of fewer words is one
    shingle; a text without words gives 0."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle:
        return xxhash.xxh64_intdigest(joined, SEED)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate(([0], ends[:-shingle])).tolist()
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(joined[a:b], SEED) for a, b in zip(starts, (ends[shingle - 1:] - 1).tolist())])
    rows = np.frombuffer(hashes, np.uint8).reshape(-1, 8)
    ones = sum(np.unpackbits(rows[i:i + 65536], axis=1).sum(0, dtype=np.int64) for i in range(0, len(rows), 65536))
    return int.from_bytes(np.packbits(2 * ones > len(rows)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """(doc_id, fp) for every row; fp holds the 64 bits as a signed long."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = np.fromiter((fingerprint(t.as_py(), shingle) for t in b.column(1)), np.uint64, b.num_rows)
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(found.view(np.int64))], ["doc_id", "fp"])
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, fp long")


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def _distance_table(fps: DataFrame) -> DataFrame:
    """fp with b0, b1, ...: its distances to the references within each bit
    range (four bits each), and whole: its distances over all bits (seven each)."""
    def within(ref: int, i: int) -> Column:
        mask = (1 << EDGES[i + 1]) - (1 << EDGES[i])
        return F.bit_count((F.col("fp").bitwiseXOR(F.lit(_signed(ref)))).bitwiseAND(F.lit(_signed(mask)))).cast("long")
    ranges = {f"b{i}": reduce(lambda x, y: x + y, [F.shiftleft(within(r, i), 4 * k) for k, r in enumerate(REFERENCES)])
              for i in range(BLOCKS)}
    whole = [F.shiftleft(F.bit_count(F.col("fp").bitwiseXOR(F.lit(_signed(r)))).cast("long"), 7 * k) for k, r in enumerate(REFERENCES)]
    return fps.select("fp", reduce(lambda x, y: x + y, whole).alias("whole"), *(c.alias(n) for n, c in ranges.items()))


def near_pairs(fps: DataFrame, max_bits: int = 4) -> DataFrame:
    """Links (a, b) between the distinct fingerprints ``fps`` (column fp) that
    connect the same groups as all pairs within ``max_bits`` bits do.

    Keys held by up to ``TILE`` fingerprints go through a join. Larger keys are
    compared tile by tile, and each pair of tiles gives only links that span its
    groups, so a large cluster never expands into all its pairs."""
    if not 0 <= max_bits < BLOCKS:
        raise ValueError(f"max_bits must be below {BLOCKS}")
    table = _distance_table(fps)
    keys = F.array(*(F.xxhash64(F.lit(n), *(f"b{i}" for i in some))
                     for n, some in enumerate(combinations(range(BLOCKS), BLOCKS - max_bits))))
    entries = stored(table.select(F.explode(keys).alias("key"), "fp", "whole"), "pivot-table")
    large = entries.groupBy("key").count().where(F.col("count") > TILE)
    large = stored(large.select("key", F.ceil(F.col("count") / TILE).cast("int").alias("tiles")), "large-keys")
    some_large = bool(large.take(1))
    common = entries.join(large, "key", "left_anti") if some_large else entries
    x, y = common.alias("x"), common.alias("y")
    apart = [F.abs(F.shiftright("x.whole", 7 * k).bitwiseAND(F.lit(127)) - F.shiftright("y.whole", 7 * k).bitwiseAND(F.lit(127)))
             for k in range(len(REFERENCES))]
    near = F.bit_count(F.col("x.fp").bitwiseXOR(F.col("y.fp"))) <= max_bits
    pairs = (x.join(y, (F.col("x.key") == F.col("y.key")) & (F.col("x.fp") < F.col("y.fp"))
                    & (F.greatest(*apart) <= max_bits) & near)
             .select(F.col("x.fp").alias("a"), F.col("y.fp").alias("b")))
    return pairs.union(_tiled_pairs(entries.join(large, "key"), max_bits)) if some_large else pairs


def _tiled_pairs(entries: DataFrame, max_bits: int) -> DataFrame:
    mine = F.pmod(F.xxhash64("fp"), F.col("tiles")).cast("int")
    tiled = (entries.withColumn("mine", mine)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
             .select("key", F.least("mine", "other").alias("i"), F.greatest("mine", "other").alias("j"), "mine", "fp"))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        i, j = rows["i"].iat[0], rows["j"].iat[0]
        left = rows.loc[rows["mine"] == i, "fp"].to_numpy()
        right = rows.loc[rows["mine"] == j, "fp"].to_numpy()
        near = np.bitwise_count(left.view(np.uint64)[:, None] ^ right.view(np.uint64)[None, :]) <= max_bits
        a, b = spanning_links(left, right, near)
        return pd.DataFrame({"a": a, "b": b})
    return tiled.groupBy("key", "i", "j").applyInPandas(compare, "a long, b long")


def spanning_links(left: np.ndarray, right: np.ndarray, near: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links from each id to the smallest id that it reaches through the
    adjacency matrix ``near`` between the ids ``left`` and ``right``."""
    ids = np.unique(np.concatenate((left, right)))
    i, j = np.nonzero(near)
    i, j = np.searchsorted(ids, left[i]), np.searchsorted(ids, right[j])
    label = np.arange(len(ids))
    while True:
        new = label.copy()
        np.minimum.at(new, i, label[j])
        np.minimum.at(new, j, label[i])
        new = new[new]
        if (new == label).all():
            break
        label = new
    linked = label != np.arange(len(ids))
    return ids[linked], ids[label[linked]]


def simhash_groups(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """Group the documents whose fingerprints link at ``max_bits`` or fewer bits.

    Reads doc_id and text alone and returns one row for each row of ``docs``:
    doc_id, fingerprint (16 hex digits), component_id: the smallest doc_id
    reachable over links. Null and empty texts have fingerprint 0 and link like
    any other. Rows without a doc_id take part and show the group's smallest
    doc_id, or null where the whole group has none."""
    rows = stored(fingerprints(docs, shingle), "fingerprints")
    fps = rows.groupBy("fp").agg(F.min("doc_id").alias("first"))
    groups = connected_components(near_pairs(fps.select("fp"), max_bits))
    at = fps.join(groups, fps.fp == groups.node, "left").select("fp", "first", F.coalesce("component", "fp").alias("root"))
    roots = at.groupBy("root").agg(F.min("first").alias("component_id"))
    named = at.join(roots, "root").select("fp", "component_id")
    return rows.join(named, "fp").select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """``docs`` with all its columns and one row of each group: one with its
    smallest doc_id, or any where none has an id. Rows are told apart by their
    number in the order of doc_id, so missing and shared ids are harmless."""
    ordered = docs.orderBy(F.asc_nulls_last("doc_id"), F.xxhash64("text"))  # the hash spreads rows of one id
    rows = stored(ordered.withColumn("_row", F.monotonically_increasing_id()), "numbered-documents")
    groups = simhash_groups(rows.select(F.col("_row").alias("doc_id"), "text"), shingle, max_bits)
    gone = groups.where("doc_id <> component_id").select(F.col("doc_id").alias("_gone"))
    return rows.join(gone, rows["_row"] == gone["_gone"], "left_anti").drop("_row")
