"""Shards of nearly equal size by largest differencing (Karmarkar-Karp).

Documents with equal texts form an indivisible group. A partial partition holds
one sum per shard; the two partial partitions with the largest spread are
combined, the large sums of one upon the small sums of the other, until one is
left. Combining is the same whether the parts are single groups or results of
earlier combinations, so tasks reduce bounded sets of groups first and their
results are combined in further levels.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from punchcard.llm.running import running_totals
from punchcard.sources.storage import stored

# Sums that one task combines, and rows of a shard that are numbered together.
TASK_SUMS = 4_000_000
SLICE_ROWS = 50_000


def difference(sums: np.ndarray) -> np.ndarray:
    """Final shard of each sum. ``sums`` has a row per partial partition and a
    column per shard; the result has the same shape."""
    n, k = sums.shape
    order = np.argsort(-sums, axis=1, kind="stable")
    heap, made = [], []
    for i in range(n):
        s = sums[i, order[i]]
        heap.append((int(s[-1] - s[0]), i, s))
    heapq.heapify(heap)
    while len(heap) > 1:
        _, a, x = heapq.heappop(heap)
        _, b, y = heap[0]
        s = x + y[::-1]
        o = np.argsort(-s, kind="stable")
        s = s[o]
        heapq.heapreplace(heap, (int(s[-1] - s[0]), n + len(made), s))
        made.append((a, b, o.astype(np.int32)))
    place = {heap[0][1]: np.arange(k, dtype=np.int32)} if n else {}
    for node in range(n + len(made) - 1, n - 1, -1):
        a, b, o = made.pop()
        at = place.pop(node)
        place[a], place[b] = np.empty_like(at), np.empty_like(at)
        place[a][o] = at
        place[b][k - 1 - o] = at
    out = np.empty((n, k), np.int32)
    for i in range(n):
        out[i, order[i]] = place[i]
    return out


def balance(groups: DataFrame, shards: int) -> DataFrame:
    """(key, shard) for groups given as (key long, bytes long), keys distinct."""
    per_task = max(2, TASK_SUMS // shards)

    def combine(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["part", "shard"])  # the same result whatever order the rows come in
        parts, i = np.unique(rows["part"].to_numpy(), return_inverse=True)
        sums = np.zeros((len(parts), shards), np.int64)
        sums[i, rows["shard"]] = rows["bytes"]
        return rows.assign(new=difference(sums)[i, rows["shard"]])

    level = stored(groups.select(F.col("key").alias("part"), F.lit(0).alias("shard"), "bytes"), "shard-groups")
    placed = None
    while True:
        tasks = (level.select("part").distinct().count() if placed is not None else level.count()) // per_task + 1
        step = (level.withColumn("task", F.pmod(F.xxhash64("part", F.lit(tasks)), F.lit(tasks)))
                .groupBy("task").applyInPandas(combine, "part long, shard int, bytes long, task long, new int"))
        step = stored(step, "shard-level")
        if placed is None:
            placed = step.select(F.col("part").alias("key"), F.col("task").alias("part"), F.col("new").alias("shard"))
        else:
            moved = step.select("part", "shard", "task", "new")
            placed = placed.join(moved, ["part", "shard"]).select("key", F.col("task").alias("part"), F.col("new").alias("shard"))
        if tasks == 1:
            return placed.select("key", "shard")
        level = step.groupBy(F.col("task").alias("part"), F.col("new").alias("shard")).agg(F.sum("bytes").alias("bytes"))


def document_bytes(text: Column) -> Column:
    """UTF-8 length of the text, none for null, plus 16 for the record's header."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 16).cast("long")


def shard_documents(docs: DataFrame, shards: int = 40) -> DataFrame:
    """One row per row of ``docs``: doc_id, size, text_crc32 (0 for a null text),
    shard from 0 to ``shards - 1`` and slot, gapless from 0 within the shard.

    Equal texts share a shard, null counting as empty; so a text whose copies
    exceed a shard's fair size makes that shard larger. Rows without a doc_id
    and repeated rows are placed like any other."""
    if shards < 1:
        raise ValueError("shards must be positive")
    text = F.coalesce(docs["text"].cast("string"), F.lit(""))
    rows = stored(docs.select("doc_id", document_bytes(docs["text"]).alias("size"), F.crc32(text).alias("text_crc32"),
                              F.xxhash64(text).alias("key")), "shard-rows")
    placed = balance(rows.groupBy("key").agg(F.sum("size").alias("bytes")), shards)
    slices = rows.count() // (SLICE_ROWS * shards) + 1
    cut = F.pmod(F.xxhash64("doc_id", "size"), F.lit(slices))
    at = rows.join(placed, "key").withColumn("slice", cut).withColumn("one", F.lit(1))
    return (running_totals(at, "shard", "slice", [F.col("doc_id"), F.col("key")], {"slot": "one"})
            .select("doc_id", "size", "text_crc32", "shard", F.col("slot").cast("long").alias("slot")))
