"""Token sequences in a fixed random order, as shards of fixed-stride records.

Texts are encoded and packed into sequences of equal length. A keyed Feistel
network permutes the numbers of the sequences; where it leaves their range it is
applied again (cycle walking), so every sequence gets its own slot. Shards hold
consecutive slots, all records are equally long, and a reader finds slot ``s`` at
byte ``s % records * stride`` of shard ``s // records``: it reads sequentially and
resumes anywhere.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from punchcard.llm.tokens import tokenizer
from punchcard.sources.storage import new_table_path, stored

ROUNDS = 6
_MIX = np.uint64(0x9E3779B97F4A7C15)


def slots(numbers: np.ndarray, n: int, key: int, inverse: bool = False) -> np.ndarray:
    """The slot of each number below ``n``, or with ``inverse`` the number in each slot."""
    half = np.uint64(max(1, (max(n - 1, 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    keys = [np.uint64(zlib.crc32(f"{key}/{r}".encode())) for r in range(ROUNDS)]

    def once(x: np.ndarray) -> np.ndarray:
        a, b = x >> half, x & mask
        for k in reversed(keys) if inverse else keys:
            mixed = b if not inverse else a
            mixed = (mixed + (k << np.uint64(20)) + k) * _MIX
            mixed = ((mixed ^ (mixed >> np.uint64(31))) * _MIX >> np.uint64(32)) & mask
            a, b = (b, a ^ mixed) if not inverse else (b ^ mixed, a)
        return (a << half) | b
    out = once(np.asarray(numbers, np.uint64))
    while (over := out >= n).any():
        out[over] = once(out[over])
    return out.astype(np.int64)


def token_sequences(docs: DataFrame, ranks_file: str, length: int) -> DataFrame:
    """Packed sequences of ``length`` ids, every text followed by an end id:
    task and seq (which number them), doc_ids (the documents in the sequence),
    n_tokens (the rest is padding of end ids) and tokens."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        t, task, seq = tokenizer(ranks_file), TaskContext.get().partitionId(), 0
        end = np.uint16(t.end).tobytes()
        for b in batches:
            for k in range(0, b.num_rows, 1000):
                part = b.slice(k, 1000)
                packed = [t.encode(x.as_py()) + end for x in part.column(1)]
                ends = np.cumsum([len(p) // 2 for p in packed])
                n = -(-int(ends[-1]) // length)
                data = b"".join(packed) + end * (n * length - int(ends[-1]))
                first = np.searchsorted(ends, np.arange(n) * length, "right")
                last = np.searchsorted(ends, np.minimum(np.arange(1, n + 1) * length, ends[-1]), "left")
                ids = part.column(0).to_pylist()
                yield pa.RecordBatch.from_pydict({
                    "task": [task] * n, "seq": range(seq, seq + n), "doc_ids": [ids[a:z + 1] for a, z in zip(first, last)],
                    "n_tokens": np.minimum(length, ends[-1] - np.arange(n) * length),
                    "tokens": [data[2 * length * i:2 * length * (i + 1)] for i in range(n)]},
                    pa.schema([("task", pa.int32()), ("seq", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("n_tokens", pa.int64()), ("tokens", pa.binary())]))
                seq += n
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "task int, seq long, doc_ids array<long>, n_tokens long, tokens binary")


def _write_shard(folder: str, shard: int, records: list[bytes]) -> str:
    """Written under another name first: a task that dies leaves no half shard."""
    files, path = fs.FileSystem.from_uri(folder)
    files.create_dir(path, recursive=True)
    name, task = f"{path}/shard-{shard:06d}.bin", TaskContext.get().taskAttemptId()
    with files.open_output_stream(f"{name}.{task}") as f:
        for r in records:
            f.write(r)
    files.move(f"{name}.{task}", name)
    return f"{folder}/shard-{shard:06d}.bin"


def read_records(path: str, stride: int, start: int = 0) -> Iterator[bytes]:
    """The records of a shard from number ``start`` on."""
    files, name = fs.FileSystem.from_uri(path)
    with files.open_input_file(name) as f:
        f.seek(start * stride)
        while record := f.read(stride):
            yield record


def write_training_order(docs: DataFrame, ranks_file: str, folder: str | None = None, length: int = 4096,
                         records: int = 4096, key: int = 1) -> tuple[DataFrame, DataFrame]:
    """Write ``docs`` (doc_id, text) as token shards in random order.

    Returns (index, shards). index: slot, doc_ids, n_tokens of each sequence;
    shards: shard, path and number of records of each file. Null and empty texts
    are a lone end id; repeated rows are written as often as they occur. An empty
    table writes nothing. ``folder`` defaults to a new one in the shared folder."""
    spark = docs.sparkSession
    folder = folder or new_table_path(spark, "training-order")
    sequences = stored(token_sequences(docs, ranks_file, length), "token-sequences")
    tasks = sequences.groupBy("task").agg(F.count("*").alias("n"))  # a row for each task
    before = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    starts = tasks.select("task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    total = sequences.count()

    @F.pandas_udf("long")
    def slot(number: pd.Series) -> pd.Series:
        return pd.Series(slots(number.to_numpy(), total, key))

    @F.pandas_udf("binary")
    def packed(tokens: pd.Series) -> pd.Series:
        z = zstandard.ZstdCompressor(3)
        return tokens.map(z.compress)

    def write(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("slot")
        z, shard = zstandard.ZstdDecompressor(), rows["shard"][0].as_py()
        path = _write_shard(folder, shard, (z.decompress(x.as_py()) for x in rows["tokens"]))
        return pa.table({"shard": pa.array([shard], pa.int64()), "path": [path], "records": pa.array([len(rows)], pa.int64())})
    placed = sequences.join(F.broadcast(starts), "task").withColumn("slot", slot(F.col("start") + F.col("seq")))
    dealt = placed.select(F.floor(F.col("slot") / records).alias("shard"), "slot", packed("tokens").alias("tokens"))
    shards = stored(dealt.groupBy("shard").applyInArrow(write, "shard long, path string, records long"), "token-shards")
    return placed.select("slot", "doc_ids", "n_tokens"), shards


def shard_records(shards: DataFrame, length: int = 4096, records: int = 4096) -> DataFrame:
    """What the shards hold, read back: slot, shard, start (byte in the file) and crc32 of each record."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for shard, path in zip(b.column(0).to_pylist(), b.column(1).to_pylist()):
                sums = [zlib.crc32(r) for r in read_records(path, 2 * length)]
                at = np.arange(len(sums))
                yield pa.RecordBatch.from_arrays([pa.array(at + shard * records), pa.array(np.full(len(sums), shard)), pa.array(at * 2 * length),
                                                  pa.array(sums, pa.int64())], ["slot", "shard", "start", "crc32"])
    return shards.select("shard", "path").repartition(shards.sparkSession.sparkContext.defaultParallelism).mapInArrow(
        run, "slot long, shard long, start long, crc32 long")
