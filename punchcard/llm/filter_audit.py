"""How the filters of a corpus act together, whatever their order.

Every document fails some of the filters. The counts of documents by the set that
they fail answer every question about every order, so only those are kept, one
counter for each part of the corpus, set and label.

Whether a text repeats one of a smaller id depends on documents not seen yet. The
files are therefore read as a stream: its state holds, for each text, the smallest
id so far. When a smaller one arrives, the document that held the place turns into
a copy, and its earlier count is taken back by a signed change. Each micro-batch
writes its changes once, whatever is run again.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from punchcard.sources.storage import new_table_path

# A: few words. B: few different words. C: many capitals. D: symbols. E: a copy of a smaller id.
FILTERS = "ABCDE"
COPY = 1 << FILTERS.index("E")
SYMBOLS = re.compile(r"[#$%&*|]")
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
# Files of one micro-batch, and documents whose texts share one piece of the state.
BATCH_FILES = 2_000
PIECE_DOCS = 20_000
MIN_PIECES = 48

TEXT = ["high", "low"]
LABEL = ["part", "failed", "good", "toxic"]
KEPT = [*TEXT, "doc_id", *LABEL]
_JUDGED = pa.schema([("high", pa.int64()), ("low", pa.int64()), ("doc_id", pa.int64()), ("part", pa.string()), ("failed", pa.int32())])
_COMBINED = pa.schema([*_JUDGED, ("good", pa.bool_()), ("toxic", pa.bool_()), ("n", pa.int64()), ("settled", pa.bool_())])
COUNTS = "part string, failed int, good boolean, toxic boolean, n long"


def failed_filters(text: str) -> int:
    """The filters that a text fails by itself, as bits in the order of ``FILTERS``."""
    data = text.encode("utf-8", "surrogatepass")
    words = data.split()
    return ((len(words) < 200) | (100 * len(set(words)) < 50 * len(words)) << 1
            | (100 * (len(data) - len(data.translate(None, CAPITALS))) > 3 * len(text)) << 2 | bool(SYMBOLS.search(text)) << 3)


def _judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text becomes its 128-bit hash and the filters that it fails."""
    for b in batches:
        texts = [t or "" for t in b.column(2).to_pylist()]
        digests = np.frombuffer(b"".join(xxhash.xxh3_128_digest(t.encode("utf-8", "surrogatepass")) for t in texts), ">i8").reshape(-1, 2).astype(np.int64)
        yield pa.record_batch([pa.array(digests[:, 0]), pa.array(digests[:, 1]), b.column(0), b.column(1),
                               pa.array([failed_filters(t) for t in texts], pa.int32())], schema=_JUDGED)


def _smallest(rows: pd.DataFrame) -> pd.Series:
    """The smallest doc_id of each row's text among the rows that are not settled."""
    return rows["doc_id"].where(~rows["settled"], np.iinfo(np.int64).max).groupby([rows[c] for c in TEXT]).transform("min")


def _combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Few rows for the copies of a text, however many they are: those with the
    smallest id of the batch, and those that are settled. Copies with larger ids are,
    and so are documents without an id, which neither are copies nor make any."""
    for b in batches:
        ids = b.column("doc_id")
        rows = b.set_column(b.schema.get_field_index("doc_id"), "doc_id", ids.fill_null(0)).to_pandas()
        rows["settled"] = ids.is_null().to_numpy(zero_copy_only=False)
        later = ~rows["settled"] & (rows["doc_id"] > _smallest(rows))
        rows["failed"] |= np.where(later, COPY, 0).astype(np.int32)
        rows["settled"] |= later
        rows["doc_id"] = rows["doc_id"].where(~rows["settled"], 0)
        yield pa.RecordBatch.from_pandas(rows.groupby([*KEPT, "settled"], as_index=False)["n"].sum(), _COMBINED, preserve_index=False)


def changed_counts(known: pd.DataFrame, new: pd.DataFrame) -> tuple[pd.DataFrame, pd.DataFrame]:
    """(changes, known): the signed changes of the counters when the rows ``new``
    arrive, and the rows of each text that now have its smallest id."""
    rows = pd.concat([known.assign(old=True, settled=False), new.assign(old=False)], ignore_index=True)
    copy = ~rows["settled"] & (rows["doc_id"] > _smallest(rows))
    before = rows[rows["old"] & copy].assign(n=lambda r: -r["n"])
    after = rows.assign(failed=rows["failed"] | np.where(copy, COPY, 0))[~rows["old"] | copy]
    changes = pd.concat([after, before]).groupby(LABEL, as_index=False)["n"].sum()
    return changes[changes["n"] != 0], rows[~copy & ~rows["settled"]].groupby(KEPT, as_index=False)["n"].sum()


def _update(key: tuple, frames: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    new = pd.concat(frames, ignore_index=True)[[*KEPT, "settled", "n"]]
    known = new.iloc[:0]
    if state.exists:
        known = pa.ipc.open_stream(state.get[0]).read_all().to_pandas()
    changes, known = changed_counts(known, new)
    sink = pa.BufferOutputStream()
    table = pa.Table.from_pandas(known, preserve_index=False)
    with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_table(table)
    state.update((sink.getvalue().to_pybytes(),))
    yield changes


def failure_counts(spark: SparkSession, path: str, labels: DataFrame, batch_files: int = BATCH_FILES) -> DataFrame:
    """Documents by part, failed filters (bits) and labels: part, failed, good, toxic, n.

    ``path`` holds the documents as Parquet files (doc_id, text, lang); all that are
    there are read, ``batch_files`` at a time. ``labels`` has doc_id, quality and
    toxic; documents without labels are neither good nor toxic."""
    home = new_table_path(spark, "filter-audit")
    docs = spark.read.parquet(path)
    pieces = max(MIN_PIECES, docs.count() // PIECE_DOCS)
    known = labels.where("doc_id is not null").groupBy("doc_id").agg(F.max(F.coalesce(F.col("quality") == 1, F.lit(False))).alias("good"),
                                                                     F.max(F.coalesce(F.col("toxic") == 1, F.lit(False))).alias("toxic"))
    anywhere = f"{path[:-1]}[{path[-1]}]"  # a stream reads a single file only by a pattern
    stream = spark.readStream.schema(docs.schema).option("maxFilesPerTrigger", batch_files).parquet(anywhere)
    judged = stream.select(F.col("doc_id").cast("long"), F.coalesce(F.col("lang").cast("string"), F.lit("")), F.col("text").cast("string")).mapInArrow(
        _judge, "high long, low long, doc_id long, part string, failed int")
    rows = judged.join(known, "doc_id", "left").select(*TEXT, "doc_id", "part", "failed", F.coalesce("good", F.lit(False)).alias("good"),
                                                       F.coalesce("toxic", F.lit(False)).alias("toxic"), F.lit(1).cast("long").alias("n"))
    rows = rows.mapInArrow(_combine, f"high long, low long, doc_id long, {COUNTS}, settled boolean")
    changes = rows.withColumn("piece", F.pmod("high", F.lit(pieces))).groupBy("piece").applyInPandasWithState(
        _update, COUNTS, "known binary", "update", "NoTimeout")

    def post(batch: DataFrame, number: int) -> None:
        batch.groupBy(*LABEL).agg(F.sum("n").alias("n")).coalesce(1).write.mode("overwrite").parquet(f"{home}/changes/batch={number}")
    query = (changes.writeStream.outputMode("update").option("checkpointLocation", f"{home}/progress")
             .trigger(availableNow=True).foreachBatch(post).start())
    query.awaitTermination()
    spark.createDataFrame([], COUNTS).write.parquet(f"{home}/changes/batch=-1")  # so that there is one to read
    posted = spark.read.schema(COUNTS).parquet(f"{home}/changes")
    return posted.groupBy(*LABEL).agg(F.sum("n").alias("n")).where("n <> 0")


def filter_interactions(counts: DataFrame) -> DataFrame:
    """What each filter removes at each place of each order, from ``failure_counts``.

    One row per part, filter_order and step: kept (documents left after the step),
    removed (by it), redundant (fail its filter but were removed before),
    unique_fails (fail nothing else), good_lost and toxic_lost (removed by it, by
    label) and shapley (removed by its filter, summed over all orders)."""
    orders = [("".join(o), step + 1, sum(1 << FILTERS.index(x) for x in o[:step]), 1 << FILTERS.index(o[step]))
              for o in permutations(FILTERS) for step in range(len(o))]
    steps = F.from_json(F.lit(pd.DataFrame(orders, columns=["filter_order", "step", "before", "own"]).to_json(orient="records")),
                        "array<struct<filter_order:string,step:int,before:int,own:int>>")
    rows = counts.select("*", F.explode(steps).alias("s")).select(*counts.columns, "s.*")
    failed, before, own = (F.col(c) for c in ("failed", "before", "own"))
    fails, gone = failed.bitwiseAND(own) != 0, failed.bitwiseAND(before) != 0

    def n(which, times=1):
        return F.coalesce(F.sum(F.when(which, F.col("n") * times)), F.lit(0)).cast("long")
    # Of the filters that a document fails, each comes first in the same number of orders.
    share = F.floor(F.lit(factorial(len(FILTERS))) / F.greatest(F.bit_count(failed), F.lit(1)))
    return rows.groupBy("part", "filter_order", "step").agg(
        n(~fails & ~gone).alias("kept"), n(fails & ~gone).alias("removed"), n(fails & gone).alias("redundant"),
        n(failed == own).alias("unique_fails"), n(fails & ~gone & F.col("good")).alias("good_lost"),
        n(fails & ~gone & F.col("toxic")).alias("toxic_lost"), n(fails, share).alias("shapley"))
