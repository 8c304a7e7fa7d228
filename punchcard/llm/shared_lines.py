"""Lines that many documents share, such as menus, notices and licence headers.

Every line is reduced to a 128-bit hash of its key. The hashes are dealt to tasks
by range and sorted by hash, document and position, so one pass over each range
sees the first occurrence of a line in each document and counts the documents. A
line so common that it fills several ranges is cut between documents; the counts
of its ranges are added up. What comes back is one compressed bitmap per document
that tells which of its lines stay. Texts stay where they are stored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from punchcard.llm.in_place import PLACE, placed, store_decisions
from punchcard.sources.storage import stored

# Lines gathered before they leave a task.
BATCH_LINES = 200_000
LINE = ["high", "low"]
_LINES = pa.schema([(c, pa.int64()) for c in (*LINE, "doc_id", *PLACE, "position")])
_SORTED = pa.schema([*_LINES, ("first", pa.bool_()), ("range", pa.int32())])


def _ddl(schema: pa.Schema) -> str:
    names = {pa.int64(): "long", pa.int32(): "int", pa.bool_(): "boolean"}
    return ", ".join(f"{f.name} {names[f.type]}" for f in schema)


def line_key(line: str) -> bytes:
    """The line without ASCII blanks at its ends and with A-Z in lower case."""
    return line.encode("utf-8", "surrogatepass").strip().lower()


def _hashed_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """One row for each line whose key has ``min_chars`` code points or more."""
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held = [], 0
        for b in batches:
            for doc_id, text, file, row in zip(*(c.to_pylist() for c in b.columns)):
                keys = [line_key(x) for x in (text or "").split("\n")]
                at = [i for i, k in enumerate(keys) if len(k.decode("utf-8", "surrogatepass")) >= min_chars]
                if not at:
                    continue
                digests = np.frombuffer(b"".join(xxhash.xxh3_128_digest(keys[i]) for i in at), ">i8").reshape(-1, 2).astype(np.int64)
                n = len(at)
                parts.append(pa.record_batch([pa.array(digests[:, 0]), pa.array(digests[:, 1]), *(pa.array([x] * n, pa.int64()) for x in (doc_id, file, row)),
                                              pa.array(at, pa.int64())], schema=_LINES))
                held += n
                if held >= BATCH_LINES:
                    yield from pa.Table.from_batches(parts).combine_chunks().to_batches()
                    parts, held = [], 0
        if parts:
            yield from pa.Table.from_batches(parts).combine_chunks().to_batches()
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), *PLACE).mapInArrow(emit, _ddl(_LINES))


def _first_occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Mark the first row of each line and document in a sorted range. A row without
    a doc_id is a document of its own."""
    number, last = TaskContext.get().partitionId(), None
    for b in batches:
        if not b.num_rows:
            continue
        unnamed = b.column("doc_id").is_null().to_numpy(zero_copy_only=False)
        keys = np.stack([b.column(c).to_numpy() for c in LINE] + [b.column("doc_id").fill_null(0).to_numpy(), unnamed]
                        + [np.where(unnamed, b.column(c).to_numpy(), 0) for c in PLACE])
        first = np.ones(b.num_rows, bool)
        first[1:] = (keys[:, 1:] != keys[:, :-1]).any(axis=0)
        first[0] = last is None or (keys[:, 0] != last).any()
        last = keys[:, -1]
        yield pa.record_batch([*b.columns, pa.array(first), pa.array(np.full(b.num_rows, number, np.int32))], schema=_SORTED)


@F.pandas_udf(T.BinaryType())
def _bitmap(dropped: pd.Series) -> pd.Series:
    def pack(gone: np.ndarray) -> bytes:
        keep = np.ones(gone.max() // 8 * 8 + 8, bool)  # whole bytes
        keep[gone] = False
        return zstandard.compress(np.packbits(keep).tobytes())
    return pd.Series([pack(np.asarray(g, np.int64)) for g in dropped], dtype=object)


def unpack_bitmap(keep: bytes, n_lines: int) -> np.ndarray:
    """One boolean for each line: whether it stays. Lines beyond the last dropped one do."""
    bits = np.unpackbits(np.frombuffer(zstandard.decompress(keep), np.uint8))[:n_lines]
    return np.concatenate((bits.astype(bool), np.ones(n_lines - len(bits), bool)))


def line_bitmaps(docs: DataFrame, min_docs: int = 10, min_chars: int = 1, keep_first: bool = False) -> DataFrame:
    """Which lines of ``docs`` (doc_id, text, file and row, see ``placed``) stay once
    lines found in ``min_docs`` documents or more are dropped.

    Lines are compared without ASCII blanks at their ends and without the case of
    A-Z; keys shorter than ``min_chars`` code points are never dropped. All lines
    of a common key go; with ``keep_first`` its first one, in the document with the
    smallest doc_id, stays. Returns file, row, n_dropped and decision (a compressed
    bitmap, see ``unpack_bitmap``) for each row that loses a line.

    Rows that share a doc_id are one document; each row without one is its own.
    Null and empty texts have one empty line."""
    lines = stored(_hashed_lines(docs, min_chars), "lines")  # the range partitioner reads its input twice
    unnamed = F.when(F.col("doc_id").isNull(), F.struct(*PLACE))
    ranges = lines.repartitionByRange(*LINE, "doc_id", unnamed).sortWithinPartitions(*LINE, "doc_id", *PLACE, "position")
    ranges = stored(ranges.mapInArrow(_first_occurrences, _ddl(_SORTED)), "sorted-lines")
    at = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", *PLACE, "position")
    parts = ranges.groupBy(*LINE, "range").agg(F.sum(F.col("first").cast("long")).alias("docs"), F.min(at).alias("at"))
    line = Window.partitionBy(*LINE)
    common = (parts.select(*LINE, "range", F.sum("docs").over(line).alias("docs"), F.min("at").over(line).alias("at"))
              .where(F.col("docs") >= min_docs).select(*LINE, "range", "at"))
    gone = ranges.join(common, [*LINE, "range"])
    if keep_first:
        gone = gone.where(~at.eqNullSafe(F.col("at")))
    gone = gone.groupBy(*PLACE).agg(F.collect_list("position").alias("dropped"))
    return gone.select(*PLACE, F.size("dropped").cast("long").alias("n_dropped"), _bitmap("dropped").alias("decision"))


def remove_common_lines(docs: DataFrame, min_docs: int = 10, min_chars: int = 1, keep_first: bool = False) -> DataFrame:
    """Apply ``line_bitmaps``: for each row of ``docs`` its doc_id, n_lines,
    n_dropped and kept, the lines that stay, unchanged and joined by line breaks."""
    rows = placed(docs, "doc_id", "text")
    bitmaps = store_decisions(line_bitmaps(rows, min_docs, min_chars, keep_first), docs.count())

    @F.pandas_udf("n_lines long, n_dropped long, kept string")
    def cut(text: pd.Series, file: pd.Series, row: pd.Series) -> pd.DataFrame:
        out = []
        for t, k in zip(text, bitmaps.find(file, row)):
            lines = (t or "").split("\n")
            kept = lines if k is None else [lines[i] for i in np.nonzero(unpack_bitmap(k, len(lines)))[0]]
            out.append((len(lines), len(lines) - len(kept), "\n".join(kept)))
        return pd.DataFrame(out, columns=["n_lines", "n_dropped", "kept"])
    return rows.select("doc_id", cut(F.col("text").cast("string"), *PLACE).alias("cut")).select("doc_id", "cut.*")
