"""Repeated passages across documents by relative Lempel-Ziv parsing.

Every document is parsed relative to all documents with smaller ids. A factor is
a run of words that also stands in such a document; runs of at least ``length``
words are repeated text and go.

The reference is indexed in blocks: each phrase of ``length`` words belongs to
the block that its hash names, and a block's task knows the first document of
each of its phrases. A document asks every block about its phrases, at every
position, so nothing is lost where one factor ends and the next begins. The
parse then joins the phrases found to the longest factors.

What travels is eight bytes of hash and about one of position per word. Texts stay
where they are stored, and the passages found are brought to them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punchcard.llm.in_place import PLACE, placed, store_decisions
from punchcard.llm.text import word_count, words

# Phrases gathered before they are dealt to blocks, and phrases of one block.
BATCH_PHRASES = 1_000_000
BLOCK_PHRASES = 2_000_000
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def phrase_hashes(tokens: list[bytes], length: int) -> np.ndarray:
    """A 64-bit hash for the ``length`` words from each position on."""
    n = len(tokens) - length + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    h = np.frombuffer(b"".join(map(xxhash.xxh3_64_digest, tokens)), ">u8").astype(np.uint64)
    out = np.zeros(n, np.uint64)
    for i in range(length):
        out = out * _FACTOR + h[i:i + n]
    return (out ^ (out >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)


def _pack(a: np.ndarray) -> bytes:
    """Compressed by byte planes: the high bytes of small numbers cost nothing."""
    return zstandard.compress(a.view(np.uint8).reshape(-1, a.itemsize).T.tobytes(), 1)


def _unpack(data: bytes, dtype) -> np.ndarray:
    size = np.dtype(dtype).itemsize
    return np.frombuffer(np.frombuffer(zstandard.decompress(data), np.uint8).reshape(size, -1).T.tobytes(), dtype)


def _deltas(a: np.ndarray) -> np.ndarray:
    return np.diff(a, prepend=a.dtype.type(0))


def _deal(rows: list[tuple[int, int, int]], found: list[np.ndarray], blocks: int) -> Iterator[dict]:
    """Rows for the blocks: the phrases of some documents (doc_id, file, row), sorted by
    block, document and position. Of a phrase that several of these documents hold, the
    block hears of the first document alone. The others are settled here (``known``)
    and dealt by document, so that no block gets all that hold a common phrase."""
    docs = np.array(rows, np.int64)
    rank = np.argsort(docs[:, 0], kind="stable")
    docs = docs[rank]
    sizes = np.array([len(found[i]) for i in rank])
    h = np.concatenate([found[i] for i in rank])
    doc = np.repeat(np.arange(len(rank), dtype=np.uint32), sizes)
    pos = (np.arange(len(h)) - np.repeat(np.cumsum(sizes) - sizes, sizes)).astype(np.uint32)
    order = np.argsort(h, kind="stable")
    s, d = h[order], docs[doc[order], 0]
    new = np.ones(len(s), bool)
    new[1:] = s[1:] != s[:-1]
    first = d[np.maximum.accumulate(np.where(new, np.arange(len(s)), 0))]
    known = np.zeros(len(h), bool)
    known[order] = d > first
    block = np.where(known, docs[doc, 2] % blocks, (h % np.uint64(blocks)).astype(np.int64)).astype(np.int32)
    for known_rows, chosen in ((False, ~known), (True, known)):
        at = np.nonzero(chosen)[0]
        at = at[np.argsort(block[at], kind="stable")]
        ends = np.searchsorted(block[at], np.arange(blocks + 1))
        for b in np.unique(block[at]):
            x = at[ends[b]:ends[b + 1]]
            some, n = np.unique(doc[x], return_counts=True)
            yield {"block": int(b), "known": known_rows, "docs": _pack(docs[some].reshape(-1)), "counts": _pack(n.astype(np.uint32)),
                   "positions": _pack(_deltas(pos[x])), "hashes": b"" if known_rows else h[x].tobytes()}


_PHRASES = pa.schema([("block", pa.int32()), ("known", pa.bool_()), ("docs", pa.binary()), ("counts", pa.binary()),
                      ("positions", pa.binary()), ("hashes", pa.binary())])
_FOUND = pa.schema([("shelf", pa.int32()), ("places", pa.binary()), ("counts", pa.binary()), ("positions", pa.binary())])
_BY_ROW = pa.schema([("file", pa.int64()), ("row", pa.int64()), ("decision", pa.binary())])


def repeated_phrases(docs: DataFrame, length: int, total_words: int) -> DataFrame:
    """(file, row, decision): packed start positions of the phrases that a document
    with a smaller id holds too, for each row of ``docs`` (doc_id, text, file, row) that
    has any. Blocks answer in one row for each shelf of documents, not for each document."""
    blocks = shelves = total_words // BLOCK_PHRASES + 1

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, found, held = [], [], 0
        for b in batches:
            for text, *row in zip(*(c.to_pylist() for c in b.columns)):
                h = phrase_hashes(words(text), length)
                if len(h):
                    rows.append(row)
                    found.append(h)
                    held += len(h)
                if held >= BATCH_PHRASES:
                    yield from _rows(_deal(rows, found, blocks), _PHRASES)
                    rows, found, held = [], [], 0
        if rows:
            yield from _rows(_deal(rows, found, blocks), _PHRASES)

    def look_up(table: pa.Table) -> pa.Table:
        docs, known, number, hashes, positions, held = [], [], [], [], [], 0
        for r in table.to_pylist():
            n = _unpack(r["counts"], np.uint32)
            docs.append(_unpack(r["docs"], np.int64).reshape(-1, 3))
            number.append(np.repeat(np.arange(held, held + len(n), dtype=np.uint32), n))
            held += len(n)
            positions.append(np.cumsum(_unpack(r["positions"], np.uint32), dtype=np.uint32))
            known.append(np.full(len(number[-1]), r["known"]))
            hashes.append(np.zeros(len(number[-1]), np.uint64) if r["known"] else np.frombuffer(r["hashes"], np.uint64))
        docs, known, number, h, pos = map(np.concatenate, (docs, known, number, hashes, positions))
        ask = np.nonzero(~known)[0]
        order = ask[np.lexsort((docs[number[ask], 0], h[ask]))]
        s, d = h[order], docs[number[order], 0]
        new = np.ones(len(s), bool)
        new[1:] = s[1:] != s[:-1]
        known[order] = d > d[np.maximum.accumulate(np.where(new, np.arange(len(s)), 0))] if len(s) else False
        at = np.nonzero(known)[0]
        shelf = docs[:, 2] % shelves
        at = at[np.lexsort((pos[at], number[at], shelf[number[at]]))]
        names, start = np.unique(shelf[number[at]], return_index=True)
        rows = []
        for name, x in zip(names, np.split(at, start[1:])):
            first = np.nonzero(np.diff(number[x], prepend=-1))[0]
            rows.append({"shelf": int(name), "places": _pack(docs[number[x[first]], 1:].reshape(-1)),
                         "counts": _pack(np.diff(first, append=len(x)).astype(np.uint32)), "positions": _pack(_deltas(pos[x]))})
        return pa.Table.from_pylist(rows, _FOUND)

    def sort_out(table: pa.Table) -> pa.Table:
        places = np.concatenate([_unpack(x.as_py(), np.int64).reshape(-1, 2) for x in table["places"]])
        counts = np.concatenate([_unpack(x.as_py(), np.uint32) for x in table["counts"]])
        pos = np.concatenate([np.cumsum(_unpack(x.as_py(), np.uint32), dtype=np.uint32) for x in table["positions"]])
        places, number = np.unique(places, axis=0, return_inverse=True)
        number = np.repeat(number.reshape(-1), counts)
        order = np.lexsort((pos, number))
        parts = np.split(pos[order], np.cumsum(np.bincount(number))[:-1])
        return pa.table([pa.array(places[:, 0]), pa.array(places[:, 1]), pa.array([_pack(_deltas(p)) for p in parts], pa.binary())], schema=_BY_ROW)

    phrases = docs.select(F.col("text").cast("string"), F.col("doc_id").cast("long"), *PLACE).mapInArrow(
        emit, "block int, known boolean, docs binary, counts binary, positions binary, hashes binary")
    found = phrases.groupBy("block").applyInArrow(look_up, "shelf int, places binary, counts binary, positions binary")
    return found.groupBy("shelf").applyInArrow(sort_out, "file long, row long, decision binary")


def _rows(rows: Iterator[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    some: list[dict] = []
    for r in rows:
        some.append(r)
        if len(some) == 64:
            yield pa.RecordBatch.from_pylist(some, schema)
            some = []
    if some:
        yield pa.RecordBatch.from_pylist(some, schema)


def factors(positions: np.ndarray, length: int) -> np.ndarray:
    """(start, end) of the longest word runs that the repeated phrases cover."""
    p = np.unique(positions).astype(np.int64)
    first = np.concatenate(([True], p[1:] > p[:-1] + length))
    last = np.concatenate((first[1:], [True]))
    return np.stack((p[first], p[last] + length), axis=1)


def remove_repeated_text(docs: DataFrame, length: int = 13) -> DataFrame:
    """Remove every word within a phrase of ``length`` words that also stands in
    a document with a smaller doc_id. The phrases are judged on the input.

    Returns one row per row of ``docs``: doc_id, n_words, n_removed, spans (array
    of start and end, in words) and kept (the other words, with one space between
    them). Null and short texts lose nothing; neither do rows without a doc_id.
    Rows that share a doc_id don't repeat each other, and each loses its own words."""
    rows = placed(docs, "doc_id", "text")
    size = rows.agg(F.count(F.lit(1)), F.sum(word_count(F.col("text")))).first()
    found = store_decisions(repeated_phrases(rows.where("doc_id is not null"), length, size[1] or 0), size[0])

    @F.pandas_udf("n_words long, n_removed long, spans array<struct<start:long,end:long>>, kept string")
    def cut(text: pd.Series, file: pd.Series, row: pd.Series) -> pd.DataFrame:
        out = []
        for t, packed in zip(text, found.find(file, row)):
            w = words(t)
            spans = factors(np.cumsum(_unpack(packed, np.uint32)), length).tolist() if packed is not None else []
            kept, at = [], 0
            for a, b in spans:
                kept += w[at:a]
                at = b
            kept += w[at:]
            out.append((len(w), len(w) - len(kept), [{"start": a, "end": b} for a, b in spans], b" ".join(kept).decode("utf-8", "surrogatepass")))
        return pd.DataFrame(out, columns=["n_words", "n_removed", "spans", "kept"])
    return rows.select("doc_id", cut(F.col("text").cast("string"), *PLACE).alias("cut")).select("doc_id", "cut.*")


