"""Documents that contain benchmark items: BM25 retrieval, then an overlap check.

The items are kept as an inverted index. A posting holds the BM25 weight of a term
in an item as a share of the weight of the whole item, so a passage scores 1 for an
item when it has all its terms. Items stand in blocks, and the list of a term names
the blocks that have it, with its largest weight in each (block-max WAND). As the
threshold is known beforehand, so is the pivot of each block: its commonest terms,
which cannot reach the threshold by themselves, are left out of the lists. A passage
opens the lists of its terms, adds up the largest weights and scores only the items
of blocks that could reach the threshold. Retrieved items count when the passage also
holds the question's and the answer's words in order.

Words are runs of letters and digits in lower case, in items and documents alike,
so neither capitals nor symbols around a word hide an item.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from punchcard.llm.text import WORD, word_count, words
from punchcard.sources.storage import stored

# Items of a block.
BLOCK_ITEMS = 4
# Words of all items in one index, about 30 bytes each, which every task holds in memory.
INDEX_WORDS = 1 << 23
# Passages times blocks that are bounded together.
CELLS = 1 << 18
K1, B = 1.2, 0.75
SHINGLE = 5
SYMBOLS = re.compile(r"[\W_]+")
PLAIN_WORD = re.compile(r"[^\W_]+")
SENTENCE_END = re.compile(r"(?<=[.?!:])\s+")


@dataclass
class Index:
    """terms: number of each term, from 1; 0 stands for words that no item has.

    By item: ids; answers, the place of the answer's first word; words, from
    word_at[i], in order; postings as posting_term and posting_weight, from
    posting_at[i]. By term: list_block and list_most, from list_at[t]. By block:
    spared, the largest weights of the terms that are left out of the lists."""

    terms: dict[bytes, int]
    ids: np.ndarray
    answers: np.ndarray
    words: np.ndarray
    word_at: np.ndarray
    posting_term: np.ndarray
    posting_weight: np.ndarray
    posting_at: np.ndarray
    list_block: np.ndarray
    list_most: np.ndarray
    list_at: np.ndarray
    spared: np.ndarray


def plain(text: str | None) -> str:
    """The words of ``text`` in lower case, without symbols."""
    return SYMBOLS.sub(" ", (text or "").lower())


def plain_sentences(text: str | None) -> str:
    """``plain`` with each sentence on a line of its own."""
    return "\n".join(map(plain, SENTENCE_END.split(text or "")))


def original_place(text: str, word: int) -> int:
    """The word of ``text``, as blanks divide it, that holds a word of ``plain(text)``."""
    low = text.lower()
    found = next(islice(PLAIN_WORD.finditer(low), word, None))
    return len(words(low[:found.end()])) - 1


def build_index(items: list[tuple[int, list[bytes], int]], containing: dict[bytes, int], n_items: int, mean_words: float, least_score: float) -> Index:
    """``items``: id, words and place of the answer. ``containing``: in how many of all
    ``n_items`` items a term occurs. Searches may ask for ``least_score`` or more."""
    items = sorted(items, key=lambda x: (len(x[1]), x[0]))  # similar lengths have similar weights, which keeps bounds tight
    terms: dict[bytes, int] = {}
    numbers = np.array([terms.setdefault(t, len(terms) + 1) for _, w, _ in items for t in w], np.int64)
    n_terms, lengths = len(terms) + 1, np.array([len(w) for _, w, _ in items])
    pairs, times = np.unique(np.repeat(np.arange(len(items)), lengths) * n_terms + numbers, return_counts=True)
    item, term = pairs // n_terms, pairs % n_terms
    known = np.array([0, *(containing[t] for t in terms)])[term]
    weight = np.log(1 + (n_items - known + 0.5) / (known + 0.5)) * times * (K1 + 1) / (times + K1 * (1 - B + B * lengths[item] / mean_words))
    weight /= np.bincount(item, weight)[item]

    n_blocks = -(-len(items) // BLOCK_ITEMS)
    place = term * n_blocks + item // BLOCK_ITEMS
    order = np.argsort(place, kind="stable")
    places, first = np.unique(place[order], return_index=True)
    most, list_term, list_block = np.maximum.reduceat(weight[order], first), places // n_blocks, places % n_blocks
    commonest = np.lexsort((-np.bincount(list_term)[list_term], list_block))
    total = np.cumsum(most[commonest])
    starts = np.searchsorted(list_block[commonest], np.arange(n_blocks))
    before = (total - most[commonest])[starts]
    left_out = np.zeros(len(most), bool)
    left_out[commonest] = total - before[list_block[commonest]] <= least_score / 2
    kept = ~left_out
    return Index(terms, np.array([x[0] for x in items]), np.array([x[2] for x in items]), numbers.astype(np.int32), np.concatenate(([0], np.cumsum(lengths))),
                 term.astype(np.int32), weight.astype(np.float32), np.searchsorted(item, np.arange(len(items) + 1)),
                 list_block[kept].astype(np.int32), most[kept].astype(np.float32), np.searchsorted(list_term[kept], np.arange(n_terms + 1)),
                 np.bincount(list_block[left_out], most[left_out], n_blocks))


def answer_place(sentences: str) -> int:
    """The first word of the answer: the last sentence answers what comes before it.
    An item of one sentence, or with an end too short to check, is a question alone."""
    *ends, n = accumulate(len(words(x)) for x in sentences.split("\n"))
    return next((i for i in reversed(ends) if i >= SHINGLE and n - i >= SHINGLE), n)


def shingles(w: list[int], size: int = SHINGLE) -> set[tuple[int, ...]]:
    return {tuple(w[i:i + size]) for i in range(max(1, len(w) - size + 1))} if w else set()


def possible_blocks(rows: np.ndarray, index: Index, passage: int, least_score: float) -> Iterator[tuple[int, np.ndarray]]:
    """(first word, blocks) of each passage with blocks that could hold an item of ``least_score``."""
    n_terms, n_blocks = len(index.list_at) - 1, len(index.spared)
    at = np.nonzero(rows)[0]
    pairs = np.unique(at // passage * n_terms + rows[at])
    half, term = pairs // n_terms, pairs % n_terms
    sizes = index.list_at[term + 1] - index.list_at[term]
    needed = least_score - index.spared - 1e-5  # sums of rounded weights may fall short by less than this
    last = max(1, -(-len(rows) // passage) - 1)
    step = max(1, CELLS // n_blocks)
    for low in range(0, last, step):
        high = min(low + step, last)
        some = slice(*np.searchsorted(half, (low, high + 1)))
        n = sizes[some]
        entries = np.repeat(index.list_at[term[some]] - np.cumsum(n) + n, n) + np.arange(n.sum())
        cells = np.repeat((half[some] - low) * n_blocks, n) + index.list_block[entries]
        bound = np.bincount(cells, index.list_most[entries], (high - low + 1) * n_blocks).reshape(-1, n_blocks)
        could = bound[:-1] + bound[1:] >= needed
        for p in np.nonzero(could.any(1))[0]:
            yield int(low + p) * passage, np.nonzero(could[p])[0]


def search(tokens: list[bytes], index: Index, passage: int, least_score: float, least_overlap: float) -> list[tuple[int, int, float, float]]:
    """(item id, first word of the passage, BM25 share, overlap) of each item in a
    document, at its best passage. Passages of ``2 * passage`` words overlap by
    half, so every run of ``passage`` words lies in one."""
    get = index.terms.get
    rows = np.fromiter((get(t, 0) for t in tokens), np.int64, len(tokens))
    if not rows.any():
        return []
    best: dict[int, tuple[int, int, float, float]] = {}
    present = np.zeros(len(index.list_at), np.float32)
    for start, blocks in possible_blocks(rows, index, passage, least_score):
        here = rows[start:start + 2 * passage]
        present[here] = 1
        present[0] = 0
        for b in blocks:
            at = index.posting_at[b * BLOCK_ITEMS:(b + 1) * BLOCK_ITEMS + 1]
            some = slice(at[0], at[-1])
            scores = np.add.reduceat(index.posting_weight[some] * present[index.posting_term[some]], at[:-1] - at[0])
            for i in np.nonzero(scores >= least_score)[0]:
                k = b * BLOCK_ITEMS + i
                item, overlap = int(index.ids[k]), _overlap(here.tolist(), index.words[index.word_at[k]:index.word_at[k + 1]].tolist(), index.answers[k])
                if overlap >= least_overlap and (item not in best or (overlap, scores[i]) > (best[item][3], best[item][2])):
                    best[item] = (item, start, float(scores[i]), overlap)
        present[here] = 0
    return list(best.values())


def _overlap(passage: list[int], item: list[int], answer: int) -> float:
    """The smaller share of shingles of question and answer that the passage holds."""
    have = shingles(passage, min(SHINGLE, len(item)))
    return min(len(s & have) / len(s) for s in map(shingles, (item[:answer], item[answer:])) if s)


def contaminated_passages(docs: DataFrame, items: DataFrame, least_score: float = 0.7, least_overlap: float = 0.8) -> DataFrame:
    """(doc_id, item_id, first_word, score, overlap) for every item of ``items``
    (item_id, text) that a document of ``docs`` (doc_id, text) holds.

    score is the share of the item's BM25 weight found in the passage that starts
    at word ``first_word``, counted as blanks divide the text; overlap the smaller share of five-word shingles of
    question and answer. Where the items are too many for one index of
    ``INDEX_WORDS`` words, every document is searched against several. Null, empty and repeated items and
    texts are harmless, items without a letter or digit are left out; documents without an id are searched too."""
    searched = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    found = docs.sparkSession.createDataFrame([], "doc_id long, item_id long, first_word long, score double, overlap double")
    for index in _indexes(items, least_score):
        found = found.union(_searched(searched, index, least_score, least_overlap))
    return found


def _indexes(items: DataFrame, least_score: float) -> Iterator[Index]:
    """One index, or several where the items are too many for ``INDEX_WORDS`` words."""
    sentences = F.pandas_udf(lambda text: pd.Series([plain_sentences(t) for t in text], dtype=object), "string")
    named = items.where("text is not null").select(F.col("item_id").cast("long"), sentences(F.col("text").cast("string")).alias("text")).distinct()
    named = stored(named.withColumn("n", word_count(F.col("text"))).where("n > 0"), "benchmark-items")
    n_items, n_words = named.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    parts = math.ceil(n_words / INDEX_WORDS)
    named = named.withColumn("part", F.pmod(F.xxhash64("item_id", "text"), F.lit(max(1, parts))))
    terms = named.select("part", F.explode(F.array_distinct(F.regexp_extract_all("text", F.lit(WORD), F.lit(0)))).alias("term"))
    containing = stored(terms.groupBy("term").agg(F.count("*").alias("n"), F.collect_set("part").alias("parts")), "benchmark-terms")
    for part in range(parts):
        some = [(r.item_id, words(r.text), answer_place(r.text)) for r in named.where(F.col("part") == part).collect()]
        if some:
            known = containing.where(F.array_contains("parts", F.lit(part).cast("long"))).select("term", "n").collect()
            yield build_index(some, {r.term.encode(): r.n for r in known}, n_items, n_words / n_items, least_score)


def _passage(index: Index) -> int:
    return max(32, int(np.diff(index.word_at).max()))


def _searched(docs: DataFrame, index: Index, least_score: float, least_overlap: float) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(index)
    passage = _passage(index)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            out = defaultdict(list)
            for i, t in zip(b.column(0), b.column(1)):
                text = t.as_py()
                for item, start, *measures in search(words(plain(text)), shared.value, passage, least_score, least_overlap):
                    for name, x in zip(("doc_id", "item_id", "first_word", "score", "overlap"), (i.as_py(), item, original_place(text, start), *measures)):
                        out[name].append(x)
            if out:
                yield pa.RecordBatch.from_pydict(out, pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("first_word", pa.int64()),
                                                                 ("score", pa.float64()), ("overlap", pa.float64())]))
    return docs.mapInArrow(run, "doc_id long, item_id long, first_word long, score double, overlap double")


def _holds_item(text: Column, index: Index, least_score: float, least_overlap: float) -> Column:
    shared, passage = SparkSession.active().sparkContext.broadcast(index), _passage(index)

    @F.pandas_udf("boolean")
    def held(text: pd.Series) -> pd.Series:
        return pd.Series([bool(search(words(plain(t)), shared.value, passage, least_score, least_overlap)) for t in text], dtype=bool)
    return held(text.cast("string"))


def drop_contaminated(docs: DataFrame, items: DataFrame, least_score: float = 0.7, least_overlap: float = 0.8) -> DataFrame:
    """``docs`` with all its columns, without the documents that hold an item.
    Each row is judged by its own text, whatever its id."""
    for k, index in enumerate(_indexes(items, least_score)):
        docs = stored(docs, "searched-documents") if k else docs  # so that no task holds two indexes
        docs = docs.where(~_holds_item(docs["text"], index, least_score, least_overlap))
    return docs
