from __future__ import annotations

import random
from collections import defaultdict

import pytest

from punchcard.llm import shared_lines
from punchcard.llm.in_place import placed
from tests.llm.samples import CLASHING, DOCS, documents

BLANKS = " \t\n\x0b\x0c\r"
UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain(rows, min_docs, min_chars, keep_first):
    seen = defaultdict(set)
    places = defaultdict(list)
    for i, t in rows:
        for p, x in enumerate((t or "").split("\n")):
            key = x.strip(BLANKS).translate(UPPER)
            if len(key) >= min_chars:
                seen[key].add(i)
                places[key].append((i, p))
    out = []
    for i, t in rows:
        lines, kept = (t or "").split("\n"), []
        for p, x in enumerate(lines):
            key = x.strip(BLANKS).translate(UPPER)
            common = len(seen[key]) >= min_docs
            if not common or (keep_first and min(places[key]) == (i, p)):
                kept.append(x)
        out.append((i, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(out)


def lined(spark, n=400):
    """Documents of few different lines, made up for the test, in odd spellings."""
    r = random.Random(3)
    common = ["Home | About", "É accent", "  ", "", "ALL RIGHTS RESERVED", "k", "K", "\x0bpage\x0c", " page"]
    rows = []
    for i in range(n):
        lines = [r.choice(common) if r.random() < 0.5 else f"line {r.randrange(200)}" for _ in range(r.randrange(1, 9))]
        lines = [r.choice([x, x.lower(), f" {x}\t", x + "\r"]) for x in lines]
        rows.append((i, "\n".join(lines), None, "a", 1))
    rows += [(n, None, None, None, 0), (n + 1, "", None, None, 0), (n + 2, "\n" * 50_000 + "k", None, None, 0)]
    return spark.createDataFrame(rows, DOCS).repartition(5)


@pytest.mark.parametrize("min_docs,min_chars,keep_first", [(10, 1, False), (3, 0, False), (2, 5, True)])
def test_matches_a_plain_count(spark, min_docs, min_chars, keep_first):
    docs = lined(spark)
    got = shared_lines.remove_common_lines(docs, min_docs, min_chars, keep_first).collect()
    want = plain([(r.doc_id, r.text) for r in docs.collect()], min_docs, min_chars, keep_first)
    assert sorted(map(tuple, got)) == want
    assert sum(x[2] for x in want) > 100


def test_a_common_line_is_counted_over_all_ranges(spark, monkeypatch):
    monkeypatch.setattr(shared_lines, "BATCH_LINES", 50)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        docs = spark.createDataFrame([(i, "notice" if i % 3 else f"own {i}", None, None, 0) for i in range(900)], DOCS).repartition(7)
        left = shared_lines.remove_common_lines(docs, min_docs=600).where("n_dropped = 0")
        assert sorted(r.doc_id for r in left.collect()) == list(range(0, 900, 3))
        assert shared_lines.line_bitmaps(placed(docs, "doc_id", "text"), min_docs=601).isEmpty()
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")


def test_odd_tables(spark):
    assert shared_lines.remove_common_lines(spark.createDataFrame([], DOCS)).count() == 0
    assert shared_lines.remove_common_lines(documents(spark, schema=CLASHING)).count() == 300
    # Rows that share an id are one document, rows without one are others; each row loses its own lines.
    rows = [(1, "a\nb", None, None, 0)] * 3 + [(1, "b\na", None, None, 0), (None, "a\nc", None, None, 0), (None, "A", None, None, 0)]
    docs = spark.createDataFrame(rows, DOCS)
    got = shared_lines.remove_common_lines(docs, min_docs=3).collect()
    assert sorted((r.doc_id or 0, r.n_dropped, r.kept) for r in got) == [(0, 1, ""), (0, 1, "c"), *[(1, 1, "b")] * 4]
    assert shared_lines.line_bitmaps(placed(docs, "doc_id", "text"), min_docs=4).isEmpty()
