from __future__ import annotations

import pytest

from punchcard.llm import repeated_text
from punchcard.llm.text import words
from tests.llm.samples import DOCS, documents


def plain(rows, n=13):
    first = {}
    for i, t in sorted(rows):
        w = words(t)
        for k in range(len(w) - n + 1):
            first.setdefault(tuple(w[k:k + n]), i)
    out = {}
    for i, t in rows:
        w = words(t)
        gone = set()
        for k in range(len(w) - n + 1):
            if first[tuple(w[k:k + n])] < i:
                gone.update(range(k, k + n))
        out[i] = (len(w), len(gone), b" ".join(x for k, x in enumerate(w) if k not in gone).decode())
    return out


@pytest.mark.parametrize("batch,block", [(1_000_000, 2_000_000), (500, 2000)])
def test_matches_a_plain_search(spark, monkeypatch, batch, block):
    monkeypatch.setattr(repeated_text, "BATCH_PHRASES", batch)
    monkeypatch.setattr(repeated_text, "BLOCK_PHRASES", block)
    docs = documents(spark)
    got = repeated_text.remove_repeated_text(docs).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in got} == plain([(r.doc_id, r.text) for r in docs.collect()])
    assert all(sum(s.end - s.start for s in r.spans) == r.n_removed for r in got)


def test_odd_tables(spark):
    assert repeated_text.remove_repeated_text(spark.createDataFrame([], DOCS)).count() == 0
    t = " ".join(map(str, range(20)))
    odd = spark.createDataFrame([(None, t, None, None, 0), (2, t, None, None, 0), (2, t, None, None, 0), (3, t, None, None, 0)], DOCS)
    got = sorted((r.doc_id or 0, r.n_removed) for r in repeated_text.remove_repeated_text(odd).collect())
    assert got == [(0, 0), (2, 0), (2, 0), (3, 20)]


def test_rows_that_share_an_id_lose_their_own_words(spark):
    common, other = " ".join(map(str, range(20))), " ".join(map(str, range(100, 125)))
    rows = [(1, common, None, None, 0), (2, other, None, None, 0), (2, "x " + common, None, None, 0)]
    got = repeated_text.remove_repeated_text(spark.createDataFrame(rows, DOCS)).collect()
    assert sorted((r.doc_id, r.n_removed, r.kept) for r in got) == [(1, 0, common), (2, 0, other), (2, 20, "x")]
