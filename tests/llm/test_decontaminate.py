"""Benchmark items and documents are made up for the tests."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from punchcard.llm import decontaminate
from tests.llm.samples import CLASHING, DOCS

ITEMS = "item_id long, text string, score double"


def made_up(n_items=60, seed=3):
    r = random.Random(seed)
    vocabulary = ["".join(r.choices("abcdefgh", k=r.randint(1, 5))) for _ in range(400)]
    items = {i: " ".join(r.choices(vocabulary, k=r.randint(8, 50))) + ". " + " ".join(r.choices(vocabulary, k=r.randint(2, 9))) for i in range(n_items)}
    docs, want = {}, set()
    for d in range(200):
        w = r.choices(vocabulary, k=r.randint(0, 400))
        if d % 4 == 0:
            i = r.randrange(n_items)
            at = r.randint(0, len(w))
            item = items[i].split()
            if d % 8 == 0 and len(item) > 40:
                item[3] = "changed"
            w[at:at] = item
            want.add((d, i))
        docs[d] = " ".join(w)
    return items, docs, want


@pytest.mark.parametrize("index_words", [1 << 23, 600])
def test_finds_planted_items_alone(spark, monkeypatch, index_words):
    monkeypatch.setattr(decontaminate, "INDEX_WORDS", index_words)
    items, docs, want = made_up()
    rows = [*((i, t, None) for i, t in items.items()), (900, None, 0.0), (901, "", 0.0), (0, items[0], None)]
    table = spark.createDataFrame([(i, t, None, None, 0) for i, t in docs.items()] + [(700, None, None, None, 0)], DOCS)
    got = decontaminate.contaminated_passages(table, spark.createDataFrame(rows, ITEMS)).collect()
    assert {(r.doc_id, r.item_id) for r in got} == want
    assert all(r.score >= 0.7 and r.overlap >= 0.8 for r in got)


def full_scores(items: dict[int, list[bytes]], passage: set[bytes]) -> dict[int, float]:
    """BM25 share of every item, from the formula."""
    containing = Counter(t for w in items.values() for t in set(w))
    mean = sum(map(len, items.values())) / len(items)
    out = {}
    for i, w in items.items():
        share = {t: math.log(1 + (len(items) - containing[t] + 0.5) / (containing[t] + 0.5)) * n * 2.2 / (n + 1.2 * (0.25 + 0.75 * len(w) / mean))
                 for t, n in Counter(w).items()}
        out[i] = sum(x for t, x in share.items() if t in passage) / sum(share.values())
    return out


@pytest.mark.parametrize("cells", [1 << 18, 10])
@pytest.mark.parametrize("least", [0.1, 0.3, 0.7])
def test_finds_all_items_above_the_threshold(monkeypatch, cells, least):
    monkeypatch.setattr(decontaminate, "CELLS", cells)
    texts, docs, _ = made_up()
    items = {i: t.encode().split() for i, t in texts.items()}
    containing = Counter(t for w in items.values() for t in set(w))
    index = decontaminate.build_index([(i, w, len(w)) for i, w in items.items()], containing, len(items), sum(map(len, items.values())) / len(items), least)
    found = 0
    for text in docs.values():
        w = text.encode().split()
        want = {}
        for start in range(0, max(1, len(w) - 50), 50):
            for i, x in full_scores(items, set(w[start:start + 100])).items():
                want[i] = max(want.get(i, 0), x)
        got = {x[0] for x in decontaminate.search(w, index, 50, least, 0.0)}
        assert {i for i, x in want.items() if x >= least + 1e-5} <= got <= {i for i, x in want.items() if x >= least - 1e-5}
        found += len(got)
    assert found >= 50


def test_capitals_and_symbols_hide_no_item(spark):
    item = "Which of the seven rivers runs north past the old mill? It is the small one."
    texts = ["so: " + item[:-1] + ".### more", "- " + item.upper(), "a b _" + item.replace(" ", " *") + "_", item.replace("small one", "wide water by the town")]
    docs = spark.createDataFrame([(i, t, None, None, 0) for i, t in enumerate(texts)], DOCS)
    items = spark.createDataFrame([(1, item, None), (2, "?!", None), (3, "An item about something else. It has an answer too.", None)], ITEMS)
    got = decontaminate.contaminated_passages(docs, items).collect()
    assert {(r.doc_id, r.item_id, r.overlap) for r in got} == {(0, 1, 1.0), (1, 1, 1.0), (2, 1, 1.0)}


def test_places_count_words_between_blanks():
    text = "\u0130 -- don't 'stop' me_now"
    assert decontaminate.plain(text).split()[-5:] == ["don", "t", "stop", "me", "now"]
    n = len(decontaminate.plain(text).split())
    assert [decontaminate.original_place(text, n - k) for k in (5, 4, 3, 2, 1)] == [2, 2, 3, 4, 4]


@pytest.mark.parametrize("index_words", [1 << 23, 600])
def test_drop_and_empty_tables(spark, monkeypatch, index_words):
    monkeypatch.setattr(decontaminate, "INDEX_WORDS", index_words)
    items, docs, want = made_up()
    extra = CLASHING.count(",") - DOCS.count(",")
    rows = [(i, t, None, None, 0, *[None] * extra) for i, t in docs.items()] + [(None, t, None, None, 0, *[None] * extra) for t in (items[1], "no item")]
    table, bench = spark.createDataFrame(rows, CLASHING), spark.createDataFrame([(i, t, None) for i, t in items.items()], ITEMS)
    left = decontaminate.drop_contaminated(table, bench)
    assert left.columns == table.columns
    kept = left.collect()
    assert {r.doc_id for r in kept} == {None, *docs} - {d for d, _ in want}
    assert [r.text for r in kept if r.doc_id is None] == ["no item"]
    assert decontaminate.drop_contaminated(table, bench.limit(0)).count() == len(rows)
    assert decontaminate.contaminated_passages(table.limit(0), bench).count() == 0
