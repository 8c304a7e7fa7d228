from __future__ import annotations

import random
import re
from collections import Counter
from itertools import permutations

import pytest

from punchcard.llm import filter_audit
from tests.llm.samples import CLASHING, DOCS

LABELS = "doc_id long, quality int, toxic int"


def plain(rows, labels):
    """Apply the filters one after the other, for every order."""
    good = {i for i, q, _ in labels if i is not None and q == 1}
    toxic = {i for i, _, t in labels if i is not None and t == 1}
    fails = []
    for i, text, lang in rows:
        t = text or ""
        w = re.findall(r"[^\x20\x09-\x0D]+", t)
        f = {"A": len(w) < 200, "B": 100 * len(set(w)) < 50 * len(w), "C": 100 * len(re.findall("[A-Z]", t)) > 3 * len(t),
             "D": bool(re.search(r"[#$%&*|]", t)), "E": i is not None and any(j is not None and j < i and (u or "") == t for j, u, _ in rows)}
        fails.append((lang or "", i, {k for k, v in f.items() if v}))
    out, shapley = {}, Counter()
    for order in map("".join, permutations("ABCDE")):
        for part in {p for p, _, _ in fails}:
            left, gone = [(i, f) for p, i, f in fails if p == part], []
            for step, x in enumerate(order, 1):
                removed = [(i, f) for i, f in left if x in f]
                left = [(i, f) for i, f in left if x not in f]
                shapley[part, x] += len(removed)
                out[part, order, step] = [len(left), len(removed), sum(x in f for _, f in gone), sum(f == {x} for p, _, f in fails if p == part),
                                          sum(i in good for i, _ in removed), sum(i in toxic for i, _ in removed)]
                gone += removed
    return {k: (*v, shapley[k[0], k[1][k[2] - 1]]) for k, v in out.items()}


def texts(n: int, seed: int = 5):
    r = random.Random(seed)
    pool = [None, "", "word", "a " * 300, "A B C " * 90, " ".join(map(str, range(250))), "50% off " * 30, " ".join(f"É{i}" for i in range(220))]
    return [(i * 7 % 1009 if i % 40 else None, r.choice(pool) if r.random() < 0.5 else f"{r.choice(pool)} {i % 50}", r.choice(["en", "de", None, ""])) for i in range(n)]


def read(rows):
    return {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in rows.collect()}


@pytest.mark.parametrize("batch_files", [1, 3, 100])
def test_matches_filters_applied_in_turn(spark, tmp_path, batch_files):
    """Files come in any order of ids, so that earlier counts are taken back."""
    rows = texts(400) + [(3, "twice", "en"), (3, "twice", "de"), (9, "twice", "en")]
    labels = [(i, i % 2, int(i % 3 == 0)) for i, _, _ in rows if i is not None and i % 5] + [(8, None, None), (None, 1, 1)]
    labels = sorted(set(labels), key=str)
    docs = spark.createDataFrame([(i, t, lang, None, 0, *[None] * 6) for i, t, lang in rows], CLASHING)
    docs.repartition(5).write.parquet(str(tmp_path / "documents.parquet"))
    counts = filter_audit.failure_counts(spark, str(tmp_path / "documents.parquet"), spark.createDataFrame(labels, LABELS), batch_files)
    assert read(filter_audit.filter_interactions(counts)) == plain(rows, labels)


def test_an_empty_table_has_no_parts(spark, tmp_path):
    spark.createDataFrame([], DOCS).write.parquet(str(tmp_path / "documents.parquet"))
    counts = filter_audit.failure_counts(spark, str(tmp_path / "documents.parquet"), spark.createDataFrame([], LABELS))
    assert filter_audit.filter_interactions(counts).isEmpty()
