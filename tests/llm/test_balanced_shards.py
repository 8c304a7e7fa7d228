from __future__ import annotations

import zlib
from collections import defaultdict

import numpy as np
import pytest

from punchcard.llm import balanced_shards
from tests.llm.samples import CLASHING, DOCS, documents


@pytest.mark.parametrize("task_sums", [4_000_000, 100])
def test_shards(spark, monkeypatch, task_sums):
    monkeypatch.setattr(balanced_shards, "TASK_SUMS", task_sums)
    docs = documents(spark, schema=CLASHING)
    rows = {r.doc_id: r.text for r in docs.collect()}
    got = balanced_shards.shard_documents(docs, 7).collect()
    assert sorted(r.doc_id for r in got) == sorted(rows)
    slots, sums, groups = defaultdict(list), defaultdict(int), defaultdict(set)
    for r in got:
        text = (rows[r.doc_id] or "").encode()
        assert (r["size"], r.text_crc32) == (len(text) + 16, zlib.crc32(text))
        slots[r.shard].append(r.slot)
        groups[text].add(r.shard)
        if len(text) < 100_000:
            sums[r.shard] += r["size"]
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert set(slots) == set(range(7)) or max(len(t or "") for t in rows.values()) > 100_000
    assert all(len(s) == 1 for s in groups.values())


def test_differencing_balances():
    r = np.random.default_rng(1)
    sums = np.zeros((5000, 10), np.int64)
    sums[:, 0] = r.lognormal(7, 1, 5000)
    at = balanced_shards.difference(sums)[:, 0]
    made = np.bincount(at, sums[:, 0], 10)
    assert made.max() - made.min() <= 20 and set(at) == set(range(10))
    places = balanced_shards.difference(r.integers(0, 100, (30, 6)))
    assert (np.sort(places, axis=1) == np.arange(6)).all()


def test_even_texts_fill_shards_evenly(spark):
    rows = [(i, f"text {i} " * (i % 17), None, None, 0) for i in range(1000)]
    got = balanced_shards.shard_documents(spark.createDataFrame(rows, DOCS), 4).groupBy("shard").sum("size").collect()
    assert max(r[1] for r in got) - min(r[1] for r in got) <= 20 and len(got) == 4


def test_odd_tables(spark):
    assert balanced_shards.shard_documents(spark.createDataFrame([], DOCS)).count() == 0
    odd = spark.createDataFrame([(None, None, None, None, None), (None, "", None, None, None), (1, "a", None, None, None), (1, "a", None, None, None)], DOCS)
    got = balanced_shards.shard_documents(odd, 3).collect()
    assert len(got) == 4 and len({(r.shard, r.slot) for r in got}) == 4
