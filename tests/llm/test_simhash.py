from __future__ import annotations

import numpy as np
import pytest
import xxhash

from punchcard.llm import simhash
from tests.llm.samples import CLASHING, DOCS, documents


def plain_fingerprint(text, k=4):
    w = [x for x in (text or "").encode().lower().split()]
    shingles = [b" ".join(w[i:i + k]) for i in range(max(1, len(w) - k + 1))] if w else []
    h = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))


def groups(ids, linked):
    """Smallest reachable id of each, by repeated relabelling."""
    label = dict(zip(ids, ids))
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            m = min(label[a], label[b])
            changed |= label[a] != m or label[b] != m
            label[a] = label[b] = m
    return label


@pytest.mark.parametrize("tile", [simhash.TILE, 3])
def test_groups_match_all_pairs(spark, monkeypatch, tile):
    monkeypatch.setattr(simhash, "TILE", tile)
    docs = documents(spark)
    rows = {r.doc_id: plain_fingerprint(r.text) for r in docs.collect()}
    ids = list(rows)
    linked = [(a, b) for a in ids for b in ids if a < b and (rows[a] ^ rows[b]).bit_count() <= 4]
    want = groups(ids, linked)
    got = simhash.simhash_groups(docs).collect()
    assert {r.doc_id: (int(r.fingerprint, 16), r.component_id) for r in got} == {i: (rows[i], want[i]) for i in ids}
    assert len(got) == len(ids) and all(len(r.fingerprint) == 16 for r in got)


def test_chain_of_close_fingerprints(spark):
    bits = [(1 << 4 * i) - 1 for i in range(17)]  # neighbours differ in four bits, the ends in all
    fps = spark.createDataFrame([(simhash._signed(b),) for b in bits], "fp long")
    got = simhash.connected_components(simhash.near_pairs(fps)).collect()
    assert {r.node for r in got} == {simhash._signed(b) for b in bits} - {-1}  # the smallest, all bits set, is the component
    assert {r.component for r in got} == {-1}


def test_spanning_links():
    ids = np.array([5, 9, 2, 7])
    near = np.array([[1, 1, 0, 0], [1, 1, 1, 0], [0, 1, 1, 0], [0, 0, 0, 1]], bool)
    a, b = simhash.spanning_links(ids, ids, near)
    assert dict(zip(a.tolist(), b.tolist())) == {5: 2, 9: 2}


def test_drop_keeps_one_of_each_group_and_all_columns(spark):
    docs = documents(spark, 60, schema=CLASHING)
    keep = {r.component_id for r in simhash.simhash_groups(docs).collect()}
    left = simhash.drop_near_duplicates(docs)
    assert left.columns == docs.columns and sorted(r.doc_id for r in left.collect()) == sorted(keep)


def test_empty_table_and_missing_ids(spark):
    assert simhash.simhash_groups(spark.createDataFrame([], DOCS)).count() == 0
    odd = spark.createDataFrame([(None, "a b", None, None, None), (4, "a b", None, None, None), (4, "a b", None, None, None)], DOCS)
    assert [r.component_id for r in simhash.simhash_groups(odd).collect()] == [4, 4, 4]
    assert [r.doc_id for r in simhash.drop_near_duplicates(odd).collect()] == [4]
    assert simhash.drop_near_duplicates(odd.where("doc_id is null").union(odd.where("doc_id is null"))).count() == 1
