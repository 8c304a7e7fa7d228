from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from punchcard.llm import source_mix
from tests.llm.samples import CLASHING, DOCS, documents


def plain_targets(sizes, share=1.5, most=2.0, weights=(5, 2, 1)):
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    w = {s: weights[i % 3] for i, s in enumerate(order)}
    total, done = share * sum(sizes.values()), {}
    while True:
        free = {s: w[s] for s in sizes if s not in done}
        if not free:
            return done
        left = total - sum(done.values())
        want = {s: left * x / sum(free.values()) for s, x in free.items()}
        over = {s: most * sizes[s] for s in free if want[s] > most * sizes[s]}
        if not over:
            return done | want
        done |= over


@pytest.mark.parametrize("rows_per_slice", [50_000, 7])
def test_mix(spark, monkeypatch, rows_per_slice):
    monkeypatch.setattr(source_mix, "SLICE_ROWS", rows_per_slice)
    docs = documents(spark)
    rows = {r.doc_id: r for r in docs.collect()}
    got = {r.doc_id: r for r in source_mix.mixed_documents(docs).collect()}
    assert got.keys() == rows.keys()
    size = {i: len(re.findall(r"[^\x20\x09-\x0D]+", r.text or "")) for i, r in rows.items()}
    sources = {r.source for r in rows.values()}
    sizes = {s: sum(size[i] for i, r in rows.items() if r.source == s) for s in sources}
    target = plain_targets(sizes)
    for s in sources:
        some = [got[i] for i, r in rows.items() if r.source == s]
        assert all(r.target == pytest.approx(target[s]) and r.source_size == sizes[s] for r in some)
        assert abs(sum(r.taken for r in some) - target[s]) <= max(r.size for r in some) / 2 + 1
        assert len({r.copies for r in some}) <= 2
    assert all(r.size == size[i] and r.taken <= 2 * r.size for i, r in got.items())
    assert got == {r.doc_id: r for r in source_mix.mixed_documents(docs.repartition(3)).collect()}


def test_heavier_documents_are_drawn_more_often(spark):
    rows = [(i, ("word " if i % 2 else "1234 ") * 10, "en", s, 0) for i in range(2000) for s in "ab"]
    got = source_mix.mixed_documents(spark.createDataFrame(rows, DOCS), weights=(1, 3), share=0.6).where("copies > 0 and source = 'a'").collect()
    assert len(got) == 600 and sum(r.doc_id % 2 for r in got) > 0.8 * len(got)


def test_applied_mix_repeats_rows(spark):
    docs = documents(spark, 100, schema=CLASHING)
    mixed = source_mix.apply_mix(docs)
    assert mixed.columns == docs.columns
    want = {r.doc_id: r.copies for r in source_mix.mixed_documents(docs).collect() if r.copies}
    assert {r.doc_id: r["count"] for r in mixed.groupBy("doc_id").count().collect()} == want


@pytest.mark.parametrize("weight", [0.1, 1.0, None])
def test_slices_stay_small_whatever_the_weights(spark, weight):
    slices, rows = 50, 100_000
    w = F.lit(weight) if weight else F.pow(F.lit(10.0), -F.rand(3))
    keys = spark.range(rows).withColumnRenamed("id", "doc_id").select(source_mix.draw_key(w, F.lit("text"), 7).alias("key"))
    some = keys.groupBy(source_mix.key_slice(F.col("key"), slices).alias("slice")).agg(F.count("*").alias("n"), F.min("key"), F.max("key")).orderBy("slice").collect()
    assert max(r.n for r in some) < rows / slices
    assert all(a[3] < b[2] for a, b in zip(some, some[1:]))


def test_documents_without_an_id_meet_their_target(spark):
    rows = [(None, f"some text {i} of ten words that differs from all others", "en", s, 0, 1) for i in range(400) for s in ("a", "b")]
    docs = spark.createDataFrame(rows, DOCS + ", _mix int")
    got = source_mix.mixed_documents(docs, weights=(1, 3), share=0.6).groupBy("source").agg(F.sum("taken").alias("n"), F.max("target").alias("target")).collect()
    assert len(got) == 2 and all(abs(r.n - r.target) <= 6 for r in got)
    mixed = source_mix.apply_mix(docs, weights=(1, 3), share=0.6)
    assert mixed.columns == docs.columns and abs(mixed.count() - 480) <= 2


def test_empty_table(spark):
    empty = spark.createDataFrame([], DOCS)
    assert source_mix.mixed_documents(empty).count() == 0 and source_mix.apply_mix(empty).count() == 0
