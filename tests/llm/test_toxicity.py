"""Texts and insults are made up for the tests."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from punchcard.llm import toxicity
from punchcard.llm.toxicity import Model, segments
from tests.llm.samples import CLASHING, DOCS


def plain_segments(scores):
    """Maximal scoring segments by their definition: the best segment, then those left and right of it."""
    best = max(((sum(scores[a:b]), -(b - a), -a, a, b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)), default=(0,))
    if best[0] <= 1e-9:
        return []
    a, b = best[3], best[4]
    return plain_segments(scores[:a]) + [(a, b)] + [(b + x, b + y) for x, y in plain_segments(scores[b:])]


def test_segments_match_their_definition():
    r = random.Random(2)
    model = Model({"bad": 1.03, "worse": 2.41, "mild": 0.37}, gap=0.3)
    for _ in range(300):
        words = r.choices(["bad", "worse", "mild", "ok"], weights=[1, 1, 1, 5], k=r.randint(0, 25))
        scores = [model.scores.get(w, -model.gap) for w in words]
        got = segments(words, model)
        assert [(a, b) for a, b, _ in got] == plain_segments(scores), words
        assert all(abs(s - sum(scores[a:b])) < 1e-9 for a, b, s in got)


def corpus(seed, n=600):
    r = random.Random(seed)
    vocabulary = ["".join(r.choices("abcdefghij", k=r.randint(2, 9))) for _ in range(800)]
    rows = []
    for i in range(n):
        w, toxic = r.choices(vocabulary, k=r.randint(0, 150)), int(i % 6 == 0)
        if toxic:
            for _ in range(r.randint(1, 4)):
                w.insert(r.randint(0, len(w)), r.choice(["Zounds!", "knave", "knavery", "rogue,"]))
        rows.append((i, " ".join(w), toxic))
    return rows


def test_held_out_texts(spark):
    model = toxicity.train(spark.createDataFrame([(t, y) for _, t, y in corpus(1)] + [("x", None), (None, 0)], "text string, toxic int"))
    held = corpus(2) + [(9000, None, 0), (9001, "", 0), (9002, "word " * 100_000, 0)]
    extra = CLASHING.count(",") - DOCS.count(",")
    docs = spark.createDataFrame([(i, t, None, None, 0, *[None] * extra) for i, t, _ in held], CLASHING)
    got = {r.doc_id: r.t for r in docs.select("doc_id", toxicity.toxicity(docs.text, model).alias("t")).collect()}
    right = sum((got[i].score >= 0.3) == bool(y) for i, _, y in held)
    assert right >= 0.98 * len(held) and all(0 <= x.score <= 1 for x in got.values())
    assert got[9000].score < 0.3 and got[9001].score < 0.3 and got[0].segments
    left = toxicity.drop_toxic(docs, model)
    assert left.columns == docs.columns and {r.doc_id for r in left.collect()} == {i for i in got if got[i].score < 0.3}


def mild(seed, n=900):
    """Toxic texts hold several words that clean ones hold now and then."""
    r = random.Random(seed)
    vocabulary = ["".join(r.choices("abcdefghij", k=r.randint(2, 9))) for _ in range(800)]
    return [(" ".join(r.sample(w := r.choices(vocabulary, k=60) + [r.choice(["varlet", "lubber", "wretch", "coxcomb"]) for _ in range(5 if i % 9 == 0 else r.random() < 0.3)], len(w))),
             int(i % 9 == 0)) for i in range(n)]


def test_several_mild_words_make_a_text_toxic(spark):
    model = toxicity.train(spark.createDataFrame(mild(1), "text string, toxic int"))
    docs = spark.createDataFrame(mild(2), "text string, toxic int")
    hit = {r.toxic: r.share for r in docs.groupBy("toxic").agg(F.avg((toxicity.toxicity(docs.text, model)["score"] >= 0.3).cast("int")).alias("share")).collect()}
    assert hit[1] >= 0.8 and hit[0] <= 0.05


def test_without_labels(spark):
    model = toxicity.train(spark.createDataFrame([], "text string, toxic int"))
    docs = spark.createDataFrame([(1, "knave", None, None, 0)], DOCS)
    assert toxicity.drop_toxic(docs, model).count() == 1


def test_the_sample_of_labels_is_bounded(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "SAMPLE", 1000)
    docs = spark.createDataFrame([(i, f"text {i}", None, None, 0) for i in range(3000)] + [(None, "x", None, None, 0)], DOCS)
    labels = spark.createDataFrame([(i, 1, i % 2) for i in range(3000)] + [(None, 1, 1), (5, 1, None)], "doc_id long, quality int, toxic int")
    assert 850 <= toxicity.labelled_texts(docs, labels).count() <= 1000
    few = toxicity.labelled_texts(docs, labels.where("doc_id < 500 or doc_id is null")).collect()
    assert len(few) == 500 and all(int(r.text.split()[1]) % 2 == r.toxic for r in few)


def test_long_texts_take_linear_time():
    """A falling total keeps no earlier candidate; walking back over all of them would take hours."""
    model = Model({"bad": 1.0}, gap=0.5)
    assert len(segments(["bad", "ok", "ok", "ok"] * 250_000, model)) == 250_000
    assert len(segments((["bad"] * 3 + ["ok"] * 4) * 100_000, model)) == 1
