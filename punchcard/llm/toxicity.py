"""Toxic documents by their highest-scoring passages.

Each word scores by how much more often its stem occurs in toxic than in clean
texts: a log-odds ratio with a Dirichlet prior. Every stem counts whose ratio is
above zero beyond chance, so several mildly toxic words add up like a strong one.
All other words score slightly below zero, so the toxic passages of a text are its
maximal scoring segments, which one pass over the words finds. The best segment of
a text is judged against extreme-value statistics: how high the best segment of a
clean text of the same length would score by chance. A logistic curve turns that
into the probability of a toxic label.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from punchcard.sources.storage import stored

WORD = re.compile(r"\w+")
# Stems are the first four and the first five letters of a word.
SHORT, LONG = 4, 5
# Half an occurrence of each stem in either class, the symmetric Dirichlet prior.
PRIOR = 0.5
# Labels that a model learns from, at most; drawn by the hash of the doc_id.
SAMPLE = 200_000


@dataclass
class Model:
    """scores: log-odds of the toxic stems. gap: what every other word loses.
    rate and size: of the extreme-value distribution. slope and offset: of the logistic curve."""

    scores: dict[str, float]
    gap: float = 0.1
    rate: float = 1.0
    size: float = 1.0
    slope: float = 1.0
    offset: float = 0.0


def stems(text: str | None) -> list[str]:
    return [w[:LONG] for w in WORD.findall((text or "").lower())]


def word_scores(stem: list[str], model: Model) -> list[float]:
    """The better score of a word's two stems, 0 where neither has one."""
    get = model.scores.get
    return [get(x, 0.0) or get(x[:SHORT], 0.0) for x in stem]


def segments(stem: list[str], model: Model) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (first word, end, score), in linear time.

    Only words of positive score can start or end a segment; the words between
    them count through their number. Each candidate remembers the running total
    before and after it, and the last candidate that started from a lower total. A new
    one absorbs those back to that candidate if it outscores it. Where none started
    lower, all so far are final."""
    got = word_scores(stem, model)
    final: list[tuple[int, int, float]] = []
    found: list[tuple[int, int, float, float, int]] = []
    total, last = 0.0, 0
    for i in [i for i, s in enumerate(got) if s]:
        total -= model.gap * (i - last)
        before, start = total, i
        total += got[i]
        last = i + 1
        j = len(found) - 1
        while j >= 0:
            if found[j][2] >= before:  # rose from no lower a level
                j = found[j][4]
            elif found[j][3] < total:  # extends that segment
                start, before, lower = found[j][0], found[j][2], found[j][4]
                del found[j:]
                j = lower
            else:
                break
        if j < 0:
            final += [(a, b, high - low) for a, b, low, high, _ in found]
            found = []
        found.append((start, last, before, total, j))
    return final + [(a, b, high - low) for a, b, low, high, _ in found]


def surprise(score, n_words, model: Model):
    """How far a text's best segment exceeds what clean texts of its length reach by chance."""
    return model.rate * score - np.log(model.size * np.maximum(n_words, 1))


def _probability(x, model: Model):
    return 1 / (1 + np.exp(-np.clip(model.slope * x + model.offset, -50, 50)))


def labelled_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(text, toxic) of the labelled documents, or of a sample of ``SAMPLE`` where
    there are more. The sampled labels are bounded, so they go to the documents
    and no text is shuffled. Rows without a doc_id or a label are left out."""
    known = labels.where("doc_id is not null and toxic is not null").select(F.col("doc_id").alias("_id"), F.col("toxic").cast("int").alias("_toxic"))
    share = min(1.0, 0.98 * SAMPLE / max(1, known.count()))  # below the bound by many standard deviations
    some = known.where(F.pmod(F.xxhash64("_id"), F.lit(1 << 30)) < int(share * (1 << 30)))
    return docs.join(F.broadcast(some), docs["doc_id"] == some["_id"]).select(docs["text"], F.col("_toxic").alias("toxic"))


def train(labelled: DataFrame, gap: float = 0.1) -> Model:
    """Learn from ``labelled`` (text, toxic), a bounded sample.

    Equal texts count once, toxic if any copy is, and a text counts once for each
    of its stems. A stem scores where the lower confidence bound of its log-odds is
    positive; the more stems there are, the surer it must be, so that about one
    passes by chance. Null labels are left out; without toxic or clean texts the
    model gives every text the same low score."""
    rows = (labelled.where("toxic is not null").groupBy(F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
            .agg((F.max("toxic") > 0).cast("int").alias("toxic")))
    rows = stored(rows, "labelled-texts")
    texts = {r.toxic: r for r in rows.groupBy("toxic").agg(F.count("*").alias("n"), F.sum(F.regexp_count("text", F.lit(r"(?U)\w+"))).alias("words")).collect()}
    if len(texts) < 2:
        return Model({}, gap, slope=0.0, offset=-3.0)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            seen = (Counter(), Counter())
            for t, y in zip(b.column(0), b.column(1)):
                long = set(stems(t.as_py()))
                seen[y.as_py()].update(long | {x[:SHORT] for x in long})
            yield pa.RecordBatch.from_pydict({"stem": [*seen[0], *seen[1]], "clean": [*seen[0].values(), *[0] * len(seen[1])],
                                              "toxic": [*[0] * len(seen[0]), *seen[1].values()]},
                                             pa.schema([("stem", pa.string()), ("clean", pa.int64()), ("toxic", pa.int64())]))
    clean, toxic = F.sum("clean") + PRIOR, F.sum("toxic") + PRIOR
    odds = F.log(toxic / (texts[1].n + 2 * PRIOR)) - F.log(clean / (texts[0].n + 2 * PRIOR))
    counted = stored(rows.mapInArrow(count, "stem string, clean long, toxic long").groupBy("stem")
                     .agg(odds.alias("score"), F.sqrt(1 / clean + 1 / toxic).alias("error"), clean.alias("clean")), "stem-scores")
    errors = max(2.0, NormalDist().inv_cdf(1 - 1 / (counted.count() + 2)))
    found = counted.where(F.col("score") > errors * F.col("error")).toPandas()  # fewer than the words of the sampled toxic texts
    scores = dict(zip(found["stem"], found["score"].tolist()))
    model = Model({x: max(s, scores.get(x[:SHORT], 0.0)) for x, s in scores.items()}, gap)
    model.rate = _rate(found["score"].to_numpy(float), found["clean"].to_numpy(float) / (texts[0].words + 1), gap)
    return _calibrated(model, rows)


def _rate(scores: np.ndarray, share: np.ndarray, gap: float) -> float:
    """The positive root r of E[exp(r * score)] = 1 for the words of clean texts."""
    def over(r: float) -> bool:
        return float((share * np.exp(r * scores)).sum() + (1 - share.sum()) * np.exp(-r * gap)) > 1
    low, high = 0.0, 1e-3
    while not over(high) and high < 50:
        low, high = high, 2 * high
    for _ in range(40):
        mid = (low + high) / 2
        low, high = (low, mid) if over(mid) else (mid, high)
    return high


def _calibrated(model: Model, rows: DataFrame) -> Model:
    """Fit the size of the extreme-value distribution to the clean texts, and the
    logistic curve to all, from counts in a bounded number of bins."""
    best = rows.select(F.col("toxic"), _scorer(model)(F.col("text")).alias("s")).select("toxic", "s.best", "s.n_words")
    chance = best.where("toxic = 0").agg(F.count("*"), F.sum(F.greatest("n_words", F.lit(1)) * F.exp(-model.rate * F.col("best")))).first()
    model.size = max(1e-9, chance[0] / max(chance[1] or 1.0, 1e-9))
    x = model.rate * F.col("best") - F.log(model.size * F.greatest("n_words", F.lit(1)))
    bins = best.groupBy(F.round(F.greatest(F.lit(-30), F.least(F.lit(100), x)), 0).alias("x")).agg(F.sum((F.col("toxic") > 0).cast("int")).alias("y"), F.count("*").alias("n")).toPandas()
    x, y, n = (bins[c].to_numpy(float) for c in "xyn")
    w = np.zeros(2)
    design = np.stack((x, np.ones_like(x)), 1)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ w, -30, 30)))
        hessian = design.T @ (design * (n * p * (1 - p))[:, None]) + np.diag([0.1, 0.1])
        step = np.linalg.solve(hessian, design.T @ (y - n * p) - 0.1 * w)
        w += np.clip(step, -1, 1)
    model.slope, model.offset = map(float, w)
    return model


def _scorer(model: Model):
    """A column function from texts to (n_words, best, score, segments)."""
    @F.pandas_udf("n_words long, best double, score double, segments array<struct<start:long,end:long,score:double>>")
    def score(text: pd.Series) -> pd.DataFrame:
        n, found = [], []
        for t in text:
            s = stems(t)
            n.append(len(s))
            found.append(segments(s, model))
        best = np.array([max((x[2] for x in f), default=0.0) for f in found], float)
        p = _probability(surprise(best, np.array(n, float), model), model)
        least = np.log(model.size * np.maximum(n, 1)) / model.rate  # a higher score is a surprise at this length
        spans = [[{"start": a, "end": b, "score": s} for a, b, s in f if s > m] for f, m in zip(found, least.tolist())]
        return pd.DataFrame({"n_words": n, "best": best, "score": p, "segments": spans})
    return score


def toxicity(text: Column, model: Model) -> Column:
    """n_words, best (highest segment score), score (0 to 1) and segments: every
    passage, in words, that scores higher than chance explains. Null and empty
    texts have no words and get the score of a text without toxic words."""
    return _scorer(model)(text.cast("string"))


def drop_toxic(docs: DataFrame, model: Model, threshold: float = 0.3) -> DataFrame:
    """``docs`` with all its columns, without the documents scoring ``threshold`` or more."""
    return docs.where(toxicity(docs["text"], model)["score"] < threshold)
