"""Small document tables made up for the tests, odd rows included."""

from __future__ import annotations

import random

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
# Columns that the operators also use as names of their own.
CLASHING = DOCS + ", size long, shard int, copies int, fp long, key string, score double"


def documents(spark, n: int = 300, seed: int = 1, schema: str = DOCS):
    """Random word salad with exact and near copies, shared passages, null, empty,
    blank and very long texts, null sources and odd blanks."""
    r = random.Random(seed)
    vocabulary = ["".join(r.choices("abcdeéßЖ", k=r.randint(1, 6))) for _ in range(300)]
    passage = " ".join(r.choices(vocabulary, k=40))
    texts = []
    for i in range(n):
        t = " ".join(r.choices(vocabulary, k=r.choice([1, 3, 12, 13, 14, 60, 200])))
        if texts and i % 5 == 0:
            t = r.choice(texts)
        elif texts and i % 7 == 0:
            t = (r.choice(texts) or "") + " tail"
        elif i % 11 == 0:
            t = t + "\n" + passage + "\t" + t[:50]
        texts.append(t)
    texts[:8] = [None, "", " \t\n", "one", "x y z \x0b w", "long " * 30_000, None, ""]
    extra = schema.count(",") - DOCS.count(",")
    rows = [(i * 3 + 1, t, r.choice(["en", None]), r.choice(["b", "a", "a", "a", None, "é", ""]), len(t or ""), *[None] * extra)
            for i, t in enumerate(texts)]
    r.shuffle(rows)
    return spark.createDataFrame(rows, schema).repartition(5)
