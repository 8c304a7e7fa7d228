from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from punchcard.llm import prefix_trie

TURNS = "conv_id long, turn long, role string, text string"


def plain(convs: dict[int, list[tuple[str, str]]]):
    members = defaultdict(list)
    for i, c in convs.items():
        for d in range(len(c) + 1):
            members[tuple(c[:d])].append(i)
    children = defaultdict(list)
    for p in members:
        if p:
            children[p[:-1]].append(p)

    def subtree(p):
        own = (len(members[p]) - 1) * len(p[-1][1].split()) if p else 0
        below = [subtree(c) for c in children[p]]
        return own + sum(b[0] for b in below), sum(b[1] for b in below) or 1
    out = []
    for p, ids in members.items():
        ends = sorted(i for i in ids if len(convs[i]) == len(p))
        saved, leaves = subtree(p)
        out.append((min(ids), len(p), min(members[p[:-1]]) if p else None, len(ids), len(children[p]), leaves, saved,
                    hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return sorted(out, key=lambda r: r[:2])


def conversations(n: int, seed: int, one: float):
    """Short chats made up for the test, many with the same first turns; a share ``one`` of them are equal."""
    r = random.Random(seed)
    say = [("user", "a b"), ("assistant", "c"), ("user", ""), ("", "x  y z"), ("user", "É d")]
    return {i * 3 - 20: say[:3] if r.random() < one else [r.choice(say[:r.randrange(1, 6)]) for _ in range(r.randrange(0, 7))] for i in range(n)}


def table(spark, convs):
    rows = [(i, t, role or None, text or None) for i, c in convs.items() for t, (role, text) in enumerate(c)]
    random.Random(0).shuffle(rows)
    turns = prefix_trie.conversation_turns(spark.createDataFrame(rows, TURNS).repartition(3))
    ids = spark.createDataFrame([(i,) for i in convs], "conv_id long")
    return ids.join(turns, "conv_id", "left")


@pytest.mark.parametrize("block,one,parts", [(50_000, 0.0, "8"), (7, 0.3, "8"), (1, 0.5, "5"), (40, 1.0, "8")])
def test_matches_a_plain_trie(spark, block, one, parts):
    """Blocks of few conversations, and a sort over several tasks, put most nodes on a boundary."""
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", parts)
    try:
        convs = conversations(300, block, one)
        got = prefix_trie.prefix_trie(table(spark, convs), block).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert sorted(map(tuple, got), key=lambda r: r[:2]) == plain(convs)


def test_odd_tables(spark):
    empty = prefix_trie.conversation_turns(spark.createDataFrame([], TURNS))
    assert prefix_trie.prefix_trie(empty).isEmpty()
    rows = [(None, 0, "user", "a"), (5, None, None, None), (5, 1, "user", "word " * 100_000)]
    turns = spark.createDataFrame(rows, TURNS).withColumns({"depth": F.lit(1), "key": F.lit("k"), "turns": F.lit("t")})
    got = sorted(prefix_trie.prefix_trie(prefix_trie.conversation_turns(turns)).collect(), key=lambda r: r.depth)
    assert [(r.conv_id, r.depth, r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens) for r in got] == [
        (5, 0, None, 1, 1, 1, 0), (5, 1, 5, 1, 1, 1, 0), (5, 2, 5, 1, 0, 1, 0)]
