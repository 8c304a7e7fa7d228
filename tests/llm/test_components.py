from __future__ import annotations

import random

from punchcard.llm.components import connected_components
from tests.llm.test_simhash import groups

LINKS = "a long, b long"


def found(spark, links):
    rows = connected_components(spark.createDataFrame(links, LINKS)).collect()
    got = {r.node: r.component for r in rows}
    assert len(got) == len(rows)
    return got


def test_random_links_a_chain_and_a_hub(spark):
    r = random.Random(3)
    links = [(r.randrange(300), r.randrange(300)) for _ in range(170)]
    links += [(1000 + (7 * i) % 40, 1000 + (7 * i + 7) % 40) for i in range(39)]  # a chain that visits its ids out of order
    links += [(2000, 2001 + i) for i in range(50)] + [(2051 + i, 2050) for i in range(5)]
    want = groups(sorted({x for link in links for x in link}), links)
    assert found(spark, links) == {x: c for x, c in want.items() if x != c}


def test_odd_links(spark):
    assert found(spark, []) == {}
    assert found(spark, [(4, 4), (None, 2), (3, None)]) == {}
    assert found(spark, [(5, -1), (-1, 5), (5, -1), (5, 5), (9, 5)]) == {5: -1, 9: -1}
