"""Connected components against a union-find over the same links."""

import random

from starmart.llm.components import connected_components


def _expected(links):
    parent = {}

    def root(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in links:
        low, high = sorted((root(a), root(b)))
        parent[high] = low
    return {x: root(x) for x in parent}


def test_hubs_chains_and_rings(spark):
    rng = random.Random(4)
    hub = [(50_000, 50_001 + i) for i in range(3000)]             # the hub is its smallest node,
    hub += [(70_000 + i, 80_000) for i in range(2000)]            # or its largest,
    hub += [(51_000, 70_500), (53_000, 7), (71_998, 71_999)]               # and both hubs reach 7
    chain = [(i, i + 1) for i in range(100, 164)] + [(900, 901), (901, 902), (902, 900)]
    loose = [(rng.randrange(1000, 3000), rng.randrange(1000, 3000)) for _ in range(900)]
    links = [pair[::rng.choice((1, -1))] for pair in hub + chain + loose + hub[:50] if pair[0] != pair[1]]
    rng.shuffle(links)
    found = connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()
    assert len(found) == len({r.node for r in found})
    assert {r.node: r.component for r in found} == _expected(links)


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([(1, 1)], "a long, b long"), "a", "b").isEmpty()
    assert connected_components(spark.createDataFrame([], "a long, b long"), "a", "b").isEmpty()
