"""Connected groups against a plain union-find, over made-up links."""

import random

from ledgerwatch.operators.components import connected_groups


def _plain(links):
    parent = {}

    def root(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in links:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return {x: root(x) for x in parent if root(x) != x}


def test_groups_equal_union_find(spark):
    draw = random.Random(5)
    chain = list(range(1000, 1400))
    draw.shuffle(chain)
    links = list(zip(chain, chain[1:]))  # one long chain in no order
    links += [(5000, 5000 + i) for i in range(1, 500)] + [(5000, 5001)] * 50  # one member with many neighbours
    links += [(draw.randrange(6000, 6300), draw.randrange(6000, 6300)) for _ in range(130)] + [(7, 7), (9, 8), (8, 9)]
    got = connected_groups(spark.createDataFrame(links, "a long, b long"))
    assert dict(map(tuple, got.collect())) == _plain(links)
    assert got.count() == len(_plain(links))
    assert connected_groups(spark.createDataFrame([], "a string, b string")).count() == 0
