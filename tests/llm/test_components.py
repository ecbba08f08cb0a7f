"""Connected components against a plain search through the links."""

from __future__ import annotations

import random

from bizspark.llm.components import connected_components


def test_components_equal_a_plain_search(spark):
    rnd = random.Random(4)
    edges = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 120)] \
        + [(rnd.randrange(200, 260), rnd.randrange(200, 260)) for _ in range(40)] + [(7, 7), (None, 3), (5, 4)]
    component = {n: n for edge in edges if None not in edge and edge[0] != edge[1] for n in edge}
    for _ in component:
        for a, b in edges:
            if a in component and b in component:
                component[a] = component[b] = min(component[a], component[b])
    got = connected_components(spark.createDataFrame(edges, "x long, y long")).collect()
    assert sorted(map(tuple, got)) == sorted((n, c) for n, c in component.items() if n != c)
    assert connected_components(spark.createDataFrame([], "x long, y long")).count() == 0
