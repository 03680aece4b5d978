"""Connected components against a plain search."""

import random

from starforge.llm.links import components, drawn_in


def plain(links):
    group = {}
    for a, b in links:
        merged = group.get(a, {a}) | group.get(b, {b})
        for node in merged:
            group[node] = merged
    return {node: min(members) for node, members in group.items() if len(members) > 1}


def test_components_equal_those_of_a_plain_search(spark):
    rng = random.Random(5)
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(rng.randrange(1000, 1300), rng.choice([999, 998, 997])) for _ in range(900)]
    loose = [(rng.randrange(2000, 2200), rng.randrange(2000, 2200)) for _ in range(110)]
    links = chain + star + loose + loose[:9] + [(b, a) for a, b in star[:50]] + [(5, 5)]
    df = spark.createDataFrame(links, "a long, b long")
    assert {r["node"]: r["component"] for r in components(df).collect()} == plain(links)
    assert drawn_in(spark.createDataFrame(star, "a long, b long")).count() <= 302
    assert components(df.limit(0)).count() == 0
