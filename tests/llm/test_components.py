"""Components of links against labels lowered link by link, on chains, stars and random links."""

from __future__ import annotations

import random

from chartlake.llm.common import WorkTables
from chartlake.llm.components import linked_components


def test_components_equal_plain_labels(spark):
    pick = random.Random(5)
    chain = [(i, i + 1) for i in range(300)]
    star = [(1999, i) for i in range(1000, 1999)]
    loose = [(pick.randrange(3000, 4000), pick.randrange(3000, 4000)) for _ in range(450)]
    links = [(a * -7919 % 100003 - 50000, b * -7919 % 100003 - 50000) for a, b in chain + star + loose + star[:5] if a != b]
    label = {n: n for link in links for n in link}
    changed = True
    while changed:
        changed = False
        for a, b in links + links[::-1]:
            if label[a] != label[b]:
                label[a] = label[b] = min(label[a], label[b])
                changed = True
    rows = spark.createDataFrame(links, "a long, b long").repartition(7)
    got = linked_components(rows, WorkTables(spark, "links-test"), "found").collect()
    assert len(got) == len(label) and {r.node: r.component for r in got} == label


def test_no_links_give_no_components(spark):
    work = WorkTables(spark, "links-test")
    assert linked_components(spark.createDataFrame([], "a long, b long"), work, "found").isEmpty()
    assert linked_components(spark.createDataFrame([(4, 4)], "a long, b long"), work, "itself").isEmpty()
