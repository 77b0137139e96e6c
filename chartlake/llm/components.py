"""Connected components of very large sets of links, in few shuffles.

Links point from the larger node to the smaller one. Each round deals them by
the larger node, and every task turns what it was dealt into stars: each node
linked to the smallest one that it is joined to there. Then a node whose star
centre has a centre of its own moves on to that one, which halves long chains.
Rounds end when every node has one centre and no centre has another.

Batches are turned into stars before they are first dealt, so a node with very
many links sends one of them for each batch.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.llm.common import WorkTables


def centres(links: Iterable[tuple[int, int]]) -> dict[int, int]:
    """For every linked node the smallest node of its component."""
    toward: dict[int, int] = {}

    def centre(node: int) -> int:
        while (near := toward.setdefault(node, node)) != node:
            toward[node] = node = toward[near]
        return node

    for a, b in links:
        a, b = centre(a), centre(b)
        toward[max(a, b)] = min(a, b)
    return {node: centre(node) for node in list(toward)}


def _batch_stars(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for links in batches:
        found = centres(zip(links["a"].tolist(), links["b"].tolist()))
        yield pd.DataFrame([(a, b) for a, b in found.items() if a != b], columns=["a", "b"], dtype="int64")


def _task_stars(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """``a, b, home``: ``home`` where all links from ``a`` were dealt to this task."""
    dealt: set[int] = set()

    def links() -> Iterator[tuple[int, int]]:
        for batch in batches:
            dealt.update(batch["a"].tolist())
            yield from zip(batch["a"].tolist(), batch["b"].tolist())

    found = [(a, b, a in dealt) for a, b in centres(links()).items() if a != b]
    yield pd.DataFrame(found, columns=["a", "b", "home"]).astype({"a": "int64", "b": "int64", "home": bool})


def linked_components(links: DataFrame, work: WorkTables, name: str) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a, b``, long), ``component`` being its smallest node.

    The result reads the work table ``name``, to be dropped once it has served.
    No links give no rows; repeated links and links of a node to itself are allowed,
    a node that has only the latter being left out.
    """
    stars = links.select("a", "b").mapInPandas(_batch_stars, "a long, b long")
    settled, turn = False, 0
    while not settled:
        dealt = stars.repartition("a").mapInPandas(_task_stars, "a long, b long, home boolean")
        onward = dealt.where("home").select(F.col("a").alias("b"), F.col("b").alias("next"))
        moved = dealt.join(onward, "b", "left").select(
            "a", F.coalesce("next", "b").alias("b"), (F.col("home") & F.col("next").isNull()).alias("settled")
        )
        table = work.write(f"{name}-{turn}", moved)
        settled = table.where("not settled").isEmpty()
        if turn:
            work.drop(f"{name}-{turn - 1}")
        stars, turn = table, turn + 1
    work.rename(f"{name}-{turn - 1}", name)
    nodes = stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.unionByName(stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
