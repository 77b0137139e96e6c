"""Exact near-duplicate groups by a size-aware set-similarity join.

Documents are sets of word n-grams; two are linked when their Jaccard
similarity reaches a threshold. The join treats small and large sets apart:

* a *small* set lists its subsets that a partner could share. Sets that list
  the same subset are linked if few enough of their own elements are left over.
* a *large* set has far too many subsets. Its elements are dealt into a few more
  blocks than linked sets can differ in elements, so linked sets agree in at
  least ``AGREEMENTS`` whole blocks. Inverted lists of blocks bring them together;
  sets that share fewer blocks with any others are out of the question.

The boundary is the size up to which listing subsets costs less than blocks.

Linked sets need not be compared pair by pair. Take any reference set and let a
set's *slack* say how much nearer to it the set lies than a link requires. Two
sets whose slacks add up to zero or more are linked, for distances add up at
most; and then both are linked to the set with the largest slack. Any other
linked pair shares an element of its *differences* to the reference. So each
group costs one link per member, and inverted lists of the differences give the
next, smaller groups; lists of sets that are all linked by now are dropped.
Differences are ordered, and a list carries only those after its own, so a pair
is looked for only under the first difference it shares. With the elements held
by most members as the reference, no round looks at pairs.

Defined results: a NULL or empty text has an empty set, linked with nothing; a
text shorter than one n-gram is one element; equal texts are one group; rows of
equal id are in one group with all that any of them is linked to; only id and
text are read; an empty table gives an empty result. Elements are compared by
64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations
from math import comb, exp

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartlake.llm.common import WorkTables, ascii_words, in_filter, mixed, read_table, window_hashes, word_hashes
from chartlake.llm.components import linked_components

NGRAM_WORDS = 5
SIMILARITY = 80
# Work for a block found in common, against that for a listed subset: the sets must be fetched.
BLOCK_COST = 8
SIGNED_AT_ONCE = 1000
# Blocks that linked large sets have in common at least. One is often met by chance, several seldom.
AGREEMENTS = 4


def shingles(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct hashes of the text's word n-grams."""
    words = word_hashes(ascii_words(text))
    runs = window_hashes(words, min(width, len(words))) if len(words) else words
    return np.unique(runs)


def node_of(items: np.ndarray) -> int | None:
    """One number for a set; ``None`` for the empty one."""
    return int(mixed(items).sum(dtype=np.uint64).view(np.int64)) if len(items) else None


class Signatures:
    """Keys under which linked sets meet, for a similarity of ``percent``."""

    def __init__(self, percent: int):
        self.near, self.far = 100 - percent, 100 + percent
        self.percent = percent
        self.boundary = max((s for s in range(1, 200) if self.subset_count(s) <= BLOCK_COST * self.block_count(s)), default=0)

    def slack(self, size: int, differences: int) -> int:
        """Sets x and y are linked when ``near * (|x| + |y|) >= far * differences``."""
        return self.near * size - self.far * differences

    def removable(self, size: int) -> int:
        """Most elements of a set that a linked set can lack."""
        return max(r for r in range(size) if self.slack(size, r) + self.near * (size - r) >= 0)

    def subset_count(self, size: int) -> int:
        return sum(comb(size, r) for r in range(self.removable(size) + 1))

    def block_count(self, size: int) -> int:
        return sum(blocks for _, blocks in self.classes(size))

    def class_end(self, start: int) -> int:
        return start * 100 // self.percent + 1

    def differences(self, start: int) -> int:
        """Most elements in which linked sets of the size class from ``start`` can differ."""
        return self.near * 2 * (self.class_end(start) - 1) // self.far

    @cache
    def classes(self, size: int) -> tuple[tuple[int, int], ...]:
        """The size class of a set and the next, each with its number of blocks.

        Linked sets are of one class or of neighbouring ones, and meet in the
        class of the larger.
        """
        start, found = 1, []
        while len(found) < 2:
            end = self.class_end(start)
            if size < end:
                least = self.differences(start) + AGREEMENTS
                found.append((start, least + self.spare_blocks(start, least)))
            start = end
        return tuple(found)

    @staticmethod
    def spare_blocks(size: int, blocks: int) -> int:
        """More blocks than a set of ``size`` elements usually leaves empty.

        Linked sets then agree in ``AGREEMENTS`` blocks that are not empty, unless
        one has more empty blocks than this; only such sets list their empty blocks.
        """
        spare = 0
        while spare < blocks and spare < 3 * (blocks + spare) * exp(-size / (blocks + spare)):
            spare += 1
        return spare

    def keys(self, items: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Keys of a set and its slack to each; blocks have ``OWN_CLASS`` or ``NEXT_CLASS`` in place of one."""
        size = len(items)
        spread = mixed(items)
        keys, slacks = [], []
        if 0 < size <= self.boundary:
            whole = spread.sum(dtype=np.uint64, keepdims=True)
            for r in range(self.removable(size) + 1):
                left = np.array([spread[list(out)].sum(dtype=np.uint64) for out in combinations(range(size), r)], np.uint64)
                keys.append(mixed(whole - left + np.uint64(size - r)))
                slacks.append(np.full(len(left), self.slack(size, r)))
        if 100 * size >= self.percent * (self.boundary + 1):
            sums = np.concatenate([[np.uint64(0)], np.cumsum(spread, dtype=np.uint64)])
            for (start, blocks), mark in zip(self.classes(size), (OWN_CLASS, NEXT_CLASS)):
                width = np.uint64((1 << 64) // blocks) if blocks > 1 else np.uint64((1 << 64) - 1)
                cuts = np.searchsorted(items, np.arange(1, blocks, dtype=np.uint64) * width)
                edges = np.concatenate([[0], cuts, [size]])
                block = np.arange(blocks, dtype=np.uint64) + np.uint64(start << 32)
                block_keys = mixed(mixed(sums[edges[1:]] - sums[edges[:-1]]) + block)
                filled = edges[1:] > edges[:-1]
                if blocks - filled.sum() <= self.spare_blocks(start, self.differences(start) + AGREEMENTS):
                    block_keys = block_keys[filled]
                keys.append(block_keys)
                slacks.append(np.full(len(block_keys), mark))
        if not keys:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        return np.concatenate(keys).view(np.int64), np.concatenate(slacks)


# Stand for the slack of block keys, of a set's own size class and of the next.
OWN_CLASS = int(np.iinfo(np.int32).min)
NEXT_CLASS = OWN_CLASS + 1


def _signed(documents: DataFrame, width: int, percent: int) -> DataFrame:
    """``doc_id, node, n_shingles, keys, slacks``; equal sets have equal ``node``.

    Of equal sets in one task only the first lists its keys.
    """
    signatures = Signatures(percent)

    # Arrow columns keep every 64-bit number as it is, also beside NULL.
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        listed: set[int | None] = set()
        # Keys take more room than texts, so few documents are held at a time.
        for rows in (b.slice(i, SIGNED_AT_ONCE) for b in batches for i in range(0, b.num_rows, SIGNED_AT_ONCE)):
            nodes, sizes, keys, slacks = [], [], [], []
            for text in rows["text"].to_pylist():
                items = shingles(text, width)
                node = node_of(items)
                own_keys, own_slacks = signatures.keys(items[:0] if node in listed else items)
                listed.add(node)
                nodes.append(node)
                sizes.append(len(items))
                keys.append(own_keys)
                slacks.append(own_slacks)
            columns = [pa.array(nodes, pa.int64()), pa.array(sizes, pa.int64()), _lists_of(keys, pa.int64()), _lists_of(slacks, pa.int32())]
            yield pa.RecordBatch.from_arrays([rows["doc_id"], *columns], ["doc_id", "node", "n_shingles", "keys", "slacks"])

    schema = "doc_id long, node long, n_shingles long, keys array<long>, slacks array<int>"
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(sign, schema)


def _lists_of(arrays: list[np.ndarray], kind: pa.DataType) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, arrays)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([*arrays, np.empty(0, np.int64)]).astype(np.int64), kind))


def _sets(texts: DataFrame, width: int) -> DataFrame:
    """``key, node, size, items`` of ``key, node, size, texts``; a row for each row."""

    def listed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            # Rows of one id can differ in text; only a text of this set counts, and only once.
            items = [
                next(i for i in (shingles(t, width) for t in found) if node_of(i) == node)
                for found, node in zip(rows["texts"], rows["node"])
            ]
            yield rows[["key", "node", "size"]].assign(items=[i.view(np.int64) for i in items])

    return texts.select("key", "node", "size", "texts").mapInPandas(listed, "key long, node long, size long, items array<long>")


def _lists(signed: DataFrame) -> DataFrame:
    """``key, node, slack, top``: inverted lists of at least two sets; ``top`` has the largest slack."""
    entries = (
        signed.where("node is not null").select("node", F.explode(F.arrays_zip("keys", "slacks")).alias("k"))
        .select(F.col("k.keys").alias("key"), "node", F.col("k.slacks").alias("slack"))
        .repartition("key").distinct()
    )
    every = Window.partitionBy("key")
    first = F.max(F.struct("slack", "node")).over(every)
    return entries.withColumn("top", first).withColumn("n", F.count("*").over(every)).where("n > 1")


def _meetings(blocks: DataFrame) -> DataFrame:
    """``a, b``: pairs that tie together the large sets of each list of ``blocks``.

    Sets that share fewer than ``AGREEMENTS`` blocks of a size class with others
    leave the lists of that class first.
    """
    enough = F.count("*").over(Window.partitionBy("node", "slack")) >= AGREEMENTS
    kept = blocks.select("key", "node", "slack").withColumn("enough", enough).where("enough")
    first = F.min("node").over(Window.partitionBy("key"))
    return kept.select(F.col("node").alias("a"), first.alias("b")).where("a != b").distinct()


def _shared_lists(groups: DataFrame, near: int, far: int) -> DataFrame:
    """``slot, row, node, size, items, lost``: inverted lists of differences in which partners meet.

    ``row`` is the hash of a set's ``key`` and ``node``. Lists without a
    ``loose`` set are left out: all of theirs are linked already.

    Differences are ordered rarest first, and partners need to meet only in the
    first one they share. So a list carries on only the differences after its
    own; those before it, and those that no other set of the group has, are
    ``lost``: they stand between the set and any partner found there. A set
    differs from a partner, at most 100 / percent times as large, in at most
    ``room`` elements, and both sides' lost ones count. What is left must be
    shared, so a partner has one of a set's differences before the last
    ``shared - 1``.
    """
    percent = (far - near) // 2
    room = F.lit(near / far * (1 + 100 / percent)) * F.col("size") + 1e-6
    least = F.size("items") + F.col("lost") + F.col("least_lost") - room
    by_slack = -(F.col("slack") + F.col("top.slack")) / (2 * far) - 1e-6
    shared = F.greatest(F.ceil(least), F.ceil(by_slack), F.lit(1)).cast("int")
    row = F.xxhash64("key", "node").alias("row")
    sets = groups.where(F.size("items") >= shared).select(
        row, "node", "size", "loose", shared.alias("shared"), (F.col("lost") + F.size("items")).alias("differences")
    )
    every = Window.partitionBy("slot")
    # Numbers stand for (group, item) and (group, set), so that little is moved.
    found = (
        groups.where(F.size("items") >= shared).select("key", row, F.explode("items").alias("item"))
        .select(F.xxhash64("key", "item").alias("slot"), "row")
        .withColumn("holders", F.count("*").over(every)).where("holders > 1")
        .groupBy("row").agg(F.sort_array(F.collect_list(F.struct("holders", "slot"))).alias("found"))
        .select("row", F.col("found.slot").alias("found")).join(sets, "row").where(F.size("found") >= F.col("shared"))
    )
    first = F.slice("found", F.lit(1), F.size("found") - F.col("shared") + 1)
    return (
        found.select("row", "node", "size", "loose", "differences", "found", F.posexplode(first).alias("place", "slot"))
        .withColumn("items", F.slice("found", F.col("place") + 2, F.size("found")))
        .select("slot", "row", "node", "size", "loose", "items", (F.col("differences") - 1 - F.size("items")).alias("lost"))
        .withColumn("open", F.max("loose").over(every)).withColumn("holders", F.count("*").over(every))
        .withColumn("least_lost", F.min("lost").over(every))
        .where(F.col("open") & (F.col("holders") > 1) & (F.col("lost") + F.col("least_lost") <= room))
        .select("slot", "row", "node", "size", "items", "lost")
    )


def _families(groups: DataFrame, work: WorkTables, near: int, far: int) -> DataFrame:
    """Groups cut down to sets that meet in the inverted lists, directly or through others.

    Sets that only have a passage in common, or that met by chance in a block,
    part here, and families of near copies are left.
    """
    lists = _shared_lists(groups, near, far).select("slot", "row")
    first = F.min("row").over(Window.partitionBy("slot"))
    edges = lists.select(F.col("row").alias("a"), first.alias("b")).where("a != b")
    families = linked_components(edges, work, "families").select(F.col("node").alias("row"), "component")
    return groups.join(families, F.xxhash64("key", "node") == F.col("row")).select(
        F.col("component").alias("key"), "node", "size", "items", "lost", F.lit(True).alias("family")
    )


def _judged(groups: DataFrame, near: int, far: int) -> DataFrame:
    """``groups`` with each set's differences to its group's reference as ``items``, and its ``slack``."""
    members = groups.groupBy("key").agg(F.count("*").alias("members"))
    common = (
        groups.select("key", F.explode("items").alias("item")).groupBy("key", "item").agg(F.count("*").alias("n"))
        .where("n > 1").join(members, "key").where(2 * F.col("n") > F.col("members"))
        .groupBy("key").agg(F.collect_list("item").alias("reference"))
    )
    reference = F.coalesce("reference", F.array().cast("array<long>"))
    differences = F.concat(F.array_except("items", reference), F.array_except(reference, "items"))
    return (
        groups.join(common, "key", "left").select("key", "node", "size", "lost", "family", differences.alias("items"))
        .withColumn("slack", near * F.col("size") - far * (F.size("items") + F.col("lost")))
    )


def _linked_within(groups: DataFrame, work: WorkTables, near: int, far: int) -> list[DataFrame]:
    """Links ``a, b`` of ``groups``: ``key, node, size, items, lost, family``.

    ``items`` is what is left of a set after earlier references, ``lost`` the
    number of elements that no partner in the group shares. Each round links
    sets to the one nearest to their reference, parts a group into families by
    the differences that its sets share, and a family into one group for each
    of them.
    """
    links = []
    while not groups.isEmpty():
        judged = work.write("judged", _judged(groups, near, far))
        work.drop("groups")
        tops = judged.groupBy("key").agg(F.max(F.struct("slack", "node")).alias("top"), F.min("lost").alias("least_lost"))
        judged = judged.join(tops, "key").withColumn("loose", F.col("slack") + F.col("top.slack") < 0)
        near_top = judged.where(~F.col("loose") & (F.col("node") != F.col("top.node")))
        links.append(work.write(f"links-{len(links)}", near_top.select(F.col("node").alias("a"), F.col("top.node").alias("b"))))
        smaller = _shared_lists(judged.where("family"), near, far).select(
            F.col("slot").alias("key"), "node", "size", "items", "lost", F.lit(False).alias("family")
        )
        others = judged.where("not family")
        parted = not others.isEmpty()
        if parted:
            smaller = smaller.unionByName(_families(others, work, near, far))
        groups = work.write("groups", smaller)
        work.drop("judged")
        if parted:
            work.drop("families")
    return links


def near_duplicate_groups(documents: DataFrame, width: int = NGRAM_WORDS, percent: int = SIMILARITY) -> DataFrame:
    """``doc_id, n_shingles, component_id`` of ``documents`` (integer ``doc_id``, ``text``).

    ``component_id`` is the smallest id that links lead to.
    """
    work = WorkTables(documents.sparkSession, "jaccard")
    keyed = work.write("keyed", _signed(documents, width, percent))
    signed = work.write("sets", keyed.select("doc_id", "node", "n_shingles"))
    lists = work.write("lists", _lists(keyed))
    work.drop("keyed")
    # Small sets: the lists are of true subsets, so slacks are known and links follow.
    small = lists.where(F.col("slack") > NEXT_CLASS)
    links = work.write(
        "links",
        small.where((F.col("slack") + F.col("top.slack") >= 0) & (F.col("node") != F.col("top.node")))
        .select(F.col("node").alias("a"), F.col("top.node").alias("b")).distinct(),
    )
    # Large sets: those that share enough blocks, directly or through others, form the first groups.
    meetings = work.write("shared-blocks", _meetings(lists.where(F.col("slack") <= NEXT_CLASS)))
    candidates = linked_components(meetings, work, "meetings").select("node", F.col("component").alias("key"))
    work.drop("lists")
    work.drop("shared-blocks")
    rows = signed.groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.max("n_shingles").alias("size"))
    chosen = work.write("candidates", rows.join(candidates, "node").select("doc_id", "node", "key", "size"))
    work.drop("meetings")
    texts = documents.select(F.col("doc_id").cast("long"), "text").where(in_filter(chosen, "doc_id")("doc_id"))
    # One row for each id, however often it is repeated: a set met twice would count its differences twice.
    texts = texts.groupBy("doc_id").agg(F.collect_set("text").alias("texts"))
    sets = _sets(texts.join(chosen.hint("shuffle_hash"), "doc_id"), width)
    groups = work.write("groups", sets.withColumn("lost", F.lit(0)).withColumn("family", F.lit(False)))
    edges = links
    for more in _linked_within(groups, work, 100 - percent, 100 + percent):
        edges = edges.unionByName(more)
    # Rows of one id belong together even where their texts differ.
    sets_of_id = signed.where("node is not null").groupBy("doc_id").agg(F.min("node").alias("a"), F.max("node").alias("b"))
    edges = edges.unionByName(sets_of_id.where("a != b").select("a", "b"))
    components = linked_components(edges, work, "components")
    grouped = signed.select("doc_id", "n_shingles", "node").join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    smallest = grouped.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("smallest"))
    return grouped.join(smallest, "component", "left").select(
        "doc_id", "n_shingles", F.coalesce("smallest", "doc_id").alias("component_id")
    )


def group_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of all documents linked by 90 percent of their three-word n-grams."""
    return near_duplicate_groups(read_table(spark, tables_dir, "documents"), width=3, percent=90)


def distinct_documents(documents: DataFrame) -> DataFrame:
    """One document of each near-duplicate group, that with the smallest id; columns are kept.

    Of rows repeated with the same id and text one is kept.
    """
    groups = near_duplicate_groups(documents)
    others = groups.where("doc_id != component_id").select(F.col("doc_id").alias("_id")).distinct()
    kept = documents.join(others.hint("shuffle_hash"), F.col("doc_id") == F.col("_id"), "left_anti")
    return kept.withColumn("_text", F.xxhash64("text")).dropDuplicates(["doc_id", "_text"]).drop("_text")
