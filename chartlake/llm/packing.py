"""Pack documents into training sequences: best fit with conflicts.

Every sequence (bin) holds up to a fixed number of words. A document goes into
the fullest bin that still has room for it, found in a list of bins by room
left; from there the search goes on to emptier bins until one has no conflict.
Each bin carries two bitmaps: the duplicate clusters in it, none of which may
occur twice, and its sources, each with as many places as its share of the
corpus calls for, so that one source does not fill a sequence while another
waits. Longer documents are cut into full sequences and a rest.

Documents are dealt into groups of bounded size by a hash, and each group is
packed on its own; only ids, sizes, sources and clusters go there, no texts.

Defined results: a document without words gets no place; a NULL source is a
source of its own, a NULL cluster conflicts with nothing; repeated rows are
packed each for itself, in different sequences if they have a cluster; ties go
to the older bin; an empty table gives an empty result.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from math import ceil

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake.llm.common import read_table, written
from chartlake.llm.jaccard import near_duplicate_groups
from chartlake.llm.mixing import word_count

SEQUENCE_WORDS = 4096
GROUP_DOCUMENTS = 20_000
# Places of a source in a sequence, against its share of the documents.
SOURCE_SLACK = 2.0
PLACE_SCHEMA = "doc_id long, copy long, bin_id string, start_word long, n_words long, bin_offset long"


def best_fit(items: list[tuple[int, int, int]], capacity: int) -> list[tuple[int, int]]:
    """``(bin, offset)`` of each ``(size, source bits, cluster bit)``.

    ``source bits`` has one bit for each place that the source may take in a
    bin; the document takes the lowest free one. Bins are numbered from 0.
    """
    room: list[tuple[int, int]] = []
    sources: list[int] = []
    clusters: list[int] = []
    placed = []
    for size, source, cluster in items:
        at = bisect_left(room, (size, -1))
        while at < len(room) and (clusters[room[at][1]] & cluster or not source & ~sources[room[at][1]]):
            at += 1
        if at < len(room):
            left, number = room.pop(at)
        else:
            left, number = capacity, len(sources)
            sources.append(0)
            clusters.append(0)
        free = source & ~sources[number]
        sources[number] |= free & -free
        clusters[number] |= cluster
        placed.append((number, capacity - left))
        if left > size:
            insort(room, (left - size, number))
    return placed


def pack(sizes: DataFrame, capacity: int = SEQUENCE_WORDS) -> DataFrame:
    """Places of ``doc_id, size, source, cluster`` rows in sequences of ``capacity`` words.

    Returns ``doc_id, copy, bin_id, start_word, n_words, bin_offset``: which
    words of the document stand where; ``copy`` tells repeated rows apart.
    """
    rows = written(
        sizes.where("size > 0").select("doc_id", "size", "source", "cluster", F.monotonically_increasing_id().alias("copy")),
        "packing-sizes",
    )
    total, words = rows.agg(F.count("*"), F.sum("size")).first()
    groups = ceil((total or 1) / GROUP_DOCUMENTS)
    per_bin = max(1.0, (total or 1) * capacity / (words or 1))

    # Arrow columns keep every 64-bit id as it is, also beside NULL.
    def packed(rows: pa.Table) -> pa.Table:
        group = rows.to_pandas(types_mapper={pa.int64(): pd.Int64Dtype()}.get)
        group = group.sort_values(["size", "doc_id", "copy"], ascending=[False, True, True])
        name = group["part"].iloc[0]
        source, names = pd.factorize(group["source"], use_na_sentinel=False)
        share = pd.Series(source).value_counts().sort_index() / len(group)
        places = [max(1, ceil(SOURCE_SLACK * s * per_bin)) for s in share]
        first = [sum(places[:i]) for i in range(len(names))]
        # Only clusters met more than once can conflict, so only they need a bit.
        repeated = group["cluster"].where(group["cluster"].duplicated(keep=False))
        cluster, _ = pd.factorize(repeated)
        out, items, where, full = [], [], [], 0
        ids = group["doc_id"].astype(object).where(group["doc_id"].notna(), None)
        for doc_id, copy, size, s, c in zip(ids, group["copy"], group["size"], source, cluster):
            whole = size // capacity
            for i in range(whole):
                out.append((doc_id, copy, f"{name}-f{full}", i * capacity, capacity, 0))
                full += 1
            if size % capacity:
                where.append((doc_id, copy, whole * capacity, size % capacity))
                items.append((size % capacity, ((1 << places[s]) - 1) << first[s], 1 << c if c >= 0 else 0))
        order = sorted(range(len(items)), key=lambda i: -items[i][0])
        for i, (number, offset) in zip(order, best_fit([items[i] for i in order], capacity)):
            doc_id, copy, start, size = where[i]
            out.append((doc_id, copy, f"{name}-{number}", start, size, offset))
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.int64()]
        names = ["doc_id", "copy", "bin_id", "start_word", "n_words", "bin_offset"]
        return pa.table([pa.array(column, kind) for column, kind in zip(zip(*out), kinds)], names)

    part = F.pmod(F.xxhash64("doc_id", "copy"), F.lit(groups))
    return rows.withColumn("part", part).groupBy("part").applyInArrow(packed, PLACE_SCHEMA)


def sizes_of(documents: DataFrame) -> DataFrame:
    """``doc_id, size, source, cluster``; texts equal but for case and white space are one cluster."""
    plain = F.regexp_replace(F.lower("text"), r"\s+", " ")
    return documents.select("doc_id", word_count(F.col("text")).alias("size"), "source", F.xxhash64(plain).alias("cluster"))


def near_copy_sizes(documents: DataFrame) -> DataFrame:
    """``doc_id, size, source, cluster``; near duplicates are one cluster.

    Rows without an id are in no near-duplicate group and keep the cluster of their text.
    """
    groups = near_duplicate_groups(documents).where("doc_id is not null").groupBy("doc_id").agg(F.min("component_id").alias("near"))
    return sizes_of(documents).join(groups, "doc_id", "left").select(
        "doc_id", "size", "source", F.coalesce("near", "cluster").alias("cluster")
    )


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document's words stand in sequences of 4,096 words, near duplicates in different ones."""
    return pack(near_copy_sizes(read_table(spark, tables_dir, "documents")))


def packed_documents(documents: DataFrame) -> DataFrame:
    """``documents`` with ``places``: for each copy of a document, where its words stand.

    Copies are rows of the same id and text; they become one row.
    """
    # Stands for id and text together, also where the id is NULL or shared by several texts.
    keyed = documents.withColumn("_key", F.xxhash64("doc_id", "text"))
    places = pack(sizes_of(keyed.withColumn("doc_id", F.col("_key")))).groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.struct("copy", "start_word", "n_words", "bin_id", "bin_offset"))).alias("places")
    ).withColumnRenamed("doc_id", "_key")
    return keyed.dropDuplicates(["_key"]).join(places, "_key", "left").drop("_key")
