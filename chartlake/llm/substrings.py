"""Find passages that earlier documents hold already, by relative Lempel-Ziv parsing.

The reference of a document is all text of documents with smaller ids. It is
cut into blocks of about ``BLOCK_WORDS`` words. Each block has an index of its
runs of ``width`` words, and every document is parsed into *factors*: stretches
copied from one place of the reference, each as long as it can be made. Factors
shorter than ``width`` words do not count. Where one factor ends and another
begins, the runs across the boundary are looked up as well, since a third
document may hold them.

A block parses its own documents on the spot. What is left meets the indexes of
all other blocks under *anchors*: of the shorter runs within a run of ``width``
words, the one with the smallest hash. Equal runs have equal anchors, so a
document needs no comparing with blocks that share none with it. A passage goes
out once for each block, however many of its documents hold it.

Defined results: words are what lies between ASCII white space; NULL and empty
texts have no factors; a document without id is no reference and has no factors;
of rows with one id none is a reference for another; other columns are neither
read nor changed; an empty table gives an empty result. Words are compared by
64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartlake.llm.common import mixed, read_table, word_hashes, written

WINDOW_WORDS = 13
BLOCK_WORDS = 1 << 20

COPIED = "struct<n_words: int, ref_doc: bigint, ref_place: bigint>"
PIECE_SCHEMA = f"key long, doc_id long, place long, tails array<int>, copied {COPIED}"
FACTORS = "array<struct<start: int, n_words: int, ref_doc: bigint, ref_start: int>>"


def run_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """One hash for each run of ``width`` neighbouring values, made from those of its two halves."""
    if width == 1:
        return values
    half = (width + 1) // 2
    n = max(0, len(values) - width + 1)
    halves = run_hashes(values, half)
    return mixed(halves[:n] * np.uint64(0x9E3779B97F4A7C15) + halves[width - half :][:n])


def anchors(halves: np.ndarray, n: int, reach: int) -> tuple[np.ndarray, np.ndarray]:
    """Smallest of ``reach`` neighbouring hashes from each of ``n`` places on, and where it stands."""
    low, at = halves[:n].copy(), np.arange(n)
    for step in range(1, reach):
        smaller = halves[step : step + n] < low
        low[smaller] = halves[step : step + n][smaller]
        at[smaller] = np.flatnonzero(smaller) + step
    return low, at


def _starts(*changes: np.ndarray) -> np.ndarray:
    """Where runs begin in arrays of equal length: at 0 and wherever one of the conditions holds."""
    new = np.logical_or.reduce(changes)
    new[:1] = True
    return np.flatnonzero(new)


def _changed(values: np.ndarray, step: int = 0) -> np.ndarray:
    """Where a value is not the one before it plus ``step``."""
    return np.diff(values, prepend=values[:1] - step) != step


def parse_block(documents: list[tuple[int, int, np.ndarray]], width: int) -> pa.Table | None:
    """Parse ``(doc_id, text number, word hashes)`` against each other, and list what is left by anchors.

    Rows with ``copied`` are factors. The others are runs of ``width`` words that
    start at ``place`` and the words after it, one for each of ``tails``.
    """
    documents = sorted(documents, key=lambda d: d[:2])
    sizes = np.array([len(d[2]) for d in documents])
    owner = np.repeat(np.arange(len(documents)), sizes)
    ids = np.array([d[0] for d in documents], np.int64)[owner]
    texts = np.array([d[1] for d in documents], np.int64)[owner]
    places = (texts << 32) + np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    words = np.concatenate([d[2] for d in documents])
    half = (width + 1) // 2
    runs = run_hashes(words, width)
    whole = np.flatnonzero(owner[: len(runs)] == owner[width - 1 :])
    if not len(whole):
        return None
    # Equal runs stand together, those of the smallest id first.
    order = whole[np.argsort(runs[whole], kind="stable")]
    group = _starts(_changed(runs[order].view(np.int64)))
    first = np.empty(len(runs), np.int64)
    first[order] = np.repeat(order[group], np.diff(group, append=len(order)))
    earlier = ids[first[whole]] < ids[whole]

    at = whole[earlier]
    begin = _starts(_changed(at, 1), _changed(owner[at]), _changed(first[at], 1), _changed(owner[first[at]])) if len(at) else at
    length = np.diff(begin, append=len(at)) + width - 1
    at = at[begin]
    copied = pa.StructArray.from_arrays(
        [pa.array(length, pa.int32()), pa.array(ids[first[at]]), pa.array(places[first[at]])], ["n_words", "ref_doc", "ref_place"]
    )
    keys = mixed(places[at].view(np.uint64) + ids[at].view(np.uint64)).view(np.int64)
    factors = pa.table(
        [keys, ids[at], places[at], pa.nulls(len(at), pa.list_(pa.int32())), copied], ["key", "doc_id", "place", "tails", "copied"]
    )

    left = whole[~earlier]
    low, anchor = anchors(run_hashes(words, half), len(runs), width - half + 1)
    begin = _starts(_changed(left, 1), _changed(anchor[left]))
    tails = pa.ListArray.from_arrays(
        pa.array(np.append(begin, len(left)), pa.int32()), pa.array((runs[left] >> np.uint64(32)).astype(np.uint32).view(np.int32))
    )
    left = left[begin]
    rest = pa.table(
        [low[left].view(np.int64), ids[left], places[left], tails, pa.nulls(len(left), copied.type)], factors.schema.names
    )
    return pa.concat_tables([factors, rest])


def _pieces(documents: DataFrame, width: int) -> DataFrame:
    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, size = [], 0
        for batch in batches:
            for doc_id, number, text in zip(*(column.to_pylist() for column in batch.columns)):
                words = word_hashes(text.split())
                if len(words) >= width:
                    block.append((doc_id, number, words))
                    size += len(words)
                if size >= BLOCK_WORDS:
                    if found := parse_block(block, width):
                        yield from found.to_batches(1 << 16)
                    block, size = [], 0
        if block and (found := parse_block(block, width)):
            yield from found.to_batches(1 << 16)

    rows = documents.where("doc_id is not null and text is not null")
    return rows.select(F.col("doc_id").cast("long"), _text_number(), F.col("text").cast("binary")).mapInArrow(parsed, PIECE_SCHEMA)


def _text_number() -> Column:
    """31 bits that tell apart the texts of rows with one id."""
    return F.shiftright(F.xxhash64("text"), 33).alias("text_number")


def copied_runs(documents: DataFrame, width: int = WINDOW_WORDS) -> DataFrame:
    """``doc_id, text_number, start, n_words, ref_doc, ref_start``: what a document holds of earlier ones.

    Every run of ``width`` words that a document with a smaller id holds lies in
    one of the rows.
    """
    met = F.count("*").over(Window.partitionBy("key"))
    same = Window.partitionBy("key", "tail").orderBy("doc_id", "place")
    first = F.first(F.struct(F.lit(width).alias("n_words"), F.col("doc_id").alias("ref_doc"), F.col("place").alias("ref_place"))).over(same)
    runs = (
        _pieces(documents, width).withColumn("met", met).where("copied is not null or met > 1")
        .select("key", "doc_id", "place", "copied", F.posexplode_outer("tails").alias("step", "tail"))
        .withColumn("place", F.col("place") + F.coalesce("step", F.lit(0)))
        .withColumn("first", first)
        .withColumn("copied", F.coalesce("copied", F.when(F.col("first.ref_doc") < F.col("doc_id"), F.col("first"))))
        .where("copied is not null")
    )
    within = lambda place: F.col(place).bitwiseAND(0xFFFFFFFF).cast("int")
    return runs.select(
        "doc_id", F.shiftright("place", 32).alias("text_number"), within("place").alias("start"),
        "copied.n_words", "copied.ref_doc", within("copied.ref_place").alias("ref_start"),
    )


def longest_factors(runs: list[dict]) -> list[dict]:
    """Join runs that go on at the next word of the same place; drop those inside a longer factor."""
    factors: list[dict] = []
    by_place = sorted(runs, key=lambda r: (r["ref_doc"], r["start"] - r["ref_start"], r["start"]))
    for run in by_place:
        last = factors[-1] if factors else None
        offset = run["start"] - run["ref_start"]
        if last and last["ref_doc"] == run["ref_doc"] and last["start"] - last["ref_start"] == offset and run["start"] <= last["start"] + last["n_words"]:
            last["n_words"] = max(last["n_words"], run["start"] + run["n_words"] - last["start"])
        else:
            factors.append(dict(run))
    kept, end = [], 0
    for factor in sorted(factors, key=lambda f: (f["start"], -f["n_words"])):
        if factor["start"] + factor["n_words"] > end:
            kept.append(factor)
            end = factor["start"] + factor["n_words"]
    return kept


def without_copied_text(documents: DataFrame, width: int = WINDOW_WORDS) -> DataFrame:
    """``doc_id, n_words, n_removed, kept, factors``: each document without what earlier ones hold.

    ``kept`` has the remaining words, joined by single spaces; ``factors`` says
    what was removed and where it was copied from.
    """
    found = copied_runs(documents, width).groupBy(F.col("doc_id").alias("of_doc"), F.col("text_number").alias("of_text")).agg(
        F.collect_list(F.struct("start", "n_words", "ref_doc", "ref_start")).alias("runs")
    )
    runs = written(found, "copied-runs")
    texts = documents.select(F.col("doc_id").cast("long"), "text", _text_number())
    joined = texts.join(runs, (F.col("doc_id") == F.col("of_doc")) & (F.col("text_number") == F.col("of_text")), "left")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, runs in zip(batch["text"].to_pylist(), batch["runs"].to_pylist()):
                words = text.split() if text else []
                factors = longest_factors(runs or [])
                gone = np.zeros(len(words), bool)
                for factor in factors:
                    gone[factor["start"] : factor["start"] + factor["n_words"]] = True
                kept = b" ".join(w for w, g in zip(words, gone.tolist()) if not g)
                rows.append((len(words), int(gone.sum()), kept, factors))
            columns = list(zip(*rows)) or [()] * 4
            factor = pa.struct([("start", pa.int32()), ("n_words", pa.int32()), ("ref_doc", pa.int64()), ("ref_start", pa.int32())])
            types = [pa.int64(), pa.int64(), pa.binary(), pa.list_(factor)]
            made = [pa.array(c, t) for c, t in zip(columns, types)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *made], ["doc_id", "n_words", "n_removed", "kept", "factors"])

    return joined.select("doc_id", F.col("text").cast("binary"), "runs").mapInArrow(
        cut, f"doc_id long, n_words long, n_removed long, kept binary, factors {FACTORS}"
    ).withColumn("kept", F.col("kept").cast("string"))


def remove_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove from every document the passages of 13 words or more that earlier documents hold.

    Returns ``doc_id, n_words, n_removed, kept_sha256``.
    """
    cleaned = without_copied_text(read_table(spark, tables_dir, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
