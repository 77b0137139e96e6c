"""How the sources of each language differ in the words they use.

Every source's words are smoothed shares of the terms that its language keeps,
and the divergence of source p from source q is the sum of ``(p - q)^2 / q``
over these terms. All pairs of sources are compared at once, as a cube: two axes
are blocks of sources, the third is blocks of terms. A task owns one cell, gets
the two slices of shares that meet there and sums the terms it has; the cells
along the term axis then add up. A slice goes to as many cells as there are
blocks of sources, so a cell stays small however many sources or terms there are.

Terms that neither source uses are not moved. Both give them the share of an
unused term, so their number is enough.

Shares are whole billionths, rounded down and one added, and each term's value is
rounded down as well: results are exact and do not depend on the order of sums.

Defined results: NULL text, language and source are empty strings; a term is a
run of letters, those beyond ASCII included, and only A-Z are lower-cased; a
source without terms is compared like any other, and a language that keeps no
terms has divergences of 0; each row counts as a document, repeated ones too;
other columns are not read; an empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartlake.llm.common import WorkTables, read_table

MIN_DOCUMENTS = 3
TOP_TERMS = 200
SHARE_UNITS = 1_000_000_000
SOURCES_PER_BLOCK = 16
TERMS_PER_BLOCK = 1 << 15
# Distinct terms that a task counts before it passes them on.
HELD_TERMS = 1 << 19
TERM = re.compile(rb"[a-z\x80-\xff]+")


def term_counts(documents: DataFrame) -> DataFrame:
    """``lang, source, term, n, documents``: places of each term, and how many documents hold it."""

    def table(counts: dict[tuple[str, str], tuple[Counter, Counter]]) -> pa.RecordBatch:
        rows = [(*group, term, n, holders[term]) for group, (places, holders) in counts.items() for term, n in places.items()]
        types = [pa.string(), pa.string(), pa.binary(), pa.int64(), pa.int64()]
        columns = [pa.array(column, kind) for column, kind in zip(zip(*rows), types)]
        return pa.RecordBatch.from_arrays(columns, ["lang", "source", "term", "n", "documents"])

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, held = defaultdict(lambda: (Counter(), Counter())), 0
        for batch in batches:
            for lang, source, text in zip(*(column.to_pylist() for column in batch.columns)):
                places, holders = counts[lang, source]
                found = TERM.findall(text.lower())
                held -= len(places)
                places.update(found)
                holders.update(set(found))
                held += len(places)
                if held >= HELD_TERMS:
                    yield table(counts)
                    counts.clear()
                    held = 0
        if held:
            yield table(counts)

    text = F.coalesce("text", F.lit("")).cast("binary")
    rows = documents.select("lang", "source", text).mapInArrow(counted, "lang string, source string, term binary, n long, documents long")
    return rows.groupBy("lang", "source", F.col("term").cast("string").alias("term")).agg(
        F.sum("n").alias("n"), F.sum("documents").alias("documents")
    )


def share(n: Column, total: Column, terms: Column) -> Column:
    """The smoothed share of a term met ``n`` times among ``total`` places of ``terms`` terms; at least 1."""
    # Decimals hold the product where 64 bits would not.
    return F.call_function("div", (n + 1).cast("decimal(20,0)") * F.lit(SHARE_UNITS).cast("decimal(10,0)"), (total + terms).cast("decimal(20,0)")) + 1


def divergence(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), q)


def _cell(sources: pd.DataFrame, shares: pd.DataFrame) -> pd.DataFrame:
    """Divergences of the sources of two blocks over one block of terms.

    ``sources`` has ``number, block, unused, terms``, ``unused`` being the share
    of an unused term; ``shares`` has ``number, term, p``.
    """
    sources = sources.sort_values("number")
    numbers, block, unused = (sources[c].to_numpy() for c in ("number", "block", "unused"))
    terms, column = np.unique(shares["term"].to_numpy(), return_inverse=True)
    table = np.repeat(unused[:, None], len(terms), axis=1)
    table[np.searchsorted(numbers, shares["number"].to_numpy()), column] = shares["p"].to_numpy()
    neither = int(sources["terms"].iloc[0]) - len(terms)
    crossed = len(np.unique(block)) > 1
    found = []
    for i, number in enumerate(numbers):
        others = np.flatnonzero(block != block[i] if crossed else numbers != number)
        sums = ((table[i] - table[others]) ** 2 // table[others]).sum(axis=1)
        sums += neither * ((unused[i] - unused[others]) ** 2 // unused[others])
        found.append(pd.DataFrame({"number": number, "other": numbers[others], "value": sums}))
    return pd.concat(found).astype("int64")


def source_divergences(sources: DataFrame, shares: DataFrame, terms: DataFrame) -> DataFrame:
    """``number, other, value`` for every two sources of one language.

    ``sources`` has ``lang, number, block, blocks, unused, term_blocks``,
    ``shares`` has ``lang, number, block, blocks, term, term_block, p``, and
    ``terms`` has ``lang, term_block, terms``: how many terms each block has.
    """
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other_block")
    low, high = F.least("block", "other_block").alias("low"), F.greatest("block", "other_block").alias("high")
    cell = ["lang", "low", "high", "term_block"]
    headers = (
        sources.select("*", F.explode(F.sequence(F.lit(0), F.col("term_blocks") - 1)).alias("term_block")).select("*", other)
        .join(terms, ["lang", "term_block"], "left")
        .select("lang", low, high, "term_block", "number", "block", "unused", F.coalesce("terms", F.lit(0)).alias("terms"))
    )
    slices = shares.select("*", other).select("lang", low, high, "term_block", "number", "term", "p")
    partial = headers.groupBy(cell).cogroup(slices.groupBy(cell)).applyInPandas(_cell, "number long, other long, value long")
    return partial.groupBy("number", "other").agg(F.sum("value").alias("value"))


def compare_sources(documents: DataFrame) -> DataFrame:
    """``lang, source, part, item, value, rank`` of ``documents`` (``text, lang, source``).

    Part ``pair`` ranks the other sources of the language by how far the source
    diverges from them; part ``term`` ranks the terms it uses more than its
    language does.
    """
    named = lambda column: F.coalesce(column, F.lit("")).alias(column)
    documents = documents.select("text", named("lang"), named("source"))
    work = WorkTables(documents.sparkSession, "divergence")
    counts = work.write("counts", term_counts(documents))
    kept = (
        counts.groupBy("lang", "term").agg(F.sum("n").alias("in_lang"), F.sum("documents").alias("documents"))
        .where(F.col("documents") >= MIN_DOCUMENTS).select("lang", "term", "in_lang", F.monotonically_increasing_id().alias("number_of_term"))
    )
    kept = work.write("terms", kept)
    used = work.write("used", counts.join(kept, ["lang", "term"]).select("lang", "source", "term", "number_of_term", "n", "in_lang"))
    work.drop("counts")

    langs = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("in_lang").alias("lang_total"))
    totals = used.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = documents.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
    sizes = groups.groupBy("lang").agg(F.ceil(F.count("*") / SOURCES_PER_BLOCK).cast("int").alias("blocks"))
    none = F.lit(0).cast("long")
    total, terms = F.coalesce("total", none), F.coalesce("terms", none)
    sources = work.write("sources", groups.join(sizes, "lang").select(
        "lang", "source", F.monotonically_increasing_id().alias("number"), total.alias("total"), terms.alias("terms"), "lang_total",
        "blocks", F.pmod(F.xxhash64("source"), "blocks").cast("int").alias("block"),
        F.greatest(F.lit(1), F.ceil(terms / TERMS_PER_BLOCK)).cast("int").alias("term_blocks"),
        F.when(terms > 0, share(none, total, terms)).otherwise(1).alias("unused"),
    ))

    term_block = F.pmod(F.xxhash64("number_of_term"), "term_blocks").cast("int").alias("term_block")
    shares = work.write("shares", used.join(sources, ["lang", "source"]).select(
        "lang", "source", "number", "block", "blocks", "term", "number_of_term", term_block,
        share(F.col("n"), F.col("total"), F.col("terms")).alias("p"),
        share(F.col("in_lang"), F.col("lang_total"), F.col("terms")).alias("q"),
    ))
    work.drop("used")
    blocks_of_lang = sources.select("lang", "term_blocks").distinct()
    in_block = kept.join(blocks_of_lang, "lang").groupBy("lang", term_block).agg(F.count("*").alias("terms"))
    found = source_divergences(
        sources.select("lang", "number", "block", "blocks", "unused", "term_blocks"),
        shares.select("lang", "number", "block", "blocks", F.col("number_of_term").alias("term"), "term_block", "p"), in_block,
    )
    others = sources.select(F.col("number").alias("other"), F.col("source").alias("item"))
    pairs = found.join(sources.select("number", "lang", "source"), "number").join(others, "other")
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")).alias("rank")
    columns = lambda part: ["lang", "source", F.lit(part).alias("part"), "item", "value", "rank"]
    marked = shares.where("p > q").select("lang", "source", F.col("term").alias("item"), divergence(F.col("p"), F.col("q")).alias("value"))
    return pairs.select("*", rank).select(columns("pair")).unionByName(
        marked.select("*", rank).where(F.col("rank") <= TOP_TERMS).select(columns("term"))
    )


def audit_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each source of all documents diverges from the others of its language, and by which terms."""
    return compare_sources(read_table(spark, tables_dir, "documents"))
