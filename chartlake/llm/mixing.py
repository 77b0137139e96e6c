"""Mix sources to target weights by hash thresholds.

Every source gets a share of the corpus by its weight, at most a few times its
own size. A share is met by taking each document a whole number of times, and
some of them once more: those whose hash lies below the source's threshold.
The threshold comes from histograms of words by source and hash bucket: the
bucket in which the budget runs out is split again, and only its documents are
read for that, so nothing is sorted. What is then still missing is filled with
the one document whose size comes nearest.

Defined results: a NULL or empty text has size 0 and adds nothing; a NULL
source is a source of its own, the last by name; documents of equal id are
taken alike; an empty table gives an empty result; reruns agree, as hashes
depend on the id alone. Columns other than the id, text and source play no part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartlake.llm.common import read_table, split_words, written

WEIGHTS = (1, 2, 3)
MAX_EPOCHS = 3
# Each level splits the boundary bucket into 2**BITS buckets.
BITS = 10
LEVELS = 3


def word_count(text: Column) -> Column:
    return F.size(split_words(text, r"[\x20\x09-\x0D]+")).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """``source, source_size, target`` from ``source, size`` rows.

    Weights go round the sources in name order. A source whose share exceeds
    ``max_epochs`` times its size keeps that much, and the others share the
    rest by weight. In order of the share at which each source fills up, the
    full ones come first, so running sums give the share at which filling stops.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    # One row per source: these windows are small, whatever the number of documents.
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
    totals = totals.withColumn("weight", weight)
    most = (F.lit(max_epochs) * F.col("source_size")).cast("double")
    by_filling = Window.orderBy(most / F.col("weight"), "weight", F.col("source").asc_nulls_last())
    before = by_filling.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rest = F.sum("source_size").over(everything) - F.coalesce(F.sum(most).over(before), F.lit(0.0))
    level = rest / F.sum("weight").over(onward)
    shares = totals.withColumn("level", level)
    # The level rises while sources fill up and falls from the first one that does not.
    final_level = F.max("level").over(everything)
    return shares.withColumn("final", final_level).select(
        "source", "source_size", F.least(most, F.col("final") * F.col("weight")).alias("target")
    )


def _with_source(rows: DataFrame, by_source: DataFrame) -> DataFrame:
    """``rows`` joined with one row per source, NULL matching NULL."""
    other = by_source.withColumnRenamed("source", "_source")
    return rows.join(other, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source")


def mix_sources(
    sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS
) -> DataFrame:
    """How many times to take each document of ``doc_id, source, size``.

    Returns these columns with ``source_size``, ``target`` and ``times``.
    """
    spark = sizes.sparkSession
    place = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit("mix")), 64 - BITS * LEVELS)
    placed = written(sizes.select("doc_id", "source", "size", place.alias("place")), "mix-sizes")
    targets = source_targets(placed, weights, max_epochs)
    size, target = F.col("source_size"), F.col("target")
    epochs = F.when(size > 0, F.floor(target / size)).otherwise(0)
    plan = written(
        targets.withColumn("epochs", epochs)
        .withColumn("left", F.greatest(target - F.col("epochs") * size, F.lit(0.0)))
        .withColumn("below", F.lit(0).cast("long")),
        "mix-plan",
    )
    for level in range(1, LEVELS + 1):
        plan = written(_refined(placed, plan, BITS * (LEVELS - level)), "mix-plan")
    thresholds = plan.select("source", "source_size", "target", "epochs", "below", "left")
    dealt = _with_source(placed, thresholds)
    distance = F.abs(F.col("size") - F.col("left"))
    top_up = (
        dealt.where((F.col("place") >= F.col("below")) & (distance < F.col("left")))
        .groupBy("source").agg(F.min(F.struct(distance.alias("off"), "doc_id"))["doc_id"].alias("extra_id"))
    )
    extra = (F.col("place") < F.col("below")) | F.coalesce(F.col("doc_id") == F.col("extra_id"), F.lit(False))
    return _with_source(dealt, top_up).select(
        "doc_id", "source", "size", "source_size", "target", (F.col("epochs") + extra.cast("long")).alias("times")
    )


def _refined(placed: DataFrame, plan: DataFrame, shift: int) -> DataFrame:
    """Move each source's threshold up to the bucket of ``2**shift`` places in which its budget runs out."""
    bucket = F.shiftright("place", shift)
    span = 1 << (shift + BITS)
    inside = _with_source(placed, plan.select("source", "below")).where(
        (F.col("place") >= F.col("below")) & (F.col("place") < F.col("below") + span)
    )
    histogram = inside.groupBy("source", bucket.alias("bucket")).agg(F.sum("size").alias("words"))
    running = F.sum("words").over(Window.partitionBy("source").orderBy("bucket"))
    fits = F.col("running") <= F.col("left")
    filled = _with_source(histogram.withColumn("running", running), plan.select("source", "left")).groupBy("source").agg(
        F.coalesce(F.max(F.when(fits, F.col("running"))), F.lit(0)).alias("used"),
        F.min(F.when(~fits, F.col("bucket"))).alias("boundary"),
    )
    start = F.shiftleft(F.col("boundary"), shift)
    return _with_source(plan, filled).select(
        "source", "source_size", "target", "epochs",
        (F.col("left") - F.coalesce(F.col("used"), F.lit(0))).alias("left"),
        # Without a boundary every document inside fits.
        F.coalesce(start, F.col("below") + span).alias("below"),
    )


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words taken from every document: ``doc_id, size, source_size, target, taken``."""
    documents = read_table(spark, tables_dir, "documents")
    mix = mix_sources(documents.select("doc_id", "source", word_count(F.col("text")).alias("size")))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("times")).alias("taken"))


def mixed_documents(documents: DataFrame) -> DataFrame:
    """``documents`` with each row repeated, or left out, as the mix says; their columns are kept."""
    mix = mix_sources(documents.select("doc_id", "source", word_count(F.col("text")).alias("size")))
    times = mix.where("times > 0").select(F.col("doc_id").alias("_id"), "times").groupBy("_id").agg(F.max("times").alias("_times"))
    repeats = F.explode(F.sequence(F.lit(1), F.col("_times").cast("int")))
    joined = documents.join(times, F.col("doc_id").eqNullSafe(F.col("_id")))
    return joined.select(*[documents[c] for c in documents.columns], repeats.alias("_copy")).drop("_copy")
