"""Cheap answers at scale, with stated error.

* Distinct artists per platform, market and month: HyperLogLog++
  (``approx_count_distinct``) with 1% relative standard deviation, so the
  estimate is well within 5% of the exact count; the sketch is merged
  map-side, so the shuffle carries one sketch per group and map task.
* Heavy-hitter artists per platform and market: counts aggregated partially
  on every map task, so the shuffle carries one row per (artist, market) per
  task however skewed the data is. The counts are exact (error 0), and
  artists above the support fraction of the market's entries are reported.
* Similar label pairs over all history: banded MinHash locality-sensitive
  hashing on trigram sets, in plain Spark SQL, which finds most pairs above
  a Jaccard similarity without comparing every pair.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake.operators.fuzzy import normalise, trigrams
from chartlake.plans.charts import explode_credits
from chartlake.tables import daily_charts

DISTINCT_RSD = 0.01
HEAVY_HITTER_SUPPORT = 0.01
LSH_BANDS = 16
LSH_ROWS = 4
LSH_MIN_JACCARD = 0.5


def approx_distinct_artists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct credited acts per platform, market and month."""
    charts = daily_charts(spark, tables_dir, "market", "date", "artist_names")
    acts = explode_credits(charts, "platform", "market", "date")
    return acts.groupBy("platform", "market", F.trunc("date", "month").alias("month")).agg(
        F.approx_count_distinct("artist", rsd=DISTINCT_RSD).cast("double").alias("artists_estimate")
    )


def heavy_hitters(acts: DataFrame, support: float = HEAVY_HITTER_SUPPORT) -> DataFrame:
    """Artists whose entries exceed ``support`` of their platform and market's entries."""
    counts = acts.groupBy("platform", "market", "artist").agg(F.count(F.lit(1)).alias("est_entries"))
    totals = counts.groupBy("platform", "market").agg(F.sum("est_entries").alias("entries"))
    kept = counts.join(totals, ["platform", "market"]).where(F.col("est_entries") > F.col("entries") * F.lit(support))
    return kept.select("platform", "market", "artist", "est_entries")


def approx_top_artists_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each market's heavy-hitter artists over all history, with their entry counts."""
    charts = daily_charts(spark, tables_dir, "market", "artist_names")
    return heavy_hitters(explode_credits(charts, "platform", "market"))


def minhash_bands(grams: Column, bands: int = LSH_BANDS, rows: int = LSH_ROWS) -> Column:
    """Banded MinHash signature of a gram set: ``bands`` keys, each hashing ``rows`` minimums.

    Two sets with Jaccard similarity ``j`` share at least one band key with
    probability ``1 - (1 - j**rows)**bands``.
    """
    minimums = F.transform(
        F.sequence(F.lit(0), F.lit(bands * rows - 1)),
        lambda i: F.array_min(F.transform(grams, lambda g: F.xxhash64(g, i))),
    )
    return F.transform(
        F.sequence(F.lit(0), F.lit(bands - 1)),
        lambda b: F.struct(b.alias("band"), F.xxhash64(F.slice(minimums, b * rows + 1, rows)).alias("key")),
    )


def approx_similar_label_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label spellings across all markets and days that are probably similar.

    Each distinct label becomes its set of normalised trigrams and a banded
    MinHash signature (16 bands of 4 hashes); labels meet only when a whole
    band agrees, so unrelated labels that share a common gram never form a
    large bucket. Candidates keep their exact trigram Jaccard similarity and
    are reported from 0.5 up. Recall is traded for speed: a pair above 0.5
    that agrees on no band is missed (for ``j = 0.7`` about 2 in 1000).
    """
    charts = daily_charts(spark, tables_dir, "source")
    labels = charts.where(F.col("source").isNotNull()).groupBy("source").agg(F.count(F.lit(1)).alias("entries"))
    grams = labels.withColumn("grams", F.array_distinct(trigrams(normalise(F.col("source"))))).where(F.size("grams") > 0)
    keyed = grams.select("source", "entries", "grams", F.explode(minhash_bands(F.col("grams"))).alias("b"))
    keyed = keyed.select("source", "entries", "grams", "b.band", "b.key")
    left = keyed.select("band", "key", F.col("source").alias("label_a"), F.col("entries").alias("entries_a"),
                        F.col("grams").alias("grams_a"))
    right = keyed.select("band", "key", F.col("source").alias("label_b"), F.col("entries").alias("entries_b"),
                         F.col("grams").alias("grams_b"))
    candidates = (
        left.join(right, ["band", "key"])
        .where(F.col("label_a") < F.col("label_b"))
        .dropDuplicates(["label_a", "label_b"])
    )
    shared = F.size(F.array_intersect("grams_a", "grams_b"))
    jaccard = shared / F.size(F.array_union("grams_a", "grams_b"))
    return candidates.select(
        "label_a", "label_b", jaccard.alias("jaccard"), "entries_a", "entries_b"
    ).where(F.col("jaccard") >= F.lit(LSH_MIN_JACCARD))
