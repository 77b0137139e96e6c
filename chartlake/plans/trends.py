"""Chart movement over time: runs on the chart, new entries, label share by week.

* A *run* is a stretch of consecutive chart days of one song (title and
  credits) in one market: its first and last day, length and peak rank.
  Runs are found with the gaps-and-islands rule: within a song, consecutive
  days minus their ordinal are constant.
* A *new entry* is a title on a chart whose market had a chart the day
  before without it: the title's own last chart day lies further back.
* A label's weekly share uses the spellings grouped over the market's whole
  history (0.80), so variants count as one label in every week.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartlake.functions import chart_week_start
from chartlake.operators.fuzzy import fuzzy_groups
from chartlake.plans.labels import LABEL_THRESHOLD
from chartlake.tables import daily_charts

SONG = ["platform", "market", "track_name", "artist_names"]


def chart_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each unbroken run of consecutive chart days of every song, per platform and market."""
    charts = daily_charts(spark, tables_dir, "rank", "track_name", "artist_names", "market", "date")
    days = charts.where(F.col("track_name").isNotNull()).groupBy(*SONG, "date").agg(F.min("rank").alias("day_best"))
    ordinal = F.row_number().over(Window.partitionBy(*SONG).orderBy("date"))
    islands = days.withColumn("island", F.date_sub(F.col("date"), ordinal))
    runs = islands.groupBy(*SONG, "island").agg(
        F.min("date").alias("first_day"),
        F.max("date").alias("last_day"),
        F.count(F.lit(1)).alias("days"),
        F.min("day_best").alias("peak_rank"),
    )
    return runs.select(*SONG, "first_day", "last_day", "days", "peak_rank")


_DAILY_CHARTS_SQL = """
charts AS (
  SELECT 'spotify' AS platform, rank, artist_names, track_name, date, market FROM spotify_daily
  UNION ALL
  SELECT 'deezer', rank, artist_names, track_name, date, market FROM deezer_daily
)"""

CHART_RUNS_SQL = f"""
WITH {_DAILY_CHARTS_SQL},
days AS (
  SELECT platform, market, track_name, artist_names, date, min(rank) AS day_best
  FROM charts WHERE track_name IS NOT NULL GROUP BY ALL
),
islands AS (
  SELECT *, date - CAST(row_number() OVER (PARTITION BY platform, market, track_name, artist_names
                                           ORDER BY date) AS INTEGER) AS island
  FROM days
)
SELECT platform, market, track_name, artist_names, min(date) AS first_day, max(date) AS last_day,
       count(*) AS days, min(day_best) AS peak_rank
FROM islands GROUP BY platform, market, track_name, artist_names, island
"""


def new_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles on each daily chart that were not on the market's chart the day before.

    Only days whose previous day has a chart are considered. A title's days
    are compared with each other, so chart rows are moved once; only titles
    that come up anew are then looked up among the chart days.
    """
    charts = daily_charts(spark, tables_dir, "rank", "track_name", "market", "date")
    title = ["platform", "market", "track_name"]
    days = (
        charts.where(F.col("track_name").isNotNull()).repartition(*title)
        .groupBy(*title, "date").agg(F.min("rank").alias("debut_rank"))
    )
    before = F.lag("date").over(Window.partitionBy(*title).orderBy("date"))
    fresh = days.withColumn("before", before).where("before is null or before < date_sub(date, 1)")
    had_yesterday = charts.select("platform", "market", F.date_add("date", 1).alias("date")).distinct()
    return fresh.join(had_yesterday, ["platform", "market", "date"], "left_semi").select(
        "platform", "market", "date", "track_name", "debut_rank"
    )


NEW_ENTRIES_SQL = f"""
WITH {_DAILY_CHARTS_SQL},
titles AS (
  SELECT platform, market, date, track_name, min(rank) AS debut_rank
  FROM charts WHERE track_name IS NOT NULL GROUP BY ALL
),
chart_days AS (SELECT DISTINCT platform, market, date FROM charts)
SELECT t.platform, t.market, t.date, t.track_name, t.debut_rank FROM titles t
WHERE EXISTS (SELECT 1 FROM chart_days d WHERE d.platform = t.platform AND d.market = t.market
                                           AND d.date = t.date - 1)
  AND NOT EXISTS (SELECT 1 FROM titles y WHERE y.platform = t.platform AND y.market = t.market
                                         AND y.date = t.date - 1 AND y.track_name = t.track_name)
"""


def label_share_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each canonical label's share of chart entries per platform, market and chart week.

    Spellings are grouped once over each market's whole history, then every
    labelled row is counted under its canonical label in its week.
    """
    rows = daily_charts(spark, tables_dir, "market", "date", "source").where(F.col("source").isNotNull())
    scope = ["platform", "market"]
    canon = fuzzy_groups(rows, scope, "source", LABEL_THRESHOLD).select(
        *scope, F.col("s").alias("source"), "group_rep_source"
    )
    weekly = rows.withColumn("week_start", chart_week_start(F.col("date"))).groupBy(*scope, "week_start", "source").agg(
        F.count(F.lit(1)).alias("n")
    )
    labelled = weekly.join(canon, [*scope, "source"]).groupBy(*scope, "week_start", "group_rep_source").agg(
        F.sum("n").alias("entries")
    )
    total = F.sum("entries").over(Window.partitionBy(*scope, "week_start"))
    return labelled.select(*scope, "week_start", "group_rep_source", "entries", (F.col("entries") / total).alias("share"))
