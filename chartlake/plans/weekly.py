"""Weekly views: daily Spotify charts rolled into Friday-to-Thursday weeks,
weekly top 10s, and Spotify's top 10 beside YouTube's.

The weekly mean covers only the days a title charted and is rounded half up
to a whole number; it is not re-ranked. Songs sharing a title merge unless
the credits are part of the key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake.functions import chart_week_start
from chartlake.functions.dates import WEEK_DAYS
from chartlake.operators.topk import top_k_per_group
from chartlake.tables import SPOTIFY_DAILY, YOUTUBE_WEEKLY, read_table

WEEKLY_TOP = 10


def weekly_order() -> list:
    """Order of a weekly chart: rank, then title; NULL ranks and titles last."""
    return [F.asc_nulls_last("rank"), F.asc_nulls_last("track_name")]


def weekly_mean_rank(spotify: DataFrame, keys: Sequence[str] = ("track_name",)) -> DataFrame:
    """Mean daily rank per market, chart week and ``keys``, rounded half up, as DOUBLE.

    NULL ranks are ignored (all NULL gives NULL); NULL keys form one group.
    ``avg`` aggregates partially on the map side.
    """
    week = spotify.withColumn("week_start", chart_week_start(F.col("date")))
    return week.groupBy("market", "week_start", *keys).agg(
        F.round(F.avg("rank"), 0).cast("double").alias("rank")
    )


def weekly_avg_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily Spotify charts as weekly ones: each title's rounded mean rank."""
    spotify = read_table(spark, tables_dir, SPOTIFY_DAILY).select("market", "date", "track_name", "rank")
    return weekly_mean_rank(spotify)


_WEEK_START_SQL = "date - CAST((dayofweek(date) + 2) % 7 AS INTEGER)"

WEEKLY_AVG_RANK_SQL = f"""
SELECT market, {_WEEK_START_SQL} AS week_start, track_name, CAST(round(avg(rank)) AS DOUBLE) AS rank
FROM spotify_daily GROUP BY ALL
"""


def weekly_avg_rank_by_artist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly mean rank per song identified by title and credits."""
    spotify = read_table(spark, tables_dir, SPOTIFY_DAILY).select(
        "market", "date", "track_name", "artist_names", "rank"
    )
    return weekly_mean_rank(spotify, ("track_name", "artist_names"))


WEEKLY_AVG_RANK_BY_ARTIST_SQL = f"""
SELECT market, {_WEEK_START_SQL} AS week_start, track_name, artist_names,
       CAST(round(avg(rank)) AS DOUBLE) AS rank
FROM spotify_daily GROUP BY ALL
"""


def weekly_top_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 10 titles of every week and market: Spotify by rounded mean rank, YouTube by rank."""
    spotify = weekly_mean_rank(
        read_table(spark, tables_dir, SPOTIFY_DAILY).select("market", "date", "track_name", "rank")
    ).select(F.lit("spotify").alias("platform"), "market", "week_start", "track_name", "rank")
    youtube = read_table(spark, tables_dir, YOUTUBE_WEEKLY).select(
        F.lit("youtube").alias("platform"),
        "market",
        F.col("start_date").alias("week_start"),
        "track_name",
        F.col("rank").cast("double").alias("rank"),
    )
    ranked = top_k_per_group(spotify.unionByName(youtube), ["platform", "market", "week_start"], weekly_order(), WEEKLY_TOP)
    return ranked.select("platform", "market", "week_start", "position", "track_name", "rank")


WEEKLY_TOP_TRACKS_SQL = f"""
WITH weekly AS (
  SELECT 'spotify' AS platform, market, {_WEEK_START_SQL} AS week_start, track_name,
         CAST(round(avg(rank)) AS DOUBLE) AS rank
  FROM spotify_daily GROUP BY ALL
  UNION ALL
  SELECT 'youtube', market, start_date, track_name, CAST(rank AS DOUBLE) FROM youtube_weekly
),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY platform, market, week_start
                                    ORDER BY rank NULLS LAST, track_name NULLS LAST) AS INTEGER) AS position
  FROM weekly
)
SELECT platform, market, week_start, position, track_name, rank FROM ranked WHERE position <= 10
"""


# ------------------------------------------------------- Spotify vs YouTube


def youtube_weeks(youtube: DataFrame) -> DataFrame:
    """Distinct ``(market, week_start)`` of the YouTube table."""
    return youtube.select("market", F.col("start_date").alias("week_start")).distinct()


def by_youtube_week(daily: DataFrame, weeks: DataFrame) -> DataFrame:
    """``daily`` with the ``week_start`` of each seven-day week that a row's ``date`` can lie in.

    Weeks start on the weekdays that ``weeks`` start on, seven at most and as a rule
    one, so rows find their week without a calendar of all markets. Whether a market
    has that week is left to the caller, who can first reduce the rows.
    """
    first_days = weeks.select(F.weekday("week_start").alias("first_day")).dropna().distinct()
    days_in = F.pmod(F.weekday("date") - F.col("first_day"), F.lit(WEEK_DAYS)).cast("int")
    return daily.crossJoin(F.broadcast(first_days)).withColumn("week_start", F.date_sub("date", days_in)).drop("first_day")


def spotify_week_means(spotify: DataFrame, weeks: DataFrame) -> DataFrame:
    """Per (market, week_start S) of ``weeks``: each title's mean Spotify rank over days S..S+6."""
    per_week = by_youtube_week(spotify, weeks).groupBy("market", "week_start", "track_name").agg(
        F.sum("rank").alias("rank_sum"), F.count("rank").alias("rank_n")
    )
    mean = F.when(F.col("rank_n") > 0, F.col("rank_sum") / F.col("rank_n"))
    return per_week.join(weeks, ["market", "week_start"], "left_semi").select(
        "market", "week_start", "track_name", F.round(mean, 0).cast("double").alias("rank")
    )


def side_by_side_top10(spotify: DataFrame, youtube: DataFrame) -> DataFrame:
    """Spotify's and YouTube's top 10 per market and YouTube week, fully outer-joined on exact title.

    NULL titles match each other; a title in m rows on one side and n on the
    other gives m*n rows. ``spotify_hit`` / ``youtube_hit`` tell which sides
    matched.
    """
    weeks = youtube_weeks(youtube)
    sp = top_k_per_group(spotify_week_means(spotify, weeks), ["market", "week_start"], weekly_order(), WEEKLY_TOP)
    yt = top_k_per_group(
        youtube.select("market", F.col("start_date").alias("week_start"), "track_name", "rank"),
        ["market", "week_start"],
        weekly_order(),
        WEEKLY_TOP,
    )
    a = sp.select(
        F.col("market").alias("a_market"),
        F.col("week_start").alias("a_week"),
        F.col("track_name").alias("a_title"),
        F.col("rank").alias("spotify_rank"),
        F.lit(True).alias("spotify_hit"),
    )
    b = yt.select(
        F.col("market").alias("b_market"),
        F.col("week_start").alias("b_week"),
        F.col("track_name").alias("b_title"),
        F.col("rank").alias("youtube_rank"),
        F.lit(True).alias("youtube_hit"),
    )
    cond = (
        (F.col("a_market") == F.col("b_market"))
        & (F.col("a_week") == F.col("b_week"))
        & F.col("a_title").eqNullSafe(F.col("b_title"))
    )
    joined = a.join(b, cond, "full")
    return joined.select(
        F.coalesce("a_market", "b_market").alias("market"),
        F.coalesce("a_week", "b_week").alias("week_start"),
        F.when(F.col("spotify_hit").isNotNull(), F.col("a_title")).otherwise(F.col("b_title")).alias("track_name"),
        "spotify_rank",
        "youtube_rank",
        F.coalesce("spotify_hit", F.lit(False)).alias("spotify_hit"),
        F.coalesce("youtube_hit", F.lit(False)).alias("youtube_hit"),
    )


def _charts(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    spotify = read_table(spark, tables_dir, SPOTIFY_DAILY).select("market", "date", "track_name", "rank")
    youtube = read_table(spark, tables_dir, YOUTUBE_WEEKLY).select("market", "start_date", "track_name", "rank")
    return spotify, youtube


def join_charts_outer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spotify's weekly top 10 beside YouTube's, per market and week, by exact title."""
    joined = side_by_side_top10(*_charts(spark, tables_dir))
    return joined.select("market", "week_start", "track_name", "spotify_rank", "youtube_rank")


def with_missing_ranks_filled(joined: DataFrame) -> DataFrame:
    """Rank 0 on the side a title is missing from; only the rank columns change."""
    return joined.select(
        "market",
        "week_start",
        "track_name",
        F.when(F.col("spotify_hit"), F.col("spotify_rank")).otherwise(F.lit(0.0)).alias("spotify_rank"),
        F.when(F.col("youtube_hit"), F.col("youtube_rank")).otherwise(F.lit(0)).alias("youtube_rank"),
    )


def fill_missing_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The weekly side-by-side top 10s with a missing side's rank shown as 0."""
    return with_missing_ranks_filled(side_by_side_top10(*_charts(spark, tables_dir)))


_SIDE_BY_SIDE_SQL = """
weeks AS (SELECT DISTINCT market, start_date AS week_start FROM youtube_weekly),
sp AS (
  SELECT w.market, w.week_start, s.track_name, CAST(round(avg(s.rank)) AS DOUBLE) AS rank
  FROM spotify_daily s JOIN weeks w ON s.market = w.market AND s.date BETWEEN w.week_start AND w.week_start + 6
  GROUP BY ALL
),
sp10 AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY market, week_start
                                             ORDER BY rank NULLS LAST, track_name NULLS LAST) AS pos FROM sp)
  WHERE pos <= 10
),
yt10 AS (
  SELECT * FROM (SELECT market, start_date AS week_start, track_name, rank,
                        row_number() OVER (PARTITION BY market, start_date
                                           ORDER BY rank NULLS LAST, track_name NULLS LAST) AS pos
                 FROM youtube_weekly)
  WHERE pos <= 10
),
joined AS (
  SELECT coalesce(a.market, b.market) AS market, coalesce(a.week_start, b.week_start) AS week_start,
         CASE WHEN a.market IS NOT NULL THEN a.track_name ELSE b.track_name END AS track_name,
         a.rank AS spotify_rank, b.rank AS youtube_rank,
         a.market IS NOT NULL AS spotify_hit, b.market IS NOT NULL AS youtube_hit
  FROM sp10 a FULL OUTER JOIN yt10 b
    ON a.market = b.market AND a.week_start = b.week_start AND a.track_name IS NOT DISTINCT FROM b.track_name
)"""

JOIN_CHARTS_OUTER_SQL = f"""
WITH {_SIDE_BY_SIDE_SQL}
SELECT market, week_start, track_name, spotify_rank, youtube_rank FROM joined
"""

FILL_MISSING_RANK_SQL = f"""
WITH {_SIDE_BY_SIDE_SQL}
SELECT market, week_start, track_name,
       CASE WHEN spotify_hit THEN spotify_rank ELSE 0.0 END AS spotify_rank,
       CASE WHEN youtube_hit THEN youtube_rank ELSE 0 END AS youtube_rank
FROM joined
"""
