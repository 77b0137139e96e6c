"""Daily chart analytics: who charts, how credits split, what one chart holds.

Every job answers for **all** charts at once: the chart key
``(platform, market, date)`` is a grouping column, never a loop. A single
chart holds a few hundred rows, so per-chart work is small and the jobs scale
with the number of charts. Jobs that take a parameter (a market and day, a
title) filter with Column expressions, which keeps titles with quotes safe
and lets Parquet prune by the filter.

Each ``*_SQL`` constant states the same result in DuckDB SQL over views named
after the tables; the tests compare the two.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartlake.functions import (
    chart_week_end,
    credit_count,
    last_thursday_before,
    split_credits,
    week_end_from_start,
    week_start_from_end,
)
from chartlake.operators.topk import top_k_per_group
from chartlake.tables import (
    SPOTIFY_COLUMNS,
    SPOTIFY_DAILY,
    YOUTUBE_COLUMNS,
    YOUTUBE_WEEKLY,
    daily_charts,
    read_table,
)

CHART = ["platform", "market", "date"]
TOP_ARTISTS = 20

# DuckDB: both daily tables as one, with a platform column.
_DAILY_CHARTS_SQL = """
charts AS (
  SELECT 'spotify' AS platform, rank, artist_names, track_name, source, date, market, src_file FROM spotify_daily
  UNION ALL
  SELECT 'deezer' AS platform, rank, artist_names, track_name, source, date, market, src_file FROM deezer_daily
)"""


# ---------------------------------------------------------------- operators


def explode_credits(charts: DataFrame, *keep: str) -> DataFrame:
    """One row per credited act of each chart row (column ``artist``).

    NULL credits give no row; ``''`` gives one act ``''``.
    """
    return charts.where(F.col("artist_names").isNotNull()).select(
        *keep, F.explode(split_credits(F.col("artist_names"))).alias("artist")
    )


def count_artists(charts: DataFrame) -> DataFrame:
    """Rows crediting each act, per chart: ``platform, market, date, artist, artist_count``.

    The aggregate is partial on the map side, so a very frequent act costs
    one row per map task in the shuffle.
    """
    acts = explode_credits(charts, *CHART)
    return acts.groupBy(*CHART, "artist").agg(F.count(F.lit(1)).alias("artist_count"))


def rank_top_artists(counts: DataFrame, k: int = TOP_ARTISTS) -> DataFrame:
    """First ``k`` acts of every chart by count, ties by name (code points)."""
    top = top_k_per_group(counts, CHART, [F.desc("artist_count"), F.asc("artist")], k)
    return top.select(*CHART, "position", "artist", "artist_count")


def credit_size_histogram(charts: DataFrame) -> DataFrame:
    """Entries per number of credited acts, per chart; NULL credits left out."""
    sized = charts.where(F.col("artist_names").isNotNull()).select(
        *CHART, credit_count(F.col("artist_names")).alias("number_of_artists")
    )
    return sized.groupBy(*CHART, "number_of_artists").agg(F.count(F.lit(1)).alias("count"))


# --------------------------------------------------------------------- jobs


def artist_song_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chart entries per credited act on every daily chart, largest first."""
    charts = daily_charts(spark, tables_dir, "market", "date", "artist_names")
    return count_artists(charts).orderBy(F.desc("artist_count"), F.asc("artist"), *CHART)


ARTIST_SONG_COUNTS_SQL = f"""
WITH {_DAILY_CHARTS_SQL},
acts AS (
  SELECT platform, market, date, unnest(string_split(artist_names, ', ')) AS artist
  FROM charts WHERE artist_names IS NOT NULL
)
SELECT platform, market, date, artist, count(*) AS artist_count
FROM acts GROUP BY platform, market, date, artist
ORDER BY artist_count DESC, artist, platform, market, date
"""


def top_artists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 most-charted acts of every daily chart, ties broken by name."""
    charts = daily_charts(spark, tables_dir, "market", "date", "artist_names")
    return rank_top_artists(count_artists(charts))


TOP_ARTISTS_SQL = f"""
WITH {_DAILY_CHARTS_SQL},
acts AS (
  SELECT platform, market, date, unnest(string_split(artist_names, ', ')) AS artist
  FROM charts WHERE artist_names IS NOT NULL
),
counts AS (
  SELECT platform, market, date, artist, count(*) AS artist_count
  FROM acts GROUP BY platform, market, date, artist
),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY platform, market, date
                                    ORDER BY artist_count DESC, artist) AS INTEGER) AS position
  FROM counts
)
SELECT platform, market, date, position, artist, artist_count FROM ranked WHERE position <= 20
"""


def artist_chart_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-history totals per platform, market and act: entries, chart days, best rank.

    Two aggregation levels: per day first (entries and best rank of the day),
    then per act, so distinct days need no separate distinct aggregate.
    """
    charts = daily_charts(spark, tables_dir, "rank", "market", "date", "artist_names")
    acts = explode_credits(charts, "platform", "market", "date", "rank")
    per_day = acts.groupBy("platform", "market", "artist", "date").agg(
        F.count(F.lit(1)).alias("n"), F.min("rank").alias("day_best")
    )
    return per_day.groupBy("platform", "market", "artist").agg(
        F.sum("n").alias("entries"),
        F.count(F.lit(1)).alias("chart_days"),
        F.min("day_best").alias("best_rank"),
    )


ARTIST_CHART_TOTALS_SQL = f"""
WITH {_DAILY_CHARTS_SQL},
acts AS (
  SELECT platform, market, date, rank, unnest(string_split(artist_names, ', ')) AS artist
  FROM charts WHERE artist_names IS NOT NULL
)
SELECT platform, market, artist, count(*) AS entries, count(DISTINCT date) AS chart_days,
       min(rank) AS best_rank
FROM acts GROUP BY platform, market, artist
"""


def artists_per_song(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each daily chart entry with its list of credited acts and their number."""
    charts = daily_charts(spark, tables_dir, "rank", "track_name", "artist_names", "market", "date")
    credits = F.col("artist_names")
    return charts.select(
        "platform",
        "market",
        "date",
        "rank",
        "track_name",
        split_credits(credits).alias("artists"),
        credit_count(credits).alias("number_of_artists"),
    )


ARTISTS_PER_SONG_SQL = f"""
WITH {_DAILY_CHARTS_SQL}
SELECT platform, market, date, rank, track_name,
       string_split(artist_names, ', ') AS artists,
       CAST(len(string_split(artist_names, ', ')) AS INTEGER) AS number_of_artists
FROM charts
"""


def explode_artists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per credited act of each daily chart entry."""
    charts = daily_charts(spark, tables_dir, "rank", "track_name", "artist_names", "market", "date")
    return explode_credits(charts, "platform", "market", "date", "rank", "track_name")


EXPLODE_ARTISTS_SQL = f"""
WITH {_DAILY_CHARTS_SQL}
SELECT platform, market, date, rank, track_name, unnest(string_split(artist_names, ', ')) AS artist
FROM charts WHERE artist_names IS NOT NULL
"""


def artists_per_song_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every daily chart, how many entries credit one, two, three or more acts."""
    charts = daily_charts(spark, tables_dir, "market", "date", "artist_names")
    return credit_size_histogram(charts).orderBy(F.desc("count"), F.asc("number_of_artists"), *CHART)


ARTISTS_PER_SONG_HISTOGRAM_SQL = f"""
WITH {_DAILY_CHARTS_SQL}
SELECT platform, market, date, CAST(len(string_split(artist_names, ', ')) AS INTEGER) AS number_of_artists,
       count(*) AS count
FROM charts WHERE artist_names IS NOT NULL
GROUP BY ALL ORDER BY count DESC, number_of_artists, platform, market, date
"""


def share_of_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fractions behind the chart pies, per daily chart.

    ``kind = 'artist'``: each top-20 act's share of the top 20's entries.
    ``kind = 'credit_size'``: each credit size's share of the chart's entries.
    """
    charts = daily_charts(spark, tables_dir, "market", "date", "artist_names")
    top = rank_top_artists(count_artists(charts)).select(
        *CHART, F.lit("artist").alias("kind"), F.col("artist").alias("name"), F.col("artist_count").alias("n")
    )
    sizes = credit_size_histogram(charts).select(
        *CHART,
        F.lit("credit_size").alias("kind"),
        F.col("number_of_artists").cast("string").alias("name"),
        F.col("count").alias("n"),
    )
    parts = top.unionByName(sizes)
    whole = Window.partitionBy(*CHART, "kind")
    return parts.withColumn("share", F.col("n") / F.sum("n").over(whole))


SHARE_OF_TOTAL_SQL = f"""
WITH {_DAILY_CHARTS_SQL},
acts AS (
  SELECT platform, market, date, unnest(string_split(artist_names, ', ')) AS artist
  FROM charts WHERE artist_names IS NOT NULL
),
counts AS (
  SELECT platform, market, date, artist, count(*) AS n FROM acts GROUP BY ALL
),
top AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY platform, market, date ORDER BY n DESC, artist) AS position
    FROM counts) WHERE position <= 20
),
sizes AS (
  SELECT platform, market, date, CAST(len(string_split(artist_names, ', ')) AS VARCHAR) AS name, count(*) AS n
  FROM charts WHERE artist_names IS NOT NULL GROUP BY ALL
),
parts AS (
  SELECT platform, market, date, 'artist' AS kind, artist AS name, n FROM top
  UNION ALL
  SELECT platform, market, date, 'credit_size' AS kind, name, n FROM sizes
)
SELECT *, CAST(n AS DOUBLE) / sum(n) OVER (PARTITION BY platform, market, date, kind) AS share FROM parts
"""


def chart_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The periods each platform has charts for in each market, newest first.

    YouTube weeks are listed by their start date, the date users pick them by.
    """
    daily = daily_charts(spark, tables_dir, "market", "date").select(
        "platform", "market", F.col("date").alias("chart_date")
    )
    weekly = read_table(spark, tables_dir, YOUTUBE_WEEKLY).select(
        F.lit("youtube").alias("platform"), "market", F.col("start_date").alias("chart_date")
    )
    return daily.unionByName(weekly).distinct().orderBy("platform", "market", F.desc("chart_date"))


CHART_DATES_SQL = """
SELECT DISTINCT * FROM (
  SELECT 'spotify' AS platform, market, date AS chart_date FROM spotify_daily
  UNION ALL SELECT 'deezer', market, date FROM deezer_daily
  UNION ALL SELECT 'youtube', market, start_date FROM youtube_weekly
) ORDER BY platform, market, chart_date DESC
"""


def chart_for_date(spotify: DataFrame, market: str, day: dt.date) -> DataFrame:
    """Every stored row of one Spotify chart, by rank (NULL ranks last), no limit."""
    rows = spotify.where((F.col("market") == F.lit(market)) & (F.col("date") == F.lit(day)))
    return rows.select(*SPOTIFY_COLUMNS).orderBy(F.asc_nulls_last("rank"), "src_file", "track_name")


def busiest_market_latest_day(spotify: DataFrame) -> tuple[str | None, dt.date | None]:
    """The market with most rows (ties: smallest name) and its latest chart day."""
    row = (
        spotify.groupBy("market")
        .agg(F.count(F.lit(1)).alias("n"), F.max("date").alias("latest"))
        .orderBy(F.desc("n"), "market")
        .first()
    )
    return (row["market"], row["latest"]) if row is not None else (None, None)


def chart_for_date_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The busiest market's latest Spotify chart in full."""
    spotify = read_table(spark, tables_dir, SPOTIFY_DAILY)
    market, day = busiest_market_latest_day(spotify)
    return chart_for_date(spotify, market, day)


CHART_FOR_DATE_SQL = """
WITH pick AS (
  SELECT market, max(date) AS d FROM spotify_daily GROUP BY market ORDER BY count(*) DESC, market LIMIT 1
)
SELECT s.* FROM spotify_daily s JOIN pick ON s.market = pick.market AND s.date = pick.d
ORDER BY rank NULLS LAST
"""


def filter_period(youtube: DataFrame, week_start: dt.date) -> DataFrame:
    """One YouTube chart week chosen by start date.

    The table is partitioned by ``end_date``; the equivalent ``end_date``
    filter is added so the scan prunes to one partition.
    """
    start = F.lit(week_start)
    return youtube.where((F.col("end_date") == week_end_from_start(start)) & (F.col("start_date") == start))


def filter_period_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest YouTube week, all markets."""
    youtube = read_table(spark, tables_dir, YOUTUBE_WEEKLY)
    latest = youtube.agg(F.max("start_date")).first()[0]
    return filter_period(youtube, latest).select(*YOUTUBE_COLUMNS)


FILTER_PERIOD_SQL = """
SELECT * FROM youtube_weekly WHERE start_date = (SELECT max(start_date) FROM youtube_weekly)
"""


def youtube_chart_for_week(youtube: DataFrame, market: str, start: dt.date) -> DataFrame:
    """One YouTube chart in full, by rank (NULL ranks last): every stored row of a market and week."""
    chart = filter_period(youtube, start).where(F.col("market") == F.lit(market))
    return chart.select(*YOUTUBE_COLUMNS).orderBy(F.asc_nulls_last("rank"))


def youtube_chart_for_week_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest YouTube chart of the market with most rows."""
    youtube = read_table(spark, tables_dir, YOUTUBE_WEEKLY)
    markets = youtube.groupBy("market").agg(F.count("*").alias("n"), F.max("start_date").alias("latest"))
    chosen = markets.orderBy(F.desc("n"), "market").first()
    if chosen is None:
        return youtube.select(*YOUTUBE_COLUMNS)
    return youtube_chart_for_week(youtube, chosen.market, chosen.latest)


YOUTUBE_CHART_FOR_WEEK_SQL = """
WITH chosen AS (
  SELECT market, max(start_date) AS start_date FROM youtube_weekly GROUP BY market ORDER BY count(*) DESC, market LIMIT 1
)
SELECT rank, artist_names, track_name, start_date, end_date, market, src_file
FROM youtube_weekly SEMI JOIN chosen USING (market, start_date) ORDER BY rank NULLS LAST
"""


def filter_track(spotify: DataFrame, title: str) -> DataFrame:
    """Spotify rows of one exact title (case, spaces and Unicode form matter)."""
    return spotify.where(F.col("track_name") == F.lit(title))


def most_frequent_title(spotify: DataFrame) -> str | None:
    """The title with most Spotify rows (ties: smallest title)."""
    row = (
        spotify.where(F.col("track_name").isNotNull())
        .groupBy("track_name")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.desc("n"), "track_name")
        .first()
    )
    return row["track_name"] if row is not None else None


def filter_track_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the most frequent Spotify title."""
    spotify = read_table(spark, tables_dir, SPOTIFY_DAILY)
    return filter_track(spotify, most_frequent_title(spotify)).select(*SPOTIFY_COLUMNS)


_MOST_FREQUENT_TITLE_SQL = """
(SELECT track_name FROM spotify_daily WHERE track_name IS NOT NULL
 GROUP BY track_name ORDER BY count(*) DESC, track_name LIMIT 1)"""

FILTER_TRACK_SQL = f"""
SELECT * FROM spotify_daily WHERE track_name = {_MOST_FREQUENT_TITLE_SQL}
"""


def filter_week(spotify: DataFrame, week_start: dt.date) -> DataFrame:
    """Spotify rows of the seven days starting on ``week_start``, both ends included."""
    start = F.lit(week_start)
    return spotify.where(F.col("date").between(start, week_end_from_start(start)))


def filter_week_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first full Friday-to-Thursday week of Spotify history."""
    spotify = read_table(spark, tables_dir, SPOTIFY_DAILY)
    first_friday = spotify.where(F.dayofweek("date") == 6).agg(F.min("date")).first()[0]
    return filter_week(spotify, first_friday).select(*SPOTIFY_COLUMNS)


FILTER_WEEK_SQL = """
WITH s AS (SELECT min(date) AS d FROM spotify_daily WHERE dayofweek(date) = 5)
SELECT t.* FROM spotify_daily t, s WHERE t.date BETWEEN s.d AND s.d + 6
"""


def track_evolution(spotify: DataFrame, title: str, credits: str | None = None) -> DataFrame:
    """A title's rank over all Spotify history, oldest first, gaps left unfilled.

    With ``credits``, only the song with exactly those credits is traced.
    """
    rows = filter_track(spotify, title)
    if credits is not None:
        rows = rows.where(F.col("artist_names") == F.lit(credits))
    return rows.select("market", "date", "rank").orderBy("market", "date", F.asc_nulls_last("rank"))


def track_evolution_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History of the most frequent Spotify title."""
    spotify = read_table(spark, tables_dir, SPOTIFY_DAILY)
    return track_evolution(spotify, most_frequent_title(spotify))


TRACK_EVOLUTION_SQL = f"""
SELECT market, date, rank FROM spotify_daily WHERE track_name = {_MOST_FREQUENT_TITLE_SQL}
ORDER BY market, date, rank NULLS LAST
"""


def shared_title_song(spotify: DataFrame) -> tuple[str | None, str | None]:
    """A (title, credits) pair whose title two different songs share on one day.

    The smallest such title is taken, with its smallest credits. When no title
    is shared, the most frequent (title, credits) pair is taken instead.
    """
    known = spotify.where(F.col("track_name").isNotNull() & F.col("artist_names").isNotNull())
    shared = (
        known.groupBy("market", "date", "track_name")
        .agg(F.countDistinct("artist_names").alias("songs"), F.min("artist_names").alias("credits"))
        .where(F.col("songs") >= 2)
        .orderBy("track_name", "credits")
        .first()
    )
    if shared is not None:
        return shared["track_name"], shared["credits"]
    common = (
        known.groupBy("track_name", "artist_names")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.desc("n"), "track_name", "artist_names")
        .first()
    )
    return (common["track_name"], common["artist_names"]) if common is not None else (None, None)


def track_evolution_by_artist_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History of one song whose title another song shares."""
    spotify = read_table(spark, tables_dir, SPOTIFY_DAILY)
    title, credits = shared_title_song(spotify)
    return track_evolution(spotify, title, credits)


TRACK_EVOLUTION_BY_ARTIST_SQL = """
WITH shared AS (
  SELECT track_name, min(artist_names) AS credits FROM spotify_daily
  WHERE track_name IS NOT NULL AND artist_names IS NOT NULL
  GROUP BY market, date, track_name HAVING count(DISTINCT artist_names) >= 2
  ORDER BY track_name, credits LIMIT 1
),
common AS (
  SELECT track_name, artist_names AS credits FROM spotify_daily
  WHERE track_name IS NOT NULL AND artist_names IS NOT NULL
  GROUP BY track_name, artist_names ORDER BY count(*) DESC, track_name, artist_names LIMIT 1
),
pick AS (
  SELECT * FROM shared UNION ALL SELECT * FROM common WHERE NOT EXISTS (SELECT 1 FROM shared)
)
SELECT market, date, rank FROM spotify_daily s JOIN pick
  ON s.track_name = pick.track_name AND s.artist_names = pick.credits
ORDER BY market, date, rank NULLS LAST
"""


def conform_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All three chart tables on one set of named columns.

    Tables are combined by column name, so Deezer's swapped title and credits
    columns cannot mix. Daily charts get ``start_date = end_date = date``.
    """
    out = ["platform", "market", "start_date", "end_date", "rank", "track_name", "artist_names", "source", "src_file"]
    daily = (
        daily_charts(spark, tables_dir, "rank", "track_name", "artist_names", "source", "date", "market", "src_file")
        .withColumn("start_date", F.col("date"))
        .withColumn("end_date", F.col("date"))
        .select(*out)
    )
    weekly = (
        read_table(spark, tables_dir, YOUTUBE_WEEKLY)
        .select(F.lit("youtube").alias("platform"), F.lit(None).cast("string").alias("source"), *YOUTUBE_COLUMNS)
        .select(*out)
    )
    return daily.unionByName(weekly)


CONFORM_COLUMNS_SQL = """
SELECT 'spotify' AS platform, market, date AS start_date, date AS end_date, rank, track_name, artist_names,
       source, src_file FROM spotify_daily
UNION ALL
SELECT 'deezer', market, date, date, rank, track_name, artist_names, source, src_file FROM deezer_daily
UNION ALL
SELECT 'youtube', market, start_date, end_date, rank, track_name, artist_names, CAST(NULL AS VARCHAR), src_file
FROM youtube_weekly
"""


def dedupe_reloaded_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spotify history without the repeats that reloading a file left.

    Distinct over all seven columns, NULLs comparing equal. A file's rows are
    brought together first: repeats are few, so looking for them where rows are
    read would hold nearly all of a large table part in memory.
    """
    rows = read_table(spark, tables_dir, SPOTIFY_DAILY).select(*SPOTIFY_COLUMNS)
    return rows.repartition("src_file").distinct()


DEDUPE_RELOADED_ROWS_SQL = "SELECT DISTINCT * FROM spotify_daily"


def _daily_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_charts(spark, tables_dir, "date").select("date").distinct()


def chart_week_of_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each daily chart date with the Friday-to-Thursday chart week that holds it."""
    end = chart_week_end(F.col("date"))
    return _daily_dates(spark, tables_dir).select(
        "date", week_start_from_end(end).alias("week_start"), end.alias("week_end")
    )


CHART_WEEK_OF_DAY_SQL = """
SELECT date, date + CAST((11 - dayofweek(date)) % 7 AS INTEGER) - 6 AS week_start,
       date + CAST((11 - dayofweek(date)) % 7 AS INTEGER) AS week_end
FROM (SELECT date FROM spotify_daily UNION SELECT date FROM deezer_daily)
"""


def last_chart_thursday(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each daily chart date taken as a run date, the YouTube week due then."""
    return _daily_dates(spark, tables_dir).select(
        F.col("date").alias("run_date"), last_thursday_before(F.col("date")).alias("chart_thursday")
    )


LAST_CHART_THURSDAY_SQL = """
SELECT date AS run_date, date - CAST((dayofweek(date) + 2) % 7 + 1 AS INTEGER) AS chart_thursday
FROM (SELECT date FROM spotify_daily UNION SELECT date FROM deezer_daily)
"""


def week_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored YouTube week's start derived from its end date, and back."""
    weeks = read_table(spark, tables_dir, YOUTUBE_WEEKLY).select("market", "end_date").distinct()
    start = week_start_from_end(F.col("end_date"))
    return weeks.select("market", "end_date", start.alias("week_start"), week_end_from_start(start).alias("week_end_again"))


WEEK_BOUNDS_SQL = """
SELECT market, end_date, end_date - 6 AS week_start, end_date AS week_end_again
FROM (SELECT DISTINCT market, end_date FROM youtube_weekly)
"""
