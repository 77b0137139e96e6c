"""The stored chart history as a whole: cleaned, catalogued, its track ids restored, re-deliveries reviewed.

These jobs read the charts of all platforms together. Repeated loads of a
file change none of their results, and the stored tables are only read.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartlake.functions import week_start_from_end
from chartlake.functions.credits import youtube_credits
from chartlake.operators.writes import append_spread
from chartlake.plans.inbox import (
    PLATFORM_TABLES,
    SPOTIFY_LAYOUTS,
    conformed,
    inbox_files,
    redelivered_spotify_rows,
    scan_deezer,
    scan_spotify_api,
    scan_spotify_export,
)
from chartlake.plans.payloads import flatten_deezer_playlist, flatten_spotify_playlist
from chartlake.tables import ALL_DAILY_CHARTS, SPOTIFY_DAILY, daily_charts, read_stored, read_table
from chartlake.workspace import new_work_dir

# Name prefix of the daily export files, which hold a market's whole chart.
EXPORT_PREFIX = "spotify-regional-"
CHART = ["platform", "market", "end_date"]
CLEAN_SCHEMA = (
    "platform STRING, market STRING, start_date DATE, end_date DATE, rank INT, "
    "track_name STRING, artist_names STRING, source STRING"
)


def all_charts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chart rows of every table and platform, a day or week as ``start_date`` and ``end_date``."""
    parts = [conformed(platform, read_table(spark, tables_dir, table)) for platform, table in PLATFORM_TABLES.items()]
    recent = read_table(spark, tables_dir, ALL_DAILY_CHARTS)
    parts.append(recent.select(
        "platform", "rank", "artist_names", "track_name", "source",
        F.col("date").alias("start_date"), F.col("date").alias("end_date"), "market", "src_file",
    ))
    return reduce(DataFrame.unionByName, parts)


# ------------------------------------------------------------- clean charts


def clean_charts(charts: DataFrame) -> DataFrame:
    """One row per chart and rank: the most complete of the rows that share it.

    Where a Spotify chart was loaded from a daily export, rows of other feeds
    do not count. All rows of a platform's day meet in one task, so that they are
    moved once for the ranks, for the charts as a whole and for a table stored by day.
    """
    texts = ("track_name", "artist_names", "source")
    gaps = sum((F.coalesce(F.col(c), F.lit("")) == "").cast("int") for c in texts)
    # NULL sorts before any text in a struct; the flags put it last.
    order = [part for c in texts for part in (F.col(c).isNull().alias(f"no_{c}"), F.col(c))]
    exported = (F.col("platform") == "spotify") & F.coalesce(F.col("src_file").startswith(EXPORT_PREFIX), F.lit(False))
    rows = charts.select(*CHART, "rank", exported.alias("exported"), *texts).repartition("platform", "end_date")
    best = rows.groupBy(*CHART, "rank", "exported").agg(F.min(F.struct(gaps.alias("gaps"), *order)).alias("row"))
    has_export = F.max("exported").over(Window.partitionBy(*CHART))
    kept = best.withColumn("has_export", has_export).where("exported = has_export and rank is not null")
    start = F.when(F.col("platform") == "youtube", week_start_from_end(F.col("end_date"))).otherwise(F.col("end_date"))
    return kept.select("platform", "market", start.alias("start_date"), "end_date", "rank", *[f"row.{c}" for c in texts])


def clean_chart_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole history as clean charts, stored in a table of its own."""
    table = new_work_dir(spark, "clean-charts")
    append_spread(clean_charts(all_charts(spark, tables_dir)), table, ("platform", "end_date"))
    return read_stored(spark, table, CLEAN_SCHEMA)


# DuckDB: chart rows of every table on shared columns.
_ALL_CHARTS_SQL = """
charts AS (
  SELECT 'spotify' AS platform, market, date AS start_date, date AS end_date, rank, track_name, artist_names, source, src_file
  FROM spotify_daily
  UNION ALL SELECT 'deezer', market, date, date, rank, track_name, artist_names, source, src_file FROM deezer_daily
  UNION ALL SELECT 'youtube', market, end_date - 6, end_date, rank, track_name, artist_names, NULL, src_file FROM youtube_weekly
  UNION ALL SELECT platform, market, date, date, rank, track_name, artist_names, source, src_file FROM daily_charts
)"""

CLEAN_CHART_HISTORY_SQL = f"""
WITH {_ALL_CHARTS_SQL},
exports AS (
  SELECT DISTINCT market, end_date FROM charts WHERE platform = 'spotify' AND starts_with(src_file, '{EXPORT_PREFIX}')
),
counted AS (
  SELECT c.* FROM charts c LEFT JOIN exports e
    ON c.platform = 'spotify' AND c.market IS NOT DISTINCT FROM e.market AND c.end_date IS NOT DISTINCT FROM e.end_date
  WHERE e.end_date IS NULL OR starts_with(c.src_file, '{EXPORT_PREFIX}')
)
SELECT platform, market, start_date, end_date, rank, track_name, artist_names, source FROM counted
WHERE rank IS NOT NULL
QUALIFY row_number() OVER (
  PARTITION BY platform, market, end_date, rank
  ORDER BY (coalesce(track_name, '') = '')::INT + (coalesce(artist_names, '') = '')::INT + (coalesce(source, '') = '')::INT,
           track_name NULLS LAST, artist_names NULLS LAST, source NULLS LAST) = 1
"""


# ------------------------------------------------------------ song catalogue


def song_catalogue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One entry per song over all platforms and markets, with the titles it is listed under.

    A song is its credits, written YouTube's way, and its title up to the first
    bracket without regard to case: YouTube adds ``(Official Video)`` and the like.
    """
    blanks = F.lit(" \t\r\n")
    core = F.btrim(F.lower(F.substring_index("track_name", "(", 1)), blanks)
    credits = F.when(F.col("platform") == "youtube", F.col("artist_names")).otherwise(youtube_credits(F.col("artist_names")))
    # Chart rows are first reduced to a song's titles per market, so a long-running hit is few rows.
    listed = (
        all_charts(spark, tables_dir).where("track_name is not null and artist_names is not null")
        .groupBy("platform", "market", "track_name", "artist_names")
        .agg(F.min("start_date").alias("first_date"), F.max("end_date").alias("last_date"))
        .withColumn("core_title", F.when(core != "", core).otherwise(F.btrim(F.lower("track_name"), blanks)))
    )
    return listed.groupBy(credits.alias("credits"), "core_title").agg(
        F.sort_array(F.collect_set("track_name")).alias("titles"),
        F.sort_array(F.collect_set("platform")).alias("platforms"),
        F.size(F.collect_set("market")).cast("long").alias("markets"),
        F.min("first_date").alias("first_date"), F.max("last_date").alias("last_date"),
    )


SONG_CATALOGUE_SQL = rf"""
WITH {_ALL_CHARTS_SQL},
named AS (
  SELECT *, string_split(artist_names, ', ') AS acts,
         trim(lower(string_split(track_name, '(')[1]), E' \t\r\n') AS core, trim(lower(track_name), E' \t\r\n') AS whole
  FROM charts WHERE track_name IS NOT NULL AND artist_names IS NOT NULL
)
SELECT CASE WHEN platform = 'youtube' OR len(acts) = 1 THEN artist_names
            ELSE array_to_string(acts[:-2], ', ') || ' & ' || acts[-1] END AS credits,
       CASE WHEN core = '' THEN whole ELSE core END AS core_title,
       list_sort(list(DISTINCT track_name)) AS titles, list_sort(list(DISTINCT platform)) AS platforms,
       count(DISTINCT market) AS markets, min(start_date) AS first_date, max(end_date) AS last_date
FROM named GROUP BY ALL
"""


# ---------------------------------------------------------------- track ids


def known_track_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``platform, track_name, artist_names, uri`` as charts, inbox files and API responses give them."""
    song = ["track_name", "artist_names", "uri"]
    found = [read_table(spark, tables_dir, ALL_DAILY_CHARTS).select("platform", *song)]
    for platform, jobs in {
        "spotify": (scan_spotify_export, scan_spotify_api, flatten_spotify_playlist),
        "deezer": (scan_deezer, flatten_deezer_playlist),
    }.items():
        found += [job(spark, tables_dir).select(F.lit(platform).alias("platform"), *song) for job in jobs]
    return reduce(DataFrame.unionByName, found)


def with_track_ids(charts: DataFrame, known: DataFrame) -> DataFrame:
    """``charts`` with the ``uri`` of each row's song, where its platform knows exactly one.

    NULL where none is known or several are, or where title or credits are NULL.
    """
    song = ["platform", "track_name", "artist_names"]
    ids = known.where("track_name is not null and artist_names is not null and uri <> ''").groupBy(*song).agg(
        F.min("uri").alias("uri"), F.max("uri").alias("other")
    )
    return charts.join(ids.where("uri = other").drop("other"), song, "left").select(*charts.columns, "uri")


def restore_track_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored daily history with the track ids that its loads dropped."""
    charts = daily_charts(
        spark, tables_dir, "market", "date", "rank", "track_name", "artist_names", "source", "src_file"
    )
    return with_track_ids(charts, known_track_ids(spark, tables_dir))


# ------------------------------------------------------------- re-deliveries


def redelivered_names(stored: DataFrame, files: DataFrame) -> DataFrame:
    """``file_name`` of the dated Spotify files that are in the ``stored`` chart already.

    They are few, and are written out: Spark then knows how few, and need not
    move the whole chart and every file's content to find theirs.
    """
    dated = files.where(F.col("layout").isin(*SPOTIFY_LAYOUTS) & F.col("file_date").isNotNull())
    names = stored.select(F.col("src_file").alias("file_name")).distinct().join(dated.select("file_name"), "file_name", "left_semi")
    path = new_work_dir(stored.sparkSession, "redelivered")
    names.write.parquet(path)
    return stored.sparkSession.read.schema(names.schema).parquet(path)


def changes_by_redelivery(stored: DataFrame, files: DataFrame) -> DataFrame:
    """Rows that each re-delivered file's latest copy would add to the ``stored`` chart, or remove from it.

    A corrected value gives one removed and one added row. A copy without
    records removes every row of its file.
    """
    fields = ["src_file", "rank", "artist_names", "track_name", "source"]
    names = redelivered_names(stored, files)
    before = stored.join(names.select(F.col("file_name").alias("src_file")), "src_file", "left_semi").select(*fields)
    after = redelivered_spotify_rows(files.join(names, "file_name", "left_semi")).select(*fields)
    surplus = (
        after.withColumn("n", F.lit(1)).unionByName(before.withColumn("n", F.lit(-1)))
        .groupBy(*fields).agg(F.sum("n").alias("n")).where("n <> 0")
    )
    change = F.when(F.col("n") > 0, "added").otherwise("removed")
    return surplus.select("src_file", change.alias("change"), *fields[1:], F.abs("n").alias("copies"))


def redelivery_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What merging the inbox's re-delivered Spotify files would change, for review before the merge."""
    return changes_by_redelivery(read_table(spark, tables_dir, SPOTIFY_DAILY), inbox_files(spark, tables_dir))
