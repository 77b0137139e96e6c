"""Scheduled API ingest: saved responses to raw CSV files to chart tables.

For every feed the path is the same: flatten the JSON responses into chart
rows, keep the latest response of each chart, render each chart as a dated
CSV file into the raw zone, and load the new files into the chart table
with the inbox CSV reader -- so an API chart and a dropped file are loaded
by one code path. Names already loaded load nothing, which makes a rerun
for the same run date a no-op. Responses that yield no chart are reported
(:func:`broken_payloads`), not fatal.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake.functions import comma_credits, last_thursday_before
from chartlake.operators.writes import append_partitioned
from chartlake.plans.inbox import conformed, load_platform
from chartlake.sources.inbox import describe_files, loaded_names, record_count
from chartlake.sources.payloads import (
    DEEZER_PAYLOAD,
    SPOTIFY_PAYLOAD,
    deezer_tracks,
    distinct_payloads,
    flatten_deezer,
    flatten_spotify,
    flatten_youtube,
    parsed_body,
    spotify_items,
    youtube_track_views,
)
from chartlake.sources.rawzone import (
    as_listing,
    latest_per_chart,
    python_bool_text,
    read_chart_csv,
    render_csv_files,
    write_chart_csv,
)
from chartlake.tables import (
    ALBUM_LABELS,
    CHART_PAYLOADS,
    DEEZER_DAILY,
    SPOTIFY_DAILY,
    YOUTUBE_WEEKLY,
    read_table,
)
from chartlake.workspace import new_work_dir

# Raw CSV layout of each API feed: file-name prefix and header fields.
SPOTIFY_API_FILE = ("spotify-top50-", ("rank", "uri", "artist_names", "track_name", "source"))
DEEZER_API_FILE = (
    "deezer-top100-",
    ("rank", "track_name", "artist_names", "album_name", "source", "uri", "duration", "explicit"),
)
YOUTUBE_API_FILE = (
    "youtube-top100-",
    ("rank", "previous_rank", "track_name", "artist_names", "weeks_on_chart", "views", "weekly_growth", "youtube_url"),
)


def _payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, CHART_PAYLOADS)


# ------------------------------------------------------ response fields


def extract_chart_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size of each YouTube response's first track list; NULL when the body or path is broken."""
    views = youtube_track_views(F.col("body"))
    return distinct_payloads(_payloads(spark, tables_dir), "youtube").select(
        "payload_id", F.when(views.isNotNull(), F.size(views)).alias("track_count")
    )


def _youtube_field(spark: SparkSession, tables_dir: str, column: str) -> DataFrame:
    return flatten_youtube(_payloads(spark, tables_dir)).select("payload_id", "rank", column)


def default_previous_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each YouTube entry's previous position, or -1 for a new entry."""
    return _youtube_field(spark, tables_dir, "previous_rank")


def format_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each YouTube entry's week-over-week change as percent text, or '0%'."""
    return _youtube_field(spark, tables_dir, "weekly_growth")


def join_artists_ampersand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each YouTube entry's artists in YouTube credits form: 'A', 'A & B', 'A, B & C'."""
    return _youtube_field(spark, tables_dir, "artist_names")


def video_url(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each YouTube entry's watch URL."""
    return _youtube_field(spark, tables_dir, "youtube_url")


def join_artists_comma(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each Spotify playlist track's artists joined as 'A, B, C'."""
    items = spotify_items(_payloads(spark, tables_dir)).where(F.col("track").isNotNull())
    return items.select("payload_id", "rank", comma_credits(F.col("track.artists")).alias("artist_names"))


def lookup_album_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each Spotify playlist track's record label from the album table; unknown albums keep NULL."""
    rows = flatten_spotify(_payloads(spark, tables_dir), read_table(spark, tables_dir, ALBUM_LABELS))
    return rows.select("payload_id", "rank", "album_id", F.col("source").alias("label"))


def rank_from_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entries of each saved Spotify or Deezer playlist numbered 1, 2, 3... in list order."""
    payloads = _payloads(spark, tables_dir)
    spotify = spotify_items(payloads).select(
        "payload_id", F.lit("spotify").alias("feed"), "rank", F.col("track.name").alias("track_name")
    )
    deezer = deezer_tracks(payloads).select(
        "payload_id", F.lit("deezer").alias("feed"), "rank", F.col("track.title").alias("track_name")
    )
    return spotify.unionByName(deezer)


def flatten_spotify_playlist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved Spotify playlist responses as ranked chart rows with labels."""
    rows = flatten_spotify(_payloads(spark, tables_dir), read_table(spark, tables_dir, ALBUM_LABELS))
    return rows.select("payload_id", "market", "chart_date", "rank", "uri", "artist_names", "track_name", "source")


def flatten_deezer_playlist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved Deezer playlist responses as ranked chart rows in the Deezer file layout."""
    return flatten_deezer(_payloads(spark, tables_dir)).drop("fetched_at")


def flatten_youtube_chart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved YouTube chart responses as weekly chart rows."""
    return flatten_youtube(_payloads(spark, tables_dir)).drop("fetched_at")


def broken_payloads(payloads: DataFrame) -> DataFrame:
    """Responses that yield no chart row, with the reason: not parseable to a list, or an empty list."""
    lists = {
        "spotify": parsed_body(F.col("body"), SPOTIFY_PAYLOAD)["items"],
        "deezer": parsed_body(F.col("body"), DEEZER_PAYLOAD)["tracks"],
        "youtube": youtube_track_views(F.col("body")),
    }
    parts = []
    for feed, chart in lists.items():
        found = distinct_payloads(payloads, feed).select("payload_id", "feed", "market", "fetched_at", chart.alias("chart"))
        problem = F.when(F.col("chart").isNull(), "no chart list").when(F.size("chart") == 0, "empty chart list")
        parts.append(found.select("payload_id", "feed", "market", "fetched_at", problem.alias("problem")))
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.where(F.col("problem").isNotNull())


def payload_problems(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved responses that load nothing, and why."""
    return broken_payloads(_payloads(spark, tables_dir))


# ----------------------------------------------------------- raw CSV files


def _date_text(day: Column) -> Column:
    return F.date_format(day, "yyyy-MM-dd")


def spotify_api_files(payloads: DataFrame, album_labels: DataFrame) -> DataFrame:
    """One top-50 CSV per (market, day) from the latest Spotify response."""
    prefix, header = SPOTIFY_API_FILE
    rows = latest_per_chart(flatten_spotify(payloads, album_labels), ["market", "chart_date"])
    rows = rows.withColumn("file_name", F.concat(F.lit(prefix), "market", F.lit("-"), _date_text(F.col("chart_date")), F.lit(".csv")))
    fields = [F.col(c) for c in header]
    files = render_csv_files(rows, ["file_name", "fetched_at", "payload_id"], header, fields, ["rank"])
    return files.withColumn("feed", F.lit("spotify"))


def deezer_api_files(payloads: DataFrame) -> DataFrame:
    """One top-100 CSV per (market, day) from the latest Deezer response."""
    prefix, header = DEEZER_API_FILE
    rows = latest_per_chart(flatten_deezer(payloads), ["market", "chart_date"])
    rows = rows.withColumn("file_name", F.concat(F.lit(prefix), "market", F.lit("-"), _date_text(F.col("chart_date")), F.lit(".csv")))
    fields = [F.col(c) for c in header[:-1]] + [python_bool_text(F.col("explicit"))]
    files = render_csv_files(rows, ["file_name", "fetched_at", "payload_id"], header, fields, ["rank"])
    return files.withColumn("feed", F.lit("deezer"))


def youtube_api_files(payloads: DataFrame) -> DataFrame:
    """One weekly CSV per (market, week end) from the latest YouTube response,
    with -1 and '0%' written for absent previous ranks and growth."""
    prefix, header = YOUTUBE_API_FILE
    rows = latest_per_chart(flatten_youtube(payloads), ["market", "end_date"])
    rows = rows.withColumn("file_name", F.concat(F.lit(prefix), "market", F.lit("-"), _date_text(F.col("end_date")), F.lit(".csv")))
    fields = [F.col(c) for c in header]
    files = render_csv_files(rows, ["file_name", "fetched_at", "payload_id"], header, fields, ["rank", "track_name"])
    return files.withColumn("feed", F.lit("youtube"))


def api_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    payloads = _payloads(spark, tables_dir)
    labels = read_table(spark, tables_dir, ALBUM_LABELS)
    return (
        spotify_api_files(payloads, labels)
        .unionByName(deezer_api_files(payloads))
        .unionByName(youtube_api_files(payloads))
    )


def write_raw_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save each flattened API chart as a dated CSV file in its feed's raw zone.

    Returns one row per file, read back from it: ``feed, file_name, row_count``.
    """
    csv_zone = new_work_dir(spark, "raw-csv")
    write_chart_csv(spark, api_files(spark, tables_dir), csv_zone)
    return read_chart_csv(spark, csv_zone).select("feed", "file_name", record_count(F.col("content")).alias("row_count"))


# ------------------------------------------------------------------ ingest

FEED_PLATFORM_TABLES = {"spotify": SPOTIFY_DAILY, "deezer": DEEZER_DAILY, "youtube": YOUTUBE_WEEKLY}


def chart_file_names() -> Column:
    """The name of the CSV file that a response's chart gets, from its feed, market and fetch time."""
    day = F.to_date("fetched_at")
    dated = lambda file, end: F.concat(F.lit(file[0]), "market", F.lit("-"), _date_text(end), F.lit(".csv"))
    return (
        F.when(F.col("feed") == "spotify", dated(SPOTIFY_API_FILE, day)).when(F.col("feed") == "deezer", dated(DEEZER_API_FILE, day))
        .when(F.col("feed") == "youtube", dated(YOUTUBE_API_FILE, last_thursday_before(day)))
    )


def responses_to_load(payloads: DataFrame, feed: str, loaded: DataFrame) -> DataFrame:
    """Responses of ``feed`` whose chart is not among ``loaded`` (``file_name``); no body is parsed for this."""
    named = payloads.where(F.col("feed") == feed).withColumn("file_name", chart_file_names())
    return named.join(loaded, "file_name", "left_anti").drop("file_name")


def files_of_feed(feed: str, payloads: DataFrame, album_labels: DataFrame) -> DataFrame:
    """One CSV file per chart of ``feed``, from its latest response."""
    if feed == "spotify":
        return spotify_api_files(payloads, album_labels)
    return deezer_api_files(payloads) if feed == "deezer" else youtube_api_files(payloads)


def ingest_responses(
    spark: SparkSession, feed: str, payloads: DataFrame, album_labels: DataFrame, history: DataFrame, csv_zone: str, table_path: str
) -> DataFrame:
    """Write the new charts of ``feed`` as CSV files and load these into its table.

    ``history`` is the feed's chart table so far; charts in it are neither written
    nor loaded again. A CSV file whose rows are not in the table was left by a
    load that did not finish, and is written anew. Returns the rows appended.
    """
    fresh = files_of_feed(feed, responses_to_load(payloads, feed, loaded_names(history)), album_labels).persist()
    write_chart_csv(spark, fresh, csv_zone, replace=True)
    stored = fresh.select("feed", "file_name", "fetched_at").join(read_chart_csv(spark, csv_zone), ["feed", "file_name"])
    loaded = load_platform(spark, describe_files(as_listing(stored, F.col("fetched_at"))), feed, history, table_path)
    fresh.unpersist()
    return loaded


def report_broken(spark: SparkSession, payloads: DataFrame, path: str) -> None:
    """Add the responses that yield no chart to the report table at ``path``."""
    append_partitioned(broken_payloads(payloads), path, ("feed",))


def _ingest_job(spark: SparkSession, tables_dir: str, feed: str) -> DataFrame:
    payloads = _payloads(spark, tables_dir).where(F.col("feed") == feed)
    report_broken(spark, payloads, new_work_dir(spark, "broken-responses"))
    history = read_table(spark, tables_dir, FEED_PLATFORM_TABLES[feed])
    return ingest_responses(
        spark, feed, payloads, read_table(spark, tables_dir, ALBUM_LABELS), history,
        new_work_dir(spark, "raw-csv"), new_work_dir(spark, f"{feed}-table"),
    )


def ingest_spotify_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved Spotify top-50 responses to raw CSV files to Spotify chart rows."""
    return _ingest_job(spark, tables_dir, "spotify")


def ingest_deezer_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved Deezer top-100 responses to raw CSV files to Deezer chart rows."""
    return _ingest_job(spark, tables_dir, "deezer")


def ingest_youtube_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved YouTube chart responses to raw CSV files to YouTube chart rows."""
    return _ingest_job(spark, tables_dir, "youtube")


def daily_api_ingest(
    spark: SparkSession,
    payloads: DataFrame,
    album_labels: DataFrame,
    run_date: dt.date,
    histories: dict[str, DataFrame],
    csv_zone: str,
    targets: dict[str, str],
) -> DataFrame:
    """The scheduled run for ``run_date``: ingest the responses fetched that day, nothing else.

    The run date is an argument; the clock is never read. Rows come back on
    the shared columns of :func:`chartlake.plans.inbox.conformed`.
    """
    todays = payloads.where(F.to_date("fetched_at") == F.lit(run_date))
    parts = [
        conformed(feed, ingest_responses(spark, feed, todays, album_labels, histories[feed], csv_zone, targets[feed]))
        for feed in FEED_PLATFORM_TABLES
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def daily_api_ingest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The scheduled API ingest for the latest day any response was fetched."""
    payloads = _payloads(spark, tables_dir)
    run_date = payloads.agg(F.max(F.to_date("fetched_at"))).first()[0]
    histories = {feed: read_table(spark, tables_dir, table) for feed, table in FEED_PLATFORM_TABLES.items()}
    targets = {feed: new_work_dir(spark, f"{feed}-table") for feed in histories}
    return daily_api_ingest(
        spark, payloads, read_table(spark, tables_dir, ALBUM_LABELS), run_date, histories,
        new_work_dir(spark, "raw-csv"), targets,
    )

