"""File-drop ingest: chart CSV files from an inbox into the chart tables.

The inbox listing (``chart_drops``: path, arrival time, size, bytes) is
read as a DataFrame. A file's name gives its layout (by prefix), its market
and its date; a file without a date is never loaded and is reported. Each
file name loads once: its first copy to arrive is used, and a name already
present in the target table's ``src_file`` is skipped, so re-dropping a file,
or rerunning a load, adds nothing.

Loaded rows are appended to Parquet tables partitioned by period and source
file (:mod:`chartlake.operators.writes`).
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake.functions import last_thursday_before, week_start_from_end
from chartlake.operators.writes import append_partitioned, replace_partitions
from chartlake.sources.inbox import (
    CSV_OPTIONS,
    LAYOUT_SCHEMAS,
    data_records,
    describe_files,
    earliest_copies,
    latest_copies,
    layout_fields,
    loaded_names,
    parsed_rows,
    record_count,
)
from chartlake.sources.rawzone import read_raw_zone, write_raw_files
from chartlake.tables import (
    CHART_DROPS,
    DEEZER_DAILY,
    DEEZER_SCHEMA,
    SPOTIFY_DAILY,
    SPOTIFY_SCHEMA,
    YOUTUBE_SCHEMA,
    YOUTUBE_WEEKLY,
    read_if_written,
    read_stored,
    read_table,
    schema_columns,
)
from chartlake.workspace import ensure_checkpoint_dir, new_work_dir

SPOTIFY_LAYOUTS = ("spotify_export", "spotify_top50")
DAILY_PARTITIONS = ("date", "src_file")
WEEKLY_PARTITIONS = ("end_date", "src_file")
# History table of each inbox feed.
FEED_TABLES = (("spotify", SPOTIFY_DAILY), ("youtube", YOUTUBE_WEEKLY))


def inbox_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The inbox listing with what each name says (file_name, file_date, layout, market, feed)."""
    return describe_files(read_table(spark, tables_dir, CHART_DROPS))


# -------------------------------------------------------------------- names


def date_from_filename(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The chart date each inbox file name carries, or NULL."""
    return inbox_files(spark, tables_dir).select("file_name", F.col("file_date").alias("chart_date")).distinct()


def route_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed of every inbox file name: first keyword it contains, spotify before youtube."""
    return inbox_files(spark, tables_dir).select("file_name", "feed").distinct()


# DuckDB: inbox names with the feed and date their names give.
_NAMES_SQL = r"""
names AS (
  SELECT regexp_extract(path, '[^/]*$') AS file_name, modified_at FROM chart_drops
),
described AS (
  SELECT file_name, modified_at,
         CASE WHEN contains(file_name, 'spotify') THEN 'spotify'
              WHEN contains(file_name, 'youtube') THEN 'youtube' END AS feed,
         CASE WHEN regexp_matches(file_name, '-[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}(\.[^-]*)?$')
              THEN try_strptime(regexp_extract(file_name, '-([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})(\.[^-]*)?$', 1),
                                '%Y-%m-%d')::DATE END AS file_date
  FROM names
)"""

DATE_FROM_FILENAME_SQL = f"""
WITH {_NAMES_SQL}
SELECT DISTINCT file_name, file_date AS chart_date FROM described
"""

ROUTE_FILES_SQL = f"""
WITH {_NAMES_SQL}
SELECT DISTINCT file_name, feed FROM described
"""

INGEST_FILE_ONCE_SQL = f"""
WITH {_NAMES_SQL},
history AS (
  SELECT DISTINCT 'spotify' AS feed, src_file AS file_name FROM spotify_daily
  UNION SELECT DISTINCT 'youtube', src_file FROM youtube_weekly
)
SELECT d.file_name, count(*) AS copies,
       CASE WHEN any_value(d.feed) IS NOT NULL AND any_value(d.file_date) IS NOT NULL
                 AND NOT EXISTS (SELECT 1 FROM history h WHERE h.feed = any_value(d.feed) AND h.file_name = d.file_name)
            THEN min(d.modified_at) END AS loaded_at
FROM described d GROUP BY d.file_name
"""


# -------------------------------------------------------------------- scans


def scan_layout(files: DataFrame, layouts: tuple[str, ...], schema_layout: str) -> DataFrame:
    """Typed records of every listed file of ``layouts`` (a file listed twice is read twice)."""
    chosen = files.where(F.col("layout").isin(*layouts))
    rows = parsed_rows(chosen, schema_layout, "file_name")
    fields = [name for name, _ in layout_fields(schema_layout)]
    return rows.select(*fields, F.col("file_name").alias("src_file"))


def scan_spotify_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed read of every Spotify daily export in the inbox, all nine fields."""
    return scan_layout(inbox_files(spark, tables_dir), ("spotify_export",), "spotify_export")


def scan_spotify_api(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed read of every Spotify top-50 file in the inbox, five fields."""
    return scan_layout(inbox_files(spark, tables_dir), ("spotify_top50",), "spotify_top50")


def scan_deezer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed read of every Deezer top-100 file in the inbox, eight fields."""
    return scan_layout(inbox_files(spark, tables_dir), ("deezer_top100",), "deezer_top100")


def scan_youtube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed read of every YouTube weekly file in the inbox, both layouts, by position."""
    return scan_layout(inbox_files(spark, tables_dir), ("youtube_chart",), "youtube_chart")


def period_of(layout: Column, file_date: Column) -> tuple[Column, Column]:
    """``(start_date, end_date)`` of a file: the day twice for daily charts, the week ending on it for YouTube."""
    weekly = layout == F.lit("youtube_chart")
    return F.when(weekly, week_start_from_end(file_date)).otherwise(file_date), file_date


def stamp_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record of every dated chart file with its period."""
    files = inbox_files(spark, tables_dir).where(F.col("layout").isNotNull() & F.col("file_date").isNotNull())
    records = data_records(files, "file_name", "layout", "file_date")
    start, end = period_of(F.col("layout"), F.col("file_date"))
    rank = F.from_csv(F.col("record"), "rank INT", CSV_OPTIONS)["rank"]
    return records.select(
        F.col("file_name").alias("src_file"), rank.alias("rank"), start.alias("start_date"), end.alias("end_date")
    )


# -------------------------------------------------------------------- loads


def files_to_load(files: DataFrame, wanted: Column, already_loaded: DataFrame) -> DataFrame:
    """First copies of the dated files selected by ``wanted`` whose names are not loaded yet."""
    dated = files.where(wanted & F.col("file_date").isNotNull())
    # Loaded names go first, so that their contents are not moved.
    return earliest_copies(dated.join(already_loaded, "file_name", "left_anti"))


def spotify_rows(files: DataFrame) -> DataFrame:
    """Stored Spotify rows of chart files (both layouts share their first five fields)."""
    rows = parsed_rows(files, "spotify_export", "file_name", "file_date", "market")
    return rows.select(
        "rank", "artist_names", "track_name", "source",
        F.col("file_date").alias("date"), "market", F.col("file_name").alias("src_file"),
    )


def deezer_rows(files: DataFrame) -> DataFrame:
    """Stored Deezer rows of chart files."""
    rows = parsed_rows(files, "deezer_top100", "file_name", "file_date", "market")
    return rows.select(
        "rank", "track_name", "artist_names", "source",
        F.col("file_date").alias("date"), "market", F.col("file_name").alias("src_file"),
    )


def youtube_rows(files: DataFrame) -> DataFrame:
    """Stored YouTube rows of chart files: the file's date ends the week."""
    rows = parsed_rows(files, "youtube_chart", "file_name", "file_date", "market")
    return rows.select(
        "rank", "artist_names", "track_name",
        week_start_from_end(F.col("file_date")).alias("start_date"), F.col("file_date").alias("end_date"),
        "market", F.col("file_name").alias("src_file"),
    )


# Per platform: which layouts it loads, how rows are shaped, how the table is
# partitioned and its stored schema.
PLATFORM_LOADS = {
    "spotify": (SPOTIFY_LAYOUTS, spotify_rows, DAILY_PARTITIONS, SPOTIFY_SCHEMA),
    "deezer": (("deezer_top100",), deezer_rows, DAILY_PARTITIONS, DEEZER_SCHEMA),
    "youtube": (("youtube_chart",), youtube_rows, WEEKLY_PARTITIONS, YOUTUBE_SCHEMA),
}


# History table of each platform.
PLATFORM_TABLES = {"spotify": SPOTIFY_DAILY, "deezer": DEEZER_DAILY, "youtube": YOUTUBE_WEEKLY}
FILE_LOG_SCHEMA = "file_name STRING"


def load_platform(
    spark: SparkSession,
    files: DataFrame,
    platform: str,
    history: DataFrame,
    target: str,
    extra: Column | None = None,
    file_log: str | None = None,
    report: str | None = None,
) -> DataFrame:
    """Append the platform's new inbox files to the table at ``target``.

    ``history`` is the platform's chart table as loaded so far: its ``src_file``
    names are skipped. ``extra`` narrows the files further (a run date).
    With ``file_log``, the loaded names are kept in that small table instead:
    the first run fills it from ``history``, later runs read only the log,
    not the whole chart table. With ``report``, names that the load leaves out are
    written to that table (:func:`skipped_files`). Returns the rows appended, read
    back from ``target``.
    """
    ensure_checkpoint_dir(spark)
    layouts, shape, partitions, schema = PLATFORM_LOADS[platform]
    wanted = F.col("layout").isin(*layouts)
    if extra is not None:
        wanted = wanted & extra
    logged = read_if_written(spark, FILE_LOG_SCHEMA, file_log) if file_log is not None else None
    if file_log is not None and logged is None:
        append_partitioned(loaded_names(history), file_log, ())
        logged = read_if_written(spark, FILE_LOG_SCHEMA, file_log)
    already = logged if logged is not None else loaded_names(history)
    if report is not None:
        skipped = skipped_files(files, {platform: already.select(F.col("file_name").alias("src_file"))})
        replace_partitions(skipped.where((F.col("platform") == platform) | F.col("platform").isNull()), report, ("platform",))
    fresh = files_to_load(files, wanted, already).persist()
    # The names to load, written out before anything is written: writing to a
    # path refreshes every cached plan that reads it, and ``history`` is often
    # the target table itself, so ``fresh`` must not be recomputed afterwards.
    names = fresh.select(F.col("file_name").alias("src_file")).checkpoint()
    append_partitioned(shape(fresh), target, partitions)
    fresh.unpersist()
    if file_log is not None:
        append_partitioned(names.select(F.col("src_file").alias("file_name")), file_log, ())
    return read_stored(spark, target, schema).join(names, "src_file", "left_semi").select(*schema_columns(schema))


def skipped_files(files: DataFrame, histories: dict[str, DataFrame]) -> DataFrame:
    """Inbox names of which the loads leave out some copy: ``file_name, platform, reason, copies``.

    ``histories``: each platform's chart table. Only names are compared, never contents.
    """
    platform = F.lit(None).cast("string")
    for name, (layouts, *_) in PLATFORM_LOADS.items():
        platform = F.when(F.col("layout").isin(*layouts), name).otherwise(platform)
    loaded = [loaded_names(h).select(F.lit(p).alias("platform"), "file_name", F.lit(True).alias("loaded")) for p, h in histories.items()]
    names = files.groupBy("file_name", platform.alias("platform"), "file_date").agg(F.count("*").alias("n"))
    reason = (
        F.when(F.col("platform").isNull(), "unknown_layout").when(F.col("file_date").isNull(), "no_date")
        .when(F.col("loaded"), "already_loaded").when(F.col("n") > 1, "later_copy")
    )
    return (
        names.join(reduce(DataFrame.unionByName, loaded), ["platform", "file_name"], "left")
        .withColumn("reason", reason).where("reason is not null")
        .select("file_name", "platform", "reason", F.when(F.col("reason") == "later_copy", F.col("n") - 1).otherwise(F.col("n")).alias("copies"))
    )


SKIPPED_SCHEMA = "file_name STRING, platform STRING, reason STRING, copies BIGINT"


def load_skips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the three batch loads leave out of the inbox, and why, from the report that they write."""
    report = new_work_dir(spark, "load-report")
    for platform, table in PLATFORM_TABLES.items():
        _load_job(spark, tables_dir, platform, table, report)
    return read_stored(spark, report, SKIPPED_SCHEMA)


def _load_job(spark: SparkSession, tables_dir: str, platform: str, table: str, report: str | None = None) -> DataFrame:
    files = inbox_files(spark, tables_dir)
    history = read_table(spark, tables_dir, table)
    report = report or new_work_dir(spark, "load-report")
    return load_platform(spark, files, platform, history, new_work_dir(spark, f"{platform}-table"), report=report)


def load_spotify(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every new Spotify chart file of the inbox (export and top-50 layouts)."""
    return _load_job(spark, tables_dir, "spotify", SPOTIFY_DAILY)


def load_deezer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every new Deezer top-100 file of the inbox."""
    return _load_job(spark, tables_dir, "deezer", DEEZER_DAILY)


def load_youtube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every new YouTube weekly file of the inbox (export and API layouts)."""
    return _load_job(spark, tables_dir, "youtube", YOUTUBE_WEEKLY)


def conformed(platform: str, rows: DataFrame) -> DataFrame:
    """Loaded rows of any platform on the shared columns (``platform``, period as start and end)."""
    if platform == "youtube":
        start, end, source = F.col("start_date"), F.col("end_date"), F.lit(None).cast("string")
    else:
        start, end, source = F.col("date"), F.col("date"), F.col("source")
    return rows.select(
        F.lit(platform).alias("platform"), "rank", "artist_names", "track_name", source.alias("source"),
        start.alias("start_date"), end.alias("end_date"), "market", "src_file",
    )


def load_for_run_date(
    spark: SparkSession, files: DataFrame, run_date: dt.date, histories: dict[str, DataFrame], targets: dict[str, str]
) -> DataFrame:
    """Load only the files due on ``run_date``: that day's Spotify and Deezer files and
    YouTube's week ending on the latest Thursday strictly before it.

    The run date is an argument; the clock is never read. A rerun for the same
    date (with the targets as history) adds nothing.
    """
    day = F.lit(run_date)
    due = {
        "spotify": F.col("file_date") == day,
        "deezer": F.col("file_date") == day,
        "youtube": F.col("file_date") == last_thursday_before(day),
    }
    parts = [
        conformed(p, load_platform(spark, files, p, histories[p], targets[p], due[p])) for p in ("spotify", "deezer", "youtube")
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def load_for_run_date_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incremental load for the latest date any inbox file name carries."""
    files = inbox_files(spark, tables_dir)
    run_date = files.agg(F.max("file_date")).first()[0]
    histories = {
        "spotify": read_table(spark, tables_dir, SPOTIFY_DAILY),
        "deezer": read_table(spark, tables_dir, DEEZER_DAILY),
        "youtube": read_table(spark, tables_dir, YOUTUBE_WEEKLY),
    }
    targets = {p: new_work_dir(spark, f"{p}-table") for p in histories}
    return load_for_run_date(spark, files, run_date, histories, targets)


# ------------------------------------------------------- once-only, status


def routed_history_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(feed, file_name)`` of every file already loaded into a routed feed's table."""
    parts = [
        loaded_names(read_table(spark, tables_dir, table)).select(F.lit(feed).alias("feed"), "file_name")
        for feed, table in FEED_TABLES
    ]
    return parts[0].unionByName(parts[1]).withColumn("in_history", F.lit(True))


def name_summary(files: DataFrame, history_names: DataFrame) -> DataFrame:
    """One row per file name: copies, first arrival, feed, date, whether already loaded."""
    per_name = files.groupBy("file_name", "feed", "file_date").agg(
        F.count(F.lit(1)).alias("copies"), F.min("modified_at").alias("first_arrival")
    )
    joined = per_name.join(history_names, ["feed", "file_name"], "left")
    return joined.withColumn("in_history", F.coalesce("in_history", F.lit(False)))


def ingest_file_once(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each inbox name, the arrival that gets loaded: the first copy of a routed,
    dated name not loaded before; NULL otherwise."""
    summary = name_summary(inbox_files(spark, tables_dir), routed_history_names(spark, tables_dir))
    loads = F.col("feed").isNotNull() & F.col("file_date").isNotNull() & ~F.col("in_history")
    return summary.select("file_name", "copies", F.when(loads, F.col("first_arrival")).alias("loaded_at"))


def first_copy_records(files: DataFrame) -> DataFrame:
    """``file_name, records``: data records of each name's first copy (ties: smallest content).

    Files are counted where they are read. Contents are moved only for names of
    which different copies arrived at the same first moment.
    """
    counted = files.select("file_name", "modified_at", F.sha2("content", 256).alias("digest"), record_count(F.col("content")).alias("records"))
    arrivals = counted.groupBy("file_name", "modified_at").agg(
        F.min("records").alias("records"), (F.min("digest") != F.max("digest")).alias("tied")
    )
    first = arrivals.groupBy("file_name").agg(F.min(F.struct("modified_at", "records", "tied")).alias("first")).select("file_name", "first.*")
    tied = files.select("file_name", "modified_at", "content").join(first.where("tied").select("file_name"), "file_name", "left_semi")
    return first.where("not tied").select("file_name", "records").unionByName(
        earliest_copies(tied).select("file_name", record_count(F.col("content")).alias("records"))
    )


def ingest_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every inbox name as processed, skipped, failed (no date) or unrouted, with rows loaded."""
    files = inbox_files(spark, tables_dir)
    summary = name_summary(files, routed_history_names(spark, tables_dir))
    status = (
        F.when(F.col("feed").isNull(), "unrouted")
        .when(F.col("in_history"), "skipped")
        .when(F.col("file_date").isNull(), "failed")
        .otherwise("processed")
    )
    counts = first_copy_records(files)
    with_status = summary.withColumn("status", status).join(counts, "file_name")
    return with_status.select(
        "file_name", "status", F.when(F.col("status") == "processed", F.col("records")).alias("rows_loaded")
    )


# ----------------------------------------------------------------- raw zone


def files_to_archive(files: DataFrame, history_names: DataFrame, archived: DataFrame | None = None) -> DataFrame:
    """First copy of every routed name not yet in its feed's raw zone.

    Names already loaded into the feed's table are in the raw zone already;
    ``archived`` lists ``(feed, file_name)`` written by earlier runs.
    """
    routed = earliest_copies(files.where(F.col("feed").isNotNull()).select("file_name", "feed", "modified_at", "length", "content"))
    fresh = routed.join(history_names.select("feed", "file_name"), ["feed", "file_name"], "left_anti")
    if archived is not None:
        fresh = fresh.join(archived.select("feed", "file_name"), ["feed", "file_name"], "left_anti")
    return fresh.select("feed", "file_name", "length", "content")


def archive_raw_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep each routed inbox file byte for byte in its feed's raw zone.

    The raw zone is a Parquet dataset with one folder per feed, holding each
    file's name and exact bytes; an archived name is never written again.
    """
    raw_zone = new_work_dir(spark, "raw-zone")
    fresh = files_to_archive(inbox_files(spark, tables_dir), routed_history_names(spark, tables_dir))
    write_raw_files(spark, fresh, raw_zone)
    return read_raw_zone(spark, raw_zone)


def remaining_inbox(files: DataFrame, history_names: DataFrame) -> DataFrame:
    """Inbox files left once the raw zone holds its copies, with the ``reason`` each one stays.

    The copy that :func:`files_to_archive` takes of each routed name leaves the
    inbox. Unrouted files stay, and so do other copies of a name that is taken.
    """
    file = ["path", "file_name", "feed", "modified_at", "length", "digest"]
    hashed = files.withColumn("digest", F.sha2("content", 256))
    fresh = hashed.where("feed is not null").select(*file, "content").join(
        history_names.select("feed", "file_name"), ["feed", "file_name"], "left_anti"
    )
    archived = earliest_copies(fresh).select("path", "modified_at", "length", "digest")
    reason = F.when(F.col("feed").isNull(), "unrouted").otherwise("name_taken")
    return (
        hashed.select(*file).distinct().join(archived, ["path", "modified_at", "length", "digest"], "left_anti")
        .select("file_name", "modified_at", "length", reason.alias("reason"))
    )


def clear_inbox(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What still lies in the inbox after archiving, and why; it is read from the stored new listing.

    The raw copies are written first, so a file is only left out of the new
    listing when its copy is safe.
    """
    archive_raw_files(spark, tables_dir)
    left = remaining_inbox(inbox_files(spark, tables_dir), routed_history_names(spark, tables_dir))
    path = new_work_dir(spark, "inbox-left")
    left.write.parquet(path)
    return spark.read.schema(left.schema).parquet(path)


# --------------------------------------------------------------- validation

# Per layout: positions (1-based) of 32-bit and 64-bit integer fields, and of
# boolean fields.
_INT32 = {"spotify_export": (1, 6, 7, 8), "spotify_top50": (1,), "deezer_top100": (1, 7), "youtube_chart": (1, 2, 5)}
_INT64 = {"spotify_export": (9,), "spotify_top50": (), "deezer_top100": (), "youtube_chart": (6,)}
_BOOLEAN = {"spotify_export": (), "spotify_top50": (), "deezer_top100": (8,), "youtube_chart": ()}
_WIDEST = max(len(layout_fields(layout)) for layout in LAYOUT_SCHEMAS)


def _bad_integer(value: Column, kind: str) -> Column:
    digits = value.rlike(r"^[+-]?[0-9]+$")
    fits = value.try_cast(kind).isNotNull()
    return value.isNotNull() & (value != "") & ~(digits & fits)


def field_count(record: Column) -> Column:
    """Number of fields of a CSV record: commas outside quoted sections, plus one."""
    unquoted = F.regexp_replace(record, r'"[^"]*+"?', "")
    return F.size(F.split(unquoted, ",", -1))


def quarantine_bad_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every data record of an inbox chart file that breaks its layout, with the reason.

    ``field_count``: wrong number of fields. ``bad_value``: a non-empty integer
    field that is not an optional sign and digits in range, or a Deezer
    ``explicit`` that is not true or false. The file's good records still load.
    """
    files = inbox_files(spark, tables_dir).where(F.col("layout").isNotNull())
    records = data_records(files, "file_name", "modified_at", "layout")
    raw_schema = ", ".join(f"f{i} STRING" for i in range(1, _WIDEST + 1))
    # Behind a generator each record is parsed once, not once for each check.
    parsed = F.explode(F.array(F.from_csv(F.col("record"), raw_schema, CSV_OPTIONS))).alias("f")
    raw = records.select("*", parsed)
    expected = None
    bad_value = None
    for layout in LAYOUT_SCHEMAS:
        is_layout = F.col("layout") == layout
        n = F.lit(len(layout_fields(layout)))
        expected = F.when(is_layout, n) if expected is None else expected.when(is_layout, n)
        checks = [_bad_integer(F.col(f"f.f{i}"), "int") for i in _INT32[layout]]
        checks += [_bad_integer(F.col(f"f.f{i}"), "bigint") for i in _INT64[layout]]
        checks += [~F.lower(F.coalesce(F.col(f"f.f{i}"), F.lit(""))).isin("true", "false") for i in _BOOLEAN[layout]]
        any_bad = checks[0]
        for check in checks[1:]:
            any_bad = any_bad | check
        bad_value = F.when(is_layout, any_bad) if bad_value is None else bad_value.when(is_layout, any_bad)
    reason = F.when(field_count(F.col("record")) != expected, "field_count").when(bad_value, "bad_value")
    return (
        raw.select(
            F.col("file_name").alias("src_file"), "modified_at", F.col("record_no").cast("int").alias("record_no"),
            reason.alias("reason"),
        )
        .where(F.col("reason").isNotNull())
    )


# ------------------------------------------------------------- re-delivery


def redelivered_spotify_rows(files: DataFrame) -> DataFrame:
    """Rows of the latest copy (ties: largest content) of every dated Spotify file name."""
    dated = files.where(F.col("layout").isin(*SPOTIFY_LAYOUTS) & F.col("file_date").isNotNull())
    return spotify_rows(latest_copies(dated))


def upsert_files(rows: DataFrame, table_path: str) -> None:
    """Replace, in the Spotify table at ``table_path``, all rows of every file in ``rows``.

    Whole ``(date, src_file)`` partitions are replaced and no other file's
    rows are touched; running it again changes nothing.
    """
    replace_partitions(rows, table_path, DAILY_PARTITIONS)

