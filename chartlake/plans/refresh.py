"""The whole ingest in one run: inbox files and API responses into catalog tables.

:func:`refresh` brings the tables of a :class:`ChartCatalog` up to date. It can be
stopped anywhere and run again: what is missing is loaded, what is there is not
loaded twice. Charts of API responses are kept as CSV files. Files without a date
or of unknown layout and responses without a chart are listed in ``load_problems``
and stop nothing. Free SQL reads the tables by name.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake.operators.catalog import HISTORY, ChartCatalog
from chartlake.plans.inbox import PLATFORM_LOADS, PLATFORM_TABLES, files_to_load, inbox_files
from chartlake.plans.payloads import broken_payloads, files_of_feed, responses_to_load
from chartlake.sources.inbox import describe_files
from chartlake.sources.rawzone import as_listing, read_chart_csv, write_chart_csv
from chartlake.tables import ALBUM_LABELS, ALL_DAILY_CHARTS, CHART_PAYLOADS, read_table
from chartlake.workspace import new_work_dir

ALL_CHARTS = """
SELECT 'spotify' AS platform, market, date AS start_date, date AS end_date, rank, track_name, artist_names, source, src_file
FROM spotify
UNION ALL
SELECT 'deezer', market, date, date, rank, track_name, artist_names, source, src_file FROM deezer
UNION ALL
SELECT 'youtube', market, start_date, end_date, rank, track_name, artist_names, CAST(NULL AS STRING), src_file FROM youtube
"""

NEW_FILES = """
SELECT platform, market, end_date, src_file, origin, rows_stored FROM chart_loads
WHERE state = 'committed' AND origin != :history AND rows_stored > 0
"""


def query_catalog(spark: SparkSession, database: str, query: str, args: Mapping[str, Any] | None = None) -> DataFrame:
    """Run ``query`` with named parameters over the tables of ``database``, called by their plain names."""
    current = spark.catalog.currentDatabase()
    spark.catalog.setCurrentDatabase(database)
    try:
        return spark.sql(query, args=dict(args or {}))
    finally:
        spark.catalog.setCurrentDatabase(current)


def load_inbox(catalog: ChartCatalog, files: DataFrame) -> None:
    """Store every dated chart file of the inbox whose name is not loaded, from its first copy."""
    for platform, (layouts, shape, *_) in PLATFORM_LOADS.items():
        fresh = files_to_load(files, F.col("layout").isin(*layouts), catalog.loaded(platform).select("file_name"))
        catalog.load(platform, "inbox", fresh, shape)


def load_responses(catalog: ChartCatalog, payloads: DataFrame, album_labels: DataFrame, csv_zone: str) -> None:
    """Store every chart of the API responses that has no row yet, by way of a CSV file."""
    for platform, (_, shape, *_) in PLATFORM_LOADS.items():
        with_rows = catalog.loaded(platform).where("rows_stored > 0").select("file_name")
        charts = files_of_feed(platform, responses_to_load(payloads, platform, with_rows), album_labels)

        def keep(files: DataFrame) -> DataFrame:
            # A file that is there already was left by a load that did not finish.
            write_chart_csv(catalog.spark, files, csv_zone, replace=True)
            stored = files.select("feed", "file_name", "fetched_at").join(read_chart_csv(catalog.spark, csv_zone), ["feed", "file_name"])
            return describe_files(as_listing(stored, F.col("fetched_at")))

        catalog.load(platform, "api", charts, shape, keep)


def load_problems(files: DataFrame, payloads: DataFrame) -> DataFrame:
    """``name, problem, origin``: inbox files and API responses that no load can use."""
    problem = F.when(F.col("layout").isNull(), "unknown layout").when(F.col("file_date").isNull(), "no date")
    unusable = files.select(F.col("file_name").alias("name"), problem.alias("problem"), F.lit("inbox").alias("origin"))
    broken = broken_payloads(payloads).select(F.col("payload_id").cast("string").alias("name"), "problem", F.lit("api").alias("origin"))
    return unusable.where("problem is not null").distinct().unionByName(broken)


def refresh(
    catalog: ChartCatalog, histories: Mapping[str, DataFrame], files: DataFrame, payloads: DataFrame, album_labels: DataFrame, csv_zone: str
) -> None:
    """Bring the catalog's tables up to date with the inbox ``files`` and the saved API ``payloads``.

    ``histories`` has each platform's charts from before; a new table starts with them.
    """
    for platform, history in histories.items():
        catalog.start_with(platform, history)
    load_inbox(catalog, files)
    load_responses(catalog, payloads, album_labels, csv_zone)
    catalog.report(load_problems(files, payloads))


def sources(spark: SparkSession, tables_dir: str) -> dict[str, Any]:
    """The stored tables as arguments of :func:`refresh`."""
    return {
        "histories": {platform: read_table(spark, tables_dir, table) for platform, table in PLATFORM_TABLES.items()},
        "files": inbox_files(spark, tables_dir),
        "payloads": read_table(spark, tables_dir, CHART_PAYLOADS),
        "album_labels": read_table(spark, tables_dir, ALBUM_LABELS),
    }


def new_catalog(spark: SparkSession) -> ChartCatalog:
    """A catalog of its own, with its files in the shared working folder."""
    location = new_work_dir(spark, "catalog")
    return ChartCatalog(spark, location.rsplit("/", 1)[1].replace("-", "_"), location)


def refresh_chart_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three catalog tables after one run of the whole ingest, read by name."""
    catalog = new_catalog(spark)
    refresh(catalog, **sources(spark, tables_dir), csv_zone=new_work_dir(spark, "raw-csv"))
    return query_catalog(spark, catalog.database, ALL_CHARTS)


def new_files(catalog: ChartCatalog) -> DataFrame:
    """Every chart file stored since the catalog began, from the record that the loads keep."""
    return query_catalog(catalog.spark, catalog.database, NEW_FILES, {"history": HISTORY})


def chart_gaps(held: DataFrame) -> DataFrame:
    """Periods without a chart between the first and the last one of each platform and market.

    ``held``: ``platform, market, end_date``. A YouTube period is the week from
    Friday to Thursday that holds the date.
    """
    weekly = F.col("platform") == "youtube"
    ending = F.when(weekly, F.next_day(F.date_sub("end_date", 1), "THU")).otherwise(F.col("end_date"))
    held = held.select("platform", "market", ending.alias("end_date")).distinct()
    step = F.when(weekly, F.expr("INTERVAL 7 DAYS")).otherwise(F.expr("INTERVAL 1 DAY"))
    spans = held.groupBy("platform", "market").agg(F.min("end_date").alias("first"), F.max("end_date").alias("last"))
    periods = spans.select("platform", "market", F.explode(F.sequence("first", "last", step)).alias("end_date"))
    start = F.when(weekly, F.date_sub("end_date", 6)).otherwise(F.col("end_date"))
    missing = periods.join(held, ["platform", "market", "end_date"], "left_anti")
    return missing.select("platform", "market", start.alias("start_date"), "end_date")


def missing_charts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Charts to fetch again: gaps that the whole ingest and the recent daily charts leave."""
    period = ["platform", "market", "end_date"]
    recent = read_table(spark, tables_dir, ALL_DAILY_CHARTS).select("platform", "market", F.col("date").alias("end_date"))
    return chart_gaps(refresh_chart_tables(spark, tables_dir).select(*period).unionByName(recent))
