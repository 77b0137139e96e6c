"""Names, schemas and readers of the stored chart tables.

Every table is a Parquet dataset named ``<table>.parquet`` inside one
warehouse folder (``tables_dir``). Readers select only the columns a job
needs, so Catalyst prunes the scan to them.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SPOTIFY_DAILY = "spotify_daily"
DEEZER_DAILY = "deezer_daily"
YOUTUBE_WEEKLY = "youtube_weekly"
CHART_DROPS = "chart_drops"
CHART_PAYLOADS = "chart_payloads"
ALBUM_LABELS = "album_labels"
# Daily charts of all platforms with every field of the export files.
ALL_DAILY_CHARTS = "daily_charts"

# Stored column order of each chart table. Deezer keeps the title before the
# credits, so tables are always combined by name, never by position.
SPOTIFY_COLUMNS = ("rank", "artist_names", "track_name", "source", "date", "market", "src_file")
DEEZER_COLUMNS = ("rank", "track_name", "artist_names", "source", "date", "market", "src_file")
YOUTUBE_COLUMNS = ("rank", "artist_names", "track_name", "start_date", "end_date", "market", "src_file")

SPOTIFY_SCHEMA = (
    "rank INT, artist_names STRING, track_name STRING, source STRING, "
    "date DATE, market STRING, src_file STRING"
)
DEEZER_SCHEMA = (
    "rank INT, track_name STRING, artist_names STRING, source STRING, "
    "date DATE, market STRING, src_file STRING"
)
YOUTUBE_SCHEMA = (
    "rank INT, artist_names STRING, track_name STRING, start_date DATE, "
    "end_date DATE, market STRING, src_file STRING"
)

# Tables that hold daily charts, with the platform each one stands for.
DAILY_TABLES = ((SPOTIFY_DAILY, "spotify"), (DEEZER_DAILY, "deezer"))


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def schema_columns(schema: str) -> list[str]:
    """Column names of a DDL schema string, in order."""
    return [field.strip().split(" ", 1)[0] for field in schema.split(",")]


def read_stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A partitioned table written by these jobs, columns in ``schema`` order.

    Spark lists partition columns after the data columns when it reads a
    partitioned folder; the select puts them back in the stored order.
    """
    return spark.read.schema(schema).parquet(path).select(*schema_columns(schema))


def read_if_written(spark: SparkSession, schema: str, path: str) -> DataFrame | None:
    """The table at ``path`` (see :func:`read_stored`), or ``None`` when nothing is written there yet."""
    try:
        return read_stored(spark, path, schema)
    except AnalysisException:
        return None


def daily_charts(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """Spotify and Deezer chart rows as one DataFrame with a ``platform`` column.

    Only ``columns`` are read from each table; they are combined by name.
    """
    parts = [
        read_table(spark, tables_dir, name).select(F.lit(platform).alias("platform"), *columns)
        for name, platform in DAILY_TABLES
    ]
    return parts[0].unionByName(parts[1])

