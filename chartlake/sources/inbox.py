"""Chart files in the inbox: listing, naming rules and typed CSV parsing.

An inbox listing has one row per file seen: ``path, modified_at, length,
content`` -- the shape of Spark's ``binaryFile`` source (see
:func:`listing_from_binary_files`). A chart file is small (a few hundred
records), so one row carries one whole file and every file is parsed by
the task that holds it: no shuffle, no Python.

Parsing follows RFC 4180 with the layout matched by position:

* the file is decoded as UTF-8 and a leading byte-order mark dropped;
* records are split on CR LF, LF or CR outside double quotes, so a quoted
  line break stays inside its field; blank lines are skipped;
* the first record is the header and is skipped whatever it says;
* fields are parsed by ``from_csv`` with the layout's schema: a doubled
  quote is one quote character, an unquoted empty field is NULL, a quoted
  empty field stays ``''``, an unparsable number is NULL, missing fields
  are NULL and extra fields are dropped.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake.functions import date_from_filename, feed_route, file_name_of, layout_of, market_from_filename

# Record splitter: fields between commas, ended by CR LF, LF, CR or the end of
# the text. Only a quote at the start of a field opens a quoted section, which
# may hold line breaks and doubled quotes (an unterminated one runs to the end
# of the file); any other quote is a character like others.
# Possessive quantifiers keep the match linear, without backtracking.
_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"?+)?+[^,\r\n]*+'
RECORD_PATTERN = rf"({_FIELD}(?:,{_FIELD})*+)(?:\r\n|\n|\r|$)"
BYTE_ORDER_MARK = "\ufeff"

# A value that cannot occur in a chart file, used as the CSV null marker so
# that only unquoted empty fields become NULL while quoted empty ones stay ''.
_NO_NULL_MARKER = "\u0000"
CSV_OPTIONS = {"escape": '"', "quote": '"', "nullValue": _NO_NULL_MARKER, "mode": "PERMISSIVE"}

# Chart file layouts, fields in file order.
LAYOUT_SCHEMAS = {
    "spotify_export": (
        "rank INT, uri STRING, artist_names STRING, track_name STRING, source STRING, "
        "peak_rank INT, previous_rank INT, days_on_chart INT, streams BIGINT"
    ),
    "spotify_top50": "rank INT, uri STRING, artist_names STRING, track_name STRING, source STRING",
    "deezer_top100": (
        "rank INT, track_name STRING, artist_names STRING, album_name STRING, source STRING, "
        "uri STRING, duration INT, explicit BOOLEAN"
    ),
    "youtube_chart": (
        "rank INT, previous_rank INT, track_name STRING, artist_names STRING, weeks_on_chart INT, "
        "views BIGINT, weekly_growth STRING, youtube_url STRING"
    ),
}

def layout_fields(layout: str) -> list[tuple[str, str]]:
    """``[(name, type), ...]`` of a layout, in file order."""
    return [tuple(part.strip().split(" ", 1)) for part in LAYOUT_SCHEMAS[layout].split(",")]


def listing_from_binary_files(files: DataFrame) -> DataFrame:
    """Adapt ``spark.read.format("binaryFile")`` output to an inbox listing."""
    return files.select("path", F.col("modificationTime").alias("modified_at"), "length", "content")


def due_files_pattern(run_date: dt.date) -> str:
    """File names of the charts due on ``run_date``, as a path pattern.

    Daily charts are due on their day, YouTube's week on the days after the
    Thursday that ends it.
    """
    thursday = run_date - dt.timedelta(days=(run_date.weekday() - 3) % 7 or 7)

    def dated(prefix: str, day: dt.date) -> list[str]:
        months, days = {f"{day.month}", f"{day.month:02}"}, {f"{day.day}", f"{day.day:02}"}
        return sorted(f"{prefix}*-{day.year}-{m}-{d}{rest}" for m in months for d in days for rest in ("", ".*"))

    return "{" + ",".join(dated("spotify", run_date) + dated("deezer", run_date) + dated("youtube", thursday)) + "}"


def read_inbox(spark: SparkSession, inbox_dir: str, run_date: dt.date | None = None) -> DataFrame:
    """List and read every file of an inbox folder; with ``run_date`` only those due then are opened."""
    reader = spark.read.format("binaryFile")
    if run_date is not None:
        reader = reader.option("pathGlobFilter", due_files_pattern(run_date))
    return listing_from_binary_files(reader.load(inbox_dir))


def describe_files(listing: DataFrame) -> DataFrame:
    """Add what each file's name says: ``file_name, file_date, layout, market, feed``."""
    name = file_name_of(F.col("path"))
    return listing.withColumn("file_name", name).select(
        "*",
        date_from_filename(F.col("file_name")).alias("file_date"),
        layout_of(F.col("file_name")).alias("layout"),
        market_from_filename(F.col("file_name")).alias("market"),
        feed_route(F.col("file_name")).alias("feed"),
    )


def csv_records(content: Column) -> Column:
    """All non-blank CSV records of a file's bytes, header first, as strings."""
    text = F.regexp_replace(content.cast("string"), f"^{BYTE_ORDER_MARK}", "")
    records = F.regexp_extract_all(text, F.lit(RECORD_PATTERN), 1)
    return F.filter(records, lambda r: r != "")


def data_records(files: DataFrame, *keep: str) -> DataFrame:
    """One row per data record (header skipped): ``keep..., record_no, record``.

    ``record_no`` counts data records from 1 within the file.
    """
    exploded = files.select(*keep, F.posexplode(csv_records(F.col("content"))).alias("record_no", "record"))
    return exploded.where(F.col("record_no") >= 1)


def parse_record(record: Column, layout: str) -> Column:
    """The typed fields of one record of ``layout``, as a struct."""
    return F.from_csv(record, LAYOUT_SCHEMAS[layout], CSV_OPTIONS)


def record_count(content: Column) -> Column:
    """Number of data records in a file (header and blank lines not counted)."""
    return F.greatest(F.size(csv_records(content)) - 1, F.lit(0)).cast("bigint")


def parsed_rows(files: DataFrame, layout: str, *keep: str) -> DataFrame:
    """Typed rows of every file in ``files`` read with ``layout``: ``keep...`` + the layout's fields."""
    records = data_records(files, *keep)
    fields = [name for name, _ in layout_fields(layout)]
    parsed = records.select(*keep, "record_no", parse_record(F.col("record"), layout).alias("row"))
    return parsed.select(*keep, "record_no", *[F.col(f"row.{f}").alias(f) for f in fields])


def earliest_copies(files: DataFrame, key: str = "file_name") -> DataFrame:
    """One copy per file name: the first to arrive (ties: smallest content).

    ``min`` over a struct aggregates partially on the map side, so each map
    task ships at most one copy per name.
    """
    return _pick_copy(files, key, latest=False)


def latest_copies(files: DataFrame, key: str = "file_name") -> DataFrame:
    """One copy per file name: the last to arrive (ties: largest content)."""
    return _pick_copy(files, key, latest=True)


def _pick_copy(files: DataFrame, key: str, latest: bool) -> DataFrame:
    others = [c for c in files.columns if c not in (key, "modified_at", "content")]
    packed = F.struct("modified_at", "content", *others)
    pick = F.max(packed) if latest else F.min(packed)
    chosen = files.groupBy(key).agg(pick.alias("copy"))
    return chosen.select(key, *[F.col(f"copy.{c}").alias(c) for c in ("modified_at", "content", *others)])


def loaded_names(history: DataFrame) -> DataFrame:
    """Distinct ``src_file`` names of a chart table (a small, partition-level column)."""
    return history.select(F.col("src_file").alias("file_name")).distinct()
