"""What a chart file's name says: its layout, feed, market and date.

A chart file's period exists only in its name, e.g.
``spotify-regional-es-daily-2024-11-15.csv`` or ``youtube-top100-es-2024-12-26.csv``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A valid Y-M-D (one- or two-digit month and day) after a dash, ending the
# name or followed only by a dash-free dot-extension (".csv", ".csv.tmp").
FILE_DATE_PATTERN = r"-([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})(\.[^-]*)?$"

# Layout prefixes of chart file names, with the layout each one selects.
SPOTIFY_EXPORT = "spotify-regional-"
SPOTIFY_TOP50 = "spotify-top50-"
DEEZER_TOP100 = "deezer-top100-"
YOUTUBE_EXPORT = "youtube-charts-top-songs-"
YOUTUBE_TOP100 = "youtube-top100-"
LAYOUT_PREFIXES = (
    (SPOTIFY_EXPORT, "spotify_export"),
    (SPOTIFY_TOP50, "spotify_top50"),
    (DEEZER_TOP100, "deezer_top100"),
    (YOUTUBE_EXPORT, "youtube_chart"),
    (YOUTUBE_TOP100, "youtube_chart"),
)

# Feed keywords of the file-drop inbox, in the order they are tried; the
# first keyword contained in the name (case-sensitive) wins.
FEED_KEYWORDS = (("spotify", "spotify"), ("youtube", "youtube"))


def file_name_of(path: Column) -> Column:
    """The last segment of a file path, taken as written (no URL decoding)."""
    return F.regexp_extract(path, r"([^/]*)$", 1)


def date_from_filename(name: Column) -> Column:
    """The chart date a file name carries, or NULL (no date, or an impossible one)."""
    year = F.regexp_extract(name, FILE_DATE_PATTERN, 1)
    month = F.regexp_extract(name, FILE_DATE_PATTERN, 2)
    day = F.regexp_extract(name, FILE_DATE_PATTERN, 3)
    text = F.concat_ws("-", year, F.lpad(month, 2, "0"), F.lpad(day, 2, "0"))
    return F.when(year != "", F.try_to_date(text, "yyyy-MM-dd"))


def layout_of(name: Column) -> Column:
    """The CSV layout a file name selects by prefix, or NULL."""
    out = None
    for prefix, layout in LAYOUT_PREFIXES:
        cond = name.startswith(prefix)
        out = F.when(cond, F.lit(layout)) if out is None else out.when(cond, F.lit(layout))
    return out


def market_from_filename(name: Column) -> Column:
    """The dash-separated token after a known layout prefix, or NULL."""
    prefixes = "|".join(prefix for prefix, _ in LAYOUT_PREFIXES)
    token = F.regexp_extract(name, f"^(?:{prefixes})([^-]*)", 1)
    return F.when(layout_of(name).isNotNull(), token)


def feed_route(name: Column) -> Column:
    """The inbox feed of a file name: first keyword contained in it, else NULL."""
    out = None
    for keyword, feed in FEED_KEYWORDS:
        cond = name.contains(keyword)
        out = F.when(cond, F.lit(feed)) if out is None else out.when(cond, F.lit(feed))
    return out
