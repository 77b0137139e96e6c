"""Saved API responses (``chart_payloads``): JSON text to chart rows.

Each feed's response is parsed with ``from_json`` against a fixed schema
that names only the fields the charts use, so extra fields are ignored and
a body that is not valid JSON parses to NULL and yields no rows. Lists are
exploded with their positions. A payload saved twice (same ``payload_id``)
is used once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlake.functions import (
    ampersand_credits,
    comma_credits,
    format_growth,
    last_thursday_before,
    previous_rank_or_default,
    video_url,
)

_ARTISTS = "ARRAY<STRUCT<name: STRING>>"

SPOTIFY_PAYLOAD = (
    "items ARRAY<STRUCT<track: STRUCT<name: STRING, uri: STRING, album: STRUCT<id: STRING>, "
    f"artists: {_ARTISTS}>>>"
)
DEEZER_PAYLOAD = (
    "tracks ARRAY<STRUCT<title: STRING, link: STRING, duration: INT, explicit_lyrics: BOOLEAN, "
    f"album: STRUCT<title: STRING, label: STRING>, contributors: {_ARTISTS}>>"
)
# viewCount is text in the response; reading it as a string keeps quoted and
# unquoted numbers, and it is cast afterwards.
_TRACK_VIEW = (
    f"STRUCT<name: STRING, viewCount: STRING, encryptedVideoId: STRING, artists: {_ARTISTS}, "
    "chartEntryMetadata: STRUCT<currentPosition: INT, previousPosition: INT, periodsOnChart: INT, "
    "percentViewsChange: DOUBLE>>"
)
YOUTUBE_PAYLOAD = (
    "contents STRUCT<sectionListRenderer: STRUCT<contents: ARRAY<STRUCT<musicAnalyticsSectionRenderer: "
    "STRUCT<content: STRUCT<trackTypes: ARRAY<STRUCT<trackViews: ARRAY<" + _TRACK_VIEW + ">>>>>>>>>"
)
JSON_OPTIONS = {"mode": "PERMISSIVE", "allowSingleQuotes": "false"}


def parsed_body(body: Column, schema: str) -> Column:
    """The fields of ``schema`` in a JSON text; NULL when it is broken or other text follows it.

    Spark stops reading after the first JSON value. Inside an array it has to read on.
    """
    values = F.from_json(F.concat(F.lit("["), body, F.lit("]")), f"ARRAY<STRUCT<{schema}>>", JSON_OPTIONS)
    return F.when(F.size(values) == 1, F.get(values, 0))


def distinct_payloads(payloads: DataFrame, feed: str) -> DataFrame:
    """One row per ``payload_id`` of ``feed`` (repeated saves are identical copies)."""
    return payloads.where(F.col("feed") == F.lit(feed)).dropDuplicates(["payload_id"])


def chart_date(fetched_at: Column) -> Column:
    """The day a daily chart was fetched for."""
    return F.to_date(fetched_at)


def youtube_track_views(body: Column) -> Column:
    """The first section's first track list of a YouTube response, or NULL.

    ``get`` returns NULL for an empty list instead of failing.
    """
    parsed = parsed_body(body, YOUTUBE_PAYLOAD)
    section = F.get(parsed["contents"]["sectionListRenderer"]["contents"], 0)
    track_type = F.get(section["musicAnalyticsSectionRenderer"]["content"]["trackTypes"], 0)
    return track_type["trackViews"]


def spotify_items(payloads: DataFrame) -> DataFrame:
    """Every item of every Spotify playlist response: ``payload_id, market, fetched_at, rank, track``.

    ``rank`` is the 1-based position in ``items``, NULL items counted.
    """
    parsed = distinct_payloads(payloads, "spotify").select(
        "payload_id", "market", "fetched_at", parsed_body(F.col("body"), SPOTIFY_PAYLOAD)["items"].alias("items")
    )
    exploded = parsed.select("payload_id", "market", "fetched_at", F.posexplode("items").alias("pos", "item"))
    return exploded.select(
        "payload_id", "market", "fetched_at", (F.col("pos") + 1).cast("int").alias("rank"), F.col("item.track").alias("track")
    )


def deezer_tracks(payloads: DataFrame) -> DataFrame:
    """Every element of every Deezer playlist response: ``payload_id, market, fetched_at, rank, track``."""
    parsed = distinct_payloads(payloads, "deezer").select(
        "payload_id", "market", "fetched_at", parsed_body(F.col("body"), DEEZER_PAYLOAD)["tracks"].alias("tracks")
    )
    exploded = parsed.select("payload_id", "market", "fetched_at", F.posexplode("tracks").alias("pos", "track"))
    return exploded.select("payload_id", "market", "fetched_at", (F.col("pos") + 1).cast("int").alias("rank"), "track")


def youtube_views(payloads: DataFrame) -> DataFrame:
    """Every chart entry of every YouTube response: ``payload_id, market, fetched_at, pos, view``."""
    parsed = distinct_payloads(payloads, "youtube").select(
        "payload_id", "market", "fetched_at", youtube_track_views(F.col("body")).alias("views")
    )
    return parsed.select("payload_id", "market", "fetched_at", F.posexplode("views").alias("pos", "view"))


def flatten_spotify(payloads: DataFrame, album_labels: DataFrame) -> DataFrame:
    """Spotify playlist responses as ranked chart rows, each album's label looked up.

    The label table is unique on ``album_id``; a left join keeps tracks whose
    album is unknown (label NULL).
    """
    items = spotify_items(payloads).where(F.col("track").isNotNull())
    rows = items.select(
        "payload_id",
        "market",
        chart_date(F.col("fetched_at")).alias("chart_date"),
        "fetched_at",
        "rank",
        F.col("track.uri").alias("uri"),
        comma_credits(F.col("track.artists")).alias("artist_names"),
        F.col("track.name").alias("track_name"),
        F.col("track.album.id").alias("album_id"),
    )
    labels = album_labels.select("album_id", F.col("label").alias("source"))
    return rows.join(labels, "album_id", "left")


def flatten_deezer(payloads: DataFrame) -> DataFrame:
    """Deezer playlist responses as ranked chart rows in the Deezer file layout."""
    tracks = deezer_tracks(payloads).where(F.col("track").isNotNull())
    return tracks.select(
        "payload_id",
        "market",
        chart_date(F.col("fetched_at")).alias("chart_date"),
        "fetched_at",
        "rank",
        F.col("track.title").alias("track_name"),
        comma_credits(F.col("track.contributors")).alias("artist_names"),
        F.col("track.album.title").alias("album_name"),
        F.col("track.album.label").alias("source"),
        F.col("track.link").alias("uri"),
        F.col("track.duration").alias("duration"),
        F.col("track.explicit_lyrics").alias("explicit"),
    )


def flatten_youtube(payloads: DataFrame) -> DataFrame:
    """YouTube chart responses as weekly chart rows; rank is the stated position.

    The chart week ends on the latest Thursday strictly before the fetch day.
    """
    views = youtube_views(payloads)
    meta = F.col("view.chartEntryMetadata")
    return views.select(
        "payload_id",
        "market",
        last_thursday_before(F.to_date("fetched_at")).alias("end_date"),
        "fetched_at",
        meta["currentPosition"].alias("rank"),
        previous_rank_or_default(meta["previousPosition"]).alias("previous_rank"),
        F.col("view.name").alias("track_name"),
        ampersand_credits(F.col("view.artists")).alias("artist_names"),
        meta["periodsOnChart"].alias("weeks_on_chart"),
        F.col("view.viewCount").try_cast("bigint").alias("views"),
        format_growth(meta["percentViewsChange"]).alias("weekly_growth"),
        video_url(F.col("view.encryptedVideoId")).alias("youtube_url"),
    )
