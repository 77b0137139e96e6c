"""YouTube chart-entry fields derived from the API response."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Watch page of a YouTube video id.
WATCH_URL_PREFIX = "https://www.youtube.com/watch?v="
# Text written when the API gives no week-over-week change.
NO_GROWTH = "0%"
# Previous position written for a new entry.
NEW_ENTRY_PREVIOUS_RANK = -1


def format_growth(ratio: Column) -> Column:
    """Week-over-week change ratio -> percent text with one decimal (``-5.0%``).

    ``ratio * 100`` is rounded to one decimal by its exact binary value, halves
    to even, which is how ``format_number`` (Java ``DecimalFormat``) rounds;
    its grouping commas are removed. An absent ratio gives ``'0%'``.
    """
    percent = F.translate(F.format_number(ratio * F.lit(100.0), 1), ",", "")
    return F.when(ratio.isNull(), F.lit(NO_GROWTH)).otherwise(F.concat(percent, F.lit("%")))


def previous_rank_or_default(previous: Column) -> Column:
    """Previous chart position, or -1 for a new entry."""
    return F.coalesce(previous, F.lit(NEW_ENTRY_PREVIOUS_RANK))


def video_url(video_id: Column) -> Column:
    """Watch URL of a video id; NULL when the id is NULL."""
    return F.concat(F.lit(WATCH_URL_PREFIX), video_id)
