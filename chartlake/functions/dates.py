"""Chart calendar.

Daily charts are dated by day. A YouTube chart week runs Friday to Thursday
and is named by its Thursday. The scheduled YouTube fetch on a run date
loads the latest week that has ended strictly before that date.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WEEK_DAYS = 7


def chart_week_start(day: Column) -> Column:
    """The latest Friday on or before ``day`` (a Friday maps to itself)."""
    return F.next_day(F.date_sub(day, WEEK_DAYS), "Fri")


def chart_week_end(day: Column) -> Column:
    """The first Thursday on or after ``day`` (a Thursday maps to itself)."""
    return F.next_day(F.date_sub(day, 1), "Thu")


def last_thursday_before(day: Column) -> Column:
    """The latest Thursday strictly before ``day``: a Thursday maps seven days back."""
    return F.next_day(F.date_sub(day, WEEK_DAYS + 1), "Thu")


def week_start_from_end(end: Column) -> Column:
    """First day of the seven-day week that ends on ``end``."""
    return F.date_sub(end, WEEK_DAYS - 1)


def week_end_from_start(start: Column) -> Column:
    """Last day of the seven-day week that starts on ``start``."""
    return F.date_add(start, WEEK_DAYS - 1)
