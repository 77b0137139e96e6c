"""Free SQL over the chart tables, with bound parameters.

The three chart tables are registered as temporary views under their own
names and the user's query runs through ``spark.sql`` with named
parameters (``:market``), so values are bound, never pasted into the text.
The result is a lazy DataFrame; nothing is collected.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake.tables import DEEZER_DAILY, SPOTIFY_DAILY, YOUTUBE_WEEKLY, read_table

CHART_VIEWS = (SPOTIFY_DAILY, DEEZER_DAILY, YOUTUBE_WEEKLY)

# Example report: chart entries per platform and period in one market.
ENTRIES_PER_PERIOD = """
SELECT platform, chart_date, count(*) AS entries, count(DISTINCT track_name) AS titles
FROM (
  SELECT 'spotify' AS platform, market, date AS chart_date, track_name FROM spotify_daily
  UNION ALL SELECT 'deezer', market, date, track_name FROM deezer_daily
  UNION ALL SELECT 'youtube', market, start_date, track_name FROM youtube_weekly
)
WHERE market = :market
GROUP BY platform, chart_date
"""


def register_chart_views(spark: SparkSession, tables_dir: str) -> None:
    """Expose the chart tables to SQL under their own names."""
    for name in CHART_VIEWS:
        read_table(spark, tables_dir, name).createOrReplaceTempView(name)


def run_sql(spark: SparkSession, tables_dir: str, query: str, args: Mapping[str, Any] | None = None) -> DataFrame:
    """Run ``query`` over the chart tables with named parameters ``args``."""
    register_chart_views(spark, tables_dir)
    return spark.sql(query, args=dict(args or {}))


def run_sql_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The example report for the market with most Spotify rows."""
    spotify = read_table(spark, tables_dir, SPOTIFY_DAILY)
    market = spotify.groupBy("market").count().orderBy(F.desc("count"), "market").first()["market"]
    return run_sql(spark, tables_dir, ENTRIES_PER_PERIOD, {"market": market})
