"""Forecasts of the streams that charting tracks will have.

A track's streams mostly fade or grow by a steady factor a day. That factor is
fitted to each market and track by least squares on the logarithm of its daily
streams, and pulled towards the factor of the whole market where the track has
few days. All sums are plain aggregates, so a track costs one row after the
map side.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake.tables import ALL_DAILY_CHARTS, read_table
from chartlake.workspace import new_work_dir

WEEK = 7
# Days that the trend is learned from, whole weeks so that weekdays weigh alike.
LEARNED_DAYS = 28
# How strongly a track's trend is pulled to its market's, in squared days.
MARKET_PULL = 300.0
TRACK = ["market", "uri"]


def daily_streams(charts: DataFrame) -> DataFrame:
    """``market, uri, date, streams`` of Spotify tracks; the largest value where a day has several."""
    known = charts.where("platform = 'spotify' and uri is not null and streams is not null")
    return known.groupBy(*TRACK, "date").agg(F.max("streams").alias("streams"))


def _slope() -> tuple[Column, Column]:
    """Co-variation of log streams and day, and variation of the day, from sums over a track's days."""
    n, day, level, both, square = (F.col(c) for c in ("n", "day", "level", "both", "square"))
    return both - day * level / n, square - day * day / n


def forecast_week(streams: DataFrame, cut: dt.date) -> DataFrame:
    """``market, uri, forecast``: expected mean daily streams in the week after ``cut``.

    For every track with streams in the week up to ``cut``; days after it are
    never read. ``streams``: see :func:`daily_streams`.
    """
    day = F.date_diff("date", F.lit(cut))
    level = F.log1p(F.greatest("streams", F.lit(0)))
    sums = (
        streams.where((F.col("date") <= F.lit(cut)) & (day > -LEARNED_DAYS))
        .select(*TRACK, day.cast("double").alias("day"), level.alias("level"))
        .groupBy(*TRACK).agg(
            F.count("*").alias("n"), F.sum("day").alias("day"), F.sum("level").alias("level"),
            F.sum(F.col("day") * F.col("level")).alias("both"), F.sum(F.col("day") * F.col("day")).alias("square"),
            F.max("day").alias("last_day"),
        )
    )
    together, spread = _slope()
    tracks = sums.where(F.col("last_day") > -WEEK).withColumns({"together": together, "spread": spread})
    markets = sums.groupBy("market").agg((F.sum(together) / F.nullif(F.sum(spread), F.lit(0.0))).alias("usual"))
    usual = F.coalesce("usual", F.lit(0.0))
    slope = (F.col("together") + MARKET_PULL * usual) / (F.col("spread") + MARKET_PULL)
    # The middle of the coming week is half a week and half a day after the cut.
    ahead = (WEEK + 1) / 2 - F.col("day") / F.col("n")
    forecast = F.greatest(F.expm1(F.col("level") / F.col("n") + slope * ahead), F.lit(0.0))
    return tracks.join(markets, "market", "left").select(*TRACK, forecast.alias("forecast"))


def forecast_errors(streams: DataFrame, forecasts: DataFrame, cut: dt.date) -> DataFrame:
    """Median errors per market in the week after ``cut``: ``market, tracks, error, repeat_error``.

    ``repeat_error`` is that of taking each track's mean of the week up to
    ``cut`` again. Tracks without streams in the week after it are not scored.
    """
    day = F.date_diff("date", F.lit(cut))
    weeks = streams.where(day.between(1 - WEEK, WEEK)).groupBy(*TRACK).agg(
        F.avg(F.when(day <= 0, F.col("streams"))).alias("past"), F.avg(F.when(day > 0, F.col("streams"))).alias("actual")
    )
    error = lambda guess: F.percentile_approx(F.abs(F.col(guess) / F.col("actual") - 1), 0.5, 10_000)
    return (
        forecasts.join(weeks.where("actual > 0"), TRACK).groupBy("market")
        .agg(F.count("*").alias("tracks"), error("forecast").alias("error"), error("past").alias("repeat_error"))
    )


def forecast_streams(spark: SparkSession, tables_dir: str, report: str | None = None) -> DataFrame:
    """Forecast the latest week of the daily charts from the days before it.

    That week is held back, so the forecasts can be compared with it: the
    errors are written to the table at ``report`` (:func:`forecast_errors`).
    """
    streams = daily_streams(read_table(spark, tables_dir, ALL_DAILY_CHARTS))
    latest = streams.agg(F.max("date")).first()[0] or dt.date.min + dt.timedelta(days=LEARNED_DAYS)
    cut = latest - dt.timedelta(days=WEEK)
    forecasts = forecast_week(streams, cut)
    forecast_errors(streams, forecasts, cut).write.parquet(report or new_work_dir(spark, "forecast-errors"))
    return forecasts
