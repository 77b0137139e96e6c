"""Chart queries shuffle chart rows, not the pairs that they compare."""

from __future__ import annotations

import datetime as dt

import pytest

from chartlake.plans import charts, history, trends, weekly
from chartlake.sources.inbox import describe_files
from chartlake.tables import SPOTIFY_SCHEMA, YOUTUBE_SCHEMA

DAY = dt.date(2024, 1, 5)


@pytest.fixture(scope="module")
def tables_dir(spark, tmp_path_factory) -> str:
    root = str(tmp_path_factory.mktemp("charts"))
    charts = [("a", "One", "Kite"), ("a", "One", "Kite."), ("a", "Two", None), ("b", "One", "Kite"), ("b", "Six", "Rio"), ("c", None, "Rio")]
    rows = spark.createDataFrame(
        [(i, title, label, DAY, market) for i, (market, title, label) in enumerate(charts)],
        "rank int, track_name string, source string, date date, market string",
    )
    for name in ("spotify_daily", "deezer_daily"):
        rows.write.parquet(f"{root}/{name}.parquet")
    rows.selectExpr("'spotify' as platform", "*").write.parquet(f"{root}/daily_charts.parquet")
    return root


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_new_entries_move_titles_once(spark, tables_dir):
    found = trends.new_entries(spark, tables_dir)
    assert len([line for line in plan_of(found).splitlines() if "Exchange" in line and "track_name" in line]) == 1
    assert found.count() == 0


def test_clean_charts_move_rows_once(spark):
    # Made-up chart rows: the second feed repeats the first rank, without its label.
    rows = [("spotify", "es", DAY, 1, "One", "A", label, f"{feed}-es-daily-2024-01-05.csv")
            for feed, label in (("spotify-regional", "Kite"), ("spotify-regional", None), ("spotify-top50", "Rio"))]
    charts = spark.createDataFrame(
        rows, "platform string, market string, end_date date, rank int, track_name string, artist_names string, source string, src_file string"
    )
    found = history.clean_charts(charts)
    assert plan_of(found).count("Exchange") == 1
    assert [r.source for r in found.collect()] == ["Kite"]


def test_redelivered_files_are_found_without_moving_the_chart(spark):
    # Made-up chart and inbox file; the file's new copy corrects the title.
    name = "spotify-regional-es-daily-2024-01-05.csv"
    stored = spark.createDataFrame([(1, "A", "One", "Kite", DAY, "es", n) for n in (name, "other.csv")], SPOTIFY_SCHEMA)
    listing = spark.createDataFrame(
        [(f"/in/{name}", dt.datetime(2024, 1, 6), 20, bytearray(b"header\n1,u,A,Two,Kite,1,1,1,1\n"))],
        "path string, modified_at timestamp, length long, content binary",
    )
    found = history.changes_by_redelivery(stored, describe_files(listing))
    assert "SortMergeJoin" not in plan_of(found)
    assert {(r.src_file, r.change, r.track_name) for r in found.collect()} == {(name, "added", "Two"), (name, "removed", "One")}


def test_repeats_are_looked_for_after_rows_of_a_file_meet(spark, tmp_path):
    rows = [(1, "A", "One", None, DAY, "es", "es.csv")] * 2 + [(1, "A", "One", None, DAY, "es", "es-again.csv")]
    spark.createDataFrame(rows, SPOTIFY_SCHEMA).write.parquet(f"{tmp_path}/spotify_daily.parquet")
    found = charts.dedupe_reloaded_rows(spark, str(tmp_path))
    # Plans are printed from the result down to the scan.
    plan = plan_of(found)
    assert plan.count("Exchange") == 1 and "HashAggregate" not in plan[plan.index("Exchange"):]
    assert sorted(r.src_file for r in found.collect()) == ["es-again.csv", "es.csv"]


def test_daily_titles_move_once_into_their_youtube_weeks(spark):
    # Market "a" has weeks from a Friday and from a Monday, which overlap; "b" has no week.
    friday, monday = DAY, DAY + dt.timedelta(days=3)
    daily = [("a", DAY + dt.timedelta(days=i), "One", i) for i in range(-1, 11)] + [("b", DAY, "One", 1), ("a", DAY, None, None)]
    spotify = spark.createDataFrame(daily, "market string, date date, track_name string, rank int")
    weeks = spark.createDataFrame([("a", friday), ("a", monday)], "market string, week_start date")
    found = weekly.spotify_week_means(spotify, weeks)
    assert len([line for line in plan_of(found).splitlines() if "Exchange" in line and "track_name" in line]) == 1
    assert {tuple(r) for r in found.collect()} == {("a", friday, "One", 3.0), ("a", monday, "One", 6.0), ("a", friday, None, None)}
