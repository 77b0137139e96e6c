"""Chart analytics and weekly views against their DuckDB statements."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from oracle import assert_same_rows
from pyspark.sql import functions as F

from chartlake.plans import charts, trends, weekly


def test_credits_split_only_on_comma_space(spark):
    # Made-up chart rows covering NULL, empty, '&' inside a name and 'A,B'.
    rows = [
        ("spotify", "es", dt.date(2024, 1, 5), "Sol & Mar, Niña 2"),
        ("spotify", "es", dt.date(2024, 1, 5), "A,B"),
        ("spotify", "es", dt.date(2024, 1, 5), ""),
        ("spotify", "es", dt.date(2024, 1, 5), None),
        ("spotify", "es", dt.date(2024, 1, 5), "Niña 2, Niña 2"),
    ]
    df = spark.createDataFrame(rows, "platform string, market string, date date, artist_names string")
    got = {(r.artist, r.artist_count) for r in charts.count_artists(df).collect()}
    assert got == {("Sol & Mar", 1), ("Niña 2", 3), ("A,B", 1), ("", 1)}
    sizes = {(r.number_of_artists, r["count"]) for r in charts.credit_size_histogram(df).collect()}
    assert sizes == {(2, 2), (1, 2)}


def test_top_artists_tie_cut_is_by_name(spark):
    # Made-up chart: 25 acts with one entry each; the cut keeps the 20 smallest names.
    rows = [("spotify", "es", dt.date(2024, 1, 5), f"Act {i:02d}") for i in range(25)]
    df = spark.createDataFrame(rows, "platform string, market string, date date, artist_names string")
    top = charts.rank_top_artists(charts.count_artists(df)).orderBy("position").collect()
    assert [r.artist for r in top] == [f"Act {i:02d}" for i in range(20)]
    assert [r.position for r in top] == list(range(1, 21))


def test_weekly_mean_rounds_half_up_and_merges_shared_titles(spark):
    # Invented for this test: two songs share a title on four days, one of them charting on two more.
    start = dt.date(2024, 5, 3)
    rows = [("zz", start + dt.timedelta(days=i), "Paper Lantern", "Act One", 10 + i) for i in range(6)]
    rows += [("zz", start + dt.timedelta(days=i), "Paper Lantern", "Act Two", 40) for i in range(4)]
    rows += [("zz", start, "Half", "Act Three", 2), ("zz", start + dt.timedelta(days=1), "Half", "Act Three", 3)]
    df = spark.createDataFrame(rows, "market string, date date, track_name string, artist_names string, rank int")
    # (10 + ... + 15 + 4 * 40) / 10 = 23.5; (2 + 3) / 2 = 2.5
    merged = {r.track_name: r.rank for r in weekly.weekly_mean_rank(df).collect()}
    assert merged == {"Paper Lantern": 24.0, "Half": 3.0}
    split = {r.artist_names: r.rank for r in weekly.weekly_mean_rank(df, ("track_name", "artist_names")).collect()}
    assert split == {"Act One": 13.0, "Act Two": 40.0, "Act Three": 3.0}


def test_filter_track_is_exact_and_quote_safe(spark):
    # Made-up titles: a double quote, a decomposed accent and a trailing blank.
    titles = ['Say "Hi"', "Café", "Café", "Café ", None]
    df = spark.createDataFrame([(t, i) for i, t in enumerate(titles)], "track_name string, rank int")
    assert [r.rank for r in charts.filter_track(df, 'Say "Hi"').collect()] == [0]
    assert [r.rank for r in charts.filter_track(df, "Café").collect()] == [2]


def test_filter_period_prunes_on_end_date(spark, sf_small, tmp_path):
    youtube = spark.read.parquet(f"{sf_small}/youtube_weekly.parquet")
    target = str(tmp_path / "youtube")
    youtube.write.partitionBy("end_date").parquet(target)
    stored = spark.read.parquet(target)
    start = stored.agg(F.max("start_date")).first()[0]
    plan = charts.filter_period(stored, start)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(end_date" in plan


TREND_CASES = [(trends.chart_runs, trends.CHART_RUNS_SQL), (trends.new_entries, trends.NEW_ENTRIES_SQL)]


@pytest.mark.parametrize("job,sql", TREND_CASES, ids=[c[0].__name__ for c in TREND_CASES])
def test_trends_match_duckdb(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), sql, odd_dir)


def test_label_share_trend_shares_add_up(spark, sf_small):
    df = trends.label_share_trend(spark, sf_small)
    sums = df.groupBy("platform", "market", "week_start").agg(F.sum("share").alias("s")).collect()
    assert sums and all(abs(r.s - 1.0) < 1e-9 for r in sums)
    labelled = spark.read.parquet(f"{sf_small}/spotify_daily.parquet").where("source IS NOT NULL").count()
    assert df.where("platform = 'spotify'").agg(F.sum("entries")).first()[0] == labelled


def test_chart_calendar_every_weekday_and_year_end(spark):
    from chartlake.functions import chart_week_end, chart_week_start, last_thursday_before

    days = [dt.date(2024, 12, 20) + dt.timedelta(days=i) for i in range(21)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    got = df.select("d", chart_week_start(F.col("d")).alias("s"), chart_week_end(F.col("d")).alias("e"),
                    last_thursday_before(F.col("d")).alias("t")).collect()
    for r in got:
        assert r.s.weekday() == 4 and 0 <= (r.d - r.s).days <= 6
        assert r.e.weekday() == 3 and 0 <= (r.e - r.d).days <= 6
        assert r.t.weekday() == 3 and 1 <= (r.d - r.t).days <= 7


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_song_history_pick_falls_back_when_no_title_is_shared(spark, request, folder):
    tables = request.getfixturevalue(folder)
    assert_same_rows(charts.track_evolution_by_artist_job(spark, tables), charts.TRACK_EVOLUTION_BY_ARTIST_SQL, tables)


def test_results_ignore_input_order_and_partitioning(spark, sf_small):
    from chartlake.tables import daily_charts

    charts_df = daily_charts(spark, sf_small, "market", "date", "artist_names", "rank", "track_name")
    shuffled = charts_df.repartition(7).orderBy(F.rand(3))
    def rows(df):
        return Counter(map(tuple, df.collect()))

    for op in (charts.count_artists, charts.credit_size_histogram):
        assert rows(op(charts_df)) == rows(op(shuffled))
    spotify = charts_df.where("platform = 'spotify'")
    assert rows(weekly.weekly_mean_rank(spotify)) == rows(weekly.weekly_mean_rank(spotify.repartition(5).orderBy(F.rand(1))))
