"""Jobs over the whole stored history, and forecasts."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from oracle import assert_same_rows
from pyspark.sql import functions as F

from chartlake.plans import forecast, history
from chartlake.plans.inbox import inbox_files, redelivered_spotify_rows
from chartlake.sources.inbox import describe_files
from chartlake.tables import SPOTIFY_DAILY, SPOTIFY_SCHEMA, read_table
from chartlake.workspace import new_work_dir

CASES = [
    (history.clean_chart_history, history.CLEAN_CHART_HISTORY_SQL),
    (history.song_catalogue, history.SONG_CATALOGUE_SQL),
]


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, data_root, folder, job, sql):
    tables = f"{data_root}/{folder}"
    assert_same_rows(job(spark, tables), sql, tables)


def test_track_ids_need_one_known_id(spark):
    known = [("spotify", "Sol", "A", "u1"), ("spotify", "Sol", "A", "u1"), ("spotify", "Mar", "A", "u2"), ("spotify", "Mar", "A", "u3"),
             ("spotify", "Luz", "A", ""), ("deezer", "Luz", "A", "d1"), ("spotify", None, "A", "u4"), ("spotify", "sol", "A", "u5")]
    rows = [("spotify", "Sol", "A"), ("spotify", "Sol", "A"), ("spotify", "Mar", "A"), ("spotify", "Luz", "A"), ("deezer", "Luz", "A"),
            ("spotify", None, "A"), ("deezer", "Sol", "A")]
    found = history.with_track_ids(
        spark.createDataFrame(rows, "platform string, track_name string, artist_names string"),
        spark.createDataFrame(known, "platform string, track_name string, artist_names string, uri string"),
    )
    ids = ["u1", "u1", None, None, "d1", None, None]
    assert Counter(map(tuple, found.collect())) == Counter((*row, i) for row, i in zip(rows, ids))


def test_history_keeps_every_row_with_its_track_id(spark, odd_dir):
    found = history.restore_track_ids(spark, odd_dir)
    stored = read_table(spark, odd_dir, "spotify_daily").count() + read_table(spark, odd_dir, "deezer_daily").count()
    assert found.count() == stored and found.where("uri is not null").count() > 0


def test_changes_of_a_corrected_and_an_emptied_file(spark):
    day = dt.date(2024, 12, 20)
    names = [f"spotify-regional-{m}-daily-2024-12-20.csv" for m in ("es", "pt", "fr")]
    stored = [(1, "A", "Sol", None, day, "es", names[0]), (2, "B", "Mar", "L", day, "es", names[0]), (2, "B", "Mar", "L", day, "es", names[0]),
              (1, "A", "Sol", "L", day, "pt", names[1]), (1, "A", "Sol", "L", day, "fr", names[2])]
    header = "rank,uri,artist_names,track_name,source,peak_rank,previous_rank,days_on_chart,streams\n"
    drops = [(names[0], 1, header + "1,u,X,Y,Z,1,1,1,1\n"), (names[0], 2, header + "1,u,A,Sol,,1,1,1,1\n2,u,B,Mar!,L,1,1,1,1\n"),
             (names[1], 1, header), ("spotify-regional-it-daily-2024-12-20.csv", 1, header + "1,u,A,Sol,,1,1,1,1\n")]
    listing = spark.createDataFrame(
        [(f"/in/{n}", dt.datetime(2024, 12, 21, hour), len(text), bytearray(text.encode())) for n, hour, text in drops],
        "path string, modified_at timestamp, length long, content binary",
    )
    changes = history.changes_by_redelivery(spark.createDataFrame(stored, SPOTIFY_SCHEMA), describe_files(listing))
    assert sorted(map(tuple, changes.collect())) == [
        (names[0], "added", 2, "B", "Mar!", "L", 1), (names[0], "removed", 2, "B", "Mar", "L", 2), (names[1], "removed", 1, "A", "Sol", "L", 1),
    ]


def test_changes_turn_stored_rows_into_the_new_copies(spark, odd_dir):
    fields = ["src_file", "rank", "artist_names", "track_name", "source"]
    stored = read_table(spark, odd_dir, SPOTIFY_DAILY)
    changes = history.redelivery_changes(spark, odd_dir).collect()
    after = Counter(tuple(r) for r in redelivered_spotify_rows(inbox_files(spark, odd_dir)).select(*fields).collect())
    rows = Counter(tuple(r) for r in stored.select(*fields).collect())
    files = {name for name, *_ in after} & {name for name, *_ in rows} | {r.src_file for r in changes}
    for r in changes:
        rows[tuple(r[f] for f in fields)] += r.copies if r.change == "added" else -r.copies
    assert +Counter({k: n for k, n in rows.items() if k[0] in files}) == Counter({k: n for k, n in after.items() if k[0] in files})


def test_forecast_beats_repeating_the_past_week(spark, sf_medium):
    report = new_work_dir(spark, "errors")
    found = forecast.forecast_streams(spark, sf_medium, report)
    assert found.where("forecast is null or forecast < 0").count() == 0
    assert found.select("market", "uri").distinct().count() == found.count() > 0
    errors = spark.read.parquet(report).collect()
    assert errors and all(r.error < 0.9 * r.repeat_error for r in errors)


def test_forecast_follows_a_steady_trend_and_ignores_later_days(spark):
    cut = dt.date(2024, 12, 1)
    rows = [("es", "falls", cut + dt.timedelta(days=d), int(10_000 * 0.95**d)) for d in range(-27, 1)]
    rows += [("es", "gone", cut - dt.timedelta(days=8), 5), ("es", "still", cut, 0), (None, "once", cut, 700)]
    streams = spark.createDataFrame(rows, "market string, uri string, date date, streams long")
    later = streams.select("market", "uri", F.lit(cut + dt.timedelta(days=1)).alias("date"), F.lit(10**9).alias("streams"))
    found = {r.uri: r.forecast for r in forecast.forecast_week(streams, cut).collect()}
    assert found == {r.uri: r.forecast for r in forecast.forecast_week(streams.unionByName(later.distinct()), cut).collect()}
    assert found.keys() == {"falls", "still", "once"}
    assert found["falls"] == pytest.approx(10_000 * 0.95**4, rel=0.05) and found["still"] == 0 and found["once"] == pytest.approx(700)
