"""Partitioned writes: appends, per-file replacement, the write-once raw zone."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from chartlake.operators.writes import append_partitioned, replace_partitions
from chartlake.plans.inbox import DAILY_PARTITIONS, inbox_files, redelivered_spotify_rows, upsert_files
from chartlake.tables import SPOTIFY_COLUMNS, SPOTIFY_SCHEMA, read_stored

DAY = dt.date(2024, 1, 5)


def _table(spark, path):
    return Counter(tuple(r) for r in read_stored(spark, path, SPOTIFY_SCHEMA).collect())


def test_replace_touches_only_the_files_written(spark, tmp_path):
    # Made-up rows: two feeds' files on one day, and a second day.
    rows = [
        (1, "A", "T1", "L", DAY, "es", "spotify-regional-es-daily-2024-01-05.csv"),
        (1, "B", "T2", "L", DAY, "es", "spotify-top50-es-2024-01-05.csv"),
        (2, "C", "T3", "L", DAY + dt.timedelta(days=1), "es", "spotify-regional-es-daily-2024-01-06.csv"),
    ]
    path = str(tmp_path / "spotify")
    append_partitioned(spark.createDataFrame(rows, SPOTIFY_SCHEMA), path, DAILY_PARTITIONS)
    fixed = [(1, "A2", "T1", "L", DAY, "es", "spotify-regional-es-daily-2024-01-05.csv")]
    for _ in range(2):
        replace_partitions(spark.createDataFrame(fixed, SPOTIFY_SCHEMA), path, DAILY_PARTITIONS)
        assert _table(spark, path) == Counter([fixed[0], rows[1], rows[2]])


def test_append_keeps_earlier_rows(spark, tmp_path):
    rows = [(1, "A", "T", "L", DAY, "es", "f-2024-01-05.csv")]
    path = str(tmp_path / "spotify")
    append_partitioned(spark.createDataFrame(rows, SPOTIFY_SCHEMA), path, DAILY_PARTITIONS)
    append_partitioned(spark.createDataFrame(rows, SPOTIFY_SCHEMA), path, DAILY_PARTITIONS)
    assert _table(spark, path) == Counter({rows[0]: 2})


def test_upsert_of_redelivered_files_is_idempotent(spark, sf_medium, tmp_path):
    history = spark.read.parquet(f"{sf_medium}/spotify_daily.parquet").select(*SPOTIFY_COLUMNS)
    path = str(tmp_path / "spotify")
    append_partitioned(history, path, DAILY_PARTITIONS)
    rows = redelivered_spotify_rows(inbox_files(spark, sf_medium))
    upsert_files(rows, path)
    once = _table(spark, path)
    upsert_files(rows, path)
    assert _table(spark, path) == once
    replaced = {r.src_file for r in rows.select("src_file").distinct().collect()}
    kept = Counter(tuple(r) for r in history.collect() if r.src_file not in replaced)
    new = Counter(tuple(r) for r in rows.collect())
    assert once == kept + new
