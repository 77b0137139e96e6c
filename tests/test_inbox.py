"""Inbox jobs against the plain-Python statement of the same rules."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import brute_inbox as B
import pytest
from pyspark.sql import functions as F

from chartlake.plans import inbox
from chartlake.tables import read_stored
from chartlake.sources.inbox import describe_files, parsed_rows, read_inbox


@pytest.fixture(scope="module")
def drops(spark, sf_medium):
    return [tuple(r) for r in spark.read.parquet(f"{sf_medium}/chart_drops.parquet").collect()]


@pytest.fixture(scope="module")
def history(spark, sf_medium):
    names = {}
    for feed, table in (("spotify", "spotify_daily"), ("youtube", "youtube_weekly"), ("deezer", "deezer_daily")):
        rows = spark.read.parquet(f"{sf_medium}/{table}.parquet").select("src_file").distinct().collect()
        names[feed] = {r.src_file for r in rows}
    return names


def _rows(df):
    return Counter(tuple(bytes(v) if isinstance(v, (bytes, bytearray)) else v for v in r) for r in df.collect())


@pytest.mark.parametrize(
    "job,layouts,schema_layout",
    [
        (inbox.scan_spotify_export, ("spotify_export",), "spotify_export"),
        (inbox.scan_spotify_api, ("spotify_top50",), "spotify_top50"),
        (inbox.scan_deezer, ("deezer_top100",), "deezer_top100"),
        (inbox.scan_youtube, ("youtube_chart",), "youtube_chart"),
    ],
)
def test_scans_parse_like_rfc4180(spark, sf_medium, drops, job, layouts, schema_layout):
    expected = Counter()
    for path, _, _, content in drops:
        name = B.file_name(path)
        if B.layout(name) in layouts:
            for rec in B.parse(bytes(content), schema_layout):
                expected[(*rec, name)] += 1
    assert _rows(job(spark, sf_medium)) == expected


def test_names_dates_and_routes(spark, sf_medium, drops):
    names = {B.file_name(p) for p, *_ in drops}
    dates = {(r.file_name, r.chart_date) for r in inbox.date_from_filename(spark, sf_medium).collect()}
    assert dates == {(n, B.file_date(n)) for n in names}
    routes = {(r.file_name, r.feed) for r in inbox.route_files(spark, sf_medium).collect()}
    assert routes == {(n, B.route(n)) for n in names}


def test_file_date_rule_examples(spark):
    names = ["a-2024-1-4.csv", "a-2024-11-16.csv.tmp", "a-2024-02-30.csv", "a-daily.csv", "a-2024-11-15 (1).csv", "2024-01-05.csv"]
    df = spark.createDataFrame([(f"file:/srv/inbox/{n}", dt.datetime(2024, 1, 1), 0, b"") for n in names],
                               "path string, modified_at timestamp_ntz, length bigint, content binary")
    got = {r.file_name: r.file_date for r in describe_files(df).collect()}
    assert got == {
        "a-2024-1-4.csv": dt.date(2024, 1, 4),
        "a-2024-11-16.csv.tmp": dt.date(2024, 11, 16),
        "a-2024-02-30.csv": None,
        "a-daily.csv": None,
        "a-2024-11-15 (1).csv": None,
        "2024-01-05.csv": None,
    }


def test_csv_edge_cases(spark):
    # Made-up file: BOM, CRLF, quoted line break, doubled quote with a comma,
    # a count above 2^31, a short row, an extra field, a non-numeric rank,
    # a quoted empty field, a blank line and no final newline.
    text = (
        "﻿rank,uri,artist_names,track_name,source,peak_rank,previous_rank,days_on_chart,streams\r\n"
        '1,"u1","Sol & Mar","Line\r\nBreak","Kite ""Audio"", LLC",1,-1,3,"3000000000"\r\n'
        "\r\n"
        "2,u2,A\r\n"
        "x,u3,B,T,L,1,2,3,4,extra\r\n"
        '4,"",,"",L,,,,'
    )
    df = spark.createDataFrame([("file:/x/spotify-regional-es-daily-2024-1-4.csv", dt.datetime(2024, 1, 5), len(text), text.encode())],
                               "path string, modified_at timestamp_ntz, length bigint, content binary")
    got = [tuple(r)[2:] for r in parsed_rows(describe_files(df), "spotify_export", "file_name").orderBy("record_no").collect()]
    assert got == [
        (1, "u1", "Sol & Mar", "Line\r\nBreak", 'Kite "Audio", LLC', 1, -1, 3, 3000000000),
        (2, "u2", "A", None, None, None, None, None, None),
        (None, "u3", "B", "T", "L", 1, 2, 3, 4),
        (4, "", None, "", "L", None, None, None, None),
    ]
    assert got == [tuple(x) for x in B.parse(text.encode(), "spotify_export")]


def _first_copies(drops):
    first = {}
    for path, at, length, content in drops:
        name = B.file_name(path)
        key = (at, bytes(content))
        if name not in first or key < first[name][0]:
            first[name] = (key, length)
    return first


def test_ingest_file_once_and_status(spark, sf_medium, drops, history):
    first = _first_copies(drops)
    copies = Counter(B.file_name(p) for p, *_ in drops)
    once = {(r.file_name): (r.copies, r.loaded_at) for r in inbox.ingest_file_once(spark, sf_medium).collect()}
    status = {r.file_name: (r.status, r.rows_loaded) for r in inbox.ingest_status(spark, sf_medium).collect()}
    for name, n in copies.items():
        feed, day = B.route(name), B.file_date(name)
        loads = feed is not None and day is not None and name not in history[feed]
        assert once[name] == (n, first[name][0][0] if loads else None), name
        if feed is None:
            want = ("unrouted", None)
        elif name in history[feed]:
            want = ("skipped", None)
        elif day is None:
            want = ("failed", None)
        else:
            want = ("processed", max(len(B.records(first[name][0][1])) - 1, 0))
        assert status[name] == want, name


@pytest.mark.parametrize("platform,job", [("spotify", inbox.load_spotify), ("deezer", inbox.load_deezer), ("youtube", inbox.load_youtube)])
def test_loads_take_first_copy_of_new_dated_names(spark, sf_medium, drops, history, platform, job):
    layouts = {"spotify": ("spotify_export", "spotify_top50"), "deezer": ("deezer_top100",), "youtube": ("youtube_chart",)}[platform]
    expected = Counter()
    for name, ((_, content), _) in _first_copies(drops).items():
        day = B.file_date(name)
        if B.layout(name) not in layouts or day is None or name in history[platform]:
            continue
        for rec in B.parse(content, "spotify_export" if platform == "spotify" else layouts[0]):
            if platform == "spotify":
                expected[(rec[0], rec[2], rec[3], rec[4], day, B.market(name), name)] += 1
            elif platform == "deezer":
                expected[(rec[0], rec[1], rec[2], rec[4], day, B.market(name), name)] += 1
            else:
                expected[(rec[0], rec[3], rec[2], day - dt.timedelta(days=6), day, B.market(name), name)] += 1
    assert _rows(job(spark, sf_medium)) == expected


def test_rerun_for_run_date_adds_nothing(spark, sf_medium, tmp_path):
    files = inbox.inbox_files(spark, sf_medium)
    run_date = dt.date(2024, 12, 26)
    targets = {p: str(tmp_path / p) for p in ("spotify", "deezer", "youtube")}
    empty = {p: spark.createDataFrame([], "src_file string") for p in targets}
    first = inbox.load_for_run_date(spark, files, run_date, empty, targets).count()
    tables = {p: read_stored(spark, targets[p], inbox.PLATFORM_LOADS[p][3]) for p in targets}
    second = inbox.load_for_run_date(spark, files, run_date, tables, targets).count()
    assert first > 0 and second == 0
    assert sum(t.count() for t in tables.values()) == first


def test_quarantine_reasons(spark, sf_medium, drops):
    expected = Counter()
    widths = {k: len(v) for k, v in B.TYPES.items()}
    for path, at, _, content in drops:
        name = B.file_name(path)
        lay = B.layout(name)
        if lay is None:
            continue
        for i, rec in enumerate(B.records(bytes(content))[1:], start=1):
            if len(rec) != widths[lay]:
                expected[(name, at, i, "field_count")] += 1
                continue
            bad = False
            for (text, _), kind in zip(rec, B.TYPES[lay]):
                if kind in ("int", "bigint") and text != "" and B.typed((text, True), kind) is None:
                    bad = True
                if kind == "bool" and text.lower() not in ("true", "false"):
                    bad = True
            if bad:
                expected[(name, at, i, "bad_value")] += 1
    assert _rows(inbox.quarantine_bad_rows(spark, sf_medium)) == expected


def test_archive_keeps_exact_bytes_once(spark, sf_medium, drops, history):
    got = {(r.feed, r.file_name): bytes(r.content) for r in inbox.archive_raw_files(spark, sf_medium).collect()}
    expected = {}
    for name, ((_, content), _) in _first_copies(drops).items():
        feed = B.route(name)
        if feed is not None and name not in history[feed]:
            expected[(feed, name)] = content
    assert got == expected


def test_stamp_period(spark, sf_medium, drops):
    expected = Counter()
    for path, _, _, content in drops:
        name = B.file_name(path)
        lay, day = B.layout(name), B.file_date(name)
        if lay is None or day is None:
            continue
        start = day - dt.timedelta(days=6) if lay == "youtube_chart" else day
        for rec in B.parse(bytes(content), lay):
            expected[(name, rec[0], start, day)] += 1
    assert _rows(inbox.stamp_period(spark, sf_medium)) == expected


@pytest.mark.parametrize(
    "job,sql",
    [
        (inbox.date_from_filename, inbox.DATE_FROM_FILENAME_SQL),
        (inbox.route_files, inbox.ROUTE_FILES_SQL),
        (inbox.ingest_file_once, inbox.INGEST_FILE_ONCE_SQL),
    ],
    ids=["date_from_filename", "route_files", "ingest_file_once"],
)
def test_name_rules_match_duckdb(spark, odd_dir, job, sql):
    from oracle import assert_same_rows

    assert_same_rows(job(spark, odd_dir), sql, odd_dir)


def test_load_with_file_log_reads_log_on_rerun(spark, sf_medium, tmp_path):
    files = inbox.inbox_files(spark, sf_medium)
    history = spark.read.parquet(f"{sf_medium}/deezer_daily.parquet")
    target, log = str(tmp_path / "deezer"), str(tmp_path / "deezer-log")
    first = inbox.load_platform(spark, files, "deezer", history, target, file_log=log).count()
    plain = inbox.load_deezer(spark, sf_medium).count()
    assert first == plain > 0
    empty_history = spark.createDataFrame([], "src_file string")
    assert inbox.load_platform(spark, files, "deezer", empty_history, target, file_log=log).count() == 0
    logged = {r.file_name for r in spark.read.parquet(log).collect()}
    assert {r.src_file for r in history.select("src_file").distinct().collect()} <= logged


def test_load_into_its_own_history_table(spark, sf_medium, tmp_path):
    # The usual deployment: the table loaded into is also the table of names already loaded.
    files = inbox.inbox_files(spark, sf_medium)
    target = str(tmp_path / "youtube")
    inbox.append_partitioned(spark.read.parquet(f"{sf_medium}/youtube_weekly.parquet"), target, inbox.WEEKLY_PARTITIONS)
    table = read_stored(spark, target, inbox.YOUTUBE_SCHEMA)
    first = inbox.load_platform(spark, files, "youtube", table, target).count()
    assert first == inbox.load_youtube(spark, sf_medium).count() > 0
    again = read_stored(spark, target, inbox.YOUTUBE_SCHEMA)
    assert inbox.load_platform(spark, files, "youtube", again, target).count() == 0


def test_stray_quote_keeps_the_records_after_it(spark):
    # Made-up text: a quote inside an unquoted field, then quoted fields with a line break and doubled quotes.
    from chartlake.sources.inbox import RECORD_PATTERN

    text = '1,7" mix,A\n2,"a\n""b"", c",B\r\n3,plain,C'
    df = spark.createDataFrame([(text,)], "t string")
    got = df.select(F.regexp_extract_all("t", F.lit(RECORD_PATTERN), F.lit(1))).first()[0]
    assert [r for r in got if r] == ['1,7" mix,A', '2,"a\n""b"", c",B', "3,plain,C"]


def _drops(spark):
    """An invented inbox: undated, repeated, loaded and unrouted files."""
    day = dt.datetime(2024, 1, 5)
    later = day + dt.timedelta(hours=1)
    names = [
        ("spotify-top50-es-2024-01-05.csv", day, b"b"), ("spotify-top50-es-2024-01-05.csv", day, b"a2"),
        ("spotify-top50-es-2024-01-05.csv", later, b"c"), ("spotify-top50-es.csv", day, b"x"),
        ("deezer-top100-es.csv", day, b"x"), ("deezer-top100-es-2024-01-05.csv", day, b"x"),
        ("youtube-top100-es-2024-01-04.csv", day, b"x"), ("notes.txt", day, b"x"), ("notes.txt", day, b"x"),
    ]
    rows = [(f"/in/{n}", t, len(c), bytearray(c)) for n, t, c in names]
    return inbox.describe_files(spark.createDataFrame(rows, "path string, modified_at timestamp_ntz, length long, content binary"))


def test_skipped_files_name_their_reason(spark):
    loaded = spark.createDataFrame([("youtube-top100-es-2024-01-04.csv",)], "src_file string")
    none = loaded.where("false")
    got = inbox.skipped_files(_drops(spark), {"spotify": none, "deezer": none, "youtube": loaded}).collect()
    assert {tuple(r) for r in got} == {
        ("spotify-top50-es-2024-01-05.csv", "spotify", "later_copy", 2),
        ("spotify-top50-es.csv", "spotify", "no_date", 1),
        ("deezer-top100-es.csv", "deezer", "no_date", 1),
        ("youtube-top100-es-2024-01-04.csv", "youtube", "already_loaded", 1),
        ("notes.txt", None, "unknown_layout", 2),
    }


def test_inbox_keeps_what_was_not_archived(spark):
    history = spark.createDataFrame([("youtube", "youtube-top100-es-2024-01-04.csv")], "feed string, file_name string")
    got = inbox.remaining_inbox(_drops(spark), history).collect()
    assert sorted((r.file_name, r.length, r.reason) for r in got) == [
        ("deezer-top100-es-2024-01-05.csv", 1, "unrouted"), ("deezer-top100-es.csv", 1, "unrouted"),
        ("notes.txt", 1, "unrouted"),
        ("spotify-top50-es-2024-01-05.csv", 1, "name_taken"), ("spotify-top50-es-2024-01-05.csv", 1, "name_taken"),
        ("youtube-top100-es-2024-01-04.csv", 1, "name_taken"),
    ]


def test_only_due_files_are_opened(spark, tmp_path):
    """Files due on Friday 5 January 2024: that day's, and YouTube's of the day before."""
    due = ["spotify-regional-es-daily-2024-01-05.csv", "deezer-top100-es-2024-1-5.csv", "youtube-top100-es-2024-01-04.csv"]
    others = ["spotify-top50-es-2024-01-04.csv", "youtube-top100-es-2024-01-05.csv", "deezer-top100-es-2024-01-15.csv", "notes.txt"]
    for name in due + others:
        (tmp_path / name).write_text("rank\n1\n")
    listed = read_inbox(spark, str(tmp_path), dt.date(2024, 1, 5))
    assert sorted(f.rsplit("/", 1)[1] for f in listed.inputFiles()) == sorted(due)
    assert listed.count() == len(due)


def test_load_writes_its_report(spark, sf_small, tmp_path):
    """Made-up listing: one new file, a later copy of it, an undated and an unknown one."""
    names = ["spotify-top50-es-2031-01-05.csv"] * 2 + ["spotify-top50-es.csv", "notes.txt", "deezer-top100-es.csv"]
    rows = [(f"file:/in/{n}", dt.datetime(2031, 1, 5 + i), 3, b"h\n1\n") for i, n in enumerate(names)]
    files = describe_files(spark.createDataFrame(rows, "path string, modified_at timestamp_ntz, length bigint, content binary"))
    history, report = spark.createDataFrame([], "src_file string"), str(tmp_path / "report")
    for _ in range(2):
        inbox.load_platform(spark, files, "spotify", history, str(tmp_path / "spotify"), report=report)
    assert {tuple(r) for r in read_stored(spark, report, inbox.SKIPPED_SCHEMA).collect()} == {
        (names[0], "spotify", "later_copy", 1), (names[2], "spotify", "no_date", 1), (names[3], None, "unknown_layout", 1),
    }


def test_records_of_the_first_copy(spark):
    # Made-up copies: a later one, two different ones at the same first moment, and equal ones.
    at = dt.datetime(2024, 1, 5)
    rows = [("a", at, b"h\n1\n"), ("a", at + dt.timedelta(1), b"h\n1\n2\n"), ("b", at, b"h\n2\n"), ("b", at, b"h\n1\n2\n3\n"),
            ("c", at, b"h\n1\n"), ("c", at, b"h\n1\n"), ("d", at, b"")]
    files = spark.createDataFrame(rows, "file_name string, modified_at timestamp_ntz, content binary")
    assert {tuple(r) for r in inbox.first_copy_records(files).collect()} == {("a", 1), ("b", 3), ("c", 1), ("d", 0)}
