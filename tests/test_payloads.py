"""Payload flattening and API ingest against a plain-Python reading of the JSON."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter

import brute_inbox as B
import pytest
from pyspark.sql import functions as F

from chartlake.functions import format_growth as growth_text
from chartlake.plans import payloads as P
from chartlake.tables import read_stored
from chartlake.sources.inbox import describe_files, parsed_rows


@pytest.fixture(scope="module")
def saved(spark, sf_medium):
    rows = spark.read.parquet(f"{sf_medium}/chart_payloads.parquet").collect()
    unique = {}
    for r in rows:
        unique[r.payload_id] = r
    return list(unique.values())


@pytest.fixture(scope="module")
def labels(spark, sf_medium):
    return {r.album_id: r.label for r in spark.read.parquet(f"{sf_medium}/album_labels.parquet").collect()}


def _load(body):
    try:
        return json.loads(body)
    except ValueError:
        return None


def _get(obj, *path):
    for step in path:
        if obj is None:
            return None
        if isinstance(step, int):
            obj = obj[step] if isinstance(obj, list) and len(obj) > step else None
        else:
            obj = obj.get(step) if isinstance(obj, dict) else None
    return obj


YT_PATH = ("contents", "sectionListRenderer", "contents", 0, "musicAnalyticsSectionRenderer", "content", "trackTypes", 0, "trackViews")


def _growth(x):
    if x is None:
        return "0%"
    return f"{round(x * 100, 1)}%"


def _last_thursday(day):
    back = (day.weekday() - 3) % 7 or 7
    return day - dt.timedelta(days=back)


def _credit_texts(spark, acts):
    """Credits text of each tuple of acts; ``test_ampersand_credits`` checks the text itself."""
    from chartlake.functions import ampersand_credits

    acts = sorted(acts)
    rows = [(i, [{"name": n} for n in names]) for i, names in enumerate(acts)]
    df = spark.createDataFrame(rows, "i int, artists array<struct<name:string>>")
    return acts, [r.text for r in df.select("i", ampersand_credits(F.col("artists")).alias("text")).orderBy("i").collect()]


def test_flatten_spotify(spark, sf_medium, saved, labels):
    expected = Counter()
    for p in saved:
        if p.feed != "spotify":
            continue
        for i, item in enumerate(_get(_load(p.body), "items") or [], start=1):
            track = _get(item, "track")
            if track is None:
                continue
            names = [a.get("name") for a in (track.get("artists") or [])]
            credits = ", ".join(n for n in names if n is not None)
            album = _get(track, "album", "id")
            expected[(p.payload_id, p.market, p.fetched_at.date(), i, track.get("uri"), credits, track.get("name"), labels.get(album))] += 1
    got = Counter(tuple(r) for r in P.flatten_spotify_playlist(spark, sf_medium).collect())
    assert got == expected


def test_flatten_deezer(spark, sf_medium, saved):
    expected = Counter()
    for p in saved:
        if p.feed != "deezer":
            continue
        for i, t in enumerate(_get(_load(p.body), "tracks") or [], start=1):
            if t is None:
                continue
            credits = ", ".join(c["name"] for c in (t.get("contributors") or []) if c.get("name") is not None)
            album = t.get("album") or {}
            expected[(p.payload_id, p.market, p.fetched_at.date(), i, t.get("title"), credits, album.get("title"),
                      album.get("label"), t.get("link"), t.get("duration"), t.get("explicit_lyrics"))] += 1
    got = Counter(tuple(r) for r in P.flatten_deezer_playlist(spark, sf_medium).collect())
    assert got == expected


def test_flatten_youtube(spark, sf_medium, saved):
    expected = Counter()
    counts = {}
    for p in saved:
        if p.feed != "youtube":
            continue
        views = _get(_load(p.body), *YT_PATH)
        counts[p.payload_id] = len(views) if isinstance(views, list) else None
        for v in views or []:
            meta = v.get("chartEntryMetadata") or {}
            prev = meta.get("previousPosition")
            count = v.get("viewCount")
            try:
                count = int(count) if count is not None else None
            except ValueError:
                count = None
            names = [a.get("name") for a in (v.get("artists") or [])]
            vid = v.get("encryptedVideoId")
            expected[(p.payload_id, p.market, _last_thursday(p.fetched_at.date()), meta.get("currentPosition"),
                      -1 if prev is None else prev, v.get("name"), tuple(n for n in names if n is not None), meta.get("periodsOnChart"), count,
                      _growth(meta.get("percentViewsChange")), None if vid is None else "https://www.youtube.com/watch?v=" + vid)] += 1
    flat = P.flatten_youtube_chart(spark, sf_medium)
    acts = {names: text for names, text in zip(*_credit_texts(spark, {k[6] for k in expected}))}
    expected = Counter({(*k[:6], acts[k[6]], *k[7:]): n for k, n in expected.items()})
    got = Counter(tuple(r) for r in flat.collect())
    assert got == expected
    assert {r.payload_id: r.track_count for r in P.extract_chart_json(spark, sf_medium).collect()} == counts


def test_growth_text_matches_python_rounding(spark):
    # Made-up ratios, including halves that round to even and negative zero.
    ratios = [0.084518, -0.015418, -0.05, 0.0005, -0.0004, 0.00125, 0.00375, 0.123, 1.0, -0.0, 12.3456, None]
    df = spark.createDataFrame([(r,) for r in ratios], "x double")
    got = [r[0] for r in df.select(growth_text(F.col("x"))).collect()]
    assert got == [_growth(r) for r in ratios]


def test_ampersand_credits(spark):
    from chartlake.functions import ampersand_credits

    # Made-up artist lists: none, one, two, three, four, and a name holding '&'.
    lists = [[], ["A"], ["A", "B"], ["A", "B", "C"], ["A", "B & C", "D", "E"]]
    df = spark.createDataFrame([([{"name": n} for n in names],) for names in lists], "artists array<struct<name:string>>")
    got = [r[0] for r in df.select(ampersand_credits(F.col("artists"))).collect()]
    assert got == ["", "A", "A & B", "A, B & C", "A, B & C, D & E"]


def test_raw_csv_reads_back_to_flattened_rows(spark, sf_medium):
    files = P.api_files(spark, sf_medium).persist()
    listing = describe_files(files.select(F.col("file_name").alias("path"), "fetched_at", "length", "content")
                             .withColumnRenamed("fetched_at", "modified_at"))
    back = parsed_rows(listing.where("layout = 'deezer_top100'"), "deezer_top100", "file_name").drop("record_no", "file_name")
    flat = P.flatten_deezer_playlist(spark, sf_medium)
    latest = flat.join(
        flat.groupBy("market", "chart_date").agg(F.max("payload_id").alias("payload_id")), ["market", "chart_date", "payload_id"]
    )
    want = latest.select("rank", "track_name", "artist_names", "album_name", "source", "uri", "duration", "explicit")
    assert Counter(tuple(r) for r in back.collect()) == Counter(tuple(r) for r in want.collect())
    names = {r.file_name for r in files.collect()}
    assert all(B.file_date(n) is not None and B.layout(n) is not None for n in names)


def test_daily_ingest_rerun_adds_nothing(spark, sf_medium, tmp_path):
    payloads = spark.read.parquet(f"{sf_medium}/chart_payloads.parquet")
    albums = spark.read.parquet(f"{sf_medium}/album_labels.parquet")
    run_date = payloads.agg(F.max(F.to_date("fetched_at"))).first()[0]
    targets = {f: str(tmp_path / f) for f in ("spotify", "deezer", "youtube")}
    empty = {f: spark.createDataFrame([], "src_file string") for f in targets}
    raw = str(tmp_path / "raw")
    first = P.daily_api_ingest(spark, payloads, albums, run_date, empty, raw, targets).count()
    from chartlake.plans.inbox import PLATFORM_LOADS

    tables = {f: read_stored(spark, targets[f], PLATFORM_LOADS[f][3]) for f in targets}
    second = P.daily_api_ingest(spark, payloads, albums, run_date, tables, raw, targets).count()
    assert first > 0 and second == 0


def test_deezer_ingest_takes_latest_payload_per_new_chart(spark, sf_medium, saved):
    loaded = {r.src_file for r in spark.read.parquet(f"{sf_medium}/deezer_daily.parquet").select("src_file").distinct().collect()}
    latest = {}
    for p in saved:
        if p.feed != "deezer" or not (_get(_load(p.body), "tracks") or []):
            continue
        key = (p.market, p.fetched_at.date())
        if key not in latest or (p.fetched_at, p.payload_id) > (latest[key].fetched_at, latest[key].payload_id):
            latest[key] = p
    expected = Counter()
    for (market, day), p in latest.items():
        name = f"deezer-top100-{market}-{day.isoformat()}.csv"
        if name in loaded:
            continue
        for i, t in enumerate(_get(_load(p.body), "tracks"), start=1):
            if t is None:
                continue
            credits = ", ".join(c["name"] for c in (t.get("contributors") or []) if c.get("name") is not None)
            expected[(i, t.get("title"), credits, (t.get("album") or {}).get("label"), day, market, name)] += 1
    got = Counter(tuple(r) for r in P.ingest_deezer_payloads(spark, sf_medium).collect())
    assert got == expected


def test_text_after_the_json_makes_a_response_broken(spark):
    # Made-up responses: whole, with blanks around, followed by text or by more JSON, cut off, an array, NULL.
    whole = '{"tracks": [{"title": "T", "duration": 7}]}'
    bodies = [whole, f" \n{whole}\n", f"{whole} x", f"{whole}{whole}", f"{whole},{whole}", whole[:-2], f"[{whole}]", "", None]
    rows = [(i, "deezer", "es", dt.datetime(2024, 1, 5), b) for i, b in enumerate(bodies)]
    table = spark.createDataFrame(rows, "payload_id long, feed string, market string, fetched_at timestamp_ntz, body string")
    assert {r.payload_id for r in P.flatten_deezer(table).collect()} == {0, 1}
    assert {r.payload_id for r in P.broken_payloads(table).collect()} == set(range(2, 9))


def test_ranks_follow_list_order(spark, sf_medium, saved):
    expected = Counter()
    for p in saved:
        items = [i.get("track") for i in _get(_load(p.body), "items") or []] if p.feed == "spotify" else _get(_load(p.body), "tracks") or []
        if p.feed != "youtube":
            title = "name" if p.feed == "spotify" else "title"
            expected.update((p.payload_id, p.feed, n, (t or {}).get(title)) for n, t in enumerate(items, 1))
    assert Counter(map(tuple, P.rank_from_position(spark, sf_medium).collect())) == expected
