"""Approximate jobs against exact answers computed in Python."""

from __future__ import annotations

from collections import Counter, defaultdict

import brute_fuzzy
import pytest

from chartlake.plans import approx


@pytest.fixture(scope="module")
def chart_rows(spark, sf_medium):
    rows = []
    for platform, table in (("spotify", "spotify_daily"), ("deezer", "deezer_daily")):
        for r in spark.read.parquet(f"{sf_medium}/{table}.parquet").select("market", "date", "artist_names", "source").collect():
            rows.append((platform, r.market, r.date, r.artist_names, r.source))
    return rows


def test_distinct_artists_within_five_percent(spark, sf_medium, chart_rows):
    exact = defaultdict(set)
    for platform, market, day, credits, _ in chart_rows:
        if credits is not None:
            exact[(platform, market, day.replace(day=1))].update(credits.split(", "))
    got = {(r.platform, r.market, r.month): r.artists_estimate for r in approx.approx_distinct_artists(spark, sf_medium).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[k] - len(v)) <= 0.05 * len(v) for k, v in exact.items())


def test_heavy_hitters_bounds(spark, sf_medium, chart_rows):
    entries = Counter()
    totals = Counter()
    for platform, market, _, credits, _ in chart_rows:
        if credits is not None:
            for artist in credits.split(", "):
                entries[(platform, market, artist)] += 1
                totals[(platform, market)] += 1
    got = {(r.platform, r.market, r.artist): r.est_entries for r in approx.approx_top_artists_history(spark, sf_medium).collect()}
    for key, n in entries.items():
        total = totals[key[:2]]
        if n > 0.01 * total:
            assert key in got
        if n <= 0.005 * total:
            assert key not in got
    assert all(abs(got[k] - entries[k]) <= 0.0025 * totals[k[:2]] for k in got)


def test_similar_label_pairs_precision_and_recall(spark, sf_medium, chart_rows):
    labels = sorted({r[4] for r in chart_rows if r[4] is not None})
    grams = {s: set(brute_fuzzy.grams(brute_fuzzy.normalise(s))) for s in labels}
    exact = {}
    for i, a in enumerate(labels):
        for b in labels[i + 1 :]:
            if grams[a] and grams[b]:
                j = len(grams[a] & grams[b]) / len(grams[a] | grams[b])
                if j >= 0.5:
                    exact[(a, b)] = j
    got = {(r.label_a, r.label_b): r.jaccard for r in approx.approx_similar_label_pairs(spark, sf_medium).collect()}
    assert set(got) <= set(exact)
    assert all(abs(got[k] - exact[k]) < 1e-12 for k in got)
    assert len(got) >= 0.95 * len(exact)
