"""Estimates stay within their stated error of the exact answers (computed in DuckDB)."""

from __future__ import annotations

import math
import os

import pytest

from tests.oracle import duck
from tunestack.plans import analytics


@pytest.fixture(scope="module", params=["sf0.01", "sf0.1"])
def root(request, data_root):
    return os.path.join(data_root, request.param)


def test_listeners_per_song_within_error(spark, root):
    got = {(r.artist, r.song): r for r in analytics.approx_listeners_per_song(spark, root).collect()}
    exact = duck(root).execute("""
        SELECT artist, song, count(DISTINCT CASE WHEN userId <> '' THEN userId END), count(*)
        FROM log_events WHERE page = 'NextSong' AND artist IS NOT NULL AND song IS NOT NULL
        GROUP BY 1, 2""").fetchall()
    assert set(got) == {(a, s) for a, s, _, _ in exact}
    for artist, song, listeners, plays in exact:
        row = got[(artist, song)]
        assert row.plays == plays
        assert abs(row.listeners_estimate - listeners) <= max(2, 0.05 * listeners)


def test_length_quantiles_within_rank_band(spark, root):
    got = {r.level: r for r in analytics.approx_length_quantiles(spark, root).collect()}
    con = duck(root)
    for level, row in got.items():
        lengths = sorted(v for (v,) in con.execute(
            "SELECT length FROM log_events WHERE page = 'NextSong' AND length IS NOT NULL "
            "AND level = ?", [level]).fetchall())
        n = len(lengths)
        assert row.plays == n
        for q, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            target = q * n
            ranks = [i + 1 for i, v in enumerate(lengths) if v == value]
            assert ranks and min(abs(r - target) for r in ranks) <= math.ceil(0.01 * n)


def test_top_songs_within_error(spark, root):
    got = analytics.approx_top_songs(spark, root).collect()
    counts = duck(root).execute("""
        SELECT artist, song, count(*) AS n FROM log_events
        WHERE page = 'NextSong' AND artist IS NOT NULL AND song IS NOT NULL
        GROUP BY 1, 2 ORDER BY n DESC""").fetchall()
    total = sum(n for _, _, n in counts)
    exact = {(a, s): n for a, s, n in counts}
    assert len(got) == min(20, len(counts))
    twentieth = counts[min(20, len(counts)) - 1][2]
    listed = {(r.artist, r.song) for r in got}
    for (a, s), n in exact.items():
        if n > twentieth + 0.001 * total:
            assert (a, s) in listed
    for r in got:
        assert abs(r.plays_estimate - exact[(r.artist, r.song)]) <= 0.001 * total
