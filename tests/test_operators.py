"""Operators checked against brute-force versions on small rows built here."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tunestack.operators.graph import pagerank
from tunestack.operators.keys import with_dense_id
from tunestack.operators.merge import (
    first_per_key, last_per_key, merge_keep_first, merge_last_wins, merge_upsert_columns,
)
from tunestack.operators.sequence import with_previous


def _sorted(rows):
    return sorted((tuple(r) for r in rows), key=lambda r: tuple((x is None, str(x)) for x in r))


def _skewed_rows(n=3000, seed=3):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        # About a third of all rows belong to group 0.
        g = 0 if rnd.random() < 0.34 else rnd.randint(1, 40)
        rows.append((g, rnd.randint(0, 500), rnd.choice(["a", "b", None]), i))
    return rows


def test_dense_id_equals_global_row_number(spark):
    df = spark.createDataFrame(_skewed_rows(), "g int, t int, v string, i int")
    got = with_dense_id(df, ["g", "t", "v", "i"], "id", start=1, partitions=7)
    want = df.withColumn("id", F.row_number().over(
        Window.orderBy(F.col("g").asc_nulls_first(), "t", F.col("v").asc_nulls_first(), "i")))
    assert _sorted(got.collect()) == _sorted(want.select("id", *df.columns).collect())


def test_dense_id_is_dense_with_ties_and_nulls(spark):
    rows = [(None,), (1,), (1,), (None,), (2,)] * 50
    got = with_dense_id(spark.createDataFrame(rows, "k int"), ["k"], "id", partitions=4)
    ids = sorted(r.id for r in got.collect())
    assert ids == list(range(len(rows)))
    # Nulls sort first.
    assert {r.k for r in got.where("id < 100").collect()} == {None}


def test_with_previous_matches_plain_lag_on_a_hot_group(spark):
    df = spark.createDataFrame(_skewed_rows(), "g int, t int, v string, i int")
    got = with_previous(df, ["g"], ["t", "i"], ["v", "i"], partitions=9)
    w = Window.partitionBy("g").orderBy("t", "i")
    want = df.select("*", F.lag("v").over(w).alias("prev_v"), F.lag("i").over(w).alias("prev_i"))
    assert _sorted(got.collect()) == _sorted(want.collect())


def test_key_merges(spark):
    batch = spark.createDataFrame(
        [("u1", "Ann", "free", 3), ("u1", "Anne", "paid", 5), ("u2", "Bo", "free", 1),
         ("u1", "Ann", "free", 4)], "k string, name string, level string, t int")
    first = {r.k: r for r in first_per_key(batch, ["k"], ["t"]).collect()}
    last = {r.k: r for r in last_per_key(batch, ["k"], ["t"]).collect()}
    assert first["u1"].name == "Ann" and first["u1"].t == 3
    assert last["u1"].name == "Anne" and last["u1"].level == "paid"
    stored = spark.createDataFrame([("u1", "Old", "free")], "k string, name string, level string")
    up = {r.k: r for r in merge_upsert_columns(stored, batch, ["k"], ["t"], ["level"]).collect()}
    assert (up["u1"].name, up["u1"].level) == ("Old", "paid")
    assert (up["u2"].name, up["u2"].level) == ("Bo", "free")
    kept = {r.k: r for r in merge_keep_first(stored, batch.drop("t"), ["k"], []).collect()}
    assert kept["u1"].name == "Old" and set(kept) == {"u1", "u2"}
    wins = {r.k: r for r in merge_last_wins(stored, batch.drop("t"), ["k"], []).collect()}
    assert wins["u1"].name in {"Ann", "Anne"}
    # Merging an empty batch changes nothing; merging twice is the same as once.
    empty = batch.limit(0)
    assert sorted(merge_upsert_columns(stored, empty, ["k"], ["t"], ["level"]).collect()) == \
        sorted(stored.collect())
    once = merge_upsert_columns(stored, batch, ["k"], ["t"], ["level"])
    twice = merge_upsert_columns(once, batch, ["k"], ["t"], ["level"])
    assert sorted(once.collect()) == sorted(twice.collect())


def _brute_jaccard(pairs, k):
    sets = {}
    for item, member in pairs:
        sets.setdefault(item, set()).add(member)
    out = []
    for a, sa in sets.items():
        cands = []
        for b, sb in sets.items():
            if a != b and sa & sb:
                cands.append((-(len(sa & sb) / len(sa | sb)), b, len(sa & sb)))
        for rank, (neg, b, shared) in enumerate(sorted(cands)[:k], start=1):
            out.append((a, rank, b, shared, round(-neg, 12)))
    return sorted(out)


def test_pagerank_matches_power_iteration(spark):
    rnd = random.Random(11)
    n = 40
    edges = {}
    for _ in range(120):
        u, v = rnd.randrange(n), rnd.randrange(n - 5)  # the last five nodes have no in-edges
        edges[(u, v)] = edges.get((u, v), 0) + rnd.randint(1, 3)
    for node in range(30, 35):  # make some nodes dangling
        for key in [k for k in edges if k[0] == node]:
            del edges[key]
    nodes = spark.createDataFrame([(i,) for i in range(n)], "id long")
    e = spark.createDataFrame([(u, v, float(w)) for (u, v), w in edges.items()],
                              "src long, dst long, weight double")
    got = {r.id: r.rank for r in pagerank(nodes, e, tol=1e-10).collect()}
    m = np.zeros((n, n))
    for (u, v), w in edges.items():
        m[u, v] = w
    out = m.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        dangling = r[out == 0].sum()
        share = np.divide(r, out, out=np.zeros(n), where=out > 0)
        r = 0.15 / n + 0.85 * (share @ m + dangling / n)
    assert abs(sum(got.values()) - 1.0) < 1e-6
    for i in range(n):
        assert abs(got[i] - r[i]) / r[i] < 1e-4


def test_two_batches_give_the_dimensions_of_one(spark, small):
    from tunestack.functions.events import EVENT_ORDER, known_user, plays
    from tunestack.plans import incremental
    from tunestack.schemas import INCREMENTAL_USERS
    from tunestack.sources import tables

    events = tables.log_events(spark, small)
    one_shot = incremental.build_users(events)
    rows = (plays(events).where(known_user())
            .select(F.col("userId").alias("user_id"), F.col("firstName").alias("first_name"),
                    F.col("lastName").alias("last_name"), "gender", "level", *EVENT_ORDER))
    cut = rows.agg(F.percentile_approx("ts", 0.5)).first()[0]
    empty = spark.createDataFrame([], INCREMENTAL_USERS)
    first = merge_upsert_columns(empty, rows.where(F.col("ts") <= cut), ["user_id"],
                                 list(EVENT_ORDER), ["level"])
    second = merge_upsert_columns(first, rows.where(F.col("ts") > cut), ["user_id"],
                                  list(EVENT_ORDER), ["level"])
    assert _sorted(second.collect()) == _sorted(one_shot.collect())


def test_repartitioned_input_changes_nothing(spark, small):
    from tunestack.plans import incremental, staged
    from tunestack.sources import tables

    events = tables.log_events(spark, small)
    records = tables.song_records(spark, small)
    shuffled = events.repartition(13, "userId")
    for build in (lambda e: incremental.build_songplays(e, records),
                  lambda e: staged.build_songplays(e, staged.build_artists(records),
                                                   staged.build_songs(records)),
                  incremental.build_time, staged.build_users):
        assert _sorted(build(events).collect()) == _sorted(build(shuffled).collect())


def test_running_sum_over_many_partitions(spark):
    from tunestack.operators.sequence import with_running_sum
    rows = [(k, (k * 7919) % 13 - 6 if k % 5 else None) for k in range(500)]
    got = with_running_sum(spark.createDataFrame(rows, "at long, v long"), ["at"], ["v"], partitions=7).collect()
    want, total = {}, 0
    for at, v in rows:
        total += v or 0
        want[at] = total
    assert {r["at"]: r["sum_v"] for r in got} == want


def test_shares_sum_to_the_pool(spark):
    from tunestack.plans.royalties import share_out
    counts = [("2026-01-01", f"A{k}", k % 3 + 1) for k in range(7)] + [("2026-02-01", "A1", 10 ** 11), ("2026-02-01", "A2", 1)]
    got = share_out(spark.createDataFrame(counts, "month string, artist_id string, plays long"), 100).collect()
    assert {(r["month"], r["artist_id"]): r["cents"] for r in got} == {
        ("2026-01-01", "A0"): 8, ("2026-01-01", "A1"): 15, ("2026-01-01", "A2"): 23, ("2026-01-01", "A3"): 8,
        ("2026-01-01", "A4"): 15, ("2026-01-01", "A5"): 23, ("2026-01-01", "A6"): 8, ("2026-02-01", "A1"): 100, ("2026-02-01", "A2"): 0}
