"""Learned jobs judged on held-out data."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tunestack.functions.events import is_play, known_user
from tunestack.plans import ml
from tunestack.sources import tables


@pytest.fixture(scope="module")
def medium(data_root):
    return os.path.join(data_root, "sf0.1")


def _auc(pos, neg):
    pairs = [(a > b) + 0.5 * (a == b) for a in pos for b in neg]
    return sum(pairs) / len(pairs)


def test_churn_scores_rank_held_out_listeners(spark, medium):
    scored = ml.churn_prediction(spark, medium).toPandas()
    assert scored.score.between(0, 1).all() and scored.user_id.is_unique
    held = scored[scored.user_id.astype(int) % 2 == 1]
    pos, neg = held[held.label == 1].score, held[held.label == 0].score
    assert len(pos) > 0 and len(neg) > 0
    assert _auc(list(pos), list(neg)) >= 0.75


def test_churn_scores_do_not_read_the_events_again(spark, small):
    files = ml.churn_prediction(spark, small).inputFiles()
    assert files and not any("log_events" in f for f in files)


def test_churn_features_ignore_cancellation_pages(spark, small):
    events = tables.log_events(spark, small)
    feats = ml.churn_features(events)
    extra = events.where(F.col("userId") != "").limit(1).withColumn(
        "page", F.lit("Cancellation Confirmation")).withColumn("auth", F.lit("Cancelled"))
    with_extra = ml.churn_features(events.unionByName(extra))
    cols = [c for c in feats.columns if c != "label"]
    assert sorted(feats.select(cols).collect()) == sorted(with_extra.select(cols).collect())


def test_recommendations_are_unplayed_and_beat_chance(spark, medium):
    plays = ml.play_counts(tables.log_events(spark, medium))
    # Hold out a fifth of each listener's songs; train on the rest.
    split = plays.withColumn("__held", F.xxhash64("userId", "artist", "song") % 5 == 0)
    held = split.where("__held").select(F.col("userId").alias("user_id"), "artist", "song")
    train = split.where(~F.col("__held")).drop("__held")
    recs = ml.recommend_unplayed(train, k=10).cache()
    assert recs.groupBy("user_id").count().where("count > 10").count() == 0
    played = train.select(F.col("userId").alias("user_id"), "artist", "song")
    assert recs.join(played, ["user_id", "artist", "song"]).count() == 0
    hits = recs.join(held, ["user_id", "artist", "song"]).count()
    # Expected hits of ten random unplayed songs per listener.
    songs = plays.select("artist", "song").distinct().count()
    per_user = (held.groupBy("user_id").count().withColumnRenamed("count", "held")
                .join(played.groupBy("user_id").count().withColumnRenamed("count", "seen"),
                      "user_id"))
    chance = sum(10 * r.held / (songs - r.seen) for r in per_user.collect())
    assert hits > 2 * chance


def test_best_unplayed_songs_of_a_block():
    # Factors made up for the test; whole numbers, so that many scores tie.
    rng = np.random.default_rng(3)
    users, songs = {u: rng.integers(0, 3, 4) for u in range(2, 40, 3)}, {i: rng.integers(0, 3, 4) for i in range(1, 90, 2)}
    played = {(u, i) for u in users for i in songs if rng.random() < 0.3 or u == 5}
    rows = ([(u, -1, f.astype("f4")) for u, f in users.items()] + [(-1, i, f.astype("f4")) for i, f in songs.items()]
            + [(u, i, None) for u, i in played])
    block = pd.DataFrame(rows, columns=["u", "i", "features"]).sample(frac=1, random_state=1)
    for k in (3, len(songs) + 5):
        got = ml._best_unplayed(k, at_once=4)(block)
        for u, f in users.items():
            want = sorted((-int(f @ g), i) for i, g in songs.items() if (u, i) not in played)[:k]
            assert [(-s, i) for s, i in zip(got[got.u == u].score, got[got.u == u].i)] == want


def test_play_counts_use_known_listeners_only(spark, small):
    events = tables.log_events(spark, small)
    counts = ml.play_counts(events)
    assert counts.where(F.col("userId") == "").count() == 0
    total = events.where(is_play() & known_user() & F.col("artist").isNotNull()
                         & F.col("song").isNotNull()).count()
    assert counts.agg(F.sum("plays")).first()[0] == total
