"""Learned scores over listening activity: churn risk and song recommendations.

Both use Spark ML, whose training and scoring are distributed: features are
DataFrame aggregations, the churn model is a logistic regression and the
recommender an implicit-feedback ALS factorization.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestack.functions.calendar import utc_date
from tunestack.functions.events import distinct_events, is_play, known_user
from tunestack.operators.keys import with_dense_id
from tunestack.operators.ranking import top_k_per_group
from tunestack.sinks.files import stored_table
from tunestack.sources import tables

# Pages whose visit counts describe engagement; the cancellation pages are
# left out because they reveal the label.
ENGAGEMENT_PAGES = [
    "Thumbs Up", "Thumbs Down", "Add to Playlist", "Add Friend", "Roll Advert",
    "Downgrade", "Upgrade", "Submit Upgrade", "Submit Downgrade", "Help", "Error",
    "Settings", "Save Settings", "Home", "About", "Logout",
]
LABEL_PAGES = ["Cancel", "Cancellation Confirmation"]
DAY_MS = 86_400_000


def churn_features(events: DataFrame) -> DataFrame:
    """One row per known listener: label and activity features without label leakage."""
    ev = distinct_events(events).where(known_user())
    label = (ev.groupBy("userId")
             .agg(F.max((F.col("page") == "Cancellation Confirmation").cast("int")).alias("label")))
    usable = ev.where(~F.col("page").isin(LABEL_PAGES) & (F.col("auth") != "Cancelled"))
    play = is_play()
    aggs = [
        F.count(F.lit(1)).alias("events"),
        F.count_if(play).alias("plays"),
        F.count_distinct("sessionId").alias("sessions"),
        F.count_distinct(utc_date(F.col("ts"))).alias("active_days"),
        F.avg((F.col("level") == "paid").cast("double")).alias("paid_share"),
        ((F.max("ts") - F.min("ts")) / DAY_MS).alias("span_days"),
        (F.max("ts") / DAY_MS).alias("last_day"),
        ((F.max("ts") - F.max("registration")) / DAY_MS).alias("tenure_days"),
        F.coalesce(F.sum(F.when(play, F.col("length"))), F.lit(0.0)).alias("seconds"),
    ] + [F.count_if(F.col("page") == p).alias(f"page_{i}") for i, p in enumerate(ENGAGEMENT_PAGES)]
    feats = usable.groupBy("userId").agg(*aggs)
    per_play = [(F.col(f"page_{i}") / F.greatest(F.col("plays"), F.lit(1))).alias(f"rate_{i}")
                for i in range(len(ENGAGEMENT_PAGES))]
    feats = feats.select("*", *per_play,
                         (F.col("plays") / F.greatest(F.col("sessions"), F.lit(1))).alias("plays_per_session"),
                         (F.col("plays") / F.greatest(F.col("active_days"), F.lit(1))).alias("plays_per_day"))
    return label.join(feats, "userId", "left").na.fill(0.0)


def churn_prediction(spark: SparkSession, root: str) -> DataFrame:
    """Cancellation risk per listener; trained on listeners with an even numeric id.

    The features are stored, one row per listener, so that scaling, training and
    scoring don't each read and reduce all events again.
    """
    data = stored_table(churn_features(tables.log_events(spark, root)), "churn-features")
    feature_cols = [c for c in data.columns if c not in ("userId", "label")]
    data = data.withColumn("__train", (F.col("userId").try_cast("long") % 2) == 0)
    model = Pipeline(stages=[
        VectorAssembler(inputCols=feature_cols, outputCol="__raw", handleInvalid="keep"),
        StandardScaler(inputCol="__raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=0.1,
                           elasticNetParam=0.0, maxIter=100),
    ]).fit(data.where("__train").withColumn("label", F.col("label").cast("double")))
    scored = model.transform(data)
    return scored.select(F.col("userId").alias("user_id"), F.col("label").cast("int").alias("label"),
                         vector_to_array("probability")[1].alias("score"))


def play_counts(events: DataFrame) -> DataFrame:
    """Implicit feedback: plays per (listener, song) pair."""
    return (events.where(is_play() & known_user() & F.col("artist").isNotNull()
                         & F.col("song").isNotNull())
            .groupBy("userId", "artist", "song").agg(F.count(F.lit(1)).alias("plays")))


def _best_unplayed(k: int, at_once: int = 256):
    """For one block of listeners and one of songs, the ``k`` best songs that each listener has not played."""
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        users = pdf[pdf["i"] < 0].sort_values("u")
        songs = pdf[pdf["u"] < 0].sort_values("i")
        played = pdf[(pdf["u"] >= 0) & (pdf["i"] >= 0)].sort_values("u")
        if users.empty or songs.empty:
            return pd.DataFrame({"u": [], "i": [], "score": []})
        ids, items = users["u"].to_numpy(), songs["i"].to_numpy()
        listeners, factors = np.stack(users["features"]), np.stack(songs["features"]).T
        rows, columns = np.searchsorted(ids, played["u"]), np.searchsorted(items, played["i"])
        found = []
        for start in range(0, len(ids), at_once):
            scores = listeners[start:start + at_once] @ factors
            low, high = np.searchsorted(rows, [start, start + at_once])
            scores[rows[low:high] - start, columns[low:high]] = -np.inf
            # All songs as good as the k-th, so that ties at the end are seen.
            least = np.partition(scores, -k, axis=1)[:, -k] if k < len(items) else np.full(len(scores), -np.inf)
            for row, (line, bound) in enumerate(zip(scores, least)):
                good = np.flatnonzero((line >= bound) & (line > -np.inf))
                good = good[np.argsort(-line[good], kind="stable")[:k]]
                found.append(pd.DataFrame({"u": ids[start + row], "i": items[good], "score": line[good]}))
        return pd.concat(found)
    return run


def recommend_unplayed(feedback: DataFrame, k: int = 10, rank: int = 16,
                       reg: float = 0.1, alpha: float = 10.0, seed: int = 7,
                       users_per_block: int = 5_000, songs_per_block: int = 20_000) -> DataFrame:
    """Top ``k`` unplayed songs per listener from an implicit ALS model.

    ``feedback(userId, artist, song, plays)``.  Every listener is scored against
    every song.  Each task multiplies the factors of one block of listeners and one
    of songs, leaves out what was played, and keeps ``k`` songs a listener, however
    many the listener has played.
    """
    users = with_dense_id(feedback.select("userId").distinct(), ["userId"], "u")
    songs = with_dense_id(feedback.select("artist", "song").distinct(), ["artist", "song"], "i")
    ratings = (feedback.join(users, "userId").join(songs, ["artist", "song"])
               .select(F.col("u").cast("int"), F.col("i").cast("int"),
                       F.col("plays").cast("float")).persist())
    model = ALS(userCol="u", itemCol="i", ratingCol="plays", implicitPrefs=True, rank=rank,
                regParam=reg, alpha=alpha, seed=seed, coldStartStrategy="drop",
                nonnegative=False, maxIter=10).fit(ratings)
    user_blocks = max(1, math.ceil(model.userFactors.count() / users_per_block))
    song_blocks = max(1, math.ceil(model.itemFactors.count() / songs_per_block))
    user_block, song_block = F.pmod("u", F.lit(user_blocks)).alias("ub"), F.pmod("i", F.lit(song_blocks)).alias("ib")
    every = lambda blocks: F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    none = F.lit(-1)
    dealt = (model.userFactors.select(F.col("id").alias("u"), none.alias("i"), "features")
             .select("u", "i", "features", user_block, every(song_blocks).alias("ib"))
             .unionByName(model.itemFactors.select(none.alias("u"), F.col("id").alias("i"), "features")
                          .select("u", "i", "features", every(user_blocks).alias("ub"), song_block))
             .unionByName(ratings.select("u", "i", F.lit(None).cast("array<float>").alias("features"), user_block, song_block)))
    unplayed = dealt.groupBy("ub", "ib").applyInPandas(_best_unplayed(k), "u int, i int, score float")
    best = top_k_per_group(unplayed, ["u"], [F.desc("score"), F.asc("i")], k)
    return (best.join(users, "u").join(songs, "i")
            .select(F.col("userId").alias("user_id"), "rank", "artist", "song", "score"))


def song_recommendations(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Ten songs per listener they have not played, from implicit play feedback."""
    return recommend_unplayed(play_counts(tables.log_events(spark, root)), k)
