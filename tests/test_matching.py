"""Songs matched in spite of small differences, against a plain loop; names are made up."""

from __future__ import annotations

import decimal
import random
import re

from pyspark.sql import functions as F

from tunestack.plans import incremental, matching


def clean(text):
    if text is None:
        return None
    try:
        text = text.encode("latin-1").decode()
    except UnicodeError:
        pass
    return re.sub(" +", " ", text.strip(" ")).lower()


NAMES = ["Été", "Été".encode().decode("latin-1"), " ÉTÉ  bleu", "été bleu", "Straße", "strasse", "漢字 A", "漢字  a ", "é", "", None, "\u0080x", "tab\tX", "a\n"]


def test_cleaning(spark):
    rows = spark.createDataFrame([(n,) for n in NAMES], "n string").select("n", matching.clean_text("n").alias("c")).collect()
    assert [r["c"] for r in rows] == [clean(r["n"]) for r in rows]


def test_nearest_song_within_two_seconds(spark):
    rng = random.Random(3)
    lengths = [99.99999, 100.0, 101.0, 101.99999, 102.0, 102.00001, 103.5, 104.0, 106.0, 0.5]
    songs = [(f"S{k:03}", f"A{k % 7}", rng.choice(NAMES), rng.choice(NAMES[:6]), decimal.Decimal(str(rng.choice(lengths)))) for k in range(150)]
    asked = [(k, rng.choice(NAMES), rng.choice(NAMES[:6]), rng.choice([*lengths, None, float("nan")])) for k in range(300)]
    catalog = spark.createDataFrame(songs, "song_id string, artist_id string, name string, title string, duration decimal(10,5)")
    got = {r["ts"]: (r["song_id"], r["artist_id"]) for r in
           matching.repair(spark.createDataFrame(asked, "ts long, artist string, song string, length double"), catalog).collect()}
    for ts, artist, song, length in asked:
        away = []
        for song_id, artist_id, name, title, duration in songs:
            if None not in (artist, name, length) and length == length and (clean(artist), clean(song)) == (clean(name), clean(title)):
                away.append((abs(decimal.Decimal(str(length)) - duration), song_id, artist_id))
        best = min(away, default=(3,))
        assert got[ts] == (best[1:] if best[0] <= 2 else (None, None)), (artist, song, length)


def test_recordings_chain(spark):
    rows = [("S5", "Ay", "One", 100), ("S1", "ay ", "ONE", 102), ("S3", "Ay", "One", 104), ("S4", "Ay", "One", 107), ("S6", "Ay", "Two", 100), ("S7", None, "Two", 100)]
    catalog = spark.createDataFrame(rows, "song_id string, name string, title string, d int").withColumn("duration", F.col("d").cast("decimal(10,5)"))
    assert sorted(map(tuple, matching.same_recordings(catalog).collect())) == [("S1", "S1", 3), ("S3", "S1", 3), ("S5", "S1", 3)]


def test_repaired_plays_are_the_unmatched_ones(spark, small):
    got = matching.repair_unmatched_plays(spark, small)
    exact = incremental.resolve_plays_exact(spark, small).where("song_id IS NULL").drop("song_id", "artist_id")
    assert got.drop("song_id", "artist_id").exceptAll(exact).isEmpty() and got.count() == exact.count()
    assert got.where("song_id IS NOT NULL").count() > 0
