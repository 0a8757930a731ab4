"""Songs found in spite of small differences in spelling and length.

Two names are the same once doubly encoded text is decoded, spaces are tidied
and letters are in lower case; two lengths if they differ by two seconds at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestack.functions.events import plays, to_duration
from tunestack.operators.sequence import with_previous, with_running_sum
from tunestack.plans import incremental
from tunestack.sinks.files import stored_table
from tunestack.sources import tables

TOLERANCE = 2


def clean_text(text: Column | str) -> Column:
    """A name as it is compared.

    Text whose characters, taken as bytes, are valid UTF-8 was encoded twice and
    is decoded once.  Outer spaces go, runs of spaces become one, letters become
    lower case.
    """
    text = F.col(text) if isinstance(text, str) else text
    decoded = F.try_validate_utf8(F.encode(text, "ISO-8859-1").cast("string"))
    once = F.when(text.rlike(r"\A[\x00-\xFF]*\z"), F.coalesce(decoded, text)).otherwise(text)
    return F.lower(F.regexp_replace(F.trim(once), " +", " "))


def nearest_songs(wanted: DataFrame, catalog: DataFrame) -> DataFrame:
    """For each (artist, song, length) the catalog song of that name whose duration is nearest.

    Durations fall into buckets as wide as the tolerance, so a match lies in the
    same bucket or beside it, and songs that share a name with many others are
    compared with few.  Ties go to the smallest ids; what has no match is left out.
    """
    bucket = F.floor(F.col("duration") / TOLERANCE)
    songs = catalog.select(clean_text("name").alias("name"), clean_text("title").alias("title"), "duration",
                           F.explode(F.array(bucket - 1, bucket, bucket + 1)).alias("bucket"), "song_id", "artist_id")
    seconds = to_duration(F.col("length"))
    asked = wanted.select("artist", "song", "length", clean_text("artist").alias("name"), clean_text("song").alias("title"),
                          seconds.alias("seconds"), F.floor(seconds / TOLERANCE).alias("bucket"))
    away = F.abs(F.col("seconds") - F.col("duration"))
    return (asked.join(songs, ["name", "title", "bucket"]).where(away <= TOLERANCE)
            .groupBy("artist", "song", "length").agg(F.min(F.struct(away.alias("away"), "song_id", "artist_id")).alias("m"))
            .select("artist", "song", "length", "m.song_id", "m.artist_id"))


def repair(unmatched: DataFrame, catalog: DataFrame) -> DataFrame:
    """Plays without a song, with the nearest song by cleaned names, or nulls.

    Each different (artist, song, length) is looked up once, however often it was played.
    """
    found = nearest_songs(unmatched.select("artist", "song", "length").distinct(), catalog)
    return unmatched.join(found, ["artist", "song", "length"], "left").select(*unmatched.columns, "song_id", "artist_id")


def same_recordings(catalog: DataFrame) -> DataFrame:
    """Songs with two or more ids for one recording, the id to keep, and their number.

    Among songs of one cleaned name, in order of duration, a step of more than
    the tolerance begins another recording; numbering these steps names it.
    """
    name = ["name", "title"]
    songs = catalog.select("song_id", *[clean_text(c).alias(c) for c in name], "duration").dropna()
    order = ["duration", "song_id"]
    steps = with_previous(songs, name, order, ["duration"]).withColumn(
        "step", F.coalesce((F.col("duration") - F.col("prev_duration") > TOLERANCE).cast("long"), F.lit(1)))
    numbered = with_running_sum(steps.select("song_id", *name, "duration", "step"), [*name, *order], ["step"], "recording_")
    groups = numbered.groupBy("recording_step").agg(F.min("song_id").alias("keep_id"), F.count("*").alias("songs")).where("songs > 1")
    return numbered.join(groups, "recording_step").select("song_id", "keep_id", "songs")


# ------------------------------------------------------------ registered jobs
def repair_unmatched_plays(spark: SparkSession, root: str) -> DataFrame:
    """Plays that exact resolution leaves without a song, with the song that was meant."""
    catalog = incremental.song_catalog(spark, root)
    played = plays(tables.log_events(spark, root)).select("ts", "userId", "sessionId", "itemInSession", "artist", "song", "length")
    unmatched = incremental.resolve_exact(played, catalog).where(F.col("song_id").isNull()).select(*played.columns)
    return repair(stored_table(unmatched, "unmatched-plays"), catalog)


def duplicate_songs(spark: SparkSession, root: str) -> DataFrame:
    return same_recordings(incremental.song_catalog(spark, root))
