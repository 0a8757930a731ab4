"""The incremental star schema: dimensions merged by key rules, one fact row per play.

Conflict rules of the incremental load:

* ``songs``, ``artists``: insert-if-absent -- the first delivered record per id
  (smallest source file) wins and is never changed.
* ``users``: insert new listeners; for known ones update only ``level``: names
  and gender from the first play, level from the last.
* ``time``: appended, one calendar row per play (duplicates kept).
* ``songplays``: appended, one row per play, resolved to a catalog song and
  artist only when artist name, title and duration all match exactly.

Builders take DataFrames and return DataFrames; the ``(spark, root)`` functions
at the bottom read the raw tables under ``root`` and are the registered jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestack.functions.calendar import calendar_parts
from tunestack.functions.events import EVENT_ORDER, known_user, plays, to_duration
from tunestack.operators.keys import with_dense_id
from tunestack.operators.merge import first_per_key, upsert_columns
from tunestack.operators.ranking import argmax_key
from tunestack.sources import tables

FACT_COLUMNS = ["start_time", "user_id", "level", "song_id", "artist_id",
                "session_id", "location", "user_agent"]
# What a play is resolved and stored by.
PLAY_COLUMNS = ["ts", "userId", "level", "sessionId", "itemInSession", "location", "userAgent", "artist", "song", "length"]
FACT_ORDER = ["start_time", "sessionId", "itemInSession", *FACT_COLUMNS[1:]]


# ------------------------------------------------------------------ dimensions
def build_songs(song_records: DataFrame) -> DataFrame:
    """One row per song id from its first delivered record (smallest source file)."""
    rows = song_records.select(
        "song_id", "title", "artist_id", "year",
        to_duration(F.col("duration")).alias("duration"), "source_file")
    return first_per_key(rows, ["song_id"], ["source_file"]).drop("source_file")


def build_artists(song_records: DataFrame) -> DataFrame:
    """One row per artist id from its first delivered record (smallest source file)."""
    rows = song_records.select(
        "artist_id",
        F.col("artist_name").alias("name"),
        F.col("artist_location").alias("location"),
        F.col("artist_latitude").alias("latitude"),
        F.col("artist_longitude").alias("longitude"),
        "source_file")
    return first_per_key(rows, ["artist_id"], ["source_file"]).drop("source_file")


def build_time(events: DataFrame) -> DataFrame:
    """One calendar row per play, numbered 1.. in ascending ts (Monday = 0)."""
    rows = plays(events).select(F.col("ts").alias("start_time"),
                                *calendar_parts(F.col("ts"), "monday"))
    return with_dense_id(rows, ["start_time"], "time_id", start=1)


def build_users(events: DataFrame) -> DataFrame:
    """Listeners who played songs: first-seen names and gender, latest level."""
    rows = (plays(events).where(known_user())
            .select(F.col("userId").alias("user_id"),
                    F.col("firstName").alias("first_name"),
                    F.col("lastName").alias("last_name"),
                    "gender", "level", *EVENT_ORDER))
    merged = upsert_columns(rows, ["user_id"], list(EVENT_ORDER), ["level"])
    return merged.select("user_id", "first_name", "last_name", "gender", "level")


def build_catalog(songs: DataFrame, artists: DataFrame) -> DataFrame:
    """Songs joined to their artists' attributes (inner join on artist id)."""
    return songs.join(artists, "artist_id", "inner").select(
        "song_id", "title", "artist_id", "year", "duration",
        "name", "location", "latitude", "longitude")


# ---------------------------------------------------------------- resolution
def best_exact_matches(catalog: DataFrame) -> DataFrame:
    """One catalog entry per (artist name, title, duration): the smallest ids.

    Reducing the catalog before the join keeps the join from multiplying plays
    when several catalog rows share the triple.
    """
    return (catalog.groupBy("name", "title", "duration")
            .agg(F.min(F.struct("song_id", "artist_id")).alias("m"))
            .select("name", "title", "duration", "m.song_id", "m.artist_id"))


def resolve_exact(play_rows: DataFrame, catalog: DataFrame) -> DataFrame:
    """Attach ``song_id``/``artist_id`` to every play, or nulls when nothing matches.

    Exact text on artist name and title, and duration equal to the play length
    rounded to five decimals.  A left join on a key-unique right side: never
    adds or drops a play.  Spark broadcasts the catalog side when its measured
    size is under the broadcast threshold and shuffles both sides otherwise;
    AQE splits hot keys (a few hit songs draw several percent of all plays).
    """
    return resolve_with_matches(play_rows, best_exact_matches(catalog))


def resolve_with_matches(play_rows: DataFrame, best: DataFrame) -> DataFrame:
    """The join step of ``resolve_exact``, given the reduced catalog."""
    keyed = play_rows.withColumn("__dur", to_duration(F.col("length")))
    cond = ((keyed["artist"] == best["name"]) & (keyed["song"] == best["title"])
            & (keyed["__dur"] == best["duration"]))
    return keyed.join(best, cond, "left").drop("__dur", "name", "title", "duration")


def catalog_from_records(song_records: DataFrame) -> DataFrame:
    return build_catalog(build_songs(song_records), build_artists(song_records))


def fact_rows(resolved: DataFrame, *others: str) -> DataFrame:
    """Resolved plays under the fact's column names, with the columns that order them and ``others``."""
    return resolved.select(
        *others, F.col("ts").alias("start_time"), F.col("userId").alias("user_id"), "level",
        "song_id", "artist_id", F.col("sessionId").cast("string").alias("session_id"),
        "location", F.col("userAgent").alias("user_agent"), "sessionId", "itemInSession")


def build_songplays(events: DataFrame, song_records: DataFrame, with_ids: bool = True,
                    start: int = 1) -> DataFrame:
    """The fact table: one row per play, resolved by exact match, ids 1.. in event order."""
    fact = fact_rows(resolve_exact(plays(events).select(*PLAY_COLUMNS), catalog_from_records(song_records)))
    if not with_ids:
        return fact.select(*FACT_COLUMNS)
    return with_dense_id(fact, FACT_ORDER, "songplay_id", start=start).select("songplay_id", *FACT_COLUMNS)


# ------------------------------------------------------------------- analyses
def count_by_location_level(fact: DataFrame) -> DataFrame:
    """Rows per (location, level), counting non-null levels; paid first."""
    return (fact.groupBy("location", "level").agg(F.count("level").alias("plays"))
            .orderBy(F.col("level").desc_nulls_first(), F.col("location").asc_nulls_first()))


def distinct_song_ids(fact: DataFrame) -> DataFrame:
    """Distinct song ids, ascending in binary order, the unresolved (null) group last."""
    return fact.select("song_id").distinct().orderBy(F.col("song_id").asc_nulls_last())


def matched_count(fact: DataFrame) -> DataFrame:
    """One row: plays resolved to both ids, and whether there is at least one."""
    matched = F.count_if(F.col("song_id").isNotNull() & F.col("artist_id").isNotNull())
    return fact.agg(matched.alias("matched")).select(
        "matched", (F.col("matched") > 0).alias("passed"))


# ------------------------------------------------------------ registered jobs
def incremental_songs(spark: SparkSession, root: str) -> DataFrame:
    return build_songs(tables.song_records(spark, root))


def incremental_artists(spark: SparkSession, root: str) -> DataFrame:
    return build_artists(tables.song_records(spark, root))


def incremental_time(spark: SparkSession, root: str) -> DataFrame:
    return build_time(tables.log_events(spark, root))


def incremental_users(spark: SparkSession, root: str) -> DataFrame:
    return build_users(tables.log_events(spark, root))


def incremental_songplays(spark: SparkSession, root: str) -> DataFrame:
    return build_songplays(tables.log_events(spark, root), tables.song_records(spark, root))


def song_catalog(spark: SparkSession, root: str) -> DataFrame:
    return catalog_from_records(tables.song_records(spark, root))


def resolve_plays_exact(spark: SparkSession, root: str) -> DataFrame:
    play_rows = plays(tables.log_events(spark, root)).select(
        "ts", "userId", "sessionId", "itemInSession", "artist", "song", "length")
    return resolve_exact(play_rows, song_catalog(spark, root))


def plays_by_location_level(spark: SparkSession, root: str) -> DataFrame:
    """Plays per listener location and level over the incremental fact.

    The fact holds one row per play with ``location`` and ``level`` copied from
    the play, so the count reads just those two columns of the plays: no song
    resolution or key assignment is planned for it.
    """
    fact = plays(tables.log_events(spark, root)).select("location", "level")
    return count_by_location_level(fact)


def played_song_ids(spark: SparkSession, root: str) -> DataFrame:
    fact = build_songplays(tables.log_events(spark, root), tables.song_records(spark, root),
                           with_ids=False)
    return distinct_song_ids(fact)


def matched_play_count(spark: SparkSession, root: str) -> DataFrame:
    fact = build_songplays(tables.log_events(spark, root), tables.song_records(spark, root),
                           with_ids=False)
    return matched_count(fact)


def song_by_id(spark: SparkSession, root: str, song_id: str | None = None) -> DataFrame:
    """The songs-dimension row of one song id (default: the smallest id)."""
    records = tables.song_records(spark, root)
    songs = build_songs(records)
    if song_id is not None:
        return songs.where(F.col("song_id") == F.lit(song_id))
    wanted = records.agg(F.min("song_id").alias("song_id"))
    return songs.join(wanted, "song_id", "left_semi")


def artist_by_id(spark: SparkSession, root: str, artist_id: str | None = None) -> DataFrame:
    """The artists-dimension row of one artist id (default: the id with most records)."""
    records = tables.song_records(spark, root)
    artists = build_artists(records)
    if artist_id is not None:
        return artists.where(F.col("artist_id") == F.lit(artist_id))
    return artists.join(argmax_key(records, "artist_id"), "artist_id", "left_semi")


def songplays_for_song(spark: SparkSession, root: str, song_id: str | None = None) -> DataFrame:
    """Every fact row resolved to one song (default: the most played song id)."""
    fact = incremental_songplays(spark, root)
    if song_id is not None:
        picked = fact.where(F.col("song_id") == F.lit(song_id))
    else:
        picked = fact.join(argmax_key(fact, "song_id"), "song_id", "left_semi")
    return picked.select("songplay_id", *FACT_COLUMNS).orderBy("songplay_id")


def fact_preview(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The first ``n`` fact rows by songplay id.

    Ids follow the play time, so only plays up to the ``n``-th time are resolved and numbered.
    """
    events = tables.log_events(spark, root)
    times = plays(events).select("ts").orderBy(F.col("ts").asc_nulls_first()).limit(n)
    last = times.agg(F.max("ts")).first()[0]
    early = events.where(F.col("ts").isNull() | (F.col("ts") <= F.lit(last)))
    return build_songplays(early, tables.song_records(spark, root)).orderBy("songplay_id").limit(n)


# ------------------------------------------- the same results as SQL (DuckDB)
# Statements of the same results over views named like the raw tables.  Tests run them in
# DuckDB and compare with the Spark jobs.
INCREMENTAL_SONGS_SQL = """
SELECT song_id, title, artist_id, year, TRY_CAST(duration AS DECIMAL(10,5)) AS duration
FROM (SELECT *, row_number() OVER (PARTITION BY song_id ORDER BY source_file) AS rn
      FROM song_records) WHERE rn = 1
"""

INCREMENTAL_ARTISTS_SQL = """
SELECT artist_id, artist_name AS name, artist_location AS location,
       artist_latitude AS latitude, artist_longitude AS longitude
FROM (SELECT *, row_number() OVER (PARTITION BY artist_id ORDER BY source_file) AS rn
      FROM song_records) WHERE rn = 1
"""

SONG_CATALOG_SQL = f"""
SELECT s.song_id, s.title, s.artist_id, s.year, s.duration,
       a.name, a.location, a.latitude, a.longitude
FROM ({INCREMENTAL_SONGS_SQL}) s JOIN ({INCREMENTAL_ARTISTS_SQL}) a ON s.artist_id = a.artist_id
"""

INCREMENTAL_TIME_SQL = """
SELECT row_number() OVER (ORDER BY ts) AS time_id, ts AS start_time,
       CAST(hour(epoch_ms(ts)) AS INT) AS hour, CAST(day(epoch_ms(ts)) AS INT) AS day,
       CAST(week(epoch_ms(ts)) AS INT) AS week, CAST(month(epoch_ms(ts)) AS INT) AS month,
       CAST(year(epoch_ms(ts)) AS INT) AS year, CAST(isodow(epoch_ms(ts)) - 1 AS INT) AS weekday
FROM log_events WHERE page = 'NextSong'
"""

INCREMENTAL_USERS_SQL = """
WITH p AS (SELECT * FROM log_events
           WHERE page = 'NextSong' AND userId IS NOT NULL AND userId <> ''),
f AS (SELECT userId, firstName, lastName, gender, row_number() OVER (
        PARTITION BY userId ORDER BY ts, sessionId, itemInSession, firstName NULLS FIRST,
        lastName NULLS FIRST, gender NULLS FIRST) AS rn FROM p),
l AS (SELECT userId, level, row_number() OVER (
        PARTITION BY userId ORDER BY ts DESC, sessionId DESC, itemInSession DESC,
        level DESC NULLS LAST) AS rn FROM p)
SELECT f.userId AS user_id, f.firstName AS first_name, f.lastName AS last_name, f.gender,
       l.level
FROM f JOIN l ON f.userId = l.userId AND l.rn = 1 WHERE f.rn = 1
"""

RESOLVE_PLAYS_EXACT_SQL = f"""
WITH best AS (
  SELECT name, title, duration, song_id, artist_id FROM (
    SELECT *, row_number() OVER (PARTITION BY name, title, duration
                                 ORDER BY song_id, artist_id) AS rn
    FROM ({SONG_CATALOG_SQL})) WHERE rn = 1)
SELECT p.ts, p.userId, p.sessionId, p.itemInSession, p.artist, p.song, p.length,
       b.song_id, b.artist_id
FROM log_events p LEFT JOIN best b
  ON p.artist = b.name AND p.song = b.title
 AND TRY_CAST(p.length AS DECIMAL(10,5)) = b.duration
WHERE p.page = 'NextSong'
"""

INCREMENTAL_SONGPLAYS_SQL = f"""
WITH r AS (
  SELECT p.*, b.song_id, b.artist_id FROM log_events p LEFT JOIN (
    SELECT name, title, duration, song_id, artist_id FROM (
      SELECT *, row_number() OVER (PARTITION BY name, title, duration
                                   ORDER BY song_id, artist_id) AS rn
      FROM ({SONG_CATALOG_SQL})) WHERE rn = 1) b
    ON p.artist = b.name AND p.song = b.title
   AND TRY_CAST(p.length AS DECIMAL(10,5)) = b.duration
  WHERE p.page = 'NextSong')
SELECT row_number() OVER (ORDER BY ts, sessionId, itemInSession, userId NULLS FIRST,
         level NULLS FIRST, song_id NULLS FIRST, artist_id NULLS FIRST,
         CAST(sessionId AS VARCHAR) NULLS FIRST, location NULLS FIRST,
         userAgent NULLS FIRST) AS songplay_id,
       ts AS start_time, userId AS user_id, level, song_id, artist_id,
       CAST(sessionId AS VARCHAR) AS session_id, location, userAgent AS user_agent
FROM r
"""

PLAYS_BY_LOCATION_LEVEL_SQL = """
SELECT location, level, count(level) AS plays
FROM log_events WHERE page = 'NextSong'
GROUP BY location, level
ORDER BY level DESC NULLS FIRST, location NULLS FIRST
"""

PLAYED_SONG_IDS_SQL = f"""
SELECT DISTINCT song_id FROM ({INCREMENTAL_SONGPLAYS_SQL}) ORDER BY song_id NULLS LAST
"""

MATCHED_PLAY_COUNT_SQL = f"""
SELECT count(*) FILTER (WHERE song_id IS NOT NULL AND artist_id IS NOT NULL) AS matched,
       count(*) FILTER (WHERE song_id IS NOT NULL AND artist_id IS NOT NULL) > 0 AS passed
FROM ({INCREMENTAL_SONGPLAYS_SQL})
"""

SONG_BY_ID_SQL = f"""
SELECT * FROM ({INCREMENTAL_SONGS_SQL})
WHERE song_id = (SELECT min(song_id) FROM song_records)
"""

ARTIST_BY_ID_SQL = f"""
SELECT * FROM ({INCREMENTAL_ARTISTS_SQL})
WHERE artist_id = (SELECT artist_id FROM song_records GROUP BY artist_id
                   ORDER BY count(*) DESC, artist_id LIMIT 1)
"""

SONGPLAYS_FOR_SONG_SQL = f"""
WITH f AS ({INCREMENTAL_SONGPLAYS_SQL})
SELECT * FROM f WHERE song_id = (SELECT song_id FROM f WHERE song_id IS NOT NULL
                                 GROUP BY song_id ORDER BY count(*) DESC, song_id LIMIT 1)
ORDER BY songplay_id
"""

FACT_PREVIEW_SQL = f"""
SELECT * FROM ({INCREMENTAL_SONGPLAYS_SQL}) ORDER BY songplay_id LIMIT 5
"""
