"""The staged star schema: raw inputs copied into staging tables, then built in bulk.

Unlike the incremental star, every run rebuilds from the sources:

* ``staging_events`` / ``staging_songs``: typed copies with dense ids.
* ``users``: one row per user id from *all* events (the empty logged-out id
  included), attributes of the user's latest event.
* ``songs``: distinct song tuples; a song id delivered with two titles keeps both.
* ``artists``: one row per artist id, attributes of its latest delivered record.
* ``time``: one calendar row per distinct event timestamp (Sunday = 0).
* ``songplays``: plays joined *independently* to artists by name and to songs
  by title, distinct, numbered from 0.  The two joins multiply rows when names
  or titles repeat; the audits and ``staged_plays_by_location_level`` show it.

Keep-latest rules are one ``max_by`` aggregation per key, which Spark combines
map-side; the helper-key-and-delete dance of a SQL warehouse is not needed, so
no helper key column is ever materialized.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tunestack.functions.calendar import calendar_parts
from tunestack.functions.events import EVENT_ORDER, plays, to_duration
from tunestack.operators.keys import with_dense_id
from tunestack.operators.merge import last_per_key
from tunestack.schemas import LOG_FIELD_NAMES, SONG_FIELD_NAMES
from tunestack.sinks.files import stored_table
from tunestack.sources import tables

STAGED_FACT_ORDER = ["start_time", "session_id", "artist_id", "song_id", "user_id",
                     "level", "location", "user_agent"]


# --------------------------------------------------------------------- staging
def stage_events(events: DataFrame, order_prefix: tuple = ("log_file",)) -> DataFrame:
    """Typed copy of the activity log with ``event_id`` 0.. in delivery order."""
    order = [*order_prefix, *EVENT_ORDER, *[c for c in LOG_FIELD_NAMES if c not in EVENT_ORDER]]
    staged = with_dense_id(events.select(*order_prefix, *LOG_FIELD_NAMES), order, "event_id")
    return staged.select("event_id", *LOG_FIELD_NAMES)


def stage_songs(song_records: DataFrame) -> DataFrame:
    """Typed copy of the song files with ``stage_song_id`` 0.. by source file."""
    staged = with_dense_id(song_records.select("source_file", *SONG_FIELD_NAMES),
                           ["source_file"], "stage_song_id")
    return staged.select("stage_song_id", *SONG_FIELD_NAMES)


# ------------------------------------------------------------------ dimensions
def build_users(events: DataFrame) -> DataFrame:
    """One row per user id of any event; attributes of the user's latest event."""
    rows = events.select(F.col("userId").alias("user_id"),
                         F.col("firstName").alias("first_name"),
                         F.col("lastName").alias("last_name"),
                         "gender", "level", *EVENT_ORDER)
    latest = last_per_key(rows, ["user_id"], list(EVENT_ORDER))
    return latest.select("user_id", "first_name", "last_name", "gender", "level")


def build_songs(song_records: DataFrame) -> DataFrame:
    """Distinct (song_id, title, artist_id, year, duration) tuples."""
    return song_records.select(
        "song_id", "title", "artist_id", "year",
        to_duration(F.col("duration")).alias("duration")).distinct()


def build_artists(song_records: DataFrame, order: str = "source_file") -> DataFrame:
    """One row per artist id from its latest delivered record.

    Delivery order is the source file, or the staging id (which follows it)
    when built from ``staging_songs``.
    """
    rows = song_records.select(
        "artist_id",
        F.col("artist_name").alias("name"),
        F.col("artist_location").alias("location"),
        F.col("artist_latitude").alias("latitude"),
        F.col("artist_longitude").alias("longitude"),
        order)
    return last_per_key(rows, ["artist_id"], [order]).drop(order)


def build_time(events: DataFrame) -> DataFrame:
    """One calendar row per distinct event timestamp, any page (Sunday = 0)."""
    return (events.select(F.col("ts").alias("start_time")).distinct()
            .select("start_time", *calendar_parts(F.col("start_time"), "sunday")))


# ---------------------------------------------------------------- resolution
def resolve_loose(play_rows: DataFrame, artists: DataFrame, songs: DataFrame) -> DataFrame:
    """Two independent left joins: artist name to artists, title to songs.

    Every (artist match, song match) pair of a play is kept, a missing side as
    null, so a play yields at least one row.  Only the join key and id of each
    dimension enter the joins.
    """
    a = artists.select(F.col("name").alias("__name"), "artist_id")
    s = songs.select(F.col("title").alias("__title"), "song_id")
    joined = (play_rows.join(a, play_rows["artist"] == a["__name"], "left")
              .join(s, play_rows["song"] == s["__title"], "left"))
    return joined.drop("__name", "__title")


def fact_rows(events: DataFrame, artists: DataFrame, songs: DataFrame) -> DataFrame:
    """The fact without ids: distinct play rows with every loosely matching artist and song."""
    play_rows = plays(events).select("ts", "userId", "level", "sessionId", "location", "userAgent", "artist", "song")
    return resolve_loose(play_rows, artists, songs).select(
        F.col("ts").alias("start_time"), F.col("userId").alias("user_id"), "level",
        "song_id", "artist_id", F.col("sessionId").alias("session_id"), "location",
        F.col("userAgent").alias("user_agent")).distinct()


def ids_by_names(dimension: DataFrame, key: str, name: str) -> DataFrame:
    """One row per non-null id, with its ``names`` and a struct ``same`` of the ids that have exactly these.

    ``same.id`` is the smallest of them, ``same.size`` their number.
    """
    named = dimension.where(F.col(key).isNotNull()).groupBy(key).agg(F.sort_array(F.collect_set(name)).alias("names"))
    same = named.groupBy("names").agg(F.struct(F.min(key).alias("id"), F.count(F.lit(1)).alias("size")).alias("same"))
    return named.join(same, "names").select(key, "names", "same")


def _one_for_all(dimension: DataFrame, key: str, name: str) -> DataFrame:
    """``name`` and, in place of ``key``, the struct ``same`` of each set of ids that it stands for."""
    sets = ids_by_names(dimension, key, name).select("names", "same").distinct()
    named = sets.select(F.explode("names").alias(name), F.col("same").alias(key))
    without_id = dimension.where(F.col(key).isNull()).select(name, F.lit(None).cast(named.schema[key].dataType).alias(key))
    return named.unionByName(without_id.distinct())


def grouped_fact_rows(events: DataFrame, artists: DataFrame, songs: DataFrame) -> DataFrame:
    """``fact_rows`` with one row for all songs of the same titles and all artists of the same name.

    A title that many songs share multiplies the fact, but not these rows.  Each
    stands for every pair of ``n_songs`` songs and ``n_artists`` artists, ``rows``
    in all; ``song_id`` and ``artist_id`` are the smallest ids (see ``ids_by_names``).
    Every row of the fact belongs to exactly one of them.
    """
    fact = fact_rows(events, _one_for_all(artists, "artist_id", "name"), _one_for_all(songs, "song_id", "title"))
    size = {c: F.coalesce(F.col(c)["size"], F.lit(1)) for c in ("song_id", "artist_id")}
    return fact.select(
        "start_time", "user_id", "level", F.col("song_id.id").alias("song_id"), F.col("artist_id.id").alias("artist_id"),
        "session_id", "location", "user_agent", size["song_id"].alias("n_songs"), size["artist_id"].alias("n_artists"),
        (size["song_id"] * size["artist_id"]).alias("rows"))


def numbered_songs(songs: DataFrame) -> DataFrame:
    """Distinct (title, song_id) with a ``number``, so that the songs of one title are a range of numbers."""
    return with_dense_id(songs.where(F.col("title").isNotNull()).select("title", "song_id").distinct(), ["title", "song_id"], "number")


def folded_songplays(events: DataFrame, artists: DataFrame, numbered: DataFrame) -> DataFrame:
    """The fact with one row for all songs of a play's title, from ``first`` to ``last`` in ``numbered``.

    Such a row takes as many ids as it has ``songs``, and ``songplay_id`` is the first of them.
    Only where several plays share start, session and artist may the ids of their songs
    interleave, so these plays have a row for each song, its ``song_id`` filled in.
    """
    ranges = numbered.groupBy("title").agg(F.min("number").alias("first"), F.max("number").alias("last"))
    names = artists.select(F.col("name").alias("artist"), "artist_id")
    moment = ["start_time", "session_id", "artist_id"]
    fields = [*moment, "user_id", "level", "location", "user_agent"]
    played = (plays(events).select(
        F.col("ts").alias("start_time"), F.col("userId").alias("user_id"), "level", F.col("sessionId").alias("session_id"),
        "location", F.col("userAgent").alias("user_agent"), "artist", F.col("song").alias("title"))
        .join(names, "artist", "left").join(ranges, "title", "left").select(*fields, "first", "last")
        .repartition(*moment).distinct())
    several = F.count(F.lit(1)).over(Window.partitionBy(*moment)) > 1
    apart = (played.withColumn("several", several)
             .select(*fields, "first", "last", F.explode_outer(F.when(F.col("several"), F.sequence("first", "last"))).alias("number")))
    rows = apart.join(F.broadcast(numbered.select("number", "song_id")), "number", "left").select(
        *fields, "song_id", *[F.when(F.col("number").isNull(), F.col(c)).alias(c) for c in ("first", "last")]).distinct()
    return with_dense_id(rows.withColumn("songs", F.coalesce(F.col("last") - F.col("first") + 1, F.lit(1))),
                         STAGED_FACT_ORDER, "songplay_id", size="songs")


def with_songs(folded: DataFrame, numbered: DataFrame) -> DataFrame:
    """One row for each song from ``first`` to ``last``, in the order and partitions of ``folded``.

    The ids of the catalog's songs are broadcast, so that the many rows are never shuffled.
    """
    ids = numbered.select("number", F.col("song_id").alias("__song_id"))
    each = folded.select("*", F.explode_outer(F.sequence("first", "last")).alias("number"))
    return (each.join(F.broadcast(ids), "number", "left")
            .withColumn("song_id", F.coalesce("song_id", "__song_id")).drop("__song_id"))


def build_songplays(events: DataFrame, artists: DataFrame, songs: DataFrame, layout: list[str] | None = None) -> DataFrame:
    """The fact with ``songplay_id`` 0.. in full-row order.

    With ``layout`` the rows are grouped and sorted by these columns (not the
    song), ready to be written: a title that many songs share makes far more rows than
    there are plays, so plays are put in order before their songs are written out.
    """
    numbered = numbered_songs(songs)
    folded = folded_songplays(events, artists, numbered)
    if layout:
        by = [*layout, *[c for c in ["songplay_id"] if c not in layout]]
        n = int(events.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        folded = folded.repartitionByRange(n, *by).sortWithinPartitions(*by)
    place = F.coalesce(F.col("number") - F.col("first"), F.lit(0))
    return with_songs(folded, numbered).select(
        (F.col("songplay_id") + place).alias("songplay_id"), "start_time", "user_id", "level", "song_id", "artist_id",
        "session_id", "location", "user_agent")


def songs_per_artist_counts(song_records: DataFrame) -> DataFrame:
    """Song records per artist id, copies and repeated song ids included."""
    return song_records.groupBy("artist_id").agg(F.count(F.lit(1)).alias("songs"))


# ------------------------------------------------------------ registered jobs
def log_events_staging(spark: SparkSession, root: str) -> DataFrame:
    return stored_table(stage_events(tables.log_events(spark, root)), "staging-events", sort_by=["event_id"])


def song_records_staging(spark: SparkSession, root: str) -> DataFrame:
    return stored_table(stage_songs(tables.song_records(spark, root)), "staging-songs")


def staged_users(spark: SparkSession, root: str) -> DataFrame:
    return build_users(tables.log_events(spark, root))


def staged_songs(spark: SparkSession, root: str) -> DataFrame:
    return build_songs(tables.song_records(spark, root))


def staged_artists(spark: SparkSession, root: str) -> DataFrame:
    return build_artists(tables.song_records(spark, root))


def staged_time(spark: SparkSession, root: str) -> DataFrame:
    return build_time(tables.log_events(spark, root))


def resolve_plays_loose(spark: SparkSession, root: str) -> DataFrame:
    records = tables.song_records(spark, root)
    play_rows = plays(tables.log_events(spark, root)).select(
        "ts", "sessionId", "itemInSession", "userId", "artist", "song")
    out = resolve_loose(play_rows, build_artists(records), build_songs(records))
    return out.select("ts", "sessionId", "itemInSession", "userId", "artist_id", "song_id")


def songplays_laid_out(spark: SparkSession, root: str, layout: list[str]) -> DataFrame:
    """The fact from the raw tables, its rows in the order in which they are to be stored."""
    records = tables.song_records(spark, root)
    return build_songplays(tables.log_events(spark, root), build_artists(records), build_songs(records), layout)


def staged_songplays(spark: SparkSession, root: str) -> DataFrame:
    return stored_table(songplays_laid_out(spark, root, ["location", "level"]), "staged-songplays")


def staged_plays_by_location_level(spark: SparkSession, root: str) -> DataFrame:
    """Staged fact rows per (location, level), paid first.

    The ids do not change the count, so it is taken without numbering the rows,
    and songs of one title are counted together.
    """
    records = tables.song_records(spark, root)
    fact = grouped_fact_rows(tables.log_events(spark, root), build_artists(records), build_songs(records))
    return (fact.groupBy("location", "level")
            .agg(F.coalesce(F.sum(F.when(F.col("level").isNotNull(), F.col("rows"))), F.lit(0)).alias("plays"))
            .orderBy(F.col("level").desc_nulls_first(), F.col("location").asc_nulls_first()))


def songs_per_artist(spark: SparkSession, root: str) -> DataFrame:
    return songs_per_artist_counts(tables.song_records(spark, root))


# ------------------------------------------- the same results as SQL (DuckDB)
LOG_EVENTS_STAGING_SQL = """
SELECT row_number() OVER (ORDER BY log_file, ts, sessionId, itemInSession,
         artist NULLS FIRST, auth NULLS FIRST, firstName NULLS FIRST, gender NULLS FIRST,
         lastName NULLS FIRST, length NULLS FIRST, level NULLS FIRST, location NULLS FIRST,
         method NULLS FIRST, page NULLS FIRST, registration NULLS FIRST, song NULLS FIRST,
         status NULLS FIRST, userAgent NULLS FIRST, userId NULLS FIRST) - 1 AS event_id,
       artist, auth, firstName, gender, itemInSession, lastName, length, level, location,
       method, page, registration, sessionId, song, status, ts, userAgent, userId
FROM log_events
"""

SONG_RECORDS_STAGING_SQL = """
SELECT row_number() OVER (ORDER BY source_file) - 1 AS stage_song_id,
       num_songs, artist_id, artist_latitude, artist_longitude, artist_location,
       artist_name, song_id, title, duration, year
FROM song_records
"""

STAGED_USERS_SQL = """
SELECT userId AS user_id, firstName AS first_name, lastName AS last_name, gender, level
FROM (SELECT *, row_number() OVER (
        PARTITION BY userId ORDER BY ts DESC, sessionId DESC, itemInSession DESC,
        firstName DESC NULLS LAST, lastName DESC NULLS LAST, gender DESC NULLS LAST,
        level DESC NULLS LAST) AS rn
      FROM log_events) WHERE rn = 1
"""

STAGED_SONGS_SQL = """
SELECT DISTINCT song_id, title, artist_id, year, TRY_CAST(duration AS DECIMAL(10,5)) AS duration
FROM song_records
"""

STAGED_ARTISTS_SQL = """
SELECT artist_id, artist_name AS name, artist_location AS location,
       artist_latitude AS latitude, artist_longitude AS longitude
FROM (SELECT *, row_number() OVER (PARTITION BY artist_id ORDER BY source_file DESC) AS rn
      FROM song_records) WHERE rn = 1
"""

STAGED_TIME_SQL = """
SELECT ts AS start_time,
       CAST(hour(epoch_ms(ts)) AS INT) AS hour, CAST(day(epoch_ms(ts)) AS INT) AS day,
       CAST(week(epoch_ms(ts)) AS INT) AS week, CAST(month(epoch_ms(ts)) AS INT) AS month,
       CAST(year(epoch_ms(ts)) AS INT) AS year, CAST(dayofweek(epoch_ms(ts)) AS INT) AS weekday
FROM (SELECT DISTINCT ts FROM log_events)
"""

RESOLVE_PLAYS_LOOSE_SQL = f"""
SELECT p.ts, p.sessionId, p.itemInSession, p.userId, a.artist_id, s.song_id
FROM log_events p
LEFT JOIN ({STAGED_ARTISTS_SQL}) a ON p.artist = a.name
LEFT JOIN ({STAGED_SONGS_SQL}) s ON p.song = s.title
WHERE p.page = 'NextSong'
"""

_STAGED_FACT_ROWS_SQL = f"""
SELECT DISTINCT p.ts AS start_time, p.userId AS user_id, p.level, s.song_id, a.artist_id,
       p.sessionId AS session_id, p.location, p.userAgent AS user_agent
FROM log_events p
LEFT JOIN ({STAGED_ARTISTS_SQL}) a ON p.artist = a.name
LEFT JOIN ({STAGED_SONGS_SQL}) s ON p.song = s.title
WHERE p.page = 'NextSong'
"""

STAGED_SONGPLAYS_SQL = f"""
SELECT row_number() OVER (ORDER BY start_time NULLS FIRST, session_id NULLS FIRST,
         artist_id NULLS FIRST, song_id NULLS FIRST, user_id NULLS FIRST, level NULLS FIRST,
         location NULLS FIRST, user_agent NULLS FIRST) - 1 AS songplay_id,
       start_time, user_id, level, song_id, artist_id, session_id, location, user_agent
FROM ({_STAGED_FACT_ROWS_SQL})
"""

STAGED_PLAYS_BY_LOCATION_LEVEL_SQL = f"""
SELECT location, level, count(level) AS plays FROM ({_STAGED_FACT_ROWS_SQL})
GROUP BY location, level ORDER BY level DESC NULLS FIRST, location NULLS FIRST
"""

SONGS_PER_ARTIST_SQL = """
SELECT artist_id, count(*) AS songs FROM song_records GROUP BY artist_id
"""
