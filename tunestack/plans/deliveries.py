"""Loads that add to a stored incremental star, and corrections of what it holds.

The star is a ``TableStore``: ``songs``, ``artists``, ``users``, ``time`` and
``songplays`` change together in one commit.  A load that stops before it leaves
the star as it was, and is simply run again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType

from tunestack.functions.calendar import calendar_parts
from tunestack.functions.events import EVENT_ORDER, known_user, plays
from tunestack.operators.keys import with_dense_id
from tunestack.operators.merge import insert_if_absent, merge_upsert_columns
from tunestack.plans import incremental
from tunestack.plans.incremental import FACT_COLUMNS, FACT_ORDER, PLAY_COLUMNS
from tunestack.plans.pipelines import LoadValidationError
from tunestack.schemas import ARTISTS, INCREMENTAL_SONGPLAYS, INCREMENTAL_TIME, INCREMENTAL_USERS, SONGS
from tunestack.session import work_path
from tunestack.sinks.files import stored_table
from tunestack.sinks.store import TableStore
from tunestack.sources import tables
from tunestack.sources.files import read_log_lines, read_song_json
from tunestack.sources.raw_lines import parse_lines

# Stored plays also keep their place in the session and what they were resolved by, so that they can be resolved again.
PLAYED = ["artist", "song", "length"]
STORED_SONGPLAYS = StructType([
    *INCREMENTAL_SONGPLAYS.fields, StructField("delivery", IntegerType()), StructField("itemInSession", IntegerType()),
    StructField("artist", StringType()), StructField("song", StringType()), StructField("length", DoubleType())])
FILE_SONGPLAYS = StructType([*INCREMENTAL_SONGPLAYS.fields, StructField("log_file", StringType())])
LOADED_FILES = StructType([
    StructField("log_file", StringType()), StructField("run", IntegerType()), StructField("rows", LongType()),
    StructField("plays", LongType()), StructField("matched_plays", LongType())])


def stored_catalog(store: TableStore) -> DataFrame:
    return incremental.build_catalog(store.read("songs", SONGS), store.read("artists", ARTISTS))


def _next_id(rows: DataFrame, key: str) -> int:
    return (rows.agg(F.max(key)).first()[0] or 0) + 1


def merge_delivery(store: TableStore, song_records: DataFrame, events: DataFrame, delivery: int) -> None:
    """Add a delivery of songs and logs to the star.

    New songs and artists are added, the first record of an id winning; stored
    ones keep their rows.  Then the delivery's plays are resolved against all
    stored songs, and numbered from the largest stored id on.  Known listeners
    keep their names and get the latest level.  The load fails, and changes
    nothing, if it brings plays and none of them resolves to a song and an artist.
    """
    added = {}
    for name, key, schema, build in (("songs", "song_id", SONGS, incremental.build_songs),
                                     ("artists", "artist_id", ARTISTS, incremental.build_artists)):
        new = insert_if_absent(store.read(name, schema), build(song_records), [key], [])
        added[name] = [*store.paths.get(name, []), store.write(new, name, sort_by=[key])]
    spark = store.spark
    catalog = incremental.build_catalog(spark.read.schema(SONGS).parquet(*added["songs"]),
                                        spark.read.schema(ARTISTS).parquet(*added["artists"]))
    fact = incremental.fact_rows(incremental.resolve_exact(plays(events).select(*PLAY_COLUMNS), catalog), *PLAYED)
    start = _next_id(store.read("songplays", STORED_SONGPLAYS), "songplay_id")
    numbered = with_dense_id(fact, [*FACT_ORDER, *PLAYED], "songplay_id", start=start)
    written = store.write(numbered.select("songplay_id", *FACT_COLUMNS, F.lit(delivery).alias("delivery"), "itemInSession", *PLAYED), "songplays")
    found = spark.read.schema(STORED_SONGPLAYS).parquet(written)
    if not found.isEmpty() and not incremental.matched_count(found).first()["passed"]:
        raise LoadValidationError("no play resolved to both a song and an artist")
    added["songplays"] = [*store.paths.get("songplays", []), written]

    times = plays(events).select(F.col("ts").alias("start_time"))
    time_start = _next_id(store.read("time", INCREMENTAL_TIME), "time_id")
    added["time"] = [*store.paths.get("time", []),
                     store.write(with_dense_id(times, ["start_time"], "time_id", start=time_start)
                                 .select("*", *calendar_parts(F.col("start_time"), "monday")), "time")]
    listeners = plays(events).where(known_user()).select(
        F.col("userId").alias("user_id"), F.col("firstName").alias("first_name"), F.col("lastName").alias("last_name"),
        "gender", "level", *EVENT_ORDER)
    users = merge_upsert_columns(store.read("users", INCREMENTAL_USERS), listeners, ["user_id"], list(EVENT_ORDER), ["level"])
    added["users"] = [store.write(users, "users", sort_by=["user_id"])]
    store.commit(added)


def merge_two_deliveries(spark: SparkSession, root: str, target: str | None = None) -> TableStore:
    """A star loaded from the first half of the catalog and last year's logs, and then from the rest."""
    store = TableStore(spark, target or work_path(spark, "merged-star"))
    records, events = tables.song_records(spark, root), tables.log_events(spark, root)
    late_song, late_log = F.col("source_file") >= "song_data/N", F.col("log_file") < "log_data/2026"
    merge_delivery(store, records.where(late_song), events.where(late_log), 1)
    merge_delivery(store, records.where(~late_song), events.where(~late_log), 2)
    return store


def incremental_star_merge(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """The stored plays after two deliveries, each resolved against the songs known when it came."""
    store = merge_two_deliveries(spark, root, target)
    return store.read("songplays", STORED_SONGPLAYS).select("songplay_id", *FACT_COLUMNS, "delivery")


# ------------------------------------------------------------ late catalog
def backfill_songs(store: TableStore) -> DataFrame:
    """Resolve stored plays without a song once more, against the songs now stored.

    Returns the corrected rows.  Only files that hold such rows are replaced.
    """
    fact = store.read("songplays", STORED_SONGPLAYS)
    open_plays = fact.where(F.col("song_id").isNull()).drop("song_id", "artist_id")
    found = incremental.resolve_exact(open_plays, stored_catalog(store))
    # Plays equal in all that the fact shows take their songs in order of id.
    shown = [c for c in FACT_COLUMNS if c not in ("song_id", "artist_id")] + ["delivery", "itemInSession"]
    alike = Window.partitionBy(*shown)
    placed = found.select("songplay_id", *shown, "song_id", "artist_id", *PLAYED,
                          F.row_number().over(alike.orderBy("songplay_id")).alias("nth"),
                          F.row_number().over(alike.orderBy("song_id", "artist_id", *PLAYED, "songplay_id")).alias("place"))
    # Nearly all plays are alone or in order and keep what they found; only the others are joined with their songs.
    columns = ["songplay_id", *shown, "song_id", "artist_id", *PLAYED]
    moved = placed.where("nth <> place")
    ids, songs = moved.select("songplay_id", *shown, "nth"), moved.select(*shown, "song_id", "artist_id", *PLAYED, F.col("place").alias("nth"))
    same = [ids[c].eqNullSafe(songs[c]) for c in [*shown, "nth"]]
    exchanged = ids.join(songs, same).select("songplay_id", *[ids[c] for c in shown], "song_id", "artist_id", *PLAYED)
    corrected = stored_table(placed.where("nth = place").select(*columns).unionByName(exchanged)
                             .where(F.col("song_id").isNotNull()), "corrected-plays")
    new = corrected.select("songplay_id", F.struct("song_id", "artist_id", *PLAYED).alias("new"))

    def correct(rows: DataFrame) -> DataFrame:
        return rows.join(new, "songplay_id", "left").select(*[
            F.when(F.col("new").isNotNull(), F.col("new")[c]).otherwise(F.col(c)).alias(c) if c in ("song_id", "artist_id", *PLAYED) else c
            for c in STORED_SONGPLAYS.names])

    if not corrected.isEmpty():
        holding = fact.select("songplay_id", F.col("_metadata.file_path").alias("file")).join(corrected, "songplay_id", "left_semi").select("file")
        store.commit({"songplays": store.rewritten("songplays", STORED_SONGPLAYS, holding, correct)})
    return corrected.select("songplay_id", "start_time", "user_id", "session_id", "song_id", "artist_id")


def late_catalog_backfill(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Plays of the first delivery whose songs came with the second, with their songs."""
    return backfill_songs(merge_two_deliveries(spark, root, target))


# ------------------------------------------------------- files not seen before
def load_new_files(store: TableStore, events: DataFrame, catalog: DataFrame) -> None:
    """Load every log file of ``events`` that the store's list of loaded files lacks.

    The list, with each file's counts, and the plays are committed together, so
    no file is lost or loaded twice, whenever a run stops.  Dates play no part:
    a file that comes late for a day long loaded is loaded too.
    """
    run = store.version + 1
    seen = store.read("loaded_files", LOADED_FILES)
    new = events.join(seen, "log_file", "left_anti")
    fact = incremental.fact_rows(incremental.resolve_exact(plays(new).select("log_file", *PLAY_COLUMNS), catalog), "log_file")
    start = _next_id(store.read("songplays", FILE_SONGPLAYS), "songplay_id")
    written = store.write(with_dense_id(fact, [*FACT_ORDER, "log_file"], "songplay_id", start=start)
                          .select("songplay_id", *FACT_COLUMNS, "log_file"), "songplays")
    counts = store.spark.read.schema(FILE_SONGPLAYS).parquet(written).groupBy("log_file").agg(F.count("*").alias("plays"), F.count("song_id").alias("matched_plays"))
    files = new.groupBy("log_file").agg(F.count("*").alias("rows")).join(counts, "log_file", "left").select(
        "log_file", F.lit(run).alias("run"), "rows", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("plays", "matched_plays")])
    store.commit({"songplays": [*store.paths.get("songplays", []), written],
                  "loaded_files": [*store.paths.get("loaded_files", []), store.write(files, "loaded_files")]})


def load_new_log_files(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """The list of loaded files after three runs, of which the first finds those of odd days only."""
    store = TableStore(spark, target or work_path(spark, "loaded-files"))
    events, catalog = tables.log_events(spark, root), incremental.song_catalog(spark, root)
    day = F.regexp_extract("log_file", r"\d{4}-\d{2}-(\d{2})[^/]*$", 1).cast("int")
    for found in (events.where(day % 2 == 1), events, events):
        load_new_files(store, found, catalog)
    return store.read("loaded_files", LOADED_FILES)


# ------------------------------------------------------------------- raw files
def load_raw_files(store: TableStore, songs: str, logs: str, delivery: int = 1) -> None:
    """Load all song and log files at any depth below two folders into the star.

    Lines that fail validation go to the table ``quarantine`` with their reason,
    which is kept even if the load fails.  Each line is parsed once.
    """
    parsed = stored_table(parse_lines(read_log_lines(store.spark, logs)), "parsed-lines")
    bad = parsed.where(F.col("reason").isNotNull()).select("file_path", "reason", "value")
    store.commit({"quarantine": [*store.paths.get("quarantine", []), store.write(bad, "quarantine")]})
    merge_delivery(store, read_song_json(store.spark, songs), parsed.where(F.col("reason").isNull()), delivery)


# ------------------------------------------- the same results as SQL (DuckDB)
# Songs and artists stored when each delivery's logs load: a stored id keeps its row.
_DELIVERED_SQL = f"""
WITH records AS (SELECT *, CASE WHEN source_file >= 'song_data/N' THEN 1 ELSE 2 END AS delivery FROM song_records),
songs AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY song_id ORDER BY delivery, source_file) AS rn FROM records) WHERE rn = 1),
artists AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY artist_id ORDER BY delivery, source_file) AS rn FROM records) WHERE rn = 1),
catalog AS (SELECT s.song_id, s.artist_id, a.artist_name, s.title, TRY_CAST(s.duration AS DECIMAL(10,5)) AS duration,
                   greatest(s.delivery, a.delivery) AS delivery FROM songs s JOIN artists a ON s.artist_id = a.artist_id),
best AS (SELECT d.delivery, artist_name, title, duration, min((song_id, artist_id)) AS m
         FROM catalog c JOIN (VALUES (1), (2)) d(delivery) ON c.delivery <= d.delivery GROUP BY ALL),
events AS (SELECT *, CASE WHEN log_file < 'log_data/2026' THEN 1 ELSE 2 END AS delivery FROM log_events WHERE page = 'NextSong'),
found AS (SELECT e.*, m[1] AS song_id, m[2] AS artist_id FROM events e LEFT JOIN best b
          ON e.delivery = b.delivery AND e.artist = b.artist_name AND e.song = b.title AND TRY_CAST(e.length AS DECIMAL(10,5)) = b.duration),
fact AS (SELECT row_number() OVER (ORDER BY delivery, ts NULLS FIRST, sessionId NULLS FIRST, itemInSession NULLS FIRST,
           userId NULLS FIRST, level NULLS FIRST, song_id NULLS FIRST, artist_id NULLS FIRST, location NULLS FIRST, userAgent NULLS FIRST)
           AS songplay_id, * FROM found)
"""

INCREMENTAL_STAR_MERGE_SQL = _DELIVERED_SQL + """
SELECT songplay_id, ts AS start_time, userId AS user_id, level, song_id, artist_id, CAST(sessionId AS VARCHAR) AS session_id,
       location, userAgent AS user_agent, delivery FROM fact
"""

LATE_CATALOG_BACKFILL_SQL = _DELIVERED_SQL + """,
again AS (SELECT f.ts, f.sessionId, f.itemInSession, f.userId, f.level, f.location, f.userAgent, f.delivery, songplay_id, m,
            row_number() OVER (PARTITION BY f.delivery, f.ts, f.sessionId, f.itemInSession, f.userId, f.level, f.location, f.userAgent ORDER BY songplay_id) AS nth,
            row_number() OVER (PARTITION BY f.delivery, f.ts, f.sessionId, f.itemInSession, f.userId, f.level, f.location, f.userAgent
                               ORDER BY m[1] NULLS FIRST, m[2] NULLS FIRST) AS song_nth
          FROM fact f LEFT JOIN best b ON b.delivery = 2 AND f.artist = b.artist_name AND f.song = b.title
            AND TRY_CAST(f.length AS DECIMAL(10,5)) = b.duration WHERE f.song_id IS NULL)
SELECT a.songplay_id, a.ts AS start_time, a.userId AS user_id, CAST(a.sessionId AS VARCHAR) AS session_id, b.m[1] AS song_id, b.m[2] AS artist_id
FROM again a JOIN again b ON a.nth = b.song_nth AND
  (a.delivery, a.ts, a.sessionId, a.itemInSession, a.userId, a.level, a.location, a.userAgent) IS NOT DISTINCT FROM
  (b.delivery, b.ts, b.sessionId, b.itemInSession, b.userId, b.level, b.location, b.userAgent)
WHERE b.m IS NOT NULL
"""

LOAD_NEW_LOG_FILES_SQL = f"""
SELECT log_file, CAST(CASE WHEN CAST(regexp_extract(log_file, '\\d{{4}}-\\d{{2}}-(\\d{{2}})[^/]*$', 1) AS INT) % 2 = 1 THEN 1 ELSE 2 END AS INT) AS run,
       count(*) AS rows, count(*) FILTER (WHERE page = 'NextSong') AS plays,
       count(*) FILTER (WHERE page = 'NextSong' AND m IS NOT NULL) AS matched_plays
FROM log_events p LEFT JOIN (SELECT name, title, duration, min((song_id, artist_id)) AS m
                             FROM ({incremental.SONG_CATALOG_SQL}) GROUP BY ALL) b
  ON p.artist = b.name AND p.song = b.title AND TRY_CAST(p.length AS DECIMAL(10,5)) = b.duration
GROUP BY log_file
"""
