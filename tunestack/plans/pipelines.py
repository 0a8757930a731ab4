"""End-to-end loads: the incremental star, the staged star and the serving tables.

Tables are Parquet folders under a target folder (by default a fresh folder in
the cluster's checkpoint location).  Nothing is updated in place: each load
writes new folders and publishes them by writing a manifest last, so a failed
run leaves no table marked final.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tunestack.functions.calendar import calendar_parts, file_date
from tunestack.functions.events import EVENT_ORDER, known_user, plays
from tunestack.operators.keys import with_dense_id
from tunestack.operators.merge import merge_keep_first, merge_upsert_columns
from tunestack.operators.quality import duplicate_keys, union_all
from tunestack.plans import audits, incremental, serving, staged
from tunestack.schemas import TABLES
from tunestack.session import checkpoint_root, work_path
from tunestack.sinks.files import read_play_csv, with_file_position, write_play_csv, write_table
from tunestack.sources import tables

MANIFEST = StructType([StructField("table_name", StringType()), StructField("rows", LongType())])


class LoadValidationError(RuntimeError):
    """A load produced tables that fail its validation; nothing was published."""


def _manifest(spark: SparkSession, counts: dict[str, int]) -> DataFrame:
    return spark.createDataFrame([(k, int(v)) for k, v in counts.items()], MANIFEST)


def _write_counted(df: DataFrame, path: str, **layout) -> int:
    write_table(df, path, **layout)
    return df.sparkSession.read.parquet(path).count()


# ============================================================ incremental star
def load_incremental_star(spark: SparkSession, song_records: DataFrame, events: DataFrame,
                          target: str) -> DataFrame:
    """Load the catalog, then the logs, into a new incremental star under ``target``.

    Songs and artists are written first and plays are resolved against the
    written tables.  The load fails, publishing nothing, when no play resolves
    to both a song and an artist.
    """
    paths = {name: os.path.join(target, name) for name in
             ("songs", "artists", "users", "time", "songplays")}
    counts = {
        "songs": _write_counted(incremental.build_songs(song_records), paths["songs"],
                                sort_by=["song_id"]),
        "artists": _write_counted(incremental.build_artists(song_records), paths["artists"],
                                  sort_by=["artist_id"]),
    }
    catalog = incremental.build_catalog(spark.read.parquet(paths["songs"]),
                                        spark.read.parquet(paths["artists"]))
    counts["users"] = _write_counted(incremental.build_users(events), paths["users"])
    counts["time"] = _write_counted(incremental.build_time(events), paths["time"])
    fact = _fact_from_catalog(events, catalog, start=1)
    counts["songplays"] = _write_counted(fact, paths["songplays"])
    matched = (incremental.matched_count(spark.read.parquet(paths["songplays"]))
               .first()["matched"])
    if not matched:
        raise LoadValidationError("no play resolved to both a song and an artist")
    manifest = _manifest(spark, counts)
    manifest.coalesce(1).write.parquet(os.path.join(target, "_manifest"))
    return spark.read.parquet(os.path.join(target, "_manifest"))


def _fact_from_catalog(events: DataFrame, catalog: DataFrame, start) -> DataFrame:
    fact = incremental.fact_rows(incremental.resolve_exact(plays(events).select(*incremental.PLAY_COLUMNS), catalog))
    return with_dense_id(fact, incremental.FACT_ORDER, "songplay_id", start=start).select(
        "songplay_id", *incremental.FACT_COLUMNS)


def incremental_star_load(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    return load_incremental_star(spark, tables.song_records(spark, root),
                                 tables.log_events(spark, root),
                                 target or work_path(spark, "incremental_star"))


# ------------------------------------------------------- day-by-day with resume
COMMITS = StructType([
    StructField("sequence", LongType()), StructField("batch", StringType()), StructField("songplays_max_id", LongType()),
    StructField("songplays", StringType()), StructField("time", StringType()),
    StructField("users", StringType()), StructField("songs", StringType()),
    StructField("artists", StringType()),
])


def _committed(spark: SparkSession, target: str) -> list:
    log = os.path.join(target, "_commits")
    try:
        return sorted(spark.read.schema(COMMITS).parquet(log).collect(), key=lambda r: r.sequence)
    except Exception as err:  # no commit yet
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return []
        raise


def batch_dates(events: DataFrame) -> list[str]:
    """The log-file dates present, ascending: one small row per day."""
    days = events.select(file_date(F.col("log_file")).alias("d")).distinct().orderBy("d")
    return [r.d.isoformat() for r in days.collect()]


def _merge_catalog(spark: SparkSession, song_records: DataFrame, target: str, last) -> tuple[str, str]:
    """Folders of the songs and artists once the keys new in ``song_records`` are added.

    Stored rows never change, and a table without new keys keeps its folder.
    """
    attempt = uuid.uuid4().hex[:8]
    paths = []
    for name, key, build, path in (
            ("songs", "song_id", incremental.build_songs, last and last.songs),
            ("artists", "artist_id", incremental.build_artists, last and last.artists)):
        schema, rows = TABLES[f"incremental_{name}"], build(song_records)
        stored = spark.createDataFrame([], schema)
        if path:
            stored, rows = spark.read.schema(schema).parquet(path), rows.where(F.col(key).isNotNull())
        if not path or not rows.join(stored, key, "left_anti").isEmpty():
            path = os.path.join(target, name, attempt)
            write_table(merge_keep_first(stored, rows, [key], []), path, sort_by=[key])
        paths.append(path)
    return tuple(paths)


def _commit(spark: SparkSession, target: str, *record) -> None:
    spark.createDataFrame([record], COMMITS).coalesce(1).write.mode("append").parquet(
        os.path.join(target, "_commits"))


def load_incremental_by_day(spark: SparkSession, song_records: DataFrame, events: DataFrame,
                            target: str, max_batches: int | None = None) -> DataFrame:
    """Load the logs one log-file date at a time, committing after each date.

    Songs and artists delivered since the last run are added first, so later
    plays resolve to them; plays loaded before stay as they are.
    The pending dates are resolved and numbered in one pass -- ids run over
    (date, ts, sessionId, itemInSession) from the largest committed id -- and
    written partitioned by date into a new attempt folder.  Then each date is
    committed in order: the users dimension is merged with that date's plays
    and one commit record naming the date's fact, time and users folders is
    appended.  A restart reads the commit log, skips committed dates and
    renumbers the rest from the last committed id, which yields the same ids a
    single run gives; folders of an interrupted attempt are never named by a
    commit, so readers never see them.  ``max_batches`` stops after that many
    new dates (to pause a long backfill).
    """
    commits = _committed(spark, target)
    done = {c.batch for c in commits}
    last = commits[-1] if commits else None
    catalog_paths = _merge_catalog(spark, song_records, target, last)
    fact_parts = [c.songplays for c in commits if c.songplays]
    days = [d for d in batch_dates(events) if d not in done]
    if max_batches is not None:
        days = days[:max_batches]
    if days:
        _load_days(spark, events, target, catalog_paths, days,
                   last.songplays_max_id if last else 0, last.users if last else None,
                   fact_parts, len(commits))
    elif last and catalog_paths != (last.songs, last.artists):
        _commit(spark, target, len(commits), last.batch, last.songplays_max_id, "", "", last.users,
                *catalog_paths)
    if not fact_parts:
        return spark.createDataFrame([], TABLES["incremental_songplays"])
    return spark.read.parquet(*fact_parts).select("songplay_id", *incremental.FACT_COLUMNS)


def _load_days(spark, events, target, catalog_paths, days, max_id, users_path, fact_parts,
               sequence):
    checkpoint_root(spark)
    catalog = incremental.build_catalog(spark.read.parquet(catalog_paths[0]),
                                        spark.read.parquet(catalog_paths[1]))
    best = incremental.best_exact_matches(catalog).checkpoint(eager=True)
    pending = (plays(events).withColumn("batch", file_date(F.col("log_file")).cast("string"))
               .where(F.col("batch").isin(days)))
    attempt = f"attempt={uuid.uuid4().hex[:8]}"
    # Facts of every pending date, numbered in one pass, stored by date.
    fact = incremental.fact_rows(
        incremental.resolve_with_matches(pending.select("batch", *incremental.PLAY_COLUMNS), best), "batch")
    order = ["batch", *incremental.FACT_ORDER]
    numbered = with_dense_id(fact, order, "songplay_id", start=max_id + 1)
    fact_root = os.path.join(target, "songplays", attempt)
    (numbered.select("songplay_id", *incremental.FACT_COLUMNS, "batch")
     .repartitionByRange("batch", "songplay_id").write.partitionBy("batch").parquet(fact_root))
    time_root = os.path.join(target, "time", attempt)
    (pending.select("batch", F.col("ts").alias("start_time"),
                    *calendar_parts(F.col("ts"), "monday"))
     .repartitionByRange("batch", "start_time").write.partitionBy("batch").parquet(time_root))
    users_root = os.path.join(target, "user_plays", attempt)
    user_rows = (pending.where(known_user())
                 .select("batch", F.col("userId").alias("user_id"),
                         F.col("firstName").alias("first_name"),
                         F.col("lastName").alias("last_name"), "gender", "level", *EVENT_ORDER))
    user_plays = user_rows.drop("batch").schema
    # Ranges split a day over several tasks, also where one listener has most of it.
    (user_rows.repartitionByRange("batch", *EVENT_ORDER)
     .write.partitionBy("batch").parquet(users_root))
    # Largest id per date: one small row per date (the folder names are read back as dates).
    maxes = {str(r.batch): r.m for r in spark.read.parquet(fact_root).groupBy("batch")
             .agg(F.max("songplay_id").alias("m")).collect()}
    for sequence, day in enumerate(days, sequence):
        fact_path = os.path.join(fact_root, f"batch={day}")
        time_path = os.path.join(time_root, f"batch={day}")
        stored = (spark.read.schema(TABLES["incremental_users"]).parquet(users_path)
                  if users_path else spark.createDataFrame([], TABLES["incremental_users"]))
        day_users = os.path.join(users_root, f"batch={day}")
        new_users = os.path.join(target, "users", attempt, f"batch={day}")
        if day in maxes:
            merged = merge_upsert_columns(stored, spark.read.schema(user_plays).parquet(day_users),
                                          ["user_id"],
                                          list(EVENT_ORDER), ["level"])
            write_table(merged, new_users, sort_by=["user_id"])
            users_path = new_users
            max_id = maxes[day]
            fact_parts.append(fact_path)
        _commit(spark, target, sequence, day, max_id, fact_path if day in maxes else "",
                time_path if day in maxes else "", users_path or "", *catalog_paths)


def incremental_star_resume(spark: SparkSession, root: str, target: str | None = None,
                            max_batches: int | None = None) -> DataFrame:
    return load_incremental_by_day(spark, tables.song_records(spark, root),
                                   tables.log_events(spark, root),
                                   target or work_path(spark, "incremental_by_day"),
                                   max_batches)


def songplay_ids_across_loads(spark: SparkSession, root: str, cutoff: str = "2026-01-01",
                              target: str | None = None) -> DataFrame:
    """Dense songplay ids over two loads split at a log-file date.

    The first load is stored; the second reads the largest stored id and
    continues from it, as a later load of the star would.
    """
    target = target or work_path(spark, "songplay_ids")
    rows = plays(tables.log_events(spark, root)).select(
        F.col("ts").alias("start_time"), F.col("userId").alias("user_id"),
        F.col("sessionId").cast("string").alias("session_id"), "sessionId", "itemInSession",
        (file_date(F.col("log_file")) < F.lit(cutoff).cast("date")).alias("__first"))
    order = ["start_time", "sessionId", "itemInSession", "user_id"]
    first_path = os.path.join(target, "load=1")
    first = with_dense_id(rows.where("__first"), order, "songplay_id", start=1)
    write_table(first.select("songplay_id", F.lit(1).alias("load"), "start_time", "user_id",
                             "session_id"), first_path)
    stored = spark.read.parquet(first_path)
    stored_max = stored.agg(F.coalesce(F.max("songplay_id"), F.lit(0))).first()[0]
    second = with_dense_id(rows.where(~F.col("__first")), order, "songplay_id",
                           start=stored_max + 1)
    return stored.unionByName(second.select("songplay_id", F.lit(2).alias("load"),
                                            "start_time", "user_id", "session_id"))


# ================================================================= staged star
def build_staged_star(spark: SparkSession, song_records: DataFrame, events: DataFrame,
                      target: str) -> DataFrame:
    """Stage the raw inputs, build and clean the dimensions, then the fact.

    Order of work: the two staging tables; then users, songs, artists and time
    from the staging tables (keep-latest rules applied as aggregations, so no
    helper key column is ever written); then songplays from the staged events
    and the *cleaned* artists and songs, stored grouped by location and sorted
    by level.  Completeness and duplicate-key audits are written beside.
    """
    p = {name: os.path.join(target, name) for name in
         ("staging_events", "staging_songs", "users", "songs", "artists", "time",
          "songplays", "audit_completeness", "audit_duplicate_keys")}
    counts = {
        "staging_events": _write_counted(staged.stage_events(events), p["staging_events"]),
        "staging_songs": _write_counted(staged.stage_songs(song_records), p["staging_songs"]),
    }
    st_events = spark.read.parquet(p["staging_events"])
    st_songs = spark.read.parquet(p["staging_songs"])
    counts["users"] = _write_counted(staged.build_users(st_events), p["users"],
                                     sort_by=["user_id"])
    counts["songs"] = _write_counted(staged.build_songs(st_songs), p["songs"],
                                     sort_by=["song_id"])
    counts["artists"] = _write_counted(staged.build_artists(st_songs, "stage_song_id"),
                                       p["artists"], sort_by=["artist_id"])
    counts["time"] = _write_counted(staged.build_time(st_events), p["time"],
                                    sort_by=["start_time"])
    users, songs = spark.read.parquet(p["users"]), spark.read.parquet(p["songs"])
    artists, time = spark.read.parquet(p["artists"]), spark.read.parquet(p["time"])
    fact = staged.build_songplays(st_events, artists, songs, layout=["location", "level"])
    counts["songplays"] = _write_counted(fact, p["songplays"])
    audits.completeness(st_songs, st_events, artists, songs, users).write.parquet(
        p["audit_completeness"])
    union_all([duplicate_keys(users, "user_id", "users"),
               duplicate_keys(time, "start_time", "time"),
               duplicate_keys(artists, "artist_id", "artists"),
               duplicate_keys(songs, "song_id", "songs")]).write.parquet(p["audit_duplicate_keys"])
    _manifest(spark, counts).coalesce(1).write.parquet(os.path.join(target, "_manifest"))
    return spark.read.parquet(os.path.join(target, "_manifest"))


def staged_star_build(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    return build_staged_star(spark, tables.song_records(spark, root),
                             tables.log_events(spark, root),
                             target or work_path(spark, "staged_star"))


# ============================================================== serving tables
def build_serving(spark: SparkSession, csv_rows: DataFrame, target: str) -> DataFrame:
    """Flatten CSV events into the play file, load the three tables from it, answer lookups.

    The play file has no delivery column, so it is written in order of arrival
    and a row's place in it tells which of two came later.
    The lookups run to completion on the stored tables (their rows are not
    pulled to the driver); any error is raised, never swallowed.
    """
    play_path = os.path.join(target, "play_file")
    write_play_csv(serving.serving_plays(csv_rows), play_path, order=serving.CSV_ARRIVAL)
    play_rows = with_file_position(read_play_csv(spark, play_path), "position")
    counts = {}
    built = {
        "songs_per_session": serving.build_songs_per_session(play_rows, ["position"]),
        "user_songs_per_session": serving.build_user_songs_per_session(play_rows, ["position"]),
        "users_per_song": serving.build_users_per_song(play_rows, ["position"]),
    }
    stored = {}
    for name, df in built.items():
        cluster, sort = serving.SERVING_LAYOUT[name]
        path = os.path.join(target, name)
        counts[name] = _write_counted(df, path, cluster_by=cluster, sort_by=sort)
        stored[name] = spark.read.parquet(path)
    counts["play_file"] = play_rows.count()
    for answer in (serving.lookup_song_at_item(stored["songs_per_session"]),
                   serving.lookup_user_session(stored["user_songs_per_session"]),
                   serving.lookup_listeners(stored["users_per_song"])):
        answer.write.format("noop").mode("overwrite").save()
    _manifest(spark, counts).coalesce(1).write.parquet(os.path.join(target, "_manifest"))
    return spark.read.parquet(os.path.join(target, "_manifest"))


def serving_tables_build(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    return build_serving(spark, tables.csv_events(spark, root),
                         target or work_path(spark, "serving"))


# ======================================================================= reset
RESET_SOURCES = {
    "incremental_songplays": "log_events", "incremental_users": "log_events",
    "incremental_songs": "song_records", "incremental_artists": "song_records",
    "incremental_time": "log_events", "staging_events": "log_events",
    "staging_songs": "song_records", "staged_songplays": "log_events",
    "staged_users": "log_events", "staged_songs": "song_records",
    "staged_artists": "song_records", "staged_time": "log_events",
    "songs_per_session": "csv_events", "user_songs_per_session": "csv_events",
    "users_per_song": "csv_events",
}


def reset_star_schema(spark: SparkSession, namespace: str, location: str) -> DataFrame:
    """Create ``namespace`` and drop and recreate every table empty with its types.

    The namespace and its tables live under ``location`` (never the session's
    working folder); tables are external Parquet tables in new, empty folders,
    so dropping a previous definition never deletes its data.
    Returns one row per table with its column count and (zero) rows.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}` LOCATION '{location}'")
    for name, schema in TABLES.items():
        spark.sql(f"DROP TABLE IF EXISTS `{namespace}`.`{name}`")
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        path = os.path.join(location, name)
        spark.sql(f"CREATE TABLE `{namespace}`.`{name}` ({cols}) USING parquet "
                  f"LOCATION '{path}'")
    return union_all([
        spark.table(f"`{namespace}`.`{name}`").agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(name).alias("table_name"),
                F.lit(len(schema.fields)).alias("columns"), "rows")
        for name, schema in TABLES.items()])


def star_schema_reset(spark: SparkSession, root: str, namespace: str = "tunestack",
                      location: str | None = None) -> DataFrame:
    """Reset every table, and report what the next load will read into each.

    ``source_rows`` counts the raw table that feeds it.
    """
    reset = reset_star_schema(spark, namespace, location or work_path(spark, "reset"))
    sizes = union_all([
        tables.read_table(spark, root, src).agg(F.count(F.lit(1)).alias("source_rows"))
        .withColumn("source_table", F.lit(src))
        for src in sorted(set(RESET_SOURCES.values()))])
    mapping = spark.createDataFrame(list(RESET_SOURCES.items()), "table_name string, source_table string")
    return (reset.join(mapping, "table_name").join(sizes, "source_table")
            .select("table_name", "columns", "rows", "source_table", "source_rows"))


# ------------------------------------------- the same results as SQL (DuckDB)
INCREMENTAL_STAR_LOAD_SQL = f"""
SELECT 'songs' AS table_name, (SELECT count(*) FROM ({incremental.INCREMENTAL_SONGS_SQL})) AS rows
UNION ALL SELECT 'artists', (SELECT count(*) FROM ({incremental.INCREMENTAL_ARTISTS_SQL}))
UNION ALL SELECT 'users', (SELECT count(*) FROM ({incremental.INCREMENTAL_USERS_SQL}))
UNION ALL SELECT 'time', (SELECT count(*) FROM log_events WHERE page = 'NextSong')
UNION ALL SELECT 'songplays', (SELECT count(*) FROM log_events WHERE page = 'NextSong')
"""

INCREMENTAL_STAR_RESUME_SQL = f"""
WITH r AS (
  SELECT p.*, b.song_id, b.artist_id,
         CAST(regexp_extract(p.log_file, '(\\d{{4}}-\\d{{2}}-\\d{{2}})[^/]*$', 1) AS DATE) AS batch
  FROM log_events p LEFT JOIN (
    SELECT name, title, duration, song_id, artist_id FROM (
      SELECT *, row_number() OVER (PARTITION BY name, title, duration
                                   ORDER BY song_id, artist_id) AS rn
      FROM ({incremental.SONG_CATALOG_SQL})) WHERE rn = 1) b
    ON p.artist = b.name AND p.song = b.title
   AND TRY_CAST(p.length AS DECIMAL(10,5)) = b.duration
  WHERE p.page = 'NextSong')
SELECT row_number() OVER (ORDER BY batch, ts, sessionId, itemInSession, userId NULLS FIRST,
         level NULLS FIRST, song_id NULLS FIRST, artist_id NULLS FIRST,
         CAST(sessionId AS VARCHAR) NULLS FIRST, location NULLS FIRST,
         userAgent NULLS FIRST) AS songplay_id,
       ts AS start_time, userId AS user_id, level, song_id, artist_id,
       CAST(sessionId AS VARCHAR) AS session_id, location, userAgent AS user_agent
FROM r
"""

SONGPLAY_IDS_ACROSS_LOADS_SQL = """
SELECT row_number() OVER (ORDER BY load, ts, sessionId, itemInSession, userId NULLS FIRST)
         AS songplay_id,
       load, ts AS start_time, userId AS user_id, CAST(sessionId AS VARCHAR) AS session_id
FROM (SELECT *, CASE WHEN CAST(regexp_extract(log_file, '(\\d{4}-\\d{2}-\\d{2})[^/]*$', 1) AS DATE)
                      < DATE '2026-01-01' THEN 1 ELSE 2 END AS load
      FROM log_events WHERE page = 'NextSong')
"""

STAGED_STAR_BUILD_SQL = f"""
SELECT 'staging_events' AS table_name, (SELECT count(*) FROM log_events) AS rows
UNION ALL SELECT 'staging_songs', (SELECT count(*) FROM song_records)
UNION ALL SELECT 'users', (SELECT count(*) FROM ({staged.STAGED_USERS_SQL}))
UNION ALL SELECT 'songs', (SELECT count(*) FROM ({staged.STAGED_SONGS_SQL}))
UNION ALL SELECT 'artists', (SELECT count(*) FROM ({staged.STAGED_ARTISTS_SQL}))
UNION ALL SELECT 'time', (SELECT count(*) FROM ({staged.STAGED_TIME_SQL}))
UNION ALL SELECT 'songplays', (SELECT count(*) FROM ({staged.STAGED_SONGPLAYS_SQL}))
"""

SERVING_TABLES_BUILD_SQL = f"""
SELECT 'songs_per_session' AS table_name,
       (SELECT count(*) FROM (SELECT DISTINCT sessionId, itemInSession, song
                              FROM ({serving.PLAY_CSV_EXPORT_SQL}))) AS rows
UNION ALL SELECT 'user_songs_per_session',
       (SELECT count(*) FROM (SELECT DISTINCT userId, sessionId, itemInSession
                              FROM ({serving.PLAY_CSV_EXPORT_SQL}) WHERE userId IS NOT NULL))
UNION ALL SELECT 'users_per_song',
       (SELECT count(*) FROM (SELECT DISTINCT song, userId
                              FROM ({serving.PLAY_CSV_EXPORT_SQL}) WHERE userId IS NOT NULL))
UNION ALL SELECT 'play_file', (SELECT count(*) FROM ({serving.PLAY_CSV_EXPORT_SQL}))
"""
