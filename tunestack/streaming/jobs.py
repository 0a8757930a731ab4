"""Structured Streaming loads over daily log and CSV files as they arrive.

Sources read the landing folder's files oldest first and never split a file
between micro-batches.  A file that arrives alone is a batch of its own; of a
backlog a batch takes files up to ``BATCH_BYTES``, so that many small files don't
cost a batch each.  Keyed tables still get the rows of each file apart.  Sinks are
exactly-once: append-only results use the Parquet file sink (its metadata log
commits files with the checkpoint); keyed results go through ``DeltaTable``
inside ``foreachBatch``, each batch writing only its own reduced rows.  Every query keeps its
progress and state in its checkpoint folder, so a restart continues where the
last committed batch ended.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from tunestack.functions.calendar import file_date, utc_date
from tunestack.functions.events import has_artist, known_user, plays
from tunestack.operators.merge import last_per_key, upsert_columns
from tunestack.plans import incremental, serving
from tunestack.schemas import (
    CSV_RECORD, INCREMENTAL_USERS, LOG_FIELD_NAMES, LOG_RECORD, SONGS_PER_SESSION,
    USER_SONGS_PER_SESSION, USERS_PER_SONG,
)
from tunestack.session import checkpoint_root
from tunestack.streaming.versioned import FILE, DeltaTable, added, keep_first_update, last_wins

ARRIVAL = ["log_file", "ts", "sessionId", "itemInSession"]
BATCH_BYTES = 1 << 30


# ---------------------------------------------------------------------- sources
def _batch_limit(files_per_batch: int | None) -> dict[str, int]:
    return {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {"maxBytesPerTrigger": BATCH_BYTES}


def log_file_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """Rows of ``log_data/YYYY/MM/*.json`` files under ``landing``, tagged with their file.

    Jobs that keep the first copy of an event need ``files_per_batch=1``: which of
    the copies in one batch comes first is not known.
    """
    pattern = os.path.join(landing, "log_data", "*", "*", "*.json")
    return (spark.readStream.schema(LOG_RECORD)
            .options(**_batch_limit(files_per_batch))
            .option("mode", "FAILFAST")
            .json(pattern)
            .withColumn("log_file",
                        F.regexp_extract(F.col("_metadata.file_path"), r"(log_data/.*)$", 1)))


def csv_file_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """Rows of ``event_data/*.csv`` files under ``landing``, tagged with their file."""
    pattern = os.path.join(landing, "event_data", "*.csv")
    return (spark.readStream.schema(CSV_RECORD)
            .options(header="true", escape='"', quote='"', encoding="UTF-8", mode="FAILFAST",
                     **_batch_limit(files_per_batch))
            .csv(pattern)
            .withColumn("source_file",
                        F.regexp_extract(F.col("_metadata.file_path"), r"(event_data/.*)$", 1)))


STATE = {
    # On disk, so that it may outgrow an executor's memory.
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # A restart goes on from the last batch; each older one kept would hold files of its own.
    "spark.sql.streaming.minBatchesToRetain": "2",
}


def _start(writer, checkpoint: str) -> StreamingQuery:
    """Start a query that ends with the files present now, its state kept as ``STATE`` says."""
    conf = SparkSession.active().conf
    before = {name: conf.get(name) for name in STATE}
    try:
        for name, value in STATE.items():
            conf.set(name, value)
        return writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    finally:
        for name, value in before.items():
            conf.set(name, value)


def event_key() -> Column:
    """128 bits that stand for all 18 fields of an event (nulls equal), so that few bytes an event are kept as state."""
    fields = F.to_json(F.struct(*LOG_FIELD_NAMES), {"ignoreNullFields": "false"})
    return F.substring(F.unhex(F.sha2(fields, 256)), 1, 16)


# ------------------------------------------------------------------------ jobs
def append_songplays(stream: DataFrame, song_records: DataFrame, out: str,
                     checkpoint: str) -> StreamingQuery:
    """Resolve each arriving play against the catalog and append it to the fact.

    The reduced catalog (one row per name, title and duration) is computed and
    checkpointed once; every micro-batch joins against the stored copy
    instead of re-deriving it from the song records.
    """
    checkpoint_root(stream.sparkSession)
    best = incremental.best_exact_matches(
        incremental.catalog_from_records(song_records)).checkpoint(eager=True)
    resolved = incremental.resolve_with_matches(
        plays(stream).select("ts", "userId", "level", "sessionId", "location", "userAgent",
                             "artist", "song", "length"), best)
    fact = resolved.select(
        F.col("ts").alias("start_time"), F.col("userId").alias("user_id"), "level",
        "song_id", "artist_id", F.col("sessionId").cast("string").alias("session_id"),
        "location", F.col("userAgent").alias("user_agent"))
    return _start(fact.writeStream.format("parquet").option("path", out), checkpoint)


def users_table(spark: SparkSession, path: str) -> DeltaTable:
    """Users dimension: first-seen names and gender, level of the latest play."""
    return DeltaTable(spark, path, INCREMENTAL_USERS, keep_first_update(["user_id"], ["level"]))


def upsert_users(stream: DataFrame, table: DeltaTable, checkpoint: str) -> StreamingQuery:
    """Insert new listeners; for known ones update only the level (last play wins)."""
    rows = (plays(stream).where(known_user())
            .select(F.col("userId").alias("user_id"), F.col("firstName").alias("first_name"),
                    F.col("lastName").alias("last_name"), "gender", "level", *ARRIVAL, F.col("log_file").alias(FILE)))

    def merge(batch: DataFrame, batch_id: int) -> None:
        table.commit(batch_id, upsert_columns(batch, [FILE, "user_id"], ARRIVAL, ["level"]))

    return _start(rows.writeStream.foreachBatch(merge), checkpoint)


LOCATION_LEVEL = StructType([StructField("location", StringType()),
                             StructField("level", StringType()),
                             StructField("plays", LongType())])


def location_level_table(spark: SparkSession, path: str) -> DeltaTable:
    """Running counts per (location, level), added up over files."""
    return DeltaTable(spark, path, LOCATION_LEVEL, added(["location", "level"], ["plays"]))


def running_plays_by_location_level(stream: DataFrame, table: DeltaTable,
                                    checkpoint: str) -> StreamingQuery:
    """Running play counts per (location, level), to which each file adds its own.

    The counts of each file live in the query's state store.  A file arrives
    whole, so its counts are emitted once, as its part of the batch's delta.
    """
    counts = plays(stream).groupBy(F.col("log_file").alias(FILE), "location", "level").agg(F.count("level").alias("plays"))

    def merge(batch: DataFrame, batch_id: int) -> None:
        table.commit(batch_id, batch)

    return _start(counts.writeStream.outputMode("update").foreachBatch(merge), checkpoint)


DAILY_LATE = StructType([StructField("event_date", DateType()),
                         StructField("plays", LongType()), StructField("dropped", LongType())])


def daily_late_table(spark: SparkSession, path: str) -> DeltaTable:
    """Daily accepted and dropped plays, added up over batches."""
    return DeltaTable(spark, path, DAILY_LATE, added(["event_date"], ["plays", "dropped"]))


def daily_plays_late_limit(stream: DataFrame, table: DeltaTable, checkpoint: str,
                           max_days_late: int = 2) -> StreamingQuery:
    """Daily plays by event date, accepting rows filed at most ``max_days_late`` days late.

    Each play (all 18 fields) counts once, as accepted if any of its copies is, and
    else as dropped for its date.  Two keys tell this in whatever order the copies come:
    one for a play seen at all, one for a play seen in time.  So a batch may hold many files.
    Each batch records its own counts (``dropped`` is negative where a play dropped before
    is accepted now); the table adds them up.
    """
    event_date = utc_date(F.col("ts"))
    in_time = event_date >= F.date_sub(file_date(F.col("log_file")), max_days_late)
    first = plays(stream).select(
        event_key().alias("event"), event_date.alias("event_date"),
        F.explode(F.when(in_time, F.array(F.lit(False), F.lit(True))).otherwise(F.array(F.lit(False)))).alias("accepted"),
    ).dropDuplicates(["event", "accepted"])

    def merge(batch: DataFrame, batch_id: int) -> None:
        accepted = F.count_if("accepted")
        fresh = batch.groupBy("event_date").agg(
            accepted.alias("plays"), (F.count_if(~F.col("accepted")) - accepted).alias("dropped"))
        table.commit(batch_id, fresh)

    return _start(first.writeStream.foreachBatch(merge), checkpoint)


def dedup_events(stream: DataFrame, out: str, checkpoint: str) -> StreamingQuery:
    """Pass each event (18 fields, nulls equal) through once, tagged with its first file.

    The keys of events seen are kept as state for good, so a copy is known however late it
    comes, and no late event is lost.
    """
    first = (stream.withColumn("event", event_key()).dropDuplicates(["event"])
             .select(*LOG_FIELD_NAMES, F.col("log_file").alias("first_file")))
    return _start(first.writeStream.format("parquet").option("path", out), checkpoint)


SERVING_SCHEMAS = {
    "songs_per_session": SONGS_PER_SESSION,
    "user_songs_per_session": USER_SONGS_PER_SESSION,
    "users_per_song": USERS_PER_SONG,
}
SERVING_KEYS = {
    "songs_per_session": ["sessionId", "itemInSession", "song"],
    "user_songs_per_session": ["userId", "sessionId", "itemInSession"],
    "users_per_song": ["song", "userId"],
}


def serving_tables(spark: SparkSession, root: str) -> dict[str, DeltaTable]:
    """The three serving tables, last write per key winning."""
    return {name: DeltaTable(spark, os.path.join(root, name), schema,
                             last_wins(SERVING_KEYS[name]))
            for name, schema in SERVING_SCHEMAS.items()}


def upsert_serving(stream: DataFrame, stores: dict[str, DeltaTable],
                   checkpoint: str) -> StreamingQuery:
    """Upsert each arriving CSV file's plays into the three serving tables.

    A batch's delta per table is each file's last row per key in arrival order.
    ``DeltaTable.compact`` (sorted by the lookup key) gives the stored layout
    of the batch-built tables.
    """
    def merge(batch: DataFrame, batch_id: int) -> None:
        play_rows = has_artist(batch).persist()
        try:
            for name, store in stores.items():
                rows = serving.prepared_rows(name, play_rows, serving.CSV_ARRIVAL).withColumn(FILE, F.col("source_file"))
                store.commit(batch_id, last_per_key(rows, [FILE, *SERVING_KEYS[name]], serving.CSV_ARRIVAL))
        finally:
            play_rows.unpersist()

    return _start(stream.writeStream.foreachBatch(merge), checkpoint)


def run(query: StreamingQuery) -> None:
    """Block until an available-now query has drained its input; raise its error."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()

