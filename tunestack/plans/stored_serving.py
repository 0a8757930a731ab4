"""Lookups on stored serving tables that open only the files that can hold the key.

Each table is sorted by its lookup key over files, and a small index beside it
has the lowest and highest key of every file.  Tables and indexes are published
in one commit, so they always belong together.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tunestack.plans import serving
from tunestack.schemas import TABLES
from tunestack.session import work_path
from tunestack.sinks.store import TableStore
from tunestack.sources import tables


def lookup_key(name: str) -> str:
    return serving.SERVING_LAYOUT[name][0][0]


def _ranges_schema(name: str) -> StructType:
    key = TABLES[name][lookup_key(name)].dataType
    return StructType([StructField("file", StringType()), StructField("low", key), StructField("high", key)])


def store_tables(store: TableStore, csv_rows: DataFrame, partitions: int | None = None) -> None:
    """Write the three serving tables and the key range of each of their files."""
    rows, changes = serving.serving_plays(csv_rows), {}
    for name, (cluster, sort) in serving.SERVING_LAYOUT.items():
        path = store.write(serving.build_table(name, rows), name, cluster_by=cluster, sort_by=sort, partitions=partitions)
        written = store.spark.read.schema(TABLES[name]).parquet(path)
        key = lookup_key(name)
        ranges = written.groupBy(F.col("_metadata.file_path").alias("file")).agg(F.min(key).alias("low"), F.max(key).alias("high"))
        changes |= {name: [path], f"{name}_ranges": [store.write(ranges.coalesce(1), f"{name}_ranges")]}
    store.commit(changes)


def rows_with_key(store: TableStore, name: str, value: int | str) -> DataFrame:
    """Rows of a stored table with one lookup key.  Other files aren't opened."""
    ranges = store.read(f"{name}_ranges", _ranges_schema(name)).where(F.lit(value).between(F.col("low"), F.col("high")))
    files = [unquote(r["file"]) for r in ranges.select("file").collect()]
    if not files:
        return store.spark.createDataFrame([], TABLES[name])
    return store.read_files(name, TABLES[name], files).where(F.col(lookup_key(name)) == F.lit(value))


def stored_session_playlist(spark: SparkSession, root: str, user_id: int = 100, session_id: int | None = None,
                            target: str | None = None) -> DataFrame:
    """Store the serving tables and answer a listener's playlist (of the first session, if none is given) from them."""
    store = TableStore(spark, target or work_path(spark, "stored-serving"))
    store_tables(store, tables.csv_events(spark, root))
    return serving.lookup_user_session(rows_with_key(store, "user_songs_per_session", user_id), user_id, session_id)


# The same result as SQL (DuckDB).
STORED_SESSION_PLAYLIST_SQL = serving.USER_SESSION_PLAYLIST_SQL
