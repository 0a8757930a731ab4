"""Keyed tables that streaming ``foreachBatch`` sinks update exactly once per batch.

A micro-batch writes only its own rows (already reduced to one row per key)
as a delta folder, then appends one record naming it to the table's commit
log.  A batch of several files may have rows for each file, named in ``FILE``.
The table is the merge of all committed deltas under the table's key
rule, ordered by batch id and file name -- last row wins, first-seen columns kept, or
counts added -- so a batch costs work in proportion to the batch, not to the
table.  ``compact`` folds the deltas into one snapshot that later reads start
from.  A batch whose id is already logged is skipped: when a restarted query
replays its last uncommitted batch, the table changes exactly once, and an
interrupted write leaves only a folder no commit names.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

_LOG = StructType([StructField("batch_id", LongType()), StructField("path", StringType())])
BATCH, FILE = "__batch_id", "__file"
_SNAPSHOT = "-snapshot"

# A merge takes every committed row tagged with ``BATCH`` and returns the table.
Merge = Callable[[DataFrame], DataFrame]


class DeltaTable:
    def __init__(self, spark: SparkSession, path: str, schema: StructType, merge: Merge):
        self.spark, self.path, self.schema, self.merge = spark, path, schema, merge
        self.stored = StructType([*schema.fields, StructField(FILE, StringType())])
        self.log_path = os.path.join(path, "_commits")
        self._entries: list | None = None

    def _log(self) -> list:
        """Committed deltas: read from storage once, then kept up to date by ``commit``."""
        if self._entries is None:
            try:
                self._entries = self.spark.read.schema(_LOG).parquet(self.log_path).collect()
            except Exception as err:
                if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
                    raise
                self._entries = []
        return self._entries

    def last_batch(self) -> int:
        return max((e.batch_id for e in self._log()), default=-1)

    def _rows(self) -> DataFrame:
        # A snapshot sorts after the delta of the same batch it folds in.
        entries = sorted(self._log(), key=lambda e: (e.batch_id, e.path.endswith(_SNAPSHOT)))
        start = max((i for i, e in enumerate(entries) if e.path.endswith(_SNAPSHOT)), default=0)
        frames = [self.spark.read.schema(self.stored).parquet(e.path)
                  .withColumn(BATCH, F.lit(e.batch_id)) for e in entries[start:]]
        if not frames:
            return (self.spark.createDataFrame([], self.stored)
                    .withColumn(BATCH, F.lit(0).cast("long")))
        out = frames[0]
        for frame in frames[1:]:
            out = out.unionByName(frame)
        return out

    def current(self) -> DataFrame:
        return self.merge(self._rows()).select(*self.schema.fieldNames())

    def _append(self, batch_id: int, df: DataFrame, suffix: str) -> None:
        folder = os.path.join(self.path, f"batch={batch_id}-{uuid.uuid4().hex[:8]}{suffix}")
        file = F.col(FILE) if FILE in df.columns else F.lit(None).cast("string").alias(FILE)
        df.select(*self.schema.fieldNames(), file).write.parquet(folder)
        self.spark.createDataFrame([(batch_id, folder)], _LOG).coalesce(1) \
            .write.mode("append").parquet(self.log_path)
        self._entries = [*self._log(), Row(batch_id=batch_id, path=folder)]

    def commit(self, batch_id: int, delta: DataFrame) -> bool:
        """Record ``delta`` as the rows of ``batch_id``; False if already committed."""
        if batch_id <= self.last_batch():
            return False
        self._append(batch_id, delta, "")
        return True

    def compact(self, sort_by: list[str] | None = None) -> None:
        """Fold all committed deltas into one snapshot (same content, fewer files)."""
        last = self.last_batch()
        if last < 0:
            return
        merged = self.current()
        if sort_by:
            merged = merged.sortWithinPartitions(*sort_by)
        self._append(last, merged, _SNAPSHOT)


def last_wins(keys: list[str]) -> Merge:
    """The row of the latest batch and file per key."""
    from tunestack.operators.merge import last_per_key

    def merge(rows: DataFrame) -> DataFrame:
        return last_per_key(rows, keys, [BATCH, FILE])
    return merge


def keep_first_update(keys: list[str], update: list[str]) -> Merge:
    """Values of the first batch and file per key, except ``update`` columns from the latest."""
    from tunestack.operators.merge import upsert_columns

    def merge(rows: DataFrame) -> DataFrame:
        return upsert_columns(rows, keys, [BATCH, FILE], update)
    return merge


def added(keys: list[str], counts: list[str]) -> Merge:
    """Counts summed over batches per key."""
    def merge(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*keys).agg(*[F.sum(c).cast("long").alias(c) for c in counts])
    return merge
