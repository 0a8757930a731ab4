"""Key-merge operators: the conflict rules of a keyed table, as aggregations.

Parquet tables have no primary keys, ``MERGE`` or row deletes, so each rule is
an aggregation keyed by the table's key:

* ``first_per_key``   -- insert-if-absent: the first row per key wins.
* ``last_per_key``    -- plain upsert: the last row per key wins.
* ``upsert_columns``  -- insert new keys; on conflict update only some columns.
* ``insert_if_absent``-- append only batch keys that the target lacks.

All are ``min_by``/``max_by`` aggregates, which Spark evaluates partially on
the map side: a key holding a third of all rows is reduced to one row per task
before the shuffle, so hot keys cost no more than cold ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _cols(names: Sequence) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in names]


def _pick(df: DataFrame, keys: Sequence[str], order: Sequence, pick) -> DataFrame:
    values = [c for c in df.columns if c not in keys]
    if not values:
        return df.select(*keys).distinct()
    # The order is extended by the row's own values: rows tied on the order
    # then resolve deterministically (the greatest or smallest tuple).
    order_key = F.struct(*_cols(order), F.struct(*[F.col(c) for c in values]))
    agg = pick(F.struct(*[F.col(c) for c in values]), order_key).alias("__row")
    return df.groupBy(*keys).agg(agg).select(*keys, "__row.*").select(*df.columns)


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence) -> DataFrame:
    """One row per key: the one that sorts first in ``order``."""
    return _pick(df, keys, order, F.min_by)


def last_per_key(df: DataFrame, keys: Sequence[str], order: Sequence) -> DataFrame:
    """One row per key: the one that sorts last in ``order``."""
    return _pick(df, keys, order, F.max_by)


def upsert_columns(df: DataFrame, keys: Sequence[str], order: Sequence,
                   update: Sequence[str]) -> DataFrame:
    """One row per key; ``update`` columns from the last row, others from the first."""
    kept = [c for c in df.columns if c not in keys and c not in update]
    aggs = []
    # As in ``_pick``, ties on the order resolve by the picked values themselves.
    if kept:
        first = F.struct(*[F.col(c) for c in kept])
        aggs.append(F.min_by(first, F.struct(*_cols(order), first)).alias("__first"))
    if update:
        last = F.struct(*[F.col(c) for c in update])
        aggs.append(F.max_by(last, F.struct(*_cols(order), last)).alias("__last"))
    out = df.groupBy(*keys).agg(*aggs)
    parts = list(keys) + (["__first.*"] if kept else []) + (["__last.*"] if update else [])
    return out.select(*parts).select(*df.columns)


def insert_if_absent(target: DataFrame, batch: DataFrame, keys: Sequence[str],
                     order: Sequence) -> DataFrame:
    """Rows to append: the first batch row of every key the target does not hold."""
    fresh = first_per_key(batch, keys, order)
    return fresh.join(target.select(*keys), list(keys), "left_anti")


def merge_keep_first(target: DataFrame, batch: DataFrame, keys: Sequence[str],
                     order: Sequence) -> DataFrame:
    """The table after an insert-if-absent load: stored rows never change."""
    return target.unionByName(insert_if_absent(target, batch, keys, order))


def merge_upsert_columns(target: DataFrame, batch: DataFrame, keys: Sequence[str],
                         order: Sequence, update: Sequence[str]) -> DataFrame:
    """The table after an ``ON CONFLICT DO UPDATE SET update`` load.

    Stored rows precede the batch: they are tagged 0 and batch rows 1 ahead of
    the caller's order, so kept columns stay as stored and updated columns take
    the batch's last value.
    """
    extra = [c for c in order if isinstance(c, str) and c not in target.columns]
    tagged = (target.withColumn("__stage", F.lit(0))
              .unionByName(batch.select(*target.columns, *extra).withColumn("__stage", F.lit(1)),
                           allowMissingColumns=True))
    merged = upsert_columns(tagged, keys, [F.col("__stage"), *order], update)
    return merged.select(*target.columns)


def merge_last_wins(target: DataFrame, batch: DataFrame, keys: Sequence[str],
                    order: Sequence, partition_by: Sequence[str] | None = None) -> DataFrame:
    """The table after an upsert where the last written row per key wins.

    With ``partition_by`` (a prefix of the key) the merged rows are
    hash-partitioned on it first; the per-key aggregation reuses that
    partitioning, so one shuffle both merges and groups the output for a
    clustered write.
    """
    tagged = (target.withColumn("__stage", F.lit(0))
              .unionByName(batch.withColumn("__stage", F.lit(1)), allowMissingColumns=True))
    if partition_by:
        tagged = tagged.repartition(*partition_by)
    out = last_per_key(tagged, keys, [F.col("__stage"), *order])
    return out.select(*target.columns)
