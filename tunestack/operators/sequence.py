"""Ordered neighbours within groups, without putting a whole group in one task.

``lag() OVER (PARTITION BY user ORDER BY ts)`` sends every row of a user to one
task; a listener holding a third of all events would make that one task hold a
third of the data.  ``with_previous`` splits groups instead:

1. range-partition on (group keys, order): Spark samples the keys, so a hot
   group is cut into many balanced partitions, which are sorted and
   checkpointed (one fixed partitioning for the passes below);
2. inside each (partition, group) slice, ``lag`` over a window finds the
   previous row of every row but the slice's first;
3. for each slice, its last row is recorded -- one row per (partition, group),
   so this table is bounded by groups plus partitions, never by rows -- and a
   window over it hands every slice the last row of the preceding slice of
   its group;
4. the slice's first row takes that carried-in value.

The result equals the plain window's, whatever the skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunestack.session import checkpoint_root

_PID = "__pid"


def _asc(c) -> Column:
    return c if isinstance(c, Column) else F.col(c).asc_nulls_first()


def with_previous(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                  values: Sequence[str], prefix: str = "prev_",
                  partitions: int | None = None) -> DataFrame:
    """Add ``prefix + v`` holding ``v`` of the previous row of the same group.

    The first row of each group gets nulls.  ``order`` must be a total order
    within a group, up to rows that are interchangeable.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_cols = [_asc(c) for c in [*keys, *order]]
    checkpoint_root(spark)
    fixed = (df.repartitionByRange(n, *sort_cols).sortWithinPartitions(*sort_cols)
             .checkpoint(eager=True))
    sliced = fixed.withColumn(_PID, F.spark_partition_id())
    w = Window.partitionBy(_PID, *keys).orderBy(*[_asc(c) for c in order])
    local = sliced.select(
        "*",
        *[F.lag(v).over(w).alias(prefix + v) for v in values],
        F.row_number().over(w).alias("__pos"))
    # Last row of every slice, then the previous slice's last row per group.
    ordering = F.struct(*[F.col(c) for c in order])
    tails = (sliced.groupBy(_PID, *keys)
             .agg(F.max_by(F.struct(*[F.col(v) for v in values]), ordering).alias("__tail")))
    carried = tails.select(
        _PID, *keys,
        F.lag("__tail").over(Window.partitionBy(*keys).orderBy(_PID)).alias("__carry"))
    joined = local.join(carried.withColumnsRenamed({c: f"__c_{c}" for c in [_PID, *keys]}),
                        [local[c].eqNullSafe(F.col(f"__c_{c}")) for c in [_PID, *keys]], "left")
    out = joined.select(
        *[local[c] for c in df.columns],
        *[F.when(F.col("__pos") == 1, F.col(f"__carry.{v}"))
           .otherwise(F.col(prefix + v)).alias(prefix + v) for v in values])
    return out


def with_running_sum(df: DataFrame, order: Sequence, values: Sequence[str], prefix: str = "sum_",
                     partitions: int | None = None) -> DataFrame:
    """Add ``prefix + v``: the sum of ``v`` over all rows up to this one in ``order``.

    Rows are range-partitioned on the order, and each partition starts from the
    sum of those before it, of which there is one row for each partition.  So no
    task has more than its range, and a single long sequence is spread out too.
    ``order`` must be total.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_cols = [_asc(c) for c in order]
    checkpoint_root(spark)
    sliced = (df.repartitionByRange(n, *sort_cols).sortWithinPartitions(*sort_cols).checkpoint(eager=True)
              .withColumn(_PID, F.spark_partition_id()))
    earlier = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    before = sliced.groupBy(_PID).agg(*[F.sum(v).alias(v) for v in values]).select(
        _PID, *[F.coalesce(F.sum(v).over(earlier), F.lit(0)).alias(f"__before_{v}") for v in values])
    within = Window.partitionBy(_PID).orderBy(*sort_cols).rowsBetween(Window.unboundedPreceding, 0)
    return sliced.select("*", *[F.sum(v).over(within).alias(f"__within_{v}") for v in values]).join(F.broadcast(before), _PID).select(
        *df.columns, *[(F.col(f"__before_{v}") + F.coalesce(f"__within_{v}", F.lit(0))).alias(prefix + v) for v in values])
