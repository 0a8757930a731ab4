"""Dense surrogate keys: 0, 1, 2, ... (or from any start) in a total order.

A global ``row_number()`` window moves every row into one task, and
``monotonically_increasing_id`` leaves gaps that depend on partitioning.  The
plan here stays parallel and exact:

1. range-partition the rows on the order (Spark samples the keys, so the
   partitions are balanced whatever the skew of any single column), sort
   inside each partition and checkpoint the result into the cluster's shared
   checkpoint folder.  The checkpoint fixes one partitioning for both passes
   below (two separately planned range exchanges sample different bounds) and
   cuts the lineage, so a lost executor does not renumber anything;
2. number rows inside each partition (``monotonically_increasing_id`` minus the
   partition's base; the sort fixes the order);
3. count rows per partition -- one row per partition, so the table is bounded
   by the partition count, never by the data -- and turn the counts into
   running offsets;
4. broadcast-join the offsets back and add them.

Rows tied on the full order must be interchangeable (equal apart from the id);
callers pass every column that tells rows apart.

A row may stand for several rows that are only written out later.  It then takes
as many ids as its ``size`` says, and gets the first of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunestack.session import checkpoint_root

_PID, _LOCAL = "__pid", "__local"


def _sort_key(c) -> Column:
    return c if isinstance(c, Column) else F.col(c).asc_nulls_first()


def with_dense_id(df: DataFrame, order: list, id_col: str, start: int = 0,
                  partitions: int | None = None, size: str | None = None) -> DataFrame:
    """Append ``id_col`` numbering rows ``start, start+1, ...`` in ``order``.

    ``order`` holds column names (ascending, nulls first) or sort Columns.
    ``start`` may be a Column (for example the largest stored id plus one).
    ``size`` names a column with the number of ids that a row takes, instead of one.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_cols = [_sort_key(c) for c in order]
    checkpoint_root(spark)
    fixed = (df.repartitionByRange(n, *sort_cols)
               .sortWithinPartitions(*sort_cols)
               .checkpoint(eager=True))
    ranged = (fixed.withColumn(_PID, F.spark_partition_id())
                .withColumn(_LOCAL, F.monotonically_increasing_id()
                            - F.shiftleft(F.col(_PID).cast("long"), 33)))
    if size:
        earlier = Window.partitionBy(_PID).orderBy(_LOCAL).rowsBetween(Window.unboundedPreceding, -1)
        ranged = ranged.withColumn(_LOCAL, F.coalesce(F.sum(size).over(earlier), F.lit(0)))
    # Ids taken per partition (at most ``n`` rows), turned into offsets.
    counts = ranged.groupBy(_PID).agg((F.sum(size) if size else F.count(F.lit(1))).alias("__n"))
    offsets = counts.select(
        _PID,
        (F.sum("__n").over(Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)))
        .alias("__offset"))
    start_col = start if isinstance(start, Column) else F.lit(start)
    out = (ranged.join(F.broadcast(offsets), _PID, "inner")
                 .withColumn(id_col, (F.coalesce(F.col("__offset"), F.lit(0))
                                      + F.col(_LOCAL) + start_col).cast("long"))
                 .drop(_PID, _LOCAL, "__offset"))
    return out.select(id_col, *[c for c in df.columns])
