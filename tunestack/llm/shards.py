"""Random shards of a table, by a shuffle in two passes.

First every row goes to a bucket by a seeded hash of its position in the input,
so that buckets are even whatever the rows hold.  There are as many buckets as
it takes for one to fit in memory.  Then each bucket is put in random order
(``shuffle`` is Spark's Fisher-Yates) and written.  Dealt out one by one in that
order, the rows give shards whose counts differ by one at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tunestack.llm.common import read_documents, stored

BUCKET_BYTES = 64 << 20
SEED = 20


def shuffled_shards(rows: DataFrame, shards: int, size: str = "text", bucket_bytes: int = BUCKET_BYTES,
                    seed: int = SEED) -> DataFrame:
    """``rows`` with ``shard`` (from 0) and ``slot`` (the place in the shard, from 0 without gaps).

    ``size`` names the column that makes up most of a row's bytes.  Equal rows
    are dealt out like any others; columns named like the two new ones are replaced.
    """
    held = F.coalesce(F.octet_length(size), F.lit(0)) + 100
    total = rows.agg(F.sum(held)).first()[0] or 0
    buckets = -(-total // bucket_bytes) or 1
    drawn = F.xxhash64(F.monotonically_increasing_id(), F.lit(seed))
    scattered = (rows.select(F.struct(drawn.alias("drawn"), F.struct("*").alias("row")).alias("item"))
                 .withColumn("bucket", F.pmod("item.drawn", F.lit(buckets)).cast("int"))
                 .repartitionById(buckets, F.col("bucket")))
    # Sorting by the draw first makes the order the same in every run.
    mixed = (scattered.groupBy("bucket").agg(F.sort_array(F.collect_list("item")).alias("items"))
             .select("bucket", F.posexplode(F.shuffle("items", seed)).alias("place", "item"))
             .select("bucket", "place", "item.row"))
    written = stored(mixed, "shuffled")
    before = (written.groupBy("bucket").agg(F.count("*").alias("n"))
              .select("bucket", (F.sum("n").over(Window.orderBy("bucket")) - F.col("n")).alias("before")))
    place = F.col("before") + F.col("place")
    kept = [F.col("row")[c].alias(c) for c in rows.columns if c not in ("shard", "slot")]
    # One row for each bucket: 1.6 million for 100 TB.  Broadcast, so that the texts aren't shuffled once more.
    return written.join(F.broadcast(before), "bucket").select(
        *kept, (place % shards).cast("int").alias("shard"), F.floor(place / shards).alias("slot"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write a folder for each shard, in which file names and rows follow the slots."""
    (sharded.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document, in eight shards of equal row counts."""
    docs = read_documents(spark, folder).select("doc_id", "text")
    text = F.coalesce("text", F.lit(""))
    return shuffled_shards(docs, 8).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
