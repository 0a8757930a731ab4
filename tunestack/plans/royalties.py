"""Royalties: a monthly pool shared among artists to the cent."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestack.functions.calendar import utc_date
from tunestack.functions.events import distinct_events, plays
from tunestack.operators.keys import with_dense_id
from tunestack.plans import incremental
from tunestack.sources import tables

POOL_CENTS = 10_000_000


def share_out(counts: DataFrame, pool: int) -> DataFrame:
    """``cents`` of each ``artist_id`` in a ``month`` by its ``plays``; a month's cents sum to ``pool``.

    Shares are rounded down, and the cents left over go one by one to the
    largest cut-off fractions, ties to the smallest artist id.  Fractions of a
    month have one denominator, so whole remainders are compared.
    """
    months = counts.groupBy("month").agg(F.sum("plays").alias("total"))
    part = F.lit(pool) * F.col("plays")
    shares = counts.join(months, "month").select("month", "artist_id", "plays", F.floor(part / F.col("total")).alias("about"), "total")
    # The quotient is a double: mend it where rounding took it one too far.
    floor = F.col("about") - F.when(F.col("about") * F.col("total") > part, 1).when((F.col("about") + 1) * F.col("total") <= part, -1).otherwise(0)
    exact = shares.select("month", "artist_id", "plays", floor.alias("down"), (part - floor * F.col("total")).alias("rest"))
    ranked = with_dense_id(exact, ["month", F.desc("rest"), "artist_id"], "place")
    left = ranked.groupBy("month").agg(F.min("place").alias("first"), (F.lit(pool) - F.sum("down")).alias("left"))
    more = (F.col("place") - F.col("first") < F.col("left")).cast("long")
    return ranked.join(left, "month").select("month", "artist_id", "plays", (F.col("down") + more).alias("cents"))


def artist_royalties(spark: SparkSession, root: str, pool: int = POOL_CENTS) -> DataFrame:
    """Each month's pool shared by plays of paying listeners; a line delivered again counts once."""
    paid = distinct_events(plays(tables.log_events(spark, root)).where(F.col("level") == "paid")).select("ts", "artist", "song", "length")
    found = incremental.resolve_exact(paid, incremental.song_catalog(spark, root)).where(F.col("artist_id").isNotNull())
    counts = found.groupBy(F.trunc(utc_date(F.col("ts")), "month").alias("month"), "artist_id").agg(F.count("*").alias("plays"))
    return share_out(counts, pool)


# ------------------------------------------- the same results as SQL (DuckDB)
ARTIST_ROYALTIES_SQL = f"""
WITH best AS (SELECT name, title, duration, min((song_id, artist_id)) AS m FROM ({incremental.SONG_CATALOG_SQL}) GROUP BY ALL),
c AS (SELECT CAST(date_trunc('month', epoch_ms(ts)) AS DATE) AS month, m[2] AS artist_id, count(*) AS plays
      FROM (SELECT DISTINCT * EXCLUDE (log_file) FROM log_events WHERE page = 'NextSong' AND level = 'paid') p
      JOIN best b ON p.artist = b.name AND p.song = b.title AND TRY_CAST(p.length AS DECIMAL(10,5)) = b.duration
      WHERE m[2] IS NOT NULL GROUP BY ALL),
s AS (SELECT *, CAST(sum(plays) OVER (PARTITION BY month) AS BIGINT) AS total FROM c),
d AS (SELECT *, {POOL_CENTS} * plays // total AS down, {POOL_CENTS} * plays % total AS rest FROM s)
SELECT month, artist_id, plays, CAST(down + CASE WHEN row_number() OVER (PARTITION BY month ORDER BY rest DESC, artist_id)
         <= {POOL_CENTS} - sum(down) OVER (PARTITION BY month) THEN 1 ELSE 0 END AS BIGINT) AS cents
FROM d
"""
