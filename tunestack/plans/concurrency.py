"""What plays at the same time: daily peaks, and accounts that are used twice at once.

A play runs at every whole millisecond from its start until its length is over.
It counts up where it starts and down where it ends, so the plays running at a
time are a running sum over these points.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestack.functions.calendar import utc_date
from tunestack.functions.events import distinct_events, known_user, plays
from tunestack.operators.sequence import with_running_sum
from tunestack.sources import tables

DAY = 86_400_000


def play_spans(events: DataFrame) -> DataFrame:
    """Distinct plays with ``begin`` and the first millisecond ``end`` at which they no longer run."""
    seconds = F.col("length").try_cast("decimal(20,5)")
    spans = distinct_events(plays(events).where(F.col("length") > 0)).select(
        "userId", "sessionId", F.col("ts").alias("begin"), (F.col("ts") + F.ceil(seconds * 1000)).cast("long").alias("end"))
    return spans.where(F.col("end") > F.col("begin"))


def _point(at, change: int):
    return F.struct(at.alias("at"), F.lit(change).cast("long").alias("change"))


def daily_peaks(events: DataFrame) -> DataFrame:
    """The most plays that run at one time of each UTC day, and the first such time.

    A play that runs past midnight counts on both days: every day begins with
    the plays that the one before leaves running.
    """
    first, last = F.floor(F.col("begin") / DAY) + 1, F.floor((F.col("end") - 1) / DAY)
    midnights = F.when(first <= last, F.transform(F.sequence(first, last), lambda day: _point((day * DAY).cast("long"), 0)))
    points = play_spans(events).select(F.explode(F.concat(
        F.array(_point(F.col("begin"), 1), _point(F.col("end"), -1)), F.coalesce(midnights, F.array()))).alias("p"))
    running = with_running_sum(points.groupBy("p.at").agg(F.sum("p.change").alias("change")), ["at"], ["change"])
    return (running.where("sum_change > 0").groupBy(utc_date(F.col("at")).alias("event_date"))
            .agg(F.max(F.struct("sum_change", -F.col("at"))).alias("peak"))
            .select("event_date", F.col("peak.sum_change").alias("peak_plays"), (-F.col("peak.col2")).alias("peak_ts")))


def accounts_in_two_sessions(events: DataFrame) -> DataFrame:
    """Listeners with plays running in two or more sessions at once.

    First the plays of a session are joined to stretches without a pause, then
    the sessions that run at a time are counted.  Running sums go over all
    listeners in a row, for whatever starts also ends; so the many plays of one
    listener are spread over tasks.
    """
    keys = ["userId", "sessionId"]
    spans = play_spans(events.where(known_user()))
    points = spans.select(*keys, F.explode(F.array(_point(F.col("begin"), 1), _point(F.col("end"), -1))).alias("p"))
    playing = with_running_sum(points.groupBy(*keys, "p.at").agg(F.sum("p.change").alias("change")), [*keys, "at"], ["change"])
    before = F.col("sum_change") - F.col("change")
    edges = playing.select(*keys, "at", F.when((before == 0) & (F.col("sum_change") > 0), 1)
                           .when((before > 0) & (F.col("sum_change") == 0), -1).cast("long").alias("edge")).where("edge IS NOT NULL")
    sessions = with_running_sum(edges.groupBy("userId", "at").agg(F.sum("edge").alias("edge")), ["userId", "at"], ["edge"])
    shared, was = F.col("sum_edge") > 1, F.col("sum_edge") - F.col("edge") > 1
    # Entering a shared stretch subtracts its time and leaving adds it: the sum is the time shared so far.
    turns = sessions.select("userId", "at", shared.alias("shared"), F.when(shared & ~was, -F.col("at")).when(was & ~shared, F.col("at"))
                            .otherwise(0).alias("turn"), (shared & ~was).alias("enters"))
    so_far = with_running_sum(turns, ["userId", "at"], ["turn"]).select(
        "userId", "at", "turn", "enters", (F.col("sum_turn") + F.when(F.col("shared"), F.col("at")).otherwise(0)).alias("so_far"))
    per_user = so_far.groupBy("userId").agg(F.sum("turn").alias("shared_ms"), F.min(F.when(F.col("enters"), F.col("at"))).alias("first_ts"))
    # A session took part if time was shared between the start and the end of one of its stretches.
    took_part = (edges.join(so_far.select("userId", "at", "so_far"), ["userId", "at"]).groupBy(*keys)
                 .agg(F.sum(-F.col("edge") * F.col("so_far")).alias("ms")).where("ms > 0")
                 .groupBy("userId").agg(F.count("*").alias("sessions")))
    return per_user.where("shared_ms > 0").join(took_part, "userId").select(F.col("userId").alias("user_id"), "shared_ms", "first_ts", "sessions")


# ------------------------------------------------------------ registered jobs
def peak_concurrent_plays(spark: SparkSession, root: str) -> DataFrame:
    return daily_peaks(tables.log_events(spark, root))


def shared_accounts(spark: SparkSession, root: str) -> DataFrame:
    return accounts_in_two_sessions(tables.log_events(spark, root))


# ------------------------------------------- the same results as SQL (DuckDB)
_SPANS_SQL = """
SELECT userId, sessionId, ts AS a, ts + CAST(ceil(CAST(length AS DECIMAL(20,5)) * 1000) AS BIGINT) AS b
FROM (SELECT DISTINCT * EXCLUDE (log_file) FROM log_events WHERE page = 'NextSong' AND length > 0)
"""

# Plays running at each start and each midnight, counted one by one.
PEAK_CONCURRENT_PLAYS_SQL = f"""
WITH p AS ({_SPANS_SQL}),
t AS (SELECT a AS t FROM p UNION SELECT unnest(range((a // {DAY} + 1) * {DAY}, b, {DAY})) FROM p),
n AS (SELECT t, count(*) AS n FROM t JOIN p ON a <= t AND t < b GROUP BY t)
SELECT CAST(epoch_ms(t) AS DATE) AS event_date, max(n) AS peak_plays, arg_min(t, (-n, t)) AS peak_ts FROM n GROUP BY 1
"""

SHARED_ACCOUNTS_SQL = f"""
WITH p AS (SELECT * FROM ({_SPANS_SQL}) WHERE userId <> ''),
t AS (SELECT userId, a AS t FROM p UNION SELECT userId, b FROM p),
s AS (SELECT *, lead(t) OVER (PARTITION BY userId ORDER BY t) AS u FROM t),
c AS (SELECT DISTINCT s.userId, t, u, sessionId FROM s JOIN p ON s.userId = p.userId AND a <= t AND t < b),
d AS (SELECT *, count(*) OVER (PARTITION BY userId, t) AS n, row_number() OVER (PARTITION BY userId, t) AS k FROM c)
SELECT userId AS user_id, CAST(sum(u - t) FILTER (k = 1) AS BIGINT) AS shared_ms, min(t) AS first_ts, count(DISTINCT sessionId) AS sessions
FROM d WHERE n > 1 GROUP BY userId
"""
