"""Listening analytics over the activity log.

Unless stated otherwise an event is identified by its 18 log fields, so
re-delivered lines (same file or a later one) count once.  Dates and hours are
the UTC calendar of ``ts``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestack.functions.calendar import hour_of_day, utc_date, utc_wall_clock, weekday_number
from tunestack.functions.events import distinct_events, is_play, known_user
from tunestack.operators.ranking import top_k_per_group
from tunestack.operators.sequence import with_previous
from tunestack.sources import tables


def _events(spark: SparkSession, root: str) -> DataFrame:
    return distinct_events(tables.log_events(spark, root))


def _user_if(cond) -> F.Column:
    """The user id of rows meeting ``cond`` with a known (non-empty) user, else null."""
    return F.when(cond & known_user(), F.col("userId"))


# ---------------------------------------------------------------- per day/hour
def daily_activity(spark: SparkSession, root: str) -> DataFrame:
    """Active users, listeners, plays and paid plays per event date."""
    ev = _events(spark, root).withColumn("event_date", utc_date(F.col("ts")))
    play = is_play()
    return ev.groupBy("event_date").agg(
        F.count_distinct(_user_if(F.lit(True))).alias("active_users"),
        F.count_distinct(_user_if(play)).alias("listeners"),
        F.count_if(play).alias("plays"),
        F.count_if(play & (F.col("level") == "paid")).alias("paid_plays"))


def hourly_weekday_profile(spark: SparkSession, root: str) -> DataFrame:
    """Plays and listeners by weekday (Monday = 0) and UTC hour."""
    ev = _events(spark, root).where(is_play()).select(
        "userId", weekday_number(F.col("ts"), "monday").alias("weekday"),
        hour_of_day(F.col("ts")).alias("hour"))
    return (ev.groupBy("weekday", "hour")
            .agg(F.count(F.lit(1)).alias("plays"),
                 F.count_distinct(_user_if(F.lit(True))).alias("listeners"))
            .select("weekday", "hour", "plays", "listeners"))


def subscription_changes_daily(spark: SparkSession, root: str) -> DataFrame:
    """Upgrades to paid and downgrades to free per event date."""
    up = F.col("page") == "Submit Upgrade"
    down = F.col("page") == "Submit Downgrade"
    ev = (_events(spark, root).where(up | down)
          .withColumn("event_date", utc_date(F.col("ts"))))
    return ev.groupBy("event_date").agg(
        F.count_if(up).alias("upgrades"), F.count_if(down).alias("downgrades"),
        F.count_distinct(_user_if(F.lit(True))).alias("users_changing"))


def top_songs_daily(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` most played (artist, song) pairs of each day."""
    ev = (_events(spark, root)
          .where(is_play() & F.col("artist").isNotNull() & F.col("song").isNotNull())
          .withColumn("event_date", utc_date(F.col("ts"))))
    counts = ev.groupBy("event_date", "artist", "song").agg(F.count(F.lit(1)).alias("plays"))
    ranked = top_k_per_group(counts, ["event_date"],
                             [F.desc("plays"), F.asc("artist"), F.asc("song")], k)
    return ranked.select("event_date", "rank", "artist", "song", "plays")


def top_artists_by_location(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """The ``k`` most played artists per listener location, with their listeners."""
    ev = _events(spark, root).where(
        is_play() & F.col("location").isNotNull() & F.col("artist").isNotNull())
    counts = ev.groupBy("location", "artist").agg(
        F.count(F.lit(1)).alias("plays"), F.count_distinct("userId").alias("listeners"))
    ranked = top_k_per_group(counts, ["location"], [F.desc("plays"), F.asc("artist")], k)
    return ranked.select("location", "rank", "artist", "plays", "listeners")


# ---------------------------------------------------------------- per listener
def session_summary(spark: SparkSession, root: str) -> DataFrame:
    """Who, when, events, plays, seconds listened and distinct songs per session."""
    ev = _events(spark, root)
    play = is_play()
    return ev.groupBy("sessionId", "userId").agg(
        F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"),
        F.count(F.lit(1)).alias("events"), F.count_if(play).alias("plays"),
        # Lengths carry five decimals: summing them as decimals is exact, so the
        # result does not depend on the order in which tasks add them up.
        F.coalesce(F.sum(F.when(play, F.col("length").cast("decimal(20,5)"))).cast("double"),
                   F.lit(0.0)).alias("seconds"),
        F.count_distinct(F.when(play, F.struct("artist", "song"))).alias("songs"),
    ).select(F.col("sessionId").alias("session_id"), F.col("userId").alias("user_id"),
             "start_ts", "end_ts", "events", "plays", "seconds", "songs")


def churned_users(spark: SparkSession, root: str) -> DataFrame:
    """Listeners who cancelled: when, their level then, first activity and plays."""
    ev = _events(spark, root).where(known_user())
    cancel = F.col("page") == "Cancellation Confirmation"
    per_user = ev.groupBy("userId").agg(
        F.min(F.when(cancel, F.struct("ts", "level"))).alias("__c"),
        F.min("ts").alias("first_ts"))
    churned = per_user.where(F.col("__c").isNotNull()).select(
        "userId", F.col("__c.ts").alias("cancel_ts"), F.col("__c.level").alias("level"),
        "first_ts")
    play_ts = ev.where(is_play()).select("userId", "ts")
    counted = (play_ts.join(churned.select("userId", "cancel_ts"), "userId")
               .where(F.col("ts") <= F.col("cancel_ts"))
               .groupBy("userId").agg(F.count(F.lit(1)).alias("plays")))
    return (churned.join(counted, "userId", "left")
            .select(F.col("userId").alias("user_id"), "cancel_ts", "level", "first_ts",
                    F.coalesce(F.col("plays"), F.lit(0)).cast("long").alias("plays")))


def user_level_history(spark: SparkSession, root: str) -> DataFrame:
    """Each listener's subscription level as validity intervals (type-2 history).

    A run starts at an event whose level differs from the listener's previous
    event; it is valid until the next run starts.  Previous-event lookups use
    ``with_previous``, which splits a heavy listener across tasks.
    """
    ev = (tables.log_events(spark, root).where(known_user())
          .select("userId", "ts", "sessionId", "itemInSession", "level"))
    order = ["ts", "sessionId", "itemInSession"]
    marked = with_previous(ev, ["userId"], order, ["level"])
    starts = marked.where(F.col("prev_level").isNull()
                          | ~F.col("level").eqNullSafe(F.col("prev_level")))
    # A listener's first event has no previous level and always starts a run.
    starts = starts.select("userId", "level", *order)
    # The next run start of the same listener closes the run.
    closed = with_previous(
        starts.select("userId", "level", *[F.col(c) for c in order],
                      *[(-F.col(c)).alias(f"__neg_{c}") for c in order]),
        ["userId"], [f"__neg_{c}" for c in order], ["ts"], prefix="next_")
    return closed.select(
        F.col("userId").alias("user_id"), "level", F.col("ts").alias("valid_from"),
        F.col("next_ts").alias("valid_to"), F.col("next_ts").isNull().alias("is_current"))


def song_transitions(spark: SparkSession, root: str) -> DataFrame:
    """How often one song directly follows another within a listener's session."""
    play_rows = (_events(spark, root)
                 .where(is_play() & known_user() & F.col("artist").isNotNull()
                        & F.col("song").isNotNull())
                 .select("userId", "sessionId", "itemInSession", "ts", "artist", "song"))
    linked = with_previous(play_rows, ["userId", "sessionId"], ["itemInSession", "ts"],
                           ["artist", "song"])
    return (linked.where(F.col("prev_song").isNotNull())
            .groupBy(F.col("prev_artist").alias("from_artist"),
                     F.col("prev_song").alias("from_song"),
                     F.col("artist").alias("to_artist"), F.col("song").alias("to_song"))
            .agg(F.count(F.lit(1)).alias("transitions")))


def weekly_retention(spark: SparkSession, root: str) -> DataFrame:
    """Listeners by week of first activity, and how many are active each later week.

    Weeks start on Monday (UTC).  A listener belongs to the cohort of the week
    of their first event with a known user id; ``active`` counts cohort
    members with any event in the week ``weeks_after`` weeks later.  Per
    listener work is one aggregation, so a heavy listener costs one row.
    """
    ev = _events(spark, root).where(known_user()).select(
        "userId", F.date_trunc("week", utc_wall_clock(F.col("ts"))).cast("date").alias("week"))
    weeks = ev.distinct()
    first = weeks.groupBy("userId").agg(F.min("week").alias("cohort_week"))
    active = weeks.join(first, "userId").select(
        "cohort_week", (F.date_diff("week", "cohort_week") / 7).cast("int").alias("weeks_after"),
        "userId")
    sizes = first.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    return (active.groupBy("cohort_week", "weeks_after")
            .agg(F.count(F.lit(1)).alias("active"))
            .join(sizes, "cohort_week")
            .select("cohort_week", "weeks_after", "cohort_size", "active"))


# ----------------------------------------------------------------- estimates
def approx_listeners_per_song(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct listeners per played song, exact plays."""
    ev = tables.log_events(spark, root).where(
        is_play() & F.col("artist").isNotNull() & F.col("song").isNotNull())
    return ev.groupBy("artist", "song").agg(
        F.approx_count_distinct(_user_if(F.lit(True)), rsd).alias("listeners_estimate"),
        F.count(F.lit(1)).alias("plays"))


def approx_length_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile play length per level (rank error 1/accuracy)."""
    ev = tables.log_events(spark, root).where(is_play() & F.col("length").isNotNull())
    q = F.percentile_approx("length", [0.5, 0.9, 0.99], accuracy)
    return (ev.groupBy("level").agg(F.count(F.lit(1)).alias("plays"), q.alias("__q"))
            .select("level", "plays", F.col("__q")[0].alias("p50"),
                    F.col("__q")[1].alias("p90"), F.col("__q")[2].alias("p99")))


def approx_top_songs(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The ``k`` most played songs with their play counts.

    Per-song counts are combined map-side and their number is bounded by the
    catalog, so exact counts cost about what a sketch would; the top ``k``
    is a bounded heap per task (no global sort).
    """
    ev = tables.log_events(spark, root).where(
        is_play() & F.col("artist").isNotNull() & F.col("song").isNotNull())
    counts = ev.groupBy("artist", "song").agg(F.count(F.lit(1)).alias("plays_estimate"))
    return counts.orderBy(F.desc("plays_estimate"), F.asc("artist"), F.asc("song")).limit(k)


# ------------------------------------------- the same results as SQL (DuckDB)
_DISTINCT_EVENTS_SQL = """
SELECT DISTINCT artist, auth, firstName, gender, itemInSession, lastName, length, level,
       location, method, page, registration, sessionId, song, status, ts, userAgent, userId
FROM log_events
"""

DAILY_ACTIVITY_SQL = f"""
SELECT CAST(epoch_ms(ts) AS DATE) AS event_date,
       count(DISTINCT CASE WHEN userId <> '' THEN userId END) AS active_users,
       count(DISTINCT CASE WHEN userId <> '' AND page = 'NextSong' THEN userId END) AS listeners,
       count(*) FILTER (WHERE page = 'NextSong') AS plays,
       count(*) FILTER (WHERE page = 'NextSong' AND level = 'paid') AS paid_plays
FROM ({_DISTINCT_EVENTS_SQL}) GROUP BY 1
"""

HOURLY_WEEKDAY_PROFILE_SQL = f"""
SELECT CAST(isodow(epoch_ms(ts)) - 1 AS INT) AS weekday, CAST(hour(epoch_ms(ts)) AS INT) AS hour,
       count(*) AS plays, count(DISTINCT CASE WHEN userId <> '' THEN userId END) AS listeners
FROM ({_DISTINCT_EVENTS_SQL}) WHERE page = 'NextSong' GROUP BY 1, 2
"""

SUBSCRIPTION_CHANGES_DAILY_SQL = f"""
SELECT CAST(epoch_ms(ts) AS DATE) AS event_date,
       count(*) FILTER (WHERE page = 'Submit Upgrade') AS upgrades,
       count(*) FILTER (WHERE page = 'Submit Downgrade') AS downgrades,
       count(DISTINCT CASE WHEN userId <> '' THEN userId END) AS users_changing
FROM ({_DISTINCT_EVENTS_SQL}) WHERE page IN ('Submit Upgrade', 'Submit Downgrade') GROUP BY 1
"""

TOP_SONGS_DAILY_SQL = f"""
SELECT event_date, CAST(rank AS INT) AS rank, artist, song, plays FROM (
  SELECT *, row_number() OVER (PARTITION BY event_date ORDER BY plays DESC, artist, song) AS rank
  FROM (SELECT CAST(epoch_ms(ts) AS DATE) AS event_date, artist, song, count(*) AS plays
        FROM ({_DISTINCT_EVENTS_SQL})
        WHERE page = 'NextSong' AND artist IS NOT NULL AND song IS NOT NULL GROUP BY 1, 2, 3))
WHERE rank <= 10
"""

TOP_ARTISTS_BY_LOCATION_SQL = f"""
SELECT location, CAST(rank AS INT) AS rank, artist, plays, listeners FROM (
  SELECT *, row_number() OVER (PARTITION BY location ORDER BY plays DESC, artist) AS rank
  FROM (SELECT location, artist, count(*) AS plays, count(DISTINCT userId) AS listeners
        FROM ({_DISTINCT_EVENTS_SQL})
        WHERE page = 'NextSong' AND location IS NOT NULL AND artist IS NOT NULL GROUP BY 1, 2))
WHERE rank <= 3
"""

SESSION_SUMMARY_SQL = f"""
SELECT sessionId AS session_id, userId AS user_id, min(ts) AS start_ts, max(ts) AS end_ts,
       count(*) AS events, count(*) FILTER (WHERE page = 'NextSong') AS plays,
       coalesce(CAST(sum(CAST(length AS DECIMAL(20,5))) FILTER (WHERE page = 'NextSong')
                     AS DOUBLE), 0.0) AS seconds,
       count(DISTINCT CASE WHEN page = 'NextSong' THEN (artist, song) END) AS songs
FROM ({_DISTINCT_EVENTS_SQL}) GROUP BY sessionId, userId
"""

CHURNED_USERS_SQL = f"""
WITH ev AS ({_DISTINCT_EVENTS_SQL}),
c AS (SELECT userId, min(ts) AS cancel_ts FROM ev
      WHERE page = 'Cancellation Confirmation' AND userId <> '' GROUP BY userId)
SELECT c.userId AS user_id, c.cancel_ts,
       (SELECT min(level) FROM ev WHERE ev.userId = c.userId AND ev.ts = c.cancel_ts
          AND ev.page = 'Cancellation Confirmation') AS level,
       (SELECT min(ts) FROM ev WHERE ev.userId = c.userId) AS first_ts,
       (SELECT count(*) FROM ev WHERE ev.userId = c.userId AND ev.page = 'NextSong'
          AND ev.ts <= c.cancel_ts) AS plays
FROM c
"""

USER_LEVEL_HISTORY_SQL = """
WITH ev AS (
  SELECT userId, level, ts,
         lag(level) OVER (PARTITION BY userId ORDER BY ts, sessionId, itemInSession) AS prev_level,
         row_number() OVER (PARTITION BY userId ORDER BY ts, sessionId, itemInSession) AS rn
  FROM log_events WHERE userId IS NOT NULL AND userId <> ''),
starts AS (SELECT * FROM ev WHERE rn = 1 OR level IS DISTINCT FROM prev_level)
SELECT userId AS user_id, level, ts AS valid_from,
       lead(ts) OVER (PARTITION BY userId ORDER BY rn) AS valid_to,
       lead(ts) OVER (PARTITION BY userId ORDER BY rn) IS NULL AS is_current
FROM starts
"""

SONG_TRANSITIONS_SQL = f"""
WITH p AS (
  SELECT artist, song,
         lag(artist) OVER w AS from_artist, lag(song) OVER w AS from_song,
         row_number() OVER w AS rn
  FROM ({_DISTINCT_EVENTS_SQL})
  WHERE page = 'NextSong' AND userId <> '' AND artist IS NOT NULL AND song IS NOT NULL
  WINDOW w AS (PARTITION BY userId, sessionId ORDER BY itemInSession, ts))
SELECT from_artist, from_song, artist AS to_artist, song AS to_song, count(*) AS transitions
FROM p WHERE rn > 1 GROUP BY 1, 2, 3, 4
"""

WEEKLY_RETENTION_SQL = f"""
WITH w AS (SELECT DISTINCT userId, CAST(date_trunc('week', epoch_ms(ts)) AS DATE) AS week
           FROM ({_DISTINCT_EVENTS_SQL}) WHERE userId IS NOT NULL AND userId <> ''),
f AS (SELECT userId, min(week) AS cohort_week FROM w GROUP BY userId),
s AS (SELECT cohort_week, count(*) AS cohort_size FROM f GROUP BY cohort_week)
SELECT f.cohort_week, CAST(date_diff('day', f.cohort_week, w.week) / 7 AS INT) AS weeks_after,
       s.cohort_size, count(*) AS active
FROM w JOIN f ON w.userId = f.userId JOIN s ON s.cohort_week = f.cohort_week
GROUP BY 1, 2, 3
"""
