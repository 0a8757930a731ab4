"""Column layouts of the raw inputs and of every target table.

Readers always pass these schemas explicitly: inference would read ``userId`` as
a number in some files and text in others, and it costs a full extra scan.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DecimalType, DoubleType, FloatType, IntegerType, LongType, StringType,
    StructField, StructType,
)

S, I, L, D = StringType(), IntegerType(), LongType(), DoubleType()
DURATION = DecimalType(10, 5)


def _struct(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# The 18 fields of one activity-log record, in file order.  Together they
# identify an event: a line repeating all 18 values is a re-delivery.
LOG_FIELDS = [
    ("artist", S), ("auth", S), ("firstName", S), ("gender", S),
    ("itemInSession", I), ("lastName", S), ("length", D), ("level", S),
    ("location", S), ("method", S), ("page", S), ("registration", D),
    ("sessionId", I), ("song", S), ("status", I), ("ts", L),
    ("userAgent", S), ("userId", S),
]
LOG_FIELD_NAMES = [name for name, _ in LOG_FIELDS]
LOG_RECORD = _struct(*LOG_FIELDS)

# The activity-log table: one row per delivered line, tagged with its file.
LOG_EVENTS = _struct(("log_file", S), *LOG_FIELDS)

# The ten fields of one song file.
SONG_FIELDS = [
    ("num_songs", I), ("artist_id", S), ("artist_latitude", D),
    ("artist_longitude", D), ("artist_location", S), ("artist_name", S),
    ("song_id", S), ("title", S), ("duration", D), ("year", I),
]
SONG_FIELD_NAMES = [name for name, _ in SONG_FIELDS]
SONG_RECORD = _struct(*SONG_FIELDS)
SONG_RECORDS = _struct(("source_file", S), *SONG_FIELDS)

# Daily CSV export: the log fields without userAgent; ts and registration are
# rounded doubles and userId an integer.
CSV_FIELDS = [
    ("artist", S), ("auth", S), ("firstName", S), ("gender", S),
    ("itemInSession", I), ("lastName", S), ("length", D), ("level", S),
    ("location", S), ("method", S), ("page", S), ("registration", D),
    ("sessionId", I), ("song", S), ("status", I), ("ts", D), ("userId", I),
]
CSV_FIELD_NAMES = [name for name, _ in CSV_FIELDS]
CSV_RECORD = _struct(*CSV_FIELDS)
CSV_EVENTS = _struct(("source_file", S), *CSV_FIELDS)

# Raw log lines, one row per physical line of a file.
LOG_LINES = _struct(("file_path", S), ("line_no", I), ("value", S))

# The flat play file: eleven columns of the CSV events.
PLAY_FIELDS = [
    ("artist", S), ("firstName", S), ("gender", S), ("itemInSession", I),
    ("lastName", S), ("length", D), ("level", S), ("location", S),
    ("sessionId", I), ("song", S), ("userId", I),
]
PLAY_FIELD_NAMES = [name for name, _ in PLAY_FIELDS]
PLAY_FILE = _struct(*PLAY_FIELDS)

# ---------------------------------------------------------------- star schemas
INCREMENTAL_SONGPLAYS = _struct(
    ("songplay_id", L), ("start_time", L), ("user_id", S), ("level", S),
    ("song_id", S), ("artist_id", S), ("session_id", S), ("location", S),
    ("user_agent", S))
INCREMENTAL_USERS = _struct(
    ("user_id", S), ("first_name", S), ("last_name", S), ("gender", S), ("level", S))
SONGS = _struct(
    ("song_id", S), ("title", S), ("artist_id", S), ("year", I), ("duration", DURATION))
ARTISTS = _struct(
    ("artist_id", S), ("name", S), ("location", S), ("latitude", D), ("longitude", D))
INCREMENTAL_TIME = _struct(
    ("time_id", L), ("start_time", L), ("hour", I), ("day", I), ("week", I),
    ("month", I), ("year", I), ("weekday", I))

STAGING_EVENTS = _struct(("event_id", L), *LOG_FIELDS)
STAGING_SONGS = _struct(("stage_song_id", L), *SONG_FIELDS)
STAGED_SONGPLAYS = _struct(
    ("songplay_id", L), ("start_time", L), ("user_id", S), ("level", S),
    ("song_id", S), ("artist_id", S), ("session_id", I), ("location", S),
    ("user_agent", S))
STAGED_USERS = INCREMENTAL_USERS
STAGED_TIME = _struct(
    ("start_time", L), ("hour", I), ("day", I), ("week", I), ("month", I),
    ("year", I), ("weekday", I))

# ------------------------------------------------------------- serving tables
SONGS_PER_SESSION = _struct(
    ("sessionId", I), ("itemInSession", I), ("song", S), ("artist", S),
    ("length", FloatType()))
USER_SONGS_PER_SESSION = _struct(
    ("userId", I), ("sessionId", I), ("itemInSession", I), ("artist", S),
    ("song", S), ("firstName", S), ("secondName", S))
USERS_PER_SONG = _struct(
    ("song", S), ("userId", I), ("firstName", S), ("lastName", S))


# Declared NOT NULL columns of both stars, per table: the audit in
# ``plans.audits.not_null_check`` counts violations of exactly these.
NOT_NULL = {
    "incremental": {
        "songplays": ["start_time", "user_id"],
        "users": ["last_name"],
    },
    "staged": {
        "songplays": ["start_time", "session_id"],
        "songs": ["title", "artist_id"],
        "artists": ["name"],
        "time": ["start_time", "hour", "day", "week", "month", "year", "weekday"],
    },
}

# Every table a reset recreates, with its schema: the two stars, the staging
# tables and the serving tables.
TABLES = {
    "incremental_songplays": INCREMENTAL_SONGPLAYS,
    "incremental_users": INCREMENTAL_USERS,
    "incremental_songs": SONGS,
    "incremental_artists": ARTISTS,
    "incremental_time": INCREMENTAL_TIME,
    "staging_events": STAGING_EVENTS,
    "staging_songs": STAGING_SONGS,
    "staged_songplays": STAGED_SONGPLAYS,
    "staged_users": STAGED_USERS,
    "staged_songs": SONGS,
    "staged_artists": ARTISTS,
    "staged_time": STAGED_TIME,
    "songs_per_session": SONGS_PER_SESSION,
    "user_songs_per_session": USER_SONGS_PER_SESSION,
    "users_per_song": USERS_PER_SONG,
}
