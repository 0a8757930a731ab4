"""Column expressions over activity events: play filters, identity, typing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunestack.schemas import LOG_FIELD_NAMES, PLAY_FIELD_NAMES

# Arrival order of activity-log events when no file order applies.
EVENT_ORDER = ("ts", "sessionId", "itemInSession")


def is_play(page: str = "page") -> Column:
    """A song play: the page is exactly ``NextSong``."""
    return F.col(page) == F.lit("NextSong")


def plays(events: DataFrame) -> DataFrame:
    """Keep play events; repeated lines stay separate plays."""
    return events.where(is_play())


def has_artist(events: DataFrame) -> DataFrame:
    """Keep rows with an artist that is neither null nor empty, whatever the page."""
    return events.where(F.col("artist").isNotNull() & (F.col("artist") != F.lit("")))


def play_columns(events: DataFrame) -> DataFrame:
    """The eleven columns of the flat play file, by name."""
    return events.select(*PLAY_FIELD_NAMES)


def known_user(col: str = "userId") -> Column:
    """A logged-in listener: user id neither null nor empty."""
    return F.col(col).isNotNull() & (F.col(col) != F.lit(""))


def distinct_events(events: DataFrame) -> DataFrame:
    """One row per event, identified by its 18 log fields (nulls equal).

    Re-delivered lines, in the same file or a later one, collapse.  The file
    column is dropped because it is not part of the identity.
    """
    return events.select(*LOG_FIELD_NAMES).dropDuplicates(LOG_FIELD_NAMES)


def to_duration(col: Column) -> Column:
    """Seconds as ``decimal(10,5)``, rounded half up; null when it does not fit."""
    return col.try_cast("decimal(10,5)")
