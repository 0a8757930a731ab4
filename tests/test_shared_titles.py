"""Audits of the staged fact where one title belongs to very many songs (all rows are made up)."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests.test_edge_cases import event, song
from tunestack.plans import staged
from tunestack.schemas import LOG_EVENTS, SONG_RECORDS

PLAYS, SONGS, ARTISTS = 3_000, 20_000, 500


def _write(spark, folder, events, records) -> str:
    events.write.parquet(os.path.join(folder, "log_events.parquet"))
    records.write.parquet(os.path.join(folder, "song_records.parquet"))
    return str(folder)


@pytest.fixture(scope="module")
def one_title(spark, tmp_path_factory) -> str:
    """Plays of one title that 20,000 songs have, by a name that 500 artists have: 30 billion fact rows."""
    one_event = spark.createDataFrame([event(1, artist="Intro Band", song_="Intro", length=1.0)], LOG_EVENTS)
    one_song = spark.createDataFrame([song("", "", "Intro", "", "Intro Band", 9.0)], SONG_RECORDS)
    events = one_event.drop("ts").crossJoin(spark.range(PLAYS).select(F.col("id").alias("ts")))
    records = (one_song.crossJoin(spark.range(SONGS)).withColumn("source_file", F.format_string("song_data/%06d.json", "id"))
               .withColumn("song_id", F.format_string("SO%06d", "id"))
               .withColumn("artist_id", F.format_string("AR%06d", F.col("id") % ARTISTS)))
    return _write(spark, tmp_path_factory.mktemp("one_title"), events.select(*LOG_EVENTS.names), records.select(*SONG_RECORDS.names))


def test_counts_of_a_common_title(spark, one_title):
    counted = staged.staged_plays_by_location_level(spark, one_title).collect()
    assert [tuple(r) for r in counted] == [("Town, ST", "free", PLAYS * SONGS * ARTISTS)]


def test_grouped_rows_stand_for_the_whole_fact(spark):
    records = spark.createDataFrame([
        song("1", "SO1", "Hello", "AR1", "Band", 1.0), song("2", "SO2", "Hello", "AR2", "Band", 2.0),
        song("3", "SO1", "Bye", "AR1", "Band", 1.0), song("4", "SO4", "Hello", "AR4", "Solo", 3.0),
        song("5", "SO5", "Bye", "AR5", "Solo", 3.0), song("6", "SO1", "Hello", "AR1", "Band", 7.0),
    ], SONG_RECORDS)
    # At one time a listener has two titles that share a song, and one that nobody knows.
    events = spark.createDataFrame([
        event(1, artist="Band", song_="Hello"), event(1, artist="Band", song_="Bye"), event(1, artist="Band", song_="Unknown"),
        event(1, artist="Nobody", song_="Bye"), event(2, artist="Solo", song_="Hello"), event(2, artist="Solo", song_="Hello"),
        event(3, artist=None, song_=None),
    ], LOG_EVENTS)
    artists, songs = staged.build_artists(records), staged.build_songs(records)
    whole = staged.fact_rows(events, artists, songs).groupBy("start_time").count()
    grouped = staged.grouped_fact_rows(events, artists, songs).groupBy("start_time").agg(F.sum("rows"))
    assert sorted(map(tuple, grouped.collect())) == sorted(map(tuple, whole.collect())) == [(1, 12), (2, 6), (3, 1)]


def test_fact_is_numbered_before_songs_are_written_out(spark):
    records = spark.createDataFrame([
        song("1", "SO1", "Hello", "AR1", "Band", 1.0), song("2", "SO2", "Hello", "AR2", "Band", 2.0),
        song("3", "SO1", "Bye", "AR1", "Band", 1.0), song("4", "SO4", "Hello", "AR4", "Solo", 3.0),
        song("5", "SO5", "Bye", "AR5", "Solo", 3.0), song("6", "SO3", "Bye", "AR1", "Band", 7.0),
    ], SONG_RECORDS)
    events = spark.createDataFrame([
        event(1, artist="Band", song_="Hello"), event(1, artist="Band", song_="Bye"), event(1, artist="Nobody", song_="Unknown"),
        event(2, artist="Solo", song_="Hello"), event(2, artist="Solo", song_="Hello"), event(3, artist=None, song_=None),
    ], LOG_EVENTS)
    artists, songs = staged.build_artists(records), staged.build_songs(records)
    order = [F.col(c).asc_nulls_first() for c in staged.STAGED_FACT_ORDER]
    rows = [tuple(r) for r in staged.fact_rows(events, artists, songs).select(*staged.STAGED_FACT_ORDER).orderBy(*order).collect()]
    for layout in (None, ["location", "level"]):
        fact = staged.build_songplays(events, artists, songs, layout).select("songplay_id", *staged.STAGED_FACT_ORDER)
        assert sorted(map(tuple, fact.collect()), key=lambda r: r[0]) == [(i, *r) for i, r in enumerate(rows)]


def test_songs_of_a_common_title_share_a_row_until_written(spark, one_title):
    records = staged.tables.song_records(spark, one_title)
    artists = staged.build_artists(records).where("artist_id < 'AR000002'")
    numbered = staged.numbered_songs(staged.build_songs(records))
    folded = staged.folded_songplays(staged.tables.log_events(spark, one_title), artists, numbered)
    assert folded.agg(F.count("*"), F.sum("songs"), F.max("songplay_id")).first() == (2 * PLAYS, 2 * PLAYS * SONGS, (2 * PLAYS - 1) * SONGS)
