"""Edge cases of the loading rules, on rows built here (names and ids are made up)."""

from __future__ import annotations

import csv
import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tunestack.functions.calendar import calendar_parts
from tunestack.plans import incremental, pipelines, staged
from tunestack.schemas import LOG_EVENTS, LOG_FIELD_NAMES, LOG_LINES, PLAY_FILE, SONG_RECORDS
from tunestack.sinks.files import read_play_csv, write_play_csv
from tunestack.sources import raw_lines, tables


def song(path, song_id, title, artist_id, name, duration, location="", lat=None, year=0):
    return (path, 1, artist_id, lat, None if lat is None else -lat, location, name, song_id,
            title, duration, year)


def event(ts, user="10", page="NextSong", artist=None, song_=None, length=None, level="free",
          session=1, item=0, last="Doe", log_file="log_data/2025/12/2025-12-01-events-000.json"):
    values = dict(artist=artist, auth="Logged In" if user else "Logged Out",
                  firstName="Jo" if user else None, gender="F" if user else None,
                  itemInSession=item, lastName=last if user else None, length=length,
                  level=level, location="Town, ST" if user else None, method="PUT",
                  page=page, registration=1.7e12 if user else None, sessionId=session,
                  song=song_, status=200, ts=ts, userAgent='"Browser"' if user else None,
                  userId=user)
    return (log_file, *[values[f] for f in LOG_FIELD_NAMES])


@pytest.fixture()
def catalog(spark):
    rows = [
        song("song_data/A/A/A/TR1.json", "SO1", "Hello", "AR1", "Band", 200.12345),
        song("song_data/A/A/B/TR2.json", "SO2", "Hello", "AR2", "Band", 200.12345),
        song("song_data/A/A/C/TR3.json", "SO3", "Other", "AR3", "Solo", 100.0, lat=1.5),
        song("song_data/A/A/D/TR4.json", "SO1", "Hello Again", "AR1", "Band", 200.12345),
        song("song_data/A/B/A/TR5.json", "SO5", "Other", "AR4", "Solo", 90.0),
    ]
    return spark.createDataFrame(rows, SONG_RECORDS)


def test_exact_resolution_rules(spark, catalog):
    plays = spark.createDataFrame([
        event(1, artist="Band", song_="Hello", length=200.12345),       # two catalog rows
        event(2, artist="Band", song_="Hello", length=200.5),           # length differs
        event(3, artist="band", song_="Hello", length=200.12345),       # case differs
        event(4, artist=None, song_="Hello", length=200.12345),         # null never matches
        event(5, artist="BandÃ©", song_="Hello", length=200.12345),     # doubly encoded text
        event(6, artist="Band", song_="Hello", length=200.12345),       # repeated play
        event(6, artist="Band", song_="Hello", length=200.12345),
    ], LOG_EVENTS)
    fact = incremental.build_songplays(plays, catalog).orderBy("songplay_id").collect()
    assert [r.songplay_id for r in fact] == list(range(1, 8))
    assert [(r.song_id, r.artist_id) for r in fact] == [
        ("SO1", "AR1"), (None, None), (None, None), (None, None), (None, None),
        ("SO1", "AR1"), ("SO1", "AR1")]


def test_loose_resolution_multiplies(spark, catalog):
    plays = spark.createDataFrame([event(1, artist="Solo", song_="Other", length=1.0)], LOG_EVENTS)
    # Three artist ids share the name "Solo" and two songs the title "Other":
    # the play yields every pairing, including songs of other artists.
    records = catalog.unionByName(spark.createDataFrame(
        [song("song_data/B/B/B/TR9.json", "SO9", "Unrelated", "AR9", "Solo", 5.0)], SONG_RECORDS))
    rows = staged.resolve_loose(plays, staged.build_artists(records),
                                staged.build_songs(records)).collect()
    assert sorted((r.artist_id, r.song_id) for r in rows) == [
        ("AR3", "SO3"), ("AR3", "SO5"), ("AR4", "SO3"), ("AR4", "SO5"),
        ("AR9", "SO3"), ("AR9", "SO5")]


def test_dimension_rules(spark, catalog):
    songs = {r.song_id: r for r in incremental.build_songs(catalog).collect()}
    assert songs["SO1"].title == "Hello"                       # first record wins
    assert len(staged.build_songs(catalog).where("song_id = 'SO1'").collect()) == 2
    artists = {r.artist_id: r for r in incremental.build_artists(catalog).collect()}
    assert artists["AR3"].latitude == 1.5 and artists["AR1"].latitude is None
    assert artists["AR1"].location == ""
    events = spark.createDataFrame([
        event(1, level="free", last="Doe"), event(2, level="paid", last="Roe"),
        event(3, user="", page="Home"),
    ], LOG_EVENTS)
    inc_users = {r.user_id: r for r in incremental.build_users(events).collect()}
    assert set(inc_users) == {"10"}
    assert (inc_users["10"].last_name, inc_users["10"].level) == ("Doe", "paid")
    stg_users = {r.user_id: r for r in staged.build_users(events).collect()}
    assert set(stg_users) == {"10", ""}
    assert stg_users["10"].last_name == "Roe"


def test_time_rows(spark):
    events = spark.createDataFrame([event(5), event(5), event(9, page="Home")], LOG_EVENTS)
    assert incremental.build_time(events).count() == 2           # one per play
    assert staged.build_time(events).count() == 2                # one per distinct ts


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles", "Asia/Kolkata"])
def test_calendar_is_zone_free(spark, zone):
    # ts, hour, day, week, month, year, weekday Monday=0, weekday Sunday=0
    expected = [
        (1541106106796, 21, 1, 44, 11, 2018, 3, 4),
        (1543171228796, 18, 25, 47, 11, 2018, 6, 0),
        (1546214400000, 0, 31, 1, 12, 2018, 0, 1),
    ]
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(e[0],) for e in expected], "ts long")
        mon = df.select("ts", *calendar_parts(F.col("ts"), "monday")).collect()
        sun = df.select("ts", *calendar_parts(F.col("ts"), "sunday")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    got = sorted((m.ts, m.hour, m.day, m.week, m.month, m.year, m.weekday, s.weekday)
                 for m, s in zip(mon, sun))
    assert got == expected


def test_quarantine_reasons(spark):
    good = ('{"artist":null,"auth":"Logged In","firstName":"Jo","gender":"F","itemInSession":0,'
            '"lastName":"Doe","length":null,"level":"free","location":"A, B","method":"GET",'
            '"page":"Home","registration":1.7E12,"sessionId":1,"song":null,"status":200,'
            '"ts":1764558793340,"userAgent":"\\"x\\/y\\"","userId":"10"}')
    # Lines made up for the test: each breaks one rule.
    lines = [
        ("f", 1, good),
        ("f", 2, ""),
        ("f", 3, good[:40]),
        ("f", 4, "[1, 2]"),
        ("f", 5, good.replace('"level":"free",', "")),
        ("f", 6, good.replace('"ts":1764558793340', '"ts":"1764558793340"')),
        ("f", 7, good.replace('"userId":"10"', '"userId":10')),
        ("f", 8, good.replace('"status":200', '"status":200,"deviceHint":"tv"')),
        ("f", 9, good + " trailing"),
    ]
    df = spark.createDataFrame(lines, LOG_LINES)
    reasons = {r.line_no: r.reason for r in raw_lines.quarantine(df).collect()}
    assert reasons == {2: "empty", 3: "malformed", 4: "malformed", 5: "missing_field",
                       6: "wrong_type", 7: "wrong_type", 9: "malformed"}
    staged_rows = {r.event_id: r for r in raw_lines.stage_lines(df).collect()}
    assert len(staged_rows) == 2
    assert staged_rows[0].userAgent == '"x/y"' and staged_rows[0].registration == 1.7e12
    assert staged_rows[0].ts == 1764558793340 and staged_rows[0].artist is None


def test_play_csv_round_trip(spark):
    # Text made up for the test: quotes, commas, trailing space, non-ASCII.
    rows = [('Say "Hi", Again', "Zoë", "F", 0, "O'Neil ", 1.5, "paid", "Town, ST", 7,
             "Song, \"Quoted\"", 42),
            ("Plain", None, None, 1, None, None, "free", None, 7, "S", None)]
    df = spark.createDataFrame(rows, PLAY_FILE)
    path = os.path.join(tempfile.mkdtemp(prefix="run-"), "plays")
    write_play_csv(df, path)
    files = [f for f in os.listdir(path) if f.endswith(".csv")]
    assert len(files) == 1
    with open(os.path.join(path, files[0]), encoding="utf-8") as fh:
        text = fh.read()
    assert text.splitlines()[0].startswith('"artist","firstName"')
    back = {r.itemInSession: r for r in read_play_csv(spark, path).collect()}
    assert back[0].artist == 'Say "Hi", Again' and back[0].lastName == "O'Neil "
    assert back[0].firstName == "Zoë" and back[0].song == 'Song, "Quoted"'
    assert back[0].userId == 42 and back[0].length == 1.5
    assert back[1].firstName in (None, "") and back[1].userId is None


def _day_events(spark, catalog_rows=None):
    rows = []
    for d, day in enumerate(["2025-12-01", "2025-12-02", "2025-12-03"]):
        f = f"log_data/2025/12/{day}-events-000.json"
        for i in range(3):
            rows.append(event(1_764_547_200_000 + d * 86_400_000 + i, item=i, session=d + 1,
                              artist="Band", song_="Hello", length=200.12345, log_file=f,
                              level="paid" if d == 2 else "free"))
    # A late row filed on the third day with an event time of the first day.
    rows.append(event(1_764_547_200_500, item=9, session=1, artist="Solo", song_="Other",
                      length=100.0, log_file="log_data/2025/12/2025-12-03-events-000.json"))
    return spark.createDataFrame(rows, LOG_EVENTS)


def test_resume_after_stop_matches_one_run(spark, catalog):
    events = _day_events(spark)
    one = os.path.join(tempfile.mkdtemp(prefix="run-"), "star")
    full = pipelines.load_incremental_by_day(spark, catalog, events, one).collect()
    two = os.path.join(tempfile.mkdtemp(prefix="run-"), "star")
    part = pipelines.load_incremental_by_day(spark, catalog, events, two, max_batches=1)
    assert part.count() == 3
    again = pipelines.load_incremental_by_day(spark, catalog, events, two).collect()
    # Rerunning after everything is committed changes nothing.
    rerun = pipelines.load_incremental_by_day(spark, catalog, events, two).collect()
    assert sorted(full) == sorted(again) == sorted(rerun)
    ids = sorted(r.songplay_id for r in full)
    assert ids == list(range(1, 11))
    late = [r for r in full if r.start_time == 1_764_547_200_500][0]
    assert late.songplay_id == 7     # belongs to the batch of its file, the third


def test_songs_delivered_later_resolve_later_plays(spark, catalog):
    target = os.path.join(tempfile.mkdtemp(prefix="run-"), "star")
    events = _day_events(spark)
    first = catalog.where("title = 'Other'")
    pipelines.load_incremental_by_day(spark, first, events, target, max_batches=1).collect()
    rows = pipelines.load_incremental_by_day(spark, catalog, events, target).collect()
    resolved = {r.songplay_id: r.song_id is not None for r in rows}
    assert resolved == {k: k > 3 for k in range(1, 11)}
    # A song that comes when all days are loaded is stored too.
    extra = spark.createDataFrame([song("song_data/A/B/B/TR6.json", "SO6", "New", "AR6", "Duo", 50.0)],
                                  SONG_RECORDS)
    again = pipelines.load_incremental_by_day(spark, catalog.union(extra), events, target).collect()
    assert sorted(again) == sorted(rows)
    last = spark.read.parquet(os.path.join(target, "_commits")).orderBy("sequence").tail(1)[0]
    assert {r.song_id for r in spark.read.parquet(last.songs).collect()} == {"SO1", "SO2", "SO3", "SO5", "SO6"}


def test_failed_validation_publishes_nothing(spark, catalog):
    events = spark.createDataFrame([event(1, artist="Nobody", song_="Nothing", length=1.0)],
                                   LOG_EVENTS)
    target = os.path.join(tempfile.mkdtemp(prefix="run-"), "star")
    with pytest.raises(pipelines.LoadValidationError):
        pipelines.load_incremental_star(spark, catalog, events, target)
    assert not os.path.exists(os.path.join(target, "_manifest"))


def test_plans_push_filters_and_avoid_slow_paths(spark, small):
    plan = incremental.plays_by_location_level(spark, small)._jdf.queryExecution() \
        .executedPlan().toString()
    assert "PushedFilters: [IsNotNull(page), EqualTo(page,NextSong)]" in plan
    assert "ReadSchema: struct<level:string,location:string,page:string>" in plan
    for df in (incremental.resolve_plays_exact(spark, small),
               staged.resolve_plays_loose(spark, small)):
        text = df._jdf.queryExecution().executedPlan().toString()
        assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_reset_recreates_every_table_empty_and_typed(spark, small):
    from tunestack.schemas import TABLES

    location = os.path.join(tempfile.mkdtemp(prefix="run-"), "lake")
    for _ in range(2):
        report = pipelines.star_schema_reset(spark, small, namespace="reset_check",
                                             location=location).collect()
    assert {r.table_name for r in report} == set(TABLES)
    assert all(r.rows == 0 and r.source_rows > 0 for r in report)
    for name, schema in TABLES.items():
        assert spark.table(f"reset_check.{name}").schema.simpleString() == schema.simpleString()
