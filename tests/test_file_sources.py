"""File-tree readers on small trees written here (rows are made up)."""

from __future__ import annotations

import csv
import json
import os
import random
import string
import tempfile

from pyspark.sql import functions as F

from tunestack.schemas import CSV_FIELD_NAMES, LOG_FIELD_NAMES, LOG_RECORD, SONG_RECORD
from tunestack.sinks.files import append_rows
from tunestack.sources import files
from tunestack.streaming import jobs


def _tree():
    return tempfile.mkdtemp(prefix="run-")


def _log_record(i, user="7"):
    rec = {f: None for f in LOG_FIELD_NAMES}
    rec.update(artist="Band, \"The\"", auth="Logged In", firstName="Zoë", itemInSession=i,
               level="free", method="PUT", page="NextSong", registration=1.7e12, sessionId=3,
               song="Song/One", status=200, ts=1764558793340 + i, userId=user, length=200.5)
    return rec


def test_song_and_log_trees(spark):
    root = _tree()
    song_dir = os.path.join(root, "song_data", "A", "B", "C")
    os.makedirs(song_dir)
    song = {"num_songs": 1, "artist_id": "AR1", "artist_latitude": None,
            "artist_longitude": None, "artist_location": "", "artist_name": "Band",
            "song_id": "SO1", "title": "Hello", "duration": 200.12345, "year": 0}
    with open(os.path.join(song_dir, "TR1.json"), "w", encoding="utf-8") as fh:
        fh.write(json.dumps(song))
    log_dir = os.path.join(root, "log_data", "2025", "12")
    os.makedirs(log_dir)
    with open(os.path.join(log_dir, "2025-12-01-events.json"), "w", encoding="utf-8") as fh:
        for i in range(3):
            fh.write(json.dumps(_log_record(i), ensure_ascii=False).replace("/", "\\/") + "\n")
        fh.write(json.dumps(_log_record(3, user="")) + "\n")

    found = files.discover_files(spark, root).collect()
    assert len(found) == 2 and all(r.length > 0 for r in found)
    songs = files.read_song_json(spark, os.path.join(root, "song_data")).collect()
    assert songs[0].source_file == "song_data/A/B/C/TR1.json"
    assert songs[0].artist_latitude is None and songs[0].artist_location == ""
    logs = files.read_log_json(spark, os.path.join(root, "log_data")).orderBy("itemInSession")
    rows = logs.collect()
    assert [r.itemInSession for r in rows] == [0, 1, 2, 3]
    assert rows[0].log_file == "log_data/2025/12/2025-12-01-events.json"
    assert rows[0].song == "Song/One" and rows[0].firstName == "Zoë" and rows[3].userId == ""
    paths = {f: f"$.{f}" for f in LOG_FIELD_NAMES}
    by_path = files.stage_json_paths(spark, os.path.join(root, "log_data"), paths, LOG_RECORD)
    assert sorted(by_path.collect()) == sorted(logs.drop("log_file").collect())
    auto = files.stage_json_auto(spark, os.path.join(root, "song_data"), SONG_RECORD)
    assert auto.first().duration == 200.12345
    hits = files.search_raw_files(spark, os.path.join(root, "log_data"), '"userId": ""').collect()
    assert [r.lines for r in hits] == [1]


def test_event_csv_tree_and_append(spark):
    root = _tree()
    path = os.path.join(root, "event_data", "2025-12-01-events.csv")
    os.makedirs(os.path.dirname(path))
    row = {f: "" for f in CSV_FIELD_NAMES}
    row.update(artist='Say "Hi", Again', auth="Logged In", itemInSession=0, level="paid",
               page="NextSong", sessionId=9, ts=1.76456e12, userId=5, length=1.5)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        w = csv.DictWriter(fh, CSV_FIELD_NAMES, lineterminator="\r\n")
        w.writeheader()
        w.writerow(row)
    got = files.read_event_csv(spark, os.path.join(root, "event_data")).collect()
    assert len(got) == 1 and got[0].artist == 'Say "Hi", Again' and got[0].userId == 5
    assert got[0].source_file == "event_data/2025-12-01-events.csv" and got[0].ts == 1.76456e12
    table = os.path.join(root, "table")
    df = spark.range(3).withColumn("x", F.lit("a"))
    append_rows(df, table)
    append_rows(df, table)
    assert spark.read.parquet(table).count() == 6


def test_events_seen_are_kept_by_short_keys(spark, tmp_path):
    # Events made up for the test; the last one comes again in the next file, apart from one that has "" for null.
    rng = random.Random(2)
    events = [{"ts": k, "sessionId": k, "song": None, "userAgent": "".join(rng.choices(string.printable[:62], k=3000))} for k in range(300)]
    folder = tmp_path / "log_data" / "2020" / "01"
    folder.mkdir(parents=True)
    for day, rows in enumerate([events, [events[-1], events[-1] | {"song": ""}]], 1):
        file = folder / f"2020-01-0{day}-events.json"
        file.write_text("\n".join(map(json.dumps, rows)))
        os.utime(file, (day * 1000, day * 1000))
    out, checkpoint = str(tmp_path / "out"), tmp_path / "checkpoint"
    jobs.run(jobs.dedup_events(jobs.log_file_stream(spark, str(tmp_path), files_per_batch=1), out, str(checkpoint)))
    got = spark.read.parquet(out).groupBy("first_file").count().collect()
    assert sorted(r["count"] for r in got) == [1, 300]
    assert sum(f.stat().st_size for f in checkpoint.rglob("*.sst")) + sum(f.stat().st_size for f in checkpoint.rglob("*.zip")) < 300_000
