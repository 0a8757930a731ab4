"""Per-batch delta tables: exactly-once commits, merge rules, compaction."""

from __future__ import annotations

import os
import tempfile

from tunestack.streaming import jobs
from tunestack.streaming.versioned import DeltaTable, added, keep_first_update, last_wins

SCHEMA = "k string, name string, level string"


def _table(spark, merge, schema=SCHEMA):
    path = os.path.join(tempfile.mkdtemp(prefix="run-"), "t")
    return DeltaTable(spark, path, spark.createDataFrame([], schema).schema, merge)


def test_replayed_batch_changes_nothing(spark):
    t = _table(spark, last_wins(["k"]))
    assert t.commit(0, spark.createDataFrame([("a", "Ann", "free")], SCHEMA))
    assert not t.commit(0, spark.createDataFrame([("a", "Other", "paid")], SCHEMA))
    assert [tuple(r) for r in t.current().collect()] == [("a", "Ann", "free")]
    # A new handle (a restarted query) reads the same commits.
    again = DeltaTable(spark, t.path, t.schema, t.merge)
    assert again.last_batch() == 0 and not again.commit(0, spark.createDataFrame([], SCHEMA))


def test_merge_rules_and_compaction(spark):
    users = _table(spark, keep_first_update(["k"], ["level"]))
    users.commit(0, spark.createDataFrame([("a", "Ann", "free"), ("b", "Bo", "free")], SCHEMA))
    users.commit(1, spark.createDataFrame([("a", "Anne", "paid")], SCHEMA))
    want = [("a", "Ann", "paid"), ("b", "Bo", "free")]
    assert sorted(tuple(r) for r in users.current().collect()) == want
    users.compact(sort_by=["k"])
    assert sorted(tuple(r) for r in users.current().collect()) == want
    users.commit(2, spark.createDataFrame([("b", "Bob", "paid"), ("c", "Cy", "free")], SCHEMA))
    assert sorted(tuple(r) for r in users.current().collect()) == [
        ("a", "Ann", "paid"), ("b", "Bo", "paid"), ("c", "Cy", "free")]

    counts = _table(spark, added(["k"], ["n"]), "k string, n long")
    counts.commit(0, spark.createDataFrame([("x", 2), ("y", 1)], "k string, n long"))
    counts.commit(1, spark.createDataFrame([("x", 3)], "k string, n long"))
    counts.compact()
    counts.commit(2, spark.createDataFrame([("y", 4)], "k string, n long"))
    assert sorted(tuple(r) for r in counts.current().collect()) == [("x", 5), ("y", 5)]


def test_rows_of_one_batch_follow_the_order_of_their_files(spark):
    schema = f"{SCHEMA}, __file string"
    rows = spark.createDataFrame([("a", "Ann", "paid", "f2"), ("a", "Anna", "free", "f1"), ("b", "Bo", "free", "f2")], schema)
    users, last = _table(spark, keep_first_update(["k"], ["level"])), _table(spark, last_wins(["k"]))
    for t in (users, last):
        t.commit(0, rows)
        t.compact()
    assert sorted(tuple(r) for r in users.current().collect()) == [("a", "Anna", "paid"), ("b", "Bo", "free")]
    assert sorted(tuple(r) for r in last.current().collect()) == [("a", "Ann", "paid"), ("b", "Bo", "free")]


def test_a_backlog_of_small_files_takes_few_batches(spark, tmp_path, monkeypatch):
    folder = tmp_path / "log_data" / "2018" / "11"
    folder.mkdir(parents=True)
    for day in range(1, 10):
        # Plays made up for the test: the level changes with each file.
        (folder / f"2018-11-0{day}-events.json").write_text(
            f'{{"page": "NextSong", "userId": "7", "firstName": "N{day}", "level": "l{day}", "location": "X", "ts": {day}}}\n')
    for limit, batches in ((jobs.BATCH_BYTES, 1), (1, 9)):
        monkeypatch.setattr(jobs, "BATCH_BYTES", limit)
        base = str(tmp_path / f"limit-{limit}")
        users, counts = jobs.users_table(spark, base + "/users"), jobs.location_level_table(spark, base + "/counts")
        jobs.run(jobs.upsert_users(jobs.log_file_stream(spark, str(tmp_path)), users, base + "/users-progress"))
        jobs.run(jobs.running_plays_by_location_level(jobs.log_file_stream(spark, str(tmp_path)), counts, base + "/counts-progress"))
        assert users.last_batch() + 1 == batches
        assert [tuple(r) for r in users.current().select("user_id", "first_name", "level").collect()] == [("7", "N1", "l9")]
        assert sorted(tuple(r) for r in counts.current().collect()) == [("X", f"l{day}", 1) for day in range(1, 10)]


def test_copies_filed_late_count_once_in_any_batch(spark, tmp_path, monkeypatch):
    folder = tmp_path / "log_data" / "2018" / "11"
    folder.mkdir(parents=True)
    # Plays of 1 November made up for the test: "a" is filed in time and again too late, "b" only too late, "c" only in time.
    for day, songs in {1: "ac", 5: "ab", 6: "ab", 7: "b"}.items():
        (folder / f"2018-11-0{day}-events.json").write_text(
            "".join(f'{{"page": "NextSong", "song": "{s}", "ts": 1541030400000}}\n' for s in songs))
    for limit, batches in ((jobs.BATCH_BYTES, 1), (1, 4)):
        monkeypatch.setattr(jobs, "BATCH_BYTES", limit)
        base = str(tmp_path / f"limit-{limit}")
        table = jobs.daily_late_table(spark, base + "/daily")
        jobs.run(jobs.daily_plays_late_limit(jobs.log_file_stream(spark, str(tmp_path)), table, base + "/progress"))
        assert table.last_batch() + 1 == batches
        assert [(str(r.event_date), r.plays, r.dropped) for r in table.current().collect()] == [("2018-11-01", 2, 1)]
