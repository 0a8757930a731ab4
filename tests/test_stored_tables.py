"""Written tables, raw-line validation and limits, on rows made up for the tests."""

import os

import pytest
from pyspark.sql import functions as F

from tunestack.operators.graph import pagerank
from tunestack.plans import ml
from tunestack.schemas import LOG_FIELD_NAMES
from tunestack.sinks.files import write_table
from tunestack.sources.raw_lines import classify_lines
from tunestack.streaming import jobs


def test_hot_key_is_written_to_several_sorted_files(spark, tmp_path):
    rows = spark.range(4000).select(F.when(F.col("id") % 2 == 0, "hot").otherwise(F.col("id").cast("string")).alias("place"), "id")
    table = spark.read.parquet(write_table(rows, str(tmp_path / "places"), ["place"], ["id"], partitions=8))
    files = table.withColumn("file", F.col("_metadata.file_path")).where("place = 'hot'").groupBy("file").agg(
        F.min("id").alias("low"), F.max("id").alias("high")).orderBy("low").collect()
    assert len(files) > 1 and all(a["high"] < b["low"] for a, b in zip(files, files[1:]))


def test_text_after_an_object_is_malformed(spark):
    one = "{" + ", ".join(f'"{name}": null' for name in LOG_FIELD_NAMES) + "}"
    lines = [one, one + one, one + " junk}", one + "," + one, "", "[1]", one + "  ", '{"a": 1}']
    found = classify_lines(spark.createDataFrame(list(enumerate(lines)), "line_no int, value string"))
    assert [r["reason"] for r in found.orderBy("line_no").collect()] == [
        None, "malformed", "malformed", "malformed", "empty", "malformed", None, "missing_field"]


def test_unfinished_ranks_raise(spark):
    nodes = spark.createDataFrame([(k,) for k in range(4)], "id long")
    edges = spark.createDataFrame([(0, 1, 1.0), (1, 2, 1.0), (2, 0, 3.0), (2, 3, 1.0)], "src long, dst long, weight double")
    with pytest.raises(RuntimeError):
        pagerank(nodes, edges, max_iter=2)


def test_heavy_and_light_listeners_get_full_lists(spark):
    rows = [(1, f"a{k}", "s", 1) for k in range(30)] + [(u, f"a{(u * k) % 45}", "s", 1) for u in range(2, 9) for k in (1, 5, 7)]
    out = ml.recommend_unplayed(spark.createDataFrame(rows, "userId int, artist string, song string, plays long").distinct(), k=3)
    assert {r["count"] for r in out.groupBy("user_id").count().collect()} == {3}


def test_event_a_week_late_passes_once(spark, tmp_path):
    folder = tmp_path / "in/log_data/2026/01"
    folder.mkdir(parents=True)
    for day, (name, stamps) in enumerate({"2026-01-01": [10, 10], "2026-01-09": [8 * 86400_000], "2026-01-10": [5, 10]}.items()):
        path = folder / f"{name}-events-000.json"
        path.write_text("".join(f'{{"ts": {t}, "page": "NextSong", "sessionId": 1}}\n' for t in stamps))
        os.utime(path, (1000 + day, 1000 + day))
    jobs.run(jobs.dedup_events(jobs.log_file_stream(spark, str(tmp_path / "in")), str(tmp_path / "out"), str(tmp_path / "state")))
    assert sorted(r["ts"] for r in spark.read.parquet(str(tmp_path / "out")).collect()) == [5, 10, 8 * 86400_000]
