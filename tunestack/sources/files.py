"""Readers for raw deliveries: song and log JSON trees, daily CSV exports, any text.

Every reader passes an explicit schema (no inference pass, and a field that
is text in one file and a number in another cannot change type) and tags rows
with their file relative to the tree, the column the tables carry
(``source_file``, ``log_file``).  Paths may be any Hadoop-compatible URI.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tunestack.schemas import CSV_RECORD, LOG_RECORD, SONG_RECORD, SONG_RECORDS


def _relative(anchor: str) -> Column:
    """The file path from ``anchor`` on (``song_data/...``, ``log_data/...``)."""
    return F.regexp_extract(F.col("_metadata.file_path"), rf"({anchor}/.*)$", 1)


def discover_files(spark: SparkSession, root: str, pattern: str = "*.json") -> DataFrame:
    """Every file under ``root`` matching ``pattern``: path and size, contents unread."""
    return (spark.read.format("binaryFile")
            .options(recursiveFileLookup="true", pathGlobFilter=pattern)
            .load(root).select("path", "length"))


def read_song_json(spark: SparkSession, root: str) -> DataFrame:
    """Song files (JSON records, usually one each) under ``root``, with ``source_file``.

    That is the file's path, unless the record itself names the file it comes from.
    """
    return (spark.read.schema(SONG_RECORDS)
            .options(recursiveFileLookup="true", pathGlobFilter="*.json", mode="FAILFAST")
            .json(root)
            .select(F.coalesce("source_file", _relative("song_data")).alias("source_file"), *SONG_RECORD.fieldNames()))


def read_log_lines(spark: SparkSession, root: str) -> DataFrame:
    """The lines of all log files under ``root`` as text, unparsed, with their ``file_path``."""
    return (spark.read.options(recursiveFileLookup="true", pathGlobFilter="*.json", lineSep="\n").text(root)
            .select(_relative("log_data").alias("file_path"), "value"))


def read_log_json(spark: SparkSession, root: str, mode: str = "FAILFAST") -> DataFrame:
    """JSON-lines activity logs under ``root``, with ``log_file``."""
    return (spark.read.schema(LOG_RECORD)
            .options(recursiveFileLookup="true", pathGlobFilter="*.json", mode=mode)
            .json(root)
            .select(_relative("log_data").alias("log_file"), *LOG_RECORD.fieldNames()))


def read_event_csv(spark: SparkSession, root: str) -> DataFrame:
    """Daily CSV event exports (a header line each) under ``root``, with ``source_file``.

    A quote inside a field is written doubled, so the escape character is the
    quote itself.
    """
    return (spark.read.schema(CSV_RECORD)
            .options(header="true", quote='"', escape='"', encoding="UTF-8",
                     recursiveFileLookup="true", pathGlobFilter="*.csv", mode="FAILFAST")
            .csv(root)
            .select(_relative("event_data").alias("source_file"), *CSV_RECORD.fieldNames()))


def stage_json_paths(spark: SparkSession, root: str, paths: dict[str, str],
                     schema: StructType) -> DataFrame:
    """Bulk-load JSON lines, filling each column from its JSON path, cast to ``schema``.

    ``paths`` maps column names to JSON paths such as ``$.userId``.  A line that
    is cut or otherwise not JSON raises an error; empty lines are skipped.
    """
    lines = spark.read.options(recursiveFileLookup="true", pathGlobFilter="*.json").text(root).where(F.trim("value") != "")
    # The text is taken from the parsed value, so that no line escapes the parser.
    lines = lines.select(F.to_json(F.parse_json("value")).alias("value"))
    return lines.select(*[
        F.get_json_object("value", paths[f.name]).cast(f.dataType).alias(f.name)
        for f in schema.fields])


def stage_json_auto(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """Bulk-load JSON, matching keys to column names; extra keys ignored, missing null.

    A record that is cut or otherwise not JSON raises an error.
    """
    return (spark.read.schema(schema)
            .options(recursiveFileLookup="true", pathGlobFilter="*.json", mode="FAILFAST").json(root))


def search_raw_files(spark: SparkSession, root: str, text: str | None = None) -> DataFrame:
    """Files under ``root`` with the number of their lines containing ``text``.

    Without ``text`` every file is listed with its line count.  Matching is
    case-sensitive on the raw line.
    """
    lines = (spark.read.options(recursiveFileLookup="true").text(root)
             .select(F.col("_metadata.file_path").alias("path"), "value"))
    if text is not None:
        lines = lines.where(F.col("value").contains(F.lit(text)))
    return lines.groupBy("path").agg(F.count(F.lit(1)).alias("lines"))
