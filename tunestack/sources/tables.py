"""Readers for the raw input tables stored as Parquet under one folder.

``song_records``  one row per song file of the catalog tree.
``log_events``    one row per line of a daily activity-log file.
``csv_events``    one row per line of a daily CSV event export.
``log_lines``     one row per raw line of further log files.

The readers are lazy: Catalyst prunes the columns and pushes filters into the
Parquet scan of whichever plan consumes them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = ("song_records", "log_events", "csv_events", "log_lines")


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def song_records(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "song_records")


def log_events(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "log_events")


def csv_events(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "csv_events")


def log_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "log_lines")
