"""An index of raw text, so that a search opens only files that can hold the text.

Every run of three characters in a line is listed with its file.  A file that
holds a text has all of the text's runs, so the others needn't be opened; those
found are searched for the text itself.  A text of fewer than three characters
has no run, and all files are searched for it.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestack.sinks.files import stored_table
from tunestack.sources import tables
from tunestack.sources.raw_lines import search_lines

RUN = 3


def text_runs(text: Column) -> Column:
    """The different runs of three consecutive characters (code points) of a text."""
    def runs(letters: Column) -> Column:
        starts = F.when(F.size(letters) >= RUN, F.sequence(F.lit(0), F.size(letters) - RUN))
        return F.array_distinct(F.transform(starts, lambda k: F.concat(*[F.get(letters, k + i) for i in range(RUN)])))

    # As an argument, the text is split once, not for each of its runs.
    return F.transform(F.array(F.regexp_extract_all(text, F.lit("(?s)."), F.lit(0))), runs)[0]


def build_index(lines: DataFrame) -> DataFrame:
    """``run``, ``file_path`` and how many of the file's lines hold the run."""
    return lines.select("file_path", F.explode(text_runs(F.col("value"))).alias("run")).groupBy("run", "file_path").agg(F.count("*").alias("lines"))


def candidate_files(index: DataFrame, text: str) -> DataFrame:
    """Files that hold every run of ``text``."""
    wanted = sorted({text[k:k + RUN] for k in range(len(text) - RUN + 1)})
    return (index.where(F.col("run").isin(wanted)).groupBy("file_path").agg(F.count("*").alias("runs"))
            .where(F.col("runs") == len(wanted)).select("file_path"))


def search_indexed(index: DataFrame, lines: DataFrame, text: str) -> DataFrame:
    """The rows of ``search_lines``; only lines of candidate files are compared with ``text``."""
    if len(text) >= RUN:
        lines = lines.join(candidate_files(index, text), "file_path", "left_semi")
    return search_lines(lines, text)


def index_files(spark: SparkSession, root: str) -> DataFrame:
    """The index of all text files at any depth below ``root``, by their full paths."""
    lines = spark.read.options(recursiveFileLookup="true", lineSep="\n").text(root)
    return build_index(lines.select(F.col("_metadata.file_path").alias("file_path"), "value"))


def search_indexed_files(index: DataFrame, root: str, text: str) -> DataFrame:
    """Files of ``index_files`` with the number of their lines that hold ``text``.  No other candidate is opened.

    The names of the files to open go through the driver, as for any reader.
    """
    spark = index.sparkSession
    paths = [unquote(r["file_path"]) for r in candidate_files(index, text).collect()] if len(text) >= RUN else [root]
    if not paths:
        return spark.createDataFrame([], "file_path string, lines long")
    lines = spark.read.options(recursiveFileLookup="true", lineSep="\n").text(paths).where(F.col("value").contains(F.lit(text)))
    return lines.groupBy(F.col("_metadata.file_path").alias("file_path")).agg(F.count("*").alias("lines"))


# ------------------------------------------------------------ registered jobs
def raw_text_index(spark: SparkSession, root: str) -> DataFrame:
    """Store the index of the raw log lines, sorted by run so that a lookup reads few row groups."""
    return stored_table(build_index(tables.log_lines(spark, root)), "text-index", ["run"], ["file_path"])


# ------------------------------------------- the same result as SQL (DuckDB)
RAW_TEXT_INDEX_SQL = """
SELECT run, file_path, count(*) AS lines FROM (
  SELECT DISTINCT n, file_path, substring(value, k, 3) AS run
  FROM (SELECT row_number() OVER () AS n, file_path, value, unnest(range(1, length(value) - 1)) AS k FROM log_lines))
GROUP BY ALL
"""
