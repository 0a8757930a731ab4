"""File sinks: the flat CSV play file and clustered Parquet tables.

Tables are never overwritten in place (Spark cannot overwrite a table that the
same plan reads).  ``write_table`` writes a new folder; callers switch readers
to it, which is the atomic "compute, write new, switch over" merge of a
Parquet-only lake.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestack.schemas import PLAY_FILE
from tunestack.session import work_path

# CSV dialect of the flat play file: header line, every field quoted, a quote
# inside a field doubled, UTF-8, CRLF line ends.
PLAY_CSV_OPTIONS = {
    "header": "true",
    "quoteAll": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "lineSep": "\r\n",
    "nullValue": "",
    "emptyValue": "",
    # Spark trims fields on write by default; text must survive unchanged.
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Ids in sequence and values that recur in long runs take next to no room in this form.
TABLE_OPTIONS = {
    "compression": "zstd",
    "parquet.writer.version": "PARQUET_2_0",
    "parquet.dictionary.page.size": str(8 << 20),
}


def write_play_csv(df: DataFrame, path: str, single_file: bool = True,
                   order: list[str] | None = None) -> str:
    """Write the play rows as CSV into the folder ``path`` and return it.

    ``single_file=True`` produces the one flat file of the export format (one
    header; the upstream work stays parallel and only the write is one task);
    ``False`` writes one part per partition in parallel, each with its own
    header, which is the layout to use for large exports.  With ``order`` the
    lines follow these columns (which need not be in the file), ties by the row.
    """
    out = df.repartition(1) if single_file else df
    if order:
        by = [*order, *[c for c in PLAY_FILE.names if c not in order]]
        out = out if single_file else out.repartitionByRange(*by)
        out = out.sortWithinPartitions(*by)
    out.select(*PLAY_FILE.names).write.mode("errorifexists").options(**PLAY_CSV_OPTIONS).csv(path)
    return path


def read_play_csv(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read the flat play file back with its declared types."""
    return (spark.read.schema(PLAY_FILE)
            .options(header="true", quote='"', escape='"', encoding="UTF-8",
                     multiLine="true", mode="FAILFAST",
                     ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false")
            .csv(path))


def with_file_position(rows: DataFrame, column: str) -> DataFrame:
    """Rows just read from files, and a value that grows in the order of file names and lines."""
    return rows.withColumn(column, F.struct(
        F.col("_metadata.file_name"), F.col("_metadata.file_block_start"),
        F.monotonically_increasing_id().alias("line")))


def write_table(df: DataFrame, path: str, cluster_by: list[str] | None = None,
                sort_by: list[str] | None = None, partitions: int | None = None) -> str:
    """Write ``df`` as Parquet, grouped by ``cluster_by`` and sorted by ``sort_by``.

    Files hold neighbouring ranges of (cluster, sort) columns, so Parquet min/max
    statistics let a lookup on the key skip the others.  A key with very many
    rows is spread over several files, each a range of the sort columns.
    """
    out = df
    if cluster_by:
        columns = [*cluster_by, *(sort_by or [])]
        out = (out.repartitionByRange(partitions, *columns) if partitions
               else out.repartitionByRange(*columns))
        out = out.sortWithinPartitions(*columns)
    elif sort_by:
        out = out.sortWithinPartitions(*sort_by)
    out.write.mode("errorifexists").options(**TABLE_OPTIONS).parquet(path)
    return path


def stored_table(df: DataFrame, name: str, cluster_by: list[str] | None = None,
                 sort_by: list[str] | None = None, path: str | None = None) -> DataFrame:
    """Write ``df`` with ``write_table`` and read it back.

    Without a ``path`` the table goes to a new folder of the shared work area.
    """
    path = write_table(df, path or work_path(df.sparkSession, name), cluster_by, sort_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def append_rows(df: DataFrame, path: str) -> str:
    """Append rows to a Parquet table without deduplication (new files only)."""
    df.write.mode("append").parquet(path)
    return path
