"""Validation and typed staging of raw JSON log lines.

Each line is parsed once into a ``VARIANT`` (``try_parse_json``, JVM-side), and
the parsed value is inspected without any Python code:

* ``empty``          the line has no characters;
* ``malformed``      it is not one JSON object;
* ``missing_field``  one of the 18 log keys is absent (a JSON null is fine);
* ``wrong_type``     a non-null value has the wrong JSON type.

The first reason that applies is reported.  Extra keys are ignored.  Good
lines are staged by key name into the typed log layout; JSON string escapes
(such as ``\\/``) are decoded.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType

from tunestack.operators.keys import with_dense_id
from tunestack.schemas import LOG_FIELDS, LOG_FIELD_NAMES
from tunestack.sinks.files import stored_table
from tunestack.sources import tables

# Accepted variant types per declared type of a log field.  JSON integers
# parse as BIGINT; numbers with a fraction or exponent as DECIMAL or DOUBLE.
_INTEGER_TYPES = ["BIGINT"]
_NUMBER_PREFIXES = ["BIGINT", "DECIMAL", "DOUBLE", "FLOAT"]


def _field(v: Column, name: str) -> Column:
    return F.variant_get(v, f"$.{name}", "variant")


def _type_ok(v: Column, name: str, dtype) -> Column:
    kind = F.schema_of_variant(_field(v, name))
    if isinstance(dtype, StringType):
        ok = kind == "STRING"
    elif isinstance(dtype, (IntegerType, LongType)):
        ok = kind.isin(_INTEGER_TYPES)
    elif isinstance(dtype, DoubleType):
        ok = reduce(lambda a, b: a | b, [kind.startswith(p) for p in _NUMBER_PREFIXES])
    else:
        raise TypeError(f"no JSON type rule for {dtype}")
    return ok | F.is_variant_null(_field(v, name))


def _any(cols: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, cols)


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add ``reason`` (null for a good line) and the parsed ``__v`` variant."""
    v = F.col("__v")
    # Parsing stops after the first value of a text.  A line is one value and
    # nothing else if it can also stand alone in a list and as a field.
    # explode(array(x)) keeps filters and fields above it from parsing again.
    parsed = lines.withColumn("__p", F.explode(F.array(F.struct(
        F.try_parse_json("value").alias("v"),
        F.try_parse_json(F.concat(F.lit("["), "value", F.lit("]"))).alias("listed"),
        F.try_parse_json(F.concat(F.lit('{"v":'), "value", F.lit("}"))).alias("field")))))
    alone = (F.col("__p.listed").isNotNull() & F.col("__p.field").isNotNull()
             & F.variant_get("__p.listed", "$[1]", "variant").isNull())
    parsed = parsed.withColumn("__v", F.col("__p.v"))
    is_object = F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))
    missing = _any([_field(v, name).isNull() for name in LOG_FIELD_NAMES])
    wrong = _any([~_type_ok(v, name, dtype) for name, dtype in LOG_FIELDS])
    reason = (F.when(F.col("value") == "", "empty")
              .when(v.isNull() | ~is_object | ~alone, "malformed")
              .when(missing, "missing_field")
              .when(wrong, "wrong_type"))
    return parsed.withColumn("reason", reason).drop("__p")


def quarantine(lines: DataFrame) -> DataFrame:
    """Every bad line with its reason and its text unchanged."""
    return (classify_lines(lines).where(F.col("reason").isNotNull())
            .select("file_path", "line_no", "reason", "value"))


def _typed_fields() -> list[Column]:
    return [F.try_variant_get("__v", f"$.{name}", dtype.simpleString()).alias(name) for name, dtype in LOG_FIELDS]


def parse_lines(lines: DataFrame) -> DataFrame:
    """Every line with its ``reason``: typed fields for a good one, its text in ``value`` for a bad one."""
    others = [c for c in lines.columns if c != "value"]
    return classify_lines(lines).select(
        *others, "reason", F.when(F.col("reason").isNotNull(), F.col("value")).alias("value"), *_typed_fields())


def stage_lines(lines: DataFrame) -> DataFrame:
    """Good lines typed by key name, ``event_id`` 0.. by (file_path, line_no)."""
    typed = classify_lines(lines).where(F.col("reason").isNull()).select("file_path", "line_no", *_typed_fields())
    staged = with_dense_id(typed, ["file_path", "line_no"], "event_id")
    return staged.select("event_id", *LOG_FIELD_NAMES)


def search_lines(lines: DataFrame, text: str) -> DataFrame:
    """Files with lines containing ``text`` (case-sensitive, raw text)."""
    hits = lines.where(F.col("value").contains(F.lit(text)))
    return hits.groupBy("file_path").agg(F.count(F.lit(1)).alias("lines"),
                                         F.min("line_no").alias("first_line"))


# ------------------------------------------------------------ registered jobs
def log_lines_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Write the bad lines to a quarantine table."""
    return stored_table(quarantine(tables.log_lines(spark, root)), "quarantine", sort_by=["file_path", "line_no"])


def log_lines_staging(spark: SparkSession, root: str) -> DataFrame:
    """Write the good lines to a staging table, and the bad ones to quarantine."""
    log_lines_quarantine(spark, root)
    return stored_table(stage_lines(tables.log_lines(spark, root)), "staging-lines", sort_by=["event_id"])


def raw_line_search(spark: SparkSession, root: str,
                    text: str = "Cancellation Confirmation") -> DataFrame:
    return search_lines(tables.log_lines(spark, root), text)


# ------------------------------------------- the same results as SQL (DuckDB)
def _quarantine_sql() -> str:
    string_fields = [n for n, t in LOG_FIELDS if isinstance(t, StringType)]
    int_fields = [n for n, t in LOG_FIELDS if isinstance(t, (IntegerType, LongType))]
    num_fields = [n for n, t in LOG_FIELDS if isinstance(t, DoubleType)]
    missing = " OR ".join(f"json_type(j, '$.{n}') IS NULL" for n in LOG_FIELD_NAMES)
    wrong = " OR ".join(
        [f"json_type(j, '$.{n}') NOT IN ('VARCHAR', 'NULL')" for n in string_fields]
        + [f"json_type(j, '$.{n}') NOT IN ('BIGINT', 'UBIGINT', 'NULL')" for n in int_fields]
        + [f"json_type(j, '$.{n}') NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL')"
           for n in num_fields])
    return f"""
SELECT file_path, line_no, reason, value FROM (
  SELECT file_path, line_no, value, CASE
    WHEN value = '' THEN 'empty'
    WHEN j IS NULL OR json_type(j) <> 'OBJECT' THEN 'malformed'
    WHEN {missing} THEN 'missing_field'
    WHEN {wrong} THEN 'wrong_type' END AS reason
  FROM (SELECT *, CASE WHEN json_valid(value) THEN value END AS j FROM log_lines))
WHERE reason IS NOT NULL
"""


LOG_LINES_QUARANTINE_SQL = _quarantine_sql()

LOG_LINES_STAGING_SQL = f"""
SELECT row_number() OVER (ORDER BY l.file_path, l.line_no) - 1 AS event_id,
       j->>'$.artist' AS artist, j->>'$.auth' AS auth, j->>'$.firstName' AS firstName,
       j->>'$.gender' AS gender, CAST(j->>'$.itemInSession' AS INT) AS itemInSession,
       j->>'$.lastName' AS lastName, CAST(j->>'$.length' AS DOUBLE) AS length,
       j->>'$.level' AS level, j->>'$.location' AS location, j->>'$.method' AS method,
       j->>'$.page' AS page, CAST(j->>'$.registration' AS DOUBLE) AS registration,
       CAST(j->>'$.sessionId' AS INT) AS sessionId, j->>'$.song' AS song,
       CAST(j->>'$.status' AS INT) AS status, CAST(j->>'$.ts' AS BIGINT) AS ts,
       j->>'$.userAgent' AS userAgent, j->>'$.userId' AS userId
FROM (SELECT *, CAST(value AS JSON) AS j FROM log_lines l0
      WHERE NOT EXISTS (SELECT 1 FROM ({LOG_LINES_QUARANTINE_SQL}) q
                        WHERE q.file_path = l0.file_path AND q.line_no = l0.line_no)) l
"""

RAW_LINE_SEARCH_SQL = """
SELECT file_path, count(*) AS lines, min(line_no) AS first_line
FROM log_lines WHERE contains(value, 'Cancellation Confirmation') GROUP BY file_path
"""
