"""Date-partitioned CSV files of users, validated line by line.

Files live under ``<root>/dt=YYYY-MM-DD/`` folders; a configured folder name
(``__DEFAULT_PARTITION__``) means "no date". Lines are ``id,name,age`` with no
header and no quoting. Spark's CSV reader fills missing fields with nulls and
cannot report line numbers, so lines are read as text with their file and
line number (:func:`read_numbered_lines`) and checked with column
expressions:

* exactly 3 comma-separated fields (a trailing comma makes an empty field);
* id, trimmed of spaces, empty or a 64-bit integer;
* age, trimmed of spaces, empty or a 32-bit integer;
* the name is kept verbatim; empty fields are null; empty lines are skipped.

Bad lines go to a quarantine with the first rule they break, or fail the job
in strict mode.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rillet.functions.parse import blank_or_integer, fail_if, first_reason, parse_integer
from rillet.operators.scan import Running, keyed_scan

DEFAULT_PARTITION = "__DEFAULT_PARTITION__"

USERS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("dt", T.StringType()),
])


def read_numbered_lines(spark: SparkSession, root: str | list[str]) -> DataFrame:
    """path, line_no (1-based), line for every line of every file under root, a folder or a list of files.

    Files are split into byte ranges and read in parallel like any text
    input, so a large file is not read by one task. Line numbers are a
    running count per file in (split start, position) order, computed with
    the skew-proof :func:`rillet.operators.scan.keyed_scan` with the split
    start as the chunk: only one summary row per split is folded. Lines are
    split on line feeds; a carriage return before the line feed belongs to
    the line break.
    """
    text = (spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n")
            .schema("value string").text(root)
            .select(F.col("_metadata.file_path").alias("path"),
                    F.col("_metadata.file_block_start").alias("__split"),
                    F.monotonically_increasing_id().alias("__pos"),
                    F.regexp_replace("value", "\r\\z", "").alias("line")))
    numbered = keyed_scan(text, ["path"], ["__split", "__pos"],
                          [Running("line_no", "count", F.lit(1))], F.col("__split"), large_only=False)
    return numbered.select("path", F.col("line_no").cast("int").alias("line_no"), "line")


def _fields(df: DataFrame) -> DataFrame:
    return df.withColumn("__f", F.split("line", ",", -1))


def _reason():
    f = F.col("__f")
    return first_reason([
        ("fields", F.size(f) != 3),
        ("id", ~blank_or_integer(f[0], "bigint")),
        ("age", ~blank_or_integer(f[2], "int")),
    ])


def partition_of(path_col: str = "path", default: str = DEFAULT_PARTITION):
    """dt from the ``dt=...`` folder of a path, as text; null for ``default``."""
    dt = F.regexp_extract(F.col(path_col), "(?:^|/)dt=([^/]*)/", 1)
    return F.when((dt == "") | (dt == default), F.lit(None).cast("string")).otherwise(dt)


def _user_columns(default: str) -> list[Column]:
    """id, name, age, dt of lines split into fields."""
    f = F.col("__f")
    return [parse_integer(f[0], "bigint").alias("id"), F.when(f[1] != "", f[1]).alias("name"),
            parse_integer(f[2], "int").alias("age"), partition_of("path", default).alias("dt")]


def checked_users(lines: DataFrame, default: str = DEFAULT_PARTITION) -> DataFrame:
    """Every non-empty line with what it holds (id, name, age, dt) or else the ``reason`` why it is malformed."""
    df = _fields(lines.where(F.col("line") != "")).withColumn("reason", _reason())
    valid = F.when(F.col("reason").isNull(), F.struct(*_user_columns(default))).alias("user")
    return df.select("path", "line_no", "line", "reason", valid).select("path", "line_no", "line", "reason", "user.*")


def users_from_lines(lines: DataFrame, strict: bool = False,
                     default: str = DEFAULT_PARTITION) -> DataFrame:
    """Typed rows (id, name, age, dt) of the valid lines."""
    df = _fields(lines.where(F.col("line") != "")).withColumn("__r", _reason())
    if strict:
        df = df.where(fail_if(F.col("__r"), F.concat_ws(":", "path", F.col("line_no").cast("string"))))
    return df.where(F.col("__r").isNull()).select(*_user_columns(default))


def bad_lines(lines: DataFrame) -> DataFrame:
    """path, line_no, line, reason of every malformed non-empty line."""
    df = _fields(lines.where(F.col("line") != "")).withColumn("reason", _reason())
    return df.where(F.col("reason").isNotNull()).select("path", "line_no", "line", "reason")


def partition_counts(users: DataFrame) -> DataFrame:
    """Per dt (null is one group): rows, distinct non-null ids, null ages."""
    return users.groupBy("dt").agg(
        F.count(F.lit(1)).alias("users"), F.countDistinct("id").alias("distinct_ids"),
        F.count(F.when(F.col("age").isNull(), 1)).alias("null_ages"))
