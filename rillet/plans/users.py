"""User CSV jobs: typed read of date-partitioned files, quarantine of bad
lines, per-partition counts and INSERT INTO a declared sink table.

The input is the files' lines with their path and line number (see
:func:`rillet.sources.csv_lines.read_numbered_lines` for reading them from a
folder); the recorded ``user_csv_lines`` table holds exactly those rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.session import job_folder
from rillet.sinks.console import print_rows
from rillet.sinks.current import merge_newest, new_files, read_current
from rillet.sinks.tables import declare_table, insert_select, write_quarantine
from rillet.sources import csv_lines
from rillet.sources.tables import read_table

CHECKED_USER = "path string, line_no int, line string, reason string, id bigint, name string, age int, dt string"


def user_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "user_csv_lines")


def read_partitioned_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid user rows with dt from the folder name (null for the default);
    malformed lines go to a quarantine table."""
    lines = user_lines(spark, tables_dir)
    write_quarantine(csv_lines.bad_lines(lines), "user_lines")
    return csv_lines.users_from_lines(lines)


_VALID = """
WITH l AS (SELECT *, string_split(line, ',') AS f FROM user_csv_lines WHERE line <> ''),
c AS (
  SELECT *, CASE WHEN len(f) <> 3 THEN 'fields'
                 WHEN NOT (trim(f[1], ' ') = '' OR (regexp_full_match(trim(f[1], ' '), '[+-]?[0-9]+')
                           AND TRY_CAST(trim(f[1], ' ') AS BIGINT) IS NOT NULL)) THEN 'id'
                 WHEN NOT (trim(f[3], ' ') = '' OR (regexp_full_match(trim(f[3], ' '), '[+-]?[0-9]+')
                           AND TRY_CAST(trim(f[3], ' ') AS INTEGER) IS NOT NULL)) THEN 'age'
            END AS reason,
         nullif(regexp_extract(path, '(^|/)dt=([^/]*)/', 2), '') AS dt0
  FROM l),
u AS (
  SELECT TRY_CAST(nullif(trim(f[1], ' '), '') AS BIGINT) AS id, nullif(f[2], '') AS name,
         TRY_CAST(nullif(trim(f[3], ' '), '') AS INTEGER) AS age,
         CASE WHEN dt0 = '__DEFAULT_PARTITION__' THEN NULL ELSE dt0 END AS dt
  FROM c WHERE reason IS NULL)
"""

USERS_SQL = _VALID + "SELECT id, name, age, dt FROM u"

BAD_LINES_SQL = _VALID + "SELECT path, line_no, line, reason FROM c WHERE reason IS NOT NULL"

PARTITION_COUNTS_SQL = _VALID + """
SELECT dt, count(*)::BIGINT AS users, count(DISTINCT id)::BIGINT AS distinct_ids,
       count(*) FILTER (WHERE age IS NULL)::BIGINT AS null_ages
FROM u GROUP BY dt
"""


def users_csv_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every malformed line with its file, line number and reason."""
    return csv_lines.bad_lines(user_lines(spark, tables_dir))


def users_per_partition_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid rows, distinct ids and missing ages per dt partition."""
    return csv_lines.partition_counts(csv_lines.users_from_lines(user_lines(spark, tables_dir)))


def insert_users_into_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declare a sink table, fill it with INSERT INTO ... SELECT * FROM users and
    print its rows."""
    suffix = uuid.uuid4().hex[:12]
    source, sink = f"users_{suffix}", f"users_sink_{suffix}"
    read_partitioned_users(spark, tables_dir).createOrReplaceTempView(source)
    declare_table(spark, sink, csv_lines.USERS, job_folder(spark, "users_sink"))
    rows = insert_select(spark, sink, f"SELECT * FROM {source}")
    print_rows(rows, "users")
    return rows


def merge_user_files(spark: SparkSession, root: str, table: str) -> int:
    """Bring the current user table ``table`` up to date with the CSV files below ``root``.

    Only files that are new since the last merge are read. The newest valid line of a user
    counts: that of the latest dt (none is oldest), then path, then line. Malformed lines are
    appended to ``table``'s quarantine. Returns the number of new files.
    """
    files = new_files(spark, root, table)
    if files:
        # Written once, so that lines are numbered and checked once for both of their targets.
        checked = job_folder(spark, "checked_users")
        lines = csv_lines.checked_users(csv_lines.read_numbered_lines(spark, files))
        lines.withColumn("valid", F.col("reason").isNull()).write.partitionBy("valid").parquet(checked)
        rows = spark.read.schema(f"{CHECKED_USER}, valid boolean").parquet(checked)
        rows.where("not valid").select("path", "line_no", "line", "reason").write.mode("append").parquet(f"{table}/quarantine")
        merge_newest(rows.where("valid and id is not null").select("id", "name", "age", "dt", "path", "line_no"),
                     files, table, "id", ["dt", "path", "line_no"])
    return len(files)


def current_users(spark: SparkSession, table: str) -> DataFrame:
    """id, name, age, dt of every user's newest valid line, and the number of their valid ``lines``."""
    return read_current(spark, table).select("id", "name", "age", "dt", "lines")


CURRENT_USERS_SQL = _VALID.replace("AS dt\n  FROM c", "AS dt, path, line_no\n  FROM c") + """
SELECT id, name, age, dt, lines FROM (
  SELECT *, count(*) OVER (PARTITION BY id)::BIGINT AS lines,
         row_number() OVER (PARTITION BY id ORDER BY dt DESC NULLS LAST, path DESC, line_no DESC) AS place
  FROM u WHERE id IS NOT NULL)
WHERE place = 1
"""
