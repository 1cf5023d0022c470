"""Text file sources: a file, a folder of files or a gzip file, read as one
row per line, in batch or as a stream of new files.

Lines are split on line feeds only, and one carriage return before the line
feed belongs to the line break, so Windows and Unix files read the same and
a carriage return inside a line is kept. Gzip files are decoded by their
extension (one task per gzip file, as gzip cannot be split). Files whose
names start with ``_`` or ``.`` are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LINE_SCHEMA = T.StructType([T.StructField("value", T.StringType())])


def _strip_cr(df: DataFrame) -> DataFrame:
    return df.select(F.regexp_replace("value", "\r\\z", "").alias("value"))


def read_text(spark: SparkSession, path: str) -> DataFrame:
    """Lines of a text file, of every file in a folder, or of a gzip file."""
    return _strip_cr(spark.read.schema(LINE_SCHEMA).option("lineSep", "\n").text(path))


def read_text_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """An unbounded stream of the lines of files that appear in ``folder``.

    Processed files are recorded in the query's checkpoint, so a restarted
    query does not read a file twice.
    """
    reader = spark.readStream.schema(LINE_SCHEMA).option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return _strip_cr(reader.text(folder))
