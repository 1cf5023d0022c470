"""Bad records: a guard fails every job that reads one, and odd values stay out."""

from __future__ import annotations

import pytest

from rillet.functions.parse import is_integer
from rillet.plans.queue import parse_triples
from rillet.plans.words import fail_on_poison
from pyspark.sql import functions as F


def test_poison_fails_a_job_that_does_not_read_the_line(spark):
    rows = spark.createDataFrame([(1, "fine"), (2, "a word here")], "line_id long, line string")
    assert fail_on_poison(rows.where("line_id = 1")).count() == 1
    with pytest.raises(Exception, match="line_id 2"):
        fail_on_poison(rows).select("line_id").collect()


def test_times_beyond_a_timestamp_are_left_out(spark):
    # Made-up records; the second has microseconds where seconds belong.
    values = ["a,b,1772409600", "a,b,1772409600000000", "a,b,x"]
    recs = spark.createDataFrame([("t", 0, i, v) for i, v in enumerate(values)], "topic string, part_no int, msg_offset long, value string")
    assert parse_triples(recs, "s").count() == 1 and parse_triples(recs, "ms").count() == 2


def test_a_line_end_is_no_part_of_an_integer(spark):
    row = spark.createDataFrame([("12", "12\n", "12\r")], "a string, b string, c string").select(
        *[is_integer(F.col(c), "bigint").alias(c) for c in "abc"]).first()
    assert tuple(row) == (True, False, False)
