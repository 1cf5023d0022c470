"""Folds with a caller's function against a plain loop, on rows made up here."""

from __future__ import annotations

import random
from functools import reduce

import pytest
from pyspark.sql import functions as F

from rillet.operators.fold import keyed_fold


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    found = [(rng.choice([None, "a", "b", "hot", "hot", "hot"]), i, rng.choice("xyz")) for i in range(3000)]
    rng.shuffle(found)
    return [*found, ("single", 5, "q")]


def plain(rows, fn):
    groups = {}
    for key, at, text in sorted(rows, key=lambda r: r[1]):
        groups.setdefault(key, []).append((1, text))
    return {k: reduce(fn, v) for k, v in groups.items()}


def last_differs(a, b):
    """Not associative, and the order matters."""
    return a[0] + b[0], (a[1] + b[1])[-5:] if a[0] % 2 else b[1] + a[1][:3]


@pytest.mark.parametrize("partitions", [1, 7])
def test_any_function_is_folded_from_first_to_last(spark, rows, partitions):
    frame = spark.createDataFrame(rows, "key string, at long, text string").repartition(partitions)
    got = keyed_fold(frame, ["key"], ["at"], {"n": F.lit(1), "text": F.col("text")}, last_differs)
    assert {r.key: (r.n, r.text) for r in got.collect()} == plain(rows, last_differs)


def test_associative_functions_fold_chunks_first(spark, rows):
    join = lambda a, b: (a[0] + b[0], a[1] + b[1])
    frame = spark.createDataFrame(rows, "key string, at long, text string")
    got = keyed_fold(frame, ["key"], ["at"], {"n": F.lit(1), "text": F.col("text")}, join, chunk=F.floor(F.col("at") / 100))
    assert {r.key: (r.n, r.text) for r in got.collect()} == plain(rows, join)
    assert keyed_fold(frame.where("false"), ["key"], ["at"], {"n": F.lit(1)}, join).count() == 0
