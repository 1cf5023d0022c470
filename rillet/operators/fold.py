"""Fold the records of each key with a function of the caller.

Spark's own aggregates combine partial results in any order, so they only fit functions
for which that makes no difference. ``keyed_fold`` takes any function of two records and
applies it from a key's first record to its last.
"""

from __future__ import annotations

from collections import namedtuple
from collections.abc import Callable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _fold_sorted(rows: DataFrame, keys: list[str], order: list[str], fields: list[str], fn: Callable) -> DataFrame:
    """Fold ``fields`` of neighbouring rows with equal ``keys``, after sorting."""
    record = namedtuple("record", fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, value, types = None, None, None
        for batch in batches:
            types, done = [batch.schema.field(c).type for c in [*keys, *fields]], []
            columns = [batch.column(c).to_pylist() for c in [*keys, *fields]]
            for row in zip(*columns):
                here, own = row[:len(keys)], record(*row[len(keys):])
                if value is not None and here == key:
                    value = record(*fn(value, own))
                    continue
                if value is not None:
                    done.append((*key, *value))
                key, value = here, own
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), types)], [*keys, *fields])
        if value is not None:
            yield pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip((*key, *value), types)], [*keys, *fields])

    sorted_rows = rows.repartition(*keys).sortWithinPartitions(*keys, *order)
    return sorted_rows.mapInArrow(run, rows.select(*keys, *fields).schema)


def keyed_fold(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], record: Mapping[str, Column],
               fn: Callable, chunk: Column | None = None) -> DataFrame:
    """One row per key: its records folded with ``fn`` in ``order``.

    ``record`` names the fields of a record and how each is computed from a row. ``fn(a, b)``
    gets two records as named tuples and returns a tuple of the same fields; a key's only record
    is returned as it is. ``order`` must be a total order within a key; null keys are one key.
    Rows pass through a task one by one, so a key of any size takes no memory.

    Nothing is assumed of ``fn``, so one task folds all rows of a key. Where ``fn`` is
    associative, ``chunk``, a value that never decreases along ``order``, cuts keys into chunks
    that many tasks fold, and then only their results are folded per key.
    """
    fields, by = list(record), [f"__order{i}" for i in range(len(order))]
    names = [f"__key{i}" for i in range(len(keys))]
    rows = df.select(*[F.col(k).alias(n) for k, n in zip(keys, names)],
                     *[(F.col(o) if isinstance(o, str) else o).alias(b) for o, b in zip(order, by)],
                     *([chunk.alias("__chunk")] if chunk is not None else []), *[c.alias(n) for n, c in record.items()])
    if chunk is not None:
        rows, by = _fold_sorted(rows, [*names, "__chunk"], by, fields, fn), ["__chunk"]
    return _fold_sorted(rows, names, by, fields, fn).select(*[F.col(n).alias(k) for k, n in zip(keys, names)], *fields)
