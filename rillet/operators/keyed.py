"""Keyed aggregates: grouped totals, running totals and maxima, the record
holding the largest value so far, and retract/add changelogs.

Running results are computed in a given arrival order with the skew-proof
:func:`rillet.operators.scan.keyed_scan`. Null keys form their own group and
aggregates skip null values, as in SQL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet.operators.scan import Running, keyed_scan


def grouped_sum(df: DataFrame, keys: Sequence[str], value: str,
                count_name: str = "rows", sum_name: str = "total") -> DataFrame:
    """One row per key: row count and 64-bit sum of non-null values."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name),
                                 F.sum(F.col(value).cast("long")).alias(sum_name))


def running_sum(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
                value: str, chunk: Column, name: str = "running", **split) -> DataFrame:
    """The key's 64-bit sum of non-null ``value`` up to and including each row.

    ``split`` is passed on to the scan.
    """
    return keyed_scan(df, keys, order, [Running(name, "sum", F.col(value).cast("long"))], chunk,
                      **split)


def running_max(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
                value: str, chunk: Column, name: str = "running_max", **split) -> DataFrame:
    """The key's largest non-null ``value`` so far (state that only grows)."""
    return keyed_scan(df, keys, order, [Running(name, "max", F.col(value))], chunk, **split)


def running_max_record(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
                       value: str, tie_break: Sequence[Column], fields: Sequence[str],
                       chunk: Column, name: str = "best", **split) -> DataFrame:
    """The whole record with the largest ``value`` so far, as struct ``name``.

    ``tie_break`` expressions decide between equal values: the larger wins,
    so pass negated arrival order to let the earliest record win. Rows with a
    null ``value`` never win. The struct holds ``value``, the tie-break
    fields (named ``__tb0``, ...) and ``fields``.
    """
    rec = F.struct(F.col(value).alias(value),
                   *[t.alias(f"__tb{i}") for i, t in enumerate(tie_break)],
                   *[F.col(f).alias(f) for f in fields])
    cand = F.when(F.col(value).isNotNull(), rec)
    return keyed_scan(df, keys, order, [Running(name, "max", cand)], chunk, **split)


def retract_changelog(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
                      value: str, chunk: Column, carry: Sequence[str],
                      flag: str = "is_add", total: str = "total", **split) -> DataFrame:
    """Changelog of the per-key running total.

    Every row updates its key: when the key had earlier rows, emit a
    retraction (``flag`` false, the total before the row), then an addition
    (``flag`` true, the total after it). Totals are 64-bit sums of non-null
    values, null until the first non-null value.
    """
    v = F.col(value).cast("long")
    scanned = keyed_scan(df, keys, order, [
        Running("__n_before", "count", F.lit(1), inclusive=False),
        Running("__before", "sum", v, inclusive=False),
        Running("__after", "sum", v),
    ], chunk, **split)
    pair = F.array(
        F.when(F.col("__n_before") > 0,
               F.struct(F.lit(False).alias(flag), F.col("__before").alias(total))),
        F.struct(F.lit(True).alias(flag), F.col("__after").alias(total)))
    rows = scanned.select(*carry, F.explode(pair).alias("__c")).where(F.col("__c").isNotNull())
    return rows.select(*carry, F.col(f"__c.{flag}").alias(flag), F.col(f"__c.{total}").alias(total))


def first_delivery(df: DataFrame, key: str, order: Sequence[str], fields: Sequence[str],
                   count_name: str = "deliveries") -> DataFrame:
    """One row per ``key``: the fields of its first delivery in ``order``,
    plus the number of deliveries.

    A grouped ``min`` over a struct led by the order columns: partial
    aggregation keeps one candidate per key per task before the shuffle.
    """
    first = F.min(F.struct(*[F.col(o) for o in order], *[F.col(f) for f in fields]))
    grouped = df.groupBy(key).agg(first.alias("__first"), F.count(F.lit(1)).alias(count_name))
    keep = list(dict.fromkeys([*fields, *order]))
    return grouped.select(key, *[F.col(f"__first.{c}").alias(c) for c in keep], count_name)
