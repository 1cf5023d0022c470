"""Skew-proof running aggregates per key in a given order.

A running aggregate ("the key's total so far, on every row") is naturally an
``OVER (PARTITION BY key ORDER BY ...)`` window, but such a window puts every
row of a key into one task: a key holding a third of the data would be
sorted by a single task. ``keyed_scan`` computes the same result as a
two-level parallel prefix scan:

1. The keys with most rows are cut into *chunks*: the key plus a coarse,
   order-preserving bucket (for example one second of arrival time). A window
   partitioned by (key, chunk) gives each row its running value inside its
   chunk, so a hot key is spread over as many tasks as it has chunks. All
   other keys are one chunk each, and their running value is final.
2. Each chunk of a large key is pre-aggregated to one summary row (partial
   aggregation happens before the shuffle), and a window over the small
   summary table gives each chunk the fold of all earlier chunks of its key
   (the carry).
3. The carry is joined back on (key, chunk) and folded into the in-chunk
   value. The summary table has at most one row per large key and bucket, so
   its size is bounded by the time span, not by the data volume; adaptive
   execution broadcasts it when it is measured small, and otherwise the join
   stays a shuffle join that does not move the large side again.

Supported folds are associative with null as identity: ``sum`` (null until
the first non-null value), ``count`` (non-null values), ``max`` and ``min``.
``max`` works on structs too, which gives "the whole record with the largest
field so far" with deterministic tie-breaking fields.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: No more keys than shuffle partitions can be larger than a mean partition, so no more
#: are cut into chunks, and never more than this: any other key then has less than a
#: thousandth of all rows.
SPLIT_KEYS = 1000

_KEY = "__scan_key"
_CHUNK = "__scan_chunk"

_AGG = {"sum": F.sum, "count": F.count, "max": F.max, "min": F.min}
# Folding chunk summaries together: counts add up, the rest fold as themselves.
_FOLD = {"sum": F.sum, "count": F.sum, "max": F.max, "min": F.min}
_FOLD_KIND = {"sum": "sum", "count": "sum", "max": "max", "min": "min"}


@dataclass(frozen=True)
class Running:
    """One running aggregate.

    ``name`` is the output column, ``kind`` one of sum, count, max, min,
    ``value`` the per-row input, and ``inclusive`` whether the row itself is
    part of its own result (False gives "over all earlier rows").
    """

    name: str
    kind: str
    value: Column
    inclusive: bool = True


def time_chunk(ts: Column | str, seconds: float = 1.0) -> Column:
    """An order-preserving chunk id: the bucket of ``ts`` of ``seconds`` width."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_micros(c) / F.lit(int(seconds * 1_000_000)))


def chunk_large_keys(df: DataFrame, key: str, chunk: Column, name: str) -> DataFrame:
    """Add column ``name``: ``chunk`` for the keys with most rows (see SPLIT_KEYS), null for all others.

    Equal counts are ordered by key, so every evaluation picks the same keys. The list
    of large keys has at most SPLIT_KEYS rows and is broadcast.
    """
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    large = (df.groupBy(key).agg(F.count(F.lit(1)).alias("__rows")).orderBy(F.desc("__rows"), key)
             .limit(min(partitions, SPLIT_KEYS)).select(key, F.lit(True).alias("__large")))
    return df.join(F.broadcast(large), on=key, how="left").withColumn(name, F.when(F.col("__large"), chunk)) \
        .drop("__large")


def _combine(kind: str, carry: Column, local: Column) -> Column:
    if kind == "sum":
        return F.when(carry.isNull() & local.isNull(), F.lit(None)).otherwise(
            F.coalesce(carry, F.lit(0)) + F.coalesce(local, F.lit(0)))
    if kind == "count":
        return F.coalesce(carry, F.lit(0)) + F.coalesce(local, F.lit(0))
    if kind == "max":
        return F.greatest(carry, local)
    if kind == "min":
        return F.least(carry, local)
    raise ValueError(f"unknown fold {kind!r}")


def keyed_scan(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
               measures: Sequence[Running], chunk: Column, carry_factor: int | None = None,
               large_only: bool = True) -> DataFrame:
    """Add one column per ``measures`` entry holding its running value.

    ``keys`` may be empty (one global order). Null keys form their own group.
    ``order`` must be a total order within a key, and ``chunk`` a value that
    never decreases along ``order`` (see :func:`time_chunk`).
    ``carry_factor`` folds the chunk summaries with the same scan, grouping
    ``carry_factor`` consecutive chunks (for example 3600 one-second chunks
    per hour), so a key with very many chunks is not folded by one task.
    ``large_only=False`` cuts every key into chunks, for chunks that
    are large by themselves, such as the byte ranges of files.
    """
    for m in measures:
        if m.kind not in _AGG:
            raise ValueError(f"unknown fold {m.kind!r}")
    vals = {m.name: f"__scan_v_{m.name}" for m in measures}
    key_col = [F.struct(*[F.col(k) for k in keys]).alias(_KEY)] if keys else []
    key_names = [_KEY] if keys else []
    if keys and large_only:
        tagged = chunk_large_keys(df.select("*", *key_col), _KEY, chunk, _CHUNK)
    else:
        tagged = df.select("*", *key_col, chunk.alias(_CHUNK))
    base = tagged.select(*df.columns, *key_names, _CHUNK,
                         *[m.value.alias(vals[m.name]) for m in measures])
    group = [_KEY, _CHUNK] if keys else [_CHUNK]

    ordered = Window.partitionBy(*group).orderBy(*order)
    local = base.select("*", *[
        _AGG[m.kind](vals[m.name]).over(
            ordered.rowsBetween(Window.unboundedPreceding, 0 if m.inclusive else -1)
        ).alias(f"__scan_l_{m.name}") for m in measures])

    summary = base.where(F.col(_CHUNK).isNotNull()).groupBy(*group).agg(*[
        _AGG[m.kind](vals[m.name]).alias(f"__scan_t_{m.name}") for m in measures])
    if carry_factor:
        # Fold the summaries with the same scan one level up; rename the
        # columns so the inner scan's own helper columns do not clash.
        outer = summary.select(*([F.col(_KEY).alias("__up_key")] if keys else []),
                               F.col(_CHUNK).alias("__up_chunk"),
                               *[F.col(f"__scan_t_{m.name}") for m in measures])
        folds = [Running(f"__up_c_{m.name}", _FOLD_KIND[m.kind], F.col(f"__scan_t_{m.name}"),
                         inclusive=False) for m in measures]
        folded = keyed_scan(outer, ["__up_key"] if keys else [], ["__up_chunk"], folds,
                            F.floor(F.col("__up_chunk") / F.lit(carry_factor)), large_only=False)
        carry = folded.select(*([F.col("__up_key").alias(_KEY)] if keys else []),
                              F.col("__up_chunk").alias(_CHUNK),
                              *[F.col(f"__up_c_{m.name}").alias(f"__scan_c_{m.name}")
                                for m in measures])
    else:
        earlier = (Window.partitionBy(_KEY).orderBy(_CHUNK) if keys else Window.orderBy(_CHUNK)) \
            .rowsBetween(Window.unboundedPreceding, -1)
        carry = summary.select(*group, *[
            _FOLD[m.kind](f"__scan_t_{m.name}").over(earlier).alias(f"__scan_c_{m.name}")
            for m in measures])

    joined = local.join(carry, on=group, how="left")
    out = joined.select(
        *[F.col(c) for c in df.columns],
        *[_combine(m.kind, F.col(f"__scan_c_{m.name}"), F.col(f"__scan_l_{m.name}")).alias(m.name)
          for m in measures])
    return out
