"""Stateless routing: side outputs, filters, unions, two-input maps and
round-robin rebalancing with a per-task row profile.

These are projections and filters, so the same code serves batch and
streaming input and fuses into one code-generated stage.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def tag_outputs(df: DataFrame, rules: Mapping[str, Column], tag: str = "output") -> DataFrame:
    """Tag each row with the name of the first rule it meets.

    Rows meeting no rule go to no output and are removed. The main output of
    a routing step is empty: every kept row belongs to a named output.
    """
    expr = None
    for name, cond in rules.items():
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return df.withColumn(tag, expr).where(F.col(tag).isNotNull())


def side_outputs(tagged: DataFrame, names: Sequence[str], tag: str = "output") -> dict[str, DataFrame]:
    """One DataFrame per named output of a tagged input.

    Each is a filter of the same plan; persist ``tagged`` (or write it once
    with ``write.partitionBy(tag)``) when several outputs are consumed, so
    the input is read once.
    """
    return {n: tagged.where(F.col(tag) == n).drop(tag) for n in names}


def write_side_outputs(tagged: DataFrame, path: str, tag: str = "output",
                       fmt: str = "parquet") -> None:
    """Deliver every named output in one pass: one folder per output name."""
    tagged.write.mode("overwrite").partitionBy(tag).format(fmt).save(path)


def union_all(*frames: DataFrame) -> DataFrame:
    """Merge inputs of one schema, keeping duplicates."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def connect_map(left: DataFrame, left_expr: Column, right: DataFrame, right_expr: Column,
                name: str = "value") -> DataFrame:
    """Map two differently typed inputs to one type and merge them.

    Not a join: each input row gives exactly one output row.
    """
    return left.select(left_expr.alias(name)).unionByName(right.select(right_expr.alias(name)))


def rebalance(df: DataFrame, partitions: int) -> DataFrame:
    """Spread rows round-robin over ``partitions`` tasks to remove skew."""
    return df.repartition(partitions)


def partition_profile(df: DataFrame, stage: str) -> DataFrame:
    """Rows per task of ``df``: stage, task, rows."""
    return (df.select(F.spark_partition_id().alias("task"))
            .groupBy("task").agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(stage).alias("stage"), "task", "rows"))
