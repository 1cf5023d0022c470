"""Mix sources to target weights by repeating and sampling whole documents.

Sizes are summed per source, and each source gets a target number of words. Its
repetition rate is target / size: every document is taken floor(rate) times,
and once more if its hash falls below the rest. Hashes are seeded per source;
of a few seeds, the one whose draw comes nearest to the target is used, so small
sources and those with a few very long documents are met closely, too.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillet.llm.graph import free_name, stored

#: Words of a text are runs of anything but spaces and the control characters 9 to 13.
WORD = r"[^\x20\x09-\x0D]+"


def _document() -> Column:
    return F.xxhash64("doc_id", "text")


def _draw(seed: Column | int) -> Column:
    """A number from 0 to 1 that depends on the document's id and text and the seed only."""
    return F.shiftrightunsigned(F.xxhash64("__document", F.lit(seed) if isinstance(seed, int) else seed), 11) / F.lit(2.0 ** 53)


def source_plan(sizes: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5,
                most: float = 2.0, seeds: int = 32) -> DataFrame:
    """Target and repetition rate of every source of ``sizes`` (see :func:`sized`).

    Sources in code point order, null last, weigh ``weights`` in turn and split
    ``share`` times all words. A target stops at ``most`` times its source's words;
    what is left over goes to the others by weight. Returns one row per source:
    source, source_size, target, whole, part (of the rate) and seed.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.pmod(F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1, F.lit(len(weights)))
    weighed = totals.withColumn("weight", F.element_at(F.lit([float(w) for w in weights]), turn + 1))
    # Sources reach their limits in the order of size per weight. Were all before a source at their
    # limits, it would get `level` for each unit of weight; the true level is the highest of these.
    before = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    level = ((share * F.sum("source_size").over(everything) - most * F.coalesce(F.sum("source_size").over(before), F.lit(0)))
             / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
    levelled = weighed.withColumn("level", level).withColumn("level", F.max("level").over(everything))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    plan = levelled.select(
        "source", "source_size", F.least(F.col("source_size") * most, F.col("level") * F.col("weight")).alias("target")).select(
        "*", F.floor(rate).alias("whole"), (rate - F.floor(rate)).alias("part"))
    plan = stored(plan.repartition(1), "source_rates")
    drawn = sizes.join(plan.select(F.col("source").alias("s"), "part"), F.col("source").eqNullSafe(F.col("s"))).groupBy("source").agg(
        F.array(*[F.sum(F.when(_draw(i) < F.col("part"), F.col("size")).otherwise(0)) for i in range(seeds)]).alias("drawn"))
    miss = F.transform("drawn", lambda n, i: F.struct(F.abs(n + F.col("whole") * F.col("source_size") - F.col("target")), i.alias("seed")))
    return stored(plan.join(drawn.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s"))).select(
        *plan.columns, F.array_min(miss)["seed"].alias("seed")).repartition(1), "source_plan")


def with_copies(sizes: DataFrame, plan: DataFrame) -> DataFrame:
    """Add ``copies``, how often the mix takes a document of :func:`sized`, and
    the columns source_size and target of its source."""
    plan = plan.withColumnRenamed("source", "__source")
    taken = F.col("whole") + F.when(_draw(F.col("seed")) < F.col("part"), 1).otherwise(0)
    return sizes.join(plan, sizes["source"].eqNullSafe(F.col("__source"))).withColumn(
        "copies", taken).drop("__source", "__document", "whole", "part", "seed")


def sized(docs: DataFrame) -> DataFrame:
    """doc_id, source, size in words and ``__document`` (the hash of id and text) of each
    document row; null texts have no words."""
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    return stored(docs.select("doc_id", "source", size.alias("size"), _document().alias("__document")), "sizes")


def mixed(docs: DataFrame, **settings) -> DataFrame:
    """The mix itself: every document row (doc_id, source, text, ...) as often as
    the plan takes it, numbered from 1 by an added last column ``copy``.

    Should ``docs`` have a column of that name, underscores are appended to the new one. Rows
    with equal id, or none, and equal text share their draw. Settings: see :func:`source_plan`.
    """
    plan = source_plan(sized(docs), **settings).drop("source_size", "target").withColumnsRenamed(
        {"whole": "__whole", "part": "__part", "seed": "__seed", "source": "__source"})
    taken = F.col("__whole") + F.when(_draw(F.col("__seed")) < F.col("__part"), 1).otherwise(0)
    joined = docs.withColumn("__document", _document()).join(plan, docs["source"].eqNullSafe(F.col("__source")))
    number = F.explode(F.sequence(F.lit(1), taken.cast("int"))).alias(free_name(docs, "copy"))
    return joined.where(taken > 0).select(*[docs[c] for c in docs.columns], number)
