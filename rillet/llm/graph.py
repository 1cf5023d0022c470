"""Connected components of edge tables, and tables written between steps."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.session import job_folder


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` under the shared checkpoint folder and read it back.

    This cuts the lineage: what follows reads files that outlive executors.
    """
    path = job_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores appended as long as ``df`` has a column of that name."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def flagged(df: DataFrame, keys: list[str], wanted: DataFrame, words: int = 1 << 18) -> DataFrame:
    """Add ``__likely``: false only for rows whose ``keys`` are not in ``wanted``.

    Rows without a partner need not be moved by a join. Each key sets one bit of ``words``
    64-bit words; only those are broadcast, whatever the size of ``wanted``.
    """
    place = F.pmod(F.xxhash64(*keys), F.lit(words * 64))
    bits = wanted.select(place.alias("p")).groupBy(F.shiftright("p", 6).alias("__word")).agg(
        F.bit_or(F.expr("shiftleft(1L, CAST(p & 63 AS INT))")).alias("__bits"))
    likely = F.coalesce(F.bit_get("__bits", F.pmod(place, F.lit(64)).cast("int")) == 1, F.lit(False))
    return df.join(F.broadcast(bits), F.shiftright(place, 6) == F.col("__word"), "left").withColumn(
        "__likely", likely).drop("__word", "__bits")


def likely_in(df: DataFrame, keys: list[str], wanted: DataFrame) -> DataFrame:
    """``df`` without most of the rows whose ``keys`` are not in ``wanted``."""
    return flagged(df, keys, wanted).where("__likely").drop("__likely")


def without_texts(docs: DataFrame, unwanted: DataFrame) -> DataFrame:
    """Documents (doc_id, text, ...) without the rows whose doc_id, null included, and
    text are in ``unwanted`` (doc_id, __text: the text's hash)."""
    rows = flagged(docs.withColumn("__text", F.xxhash64("text")), ["doc_id", "__text"], unwanted)
    gone = unwanted.select(F.col("doc_id").alias("__id"), F.col("__text").alias("__hash"))
    checked = rows.where("__likely").join(
        gone, F.col("doc_id").eqNullSafe(F.col("__id")) & (F.col("__text") == F.col("__hash")), "left_anti")
    return rows.where("not __likely").union(checked).select(docs.columns)


class Forest:
    """Union-find over the integers below ``n``."""

    def __init__(self, n: int):
        self.root = np.arange(n)

    def find(self, i: int) -> int:
        while self.root[i] != i:
            self.root[i] = self.root[self.root[i]]
            i = self.root[i]
        return int(i)

    def join(self, i: int, j: int) -> bool:
        """Merge two sets; False if they were one already."""
        i, j = self.find(i), self.find(j)
        if i != j:
            self.root[max(i, j)] = min(i, j)
        return i != j

    def roots(self) -> np.ndarray:
        """The root of every element."""
        while (up := self.root[self.root])[self.root != up].size:
            self.root = up
        return self.root


def components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node of ``edges`` (a, b) is connected to.

    Returns (node, component) for all nodes that have an edge to another
    node. Large-star and small-star steps alternate until every component is
    one star around its smallest node; their number grows with the logarithm of
    the component size. Null ends and loops are ignored.
    """
    e = (edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
         .distinct())
    seen = None
    while True:
        e = stored(e, "components")
        state = e.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen:
            return e.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                e.select("v", "v").distinct())
        seen = state
        low = (e.union(e.select("v", "u")).groupBy("u").agg(F.min("v").alias("m"))
               .select(F.col("u").alias("c"), F.least("u", "m").alias("m")))
        large = e.join(low, F.col("v") == F.col("c")).select("u", F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        e = (large.join(least.withColumnRenamed("u", "c"), F.col("u") == F.col("c"))
             .where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
             .union(least.select("u", "m")).distinct())
