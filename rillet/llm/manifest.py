"""A Merkle tree over the documents of a dataset, and proofs that a document belongs to it.

Every source has a tree of its documents and the dataset a tree of its sources. Three
neighbouring nodes at a time become one. Trees are built and stored in blocks of equal height:
the roots of blocks are the leaves of the blocks above. A block keeps its nodes in van Emde
Boas order, cut at half height again and again, so the nodes on a way from a leaf to the
root lie in few stretches, whatever size of stretch the storage reads at a time.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rillet.llm.graph import stored

WAYS = 3
_PATH = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))


def leaf(*values: Column) -> Column:
    """The digest of a row: each value's UTF-8 length, a colon and the value; ``-`` for null."""
    text = lambda v: F.coalesce(F.concat(F.octet_length(v.cast("string")), F.lit(":"), v.cast("string")), F.lit("-"))
    return F.sha2(F.concat(*map(text, values)), 256)


def nodes_in(levels: int) -> int:
    """How many nodes a full tree of so many levels has."""
    return (WAYS ** levels - 1) // (WAYS - 1)


def address(levels: int, depth: int, index: np.ndarray) -> np.ndarray:
    """Where the nodes ``index`` at ``depth`` below the root stand: the upper half of the
    levels comes first, then the trees below it, one after the other, each in the same order."""
    if levels == 1:
        return np.zeros_like(index)
    upper = levels // 2
    if depth < upper:
        return address(upper, depth, index)
    below = WAYS ** (depth - upper)
    return nodes_in(upper) + index // below * nodes_in(levels - upper) + address(levels - upper, depth - upper, index % below)


def steps(n: int, height: int) -> int:
    """Levels above ``n`` leaves of a whole tree, up to ``height``."""
    above = 0
    while n > 1 and above < height:
        n, above = -(-n // WAYS), above + 1
    return above


def build_block(leaves: list[str], above: int) -> np.ndarray:
    """The nodes of ``above`` levels over ``leaves`` (hexadecimal digests), by address."""
    nodes, row = np.zeros((nodes_in(above + 1), 32), np.uint8), leaves
    for level in range(above + 1):
        if level:
            row = [hashlib.sha256("".join(row[i:i + WAYS]).encode()).hexdigest() for i in range(0, len(row), WAYS)]
        nodes[address(above + 1, above - level, np.arange(len(row)))] = np.frombuffer(bytes.fromhex("".join(row)), np.uint8).reshape(-1, 32)
    return nodes


def paths(nodes: np.ndarray, n: int, above: int) -> pa.Array:
    """For each of a block's ``n`` leaves, its siblings to the left and right on every level."""
    left, right, at, leaves = [], [], np.zeros((n, above), np.int64), np.arange(n)
    for level in range(above):
        text = nodes[address(above + 1, above - level, np.arange(n))].tobytes().hex()
        row = [text[i:i + 64] for i in range(0, len(text), 64)]
        at[:, level] = len(left) + leaves // WAYS ** level
        left += ["".join(row[i - i % WAYS:i]) for i in range(n)]
        right += ["".join(row[i + 1:i - i % WAYS + WAYS]) for i in range(n)]
        n = -(-n // WAYS)
    pairs = pa.StructArray.from_arrays([pa.array(x, pa.string()).take(pa.array(at.ravel())) for x in (left, right)], ["left", "right"])
    return pa.ListArray.from_arrays(pa.array(np.arange(len(leaves) + 1) * above, pa.int32()), pairs)


def _numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add ``at``, a row's place within its key, and ``n``, the key's rows.

    Rows are dealt out by key and order together, so one key may fill many tasks.
    """
    placed = stored(rows.repartitionByRange("key", *order).sortWithinPartitions("key", *order)
                    .withColumn("id", F.monotonically_increasing_id()), "ordered_leaves")
    part = F.shiftright("id", 33)
    runs = placed.groupBy("key", part.alias("part")).agg(F.min("id").alias("first"), F.count("*").alias("rows"))
    key = Window.partitionBy("key")
    places = runs.select(F.struct("key", "part").alias("run"), "first", F.sum("rows").over(key).alias("n"), F.coalesce(F.sum("rows").over(
        key.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    return placed.join(places, F.struct("key", part.alias("part")) == F.col("run")).select(
        *rows.columns, (F.col("before") + F.col("id") - F.col("first")).alias("at"), "n")


def build(leaves: DataFrame, height: int) -> list[DataFrame]:
    """Trees over ``leaves`` (key, at, n, leaf, row) as tables of blocks, lowest first.

    A block covers ``height`` levels, or the whole tree where that is lower.
    """
    size, tables = WAYS ** height, []

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for n, row in zip(batch.column("n").to_pylist(), batch.column("leaves")):
                digests = row.values.field("leaf").to_pylist()
                found.append(build_block(digests, height if n > size else steps(n, height)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([x.tobytes() for x in found], pa.binary()),
                                              pa.array([x[0].tobytes().hex() for x in found], pa.string())], [*batch.schema.names, "nodes", "root"])

    while True:
        groups = leaves.groupBy("key", F.floor(F.col("at") / size).alias("block"), "n").agg(
            F.sort_array(F.collect_list(F.struct("at", "leaf", "row"))).alias("leaves"))
        blocks = stored(groups.mapInArrow(add, T.StructType([
            *groups.schema.fields, T.StructField("nodes", T.BinaryType()), T.StructField("root", T.StringType())])), "blocks")
        tables.append(blocks)
        upper = blocks.where(F.col("n") > size)
        if upper.isEmpty():
            return tables
        leaves = upper.select("key", F.col("block").alias("at"), F.ceil(F.col("n") / size).alias("n"), F.col("root").alias("leaf"),
                              F.lit(None).cast("int").alias("row"))


def proofs(tables: list[DataFrame], height: int) -> DataFrame:
    """key, at, leaf, row, path and root of every leaf that :func:`build` put into ``tables``.

    ``path`` holds its siblings, left and right, on all levels up to the root of its tree.
    """
    size, found = WAYS ** height, None
    path = "array<struct<left:string,right:string>>"

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, 1) for b in batches for i in range(len(b))):
            nodes = np.frombuffer(batch.column("nodes")[0].as_py(), np.uint8).reshape(-1, 32)
            own = batch.column("leaves")[0].values
            n = batch.column("n")[0].as_py()
            below = paths(nodes, len(own), height if n > size else steps(n, height))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("key", "leaves", "above", "top")), pa.ListArray.from_arrays(pa.array([0, len(own)], pa.int32()), below)],
                ["key", "leaves", "above", "top", "below"])

    for blocks in reversed(tables):
        own = blocks.where(F.col("n") <= size).select("*", F.array().cast(path).alias("above"), F.col("root").alias("top"))
        if found is not None:
            upper = found.select(F.struct("key", F.col("at").alias("block")).alias("place"), F.col("path").alias("above"), F.col("root").alias("top"))
            own = own.union(blocks.where(F.col("n") > size).join(upper, F.struct("key", "block") == F.col("place")).drop("place"))
        own = own.select("key", "n", "leaves", "nodes", "above", "top")
        schema = T.StructType([*(own.schema[c] for c in ("key", "leaves", "above", "top")), *T.StructType.fromDDL(f"below array<{path}>").fields])
        found = own.mapInArrow(add, schema).select("key", "above", "top", F.explode(F.arrays_zip("leaves", "below")).alias("x")).select(
            "key", "x.leaves.at", "x.leaves.leaf", "x.leaves.row", F.concat("x.below", "above").alias("path"), F.col("top").alias("root"))
    return found


def fold(digest: Column, path: Column) -> Column:
    """The root that a leaf's digest and its siblings give."""
    return F.aggregate(path, digest, lambda d, s: F.sha2(F.concat(s["left"], d, s["right"]), 256))


def dataset_proofs(docs: DataFrame, digest: Column, carry: dict[str, Column] | None = None, height: int = 6) -> DataFrame:
    """The place of every document (doc_id, source, ...) in the dataset's tree.

    ``digest`` is a document's leaf (see :func:`leaf`). In a source, documents go by id, then
    by digest; sources go by name in byte order, null first. Returns one row per document
    row: doc_id, source, leaf, subroot (the source's root), root (the dataset's), path and the
    expressions of ``carry``. An empty table has no rows and no root.
    """
    carry = carry or {}
    rows = stored(docs.select(F.struct("source").alias("key"), digest.alias("leaf"), F.struct(
        "doc_id", *[c.alias(f"c_{name}") for name, c in carry.items()]).alias("row")), "leaves")
    below = build(_numbered(rows.withColumn("doc_id", F.col("row.doc_id")), ["doc_id", "leaf"]), height)
    subroots = [t.where(F.col("n") <= WAYS ** height).select("key", "root") for t in below]
    sources = subroots[0]
    for more in subroots[1:]:
        sources = sources.union(more)
    tops = _numbered(sources.select(F.struct(F.lit(0).alias("all")).alias("key"), F.col("root").alias("leaf"), F.col("key").alias("row")), ["row"])
    above = proofs(build(tops, height), height).select(F.col("row").alias("source"), F.col("path").alias("upper"), F.col("root").alias("whole"))
    found = proofs(below, height).join(above, F.col("key") == F.col("source"))
    return found.select("row.doc_id", "key.source", "leaf", F.col("root").alias("subroot"), F.col("whole").alias("root"),
                        F.concat("path", "upper").alias("path"), *[F.col(f"row.c_{name}").alias(name) for name in carry])
