"""Near-duplicate texts by bottom-k sketches of their word shingles.

1. Each text becomes the set of its hashed shingles. Texts with equal sets are
   one node from here on. A node's sketch is its ``k`` smallest hashes.
2. Inverted lists of the retained values show which sketches overlap. Similar
   nodes share so many values that they also share one among the values that
   are rarest in the corpus, so each node is listed only under those: a passage
   that a third of all texts contain makes no candidates by itself.
3. The nodes of a list are compared by their sketches: the union's sketch gives an
   estimate of the similarity, and pairs that may reach the limit are linked. What is
   linked, over however many steps, forms a cluster; sharing a value is not enough.
4. Within a cluster the exact Jaccard similarity of the full sets decides.
5. Long lists and large clusters are compared in tiles, which return a spanning
   forest of the links they find, never all pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rillet.llm.graph import Forest, components, flagged, likely_in, stored
from rillet.llm.words import NON_SPACE, WordHasher, mix, text_slices

#: Standard deviations by which a sketch overlap may fall below its expectation.
SLACK = 5.5


def shingle_sets(hasher: WordHasher, texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a text of fewer words
    is one shingle, a text without words has none."""
    h, first = hasher.words(texts)
    shingles = np.zeros(max(0, len(h) - words + 1), np.uint64)
    for i in range(words):
        shingles = mix(shingles + h[i:len(h) - words + 1 + i])
    for a, b in zip(first, first[1:]):
        if b - a >= words:
            yield np.unique(shingles[a:b - words + 1])
        elif b > a:
            short = np.zeros(1, np.uint64)
            for x in h[a:b]:
                short = mix(short + x)
            yield mix(short + np.uint64(b - a))
        else:
            yield np.zeros(0, np.uint64)


def _node(shingles: np.ndarray) -> bytes | None:
    return blake2b(shingles.tobytes(), digest_size=16).digest() if len(shingles) else None


def least_overlap(n, k: int, similarity: float):
    """How many values a sketch shares with that of any similar set, at least.

    Exact for sets of ``n`` that fit into the sketch together with all similar
    ones; beyond that, a bound that one pair in some millions misses.
    """
    usual = max(1, int(k * similarity - SLACK * (k * similarity * (1 - similarity)) ** 0.5))
    if isinstance(n, Column):
        return F.when(n <= k * similarity, F.ceil(n * similarity - 1e-9)).otherwise(usual)
    return np.where(n <= k * similarity, np.ceil(n * similarity - 1e-9), usual)


def _sketch(docs: DataFrame, words: int, k: int) -> DataFrame:
    def run(batches):
        hasher = WordHasher(NON_SPACE)
        for batch in text_slices(batches, "text"):
            sets = list(shingle_sets(hasher, batch.column("text"), words))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(map(len, sets), pa.int64()),
                 pa.array(map(_node, sets), pa.binary()),
                 pa.array([s[:k].view(np.int64) for s in sets], pa.list_(pa.int64()))],
                ["doc_id", "n", "node", "sketch"])
    schema = T.StructType([T.StructField("doc_id", docs.schema["doc_id"].dataType), T.StructField("n", T.LongType()),
                           T.StructField("node", T.BinaryType()), T.StructField("sketch", T.ArrayType(T.LongType()))])
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def _lists(nodes: DataFrame, k: int, similarity: float) -> DataFrame:
    """node, n and component (a value) of nodes under their rarest retained values."""
    values = nodes.select("node", "n", F.explode("sketch").alias("value"))
    frequent = stored(values.groupBy("value").agg(F.count("*").alias("c")).where("c > 1"), "frequent")
    # The unshared values of a node come first in its order; what is left of its prefix are shared ones.
    shared = likely_in(values, ["value"], frequent).join(frequent, "value").groupBy("node").agg(
        F.first("n").alias("n"), F.sort_array(F.collect_list(F.struct("c", "value"))).alias("shared"))
    prefix = F.size("shared") - least_overlap(F.col("n"), k, similarity) + 1
    return stored(shared.where(prefix > 0).select("node", "n", F.explode(
        F.slice("shared", F.lit(1), prefix.cast("int"))["value"]).alias("component")), "lists")


def _clusters(nodes: DataFrame, k: int, similarity: float, tile: int) -> DataFrame:
    """(node, component) of nodes whose sketches are similar, directly or over others."""
    tiled = stored(_tiles(_lists(nodes, k, similarity), similarity, tile).select("node", "tile", "pairs"), "list_tiles")
    sketches = tiled.join(nodes.select("node", "sketch"), "node")
    return components(_linked(sketches, "sketch", _bins(tiled, tile), lambda sets, side: link_sketches(sets, side, k, similarity)))


def _tiles(members: DataFrame, similarity: float, tile: int) -> DataFrame:
    """Add ``tile`` and ``pairs``, the pairs of tiles in which a member is compared.

    A component of up to ``tile`` nodes is one tile; one of a single node has none. A larger one is cut by set
    size, so that similar sets are in equal or neighbouring bands, and each band
    by hash.
    """
    total = members.groupBy("component").agg(F.count("*").alias("total")).where("total > 1")
    banded = members.join(total, "component").withColumn(
        "band", F.when(F.col("total") > tile, F.floor(F.log("n") / -np.log(similarity))).otherwise(0).cast("int"))
    parts = (banded.groupBy("component", "band").agg(F.ceil(F.count("*") / tile).cast("int").alias("parts"))
             .groupBy("component").agg(F.map_from_entries(F.collect_list(F.struct("band", "parts"))).alias("parts")))
    own = F.struct(F.col("band"), F.pmod(F.xxhash64("node"), F.col("parts")[F.col("band")]).cast("int").alias("part"))
    count = lambda band: F.coalesce(F.try_element_at("parts", band), F.lit(0))
    near = F.flatten(F.transform(F.array(*[F.col("band") + i for i in (-1, 0, 1)]), lambda b: F.transform(
        F.filter(F.sequence(F.lit(0), count(b)), lambda p: p < count(b)),
        lambda p: F.struct(b.alias("band"), p.alias("part")))))
    return (banded.join(parts, "component").withColumn("tile", own).withColumn(
        "pairs", F.transform(near, lambda t: F.struct(
            F.col("component"), F.least(t, F.col("tile")).alias("x"), F.greatest(t, F.col("tile")).alias("y")))))


class _Postings:
    """Inverted lists of some sets."""

    def __init__(self, sets: list[np.ndarray]):
        self.sets, values = sets, np.concatenate(sets)
        order = np.argsort(values, kind="stable")
        self.owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])[order]
        self.values, self.start = np.unique(values[order], return_index=True)
        self.count = np.diff(np.append(self.start, len(values)))

    def overlaps(self, i: int) -> np.ndarray:
        """How many elements set ``i`` shares with each set."""
        at = np.searchsorted(self.values, self.sets[i])
        n = self.count[at]
        where = np.arange(n.sum()) + np.repeat(self.start[at] - np.cumsum(n) + n, n)
        return np.bincount(self.owner[where], minlength=len(self.sets))


def link(sets: list[np.ndarray], side: np.ndarray, k: int, similarity: float) -> list[tuple[int, int]]:
    """A spanning forest of the pairs with Jaccard similarity ``similarity`` or
    more; with two sides, of the pairs across them."""
    forest, n = Forest(len(sets)), np.array([len(s) for s in sets])
    sketches, full = _Postings([s[:k] for s in sets]), None
    least, across, links = least_overlap(n, k, similarity), len(set(side.tolist())) > 1, []
    for i in range(len(sets)):
        roots = forest.roots()
        open_ = (roots != roots[i]) & ((side != side[i]) if across else (np.arange(len(sets)) > i))
        if not open_.any():
            continue
        if not (open_ & (sketches.overlaps(i) >= np.maximum(least, least[i]))).any():
            continue
        full = full or _Postings(sets)
        both = full.overlaps(i)
        for j in np.flatnonzero(open_ & (both >= similarity * (n + n[i] - both) - 1e-9)):
            if forest.join(i, int(j)):
                links.append((i, int(j)))
    return links


def may_be_similar(a: np.ndarray, b: np.ndarray, k: int, similarity: float) -> bool:
    """Whether the sketch of the union of two sets leaves ``similarity`` possible.

    The union's sketch, the ``k`` smallest of both, is a sample of the union, and the share of
    it that lies in both sets estimates their similarity; for small sets it is exact.
    """
    both = np.sort(np.concatenate([a, b]))
    same = both[1:] == both[:-1]
    size = len(both) - np.count_nonzero(same)
    if size < k:
        return np.count_nonzero(same) >= similarity * size - 1e-9
    largest = both[np.append(True, ~same)][k - 1]
    return np.count_nonzero(same & (both[1:] <= largest)) >= least_overlap(k, k, similarity)


def link_sketches(sketches: list[np.ndarray], side: np.ndarray, k: int, similarity: float) -> list[tuple[int, int]]:
    """A spanning forest of the pairs that may be similar; with two sides, of those across them."""
    if len(sketches) == 2:
        return [(0, 1)] if may_be_similar(*sketches, k, similarity) else []
    forest, postings, links = Forest(len(sketches)), _Postings(sketches), []
    least, across = least_overlap(np.array([len(s) for s in sketches]), k, similarity), len(set(side.tolist())) > 1
    for i, sketch in enumerate(sketches):
        roots = forest.roots()
        open_ = (roots != roots[i]) & ((side != side[i]) if across else (np.arange(len(sketches)) > i))
        if open_.any():
            for j in np.flatnonzero(open_ & (postings.overlaps(i) >= np.maximum(least, least[i]))).tolist():
                if forest.find(i) != forest.find(j) and may_be_similar(sketch, sketches[j], k, similarity):
                    forest.join(i, j)
                    links.append((i, j))
    return links


def _bins(tiled: DataFrame, tile: int) -> int:
    """How many groups the members of all pairs of tiles are dealt to."""
    return 1 + (tiled.agg(F.sum(F.size("pairs"))).first()[0] or 0) // (2 * tile)


def _linked(members: DataFrame, sets: str, bins: int, find: Callable[[list[np.ndarray], np.ndarray], list[tuple[int, int]]]) -> DataFrame:
    """(a, b) node pairs that ``find`` links in the pairs of tiles of ``members`` (node, tile,
    pairs, and in column ``sets`` sorted hashes)."""
    placed = members.select("node", "tile", F.col(sets).alias("set"), F.explode("pairs").alias("pair")).select(
        "node", "set", F.xxhash64("pair").alias("pair"), (F.col("tile") == F.col("pair.y")).alias("side"),
        F.pmod(F.xxhash64("pair"), F.lit(bins)).alias("bin"))

    def compare(table: pa.Table) -> pa.Table:
        node, column = table.column("node").to_pylist(), table.column("set").combine_chunks()
        side = table.column("side").to_numpy()
        read = (lambda i: np.frombuffer(column[i].as_buffer(), np.uint64)) if pa.types.is_binary(column.type) else (
            lambda i: column[i].values.to_numpy().view(np.uint64))
        found, pairs = [], {}
        for i, p in enumerate(table.column("pair").to_pylist()):
            pairs.setdefault(p, {})[node[i]] = i  # a node may have come from several equal rows
        for at in (list(x.values()) for x in pairs.values() if len(x) > 1):
            found += [(node[at[i]], node[at[j]]) for i, j in find([read(i) for i in at], side[at])]
        return pa.table({"a": pa.array([a for a, _ in found], pa.binary()), "b": pa.array([b for _, b in found], pa.binary())})

    return placed.groupBy("bin").applyInArrow(compare, "a binary, b binary")


def _links(docs: DataFrame, tiled: DataFrame, words: int, k: int, similarity: float, tile: int) -> DataFrame:
    """(a, b) node pairs that link all similar members of the clusters."""
    tiled = stored(tiled.select(F.col("doc_id").alias("id"), "node", "tile", "pairs"), "tiles")

    def resolve(batches):
        hasher = WordHasher(NON_SPACE)
        for batch in text_slices(batches, "text"):
            sets = list(shingle_sets(hasher, batch.column("text"), words))
            same = pa.array([_node(s) == x for s, x in zip(sets, batch.column("node").to_pylist())], pa.bool_())
            yield pa.RecordBatch.from_arrays(
                [batch.column("node"), batch.column("tile"), batch.column("pairs"),
                 pa.array([s.tobytes() for s in sets], pa.binary())],
                ["node", "tile", "pairs", "shingles"]).filter(same)

    wanted = tiled.select(F.col("id").alias("doc_id"))
    texts = likely_in(docs.select("doc_id", "text"), ["doc_id"], wanted).join(
        tiled, F.col("doc_id").eqNullSafe(F.col("id"))).select("text", "node", "tile", "pairs")
    schema = T.StructType([*(texts.schema[c] for c in ("node", "tile", "pairs")), T.StructField("shingles", T.BinaryType())])
    return _linked(texts.mapInArrow(resolve, schema), "shingles", _bins(tiled, tile), lambda sets, side: link(sets, side, k, similarity))


def near_duplicates(docs: DataFrame, words: int = 5, similarity: float = 0.8, k: int = 64, tile: int = 512) -> DataFrame:
    """Group documents (doc_id, text) whose shingle sets are similar.

    Texts are split at white space, with ``A-Z`` folded. Two documents are linked
    if the Jaccard similarity of their sets of ``words``-word shingles reaches
    ``similarity``. Returns one row per document row: doc_id, n_shingles,
    component_id (the smallest doc_id reachable over links, itself included) and
    kept (doc_id = component_id). Null, empty and blank texts have no shingles
    and link with nothing. Rows with equal id and text get equal results.
    """
    marked = stored(_sketch(docs, words, k), "sketches")
    nodes = marked.where("n > 0").groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.first("n").alias("n"),
                                                      F.first("sketch").alias("sketch"))
    clusters = _clusters(nodes, k, similarity, tile)
    tiled = _tiles(nodes.drop("sketch").join(clusters, "node"), similarity, tile)
    linked = components(_links(docs, tiled, words, k, similarity, tile))
    first = nodes.select("node", "doc_id").join(linked, "node", "left").withColumn(
        "component", F.coalesce("component", "node"))
    lowest = first.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    classes = first.join(lowest, "component").select("node", "component_id")
    return marked.join(classes, "node", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"),
        (F.col("component_id").isNull() | F.col("doc_id").eqNullSafe(F.col("component_id"))).alias("kept"))


def without_near_duplicates(docs: DataFrame, words: int = 5, similarity: float = 0.8) -> DataFrame:
    """Documents (doc_id, text, ...) with one row left of each near-duplicate group.

    The row with the group's smallest id stays; of several equal ids, one does. Documents
    without words all stay, as do all columns.
    """
    found = near_duplicates(docs, words, similarity).where("n_shingles > 0")
    # One row per id is enough: rows of a group that share its smallest id are told apart below.
    groups = found.groupBy("doc_id").agg(F.min("component_id").alias("__least"), F.max("kept").alias("__kept"), F.count("*").alias("__n"))
    marked = stored(groups.where("not __kept or __n > 1").withColumnRenamed("doc_id", "__id"), "near_duplicates")
    rows = flagged(docs, ["doc_id"], marked.select(F.col("__id").alias("doc_id")))
    joined = rows.where("__likely").join(marked, F.col("doc_id").eqNullSafe(F.col("__id")), "left").where("__kept is null or __kept")
    several = joined.where("__n is not null").select(docs.columns).dropDuplicates(["doc_id", "text"])
    return (rows.where("not __likely").select(docs.columns)
            .union(joined.where("__n is null").select(docs.columns)).union(several))
