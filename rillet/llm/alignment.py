"""Align the tokens that two tokenizers make of the same texts.

Where tokens of both end at the same byte, a text is cut into groups; tokens are linked if
their byte ranges overlap. Very long texts are cut into byte ranges that tasks work on
independently. A range gives a fragment: an open prefix up to the first common end, closed
groups, and an open suffix after the last one. Fragments compose associatively (the suffix
and the next prefix become one group), so a text's fragments are reduced as a tree.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rillet.llm.encoders import ByteEncoder, piece_encoder
from rillet.llm.graph import stored
from rillet.llm.words import text_slices

#: Neither tokenizer makes a token over such a space.
_BREAK = re.compile(r"(?<=[^\W_]) (?=[^\W_])")
#: A word up to this long may lie in two ranges, which both encode it.
_WORD = 1000
#: Fragments composed by one task at a time.
FAN_IN = 16
#: Pairs whose counts are sent to all tasks; the others are joined.
FREQUENT_PAIRS = 1 << 20
_ARRAYS = ("a", "b", "a_size", "b_size")


@dataclass(frozen=True)
class Pair:
    """A byte-level tokenizer (A) and a sentencepiece model (B), as their files' contents."""

    a: str
    b: bytes

    @classmethod
    def read(cls, a_path: str, b_path: str) -> Pair:
        with open(a_path, encoding="utf-8") as a, open(b_path, "rb") as b:
            return cls(a.read(), b.read())

    def lengths(self) -> tuple[np.ndarray, np.ndarray]:
        """How many bytes each id of A and of B stands for."""
        return tuple(np.fromiter(map(len, e.spelled), np.int64) for e in (ByteEncoder(self.a), piece_encoder(self.b)))


@dataclass(frozen=True)
class Fragment:
    """Ids of A and B whose tokens end in a byte range, and how many of each lie in its
    prefix, its closed groups and its suffix. Without a common end, all is one segment."""

    exact: bool
    a: np.ndarray
    b: np.ndarray
    a_size: np.ndarray
    b_size: np.ndarray

    @classmethod
    def cut(cls, exact: bool, a: np.ndarray, a_end: np.ndarray, b: np.ndarray, b_end: np.ndarray) -> Fragment:
        at = np.searchsorted(b_end, a_end)
        common = np.append(b_end, -1)[at] == a_end
        segments = lambda cuts, n: np.diff(np.concatenate([[0], cuts + 1, [n]]))
        return cls(exact, a, b, segments(np.flatnonzero(common), len(a)), segments(at[common], len(b)))

    def __add__(self, other: Fragment) -> Fragment:
        join = lambda x, y: np.concatenate([x[:-1], [x[-1] + y[0]], y[1:]])
        return Fragment(self.exact and other.exact, np.concatenate([self.a, other.a]), np.concatenate([self.b, other.b]),
                        join(self.a_size, other.a_size), join(self.b_size, other.b_size))

    def closed(self) -> Fragment:
        """Of a whole text: its groups, without the empty suffix. Texts that the tokens don't spell have none."""
        if not self.exact or self.a_size[-1] or self.b_size[-1]:
            return Fragment(False, *[np.zeros(0, np.int64)] * 4)
        return Fragment(True, self.a, self.b, self.a_size[:-1], self.b_size[:-1])


def ranges(text: str, size: int) -> Iterator[tuple[str, int, int]]:
    """Cut ``text`` into ranges of about ``size`` characters, whatever stands there.

    Gives for each the stretch to encode, which holds the words at its borders whole, and the
    range's first and last byte in it. Only a border inside of a very long word moves to its end.
    """
    start, begin = 0, 0  # of the range, and of the word that it starts in
    while start < len(text):
        at = start + size
        after = _BREAK.search(text, at) if at < len(text) else None
        stop = after.start() if after else len(text)
        low = max(at - _WORD, start)
        before = [m.start() for m in _BREAK.finditer(text, low, min(at + 1, len(text)))] if stop - at <= _WORD else []
        end, word = (at, before[-1]) if before and at < stop else (stop, stop)
        stretch = text[begin:stop]
        yield stretch, len(text[begin:start].encode()), len(text[begin:end].encode())
        start, begin = end, word


def _pack(numbers: np.ndarray) -> bytes:
    """Numbers in two or four bytes each, after a byte that says which. Spark handles that far
    faster than an array column."""
    width = 2 if numbers.max(initial=0) < 1 << 16 else 4
    return bytes([width]) + numbers.astype(f"<u{width}").tobytes()


def _unpack(data: bytes) -> np.ndarray:
    return np.frombuffer(data, f"<u{data[0]}", offset=1).astype(np.int64)


def _columns(found: list[Fragment]) -> list[pa.Array]:
    return [pa.array([_pack(getattr(f, c)) for f in found], pa.binary()) for c in _ARRAYS]


def _arrays(batch: pa.RecordBatch) -> Iterator[list[np.ndarray]]:
    """The ids and group sizes of each row."""
    return (list(map(_unpack, row)) for row in zip(*(batch.column(c).to_pylist() for c in _ARRAYS)))


class _Aligner:
    def __init__(self, pair: Pair):
        self.a, self.b = ByteEncoder(pair.a), piece_encoder(pair.b)
        self.a_length, self.b_length = (np.fromiter(map(len, e.spelled), np.int64) for e in (self.a, self.b))

    def fragments(self, texts: list[str], bounds: list[tuple[int, int]] | None = None) -> Iterator[Fragment]:
        """Of each text, or of its bytes after the first and up to the second bound."""
        a, b = self.a(texts), self.b(texts)
        split = lambda e: np.split(e.ids, np.cumsum(e.counts)[:-1])
        for i, (x, y) in enumerate(zip(split(a), split(b))):
            x_end, y_end = np.cumsum(self.a_length[x]), np.cumsum(self.b_length[y])
            if bounds:
                (p, q), (r, s) = (np.searchsorted(e, bounds[i], side="right") for e in (x_end, y_end))
                x, x_end, y, y_end = x[p:q], x_end[p:q], y[r:s], y_end[r:s]
            yield Fragment.cut(bool(a.exact[i] and b.exact[i]), x, x_end, y, y_end)


def align(docs: DataFrame, pair: Pair, size: int = 1 << 16) -> DataFrame:
    """The tokens of documents (doc_id, text) in groups.

    Both tokenizers encode a space and the text. Returns one row per document row: doc_id, the
    ids a and b, and a_size and b_size, how many of them lie in each group. Null and empty
    texts, and texts that the tokens of A or B don't spell byte by byte, have none. Texts of
    more than ``size`` characters are cut into ranges for several tasks.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            columns = list(zip(*_arrays(batch)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(c, pa.list_(pa.int32())) for c in columns)], ["doc_id", *_ARRAYS])

    packed = _packed(docs, pair, size)
    return packed.mapInArrow(run, T.StructType([packed.schema["doc_id"], *(T.StructField(c, T.ArrayType(T.IntegerType())) for c in _ARRAYS)]))


def _packed(docs: DataFrame, pair: Pair, size: int) -> DataFrame:
    """The result of :func:`align` with packed numbers."""
    shared = docs.sparkSession.sparkContext.broadcast(pair)
    key = docs.schema["doc_id"].dataType
    fields = [T.StructField(c, T.BinaryType()) for c in _ARRAYS]
    docs = docs.select("doc_id", "text")

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _Aligner(shared.value)
        for batch in text_slices(batches, "text"):
            texts = batch.column("text").to_pylist()
            found = [f.closed() if t else Fragment(False, *[np.zeros(0, np.int64)] * 4)
                     for t, f in zip(texts, aligner.fragments([f" {t or ''}" for t in texts]))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *_columns(found)], ["doc_id", *_ARRAYS])

    result = T.StructType([T.StructField("doc_id", key), *fields])
    short = docs.where(F.coalesce(F.length("text"), F.lit(0)) <= size).mapInArrow(whole, result)

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            for i, text in enumerate(batch.column("text").to_pylist()):
                for part, (stretch, low, high) in enumerate(ranges(f" {text}", size)):
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("row").slice(i, 1), batch.column("doc_id").slice(i, 1), pa.array([part], pa.int64()),
                         pa.array([stretch]), pa.array([low], pa.int64()), pa.array([high], pa.int64())],
                        ["row", "doc_id", "part", "text", "low", "high"])

    row = [T.StructField("row", T.LongType()), T.StructField("doc_id", key), T.StructField("part", T.LongType())]
    cut = stored(docs.where(F.length("text") > size).select(F.monotonically_increasing_id().alias("row"), "doc_id", "text").mapInArrow(
        pieces, T.StructType([*row, *T.StructType.fromDDL("text string, low bigint, high bigint").fields])), "ranges")

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _Aligner(shared.value)
        for batch in text_slices(batches, "text"):
            bounds = list(zip(batch.column("low").to_pylist(), batch.column("high").to_pylist()))
            found = list(aligner.fragments(batch.column("text").to_pylist(), bounds))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("row", "doc_id", "part")), pa.array([f.exact for f in found], pa.bool_()), *_columns(found)],
                ["row", "doc_id", "part", "exact", *_ARRAYS])

    def compose(table: pa.Table, whole: bool) -> pa.Table:
        batch = table.sort_by("part").combine_chunks().to_batches()[0]
        found = reduce(Fragment.__add__, (Fragment(e, *x) for e, x in zip(batch.column("exact").to_pylist(), _arrays(batch))))
        found = found.closed() if whole else found
        return pa.table([*(batch.column(c).slice(0, 1) for c in ("row", "doc_id")), pa.array([batch.column("part")[0].as_py() // FAN_IN]),
                         pa.array([found.exact]), *_columns([found])], names=table.column_names)

    schema = T.StructType([*row, T.StructField("exact", T.BooleanType()), *fields])
    fragments = cut.repartition("row", "part").mapInArrow(partial, schema)
    parts = (cut.agg(F.max("part")).first()[0] or 0) + 1
    partial_text, whole_text = (lambda table: compose(table, False)), (lambda table: compose(table, True))
    whole = False
    while not whole:
        parts = -(-parts // FAN_IN)
        whole = parts == 1
        fragments = fragments.groupBy("row", F.floor(F.col("part") / FAN_IN)).applyInArrow(whole_text if whole else partial_text, schema)
    return short.union(fragments.select(result.names))


def _links(a: np.ndarray, b: np.ndarray, lengths: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """All overlapping tokens of a text, as ``a id * 2**32 + b id``: between two neighbouring
    ends, of whichever tokenizer, lies exactly one token of each."""
    a_end, b_end = np.cumsum(lengths[0][a]), np.cumsum(lengths[1][b])
    ends = np.sort(np.concatenate([a_end, b_end]), kind="stable")
    ends = ends[np.append(ends[1:] != ends[:-1], True)] if len(ends) else ends
    return (a[np.searchsorted(a_end, ends)] << 32) + b[np.searchsorted(b_end, ends)]


def _slices(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    return (b.slice(i, rows) for b in batches for i in range(0, len(b), rows))


def _count_links(aligned: DataFrame, lengths: tuple[np.ndarray, np.ndarray], held: int = 1 << 20) -> DataFrame:
    """link (``a id * 2**32 + b id``) and n, how often tokens with these ids overlap in all texts.
    A task adds up to ``held`` different links before it hands them on."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        out = lambda: pa.RecordBatch.from_arrays([pa.array(links), pa.array(counts)], ["link", "n"])
        for batch in _slices(batches):
            new, n = np.unique(np.concatenate([_links(a, b, lengths) for a, b, *_ in _arrays(batch)]), return_counts=True)
            links, at = np.unique(np.concatenate([links, new]), return_inverse=True)
            counts = np.bincount(at, np.concatenate([counts, n]), len(links)).astype(np.int64)
            if len(links) > held:
                yield out()
                links, counts = links[:0], counts[:0]
        yield out()

    return aligned.mapInArrow(run, "link bigint, n bigint").groupBy("link").agg(F.sum("n").alias("n"))


def _frequent(totals: DataFrame, most: int) -> DataFrame:
    """The links with the highest counts, up to ``most``: all above a power of two."""
    sizes = totals.groupBy(F.floor(F.log2("n")).alias("power")).count().collect()  # at most 64 rows
    seen, least = 0, 64
    for r in sorted(sizes, reverse=True):
        seen += r["count"]
        if seen > most:
            break
        least = r.power
    return totals.withColumn("frequent", F.floor(F.log2("n")) >= least)


class GroupTexts:
    """Writes groups as text: ids joined by commas, A's before B's with ``|`` between, groups by ``;``."""

    def __init__(self, a_ids: int, b_ids: int):
        self.a_ids = a_ids
        marked = lambda n, last: [f"{i}{mark}" for i in range(n) for mark in (",", last)]
        self.text = np.array([*marked(a_ids, "|"), *marked(b_ids, ";")], object)

    def __call__(self, a: np.ndarray, b: np.ndarray, a_size: np.ndarray, b_size: np.ndarray) -> str:
        a_last, b_last = np.cumsum(a_size), np.cumsum(b_size)
        a_text, b_text = 2 * a, 2 * (b + self.a_ids)
        a_text[a_last - 1] += 1
        b_text[b_last - 1] += 1
        row = np.empty(len(a) + len(b), np.int64)
        row[np.arange(len(a)) + np.repeat(b_last - b_size, a_size)] = a_text
        row[np.arange(len(b)) + np.repeat(a_last, b_size)] = b_text
        return "".join(self.text[row].tolist())[:-1]


def weigh(docs: DataFrame, pair: Pair, size: int = 1 << 16, frequent: int = FREQUENT_PAIRS) -> DataFrame:
    """How usual the links between tokens of each document (doc_id, text) are among all documents.

    Groups are those of :func:`align`. Returns one row per document row: doc_id, n_a, n_b, n_groups, n_links, n_best (links whose ids overlap more often than
    any other A id does with their B id, or as often), count_sum (of the counts of all links)
    and groups_sha256 (of :class:`GroupTexts`; empty without tokens). Counts of up to ``frequent``
    links are sent to all tasks; the rare others are joined by link.
    """
    spark, lengths = docs.sparkSession, pair.lengths()
    aligned = stored(_packed(docs, pair, size), "aligned")
    counts = stored(_count_links(aligned, lengths), "links")
    b_id = F.col("link").bitwiseAND(0xFFFFFFFF)
    highest = counts.groupBy(b_id.alias("b_id")).agg(F.max("n").alias("most"))  # no longer than B's vocabulary
    totals = stored(_frequent(counts, frequent).join(F.broadcast(highest), b_id == F.col("b_id")).select(
        "link", "n", (F.col("n") == F.col("most")).alias("best"), "frequent"), "link_totals")
    top = totals.where("frequent").orderBy("link").toArrow()
    known = spark.sparkContext.broadcast(tuple(top.column(c).to_numpy() for c in ("link", "n", "best")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links, n, best = known.value
        links, n, best = np.append(links, -1), np.append(n, 0), np.append(best, False)
        write = GroupTexts(*map(len, lengths))
        for batch in _slices(batches):
            rows = []
            for a, b, *sizes in _arrays(batch):
                found = _links(a, b, lengths)
                at = np.searchsorted(links[:-1], found)
                hit = links[at] == found
                text = hashlib.sha256(write(a, b, *sizes).encode()).hexdigest() if len(a) else ""
                rows.append((len(a), len(b), len(sizes[0]), len(found), int(best[at[hit]].sum()), int(n[at[hit]].sum()), text, found[~hit]))
            columns = list(zip(*rows))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, pa.int64()) for c in columns[:6]), pa.array(columns[6], pa.string()),
                 pa.array(columns[7], pa.list_(pa.int64()))],
                ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256", "rare"])

    numbers = [T.StructField(c, T.LongType()) for c in ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")]
    schema = T.StructType([aligned.schema["doc_id"], *numbers, T.StructField("groups_sha256", T.StringType()),
                           T.StructField("rare", T.ArrayType(T.LongType()))])
    found = stored(aligned.mapInArrow(run, schema).withColumn("row", F.monotonically_increasing_id()), "weighed")
    more = found.select("row", F.explode("rare").alias("link")).join(totals.where("not frequent"), "link").groupBy("row").agg(
        F.sum(F.col("best").cast("long")).alias("more_best"), F.sum("n").alias("more_sum"))
    plain, columns = found.where("size(rare) = 0"), [c for c in found.columns if c not in ("rare", "row")]
    rest = found.where("size(rare) > 0").join(more, "row").withColumns(
        {"n_best": F.col("n_best") + F.col("more_best"), "count_sum": F.col("count_sum") + F.col("more_sum")})
    return plain.select(columns).union(rest.select(columns))
