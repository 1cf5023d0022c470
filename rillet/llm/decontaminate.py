"""Find and remove passages of test items in training documents.

The items' word sequences go into one generalised suffix automaton. Documents
stream through it: at each word it holds the longest match that ends there, and
a match that reaches a whole window marks the window's words as hit. Only runs
of word pairs that occur in some item enter the automaton; no window can lie
outside of such a run, so nothing is lost.
"""

from __future__ import annotations

import pickle
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rillet.llm.graph import stored, without_texts
from rillet.llm.words import ALPHANUMERIC, WordHasher, text_slices

_SPANS = "array<struct<start:bigint,end:bigint>>"


class SuffixAutomaton:
    """All subsequences of the added sequences, with the windows to look for."""

    def __init__(self):
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.marks: dict[int, dict[int, set[str]]] = {}
        self.up: list[int] = []

    def _state(self, length: int, edges: dict[int, int], link: int) -> int:
        self.next.append(edges)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def _split(self, p: int, word: int, q: int) -> int:
        """The state of p's longest string followed by ``word``."""
        if self.length[q] == self.length[p] + 1:
            return q
        clone = self._state(self.length[p] + 1, dict(self.next[q]), self.link[q])
        self.link[q] = clone
        while p >= 0 and self.next[p].get(word) == q:
            self.next[p][word] = clone
            p = self.link[p]
        return clone

    def add(self, sequence: list[int]) -> None:
        last = 0
        for word in sequence:
            if (q := self.next[last].get(word)) is not None:
                last = self._split(last, word, q)
                continue
            new, p = self._state(self.length[last] + 1, {}, 0), last
            while p >= 0 and word not in self.next[p]:
                self.next[p][word] = new
                p = self.link[p]
            if p >= 0:
                self.link[new] = self._split(p, word, self.next[p][word])
            last = new

    def step(self, state: int, length: int, word: int) -> tuple[int, int]:
        """Extend the longest match by one word, or shorten it until it fits."""
        while state and word not in self.next[state]:
            state = self.link[state]
            length = self.length[state]
        if word in self.next[state]:
            return self.next[state][word], length + 1
        return 0, 0

    def mark(self, name: str, sequence: list[int], window: int) -> None:
        """Look for every ``window`` words of a sequence, or for all of a shorter one."""
        window, state, length = min(window, len(sequence)), 0, 0
        for i, word in enumerate(sequence):
            state, length = self.step(state, length, word)
            if i + 1 >= window:
                s = state
                while self.length[self.link[s]] >= window:
                    s = self.link[s]
                self.marks.setdefault(s, {}).setdefault(window, set()).add(name)

    def close(self) -> None:
        """Point each state at its next shorter suffix that has marks."""
        self.up = [-1] * len(self.next)
        for s in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            self.up[s] = self.link[s] if self.link[s] in self.marks else self.up[self.link[s]]

    def found(self, state: int, length: int) -> Iterator[tuple[int, set[str]]]:
        """Windows that end here: their lengths and the items that have them."""
        while state > 0:
            for window, names in self.marks.get(state, {}).items():
                if window <= length:
                    yield window, names
            state = self.up[state]


class ItemIndex:
    """The automaton of some items, and the word pairs that lead into it."""

    def __init__(self, items: list[tuple[str, str]], window: int):
        hashes, first = WordHasher(ALPHANUMERIC).words(pa.array([t for _, t in items], pa.string()))
        self.vocabulary, ids = np.unique(hashes, return_inverse=True)
        self.automaton, pairs, self.shortest = SuffixAutomaton(), [], window
        sequences = [ids[a:b].tolist() for a, b in zip(first, first[1:])]
        for s in filter(None, sequences):
            self.automaton.add(s)
            pairs += [a * len(self.vocabulary) + b for a, b in zip(s, s[1:])]
            self.shortest = min(self.shortest, len(s))
        for (name, _), s in zip(items, sequences):
            if s:
                self.automaton.mark(name, s, window)
        self.automaton.close()
        self.pairs = np.unique(np.array(pairs, np.int64))

    def _runs(self, ids: np.ndarray, first: np.ndarray) -> list[tuple[int, int]]:
        """Stretches of words in which all neighbours are pairs of some item."""
        linked = np.zeros(len(ids) + 1, bool)
        if len(self.pairs) and len(ids) > 1:
            pair = ids[:-1] * len(self.vocabulary) + ids[1:]
            at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
            linked[1:-1] = (self.pairs[at] == pair) & (ids[:-1] >= 0) & (ids[1:] >= 0)
        linked[first] = False
        starts = np.flatnonzero(~linked)
        long = np.flatnonzero(np.diff(starts) >= self.shortest)
        return [(a, b) for a, b in zip(starts[long], starts[long + 1]) if ids[a] >= 0]

    def scan(self, hashes: np.ndarray, first: np.ndarray) -> dict[int, tuple[list[list[int]], set[str]]]:
        """By text: merged hit spans in words, and the items found."""
        out: dict[int, tuple[list[list[int]], set[str]]] = {}
        if not len(self.vocabulary) or not len(hashes):
            return out
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        ids = np.where(self.vocabulary[at] == hashes, at, -1)
        for a, b in self._runs(ids, first):
            doc, state, length = int(np.searchsorted(first, a, "right")) - 1, 0, 0
            for i, word in enumerate(ids[a:b].tolist(), int(a - first[doc])):
                state, length = self.automaton.step(state, length, word)
                for window, names in self.automaton.found(state, length):
                    spans, items = out.setdefault(doc, ([], set()))
                    items |= names
                    start = i + 1 - window
                    while spans and spans[-1][1] >= start:
                        start = min(start, spans.pop()[0])
                    spans.append([start, i + 1])
        return out


def find_overlaps(docs: DataFrame, items: DataFrame, window: int = 13, block_words: int = 200_000) -> DataFrame:
    """Where documents (doc_id, text) repeat ``window`` words of items (item_id, text).

    Words are runs of letters, digits and non-ASCII characters, ``A-Z`` folded.
    An item shorter than the window must occur as a whole. Returns one row per
    document row: doc_id, n_words, spans (hit words as merged [start, end) word
    positions) and items (ids found, as strings). Null and empty texts have no
    words and no spans; items without words or id are never found.

    Items are indexed in blocks of about ``block_words`` words, one automaton at
    a time. Documents are written between blocks, since the steps of one stage run
    together, so neither the driver nor a task ever holds more than one block.
    """
    spark = docs.sparkSession
    items = items.where("text is not null and item_id is not null").select(
        F.col("item_id").cast("string").alias("item"), "text")
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + size // (6 * block_words)
    id_type = docs.schema["doc_id"].dataType
    found = docs.select("doc_id", "text", F.lit(0).cast("long").alias("n_words"),
                        F.array().cast(_SPANS).alias("spans"), F.array().cast("array<string>").alias("items"))
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()
        index = spark.sparkContext.broadcast(cloudpickle.dumps(ItemIndex([tuple(r) for r in rows], window)))
        schema = T.StructType([T.StructField("doc_id", id_type), *found.schema.fields[1:]])
        found = (stored(found, "overlaps") if block else found).mapInArrow(_scanner(index), schema)
    return found.drop("text")


def _scanner(index):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, items_index = WordHasher(ALPHANUMERIC), pickle.loads(index.value)
        for batch in text_slices(batches, "text"):
            hashes, first = hasher.words(batch.column("text"))
            spans, names = batch.column("spans"), batch.column("items")
            if hits := items_index.scan(hashes, first):
                spans, names = spans.to_pylist(), names.to_pylist()
                for doc, (new, items) in hits.items():
                    spans[doc] = _merged([*((s["start"], s["end"]) for s in spans[doc]), *new])
                    names[doc] = sorted({*names[doc], *items})
            columns = [batch.column("doc_id"), batch.column("text"), pa.array(np.diff(first)), spans, names]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, f.type) if isinstance(c, list) else c for c, f in zip(columns, batch.schema)],
                schema=batch.schema)
    return scan


def _merged(spans: list) -> list[dict[str, int]]:
    out: list[dict[str, int]] = []
    for start, end in sorted(map(tuple, spans)):
        if out and start <= out[-1]["end"]:
            out[-1]["end"] = max(end, out[-1]["end"])
        else:
            out.append({"start": int(start), "end": int(end)})
    return out


def hit_words() -> F.Column:
    """Number of words inside ``spans``."""
    return F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])


def contaminated(max_share: float = 0.05) -> F.Column:
    """Whether at least ``max_share`` of a document's words are hit, and any are."""
    return (hit_words() > 0) & (hit_words() >= F.col("n_words") * F.lit(max_share).cast("decimal(9,6)"))


def cut_passages(docs: DataFrame, items: DataFrame, window: int = 13, min_words: int = 13) -> DataFrame:
    """Documents with every passage of ``min_words`` or more hit words cut out.

    All columns stay; so does all text outside of the cut words. Rows that share
    an id must share their text, and rows without an id stay as they are.
    """
    spans = (find_overlaps(docs, items, window)
             .select("doc_id", F.filter("spans", lambda s: s["end"] - s["start"] >= min_words).alias("__cut"))
             .where(F.size("__cut") > 0).dropDuplicates(["doc_id"]))
    cut = F.udf(_without, "string")
    return (docs.join(stored(spans, "passages"), "doc_id", "left")
            .withColumn("text", F.when(F.col("__cut").isNull(), F.col("text")).otherwise(cut("text", "__cut")))
            .select(docs.columns))


def _without(text: str, spans: list) -> str:
    words = [m.span() for m in re.finditer(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text)]
    out, at = [], 0
    for s in spans:
        out.append(text[at:words[s["start"]][0]])
        at = words[s["end"] - 1][1]
    return "".join([*out, text[at:]])


def remove_contaminated(docs: DataFrame, items: DataFrame, window: int = 13, max_share: float = 0.05) -> DataFrame:
    """Documents without those that consist of test items to ``max_share`` or more.

    All columns and all other rows stay as they are, also those that share their id, or
    its absence, with a contaminated text.
    """
    rows = docs.select(F.struct("doc_id", F.xxhash64("text").alias("__text")).alias("doc_id"), "text")
    bad = find_overlaps(rows, items, window).where(contaminated(max_share)).select("doc_id.*").distinct()
    return without_texts(docs, stored(bad, "contaminated"))
