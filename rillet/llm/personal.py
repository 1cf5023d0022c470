"""Find personal data: strict patterns, and a semi-Markov model around them.

The patterns find what is certain. A semi-Markov conditional random field looks
at the stretches of text that hold digits or an ``@``: it scores whole candidate spans of
bounded length by their features, and dynamic programming chooses boundaries and
kinds together. It learns from what the patterns find in a bounded sample of
stretches, and adds spans that the patterns miss, such as phone numbers without a plus.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rillet.llm.words import text_slices

KINDS = ("email", "ip", "card", "phone")
MAX_UNITS = 14
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# Possessive repeats match the same as greedy ones here, without going back over long runs.
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
_UNIT = re.compile(r"[0-9]+|[A-Za-z]+|[^0-9A-Za-z]")
# What the model learns from at a time: long stretches are cut, at white space if there is some.
_LESSON = re.compile(r"(?s).{1,240}\S{0,48}")


def luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def _digits(s: str) -> str:
    return "".join(_DIGIT.findall(s))


def _octets(s: str) -> bool:
    return all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in s.split("."))


def _emails(text: str) -> Iterator[tuple[int, int]]:
    at, end = text.find("@"), 0
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (m := _DOMAIN.match(text, at + 1)):
            end = m.end()
            yield start, end
        at = text.find("@", max(end, at + 1))


def certain_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of all that the patterns find, in order. Matches of one kind
    don't overlap; one that fails its check is dropped whole."""
    found = [(a, 0, b) for a, b in _emails(text)]
    if _DIGIT.search(text):
        found += [(m.start(), 1, m.end()) for m in _IP.finditer(text) if _octets(m[0])]
        found += [(m.start(), 2, m.end()) for m in _CARD.finditer(text)
                  if len(m[0]) <= 37 and 12 <= len(d := _digits(m[0])) <= 19 and luhn(d)]
        found += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return sorted(found)


def regions(text: str, reach: int = 48) -> Iterator[tuple[int, int]]:
    """Stretches around digits and ``@`` that can hold an entity: words with such a
    character, with one space between them, cut ``reach`` characters from the last one.
    They never end inside of a list of numbers, however long it is."""
    start = end = -1
    for m in re.finditer(r"[0-9@]+", text):
        a, b = m.span()
        if a >= end:
            low = max(end, a - reach, 0)
            while a > low and not text[a - 1].isspace():
                a -= 1
        if start < 0 or a > end + 1:
            if start >= 0:
                yield start, end
            start = max(a, end)
        high = min(len(text), b + reach)
        while b < high and not text[b].isspace() and text[b] not in "0123456789@":
            b += 1
        end = max(b, end)
    if start >= 0:
        yield start, end


def span_features(s: str, left: str, right: str) -> list[float]:
    """What the model sees of a whole candidate span and its neighbours."""
    d, letters = _digits(s), sum(c.isalpha() for c in s)
    local, _, domain = s.partition("@")
    return [1, 7 <= len(d) <= 8, 9 <= len(d) <= 15, len(d) < 7, len(d) > 19, 12 <= len(d) <= 19, 12 <= len(d) <= 19 and luhn(d),
            bool(local and "." in domain.strip(".")), "@" in s, s.count(".") == 3 and not letters and all(s.split(".")) and _octets_or_no(s),
            s[0] == "+", not letters and "@" not in s, bool(letters) and "@" not in s, left.isalnum(), right.isalnum(),
            not (s[0].isalnum() or s[0] in "+("), not s[-1].isalnum(), " " in s, left == "+", any(c in s for c in "-()")]


def _octets_or_no(s: str) -> bool:
    return all(p.isascii() and p.isdigit() for p in s.split(".")) and _octets(s)


def _possible(s: str) -> bool:
    """Whether a span can be an entity at all: letters need an ``@``."""
    return not (s[0].isspace() or s[-1].isspace()) and ("@" in s or bool(_DIGIT.search(s)) and not any(map(str.isalpha, s)))


def _cuts(text: str) -> list[int]:
    """The boundaries of a text's units."""
    return [0, *(m.end() for m in _UNIT.finditer(text))]


class SpanModel:
    """Weights of the span features for each kind; text outside of spans scores 0."""

    def __init__(self, weights: np.ndarray | None = None):
        self.weights = np.zeros((len(KINDS), 20)) if weights is None else weights

    @staticmethod
    def candidates(text: str, cuts: list[int], first: int, last: int) -> tuple[list[tuple[int, int]], np.ndarray]:
        """Candidate spans between unit boundaries that start from ``first`` to before
        ``last``, and their features."""
        spans = [(i, j) for i in range(first, min(last, len(cuts))) for j in range(i + 1, min(i + MAX_UNITS, len(cuts) - 1) + 1)
                 if _possible(text[cuts[i]:cuts[j]])]
        rows = [span_features(text[cuts[i]:cuts[j]], text[cuts[i] - 1:cuts[i]] or " ", text[cuts[j]:cuts[j] + 1] or " ") for i, j in spans]
        return spans, np.array(rows, float).reshape(len(spans), 20)

    def decode(self, text: str, block: int = 1000) -> list[tuple[int, int, int]]:
        """The best segmentation's spans as (start, kind, end).

        Features are held for the spans from ``block`` units at a time; the result does not
        depend on it.
        """
        cuts = _cuts(text)
        into: dict[int, list] = {}
        best, back = [0.0], [None]
        for first in range(0, len(cuts) - 1, block):
            spans, x = self.candidates(text, cuts, first, first + block)
            scores = x @ self.weights.T
            for (i, j), s, k in zip(spans, scores.max(axis=1), scores.argmax(axis=1)):
                into.setdefault(j, []).append((i, float(s), int(k)))
            for j in range(first + 1, min(first + block, len(cuts) - 1) + 1):
                top, how = best[j - 1], None
                for i, s, k in into.pop(j, ()):
                    if best[i] + s > top:
                        top, how = best[i] + s, (i, k)
                best.append(top)
                back.append(how)
        out, j = [], len(cuts) - 1
        while j > 0:
            if back[j]:
                i, k = back[j]
                out.append((cuts[i], k, cuts[j]))
                j = i
            else:
                j -= 1
        return out[::-1]

    def fit(self, texts: list[str], rounds: int = 40, rate: float = 0.3, decay: float = 1e-3) -> SpanModel:
        """Maximise the likelihood of the certain spans of ``texts``."""
        data = []
        for t in texts:
            cuts = _cuts(t)
            spans, x = self.candidates(t, cuts, 0, len(cuts))
            gold = {(a, b): k for a, k, b in reversed(certain_spans(t))}
            y = np.zeros((len(spans), len(KINDS)))
            for n, (i, j) in enumerate(spans):
                if (k := gold.get((cuts[i], cuts[j]))) is not None:
                    y[n, k] = 1
            if spans:
                data.append((len(cuts), spans, x, y))
        second = np.zeros_like(self.weights)
        for _ in range(rounds if data else 0):
            g = -decay * len(data) * self.weights
            for n, spans, x, y in data:
                g += (y - self._expected(n, spans, x @ self.weights.T)).T @ x
            second += (g / len(data)) ** 2
            self.weights = self.weights + rate * g / len(data) / (np.sqrt(second) + 1e-8)
        return self

    @staticmethod
    def _expected(n: int, spans: list[tuple[int, int]], scores: np.ndarray) -> np.ndarray:
        """How likely each span is to be an entity of each kind, over all segmentations."""
        whole = np.logaddexp.reduce(scores, axis=1).tolist()
        ahead, behind = [0.0] * n, [0.0] * n
        by_end, by_start = {}, {}
        for (i, j), s in zip(spans, whole):
            by_end.setdefault(j, []).append((i, s))
            by_start.setdefault(i, []).append((j, s))
        for j in range(1, n):
            ahead[j] = float(np.logaddexp.reduce([ahead[j - 1], *(ahead[i] + s for i, s in by_end.get(j, ()))]))
        for i in reversed(range(n - 1)):
            behind[i] = float(np.logaddexp.reduce([behind[i + 1], *(behind[j] + s for j, s in by_start.get(i, ()))]))
        outside = np.array([ahead[i] + behind[j] - ahead[-1] for i, j in spans])
        return np.exp(scores + outside[:, None])


def meeting(spans: Iterable[tuple[int, int]], sure: list[tuple[int, int, int]]) -> Iterator[list[tuple[int, int, int]]]:
    """For each of ``spans`` (in order, apart from each other) those of ``sure`` (by start) that overlap it."""
    at, live = 0, []
    for a, b in spans:
        while at < len(sure) and sure[at][0] < b:
            live.append(sure[at])
            at += 1
        live = [s for s in live if s[2] > a]
        yield live


def _telling(text: str, a: int, b: int) -> bool:
    return "@" in text[a:b] or len(_digits(text[a:b])) >= 7


def train(docs: DataFrame, sample: int = 400) -> SpanModel:
    """Learn from ``sample`` stretches of the documents (text), chosen by their hash."""
    def pick(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(
                [m[0] for t in batch.column("text").to_pylist() if t for a, b in regions(t)
                 for m in _LESSON.finditer(t, a, b) if _telling(t, *m.span())], pa.string())], ["region"])
    rows = docs.select("text").where(F.col("text").rlike("[0-9@]")).mapInArrow(pick, "region string")
    return SpanModel().fit([r.region for r in rows.distinct().orderBy(F.xxhash64("region"), "region").limit(sample).collect()])


def find_personal(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Personal data in documents (doc_id, text).

    Returns one row per document row: doc_id and spans, an array of (start, kind, end,
    certain) in order; positions count code points and ``certain`` tells the patterns'
    spans from the model's, which never overlap them. Null and empty texts have none.
    """
    def find(text: str | None) -> list[dict]:
        if not text:
            return []
        sure = certain_spans(text)
        out = [(a, k, b, True) for a, k, b in sure]
        more = []
        places = [(a, b) for a, b in regions(text) if _telling(text, a, b)]
        for (a, b), near in zip(places, meeting(places, sure)):
            if not any(x <= a and b <= y for x, _, y in near):
                more += [(a + i, k, a + j, False) for i, k, j in model.decode(text[a:b])]
        out += [m for m, near in zip(more, meeting([(a, b) for a, _, b, _ in more], sure)) if not near]
        return [{"start": a, "kind": KINDS[k], "end": b, "certain": c} for a, k, b, c in sorted(out)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.string()), ("end", pa.int64()), ("certain", pa.bool_())]))
        for batch in text_slices(batches, "text"):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(map(find, batch.column("text").to_pylist()), kind)],
                                             ["doc_id", "spans"])

    spans = T.StructType.fromDDL("spans array<struct<start:bigint,kind:string,end:bigint,certain:boolean>>")
    schema = T.StructType([docs.schema["doc_id"], *spans.fields])
    return docs.select("doc_id", "text").mapInArrow(run, schema)
