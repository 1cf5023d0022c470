"""Language identification with a bidirectional gated recurrent network over bytes.

A text is read in stretches of 64 bytes, all of them. Two recurrent layers, one from
each end, label every byte with language probabilities, and their mean over a
text decides. The network is trained in numpy by backpropagation through time on
a bounded sample of labelled rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rillet.llm.words import text_slices

STRETCH = 64
_PAD = 256  # stands for the bytes missing at the end of a text's last stretch
_BATCH = 1024


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class ByteTagger:
    """The network. Arrays have features first, then the stretches of a batch."""

    def __init__(self, languages: list[str], width: int = 8, seed: int = 0):
        rng = np.random.default_rng(seed)
        normal = lambda *shape: (rng.standard_normal(shape) * 0.3).astype(np.float32)
        self.languages, self.width = languages, width
        self.weights = {"out": normal(len(languages), 2 * width), "bias": np.zeros((len(languages), 1), np.float32)}
        for way in ("f", "b"):
            self.weights |= {f"{way}_in": normal(3 * width, _PAD + 1), f"{way}_state": normal(3 * width, width),
                             f"{way}_new": np.zeros((width, 1), np.float32)}

    def _read(self, way: str, x: np.ndarray, keep: list | None = None) -> np.ndarray:
        """The states after each byte of ``x`` (position, stretch), in reading order."""
        w, n = self.weights, self.width
        table, recur, new = w[f"{way}_in"], w[f"{way}_state"], w[f"{way}_new"]
        h, out = np.zeros((n, x.shape[1]), np.float32), np.empty((len(x), n, x.shape[1]), np.float32)
        for t, byte in enumerate(x):
            a, g = table.take(byte, axis=1), recur @ h
            gates = _sigmoid(a[:2 * n] + g[:2 * n])
            z, r, inner = gates[:n], gates[n:], g[2 * n:] + new
            c = np.tanh(a[2 * n:] + r * inner)
            if keep is not None:
                keep.append((h, z, r, c, inner))
            h = c + z * (h - c)
            out[t] = h
        return out

    def probabilities(self, x: np.ndarray, f: np.ndarray, b: np.ndarray) -> np.ndarray:
        """By position, language and stretch."""
        w = self.weights["out"]
        e = np.matmul(w[:, :self.width], f)
        e += np.matmul(w[:, self.width:], b)
        e += self.weights["bias"]
        np.exp(np.minimum(e, 80, out=e), out=e)  # states are below 1, so this is no more than a safeguard
        total = e[:, 0].copy()
        for c in range(1, e.shape[1]):
            total += e[:, c]
        e /= total[:, None]
        return e

    def label(self, x: np.ndarray) -> np.ndarray:
        """Sums of the probabilities over the bytes of each stretch: (stretch, language)."""
        x = x.astype(np.intp)
        p = self.probabilities(x, self._glance("f", x), self._glance("b", x[::-1])[::-1])
        p *= (x != _PAD)[:, None]
        return p.sum(axis=0).T

    def _glance(self, way: str, x: np.ndarray) -> np.ndarray:
        """What :meth:`_read` returns, made in a few buffers that stay in cache."""
        w, n, size = self.weights, self.width, x.shape[1]
        halves = np.repeat(np.float32([0.5, 1]), [2 * n, n])[:, None]  # a sigmoid is a tanh of half its input
        table, recur, new = w[f"{way}_in"] * halves, w[f"{way}_state"] * halves, w[f"{way}_new"]
        a, g, out = (np.empty((*k, size), np.float32) for k in ((3 * n,), (3 * n,), (len(x), n)))
        gates, c, inner, h = a[:2 * n], a[2 * n:], g[2 * n:], np.zeros((n, size), np.float32)
        for t, byte in enumerate(x):
            table.take(byte, axis=1, out=a, mode="clip")
            np.matmul(recur, h, out=g)
            gates += g[:2 * n]
            np.tanh(gates, out=gates)
            gates += 1
            gates *= 0.5
            inner += new
            inner *= gates[n:]
            c += inner
            np.tanh(c, out=c)
            np.subtract(h, c, out=out[t])
            out[t] *= gates[:n]
            out[t] += c
            h = out[t]
        return out

    def gradients(self, x: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean cross entropy over all bytes; ``y`` has each stretch's language."""
        kept: dict[str, list] = {"f": [], "b": []}
        f, b = self._read("f", x, kept["f"]), self._read("b", x[::-1], kept["b"])[::-1]
        d, real = self.probabilities(x, f, b), (x != _PAD)
        d[:, y, np.arange(x.shape[1])] -= 1
        d *= real[:, None] / real.sum()
        out = {"out": np.einsum("tcb,tkb->ck", d, np.concatenate([f, b], axis=1)), "bias": d.sum(axis=(0, 2))[:, None]}
        back = np.einsum("ck,tcb->tkb", self.weights["out"], d)
        n = self.width
        out |= self._through_time("f", x, back[:, :n], kept["f"]) | self._through_time("b", x[::-1], back[::-1, n:], kept["b"])
        return out

    def _through_time(self, way: str, x: np.ndarray, d_out: np.ndarray, kept: list) -> dict[str, np.ndarray]:
        n, recur = self.width, self.weights[f"{way}_state"]
        d_recur, d_new = np.zeros_like(recur), np.zeros((n, 1), np.float32)
        d_in, dh = np.zeros((len(x), 3 * n, x.shape[1]), np.float32), 0
        for t in reversed(range(len(x))):
            h, z, r, c, inner = kept[t]
            dh = dh + d_out[t]
            dc = dh * (1 - z) * (1 - c * c)
            d_in[t] = np.concatenate([dh * (h - c) * z * (1 - z), dc * inner * r * (1 - r), dc])
            dg = np.concatenate([d_in[t, :2 * n], dc * r])
            d_recur += dg @ h.T
            d_new += dg[2 * n:].sum(axis=1, keepdims=True)
            dh = dh * z + recur.T @ dg
        rows = d_in.transpose(1, 0, 2).reshape(3 * n, -1)
        d_table = np.stack([np.bincount(x.ravel(), row, _PAD + 1) for row in rows]).astype(np.float32)
        return {f"{way}_in": d_table, f"{way}_state": d_recur, f"{way}_new": d_new}

    def fit(self, x: np.ndarray, y: np.ndarray, updates: int = 250, batch: int = 128, rate: float = 0.02) -> ByteTagger:
        """Adam with a falling rate over random batches."""
        rng = np.random.default_rng(1)
        m = {k: np.zeros_like(v) for k, v in self.weights.items()}
        v = {k: np.zeros_like(w) for k, w in self.weights.items()}
        for i in range(1, updates + 1):
            at = rng.integers(0, x.shape[1], batch)
            for k, g in self.gradients(x[:, at], y[at]).items():
                m[k] += 0.1 * (g - m[k])
                v[k] += 0.01 * (g * g - v[k])
                step = rate * (1 - i / (updates + 1)) * (m[k] / (1 - 0.9 ** i)) / (np.sqrt(v[k] / (1 - 0.99 ** i)) + 1e-8)
                self.weights[k] -= step.astype(np.float32)
        return self


def stretches(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts as (position, stretch) bytes, and the text of each stretch."""
    raw = [(t or "").encode() for t in texts.to_pylist()]
    sizes = np.array([-(-len(t) // STRETCH) for t in raw], np.int64)
    out, at = np.full((sizes.sum(), STRETCH), _PAD, np.int16), 0
    flat = out.ravel()
    for t, n in zip(raw, sizes):
        flat[at:at + len(t)] = np.frombuffer(t, np.uint8)
        at += n * STRETCH
    return np.ascontiguousarray(out.T), np.repeat(np.arange(len(raw)), sizes)


def train(labelled: DataFrame, per_language: int = 400, sample_chars: int = 256, width: int = 8) -> ByteTagger | None:
    """Learn from rows of (doc_id, text, lang): at most ``per_language`` of each
    language, chosen by the hash of their id, and of each a piece of ``sample_chars``
    characters from a place that the hash chooses. None if no row has a language
    and a letter."""
    h = F.xxhash64("doc_id")
    start = F.pmod(h, F.greatest(F.length("text") - sample_chars, F.lit(0)) + 1).cast("int") + 1
    ranked = labelled.where("lang is not null").select(
        "lang", F.substr("text", start, F.lit(sample_chars)).alias("piece"), h.alias("h")).where(
        F.col("piece").rlike(r"\p{L}")).withColumn(
        "n", F.row_number().over(Window.partitionBy("lang").orderBy("h", "piece")))
    rows = ranked.where(F.col("n") <= per_language).orderBy("lang", "n").select("lang", "piece").collect()
    if not rows:
        return None
    languages = sorted({r.lang for r in rows})
    x, owner = stretches(pa.array([r.piece for r in rows]))
    y = np.array([languages.index(r.lang) for r in rows])[owner]
    return ByteTagger(languages, width).fit(x, y)


def predict(docs: DataFrame, model: ByteTagger | None, extra: dict[str, Column] | None = None) -> DataFrame:
    """The language of each document row (doc_id, text): doc_id, lang_pred, score.

    ``score`` is the mean probability of the language over the text's bytes. Null texts,
    texts without a letter, and all texts without a model are ``und`` with score 0.
    ``extra`` columns are passed on.
    """
    extra = extra or {}
    rows = docs.select("doc_id", *[c.alias(k) for k, c in extra.items()],
                       F.when(F.col("text").rlike(r"\p{L}"), F.col("text")).alias("text"))
    names = rows.columns[:-1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            best, score = np.full(len(batch), -1), np.zeros(len(batch))
            x, owner = stretches(batch.column("text"))
            if model and len(owner):
                sums = np.concatenate([model.label(x[:, i:i + _BATCH]) for i in range(0, len(owner), _BATCH)])
                total = np.stack([np.bincount(owner, c, len(batch)) for c in sums.T.astype(float)], axis=1)
                some = total.sum(axis=1) > 0
                best[some] = total[some].argmax(axis=1)
                score[some] = total[some].max(axis=1) / total[some].sum(axis=1)
            languages = [*(model.languages if model else []), "und"]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names), pa.array([languages[i] for i in best], pa.string()),
                                              pa.array(score)], [*names, "lang_pred", "score"])

    schema = T.StructType([*rows.schema.fields[:-1], T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
    return rows.mapInArrow(run, schema)


def held_out(folds: int = 5) -> Column:
    """Whether a document is kept from training: one in ``folds``, by its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == 0, F.lit(False))
