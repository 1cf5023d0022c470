"""Words of Arrow text columns as 64-bit hashes, computed with numpy.

Texts stay UTF-8 bytes: a 256-entry table folds ``A-Z`` to lower case and
marks separators, and every word is hashed from prefix sums of its bytes, so no
Python object is made per word. The hash is the same in every process.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
SLICE_BYTES = 1 << 20


def _table(separators: list[int]) -> np.ndarray:
    codes = np.arange(1, 257, dtype=np.uint64)
    codes[65:91] += np.uint64(32)
    codes[separators] = 0
    return codes


#: Letters, digits and everything beyond ASCII are word characters.
ALPHANUMERIC = _table([b for b in range(128) if not chr(b).isalnum()])
#: Everything but a space and the control characters 9 to 13 is.
NON_SPACE = _table([32, 9, 10, 11, 12, 13])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over their whole range (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class WordHasher:
    """Hashes the words of texts; keeps its tables of powers between calls."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.powers = self.inverses = np.ones(1, np.uint64)

    def _grow(self, n: int) -> None:
        if len(self.powers) < n:
            steps = np.full(n, _BASE)
            steps[0] = 1
            self.powers = np.cumprod(steps)
            steps[1:] = _INVERSE
            self.inverses = np.cumprod(steps)

    def _slice(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        codes = self.codes[data]
        solid = np.zeros(len(data) + 2, bool)
        solid[1:-1] = codes != 0
        edges = np.flatnonzero(solid[1:] != solid[:-1])
        starts, ends = edges[::2], edges[1::2]
        self._grow(len(data) + 1)
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(codes * self.powers[:len(data)], out=sums[1:])
        return mix((sums[ends] - sums[starts]) * self.inverses[starts]), starts

    def words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all words in order, and the first word's index of every
        text (one more entry than texts). Null texts have no words."""
        empty, line_end = (pa.scalar(x, pa.large_string()) for x in ("", "\n"))
        joined = pc.binary_join_element_wise(pc.fill_null(texts.cast(pa.large_string()), empty), empty, line_end)
        offsets = np.frombuffer(joined.buffers()[1], np.int64)[:len(joined) + 1]
        data = np.frombuffer(joined.buffers()[2], np.uint8)[:offsets[-1]] if offsets[-1] else np.zeros(0, np.uint8)
        hashes, starts, at = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], 0
        while at < len(data):
            end = min(at + SLICE_BYTES, len(data))
            while end < len(data) and self.codes[data[end - 1]]:  # cut at a separator
                end += 1
            h, s = self._slice(data[at:end])
            hashes.append(h)
            starts.append(s + at)
            at = end
        return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), offsets)


def text_slices(batches: Iterator[pa.RecordBatch], column: str,
                max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``max_bytes`` of text, or one row.

    Memory that a batch took is handed back before the next one, since Python workers
    live on between tasks.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes.astype(np.int64)) // max_bytes
        cuts = [0, *(np.flatnonzero(part[1:] != part[:-1]) + 1), len(part)]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                yield batch.slice(a, b - a)
        pa.default_memory_pool().release_unused()
