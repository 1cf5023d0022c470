"""Token ids of many texts.

Tokenizers never make a token over certain places of a text. A text cut there gets the
same ids word by word, so every distinct word is encoded once, and the ids of words already
seen are looked up with numpy.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import chain, islice

import numpy as np
import sentencepiece
import tiktoken
from tokenizers import Tokenizer

#: Lower-case letters beyond ASCII in a character class: those of Latin-1.
_WESTERN = r"\xdf-\xf6\xf8-\xff"
#: Characters of words that are kept between calls, unless an encoder says otherwise.
REMEMBERED = 1 << 22


def spread(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers ``start, start + 1, ...``, ``count`` of them for each start, in a row."""
    return np.arange(counts.sum()) + np.repeat(starts - np.cumsum(counts) + counts, counts)


@dataclass(frozen=True)
class Encoded:
    """Ids of all texts in a row, how many each text has, and whether they spell it exactly."""

    ids: np.ndarray
    counts: np.ndarray
    exact: np.ndarray


class _Places(dict):
    """Numbers words in the order in which they are first looked up."""

    def __missing__(self, word: str) -> int:
        place = self[word] = len(self)
        return place


class WordEncoder:
    """Encodes texts cut into ``words``; ``spelled`` holds the bytes of each id.

    ``encode`` gives the ids of some words; ``fold`` is applied to texts first.
    """

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], words: str, spelled: Sequence[bytes] | None = None,
                 fold: Callable[[str], str] | None = None, remembered: int = REMEMBERED):
        self.encode, self.words, self.spelled, self.fold, self.remembered = encode, re.compile(words), spelled, fold, remembered
        self._forget()

    def _forget(self) -> None:
        self.place = _Places()
        self.ids, self.starts, self.counts = np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.exact, self.size = np.zeros(0, bool), 0

    def _spells(self, words: list[str], ids: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Which words their ids spell byte by byte; halves are only looked at if the whole differs."""
        if self.spelled is None or b"".join(map(self.spelled.__getitem__, ids.tolist())) == "".join(words).encode():
            return np.ones(len(words), bool)
        if len(words) == 1:
            return np.zeros(1, bool)
        half = len(words) // 2
        cut = counts[:half].sum()
        return np.concatenate([self._spells(words[:half], ids[:cut], counts[:half]), self._spells(words[half:], ids[cut:], counts[half:])])

    def _learn(self, words: list[str]) -> None:
        found = self.encode(words)
        counts = np.fromiter(map(len, found), np.int64, len(found))
        ids = np.fromiter(chain.from_iterable(found), np.int32, counts.sum())
        self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(counts) - counts])
        self.exact = np.concatenate([self.exact, self._spells(words, ids, counts)])
        self.ids = np.concatenate([self.ids, ids])
        self.counts = np.concatenate([self.counts, counts])
        self.size += sum(map(len, words))

    def __call__(self, texts: list[str]) -> Encoded:
        if self.size > self.remembered:
            self._forget()
        words = [self.words.findall(t) for t in (map(self.fold, texts) if self.fold else texts)]
        last, known = np.cumsum([0, *map(len, words)]), len(self.place)
        at = np.fromiter(map(self.place.__getitem__, chain.from_iterable(words)), np.int64, last[-1])
        if new := len(self.place) - known:
            self._learn(list(islice(reversed(self.place), new))[::-1])
        counts = self.counts[at]
        sums = lambda x: np.diff(np.concatenate([[0], np.cumsum(x)])[last])
        return Encoded(self.ids[spread(self.starts[at], counts)], sums(counts), sums(~self.exact[at]) == 0)


def uncased_encoder(model: str) -> WordEncoder:
    """For a tokenizer file (JSON) whose tokenizer drops white space and case, as it is set up:
    strings of its special tokens become those tokens.

    The tokenizer's model, which is byte-level, gets words of lower-case western letters
    directly, since nothing else would change or split them; all other words go the whole way.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    library = Tokenizer.from_str(model)
    pieces, special = library.model.tokenize, [t.content for t in library.get_added_tokens_decoder().values()]

    symbol = {b: c for c, b in byte_symbols().items()}
    letters = {c: "".join(map(symbol.get, chr(c).encode())) for c in (*range(0xDF, 0xF7), *range(0xF8, 0x100))}
    simple = re.compile(f"[a-z{_WESTERN}]+").fullmatch

    def encode(words: list[str]) -> list[list[int]]:
        plain = list(map(simple, words))
        others = iter(library.encode_batch_fast([w for w, p in zip(words, plain) if not p], add_special_tokens=False))
        return [[t.id for t in pieces(w if w.isascii() else w.translate(letters))] if p else next(others).ids for w, p in zip(words, plain)]

    def fold(text: str) -> str:
        low = text.encode().lower().decode()  # ASCII letters only
        return text if any(s in low for s in special) else low

    return WordEncoder(encode, rf"[a-z{_WESTERN}]++(?![^\x00-@\[-\x7f])|[^ \n]+", fold=fold)


class ByteEncoder:
    """For the file (JSON) of a byte-level tokenizer that splits texts as ``SPLIT`` does.

    Its vocabulary lists merged tokens in the order of the merges, so ids are ranks. Strings
    of special tokens are plain text. Ids always spell the text.
    """

    SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

    def __init__(self, model: str):
        parts = json.loads(model)
        self.spelled = byte_spelling(parts["model"]["vocab"])
        merged = [parts["model"]["vocab"]["".join(m.split(" ") if isinstance(m, str) else m)] for m in parts["model"]["merges"]]
        if merged != sorted(merged):
            raise ValueError("the vocabulary is not in the order of the merges")
        special = {t["id"] for t in parts["added_tokens"]}
        ranks = {b: i for i, b in enumerate(self.spelled) if i not in special}
        self.library = tiktoken.Encoding("byte_level", pat_str=self.SPLIT, mergeable_ranks=ranks, special_tokens={})

    def __call__(self, texts: list[str]) -> Encoded:
        ids = [np.array(self.library.encode_ordinary(t), np.int32) for t in texts]
        counts = np.fromiter(map(len, ids), np.int64, len(ids))
        return Encoded(np.concatenate(ids) if ids else np.zeros(0, np.int32), counts, np.ones(len(ids), bool))


def byte_symbols() -> dict[str, int]:
    """The characters by which byte-level vocabularies write bytes: printable ones as
    themselves and the others, in order, as characters from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = sorted(set(range(256)) - set(plain))
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


def byte_spelling(vocabulary: dict[str, int]) -> list[bytes]:
    """The bytes that each id of a byte-level vocabulary stands for."""
    byte = byte_symbols()
    return [bytes(map(byte.__getitem__, token)) for token in sorted(vocabulary, key=vocabulary.get)]


def piece_encoder(model: bytes) -> WordEncoder:
    """For a sentencepiece model with byte fallback, which puts a space before each text.
    The texts given here start with that space."""
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    encode = lambda words: library.encode([w[1:] for w in words], num_threads=1)
    return WordEncoder(encode, r" *[^ ]+(?: +\Z)?| +", piece_spelling(library), remembered=REMEMBERED // 4)


def piece_spelling(library: sentencepiece.SentencePieceProcessor) -> list[bytes]:
    """The bytes that each id of a sentencepiece model stands for."""
    pieces = enumerate(map(library.id_to_piece, range(len(library))))
    return [bytes([int(p[3:5], 16)]) if library.is_byte(i) else p.replace("▁", " ").encode() for i, p in pieces]
