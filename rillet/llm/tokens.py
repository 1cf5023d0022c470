"""Count the tokens that a unigram tokenizer makes of a text, without making them.

An Aho-Corasick automaton finds all vocabulary pieces in a word; going through them by
end position, only the best score and the number of pieces so far are carried. Ties go
to the piece that starts first, as in the tokenizer. No piece reaches from a word into
the space after it, so words are counted on their own and frequent ones only once.
Scores add up in double precision from each word on: rounding that a tokenizer in single
precision picks up over a long text has no part in the counts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from math import inf

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from rillet.llm.words import text_slices

_SPACE = "▁"
_WORD = re.compile(f"{_SPACE}*[^{_SPACE}]+|{_SPACE}+")
_REMEMBERED = 1 << 18
#: Longer words are counted anew each time, so that texts without spaces are not kept.
_LONGEST_REMEMBERED = 64


@dataclass(frozen=True)
class Vocabulary:
    """Pieces with their scores; unknown characters count one token per byte."""

    pieces: dict[str, float]

    @classmethod
    def read(cls, path: str, lowest: float = -1e8) -> Vocabulary:
        """From a sentencepiece model file with byte fallback. Its pieces and scores
        are used as a unigram vocabulary, whatever kind of model it is. Pieces below
        ``lowest`` are placeholders that the tokenizer never makes; they are left out."""
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = [i for i in range(len(model)) if model.get_score(i) > lowest
               and not (model.is_unknown(i) or model.is_control(i) or model.is_byte(i))]
        out = cls({model.id_to_piece(i): model.get_score(i) for i in ids})
        if any(_SPACE in p.lstrip(_SPACE) for p in out.pieces):
            raise ValueError("pieces that reach over a space are not supported")
        return out


class WordCounts(dict):
    """Token counts of words, filled as they are asked for."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.automaton = ahocorasick.Automaton()
        for piece, score in vocabulary.pieces.items():
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.alone = {p for p in vocabulary.pieces if len(p) == 1}
        self.unknown = min(vocabulary.pieces.values(), default=0.0) - 10

    def __missing__(self, word: str) -> int:
        if len(self) >= _REMEMBERED:
            self.clear()
        best, count = [0.0] + [-inf] * len(word), [0] * (len(word) + 1)
        if self.alone.issuperset(word):
            for end, (length, score) in self.automaton.iter(word):  # longest first at each end
                start = end + 1 - length
                if best[start] + score > best[end + 1]:
                    best[end + 1], count[end + 1] = best[start] + score, count[start] + 1
        else:
            self._with_unknown(word, best, count)
        if len(word) <= _LONGEST_REMEMBERED:
            self[word] = count[-1]
        return count[-1]

    def _with_unknown(self, word: str, best: list[float], count: list[int]) -> None:
        """The same where some characters are no pieces by themselves."""
        pieces: dict[int, list[tuple[int, float, int]]] = {}
        for end, (length, score) in self.automaton.iter(word):
            pieces.setdefault(end, []).append((length, score, 1))
        for end, char in enumerate(word):
            unknown = [] if char in self.alone else [(1, self.unknown, len(char.encode()))]
            for length, score, n in [*pieces.get(end, ()), *unknown]:
                start = end + 1 - length
                if best[start] + score > best[end + 1]:
                    best[end + 1], count[end + 1] = best[start] + score, count[start] + n

    def tokens(self, text: str | None) -> int:
        if not text:
            return 0
        return sum(map(self.__getitem__, _WORD.findall(_SPACE + text.replace(" ", _SPACE))))


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """doc_id and n_tokens of each document row (doc_id, text); null and empty texts have 0."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary.pieces)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = WordCounts(Vocabulary(shared.value))
        for batch in text_slices(batches, "text"):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(
                map(counts.tokens, batch.column("text").to_pylist()), pa.int64())], ["doc_id", "n_tokens"])

    schema = T.StructType([docs.schema["doc_id"], T.StructField("n_tokens", T.LongType())])
    return docs.select("doc_id", "text").mapInArrow(run, schema)
