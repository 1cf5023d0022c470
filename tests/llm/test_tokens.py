"""Token counts against the tokenizer library run on the same unigram vocabulary."""

from __future__ import annotations

import os

import pytest

from rillet.llm.tokens import Vocabulary, WordCounts, count_tokens


@pytest.fixture(scope="module")
def path():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_counts_equal_the_library(spark, path):
    import sentencepiece
    from sentencepiece import sentencepiece_model_pb2 as pb
    with open(path, "rb") as f:
        model = pb.ModelProto.FromString(f.read())
    model.trainer_spec.model_type = 1  # unigram
    pieces = [p for p in model.pieces if p.score > -1e8]
    del model.pieces[:]
    model.pieces.extend(pieces)
    library = sentencepiece.SentencePieceProcessor(model_proto=model.SerializeToString())
    texts = ["", " ", "a  b", "Hello, world!\nnext\tline", "日本語 ☃ é", "▁ x", "unbelievable " * 50]
    counts = WordCounts(Vocabulary.read(path))
    assert [counts.tokens(t) for t in texts] == [len(library.encode(t)) for t in texts]
    assert max(map(len, counts)) <= 64 < counts.tokens("abc" * 90)
    rows = count_tokens(spark.createDataFrame([(1, None), (2, texts[3])], "doc_id long, text string"), Vocabulary.read(path)).collect()
    assert {r.doc_id: r.n_tokens for r in rows} == {1: 0, 2: len(library.encode(texts[3]))}
