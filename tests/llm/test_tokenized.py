"""Token archives, aligned tokens and Merkle proofs against plain versions, on rows made up
here: nulls, empty and long texts, repeated rows and clashing columns."""

from __future__ import annotations

import hashlib
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rillet.llm import alignment, archive, manifest
from rillet.llm.encoders import ByteEncoder, WordEncoder, piece_encoder, uncased_encoder
from rillet.llm.queries import document_proofs

ODD = [" ", "  ", "\n", "\t", "a", "The", "ing", "'s", "12", "!", "...", "é", "́", "ΑΣ", "▁", "<s>", "</s>", "<|endoftext|>",
       "<0x0A>", "漢字", "　", "\xa0", "\x00", "\x1c", "\x85", "\U0001f600", "Wörd,", "IT'S", "<|startoftext|>", "<|EndOfText|>", "abc.", "größe", "ñÿ", "É", "ªº÷", "İ", "\r\n", "-", "_", " ", "﻿", "x y", " of the"]


def odd_texts(n, seed=1, most=12):
    rng = random.Random(seed)
    return ["".join(rng.choices(ODD, k=rng.randint(1, most))) for _ in range(n)]


@pytest.fixture(scope="module")
def tokenizers():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def pair(tokenizers):
    return alignment.Pair.read(os.path.join(tokenizers, "byte_bpe_50k.json"), os.path.join(tokenizers, "piece_bpe_32k.model"))


@pytest.fixture(scope="module")
def uncased(tokenizers):
    with open(os.path.join(tokenizers, "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


@pytest.fixture(scope="module")
def docs(spark):
    texts = [None, "", " ", *odd_texts(40, 3), "Same text.", "Same text.", " ".join(odd_texts(300, 4)), "long " * 3000]
    rows = [(7 * i % 53 - 5, t, f"s{i % 3}" if i % 4 else None, "en", 1, "x") for i, t in enumerate(texts)]
    schema = "doc_id long, text string, source string, lang string, n_chars long, row string"
    return spark.createDataFrame(rows, schema).repartition(5)


def test_words_have_the_ids_of_whole_texts(pair, uncased):
    a, b, w = Tokenizer.from_str(pair.a), sentencepiece.SentencePieceProcessor(model_proto=pair.b), Tokenizer.from_str(uncased)
    a.encode_special_tokens = True
    texts = odd_texts(4000)
    split = lambda e: [x.tolist() for x in np.split(e.ids, np.cumsum(e.counts)[:-1])]
    assert split(uncased_encoder(uncased)(texts)) == [w.encode(t, add_special_tokens=False).ids for t in texts]
    spaced = [" " + t for t in texts]
    assert split(ByteEncoder(pair.a)(spaced)) == [a.encode(t, add_special_tokens=False).ids for t in spaced]
    found = piece_encoder(pair.b)(spaced)
    spelled = piece_encoder(pair.b).spelled
    for t, ids, exact in zip(texts, split(found), found.exact):
        want = b.encode(t)
        assert exact == (b"".join(spelled[i] for i in want) == f" {t}".encode())
        assert not exact or ids == want


def test_new_words_are_encoded_once_as_they_come():
    asked = []
    words = WordEncoder(lambda found: asked.append(found) or [[len(w)] for w in found], "[a-z]+")
    first = [f"{chr(97 + i % 26)}{'x' * i}" for i in range(40)]
    assert words([" ".join(first), "", first[3]]).counts.tolist() == [40, 0, 1]
    assert words([f"{first[9]} new {first[0]} new"]).ids.tolist() == [10, 3, 1, 3]
    assert asked == [first, ["new"]]


def test_archives_give_all_documents_back(spark, docs, uncased, scratch):
    folder = f"{scratch}/archive"
    archive.write_archive(docs, folder, uncased, end=2)
    index = archive.read_index(spark, folder)
    got = archive.read_archive(index, folder).orderBy("start").collect()
    library, start = Tokenizer.from_str(uncased), 0
    rows = sorted(docs.collect(), key=lambda r: (r.doc_id, r.text or ""))
    assert [r.doc_id for r in got] == [r.doc_id for r in rows]
    for r, row in zip(got, rows):
        ids = [*library.encode(row.text or "", add_special_tokens=False).ids, 2]
        assert (r.start, r.n_tokens, np.frombuffer(r.ids, "<u4").tolist()) == (start, len(ids), ids)
        start += len(ids)
    one = archive.read_archive(index.where("doc_id = 2"), folder).collect()
    assert [r.doc_id for r in one] == [2]
    archive.write_archive(docs.where("false"), f"{scratch}/none", uncased, end=2)
    assert archive.read_archive(archive.read_index(spark, f"{scratch}/none"), f"{scratch}/none").count() == 0


def brute_alignment(texts, pair):
    """What each text's tokens and links are, one token after the other."""
    a, b = Tokenizer.from_str(pair.a), sentencepiece.SentencePieceProcessor(model_proto=pair.b)
    a.encode_special_tokens = True
    a_bytes, b_bytes = ByteEncoder(pair.a).spelled, piece_encoder(pair.b).spelled
    found = []
    for t in texts:
        x, y = a.encode(f" {t or ''}", add_special_tokens=False).ids, b.encode(t or "")
        if not t or any(b"".join(s[i] for i in ids) != f" {t}".encode() for ids, s in ((x, a_bytes), (y, b_bytes))):
            found.append(([], [], "", []))
            continue
        ends = lambda ids, s: np.cumsum([len(s[i]) for i in ids]).tolist()
        p, q = ends(x, a_bytes), ends(y, b_bytes)
        links = [(x[i], y[j]) for i in range(len(x)) for j in range(len(y))
                 if max(([0] + p)[i], ([0] + q)[j]) < min(p[i], q[j])] if len(x) < 3000 else None
        groups, i, j = [], 0, 0
        for end in sorted(set(p) & set(q)):
            m, n = p.index(end) + 1, q.index(end) + 1
            groups.append(",".join(map(str, x[i:m])) + "|" + ",".join(map(str, y[j:n])))
            i, j = m, n
        found.append((x, y, ";".join(groups), links))
    return found


@pytest.mark.parametrize("size,frequent", [(1 << 16, 1 << 20), (40, 20), (7, 0)])
def test_alignment_is_that_of_all_token_pairs(spark, docs, pair, size, frequent):
    frame = docs.where("length(text) < 9000 or text is null")
    rows = frame.collect()
    want = {r.doc_id: w for r, w in zip(rows, brute_alignment([r.text for r in rows], pair))}
    counts = Counter(x for w in want.values() for x in w[3])
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    got = alignment.weigh(frame, pair, size, frequent).collect()
    assert len(got) == len(rows)
    for r in got:
        a, b, text, links = want[r.doc_id]
        digest = hashlib.sha256(text.encode()).hexdigest() if text else ""
        assert (r.n_a, r.n_b, r.n_groups, r.n_links) == (len(a), len(b), text.count("|"), len(links))
        assert (r.n_best, r.count_sum, r.groups_sha256) == (sum(counts[x] == most[x[1]] for x in links), sum(counts[x] for x in links), digest)


def test_aligned_groups_are_arrays_of_ids(spark, pair):
    got = alignment.align(spark.createDataFrame([(1, "Übergrößen, 12!"), (2, None)], "doc_id long, text string"), pair).orderBy("doc_id").collect()
    (x, y, text, _), none = brute_alignment(["Übergrößen, 12!"], pair)[0], got[1]
    assert (got[0].a, got[0].b) == (x, y) and len(got[0].a_size) == text.count("|") and sum(got[0].b_size) == len(y)
    assert none.a == none.b == none.a_size == none.b_size == []


def test_fragments_compose_in_any_order(pair):
    aligner = alignment._Aligner(pair)
    text = " " + " ".join(odd_texts(60, 9)).replace("▁", "").replace("\x00", "")
    whole = next(aligner.fragments([text]))
    cuts = list(alignment.ranges(text, 5))
    parts = list(aligner.fragments([c[0] for c in cuts], [c[1:] for c in cuts]))
    assert len(parts) > 20 and any(p.a_size[-1] or p.b_size[-1] for p in parts)
    forward, backward = parts[0], parts[-1]
    for p in parts[1:]:
        forward += p
    for p in parts[-2::-1]:
        backward = p + backward
    for c in ("a", "b", "a_size", "b_size"):
        assert getattr(forward, c).tolist() == getattr(backward, c).tolist() == getattr(whole, c).tolist()


def test_long_words_and_empty_tables(spark, pair):
    text = "x" * 5000 + " and " + "yz " * 50
    assert [c[0][c[1]:c[2]] for c in alignment.ranges(text, 300)][0] == "x" * 5000
    assert "".join(c[0].encode()[c[1]:c[2]].decode() for c in alignment.ranges(text, 300)) == text
    none = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.weigh(none, pair).count() == alignment.align(none, pair).count() == 0


def test_addresses_fill_a_block_without_gaps():
    for levels in range(1, 8):
        at = [manifest.address(levels, d, np.arange(3 ** d)) for d in range(levels)]
        assert sorted(np.concatenate(at).tolist()) == list(range(manifest.nodes_in(levels)))
    # A tree of four levels: the upper two levels, then nine trees of two levels.
    assert manifest.address(4, 2, np.arange(9)).tolist() == list(range(4, 40, 4))


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def brute_tree(leaves):
    """The root over ``leaves``, and each one's siblings as (left, right) on every level."""
    paths, row, at = [[] for _ in leaves], list(leaves), list(range(len(leaves)))
    while len(row) > 1:
        for path, i in zip(paths, at):
            path.append(("".join(row[i - i % 3:i]), "".join(row[i + 1:i - i % 3 + 3])))
        row, at = [digest(*row[i:i + 3]) for i in range(0, len(row), 3)], [i // 3 for i in at]
    return row[0], paths


@pytest.mark.parametrize("height", [1, 2, 6])
def test_proofs_are_those_of_the_whole_tree(spark, docs, height):
    frame = docs.union(docs.where("source = 's1'").withColumn("doc_id", F.col("doc_id") + 1000)).union(docs.where("doc_id = 2").withColumn("source", F.lit("é")))
    others = [F.col(c) for c in ("doc_id", "source", "text")]
    text = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    sources = {}
    for r in frame.collect():
        sources.setdefault(r.source, []).append((r.doc_id, digest(text(r.doc_id), text(r.source), text(r.text))))
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: brute_tree([leaf for _, leaf in sorted(sources[s])]) for s in names}
    root, above = brute_tree([trees[s][0] for s in names])
    want = {(s, i, leaf): (trees[s][0], root, path + above[names.index(s)])
            for s in names for (i, leaf), path in zip(sorted(sources[s]), trees[s][1])}
    found = manifest.dataset_proofs(frame, manifest.leaf(*others), {"row": F.col("row")}, height)
    got = found.withColumn("folded", manifest.fold(F.col("leaf"), F.col("path"))).collect()
    assert len(got) == frame.count()
    for r in got:
        assert (r.subroot, r.root, [tuple(p) for p in r.path]) == want[r.source, r.doc_id, r.leaf] and r.folded == root and r.row == "x"


def test_altered_copies_are_found(spark, docs):
    got = {r.doc_id: r.verified for r in document_proofs(docs, F.replace("text", F.lit("\n"), F.lit(""))).collect()}
    assert got == {r.doc_id: "\n" not in (r.text or "") for r in docs.collect()}
    assert document_proofs(docs.where("false"), F.col("text")).count() == 0


def test_checksums_are_those_of_the_ids(spark, docs, uncased, scratch):
    archive.write_archive(docs.select("doc_id", "text"), f"{scratch}/a", uncased, end=2)
    rows = archive.read_archive(archive.read_index(spark, f"{scratch}/a"), f"{scratch}/a").select("ids", F.crc32("ids").alias("c")).collect()
    assert all(r.c == zlib.crc32(bytes(r.ids)) for r in rows)
