"""The operators applied to the recorded tables.

Each function takes the session and the folder of the tables, works on every row of
its table and returns one row per document, vector or conversation.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm import (
    alignment, archive, chat, decontaminate, duplicates, language, licenses, lines, manifest, mixing, personal, tokens, vectors)
from rillet.session import job_folder


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats 13 words or more of test items, and of which.

    A document is contaminated from 5% of its words on.
    """
    found = decontaminate.find_overlaps(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", decontaminate.hit_words().alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
        decontaminate.contaminated().alias("contaminated"))


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """E-mail and IP addresses, card and phone numbers of each document."""
    docs = _table(spark, tables_dir, "documents")
    found = personal.find_personal(docs, personal.train(docs))
    text = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    sure = F.filter("spans", lambda s: s["certain"])
    return found.select(
        "doc_id", *[F.size(F.filter(sure, lambda s: s["kind"] == F.lit(k))).cast("long").alias(f"n_{k}") for k in personal.KINDS],
        F.sha2(text(sure), 256).alias("base_sha256"), text(F.col("spans")).alias("spans"))


def document_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document, learned from four fifths of them."""
    docs = _table(spark, tables_dir, "documents")
    return language.predict(docs, language.train(docs.where(~language.held_out())), {"held_out": language.held_out()})


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.9 or more."""
    return vectors.near_vectors(_table(spark, tables_dir, "embeddings"), 0.9)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 85% of their three-word shingles."""
    return duplicates.near_duplicates(_table(spark, tables_dir, "documents"), words=3, similarity=0.85)


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of tokens of each document, with the vocabulary in the folder that
    the environment variable TOKENIZER_DIR names."""
    vocabulary = tokens.Vocabulary.read(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return tokens.count_tokens(_table(spark, tables_dir, "documents"), vocabulary)


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences that each document names."""
    return licenses.find_licenses(_table(spark, tables_dir, "documents"))


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without later copies of line runs of 50 words or more."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return lines.without_repeated_lines(docs)


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of one and a half times the corpus takes."""
    sizes = mixing.sized(_table(spark, tables_dir, "documents"))
    out = mixing.with_copies(sizes, mixing.source_plan(sizes))
    return out.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).cast("long").alias("taken"))


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Digests of conversations (conv_id, turn, role, text) after formatting."""
    parts = turns.select("conv_id", "turn", "role", chat.text_part(F.col("text")).alias("parts"))
    return chat.digests(chat.format_conversations(parts))


def token_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place, number and checksum of each document's token ids, read back from an archive.

    Uses the tokenizer ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names; id 2 ends
    each document.
    """
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        model = f.read()
    folder = job_folder(spark, "token_archive")
    archive.write_archive(_table(spark, tables_dir, "documents"), folder, model, end=2)
    found = archive.read_archive(archive.read_index(spark, folder), folder)
    return found.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two tokenizers in the folder that TOKENIZER_DIR names overlap in each document."""
    folder = os.environ["TOKENIZER_DIR"]
    pair = alignment.Pair.read(os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
    return alignment.weigh(_table(spark, tables_dir, "documents"), pair)


def document_proofs(docs: DataFrame, delivered: Column) -> DataFrame:
    """Check a delivered copy of the documents (doc_id, source, lang, n_chars, text) against
    the tree of the originals; ``delivered`` is the text in the copy."""
    others = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    found = manifest.dataset_proofs(docs, manifest.leaf(*others, F.col("text")), {"copy": manifest.leaf(*others, delivered)})
    siblings = F.array_join(F.transform("path", lambda s: F.concat(s["left"], s["right"])), "")
    return found.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
                        manifest.fold(F.col("copy"), F.col("path")).alias("folded_root")).withColumn(
        "verified", F.col("folded_root") == F.col("root"))
