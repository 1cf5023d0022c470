"""Clean a corpus and mix its sources, stage by stage.

Each stage takes the session, the documents its predecessor kept and the folder of
the tables, and returns documents again. ``run`` writes every stage's result as Parquet
under the shared checkpoint folder and hands it to the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm import decontaminate, duplicates, language, lines, mixing
from rillet.llm.graph import stored, without_texts

#: Below this mean probability no language fits a text; it is noise or a mixture.
LEAST_SCORE = 0.3


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without letters or in no language that the corpus is labelled with."""
    model = language.train(docs.where(~language.held_out()))
    found = language.predict(docs, model, {"__text": F.xxhash64("text")})
    rejected = found.where(F.col("score") < LEAST_SCORE).select("doc_id", "__text").distinct()
    return without_texts(docs, stored(rejected, "rejected"))


def unrepeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut later copies of line runs; drop documents of which nothing is left."""
    left = lines.without_repeated_lines(docs)
    n_cut = left.columns[-1]
    left = left.where((F.col(n_cut) == 0) | (F.trim("text") != "")).drop(n_cut)
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else left


def one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return duplicates.without_near_duplicates(docs)


def without_test_items(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that consist of benchmark passages to 5% or more."""
    return decontaminate.remove_contaminated(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def to_target_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take each document as often as its source's target asks for."""
    return mixing.mixed(docs)


STAGES = [
    ("known_language", known_language),
    ("unrepeated_lines", unrepeated_lines),
    ("one_of_each", one_of_each),
    ("without_test_items", without_test_items),
    ("to_target_weights", to_target_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, applied to the documents of a folder of tables."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
