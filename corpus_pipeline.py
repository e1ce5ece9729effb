"""From raw documents to packed training sequences, in stages.

Each stage takes the documents that the one before it kept, and is written to
a table before the next one starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxclaims.llm import language_id, ngram_join, packing, toxicity
from rxclaims.llm.queries import tokenizer_file
from rxclaims.llm.tables import read, stored


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that aren't predicted to be toxic, as learned from the labels."""
    return toxicity.keep_clean(docs, toxicity.fit(docs, read(spark, sf_dir, "labels")))


def with_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in which a language is found, as learned from their own language column."""
    return language_id.keep_identified(docs, language_id.fit(docs, tokenizer_file("piece_bpe_32k.model")))


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row, one of the smallest doc_id, of each group of near duplicates.

    Rows are told apart by a number of their own, as a doc_id may be missing or
    repeated. The numbers are written once, so every later read has the same.
    """
    rows = stored(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("document")), "numbered-documents")
    similar = ngram_join.similar_documents(rows.select(F.col("row").alias("doc_id"), "document.text")).where("n_links > 0")
    linked = stored(similar.select(F.col("doc_id").alias("row"), "component_id").join(rows.select("row", "document.doc_id"), "row"), "linked-rows")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "row"))
    stays = linked.groupBy("component_id").agg(first.alias("first")).select("first.row")
    dropped = linked.select("row").join(stays, "row", "left_anti")
    return rows.join(dropped, "row", "left_anti").select("document.*")


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all documents in training sequences."""
    return packing.pack(docs, tokenizer_file("byte_bpe_50k.json"), end_id=1)


STAGES = [
    ("toxicity", without_toxic),
    ("language", with_language),
    ("near_duplicates", without_copies),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"stage-{name}")
    return docs
