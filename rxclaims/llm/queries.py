"""The text operators over the tables of a data folder, with production settings.

Each query takes (spark, data_dir), where data_dir holds the tables as
<name>.parquet, works on whole tables and whole texts, and returns a DataFrame.
Tokenizer files lie in the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxclaims.llm import language_id, license_scan, ngram_join, packing, quality_rules, token_counts, token_files, toxicity, tree_bpe, vector_duplicates
from rxclaims.llm.tables import read


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(folds: int) -> F.Column:
    """A document's fold, from a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents for toxicity; fold 0 of 5 is held out from learning."""
    documents, labels = read(spark, data_dir, "documents"), read(spark, data_dir, "labels")
    scores = toxicity.score(documents, toxicity.fit(documents, labels.where(fold(5) != 0)))
    return scores.select("doc_id", (fold(5) == 0).alias("held_out"), "score", "predicted", "passages")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge all documents by the quality rules."""
    return quality_rules.judge(read(spark, data_dir, "documents"))


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of all documents; fold 2 of 4 is held out from learning."""
    documents = read(spark, data_dir, "documents")
    model = language_id.fit(documents.where(fold(4) != 2), tokenizer_file("piece_bpe_32k.model"))
    return language_id.predict(documents, model).select("doc_id", (fold(4) == 2).alias("held_out"), "lang_pred", "score")


def token_id_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token-id files; report each document's place and checksum from the files."""
    return token_files.token_files(spark, read(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), end_id=2)


def bpe_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document by BPE ranks and decode it again."""
    return tree_bpe.round_trips(read(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))


def text_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens of all documents, and mark those that exceed 512."""
    return token_counts.token_counts(read(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences of 2048 tokens."""
    return packing.pack(read(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), end_id=1)


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link all embeddings of a cosine of 0.95 or more."""
    vectors = read(spark, data_dir, "embeddings").withColumnRenamed("embedding", "vector")
    return vector_duplicates.near_duplicates(vectors, threshold=0.95)


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link all documents whose five-word n-gram sets have a Jaccard index of 0.8 or more."""
    return ngram_join.similar_documents(read(spark, data_dir, "documents"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find common licence notices in all documents."""
    return license_scan.find_notices(read(spark, data_dir, "documents"), license_scan.common_notices(spark))
