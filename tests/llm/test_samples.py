"""Samples of labelled rows on small invented tables."""

from pyspark.sql import functions as F

from rxclaims.llm.samples import candidates, with_labels


def test_a_sample_holds_the_first_hashes_of_each_label(spark):
    docs = spark.range(5000).select(F.col("id").alias("doc_id"), F.lit("t").alias("text"), F.when(F.col("id") % 50 == 0, "b").otherwise("a").alias("lang"))
    hashed = docs.select("lang", "doc_id", F.xxhash64("doc_id").alias("hash")).collect()
    expected = {x.doc_id for lang, n in (("a", 300), ("b", 300)) for x in sorted((x for x in hashed if x.lang == lang), key=lambda x: x.hash)[:n]}
    found = with_labels(docs, docs, "doc_id", "lang", 300).collect()
    assert len(found) == len(expected) == 400 and {x.doc_id for x in found} == expected


def test_few_more_rows_than_the_sample_are_ranked(spark):
    known = spark.range(20_000).select(F.col("id").alias("key"), F.lit("a").alias("label"))
    assert 1500 <= candidates(known, 1500).count() < 1600
