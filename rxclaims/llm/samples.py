"""Bounded samples of labelled rows, for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Hashes are counted by their first bits.
RANGE_BITS = 10


def candidates(known: DataFrame, per_label: int) -> DataFrame:
    """The rows (key, label) in those ranges of hashes that hold a label's first per_label rows."""
    known = known.withColumn("range", F.shiftright(F.xxhash64("key"), 64 - RANGE_BITS))
    sizes = known.groupBy("label", "range").agg(F.count("*").alias("size"))
    before = F.sum("size").over(Window.partitionBy("label").orderBy("range")) - F.col("size")
    first = sizes.withColumn("before", before).where(F.col("before") < per_label).select("label", "range")
    return known.join(F.broadcast(first), ["label", "range"]).select("key", "label")


def with_labels(texts: DataFrame, labels: DataFrame, key: str, label: str, per_label: int) -> DataFrame:
    """Texts with their label, at most per_label for each value of the label.

    Rows are chosen by a hash of their key, so every run takes the same ones.
    The one task that ranks a label's rows reads per_label of them and at most
    the rest of one range of hashes. The chosen keys, of which there are at
    most per_label times the labels, go to every task.
    """
    order = Window.partitionBy("label").orderBy(F.xxhash64("key"), "key")
    known = labels.where(F.col(key).isNotNull() & F.col(label).isNotNull()).select(F.col(key).alias("key"), F.col(label).alias("label"))
    ranked = candidates(known, per_label).withColumn("place", F.row_number().over(order))
    chosen = ranked.where(F.col("place") <= per_label).select(F.col("key").alias(key), F.col("label").alias(label))
    return texts.where(F.col("text").isNotNull()).select(key, "text").join(F.broadcast(chosen), key)
