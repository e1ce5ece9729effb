"""Documents tables and intermediate tables of the text operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rxclaims.session import new_run_dir


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table <data_dir>/<name>.parquet."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def stored(rows: DataFrame, name: str) -> DataFrame:
    """The rows written once to a fresh table on shared storage and read back.

    What follows reads the table: it isn't worked out again, also not when an
    executor is lost.
    """
    spark = rows.sparkSession
    path = new_run_dir(spark, name)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
