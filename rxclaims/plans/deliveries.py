"""Audits of the CSV delivery feed, over its line table."""

from pyspark.sql import DataFrame, SparkSession

from rxclaims.sources import csv_lines
from rxclaims.sources.tables import read_table


def csv_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return csv_lines.csv_file_audit(read_table(spark, data_dir, "claim_file_lines"))
