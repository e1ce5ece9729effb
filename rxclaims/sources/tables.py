"""Parquet tables of a data folder and catalog tables."""

from pyspark.sql import DataFrame, SparkSession

from rxclaims import schemas as S


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table `name` in `data_dir` (file `<data_dir>/<name>.parquet`)."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw claim lines; columns are selected by name so extra feed columns never shift fields."""
    df = read_table(spark, data_dir, "pharmacy_claims")
    return df.select(*[f.name for f in S.RAW_CLAIMS_SCHEMA.fields if f.name in df.columns])


def read_stored_dispenses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "dispense_records")


def read_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "member_crosswalk")


def scan_catalog_table(spark: SparkSession, database: str, table: str) -> DataFrame:
    """Every row and column of a catalog table, unchanged."""
    return spark.table(f"`{database}`.`{table}`")
