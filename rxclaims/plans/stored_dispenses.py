"""Jobs over the stored dispense table (lower-case names, text dates).

Every job first maps the table to the typed dispense schema.
"""

from pyspark.sql import DataFrame, SparkSession

from rxclaims.operators import era, nesting, ordering
from rxclaims.operators.mapping import apply_mapping
from rxclaims.schemas import DISPENSE_SCHEMA
from rxclaims.session import new_run_dir
from rxclaims.sinks import documents, parquet
from rxclaims.sources.tables import read_stored_dispenses
from rxclaims.plans.claims_job import era_schema


def typed_dispenses(spark: SparkSession, data_dir: str) -> DataFrame:
    return apply_mapping(read_stored_dispenses(spark, data_dir))


def apply_mapping_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return typed_dispenses(spark, data_dir)


def latest_by_fill_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return era.latest_by_fill_date(typed_dispenses(spark, data_dir))


def first_last_fill_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return era.first_last_fill_date(typed_dispenses(spark, data_dir))


def total_days_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    return era.total_days_supply(typed_dispenses(spark, data_dir))


def order_fills_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return ordering.order_fills_by_date(typed_dispenses(spark, data_dir))


def order_patient_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return ordering.order_patient_records(typed_dispenses(spark, data_dir))


def nest_by_patient(spark: SparkSession, data_dir: str) -> DataFrame:
    return nesting.nest_by_patient(typed_dispenses(spark, data_dir))


def encode_patient_json(spark: SparkSession, data_dir: str) -> DataFrame:
    return nesting.encode_patient_json(typed_dispenses(spark, data_dir))


def medication_era_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eras from the stored dispense table, written partitioned by patient and read back."""
    out = new_run_dir(spark, "medication-era")
    parquet.write_by_patient(era.medication_era(typed_dispenses(spark, data_dir)), out)
    return parquet.read_by_patient(spark, out, era_schema())


def sink_partitioned_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    out = new_run_dir(spark, "dispense-by-patient")
    parquet.write_by_patient(typed_dispenses(spark, data_dir), out)
    return parquet.read_by_patient(spark, out, DISPENSE_SCHEMA)


def sink_bucketed_parquet(spark: SparkSession, data_dir: str, n: int = parquet.DEFAULT_BUCKETS) -> DataFrame:
    out = new_run_dir(spark, "dispense-by-bucket")
    parquet.write_bucketed(typed_dispenses(spark, data_dir), out, n)
    return parquet.read_bucketed(spark, out, DISPENSE_SCHEMA)


def sink_patient_json(spark: SparkSession, data_dir: str) -> DataFrame:
    out = new_run_dir(spark, "dispense-json")
    records = nesting.dispense_json_record(typed_dispenses(spark, data_dir))
    documents.write_patient_json(records, out, "MedicationDispense.json", nesting.DISPENSE_ORDER)
    return documents.read_patient_files(spark, out, "MedicationDispense.json")
