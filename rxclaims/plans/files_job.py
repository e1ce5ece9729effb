"""The file-based claims job: CSV deliveries in, per-patient JSON documents out.

Stage 1 reads CSV deliveries by header name and writes one dispense document
per patient (<out>/<patientId>/MedicationDispense.json). Stage 2 walks a
folder tree for files named exactly MedicationDispense.json and writes one era
document per patient beside its dispense file. The command-line job chains
them, running stage 2 only after stage 1 finished, on that run's documents.
"""

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxclaims.functions import DEFAULT_SALT
from rxclaims.operators import claims
from rxclaims.operators.dispense import medication_dispense
from rxclaims.operators.era import medication_era
from rxclaims.operators.nesting import DISPENSE_ORDER, ERA_ORDER, dispense_json_record, era_json_record
from rxclaims.session import new_run_dir
from rxclaims.sinks.documents import check_safe_ids, read_patient_files, write_json_arrays, write_patient_json
from rxclaims.sources.csv_lines import claims_from_csv
from rxclaims.sources.documents import scan_patient_tree

DISPENSE_FILE = "MedicationDispense.json"
ERA_FILE = "MedicationEra.json"


def _dispense_table(spark: SparkSession, csv_root: str, work_dir: str, salt: str) -> DataFrame:
    """This run's dispenses, written once as Parquet so both stages read the same rows."""
    dispenses = medication_dispense(claims.accepted_claims(claims_from_csv(spark, csv_root)), salt)
    dispenses.write.mode("overwrite").parquet(f"{work_dir}/dispense")
    return spark.read.parquet(f"{work_dir}/dispense")


def _this_run(files: DataFrame, dispenses: DataFrame) -> DataFrame:
    """Written files of the patients of this run (an output folder may hold older ones)."""
    pid = F.regexp_extract("path", r"^([^/]+)/", 1)
    patients = dispenses.select(F.col("patientId").alias("_pid")).distinct()
    return files.join(patients, pid == F.col("_pid"), "left_semi").select(pid.alias("patientId"), "path", "body")


def csv_dispense_documents(
    spark: SparkSession, csv_root: str, out_dir: str, work_dir: str | None = None, salt: str = DEFAULT_SALT
) -> DataFrame:
    """Stage 1 as files; returns (patientId, path relative to out_dir, body) read back."""
    work_dir = work_dir or new_run_dir(spark, "csv-dispense")
    dispenses = _dispense_table(spark, csv_root, work_dir, salt)
    write_patient_json(dispense_json_record(dispenses), out_dir, DISPENSE_FILE, DISPENSE_ORDER)
    return _this_run(read_patient_files(spark, out_dir, DISPENSE_FILE), dispenses)


def patient_tree_eras(spark: SparkSession, tree_root: str) -> DataFrame:
    """Stage 2 as files; returns (patientId, path relative to tree_root, body) of era files."""
    records = scan_patient_tree(spark, tree_root, DISPENSE_FILE)
    folders = records.groupBy("patientId").agg(
        F.min(F.regexp_replace("path", r"/[^/]*$", "")).alias("folder")
    )
    eras = era_json_record(medication_era(records.drop("path", "idx")))
    docs = eras.join(folders, "patientId").withColumn("path", F.concat("folder", F.lit("/" + ERA_FILE)))
    check_safe_ids(docs)
    write_json_arrays(docs, tree_root, ERA_ORDER)
    written = read_patient_files(spark, tree_root, ERA_FILE)
    targets = docs.select("patientId", "path").distinct()
    return written.join(targets, "path").select("patientId", "path", "body")


def claims_csv_to_patient_files(
    spark: SparkSession, csv_root: str, out_dir: str, work_dir: str | None = None, salt: str = DEFAULT_SALT
) -> DataFrame:
    """The command-line job: dispense documents, then era documents of the same run.

    Returned paths start with the output folder's own name (e.g. etl/<id>/...).
    An unreadable input raises in stage 1, before any era file is written.
    """
    work_dir = work_dir or new_run_dir(spark, "csv-documents")
    dispenses = _dispense_table(spark, csv_root, work_dir, salt)
    write_patient_json(dispense_json_record(dispenses), out_dir, DISPENSE_FILE, DISPENSE_ORDER)
    eras = medication_era(dispenses)
    write_patient_json(era_json_record(eras), out_dir, ERA_FILE, ERA_ORDER)
    name = posixpath.basename(out_dir.rstrip("/"))
    files = _this_run(read_patient_files(spark, out_dir, DISPENSE_FILE), dispenses).unionByName(
        _this_run(read_patient_files(spark, out_dir, ERA_FILE), eras)
    )
    return files.select(F.concat(F.lit(name + "/"), "path").alias("path"), "body")
