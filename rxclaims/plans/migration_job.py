"""Moves per-patient JSON documents into the stored dispense table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxclaims.operators.mapping import DISPENSE_MAPPING
from rxclaims.sources.documents import scan_patient_tree


def as_stored(records: DataFrame, table: DataFrame) -> DataFrame:
    """Typed dispense records with the names and types of the stored table; dates become yyyy-MM-dd text."""
    types = {f.name.lower(): f.dataType for f in table.schema.fields}
    return records.select(*[
        (F.date_format(target, "yyyy-MM-dd") if kind == "date" else F.col(target)).cast(types[source]).alias(source)
        for source, target, kind in DISPENSE_MAPPING
    ])


def migrate_documents(spark: SparkSession, root: str, table: DataFrame) -> DataFrame:
    """The stored table with the rows of every patient who has a record in a document replaced by those records.

    Records without a patient id are left out, and a missing quantity or days
    supply counts as 0. Moving the same documents again changes nothing.
    """
    records = as_stored(scan_patient_tree(spark, root).where("patientId is not null").fillna({"quantity": 0, "daysSupply": 0}), table)
    moved = records.select("patientid").distinct()
    return table.join(moved, "patientid", "left_anti").select(*records.columns).unionByName(records)
