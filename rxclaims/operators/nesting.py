"""Per-patient documents: a patient's records as one ordered list or JSON array.

A document returned as a row is one row per patient by definition, so each
patient's records meet in one task; everything before that (typing, the JSON
text of each record) is computed row by row on every task. Document files are
written from the per-record texts by `rxclaims.sinks.documents`, streaming,
without building such rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxclaims.functions import stamp_text
from rxclaims.schemas import DISPENSE_COLUMNS, ERA_COLUMNS

RECORD_FIELDS = [c for c in DISPENSE_COLUMNS if c != "patientId"]
SORT_FIELDS = ["ndc9", "fillDate"] + [c for c in RECORD_FIELDS if c not in ("ndc9", "fillDate")]

JSON_OPTIONS = {"ignoreNullFields": "false"}

# Record order inside a patient's dispense and era documents (ascending, nulls first).
DISPENSE_ORDER = ["ndc9", "fillDate", "json"]
ERA_ORDER = ["genericName", "json"]


def nest_by_patient(dispenses: DataFrame) -> DataFrame:
    """One row per patient: record count and the records sorted by ndc9, fill date, then the rest."""
    rows = dispenses.where(F.col("patientId").isNotNull())
    nested = rows.groupBy("patientId").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.array_sort(F.collect_list(F.struct(*SORT_FIELDS))).alias("_sorted"),
    )
    reorder = F.transform("_sorted", lambda r: F.struct(*[r[c].alias(c) for c in RECORD_FIELDS]))
    return nested.select("patientId", "n_records", reorder.alias("records"))


def dispense_json_record(dispenses: DataFrame) -> DataFrame:
    """Each dispense with a patient id, with the JSON text of its twelve-field record
    (dates as yyyy-MM-dd 00:00:00)."""
    fields = [stamp_text("fillDate").alias("fillDate") if c == "fillDate" else F.col(c) for c in DISPENSE_COLUMNS]
    return dispenses.where(F.col("patientId").isNotNull()).select(
        "patientId", "ndc9", "fillDate", F.to_json(F.struct(*fields), JSON_OPTIONS).alias("json")
    )


def era_json_record(eras: DataFrame) -> DataFrame:
    """Each era with a patient id, with the JSON text of its fourteen-field record."""
    fields = [
        stamp_text(c).alias(c) if c in ("firstFillDate", "lastFillDate") else F.col(c) for c in ERA_COLUMNS
    ]
    return eras.where(F.col("patientId").isNotNull()).select("patientId", "genericName", F.to_json(F.struct(*fields), JSON_OPTIONS).alias("json"))


def _json_array(sorted_col) -> F.Column:
    return F.concat(F.lit("["), F.array_join(F.transform(sorted_col, lambda r: r["json"]), ", "), F.lit("]"))


def encode_patient_json(dispenses: DataFrame) -> DataFrame:
    """One row per patient: the JSON array text of its dispense records,
    sorted by ndc9 (null first), fill date, then record text; nulls kept as JSON null."""
    records = dispense_json_record(dispenses)
    docs = records.groupBy("patientId").agg(
        F.array_sort(F.collect_list(F.struct(*DISPENSE_ORDER))).alias("_sorted")
    )
    return docs.select("patientId", _json_array("_sorted").alias("json"))
