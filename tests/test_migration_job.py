"""Per-patient documents moved into the stored dispense table."""

import json
import os

from rxclaims.operators.era import medication_era
from rxclaims.operators.mapping import apply_mapping
from rxclaims.plans.migration_job import migrate_documents
from tests.helpers import assert_same_rows

STORED = (
    "patientid string, ndc9 string, brandname string, genericname string, filldate string, quantity double, "
    "dayssupply long, unitsperday float, dosagestrength string, dosageunit long, doseform string, route string"
)


def write_documents(root):
    """Invented documents: P1 with a repeated record and one without amounts, one without a patient, and a file of another name."""
    fill = {"ndc9": "000110001", "genericName": "X", "fillDate": "2020-03-01 00:00:00", "quantity": 1.5, "daysSupply": 3, "unitsPerDay": 0.1, "route": "ORAL"}
    first = {"patientId": "P1", **fill}
    files = {
        "P1/MedicationDispense.json": [first, first, {**first, "fillDate": "2020-03-02 00:00:00", "quantity": None, "daysSupply": None}],
        "none/MedicationDispense.json": [{"patientId": None, **fill}],
        "P2/MedicationDispense.json": [],
        "P3/MedicationEra.json": [{"patientId": "P3", **fill}],
    }
    for name, records in files.items():
        os.makedirs(os.path.dirname(f"{root}/{name}"), exist_ok=True)
        with open(f"{root}/{name}", "w", encoding="utf-8") as file:
            json.dump(records, file)


def test_documents_replace_their_patients_rows(spark, tmp_dir):
    write_documents(tmp_dir)
    old = [(p, "9", "B", "Y", "2019-01-01", 1.0, 1, 1.0, "5", 0, "F", "R") for p in ("P1", "P1", "P2", "P3", "p1", None)]
    table = spark.createDataFrame(old, STORED)
    merged = migrate_documents(spark, tmp_dir, table)
    assert merged.schema.simpleString() == table.schema.simpleString()
    new = [("P1", "000110001", None, "X", day, q, d, 0.1, None, None, None, "ORAL") for day, q, d in (("2020-03-01", 1.5, 3), ("2020-03-01", 1.5, 3), ("2020-03-02", 0.0, 0))]
    assert_same_rows(merged.collect(), old[2:] + spark.createDataFrame(new, STORED).collect())
    assert_same_rows(migrate_documents(spark, tmp_dir, merged).collect(), merged.collect(), "moved twice")
    eras = {r.patientId: r for r in medication_era(apply_mapping(merged)).collect()}
    assert (eras["P1"].genericName, eras["P1"].cumDaysSupply, eras["P1"].quantity) == ("X", 6, 0.0)
