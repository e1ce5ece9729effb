import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from rxclaims.operators.nesting import encode_patient_json, nest_by_patient
from rxclaims.schemas import DISPENSE_SCHEMA
from rxclaims.sinks import documents, parquet
from rxclaims.sources.documents import scan_json_records, scan_patient_tree

D = dt.date

# Invented dispense rows; patient p2 has a null ndc9 and a repeated row.
ROWS = [
    ("p1", "000110001", "A", "G1", D(2020, 1, 5), 90.0, 60, 1.5, "0", 0, "CAPLET", "ORAL"),
    ("p1", "000110001", "A", "G1", D(2020, 1, 2), 30.0, 30, 1.0, "10 MG", None, "TABLET", None),
    ("p2", None, "B", "G2", D(2020, 2, 1), 2.5, 25, 0.1, "0.5 %", 0, "DROPS", "OPHTHALMIC"),
    ("p2", "222220003", "B", "G2", D(2020, 2, 1), 0.0, 0, 0.0, "0.5 %", 0, "DROPS", None),
    ("p2", "222220003", "B", "G2", D(2020, 2, 1), 0.0, 0, 0.0, "0.5 %", 0, "DROPS", None),
]


def dispenses(spark):
    return spark.createDataFrame(ROWS, DISPENSE_SCHEMA)


def test_nest_by_patient_orders_records(spark):
    got = {r.patientId: r for r in nest_by_patient(dispenses(spark)).collect()}
    assert got["p1"].n_records == 2
    assert [x.fillDate for x in got["p1"].records] == [D(2020, 1, 2), D(2020, 1, 5)]
    assert [x.ndc9 for x in got["p2"].records] == [None, "222220003", "222220003"]
    assert got["p2"].records[0].__fields__[:3] == ["ndc9", "brandName", "genericName"]


def test_patient_json_files(spark, tmp_dir):
    docs = encode_patient_json(dispenses(spark)).withColumnRenamed("json", "body")
    documents.write_patient_files(docs, tmp_dir, "MedicationDispense.json")
    documents.write_patient_files(docs, tmp_dir, "MedicationDispense.json")
    assert sorted(os.listdir(tmp_dir)) == ["p1", "p2"]
    assert os.listdir(os.path.join(tmp_dir, "p1")) == ["MedicationDispense.json"]
    back = {r.path: json.loads(r.body) for r in documents.read_patient_files(spark, tmp_dir, "MedicationDispense.json").collect()}
    p1 = back["p1/MedicationDispense.json"]
    assert [r["fillDate"] for r in p1] == ["2020-01-02 00:00:00", "2020-01-05 00:00:00"]
    assert p1[0]["dosageUnit"] is None and "route" in p1[0] and p1[0]["route"] is None
    assert list(p1[0]) == [f.name for f in DISPENSE_SCHEMA.fields]
    records = scan_patient_tree(spark, tmp_dir).drop("path", "idx")
    assert sorted(map(tuple, records.collect()), key=str) == sorted(ROWS, key=str)


def test_unsafe_patient_ids_are_rejected(spark, tmp_dir):
    docs = spark.createDataFrame([("../escape", "[]"), ("ok", "[]")], "patientId string, body string")
    with pytest.raises(ValueError):
        documents.write_patient_files(docs, tmp_dir, "MedicationDispense.json")
    assert os.listdir(tmp_dir) == []


def test_json_records_read_leniently(spark, tmp_dir):
    # Invented documents in the single-machine writer's style: NaN tokens, numeric strength and code.
    body = (
        '[{"patientId": "p9", "ndc9": 12345678, "brandName": NaN, "genericName": "G", '
        '"fillDate": "2017-09-17 00:00:00", "quantity": 30.0, "daysSupply": 30.0, "unitsPerDay": NaN, '
        '"dosageStrength": 0, "dosageUnit": 1, "doseForm": "TABLET", "route": NaN}]'
    )
    os.makedirs(os.path.join(tmp_dir, "etl", "p9"))
    for name, text in [("MedicationDispense.json", body), ("MedicationDispense.json.bak", body),
                       ("medicationdispense.json", body), ("Empty.json", "[]")]:
        with open(os.path.join(tmp_dir, "etl", "p9", name), "w") as f:
            f.write(text)
    got = scan_patient_tree(spark, tmp_dir).collect()
    assert len(got) == 1
    r = got[0]
    assert (r.path, r.idx, r.ndc9, r.brandName, r.fillDate, r.daysSupply, r.unitsPerDay, r.dosageStrength, r.route) == (
        "etl/p9/MedicationDispense.json", 0, "12345678", None, D(2017, 9, 17), 30, None, "0", None,
    )
    assert {x.path for x in scan_json_records(spark, tmp_dir).collect()} == {
        "etl/p9/MedicationDispense.json", "etl/p9/medicationdispense.json",
    }


def test_partitioned_and_bucketed_parquet(spark, tmp_dir):
    df = dispenses(spark)
    parquet.write_by_patient(df, f"{tmp_dir}/pp")
    parquet.write_by_patient(df.where(F.col("patientId") == "p1"), f"{tmp_dir}/pp")
    back = parquet.read_by_patient(spark, f"{tmp_dir}/pp", DISPENSE_SCHEMA).collect()
    assert sorted(map(tuple, back), key=str) == sorted([r for r in ROWS if r[0] == "p1"], key=str)
    parquet.write_bucketed(df, f"{tmp_dir}/bk", n=4)
    folders = [d for d in os.listdir(f"{tmp_dir}/bk") if d.startswith("bucket=")]
    assert 1 <= len(folders) <= 4
    rows = parquet.read_bucketed(spark, f"{tmp_dir}/bk", DISPENSE_SCHEMA).collect()
    assert len(rows) == len(ROWS)
    assert len({(r.patientId, r.bucket) for r in rows}) == 2
    bucket_of_p1 = [r.bucket for r in rows if r.patientId == "p1"][0]
    parquet.write_bucketed(df.where(F.col("patientId") == "p1").limit(1), f"{tmp_dir}/bk", n=4)
    after = parquet.read_bucketed(spark, f"{tmp_dir}/bk", DISPENSE_SCHEMA).collect()
    assert len([r for r in after if r.bucket == bucket_of_p1]) == 1
    assert len([r for r in after if r.patientId == "p2"]) == 3 or bucket_of_p1 == [r.bucket for r in rows if r.patientId == "p2"][0]


def test_streamed_patient_json_equals_encoded_documents(spark, tmp_dir):
    from rxclaims.operators.nesting import DISPENSE_ORDER, dispense_json_record

    # Invented dispenses: one patient with many records (spanning Arrow batches), one with one.
    many = [("p1", f"{i % 7:09d}", "A", "G1", D(2020, 1, 1 + i % 28), float(i), i, 1.0, "0", 0, "TAB", None)
            for i in range(50)]
    rows = many + ROWS[2:] + [("p3", None, None, None, D(2021, 5, 5), 0.0, 0, 0.0, "0", None, None, None)]
    df = spark.createDataFrame(rows, DISPENSE_SCHEMA)
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    try:
        files = documents.write_patient_json(dispense_json_record(df), tmp_dir, "MedicationDispense.json", DISPENSE_ORDER)
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert files == 3
    written = {r.path: r.body for r in documents.read_patient_files(spark, tmp_dir, "MedicationDispense.json").collect()}
    encoded = {f"{r.patientId}/MedicationDispense.json": r.json for r in encode_patient_json(df).collect()}
    assert written == encoded
    assert len(json.loads(written["p1/MedicationDispense.json"])) == 50
    assert not [n for n in os.listdir(os.path.join(tmp_dir, "p1")) if n.endswith(".tmp")]


def test_letters_nan_inside_text_stay(spark, tmp_dir):
    # Made-up record: the drug name holds the letters that a bare token would mean nothing by.
    os.makedirs(os.path.join(tmp_dir, "a b%", "p1"))
    with open(os.path.join(tmp_dir, "a b%", "p1", "MedicationDispense.json"), "w") as f:
        f.write('[{"patientId": "p1", "brandName": "X, NaN, Y", "genericName": "NaN", "quantity": NaN, "route": NaN}]')
    r = scan_patient_tree(spark, tmp_dir).collect()[0]
    assert (r.path, r.brandName, r.genericName, r.quantity, r.route) == (
        "a b%/p1/MedicationDispense.json", "X, NaN, Y", "NaN", None, None,
    )


def test_a_second_run_leaves_no_rows_of_the_first(spark, tmp_dir):
    rows = spark.createDataFrame([(f"p{i % 7}", i) for i in range(200)], "patientId string, n int")
    one = rows.where("n = 3")
    for write in (parquet.write_by_patient, lambda df, path: parquet.write_bucketed(df, path, replace_all=True)):
        path = f"{tmp_dir}/{write.__name__.strip('<>')}"
        write(rows, path)
        write(one, path)
        assert [r.n for r in spark.read.parquet(path).collect()] == [3]


def test_a_large_patient_is_written_by_several_tasks(spark, tmp_dir):
    rows = spark.range(1000).selectExpr("'p1' as patientId", "id as n")
    parquet.write_by_patient(rows, f"{tmp_dir}/hot", tasks=8, files_per_patient=4)
    assert len([f for f in os.listdir(f"{tmp_dir}/hot/patientId=p1") if f.endswith(".parquet")]) > 1


def test_a_patient_folder_holds_nothing_but_its_rows(spark, tmp_dir):
    ids = ["p1", "a b%/c=d:e", "", None, "p2"]  # made up to need escapes in folder names
    rows = spark.createDataFrame([(p, i) for i, p in enumerate(ids * 3)], "patientId string, n int")
    parquet.write_by_patient(rows, f"{tmp_dir}/few", tasks=2)
    assert len(os.listdir(f"{tmp_dir}/few/patientId=p1")) == 1
    back = parquet.read_by_patient(spark, f"{tmp_dir}/few", rows.schema).collect()
    assert sorted((r.n, r.patientId) for r in back) == [(i, p or None) for i, p in enumerate(ids * 3)]
    parquet.write_by_patient(rows, f"{tmp_dir}/few", mode="append")
    assert spark.read.parquet(f"{tmp_dir}/few").count() == 30
