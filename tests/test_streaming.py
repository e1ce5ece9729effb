"""Incremental jobs over invented claim files landing in two deliveries."""

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest

from rxclaims import schemas as S
from rxclaims.operators.era import medication_era
from rxclaims.operators.reports import monthly_dispense_volume
from rxclaims.plans.crosswalk_job import crosswalk_store
from rxclaims.streaming.crosswalk import CrosswalkStream
from tests.helpers import raw_claims

# Invented claim lines per delivery file; the second delivery reverses an
# earlier fill, adds a late claim for an old month and a bad line.
FIRST = {
    "rx001_20200105_1.csv": [
        (1, "M1", "2020-01-05", "00011000101", "ALPHEX", "ALPHAZOLE", "30", "30", "10 MG", "0", "TABLET", "ORAL"),
        (2, "M1", "2020-01-05", "00011000102", "", "ALPHAZOLE", "60", "30", "", "0", "CAPLET", ""),
        (3, "M2", "2020-01-10", "33333000401", "GAMMEX", "TEST STRIP", "100", "", "", "", "STRIP", "MISCELL."),
    ],
    "rx001_20200301_1.csv": [
        (4, "M1", "2020-03-01", "22222000301", "BETOL", "BETANE", "2.5", "25", "0.5 %", "0", "DROPS", "OPHTHALMIC"),
        (5, "M3", "2020-03-02", "44444000501", "EPSIL", "EPSILANE", "10", "10", "5 MG", "0", "TABLET", "ORAL"),
    ],
}
SECOND = {
    "rx001_20200601_1.csv": [
        (6, "M1", "2020-03-01", "22222000301", "BETOL", "BETANE", "-2.5", "-25", "0.5 %", "0", "DROPS", ""),
        (7, "M2", "2020-01-10", "33333000401", "GAMMEX-2", "TEST STRIP", "50", "5", "", "1", "STRIP", ""),
        (8, "", "2020-06-01", "33333000401", "GAMMEX", "TEST STRIP", "5", "5", "", "0", "STRIP", ""),
    ],
}


def land(spark, folder, deliveries, received):
    os.makedirs(folder, exist_ok=True)
    for name, rows in deliveries.items():
        table = raw_claims(spark, rows, source_file=name, received_at=received).toArrow()
        pq.write_table(table, os.path.join(folder, name + ".parquet"))


def batch_of(spark, deliveries):
    rows = [r for rs in deliveries.values() for r in rs]
    return raw_claims(spark, rows)


def test_crosswalk_stream_keeps_ids(spark, tmp_dir):
    initial = spark.createDataFrame(
        [("M1", "11111111-1111-4111-8111-111111111111", dt.datetime(2019, 1, 1))], S.CROSSWALK_SCHEMA
    )
    store = crosswalk_store(f"{tmp_dir}/store")
    assert store.add(initial, on=0)
    job = CrosswalkStream(store)
    job.handle_batch(batch_of(spark, FIRST), 0)
    first = {r.member_number: r.patient_id for r in job.result(spark, since=1).collect()}
    job.handle_batch(batch_of(spark, FIRST), 0)
    job.handle_batch(batch_of(spark, SECOND), 1)
    rows = job.result(spark, since=1).collect()
    final = {r.member_number: r.patient_id for r in rows}
    assert final == first
    assert final["M1"] == "11111111-1111-4111-8111-111111111111"
    assert sorted((r.member_number, r.is_new) for r in rows) == [("M1", False), ("M2", True), ("M3", True)]
    assert len(set(final.values())) == 3


# An invented delivery that renames the drug of one dispense and changes another.
THIRD = {
    "rx001_20200701_1.csv": [
        (9, "M3", "2020-03-02", "44444000501", "EPSIL", "EPSILANE XR", "0", "0", "5 MG", "0", "TABLET", "ORAL"),
        (10, "M2", "2020-01-11", "33333000401", "GAMMEX", "TEST STRIP", "7", "7", "", "0", "STRIP", ""),
    ],
}


def replayed(feed):
    """The eras that the changes lead to, month by month, from nothing."""
    eras = {}
    for month in sorted({r.received_month for r in feed}):
        rows = [r for r in feed if r.received_month == month]
        for r in rows:
            if r.change in ("delete", "before"):
                assert eras.pop((r.patientId, r.genericName)) == tuple(r)[2:]
        for r in rows:
            if r.change in ("insert", "after"):
                assert eras.setdefault((r.patientId, r.genericName), tuple(r)[2:]) == tuple(r)[2:]
    return list(eras.values())
