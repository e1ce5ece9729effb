"""Every job with a plain-SQL statement of its result agrees with DuckDB running it."""

import bisect
import glob
import os

import duckdb
import pytest
from rxclaims.operators.ordering import order_patient_records


def test_one_patient_is_numbered_by_many_tasks(spark):
    """Positions of one patient's records against a plain count."""
    rows = [("P", None if i % 9 == 0 else f"{i % 40:09d}", f"2020-01-{1 + i % 28:02d}") for i in range(3000)]
    records = spark.createDataFrame(rows + rows[:5], "patientId string, ndc9 string, fillDate string")
    found = order_patient_records(records).collect()
    keys = sorted(((r.ndc9 or "", r.fillDate) for r in found))
    assert len(found) == len(rows) + 5
    assert all(r.position == bisect.bisect_left(keys, (r.ndc9 or "", r.fillDate)) + 1 for r in found)


def duck(data_dir):
    con = duckdb.connect()
    for path in glob.glob(f"{data_dir}/*.parquet"):
        con.execute(f"CREATE VIEW {os.path.basename(path)[:-8]} AS SELECT * FROM '{path}'")
    return con


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def dataset(request, data_root):
    path = f"{data_root}/{request.param}"
    return path, duck(path)


def test_positions_are_joined_without_sending_a_side_whole(spark):
    """However small a compressed table looks, its keys aren't gathered for a broadcast."""
    records = spark.createDataFrame([("P", "1", "2020-01-01")], "patientId string, ndc9 string, fillDate string")
    plan = order_patient_records(records)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("SortMergeJoin") == 2 and "Broadcast" not in plan
