"""Waiting files are taken in together; the files are made up for the test."""

import os

from rxclaims.sources.csv_lines import CLAIM_FIELD_ORDER
from rxclaims.streaming.csv_ingest import CsvIngest


def test_many_small_files_take_one_batch(spark, tmp_dir):
    os.makedirs(f"{tmp_dir}/landing")
    for i in range(120):
        with open(f"{tmp_dir}/landing/f{i} +%.csv", "w", encoding="utf-8") as file:
            file.write("\n".join([",".join(CLAIM_FIELD_ORDER), "", ",".join([f"W{i}"] + ["1"] * 10), "short"]))
    job = CsvIngest(f"{tmp_dir}/landing", f"{tmp_dir}/rows")
    job.run_available(spark, f"{tmp_dir}/checkpoint")
    rows = job.result(spark).select("file_name", "line_no", "malformed", "mbr01_member_number").collect()
    expected = [(f"f{i} +%.csv", n, n == 4, None if n == 4 else f"W{i}") for i in range(120) for n in (3, 4)]
    assert sorted(map(tuple, rows), key=str) == sorted(expected, key=str)
    assert [f for f in os.listdir(f"{tmp_dir}/checkpoint/commits") if not f.startswith(".")] == ["0"]
