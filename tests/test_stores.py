"""Stores for later questions: lookups that skip row groups, and members of any span of dates."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rxclaims import session
from rxclaims.functions import pseudonym
from rxclaims.operators import claims
from rxclaims.operators.dispense import medication_dispense
from rxclaims.plans import  stores_job
from rxclaims.sinks.lookup import find_members, write_lookup_store
from rxclaims.sources.tables import read_claims
from tests.helpers import assert_same_rows, most_tasks, raw_claims


@pytest.fixture(scope="module")
def accepted(spark, data_root):
    return claims.accepted_claims(read_claims(spark, f"{data_root}/sf0.01")).persist()


def rows_scanned(found):
    """Rows that the Parquet scan of a collected query has read."""
    found.collect()
    leaves = found._jdf.queryExecution().executedPlan().collectLeaves()
    return leaves.head().metrics().apply("numOutputRows").value()


def test_lookups_skip_most_rows(spark, accepted, tmp_dir):
    dispenses = medication_dispense(accepted).persist()
    write_lookup_store(dispenses, tmp_dir, buckets=2, row_group=64 << 10)
    members = [r.memberNumber for r in accepted.select("memberNumber").distinct().orderBy("memberNumber").collect()]
    for asked in (["W0000000007"], members[3:6] * 2 + ["nobody", None], []):
        ids = [r[0] for r in spark.createDataFrame([(m,) for m in asked], "m string").select(pseudonym("m")).collect()]
        expected = dispenses.where(F.col("patientId").isin(ids)).collect() if ids else []
        assert_same_rows(find_members(spark, tmp_dir, asked, buckets=2).collect(), expected)
    assert_same_rows(find_members(spark, tmp_dir, members * 2, buckets=2).collect(), dispenses.collect(), "all members")
    total = dispenses.count()
    assert rows_scanned(find_members(spark, tmp_dir, ["nobody"], buckets=2)) == 0
    assert rows_scanned(find_members(spark, tmp_dir, members[5:6], buckets=2)) < total / 5


def test_estimates_of_all_month_spans(spark, accepted, data_root):
    found = stores_job.members_in_date_spans(spark, f"{data_root}/sf0.01").collect()
    days = {}
    for r in accepted.select("fillDate", "memberNumber").distinct().collect():
        days.setdefault(r.fillDate, set()).add(r.memberNumber)
    months = sorted({d.replace(day=1) for d in days})
    assert len(found) == len(months) * (len(months) + 1) // 2
    for r in found:
        exact = len(set().union(*[m for d, m in days.items() if r.first_day <= d <= r.last_day]))
        assert abs(r.members_estimate - exact) <= 0.05 * exact


def test_days_are_updated_alone_and_repeats_change_nothing(spark, accepted, tmp_dir):
    store = f"{tmp_dir}/days"
    early = accepted.where("fillDate < '2017-03-10'")
    stores_job.add_member_days(spark, early, store)
    january = stores_job.member_days(spark, store).where("month = '2017-01-01'").select("*", "_metadata.file_path").collect()
    for _ in range(2):
        stores_job.add_member_days(spark, accepted.where("fillDate >= '2017-03-05' and fillDate < '2017-05-01'"), store)
    after = stores_job.member_days(spark, store)
    assert after.where("month = '2017-01-01'").select("*", "_metadata.file_path").collect() == january
    spans = spark.createDataFrame([(dt.date(2017, 2, 20), dt.date(2017, 4, 3)), (dt.date(2030, 1, 1), dt.date(2030, 1, 2))], "first_day date, last_day date")
    found = {r.first_day.year: r.members_estimate for r in stores_job.spans.members_in_spans(after, spans.union(spans)).collect()}
    exact = accepted.where("fillDate between '2017-02-20' and '2017-04-03'").select("memberNumber").distinct().count()
    assert found[2030] == 0 and found[2017] == pytest.approx(exact, rel=0.05)


@pytest.mark.parametrize("job", [stores_job.patient_lookup])
def test_lines_are_grouped_in_small_shares(spark, tmp_dir, monkeypatch, job):
    # An invented claim line, stored in 20 files.
    line = raw_claims(spark, [(1, "M1", "2020-01-05", "00011000101", "A", "X", "30", "30", "5 MG", "0", "TABLET", "ORAL")])
    for _ in range(20):
        line.coalesce(1).write.mode("append").parquet(f"{tmp_dir}/pharmacy_claims.parquet")
    monkeypatch.setattr(session, "GROUPED_READ", 1 << 20)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    with most_tasks(spark) as most:
        job(spark, tmp_dir)
    assert most() >= 20
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == before
