"""Laws of the jobs over the test tables: partitioning does not matter, amounts
are conserved, keys are unique, estimates stay within their bounds, and the
plans stay in the JVM with hash shuffles only."""

import math

import pytest
from pyspark.sql import functions as F

from rxclaims import schemas as S
from rxclaims.operators import approx, claims, reports
from rxclaims.operators.dispense import dispenses_by_member, medication_dispense
from rxclaims.operators.era import medication_era
from rxclaims.plans import dispensing
from rxclaims.sources.tables import read_claims
from tests.helpers import multiset


@pytest.fixture(scope="module")
def raw(spark, data_root):
    return read_claims(spark, f"{data_root}/sf0.01")


def test_results_do_not_depend_on_partitioning(raw):
    one = medication_era(medication_dispense(claims.accepted_claims(raw.coalesce(1)))).collect()
    many = medication_era(medication_dispense(claims.accepted_claims(raw.repartition(13, "claim_seq")))).collect()
    shuffled = medication_era(medication_dispense(claims.accepted_claims(raw.orderBy(F.rand(7))))).collect()
    assert multiset(one) == multiset(many) == multiset(shuffled)


def test_amounts_are_conserved_and_keys_unique(raw):
    accepted = claims.accepted_claims(raw)
    check = reports.dispense_conservation(accepted, dispenses_by_member(accepted)).where(
        (F.abs(F.col("claim_quantity") - F.col("dispense_quantity")) > 1e-6)
        | (F.col("claim_days") != F.col("dispense_days"))
    )
    assert check.count() == 0
    d = medication_dispense(accepted)
    assert d.count() == d.select("patientId", "ndc9", "fillDate").distinct().count()
    members = accepted.select("memberNumber").distinct().count()
    assert d.select("patientId").distinct().count() == members


def test_no_member_number_in_any_output(raw):
    d = medication_dispense(claims.accepted_claims(raw))
    members = raw.select(F.col(S.MEMBER).alias("m")).where(F.col("m").isNotNull()).distinct()
    leaked = d.join(members, F.array_contains(F.array(*[F.col(c).cast("string") for c in d.columns]), F.col("m")))
    assert leaked.count() == 0


def test_distinct_estimates_within_bounds(spark, raw):
    exact = raw.select(F.col(S.MEMBER)).where(~F.col(S.MEMBER).isNull()).distinct().count()
    members = claims.parse_claims(raw).select(F.col("memberNumber").alias("member_number")).where("member_number is not null")
    for parts in (1, 9):
        est = approx.approx_distinct_members(members.repartition(parts)).first()[0]
        assert abs(est - exact) <= 0.05 * exact
    d = dispenses_by_member(claims.accepted_claims(raw))
    got = approx.approx_patients_per_generic(d, key="memberNumber").alias("a").join(
        d.where("genericName is not null").groupBy("genericName").agg(F.count_distinct("memberNumber").alias("exact")),
        "genericName",
    ).collect()
    for r in got:
        if r.exact < 20:
            assert round(r.patients_estimate) == r.exact
        assert abs(r.patients_estimate - r.exact) <= 0.05 * r.exact


def test_quantiles_within_rank_bounds(raw):
    d = dispenses_by_member(claims.accepted_claims(raw)).where("genericName is not null")
    est = {r.genericName: r for r in approx.approx_days_supply_quantiles(d).collect()}
    values = {}
    for r in d.select("genericName", "daysSupply").collect():
        values.setdefault(r.genericName, []).append(r.daysSupply)
    for name, vs in values.items():
        vs.sort()
        n = len(vs)
        slack = math.floor(0.01 * n)
        for p, got in ((0.5, est[name].p50), (0.9, est[name].p90)):
            pos = math.ceil(p * n)
            allowed = set(vs[max(0, pos - 1 - slack): pos + slack])
            assert got in allowed, (name, p, got)


def test_plans_have_no_python_and_no_range_shuffle(spark, data_root):
    df = dispensing.eras_from_claims(spark, f"{data_root}/sf0.01")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan and "rangepartitioning" not in plan.lower()
    assert plan.count("Exchange hashpartitioning") == 2
    assert "PushedFilters" in plan or "FileScan parquet" in plan
