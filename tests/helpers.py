"""Shared test helpers: raw claim rows built in tests, and multiset comparison."""

import math
import uuid
from collections import Counter
from contextlib import contextmanager
from decimal import Decimal

from rxclaims import schemas as S

RAW_FIELDS = [
    "member", "date", "product", "brand", "generic", "quantity", "days", "strength", "unit", "form", "route",
]
RAW_OF = {
    "member": S.MEMBER, "date": S.SERVICE_DATE, "product": S.PRODUCT, "brand": S.BRAND, "generic": S.GENERIC,
    "quantity": S.QUANTITY, "days": S.DAYS, "strength": S.STRENGTH, "unit": S.UNIT_DOSE, "form": S.DOSE_FORM,
    "route": S.ROUTE,
}


def raw_claims(spark, rows, source_file="rx001_20200101_1.csv", received_at="2020-12-01 00:00:00"):
    """Raw claim lines from (claim_seq, member, date, product, brand, generic, quantity,
    days, strength, unit, form, route) tuples; empty strings stay empty text."""
    import datetime as dt

    stamp = dt.datetime.fromisoformat(received_at)
    data = []
    for r in rows:
        seq, values = r[0], dict(zip(RAW_FIELDS, r[1:]))
        rec = {"claim_seq": seq, "source_file": source_file, "received_at": stamp}
        for k, v in values.items():
            rec[RAW_OF[k]] = v
        rec["phr01_pharmacy_number"] = "PH1"
        rec["clm02_fill_number"] = "1"
        data.append(tuple(rec.get(f.name) for f in S.RAW_CLAIMS_SCHEMA.fields))
    return spark.createDataFrame(data, S.RAW_CLAIMS_SCHEMA)


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    return v


def multiset(rows):
    return Counter(tuple(norm(x) for x in r) for r in rows)


def assert_same_rows(actual, expected, label=""):
    a, e = multiset(actual), multiset(expected)
    if a != e:
        raise AssertionError(
            f"{label}: {len(actual)} vs {len(expected)} rows; only actual {list((a - e).items())[:3]}; "
            f"only expected {list((e - a).items())[:3]}"
        )


@contextmanager
def most_tasks(spark):
    """Gives a function that tells, after the block, how many tasks its largest stage had."""
    sc, group = spark.sparkContext, uuid.uuid4().hex
    tracker = sc.statusTracker()

    def most():
        jobs = [tracker.getJobInfo(job) for job in tracker.getJobIdsForGroup(group)]
        return max(stage.numTasks for job in jobs for stage in map(tracker.getStageInfo, job.stageIds) if stage)

    sc.setJobGroup(group, "counted tasks")
    try:
        yield most
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
