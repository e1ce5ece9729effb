"""Twelve invented claim lines with results worked out by hand."""

import datetime as dt
import hashlib

from pyspark.sql import functions as F

from rxclaims.operators import claims
from rxclaims.operators.dispense import medication_dispense
from rxclaims.operators.era import medication_era
from tests.helpers import assert_same_rows, raw_claims

# Invented claim lines: (seq, member, date, product, brand, generic, quantity,
# days, strength, unit flag, dose form, route); empty text stands for a blank field.
LINES = [
    (1, "M1", "2020-01-05", "00011000101", "ALPHEX", "ALPHAZOLE", "30", "30", "10 MG", "0", "TABLET", "ORAL"),
    (2, "M1", "2020-01-05", "00011000102", "", "ALPHAZOLE", "60", "30", "", "0", "CAPLET", ""),
    (3, "M1", "2020-09-01", "55555000201", "ALPHA-G", "ALPHAZOLE", "90", "30", "20 MG", "1", "CAPSULE", "ORAL"),
    (4, "M1", "2020-09-01", "00011000101", "ALPHEX", "ALPHAZOLE", "30", "30", "10 MG", "0", "TABLET", "ORAL"),
    (5, "M1", "2020-02-01", "22222000301", "BETOL", "BETANE, BUFFERED", "2.5", "25", "0.5 %", "0", "DROPS", "OPHTHALMIC"),
    (6, "M1", "2020-03-01", "22222000301", "BETOL", "BETANE, BUFFERED", "2.5", "25", "0.5 %", "0", "DROPS", ""),
    (7, "M1", "2020-03-01", "22222000301", "BETOL", "BETANE, BUFFERED", "-2.5", "-25", "0.5 %", "0", "DROPS", ""),
    (8, "M2", "2020-01-10", "33333000401", "GAMMEX", "TEST STRIP", "100", "", "", "", "STRIP", "MISCELL."),
    (9, "M2", "2020-01-12", "44444000501", "EPSIL", "", "", "10", "5 MG", "0", "TABLET", "ORAL"),
    (10, "M2", "2020-01-11", "", "DELTAN", "DELTAMINE", "10", "10", "5 MG", "0", "TABLET", "ORAL"),
    (11, "M2", "2020-02-30", "66666000601", "DELTAN", "DELTAMINE", "10", "10", "5 MG", "0", "TABLET", "ORAL"),
    (12, "", "2020-01-13", "66666000601", "DELTAN", "DELTAMINE", "10", "10", "5 MG", "0", "TABLET", "ORAL"),
]


def pid(member):
    h = hashlib.sha256(("test:" + member).encode()).hexdigest()
    return f"{h[0:8]}-{h[8:12]}-8{h[13:16]}-8{h[17:20]}-{h[20:32]}"


D = dt.date


def test_rejects_have_reasons(spark):
    rejected = claims.rejected_claims(raw_claims(spark, LINES)).select("claim_seq", "reasons").collect()
    assert sorted((r.claim_seq, tuple(r.reasons)) for r in rejected) == [
        (10, ("missing_product",)), (11, ("bad_date",)), (12, ("missing_member",)),
    ]


def test_dispenses(spark):
    accepted = claims.accepted_claims(raw_claims(spark, LINES))
    got = medication_dispense(accepted).collect()
    m1, m2 = pid("M1"), pid("M2")
    expected = [
        (m1, "000110001", "ALPHEX", "ALPHAZOLE", D(2020, 1, 5), 90.0, 60, 1.5, "0", 0, "CAPLET", "ORAL"),
        (m1, "000110001", "ALPHEX", "ALPHAZOLE", D(2020, 9, 1), 30.0, 30, 1.0, "10 MG", 0, "TABLET", "ORAL"),
        (m1, "222220003", "BETOL", "BETANE, BUFFERED", D(2020, 2, 1), 2.5, 25, 0.1, "0.5 %", 0, "DROPS", "OPHTHALMIC"),
        (m1, "222220003", "BETOL", "BETANE, BUFFERED", D(2020, 3, 1), 0.0, 0, 0.0, "0.5 %", 0, "DROPS", None),
        (m1, "555550002", "ALPHA-G", "ALPHAZOLE", D(2020, 9, 1), 90.0, 30, 3.0, "20 MG", 1, "CAPSULE", "ORAL"),
        (m2, "333330004", "GAMMEX", "TEST STRIP", D(2020, 1, 10), 100.0, 0, 0.0, "0", None, "STRIP", "MISCELL."),
        (m2, "444440005", "EPSIL", None, D(2020, 1, 12), 0.0, 10, 0.0, "5 MG", 0, "TABLET", "ORAL"),
    ]
    assert_same_rows(got, expected, "dispenses")
    assert all(len(r.patientId) == 36 for r in got)


def test_eras(spark):
    accepted = claims.accepted_claims(raw_claims(spark, LINES))
    got = medication_era(medication_dispense(accepted)).collect()
    m1, m2 = pid("M1"), pid("M2")
    expected = [
        (m1, "555550002", "ALPHA-G", "ALPHAZOLE", 90.0, 30, 3.0, "20 MG", 1, "CAPSULE", "ORAL", D(2020, 1, 5), D(2020, 9, 1), 120),
        (m1, "222220003", "BETOL", "BETANE, BUFFERED", 0.0, 0, 0.0, "0.5 %", 0, "DROPS", "OPHTHALMIC", D(2020, 2, 1), D(2020, 3, 1), 25),
        (m2, "333330004", "GAMMEX", "TEST STRIP", 100.0, 0, 0.0, "0", None, "STRIP", "MISCELL.", D(2020, 1, 10), D(2020, 1, 10), 0),
    ]
    assert_same_rows(got, expected, "eras")


def test_keep_nulls_takes_the_last_line_as_is(spark):
    accepted = claims.accepted_claims(raw_claims(spark, LINES))
    got = medication_dispense(accepted, keep_nulls=("brandName", "route")).where(
        (F.col("ndc9") == "000110001") & (F.col("fillDate") == D(2020, 1, 5))
    ).collect()
    assert [(r.brandName, r.route) for r in got] == [(None, None)]


def test_spark_variant_defaults(spark):
    accepted = claims.accepted_claims(raw_claims(spark, LINES))
    got = medication_dispense(accepted, defaults={"quantity": 0, "daysSupply": 0, "dosageUnit": 0}).where(
        F.col("ndc9") == "333330004"
    ).collect()
    assert [(r.dosageStrength, r.dosageUnit) for r in got] == [(None, 0)]


def test_null_keys_can_be_kept(spark):
    parsed = claims.parse_claims(raw_claims(spark, LINES))
    kept = claims.drop_null_keys(parsed, enabled=True).count()
    assert kept == 9
    assert claims.drop_null_keys(parsed, enabled=False).count() == 12


def test_fill_defaults_leaves_unreadable_values_null(spark):
    # Invented lines: one unreadable quantity, one blank quantity.
    rows = [
        (1, "M1", "2020-01-05", "00011000101", "A", "G", "UNK", "30", "", "Y", "TABLET", "ORAL"),
        (2, "M1", "2020-01-05", "00011000101", "A", "G", "NA", "", "5 MG", "1", "TABLET", "ORAL"),
    ]
    out = claims.fill_defaults(claims.parse_claims(raw_claims(spark, rows))).orderBy("claim_seq").collect()
    assert [(r.quantity, r.daysSupply, r.dosageStrength, r.dosageUnit) for r in out] == [
        (None, 30, "0", None), (0, 0, "5 MG", 1),
    ]
