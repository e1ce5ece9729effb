import datetime as dt

import pytest
from pyspark.sql import functions as F

from rxclaims.functions import (
    clean_text, derive_ndc9, fold_name, is_missing, iso_text, parse_fill_date, parse_integer,
    parse_quantity, parse_stored_date, pseudonym, stamp_text, units_per_day,
)


def one_column(spark, values, expr, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_pseudonym_has_uuid_shape_and_known_value(spark):
    out = one_column(spark, ["M00000001", "W0100005417", "W0100005417 ", "w0100005417"], pseudonym)
    assert out[0] == "867fb66f-e248-837b-837d-0054847c4472"
    assert len(set(out)) == 4
    assert all(len(x) == 36 and x[14] == "8" and x[19] == "8" for x in out)


def test_missing_values(spark):
    values = [None, "", "   ", "NA", "N/A", "NULL", "na", " NA", "0", "x"]
    assert one_column(spark, values, is_missing) == [True, True, True, True, True, True, False, False, False, False]
    assert one_column(spark, ["NA", " a "], clean_text) == [None, " a "]


def test_derive_ndc9_counts_characters(spark):
    values = [None, "", "1234", "00011000101", "0001-1000-101", "ÉÉÉÉÉÉÉÉÉÉÉ", " 0001100010"]
    assert one_column(spark, values, derive_ndc9) == [None, "", "1234", "000110001", "0001-1000", "ÉÉÉÉÉÉÉÉÉ", " 00011000"]


def test_parse_fill_date_accepts_two_forms_only(spark):
    values = [
        "2018-03-15", "2018-3-5", " 2018-03-15 ", "2018-03-15 00:00:00", "2018-02-30", "20180315",
        "03/05/2018", "NA", None, "", "2018-03-15T00:00:00", "2018-03-15 25:00:00", "18-03-15", "2016-02-29",
    ]
    d = dt.date
    assert one_column(spark, values, parse_fill_date) == [
        d(2018, 3, 15), d(2018, 3, 5), d(2018, 3, 15), d(2018, 3, 15), None, None,
        None, None, None, None, None, None, None, d(2016, 2, 29),
    ]


def test_stored_dates_and_rendering(spark):
    values = ["2017-01-27 00:00:00", "2017-01-27", "2017-1-27", None, "bad"]
    assert one_column(spark, values, parse_stored_date) == [dt.date(2017, 1, 27), dt.date(2017, 1, 27), None, None, None]
    dates = [dt.date(2017, 1, 5), None]
    assert one_column(spark, dates, iso_text, "date") == ["2017-01-05", None]
    assert one_column(spark, dates, stamp_text, "date") == ["2017-01-05 00:00:00", None]


def test_numbers(spark):
    q = ["30", "30.5", "-2.5", "1.234", "1.2345", "1,000", "UNK", "3O", " 7 ", "", None, "99999999999999999999"]
    got = [None if x is None else float(x) for x in one_column(spark, q, parse_quantity)]
    assert got == [30.0, 30.5, -2.5, 1.234, None, None, None, None, 7.0, None, None, None]
    i = ["30", "-30", "30.5", "Y", "1", " 0 ", None]
    assert one_column(spark, i, parse_integer) == [30, -30, None, None, 1, 0, None]


def test_units_per_day(spark):
    df = spark.createDataFrame(
        [(90.0, 60), (0.0, 0), (-2.5, -25), (None, 0), (5.0, None), (3.0, 0)], "q double, d bigint"
    )
    got = [r[0] for r in df.select(units_per_day("q", "d")).collect()]
    assert got == [1.5, 0.0, 0.1, 0.0, None, 0.0]


@pytest.mark.parametrize("name,folded", [
    ("  salcuzepam  ", "SALCUZEPAM"), ("Betane,  Buffered", "BETANE, BUFFERED"), ("straße", "STRASSE"),
])
def test_fold_name(spark, name, folded):
    assert one_column(spark, [name], fold_name) == [folded]


def test_reading_a_table_adds_no_shuffle(spark, tmp_dir):
    from rxclaims.sources.tables import read_table

    spark.range(1000).coalesce(1).write.parquet(f"{tmp_dir}/small.parquet")
    plan = read_table(spark, tmp_dir, "small")._jdf.queryExecution().toString()
    assert "Exchange" not in plan and "Repartition" not in plan
