"""Declarative rename-and-cast of the stored dispense table to the typed schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxclaims.functions import parse_stored_date

# (source name, target name, target type) for the stored dispense table.
DISPENSE_MAPPING = [
    ("patientid", "patientId", "string"),
    ("ndc9", "ndc9", "string"),
    ("brandname", "brandName", "string"),
    ("genericname", "genericName", "string"),
    ("filldate", "fillDate", "date"),
    ("quantity", "quantity", "double"),
    ("dayssupply", "daysSupply", "bigint"),
    ("unitsperday", "unitsPerDay", "double"),
    ("dosagestrength", "dosageStrength", "string"),
    ("dosageunit", "dosageUnit", "bigint"),
    ("doseform", "doseForm", "string"),
    ("route", "route", "string"),
]


def _source(df: DataFrame, name: str) -> Column:
    by_lower = {c.lower(): c for c in df.columns}
    if name.lower() not in by_lower:
        raise ValueError(f"column {name!r} not found in {df.columns}")
    return F.col(f"`{by_lower[name.lower()]}`")


def _convert(c: Column, kind: str) -> Column:
    if kind == "date":
        return parse_stored_date(c.cast("string"))
    return c.try_cast(kind)


def apply_mapping(df: DataFrame, mapping=DISPENSE_MAPPING) -> DataFrame:
    """Rename and cast by a mapping list; source names match ignoring case.

    A value that cannot be converted becomes null instead of failing the job;
    `failed_casts` counts them.
    """
    return df.select(*[_convert(_source(df, s), k).alias(t) for s, t, k in mapping])


def failed_casts(df: DataFrame, mapping=DISPENSE_MAPPING) -> DataFrame:
    """One row with, per target column, the number of non-null sources that became null."""
    return df.agg(*[
        F.count(F.when(_source(df, s).isNotNull() & _convert(_source(df, s), k).isNull(), 1)).alias(t)
        for s, t, k in mapping
    ])
