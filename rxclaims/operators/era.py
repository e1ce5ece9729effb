"""Stage 2: dispenses to one era per patient and generic drug.

An era holds the latest fill's details (each column from the latest fill
where it is not null, ordered by fill date then ndc9, nulls lowest, ties to
the greatest value), the first and last fill dates and the plain sum of days
supplied. Eras are never split by gaps and generic names are matched exactly.
All aggregates are partial-aggregated before the shuffle, so a patient with
a very large history is merged from per-task partial results.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxclaims.functions import latest_non_null
from rxclaims.functions.aggregates import latest_including_null
from rxclaims.schemas import ERA_COLUMNS, ERA_LATEST

ORDER = ["fillDate", "ndc9"]


def era_input(dispenses: DataFrame, key: str = "patientId") -> DataFrame:
    """Rows that can form an era: patient, generic name and fill date present."""
    return dispenses.where(
        F.col(key).isNotNull() & F.col("genericName").isNotNull() & F.col("fillDate").isNotNull()
    )


def latest_by_fill_date(dispenses: DataFrame, key: str = "patientId") -> DataFrame:
    return (
        era_input(dispenses, key)
        .groupBy(key, "genericName")
        .agg(*[latest_non_null(c, *ORDER).alias(c) for c in ERA_LATEST])
    )


def first_last_fill_date(dispenses: DataFrame, key: str = "patientId") -> DataFrame:
    return (
        era_input(dispenses, key)
        .groupBy(key, "genericName")
        .agg(
            F.min("fillDate").alias("firstFillDate"),
            F.max("fillDate").alias("lastFillDate"),
            F.count(F.lit(1)).alias("fills"),
        )
    )


def total_days_supply(dispenses: DataFrame, key: str = "patientId") -> DataFrame:
    return (
        era_input(dispenses, key)
        .groupBy(key, "genericName")
        .agg(
            F.coalesce(F.sum("daysSupply"), F.lit(0)).cast("bigint").alias("cumDaysSupply"),
            latest_non_null("daysSupply", *ORDER).alias("daysSupply"),
        )
    )


def medication_era(
    dispenses: DataFrame, key: str = "patientId", keep_nulls=(), drop_null_keys: bool = True
) -> DataFrame:
    """Dispenses (typed dispense schema) to eras, one aggregate pass.

    Columns in `keep_nulls` are taken from the latest fill even if they are
    null there. Without `drop_null_keys`, fills that lack a generic name or a
    date count too: a patient's missing names form one era, and a missing
    date is earlier than any other.
    """
    latest = {c: latest_including_null if c in keep_nulls else latest_non_null for c in ERA_LATEST}
    grouped = (
        (era_input(dispenses, key) if drop_null_keys else dispenses)
        .groupBy(key, "genericName")
        .agg(
            *[value(c, *ORDER).alias(c) for c, value in latest.items()],
            F.min("fillDate").alias("firstFillDate"),
            F.max("fillDate").alias("lastFillDate"),
            F.coalesce(F.sum("daysSupply"), F.lit(0)).cast("bigint").alias("cumDaysSupply"),
        )
    )
    cols = [key if c == "patientId" else c for c in ERA_COLUMNS]
    return grouped.select(*cols)
