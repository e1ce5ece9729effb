"""Stage 1: claim lines to one dispense per patient, product and fill day.

Lines are grouped by (member number, ndc9, fill date). Amounts are summed as
exact decimals, so the order of addition never changes a result and
reversals net off. Each descriptor comes from the latest line in file order
(greatest claim_seq); by default a missing value is skipped column by column.

The group key is the member number; the pseudonym is computed once per
output row after the aggregate, which is cheaper than hashing every line and
gives the same grouping because the pseudonym is one-to-one.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxclaims.functions import (
    DEFAULT_SALT, derive_ndc9, last_including_null, last_non_null, pseudonym, units_per_day,
)
from rxclaims.operators.claims import DEFAULTS, drop_null_keys, fill_defaults
from rxclaims.schemas import DESCRIPTORS, DISPENSE_COLUMNS

SAME_DAY_KEYS = ["memberNumber", "ndc9", "fillDate"]


def with_ndc9(claims: DataFrame) -> DataFrame:
    return claims.withColumn("ndc9", derive_ndc9("productId"))


def sum_same_day_claims(claims: DataFrame) -> DataFrame:
    """Exact sums of quantity and days per member, product key and fill day."""
    return (
        with_ndc9(claims)
        .groupBy(*SAME_DAY_KEYS)
        .agg(
            F.sum("quantity").alias("quantity"),
            F.sum("daysSupply").alias("daysSupply"),
            F.count(F.lit(1)).alias("lines"),
        )
    )


def latest_descriptors(claims: DataFrame, keep_nulls=()) -> list:
    """One aggregate per descriptor: last non-missing value by claim_seq, or the
    last line's value (even if missing) for columns listed in `keep_nulls`."""
    out = []
    for c in DESCRIPTORS:
        rule = last_including_null if c in keep_nulls else last_non_null
        out.append(rule(c, "claim_seq").alias(c))
    return out


def same_day_descriptors(claims: DataFrame, keep_nulls=()) -> DataFrame:
    return (
        with_ndc9(claims)
        .groupBy(*SAME_DAY_KEYS)
        .agg(*latest_descriptors(claims, keep_nulls))
    )


def lines_with_defaults(claims: DataFrame, defaults: dict | None = None, drop_keys: bool = True, *extra: str) -> DataFrame:
    """Accepted lines as they are grouped into dispenses: keys present, missing values filled. Keeps `extra` columns."""
    defaults = DEFAULTS if defaults is None else defaults
    lines = drop_null_keys(claims, drop_keys)
    return lines.select(
        "claim_seq", "memberNumber", "productId", "fillDate", *extra,
        *[
            (F.coalesce(F.col(c), F.lit(defaults[c]).cast(claims.schema[c].dataType)).alias(c)
             if c in defaults else F.col(c))
            for c in ["quantity", "daysSupply"] + DESCRIPTORS
        ],
    )


def dispenses_by_member(
    claims: DataFrame,
    defaults: dict | None = None,
    keep_nulls=(),
    drop_keys: bool = True,
) -> DataFrame:
    """Dispenses keyed by member number (not yet pseudonymised).

    `claims` are accepted, parsed lines. One shuffle on the same-day key.
    """
    lines = lines_with_defaults(claims, defaults, drop_keys)
    grouped = with_ndc9(lines).groupBy(*SAME_DAY_KEYS).agg(
        F.sum("quantity").alias("quantity_sum"),
        F.sum("daysSupply").alias("daysSupply"),
        *latest_descriptors(lines, keep_nulls),
    )
    return grouped.select(
        "memberNumber", "ndc9", "brandName", "genericName", "fillDate",
        F.col("quantity_sum").cast("double").alias("quantity"),
        "daysSupply",
        units_per_day("quantity_sum", "daysSupply").alias("unitsPerDay"),
        "dosageStrength", "dosageUnit", "doseForm", "route",
    )


def pseudonymise(df: DataFrame, salt: str = DEFAULT_SALT, member: str = "memberNumber") -> DataFrame:
    """Replace the member number column with its pseudonym, as patientId."""
    cols = [pseudonym(member, salt).alias("patientId") if c == member else F.col(c) for c in df.columns]
    return df.select(*cols)


def medication_dispense(
    claims: DataFrame,
    salt: str = DEFAULT_SALT,
    defaults: dict | None = None,
    keep_nulls=(),
    drop_keys: bool = True,
) -> DataFrame:
    """Accepted claim lines to dispenses with pseudonymous patient ids."""
    by_member = dispenses_by_member(claims, defaults, keep_nulls, drop_keys)
    return pseudonymise(by_member, salt).select(*DISPENSE_COLUMNS)


def dispense_with_ids(claims: DataFrame, crosswalk: DataFrame, **kw) -> DataFrame:
    """Dispenses whose patientId is looked up in a member crosswalk
    (member_number, patient_id) instead of hashed."""
    by_member = dispenses_by_member(claims, **kw)
    ids = crosswalk.select(F.col("member_number").alias("memberNumber"), F.col("patient_id").alias("patientId"))
    return by_member.join(ids, "memberNumber", "inner").select(*DISPENSE_COLUMNS)


__all__ = [
    "fill_defaults", "dispenses_by_member", "medication_dispense", "pseudonymise",
    "same_day_descriptors", "sum_same_day_claims", "dispense_with_ids",
]
