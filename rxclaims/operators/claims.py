"""Claim-line validation: parse raw text fields, give reasons for rejects.

A line is rejected for, in this order: a missing member number, a missing
product code, a missing or unreadable date of service, or a present but
unreadable number. Accepted lines carry parsed values; rejected lines keep
every raw field and their reasons, so nothing is silently dropped.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxclaims import schemas as S
from rxclaims.functions import (
    clean_text, is_missing, parse_fill_date, parse_integer, parse_quantity,
)

REASONS = ["missing_member", "missing_product", "bad_date", "bad_number"]

# Columns that get a value when missing, before grouping, so a filled value
# can win as the latest one.
DEFAULTS = {"quantity": 0, "daysSupply": 0, "dosageStrength": "0"}

PARSED_COLUMNS = [
    "memberNumber", "productId", "fillDate", "brandName", "genericName", "quantity",
    "daysSupply", "dosageStrength", "dosageUnit", "doseForm", "route",
]


def select_claim_columns(raw: DataFrame) -> DataFrame:
    """claim_seq and the eleven claim fields by name; extra feed columns are dropped."""
    return raw.select("claim_seq", *S.RAW_COLUMNS)


def _bad_number():
    def present_bad(raw, parsed):
        return ~is_missing(raw) & parsed.isNull()

    return (
        present_bad(F.col(S.QUANTITY), parse_quantity(S.QUANTITY))
        | present_bad(F.col(S.DAYS), parse_integer(S.DAYS))
        | present_bad(F.col(S.UNIT_DOSE), parse_integer(S.UNIT_DOSE))
    )


def _checks():
    """(reason, condition) pairs, in the order reasons are listed."""
    return [
        ("missing_member", is_missing(S.MEMBER)),
        ("missing_product", is_missing(S.PRODUCT)),
        ("bad_date", parse_fill_date(S.SERVICE_DATE).isNull()),
        ("bad_number", _bad_number()),
    ]


def reasons_column():
    """Array of rejection reasons of a raw line, in fixed order; empty if accepted."""
    return F.array_compact(F.array(*[F.when(cond, F.lit(reason)) for reason, cond in _checks()]))


def is_accepted():
    """True when a raw line has no rejection reason (no array is built per line)."""
    accepted = F.lit(True)
    for _, cond in _checks():
        accepted = accepted & ~cond
    return accepted


def parse_claims(raw: DataFrame) -> DataFrame:
    """Every raw line with its parsed values and its rejection reasons.

    Raw columns are kept beside the parsed ones; Catalyst prunes whichever a
    consumer does not use. Missing numbers parse to null here; quantity and
    days get their defaults in `accepted_claims` and `fill_defaults`.
    """
    return raw.select(
        "claim_seq", "source_file", "received_at", *S.RAW_COLUMNS,
        clean_text(S.MEMBER).alias("memberNumber"),
        clean_text(S.PRODUCT).alias("productId"),
        parse_fill_date(S.SERVICE_DATE).alias("fillDate"),
        clean_text(S.BRAND).alias("brandName"),
        clean_text(S.GENERIC).alias("genericName"),
        parse_quantity(S.QUANTITY).alias("quantity"),
        parse_integer(S.DAYS).alias("daysSupply"),
        clean_text(S.STRENGTH).alias("dosageStrength"),
        parse_integer(S.UNIT_DOSE).alias("dosageUnit"),
        clean_text(S.DOSE_FORM).alias("doseForm"),
        clean_text(S.ROUTE).alias("route"),
        reasons_column().alias("reasons"),
    )


def fill_defaults(parsed: DataFrame, defaults: dict | None = None) -> DataFrame:
    """Give missing fields their default; unreadable fields stay null.

    `defaults` maps parsed column names to values; by default quantity and
    days supply become 0 and a missing strength becomes '0'.
    """
    defaults = DEFAULTS if defaults is None else defaults
    raw_of = {p: r for r, p in S.RAW_TO_PARSED.items()}
    out = parsed
    for name, value in defaults.items():
        raw = raw_of[name]
        target = parsed.schema[name].dataType
        out = out.withColumn(
            name, F.when(is_missing(raw), F.lit(value).cast(target)).otherwise(F.col(name))
        )
    return out


def accepted_claims(raw: DataFrame) -> DataFrame:
    """Lines with no rejection reason, with parsed values; missing quantity and days are 0."""
    parsed = parse_claims(raw).where(is_accepted())
    parsed = fill_defaults(parsed, {"quantity": 0, "daysSupply": 0})
    return parsed.select("claim_seq", "source_file", "received_at", *PARSED_COLUMNS)


def rejected_claims(raw: DataFrame) -> DataFrame:
    """Lines with at least one reason, with all raw fields and the reasons."""
    return (
        parse_claims(raw)
        .where(~is_accepted())
        .select("claim_seq", "source_file", "received_at", *S.RAW_COLUMNS, "reasons")
    )


def quarantine_claims(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected) views of the same raw lines."""
    return accepted_claims(raw), rejected_claims(raw)


def drop_null_keys(parsed: DataFrame, enabled: bool = True) -> DataFrame:
    """Drop lines whose member, product or fill date is missing, before grouping."""
    if not enabled:
        return parsed
    return parsed.where(
        F.col("memberNumber").isNotNull()
        & F.col("productId").isNotNull()
        & F.col("fillDate").isNotNull()
    )
