"""Line-level jobs over the raw claim table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxclaims import schemas as S
from rxclaims import functions as fn
from rxclaims.functions import DEFAULT_SALT
from rxclaims.operators import audit, claims, crosswalk, reports
from rxclaims.operators import dispense as disp
from rxclaims.sources.tables import read_claims, read_crosswalk


def select_claim_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return claims.select_claim_columns(read_claims(spark, data_dir))


def quarantine_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected lines with their reasons (accepted lines flow on to the dispense job)."""
    return claims.rejected_claims(read_claims(spark, data_dir)).select("claim_seq", "source_file", "reasons")


def distinct_members(spark: SparkSession, data_dir: str) -> DataFrame:
    return crosswalk.distinct_members(read_claims(spark, data_dir))


def generate_patient_id(spark: SparkSession, data_dir: str, salt: str = DEFAULT_SALT) -> DataFrame:
    return crosswalk.generate_patient_id(crosswalk.distinct_members(read_claims(spark, data_dir)), salt)


def attach_patient_id(spark: SparkSession, data_dir: str) -> DataFrame:
    joined = crosswalk.attach_patient_id(read_claims(spark, data_dir), read_crosswalk(spark, data_dir))
    return joined.select("claim_seq", "patient_id")


def derive_ndc9(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_claims(spark, data_dir).select("claim_seq", fn.derive_ndc9(S.PRODUCT).alias("ndc9"))


def parse_fill_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_claims(spark, data_dir).select("claim_seq", fn.parse_fill_date(S.SERVICE_DATE).alias("fillDate"))


def format_fill_date(spark: SparkSession, data_dir: str) -> DataFrame:
    d = fn.parse_fill_date(S.SERVICE_DATE)
    return read_claims(spark, data_dir).select(
        "claim_seq", fn.iso_text(d).alias("iso_text"), fn.stamp_text(d).alias("stamp_text")
    )


def fill_defaults(spark: SparkSession, data_dir: str, defaults: dict | None = None) -> DataFrame:
    parsed = claims.fill_defaults(claims.parse_claims(read_claims(spark, data_dir)), defaults)
    return parsed.select("claim_seq", "quantity", "daysSupply", "dosageStrength", "dosageUnit")


def units_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    parsed = claims.fill_defaults(claims.parse_claims(read_claims(spark, data_dir)))
    return parsed.select("claim_seq", fn.units_per_day("quantity", "daysSupply").alias("unitsPerDay"))


def drop_null_keys(spark: SparkSession, data_dir: str, enabled: bool = True) -> DataFrame:
    parsed = claims.parse_claims(read_claims(spark, data_dir))
    return claims.drop_null_keys(parsed, enabled).select("claim_seq")


def drop_identifiers(spark: SparkSession, data_dir: str, salt: str = DEFAULT_SALT) -> DataFrame:
    accepted = claims.accepted_claims(read_claims(spark, data_dir))
    return accepted.select(
        "claim_seq",
        fn.pseudonym("memberNumber", salt).alias("patientId"),
        fn.derive_ndc9("productId").alias("ndc9"),
        "fillDate", "brandName", "genericName", "quantity", "daysSupply",
        "dosageStrength", "dosageUnit", "doseForm", "route",
    )


def sum_same_day_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    sums = disp.sum_same_day_claims(claims.accepted_claims(read_claims(spark, data_dir)))
    return sums.select(
        F.col("memberNumber").alias("member_number"), "ndc9", "fillDate", "quantity", "daysSupply", "lines"
    )


def _descriptors(spark, data_dir, keep_nulls) -> DataFrame:
    out = disp.same_day_descriptors(claims.accepted_claims(read_claims(spark, data_dir)), keep_nulls)
    return out.select(
        F.col("memberNumber").alias("member_number"), "ndc9", "fillDate",
        "brandName", "genericName", "dosageStrength", "dosageUnit", "doseForm", "route",
    )


def last_non_null_by_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    return _descriptors(spark, data_dir, keep_nulls=())


def last_including_null(spark: SparkSession, data_dir: str) -> DataFrame:
    return _descriptors(spark, data_dir, keep_nulls=tuple(S.DESCRIPTORS))


def rejected_claim_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.rejected_claim_summary(claims.rejected_claims(read_claims(spark, data_dir)))


def late_claims(spark: SparkSession, data_dir: str, days: int = 30, salt: str = DEFAULT_SALT) -> DataFrame:
    return reports.late_claims(claims.accepted_claims(read_claims(spark, data_dir)), days, salt)


def top_members_by_claims(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    return reports.top_members_by_claims(claims.accepted_claims(read_claims(spark, data_dir)), k)


def generic_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.generic_name_variants(claims.accepted_claims(read_claims(spark, data_dir)))


def ndc9_generic_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.ndc9_generic_conflicts(claims.accepted_claims(read_claims(spark, data_dir)))


def nonstandard_product_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.nonstandard_product_codes(read_claims(spark, data_dir), S.PRODUCT)


def resubmitted_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.resubmitted_claims(read_claims(spark, data_dir))


def reversal_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.reversal_matching(claims.accepted_claims(read_claims(spark, data_dir)))

