"""Reports over the dispenses and eras built from the claim table.

Dispenses are built keyed by member number and every report groups on that
key; the pseudonym is applied to the (much smaller) report rows at the end.
"""

from pyspark.sql import DataFrame, SparkSession


from rxclaims import schemas as S
from rxclaims.functions import DEFAULT_SALT, clean_text
from rxclaims.operators import approx, claims, episodes, era, partials, reports, supply
from rxclaims.operators.dispense import dispenses_by_member, pseudonymise
from rxclaims.sources.tables import read_claims

MEMBER_ERA_KEY = ["memberNumber", "genericName"]


def _accepted(spark, data_dir) -> DataFrame:
    return claims.accepted_claims(read_claims(spark, data_dir))


def _dispenses(spark, data_dir) -> DataFrame:
    return dispenses_by_member(_accepted(spark, data_dir))


def dispense_versions(spark: SparkSession, data_dir: str, salt: str = DEFAULT_SALT) -> DataFrame:
    return partials.dispense_versions(_accepted(spark, data_dir), salt)


def zero_total_dispenses(spark: SparkSession, data_dir: str, salt: str = DEFAULT_SALT) -> DataFrame:
    return reports.zero_total_dispenses(_accepted(spark, data_dir), salt)


def merged_dispense_claims(spark: SparkSession, data_dir: str, salt: str = DEFAULT_SALT) -> DataFrame:
    return reports.merged_dispense_claims(_accepted(spark, data_dir), salt)


def generic_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.generic_utilisation(_dispenses(spark, data_dir), key="memberNumber")


def monthly_dispense_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_dispense_volume(_dispenses(spark, data_dir), key="memberNumber")


def patient_medication_profile(spark: SparkSession, data_dir: str, salt: str = DEFAULT_SALT) -> DataFrame:
    profile = reports.patient_medication_profile(_dispenses(spark, data_dir), key="memberNumber")
    return pseudonymise(profile, salt)


def dispense_conservation(spark: SparkSession, data_dir: str, salt: str = DEFAULT_SALT) -> DataFrame:
    accepted = _accepted(spark, data_dir)
    return reports.dispense_conservation(accepted, dispenses_by_member(accepted), salt)


def era_last_date_ties(spark: SparkSession, data_dir: str, salt: str = DEFAULT_SALT) -> DataFrame:
    return pseudonymise(episodes.era_last_date_ties(_dispenses(spark, data_dir), MEMBER_ERA_KEY), salt)


def era_gap_report(spark: SparkSession, data_dir: str, gap: int = 180, salt: str = DEFAULT_SALT) -> DataFrame:
    return pseudonymise(episodes.era_gap_report(_dispenses(spark, data_dir), gap, MEMBER_ERA_KEY), salt)


def treatment_episodes(spark: SparkSession, data_dir: str, gap: int = 180, salt: str = DEFAULT_SALT) -> DataFrame:
    return pseudonymise(episodes.treatment_episodes(_dispenses(spark, data_dir), gap, MEMBER_ERA_KEY), salt)


def overlap_adjusted_supply(spark: SparkSession, data_dir: str, salt: str = DEFAULT_SALT) -> DataFrame:
    return pseudonymise(episodes.overlap_adjusted_supply(_dispenses(spark, data_dir), MEMBER_ERA_KEY), salt)


def adherence_by_year(spark: SparkSession, data_dir: str, salt: str = DEFAULT_SALT) -> DataFrame:
    return pseudonymise(supply.adherence_by_year(_dispenses(spark, data_dir), "memberNumber"), salt)


def concurrent_medications(spark: SparkSession, data_dir: str, salt: str = DEFAULT_SALT) -> DataFrame:
    return pseudonymise(supply.concurrent_medications(_dispenses(spark, data_dir), "memberNumber"), salt)


def medication_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return supply.medication_pairs(_dispenses(spark, data_dir), "memberNumber")


def treatment_persistence(spark: SparkSession, data_dir: str, gap: int = 180) -> DataFrame:
    return episodes.treatment_persistence(_dispenses(spark, data_dir), gap, MEMBER_ERA_KEY)


def claim_runoff(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.claim_runoff(_accepted(spark, data_dir))


def eras_from_claims(spark: SparkSession, data_dir: str, salt: str = DEFAULT_SALT) -> DataFrame:
    """Eras computed in one plan from the claim table (no intermediate writes)."""
    return pseudonymise(era.medication_era(_dispenses(spark, data_dir), key="memberNumber"), salt)


def approx_distinct_members(spark: SparkSession, data_dir: str) -> DataFrame:
    members = read_claims(spark, data_dir).select(clean_text(S.MEMBER).alias("member_number"))
    return approx.approx_distinct_members(members.where(members.member_number.isNotNull()))


def approx_patients_per_generic(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_patients_per_generic(_dispenses(spark, data_dir), key="memberNumber")


def approx_days_supply_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_days_supply_quantiles(_dispenses(spark, data_dir))
