"""Summaries over claim lines and dispenses.

All group on low-cardinality or patient keys with partial aggregation before
the shuffle; distinct counts are planned by Spark as a two-level aggregate,
so a hot key (a bulk member, a common generic) is pre-reduced on every task.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxclaims.functions import (
    DEFAULT_SALT, clean_text, derive_ndc9, fold_name, month_start, product_code_kind, pseudonym,
)
from rxclaims.operators.dispense import SAME_DAY_KEYS, with_ndc9


def dispense_line_stats(claims: DataFrame) -> DataFrame:
    """Per same-day group: exact sums, line count, reversal lines and distinct codes."""
    return (
        with_ndc9(claims)
        .groupBy(*SAME_DAY_KEYS)
        .agg(
            F.sum("quantity").alias("quantity"),
            F.sum("daysSupply").alias("daysSupply"),
            F.count(F.lit(1)).alias("lines"),
            F.count(F.when(F.col("quantity") < 0, 1)).alias("reversal_lines"),
            F.count_distinct("productId").alias("codes"),
        )
    )


def zero_total_dispenses(claims: DataFrame, salt: str = DEFAULT_SALT) -> DataFrame:
    """Dispenses whose lines net to zero quantity and zero days (fully reversed fills)."""
    stats = dispense_line_stats(claims).where((F.col("quantity") == 0) & (F.col("daysSupply") == 0))
    return stats.select(
        pseudonym("memberNumber", salt).alias("patientId"), "ndc9", "fillDate", "lines", "reversal_lines"
    )


def merged_dispense_claims(claims: DataFrame, salt: str = DEFAULT_SALT) -> DataFrame:
    """Dispenses built from two or more lines, with the number of distinct full codes merged."""
    stats = dispense_line_stats(claims).where(F.col("lines") >= 2)
    return stats.select(
        pseudonym("memberNumber", salt).alias("patientId"), "ndc9", "fillDate", "lines", "codes"
    )


def generic_utilisation(dispenses: DataFrame, key: str = "patientId") -> DataFrame:
    return (
        dispenses.where(F.col("genericName").isNotNull())
        .groupBy("genericName")
        .agg(
            F.count_distinct(key).alias("patients"),
            F.count(F.lit(1)).alias("dispenses"),
            F.sum("daysSupply").cast("bigint").alias("total_days"),
            F.sum("quantity").cast("double").alias("total_quantity"),
        )
    )


def monthly_dispense_volume(dispenses: DataFrame, key: str = "patientId") -> DataFrame:
    return (
        dispenses.groupBy(month_start("fillDate").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("dispenses"),
            F.count_distinct(key).alias("patients"),
            F.sum("daysSupply").cast("bigint").alias("total_days"),
        )
    )


def claim_runoff(claims: DataFrame) -> DataFrame:
    """How each fill month's lines and days supplied build up over the months of receipt.

    The windows run over one row per pair of months.
    """
    months = claims.groupBy(month_start("fillDate").alias("fill_month"), month_start("received_at").alias("received_month")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("daysSupply").cast("bigint").alias("days_supply")
    )
    month = Window.partitionBy("fill_month")
    to_date = month.orderBy("received_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = F.sum("days_supply").over(month)
    days = F.sum("days_supply").over(to_date)
    return months.select(
        "*", F.sum("lines").over(to_date).alias("lines_to_date"), days.alias("days_to_date"),
        F.when(total != 0, days / total).alias("completeness"),
    )


def patient_medication_profile(dispenses: DataFrame, key: str = "patientId") -> DataFrame:
    return dispenses.groupBy(key).agg(
        F.count(F.lit(1)).alias("dispenses"),
        F.count_distinct("genericName").alias("generics"),
        F.count_distinct("ndc9").alias("products"),
        F.min("fillDate").alias("first_fill"),
        F.max("fillDate").alias("last_fill"),
        F.sum("daysSupply").cast("bigint").alias("total_days"),
    )


def rejected_claim_summary(rejected: DataFrame) -> DataFrame:
    """Rejected lines per reason and month of receipt; a line counts under each of its reasons."""
    return (
        rejected.select(F.explode("reasons").alias("reason"), month_start(F.to_date("received_at")).alias("received_month"))
        .groupBy("reason", "received_month")
        .agg(F.count(F.lit(1)).alias("lines"))
    )


def late_claims(claims: DataFrame, days: int = 30, salt: str = DEFAULT_SALT) -> DataFrame:
    """Accepted lines received more than `days` days after their fill date."""
    received = F.to_date("received_at")
    late = F.datediff(received, F.col("fillDate"))
    return claims.where(late > days).select(
        "claim_seq",
        pseudonym("memberNumber", salt).alias("patientId"),
        "fillDate",
        received.alias("received_date"),
        late.cast("bigint").alias("days_late"),
        (F.col("quantity") < 0).alias("reversal"),
    )


def top_members_by_claims(claims: DataFrame, k: int = 100) -> DataFrame:
    """The k members with most accepted lines, ranked 1..k (ties by member number).

    `orderBy(...).limit(k)` plans as a per-task top-k merged on the driver, so
    only k rows per task move; the rank is then numbered over those k rows.
    """
    counts = claims.groupBy(F.col("memberNumber").alias("member_number")).agg(F.count(F.lit(1)).alias("lines"))
    top = counts.orderBy(F.col("lines").desc(), F.col("member_number").asc()).limit(k)
    w = Window.orderBy(F.col("lines").desc(), F.col("member_number").asc())
    return top.select("member_number", "lines", F.row_number().over(w).cast("int").alias("rank"))


def dispense_conservation(claims: DataFrame, dispenses_by_member: DataFrame, salt: str = DEFAULT_SALT) -> DataFrame:
    """Per patient, claim-line totals beside dispense totals; they should be equal."""
    line_totals = claims.groupBy("memberNumber").agg(
        F.sum("quantity").alias("claim_quantity"), F.sum("daysSupply").alias("claim_days")
    )
    dispense_totals = dispenses_by_member.groupBy("memberNumber").agg(
        # Back to the lines' three decimals, so that both sides are exact sums.
        F.sum(F.col("quantity").cast("decimal(28,3)")).alias("dispense_quantity"),
        F.sum("daysSupply").alias("dispense_days"),
    )
    return line_totals.join(dispense_totals, "memberNumber", "full_outer").select(
        pseudonym("memberNumber", salt).alias("patientId"),
        F.col("claim_quantity").cast("double").alias("claim_quantity"),
        F.col("dispense_quantity").cast("double").alias("dispense_quantity"),
        F.col("claim_days").cast("bigint").alias("claim_days"),
        F.col("dispense_days").cast("bigint").alias("dispense_days"),
    )


def generic_name_variants(claims: DataFrame) -> DataFrame:
    """Generic names that fold to the same text under case and spacing differences."""
    per_text = (
        claims.where(F.col("genericName").isNotNull())
        .groupBy(fold_name("genericName").alias("folded"), F.col("genericName").alias("variant"))
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    # One row per (folded, variant) after the aggregate, so each window
    # partition holds only the spellings of one name.
    variants = F.count(F.lit(1)).over(Window.partitionBy("folded"))
    return per_text.withColumn("_n", variants).where(F.col("_n") >= 2).drop("_n")


def ndc9_generic_conflicts(claims: DataFrame) -> DataFrame:
    """Product keys whose lines carry two or more distinct generic names."""
    return (
        claims.where(F.col("genericName").isNotNull())
        .groupBy(derive_ndc9("productId").alias("ndc9"))
        .agg(
            F.array_sort(F.collect_set("genericName")).alias("names"),
            F.count(F.lit(1)).alias("lines"),
        )
        .where(F.size("names") >= 2)
    )


def nonstandard_product_codes(raw: DataFrame, product_column: str) -> DataFrame:
    """Distinct product code texts that are not 11 ASCII digits, with their kind."""
    codes = raw.select(clean_text(product_column).alias("code")).where(F.col("code").isNotNull())
    return (
        codes.groupBy("code")
        .agg(F.count(F.lit(1)).alias("lines"))
        .select("code", product_code_kind("code").alias("kind"), "lines")
        .where(F.col("kind").isNotNull())
    )
