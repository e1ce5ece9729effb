"""Sketch-based estimates that stay cheap at any data size.

HyperLogLog++ (approx_count_distinct) and the Greenwald-Khanna summary
(percentile_approx) are mergeable sketches: each task builds a small sketch,
and only sketches move through the shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketch (2^14 registers).
DISTINCT_RSD = 0.01
# Size of the distinct-count sketch per group (2^14 slots), which is exact for small groups.
SKETCH_BITS = 14
# Rank accuracy of the quantile sketch: relative rank error 1 / accuracy.
QUANTILE_ACCURACY = 10000


def approx_distinct_members(members: DataFrame) -> DataFrame:
    return members.agg(
        F.approx_count_distinct("member_number", DISTINCT_RSD).cast("double").alias("members_estimate")
    )


def approx_patients_per_generic(dispenses: DataFrame, key: str = "patientId") -> DataFrame:
    return (
        dispenses.where(F.col("genericName").isNotNull())
        .groupBy("genericName")
        .agg(
            F.count(F.lit(1)).alias("dispenses"),
            F.hll_sketch_estimate(F.hll_sketch_agg(key, F.lit(SKETCH_BITS))).cast("double").alias("patients_estimate"),
        )
    )


def approx_days_supply_quantiles(dispenses: DataFrame) -> DataFrame:
    q = F.percentile_approx("daysSupply", [0.5, 0.9], QUANTILE_ACCURACY)
    return (
        dispenses.where(F.col("genericName").isNotNull())
        .groupBy("genericName")
        .agg(F.count(F.lit(1)).alias("dispenses"), q.alias("_q"))
        .select(
            "genericName", "dispenses",
            F.col("_q")[0].cast("bigint").alias("p50"),
            F.col("_q")[1].cast("bigint").alias("p90"),
        )
    )
