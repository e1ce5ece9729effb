"""Positions of records within a patient or an era.

Rows are first counted per distinct sort key (partial aggregation absorbs
repeated rows). Keys with one value of the leading sort column form a range:
counts run on inside each range, and the totals of the ranges are carried from
one to the next. So one patient's keys are numbered by as many tasks as there
are ranges, and what is in one place is a row for each range (a product or a
day). Rows get their position back with an equi-join on the key. Both joins
are merges: the sides grow with the table, and the size of a compressed file
says too little to send one of them whole to every task.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rank_within(df: DataFrame, partition: list, order: list) -> DataFrame:
    """Adds `position` = 1 + rows of the same partition strictly earlier by `order`
    (ascending, nulls first); tied rows share a position."""
    keys = partition + order
    alias = {c: f"_k{i}" for i, c in enumerate(keys)}
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))

    def earlier(count: str, within: list, by: list):
        window = Window.partitionBy(*within).orderBy(*[F.col(c).asc_nulls_first() for c in by])
        return F.coalesce(F.sum(count).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    in_range = partition + order[:1]
    ranges = counts.groupBy(*in_range).agg(F.sum("_n").alias("_total"))
    ranges = ranges.select(*[F.col(c).alias(f"_r{i}") for i, c in enumerate(in_range)], earlier("_total", partition, order[:1]).alias("_before"))
    inside = counts.withColumn("_inside", earlier("_n", in_range, order[1:]) if order[1:] else F.lit(0))
    carried = inside.join(ranges.hint("merge"), [F.col(c).eqNullSafe(F.col(f"_r{i}")) for i, c in enumerate(in_range)])
    positions = carried.select(
        *[F.col(c).alias(alias[c]) for c in keys], (F.col("_before") + F.col("_inside") + 1).cast("bigint").alias("position")
    )
    cond = [F.col(c).eqNullSafe(F.col(alias[c])) for c in keys]
    return df.join(positions.hint("merge"), cond, "inner").select(*df.columns, "position")


def order_fills_by_date(dispenses: DataFrame) -> DataFrame:
    rows = dispenses.where(
        F.col("patientId").isNotNull() & F.col("genericName").isNotNull() & F.col("fillDate").isNotNull()
    ).select("patientId", "genericName", "ndc9", "fillDate")
    return rank_within(rows, ["patientId", "genericName"], ["fillDate", "ndc9"])


def order_patient_records(dispenses: DataFrame) -> DataFrame:
    rows = dispenses.where(F.col("patientId").isNotNull()).select("patientId", "ndc9", "fillDate")
    return rank_within(rows, ["patientId"], ["ndc9", "fillDate"])
