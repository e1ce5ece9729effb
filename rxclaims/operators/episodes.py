"""Time structure inside an era: gaps, treatment episodes, supply carried forward.

Every window here runs over one patient and generic drug after the rows have
been reduced to distinct fill dates (or to dispenses, whose key includes the
date), so a window partition is bounded by the calendar, not by the number
of claim lines a patient has.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ERA_KEY = ["patientId", "genericName"]


def _with_generic(dispenses: DataFrame) -> DataFrame:
    return dispenses.where(F.col("genericName").isNotNull() & F.col("fillDate").isNotNull())


def _distinct_dates(dispenses: DataFrame, key) -> DataFrame:
    return (
        _with_generic(dispenses)
        .groupBy(*key, "fillDate")
        .agg(F.count(F.lit(1)).alias("dispenses"), F.sum("daysSupply").alias("days_supply"))
    )


def _gap_days(key) -> F.Column:
    w = Window.partitionBy(*key).orderBy("fillDate")
    return F.datediff(F.col("fillDate"), F.lag("fillDate").over(w))


def era_gap_report(dispenses: DataFrame, gap: int = 180, key=ERA_KEY) -> DataFrame:
    """Per era: distinct fill dates, the longest gap between consecutive dates,
    and how many gaps exceed `gap` days."""
    dates = _distinct_dates(dispenses, key).withColumn("_gap", _gap_days(key))
    return dates.groupBy(*key).agg(
        F.count(F.lit(1)).alias("fill_dates"),
        F.coalesce(F.max("_gap"), F.lit(0)).cast("bigint").alias("max_gap_days"),
        F.count(F.when(F.col("_gap") > gap, 1)).alias("long_gaps"),
    )


def treatment_episodes(dispenses: DataFrame, gap: int = 180, key=ERA_KEY) -> DataFrame:
    """Split each era wherever fills stop for more than `gap` days.

    A new episode starts at the first fill date and at every date more than
    `gap` days after the previous distinct date; episodes are numbered 1, 2, ...
    """
    w_order = Window.partitionBy(*key).orderBy("fillDate")
    dates = _distinct_dates(dispenses, key).withColumn("_gap", _gap_days(key))
    starts = F.when(F.col("_gap").isNull() | (F.col("_gap") > gap), 1).otherwise(0)
    numbered = dates.withColumn(
        "episode", F.sum(starts).over(w_order.rowsBetween(Window.unboundedPreceding, 0)).cast("int")
    )
    return numbered.groupBy(*key, "episode").agg(
        F.min("fillDate").alias("start_date"),
        F.max("fillDate").alias("end_date"),
        F.sum("dispenses").cast("bigint").alias("dispenses"),
        F.coalesce(F.sum("days_supply"), F.lit(0)).cast("bigint").alias("days_supply"),
    )


def treatment_persistence(dispenses: DataFrame, gap: int = 180, key=ERA_KEY) -> DataFrame:
    """Share of patients still on a drug after so many days of their first episode (Kaplan-Meier).

    An episode whose last fill is more than `gap` days before the latest fill
    of all has ended; others may still run and leave the patients at risk at
    their duration. One row per generic drug and duration at which an episode
    ended. The windows run over one row per drug and duration.
    """
    latest = dispenses.agg(F.max("fillDate")).scalar()
    ended = F.col("end_date") < F.date_sub(latest, gap)
    durations = (
        treatment_episodes(dispenses, gap, key).where("episode = 1")
        .groupBy("genericName", F.datediff("end_date", "start_date").cast("bigint").alias("day"))
        .agg(F.count(F.lit(1)).alias("episodes"), F.count(F.when(ended, 1)).alias("ended"))
    )
    drug = Window.partitionBy("genericName")
    at_risk = F.sum("episodes").over(drug.orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ends = durations.withColumn("at_risk", at_risk).where("ended > 0")
    to_date = drug.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    persistence = F.product((F.col("at_risk") - F.col("ended")) / F.col("at_risk")).over(to_date)
    return ends.select("genericName", "day", "at_risk", "ended", persistence.alias("persistence"))


def overlap_adjusted_supply(dispenses: DataFrame, key=ERA_KEY) -> DataFrame:
    """When supply runs out if early refills are carried forward.

    Dispense i covers max(days_i, 0) days from s_i = max(fill_i, e_(i-1)), so
    e_n = D_n + max_j (fill_j - D_(j-1)) with D the running sum of covered
    days in (fillDate, ndc9) order. The intervals never overlap, so the
    uncovered days are the span from the first fill to e_n minus D_n.
    """
    rows = _with_generic(dispenses).select(
        *key, "fillDate", "ndc9", F.greatest(F.col("daysSupply"), F.lit(0)).alias("_d")
    )
    w = Window.partitionBy(*key).orderBy("fillDate", "ndc9")
    before = F.coalesce(F.sum("_d").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    rows = rows.withColumn("_start_minus_before", F.datediff("fillDate", F.lit("1970-01-01")) - before)
    agg = rows.groupBy(*key).agg(
        F.sum("_d").alias("_total"),
        F.max("_start_minus_before").alias("_best"),
        F.min("fillDate").alias("_first"),
    )
    end = F.date_add(F.lit("1970-01-01").cast("date"), (F.col("_best") + F.col("_total")).cast("int"))
    return agg.select(
        *key,
        end.alias("supply_end"),
        (F.datediff(end, "_first") - F.col("_total")).cast("bigint").alias("uncovered_days"),
    )


def era_last_date_ties(dispenses: DataFrame, key=ERA_KEY) -> DataFrame:
    """Eras whose last fill date holds two or more dispenses, with the tie winner.

    Two aggregates instead of a join: per date, then the latest date per era.
    """
    per_date = (
        _with_generic(dispenses)
        .groupBy(*key, "fillDate")
        .agg(F.count(F.lit(1)).alias("tied"), F.max("ndc9").alias("winner_ndc9"))
    )
    last = per_date.groupBy(*key).agg(
        F.max(F.struct("fillDate", "tied", "winner_ndc9")).alias("_last")
    )
    return last.select(
        *key,
        F.col("_last.fillDate").alias("lastFillDate"),
        F.col("_last.tied").alias("tied"),
        F.col("_last.winner_ndc9").alias("winner_ndc9"),
    ).where(F.col("tied") >= 2)
