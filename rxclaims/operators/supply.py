"""Days on which patients were supplied: adherence by year, drugs taken at once or together.

Both reduce dispenses to one row per patient, generic drug and fill date
before their windows, so a window is bounded by the calendar.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _supplied(dispenses: DataFrame, key: str, days) -> DataFrame:
    """Per generic drug and fill date the day numbers of the fill, and `days` of the dispenses that supply any."""
    rows = dispenses.where(F.col("genericName").isNotNull() & F.col("fillDate").isNotNull() & (F.col("daysSupply") > 0))
    return rows.groupBy(key, "genericName", F.unix_date("fillDate").cast("bigint").alias("fill")).agg(days("daysSupply").alias("days"))


def _day(number) -> F.Column:
    return F.date_from_unix_date(number.cast("int"))


def adherence_by_year(dispenses: DataFrame, key: str = "patientId") -> DataFrame:
    """Share of days covered, per patient, generic drug and calendar year.

    Early refills add days after the supply that is still there. With D the
    running sum of days, supply up to a fill ends at D + max(fill - D before
    it), and the fill's own days are the last ones before that end. Years run
    from the first fill's to the last fill's, those without a fill included.
    """
    group = Window.partitionBy(key, "genericName")
    order = group.orderBy("fill")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    fills = (
        _supplied(dispenses, key, F.sum)
        .withColumn("total", F.sum("days").over(so_far))
        .withColumn("end", F.col("total") + F.max(F.col("fill") - F.col("total") + F.col("days")).over(so_far))
        .withColumn("first", F.min("fill").over(group))
        .withColumn("last_year", F.year(_day(F.max("fill").over(group))))
        .withColumn("next", F.coalesce(F.lead("fill").over(order), F.col("fill")))
    )
    # A fill gives the years up to the next fill, and those that its own days reach.
    last_day = F.unix_date(F.make_date("last_year", F.lit(12), F.lit(31)))
    reached = F.greatest(F.year(_day(F.col("next"))), F.year(_day(F.least(F.col("end") - 1, last_day))))
    years = fills.withColumn("year", F.explode(F.sequence(F.year(_day(F.col("fill"))), reached)))
    january = F.unix_date(F.make_date("year", F.lit(1), F.lit(1)))
    after = F.unix_date(F.make_date(F.col("year") + 1, F.lit(1), F.lit(1)))
    covered = F.greatest(F.lit(0), F.least("end", after) - F.greatest(F.col("end") - F.col("days"), january))
    return (
        years.groupBy(key, "genericName", "year")
        .agg(F.min(after - F.greatest("first", january)).cast("bigint").alias("period_days"), F.sum(covered).cast("bigint").alias("covered_days"))
        .withColumn("adherence", F.col("covered_days") / F.col("period_days"))
    )


def _spans(dispenses: DataFrame, key: str) -> DataFrame:
    """Stretches of days with supply of a drug, from start to the day before end; those of one drug never meet."""
    order = Window.partitionBy(key, "genericName").orderBy("fill")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    ends = _supplied(dispenses, key, F.max).withColumn("end", F.col("fill") + F.col("days"))
    opens = F.coalesce((F.col("fill") > F.max("end").over(before)).cast("int"), F.lit(1))
    return (
        ends.withColumn("opens", opens)
        .withColumn("span", F.sum("opens").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .groupBy(key, "genericName", "span")
        .agg(F.min("fill").alias("start"), F.max("end").alias("end"))
    )


def concurrent_medications(dispenses: DataFrame, key: str = "patientId") -> DataFrame:
    """The first day on which a patient was supplied with the most generic drugs, and their names.

    The number of drugs on a day is the running sum of spans that begin less
    those that have ended.
    """
    spans = _spans(dispenses, key)
    changes = spans.select(key, F.explode(F.array(F.struct(F.col("start").alias("day"), F.lit(1).alias("change")), F.struct(F.col("end").alias("day"), F.lit(-1).alias("change")))).alias("c"))
    daily = changes.groupBy(key, F.col("c.day").alias("day")).agg(F.sum("c.change").alias("change"))
    running = F.sum("change").over(Window.partitionBy(key).orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    peaks = daily.withColumn("drugs", running).groupBy(key).agg(F.max(F.struct("drugs", (-F.col("day")).alias("earliest"))).alias("peak"))
    peaks = peaks.select(key, F.col("peak.drugs").alias("peak_generics"), (-F.col("peak.earliest")).alias("day"))
    covering = spans.join(peaks, key).where("start <= day and day < end")
    return covering.groupBy(key, "peak_generics", _day(F.col("day")).alias("peak_date")).agg(F.sort_array(F.collect_set("genericName")).alias("generics"))


def medication_pairs(dispenses: DataFrame, key: str = "patientId") -> DataFrame:
    """Generic drugs that patients take on the same day, and how much more often than by chance.

    Of two spans that share a day, one begins inside the other. So each span is
    listed once under the month in which it begins, and once under every month
    that it covers up to the patient's last beginning; the two lists are joined
    by patient and month, which spreads a patient with very many spans over
    many tasks. Each patient counts once for a pair.
    """
    spans = _spans(dispenses, key)
    last = F.max("start").over(Window.partitionBy(key))
    until = F.least(F.col("end") - 1, F.col("last"))

    def month(day):
        return F.year(_day(day)) * 12 + F.month(_day(day))

    begun = spans.select(key, F.col("genericName").alias("begun"), "start", month(F.col("start")).alias("month"))
    covers = spans.withColumn("last", last).select(
        key, F.col("genericName").alias("taken"), F.col("start").alias("since"), "end",
        F.explode(F.sequence(month(F.col("start")), month(until))).alias("month"),
    )
    together = begun.join(covers, [key, "month"]).where("begun <> taken and since <= start and start < end")
    pairs = (
        together.select(key, F.least("begun", "taken").alias("generic_a"), F.greatest("begun", "taken").alias("generic_b"))
        .distinct().groupBy("generic_a", "generic_b").agg(F.count(F.lit(1)).alias("patients"))
    )
    takers = spans.groupBy("genericName").agg(F.count_distinct(key).alias("takers"))
    everyone = spans.agg(F.count_distinct(key)).scalar()
    for side in ("a", "b"):
        pairs = pairs.join(takers.select(F.col("genericName").alias(f"generic_{side}"), F.col("takers").alias(f"patients_{side}")), f"generic_{side}")
    by_chance = F.col("patients_a").cast("double") * F.col("patients_b")
    lift = F.col("patients").cast("double") * everyone / by_chance
    return pairs.select("generic_a", "generic_b", "patients", "patients_a", "patients_b", lift.alias("lift"))
