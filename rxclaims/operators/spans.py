"""How many members filled a prescription in a span of dates, from one sketch for each fill day.

Sketches of distinct members merge without counting anyone twice, so the days
of a span give its estimate, and no claim is read again. The same claims may
be added twice: that changes no sketch.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxclaims.functions import month_start

#: Sketches keep 2^14 registers (16 KB): estimates are off by 0.8 % on average.
PRECISION = 14


def members_by_day(claims: DataFrame) -> DataFrame:
    """Accepted claim lines to one sketch of member numbers for each fill day."""
    return claims.groupBy("fillDate").agg(F.hll_sketch_agg("memberNumber", F.lit(PRECISION)).alias("members"))


def merged_days(sketches: DataFrame) -> DataFrame:
    return sketches.groupBy("fillDate").agg(F.hll_union_agg("members").alias("members"))


def month_spans(sketches: DataFrame) -> DataFrame:
    """From the first day of each month with fills to the last day of the same or any later one."""
    months = sketches.groupBy().agg(F.array_sort(F.collect_set(month_start("fillDate"))).alias("months"))
    begun = months.select("months", F.posexplode("months").alias("at", "first_day"))
    later = F.explode(F.expr("slice(months, at + 1, size(months))"))
    return begun.select("first_day", later.alias("last")).select("first_day", F.last_day("last").alias("last_day"))


def members_in_spans(sketches: DataFrame, spans: DataFrame) -> DataFrame:
    """Estimate the distinct members with fills in each span (first_day, last_day), both days included.

    Repeated spans count once; a span without fills has an estimate of 0.
    """
    spans = spans.select("first_day", "last_day").distinct()
    days = spans.where("first_day <= last_day").select("*", F.explode(F.sequence("first_day", "last_day")).alias("fillDate"))
    found = days.join(sketches, "fillDate").groupBy("first_day", "last_day").agg(F.hll_sketch_estimate(F.hll_union_agg("members")).alias("n"))
    estimate = F.coalesce("n", F.lit(0)).cast("double").alias("members_estimate")
    return spans.join(found, ["first_day", "last_day"], "left").select("first_day", "last_day", estimate)
