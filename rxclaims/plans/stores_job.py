"""Stores that answer later questions without another look at the claims."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from rxclaims.functions import DEFAULT_SALT, month_start
from rxclaims.operators import claims, spans
from rxclaims.operators.dispense import medication_dispense
from rxclaims.session import grouped_reads, new_run_dir
from rxclaims.sinks.lookup import find_members, write_lookup_store
from rxclaims.sources.tables import read_claims
from rxclaims.streaming.state import in_values, overwrite_partitions, read_state, staged


def patient_lookup(spark: SparkSession, data_dir: str, members: tuple[str, ...] = ("W0000000007",), salt: str = DEFAULT_SALT) -> DataFrame:
    """Store all dispenses for lookups, then find those of a few members."""
    store = new_run_dir(spark, "dispense-lookup")
    with grouped_reads(spark):
        write_lookup_store(medication_dispense(claims.accepted_claims(read_claims(spark, data_dir)), salt), store)
    return find_members(spark, store, list(members), salt=salt)


def add_member_days(spark: SparkSession, accepted: DataFrame, store: str) -> None:
    """Merge the members of claim lines into the stored sketches of their fill days.

    Only the months of those days are written again. Adding the same lines
    twice changes nothing.
    """
    new = staged(spark, spans.members_by_day(accepted).withColumn("month", month_start("fillDate")), new_run_dir(spark, "member-days"))
    months = [r.month for r in new.select("month").distinct().collect()]
    if months:
        stored = read_state(spark, store, new.schema).where(in_values("month", months))
        merged = spans.merged_days(stored.unionByName(new)).withColumn("month", month_start("fillDate"))
        overwrite_partitions(staged(spark, merged, new_run_dir(spark, "member-days")), store, "month", rebalance=True)


def member_days(spark: SparkSession, store: str) -> DataFrame:
    return read_state(spark, store, spark.createDataFrame([], "fillDate date, members binary, month date").schema)


def members_in_date_spans(spark: SparkSession, data_dir: str, dates: list[tuple[dt.date, dt.date]] | None = None) -> DataFrame:
    """Store a sketch of members for each fill day, then estimate the members of all spans of whole months, or of the given dates."""
    store = new_run_dir(spark, "member-days")
    add_member_days(spark, claims.accepted_claims(read_claims(spark, data_dir)), store)
    sketches = member_days(spark, store)
    asked = spans.month_spans(sketches) if dates is None else spark.createDataFrame(dates, "first_day date, last_day date")
    return spans.members_in_spans(sketches, asked)
