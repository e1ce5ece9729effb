"""The stored member crosswalk: get-or-create pseudonyms that never change.

New members get random UUIDs. Those values are not repeatable, so they are
committed to the store first and only then used: every output of the run sees
the same ids, and a rerun finds them stored. Of two runs that add members at
the same time, the second to commit starts again from what the first stored,
so a member never gets two ids.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxclaims.operators import claims
from rxclaims.operators.crosswalk import extend_crosswalk
from rxclaims.operators.dispense import dispense_with_ids
from rxclaims.schemas import CROSSWALK_SCHEMA
from rxclaims.sinks.snapshots import SnapshotTable


def crosswalk_store(path: str) -> SnapshotTable:
    return SnapshotTable(path, CROSSWALK_SCHEMA)


def extend_stored_crosswalk(spark: SparkSession, raw: DataFrame, store: SnapshotTable) -> int:
    """Store a pseudonym for each member of `raw` that has none yet; returns the number of a snapshot with all of them."""
    while True:
        number = store.latest(spark)
        added = extend_crosswalk(raw, store.read(spark, number)).where("is_new").persist()
        try:
            if added.isEmpty():
                return number
            if store.add(added, on=number):
                return number + 1
        finally:
            added.unpersist()


def with_new_marked(spark: SparkSession, store: SnapshotTable, number: int, since: int) -> DataFrame:
    """The rows of a snapshot, with is_new for members that an earlier one lacks."""
    known = store.read(spark, since).select("member_number", F.lit(False).alias("is_new"))
    rows = store.read(spark, number).join(known, "member_number", "left")
    return rows.select(*CROSSWALK_SCHEMA.names, F.coalesce("is_new", F.lit(True)).alias("is_new"))


def dispenses_with_stored_ids(spark: SparkSession, raw: DataFrame, store: SnapshotTable) -> DataFrame:
    """Dispenses keyed by stored random ids; the crosswalk is extended and stored first."""
    crosswalk = store.read(spark, extend_stored_crosswalk(spark, raw, store))
    return dispense_with_ids(claims.accepted_claims(raw), crosswalk)


def compare_reruns(spark: SparkSession, raw: DataFrame, store: SnapshotTable) -> DataFrame:
    """Build dispenses twice over one store; one row for each member that it holds after the first run.

    is_new: the first run added the member. first_id and second_id are the
    member's ids after each run, null if gone, and first_dispenses and
    second_dispenses the rows of each run's dispenses under that id. kept tells
    whether the ids are equal.
    """
    start = store.latest(spark)
    runs = []
    for _ in range(2):
        dispenses = dispenses_with_stored_ids(spark, raw, store)
        runs.append((store.latest(spark), dispenses.groupBy("patientId").agg(F.count("*").alias("n"))))
    (first, first_counts), (second, second_counts) = runs
    rows = with_new_marked(spark, store, first, since=start).select("member_number", "is_new", F.col("patient_id").alias("first_id"))
    again = store.read(spark, second).select("member_number", F.col("patient_id").alias("second_id"))
    rows = rows.join(again, "member_number", "left")
    for name, counts in (("first", first_counts), ("second", second_counts)):
        rows = rows.join(counts.select(F.col("patientId").alias(f"{name}_id"), F.col("n").alias(f"{name}_dispenses")), f"{name}_id", "left")
    return rows.select(
        "member_number", "is_new", "first_id", "second_id",
        *[F.coalesce(f"{name}_dispenses", F.lit(0)).alias(f"{name}_dispenses") for name in ("first", "second")],
        F.coalesce(F.col("first_id") == F.col("second_id"), F.lit(False)).alias("kept"),
    )
