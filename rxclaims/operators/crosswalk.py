"""Member numbers and their pseudonymous patient ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxclaims import schemas as S
from rxclaims.functions import DEFAULT_SALT, clean_text, pseudonym, random_patient_id


def distinct_members(raw: DataFrame) -> DataFrame:
    """Distinct non-missing member numbers, compared exactly (case and spaces count)."""
    return (
        raw.select(clean_text(S.MEMBER).alias("member_number"))
        .where(F.col("member_number").isNotNull())
        .distinct()
    )


def generate_patient_id(members: DataFrame, salt: str = DEFAULT_SALT) -> DataFrame:
    """member_number -> stable hashed patientId."""
    return members.select("member_number", pseudonym("member_number", salt).alias("patientId"))


def attach_patient_id(raw: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Each raw line with the stored patient_id of its exact member number, or null.

    A left join never drops or duplicates lines because member_number is the
    crosswalk's unique key. Spark broadcasts the crosswalk only when its
    measured size is under the broadcast threshold, and sort-merges otherwise.
    """
    ids = crosswalk.select(F.col("member_number").alias("_member"), "patient_id")
    return raw.join(ids, raw[S.MEMBER] == ids["_member"], "left").drop("_member")


def extend_crosswalk(raw: DataFrame, crosswalk: DataFrame, run_time=None) -> DataFrame:
    """Stored crosswalk rows unchanged (is_new false) plus one new random id per
    member number not yet stored (is_new true, assigned at the run time).

    The result must be written before anything joins on it: uuid() is not
    repeatable, so the stored table is the single source of truth.
    """
    stamp = (F.localtimestamp() if run_time is None else F.lit(run_time)).cast("timestamp_ntz")
    stored = crosswalk.select("member_number", "patient_id", "assigned_at", F.lit(False).alias("is_new"))
    new = (
        distinct_members(raw)
        .join(crosswalk.select("member_number"), "member_number", "left_anti")
        .select(
            "member_number",
            random_patient_id().alias("patient_id"),
            stamp.alias("assigned_at"),
            F.lit(True).alias("is_new"),
        )
    )
    return stored.unionByName(new)
