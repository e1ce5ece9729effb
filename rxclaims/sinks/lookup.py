"""A dispense store from which one patient's rows are read without the rest.

Rows lie in patient-hash buckets and are sorted by patient inside each file.
Row groups are small, know their first and last patient, and hold a Bloom
filter of their patients, so a scan for a few ids opens few of them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxclaims.functions import DEFAULT_SALT, pseudonym
from rxclaims.schemas import DISPENSE_SCHEMA
from rxclaims.sinks.parquet import DEFAULT_BUCKETS, patient_bucket, read_bucketed
from rxclaims.streaming.state import in_values

#: Bytes of a row group, and the number of patients in one that its filter is made for.
ROW_GROUP, PATIENTS = 8 << 20, 50_000
#: Up to so many ids are compared with the files' statistics; more are joined.
FEW = 1000


def write_lookup_store(dispenses: DataFrame, path: str, buckets: int = DEFAULT_BUCKETS, row_group: int = ROW_GROUP) -> None:
    """Replace the store at path."""
    (
        dispenses.withColumn("bucket", patient_bucket("patientId", buckets))
        .hint("rebalance", "bucket").sortWithinPartitions("bucket", "patientId", "ndc9", "fillDate")
        .write.mode("overwrite")
        .option("parquet.block.size", row_group)
        .option("parquet.bloom.filter.enabled#patientId", "true")
        .option("parquet.bloom.filter.expected.ndv#patientId", PATIENTS)
        .partitionBy("bucket").parquet(path)
    )


def find_members(
    spark: SparkSession, path: str, members: list[str], buckets: int = DEFAULT_BUCKETS, salt: str = DEFAULT_SALT
) -> DataFrame:
    """The stored dispenses of the listed member numbers, compared exactly.

    A number listed twice gives its rows once, one without dispenses none.
    buckets and salt are those that the store was written with.
    """
    numbers = spark.createDataFrame([(m,) for m in members], "member string").where("member is not null").distinct()
    ids = numbers.select(pseudonym("member", salt).alias("patientId"))
    store = read_bucketed(spark, path, DISPENSE_SCHEMA)
    if len(members) <= FEW:
        wanted = ids.select("patientId", patient_bucket("patientId", buckets).alias("bucket")).collect()
        places = in_values("bucket", sorted({r.bucket for r in wanted}))
        found = store.where(places & in_values("patientId", sorted(r.patientId for r in wanted)))
    else:
        found = store.join(ids, "patientId", "left_semi")
    return found.select(*DISPENSE_SCHEMA.names)
