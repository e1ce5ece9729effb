"""Pick up CSV claim files as they land and turn them into claim rows, each file once.

The text file source discovers new files and records them in its checkpoint.
The handler numbers the lines of each batch by their place in its scan (see
rxclaims.sources.csv_lines), skips any file name already ingested, and writes
the rows under the batch's own partition, so a replayed batch rewrites the
same rows. File names never pass through one place, so a batch may hold many
files; as each batch has a fixed cost, few large ones are cheaper.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rxclaims.sources.csv_lines import bind_by_header, number_lines, text_with_place
from rxclaims.streaming.state import overwrite_partitions, read_state

FILES_PER_BATCH = 100_000

INGEST_COLUMNS = [
    "file_name", "line_no", "malformed", "mbr01_member_number", "clm09_date_of_service",
    "clm10_product_service_identification", "clm11_product_service_name", "clm12_product_service_generic_name",
    "clm14_decimal_quantity_dispensed", "clm15_days_supply", "clm27_unit_dose_indicator",
    "drg13_route_description", "drg14_strength", "drg25_dosage_form",
]

INGEST_SCHEMA = T.StructType(
    [T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType()),
     T.StructField("malformed", T.BooleanType())]
    + [T.StructField(c, T.StringType()) for c in INGEST_COLUMNS[3:]]
    + [T.StructField("batch", T.LongType())]
)


class CsvIngest:
    def __init__(self, landing: str, table: str):
        self.landing = landing.rstrip("/")
        self.table = table

    def stream(self, spark: SparkSession, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
        return text_with_place(
            spark.readStream.option("maxFilesPerTrigger", files_per_batch)
            .option("maxFileAge", "36500d")
            .option("recursiveFileLookup", "true")
            .text(self.landing)
        )

    def handle_batch(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        lines = number_lines(batch, self.landing)
        done = read_state(spark, self.table, INGEST_SCHEMA).where(F.col("batch") != batch_id).select("file_name").distinct()
        rows = bind_by_header(lines.select("file_name", "line_no", "line")).join(done, "file_name", "left_anti")
        overwrite_partitions(rows.withColumn("batch", F.lit(batch_id).cast("bigint")), self.table, "batch")

    def result(self, spark: SparkSession) -> DataFrame:
        return read_state(spark, self.table, INGEST_SCHEMA).select(*INGEST_COLUMNS)

    def run_available(self, spark: SparkSession, checkpoint: str, files_per_batch: int = FILES_PER_BATCH) -> None:
        query = (
            self.stream(spark, files_per_batch).writeStream.foreachBatch(self.handle_batch)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
        )
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
