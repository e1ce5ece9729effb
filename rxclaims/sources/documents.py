"""Per-patient JSON documents: files holding one JSON array of dispense records.

Documents come from a single-machine writer that prints missing values as the
bare token NaN, integers as floats and strengths as numbers, so records are
read leniently: NaN and null both give null, numeric text fields keep their
digits as text, and the fill date is parsed from its yyyy-MM-dd HH:mm:ss text.
One file is one patient's document, so each file is read whole and exploded
into records in Spark.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rxclaims.functions import parse_stored_date
from rxclaims.session import many_small_files
from rxclaims.sources.csv_lines import plain_path

# Record fields as they are read from JSON (numbers leniently, as doubles).
JSON_RECORD = T.StructType([
    T.StructField("patientId", T.StringType()),
    T.StructField("ndc9", T.StringType()),
    T.StructField("brandName", T.StringType()),
    T.StructField("genericName", T.StringType()),
    T.StructField("fillDate", T.StringType()),
    T.StructField("quantity", T.DoubleType()),
    T.StructField("daysSupply", T.DoubleType()),
    T.StructField("unitsPerDay", T.DoubleType()),
    T.StructField("dosageStrength", T.StringType()),
    T.StructField("dosageUnit", T.DoubleType()),
    T.StructField("doseForm", T.StringType()),
    T.StructField("route", T.StringType()),
])


def _known(c: Column) -> Column:
    """The text, or null where the document holds the bare token NaN, which is read with quotes around it."""
    return F.when(c != '"NaN"', c)


def _number(c: Column) -> Column:
    """The number, or null where the document holds the token NaN."""
    return F.when(~F.isnan(c), c)


def read_document_files(spark: SparkSession, root: str, file_glob: str) -> DataFrame:
    """(path relative to root, body) of files under `root` whose name matches `file_glob`.

    The name filter is applied while listing, so skipped files are never opened.
    """
    root_path = root.rstrip("/")
    if root_path.startswith("file:"):
        root_path = "/" + root_path.split(":", 1)[1].lstrip("/")
    with many_small_files(spark):
        df = (
            spark.read.option("recursiveFileLookup", "true")
            .option("pathGlobFilter", file_glob)
            .option("wholetext", "true")
            .text(root)
        )
    path = plain_path(F.col("_metadata.file_path"))
    return df.select(F.substr(path, F.lit(len(root_path) + 2)).alias("path"), F.col("value").alias("body"))


def explode_dispense_records(docs: DataFrame) -> DataFrame:
    """(path, body) documents to one typed row per record: path, idx and the twelve fields."""
    records = docs.select("path", F.posexplode(F.from_json("body", T.ArrayType(JSON_RECORD))).alias("idx", "r"))
    r = F.col("r")
    return records.select(
        "path",
        F.col("idx").cast("bigint").alias("idx"),
        _known(r["patientId"]).alias("patientId"),
        _known(r["ndc9"]).alias("ndc9"),
        _known(r["brandName"]).alias("brandName"),
        _known(r["genericName"]).alias("genericName"),
        parse_stored_date(_known(r["fillDate"])).alias("fillDate"),
        _number(r["quantity"]).alias("quantity"),
        _number(r["daysSupply"]).try_cast("bigint").alias("daysSupply"),
        _number(r["unitsPerDay"]).alias("unitsPerDay"),
        _known(r["dosageStrength"]).alias("dosageStrength"),
        _number(r["dosageUnit"]).try_cast("bigint").alias("dosageUnit"),
        _known(r["doseForm"]).alias("doseForm"),
        _known(r["route"]).alias("route"),
    )


def scan_json_records(spark: SparkSession, root: str, file_glob: str = "*.json") -> DataFrame:
    return explode_dispense_records(read_document_files(spark, root, file_glob))


def scan_patient_tree(spark: SparkSession, root: str, file_name: str = "MedicationDispense.json") -> DataFrame:
    """Records of files named exactly `file_name` at any depth under `root`."""
    return explode_dispense_records(read_document_files(spark, root, file_name))
