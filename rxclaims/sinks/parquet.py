"""Parquet outputs partitioned by patient or by a hash bucket of the patient."""

import os
import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rxclaims.session import many_small_files

DEFAULT_BUCKETS = 64


def _local_path(spark: SparkSession, path: str) -> str | None:
    """The plain path of a folder on a local or mounted file system, None on any other."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    store = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    uri = store.makeQualified(folder).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def _write_folders(rows: DataFrame, root: str, key: str) -> None:
    """Write rows, which are sorted by key in each task, as one file per task and value under `<root>/<key>=<value>`.

    Rows stream past in Arrow batches. A file gets its name once it is
    complete, and a repeated task replaces the files of its first attempt.
    """
    run = uuid.uuid4().hex
    escaped = r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]"""  # as Spark names the folder of a partition value

    def write(batches):
        import pyarrow as pa
        import pyarrow.compute as pc
        import pyarrow.parquet as pq
        from pyspark import TaskContext

        name = f"part-{TaskContext.get().partitionId():05d}-{run}.parquet"
        draft = f".{name}.{uuid.uuid4().hex}"
        folder, writer, files = None, None, 0

        def close():
            if writer is not None:
                writer.close()
                os.replace(f"{folder}/{draft}", f"{folder}/{name}")

        for batch in batches:
            runs = pc.run_end_encode(batch.column(key))
            values, start = batch.drop_columns([key]), 0
            for value, end in zip(runs.values.to_pylist(), runs.run_ends.to_pylist()):
                text = "__HIVE_DEFAULT_PARTITION__" if value is None else re.sub(escaped, lambda c: f"%{ord(c[0]):02X}", str(value))
                at = f"{root}/{key}={text}"
                if at != folder:
                    close()
                    os.makedirs(at, exist_ok=True)
                    folder, writer, files = at, pq.ParquetWriter(f"{at}/{draft}", values.schema), files + 1
                writer.write_batch(values.slice(start, end - start))
                start = end
        close()
        yield pa.RecordBatch.from_pydict({"files": pa.array([files], pa.int64())})

    rows.mapInArrow(write, "files long").agg(F.sum("files")).collect()


def write_by_patient(
    df: DataFrame, path: str, key: str = "patientId", mode: str = "overwrite", tasks: int | None = None,
    files_per_patient: int = 1, table: str | None = None,
) -> None:
    """One folder per patient (`patientId=<id>`), replacing all earlier output.

    Opening a file costs more than its few rows, so patients are dealt to a
    fixed number of tasks (the session's shuffle partitions if not given)
    whatever their bytes. Dispenses and eras hold few rows of one patient; for
    rows of which one patient may have very many, `files_per_patient` deals
    them to as many tasks by a hash of the row. With `table` the folder also
    becomes the catalog table of that name.

    On local and mounted file systems Spark's writer starts several processes
    for each file to set its permissions. There Spark only clears the folder
    and registers the table, and the tasks write the files through Arrow.
    """
    if mode == "ignore":
        raise ValueError("mode must be overwrite, append or error")
    spark = df.sparkSession
    tasks = tasks or int(spark.conf.get("spark.sql.shuffle.partitions"))
    share = F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in df.columns]), F.lit(files_per_patient))
    dealt = df.repartition(tasks, F.col(key), share)
    local = _local_path(spark, path)
    writer = (dealt.where(F.lit(False)) if local else dealt).write.mode(mode).option("partitionOverwriteMode", "static").partitionBy(key)
    if table:
        writer.option("path", path).saveAsTable(table, format="parquet")
    else:
        writer.parquet(path)
    if local:
        if isinstance(df.schema[key].dataType, T.StringType):
            dealt = dealt.withColumn(key, F.nullif(F.col(key), F.lit("")))  # Spark keeps both in one folder
        _write_folders(dealt.sortWithinPartitions(key), local, key)
        if table:
            spark.catalog.recoverPartitions(table)


def read_by_patient(spark: SparkSession, path: str, schema: T.StructType, key: str = "patientId") -> DataFrame:
    """A patient-partitioned dataset read back; the id comes from folder names as text.

    The schema is given so partition values are never inferred as numbers or dates.
    """
    with many_small_files(spark):
        df = spark.read.schema(schema).parquet(path)
    return df.select(*[f.name for f in schema.fields])


def patient_bucket(key: str = "patientId", n: int = DEFAULT_BUCKETS) -> F.Column:
    """Deterministic bucket 0..n-1 of a patient id (64-bit xxHash, so it never changes between runs)."""
    return F.pmod(F.xxhash64(F.col(key)), F.lit(n)).cast("int")


def write_bucketed(
    df: DataFrame, path: str, n: int = DEFAULT_BUCKETS, key: str = "patientId", mode: str = "overwrite",
    replace_all: bool = False,
) -> None:
    """Rows in `bucket=<b>` folders, b a hash of the patient id.

    Only the buckets present in `df` are replaced, so one bucket can be
    rewritten without touching the others; with `replace_all` the whole
    dataset is.
    """
    (
        df.withColumn("bucket", patient_bucket(key, n))
        .hint("rebalance", "bucket")
        .write.mode(mode)
        .option("partitionOverwriteMode", "static" if replace_all else "dynamic")
        .partitionBy("bucket")
        .parquet(path)
    )


def read_bucketed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    full = T.StructType(list(schema.fields) + [T.StructField("bucket", T.IntegerType())])
    return spark.read.schema(full).parquet(path).select(*[f.name for f in full.fields])
