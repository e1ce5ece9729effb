"""Per-patient JSON documents at exact file names: <out>/<patientId>/<name>.json.

Bodies are built in Spark; executors write them straight to the shared
output filesystem (through pyarrow's filesystem layer), each file first under
a unique temporary name and then renamed into place, so a retried or
speculative task never leaves a partial file and a rerun replaces files.
"""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxclaims.sources.csv_lines import plain_path

# Patient ids must be plain folder names: letters, digits, dot, dash and underscore.
# Spark skips folders whose name begins with an underscore or a dot.
SAFE_SEGMENT = r"^[A-Za-z0-9][A-Za-z0-9._-]*\z"


def _local_part(uri: str) -> str:
    return re.sub(r"^file:(//)?", "", uri) if uri.startswith("file:") else uri


def check_safe_ids(docs: DataFrame, key: str = "patientId") -> None:
    """Raise if any id is null or not a safe folder name (checked before anything is written)."""
    bad = docs.where(F.col(key).isNull() | ~F.col(key).rlike(SAFE_SEGMENT) | F.col(key).isin(".", ".."))
    rows = bad.select(key).limit(5).collect()
    if rows:
        raise ValueError(f"patient ids that are not safe folder names: {[r[0] for r in rows]}")


def _filesystem(root: str):
    """(pyarrow filesystem, base path) of an output root given as a path or URI."""
    from pyarrow import fs as _fs

    if root.startswith("file:"):
        return _fs.LocalFileSystem(), _local_part(root)
    if "://" in root:
        return _fs.FileSystem.from_uri(root)
    return _fs.LocalFileSystem(), root


def write_files(docs: DataFrame, root: str, path: str = "path", body: str = "body") -> None:
    """Write each row's body to <root>/<path>, creating folders and replacing files.

    Runs on the executors; a file appears only complete, through a rename.
    """
    # Resolved once here; pyarrow filesystems travel to the executors by pickling.
    filesystem, base = _filesystem(root)

    def write_partition(rows):
        import uuid as _uuid

        for row in rows:
            target = f"{base.rstrip('/')}/{row[path]}"
            folder, name = target.rsplit("/", 1)
            filesystem.create_dir(folder, recursive=True)
            tmp = f"{folder}/.{name}.{_uuid.uuid4().hex}.tmp"
            with filesystem.open_output_stream(tmp) as f:
                f.write(row[body].encode("utf-8"))
            filesystem.move(tmp, target)

    docs.select(path, body).foreachPartition(write_partition)


def write_patient_files(docs: DataFrame, out: str, file_name: str, key: str = "patientId", body: str = "body") -> None:
    """Write each row's body to <out>/<key>/<file_name>, replacing an existing file."""
    check_safe_ids(docs, key)
    rel = F.concat(F.col(key), F.lit("/" + file_name))
    write_files(docs.select(rel.alias("path"), F.col(body).alias("body")), out)


def write_json_arrays(records: DataFrame, root: str, order: list, path: str = "path", text: str = "json") -> int:
    """Write, for each distinct `path`, the JSON array of its records' texts to <root>/<path>.

    Records are spread by path and sorted by (path, *order) within each task
    (ascending, nulls first); each file is then written as its records stream
    past in Arrow batches, so a document is never gathered into one row, list
    or string, however many records it has. Each file is written under a
    unique temporary name and renamed into place when complete. Returns the
    number of files written.
    """
    rows = (
        records.select(F.col(path).alias("_path"), *order, F.col(text).alias("_text"))
        .repartition("_path")
        .sortWithinPartitions("_path", *order)
        .select("_path", "_text")
    )

    filesystem, base = _filesystem(root)

    def write_batches(batches):
        import uuid as _uuid

        import pyarrow as pa

        state = {"path": None, "stream": None, "tmp": None, "target": None}
        done = []

        def close():
            if state["stream"] is not None:
                state["stream"].write(b"]")
                state["stream"].close()
                filesystem.move(state["tmp"], state["target"])
                done.append(state["path"])
                state["stream"] = None

        def open_file(rel):
            target = f"{base.rstrip('/')}/{rel}"
            folder, name = target.rsplit("/", 1)
            filesystem.create_dir(folder, recursive=True)
            state.update(path=rel, target=target, tmp=f"{folder}/.{name}.{_uuid.uuid4().hex}.tmp")
            state["stream"] = filesystem.open_output_stream(state["tmp"])
            state["stream"].write(b"[")

        def drop():
            """Leave no partial file of a failed task behind."""
            if state["stream"] is not None:
                state["stream"].close()
                filesystem.delete_file(state["tmp"])

        try:
            write_all(batches, state, open_file, close)
        except BaseException:
            drop()
            raise
        yield pa.RecordBatch.from_arrays([pa.array(done, pa.string())], names=["path"])

    def write_all(batches, state, open_file, close):
        import pyarrow as pa
        import pyarrow.compute as pc

        for batch in batches:
            n = batch.num_rows
            if n == 0:
                continue
            paths, texts = batch.column(0), batch.column(1)
            changes = pc.indices_nonzero(pc.not_equal(paths.slice(1), paths.slice(0, n - 1))).to_pylist()
            starts = [0] + [i + 1 for i in changes]
            ends = starts[1:] + [n]
            for start, end in zip(starts, ends):
                rel = paths[start].as_py()
                if rel != state["path"] or state["stream"] is None:
                    close()
                    open_file(rel)
                else:
                    state["stream"].write(b", ")
                run = pa.ListArray.from_arrays(pa.array([0, end - start], pa.int32()), texts.slice(start, end - start))
                state["stream"].write(pc.binary_join(run, ", ")[0].as_py().encode("utf-8"))
        close()

    return rows.mapInArrow(write_batches, "path string").count()


def write_patient_json(records: DataFrame, out: str, file_name: str, order: list,
                       key: str = "patientId", text: str = "json") -> int:
    """One JSON array file per patient, <out>/<key>/<file_name>, from per-record JSON texts.

    Ids are checked to be safe folder names before anything is written.
    """
    check_safe_ids(records, key)
    rel = F.concat(F.col(key), F.lit("/" + file_name))
    return write_json_arrays(records.withColumn("_rel", rel), out, order, "_rel", text)


def read_patient_files(spark: SparkSession, out: str, file_name: str) -> DataFrame:
    """Files named exactly `file_name` anywhere under `out`, as (path relative to out, body)."""
    root = _local_part(out).rstrip("/")
    df = (
        spark.read.option("recursiveFileLookup", "true")
        .option("pathGlobFilter", file_name)
        .option("wholetext", "true")
        .text(out)
    )
    rel = F.substr(plain_path(F.col("_metadata.file_path")), F.lit(len(root) + 2))
    return df.select(rel.alias("path"), F.col("value").alias("body"))
