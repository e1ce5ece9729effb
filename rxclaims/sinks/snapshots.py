"""Tables that several writers extend safely: numbered snapshots on shared storage.

Each commit adds a folder of rows, and a small file commits/<number> that
names it. That file can be created only once, so of two writers who build on
the same snapshot one fails, reads the new one and tries again. Nothing is
locked: what a killed writer leaves behind is never read. Rows are not
changed, and every earlier snapshot stays readable.
"""

import json
import os
import re
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from rxclaims.streaming.state import read_state

COMMIT_SCHEMA = T.StructType([
    T.StructField("number", T.LongType()),
    T.StructField("folder", T.StringType()),
    T.StructField("complete", T.BooleanType()),
])
#: After so many folders the next commit writes all rows together.
MOST_FOLDERS = 100


def create_once(spark: SparkSession, path: str, text: str) -> bool:
    """Create a file with a text, all at once; false if it exists already.

    Local and mounted paths use a hard link, others a rename that doesn't
    replace. Both are atomic on file systems, as are renames on HDFS.
    """
    folder, name = path.rsplit("/", 1)
    draft = f"{folder}/.{name}.{uuid.uuid4().hex}"
    local = re.sub(r"^file:(//)?", "", path)
    if "://" not in local:
        draft = re.sub(r"^file:(//)?", "", draft)
        os.makedirs(os.path.dirname(local), exist_ok=True)
        with open(draft, "w", encoding="utf-8") as file:
            file.write(text)
        try:
            os.link(draft, local)
        except FileExistsError:
            return False
        finally:
            os.unlink(draft)
        return True
    return _rename_once(spark, draft, path, text)


def _rename_once(spark: SparkSession, draft: str, path: str, text: str) -> bool:
    hadoop, settings = spark._jvm.org.apache.hadoop.fs, spark._jsc.hadoopConfiguration()
    source, target = hadoop.Path(draft), hadoop.Path(path)
    stream = target.getFileSystem(settings).create(source, False)
    stream.write(bytearray(text, "utf-8"))
    stream.close()
    kinds = getattr(hadoop, "Options$Rename")
    keep = spark.sparkContext._gateway.new_array(kinds, 1)
    keep[0] = kinds.NONE
    try:
        hadoop.FileContext.getFileContext(target.toUri(), settings).rename(source, target, keep)
    except Py4JJavaError as error:
        if "FileAlreadyExistsException" not in str(error.java_exception):
            raise
        target.getFileSystem(settings).delete(source, False)
        return False
    return True


class SnapshotTable:
    """A table under root with rows of one schema."""

    def __init__(self, root: str, schema: T.StructType):
        self.root = root.rstrip("/")
        self.schema = schema

    def _commits(self, spark: SparkSession) -> list:
        """The commits by number; one small row for each."""
        try:
            rows = spark.read.schema(COMMIT_SCHEMA).json(f"{self.root}/commits").collect()
        except Exception as error:  # the table is new
            if getattr(error, "getCondition", lambda: "")() != "PATH_NOT_FOUND":
                raise
            rows = []
        return sorted(rows, key=lambda row: row.number)

    def latest(self, spark: SparkSession) -> int:
        """The number of the current snapshot, 0 if nothing was committed."""
        return max((row.number for row in self._commits(spark)), default=0)

    def _folders(self, spark: SparkSession, number: int) -> list[str]:
        commits = [row for row in self._commits(spark) if row.number <= number]
        start = max((i for i, row in enumerate(commits) if row.complete), default=0)
        return [f"{self.root}/{row.folder}" for row in commits[start:]]

    def read(self, spark: SparkSession, number: int) -> DataFrame:
        """The rows of a snapshot."""
        folders = self._folders(spark, number)
        return spark.read.schema(self.schema).parquet(*folders) if folders else spark.createDataFrame([], self.schema)

    def add(self, rows: DataFrame, on: int) -> bool:
        """Commit rows on top of a snapshot; false, with nothing added, if another commit was first."""
        spark = rows.sparkSession
        folder = f"rows/{uuid.uuid4().hex}"
        rows.select(*self.schema.names).write.parquet(f"{self.root}/{folder}")
        complete = len(self._folders(spark, on)) >= MOST_FOLDERS
        if complete:
            everything = f"rows/{uuid.uuid4().hex}"
            self.read(spark, on).unionByName(read_state(spark, f"{self.root}/{folder}", self.schema)).write.parquet(f"{self.root}/{everything}")
            folder = everything
        commit = {"number": on + 1, "folder": folder, "complete": complete}
        return create_once(spark, f"{self.root}/commits/{on + 1}.json", json.dumps(commit))
