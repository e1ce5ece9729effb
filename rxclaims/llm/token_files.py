"""Token-id files: the ids of many documents in one array, with coded document boundaries.

A file holds, one after the other:

* the ids of its documents, as little-endian unsigned 16-bit or 32-bit numbers,
* where each document ends in that array, Elias-Fano coded with select samples,
* the documents' own ids as distances from the smallest, coded the same way,
* a JSON text with the lengths of these parts, that text's length as 8 bytes,
  and the mark TOKENIDS.

Documents stand in ascending order of their id inside a file and over the
files of a folder. A document without an id comes first.
"""

from __future__ import annotations

import json
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rxclaims.llm.elias_fano import Monotone
from rxclaims.llm.tables import stored
from rxclaims.llm.text_batches import slices
from rxclaims.llm.tokenizing import text_encoder
from rxclaims.session import new_run_dir

MARK = b"TOKENIDS"
#: A task begins another file beyond so many ids.
FILE_IDS = 1 << 26
#: Documents whose boundaries are selected at once.
TOGETHER = 1 << 14
#: Stands for a missing doc_id, before all others.
NO_ID = np.iinfo(np.int64).min
FILES = "file string, first_id long, number long, n_documents long, n_ids long"
DOCUMENTS = "doc_id long, start long, n_tokens long, ids_crc32 long"


def open_storage(path: str):
    """The file system of a path or URI, and the path in it."""
    from pyarrow import fs

    return fs.FileSystem.from_uri(path if "://" in path or not path.startswith("file:") else "file://" + path[5:])


class TokenFileWriter:
    """Writes one file; it appears under its name only once it is complete."""

    def __init__(self, path: str, width: int) -> None:
        self.storage, self.path = open_storage(path)
        self.passing = f"{self.path}.{uuid.uuid4().hex}.part"
        self.out = self.storage.open_output_stream(self.passing)
        self.width = width
        self.count = 0
        self.ends: list[np.ndarray] = []
        self.names: list[np.ndarray] = []

    def add(self, ids: np.ndarray, ends: np.ndarray, names: np.ndarray) -> None:
        """Documents whose ids end at ends; names: their own ids, the smallest number for none."""
        self.out.write(np.ascontiguousarray(ids, f"<u{self.width}"))
        self.ends.append(ends + self.count)
        self.names.append(names)
        self.count += len(ids)

    def close(self, missing: int) -> tuple[int, int]:
        """missing: how many of the first documents have no id. Returns the numbers of documents and ids."""
        names = np.concatenate(self.names)
        first = int(names[missing]) if missing < len(names) else 0
        about: dict = {"width": self.width, "ids": self.count, "missing": missing, "first": first}
        for key, values in (("ends", np.concatenate(self.ends)), ("names", names[missing:].astype(np.uint64) - np.uint64(first % (1 << 64)))):
            coded = Monotone.of(values)
            parts = coded.parts()
            about[key] = [coded.count, coded.low_bits, *map(len, parts)]
            self.out.write(b"".join(parts))
        text = json.dumps(about).encode()
        self.out.write(text + len(text).to_bytes(8, "little") + MARK)
        self.out.close()
        self.storage.move(self.passing, self.path)
        return len(names), self.count

    def drop(self) -> None:
        """Leave no file behind."""
        self.out.close()
        self.storage.delete_file(self.passing)


class TokenFile:
    """Reads one file: a document's ids by its place, without a table of all offsets."""

    def __init__(self, path: str) -> None:
        storage, inner = open_storage(path)
        self.file = storage.open_input_file(inner)
        size = self.file.size()
        tail = self.file.read_at(16, size - 16)
        if tail[8:] != MARK:
            raise ValueError(f"{path} is not a whole token-id file")
        length = int.from_bytes(tail[:8], "little")
        self.about = json.loads(self.file.read_at(length, size - 16 - length))
        self.width = self.about["width"]
        at = self.about["ids"] * self.width
        coded = []
        for key in ("ends", "names"):
            count, low_bits, *lengths = self.about[key]
            parts = []
            for n in lengths:
                parts.append(self.file.read_at(n, at))
                at += n
            coded.append(Monotone.read(count, low_bits, parts))
        self.ends, self.names = coded

    def __len__(self) -> int:
        return self.ends.count

    def between(self, start: int, end: int) -> np.ndarray:
        return np.frombuffer(self.file.read_at((end - start) * self.width, start * self.width), f"<u{self.width}")

    def ids(self, place: int) -> np.ndarray:
        """The ids of the document at a place."""
        return self.between(self.ends.select(place - 1) if place else 0, self.ends.select(place))

    def document_ids(self, start: int, stop: int) -> list[int | None]:
        """The documents' own ids from one place to another."""
        missing = self.about["missing"]
        named = self.names.run(max(start - missing, 0), max(stop - missing, 0)) + np.uint64(self.about["first"] % (1 << 64))
        return [None] * (min(stop, missing) - min(start, missing)) + named.astype(np.int64).tolist()


def range_ends(documents: DataFrame, ranges: int) -> np.ndarray:
    """Last doc_id of each range but the last one, so that all ranges hold about as many documents."""
    shares = [i / ranges for i in range(1, ranges)]
    if not shares:
        return np.zeros(0, np.int64)
    ends = documents.agg(F.percentile_approx("doc_id", shares, max(10_000, 10 * ranges))).first()[0]
    return np.array(ends or [], np.int64)


def write_token_files(documents: DataFrame, folder: str, tokenizer: str, end_id: int, width: int = 2) -> DataFrame:
    """Encode doc_id and text of documents to files in folder, and list the files.

    Every text is encoded whole (null as the empty text) and gets end_id after
    it. Texts are encoded where they are read; only their ids move, to the
    task of their range of doc_id, which sorts them and writes the range's own
    files. There are as many ranges as Spark has shuffle partitions. Repeated
    doc_ids stand together, ordered by the bytes of their ids. Other columns
    are not read. An empty table gives no file. A task that runs again
    replaces its own files by equal ones. width: bytes of an id, 2 or 4; a
    vocabulary with larger ids is refused.
    """
    if max(end_id, Tokenizer.from_file(tokenizer).get_vocab_size() - 1) >> 8 * width:
        raise ValueError(f"{tokenizer} has ids of more than {width} bytes")
    storage, inner = open_storage(folder)
    storage.create_dir(inner, recursive=True)
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    ranges = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    last_ids = range_ends(rows, ranges)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer)
        for batch in slices(batches, "text"):
            ids, offsets = encoder.encode(batch.column("text"))
            whole = np.insert(ids, offsets[1:], end_id).astype(f"<u{width}")
            ends = ((offsets + np.arange(len(offsets))) * width).astype(np.int32)
            names = batch.column("doc_id")
            place = np.searchsorted(last_ids, names.fill_null(NO_ID).to_numpy()).astype(np.int32)
            coded = pa.BinaryArray.from_buffers(pa.binary(), len(names), [None, pa.py_buffer(ends), pa.py_buffer(whole)])
            yield pa.RecordBatch.from_arrays([pa.array(place), names, coded], ["place", "doc_id", "ids"])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        writer, number, missing, done = None, 0, 0, []

        def finish() -> None:
            nonlocal writer
            first = next((int(x[0]) for x in [writer.names[0]] if not missing), None)
            done.append((path, first, task * 10_000 + number, *writer.close(missing)))
            writer = None

        try:
            for batch in slices(batches, "ids"):
                if writer is None:
                    path, missing, number = f"{folder}/ids-{task:06d}-{number:04d}.bin", 0, number + 1
                    writer = TokenFileWriter(path, width)
                names, coded = batch.column("doc_id"), batch.column("ids")
                ends = np.cumsum(pc.binary_length(coded).to_numpy(), dtype=np.int64) // width
                missing += names.null_count
                writer.add(np.frombuffer(b"".join(x.as_buffer() for x in coded), f"<u{width}"), ends, names.fill_null(NO_ID).to_numpy())
                if writer.count >= FILE_IDS:
                    finish()
            if writer is not None:
                finish()
        except BaseException:
            if writer is not None:
                writer.drop()
            raise
        yield pa.RecordBatch.from_pydict(dict(zip(("file", "first_id", "number", "n_documents", "n_ids"), map(list, zip(*done, strict=True)) if done else [[]] * 5, strict=True)), schema=FILE_SCHEMA)

    encoded = rows.mapInArrow(encode, "place int, doc_id long, ids binary").repartitionById(ranges, F.col("place"))
    return stored(encoded.select("doc_id", "ids").sortWithinPartitions("doc_id", "ids").mapInArrow(write, FILES), "token-files")


FILE_SCHEMA = pa.schema([("file", pa.string()), ("first_id", pa.int64()), ("number", pa.int64()), ("n_documents", pa.int64()), ("n_ids", pa.int64())])


def read_token_files(files: DataFrame) -> DataFrame:
    """One row for each document of the listed files, read from the files.

    start counts the ids of all documents before it, over all files; ids_crc32
    is the checksum of its ids as little-endian unsigned 32-bit numbers.
    """
    count = files.count()  # one row a file, each with up to FILE_IDS ids
    before = Window.orderBy("number").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.select("file", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("before"))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                file = TokenFile(path)
                first = base = 0
                while first < len(file):  # about four million ids at a time, or one document
                    ends = file.ends.run(first, min(first + TOGETHER, len(file))).astype(np.int64)
                    ends = ends[: max(1, int(np.searchsorted(ends, base + (1 << 22), side="right")))]
                    bounds, last = np.concatenate([[base], ends]), first + len(ends)
                    ids = memoryview(file.between(base, int(ends[-1])).astype("<u4")).cast("B")
                    cuts = ((bounds - base) * 4).tolist()
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(file.document_ids(first, last), pa.int64()),
                            pa.array(bounds[:-1] + start),
                            pa.array(np.diff(bounds)),
                            pa.array([zlib.crc32(ids[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)], pa.int64()),
                        ],
                        ["doc_id", "start", "n_tokens", "ids_crc32"],
                    )
                    first, base = last, int(ends[-1])

    return placed.repartition(max(1, count)).mapInArrow(documents, DOCUMENTS)


def token_files(spark: SparkSession, documents: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """Write documents to token-id files in a fresh shared folder and read them back."""
    return read_token_files(write_token_files(documents, new_run_dir(spark, "token-ids"), tokenizer, end_id))
