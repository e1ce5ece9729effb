"""Packing documents into training sequences of one length, balanced by attention cost.

A piece of n tokens costs n + n * n * QUADRATIC: the layers' work grows with
its tokens, attention inside the piece with their square. A task fills the
sequences of a group of documents together:

1. Every full sequence that a long document fills alone is cut off first.
2. What is left of each document goes, longest first, to the sequence of the
   lowest cost that still has room for the whole of it.
3. What found no such room is cut over the room that is left.

The sequences of a group hold just its tokens: all have the full length but
those for the last few tokens, whose lengths are powers of two, which need no
padding either.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxclaims.llm.text_batches import slices
from rxclaims.llm.tokenizing import text_encoder

LENGTH = 2048
#: Cost of a token pair's attention against a token's other work.
QUADRATIC = 1 / 4096
#: Tokens of document ends that are packed together.
GROUP_TOKENS = 1 << 22
PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def capacities(tokens: int, length: int) -> np.ndarray:
    """Lengths of sequences that hold so many tokens exactly."""
    full, rest = divmod(tokens, length)
    return np.array([length] * full + [1 << b for b in reversed(range(rest.bit_length())) if rest >> b & 1], np.int64)


def assign(sizes: np.ndarray, length: int = LENGTH) -> list[tuple[int, int, int, int, int]]:
    """Pack pieces of the given sizes, none over length.

    Returns (piece, start in the piece, tokens, sequence, offset in it). Each
    sequence is filled from 0 without a gap.
    """
    room = capacities(int(sizes.sum()), length)
    used, cost = np.zeros(len(room), np.int64), np.zeros(len(room))
    placed, left = [], []
    for piece in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[piece])
        at = int(np.argmin(np.where(room >= size, cost, np.inf))) if size else -1
        if size and room[at] >= size:
            placed.append((piece, 0, size, at, int(used[at])))
            room[at] -= size
            used[at] += size
            cost[at] += size + size * size * QUADRATIC
        elif size:
            left.append(piece)
    open_, k = np.argsort(-room, kind="stable").tolist(), 0
    for piece in left:
        start, size = 0, int(sizes[piece])
        while start < size:
            at = open_[k]
            take = min(size - start, int(room[at]))
            placed.append((piece, start, take, at, int(used[at])))
            room[at] -= take
            used[at] += take
            start += take
            k += room[at] == 0
    return placed


def pack(documents: DataFrame, tokenizer: str, end_id: int, length: int = LENGTH) -> DataFrame:
    """Encode doc_id and text of documents and pack the ids, with end_id after each document.

    One row for each piece of a document: start and length in the document's
    ids, ids_crc32 (checksum of the piece's ids as little-endian unsigned
    32-bit numbers), doc_tokens (ids of the whole document), and where the
    piece lies: sequence_id and offset. A null text counts as empty; it still
    has its end_id. Equal rows are packed each for itself. Other columns are
    not read. Each task packs the rows that it reads, in groups of bounded
    size, so no row moves; a task that runs again gives the same pieces.
    """

    def tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer)
        sequence = TaskContext.get().partitionId() << 33
        ends: list[tuple] = []  # doc_id, start, ids, doc_tokens
        held = 0

        def rows(pieces: list[tuple]) -> pa.RecordBatch:
            columns = list(zip(*pieces, strict=True)) or [()] * 7
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], [c.split()[0] for c in PIECES.split(", ")])

        def group() -> pa.RecordBatch:
            nonlocal sequence, ends, held
            placed = assign(np.array([len(e[2]) for e in ends], np.int64), length)
            out = []
            for piece, start, size, at, offset in placed:
                name, first, ids, total = ends[piece]
                out.append((name, first + start, size, zlib.crc32(ids[start : start + size]), total, sequence + at, offset))
            sequence += 1 + max((p[3] for p in placed), default=-1)
            ends, held = [], 0
            return rows(out)

        for batch in slices(batches, "text"):
            ids, offsets = encoder.encode(batch.column("text"))
            ids = np.insert(ids, offsets[1:], end_id).astype("<u4")
            bounds = (offsets + np.arange(len(offsets))).tolist()
            full = []
            for name, a, b in zip(batch.column("doc_id").to_pylist(), bounds, bounds[1:], strict=False):
                for at in range(a, b - length + 1, length):
                    full.append((name, at - a, length, zlib.crc32(ids[at : at + length]), b - a, sequence, 0))
                    sequence += 1
                if rest := (b - a) % length:
                    ends.append((name, b - a - rest, ids[b - rest : b].copy(), b - a))
                    held += rest
                if held >= GROUP_TOKENS:
                    yield group()
            yield rows(full)
        if ends:
            yield group()

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(tasks, PIECES)
