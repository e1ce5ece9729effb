"""Byte-level BPE by halves: encodings of neighbouring parts of a text are joined, not restarted.

A text longer than a leaf is cut in the middle, each half is encoded the same
way, and the halves are joined: a window of text around the cut is encoded
again, and grows until both its ends are fixed points of the split pattern.
At a fixed point one match of the pattern ends and the next begins whatever
stands further away, so all tokens outside the window are those of the whole
text. Decoding joins the bytes of halves in the same way.

A fixed point lies after a letter that no letter follows, after a digit that
no digit follows, and after another visible character that a digit or white
space follows. (Between such a character and a letter there may be a
contraction; white space may belong to the word after it.)
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxclaims.llm.text_batches import slices

#: The split pattern that belongs to the rank file.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
FIXED = regex.compile(r"(?<=\p{L})(?!\p{L})|(?<=\p{N})(?!\p{N})|(?<=[^\s\p{L}\p{N}])(?=[\s\p{N}])")
#: Characters that the encoder takes at once, and characters on each side of a cut that are encoded again at first.
LEAF, WINDOW = 1 << 9, 32
DIGESTS = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"


def fixed_points(text: str, low: int, high: int) -> list[int]:
    """The fixed points from low to high; one more character is read, which decides about high."""
    return [m.start() for m in FIXED.finditer(text, low, high + 1) if m.start() <= high]


class TreeEncoder:
    """Encodes and decodes texts with a file of BPE ranks; special tokens are ordinary text."""

    def __init__(self, path: str, pattern: str = PATTERN, leaf: int = LEAF, window: int = WINDOW) -> None:
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
        self.sizes = {rank: len(token) for token, rank in ranks.items()}
        self.leaf, self.window = max(1, leaf), max(1, window)

    def encode(self, text: str) -> list[int]:
        return self._encode(text, 0, len(text))

    def _encode(self, text: str, start: int, end: int) -> list[int]:
        if end - start <= self.leaf:
            return self.encoding.encode_ordinary(text[start:end])
        middle = (start + end) // 2
        return self._join(self._encode(text, start, middle), self._encode(text, middle, end), text, start, middle, end)

    def _join(self, left: list[int], right: list[int], text: str, start: int, cut: int, end: int) -> list[int]:
        """The ids of text[start:end] from those of its parts before and after cut."""
        reach = self.window
        while not (before := fixed_points(text, max(start, cut - reach), cut)) and cut - reach > start:
            reach *= 2
        first = before[-1] if before else start
        reach = self.window
        while not (after := fixed_points(text, cut + 1, min(end, cut + reach))) and cut + reach < end:
            reach *= 2
        last = after[0] if after else end
        kept = len(left) - self._tokens(reversed(left), len(text[first:cut].encode()))
        gone = self._tokens(right, len(text[cut:last].encode()))
        left[kept:] = self.encoding.encode_ordinary(text[first:last])
        left.extend(right[gone:])
        return left

    def _tokens(self, ids, size: int) -> int:
        """How many of the first ids make up so many bytes."""
        n = 0
        for i in ids:
            if size <= 0:
                break
            size -= self.sizes[i]
            n += 1
        return n

    def decode(self, ids: list[int]) -> bytes:
        if len(ids) <= self.leaf:
            return self.encoding.decode_bytes(ids)
        half = len(ids) // 2
        return self.decode(ids[:half]) + self.decode(ids[half:])


def round_trips(documents: DataFrame, ranks: str) -> DataFrame:
    """Encode doc_id and text of documents and decode the ids again.

    One row for each document: the number of ids, the SHA-256 of the decimal
    ids joined by one space, and that of the decoded bytes. A null text counts
    as empty. Other columns are not read.
    """

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TreeEncoder(ranks)
        decimal = [str(i) for i in range(max(encoder.sizes) + 1)]
        for batch in slices(batches, "text"):
            counts, ids_digests, text_digests = [], [], []
            for text in batch.column("text").to_pylist():
                ids = encoder.encode(text or "")
                counts.append(len(ids))
                ids_digests.append(hashlib.sha256(" ".join([decimal[i] for i in ids]).encode()).hexdigest())
                text_digests.append(hashlib.sha256(encoder.decode(ids)).hexdigest())
            columns = [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(ids_digests, pa.string()), pa.array(text_digests, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(digests, DIGESTS)
