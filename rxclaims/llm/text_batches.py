"""Arrow batches of texts inside a task: bounded slices, words, cached word values.

A word is a run of characters other than ASCII white space (space, \\t, \\n,
\\v, \\f, \\r). Texts repeat their words, so per-word work is done once for
each distinct word of a slice and remembered across slices.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 5 << 20
_REMEMBERED: dict[Hashable, Any] = {}


def remembered(key: Hashable, make: Callable[[], Any]) -> Any:
    """What this worker process keeps under a key from one task to the next, made where it is missing.

    Only the last key's value is kept: operators that follow each other in one
    process don't add up their memory.
    """
    if key not in _REMEMBERED:
        _REMEMBERED.clear()
        _REMEMBERED[key] = make()
    return _REMEMBERED[key]


def forget() -> None:
    """Free what earlier tasks of this worker process have kept."""
    _REMEMBERED.clear()


def slices(batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that a slice holds at most max_bytes of one text column, or one row."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def filled(texts: pa.Array) -> pa.Array:
    """The texts with null as the empty text."""
    return pc.fill_null(texts, "")


class Words:
    """The words of a slice of texts, as positions in its list of distinct words.

    codes[i] is the position of the i-th word; text t has the words
    offsets[t] to offsets[t + 1]. A null text has none.
    """

    def __init__(self, texts: pa.Array) -> None:
        parts = pc.ascii_split_whitespace(filled(texts))
        flat = parts.flatten()
        encoded = flat.dictionary_encode()
        self.distinct: pa.Array = encoded.dictionary
        codes = encoded.indices.to_numpy()
        ends = np.concatenate([[0], np.cumsum(pc.list_value_length(parts).to_numpy(), dtype=np.int64)])
        empty = pc.index(self.distinct, "").as_py()
        if empty >= 0:  # white space at either end of a text leaves an empty word
            real = codes != empty
            ends = np.concatenate([[0], np.cumsum(real, dtype=np.int64)])[ends]
            codes = codes[real]
        self.codes = codes
        self.offsets = ends

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def text_numbers(self) -> np.ndarray:
        """For each word, the number of its text in the slice."""
        return np.repeat(np.arange(len(self.counts)), self.counts)


def sum_by_text(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sums of consecutive runs of values; a text without words gets 0."""
    total = np.concatenate([np.zeros((1, *values.shape[1:])), np.cumsum(values, axis=0, dtype=np.float64)])
    return total[offsets[1:]] - total[offsets[:-1]]


def word_values(model: Any, capacity: int = 300_000) -> WordValues:
    """The values of words by a model's of_words, kept between the tasks of this worker process."""
    return remembered((id(model), capacity), lambda: WordValues(model.of_words, capacity))  # it holds the model, so no other one gets its id


class WordValues:
    """Rows of numbers for words, worked out once per word while the cache holds it.

    compute takes a list of distinct words and returns an array with one row
    for each. The cache is emptied when it would hold more than capacity words.
    """

    def __init__(self, compute: Callable[[list[str]], np.ndarray], capacity: int = 300_000) -> None:
        self.compute = compute
        self.capacity = capacity
        self.rows: dict[str, int] = {}
        self.values: np.ndarray | None = None
        self.used = 0

    def of(self, distinct: pa.Array) -> np.ndarray:
        words = distinct.to_pylist()
        if len(self.rows) + len(words) > self.capacity:
            self.rows, self.used = {}, 0
        fresh = [w for w in words if w not in self.rows]
        if fresh or self.values is None:
            new = self.compute(fresh)
            if self.values is None or self.used + len(new) > len(self.values):
                grown = np.zeros((max(2 * self.used, self.used + len(new), 1024), *new.shape[1:]), new.dtype)
                if self.used:
                    grown[: self.used] = self.values[: self.used]
                self.values = grown
            self.values[self.used : self.used + len(new)] = new
            self.rows.update(zip(fresh, range(self.used, self.used + len(new)), strict=True))
            self.used += len(new)
        rows = self.rows
        return self.values[np.fromiter((rows[w] for w in words), np.int64, len(words))]
