"""Spelling variants: words one letter apart, grouped under the far more frequent form.

Two words are near if one inserted, deleted or replaced letter leads from one
to the other. Their letter counts then have a squared distance of at most two,
which one matrix product tells for a whole block of words. Only near lengths
are compared, and only words that share their first or their second half: one
edit leaves one of the halves as it is, so no near pair is missed. Blocks that
many words share are dealt to several tasks, tile by tile.

Words are runs of the letters A to Z and U+00C0 to U+00FF, with A to Z in
lower case.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxclaims.llm.tables import stored
from rxclaims.llm.text_batches import filled, slices
from rxclaims.llm.tiles import KEYS, units

#: Words of a tile, and rows of small blocks that are compared in one product.
TILE, BLOCK = 1024, 256
#: The first byte of U+00C0 to U+00FF in UTF-8.
WIDE = 0xC3


def letter_runs(texts: pa.Array, least: int) -> pa.Array:
    """The words of at least so many letters in a slice of texts."""
    data = np.frombuffer(b"\n".join(filled(texts).cast(pa.binary()).to_pylist()), np.uint8)
    data = data | (((data >= ord("A")) & (data <= ord("Z"))) * np.uint8(0x20))
    wide = data == WIDE
    letters = np.zeros(len(data) + 2, bool)
    letters[1:-1] = ((data >= ord("a")) & (data <= ord("z"))) | wide
    letters[2:-1] |= wide[:-1]
    edges = np.flatnonzero(letters[1:] != letters[:-1])
    starts, ends = edges[::2], edges[1::2]
    second = np.concatenate([[0], np.cumsum(wide)])
    long = (ends - starts) - (second[ends] - second[starts]) >= least
    starts, ends = starts[long], ends[long]
    change = np.zeros(len(data) + 1, np.int8)
    change[starts] += 1
    change[ends] -= 1
    offsets = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int64)
    return pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data[np.cumsum(change[:-1], dtype=np.int8) > 0].tobytes())])


def count_words(documents: DataFrame, least_letters: int, least_count: int) -> DataFrame:
    """Words (word, n) of a length and a number of occurrences in the text of all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = letter_runs(batch.column("text"), least_letters).value_counts()
            yield pa.RecordBatch.from_arrays([found.field("values").cast(pa.string()), found.field("counts")], ["word", "n"])

    return documents.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def halves(words: DataFrame) -> DataFrame:
    """Each word in the groups of those that share one of its halves, for its own length and the one below.

    A group of a length holds words of that length and of one letter more.
    back tells which half they share.
    """
    of_length = words.withColumn("length", F.explode(F.array(F.length("word") - 1, F.length("word"))))
    sides = of_length.withColumn("back", F.explode(F.array(F.lit(False), F.lit(True))))
    half = F.when(F.col("back"), F.expr("right(word, int(length div 2))")).otherwise(F.expr("left(word, int((length + 1) div 2))"))
    return sides.select(F.xxhash64("length", "back", half).alias("group"), F.col("word").alias("node"), "n", "length", "back", F.lit(1).alias("size"))


def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Whole pairs of tiles, small ones together up to BLOCK rows."""
    held: pa.Table | None = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        held = pa.concat_tables([held, table]) if held is not None else table
        keys = np.stack([held.column(k).to_numpy() for k in KEYS], axis=1)
        edges = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
        start = 0
        while len(edges) and start < edges[-1]:
            stop = int(edges[max(np.searchsorted(edges, start + BLOCK, side="right") - 1, np.searchsorted(edges, start, side="right"))])
            yield held.slice(start, stop - start)
            start = stop
        held = held.slice(start)
    if held is not None and len(held):
        yield held


class Block:
    """Words as Latin-1 bytes end to end, with their letter counts."""

    def __init__(self, words: list[str]) -> None:
        coded = [w.encode("latin-1") for w in words]
        self.data = np.frombuffer(b"".join(coded) + b"\0", np.uint8)
        self.lengths = np.fromiter(map(len, coded), np.int64, len(coded))
        self.starts = np.cumsum(self.lengths) - self.lengths
        rows = np.repeat(np.arange(len(words)), self.lengths)
        present, letters = np.unique(self.data[:-1], return_inverse=True)
        self.counts = np.bincount(rows * len(present) + letters, minlength=len(words) * len(present)).reshape(len(words), -1)

    def close(self) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of words, the shorter or earlier one first, whose letter counts have a squared distance of at most 2."""
        exact = np.float32 if self.lengths.max() < 1 << 11 else np.float64  # holds the squares of all counts
        counts = self.counts.astype(exact)
        half = (counts**2).sum(axis=1, keepdims=True) / 2
        ones = np.ones_like(half)
        distances = np.hstack([-counts, half, ones]) @ np.hstack([counts, ones, half]).T  # half the squared ones
        first, second = np.nonzero(distances <= 1)
        order = (self.lengths[first] < self.lengths[second]) | ((self.lengths[first] == self.lengths[second]) & (first < second))
        return first[order], second[order]

    def same_letters(self, first: np.ndarray, second: np.ndarray, skip: np.ndarray, shift: np.ndarray) -> np.ndarray:
        """How many letters of first from skip on equal those of second from skip + shift on."""
        same = np.zeros(len(first), np.int64)
        open_ = np.arange(len(first))
        at, other = self.starts[first] + skip, self.starts[second] + skip + shift
        left = np.minimum(self.lengths[first] - skip, self.lengths[second] - skip - shift)
        while len(open_ := open_[(same[open_] < left[open_])]):
            open_ = open_[self.data[at[open_] + same[open_]] == self.data[other[open_] + same[open_]]]
            same[open_] += 1
        return same

    def near(self, first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which pairs are one edit apart, and how many letters stand before it; second is at most one letter longer."""
        longer = self.lengths[second] - self.lengths[first]
        before = self.same_letters(first, second, np.zeros_like(first), np.zeros_like(first))
        differ = before < self.lengths[second]
        after = np.minimum(before + 1 - longer, self.lengths[first])
        rest = self.same_letters(first, second, after, longer)
        return differ & (rest == self.lengths[first] - after), before


def near_words(table: pa.Table) -> pa.RecordBatch:
    """For each word of a block that has near ones in its groups: their number, and the most frequent of them."""
    words = table.column("node").to_pylist()
    block = Block(words)
    n, length, back = (table.column(c).to_numpy() for c in ("n", "length", "back"))
    first, second = block.close()
    same = (block.lengths[first] == length[first]) & (block.lengths[second] - block.lengths[first] <= 1)
    for key in (*KEYS, "length", "back"):
        values = table.column(key).to_numpy()
        same &= values[first] == values[second]
    tile, other = table.column("tile").to_numpy(), (table.column("first_tile").to_numpy() != table.column("second_tile").to_numpy())
    same &= ~other[first] | (tile[first] != tile[second])  # tiles meet themselves elsewhere
    first, second = first[same], second[same]
    found, before = block.near(first, second)
    found &= (before < (length[first] + 1) // 2) == back[first]  # a pair that shares both halves counts where it shares the first
    one, two = np.concatenate([first[found], second[found]]), np.concatenate([second[found], first[found]])
    place = np.empty(len(words), np.int64)
    place[pc.sort_indices(table.column("node")).to_numpy()] = np.arange(len(words))
    order = np.lexsort((place[two], -n[two], one))
    one, two = one[order], two[order]
    rows, at, counts = np.unique(one, return_index=True, return_counts=True)
    node = table.column("node").combine_chunks()
    return pa.RecordBatch.from_arrays([node.take(pa.array(rows)), pa.array(counts), node.take(pa.array(two[at])), pa.array(n[two[at]])], ["word", "n_near", "form", "form_n"])


def roots(forms: DataFrame, hops: int) -> DataFrame:
    """Follow (word, form) to the last form of each word; no word is more than so many hops away from it."""
    reached = forms.select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(max(hops, 1)))):
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        reached = reached.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
    return reached


def spelling_variants(documents: DataFrame, least_letters: int = 7, least_count: int = 2, times: int = 10) -> DataFrame:
    """Group the words of text of all documents under the forms that they are variants of.

    One row for each distinct word of at least least_letters letters (2 or
    more) that occurs least_count times: n, its occurrences; n_near, its near
    words; form, the most frequent near word, if that occurs at least `times`
    (2 or more) as often, with its form_n (ties: the first in code-point
    order), else null; root, the last word that forms lead to, itself if there
    is none. Null texts have no words, repeated rows count again, and an empty
    table gives none. Other columns are not read.
    """
    words = stored(count_words(documents, least_letters, least_count), "words")
    compared = units(halves(words), TILE).mapInArrow(lambda batches: map(near_words, blocks(batches)), "word string, n_near long, form string, form_n long")
    best = F.min(F.when(F.col("form").isNotNull(), F.struct((-F.col("form_n")).alias("less"), "form")))
    alone = words.select("word", "n", F.lit(0).alias("n_near"), F.lit(None).cast("string").alias("form"), F.lit(None).cast("long").alias("form_n"))
    both = alone.unionByName(compared.withColumn("n", F.lit(None).cast("long")))
    grouped = both.groupBy("word").agg(F.max("n").alias("n"), F.sum("n_near").alias("n_near"), best.alias("best"))
    more = -F.col("best.less") >= times * F.col("n")
    found = stored(grouped.select("word", "n", "n_near", F.when(more, F.col("best.form")).alias("form"), F.when(more, -F.col("best.less")).alias("form_n")), "near-words")
    most = words.agg(F.max("n")).first()[0] or least_count
    hops = int(math.log(most / least_count, times) + 1e-9)
    last = roots(found.where("form is not null"), hops)
    return found.join(last, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
