"""Runs of words that repeat with a period, found with a suffix automaton.

The automaton of a text's words has a tree of suffix links. Each word that is
read makes the path from the root to the state of the text so far the most
recent one: it takes the colour of the word's position, and the segments that
it covers tell where their words ended before. If that was no further back
than the segment's length, the same words stand twice in a row: a square. It
is extended to both sides as far as its period holds, which gives a run.

The tree stands still once the automaton is built. So the segments of paths
are kept as stacks on its heavy chains rather than in balanced trees; a path
crosses a logarithmic number of chains, and each segment is covered once.

Words that can't lie in a long run are left out first: in a run every window
of some words recurs one period further.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxclaims.llm.text_batches import Words, filled, slices

#: A run holds at least so many words, and its period at least so many times.
LEAST_WORDS, LEAST_TIMES = 24, 3
RUN = "struct<start: long, length: long, period: long>"
FOUND = f"doc_id long, runs array<{RUN}>, collapsed string"
MIX = np.uint64(0x9E3779B97F4A7C15)


class SuffixAutomaton:
    """States of all substrings of a sequence: their longest length and suffix link.

    ends[i] is the state of the first i + 1 items. State 0 is the empty one.
    """

    def __init__(self, items: Sequence[int]) -> None:
        lengths, links, moves = [0], [-1], [{}]
        self.ends: list[int] = []
        last = 0
        for item in items:
            new = len(lengths)
            lengths.append(lengths[last] + 1)
            moves.append({})
            links.append(0)
            at = last
            while at >= 0 and item not in moves[at]:
                moves[at][item] = new
                at = links[at]
            if at >= 0:
                target = moves[at][item]
                if lengths[target] > lengths[at] + 1:  # only its shorter strings end here too: they get a state of their own
                    copy = len(lengths)
                    lengths.append(lengths[at] + 1)
                    moves.append(dict(moves[target]))
                    links.append(links[target])
                    links[target] = copy
                    while at >= 0 and moves[at].get(item) == target:
                        moves[at][item] = copy
                        at = links[at]
                    target = copy
                links[new] = target
            self.ends.append(new)
            last = new
        self.lengths, self.links = lengths, links


class RecentPaths:
    """Where the strings of each state ended last, as coloured segments of paths from the root."""

    def __init__(self, automaton: SuffixAutomaton) -> None:
        self.lengths, self.links = automaton.lengths, automaton.links
        longest_last = np.argsort(np.array(self.lengths), kind="stable").tolist()[1:]
        sizes, heavy = [1] * len(self.lengths), [0] * len(self.lengths)
        for state in reversed(longest_last):
            up = self.links[state]
            sizes[up] += sizes[state]
            if not heavy[up] or sizes[state] > sizes[heavy[up]]:
                heavy[up] = state
        self.heads = list(range(len(self.lengths)))
        for state in longest_last:
            up = self.links[state]
            if up and heavy[up] == state:
                self.heads[state] = self.heads[up]
        self.segments: dict[int, list[tuple[int, int]]] = {}

    def access(self, state: int, position: int) -> Iterator[tuple[int, int]]:
        """Colour the path to a state with a position; yields each segment that was there: its longest length and its colour."""
        lengths, links, heads = self.lengths, self.links, self.heads
        while state:
            head, length = heads[state], lengths[state]
            stack = self.segments.setdefault(head, [])  # the segment nearest to the root comes last
            reached = 0
            while stack and stack[-1][0] <= length:
                reached, _ = stack[-1]
                yield stack.pop()
            if stack and reached < length:  # the next segment lies only partly on the path
                yield length, stack[-1][1]
            stack.append((length, position))
            state = links[head]


def periodic_runs(items: Sequence[int], least: int = LEAST_WORDS, times: int = LEAST_TIMES) -> list[tuple[int, int, int]]:
    """All runs (start, length, smallest period) of a sequence, by start and period.

    A run is a stretch that no neighbouring item extends with the same period,
    of at least `least` items and `times` (2 or more) periods.
    """
    automaton = SuffixAutomaton(items)
    paths = RecentPaths(automaton)
    known: dict[int, int] = {}  # the end of the last run of each period
    runs = []
    for position, state in enumerate(automaton.ends):
        for length, before in paths.access(state, position):
            period = position - before
            if period > length or known.get(period, -1) >= position:
                continue
            start, end = position - 2 * period + 1, position + 1
            while end < len(items) and items[end] == items[end - period]:
                end += 1
            while start and items[start - 1] == items[start - 1 + period]:
                start -= 1
            known[period] = end - 1
            if end - start >= max(least, times * period):
                runs.append((start, end - start, period))
    return sorted(runs, key=lambda run: (run[0], run[2]))


def window_size(least: int, times: int) -> int:
    """So many neighbouring words at least recur one period further in any run; a power of two."""
    recurring = min(max(least, times * period) - period for period in range(1, least + 1))
    return 1 << (recurring.bit_length() - 1)


def repeated_stretches(codes: np.ndarray, offsets: np.ndarray, least: int, times: int) -> np.ndarray:
    """Stretches of words (from, to) that hold all runs of all texts: windows in them recur within a stretch's reach."""
    size = window_size(least, times)
    texts = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    keys = (codes.astype(np.uint64) + np.uint64(1)) * MIX
    keys ^= keys >> np.uint64(29)
    width = 1
    while width < size and len(keys) > width:
        keys = keys[:-width] * MIX + (keys[width:] ^ (keys[width:] >> np.uint64(31)))
        width *= 2
    if width < size or len(keys) < 2:
        return np.zeros((0, 2), np.int64)
    inside = np.flatnonzero(texts[: len(keys)] == texts[size - 1 :])
    keys = keys[inside] + texts[inside].astype(np.uint64) * np.uint64(0xD1B54A32D192ED03)
    order = np.argsort(keys, kind="stable")
    same = np.flatnonzero(keys[order][1:] == keys[order][:-1])
    first, second = inside[order[same]], inside[order[same + 1]]
    nearest = np.full(len(codes), len(codes), np.int64)
    np.minimum.at(nearest, first, second - first)
    np.minimum.at(nearest, second, second - first)
    windows = np.flatnonzero(nearest < len(codes))
    while len(windows):
        new = np.concatenate([[True], (np.diff(windows) > size) | (np.diff(texts[windows]) > 0)])
        begins = windows[new]
        ends = windows[np.concatenate([new[1:], [True]])] + size
        lengths = ends - begins
        holds = (nearest[windows] * times <= lengths[np.cumsum(new) - 1]) & (lengths[np.cumsum(new) - 1] >= least)
        if holds.all():
            return np.stack([begins, ends], axis=1)
        windows = windows[holds]
    return np.zeros((0, 2), np.int64)


def runs_by_text(texts: pa.Array, least: int, times: int) -> dict[int, list[tuple[int, int, int]]]:
    """The runs of those texts of a slice that have any, by the text's number."""
    words = Words(texts)
    found: dict[int, list[tuple[int, int, int]]] = {}
    for begin, end in repeated_stretches(words.codes, words.offsets, least, times).tolist():
        text = int(np.searchsorted(words.offsets, begin, side="right")) - 1
        shift = begin - int(words.offsets[text])
        for start, length, period in periodic_runs(words.codes[begin:end].tolist(), least, times):
            found.setdefault(text, []).append((start + shift, length, period))
    return found


def collapsed(text: bytes, runs: list[tuple[int, int, int]]) -> bytes:
    """The words joined by one space, without those that any run repeats after its first period."""
    words = text.split()  # bytes are split at ASCII white space only
    if runs:
        depth = np.zeros(len(words) + 1, np.int64)
        for start, length, period in runs:
            depth[start + period] += 1
            depth[start + length] -= 1
        words = [words[i] for i in np.flatnonzero(np.cumsum(depth[:-1]) == 0).tolist()]
    return b" ".join(words)


def find_runs(documents: DataFrame, least: int = LEAST_WORDS, times: int = LEAST_TIMES) -> DataFrame:
    """The periodic runs of words of each document, and its text without their repetitions.

    One row for each row of doc_id and text: runs, ordered by start and period,
    with word numbers from 0; and collapsed, the other words joined by one
    space. Words are runs of characters other than ASCII white space. A null
    text has no words, a missing doc_id stays null, and an empty table gives
    none. Other columns are not read.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            texts = filled(batch.column("text"))
            found = runs_by_text(texts, least, times)
            runs = [[dict(zip(("start", "length", "period"), run, strict=True)) for run in found.get(i, ())] for i in range(len(texts))]
            short = [collapsed(text, found.get(i, [])) for i, text in enumerate(texts.cast(pa.binary()).to_pylist())]
            shape = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(runs, shape), pa.array(short, pa.binary()).cast(pa.string())], ["doc_id", "runs", "collapsed"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(find, FOUND)


def run_report(found: DataFrame) -> DataFrame:
    """What find_runs gives as one line for each document, with checksums of its runs and of its collapsed text.

    start, length, period and exponent_milli (thousandths of a period) are
    those of the run with the most periods; ties go to the smallest start, then
    period. They are null without a run.
    """
    ranked = F.transform("runs", lambda r: F.struct((r["length"] / r["period"]).alias("times"), -r["start"], -r["period"], r.alias("run")))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    most = found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), F.array_max(ranked)["run"].alias("most"), lines.alias("lines"), "collapsed")
    return most.select(
        "doc_id",
        "n_runs",
        "most.start",
        "most.length",
        "most.period",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(F.array_join("lines", ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
