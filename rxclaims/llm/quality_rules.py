"""Quality rules in a short-circuit cascade.

Base counts are taken of every text. Each rule then looks only at texts that
the rules before it have passed, so the order decides the cost, never the
verdict: a text is kept if no rule rejects it. The order comes from a sample,
on which each rule's cost and the share that it rejects are measured; the
rule that rejects most for its cost goes first.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxclaims.llm.text_batches import Words, filled, slices, sum_by_text

WINDOW = 5
#: A base check: fewer words, or a greater percentage of words in repeated windows.
LEAST_WORDS, MOST_REPEATED = 10, 20
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
VERDICTS = "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, kept boolean, failed_rule string"


def chars_of(distinct: pa.Array, pattern: str) -> np.ndarray:
    return pc.count_substring_regex(distinct, pattern).to_numpy(zero_copy_only=False)


def repeated_words(codes: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Which words lie in a window of WINDOW words that occurs more than once in their text.

    Windows are numbered exactly, by sorting pairs of numbers: a window's
    number stands for its first words and the word after them.
    """
    inside = np.zeros(len(codes), bool)
    if len(codes) < WINDOW:
        return inside
    last = len(codes) - WINDOW + 1
    number = texts[:last].astype(np.int64)
    alive = np.flatnonzero(texts[:last] == texts[WINDOW - 1 :])
    number, spread = number[alive], int(codes.max()) + 1
    for step in range(WINDOW):  # a window whose first words occur once can't be repeated
        key = number * spread + codes[alive + step]
        order = np.argsort(key, kind="stable")
        ordered = key[order]
        begins = np.concatenate([[True], ordered[1:] != ordered[:-1]])
        group = np.cumsum(begins) - 1
        often = np.bincount(group)[group] > 1 if len(group) else group.astype(bool)
        alive, number = alive[order[often]], group[often]
        if not len(alive):
            return inside
    for step in range(WINDOW):
        inside[alive + step] = True
    return inside


class Texts:
    """A slice of texts with the counts that the rules share; further measures are taken on demand."""

    def __init__(self, texts: pa.Array) -> None:
        self.texts = filled(texts)
        self.words = words = Words(self.texts)
        self.n_words = words.counts.astype(np.int64)
        self.word_chars = self.total(pc.utf8_length(words.distinct).to_numpy(zero_copy_only=False))
        self.n_symbols = self.total(chars_of(words.distinct, r"[#*$%&|<>]"))
        self.n_repeat_words = sum_by_text(repeated_words(words.codes, words.text_numbers()), words.offsets).astype(np.int64)
        self.n_dup_lines = self._repeated_lines()

    def total(self, of_distinct: np.ndarray) -> np.ndarray:
        """The sum over each text's words of a number known for each distinct word."""
        return sum_by_text(of_distinct[self.words.codes], self.words.offsets).astype(np.int64)

    def of(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The words of the texts at some places, in order, and where each text's words begin and end."""
        chosen = np.zeros(len(self.n_words), bool)
        chosen[at] = True
        return self.words.codes[np.repeat(chosen, self.n_words)], np.concatenate([[0], np.cumsum(self.n_words[at])])

    def _repeated_lines(self) -> np.ndarray:
        lines = pc.split_pattern(self.texts, "\n")
        flat = lines.flatten()
        texts = np.repeat(np.arange(len(lines)), pc.list_value_length(lines).to_numpy())
        full = pc.match_substring_regex(flat, r"[^\x20\x09-\x0D]").to_numpy(zero_copy_only=False)
        coded = flat.filter(pa.array(full)).dictionary_encode()
        texts = texts[full]
        keys = texts * (len(coded.dictionary) + 1) + coded.indices.to_numpy()
        first = np.unique(keys, return_index=True)[1]
        return np.bincount(texts, minlength=len(lines)) - np.bincount(texts[first], minlength=len(lines))

    def base_failed(self) -> np.ndarray:
        return (self.n_words < LEAST_WORDS) | (100 * self.n_repeat_words > MOST_REPEATED * self.n_words)


@dataclass(frozen=True)
class Rule:
    """rejects takes the texts and the places still open, and tells which of those it rejects."""

    name: str
    rejects: Callable[[Texts, np.ndarray], np.ndarray]


def many_symbols(t: Texts, at: np.ndarray) -> np.ndarray:
    """More than one symbol for ten words."""
    return 10 * t.n_symbols[at] > t.n_words[at]


def odd_word_length(t: Texts, at: np.ndarray) -> np.ndarray:
    """A mean word length outside 2 to 15 characters."""
    mean = t.word_chars[at] / np.maximum(1, t.n_words[at])
    return (mean < 2) | (mean > 15)


def many_repeated_lines(t: Texts, at: np.ndarray) -> np.ndarray:
    """Over three in ten lines repeat an earlier one."""
    lines = pc.count_substring(t.texts.take(pa.array(at)), "\n").to_numpy(zero_copy_only=False) + 1
    return 10 * t.n_dup_lines[at] > 3 * lines


def few_letters(t: Texts, at: np.ndarray) -> np.ndarray:
    """Fewer than seven in ten words hold a letter."""
    codes, offsets = t.of(at)
    used, codes = np.unique(codes, return_inverse=True)
    lettered = pc.match_substring_regex(t.words.distinct.take(pa.array(used)), r"\pL").to_numpy(zero_copy_only=False)
    return 10 * sum_by_text(lettered[codes], offsets) < 7 * t.n_words[at]


def one_word_dominates(t: Texts, at: np.ndarray) -> np.ndarray:
    """One word makes up over three in ten of at least fifty words."""
    found = np.zeros(len(at), bool)
    for i, place in enumerate(at):
        codes = t.words.codes[t.words.offsets[place] : t.words.offsets[place + 1]]
        found[i] = len(codes) >= 50 and 10 * np.unique(codes, return_counts=True)[1].max() > 3 * len(codes)
    return found


def stutters(t: Texts, at: np.ndarray) -> np.ndarray:
    """Over four in ten words equal the word before them."""
    codes, offsets = t.of(at)
    again = np.concatenate([[False], codes[1:] == codes[:-1]])[: len(codes)]
    again[offsets[:-1][t.n_words[at] > 0]] = False  # a text's first word follows none
    return 10 * sum_by_text(again, offsets) > 4 * t.n_words[at]


RULES = (
    Rule("many_symbols", many_symbols),
    Rule("odd_word_length", odd_word_length),
    Rule("many_repeated_lines", many_repeated_lines),
    Rule("few_letters", few_letters),
    Rule("stutters", stutters),
    Rule("one_word_dominates", one_word_dominates),
)


def best_order(texts: pa.Array, rules: tuple[Rule, ...] = RULES) -> tuple[Rule, ...]:
    """The rules by what they reject of a sample for each second that they take."""
    sample = Texts(texts)
    at = np.flatnonzero(~sample.base_failed())

    def worth(rule: Rule) -> float:
        began = time.perf_counter()
        share = rule.rejects(sample, at).mean() if len(at) else 0.0
        return share / max(time.perf_counter() - began, 1e-9)

    return tuple(sorted(rules, key=worth, reverse=True))


def cascade(texts: Texts, ordered: tuple[Rule, ...], named: tuple[Rule, ...]) -> tuple[np.ndarray, np.ndarray]:
    """Whether each text is kept, and the rule that rejects it, none if it failed at the base.

    Rules are tried as ordered, each on the texts that none before it rejected.
    Of several rules that reject a text the first of `named` is given, so the
    order changes only the cost.
    """
    failed = np.full(len(texts.n_words), None, object)
    start = at = np.flatnonzero(~texts.base_failed())
    for rule in ordered:
        at = at[~rule.rejects(texts, at)]
    kept = np.zeros(len(failed), bool)
    kept[at] = True
    gone = np.setdiff1d(start, at, assume_unique=True)
    for rule in named:
        bad = rule.rejects(texts, gone)
        failed[gone[bad]] = rule.name
        gone = gone[~bad]
    return kept, failed


def judge(documents: DataFrame, rules: tuple[Rule, ...] = RULES, sample_rows: int = 1000, sample_letters: int = 20_000) -> DataFrame:
    """Counts and verdict for doc_id and text of each document.

    Words are runs of characters other than ASCII white space. base_failed:
    fewer than 10 words, or over a fifth of the words in repeated windows of
    five. kept: no base failure and no rule rejects the text; failed_rule names
    the first of the rules that does. A null text has no words and fails; there
    is one row for each row, repeated and missing doc_ids included.
    sample_rows: texts of at most sample_letters characters on which the rules'
    order is worked out. Other columns are not read.
    """
    rows = documents.select(F.col("doc_id").cast("long"), "text")
    ordered = best_order(pa.array([r[0] for r in rows.select("text").where(F.length("text") <= sample_letters).limit(sample_rows).collect()], pa.string()), rules)

    def verdicts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            texts = Texts(batch.column("text"))
            base = texts.base_failed()
            kept, failed = cascade(texts, ordered, rules)
            counts = [pa.array(getattr(texts, name), pa.int64()) for name in COUNTS]
            columns = [batch.column("doc_id"), *counts, pa.array(base), pa.array(kept), pa.array(failed, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in VERDICTS.split(", ")])

    return rows.mapInArrow(verdicts, VERDICTS)
