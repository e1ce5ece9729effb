"""Periodic runs of words against a search of every period."""

import hashlib
import random

import pyarrow as pa
import pytest

from rxclaims.llm.periodic_runs import RecentPaths, SuffixAutomaton, find_runs, periodic_runs, run_report, runs_by_text
from tests.llm.test_text_operators import DOCUMENTS, ODD, documents


def runs_of_each_period(items, least, times):
    """Stretches in which items recur one period further, without those that a shorter period has as well."""
    found = set()
    for period in range(1, len(items) // times + 1):
        at = 0
        while at + period < len(items):
            start = at
            while at + period < len(items) and items[at] == items[at + period]:
                at += 1
            length = at + period - start
            run = items[start : start + length]
            shorter = any(run[p:] == run[:-p] for p in range(1, period))
            if at > start and length >= max(least, times * period) and not shorter:
                found.add((start, length, period))
            at += at == start
    return sorted(found, key=lambda run: (run[0], run[2]))


def random_words(r):
    words = []
    while len(words) < r.randint(1, 90):
        unit = [r.randint(0, 2) for _ in range(r.randint(1, 9))]
        words += (unit * r.randint(1, 6))[: r.randint(1, 40)]
    return words


@pytest.mark.parametrize("least,times", [(4, 2), (5, 2), (6, 3), (9, 3), (24, 3), (2, 2)])
def test_runs_equal_a_search_of_every_period(least, times):
    r = random.Random(least)
    for _ in range(300):
        words = random_words(r)
        expected = runs_of_each_period(words, least, times)
        assert periodic_runs(words, least, times) == expected
        half = words[: len(words) // 2]
        texts = pa.array([" ".join(map(str, words)), "1 1 1", None, " ".join(map(str, half))])
        found = runs_by_text(texts, least, times)
        assert (found.get(0, []), found.get(3, [])) == (expected, runs_of_each_period(half, least, times))


def test_segments_tell_where_their_words_ended_before():
    r = random.Random(3)
    for _ in range(50):
        words = random_words(r)
        automaton = SuffixAutomaton(words)
        paths = RecentPaths(automaton)
        for i, state in enumerate(automaton.ends):
            for length, before in paths.access(state, i):
                suffix = words[i - length + 1 : i + 1]
                assert before == max(k for k in range(length - 1, i) if words[k - length + 1 : k + 1] == suffix)


def test_repetitions_go_and_the_first_period_stays(spark):
    texts = [*ODD, "x  y\n" + "a b c " * 9 + "z", "p " * 30 + "q r " * 15]
    found = {row.doc_id: row for row in find_runs(documents(spark, texts)).collect()}
    assert len(found) == len(texts)
    last = len(texts) - 1
    assert (found[last - 1].runs, found[last - 1].collapsed) == ([(2, 27, 3)], "x y a b c z")
    assert (found[last].runs, found[last].collapsed) == ([(0, 30, 1), (30, 30, 2)], "p q r")
    assert (found[0].runs, found[0].collapsed) == ([], "")


def test_report_names_the_run_with_the_most_periods(spark):
    texts = ["a b c " * 10 + "z " + "d e f " * 10, "a b " * 15 + "c " * 40, "a b", None]
    rows = {row.doc_id: row for row in run_report(find_runs(documents(spark, texts))).collect()}
    assert tuple(rows[0])[1:6] == (2, 0, 30, 3, 10_000)
    assert tuple(rows[1])[1:6] == (2, 30, 40, 1, 40_000)
    assert tuple(rows[2])[1:6] == tuple(rows[3])[1:6] == (0, None, None, None, None)
    assert rows[0].runs_sha256 == hashlib.sha256(b"0,30,3\n31,30,3\n").hexdigest()
    assert rows[0].collapsed_sha256 == hashlib.sha256(b"a b c z d e f").hexdigest()
    assert rows[3].runs_sha256 == rows[3].collapsed_sha256 == hashlib.sha256(b"").hexdigest()


def test_missing_and_repeated_ids_and_empty_tables(spark):
    rows = [(None, "a " * 24), (7, "b"), (7, "b")]
    found = find_runs(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((str(row.doc_id), len(row.runs)) for row in found.collect()) == [("7", 0), ("7", 0), ("None", 1)]
    assert run_report(find_runs(spark.createDataFrame([], DOCUMENTS))).count() == 0
