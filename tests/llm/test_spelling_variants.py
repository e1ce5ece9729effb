"""Spelling variants against an edit-distance search of all pairs."""

import collections
import random
import re

import pyarrow as pa
import pytest

from rxclaims.llm import spelling_variants as variants
from rxclaims.llm.spelling_variants import letter_runs, roots, spelling_variants
from tests.llm.test_text_operators import DOCUMENTS, ODD, documents

WORD = re.compile("[A-Za-zÀ-ÿ]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words_of(texts):
    return [w.translate(LOWER) for t in texts for w in WORD.findall(t or "")]


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def grouped(texts, least_letters, least_count, times):
    n = {w: c for w, c in collections.Counter(words_of(texts)).items() if len(w) >= least_letters and c >= least_count}
    near = {w: [v for v in n if one_edit(w, v)] for w in n}
    best = {w: min(near[w], key=lambda v: (-n[v], v)) for w in n if near[w]}
    form = {w: v for w, v in best.items() if n[v] >= times * n[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return {(w, form.get(w), root(w), n[w], len(near[w]), n.get(form.get(w))) for w in n}


def random_documents(seed):
    r = random.Random(seed)
    texts = []
    for _ in range(60):
        word = "".join(r.choice("abé") for _ in range(r.randint(1, 7)))
        for times in (200, 20, 2, 1):
            texts.append(" ".join([word] * r.randint(1, times)))
            at = r.randrange(len(word))
            word = r.choice([word[:at] + word[at + 1 :], word[:at] + r.choice("abÉ÷") + word[at:], word[:at] + "c" + word[at + 1 :]]) or "a"
    return texts


@pytest.mark.parametrize("letters,count,times,tile,block", [(1, 1, 2, 1024, 256), (2, 2, 3, 4, 2), (3, 2, 10, 16, 8), (2, 1, 2, 3, 1000)])
def test_variants_equal_a_search_of_all_pairs(spark, monkeypatch, letters, count, times, tile, block):
    monkeypatch.setattr(variants, "TILE", tile)
    monkeypatch.setattr(variants, "BLOCK", block)
    texts = [*random_documents(tile), None, "", "Résumé RÉSUMÉ résumÉ x×y", "z" * 30_000, "z" * 30_001 + " z"]
    letters = max(letters, 2)
    found = spelling_variants(documents(spark, texts), letters, count, times).collect()
    assert len(found) == len({row.word for row in found})
    assert set(map(tuple, found)) == grouped(texts, letters, count, times)


def test_words_of_texts():
    texts = [*ODD, "AbÉ÷ß ÿÀ-x", "end", "Start", "ŁódźĀ Ãa"]
    assert letter_runs(pa.array(texts), 1).to_pylist() == words_of(texts)
    assert letter_runs(pa.array(texts), 3).to_pylist() == [w for w in words_of(texts) if len(w) >= 3]
    assert letter_runs(pa.array([None, ""], pa.string()), 1).to_pylist() == []


@pytest.mark.parametrize("hops", [1, 2, 3, 4, 5, 9])
def test_forms_are_followed_to_the_last(spark, hops):
    forms = spark.createDataFrame([(str(i), str(i + 1)) for i in range(hops)], "word string, form string")
    assert {row.root for row in roots(forms, hops).collect()} == {str(hops)}


def test_empty_tables_and_missing_ids(spark):
    assert spelling_variants(spark.createDataFrame([], DOCUMENTS)).count() == 0
    rows = [(None, "wondrous"), (1, "wondrous"), (1, "wondrous"), (None, None)]
    found = spelling_variants(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert list(map(tuple, found)) == [("wondrous", None, "wondrous", 3, 0, None)]
