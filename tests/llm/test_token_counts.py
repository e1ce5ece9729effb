"""Token counts against the tokenizers library, and merges against merging pairs one by one."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from rxclaims.llm.token_counts import Merges, TokenCounter, token_counts
from rxclaims.llm.tokenizing import byte_letters
from tests.llm.test_text_operators import DOCUMENTS, ODD, documents, in_folder, random_texts

VOCABULARY = "byte_bpe_50k.json"
SPECIAL = ["<|endoftext|>", "a  <|endoftext|> b<|endoftext|><|endoftext|>", "<|endof", "text|>", "    <|endoftext|>    ", "<|endoftext", "|>"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(in_folder(VOCABULARY))


def test_counts_are_the_librarys(library):
    r = random.Random(5)
    spaces = ["a    ", "b", "    ", "\xa0c", "é \xa0", "ế ア　い \x85 x", " \x00 \x1f "]
    unbroken = ["".join(r.choice("abcdehinorst") for _ in range(n)) for n in (100, 5000)] + ["a" * 999, "ab" * 500, "ア" * 300]
    texts = ODD + SPECIAL + spaces + unbroken + random_texts(3000, seed=2)
    counts = TokenCounter(in_folder(VOCABULARY), capacity=100).count(pa.array(texts))
    assert counts.tolist() == [len(library.encode(t or "", add_special_tokens=False).ids) for t in texts]


def one_by_one(symbols, ranks):
    """Merge the first of the lowest-ranked pairs until none has a rank."""
    symbols = list(symbols)
    while True:
        known = [(ranks[pair], i) for i, pair in enumerate(zip(symbols, symbols[1:], strict=False)) if pair in ranks]
        if not known:
            return len(symbols)
        _, i = min(known)
        symbols[i : i + 2] = ["".join(symbols[i : i + 2])]


def test_merging_together_equals_merging_one_by_one():
    r = random.Random(7)
    letters = list(byte_letters().values())
    for _ in range(40):
        made, merges = ["a", "b", "c"], []
        while len(merges) < 12:
            pair = (r.choice(made), r.choice(made))
            if "".join(pair) not in made:
                merges.append(pair)
                made.append("".join(pair))
        vocabulary = {s: i for i, s in enumerate([*letters, *made[3:]])}
        words = ["".join(r.choice("aabc") for _ in range(r.randint(1, 25))) for _ in range(50)]
        found = Merges(vocabulary, merges).surviving(np.array([vocabulary[c] for w in words for c in w]), np.array([len(w) for w in words]))
        ranks = {pair: i for i, pair in enumerate(merges)}
        assert found.tolist() == [one_by_one(w, ranks) for w in words]


def test_rows_missing_ids_and_empty_tables(spark, library):
    rows = [(None, "a b"), (7, None), (7, None), (8, "word " * 600)]
    found = token_counts(spark.createDataFrame(rows, "doc_id long, text string"), in_folder(VOCABULARY)).collect()
    assert sorted(map(tuple, found), key=str) == sorted([(None, 3, 2, False), (7, 0, 0, False), (7, 0, 0, False), (8, 3000, 601, True)], key=str)
    assert token_counts(documents(spark, ODD), in_folder(VOCABULARY)).count() == len(ODD)
    assert token_counts(spark.createDataFrame([], DOCUMENTS), in_folder(VOCABULARY)).count() == 0


def test_other_kinds_of_vocabulary_are_refused():
    with pytest.raises(ValueError):
        TokenCounter(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
