"""Small invented texts against brute-force versions, exact round trips and held-out labels."""

import collections
import hashlib
import itertools
import os
import random
import re
import zlib
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from tokenizers import Tokenizer

from rxclaims.llm import language_id, packing, quality_rules, text_batches, token_files, toxicity, tree_bpe
from rxclaims.llm.elias_fano import Monotone
from rxclaims.llm.tokenizing import TextEncoder

DOCUMENTS = "doc_id long, text string, lang string, source string, score double, kept boolean"
ODD = [None, "", " ", "\n\n", "a", "a  b \n c", "it's 'tis 12½ a", "word " * 9, "the same five words here " * 30, "x" * 50_000, "### %%% |", "日本語 テスト 🙂", "é　 \x85z"]


def in_folder(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark, texts, first=0):
    """Documents with columns whose names the operators also use."""
    rows = [(first + i, t, None, "s", 0.5, True) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENTS)


def random_texts(n, seed=1):
    r = random.Random(seed)
    parts = ["a", "b", "the", "ing", " ", "  ", "\n", "\t", "'s", "'", "é", "1", "½", ".", "　", "'ll", "🙂"]
    return ["".join(r.choice(parts) for _ in range(r.randint(0, 30))) for _ in range(n)]


@pytest.fixture(scope="module")
def tokenizer():
    found = Tokenizer.from_file(in_folder("byte_bpe_50k.json"))
    found.encode_special_tokens = True
    return found


def test_encoder_gives_the_tokenizers_ids(tokenizer):
    texts = ODD + random_texts(3000) + ["<|endoftext|> x"]
    ids, offsets = TextEncoder(in_folder("byte_bpe_50k.json"), capacity=50).encode(pa.array(texts))
    for text, a, b in zip(texts, offsets, offsets[1:], strict=False):
        assert ids[a:b].tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("count,highest", [(0, 1), (1, 0), (5, 3), (1000, 10), (1000, 10**9), (1000, 2**64 - 2)])
def test_coded_numbers_are_selected_and_read_back(count, highest):
    values = np.sort(np.random.default_rng(1).integers(0, highest + 1, count, np.uint64))
    coded = Monotone.of(values)
    assert coded.run(0, count).tolist() == values.tolist() == [coded.select(i) for i in range(count)]
    for start, stop in [(0, 1), (1, 5), (255, 257), (256, 512), (300, 999), (999, 1000), (7, 7)]:
        assert coded.run(min(start, count), min(stop, count)).tolist() == values[start:stop].tolist()


def test_token_files_hold_every_document(spark, tmp_dir, tokenizer):
    texts = ODD + random_texts(100)
    files = token_files.write_token_files(documents(spark, texts), tmp_dir, in_folder("byte_bpe_50k.json"), end_id=2)
    rows = sorted(token_files.read_token_files(files).collect())
    start = 0
    for row, text in zip(rows, texts, strict=True):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        start += len(ids)
    first = token_files.TokenFile(files.orderBy("number").first().file)
    assert first.ids(0).tolist() == [2] and first.document_ids(0, 1) == [0]


def test_token_files_take_missing_and_repeated_ids_and_empty_tables(spark, tmp_dir, tokenizer):
    low, high = -(2**63) + 1, 2**63 - 1
    rows = [(None, "b"), (7, "z z"), (7, "a"), (None, None), (-3, "x"), (7, "a"), (low, "l"), (high, "h")]
    files = token_files.write_token_files(spark.createDataFrame(rows, "doc_id long, text string"), tmp_dir, in_folder("byte_bpe_50k.json"), end_id=2)
    found = sorted(token_files.read_token_files(files).collect(), key=lambda row: row.start)
    assert [row.doc_id for row in found] == [None, None, low, -3, 7, 7, 7, high]
    assert sorted(row.n_tokens for row in found) == sorted(len(tokenizer.encode(text or "").ids) + 1 for _, text in rows)
    nothing = token_files.write_token_files(spark.createDataFrame([], "doc_id long, text string"), tmp_dir, in_folder("byte_bpe_50k.json"), end_id=2)
    assert token_files.read_token_files(nothing).count() == 0


def test_a_process_keeps_one_store_of_words():
    first, second = toxicity.ToxicityModel({"a": 1.0}), toxicity.ToxicityModel({"a": 5.0})
    kept = text_batches.word_values(first)
    assert text_batches.word_values(first) is kept
    assert text_batches.word_values(second).of(pa.array(["a"])) != kept.of(pa.array(["a"]))
    assert text_batches.word_values(first) is not kept


@pytest.mark.parametrize("leaf,window", [(1, 1), (3, 2), (64, 32)])
def test_halves_join_to_the_ids_of_the_whole(leaf, window):
    tree = tree_bpe.TreeEncoder(in_folder("byte_bpe_50k.tiktoken"), leaf=leaf, window=window)
    assert isinstance(tree.encoding, tiktoken.Encoding)
    for text in [t or "" for t in ODD if len(t or "") < 1000] + random_texts(1500):
        assert tree.encode(text) == tree.encoding.encode_ordinary(text)
        assert tree.decode(tree.encode(text)) == text.encode()


def test_round_trips_return_the_texts(spark):
    rows = tree_bpe.round_trips(documents(spark, ODD), in_folder("byte_bpe_50k.tiktoken")).collect()
    assert {r.doc_id: r.decoded_sha256 for r in rows} == {i: hashlib.sha256((t or "").encode()).hexdigest() for i, t in enumerate(ODD)}


def test_packing_places_each_id_once(spark, tokenizer):
    texts = ODD + ["word " * n for n in (1, 700, 2046, 2047, 2048, 9000)] + random_texts(50)
    pieces = packing.pack(documents(spark, texts), in_folder("byte_bpe_50k.json"), end_id=1).collect()
    filled = collections.defaultdict(list)
    for p in pieces:
        filled[p.sequence_id].append((p.offset, p.length))
    for spans in filled.values():
        assert [a for a, _ in sorted(spans)] == np.cumsum([0, *(n for _, n in sorted(spans))])[:-1].tolist()
        total = sum(n for _, n in spans)
        assert total <= 2048 and total & (total - 1) == 0
    for i, text in enumerate(texts):
        own = sorted((p.start, p.length, p.ids_crc32) for p in pieces if p.doc_id == i)
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        assert sum(n for _, n, _ in own) == len(ids)
        assert all(zlib.crc32(ids[a : a + n]) == crc for a, n, crc in own)


def counted(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    times = collections.Counter(windows)
    repeated = {j for i, w in enumerate(windows) if times[w] > 1 for j in range(i, i + 5)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)


def test_quality_counts_and_verdicts(spark):
    good = "This is a plain text of more than ten words that repeats nothing at all."
    texts = ODD + random_texts(500) + [good, good.replace(" ", "### ")]
    rows = sorted(quality_rules.judge(documents(spark, texts)).collect())
    assert [tuple(r)[1:6] for r in rows] == [counted(t) for t in texts]
    assert rows[-2].kept and not rows[-1].kept and not rows[-1].base_failed
    assert not any(r.kept for r in rows if r.base_failed)


def test_order_of_rules_changes_no_verdict():
    assert set(quality_rules.best_order(pa.array(ODD + random_texts(200)))) == set(quality_rules.RULES)
    r = random.Random(2)

    def mixed(share, *odd):  # made-up texts of which a part would fail some rule
        return " ".join(r.choice(odd) if r.random() < share else "".join(r.choice("abcdefgh") for _ in range(r.randint(1, 9))) for _ in range(60))

    texts = [mixed(r.random(), *odd) for odd in (["#", "$$"], ["12", "7"], ["a"], ["x" * 60], ["b", "1 1"]) for _ in range(60)]
    texts = quality_rules.Texts(pa.array([*texts, "", None, *["a b c d\n" * 3 + mixed(0, "x")] * 3, "\n".join("abcdefghijklmno"[i // 2] for i in range(30))]))
    passed = np.flatnonzero(~texts.base_failed())
    expected = {int(i): [rule.name for rule in quality_rules.RULES if rule.rejects(texts, np.array([i]))[0]] for i in passed}
    assert len({names[0] for names in expected.values() if names}) >= 4
    for rules in itertools.permutations(quality_rules.RULES):
        kept, failed = quality_rules.cascade(texts, rules, quality_rules.RULES)
        assert np.flatnonzero(kept).tolist() == [i for i, names in expected.items() if not names]
        assert {i: failed[i] for i in expected} == {i: next(iter(names), None) for i, names in expected.items()}


def test_maximal_segments_match_the_definition():
    r = random.Random(4)
    for _ in range(500):
        weights = [r.choice([-3.0, -1.0, 1.0, 2.0]) for _ in range(r.randint(1, 12))]
        sums = np.concatenate([[0], np.cumsum(weights)])
        expected, open_ = set(), [(0, len(weights))]
        while open_:  # the best segment, then those on each side of it
            low, high = open_.pop()
            best = max(((sums[b] - sums[a], a - b, -a, a, b) for a in range(low, high) for b in range(a + 1, high + 1)), default=(0,))
            if best[0] > 0:
                expected.add(best[0])
                open_ += [(low, best[3]), (best[4], high)]
        at = [i for i, w in enumerate(weights) if w > 0]
        found = toxicity.segments(at, [weights[i] for i in at], [float(sums[i]) for i in at])
        assert max((s for _, _, s in found), default=0) == max(expected, default=0)
        assert all(a[1] < b[0] for a, b in zip(found, found[1:], strict=False))


def test_toxic_texts_are_told_apart(spark):
    r = random.Random(7)
    plain = [f"{a}{b}" for a in "bdfgklm" for b in ("ata", "olo", "ipi", "umu")]

    def text(toxic):  # made-up words; two of them stand for insults
        words = [r.choice(plain) for _ in range(60)]
        return " ".join([*words[:30], *(["zorgish", "flurb"] if toxic else []), *words[30:]])

    labels = [int(i % 4 == 0) for i in range(400)]
    docs = documents(spark, [text(x) for x in labels])
    known = spark.createDataFrame([(i, x) for i, x in enumerate(labels) if i < 300], "doc_id long, toxic int")
    model = toxicity.fit(docs, known)
    rows = sorted(toxicity.score(docs, model).collect())
    assert [x.predicted for x in rows[300:]] == labels[300:]
    assert all(x.passages[0].first_word == 30 for x in rows[300:] if x.predicted)
    odd = toxicity.score(documents(spark, ODD), model).collect()
    assert len(odd) == len(ODD) and not any(x.predicted for x in odd)
    assert toxicity.keep_clean(docs, model).count() == 300
    assert toxicity.fit(docs, known.where("false")).weights == {}


def test_languages_are_told_apart(spark):
    words = {"en": "the house and garden with many trees of green".split(), "de": "das haus und der garten mit vielen grünen bäumen".split()}
    r = random.Random(3)
    langs = [r.choice(["en", "de"]) for _ in range(200)]
    docs = spark.createDataFrame([(i, " ".join(r.choice(words[x]) for _ in range(12)), x) for i, x in enumerate(langs)], "doc_id long, text string, lang string")
    model = language_id.fit(docs.where("doc_id < 100"), in_folder("piece_bpe_32k.model"))
    assert [x.lang_pred for x in sorted(language_id.predict(docs, model).collect())] == langs
    odd = {x.doc_id: x.lang_pred for x in language_id.predict(documents(spark, ODD), model).collect()}
    assert [odd[i] == "und" for i, t in enumerate(ODD)] == [not re.search(r"[^\W\d_]", t or "") for t in ODD]


def test_forward_pass_sums_all_segmentations():
    pieces, p = ["▁a", "▁", "a", "b", "ab"], np.array([[0.1], [0.2], [0.3], [0.25], [0.15]])
    model = language_id.LanguageModel.of(["x"], pieces, p)
    assert model.forward(["▁ab"], 3)[0, 0] == pytest.approx(np.log(0.1 * 0.25 + 0.2 * 0.3 * 0.25 + 0.2 * 0.15))


def test_words_of_any_length_are_summed_whole():
    r = random.Random(5)
    pieces = ["▁", "a", "b", "ab", "ba", "aab", "▁ab", "abababababababab", "b" * 20]
    p = np.array([[r.uniform(0.01, 0.3), r.uniform(0.01, 0.3)] for _ in pieces])
    model = language_id.LanguageModel.of(["x", "y"], pieces, p)
    words = ["".join(r.choice(["a", "b", "abab" * 4, "b" * 20, "c"]) for _ in range(n)) for n in (1, 5, 41, 41, 90, 300)]
    for word, found in zip(words, model.of_words(words), strict=True):
        marked, sums = "▁" + word, [(Decimal(1), Decimal(1))]  # over all ways to cut the beginning of the word
        for end in range(1, len(marked) + 1):
            ways = [(marked[end - len(q) : end] == q and len(q) <= end, len(q), share) for q, share in zip(pieces, p, strict=True)]
            ways.append((marked[end - 1] == "c", 1, np.array([language_id.STRANGE] * 2)))
            sums.append(tuple(sum(sums[end - size][k] * Decimal(float(share[k])) for fits, size, share in ways if fits) for k in (0, 1)))
        assert found[:2] == pytest.approx([float(s.ln()) for s in sums[-1]], rel=1e-5)


def test_marks_without_a_letter_have_no_language(spark):
    marks = ["❤️", "1️⃣ 2️⃣", "\u0301", "e\u0301", None]
    model = language_id.LanguageModel.of(["x"], ["▁", "e"], np.array([[0.5], [0.5]]))
    for known in (model, language_id.LanguageModel.of([], [], np.zeros((0, 0)))):
        assert [r.doc_id for r in language_id.keep_identified(documents(spark, marks), known).collect()] == [3]
    assert [r.lang_pred for r in sorted(language_id.predict(documents(spark, marks), model).collect())] == ["und", "und", "und", "x", "und"]


def test_long_runs_of_a_script_no_language_has_leave_other_texts_alone():
    scripts = "กขคงจฉชซ日本語東京大学"
    pieces = ["▁", *scripts, *"abcdefgh"]
    p = np.array([[1e-2, 1e-2], *[[1e-11, 2e-11]] * len(scripts), *[[0.1, 0.001]] * 4, *[[0.001, 0.1]] * 4])
    model = language_id.LanguageModel.of(["x", "y"], pieces, p)
    run = (scripts * 40)[:500]
    assert model.forward([run[:32]], 32)[0] == pytest.approx(32 * np.log([1e-11, 2e-11]))
    names, score = language_id.classify(pa.array([run, "abc dab", "efg heg", run, "abc"]), model, text_batches.WordValues(model.of_words))
    assert names.tolist() == ["y", "x", "y", "y", "x"] and np.isfinite(score).all()
