"""Joins, duplicates, notices and dated lists on small invented rows."""

import datetime as dt
import math
import random

import numpy as np

from rxclaims.llm import license_scan, ngram_join, tiles, url_filter, vector_duplicates
from rxclaims.llm.components import connected_components


def groups_of(nodes, pairs):
    root = {n: n for n in nodes}

    def find(a):
        while root[a] != a:
            a = root[a]
        return a

    for a, b in pairs:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def test_components_of_paths_stars_and_noise(spark):
    r = random.Random(2)
    edges = [(i, i + 1) for i in range(100, 130)] + [(200, i) for i in range(201, 230)] + [(r.randrange(300, 400), r.randrange(300, 400)) for _ in range(70)]
    expected = groups_of({n for a, b in edges if a != b for n in (a, b)}, edges)
    assert dict(connected_components(spark.createDataFrame(edges, "a long, b long")).collect()) == expected
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def check_vectors(spark, vectors):
    rows = [(i, v, 1) for i, v in enumerate(vectors)]
    table = spark.createDataFrame(rows, "vec_id long, vector array<float>, n_links int")
    found = {r.vec_id: r for r in vector_duplicates.near_duplicates(table).collect()}
    good = [i for i, v in enumerate(vectors) if v and None not in v and np.isfinite(v).all() and any(v)]
    units = {i: np.float32(vectors[i]).astype(float) / np.linalg.norm(np.float32(vectors[i]).astype(float)) for i in good}
    pairs = [(a, b) for a in good for b in good if a < b and len(units[a]) == len(units[b]) and units[a] @ units[b] >= 0.95]
    expected = groups_of(range(len(vectors)), pairs)
    for i in range(len(vectors)):
        assert found[i].component_id == expected[i] and found[i].kept == (expected[i] == i)
        assert found[i].n_links == sum(i in p for p in pairs)


def test_vectors_match_brute_force_in_any_tiling(spark, monkeypatch):
    rng = np.random.default_rng(5)
    centers = rng.normal(size=(20, 8))
    near = [(c + rng.normal(size=8) * 0.12).tolist() for c in centers for _ in range(8)]
    odd = [None, [], [0.0] * 8, [float("nan")] * 8, [float("inf"), *[1.0] * 7], [None, *[1.0] * 7], [1.0] * 3, near[0], near[0]]
    check_vectors(spark, near + odd)
    monkeypatch.setattr(vector_duplicates, "TILE_ROWS", 20)
    monkeypatch.setattr(vector_duplicates, "BLOCK_ROWS", 7)
    check_vectors(spark, near + odd)


def test_vectors_of_another_length_affect_only_themselves(spark):
    rng = np.random.default_rng(8)
    near = [(c + rng.normal(size=8) * 0.1).tolist() for c in rng.normal(size=(5, 8)) for _ in range(4)]
    check_vectors(spark, [*near, [1.0] * 9])
    check_vectors(spark, [*near, [1.0] * 9, [1.0] * 3, [2.0] * 3, [2.0] * 9, [-1.0] * 9, [5.0], [4.0], [-4.0]])


def test_similar_texts_match_brute_force_in_any_tiling(spark, monkeypatch):
    r = random.Random(6)
    words = [f"w{i}" for i in range(300)]
    texts = [None, "", "one two", "one two", "one two three four five"]
    for _ in range(12):
        base = [r.choice(words) for _ in range(120)]
        for edits in (0, 0, 1, 2, 3, 5):
            copy = list(base)
            for _ in range(edits):
                copy[r.randrange(120)] = r.choice(words)
            texts.append(" ".join(copy))
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, node int")
    grams = [{tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if (w := (t or "").split()) else set() for t in texts]
    pairs = [(a, b) for a in range(len(texts)) for b in range(a) if grams[a] & grams[b] and len(grams[a] & grams[b]) >= 0.8 * len(grams[a] | grams[b])]
    expected = groups_of(range(len(texts)), pairs)
    for size in (ngram_join.TILE_BYTES, 10_000):
        monkeypatch.setattr(ngram_join, "TILE_BYTES", size)
        for row in ngram_join.similar_documents(docs).collect():
            assert row.component_id == expected[row.doc_id]
            assert row.n_links == sum(row.doc_id in p for p in pairs)
    assert ngram_join.similar_documents(docs.where("false")).count() == 0


def test_bands_reach_the_wanted_recall():
    for most in (96, ngram_join.MOST_HASHES):
        bands, rows = ngram_join.band_plan(0.8, 0.9999, most)
        assert 1 - (1 - 0.8**rows) ** bands >= 0.9999 and bands * rows <= most
    assert 1 - (1 - 0.3**rows) ** bands < 0.01


def test_links_are_counted_once():
    links = tiles.Links(np.array([1, 1, 3]))
    links.add(np.array([0, 1]), np.array([2]), np.array([[True], [False]]))
    assert links.counts.tolist() == [3, 0, 1] and links.roots().tolist() == [0, 1, 0]


def test_notices_are_found_where_they_stand(spark):
    filler = " ".join(f"word{i}" for i in range(70))
    texts = {
        1: f"{filler}\nReleased under the MIT License.\n{filler}",
        2: "Licensed under the GNU General Public License, version 3.",
        3: "this text has a license but no notice of one",
        4: None, 5: "", 6: "under the MIT",
    }
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, license string")
    found = license_scan.find_notices(docs, license_scan.common_notices(spark)).collect()
    assert sorted((r.doc_id, r.license) for r in found) == [(1, "MIT"), (2, "GPL-3.0-only")]
    assert license_scan.find_notices(docs, license_scan.common_notices(spark).where("false")).count() == 0


def test_notices_share_a_band_with_their_windows(spark):
    for notice in license_scan.prepared(license_scan.common_notices(spark)).collect():
        size = len(notice.grams)
        least = math.ceil(license_scan.CONTAINED * size)
        assert (1 - least / (notice.window + size - least)) ** license_scan.BANDS < 1e-6


def test_file_headers_name_their_licence(spark):
    header = "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {}General Public License as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version."
    headers = {"GPL-2.0-or-later": ("", "2"), "GPL-3.0-or-later": ("", "3"), "LGPL-2.1-or-later": ("Lesser ", "2.1"), "LGPL-3.0-or-later": ("Lesser ", "3"), "AGPL-3.0-or-later": ("Affero ", "3")}
    texts = {name: header.format(*parts) for name, parts in headers.items()}
    texts["ISC"] = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that"
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts.values())], "doc_id long, text string")
    found = license_scan.find_notices(docs, license_scan.common_notices(spark)).collect()
    assert sorted((r.doc_id, r.license) for r in found) == list(enumerate(texts))


def test_bsd_texts_are_told_apart(spark):
    second = "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.\n"
    third = "3. Neither the name of the Example Institute nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.\n"
    end = "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\""
    docs = spark.createDataFrame([(2, f"2. {second}{end}"), (3, f"2. {second}{third}{end}")], "doc_id long, text string")
    found = license_scan.find_notices(docs, license_scan.common_notices(spark)).collect()
    assert sorted((r.doc_id, r.license) for r in found) == [(2, "BSD-2-Clause"), (3, "BSD-3-Clause")]


def test_altered_notices_match_as_a_check_of_every_window_says(spark):
    """Notices of invented words, with so many words changed that some fall under the limit."""
    r = random.Random(4)

    def grams(words):
        return [tuple(words[i : i + 5]) for i in range(len(words) - 4)]

    notices = {f"L{k}": [f"n{k}x{i}" for i in range(size)] for k, size in enumerate((6, 20, 45, 90))}
    texts = []
    for name in list(notices) * 12:
        words = list(notices[name])
        for at in r.sample(range(len(words)), r.randrange(0, 2 + len(words) // 15)):
            words[at] = "changed"
        texts.append([f"a{r.random()}"[2:] for _ in range(r.randrange(150))] + words + [f"b{r.randrange(50)}" for _ in range(r.randrange(150))])
    expected = set()
    for doc, words in enumerate(texts):
        held = grams(words)
        for name, notice in notices.items():
            known = set(grams(notice))
            size = 2 * len(known)
            if any(len(known & set(held[at : at + size])) >= 0.8 * len(known) for at in range(0, len(held), len(known))):
                expected.add((doc, name))
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)] + [(None, "x"), (99, None)], "doc_id long, text string")
    known = spark.createDataFrame([(name, " ".join(words)) for name, words in notices.items()], license_scan.NOTICE_SCHEMA)
    found = {(row.doc_id, row.license) for row in license_scan.find_notices(docs, known).collect()}
    assert found == expected and 10 < len(expected) < len(texts)
    assert license_scan.find_notices(docs.where("false"), known).count() == 0


def day(n):
    return dt.datetime(2024, 1, n)


def test_captures_are_judged_at_their_time(spark):
    changes = [("bad.org", day(5), True), ("bad.org", day(7), True), ("bad.org", day(10), False), ("bad.org", day(10), False), ("x.ok.org", day(2), True), (None, day(1), True), ("ok.org", day(3), False)]
    captures = [
        (1, "https://www.BAD.org:80/a?b", day(4), False), (2, "http://bad.org", day(5), True), (3, "http://u@a.bad.org./", day(9), True),
        (4, "http://bad.org/", day(10), False), (5, "http://notbad.org/", day(6), False), (6, None, day(6), False), (7, "bad.org", day(6), False),
        (8, "http://bad.org/", None, False), (9, "http://y.x.ok.org", day(30), True), (None, "http://bad.org", day(6), True),
    ]
    rows = url_filter.judge_captures(
        spark.createDataFrame([(*c[:3], "z") for c in captures], "page_id long, url string, fetched_at timestamp, entry string"),
        spark.createDataFrame(changes, "domain string, changed_at timestamp, listed boolean"),
    ).collect()
    assert {r.page_id: r.blocked for r in rows} == {c[0]: c[3] for c in captures}
