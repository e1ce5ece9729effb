"""Lines that lost their quotes, against the lines they were and against a search of all ways."""

import itertools
import random

import numpy as np
import pytest

from rxclaims import schemas as S
from rxclaims.sources.csv_lines import CLAIM_FIELD_ORDER
from rxclaims.sources.realigned_lines import GOES_ON, Looks, realign


def made_up_line(r):
    """Invented field values under the claim headers; some hold commas."""
    return dict(zip(CLAIM_FIELD_ORDER, [
        f"W{r.randint(10**9, 10**10 - 1)}", f"2020-0{r.randint(1, 9)}-1{r.randint(0, 9)}", f"{r.randint(10**10, 10**11 - 1)}",
        r.choice(["ALPHEX", "BETOL, FORTE", "GAMMEX"]), r.choice(["ALPHAZOLE", "BETANE, MICRONIZED, NEW", ""]),
        r.choice(["30", "2.5", "-30"]), r.choice(["30", "5"]), r.choice(["0", "1"]), r.choice(["ORAL", "TOPICAL"]),
        r.choice(["10 MG", "0.5 %", '31 GX 5/16"']), r.choice(["TABLET", "TABLET, EXTENDED RELEASE", "CREAM"]),
    ], strict=True))


def test_shifted_fields_return_to_their_columns(spark):
    r = random.Random(1)
    lines, headers, truth = [], [], {}
    for f in range(6):
        order = [*S.RAW_HEADERS, "EXTRA"]
        r.shuffle(order)
        headers.append((f"f{f}.csv", ",".join(order)))
        for n in range(2, 80):
            values = made_up_line(r) | {"EXTRA": "7"}
            truth[f"f{f}.csv", n] = values
            lines.append((f"f{f}.csv", n, ",".join(values[h] for h in order)))
    lines += [("f0.csv", 900, "a,b"), ("unknown.csv", 2, "a,b")]
    found = realign(spark.createDataFrame(lines, "file_name string, line_no long, line string"), spark.createDataFrame(headers, "file_name string, header string")).collect()
    assert len(found) == len(lines)
    right = {True: [], False: []}
    for row in found:
        if (row.file_name, row.line_no) not in truth:
            assert row.confidence == 0 and not row.shifted and set(row[3:-1]) == {None}
            continue
        values = truth[row.file_name, row.line_no]
        assert row.shifted == any("," in v for v in values.values())
        assert (row.confidence == 1) if not row.shifted else (0 < row.confidence <= 1 + 1e-9)
        right[row.shifted].append(row[3:-1] == tuple(values[h] or None for h in CLAIM_FIELD_ORDER))
    assert all(right[False]) and np.mean(right[True]) > 0.98


@pytest.mark.parametrize("columns,pieces", [(1, 1), (1, 4), (3, 3), (3, 5), (4, 8)])
def test_the_likeliest_of_all_ways_is_taken(columns, pieces):
    r = random.Random(columns * 10 + pieces)
    names, kinds = [f"c{i}" for i in range(columns)], ["A", "9", " A", "9.9", ""]
    looks = Looks([(n, k, r.randint(0, 20)) for n in names for k in kinds])
    lines = np.array([[r.choice([*kinds, "new"]) for _ in range(pieces)] for _ in range(40)], object)
    starts, share = looks.align(names, lines)
    for line, start, confidence in zip(lines, starts.tolist(), share, strict=True):
        scores = {}
        for rest in itertools.combinations(range(1, pieces), columns - 1):
            way = [0, *rest]
            scores[tuple(way)] = sum(
                looks.scores[way.index(i), looks.looks.get(k, len(looks.looks))] if i in way else GOES_ON[k.startswith(" ")]
                for i, k in enumerate(line)
            )
        assert scores[tuple(start)] == pytest.approx(max(scores.values()))
        assert confidence == pytest.approx(np.exp(max(scores.values())) / np.exp(list(scores.values())).sum())
