"""Resubmitted lines, and reversal matching over invented lines, checked against a brute-force search.

The block size is made tiny so matches cross block boundaries, a reversal
arrives before any original, several reversals take the same original and one
key holds most of the lines.
"""

import re
from contextlib import redirect_stdout
from decimal import Decimal
from io import StringIO

from rxclaims import schemas as S
from rxclaims.operators import audit, claims
from tests.helpers import assert_same_rows, raw_claims


def _line(seq, member, date, product, quantity, days):
    return (seq, member, date, product, "BRAND", "GENERIC", quantity, days, "1 MG", "0", "TABLET", "ORAL")


# Invented lines: (seq, member, fill date, product, quantity, days).
SHAPES = [
    (1, "M1", "2021-01-01", "00011000101", "-30", "-30"),   # reversal with no earlier original
    (2, "M1", "2021-01-01", "00011000101", "30", "30"),
    (3, "M1", "2021-01-01", "00011000101", "30", "30"),
    (4, "M1", "2021-01-01", "00011000101", "30", "30"),
    (5, "M1", "2021-01-01", "00011000101", "-30", "-30"),   # same block as 4
    (6, "M1", "2021-01-01", "00011000101", "-30", "-30"),   # takes 4 as well
    (7, "M1", "2021-01-01", "00011000101", "30", "31"),     # days differ: never matched
    (8, "M1", "2021-01-01", "00011000101", "-30", "-31"),
    (9, "M1", "2021-01-01", "00011000102", "-30", "-30"),   # other product code text
    (10, "M2", "2021-01-01", "00011000101", "-30", "-30"),  # other member
    (11, "M1", "2021-01-02", "00011000101", "-30", "-30"),  # other fill day
    (12, "M1", "2021-01-01", "00011000101", "0", "0"),      # zero line is neither side
    (13, "M1", "2021-01-01", "00011000101", "-0.5", "0"),
    (14, "M1", "2021-01-01", "00011000101", "0.500", "0"),
    (15, "M1", "2021-01-01", "00011000101", "-0.5", "0"),   # matches 14 exactly as decimals
    (16, "m1", "2021-01-01", "00011000101", "-30", "-30"),  # case counts in member numbers
]
# A long run of copies of one key, spread over many blocks.
SHAPES += [(100 + i, "M1", "2021-01-01", "00011000101", "30" if i % 3 else "-30", "30" if i % 3 else "-30")
           for i in range(60)]


def brute_force(rows):
    """For each reversal, the greatest earlier exact-negation line of the same key."""
    out = []
    for seq, member, date, product, q, d in rows:
        if Decimal(q) >= 0:
            continue
        found = [s for s, m, dt, p, q2, d2 in rows
                 if (m, dt, p) == (member, date, product) and Decimal(q2) == -Decimal(q)
                 and int(d2) == -int(d) and s < seq]
        out.append((seq, max(found) if found else None))
    return out


def test_reversals_match_brute_force_at_any_block_size(spark):
    accepted = claims.accepted_claims(raw_claims(spark, [_line(*s) for s in SHAPES]))
    expected = brute_force(SHAPES)
    for block in (1, 2, 3, 7, 1 << 20):
        got = audit.reversal_matching(accepted, block=block).collect()
        assert_same_rows(got, expected, f"block {block}")


def test_reversal_matching_has_one_row_per_reversal(spark):
    accepted = claims.accepted_claims(raw_claims(spark, [_line(*s) for s in SHAPES]))
    rows = audit.reversal_matching(accepted, block=4).collect()
    assert len(rows) == len({r.claim_seq for r in rows}) == sum(1 for s in SHAPES if Decimal(s[4]) < 0)


def test_resubmitted_lines_equal_in_every_field(spark):
    def line(seq, brand="AB", generic="C", days="30"):
        return (seq, "M1", "2021-01-01", "00011000101", brand, generic, "30", days, "1 MG", "0", "TABLET", "ORAL")

    lines = [line(9), line(2), line(5), line(3, "A", "BC"), line(4, days=None), line(6, days=""), line(7, days=None), line(8, "AB1:C", "")]
    found = audit.resubmitted_claims(raw_claims(spark, lines))
    assert_same_rows(found.collect(), [(5, 2), (9, 2), (7, 4)])
    with redirect_stdout(StringIO()) as plan:
        found.explain()
    shuffled = re.findall(r"Exchange hashpartitioning\(.*", plan.getvalue())
    assert shuffled and not any(S.MEMBER in keys for keys in shuffled)  # whole lines are not sent around
