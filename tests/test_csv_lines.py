"""CSV deliveries: the JVM tokenizer against a plain character-by-character reader."""

import os

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rxclaims import schemas as S
from rxclaims.sources.csv_lines import bind_by_header, csv_file_audit, read_numbered_lines, split_line


def brute_split(line):
    """Plain character-by-character reader of one line by the feed's quoting rules; None if it does not split."""
    out, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            i += 1
            buf = []
            while True:
                if i >= n:
                    return None
                if line[i] != '"':
                    buf.append(line[i])
                    i += 1
                    continue
                if i + 1 < n and line[i + 1] == '"':
                    buf.append('"')
                    i += 2
                    if i == n or line[i] == ",":
                        break
                    continue
                i += 1
                if i == n or line[i] == ",":
                    break
                return None
            out.append("".join(buf))
        else:
            j = i
            while j < n and line[j] not in ',"':
                j += 1
            if j < n and line[j] == '"':
                return None
            out.append(line[i:j])
            i = j
        if i == n:
            return [x if x != "" else None for x in out]
        i += 1


def split_all(spark, lines):
    df = spark.createDataFrame([(i, x) for i, x in enumerate(lines)], "i int, line string")
    return [r.f for r in df.select("i", split_line("line").alias("f")).orderBy("i").collect()]


def test_quoting_rules(spark):
    lines = [
        '"1","30 GX 1/3"","0","NEEDLE","970"',
        '"2","5"" PAD","0","PAD","971"',
        '"31 GX 5/16"""',
        '"31 GX 5/16""',
        'a,,"b, c",""',
        ',',
        'a"b,c',
        '"open,x',
        '"x"y',
    ]
    assert split_all(spark, lines) == [
        ["1", '30 GX 1/3"', "0", "NEEDLE", "970"],
        ["2", '5" PAD', "0", "PAD", "971"],
        ['31 GX 5/16"'],
        ['31 GX 5/16"'],
        ["a", None, "b, c", None],
        [None, None],
        None,
        None,
        None,
    ]


field_text = st.text(alphabet=st.sampled_from(list('ab ,"É1-')), max_size=8)


def encode(fields, quote_mask, bare_inch):
    parts = []
    for f, q in zip(fields, quote_mask):
        if q or "," in f or '"' in f:
            body = f.replace('"', '""')
            if bare_inch and f.endswith('"') and not f.endswith('""'):
                parts.append('"' + body)
            else:
                parts.append('"' + body + '"')
        else:
            parts.append(f)
    return ",".join(parts)


@settings(max_examples=60, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.lists(field_text, min_size=1, max_size=5), st.integers(0, 31), st.booleans()),
                min_size=1, max_size=20),
       st.lists(st.text(alphabet=st.sampled_from(list('a,"')), max_size=6), max_size=10))
def test_tokenizer_matches_plain_reader(spark, encoded, junk):
    lines = [encode(fields, [(mask >> k) & 1 for k in range(len(fields))], bare) for fields, mask, bare in encoded]
    lines += junk
    assert split_all(spark, lines) == [brute_split(x) for x in lines]


def write_delivery(root, name, lines):
    path = os.path.join(root, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", newline="") as f:
        f.write("\n".join(lines))


HEADER_A = ",".join(S.RAW_HEADERS + ["PHR01_PHARMACY_NUMBER"])
HEADER_B = ",".join(list(reversed(S.RAW_HEADERS)))


def test_files_bind_by_header_and_number_lines(spark, tmp_dir):
    # Invented delivery files with different column orders, a blank and a short line.
    row = ["M1", "2020-01-05", "00011000101", "ALPHEX", "ALPHAZOLE, X", "30", "30", "0", "ORAL", '31 GX 5/16"', "TABLET"]
    quoted = ['"' + v.replace('"', '""') + '"' for v in row]
    write_delivery(tmp_dir, "feed1/a.csv", [HEADER_A, ",".join(quoted + ['"PH1"']), "", "M2,short"])
    bare = ['"' + v.replace('"', '""') + '"' if "," in v else v for v in reversed(row)]
    bare = [('"31 GX 5/16""' if v.startswith('31 GX') else v) for v in bare]
    write_delivery(tmp_dir, "feed1/b.csv", [HEADER_B, ",".join(bare)])
    lines = read_numbered_lines(spark, tmp_dir)
    got = bind_by_header(lines.select("file_name", "line_no", "line")).orderBy("file_name", "line_no").collect()
    assert [(r.file_name, r.line_no, r.malformed) for r in got] == [
        ("feed1/a.csv", 2, False), ("feed1/a.csv", 4, True), ("feed1/b.csv", 2, False),
    ]
    assert tuple(got[0][3:]) == tuple(row)
    assert tuple(got[2][3:]) == tuple(row)
    assert all(v is None for v in got[1][3:])


def test_line_numbers_follow_file_order_across_splits(spark, tmp_dir):
    lines = [HEADER_A] + [f"M{i},2020-01-05,00011000101,A,G,{i},30,0,ORAL,5 MG,TABLET,PH" for i in range(20000)]
    write_delivery(tmp_dir, "big.csv", lines)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        numbered = read_numbered_lines(spark, tmp_dir)
        assert numbered.rdd.getNumPartitions() > 4
        rows = numbered.select("line_no", "line").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted((r.line_no, r.line) for r in rows) == list(enumerate(lines, start=1))


def test_audit_counts(spark):
    # Invented line table: a file delivered twice, a blank line and a short line.
    rows = [
        ("f1.csv", 1, HEADER_B), ("f1.csv", 2, ",".join(["x"] * 11)), ("f1.csv", 3, ""), ("f1.csv", 4, "short"),
        ("f1.csv", 1, HEADER_B), ("f1.csv", 2, ",".join(["x"] * 11)), ("f1.csv", 3, ""), ("f1.csv", 4, "short"),
        ("f2.csv", 1, HEADER_B),
    ]
    df = spark.createDataFrame(rows, "file_name string, line_no bigint, line string").withColumn(
        "delivered_at", F.lit(None).cast("timestamp_ntz")
    )
    got = {r.file_name: tuple(r)[1:] for r in csv_file_audit(df).collect()}
    assert got == {"f1.csv": (2, 3, 1, 1, 1), "f2.csv": (1, 0, 0, 0, 0)}
