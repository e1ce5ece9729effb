"""Claim CSV deliveries read by header name, with a line-exact tokenizer.

The feed's quoting is close to RFC 4180 with one exception: some files leave
a trailing inch mark bare, so inside a quoted field a doubled quote directly
followed by a delimiter or the line end is one quote and also ends the field
(a bare inch mark: the field 31 GX 5/16 followed by two quotes reads as the
same text as the properly doubled form, ending in one quote). Spark's CSV
reader cannot express that rule, and header order differs from file to file,
so every line is split by a regular expression in the JVM, each file's header
is parsed the same way, and fields bind to header names through a join on
the file name. Lines that do not split, or whose field count differs from the
header's, are kept and marked malformed with all fields null.

Line numbers come from the text scan itself: within one file split, rows
keep file order, so the line number is the split's offset (a running count
over the file's earlier splits, a small table) plus the row's index inside
the split. No file is ever gathered whole into one task.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rxclaims import schemas as S

# One field: quoted (pairs of quotes inside; a doubled quote before a comma or
# the line end also closes it) or unquoted (no quote, no comma).
QUOTED_FIELD = r'"(?:[^"]++|""(?!,|$))*+(?:""|")(?=,|$)'
UNQUOTED_FIELD = r'[^",]*+'
FIELD = f"(?:{QUOTED_FIELD}|{UNQUOTED_FIELD})"
LINE_PATTERN = f"^{FIELD}(?:,{FIELD})*+$"
# Fields are extracted from the line with a comma put in front, so every match
# starts with a comma and is never empty (an empty first field included).
FIELD_PATTERN = f",({FIELD})"


def _unquote(field: Column) -> Column:
    """Field text to its value; an empty value is null."""
    body = F.substr(field, F.lit(2))
    trailing = F.length(F.regexp_extract(body, '"*$', 0))
    n = F.length(body)
    # An odd run of closing quotes ends with a single closing quote; an even
    # run ends with a doubled quote that stands for one quote and closes.
    closed_single = F.regexp_replace(F.substring(body, 1, n - 1), '""', '"')
    closed_double = F.concat(F.regexp_replace(F.substring(body, 1, n - 2), '""', '"'), F.lit('"'))
    value = F.when(
        field.startswith('"'),
        F.when(trailing % 2 == 1, closed_single).otherwise(closed_double),
    ).otherwise(field)
    return F.when(value != "", value)


def split_line(line) -> Column:
    """Array of field values of one CSV line, or null if the line does not split."""
    line = F.col(line) if isinstance(line, str) else line
    fields = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD_PATTERN), 1)
    return F.when(line.rlike(LINE_PATTERN), F.transform(fields, _unquote))


# Output order of the claim fields read from CSV files.
CLAIM_FIELD_ORDER = [
    "MBR01_MEMBER_NUMBER", "CLM09_DATE_OF_SERVICE", "CLM10_PRODUCT_SERVICE_IDENTIFICATION",
    "CLM11_PRODUCT_SERVICE_NAME", "CLM12_PRODUCT_SERVICE_GENERIC_NAME",
    "CLM14_DECIMAL_QUANTITY_DISPENSED", "CLM15_DAYS_SUPPLY", "CLM27_UNIT_DOSE_INDICATOR",
    "DRG13_ROUTE_DESCRIPTION", "DRG14_STRENGTH", "DRG25_DOSAGE_FORM",
]


def place_header(lines: DataFrame) -> DataFrame:
    """Distinct delivered lines (file_name, line_no, line), of which only the header has line_no 1.

    Deliveries of a file may differ. Of several texts with the lowest number,
    the header is the one delivered first, then the smallest; the others are
    ordinary lines.
    """
    pairs = lines.groupBy("file_name", "line_no", "line").agg(F.min("delivered_at").alias("delivered_at"))
    first = pairs.groupBy("file_name").agg(F.min(F.struct("line_no", "delivered_at", "line")).alias("first"))
    is_header = (F.col("line_no") == F.col("first.line_no")) & (F.col("line") == F.col("first.line"))
    line_no = F.when(is_header, F.lit(1)).otherwise(F.greatest("line_no", F.lit(2))).cast("long")
    return pairs.join(first, "file_name").select("file_name", line_no.alias("line_no"), "line")


def bind_by_header(lines: DataFrame) -> DataFrame:
    """(file_name, line_no, line) rows to claim rows bound by each file's header.

    Line 1 of a file is its header; blank lines give no row. Output: file_name,
    line_no, malformed, then the eleven claim fields as text under lower-case
    header names. A file whose header lacks a claim column marks all its lines
    malformed.
    """
    # Per file (a small table): each claim column's position in the header,
    # whether all of them are present, and the header's field count. Computed
    # before the join so the per-line expressions stay small.
    names = F.col("_names")
    bindable = F.coalesce(F.size(names) > 0, F.lit(False))
    for h in S.RAW_HEADERS:
        bindable = bindable & (F.array_position(names, h) > 0)
    headers = (
        lines.where(F.col("line_no") == 1)
        .select("file_name", split_line("line").alias("_names"))
        .select(
            "file_name",
            F.array(*[F.array_position(names, h).cast("int") for h in S.RAW_HEADERS]).alias("_pos"),
            bindable.alias("_bindable"),
            F.size(names).alias("_ncols"),
        )
    )
    body = lines.where((F.col("line_no") > 1) & (F.col("line") != "")).select(
        "file_name", "line_no", split_line("line").alias("_fields")
    )
    joined = body.join(headers, "file_name", "left")
    ok = F.col("_fields").isNotNull() & F.coalesce(F.col("_bindable"), F.lit(False)) & (
        F.size("_fields") == F.col("_ncols")
    )
    fields = [
        F.when(ok, F.element_at("_fields", F.element_at("_pos", i + 1))).alias(h.lower())
        for i, h in enumerate(S.RAW_HEADERS)
    ]
    return joined.select(
        "file_name", "line_no", F.coalesce(~ok, F.lit(True)).alias("malformed"),
        *[fields[S.RAW_HEADERS.index(h)] for h in CLAIM_FIELD_ORDER],
    )


def plain_path(path: Column) -> Column:
    """A file's path as delivered: without the scheme of local files and with percent codes decoded."""
    return F.url_decode(F.replace(F.regexp_replace(path, r"^file:(//)?", ""), F.lit("+"), F.lit("%2B")))


def text_with_place(text: DataFrame) -> DataFrame:
    """The lines of a scan of text files with what the scan knows of each line's place, for `number_lines`."""
    return text.select(
        F.col("value").alias("line"),
        plain_path(F.col("_metadata.file_path")).alias("_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.col("_metadata.file_modification_time").alias("_mtime"),
    )


def number_lines(placed: DataFrame, root: str) -> DataFrame:
    """Lines of files under `root`, in the order of their scan, with 1-based line numbers.

    Output: file_name (path relative to root), line_no, line, delivered_at
    (the file's modification time, which stands for its arrival).
    """
    root_path = root.rstrip("/")
    if root_path.startswith("file:"):
        root_path = root_path.split(":", 1)[1].lstrip("/")
        root_path = "/" + root_path
    # Evaluated directly on the scan, before any shuffle, so ids follow file order.
    scanned = placed.select("*", F.monotonically_increasing_id().alias("_row"))
    splits = scanned.groupBy("_path", "_block").agg(
        F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    w = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.select(
        "_path", "_block", "_first", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_offset")
    )
    numbered = scanned.join(splits, ["_path", "_block"])
    return numbered.select(
        F.substr("_path", F.lit(len(root_path) + 2)).alias("file_name"),
        (F.col("_offset") + (F.col("_row") - F.col("_first")) + 1).alias("line_no"),
        "line",
        F.col("_mtime").cast("timestamp_ntz").alias("delivered_at"),
    )


def read_numbered_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every physical line of the files under `root`, as `number_lines` gives them."""
    return number_lines(text_with_place(spark.read.option("recursiveFileLookup", "true").text(root)), root)


def scan_claims_csv(spark: SparkSession, root: str) -> DataFrame:
    """Claim rows of every CSV file under `root`, bound by header name, all text."""
    return bind_by_header(read_numbered_lines(spark, root).select("file_name", "line_no", "line"))


def claims_from_csv(spark: SparkSession, root: str) -> DataFrame:
    """Well-formed CSV rows shaped like the raw claim table.

    File order (arrival time, file name, line number) stands in for claim_seq,
    as a sortable struct.
    """
    lines = read_numbered_lines(spark, root)
    arrivals = lines.groupBy("file_name").agg(F.min("delivered_at").alias("received_at"))
    rows = bind_by_header(lines.select("file_name", "line_no", "line")).where(~F.col("malformed"))
    rows = rows.join(arrivals, "file_name")
    return rows.select(
        F.struct("received_at", "file_name", "line_no").alias("claim_seq"),
        F.col("file_name").alias("source_file"),
        "received_at",
        *S.RAW_COLUMNS,
    )


def csv_file_audit(lines: DataFrame) -> DataFrame:
    """Per delivered file: deliveries, distinct lines after the header, and how
    many of them are blank, malformed or usable rows."""
    deliveries = lines.groupBy("file_name").agg(
        F.count(F.when(F.col("line_no") == 1, 1)).alias("deliveries")
    )
    distinct = place_header(lines)
    counts = distinct.where(F.col("line_no") > 1).groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"), F.count(F.when(F.col("line") == "", 1)).alias("blank_lines")
    )
    parsed = bind_by_header(distinct).groupBy("file_name").agg(
        F.count(F.when(F.col("malformed"), 1)).alias("malformed_lines"),
        F.count(F.when(~F.col("malformed"), 1)).alias("rows"),
    )
    return deliveries.join(counts, "file_name", "left").join(parsed, "file_name", "left").select(
        "file_name", "deliveries",
        *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in ["lines", "blank_lines", "malformed_lines", "rows"]],
    )
