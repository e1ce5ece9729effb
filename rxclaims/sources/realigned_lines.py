"""Claim lines whose fields lost their quotes, put back under their columns.

A comma inside an unquoted field cuts it in two and shifts everything after
it. Such a line has more pieces than its header has columns. What the fields
of each column look like is learned from the lines that fit; the pieces of the
others are then dealt to the columns in order, at least one to each, in the
likeliest way. A piece that begins with a space most likely goes on with the
field before it.

A piece's look is its text with each run of letters as A and of digits as 9.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxclaims.sources.csv_lines import CLAIM_FIELD_ORDER

#: Characters of a look that count.
LOOK = 6
#: Logarithms of the chance that a piece goes on with the field before it, if it begins with a space and if not.
GOES_ON = {True: -1.0, False: -8.0}
#: Weight of the looks of all columns in each column's own.
SMOOTHING = 0.1


def look(piece: F.Column) -> F.Column:
    return F.left(F.regexp_replace(F.regexp_replace(piece, r"\p{L}+", "A"), "[0-9]+", "9"), F.lit(LOOK))


class Looks:
    """How likely a field of a column begins with a piece of some look."""

    def __init__(self, counts: list[tuple[str, str, int]]) -> None:
        self.columns = {c: i for i, c in enumerate(sorted({c for c, _, _ in counts}))}
        self.looks = {k: i for i, k in enumerate(sorted({k for _, k, _ in counts}))}
        n = np.zeros((len(self.columns) + 1, len(self.looks) + 1))  # the last ones stand for all that are unknown
        for column, kind, count in counts:
            n[self.columns[column], self.looks[kind]] += count
        overall = (n.sum(axis=0) + 0.01) / (n.sum() + 0.01 * n.shape[1])
        self.scores = np.log((n + SMOOTHING * overall) / (n.sum(axis=1, keepdims=True) + SMOOTHING))

    def align(self, names: list[str], kinds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The piece with which each column begins, for lines (rows of looks) under one header, and the share of the likeliest way."""
        columns = [self.columns.get(name, len(self.columns)) for name in names]
        coded = np.array([self.looks.get(k, len(self.looks)) for k in kinds.ravel().tolist()]).reshape(kinds.shape)
        goes_on = np.vectorize(lambda k: GOES_ON[k.startswith(" ")], otypes=[float])(kinds)
        lines, pieces = kinds.shape
        spare = pieces - len(names)
        best = np.full((len(names), spare + 1, lines), -np.inf)  # by column and pieces that went on so far
        total, begun = best.copy(), np.zeros(best.shape, bool)
        for c, column in enumerate(columns):
            for extra in range(spare + 1):
                piece = c + extra
                start = self.scores[column, coded[:, piece]]
                before = (best[c - 1, extra], total[c - 1, extra]) if c else (np.full(lines, 0.0 if not extra else -np.inf),) * 2
                longer = (best[c, extra - 1], total[c, extra - 1]) if extra else (np.full(lines, -np.inf),) * 2
                new, old = before[0] + start, longer[0] + goes_on[:, piece]
                begun[c, extra] = new >= old
                best[c, extra] = np.maximum(new, old)
                total[c, extra] = np.logaddexp(before[1] + start, longer[1] + goes_on[:, piece])
        starts, extra = np.zeros((lines, len(names)), np.int32), np.full(lines, spare)
        at = np.arange(lines)
        for c in range(len(names) - 1, -1, -1):
            while (more := ~begun[c, extra, at]).any():
                extra = extra - more
            starts[:, c] = c + extra
        return starts, np.exp(best[-1, spare] - total[-1, spare])


def learn_looks(fitting: DataFrame) -> Looks:
    """From lines (names, pieces) that fit their header; the counts are few, one for each column and look."""
    fields = fitting.select(F.explode(F.arrays_zip("names", "pieces")).alias("f")).select("f.names", look(F.col("f.pieces")).alias("look"))
    return Looks([tuple(row) for row in fields.groupBy("names", "look").count().collect()])


def realign(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Unquoted lines (file_name, line_no, line) under the headers (file_name, header) of their files.

    One row for each line: file_name, line_no; shifted, whether it has more
    pieces than its header has columns; the eleven claim fields, null where
    empty; and confidence, the share of the chosen way among all ways to deal
    the pieces, 1 for lines that fit. A line with too few pieces, or of a file
    without a header, has null fields and confidence 0.
    """
    split = lines.join(headers, "file_name", "left").select(
        "file_name", "line_no", F.split("line", ",", -1).alias("pieces"), F.split("header", ",", -1).alias("names")
    )
    spare = F.size("pieces") - F.size("names")
    split = split.withColumn("shifted", F.coalesce(F.col("names").isNotNull() & (spare > 0), F.lit(False)))
    looks = learn_looks(split.where(F.col("names").isNotNull() & (spare == 0)))
    shifted = split.where("shifted").withColumn("looks", F.transform("pieces", look))
    schema = f"{', '.join(f'{f.name} {f.dataType.simpleString()}' for f in shifted.schema)}, starts array<int>, confidence double"

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, kinds = batch.column("names").to_pylist(), batch.column("looks").to_pylist()
            alike: dict[tuple, list[int]] = {}
            for i, (header, line) in enumerate(zip(names, kinds, strict=True)):
                alike.setdefault((*header, len(line)), []).append(i)
            starts, confidence = [None] * len(names), np.zeros(len(names))
            for rows in alike.values():
                found, confidence[rows] = looks.align(names[rows[0]], np.array([kinds[i] for i in rows], object))
                for i, row in zip(rows, found.tolist(), strict=True):
                    starts[i] = row
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(starts, pa.list_(pa.int32())), pa.array(confidence)], [*batch.schema.names, "starts", "confidence"])

    ends = F.concat(F.expr("slice(starts, 2, size(starts))"), F.array(F.size("pieces")))
    joined = F.transform(F.arrays_zip("starts", ends.alias("ends")), lambda run: F.array_join(F.slice("pieces", run["starts"] + 1, run["ends"] - run["starts"]), ","))
    fits = F.coalesce(spare == 0, F.lit(False))
    whole = split.where(~F.col("shifted")).withColumns({"fields": F.when(fits, F.col("pieces")), "confidence": F.when(fits, 1.0).otherwise(0.0)})
    mended = shifted.mapInArrow(align, schema).withColumn("fields", joined)
    columns = ["file_name", "line_no", "shifted", "names", "fields", "confidence"]

    def field(header: str) -> F.Column:
        value = F.get("fields", F.array_position("names", F.lit(header)).cast("int") - 1)
        return F.when(value != "", value).alias(header.lower())

    return whole.select(columns).union(mended.select(columns)).select("file_name", "line_no", "shifted", *[field(h) for h in CLAIM_FIELD_ORDER], "confidence")
