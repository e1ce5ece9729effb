"""Near-duplicate vectors by cosine, compared in tiles along principal components.

Vectors are scaled to length 1 and turned so that their first components hold
the most variance. In a tile, products add up over leading components first;
what the others can still add is at most the product of their norms, and the
comparison ends where no pair can reach the threshold. Pairs that are left are
decided by their whole cosine in double precision.

Vectors of a cosine t differ by at most sqrt(2 - 2 t) in each component, so
only vectors of the same or adjacent slabs along the first one ever meet.
Vectors of different lengths are never compared: each length has its own axes
and slabs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxclaims.llm.components import connected_components
from rxclaims.llm.tables import stored
from rxclaims.llm.tiles import Links, compare

TILE_ROWS, BLOCK_ROWS = 8192, 1024
#: Single precision decides only that a pair is out of reach, with this margin.
MARGIN = 1e-4
#: So many lengths, the most frequent ones, get principal axes; vectors of others are compared along the axes they come with.
TURNED_LENGTHS = 8
#: More than the slabs of one length.
SLABS = 1 << 31


def unit_vectors(column: pa.Array | pa.ChunkedArray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Which vectors can be compared, and these scaled to length 1.

    A vector can't if it is null, has another number of components than width,
    a null or non-finite one, or only zeros.
    """
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    usable = pc.fill_null(pc.equal(pc.list_value_length(column), width), False).to_numpy(zero_copy_only=False)
    flat = column.filter(pa.array(usable)).flatten()
    values = pc.cast(flat, pa.float64()).to_numpy(zero_copy_only=False).reshape(-1, width)
    good = np.isfinite(values).all(axis=1) & values.any(axis=1)
    usable[usable] = good
    values = values[good] / np.abs(values[good]).max(axis=1, keepdims=True)
    return usable, values / np.sqrt(np.einsum("ij,ij->i", values, values))[:, None]


def principal_axes(vectors: DataFrame, widths: list[int]) -> dict[int, np.ndarray]:
    """For each of these lengths the axes of its unit vectors, the ones of most variance first, as columns."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = {width: np.zeros((width, width)) for width in widths}
        for batch in batches:
            for width in widths:
                _, units = unit_vectors(batch.column("vector"), width)
                total[width] += units.T @ units
        for width, matrix in total.items():
            columns = [pa.array(np.full(width, width)), pa.array(np.arange(width)), pa.array(matrix.tolist(), pa.list_(pa.float64()))]
            yield pa.RecordBatch.from_arrays(columns, ["width", "line", "products"])

    lines = vectors.select("vector").mapInArrow(products, "width long, line long, products array<double>")
    cells = lines.select("width", "line", F.posexplode("products").alias("place", "product"))
    table = cells.groupBy("width", "line", "place").agg(F.sum("product").alias("product")).toPandas()  # width times width rows for each
    axes = {}
    for width in widths:
        own, matrix = table[table["width"] == width], np.zeros((width, width))
        matrix[own["line"], own["place"]] = own["product"]
        axes[width] = np.linalg.eigh((matrix + matrix.T) / 2)[1][:, ::-1]
    return axes


def near_duplicates(vectors: DataFrame, threshold: float = 0.95) -> DataFrame:
    """Link vectors (vec_id, vector) whose cosine is at least threshold.

    One row for each row: n_links (vectors linked directly), component_id
    (smallest vec_id that links lead to, itself included) and kept (vec_id is
    that one). Only vectors with the same number of components are compared.
    One that is null or empty, has a null or non-finite component or only
    zeros links with nothing. Rows should have distinct ids; rows that share
    one count as one node, and a row without an id links with nothing.
    """
    vectors = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "vector")
    lengths = vectors.groupBy(F.size("vector").alias("width")).count()
    # the products of fewer vectors than components would take more room than the vectors
    frequent = lengths.where("width > 0 and count > width").orderBy(F.desc("count"), "width").limit(TURNED_LENGTHS).collect()
    axes = principal_axes(vectors, [row.width for row in frequent]) if frequent else {}
    reach = math.sqrt(max(0.0, 2 - 2 * threshold)) + 1e-9
    slab = 2 * reach

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each vector in its own slab, and as a guest in the next one if that is in reach."""
        for batch in batches:
            for width in pc.unique(pc.list_value_length(batch.column("vector"))).to_pylist():
                if not width:
                    continue
                usable, units = unit_vectors(batch.column("vector"), width)
                ids = batch.column("vec_id").filter(pa.array(usable))
                along = units @ (axes[width][:, 0] if width in axes else np.eye(1, width)[0]) / slab + 0.5
                home = np.floor(along).astype(np.int64)
                near = np.flatnonzero(home + 1 - along <= reach / slab + 1e-9)
                rows = np.concatenate([np.arange(len(units)), near])
                group = np.concatenate([home, home[near] + 1]) + width * SLABS
                guest = np.arange(len(rows)) >= len(units)
                flat = pa.FixedSizeBinaryArray.from_buffers(pa.binary(8 * width), len(rows), [None, pa.py_buffer(np.ascontiguousarray(units[rows]))])
                yield pa.RecordBatch.from_arrays([pa.array(group), ids.take(pa.array(rows)), pa.array(guest), flat.cast(pa.binary())], ["group", "node", "guest", "unit"])

    def link(table: pa.Table, first: np.ndarray, second: np.ndarray, links: Links) -> None:
        units = np.frombuffer(b"".join(table.column("unit").to_pylist()), np.float64).reshape(len(table), -1)
        width = units.shape[1]
        steps = sorted({max(1, width // 2), max(1, 3 * width // 4), width})
        guest, nodes = table.column("guest").to_numpy(), table.column("node").to_numpy()
        lead = (units @ axes[width] if width in axes else units).astype(np.float32)
        rest = {step: np.sqrt(np.square(lead[:, step:]).sum(axis=1)) for step in steps}
        for start in range(0, len(first), BLOCK_ROWS):
            rows = first[start : start + BLOCK_ROWS]
            columns = first[start:] if first is second else second
            total, begin = np.zeros((len(rows), len(columns)), np.float32), 0
            for step in steps:
                total += lead[rows, begin:step] @ lead[columns, begin:step].T
                open_ = total + rest[step][rows][:, None] * rest[step][columns] >= threshold - MARGIN
                if first is second:
                    open_ &= rows[:, None] < columns
                some_rows, some_columns = open_.any(axis=1), open_.any(axis=0)
                rows, columns, total, begin = rows[some_rows], columns[some_columns], total[some_rows][:, some_columns], step
                if not len(rows):
                    break
            else:
                linked = (units[rows] @ units[columns].T >= threshold) & (nodes[rows][:, None] != nodes[columns]) & ~(guest[rows][:, None] & guest[columns])
                if first is second:
                    linked &= rows[:, None] < columns
                links.add(rows, columns, linked)

    placed = vectors.where("vec_id is not null").mapInArrow(place, "group long, node long, guest boolean, unit binary").withColumn("size", F.lit(1))
    found = stored(compare(stored(placed, "unit-vectors"), TILE_ROWS, link), "vector-links")
    counts = found.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    groups = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    rows = vectors.select("vec_id").join(counts.join(groups, "node"), F.col("vec_id") == F.col("node"), "left")
    component = F.coalesce("component", "vec_id")
    return rows.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"))
