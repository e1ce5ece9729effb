"""All pairs inside groups of rows, compared tile by tile.

A group of any size is dealt into tiles of bounded size by a hash of its
nodes. Each pair of tiles is one unit of work, so a large group is spread over
many tasks. A unit reports how many links each node has in it and which nodes
it connects, never the pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEYS = ("group", "first_tile", "second_tile")
FOUND = "node long, n_links long, root long"


def units(members: DataFrame, tile_size: int) -> DataFrame:
    """Rows of (group, node, size, ...) dealt to pairs of tiles, and sorted so that those of a pair are adjacent.

    Adds first_tile and second_tile, which are equal where a tile meets
    itself, and tile, the row's own. A tile's sizes sum to about tile_size.
    """
    totals = members.groupBy("group").agg(F.ceil(F.sum("size") / tile_size).cast("int").alias("tiles"))
    dealt = members.join(totals, "group").withColumn("tile", F.pmod(F.xxhash64("node"), F.col("tiles")).cast("int"))
    paired = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
    paired = paired.withColumns({"first_tile": F.least("tile", "other"), "second_tile": F.greatest("tile", "other")}).drop("other", "tiles", "size")
    return paired.repartition(*KEYS).sortWithinPartitions(*KEYS, "tile", "node")


def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each pair of tiles, one table for each."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = np.stack([batch.column(k).to_numpy() for k in KEYS], axis=1)
        cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1).tolist(), len(keys)]
        for start, stop in zip(cuts, cuts[1:], strict=False):
            key = keys[start].tolist()
            if held and key != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, stop - start))
            last = key
    if held:
        yield pa.Table.from_batches(held)


class Links:
    """Counts links of nodes and keeps which nodes they connect."""

    def __init__(self, weights: np.ndarray) -> None:
        self.weights = weights
        self.counts = np.zeros(len(weights), np.int64)
        self.parent = np.arange(len(weights), dtype=np.int32)

    def roots(self) -> np.ndarray:
        while (up := self.parent[self.parent]).tobytes() != self.parent.tobytes():
            self.parent = up
        return self.parent

    def add(self, rows: np.ndarray, columns: np.ndarray, linked: np.ndarray) -> None:
        """Links between rows and columns, each pair given once over all calls; linked: a matrix of booleans."""
        some_rows, some_columns = linked.any(axis=1), linked.any(axis=0)
        if not some_rows.any():
            return
        rows, columns, linked = rows[some_rows], columns[some_columns], linked[some_rows][:, some_columns]
        self.counts[rows] += linked @ self.weights[columns]
        self.counts[columns] += self.weights[rows] @ linked
        roots = self.roots()
        of_rows, of_columns = roots[rows], roots[columns]
        most = np.int32(len(roots))
        while True:  # the least root goes from rows to columns and back until it has reached all it is linked with
            new_rows = np.minimum(of_rows, np.where(linked, of_columns, most).min(axis=1))
            new_columns = np.minimum(of_columns, np.where(linked, new_rows[:, None], most).min(axis=0))
            if (new_rows == of_rows).all() and (new_columns == of_columns).all():
                break
            of_rows, of_columns = new_rows, new_columns
        pairs = np.unique(np.stack([np.concatenate([roots[rows], roots[columns]]), np.concatenate([of_rows, of_columns])], axis=1), axis=0)
        for a, b in pairs[pairs[:, 0] != pairs[:, 1]].tolist():
            a, b = self._root(a), self._root(b)
            self.parent[max(a, b)] = min(a, b)

    def _root(self, a: int) -> int:
        while (up := int(self.parent[a])) != a:
            a = up
        return a


def compare(members: DataFrame, tile_size: int, link: Callable[[pa.Table, np.ndarray, np.ndarray, Links], None], weight: str | None = None) -> DataFrame:
    """Apply link to every unit; one row for each node with links in it: n_links and a node that it is connected with.

    link takes the unit's rows, the places of the first and the second tile
    (one and the same array where a tile meets itself), and the Links to add to.
    weight: a column that tells how many equal rows a node stands for.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in runs(batches):
            if len(table) < 2:
                continue
            tile = table.column("tile").to_numpy()
            first, second = table.column("first_tile")[0].as_py(), table.column("second_tile")[0].as_py()
            links = Links(table.column(weight).to_numpy() if weight else np.ones(len(table), np.int64))
            rows = np.flatnonzero(tile == first)
            link(table, rows, rows if first == second else np.flatnonzero(tile == second), links)
            at = np.flatnonzero(links.counts)
            nodes = table.column("node").to_numpy()
            yield pa.RecordBatch.from_arrays([pa.array(nodes[at]), pa.array(links.counts[at]), pa.array(nodes[links.roots()[at]])], ["node", "n_links", "root"])

    return units(members, tile_size).mapInArrow(work, FOUND)
