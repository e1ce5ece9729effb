"""Similarity join of texts on the Jaccard index of their word n-grams.

1. Each text gets a MinHash signature of its n-grams, cut into bands. The
   number of bands and rows in each follow from the threshold and the share
   of similar pairs that must meet in a band. As many rows as the hashes allow
   keep unlike texts apart: of pairs with an index of 0.3, under one in a
   hundred meets.
2. Equal texts form one class, for which its smallest document stands.
3. Classes that share a band belong to one group. Only links to the smallest
   class of a band are made, never all pairs.
4. Inside a group, tile by tile, every pair's Jaccard index is worked out on
   the whole n-gram sets.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxclaims.llm.components import connected_components
from rxclaims.llm.tables import stored
from rxclaims.llm.text_batches import Words, forget, slices
from rxclaims.llm.tiles import Links, compare

N, THRESHOLD, RECALL, MOST_HASHES = 5, 0.8, 0.9999, 300
#: Bytes of text in a tile; each text counts as so many more, which bounds their number.
TILE_BYTES, TEXT_BYTES = 8 << 20, 4000
#: N-grams that are compared at once.
BLOCK = 4096
ODD = np.uint64(0x9E3779B97F4A7C15)
SIGNED = "doc_id long, digest binary, size long, bands array<long>"


def band_plan(threshold: float, recall: float, most_hashes: int) -> tuple[int, int]:
    """Bands and rows: the most rows with which so many pairs at the threshold share a band."""
    best = None
    for rows in range(1, most_hashes + 1):
        bands = math.ceil(math.log(1 - recall) / math.log1p(-(threshold**rows)))
        if bands * rows > most_hashes:
            break
        best = (bands, rows)
    if best is None:
        raise ValueError("no number of bands reaches this recall within so many hashes")
    return best


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread numbers evenly over 64 bits."""
    x = (x ^ x >> np.uint64(31)) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ x >> np.uint64(33)


def ngrams(texts: pa.Array, n: int = N) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all word n-grams, and where each text's begin and end.

    A text of fewer words has one n-gram of all its words, one without words none.
    """
    words = Words(texts)
    each = pd.util.hash_array(words.distinct.to_numpy(zero_copy_only=False), categorize=False)[words.codes]
    counts = words.counts
    ends = np.repeat(words.offsets[1:], counts)
    at = np.arange(len(each))
    begins = (at + n <= ends) | (at == np.repeat(words.offsets[:-1], counts))
    at, ends = at[begins], ends[begins]
    total = np.zeros(len(at), np.uint64)
    for k in range(n):
        word = each[np.minimum(at + k, len(each) - 1)] if len(each) else each
        total = total * ODD + np.where(at + k < ends, word, np.uint64(k))
    return mixed(total), np.concatenate([[0], np.cumsum(np.where(counts >= n, counts - n + 1, np.minimum(counts, 1)))])


def signatures(texts: pa.Array, bands: int, rows: int) -> pa.Array:
    """The band hashes of each text; a text without words has none."""
    hashes, offsets = ngrams(texts)
    full = np.flatnonzero(np.diff(offsets))
    out = np.zeros((len(full), bands), np.uint64)
    seeds = np.random.default_rng(1).integers(1, 1 << 63, (bands, rows), np.uint64) * np.uint64(2) + np.uint64(1)
    for band in range(bands if len(full) else 0):
        for row in range(rows):
            least = np.minimum.reduceat(hashes * seeds[band, row], offsets[full])
            out[:, band] = mixed(out[:, band] * ODD + least + np.uint64(band))
    lengths = np.zeros(len(offsets), np.int64)
    lengths[full + 1] = bands
    return pa.ListArray.from_arrays(pa.array(np.cumsum(lengths), pa.int32()), pa.array(out.reshape(-1).view(np.int64)))


def jaccard_links(threshold: float):
    """The comparison of a unit of texts: which pairs' n-gram sets have at least this Jaccard index."""

    def link(table: pa.Table, first: np.ndarray, second: np.ndarray, links: Links) -> None:
        hashes, offsets = ngrams(table.column("text").combine_chunks())
        owner = np.repeat(np.arange(len(table)), np.diff(offsets))
        order = np.lexsort((owner, hashes))
        hashes, owner = hashes[order], owner[order]
        new = np.concatenate([[True], hashes[1:] != hashes[:-1]])[: len(hashes)]
        single = new | np.concatenate([[True], owner[1:] != owner[:-1]])[: len(hashes)]
        gram, owner = (np.cumsum(new) - 1)[single], owner[single]
        sizes = np.bincount(owner, minlength=len(table)).astype(np.float32)
        shared = np.bincount(gram)[gram] > 1 if len(gram) else single
        gram, owner = np.unique(gram[shared], return_inverse=True)[1], owner[shared]
        common = np.zeros((len(first), len(second)), np.float32)
        place = np.full((2, len(table)), -1)
        place[0, first], place[1, second] = np.arange(len(first)), np.arange(len(second))
        cuts = np.searchsorted(gram, np.arange(0, gram[-1] + 1 + BLOCK, BLOCK)) if len(gram) else [0]
        for a, b in zip(cuts, cuts[1:], strict=False):  # sums the products of 0 and 1 for some n-grams at a time
            sides = []
            for side, at in enumerate((first, second)):
                here = place[side, owner[a:b]]
                held = np.zeros((len(at), BLOCK), np.float32)
                held[here[here >= 0], gram[a:b][here >= 0] % BLOCK] = 1
                sides.append(held)
                if first is second:
                    sides.append(held)
                    break
            common += sides[0] @ sides[1].T
        joined = sizes[first][:, None] + sizes[second] - common
        linked = (common > 0) & (common.astype(np.float64) >= threshold * joined.astype(np.float64) - 1e-9)
        nodes = table.column("node").to_numpy()
        linked &= nodes[first][:, None] != nodes[second]
        if first is second:
            linked = np.triu(linked, 1)
        links.add(first, second, linked)

    return link


def similar_documents(documents: DataFrame, threshold: float = THRESHOLD, recall: float = RECALL) -> DataFrame:
    """Link documents (doc_id, text) whose sets of five-word n-grams have a Jaccard index of threshold or more.

    Words are separated by ASCII white space and compared as they are. One row
    for each row: n_links (other documents linked directly, equal texts among
    them), component_id (smallest doc_id that links lead to, itself included)
    and kept (doc_id is that one). A null text or one without words links with
    nothing, and so does a row without an id. Rows should have distinct ids;
    rows that share one count as one document. Other columns are not read.
    """
    bands, rows = band_plan(threshold, recall, MOST_HASHES)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget()
        for batch in slices(batches, "text"):
            texts = batch.column("text")
            digests = [hashlib.md5(t.as_buffer(), usedforsecurity=False).digest() if t.is_valid else b"" for t in texts]
            sizes = pc.add(pc.fill_null(pc.binary_length(texts), 0).cast(pa.int64()), TEXT_BYTES)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(digests, pa.binary()), sizes, signatures(texts, bands, rows)], ["doc_id", "digest", "size", "bands"])

    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = stored(documents.mapInArrow(sign, SIGNED), "signatures")
    usable = signed.where(F.col("doc_id").isNotNull() & (F.size("bands") > 0))
    first = F.min(F.struct("doc_id", "size", "bands")).alias("first")
    classes = stored(usable.groupBy("digest").agg(first, F.count("*").alias("copies")).select("digest", "copies", "first.*"), "text-classes")

    in_bands = classes.select(F.col("doc_id").alias("a"), F.explode("bands").alias("band"))
    least = in_bands.groupBy("band").agg(F.min("a").alias("b"), F.max("a").alias("last")).where("b < last").select("band", "b")
    groups = stored(connected_components(in_bands.join(least, "band").select("a", "b")), "text-groups")

    members = groups.join(classes.select(F.col("doc_id").alias("node"), "size", "copies"), "node").withColumnRenamed("component", "group")
    texts = documents.select(F.col("doc_id").alias("node"), "text")
    found = stored(compare(members.join(texts, "node"), TILE_BYTES, jaccard_links(threshold), "copies"), "text-links")
    counts = found.groupBy("node").agg(F.sum("n_links").alias("other_links"))
    components = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))

    linked = classes.select("digest", "copies", F.col("doc_id").alias("node")).join(counts.join(components, "node"), "node", "left")
    of_class = linked.select("digest", (F.col("copies") - 1 + F.coalesce("other_links", F.lit(0))).alias("n_links"), F.coalesce("component", "node").alias("component_id"))
    alone = F.col("doc_id").isNull() | (F.size("bands") == 0)
    joined = signed.select("doc_id", F.when(~alone, F.col("digest")).alias("digest")).join(of_class, "digest", "left")
    component = F.coalesce("component_id", "doc_id")
    return joined.select("doc_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))
