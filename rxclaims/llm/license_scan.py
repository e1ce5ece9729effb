"""Licence notices in texts, found by MinHash bands over windows and checked by containment.

Texts and notices are compared by n-grams of five words, in lower case and
without punctuation. A text is covered by windows of twice a notice's length
that overlap by half, so every occurrence lies whole in one of them. A window
retrieves the notices with which it shares a band. A window that holds four
fifths of a notice's n-grams has a Jaccard index of at least about 0.36 with
it, and misses all of BANDS bands of one row with a probability under one in a
million. What is retrieved counts only if the window holds four fifths of the
notice's n-grams.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

N, CONTAINED, BANDS = 5, 0.8, 32

#: Common licence notices, by SPDX identifier.
NOTICES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "This project is licensed under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("GPL-3.0-only", "licensed under the GNU General Public License, version 3"),
    ("GPL-2.0-only", "licensed under the GNU General Public License, version 2"),
    ("LGPL-3.0-only", "licensed under the GNU Lesser General Public License, version 3"),
    *((name, f"{kind} General Public License as published by the Free Software Foundation, either version {version} of the License{end}") for name, kind, version, end in (
        ("GPL-2.0-or-later", "GNU", "2", ", or"),
        ("GPL-3.0-or-later", "GNU", "3", ", or"),
        ("LGPL-2.1-or-later", "Lesser", "2.1", ""),
        ("LGPL-3.0-or-later", "Lesser", "3", ", or"),
        ("AGPL-3.0-or-later", "Affero", "3", ", or"),
    )),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    # the two share their opening, so each is known by what follows the second condition
    ("BSD-2-Clause", "materials provided with the distribution. This software is provided by"),
    ("BSD-3-Clause", "nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "licensed under a Creative Commons Attribution 4.0 International License"),
)
NOTICE_SCHEMA = "license string, notice string"


def ngrams(text: Column) -> Column:
    """Hashes of all n-grams of a text's words, in order; fewer words give an empty array."""
    words = F.split(F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")), " ")

    def hashed(words: Column) -> Column:
        last = F.size(words) - N
        places = F.when(last >= 0, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>"))
        return F.transform(places, lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(N))))

    # the words are worked out once, as the only element of an array
    return F.flatten(F.transform(F.array(words), hashed))


def least(hashes: Column, band: int) -> Column:
    """The n-gram that stands for a set in a band: the one whose hash with the band's number is the smallest."""
    return F.array_min(F.transform(hashes, lambda h: F.struct(F.xxhash64(h, F.lit(band)).alias("order"), h.alias("gram"))))["gram"]


def bands(hashes: Column) -> Column:
    """The set's band keys; sets with the same key share a band."""
    return F.array(*(F.xxhash64(F.lit(band), least(hashes, band)) for band in range(BANDS)))


def prepared(notices: DataFrame) -> DataFrame:
    """Notices of five words or more with their n-grams, those that stand for them in a band, and their window."""
    grams = notices.withColumn("grams", F.array_distinct(ngrams(F.col("notice")))).where(F.size("grams") > 0)
    window = 2 * F.size(ngrams(F.col("notice")))
    return grams.withColumns({"window": window, "keys": bands(F.col("grams")), "signs": F.array(*(least(F.col("grams"), b) for b in range(BANDS)))})


def find_notices(documents: DataFrame, notices: DataFrame) -> DataFrame:
    """Licences whose notice occurs in doc_id and text of documents.

    notices: (license, notice), a list of templates that fits the driver's
    memory. One row for each document and licence: the number of the first
    word, counted from 0, of the first window that holds a notice of it, and the
    largest share of a notice's n-grams in a window. Texts that are null or
    have fewer than five words match nothing. Of notices that match the same
    words, only the one that they hold most of counts. Rows that repeat a doc_id count
    as one document, and so do all rows without one. Other columns are not read.
    """
    spark = documents.sparkSession
    known = prepared(notices).collect()
    rows = [(t.license, t.window, key, t.grams) for t in known for key in set(t["keys"])]
    templates = spark.createDataFrame(rows, "license string, window int, key long, notice_grams array<long>")
    if not known:
        return documents.select("doc_id", F.lit("").alias("license"), F.lit(0).alias("first_word"), F.lit(0.0).alias("contained")).where("false")
    # A window shares a band with a notice only if it holds the n-gram that stands for the notice there.
    signs = {window: sorted({s for t in known if t.window == window for s in t.signs}) for window in sorted({t.window for t in known})}
    sizes = F.array(*(F.struct(F.lit(w).alias("window"), F.lit(s).cast("array<long>").alias("signs")) for w, s in signs.items()))
    any_sign = F.lit(sorted({s for each in signs.values() for s in each})).cast("array<long>")

    def holding(size: Column) -> Column:
        """The windows of one size that hold a sign of a notice of that size."""
        starts = F.sequence(F.lit(0), F.size("grams") - 1, (size["window"] / 2).cast("int"))
        windows = F.transform(starts, lambda at: F.struct(size["window"].alias("window"), at.alias("first_word"), F.slice("grams", at + 1, size["window"]).alias("held")))
        return F.filter(windows, lambda w: F.arrays_overlap(w["held"], size["signs"]))

    hashed = documents.select("doc_id", ngrams(F.col("text")).alias("grams")).where(F.arrays_overlap("grams", any_sign))
    present = F.filter(sizes, lambda size: F.arrays_overlap("grams", size["signs"]))
    held = hashed.select("doc_id", F.explode(F.flatten(F.transform(present, holding))).alias("at")).select("doc_id", "at.*")
    found = held.select("doc_id", "first_word", "held", "window", F.explode(bands(F.col("held"))).alias("key"))
    shared = F.array_intersect("held", "notice_grams")
    matches = found.join(templates, ["window", "key"]).withColumn("shared", shared).withColumn("contained", F.size("shared") / F.size("notice_grams"))
    in_window = F.collect_set(F.struct("license", "contained", "shared")).alias("found")  # at most all notices
    windows = matches.where(F.col("contained") >= CONTAINED).groupBy("doc_id", "window", "first_word").agg(in_window)

    def best(match: Column) -> Column:
        """No other notice holds more of itself in the same words."""
        return ~F.exists("found", lambda other: (other["contained"] > match["contained"]) & (F.size(F.array_except(match["shared"], other["shared"])) == 0))

    left = windows.select("doc_id", "first_word", F.explode(F.filter("found", best)).alias("match"))
    return left.groupBy("doc_id", "match.license").agg(F.min("first_word").alias("first_word"), F.max("match.contained").alias("contained"))


def common_notices(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(NOTICES, NOTICE_SCHEMA)
