"""URL filtering by dated lists: each capture is judged by the entries active when it was fetched.

A list is a history of dated additions and removals. It becomes intervals
during which an entry was listed, and captures are joined with them by domain
and by the time of the fetch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def host(url: Column) -> Column:
    """The host name of a URL in lower case, without user, port and closing dot; null if it has none."""
    name = F.regexp_extract(F.lower(F.trim(url)), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)
    return F.nullif(F.rtrim(name, F.lit(".")), F.lit(""))


def domains(name: Column) -> Column:
    """The host and every domain above it: a.b.org, b.org, org."""
    labels = F.split(name, r"\.")
    return F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))


def listed_intervals(changes: DataFrame) -> DataFrame:
    """When each domain was listed: (domain, listed_from, listed_to), the end excluded and null if still listed.

    changes: (domain, changed_at, listed); listed is true for an addition and
    false for a removal. Changes of one domain at one time count as an addition
    if any of them is one. Repeated additions prolong the interval; a removal
    of what isn't listed does nothing. Changes with a null are left out.
    """
    changes = changes.select(F.lower("domain").alias("domain"), "changed_at", "listed").dropna()
    states = changes.groupBy("domain", "changed_at").agg(F.max("listed").alias("listed"))
    order = Window.partitionBy("domain").orderBy("changed_at")
    turns = states.withColumn("before", F.lag("listed", 1, False).over(order)).where("listed <> before")
    ends = turns.withColumn("listed_to", F.lead("changed_at").over(order))
    return ends.where("listed").select("domain", F.col("changed_at").alias("listed_from"), "listed_to")


def judge_captures(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """Tell for each capture (page_id, url, fetched_at) whether its host or a domain above it was listed.

    One row for each distinct capture: blocked, the most specific listed domain
    and since when it was listed. A capture without a host or time is not
    blocked. Other columns are not read. The join goes by domain and not by
    page, and Spark splits the captures of a very common domain.
    """
    captures = captures.select("page_id", "url", "fetched_at")
    keyed = captures.withColumn("domain", F.explode_outer(domains(host(F.col("url")))))
    intervals = listed_intervals(changes).withColumnRenamed("domain", "entry")
    active = (F.col("domain") == F.col("entry")) & (F.col("fetched_at") >= F.col("listed_from")) & (F.col("listed_to").isNull() | (F.col("fetched_at") < F.col("listed_to")))
    best = F.max(F.when(F.col("entry").isNotNull(), F.struct(F.length("entry").alias("length"), "entry", "listed_from"))).alias("best")
    judged = keyed.join(intervals, active, "left").groupBy("page_id", "url", "fetched_at").agg(best)
    return judged.select("page_id", "url", "fetched_at", F.col("best").isNotNull().alias("blocked"), F.col("best.entry").alias("entry"), F.col("best.listed_from").alias("listed_from"))
