"""Ordered 'latest value' aggregates.

All are algebraic (partial aggregation before the shuffle), so a hot group
never has to be gathered whole in one task.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rxclaims.functions.text import col_of


def last_non_null(value, order) -> Column:
    """Value of the greatest-ordered row where the value is not null."""
    v = col_of(value)
    return F.max_by(v, F.when(v.isNotNull(), col_of(order)))


def last_including_null(value, order) -> Column:
    """Value of the greatest-ordered row, even if it is null there."""
    return F.max_by(col_of(value), col_of(order))


def latest_including_null(value, *order) -> Column:
    """Value of the greatest row by (order..., value), even if it is null there; nulls are lowest."""
    return F.max(F.struct(*[col_of(o) for o in order], col_of(value).alias("v")))["v"]


def latest_non_null(value, *order) -> Column:
    """Value of the greatest row by (order..., value) among rows where it is not null.

    Ties on the order columns go to the greatest value.
    """
    v = col_of(value)
    key = F.struct(*[col_of(o) for o in order], v.alias("v"))
    return F.max(F.when(v.isNotNull(), key))["v"]
