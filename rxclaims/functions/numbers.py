"""Numeric fields of the claims feed."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rxclaims.functions.text import col_of
from rxclaims.schemas import QUANTITY_TYPE

# Quantity: optional minus, digits, optionally a point and one to three digits.
QUANTITY_PATTERN = r"^-?[0-9]+(\.[0-9]{1,3})?\z"
# Days supply and unit-dose flag: optional minus and digits.
INTEGER_PATTERN = r"^-?[0-9]+\z"


def parse_quantity(c) -> Column:
    """Quantity text to decimal(18,3); null if missing, malformed or out of range."""
    t = F.trim(col_of(c))
    return F.when(t.rlike(QUANTITY_PATTERN), t.try_cast(QUANTITY_TYPE))


def parse_integer(c) -> Column:
    """Integer text to bigint; null if missing, malformed or out of range."""
    t = F.trim(col_of(c))
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("bigint"))


def units_per_day(quantity, days) -> Column:
    """Quantity per day of supply: 0.0 for zero days whatever the quantity, else null if either input is null."""
    d = col_of(days)
    return F.when(d == 0, F.lit(0.0)).otherwise(col_of(quantity).cast("double") / d.cast("double"))
