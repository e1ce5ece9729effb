"""Text rules of the claims feed: missing values, product keys, code kinds."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholder tokens the feed writes for an absent value (matched exactly).
MISSING_TOKENS = ("NA", "N/A", "NULL")

# An 11-digit product code (NDC) written with ASCII digits only.
NDC11_PATTERN = r"^[0-9]{11}\z"
DIGITS_PATTERN = r"^[0-9]+\z"


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c) -> Column:
    """True when a raw field is null, blank (only spaces) or a missing-value token."""
    c = col_of(c)
    return c.isNull() | (F.trim(c) == "") | c.isin(*MISSING_TOKENS)


def clean_text(c) -> Column:
    """The raw text unchanged, or null when it is missing."""
    c = col_of(c)
    return F.when(~is_missing(c), c)


def derive_ndc9(c) -> Column:
    """First nine characters of a product code; shorter values pass through whole."""
    return F.substring(col_of(c), 1, 9)


def product_code_kind(c) -> Column:
    """'short' or 'long' for all-digit codes of the wrong length, else 'other'.

    Eleven-digit codes get null: they are the standard form.
    """
    c = col_of(c)
    digits = c.rlike(DIGITS_PATTERN)
    n = F.length(c)
    return (
        F.when(c.rlike(NDC11_PATTERN), F.lit(None).cast("string"))
        .when(digits & (n < 11), "short")
        .when(digits & (n > 11), "long")
        .otherwise("other")
    )


def fold_name(c) -> Column:
    """Upper case, outer spaces removed and inner runs of spaces made one."""
    return F.regexp_replace(F.trim(F.upper(col_of(c))), " {2,}", " ")
