"""Pseudonymous patient ids."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rxclaims.functions.text import col_of

DEFAULT_SALT = "test:"


def pseudonym(member, salt: str = DEFAULT_SALT) -> Column:
    """A stable UUID-shaped id: SHA-256 of salt + member number, in 8-4-4-4-12 groups.

    The 13th and 17th hex digits are set to '8' so the text has UUID shape.
    Equal member numbers always give equal ids, so reruns keep every id.
    """
    h = F.sha2(F.concat(F.lit(salt), col_of(member)), 256)
    return F.concat(
        F.substring(h, 1, 8), F.lit("-"),
        F.substring(h, 9, 4), F.lit("-8"),
        F.substring(h, 14, 3), F.lit("-8"),
        F.substring(h, 18, 3), F.lit("-"),
        F.substring(h, 21, 12),
    )


def random_patient_id() -> Column:
    """A fresh random lower-case UUID text."""
    return F.expr("uuid()")
