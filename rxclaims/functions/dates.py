"""Fill-date parsing and rendering."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rxclaims.functions.text import col_of

# Accepted date of service: yyyy-M-d, optionally followed by a space and a time of day.
SERVICE_DATE_PATTERN = (
    r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})"
    r"( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?\z"
)

# Stored dispense dates: yyyy-MM-dd, optionally followed by a space and a time of day.
STORED_DATE_PATTERN = (
    r"^([0-9]{4})-([0-9]{2})-([0-9]{2})"
    r"( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?\z"
)

ISO_FORMAT = "yyyy-MM-dd"
STAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"


def _date_from_text(text: Column, pattern: str, day_format: str) -> Column:
    # The layout is checked by the pattern; the strict parser then reads the
    # day part and turns impossible days such as 2018-02-30 into null.
    return F.when(text.rlike(pattern), F.try_to_date(F.substring_index(text, " ", 1), day_format))


def parse_fill_date(c) -> Column:
    """Date of service text to a date; null for any other layout or an impossible day."""
    return _date_from_text(F.trim(col_of(c)), SERVICE_DATE_PATTERN, "yyyy-M-d")


def parse_stored_date(c) -> Column:
    """Stored dispense date text (yyyy-MM-dd[ HH:mm:ss]) to a date, null if unreadable."""
    return _date_from_text(col_of(c), STORED_DATE_PATTERN, ISO_FORMAT)


def iso_text(c) -> Column:
    return F.date_format(col_of(c), ISO_FORMAT)


def stamp_text(c) -> Column:
    """The document form of a date: yyyy-MM-dd 00:00:00."""
    return F.date_format(col_of(c), STAMP_FORMAT)


def month_start(c) -> Column:
    return F.trunc(col_of(c), "month")
