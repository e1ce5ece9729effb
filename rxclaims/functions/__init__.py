"""Column expressions used by the claim and dispense jobs (all JVM-side)."""

from rxclaims.functions.aggregates import last_including_null, last_non_null, latest_non_null
from rxclaims.functions.dates import (
    iso_text, month_start, parse_fill_date, parse_stored_date, stamp_text,
)
from rxclaims.functions.identity import DEFAULT_SALT, pseudonym, random_patient_id
from rxclaims.functions.numbers import parse_integer, parse_quantity, units_per_day
from rxclaims.functions.text import (
    clean_text, derive_ndc9, fold_name, is_missing, product_code_kind,
)

__all__ = [
    "DEFAULT_SALT", "clean_text", "derive_ndc9", "fold_name", "is_missing",
    "iso_text", "last_including_null", "last_non_null", "latest_non_null",
    "month_start", "parse_fill_date", "parse_integer", "parse_quantity",
    "parse_stored_date", "product_code_kind", "pseudonym", "random_patient_id",
    "stamp_text", "units_per_day",
]
