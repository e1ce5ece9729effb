"""Plain-SQL statements of what the claim and dispense jobs return.

They are written for DuckDB over views named like the tables, and serve as an
independent statement of the rules: tests run both and compare. Each query
file is a final SELECT over the common table expressions of a base file.
"""

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def _read(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def over_claims(name: str) -> str:
    """A query over pharmacy_claims: the claim base CTEs followed by `<name>.sql`."""
    return _read("claim_base") + "\n" + _read(name)


def over_stored_dispenses(name: str) -> str:
    """A query over dispense_records: the stored base CTEs followed by `<name>.sql`."""
    return _read("stored_base") + "\n" + _read(name)
