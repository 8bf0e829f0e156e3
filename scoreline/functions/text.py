"""Text normalisation used for grouping keys and id validation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Canonical user and report ids: 8-4-4-4-12 lower-case hexadecimal digits.
LOWER_UUID = r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove surrounding white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+\z", "")


def normalise_bank(c: Column | str, missing: str = "UNKNOWN") -> Column:
    """Bank name trimmed and upper-cased; null, empty or blank gives ``missing``.

    Inner spaces and accents are kept, so 'Østerfjell Bank ' and
    'ØSTERFJELL BANK' group together.
    """
    name = F.upper(F.regexp_replace(_col(c), r"(?U)^\s+|\s+\z", ""))  # non-breaking spaces too
    return F.when(name.isNull() | (name == ""), F.lit(missing)).otherwise(name)


def normalise_status(c: Column | str) -> Column:
    """Employment status trimmed and upper-cased; null when null or empty."""
    status = F.upper(strip_ws(_col(c)))
    return F.when(status != "", status)


def is_lower_uuid(c: Column | str) -> Column:
    """True when the text is a canonical lower-case UUID (false for null)."""
    return F.coalesce(_col(c).rlike(LOWER_UUID), F.lit(False))
