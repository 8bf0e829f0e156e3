"""Parsing the text pull times of credit reports.

``pulled_timestamp`` is text, mostly ``yyyy-MM-ddTHH:mm:ss.SSSZ`` and
sometimes ``yyyy-MM-dd HH:mm:ss``; both are read as UTC instants. Anything
else is null. Parsing is explicit about the zone so that it does not depend
on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_MILLIS_Z = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z\z"
SPACE_SECONDS = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"
YEAR_MONTH_PREFIX = r"^\d{4}-\d{2}"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pulled_at(c: Column | str) -> Column:
    """The pull time as a timestamp (UTC), or null for other text."""
    text = _col(c)
    # Both forms are parsed with an explicit zero offset, so the session time
    # zone never shifts the instant.
    return F.when(
        text.rlike(ISO_MILLIS_Z),
        F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSXXX")),
    ).when(
        text.rlike(SPACE_SECONDS),
        F.try_to_timestamp(F.concat(text, F.lit("+00:00")), F.lit("yyyy-MM-dd HH:mm:ssXXX")),
    )


def pull_month(c: Column | str) -> Column:
    """First seven characters when they have the form yyyy-MM, else null."""
    text = _col(c)
    return F.when(text.rlike(YEAR_MONTH_PREFIX), F.substring(text, 1, 7))
