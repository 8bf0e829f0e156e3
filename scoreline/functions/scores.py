"""Reading credit scores out of their text form, and the score bands.

Scores are stored as text. Two readings are used:

* ``score_number``: the value as a decimal number after trimming surrounding
  white space, for means and quantiles; anything that is not a plain decimal
  number is null.
* ``score_band_value``: the integer part of an untrimmed plain decimal, for
  banding; '50.9' gives 50 and ' 60 ' gives null.

The bands are fourteen closed ranges: 0..50, then 51..100 up to 651..700.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from scoreline.functions.text import strip_ws

# Patterns end with \z (end of text): in Java's regular expressions ``$`` would
# also match before a final line break.
# An optional sign, digits, and optionally a dot followed by digits.
PLAIN_DECIMAL = r"^[+-]?[0-9]+([.][0-9]+)?\z"
# A decimal number in the wider sense used for averaging: digits on either side of the dot.
DECIMAL_NUMBER = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\z"
INTEGER_PART = r"^([+-]?[0-9]+)([.][0-9]+)?\z"

BAND_WIDTH = 50
BAND_COUNT = 14
SCORE_MIN = 0
SCORE_MAX = BAND_WIDTH * BAND_COUNT  # 700


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_plain_decimal(c: Column | str) -> Column:
    """True when the text is an optional sign, digits and optionally '.digits'."""
    return _col(c).rlike(PLAIN_DECIMAL)


def score_number(c: Column | str) -> Column:
    """The score as a double after trimming white space; null when not a number."""
    trimmed = strip_ws(_col(c))
    return F.when(trimmed.rlike(DECIMAL_NUMBER), trimmed.try_cast("double"))


def score_band_value(c: Column | str) -> Column:
    """Integer part (truncated) of an untrimmed plain decimal text, else null."""
    text = _col(c)
    digits = F.regexp_extract(text, INTEGER_PART, 1)
    return F.when(text.rlike(INTEGER_PART), digits.try_cast("bigint"))


def band_index(value: Column | str) -> Column:
    """Band number 0..13 of a value in 0..700, null outside that range.

    Works for integers and doubles: 0 <= v <= 50 is band 0, and
    50k < v <= 50k + 50 is band k.
    """
    v = _col(value)
    idx = F.greatest(F.ceil(v / F.lit(BAND_WIDTH)) - 1, F.lit(0)).cast("int")
    return F.when((v >= SCORE_MIN) & (v <= SCORE_MAX), idx)


def band_label(idx: Column | str) -> Column:
    """'000-050' for band 0, then '051-100' ... '651-700'."""
    k = _col(idx)
    lower = F.when(k == 0, F.lit(0)).otherwise(k * BAND_WIDTH + 1)
    upper = k * BAND_WIDTH + BAND_WIDTH
    # format_string renders null arguments as text, so keep a null band null.
    return F.when(k.isNotNull(), F.format_string("%03d-%03d", lower, upper))


def band_of_value(value: Column | str, out_of_range: str = "out_of_range") -> Column:
    """Band label of a numeric value, or ``out_of_range`` outside 0..700."""
    v = _col(value)
    return F.when(v.isNull(), F.lit(None).cast("string")).otherwise(
        F.coalesce(band_label(band_index(v)), F.lit(out_of_range))
    )
