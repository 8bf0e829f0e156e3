"""Column expressions shared by the jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from scoreline.functions.scores import (
    band_index,
    band_label,
    band_of_value,
    is_plain_decimal,
    score_band_value,
    score_number,
)
from scoreline.functions.text import is_lower_uuid, normalise_bank, normalise_status, strip_ws
from scoreline.functions.times import pull_month, pulled_at

__all__ = [
    "band_index",
    "band_label",
    "band_of_value",
    "is_plain_decimal",
    "score_band_value",
    "score_number",
    "is_lower_uuid",
    "normalise_bank",
    "normalise_status",
    "strip_ws",
    "pull_month",
    "pulled_at",
]
