"""Column -> Column helpers. All are built-in Spark expressions (JVM side)."""

from platescope.functions.numeric import (
    clamp_positive,
    is_plain_decimal,
    nd_status,
    truncate_copies,
    parse_plain_decimal,
    percent,
    percent_is,
    round_half_even,
    round_to_long,
    well_ratio,
)
from platescope.functions.text import is_blank, matches_ignoring_case_and_space, strip_space
from platescope.functions.timeparts import utc_day, utc_hour, utc_month
from platescope.functions.labels import droplets_label, outlier_label

__all__ = [
    "clamp_positive",
    "is_plain_decimal",
    "nd_status",
    "truncate_copies",
    "parse_plain_decimal",
    "percent",
    "percent_is",
    "round_half_even",
    "round_to_long",
    "well_ratio",
    "is_blank",
    "matches_ignoring_case_and_space",
    "strip_space",
    "utc_day",
    "utc_hour",
    "utc_month",
    "droplets_label",
    "outlier_label",
]
