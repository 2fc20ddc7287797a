"""Numeric column helpers: concentration parsing, ratios, rounding, clamping."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from platescope.functions.text import SPACE_CLASS, strip_space

# A plain decimal number with an optional sign and a dot as decimal mark:
# "12.3", "0", "7.", ".5". Exponents, NaN, infinity and decimal commas are not.
DECIMAL = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)"
PLAIN_DECIMAL = rf"^{DECIMAL}$"


def parse_plain_decimal(text: Column) -> Column:
    """Cell text -> double, after trimming white space; anything else is null."""
    t = strip_space(text)
    return F.when(t.rlike(PLAIN_DECIMAL), t.try_cast("double"))


def is_plain_decimal(text: Column) -> Column:
    """True where ``parse_plain_decimal`` finds a number; one match, without trimming the cell first."""
    return F.coalesce(text.rlike(f"^{SPACE_CLASS}*{DECIMAL}{SPACE_CLASS}*$"), F.lit(False))


def well_ratio(target: Column, ref: Column) -> Column:
    """target / ref, 0 when ref is 0 or either side is missing."""
    return F.coalesce(F.try_divide(target, ref), F.lit(0.0))


def percent(ratio: Column) -> Column:
    return ratio * F.lit(100.0)


def percent_is(pct: Column, is_factor: float) -> Column:
    """Percent ratio on the international scale (double literal, not decimal)."""
    return pct * F.lit(float(is_factor))


def clamp_positive(x: Column) -> Column:
    """Keep values > 0; everything else, null included, becomes 0."""
    return F.when(x > 0, x).otherwise(F.lit(0.0))


def round_half_even(x: Column, digits: int) -> Column:
    """Round to ``digits`` places, ties to even, as x*10^d to the nearest integer over 10^d."""
    scale = float(10**digits)
    return F.rint(x * F.lit(scale)) / F.lit(scale)


def round_to_long(x: Column) -> Column:
    """Nearest integer, ties to even; null stays null."""
    return F.rint(x).cast("long")


def truncate_copies(x: Column) -> Column:
    """Pooled copies for display: truncated toward zero after the ratio is taken."""
    return x.cast("long")


def nd_status(corr_target: Column, ref_sum: Column) -> Column:
    """True where a positive corrected target meets a zero reference sum (reported as ND)."""
    return (corr_target > 0) & (ref_sum == 0)
