"""Report marks for wells."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def outlier_label(kept: Column) -> Column:
    """'.' for a kept well, 'Yes' for an outlier."""
    return F.when(kept, F.lit(".")).otherwise(F.lit("Yes"))


def droplets_label(droplets: Column, min_droplets: int) -> Column:
    """The count as text when below the threshold, else '.' (also when missing)."""
    return F.when(droplets < F.lit(min_droplets), droplets.cast("string")).otherwise(F.lit("."))
