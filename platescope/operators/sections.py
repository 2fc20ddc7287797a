"""Report sections built from flagged wells: outliers and individual wells.

Values in these sections are never background-corrected. The basic profile
rounds them for display: copies to integers and ratios to a fixed number of
places, ties to even.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platescope.config import CORRECTED, AnalysisParams
from platescope.functions import droplets_label, round_half_even, round_to_long


def _with_report_pos(df: DataFrame) -> DataFrame:
    w = Window.partitionBy("export_id").orderBy("row_no", "well")
    return df.withColumn("report_pos", F.row_number().over(w).cast("long"))


def _corrected_cells(params: AnalysisParams):
    return [
        F.col("target_conc").alias("bcr_abl1"),
        F.col("ref_conc").alias("abl1"),
        "pct_ratio",
        "pct_is",
        "droplets",
        "outlier_well",
    ]


def _basic_cells(params: AnalysisParams):
    return [
        round_to_long(F.col("target_conc")).alias("bcr_abl1"),
        round_to_long(F.col("ref_conc")).alias("abl1"),
        round_half_even(F.col("ratio"), params.digits).alias("ratio"),
        round_half_even(F.col("pct_ratio"), params.digits).alias("pct_ratio"),
        "droplets",
        "outlier_well",
    ]


def outlier_section(flagged: DataFrame, profile: str, params: AnalysisParams = CORRECTED) -> DataFrame:
    """Flagged wells in report columns, numbered by sheet row within the export."""
    cells = _basic_cells(params) if profile == "basic" else _corrected_cells(params)
    out = _with_report_pos(flagged.where(~F.col("kept")))
    return out.select("export_id", "report_pos", "well", "sample", *cells)


def well_section(flagged: DataFrame, profile: str, params: AnalysisParams = CORRECTED) -> DataFrame:
    """Every analysed well with its outlier mark and low-droplet mark."""
    cells = _basic_cells(params) if profile == "basic" else _corrected_cells(params)
    out = _with_report_pos(flagged)
    return out.select(
        "export_id",
        "report_pos",
        "well",
        "sample",
        *cells,
        droplets_label(F.col("droplets"), params.min_droplets).alias("droplets_low"),
    )
