"""The analysis chain from landed channel rows to pooled, corrected samples.

All steps are lazy DataFrame transformations. The plan has one pruned,
filtered scan of ``well_channels``; an aggregate that collapses repeated
landings, partially before its shuffle; and one exchange on ``export_id``,
after which pairing, replicate windows, pooling and the control window run
inside each partition.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platescope.config import CORRECTED, AnalysisParams
from platescope.functions import round_half_even, truncate_copies
from platescope.operators import channels, correction, pairing, pooling, qc

SUMMARY_CORRECTED_COLUMNS = [
    "export_id",
    "sample_pos",
    "sample",
    "target_sum",
    "corr_target",
    "ref_sum",
    "corr_pct_ratio",
    "corr_pct_is",
    "droplets_sum",
    "status",
]

SUMMARY_BASIC_COLUMNS = [
    "export_id",
    "sample_no",
    "sample",
    "bcr_abl1_copies",
    "abl1_copies",
    "ratio",
    "pct_ratio",
    "undefined",
    "droplets_sum",
]


@dataclass
class Analysis:
    """Lazily built tables of one analysis over raw channel rows."""

    raw: DataFrame
    params: AnalysisParams = CORRECTED
    pairing: str = "well"

    @cached_property
    def channels(self) -> DataFrame:
        return channels.channel_rows(self.raw, self.params)

    @cached_property
    def well_groups(self) -> DataFrame:
        return pairing.well_groups(self.channels)

    @cached_property
    def wells(self) -> DataFrame:
        if self.pairing == "position":
            return pairing.positional_wells(self.channels)
        return self.well_groups.where(F.col("reason").isNull()).select(*pairing.PAIRED_COLUMNS)

    @cached_property
    def rejected(self) -> DataFrame:
        return pairing.quarantined(self.well_groups)

    @cached_property
    def flagged(self) -> DataFrame:
        return qc.flagged_wells(self.wells, self.params)

    @cached_property
    def samples(self) -> DataFrame:
        return pooling.pool_replicates(self.flagged)

    @cached_property
    def corrected(self) -> DataFrame:
        """Pooled samples with control, raw corrected values, ratios and status."""
        return corrected_samples(self.samples, self.params)

    @cached_property
    def summary_corrected(self) -> DataFrame:
        return self.corrected.select(*SUMMARY_CORRECTED_COLUMNS)

    @cached_property
    def summary_basic(self) -> DataFrame:
        return basic_summary(self.samples, self.params)


def corrected_samples(samples: DataFrame, params: AnalysisParams) -> DataFrame:
    """Pooled samples -> control attached, corrected values, ratios, status, report order."""
    c = correction.correct_background(samples, params)
    r = correction.corrected_ratios(c, params)
    return pooling.report_order(correction.summarize_corrected(r))


def basic_summary(samples: DataFrame, params: AnalysisParams) -> DataFrame:
    """Uncorrected summary: copies truncated toward zero, ratios rounded half-even."""
    p = pooling.pooled_ratios(pooling.number_samples(samples), params)
    return p.select(
        "export_id",
        "sample_no",
        "sample",
        truncate_copies(F.col("target_sum")).alias("bcr_abl1_copies"),
        truncate_copies(F.col("ref_sum")).alias("abl1_copies"),
        round_half_even(F.col("ratio"), params.digits).alias("ratio"),
        round_half_even(F.col("pct_ratio"), params.digits).alias("pct_ratio"),
        "undefined",
        "droplets_sum",
    )


def analyze(raw: DataFrame, profile: str = "corrected", pairing: str = "well") -> dict[str, DataFrame]:
    """The report tables of one profile over raw channel rows.

    ``profile`` is 'corrected' (channel from the dye column, background
    corrected, %IS) or 'basic' (channel from the target column, rounded,
    uncorrected). Returns lazy DataFrames: summary, outliers, wells and the
    quarantined wells.
    """
    from platescope.config import BASIC
    from platescope.operators import sections

    params = CORRECTED if profile == "corrected" else BASIC
    a = Analysis(raw, params, pairing)
    summary = a.summary_corrected if profile == "corrected" else a.summary_basic
    return {
        "summary": summary,
        "outliers": sections.outlier_section(a.flagged, profile, params),
        "wells": sections.well_section(a.flagged, profile, params),
        "rejected": a.rejected,
    }
