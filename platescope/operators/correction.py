"""Negative-control background correction.

The control level of an export is attached to every pooled sample with a
window over ``export_id`` (a decorrelated scalar subquery), so no join and no
exchange is needed: samples are already clustered by export.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platescope.config import CORRECTED, AnalysisParams
from platescope.functions import clamp_positive, nd_status, percent, percent_is
from platescope.operators.pooling import by_export


def is_control(params: AnalysisParams) -> Column:
    """True for the sample that is its export's negative control."""
    name = F.lit(params.control) if params.control_col is None else F.col(params.control_col)
    return F.coalesce(F.col("sample") == name, F.lit(False))


def control_levels(samples: DataFrame, params: AnalysisParams = CORRECTED) -> DataFrame:
    """Per export with a usable control (one with a kept well): the subtracted mean
    over all control wells and the printed background, its sum over kept wells."""
    return samples.where(is_control(params)).select(
        "export_id",
        F.col("target_mean_all").alias("ctl_mean"),
        F.col("target_sum").alias("background"),
        "n_kept",
        "n_all",
    )


def attach_control(samples: DataFrame, params: AnalysisParams = CORRECTED) -> DataFrame:
    """Adds ``has_control``, ``ctl_mean`` and ``background`` of the sample's own export."""
    ctl = F.max(
        F.when(
            is_control(params),
            F.struct(F.col("target_mean_all").alias("m"), F.col("target_sum").alias("b")),
        )
    ).over(by_export())
    return (
        samples.withColumn("_ctl", ctl)
        .withColumn("has_control", F.col("_ctl").isNotNull())
        .withColumn("ctl_mean", F.col("_ctl.m"))
        .withColumn("background", F.col("_ctl.b"))
        .drop("_ctl")
    )


def correct_background(samples: DataFrame, params: AnalysisParams = CORRECTED) -> DataFrame:
    """corr_target_raw = target_sum - n_kept x control mean, unclamped.

    The control corrects itself to exactly 0 when none of its wells was
    flagged; without a usable control the value is null.
    """
    own_control = is_control(params) & (F.col("n_kept") == F.col("n_all"))
    raw = F.col("target_sum") - F.col("n_kept") * F.col("ctl_mean")
    corr = F.when(~F.col("has_control"), F.lit(None).cast("double")).when(own_control, F.lit(0.0)).otherwise(raw)
    return attach_control(samples, params).withColumn("corr_target_raw", corr)


def corrected_ratios(corrected: DataFrame, params: AnalysisParams = CORRECTED) -> DataFrame:
    """Corrected ratio over the sample's own reference sum, percent and %IS; may be negative."""
    return (
        corrected.withColumn("corr_ratio_raw", F.try_divide(F.col("corr_target_raw"), F.col("ref_sum")))
        .withColumn("corr_pct_ratio_raw", percent(F.col("corr_ratio_raw")))
        .withColumn("corr_pct_is_raw", percent_is(F.col("corr_pct_ratio_raw"), params.is_factor))
    )


def summarize_corrected(ratios: DataFrame) -> DataFrame:
    """Status and reported corrected values.

    'no_control': corrected values null. 'nd': a positive corrected target over
    a zero reference sum; the ratios are null. 'ok': every corrected value that
    is not > 0 (null included) is reported as 0.
    """
    raw_t = F.col("corr_target_raw")
    status = (
        F.when(~F.col("has_control"), F.lit("no_control"))
        .when(nd_status(raw_t, F.col("ref_sum")), F.lit("nd"))
        .otherwise(F.lit("ok"))
    )
    s = F.col("status")
    null = F.lit(None).cast("double")

    def reported(raw, nd_value):
        return F.when(s == "no_control", null).when(s == "nd", nd_value).otherwise(clamp_positive(raw))

    return (
        ratios.withColumn("status", status)
        .withColumn("corr_target", reported(raw_t, raw_t))
        .withColumn("corr_pct_ratio", reported(F.col("corr_pct_ratio_raw"), null))
        .withColumn("corr_pct_is", reported(F.col("corr_pct_is_raw"), null))
    )
