"""The corrected summary exactly as the earlier single-workbook reports computed it.

Kept to compare old reports with new ones. It reproduces, on purpose:

* positional pairing of the n-th HEX row with the n-th FAM row;
* the corrected target divided by the reference sum of the sample at the
  same position in a list ordered by first *kept* well, while the numerator
  list is ordered by first well (so interleaved samples whose first well was
  flagged borrow another sample's ABL1);
* no forced zero for the control's self-correction (float residue stays);
* clamping by "not > 0 becomes 0" (so 0/0 prints 0), and x/0 printed as ND.

Without a usable control those reports stopped with an error; here the
export's corrected values are null and ``no_control`` is true.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from platescope.config import CORRECTED, AnalysisParams
from platescope.plans.analysis import POSITION_CHAIN_SQL
from platescope.operators.pooling import align_by_rank
from platescope.plans.chain import Analysis
from platescope.sources import tables


def legacy_summary(samples: DataFrame, params: AnalysisParams = CORRECTED) -> DataFrame:
    """Pooled samples (from positional wells) -> the summary as the earlier reports computed it."""
    ctl = F.max(F.when(F.col("sample") == params.control, F.struct("target_mean_all", "target_sum"))).over(
        Window.partitionBy("export_id")
    )
    with_ctl = samples.withColumn("_ctl", ctl)
    j = align_by_rank(with_ctl, ["first_row", "sample"], ["first_kept_row", "sample"], ["ref_sum"])
    j = j.withColumn("num_rank", F.col("rank"))
    corr = F.col("target_sum") - F.col("n_kept") * F.col("_ctl.target_mean_all")
    ratio = F.try_divide(F.col("corr"), F.col("den_ref_sum"))
    # x/0 with x > 0 was infinite in the earlier reports and printed as ND; 0/0 was NaN and clamped to 0.
    nd = (F.col("den_ref_sum") == 0) & (F.col("corr") > 0)
    pct = ratio * F.lit(100.0)
    pct_is = pct * F.lit(params.is_factor)

    def clamp(x):
        return F.when(F.col("_ctl").isNull(), F.lit(None).cast("double")).when(x > 0, x).otherwise(F.lit(0.0))

    return j.withColumn("corr", corr).select(
        "export_id",
        F.col("num_rank").cast("long").alias("sample_pos"),
        "sample",
        F.col("target_sum").alias("bcr_abl1"),
        clamp(F.col("corr")).alias("corr_bcr_abl1"),
        F.col("ref_sum").alias("abl1"),
        F.when(nd, F.lit(None).cast("double")).otherwise(clamp(pct)).alias("corr_pct_ratio"),
        F.when(nd, F.lit(None).cast("double")).otherwise(clamp(pct_is)).alias("corr_pct_is"),
        (nd & F.col("_ctl").isNotNull()).alias("nd"),
        F.col("droplets_sum").alias("droplets"),
        F.col("_ctl.target_sum").alias("background"),
        F.col("_ctl").isNull().alias("no_control"),
    )


def legacy_corrected_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corrected summary as the earlier reports computed it, defects included, for comparison."""
    a = Analysis(tables.well_channels(spark, tables_dir), CORRECTED, "position")
    return legacy_summary(a.samples)


# ---------------------------------------------------------------- reference SQL

_LEGACY_PCT = "n_corr / nullif(den_ref_sum, 0) * 100.0"
LEGACY_CORRECTED_SUMMARY_SQL = (
    POSITION_CHAIN_SQL
    + f""", lg AS (
  SELECT p.*, c.ctl_mean AS lc_mean, c.background AS lc_bg, c.export_id IS NOT NULL AS lc_has,
         row_number() OVER (PARTITION BY p.export_id ORDER BY p.first_row, p.sample) AS num_rank,
         row_number() OVER (PARTITION BY p.export_id ORDER BY p.first_kept_row, p.sample) AS den_rank
  FROM pooled p LEFT JOIN ctl c ON c.export_id = p.export_id
), j AS (
  SELECT n.*, d.ref_sum AS den_ref_sum, n.target_sum - n.n_kept * n.lc_mean AS n_corr
  FROM lg n LEFT JOIN lg d ON d.export_id = n.export_id AND d.den_rank = n.num_rank
)
SELECT export_id, num_rank AS sample_pos, sample, target_sum AS bcr_abl1,
       CASE WHEN NOT lc_has THEN NULL WHEN n_corr > 0 THEN n_corr ELSE 0.0 END AS corr_bcr_abl1,
       ref_sum AS abl1,
       CASE WHEN den_ref_sum = 0 AND n_corr > 0 THEN NULL WHEN NOT lc_has THEN NULL
            WHEN {_LEGACY_PCT} > 0 THEN {_LEGACY_PCT} ELSE 0.0 END AS corr_pct_ratio,
       CASE WHEN den_ref_sum = 0 AND n_corr > 0 THEN NULL WHEN NOT lc_has THEN NULL
            WHEN {_LEGACY_PCT} * CAST(0.89 AS DOUBLE) > 0 THEN {_LEGACY_PCT} * CAST(0.89 AS DOUBLE)
            ELSE 0.0 END AS corr_pct_is,
       coalesce(den_ref_sum = 0 AND n_corr > 0, false) AND lc_has AS nd,
       droplets_sum AS droplets, lc_bg AS background, NOT lc_has AS no_control
FROM j"""
)
