"""Well ratios and replicate quality control.

The replicate statistics come from one aggregate per ``(export_id, sample)``,
which hands the wells back together with them. It runs on the export-clustered
wells without another exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platescope.config import CORRECTED, AnalysisParams
from platescope.functions import droplets_label, outlier_label, percent, percent_is, well_ratio


def well_ratios(wells: DataFrame, params: AnalysisParams = CORRECTED) -> DataFrame:
    """ratio = target / ref (0 when ref is 0 or a value is missing), its percent and %IS."""
    ratio = well_ratio(F.col("target_conc"), F.col("ref_conc"))
    return (
        wells.withColumn("ratio", ratio)
        .withColumn("pct_ratio", percent(F.col("ratio")))
        .withColumn("pct_is", percent_is(F.col("pct_ratio"), params.is_factor))
    )


def replicate_stats(ratios: DataFrame, params: AnalysisParams = CORRECTED) -> DataFrame:
    """Replicate count, mean and k x sample SD of the percent ratio on every well.

    The statistics include the well itself and zero wells; the SD is null for
    a sample of one well. One aggregate per sample gathers its wells (at most a
    plate's) and folds them once, in the order of their values and shifted by
    the smallest. So the statistics are the same bits whatever the partitioning
    or row order, and identical replicates get an SD of exactly 0.
    """
    keys = ["export_id", "sample"]
    well = F.struct("pct_ratio", *[c for c in ratios.columns if c not in (*keys, "pct_ratio")])
    samples = ratios.groupBy(*keys).agg(F.array_sort(F.collect_list(well)).alias("_wells"))
    x0, n = F.col("_x0"), F.col("n_reps")

    def over_wells(term):
        return F.aggregate("_wells", F.lit(0.0), lambda acc, w: acc + term(w["pct_ratio"] - x0))

    variance = F.greatest((F.col("_s2") - F.col("_s1") * F.col("_s1") / n) / (n - F.lit(1)), F.lit(0.0))
    return (
        samples.withColumn("n_reps", F.size("_wells").cast("long"))
        .withColumn("_x0", F.col("_wells")[0]["pct_ratio"])
        .withColumn("_s1", over_wells(lambda d: d))
        .withColumn("_s2", over_wells(lambda d: d * d))
        .withColumn("pct_mean", x0 + F.col("_s1") / n)
        .withColumn("two_sd", F.when(n > 1, F.lit(float(params.k)) * F.sqrt(variance)))
        .select(*keys, "n_reps", "_x0", "_s1", "pct_mean", "two_sd", F.inline("_wells"))
        .withColumn("deviation", F.abs(F.col("pct_ratio") - x0 - F.col("_s1") / n))
        .drop("_x0", "_s1")
    )


def flag_outliers(stats: DataFrame) -> DataFrame:
    """kept iff the percent ratio is 0 or lies strictly inside mean +/- k SD.

    Consequences: a zero well is always kept; a lone non-zero well and
    identical non-zero replicates (SD 0) are all flagged; with five or fewer
    replicates no other well can be flagged. Droplet counts play no part.
    The distance to the mean is taken from the smallest replicate, so a spread
    of a few rounding steps is not lost in the size of the values.
    """
    inside = F.coalesce(F.col("deviation") < F.col("two_sd"), F.lit(False))
    kept = (F.col("pct_ratio") == F.lit(0.0)) | inside
    return stats.withColumn("kept", kept).drop("deviation").withColumn("outlier_well", outlier_label(F.col("kept")))


def flagged_wells(wells: DataFrame, params: AnalysisParams = CORRECTED) -> DataFrame:
    """wells -> ratios -> replicate statistics -> keep flag."""
    return flag_outliers(replicate_stats(well_ratios(wells, params), params))


def kept_wells(flagged: DataFrame) -> DataFrame:
    return flagged.where(F.col("kept"))


def low_droplets(wells: DataFrame, params: AnalysisParams = CORRECTED) -> DataFrame:
    """Advisory mark for wells under the droplet threshold; a null count is not low."""
    d = F.col("droplets")
    return wells.withColumn("low", F.coalesce(d < F.lit(params.min_droplets), F.lit(False))).withColumn(
        "droplets_label", droplets_label(d, params.min_droplets)
    )
