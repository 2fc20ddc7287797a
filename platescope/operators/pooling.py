"""Pooling replicate wells into samples.

One conditional aggregate per ``(export_id, sample)`` computes the kept-well
sums, the all-well mean and both orderings at once; this replaces what would
otherwise be three aggregates joined back together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platescope.config import CORRECTED, AnalysisParams
from platescope.functions import percent, percent_is


def by_export() -> Window:
    """Window over all rows of one export."""
    return Window.partitionBy("export_id")


# Concentrations are summed as decimals: the sum is exact, so it does not
# depend on the order rows reach the aggregate, and truncating it for the
# report never flips on float noise (7391.9999... against 7392).
EXACT = "decimal(38,12)"


def exact_sum(c):
    """Order-independent sum of doubles given as decimal texts, returned as a double.

    A group with a value that the decimal type cannot hold is summed as doubles.
    """
    exact = c.try_cast(EXACT)
    fits = c.isNull() | ((F.abs(c) < 1e20) & exact.cast("double").eqNullSafe(c))
    return F.when(F.bool_and(fits), F.sum(F.when(fits, exact)).cast("double")).otherwise(F.sum(c))


def pool_wells(flagged: DataFrame) -> DataFrame:
    """Per sample: sums over kept wells, counts, all-well mean, first rows."""
    kept = F.col("kept")
    return flagged.groupBy("export_id", "sample").agg(
        F.coalesce(exact_sum(F.when(kept, F.col("target_conc"))), F.lit(0.0)).alias("target_sum"),
        F.coalesce(exact_sum(F.when(kept, F.col("ref_conc"))), F.lit(0.0)).alias("ref_sum"),
        F.coalesce(F.sum(F.when(kept, F.col("droplets"))), F.lit(0)).cast("long").alias("droplets_sum"),
        F.count_if(kept).alias("n_kept"),
        F.count(F.lit(1)).alias("n_all"),
        (exact_sum(F.col("target_conc")) / F.count("target_conc")).alias("target_mean_all"),
        F.min("row_no").alias("first_row"),
        F.min(F.when(kept, F.col("row_no"))).alias("first_kept_row"),
    )


def pool_replicates(flagged: DataFrame) -> DataFrame:
    """``pool_wells`` of the samples with a kept well."""
    return pool_wells(flagged).where(F.col("n_kept") > 0)


def pooled_ratios(samples: DataFrame, params: AnalysisParams = CORRECTED) -> DataFrame:
    """Ratio of summed copies (never the mean of well ratios), its percent and %IS.

    ``undefined`` tells what a null ratio stands for: 'inf' for x/0, 'nan' for 0/0.
    """
    t, r = F.col("target_sum"), F.col("ref_sum")
    return (
        samples.withColumn("ratio", F.try_divide(t, r))
        .withColumn("pct_ratio", percent(F.col("ratio")))
        .withColumn("pct_is", percent_is(F.col("pct_ratio"), params.is_factor))
        .withColumn(
            "undefined",
            F.when((r == 0) & (t > 0), F.lit("inf")).when((r == 0) & (t == 0), F.lit("nan")),
        )
    )


def number_samples(samples: DataFrame) -> DataFrame:
    """sample_no: 1-based within the export by first kept well (the basic report's order)."""
    w = by_export().orderBy("first_kept_row", "sample")
    return samples.withColumn("sample_no", F.row_number().over(w).cast("long"))


def report_order(samples: DataFrame) -> DataFrame:
    """sample_pos: 1-based within the export by first appearance among all wells."""
    w = by_export().orderBy("first_row", "sample")
    return samples.withColumn("sample_pos", F.row_number().over(w).cast("long"))



def align_by_rank(samples: DataFrame, numerator_order: list[str], denominator_order: list[str], carry: list[str]) -> DataFrame:
    """Give each sample the ``carry`` columns of the sample at the same rank in another order.

    Within an export, the sample ranked i by ``numerator_order`` receives, as
    ``den_<col>``, the columns of the sample ranked i by ``denominator_order``,
    and its rank as ``rank``. Both rankings are windows over the export; the
    two sides are stacked and paired by an aggregate on (export_id, rank)
    instead of a self-join.
    """
    ranked = samples.withColumn("_num_rank", F.row_number().over(by_export().orderBy(*numerator_order))).withColumn(
        "_den_rank", F.row_number().over(by_export().orderBy(*denominator_order))
    )
    num = ranked.select("export_id", F.col("_num_rank").alias("_k"), F.struct(*samples.columns).alias("_n"))
    den = ranked.select("export_id", F.col("_den_rank").alias("_k"), F.struct(*[F.col(c) for c in carry]).alias("_d"))
    stacked = num.withColumn("_d", F.lit(None).cast(den.schema["_d"].dataType)).unionByName(
        den.withColumn("_n", F.lit(None).cast(num.schema["_n"].dataType))
    )
    paired = stacked.groupBy("export_id", "_k").agg(F.max("_n").alias("_n"), F.max("_d").alias("_d"))
    return paired.select(
        "_n.*", *[F.col(f"_d.{c}").alias(f"den_{c}") for c in carry], F.col("_k").cast("long").alias("rank")
    )
