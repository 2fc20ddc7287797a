"""Pairing the two channel rows of each well: long to wide.

Two ways, both a single aggregate over the export-clustered channel rows (no
join, no extra exchange):

* by well label (the default): one row per export and well label. Wells with
  a repeated channel row or no sample name are quarantined instead.
* by position: the n-th reference row with the n-th target row of each
  export. This is how a sheet was read when its rows were trusted to be in
  order; one missing row shifts every later pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platescope.functions import is_blank
from platescope.operators.channels import with_channel_ordinal


def _is_target():
    return F.col("channel") == F.lit("target")


def _is_ref():
    return F.col("channel") == F.lit("ref")


def _cell():
    return F.struct("row_no", "well", "sample", "droplets", "conc")


def well_groups(ch: DataFrame) -> DataFrame:
    """Per export and well label: both channels' rows and the quarantine reason, if any."""
    g = ch.groupBy("export_id", "well").agg(
        F.count_if(_is_target()).alias("n_target"),
        F.count_if(_is_ref()).alias("n_ref"),
        F.max(F.when(_is_target(), _cell())).alias("t"),
        F.max(F.when(_is_ref(), _cell())).alias("r"),
        F.count_if(F.col("conc").isNull()).alias("n_unreadable"),
    )
    src = F.coalesce(F.col("r"), F.col("t"))
    reason = F.when((F.col("n_target") >= 2) | (F.col("n_ref") >= 2), F.lit("repeated_channel")).when(
        is_blank(src["sample"]), F.lit("no_sample")
    )
    return g.select(
        "export_id",
        "well",
        src["row_no"].alias("row_no"),
        src["sample"].alias("sample"),
        F.col("t.conc").alias("target_conc"),
        F.col("r.conc").alias("ref_conc"),
        src["droplets"].alias("droplets"),
        F.col("t.droplets").alias("fam_droplets"),
        F.col("r.droplets").alias("hex_droplets"),
        "n_target",
        "n_ref",
        "n_unreadable",
        reason.alias("reason"),
    )


PAIRED_COLUMNS = ["export_id", "well", "row_no", "sample", "target_conc", "ref_conc", "droplets"]


def pair_by_well(ch: DataFrame) -> DataFrame:
    """One analysable well per export and well label; quarantined wells excluded."""
    return well_groups(ch).where(F.col("reason").isNull()).select(*PAIRED_COLUMNS)


def rejected_wells(ch: DataFrame) -> DataFrame:
    """Wells that cannot be analysed: a repeated channel row, or no sample name."""
    return quarantined(well_groups(ch))


def quarantined(groups: DataFrame) -> DataFrame:
    """The rejected wells among ``well_groups`` rows."""
    return groups.where(F.col("reason").isNotNull()).select(
        "export_id", "well", "reason", (F.col("n_target") + F.col("n_ref")).alias("n_rows")
    )


def pair_by_position(ch: DataFrame) -> DataFrame:
    """The n-th HEX row with the n-th FAM row of each export; extra rows pair with nothing."""
    o = with_channel_ordinal(ch)
    g = o.groupBy("export_id", "ordinal").agg(
        F.max(F.when(_is_target(), _cell())).alias("t"),
        F.max(F.when(_is_ref(), _cell())).alias("r"),
    )
    return g.select(
        "export_id",
        "ordinal",
        F.col("r.well").alias("well"),
        F.col("r.sample").alias("sample"),
        F.col("r.droplets").alias("droplets"),
        F.col("t.conc").alias("target_conc"),
        F.col("r.conc").alias("ref_conc"),
        F.coalesce(F.col("r.row_no"), F.col("t.row_no")).alias("row_no"),
        F.col("t.well").alias("target_well"),
    )


def positional_wells(ch: DataFrame) -> DataFrame:
    """Positional pairs as wells for the analysis: pairs without a sample join no sample."""
    return pair_by_position(ch).where(F.col("sample").isNotNull())


def pair_channels(ch: DataFrame, by: str = "well") -> DataFrame:
    """Long to wide: one row per well ('well') or per positional pair ('position')."""
    if by == "position":
        return positional_wells(ch)
    return pair_by_well(ch)
