"""Channel rows: the target (FAM) and reference (HEX) sheet rows of each export.

Partitioning: repeated landings are collapsed first by an aggregate on
(export_id, row_no) whose partial step runs before its shuffle, so copies of
one sheet row, however many, are reduced inside each input partition. The
collapsed rows are then hash-partitioned once on ``export_id``. Every later
per-export step (pairing, replicate windows, pooling, the control window)
keys on ``export_id`` first, so Spark reuses that partitioning and plans no
further exchange up to the summary. Exports are bounded (at most 96 wells,
two channels), so no partition key is hot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from platescope.config import CORRECTED, AnalysisParams
from platescope.functions import parse_plain_decimal
from platescope.sources.landing import collapse_repeats


def channel_rows(raw: DataFrame, params: AnalysisParams = CORRECTED) -> DataFrame:
    """Typed FAM/HEX sheet rows, repeats once, clustered by export.

    The channel is read from ``params.channel_col`` with an exact,
    case-sensitive match; other rows (Cy5, gene names in the wrong column,
    padded text) are dropped before the scan leaves Parquet.
    """
    ch = params.channel_col
    # export_id is never null; stating it here keeps every branch of a job on
    # the same plan, so filters Spark infers from joins do not stop it from
    # reusing this scan and exchange.
    keyed = F.col("export_id").isNotNull()
    picked = raw.where(keyed & F.col(ch).isin(params.target_channel, params.ref_channel))
    landed = collapse_repeats(picked, ["well", "sample", ch, "conc", "droplets"])
    return landed.repartition("export_id").select(
        "export_id",
        "row_no",
        "well",
        "sample",
        F.when(F.col(ch) == params.target_channel, F.lit("target")).otherwise(F.lit("ref")).alias("channel"),
        F.col(ch).alias("dye"),
        F.col("conc").alias("conc_raw"),
        conc_value(landed).alias("conc"),
        "droplets",
    )


def conc_value(rows: DataFrame):
    """The concentration as a double: parsed from cell text, or taken as is when
    the rows are already typed (workbook rows read from number cells)."""
    if isinstance(rows.schema["conc"].dataType, T.StringType):
        return parse_plain_decimal(F.col("conc"))
    return F.col("conc").cast("double")


def split_channels(raw: DataFrame, params: AnalysisParams = CORRECTED) -> DataFrame:
    """Target and reference rows with unreadable concentrations as null."""
    return channel_rows(raw, params).select(
        "export_id", "row_no", "well", "sample", "channel", "conc", "droplets"
    )


def with_channel_ordinal(ch: DataFrame) -> DataFrame:
    """Add ``ordinal``: 1-based rank of the row among its export's rows of the same channel."""
    w = Window.partitionBy("export_id", "channel").orderBy("row_no")
    return ch.withColumn("ordinal", F.row_number().over(w).cast("long"))


def channel_ordinal(raw: DataFrame, params: AnalysisParams = CORRECTED) -> DataFrame:
    return with_channel_ordinal(channel_rows(raw, params)).select("export_id", "row_no", "dye", "ordinal")


def select_measurements(raw: DataFrame, params: AnalysisParams = CORRECTED) -> DataFrame:
    """The measurement columns of the sheet rows, repeats once, concentration typed:
    export_id, row_no, well, sample, target, dye, conc (double), droplets."""
    landed = collapse_repeats(raw, ["well", "sample", "target", "dye", "conc", "droplets"])
    return landed.select(
        "export_id", "row_no", "well", "sample", "target", "dye", conc_value(landed).alias("conc"), "droplets"
    )
