"""Corrected summaries maintained as channel rows land.

Each micro-batch is landed into the stored channel-row table (repeats count
once, the earliest landing time wins), then every export the batch touched is
re-analysed from all of its stored rows and its summary rows are replaced
whole. Late rows and repeated landings therefore revise their export; a batch
replayed after a restart gives the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platescope.config import CORRECTED, AnalysisParams
from platescope.plans.chain import SUMMARY_CORRECTED_COLUMNS, Analysis
from platescope.plans.stored import SAMPLE_BLOCK, landed_rows_of, merge_landed, replace_exports
from platescope.sources import store, tables
from platescope.streaming.sources import table_stream, run_until_caught_up, stream_dir


def landed_as_raw(landed: DataFrame) -> DataFrame:
    """Stored landed rows in the shape the analysis reads (typed concentration)."""
    return landed.select(
        "export_id",
        "row_no",
        "well",
        "sample",
        "target",
        "dye",
        F.col("conc_value").alias("conc"),
        "droplets",
    )


def summary_batch_handler(spark: SparkSession, out_dir: str, params: AnalysisParams = CORRECTED):
    """foreachBatch function: land the batch, re-analyse the exports it touched."""
    landed_path = f"{out_dir}/landed"
    summary_path = f"{out_dir}/summary"

    def handle(batch: DataFrame, batch_id: int) -> None:
        with store.staging(spark) as made:
            touched = store.materialize(spark, batch.select("export_id").distinct(), "stream_touched", made)
            merge_landed(spark, batch, landed_path)
            rows = landed_as_raw(landed_rows_of(spark, landed_path, touched))
            summary = Analysis(rows, params).summary_corrected
            replace_exports(spark, summary, summary_path, "stream_summary", touched, SAMPLE_BLOCK)

    return handle


def stored_summary(spark: SparkSession, out_dir: str) -> DataFrame:
    summary = spark.read.parquet(f"{out_dir}/summary")
    return summary.where(F.col("export_id").isNotNull()).select(*SUMMARY_CORRECTED_COLUMNS)


def streaming_corrected_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream ``well_channels`` through the summary maintenance; return the stored summary."""
    out = stream_dir(spark, "streaming_corrected_summary", tables_dir)
    src = table_stream(spark, tables_dir, tables.WELL_CHANNELS)
    run_until_caught_up(src, summary_batch_handler(spark, out), f"{out}/checkpoint", "corrected_summary_stream")
    return stored_summary(spark, out)
