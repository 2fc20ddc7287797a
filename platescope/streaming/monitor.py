"""Hourly landing monitor per reader, fed by channel rows as they land.

Each micro-batch is reduced to partial counts per landing hour and export and
merged into the newest block of stored partials. A replayed batch replaces its
own rows, so counts are exact across restarts. Many small batches share a block
and stay in few files; a full block is never written again, so a batch costs the
same however much has landed before. The view adds up the partials and looks up
each export's reader when it is read, so export facts may arrive after the rows.
Rows count in the hour they landed; nothing is dropped as late, and no streaming
state grows with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platescope.config import CORRECTED
from platescope.functions import is_plain_decimal, utc_hour
from platescope.sources import store, tables
from platescope.streaming.sources import table_stream, run_until_caught_up, stream_dir


# Stored partial counts at which a block is full.
BLOCK_ROWS = 200_000
PARTIALS = "landing_hour timestamp, export_id long, n_rows long, n_unreadable long, batch_id long, bucket long"


def landing_partials(batch: DataFrame, batch_id: int) -> DataFrame:
    is_channel = F.col("dye").isin(CORRECTED.target_channel, CORRECTED.ref_channel)
    unreadable = is_channel & ~is_plain_decimal(F.col("conc"))
    return batch.groupBy(utc_hour(F.col("ingest_ts")).alias("landing_hour"), "export_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(unreadable).alias("n_unreadable")
    ).withColumn("batch_id", F.lit(batch_id).cast("long"))


def stored_partials(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.schema(PARTIALS).parquet(f"{out_dir}/partials")


def block_of(spark: SparkSession, out_dir: str, batch_id: int) -> int:
    """The block that takes a batch: the newest one, or a new one, named by the batch, if that is full.

    Only earlier batches decide, so a replayed batch returns to its block.
    """
    if not store.path_exists(spark, f"{out_dir}/partials"):
        return batch_id
    stored = stored_partials(spark, out_dir)
    newest = stored.where(F.col(store.BUCKET) <= batch_id).agg(F.max(store.BUCKET)).first()[0]
    if newest is None:
        return batch_id
    held = stored.where((F.col(store.BUCKET) == newest) & (F.col("batch_id") < batch_id)).count()
    return newest if held < BLOCK_ROWS else batch_id


def monitor_handler(spark: SparkSession, out_dir: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        block = block_of(spark, out_dir, batch_id)
        rows = landing_partials(batch, batch_id).withColumn(store.BUCKET, F.lit(block).cast("long"))
        with store.staging(spark) as made:
            if block != batch_id:
                old = stored_partials(spark, out_dir).where((F.col(store.BUCKET) == block) & (F.col("batch_id") != batch_id))
                rows = store.materialize(spark, old.unionByName(rows), "instrument_qc", made)
            store.overwrite_partitions(rows, f"{out_dir}/partials", [store.BUCKET])

    return handle


def monitor_view(spark: SparkSession, out_dir: str, exports: DataFrame) -> DataFrame:
    """Rows, exports and unreadable cells per reader and landing hour, by the export facts known now."""
    landed = stored_partials(spark, out_dir).where(F.col("export_id").isNotNull())
    per_export = landed.groupBy("export_id", "landing_hour").agg(F.sum("n_rows").alias("n_rows"), F.sum("n_unreadable").alias("n_unreadable"))
    return per_export.join(exports.select("export_id", "instrument_id"), "export_id", "left").groupBy("instrument_id", "landing_hour").agg(
        F.sum("n_rows").cast("long").alias("n_rows"),
        F.count(F.lit(1)).alias("n_exports"),
        F.sum("n_unreadable").cast("long").alias("n_unreadable"),
    )


def streaming_instrument_qc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream ``well_channels`` through the landing monitor; return the hourly view."""
    out = stream_dir(spark, "streaming_instrument_qc", tables_dir)
    # Chosen here, as a batch arrives with every column that its stream has read.
    src = table_stream(spark, tables_dir, tables.WELL_CHANNELS).select("export_id", "dye", "conc", "ingest_ts")
    run_until_caught_up(src, monitor_handler(spark, out), f"{out}/checkpoint", "instrument_qc_stream")
    return monitor_view(spark, out, tables.plate_exports(spark, tables_dir))


STREAMING_INSTRUMENT_QC_SQL = """SELECT pe.instrument_id,
       time_bucket(INTERVAL 1 HOUR, wc.ingest_ts, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS landing_hour,
       count(*) AS n_rows, count(DISTINCT wc.export_id) AS n_exports,
       count(*) FILTER (WHERE wc.dye IN ('FAM', 'HEX') AND NOT coalesce(regexp_full_match(
         regexp_replace(wc.conc, '^[\\t\\n\\x{0B}\\f\\r\\x{1C}-\\x{20}\\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]+|[\\t\\n\\x{0B}\\f\\r\\x{1C}-\\x{20}\\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]+$', '', 'g'),
         '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)'), false)) AS n_unreadable
FROM well_channels wc LEFT JOIN plate_exports pe ON pe.export_id = wc.export_id
GROUP BY 1, 2"""
