"""Workbook files ingested as they are delivered.

The file source's checkpoint hands each new file to exactly one micro-batch;
the batch's rows and read errors are stored under its batch id, so a batch
replayed after a restart overwrites its own output instead of adding to it.
Each file is therefore read once per delivery, and a copy delivered under
another file_id is a file of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from platescope.sources import store, tables
from platescope.sources import workbooks as wb
from platescope.streaming.sources import table_stream, run_until_caught_up, stream_dir


def ingest_handler(spark: SparkSession, out_dir: str, sheet: str = "Sheet"):
    def handle(batch: DataFrame, batch_id: int) -> None:
        files = batch.select("file_id", "path", "content")
        with store.staging(spark) as made:
            parsed = store.materialize(spark, wb.parse_workbooks(files, sheet), "workbook_stream", made)
            tag = F.lit(batch_id).cast("long").alias("batch_id")
            rows = wb.workbook_rows(parsed).select("*", tag)
            errors = wb.workbook_errors(parsed, files).select("*", tag)
            store.overwrite_partitions(rows, f"{out_dir}/rows", ["batch_id"])
            store.overwrite_partitions(errors, f"{out_dir}/errors", ["batch_id"])

    return handle


def stored_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    schema = T.StructType([*wb.ROW_SCHEMA.fields, T.StructField("batch_id", T.LongType())])
    return spark.read.schema(schema).parquet(f"{out_dir}/rows").select(*wb.ROW_COLUMNS)


def stored_errors(spark: SparkSession, out_dir: str) -> DataFrame:
    schema = T.StructType([*wb.ERROR_SCHEMA.fields, T.StructField("batch_id", T.LongType())])
    return spark.read.schema(schema).parquet(f"{out_dir}/errors").select("file_id", "path", "reason")


def streaming_workbook_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream delivered workbooks through the ingest; return the stored rows."""
    out = stream_dir(spark, "streaming_workbook_ingest", tables_dir)
    src = table_stream(spark, tables_dir, tables.PLATE_WORKBOOKS)
    run_until_caught_up(src, ingest_handler(spark, out), f"{out}/checkpoint", "workbook_stream")
    return stored_rows(spark, out)
