"""Streaming sources: Parquet landing folders and folders of delivered workbooks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platescope.sources import store
from platescope.sources.tables import table_path


def parquet_stream(
    spark: SparkSession, folder: str, glob: str, max_files: int | None = None, like: str | None = None
) -> DataFrame:
    """New Parquet files matching ``glob`` in ``folder``, oldest first.

    The schema is taken from ``like`` (an existing file), or from the folder.
    """
    schema = spark.read.parquet(like or f"{folder.rstrip('/')}/{glob}").schema
    reader = spark.readStream.schema(schema).option("pathGlobFilter", glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


# Size of the files that one batch takes from a backlog. Each batch rewrites the stored blocks that it touches, so
# a batch should be about as large as a block; files that arrive one by one are still taken as they come.
BATCH_BYTES = 256 << 20


def table_stream(spark: SparkSession, tables_dir: str, name: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """The files of a stored table as a stream, whether it is a single file or a folder of part files.

    A batch takes files of ``batch_bytes`` together, and at least one file.

    The last letter of the name is written as a pattern: a stream takes a
    pattern for either form, but a plain path for a folder only.
    """
    path = table_path(tables_dir, name)
    reader = spark.readStream.schema(spark.read.parquet(path).schema).option("maxBytesPerTrigger", batch_bytes)
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


def workbook_file_stream(spark: SparkSession, folder: str, max_files: int | None = None) -> DataFrame:
    """New .xlsx files in ``folder`` as (file_id, path, content, size_bytes, modified_ts)."""
    reader = spark.readStream.format("binaryFile").option("pathGlobFilter", "*.xlsx")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    raw = reader.load(folder)
    return raw.select(
        F.xxhash64("path").alias("file_id"),
        "path",
        "content",
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").alias("modified_ts"),
    )


def stream_dir(spark: SparkSession, job: str, source: str) -> str:
    """Stable folder of a stream's checkpoint and stored tables."""
    return store.store_path(spark, job, source, "stream")


def run_until_caught_up(df: DataFrame, handle_batch, checkpoint: str, name: str) -> None:
    """Process everything available now, then stop; a later run resumes from the checkpoint."""
    q = (
        df.writeStream.queryName(name)
        .foreachBatch(handle_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def start(df: DataFrame, handle_batch, checkpoint: str, name: str, every: str = "1 minute"):
    """Run continuously with a processing-time trigger; returns the StreamingQuery."""
    return (
        df.writeStream.queryName(name)
        .foreachBatch(handle_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(processingTime=every)
        .start()
    )
