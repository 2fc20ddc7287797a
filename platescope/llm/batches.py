"""Plumbing shared by the text operators: the package on the workers, and bounded slices of a column of texts."""

from __future__ import annotations

import os
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

import platescope

# Bytes of text that a task works on at once; a longer text is worked on alone.
SLICE_BYTES = 1 << 20


def ship_package(spark: SparkSession) -> None:
    """Send this package to the workers with the session's tasks, once per Spark application.

    Python code on executors then runs wherever the job was started from.
    """
    sc = spark.sparkContext
    archive = Path(sc._temp_dir, "platescope.zip")  # Spark serves it from there and removes it at the end
    root = Path(platescope.__file__).parent
    if archive.exists() or not root.is_dir():
        return
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as out:
        for path in sorted(root.rglob("*.py")):
            out.write(path, os.path.join(root.name, path.relative_to(root)))
    sc.addPyFile(str(archive))


def slices(sizes: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Start and length of successive slices of rows whose ``sizes`` add up to about ``limit``."""
    ends = np.cumsum(pc.fill_null(sizes, 0).to_numpy(zero_copy_only=False).astype(np.int64) + 1)
    start, base = 0, 0
    while start < len(sizes):
        stop = max(start + 1, int(np.searchsorted(ends, base + limit, side="right")))
        yield start, stop - start
        start, base = stop, int(ends[stop - 1])


def map_texts(
    df: DataFrame,
    key: str,
    text: str,
    work: Callable[[], Callable[[pa.Array], list]],
    fields: list[StructField],
    limit: int = SLICE_BYTES,
) -> DataFrame:
    """``key`` of every row with columns computed from its whole text (null counts as empty).

    ``work`` is called once per task and returns the function that turns an
    Arrow array of texts into one array or list per field. Only the two named
    columns are read, so further columns of ``df`` never clash with the results.
    """
    ship_package(df.sparkSession)
    pair = df.select(F.col(key).alias("key"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    schema = StructType([StructField(key, pair.schema["key"].dataType), *fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        target, compute = to_arrow_schema(schema), work()
        for batch in batches:
            keys, texts = batch.column(0), batch.column(1)
            for start, length in slices(pc.binary_length(texts), limit):
                found = zip(compute(texts.slice(start, length)), list(target)[1:])
                columns = [c if isinstance(c, pa.Array) else pa.array(c, f.type) for c, f in found]
                yield pa.RecordBatch.from_arrays([keys.slice(start, length), *columns], names=target.names)

    return pair.mapInArrow(run, schema)
