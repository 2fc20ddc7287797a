"""Report files, written and read by the tasks that hold their lines.

Each export's report is one file of its own. The tasks put every file in its
final place themselves, so no step on the driver grows with the number of
exports, as it would when each export were a partition of a stored table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from platescope.sources.workbooks import ship_with_tasks

FILE = "part-00000.txt"
NO_ID = "__HIVE_DEFAULT_PARTITION__"
# Lines that a reading task hands on together.
LINES = 20_000

Batches = Iterator[pa.RecordBatch]


def full_path(spark: SparkSession, path: str) -> str:
    """``path`` with its file system, as tasks need it."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    found = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(hpath).toUri().toString()
    return found.replace("s3a://", "s3://", 1) if found.startswith("s3a://") else found


def folder_of(block: int | None, export_id: int | None) -> str:
    block, export_id = (NO_ID if part is None else part for part in (block, export_id))
    return f"export_block={block}/export_id={export_id}"


def _writer(path: str) -> Callable[[Batches], Batches]:
    def write(batches: Batches) -> Batches:
        store, base = fs.FileSystem.from_uri(path)
        # A local file is moved into place when whole; other stores show a new file only when it is closed.
        local = isinstance(store, fs.LocalFileSystem)
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        for (block, export_id), own in groupby(rows, key=lambda row: row[:2]):
            folder = f"{base}/{folder_of(block, export_id)}"
            store.create_dir(folder)
            target = f"{folder}/{FILE}"
            written = f"{folder}/.{uuid4().hex}" if local else target
            with store.open_output_stream(written) as out:
                for _, _, line in own:
                    out.write(line.encode() + b"\n")
            if local:
                store.move(written, target)
        yield from ()

    return write


def _lister(path: str) -> Callable[[Batches], Batches]:
    def listed(batches: Batches) -> Batches:
        store, base = fs.FileSystem.from_uri(path)
        for batch in batches:
            for block in batch.column(0).to_pylist():
                folders = store.get_file_info(fs.FileSelector(f"{base}/{folder_of(block, None).split('/')[0]}"))
                ids = [f.base_name.partition("=")[2] for f in folders if f.base_name.startswith("export_id=")]
                ids = [None if i == NO_ID else int(i) for i in ids]
                yield pa.RecordBatch.from_arrays([pa.array([block] * len(ids), pa.int32()), pa.array(ids, pa.int64())], ["block", "export_id"])

    return listed


def _reader(path: str) -> Callable[[Batches], Batches]:
    def read(batches: Batches) -> Batches:
        store, base = fs.FileSystem.from_uri(path)
        held: list[tuple[int | None, int, str]] = []

        def rows() -> pa.RecordBatch:
            columns = [pa.array(column, kind) for column, kind in zip(zip(*held), (pa.int64(), pa.int64(), pa.string()))]
            held.clear()
            return pa.RecordBatch.from_arrays(columns, ["export_id", "line_no", "line"])

        for batch in batches:
            for block, export_id in zip(*(column.to_pylist() for column in batch.columns)):
                try:
                    with store.open_input_stream(f"{base}/{folder_of(block, export_id)}/{FILE}") as source:
                        lines = source.read().splitlines()
                except FileNotFoundError:  # this export has no report
                    continue
                held.extend((export_id, n, line.decode()) for n, line in enumerate(lines, 1))
                if len(held) >= LINES:
                    yield rows()
        if held:
            yield rows()

    return read


def write_files(lines: DataFrame, path: str) -> None:
    """Write ``lines(export_block, export_id, line)``, whose tasks hold whole reports in order; a file replaces its earlier version."""
    ship_with_tasks(__name__)
    done = lines.mapInArrow(_writer(full_path(lines.sparkSession, path)), "export_id long")
    done.write.format("noop").mode("overwrite").save()


def stored_reports(spark: SparkSession, path: str) -> DataFrame:
    """(block, export_id) of every written report. The driver lists the folders of blocks only."""
    ship_with_tasks(__name__)
    whole = full_path(spark, path)
    store, base = fs.FileSystem.from_uri(whole)
    names = (f.base_name for f in store.get_file_info(fs.FileSelector(base, allow_not_found=True)))
    found = [name.partition("=")[2] for name in names if name.startswith("export_block=")]
    blocks = [(None if b == NO_ID else int(b),) for b in found]
    rows = spark.createDataFrame(spark.sparkContext.parallelize(blocks, max(1, len(blocks))), "block int")
    return rows.mapInArrow(_lister(whole), "block int, export_id long")


def read_files(reports: DataFrame, path: str) -> DataFrame:
    """The lines of ``reports(block, export_id)`` as (export_id, line_no, line); those never written have none."""
    ship_with_tasks(__name__)
    return reports.mapInArrow(_reader(full_path(reports.sparkSession, path)), "export_id long, line_no long, line string")
