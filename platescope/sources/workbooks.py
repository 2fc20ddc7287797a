"""Reading delivered .xlsx plate workbooks into typed channel rows.

Spark has no Excel source, so each file is read inside an Arrow-batched
``mapInArrow`` task with the standard library's ``zipfile`` and
``xml.etree``: files are spread over the cluster, and the per-file reader
below is a small helper, not a general spreadsheet library. It resolves the
data sheet by name, reads shared and inline strings, places sparse cells by
their reference and reports an unusable file with a reason instead of
failing the job. Arrow input batches are capped by
``spark.sql.execution.arrow.maxBytesPerBatch`` (64 MB by default), so a task
holds a bounded amount of file bytes at a time.
"""

from __future__ import annotations

import io
import math
import posixpath
import re
import sys
import zipfile
import zlib
from collections.abc import Iterator
from itertools import islice
from typing import IO
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Header texts of the columns read from the data sheet, and the column each
# one fills. The concentration header uses the micro sign U+00B5.
HEADER_COLUMNS = {
    "Well": "well",
    "Sample": "sample",
    "Target": "target",
    "DyeName(s)": "dye",
    "Conc(copies/µL)": "conc",
    "Accepted Droplets": "droplets",
}
TEXT_COLUMNS = ("well", "sample", "target", "dye")

PARSED_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("row_no", T.LongType()),
        T.StructField("well", T.StringType()),
        T.StructField("sample", T.StringType()),
        T.StructField("target", T.StringType()),
        T.StructField("dye", T.StringType()),
        T.StructField("conc", T.DoubleType()),
        T.StructField("droplets", T.LongType()),
        T.StructField("error", T.StringType()),
    ]
)
ROW_COLUMNS = ["file_id", "row_no", "well", "sample", "target", "dye", "conc", "droplets"]
ROW_SCHEMA = T.StructType([f for f in PARSED_SCHEMA.fields if f.name in ROW_COLUMNS])
ERROR_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)

_PLAIN_DECIMAL = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)")
_CELL_REF = re.compile(r"([A-Z]+)([0-9]+)")
_REL_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


class WorkbookError(Exception):
    """A file that cannot be used; ``reason`` says why."""

    def __init__(self, reason: str):
        super().__init__(reason)
        self.reason = reason


def _local(tag: str) -> str:
    return tag.rsplit("}", 1)[-1]


def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text_of(node) -> str:
    """All text runs of a shared or inline string item, joined."""
    return "".join(t.text or "" for t in node.iter() if _local(t.tag) == "t")


def _sheet_part(z: zipfile.ZipFile, sheet: str) -> str:
    book = ElementTree.fromstring(z.read("xl/workbook.xml"))
    rel_id = None
    for node in book.iter():
        if _local(node.tag) == "sheet" and node.get("name") == sheet:
            rel_id = node.get(f"{{{_REL_NS}}}id")
            break
    if rel_id is None:
        raise WorkbookError("no_sheet")
    rels = ElementTree.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    for rel in rels:
        if rel.get("Id") == rel_id:
            target = rel.get("Target")
            if target.startswith("/"):
                return target.lstrip("/")
            return posixpath.normpath(posixpath.join("xl", target))
    raise WorkbookError("unreadable")


def _shared_strings(z: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in z.namelist():
        return []
    root = ElementTree.fromstring(z.read("xl/sharedStrings.xml"))
    return [_text_of(si) for si in root if _local(si.tag) == "si"]


def _cell_value(cell, strings: list[str]):
    """(kind, value): kind 'n' for a number cell (value is its text), 's' for text."""
    kind = cell.get("t", "n")
    if kind == "inlineStr":
        for child in cell:
            if _local(child.tag) == "is":
                return "s", _text_of(child)
        return "s", None
    v = None
    for child in cell:
        if _local(child.tag) == "v":
            v = child.text
    if v is None:
        return kind, None
    if kind == "s":
        return "s", strings[int(v)]
    if kind in ("str", "e"):
        return "s", v
    if kind == "b":
        return "s", "TRUE" if v.strip() == "1" else "FALSE"
    return "n", v


def _number(text: str) -> float | None:
    """A number cell's value; null if it holds text, a date or anything else but a finite number."""
    try:
        x = float(text)
    except ValueError:
        return None
    return x if math.isfinite(x) else None


def _conc(kind: str, value: str | None) -> float | None:
    if value is None:
        return None
    if kind == "n":
        return _number(value)
    text = value.strip()
    return float(text) if _PLAIN_DECIMAL.fullmatch(text) else None


def _droplets(kind: str, value: str | None) -> int | None:
    if value is None or kind != "n":
        return None
    x = _number(value)
    return int(x) if x is not None and x.is_integer() else None


# Rows that leave the reader at once.
PIECE_ROWS = 10_000


def read_workbook(content: bytes, sheet: str = "Sheet", optional: tuple[str, ...] = ()) -> list[dict]:
    """Rows of the named sheet below its header; raises WorkbookError with a reason."""
    return [row for piece in workbook_pieces(content, sheet, optional) for row in piece]


def workbook_pieces(content: bytes, sheet: str = "Sheet", optional: tuple[str, ...] = ()) -> Iterator[list[dict]]:
    """Rows of the named sheet below its header, in pieces of PIECE_ROWS; raises WorkbookError with a reason.

    Columns named in ``optional`` may be absent and are null then.
    A delivered file can be broken in any way and anywhere, so the whole sheet is
    read before its first piece is given out: whatever goes wrong makes that
    file unreadable and nothing else. A sheet of several pieces is then read
    again, so that its rows are never held together.
    """
    try:
        first: list[dict] = []
        count = 0
        for row in _sheet_rows(content, sheet, optional):
            count += 1
            if count <= PIECE_ROWS:
                first.append(row)
    except WorkbookError:
        raise
    except Exception as exc:
        raise WorkbookError("unreadable") from exc
    yield first
    if count > PIECE_ROWS:
        rows = islice(_sheet_rows(content, sheet, optional), PIECE_ROWS, None)
        while piece := list(islice(rows, PIECE_ROWS)):
            yield piece


def _cells_by_row(sheet: IO[bytes], strings: list[str]) -> Iterator[tuple[int, dict[int, tuple]]]:
    """(row number, cells by column) in file order; each row is forgotten once it is given out."""
    data, number = None, 0
    for event, node in ElementTree.iterparse(sheet, ("start", "end")):
        kind = _local(node.tag)
        if event == "start":
            data = node if kind == "sheetData" else data
            continue
        if kind != "row":
            continue
        earlier, number = number, int(node.get("r", number + 1))
        if number <= earlier:
            raise WorkbookError("unreadable")
        cells, next_col = {}, 0
        for cell in node:
            if _local(cell.tag) != "c":
                continue
            ref = cell.get("r")
            m = _CELL_REF.fullmatch(ref) if ref else None
            col = _column_index(m.group(1)) if m else next_col
            next_col = col + 1
            cells[col] = _cell_value(cell, strings)
        yield number, cells
        if data is not None:
            data.clear()


def _sheet_rows(content: bytes, sheet: str, optional: tuple[str, ...]) -> Iterator[dict]:
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        part = _sheet_part(z, sheet)
        strings = _shared_strings(z)
        with z.open(part) as data:
            rows = _cells_by_row(data, strings)
            number, header = next(rows, (1, {}))
            positions: dict[str, int] = {}
            for col, (_, text) in (header.items() if number == 1 else ()):
                if text in HEADER_COLUMNS:
                    positions.setdefault(HEADER_COLUMNS[text], col)
            if not set(HEADER_COLUMNS.values()) <= {*positions, *optional}:
                raise WorkbookError("missing_column")
            for number, cells in rows:
                rec = {"row_no": number - 2}
                for name in TEXT_COLUMNS:
                    rec[name] = cells.get(positions.get(name), ("s", None))[1]
                rec["conc"] = _conc(*cells.get(positions.get("conc"), ("s", None)))
                rec["droplets"] = _droplets(*cells.get(positions.get("droplets"), ("s", None)))
                yield rec


def _parse_batches(optional: tuple[str, ...]):
    names = [f.name for f in PARSED_SCHEMA.fields]
    arrow_schema = pa.schema(
        [
            ("file_id", pa.int64()),
            ("row_no", pa.int64()),
            ("well", pa.string()),
            ("sample", pa.string()),
            ("target", pa.string()),
            ("dye", pa.string()),
            ("conc", pa.float64()),
            ("droplets", pa.int64()),
            ("error", pa.string()),
        ]
    )

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            contents, sheets = batch.column("content"), batch.column("sheet").to_pylist()

            def pieces(i: int) -> Iterator[list[dict]]:
                try:
                    yield from workbook_pieces(contents[i].as_py(), sheets[i], optional)
                except WorkbookError as exc:
                    yield [{"error": exc.reason}]

            for i, file_id in enumerate(batch.column("file_id").to_pylist()):
                for recs in pieces(i):
                    out = {n: [rec.get(n) for rec in recs] for n in names[1:]}
                    yield pa.RecordBatch.from_pydict({"file_id": [file_id] * len(recs), **out}, schema=arrow_schema)

    return parse


def ship_with_tasks(module_name: str) -> None:
    """Send a module's code with the tasks that use it, so executors need not
    have this package installed."""
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def spread_files(files: DataFrame) -> DataFrame:
    """Give parsing at least one task per core.

    A scan of a small table can arrive as a single partition, which would
    parse every file in one Python worker; then the files are dealt round
    robin over the default parallelism. Large scans already have many
    partitions and are left alone, so their bytes are not shuffled.
    """
    target = files.sparkSession.sparkContext.defaultParallelism
    if files.rdd.getNumPartitions() < target:
        return files.repartition(target)
    return files


def parse_workbooks(files: DataFrame, sheet: str | Column = "Sheet", optional: tuple[str, ...] = ()) -> DataFrame:
    """files(file_id, content) -> one row per sheet data row, or one error row per unusable file.

    ``sheet`` is the name of the data sheet, or a column of ``files`` with one
    name per file. A file may lack the columns named in ``optional``.
    """
    ship_with_tasks(__name__)
    name = sheet if isinstance(sheet, Column) else F.lit(sheet)
    return spread_files(files.select("file_id", "content", name.alias("sheet"))).mapInArrow(_parse_batches(optional), PARSED_SCHEMA)


def workbook_rows(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("error").isNull()).select(*ROW_COLUMNS)


def workbook_errors(parsed: DataFrame, files: DataFrame) -> DataFrame:
    bad = parsed.where(F.col("error").isNotNull()).select("file_id", F.col("error").alias("reason"))
    return bad.join(files.select("file_id", "path"), "file_id").select("file_id", "path", "reason")


def files_from_folder(spark, path: str) -> DataFrame:
    """A folder of delivered .xlsx files as (file_id, path, content, size_bytes, modified_ts)."""
    raw = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").option("recursiveFileLookup", "true").load(path)
    return raw.select(
        F.xxhash64("path").alias("file_id"),
        "path",
        "content",
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").alias("modified_ts"),
    )


def read_workbooks(spark, path: str, sheet: str = "Sheet") -> tuple[DataFrame, DataFrame]:
    """Read a folder of .xlsx exports: (channel rows, unusable files with reasons)."""
    files = files_from_folder(spark, path)
    parsed = parse_workbooks(files, sheet)
    return workbook_rows(parsed), workbook_errors(parsed, files)
