"""Web archives with a shared compression dictionary, written and read by Spark.

Every archive is a sequence of Zstandard frames: first a skippable frame that
holds a dictionary built from the archive's own records, then one frame per
record, so any record can be decompressed on its own. Files are written by
Spark's text writer, which commits them atomically on any file system it
supports; its line separator is an empty skippable frame, which readers pass over.
"""

from __future__ import annotations

import base64
import hashlib
import io
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platescope.llm.batches import ship_package
from platescope.sources.store import staging_path
from platescope.sources.tables import read_table

DICTIONARY_MAGIC = 0x184D2A5D .to_bytes(4, "little")
# An empty skippable frame, as text: frame magic 0x184D2A50 and a size of zero.
SEPARATOR = "P*M\x18\0\0\0\0"
DICTIONARY_BYTES = 64 << 10
# Records from which an archive's dictionary is built.
SAMPLE_BYTES = 4 << 20
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def warc_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, captured: str) -> bytes:
    """A response record, or a revisit without payload if ``refers_to`` names an equal response."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": captured,
        "WARC-Target-URI": None if url is None else "".join(url.split()),
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "WARC-Profile": None if refers_to is None else REVISIT_PROFILE,
        "WARC-Refers-To": None if refers_to is None else f"<urn:page:{refers_to}>",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


def compressed(records: Iterator[bytes]) -> Iterator[bytes]:
    """The frames of one archive: its dictionary, if its first records yield one, then each record."""
    import zstandard

    sample, size = [], 0
    for record in records:
        sample.append(record)
        size += len(record)
        if size >= SAMPLE_BYTES:
            break
    shared = None
    try:
        shared = zstandard.train_dictionary(DICTIONARY_BYTES, sample, k=512, d=8)
    except zstandard.ZstdError:  # too few or too short records to learn from
        pass
    if shared:
        content = shared.as_bytes()
        yield DICTIONARY_MAGIC + len(content).to_bytes(4, "little") + content
    compress = zstandard.ZstdCompressor(dict_data=shared, write_checksum=True).compress
    yield from map(compress, chain(sample, records))


def archived_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """(header fields, block) of each record of an archive; other writers' archives may have no dictionary."""
    import zstandard

    shared, start = None, 0
    if content[:4] == DICTIONARY_MAGIC:
        start = 8 + int.from_bytes(content[4:8], "little")
        shared = zstandard.ZstdCompressionDict(content[8:start])
    frames = zstandard.ZstdDecompressor(dict_data=shared).stream_reader(memoryview(content)[start:], read_across_frames=True)
    stream = io.BufferedReader(frames, 1 << 16)
    while line := stream.readline():
        if line.strip():
            fields = {}
            while line := stream.readline().strip():
                name, _, value = line.decode().partition(": ")
                fields[name] = value
            yield fields, stream.read(int(fields["Content-Length"]))


def write_archives(pages: DataFrame, folder: str, captured: datetime, least_revisit: int = 0) -> None:
    """Archive every row of ``pages`` (page_id, url, html) under ``folder``, one file per partition.

    Null html is an empty payload. Of equal payloads of at least
    ``least_revisit`` bytes, the smallest page_id is archived whole and the
    others refer to it; rows repeating that id are archived whole too, as are
    equal payloads none of which has an id.
    """
    date = captured.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select("page_id", "url", F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload"))
    rows = rows.withColumn("sha", F.sha1("payload"))
    first = rows.where(F.length("payload") >= least_revisit).groupBy("sha").agg(F.min("page_id").alias("first"))
    refers = F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first"))
    rows = rows.join(first, "sha", "left").select("page_id", "url", "payload", refers.alias("refers_to"))

    def archive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            warc_record(*(column[i].as_py() for column in batch.columns), date) for batch in batches for i in range(batch.num_rows)
        )
        for frame in compressed(records):
            yield pa.RecordBatch.from_arrays([pa.array([frame], pa.binary())], ["value"])

    ship_package(pages.sparkSession)
    frames = rows.mapInArrow(archive, "value binary")
    frames.select(F.col("value").cast("string")).write.option("lineSep", SEPARATOR).text(folder)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """One row per archived page. ``intact`` tells whether a payload has the digest its header states;
    revisits, which have no payload of their own, are intact if their header is complete."""
    schema = (
        "page_id long, url string, payload_bytes long, payload_digest string, record_type string, "
        "refers_to long, intact boolean"
    )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def number(field: str | None) -> int | None:
            digits = (field or "").strip("<>").rpartition(":")[2]
            return int(digits) if digits else None

        def row(fields: dict[str, str], block: bytes) -> dict:
            http, _, payload = block.partition(b"\r\n\r\n")
            stated = fields["WARC-Payload-Digest"].removeprefix("sha1:")
            revisit = fields["WARC-Type"] == "revisit"
            return {
                "page_id": number(fields["WARC-Record-ID"]),
                "url": fields.get("WARC-Target-URI"),
                "payload_bytes": int(http.rpartition(b"Content-Length: ")[2]),
                "payload_digest": stated if revisit else payload_digest(payload),
                "record_type": fields["WARC-Type"],
                "refers_to": number(fields.get("WARC-Refers-To")),
                "intact": revisit or payload_digest(payload) == stated,
            }

        for batch in batches:
            for content in batch.column(0):
                found: list[dict] = []
                for record in archived_records(content.as_py()):
                    found.append(row(*record))
                    if len(found) == 5_000:
                        yield pa.RecordBatch.from_pylist(found, target)
                        found = []
                yield pa.RecordBatch.from_pylist(found, target)

    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import _parse_datatype_string

    target = to_arrow_schema(_parse_datatype_string(schema))
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder)
    ship_package(spark)
    return files.select("content").mapInArrow(read, schema)


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive ``pages`` and return what the archives hold for each page."""
    folder = staging_path(spark, "warc")
    write_archives(read_table(spark, tables_dir, "pages"), folder, datetime.now(timezone.utc))
    return read_archives(spark, folder)
