"""Small plates built by the tests, in the shape of landed ``well_channels`` rows.

All values are made up for the tests; sample names are placeholders, not patients.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SCHEMA = T.StructType(
    [
        T.StructField("export_id", T.LongType()),
        T.StructField("plate_id", T.LongType()),
        T.StructField("row_no", T.LongType()),
        T.StructField("well", T.StringType()),
        T.StructField("sample", T.StringType()),
        T.StructField("target", T.StringType()),
        T.StructField("dye", T.StringType()),
        T.StructField("conc", T.StringType()),
        T.StructField("droplets", T.LongType()),
        T.StructField("ingest_ts", T.TimestampType()),
    ]
)

LANDED = datetime(2025, 3, 1, 9, 0, 0)

# The golden plate, made up for the tests: (well, sample, FAM copies, HEX copies, droplets).
GOLDEN = [
    ("A01", "S1", "50", "100", 15000),
    ("A02", "S2", "4", "200", 15000),
    ("A03", "S1", "10", "100", 15000),
    ("A04", "S1", "10", "100", 11999),
    ("A05", "S1", "10", "100", 12000),
    ("A06", "S1", "10", "100", 15000),
    ("A07", "S1", "10", "100", 15000),
    ("A08", "S2", "6", "200", 15000),
    ("A09", "S3", "5", "100", 15000),
    ("A10", "S4", "3", "0", 15000),
    ("A11", "S4", "2.5", "0", 15000),
    ("A12", "S5", "0", "100", 15000),
    ("B01", "S5", "0", "100", 15000),
    ("B02", "S6", "25", "100", 15000),
    ("B03", "S6", "25", "100", 15000),
    ("B04", "Negative", "0.5", "100", 15000),
    ("B05", "Negative", "1.5", "100", 15000),
]


def channel_rows(wells, export_id: int = 1, plate_id: int = 10, fam_label: str = "FAM", hex_label: str = "HEX"):
    """Two sheet rows per well, FAM then HEX, as tuples of SCHEMA."""
    out = []
    for i, (well, sample, fam, hexv, drops) in enumerate(wells):
        out.append((export_id, plate_id, 2 * i, well, sample, fam_label, "FAM", fam, drops, LANDED))
        out.append((export_id, plate_id, 2 * i + 1, well, sample, hex_label, "HEX", hexv, drops, LANDED))
    return out


def frame(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(rows, SCHEMA)


def golden(spark: SparkSession, **kw) -> DataFrame:
    return frame(spark, channel_rows(GOLDEN, **kw))


def later(ts: datetime, hours: int) -> datetime:
    return ts + timedelta(hours=hours)
