"""Landing of raw channel rows.

Whole exports land more than once: some repeats are identical rows, others
carry a later ``ingest_ts``. A sheet row is identified by ``(export_id,
row_no)`` and its repeats agree in every sheet column, so landing keeps one
row per key and the earliest landing time.

Scale: the aggregate is planned with a map-side partial step, so repeated
copies of one export collapse inside each input partition before anything is
shuffled; a hot export landed many times never reaches one task whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platescope.functions import parse_plain_decimal

SHEET_COLUMNS = ["plate_id", "well", "sample", "target", "dye", "conc", "droplets"]


def latest_value(c: str):
    """The column's value from the latest landing that has one (null only if all are)."""
    return F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col("ingest_ts")))


def collapse_repeats(raw: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per (export_id, row_no) with the given sheet columns and landed_ts.

    Copies landed at the same time are identical; when landings of one sheet
    row differ (a first landing with empty cells, say), each column takes the
    latest non-null value, so the result never depends on row order.
    """
    cols = [c for c in (SHEET_COLUMNS if columns is None else columns) if c not in ("export_id", "row_no")]
    if "ingest_ts" not in raw.columns:
        return raw.groupBy("export_id", "row_no").agg(*[F.any_value(c).alias(c) for c in cols])
    aggs = [latest_value(c).alias(c) for c in cols]
    aggs.append(F.min("ingest_ts").alias("landed_ts"))
    aggs.append(F.max("ingest_ts").alias("last_landed_ts"))
    return raw.groupBy("export_id", "row_no").agg(*aggs)


def land_channel_rows(raw: DataFrame) -> DataFrame:
    """Typed sheet rows: repeats once, raw concentration text kept next to its value."""
    landed = collapse_repeats(raw)
    return landed.select(
        "export_id",
        "plate_id",
        "row_no",
        "well",
        "sample",
        "target",
        "dye",
        F.col("conc").alias("conc_raw"),
        parse_plain_decimal(F.col("conc")).alias("conc_value"),
        "droplets",
        "landed_ts",
        "last_landed_ts",
    )
