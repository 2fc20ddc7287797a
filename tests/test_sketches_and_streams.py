"""Approximate queries against exact answers; streamed workbook ingest against the batch ingest."""

from __future__ import annotations

import math
import os

from pyspark.sql import functions as F
from pyspark.sql import types as T

from platescope.config import CORRECTED
from platescope.functions import utc_month
from platescope.plans import history
from platescope.plans.chain import Analysis, analyze
from platescope.sources import tables
from platescope.sources import workbooks as wb
from platescope.streaming import workbooks as stream_wb
from platescope.streaming.sources import run_until_caught_up
from tests import plates, xlsx


def _joined(spark, tables_dir):
    pe = tables.plate_exports(spark, tables_dir).select("export_id", "instrument_id", "run_ts")
    s = Analysis(tables.well_channels(spark, tables_dir), CORRECTED).summary_corrected
    return s.join(pe, "export_id").withColumn("run_month", utc_month(F.col("run_ts")))


def test_quantiles_within_rank_bounds(spark, tables_root):
    d = os.path.join(tables_root, "sf0.01")
    exact = {}
    rows = _joined(spark, d).where("status = 'ok' AND sample <> 'Negative'").select("run_month", "corr_pct_is").collect()
    for r in rows:
        exact.setdefault(r["run_month"], []).append(r["corr_pct_is"])
    got = history.approx_is_quantiles(spark, d).collect()
    assert {r["run_month"] for r in got} == set(exact)
    for r in got:
        v = sorted(exact[r["run_month"]])
        n = len(v)
        assert r["n"] == n
        for q, value in [(0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])]:
            lo = min(max(math.ceil((q - 0.01) * n), 1), n)
            hi = min(max(math.ceil((q + 0.01) * n), 1), n)
            assert v[lo - 1] <= value <= v[hi - 1]


def test_distinct_samples_within_five_percent(spark, tables_root):
    d = os.path.join(tables_root, "sf0.01")
    exact = {
        (r["instrument_id"], r["run_month"]): r["n"]
        for r in _joined(spark, d).groupBy("instrument_id", "run_month").agg(F.count_distinct("sample").alias("n")).collect()
    }
    got = {(r["instrument_id"], r["run_month"]): r["approx_samples"] for r in history.approx_distinct_samples(spark, d).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


FILES = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("content", T.BinaryType()),
        T.StructField("modified_ts", T.TimestampType()),
    ]
)


def test_streamed_workbooks_are_read_once(spark, scratch_dir):
    records = []
    for well, sample, fam, hexv, drops in plates.GOLDEN:
        records += [(well, sample, "FAM", "FAM", float(fam), drops), (well, sample, "HEX", "HEX", float(hexv), drops)]
    good = xlsx.workbook([("Sheet", xlsx.plate_rows(records))])
    bad = good[:100]
    landing = os.path.join(scratch_dir, "incoming")
    out = os.path.join(scratch_dir, "out")
    batch1 = [(1, "in/a.xlsx", good, plates.LANDED), (2, "in/b.xlsx", bad, plates.LANDED)]
    batch2 = [(3, "in/dup/a.xlsx", good, plates.later(plates.LANDED, 1))]
    spark.createDataFrame(batch1, FILES).write.parquet(os.path.join(landing, "1"))

    def run():
        src = spark.readStream.schema(FILES).option("recursiveFileLookup", "true").option("maxFilesPerTrigger", 1).parquet(landing)
        run_until_caught_up(src, stream_wb.ingest_handler(spark, out), os.path.join(out, "ck"), "t_wb")
        return stream_wb.stored_rows(spark, out), stream_wb.stored_errors(spark, out)

    run()
    spark.createDataFrame(batch2, FILES).write.parquet(os.path.join(landing, "2"))
    run()
    got_rows, got_errors = run()
    files = spark.createDataFrame(batch1 + batch2, FILES)
    parsed = wb.parse_workbooks(files)
    assert sorted(map(tuple, got_rows.collect())) == sorted(map(tuple, wb.workbook_rows(parsed).collect()))
    assert [tuple(r) for r in got_errors.collect()] == [(2, "in/b.xlsx", "unreadable")]


def test_analyze_returns_report_tables(spark):
    out = analyze(plates.golden(spark), "basic")
    assert set(out) == {"summary", "outliers", "wells", "rejected"}
    assert out["summary"].count() == 5 and out["outliers"].count() == 4 and out["wells"].count() == 17
