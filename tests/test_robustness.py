"""Inputs that are rare in practice: extreme values, rounding distances, broken files, tables as folders."""

from __future__ import annotations

import io
import os
import zipfile

import pytest

from platescope.config import CORRECTED
from platescope.operators import report
from platescope.plans.chain import Analysis
from platescope.sources.workbooks import parse_workbooks
from platescope.streaming import summaries
from tests import plates, xlsx


def analysed(spark, wells):
    return Analysis(plates.frame(spark, plates.channel_rows(wells)), CORRECTED)


@pytest.mark.parametrize("conc", ["1234567890123456789012345678", "0.0000000000001"])
def test_extreme_concentrations_keep_their_value(spark, conc):
    wells = [("A01", "S1", conc, "100", 15000), ("A02", "S1", "0", "100", 15000), ("A03", "S2", "0.1", "1", 15000), ("A04", "S2", "0.2", "1", 15000)]
    pooled = {r["sample"]: r for r in analysed(spark, wells).summary_corrected.collect()}
    assert pooled["S1"]["target_sum"] == pytest.approx(float(conc), rel=1e-12)
    assert pooled["S2"]["target_sum"] == 0.3


def test_replicates_a_rounding_step_apart_are_kept(spark):
    wells = [("A01", "S1", "0.1", "0.3", 15000), ("A02", "S1", "0.3", "0.9", 15000), ("A03", "S2", "1", "4", 15000), ("A04", "S2", "1", "4", 15000)]
    kept = {(r["sample"], r["kept"]) for r in analysed(spark, wells).flagged.collect()}
    assert kept == {("S1", True), ("S2", False)}


def broken_strings(book: bytes) -> bytes:
    """A workbook whose shared strings are gone, so that its cells point past their end."""
    out = io.BytesIO()
    with zipfile.ZipFile(io.BytesIO(book)) as source, zipfile.ZipFile(out, "w") as target:
        for name in source.namelist():
            data = source.read(name)
            target.writestr(name, data if name != "xl/sharedStrings.xml" else f'<sst xmlns="{xlsx.MAIN}"/>'.encode())
    return out.getvalue()


def test_a_table_stored_as_a_folder_streams_like_a_single_file(spark, scratch_dir):
    rows = plates.channel_rows(plates.GOLDEN, 1) + plates.channel_rows(plates.GOLDEN, 2)
    table = os.path.join(scratch_dir, "well_channels.parquet")
    plates.frame(spark, rows[:40]).repartition(3).write.parquet(table)
    first = summaries.streaming_corrected_summary(spark, scratch_dir)
    assert first.count() > 0
    plates.frame(spark, rows[40:]).write.mode("append").parquet(table)
    streamed = summaries.streaming_corrected_summary(spark, scratch_dir)
    want = Analysis(plates.frame(spark, rows), CORRECTED).summary_corrected
    assert sorted(map(tuple, streamed.collect())) == sorted(map(tuple, want.collect()))


def test_no_reports_read_as_no_lines(spark, scratch_dir):
    spark.createDataFrame([], "line string").write.text(os.path.join(scratch_dir, "reports"))
    assert report.read_reports(spark, os.path.join(scratch_dir, "reports")).count() == 0


def test_broken_workbooks_do_not_end_the_job(spark):
    # Made-up workbooks: one good, one without its strings, one with text and an infinite value in number cells.
    good = [("A01", "S1", "FAM", "FAM", 12.5, 15000), ("A01", "S1", "HEX", "HEX", 100, 15000)]
    book = xlsx.workbook([("Sheet", xlsx.plate_rows(good))])
    odd = xlsx.workbook([("Sheet", xlsx.plate_rows([("A01", "S1", "FAM", "FAM", 77.25, 15001)]))], inline=True)
    with zipfile.ZipFile(io.BytesIO(odd)) as source:
        parts = {n: source.read(n).replace(b">77.25<", b">2025-03-01<").replace(b">15001<", b">inf<") for n in source.namelist()}
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as target:
        for name, data in parts.items():
            target.writestr(name, data)
    files = spark.createDataFrame([(1, book), (2, broken_strings(book)), (3, out.getvalue())], "file_id long, content binary")
    parsed = parse_workbooks(files).collect()
    assert {r["file_id"]: r["error"] for r in parsed} == {1: None, 2: "unreadable", 3: None}
    assert [r["conc"] for r in parsed if r["file_id"] == 1] == [12.5, 100.0]
    assert [(r["conc"], r["droplets"]) for r in parsed if r["file_id"] == 3] == [(None, None)]
