"""Report lines and written report files."""

from __future__ import annotations

import csv
import glob
import os
from datetime import datetime

from platescope.config import BASIC, CORRECTED
from platescope.operators import correction, report, sections
from platescope.plans.chain import Analysis
from platescope.plans.reports import build_reports
from tests import plates

RUN_TS = datetime(2026, 7, 1, 8, 30, 5)


def lines_of(df, export_id=1):
    rows = df.where(f"export_id = {export_id}").orderBy("block", "line_no").collect()
    return [r["line"] for r in rows]


def test_corrected_report_layout(spark):
    lines = lines_of(build_reports(spark, plates.golden(spark), "corrected", RUN_TS))
    assert lines[0] == "Summary Results:,,,2.0,,,0.89"
    assert lines[1] == report.HEADERS["corrected"]["summary"]
    assert lines[2].startswith(",S1,50.0,45.0,500.0,9.0,")
    s4 = next(x for x in lines if x.startswith(",S4,"))
    assert s4.split(",")[5:7] == ["ND", "ND"]
    i = lines.index(report.OUTLIER_TITLE)
    assert lines[i - 2 : i] == [" ", " "] and lines[i + 1] == report.HEADERS["corrected"]["outliers"]
    j = lines.index(report.WELLS_TITLE)
    assert j - i == 2 + 4 + 2 and len(lines[j + 2 :]) == 17 + 6
    assert lines[-4:] == [
        "ddPCR pipeline version V.04.2018.02",
        "Date and Time:,2026-07-01 08:30:05",
        "%IS correction Parameter:0.89 ",
        "Negative control BCR-ABL1 background value:2.0",
    ]


def test_basic_report_layout(spark):
    lines = lines_of(build_reports(spark, plates.golden(spark), "basic", RUN_TS))
    assert lines[:3] == ["Summary Results:", report.HEADERS["basic"]["summary"], "1,S2,10,400,0.025,2.5,30000"]
    assert "3,S4,5,0,inf,inf,30000" in lines
    assert lines[-2:] == ["Date and Time:", "version: ddpcr v.3.1,2026-07-01 08:30:05"]


def test_report_prints_the_parameters_it_was_made_with(spark):
    params = CORRECTED.with_(is_factor=0.5, control="S2")
    lines = lines_of(build_reports(spark, plates.golden(spark), "corrected", RUN_TS, params=params))
    background = Analysis(plates.golden(spark), params).corrected.first()["background"]
    assert lines[0] == f"Summary Results:,,,{background},,,0.5"
    assert lines[-2:] == ["%IS correction Parameter:0.5 ", f"Negative control BCR-ABL1 background value:{background}"]


def test_report_time_in_zone(spark):
    a = Analysis(plates.golden(spark), CORRECTED)
    meta = report.run_metadata(
        plates.golden(spark).select("export_id").distinct(),
        correction.control_levels(a.samples),
        RUN_TS,
        "America/New_York",
        "UTC",
    )
    assert {r["time_text"] for r in meta.collect()} == {"2026-07-01 04:30:05"}


def test_cells_are_quoted(spark):
    wells = [(w, "S1, left" if s == "S1" else s, f, h, d) for w, s, f, h, d in plates.GOLDEN]
    lines = lines_of(build_reports(spark, plates.frame(spark, plates.channel_rows(wells)), "corrected", RUN_TS))
    row = next(x for x in lines if "S1, left" in x)
    assert next(csv.reader([row]))[1] == "S1, left"


def test_written_reports_one_file_per_export_and_rerun_replaces(spark, scratch_dir):
    raw = plates.frame(spark, plates.channel_rows(plates.GOLDEN, 1) + plates.channel_rows(plates.GOLDEN, 2))
    lines = build_reports(spark, raw, "corrected", RUN_TS)
    out = os.path.join(scratch_dir, "reports")
    report.write_reports(lines, out)
    report.write_reports(lines, out)
    dirs = sorted(glob.glob(os.path.join(out, "export_block=*", "export_id=*")))
    assert [os.path.basename(d) for d in dirs] == ["export_id=1", "export_id=2"]
    for d in dirs:
        files = glob.glob(os.path.join(d, "part-*"))
        assert len(files) == 1
        with open(files[0], encoding="utf-8") as fh:
            text = fh.read().split("\n")[:-1]
        assert text == lines_of(lines, int(d.rsplit("=", 1)[1]))
    back = report.read_reports(spark, out).where("export_id = 2").orderBy("line_no").collect()
    assert [r["line"] for r in back] == lines_of(lines, 2) and [r["line_no"] for r in back] == list(range(1, len(back) + 1))
    summary = Analysis(raw, CORRECTED).summary_corrected.where("export_id = 1").orderBy("sample_pos").collect()
    with open(glob.glob(os.path.join(dirs[0], "part-*"))[0], encoding="utf-8") as fh:
        parsed = list(csv.reader(fh))
    for r, cells in zip(summary, parsed[2 : 2 + len(summary)]):
        assert cells[1] == r["sample"] and float(cells[2]) == r["target_sum"] and int(cells[7]) == r["droplets_sum"]


def test_many_reports_are_one_file_each(spark, scratch_dir):
    # Enough exports for the sections to be spread over several tasks.
    raw = plates.frame(spark, [row for export_id in range(1, 41) for row in plates.channel_rows(plates.GOLDEN, export_id)])
    spread = build_reports(spark, raw.repartition(8, "export_id"), "basic", RUN_TS)
    report.write_reports(spread, scratch_dir)
    files = glob.glob(os.path.join(scratch_dir, "export_block=*", "export_id=*", "*"))
    assert len(files) == 40
    back = report.read_reports(spark, scratch_dir).where("export_id = 33").orderBy("line_no").collect()
    assert [r["line"] for r in back] == lines_of(spread, 33)


def test_sections_for_basic_profile(spark):
    a = Analysis(plates.golden(spark), BASIC)
    out = sections.outlier_section(a.flagged, "basic", BASIC).orderBy("report_pos").collect()
    assert [r["well"] for r in out] == ["A01", "A09", "B02", "B03"]
    assert out[0]["ratio"] == 0.5 and out[0]["bcr_abl1"] == 50
