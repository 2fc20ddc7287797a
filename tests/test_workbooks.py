"""Workbook ingest: generated workbooks round-trip into channel rows; bad files get reasons."""

from __future__ import annotations

from pyspark.sql import types as T

from platescope.config import BASIC
from platescope.operators.report import read_reports
from platescope.plans.workbook_jobs import workbook_summary, write_workbook_reports
from platescope.plans.chain import Analysis
from platescope.sources import workbooks as wb
from tests import plates, xlsx

RECORDS = [
    ("A01", "S1", "FAM", "FAM", 10.5, 15000),
    ("A01", "S1", "HEX", "HEX", 100, 15000),
    ("B01", "S1", "FAM", "FAM", " 12.0 ", 15000),
    ("B01", "S1", "HEX", "HEX", 100, 15000),
    ("C01", "Negative", "FAM", "FAM", "No Call", 11000),
    ("C01", "Negative", "HEX", "HEX", 90, 11000.5),
    ("D01", None, "FAM", "FAM", None, None),
]

FILES = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("content", T.BinaryType()),
    ]
)


def test_reader_round_trip_shared_and_inline():
    for inline in (False, True):
        content = xlsx.workbook([("Notes", [(1, [(0, "x")])]), ("Sheet", xlsx.plate_rows(RECORDS))], inline=inline)
        rows = wb.read_workbook(content)
        assert [r["row_no"] for r in rows] == list(range(len(RECORDS)))
        assert rows[0] == {
            "row_no": 0,
            "well": "A01",
            "sample": "S1",
            "target": "FAM",
            "dye": "FAM",
            "conc": 10.5,
            "droplets": 15000,
        }
        assert rows[2]["conc"] == 12.0
        assert rows[4]["conc"] is None and rows[4]["droplets"] == 11000
        assert rows[5]["droplets"] is None
        assert rows[6]["sample"] is None and rows[6]["conc"] is None


def test_columns_found_by_header_in_any_order():
    header = ["Accepted Droplets", "Conc(copies/µL)", "Target", "DyeName(s)", "Sample", "Well"]
    rows = wb.read_workbook(xlsx.workbook([("Sheet", xlsx.plate_rows(RECORDS, header))]))
    assert rows[1]["dye"] == "HEX" and rows[1]["conc"] == 100.0 and rows[1]["well"] == "A01"


def test_errors_have_reasons(spark):
    good = xlsx.workbook([("Sheet", xlsx.plate_rows(RECORDS))])
    no_sheet = xlsx.workbook([("Sheet1", xlsx.plate_rows(RECORDS))])
    renamed = xlsx.plate_rows(RECORDS)
    renamed[0] = (1, [(c, "Accepted droplets" if v == "Accepted Droplets" else v) for c, v in renamed[0][1]])
    no_col = xlsx.workbook([("Sheet", renamed)])
    truncated = good[: len(good) // 2]
    files = spark.createDataFrame(
        [(1, "in/a.xlsx", good), (2, "in/b.xlsx", no_sheet), (3, "in/c.xlsx", no_col), (4, "in/d.xlsx", truncated), (5, "in/dup/a.xlsx", good)],
        FILES,
    )
    parsed = wb.parse_workbooks(files)
    errors = {r["file_id"]: r["reason"] for r in wb.workbook_errors(parsed, files).collect()}
    assert errors == {2: "no_sheet", 3: "missing_column", 4: "unreadable"}
    rows = wb.workbook_rows(parsed)
    assert rows.where("file_id = 1").count() == len(RECORDS)
    one = sorted(tuple(r)[1:] for r in rows.where("file_id = 1").collect())
    five = sorted(tuple(r)[1:] for r in rows.where("file_id = 5").collect())
    assert one == five


def test_workbook_summary_equals_landed_analysis(spark):
    records = []
    for well, sample, fam, hexv, drops in plates.GOLDEN:
        records.append((well, sample, "FAM", "FAM", float(fam), drops))
        records.append((well, sample, "HEX", "HEX", float(hexv), drops))
    files = spark.createDataFrame([(7, "in/golden.xlsx", xlsx.workbook([("Sheet", xlsx.plate_rows(records))]))], FILES)
    rows = wb.workbook_rows(wb.parse_workbooks(files))
    from_files = workbook_summary(rows).drop("file_id")
    landed = Analysis(plates.golden(spark), plates_params()).summary_corrected.drop("export_id")
    assert sorted(map(tuple, from_files.collect())) == sorted(map(tuple, landed.collect()))


def plates_params():
    from platescope.config import CORRECTED

    return CORRECTED


def test_reports_from_a_folder_of_workbooks(spark, scratch_dir):
    import glob
    import os

    from platescope.plans.workbook_jobs import reports_from_workbooks

    records = []
    for well, sample, fam, hexv, drops in plates.GOLDEN:
        records += [(well, sample, "FAM", "FAM", float(fam), drops), (well, sample, "HEX", "HEX", float(hexv), drops)]
    folder = os.path.join(scratch_dir, "incoming")
    os.makedirs(os.path.join(folder, "dup"))
    good = xlsx.workbook([("Sheet", xlsx.plate_rows(records))])
    for name, content in [("run 1.xlsx", good), ("dup/run 1.xlsx", good), ("broken.xlsx", good[:50])]:
        with open(os.path.join(folder, name), "wb") as fh:
            fh.write(content)
    out = os.path.join(scratch_dir, "out")
    lines = reports_from_workbooks(spark, folder, out)
    assert lines.select("export_id").distinct().count() == 2
    first = lines.where("line_no <= 3").orderBy("export_id", "line_no").collect()
    assert [r["line"] for r in first[:3]] == [
        "Summary Results:,,,2.0,,,0.89",
        ",SAMPLE,BCR-ABL1,corr.BCR-ABL1,ABL1,corr.%RATIO,corr.%IS,DROPLETS",
        ",S1,50.0,45.0,500.0,9.0,8.01,68999",
    ]
    assert len(glob.glob(os.path.join(out, "reports", "export_block=*", "export_id=*"))) == 2
    errors = spark.read.csv(os.path.join(out, "errors"), header=True).collect()
    assert [(r["reason"], r["path"].endswith("broken.xlsx")) for r in errors] == [("unreadable", True)]


def _without_dye(rows):
    at = xlsx.HEADER.index("DyeName(s)")
    return [(r, [cell for cell in cells if cell[0] != at]) for r, cells in rows]


def test_basic_reports_need_no_dye_column(spark, scratch_dir):
    rows = xlsx.plate_rows(
        [
            (well, sample, channel, channel, float(conc), drops)
            for well, sample, fam, hexv, drops in plates.GOLDEN
            for channel, conc in (("FAM", fam), ("HEX", hexv))
        ]
    )
    full, older = xlsx.workbook([("Sheet", rows)]), xlsx.workbook([("Sheet", _without_dye(rows))])
    files = spark.createDataFrame([(1, "full", full), (2, "older", older), (3, "broken", full[:50])], FILES)
    write_workbook_reports(spark, files, scratch_dir, "basic")
    summary = spark.read.parquet(f"{scratch_dir}/summary")
    found = {i: sorted(map(str, summary.where(f"file_id = {i}").drop("file_id").collect())) for i in (1, 2, 3)}
    assert found[1] == found[2] and len(found[1]) == Analysis(plates.golden(spark), BASIC).summary_basic.count()
    assert found[3] == []
    assert {r["export_id"] for r in read_reports(spark, f"{scratch_dir}/reports").collect()} == {1, 2}
    # The corrected profile reads the channel from that column.
    reasons = wb.workbook_errors(wb.parse_workbooks(files), files).collect()
    assert {(r["file_id"], r["reason"]) for r in reasons} == {(2, "missing_column"), (3, "unreadable")}
