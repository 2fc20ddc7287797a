"""Results across exports, files and time on small made-up plates, against plain versions of the rules."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from itertools import groupby

import pytest

from platescope.config import CORRECTED
from platescope.operators import report
from platescope.operators.ranks import value_at_percent
from platescope.plans.chain import Analysis
from platescope.plans.complete import update_plate_results
from platescope.plans.history import episodes
from platescope.plans.laboratory import write_laboratory_reports
from platescope.sources import workbooks as wb
from platescope.sources.store import staging
from tests import plates, xlsx

START = datetime(2025, 1, 1)


def test_episodes_with_one_very_frequent_name(spark):
    draw = random.Random(4)
    visits = []
    for i in range(900):
        name = "frequent" if i % 3 == 0 else f"S{i % 70}"
        value = draw.choice([0.0, 0.05, 0.1, 0.2, 3.0])
        visits.append((name, i, START + timedelta(minutes=20 * draw.randrange(400)), value if i % 11 else 0.0, i % 11 != 0))
    got = episodes(spark.createDataFrame(visits, "sample string, export_id long, run_ts timestamp, corr_pct_is double, measured boolean"))
    want = []
    for name, own in groupby(sorted(v for v in visits if v[4]), key=lambda v: v[0]):
        runs = groupby(sorted(own, key=lambda v: (v[2], v[1])), key=lambda v: v[3] <= 0.1)
        for number, (state, run) in enumerate(runs, 1):
            run = list(run)
            values = [v[3] for v in run]
            want.append((name, number, state, run[0][2], run[-1][2], len(run), min(values), max(values)))
    assert sorted(map(tuple, got.collect())) == want and sum(w[0] == "frequent" for w in want) > 50


@pytest.mark.parametrize("parts", [2, 1024])
def test_value_at_rank(spark, parts):
    draw = random.Random(6)
    values = {None: [1.5], "one": [7.0] * 5, "wide": [-1e300, 1e300, 3.0, 4.0, 5.0], "most": [round(draw.expovariate(0.2), 1) for _ in range(800)]}
    rows = [(group, value) for group, own in values.items() for value in own] + [("one", None), ("empty", None)]
    with staging(spark) as made:
        got = value_at_percent(spark.createDataFrame(rows, "g string, x double"), "g", "x", 95, made, parts).collect()
    assert {r.g: (r.n, r.x) for r in got} == {g: (len(v), sorted(v)[-(-95 * len(v) // 100) - 1]) for g, v in values.items()}


def well_rows(control: str):
    return [(well, control if sample == "Negative" else sample, fam, ref, drops) for well, sample, fam, ref, drops in plates.GOLDEN]


def test_laboratory_reports_name_their_own_control(spark, scratch_dir):
    twice = [("C01", "negative", "9", "100", 15000), ("C02", "negative", "8", "100", 15000), ("C03", "NEGATIVE", "7", "100", 15000)]
    raw = plates.frame(
        spark,
        plates.channel_rows(well_rows("Negative") + twice, 1)
        + plates.channel_rows(well_rows("negative ") + twice[2:], 5000)
        + plates.channel_rows(well_rows("water"), 3),
    )
    write_laboratory_reports(spark, raw, CORRECTED.with_(is_factor=0.75), f"{scratch_dir}/reports", f"{scratch_dir}/summary")
    found = {(r.export_id, r.sample): r for r in spark.read.parquet(f"{scratch_dir}/summary").collect()}
    assert {e: {r.control_name for (own, _), r in found.items() if own == e} for e in (1, 5000, 3)} == {1: {"Negative"}, 5000: {"negative "}, 3: {None}}
    assert {r.status for (e, _), r in found.items() if e == 3} == {"no_control"}
    usual = {r.sample: r for r in Analysis(raw, CORRECTED).summary_corrected.where("export_id = 1").collect()}
    for sample, r in usual.items():
        own = found[1, sample]
        assert (own.corr_target, own.corr_pct_ratio, own.status) == (r.corr_target, r.corr_pct_ratio, r.status)
        assert own.corr_pct_is == (None if own.corr_pct_ratio is None else own.corr_pct_ratio * 0.75)
    assert found[5000, "S1"].corr_target == found[1, "S1"].corr_target and found[5000, "S1"].background == 2.0
    wanted = spark.createDataFrame([(5000,), (9_999_999,)], "export_id long")
    lines = [r.line for r in report.read_reports(spark, f"{scratch_dir}/reports", wanted).orderBy("line_no").collect()]
    assert lines[0] == "Summary Results:,,,2.0,,,0.75"
    assert lines[-2:] == ["%IS correction Parameter:0.75 ", "Negative control BCR-ABL1 background value:2.0"]
    assert report.read_reports(spark, f"{scratch_dir}/reports", wanted.where("export_id > 5000")).count() == 0


def book(sheet: str, factor: float = 1.0) -> bytes:
    rows = [(w, s, dye, dye, float(c) * factor, d) for w, s, fam, ref, d in plates.GOLDEN for dye, c in (("FAM", fam), ("HEX", ref))]
    return xlsx.workbook([(sheet, xlsx.plate_rows(rows))])


def test_every_export_has_its_results(spark, scratch_dir):
    day = [START + timedelta(days=i) for i in range(10)]
    exports = spark.createDataFrame(
        [
            (1, 10, "landed.xlsx", "Sheet", day[0], day[0]),
            (2, 20, "a.xlsx", "Data", day[0], day[1]),
            (3, 30, "a.xlsx", "Data", day[0], day[4]),
            (4, 40, "a.xlsx", "Data", day[0], day[4]),  # as late as the one before, and the greater id
            (5, 50, "broken.xlsx", "Sheet", day[0], day[1]),
            (6, 60, "early.xlsx", "Sheet", day[0], day[5]),
        ],
        "export_id long, plate_id long, file_name string, sheet_name string, run_ts timestamp, exported_ts timestamp",
    )
    good = book("Data")
    files = [
        (1, "exports/incoming/landed.xlsx", book("Sheet", 2), day[2]),
        (2, "exports/incoming/a.xlsx", good, day[1]),
        (3, "exports/incoming/dup/a.xlsx", book("Data", 3), day[3]),
        (4, "exports/incoming/a.xlsx", good[:200], day[3] + timedelta(hours=1)),  # later, but unreadable
        (5, "exports/incoming/a.xlsx", book("Data", 4), day[4]),
        (6, "exports/incoming/a.xlsx", book("Sheet"), day[9]),  # not the sheet that the export names
        (7, "exports/incoming/broken.xlsx", good[:200], day[2]),
        (8, "exports/incoming/early.xlsx", book("Sheet"), day[4]),  # older than the only export of its name
    ]
    files = spark.createDataFrame(files, "file_id long, path string, content binary, modified_ts timestamp")
    raw = plates.golden(spark).unionByName(plates.frame(spark, plates.channel_rows(plates.GOLDEN, 99)))

    def run(landed):
        rows = update_plate_results(spark, landed, exports, files, scratch_dir).collect()
        missing = {r.export_id for r in spark.read.parquet(f"{scratch_dir}/missing").collect()}
        return {(r.export_id, r.plate_id, r.source, r.file_id) for r in rows}, missing, {(r.export_id, r.sample): r for r in rows}

    sources, missing, found = run(raw)
    assert sources == {(1, 10, "landed", None), (2, 20, "workbook", 3), (4, 40, "workbook", 5)}
    assert missing == {3, 5, 6}
    assert found[2, "S1"].target_sum == 3 * found[1, "S1"].target_sum and found[2, "S1"].corr_pct_is == found[1, "S1"].corr_pct_is
    assert run(raw)[2] == found
    # Rows of an export that had only a file land later and take its place.
    late = raw.unionByName(plates.frame(spark, plates.channel_rows(plates.GOLDEN[:8], 2)))
    sources, _, found = run(late)
    assert (2, 20, "landed", None) in sources and {s for e, s in found if e == 2} == {"S1", "S2"}


def test_long_sheets_leave_the_reader_in_pieces(monkeypatch):
    monkeypatch.setattr(wb, "PIECE_ROWS", 8)
    whole = book("Sheet")
    pieces = list(wb.workbook_pieces(whole))
    assert [len(p) for p in pieces] == [8, 8, 8, 8, 2]
    assert [r["row_no"] for p in pieces for r in p] == list(range(34))
    cut = xlsx.workbook([("Sheet", xlsx.plate_rows([("A01", "S1", "FAM", "FAM", 1.0, 1)] * 30))], inline=True)
    import io
    import zipfile

    out = io.BytesIO()
    with zipfile.ZipFile(io.BytesIO(cut)) as source, zipfile.ZipFile(out, "w") as target:
        for name in source.namelist():
            data = source.read(name)
            target.writestr(name, data[: len(data) * 2 // 3] if "sheet1" in name else data)
    with pytest.raises(wb.WorkbookError):  # broken after the first pieces: none is given out
        next(wb.workbook_pieces(out.getvalue()))
