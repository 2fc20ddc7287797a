"""Audit and history jobs on a few made-up plates, against rows worked out by hand.

Every sample has two wells with different ratios, so none is flagged. With
controls of 1 and 3 copies, each well is corrected by 2: wells of 10 and 12
copies give (22 - 4) / 200 = 9 %, times 0.89 = 8.01 on the international scale.
"""

from __future__ import annotations

import os
import tempfile
from datetime import date, datetime

import pytest

from platescope.plans import audits, history
from tests import plates

CONTROL = [("H01", "Negative", "1", "100", 15000), ("H02", "Negative", "3", "100", 15000)]


def pair(sample, first, second, row):
    return [(f"{row}01", sample, first, "100", 15000), (f"{row}02", sample, second, "100", 15000)]


@pytest.fixture(scope="module")
def small_tables(spark):
    """Plate 10 exported twice, plate 20 without control on an unknown reader, and export 5 without facts."""
    folder = tempfile.mkdtemp(prefix="platescope-expected-")
    first = plates.channel_rows(CONTROL + pair("S1", "10", "12", "A") + pair("S2", "6", "8", "B"), 1, 10)
    again = plates.channel_rows(CONTROL + pair("S1", "10", "14", "A") + pair("S3", "6", "8", "B"), 2, 10)
    poor = [("A01", "S1", "10", "100", 15000), ("A02", "S1", "12", "100", 11999), ("A03", None, "No Call", "100", 15000)]
    crossed = [
        (5, 50, n, well, "S9", dye, dye, conc, 15000, plates.LANDED)
        for n, (well, dye, conc) in enumerate([("A01", "FAM", "10"), ("A02", "FAM", "12"), ("A02", "HEX", "200"), ("A01", "HEX", "100")])
    ]
    rows = first + first[:4] + again + plates.channel_rows(poor, 3, 20) + crossed
    plates.frame(spark, rows).write.parquet(os.path.join(folder, "well_channels.parquet"))
    jan, feb, day = datetime(2025, 1, 31, 23, 30), datetime(2025, 2, 1, 0, 30), datetime(2025, 2, 2)
    spark.createDataFrame(
        [
            (1, 10, "a.xlsx", 1, jan, day),
            (2, 10, "a again.xlsx", 1, jan, datetime(2025, 2, 5)),
            (3, 20, "b.xlsx", 99, feb, day),
            (4, 30, "c.xlsx", 1, feb, day),
        ],
        "export_id long, plate_id long, file_name string, instrument_id long, run_ts timestamp, exported_ts timestamp",
    ).write.parquet(os.path.join(folder, "plate_exports.parquet"))
    spark.createDataFrame([(1, "North")], "instrument_id long, site string").write.parquet(
        os.path.join(folder, "instruments.parquet")
    )
    return folder


def rounded(df, *columns):
    rows = [tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.select(*columns or df.columns).collect()]
    return sorted(rows, key=str)


def test_reexport_changes(spark, small_tables):
    assert rounded(history.reexport_changes(spark, small_tables)) == [
        (10, 2, 1, "S1", "changed", 8.01, 8.9),
        (10, 2, 1, "S2", "removed", 4.45, None),
        (10, 2, 1, "S3", "added", None, 4.45),
    ]


def test_pairing_disagreements(spark, small_tables):
    # Export 3: the well without a sample exists by position only. Export 5: its reference rows are crossed.
    assert rounded(audits.pairing_disagreements(spark, small_tables)) == [(3, 2, 3, 1), (5, 2, 2, 2)]


def test_plate_qc_summary(spark, small_tables):
    columns = ["export_id", "plate_id", "n_wells", "n_rejected", "n_flagged", "n_low", "n_samples", "control_status", "n_unreadable_conc"]
    assert rounded(audits.plate_qc_summary(spark, small_tables), *columns) == [
        (1, 10, 6, 0, 0, 0, 3, "ok", 0),
        (2, 10, 6, 0, 0, 0, 3, "ok", 0),
        (3, 20, 2, 1, 0, 1, 1, "no_control", 1),
        (5, 50, 2, 0, 0, 0, 1, "no_control", 0),
    ]


def test_site_monthly_volume(spark, small_tables):
    assert rounded(history.site_monthly_volume(spark, small_tables)) == [
        ("North", date(2025, 1, 1), 1, 2, 2),
        (None, date(2025, 2, 1), 1, 1, 1),
    ]


def test_summary_with_run_info(spark, small_tables):
    found = history.summary_with_run_info(spark, small_tables).where("sample != 'Negative'")
    assert rounded(found, "export_id", "sample", "plate_id", "file_name", "site", "is_current") == [
        (1, "S1", 10, "a.xlsx", "North", False),
        (1, "S2", 10, "a.xlsx", "North", False),
        (2, "S1", 10, "a again.xlsx", "North", True),
        (2, "S3", 10, "a again.xlsx", "North", True),
        (3, "S1", 20, "b.xlsx", None, True),
        (5, "S9", None, None, None, None),
    ]


def test_latest_exports_and_missing_controls(spark, small_tables):
    latest = history.latest_exports(spark, small_tables).select("plate_id", "current_export_id", "n_exports", "superseded")
    assert rounded(latest) == [(10, 2, 2, [1]), (20, 3, 1, []), (30, 4, 1, [])]
    assert rounded(audits.no_control_exports(spark, small_tables)) == [(3, "missing", 0), (5, "missing", 0)]


def test_duplicate_channel_rows(spark, small_tables):
    # The first four rows of export 1 landed twice.
    found = audits.duplicate_channel_rows(spark, small_tables)
    counts = rounded(found, "export_id", "n_landed", "n_sheet_rows", "n_exact_repeats", "n_late_repeats")
    assert counts == [(1, 16, 12, 4, 0), (2, 12, 12, 0, 0), (3, 6, 6, 0, 0), (5, 4, 4, 0, 0)]
