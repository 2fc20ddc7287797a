"""Response levels, merged droplet counts, periods of validity and other rules on made-up plates, against rows worked out by hand."""

from __future__ import annotations

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from platescope.config import CORRECTED
from platescope.plans import results
from platescope.plans.chain import Analysis
from tests import plates


def test_levels_need_enough_reference_copies(spark):
    rows = [
        (0.0, 9_999.0, "inadequate"), (5.0, 10_000.0, "none"), (0.1 + 1e-12, 10_000.0, "MR3"), (0.0, 31_999.0, "MR4"),
        (0.0032, 32_000 - 1e-6, "MR4.5"), (0.0, 99_000.0, "MR4.5"), (0.001, 100_000.0, "MR5"), (None, 50_000.0, "none"), (None, None, "inadequate"),
    ]
    table = spark.createDataFrame(rows, "pct double, copies double, want string")
    assert table.where(~results.response_level(F.col("pct"), F.col("copies")).eqNullSafe(F.col("want"))).count() == 0


def test_droplet_counts_without_positives_or_negatives(spark):
    """1,000 droplets with 100 positive ones: the share 0.1 has the limits 0.0829 and 0.1202."""
    rows = [(0, 1000), (100, 900), (1000, 0), (0, 0)]
    table = spark.createDataFrame(rows, "p long, n long").select("p", "n", *results.copies_per_droplet(F.col("p"), F.col("n")))
    found = {(r[0], r[1]): tuple(None if v is None else round(v, 4) for v in r[2:]) for r in table.collect()}
    assert found[100, 900] == (0.1054, 0.0865, 0.1280)
    assert found[0, 1000] == (0.0, 0.0, 0.0038) and found[0, 0] == (None, None, None)
    assert found[1000, 0][0] is None and found[1000, 0][1] > 5 and found[1000, 0][2] is None


def test_later_exports_end_periods(spark, scratch_dir):
    """Export 3 was made before export 2 but is complete after it, so it is never valid; export 4 has no sample."""
    wells = [("A01", "S1", "10", "100", 15000), ("A02", "S1", "12", "100", 15000)]
    day = {n: datetime(2025, 3, n) for n in range(1, 9)}

    def landed(export, ts, rows=wells):
        return [(*r[:-1], ts) for r in plates.channel_rows(rows, export, 10)]

    exported = {1: day[1], 2: day[3], 3: day[2], 4: day[4]}
    facts = spark.createDataFrame([(e, 10, ts) for e, ts in exported.items()], "export_id long, plate_id long, exported_ts timestamp")
    path = os.path.join(scratch_dir, "validity")

    def merged(rows):
        found = results.merge_validity(spark, plates.frame(spark, rows), facts, path)
        return {(r.export_id, r.sample, r.valid_from, r.valid_to) for r in found.collect()}

    first, second = landed(1, day[2]), landed(2, day[5])
    assert merged(first) == {(1, "S1", day[2], None)}
    both = {(1, "S1", day[2], day[5]), (2, "S1", day[5], None)}
    assert merged(second) == both
    assert merged(second + landed(2, day[8])) == both  # landed again
    assert merged(landed(3, day[6])) == both
    assert merged(landed(4, day[7], [("A01", None, "1", "1", 1)])) == {(1, "S1", day[2], day[5]), (2, "S1", day[5], day[7])}


def test_rules_against_separate_analyses(spark, tables_root):
    """Each pair of rules, analysed by itself, on the smallest tables."""
    raw = spark.read.parquet(os.path.join(tables_root, "sf0.001", "well_channels.parquet")).where("export_id % 2 = 0")
    found = {tuple(r[:2]): tuple(r[2:]) for r in results.rule_changes(spark, raw).collect()}
    assert len(found) == 9 and found[2.0, 0][1:] == (0, 0, 0, 0)

    def summary(k, least):
        a = Analysis(raw, CORRECTED.with_(k=k))
        a.wells = a.wells.where(f"droplets is null or droplets >= {least}")
        return {(r.export_id, r.sample): (r.status, r.corr_pct_is) for r in a.summary_corrected.collect()}

    now = summary(2.0, 0)
    for k, least in ((2.5, 0), (3.0, 12_000)):
        then = summary(k, least)
        both = [(now[key], then[key]) for key in now.keys() & then.keys()]
        bare = sum(b[0] == "no_control" != a[0] for a, b in both)
        crossed = sum(None not in (a[1], b[1]) and (a[1] <= 0.1) != (b[1] <= 0.1) for a, b in both)
        assert found[k, least] == (len(then), len(now.keys() - then.keys()), len(then.keys() - now.keys()), bare, crossed)


@pytest.mark.parametrize("job", [results.response_levels, results.droplet_count_results, results.result_validity, results.rule_change_impact])
def test_empty_tables(spark, scratch_dir, tables_root, job):
    for name in ("well_channels", "plate_exports"):
        spark.read.parquet(os.path.join(tables_root, "sf0.001", f"{name}.parquet")).limit(0).write.parquet(os.path.join(scratch_dir, f"{name}.parquet"))
    found = job(spark, scratch_dir).collect()
    assert [r.n_results for r in found] == ([0] * 9 if job is results.rule_change_impact else [])
