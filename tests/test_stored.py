"""Stored tables: merges are idempotent and do not depend on arrival order."""

from __future__ import annotations

import os
from datetime import date, datetime

from pyspark.sql import types as T

from platescope.config import CORRECTED
from platescope.plans import stored
from platescope.plans.chain import Analysis
from tests import plates

EXPORTS = T.StructType(
    [
        T.StructField("export_id", T.LongType()),
        T.StructField("plate_id", T.LongType()),
        T.StructField("exported_ts", T.TimestampType()),
        T.StructField("run_ts", T.TimestampType()),
    ]
)


def rows_of(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_landing_is_idempotent_and_keeps_first_landing(spark, scratch_dir):
    path = os.path.join(scratch_dir, "landed")
    first = plates.channel_rows(plates.GOLDEN)
    later = [r[:9] + (plates.later(r[9], 30),) for r in first[:8]]
    a = stored.merge_landed(spark, plates.frame(spark, first), path)
    n = a.count()
    stored.merge_landed(spark, plates.frame(spark, first), path)
    b = stored.merge_landed(spark, plates.frame(spark, later), path)
    assert b.count() == n == len(first)
    assert {r["landed_ts"] for r in b.collect()} == {plates.LANDED}


def _exports(spark, facts):
    return spark.createDataFrame(facts, EXPORTS)


def test_current_rows_do_not_depend_on_merge_order(spark, scratch_dir):
    old = plates.channel_rows(plates.GOLDEN[:6], export_id=1, plate_id=10)
    new = plates.channel_rows(plates.GOLDEN[6:], export_id=2, plate_id=10)
    other = plates.channel_rows(plates.GOLDEN[:3], export_id=3, plate_id=11)
    t = datetime(2025, 1, 1)
    facts = [(1, 10, t, t), (2, 10, datetime(2025, 2, 1), t), (3, 11, t, t)]
    results = []
    for order in ([old + other, new], [new, old + other], [old + new + other]):
        path = os.path.join(scratch_dir, f"current{len(results)}")
        for batch in order:
            ids = {r[0] for r in batch}
            out = stored.merge_current_rows(
                spark, plates.frame(spark, batch), _exports(spark, [f for f in facts if f[0] in ids]), path
            )
        out = stored.merge_current_rows(spark, plates.frame(spark, order[-1]), _exports(spark, facts), path)
        results.append(rows_of(out, "export_id", "row_no", "well"))
    assert results[0] == results[1] == results[2]
    assert {r[0] for r in results[0]} == {2, 3}


def test_plate_whose_latest_export_has_no_rows_keeps_none(spark, scratch_dir):
    path = os.path.join(scratch_dir, "current")
    t = datetime(2025, 1, 1)
    rows = plates.channel_rows(plates.GOLDEN[:4], export_id=1, plate_id=10)
    facts = [(1, 10, t, t), (9, 10, datetime(2025, 3, 1), t)]
    out = stored.merge_current_rows(spark, plates.frame(spark, rows), _exports(spark, facts), path)
    assert out.where("plate_id = 10").count() == 0


def test_run_days_merge_in_any_order(spark, scratch_dir):
    raw = plates.frame(
        spark,
        plates.channel_rows(plates.GOLDEN, 1, 10) + plates.channel_rows(plates.GOLDEN, 2, 11) + plates.channel_rows(plates.GOLDEN, 3, 12),
    )
    ex = _exports(
        spark,
        [
            (1, 10, datetime(2025, 1, 2), datetime(2025, 1, 1, 23, 59)),
            (2, 11, datetime(2025, 1, 3), datetime(2025, 1, 2, 0, 1)),
            (3, 12, datetime(2025, 1, 3), datetime(2025, 1, 2, 10)),
        ],
    )
    all_at_once = stored.merge_run_days(spark, raw, ex, os.path.join(scratch_dir, "all"))
    path = os.path.join(scratch_dir, "daily")
    for day in [date(2025, 1, 2), date(2025, 1, 1), date(2025, 1, 2)]:
        daily = stored.merge_run_days(spark, raw, ex, path, [day])
    cols = daily.columns
    assert rows_of(daily, *cols) == rows_of(all_at_once, *cols)
    assert {r["run_day"] for r in daily.collect()} == {date(2025, 1, 1), date(2025, 1, 2)}


def test_rerun_replaces_an_export_whole(spark, scratch_dir):
    path = os.path.join(scratch_dir, "summary")
    two = plates.frame(spark, plates.channel_rows(plates.GOLDEN, 1) + plates.channel_rows(plates.GOLDEN, 2))
    stored.replace_exports(spark, Analysis(two, CORRECTED).summary_corrected, path, "t")
    fewer = plates.frame(spark, plates.channel_rows(plates.GOLDEN[:5], 2))
    out = stored.replace_exports(spark, Analysis(fewer, CORRECTED).summary_corrected, path, "t")
    assert out.where("export_id = 1").count() == 5
    assert rows_of(out.where("export_id = 2"), "sample") == [("S1",)]


def test_a_block_emptied_by_a_merge_loses_its_old_rows(spark, scratch_dir):
    path = os.path.join(scratch_dir, "summary")
    stored.replace_exports(spark, Analysis(plates.golden(spark), CORRECTED).summary_corrected, path, "t", block=1)
    covered = spark.createDataFrame([(1,)], "export_id long")
    nothing = Analysis(plates.golden(spark), CORRECTED).summary_corrected.where("false")
    out = stored.replace_exports(spark, nothing, path, "t", covered, block=1)
    assert out.count() == 0
    assert spark.read.parquet(path).where("export_id IS NOT NULL").count() == 0


def _files(path, bucket):
    return sorted(os.listdir(os.path.join(path, f"bucket={bucket}")))


def test_a_merge_leaves_the_files_of_other_blocks_alone(spark, scratch_dir):
    path = os.path.join(scratch_dir, "landed")
    rows = [r for e in (1, 2, 3, 4) for r in plates.channel_rows(plates.GOLDEN[:3], e)]
    stored.merge_landed(spark, plates.frame(spark, rows), path, block=1)
    before = {b: _files(path, b) for b in (1, 2, 3, 4)}
    again = plates.channel_rows(plates.GOLDEN[:4], 1) + plates.channel_rows(plates.GOLDEN[:4], 4)
    out = stored.merge_landed(spark, plates.frame(spark, again), path, block=1)
    assert {b for b in before if _files(path, b) != before[b]} == {1, 4}
    assert {r["export_id"]: r["count"] for r in out.groupBy("export_id").count().collect()} == {1: 8, 2: 6, 3: 6, 4: 8}


def test_current_rows_rewrite_only_plates_with_news(spark, scratch_dir):
    path = os.path.join(scratch_dir, "current")
    t, later = datetime(2025, 1, 1), datetime(2025, 2, 1)
    facts = [(1, 10, t, t), (2, 11, t, t), (3, 12, t, t)]
    rows = [r for e, p in ((1, 10), (2, 11), (3, 12)) for r in plates.channel_rows(plates.GOLDEN[:3], e, p)]
    stored.merge_current_rows(spark, plates.frame(spark, rows), _exports(spark, facts), path, block=1)
    before = {b: _files(path, b) for b in (10, 11, 12)}
    # Plate 10 gets a new export with rows, plate 12 one whose rows have not landed.
    facts += [(4, 10, later, t), (5, 12, later, t)]
    batch = plates.frame(spark, plates.channel_rows(plates.GOLDEN[:2], 4, 10))
    out = stored.merge_current_rows(spark, batch, _exports(spark, facts), path, block=1)
    assert {b for b in before if _files(path, b) != before[b]} == {10, 12}
    assert {r["export_id"] for r in out.collect()} == {4, 2}


def test_a_run_day_replaces_its_exports_wherever_they_are_stored(spark, scratch_dir):
    path = os.path.join(scratch_dir, "daily")
    first, second = datetime(2025, 1, 1, 8), datetime(2025, 1, 2, 8)
    raw = plates.frame(spark, plates.channel_rows(plates.GOLDEN, 1, 10) + plates.channel_rows(plates.GOLDEN, 2, 11))
    stored.merge_run_days(spark, raw, _exports(spark, [(1, 10, first, first), (2, 11, first, first)]), path)
    moved = _exports(spark, [(1, 10, first, first), (2, 11, first, second)])
    out = stored.merge_run_days(spark, raw, moved, path, [date(2025, 1, 2)])
    assert {(r["export_id"], r["run_day"]) for r in out.collect()} == {(1, date(2025, 1, 1)), (2, date(2025, 1, 2))}
    assert out.count() == out.select("export_id", "sample").distinct().count()
    # The day's only export has no rows any more.
    out = stored.merge_run_days(spark, raw.where("export_id = 1"), moved, path, [date(2025, 1, 2)])
    assert {r["export_id"] for r in out.collect()} == {1}


def test_corrected_analysis_stores_all_tables_and_a_rerun_replaces_them(spark, scratch_dir):
    # Made-up sheet: export 2 repeats one channel row under another row number, so that well is quarantined.
    doubled = plates.channel_rows(plates.GOLDEN, 2)
    doubled.append((*doubled[0][:2], 999, *doubled[0][3:]))
    raw = plates.frame(spark, plates.channel_rows(plates.GOLDEN, 1) + doubled)
    stored.run_corrected_analysis(spark, raw, scratch_dir)
    counts = {n: spark.read.parquet(f"{scratch_dir}/{n}").count() for n in ("wells", "outliers", "rejected", "summary")}
    a = Analysis(raw, CORRECTED)
    again = stored.run_corrected_analysis(spark, raw, scratch_dir)
    assert rows_of(again, "export_id", "sample") == rows_of(a.summary_corrected, "export_id", "sample")
    assert counts == {n: spark.read.parquet(f"{scratch_dir}/{n}").count() for n in counts}
    assert rows_of(spark.read.parquet(f"{scratch_dir}/rejected"), "export_id", "well") == rows_of(a.rejected, "export_id", "well")
    # Without the repeat, the quarantined well is gone after the next run.
    stored.run_corrected_analysis(spark, plates.frame(spark, plates.channel_rows(plates.GOLDEN, 2)), scratch_dir)
    left = spark.read.parquet(f"{scratch_dir}/rejected").where("export_id = 2")
    assert ("A01",) not in rows_of(left, "well") and left.count() == a.rejected.where("export_id = 2").count() - 1


def test_run_days_from_the_landed_store_match_the_raw_table(spark, scratch_dir):
    raw = plates.frame(spark, plates.channel_rows(plates.GOLDEN, 1, 10) + plates.channel_rows(plates.GOLDEN[:9], 2, 11))
    ex = _exports(
        spark,
        [(1, 10, datetime(2025, 1, 2), datetime(2025, 1, 1, 8)), (2, 11, datetime(2025, 1, 3), datetime(2025, 1, 2, 8))],
    )
    landed = os.path.join(scratch_dir, "landed")
    stored.merge_landed(spark, raw, landed)
    days = [date(2025, 1, 2)]
    a = stored.merge_run_days(spark, raw, ex, os.path.join(scratch_dir, "a"), days)
    b = stored.merge_run_days_from_landed(spark, landed, ex, os.path.join(scratch_dir, "b"), days)
    cols = a.columns
    assert rows_of(a, *cols) == rows_of(b, *cols) and {r["export_id"] for r in a.collect()} == {2}
