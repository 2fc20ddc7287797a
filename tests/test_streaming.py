"""Streams: late rows revise their export; restarts neither lose nor double-count."""

from __future__ import annotations

import glob
import os

from platescope.config import CORRECTED
from platescope.plans.chain import Analysis
from platescope.streaming import monitor, summaries
from platescope.streaming.sources import parquet_stream, run_until_caught_up, table_stream
from tests import plates


def rows(df):
    return sorted(map(tuple, df.collect()))


def test_summary_stream_revises_and_restarts(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    out = os.path.join(scratch_dir, "out")
    golden = plates.channel_rows(plates.GOLDEN, 1) + plates.channel_rows(plates.GOLDEN, 2)
    first, late = golden[:40], golden[40:]
    repeats = [r[:9] + (plates.later(r[9], 2),) for r in golden[:10]]
    plates.frame(spark, first).write.parquet(os.path.join(landing, "part1"))
    like = os.path.join(landing, "part1")

    def run():
        src = parquet_stream(spark, landing, "*.parquet", max_files=1, like=like)
        src = spark.readStream.schema(src.schema).option("recursiveFileLookup", "true").option("maxFilesPerTrigger", 1).parquet(landing)
        run_until_caught_up(src, summaries.summary_batch_handler(spark, out), os.path.join(out, "checkpoint"), "t_summary")
        return summaries.stored_summary(spark, out)

    partial = run()
    assert partial.count() > 0
    plates.frame(spark, late).write.parquet(os.path.join(landing, "part2"))
    plates.frame(spark, repeats).write.parquet(os.path.join(landing, "part3"))
    final = run()
    again = run()
    want = Analysis(plates.frame(spark, golden), CORRECTED).summary_corrected
    assert rows(final) == rows(want) == rows(again)


def test_monitor_counts_each_landing_once(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    out = os.path.join(scratch_dir, "out")
    golden = plates.channel_rows(plates.GOLDEN, 1)
    repeats = [r[:9] + (plates.later(r[9], 3),) for r in golden[:4]]
    plates.frame(spark, golden).write.parquet(os.path.join(landing, "a"))
    known = spark.createDataFrame([(1, 4101)], "export_id long, instrument_id long")

    def run(exports=known):
        schema = plates.SCHEMA
        src = spark.readStream.schema(schema).option("recursiveFileLookup", "true").option("maxFilesPerTrigger", 1).parquet(landing)
        run_until_caught_up(src, monitor.monitor_handler(spark, out), os.path.join(out, "ck"), "t_monitor")
        found = monitor.monitor_view(spark, out, exports).collect()
        return {(r["instrument_id"], r["landing_hour"].hour, r["n_rows"], r["n_exports"]) for r in found}

    # The export's facts arrive after its rows.
    assert run(known.where("false")) == {(None, 9, 34, 1)}
    assert run() == {(4101, 9, 34, 1)}
    plates.frame(spark, repeats).write.parquet(os.path.join(landing, "b"))
    assert run() == {(4101, 9, 34, 1), (4101, 12, 4, 1)}
    assert run() == {(4101, 9, 34, 1), (4101, 12, 4, 1)}
    assert len(glob.glob(os.path.join(out, "partials", "bucket=*"))) == 1


def test_monitor_leaves_full_blocks_alone(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(monitor, "BLOCK_ROWS", 2, raising=False)
    handle = monitor.monitor_handler(spark, scratch_dir)
    exports = spark.createDataFrame([(i, 4101) for i in range(5)], "export_id long, instrument_id long")

    def land(batch_id):
        handle(plates.frame(spark, plates.channel_rows(plates.GOLDEN, batch_id)), batch_id)
        return set(glob.glob(os.path.join(scratch_dir, "partials", "bucket=*", "*.parquet")))

    def counts():
        return [(r["n_rows"], r["n_exports"]) for r in monitor.monitor_view(spark, scratch_dir, exports).collect()]

    land(0)
    full = land(1)
    later = [land(2), land(3), land(4)]
    assert all(full < files for files in later)
    assert counts() == [(5 * 34, 5)]
    # A replay of the last batch, then of the whole stream, replaces what is stored.
    land(4)
    assert counts() == [(5 * 34, 5)]
    for batch_id in range(5):
        land(batch_id)
    assert counts() == [(5 * 34, 5)]


def test_a_backlog_of_small_files_is_taken_together(spark, scratch_dir):
    raw = plates.frame(spark, plates.channel_rows(plates.GOLDEN, 1))
    raw.repartition(3).write.parquet(os.path.join(scratch_dir, "well_channels.parquet"))

    def batches(name, **limit):
        sizes = []
        src = table_stream(spark, scratch_dir, "well_channels", **limit)
        run_until_caught_up(src, lambda batch, _: sizes.append(batch.count()), os.path.join(scratch_dir, name), name)
        return sizes

    assert batches("together") == [raw.count()]
    one_by_one = batches("apart", batch_bytes=1)
    assert len(one_by_one) == 3 and sum(one_by_one) == raw.count()
