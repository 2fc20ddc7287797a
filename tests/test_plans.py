"""Physical plans: one exchange on export_id for the chain, pruned scans, no Python in the hot path."""

from __future__ import annotations

import os
import re

from platescope.plans import analysis, audits


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_summary_plan_shuffles_on_export_once(spark, tables_root):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = physical(analysis.summary_corrected(spark, os.path.join(tables_root, "sf0.001")))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    exchanges = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", plan)
    assert len(exchanges) == 2
    assert exchanges[0].startswith("export_id")
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "MapInArrow" not in plan


def test_scan_is_pruned_and_filtered(spark, tables_root):
    plan = physical(analysis.summary_corrected(spark, os.path.join(tables_root, "sf0.001")))
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line)
    pushed = scan.split("PushedFilters: [")[1].split("]")[0]
    assert "In(dye, [FAM,HEX" in pushed
    for unused in ("positives", "threshold", "copies_per_20ul", "experiment", "target"):
        assert unused not in scan.split("ReadSchema:")[1]


def test_branches_share_one_chain(spark, tables_root):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = physical(audits.pairing_disagreements(spark, os.path.join(tables_root, "sf0.001")))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    repartitions = re.findall(r"^\W*Exchange hashpartitioning\(export_id#\d+L, \d+\), REPARTITION_BY_COL", plan, re.M)
    assert len(repartitions) == 1 and "ReusedExchange" in plan


def test_audits_stay_on_the_jvm(spark, tables_root):
    for job in (audits.plate_qc_summary, audits.pairing_disagreements, audits.unreadable_concentrations):
        plan = physical(job(spark, os.path.join(tables_root, "sf0.001")))
        assert "EvalPython" not in plan and "MapInArrow" not in plan
