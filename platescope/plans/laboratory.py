"""Reports for laboratories with a conversion factor and control names of their own."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platescope.config import CORRECTED, AnalysisParams
from platescope.functions import matches_ignoring_case_and_space
from platescope.operators import pooling, report
from platescope.plans.analysis import CORRECTED_CHAIN_SQL, _strip_sql
from platescope.plans.reports import build_reports, staged_analysis
from platescope.sources import store, tables

CONTROL_NAME = "control_name"
LABORATORY_FACTOR = 0.75


def with_control_name(samples: DataFrame, control: str = CORRECTED.control) -> DataFrame:
    """``samples`` (of all wells) with the name their export gives its control.

    That is the exact name if a well has it, else the name that equals it but
    for case and outer white space and has the most wells (ties: the first in
    code-point order), else null.
    """
    name = F.col("sample")
    choice = F.struct((name != control).alias("other"), (-F.col("n_all")).alias("wells"), name.alias("name"))
    best = F.min(F.when(matches_ignoring_case_and_space(name, control), choice)).over(pooling.by_export())
    return samples.withColumn(CONTROL_NAME, best["name"])


def write_laboratory_reports(spark: SparkSession, raw: DataFrame, params: AnalysisParams, reports_path: str, summary_path: str) -> None:
    """Write a corrected report per export and the summary of all, by each export's own control."""
    with store.staging(spark) as made:
        a = staged_analysis(spark, raw, params.with_(control_col=CONTROL_NAME), made)
        a.samples = with_control_name(pooling.pool_wells(a.flagged), params.control).where(F.col("n_kept") > 0)
        report.write_reports(build_reports(spark, raw, "corrected", analysis=a), reports_path)
        a.corrected.select(
            "export_id",
            "sample",
            CONTROL_NAME,
            "background",
            "corr_target",
            "corr_pct_ratio",
            "corr_pct_is",
            "status",
            F.lit(report.FACTOR_TEXT.format(params.is_factor)).alias("factor_text"),
        ).write.mode("overwrite").parquet(summary_path)


def laboratory_reports(spark: SparkSession, tables_dir: str, is_factor: float = LABORATORY_FACTOR) -> DataFrame:
    """Corrected reports with the laboratory's conversion factor and each export's own control name; returns the summary."""
    reports_path, summary_path = (store.store_path(spark, "laboratory_reports", tables_dir, part) for part in ("reports", "summary"))
    write_laboratory_reports(spark, tables.well_channels(spark, tables_dir), CORRECTED.with_(is_factor=is_factor), reports_path, summary_path)
    return spark.read.parquet(summary_path)


# ---------------------------------------------------------------- reference SQL

LABORATORY_REPORTS_SQL = (
    CORRECTED_CHAIN_SQL
    + f""", names AS (
  SELECT export_id, sample, count(*) AS n FROM wells WHERE lower({_strip_sql('sample')}) = 'negative' GROUP BY export_id, sample
), own AS (
  SELECT export_id, sample AS control_name FROM names
  QUALIFY row_number() OVER (PARTITION BY export_id ORDER BY sample <> 'Negative', n DESC, sample) = 1
), lab AS (
  SELECT p.*, o.control_name, c.target_sum AS background,
         CASE WHEN c.sample IS NULL THEN NULL WHEN p.sample = o.control_name AND p.n_kept = p.n_all THEN 0.0
              ELSE p.target_sum - p.n_kept * c.target_mean_all END AS raw
  FROM pooled p LEFT JOIN own o ON o.export_id = p.export_id
  LEFT JOIN pooled c ON c.export_id = p.export_id AND c.sample = o.control_name
), graded AS (
  SELECT *, CASE WHEN raw IS NULL THEN 'no_control' WHEN raw > 0 AND ref_sum = 0 THEN 'nd' ELSE 'ok' END AS status,
         raw / nullif(ref_sum, 0) * 100.0 AS pct
  FROM lab
)
SELECT export_id, sample, control_name, background,
       CASE WHEN status = 'ok' AND NOT coalesce(raw > 0, false) THEN 0.0 ELSE raw END AS corr_target,
       CASE WHEN status = 'ok' THEN CASE WHEN pct > 0 THEN pct ELSE 0.0 END END AS corr_pct_ratio,
       CASE WHEN status = 'ok' THEN CASE WHEN pct > 0 THEN pct * CAST(0.75 AS DOUBLE) ELSE 0.0 END END AS corr_pct_is,
       status, '%IS correction Parameter:0.75 ' AS factor_text
FROM graded"""
)
