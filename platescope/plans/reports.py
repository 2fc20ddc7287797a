"""Report sections, footers and written reports for both profiles.

The corrected profile reads the channel from the dye column and prints
background-corrected summaries with %IS; the basic profile reads it from the
target column and prints rounded, uncorrected tables.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platescope.config import BASIC, CORRECTED, AnalysisParams
from platescope.operators import correction, report, sections
from platescope.plans.analysis import BASIC_CHAIN_SQL, CORRECTED_CHAIN_SQL
from platescope.plans.chain import Analysis
from platescope.sources import store, tables


def outliers_corrected(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corrected report's outlier section: flagged wells, uncorrected and unrounded."""
    a = Analysis(tables.well_channels(spark, tables_dir), CORRECTED)
    return sections.outlier_section(a.flagged, "corrected", CORRECTED)


def outliers_basic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The basic report's outlier section, rounded for display."""
    a = Analysis(tables.well_channels(spark, tables_dir), BASIC)
    return sections.outlier_section(a.flagged, "basic", BASIC)


def wells_corrected(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corrected report's well section with both quality marks."""
    a = Analysis(tables.well_channels(spark, tables_dir), CORRECTED)
    return sections.well_section(a.flagged, "corrected", CORRECTED)


def wells_basic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The basic report's well section, rounded for display."""
    a = Analysis(tables.well_channels(spark, tables_dir), BASIC)
    return sections.well_section(a.flagged, "basic", BASIC)


def data_complete_ts(raw: DataFrame) -> datetime:
    """Latest landing time of the input: the default report time, so reruns over the
    same data print the same footer. One scalar reaches the driver."""
    return raw.agg(F.max("ingest_ts")).first()[0]


def footer_metadata(
    spark: SparkSession,
    raw: DataFrame,
    samples: DataFrame | None,
    run_ts: datetime | None,
    zone: str,
    params: AnalysisParams = CORRECTED,
) -> DataFrame:
    """Footer facts of every export; ``samples`` are the pooled samples that the background comes from, if printed."""
    ts = run_ts if run_ts is not None else data_complete_ts(raw)
    exports = raw.select("export_id").distinct()
    controls = None if samples is None else correction.control_levels(samples, params)
    return report.run_metadata(exports, controls, ts, zone, spark.conf.get("spark.sql.session.timeZone"), params)


def run_metadata(spark: SparkSession, tables_dir: str, run_ts: datetime | None = None, zone: str = "UTC") -> DataFrame:
    """Footer facts per export and profile: version, run time, factor, printed background."""
    raw = tables.well_channels(spark, tables_dir)
    return footer_metadata(spark, raw, Analysis(raw, CORRECTED).samples, run_ts, zone)


def build_reports(
    spark: SparkSession,
    raw: DataFrame,
    profile: str,
    run_ts: datetime | None = None,
    zone: str = "UTC",
    params: AnalysisParams | None = None,
    analysis: Analysis | None = None,
) -> DataFrame:
    """Report lines of every export for one profile, with its default parameters unless others are given.

    ``analysis`` is an analysis of ``raw`` whose tables are to be used.
    """
    corrected = profile == "corrected"
    params = params or (analysis.params if analysis else CORRECTED if corrected else BASIC)
    a = analysis or Analysis(raw, params)
    meta = footer_metadata(spark, raw, a.samples if corrected else None, run_ts, zone, params)
    return report.report_lines(
        a.corrected if corrected else a.summary_basic,
        sections.outlier_section(a.flagged, profile, params),
        sections.well_section(a.flagged, profile, params),
        meta.where(F.col("profile") == profile),
        profile,
        params,
    )


def staged_analysis(spark: SparkSession, raw: DataFrame, params: AnalysisParams, made: list[str]) -> Analysis:
    """An analysis whose flagged wells, which every section of a report reads, are worked out once and stored."""
    a = Analysis(raw, params)
    a.flagged = store.materialize(spark, a.flagged, "reports", made)
    return a


def _write_and_read(spark: SparkSession, tables_dir: str, profile: str, out_dir: str | None) -> DataFrame:
    raw = tables.well_channels(spark, tables_dir)
    path = out_dir or store.store_path(spark, f"{profile}_reports", tables_dir, "reports")
    with store.staging(spark) as made:
        a = staged_analysis(spark, raw, CORRECTED if profile == "corrected" else BASIC, made)
        report.write_reports(build_reports(spark, raw, profile, analysis=a), path)
    return report.read_reports(spark, path)


def corrected_reports(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write one corrected report per export (overwritten on rerun); returns the written lines."""
    return _write_and_read(spark, tables_dir, "corrected", out_dir)


def basic_reports(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write one basic report per export (overwritten on rerun); returns the written lines."""
    return _write_and_read(spark, tables_dir, "basic", out_dir)


# ---------------------------------------------------------------- reference SQL

_REPORT_POS = "row_number() OVER (PARTITION BY export_id ORDER BY row_no, well) AS report_pos"
_BASIC_CELLS = (
    "CAST(round_even(target_conc, 0) AS BIGINT) AS bcr_abl1, CAST(round_even(ref_conc, 0) AS BIGINT) AS abl1, "
    "round_even(ratio * 10000.0, 0) / 10000.0 AS ratio, round_even(pct_ratio * 10000.0, 0) / 10000.0 AS pct_ratio, "
    "droplets, outlier_well"
)
_CORRECTED_CELLS = "target_conc AS bcr_abl1, ref_conc AS abl1, pct_ratio, pct_is, droplets, outlier_well"
_LOW = "CASE WHEN droplets < 12000 THEN CAST(droplets AS VARCHAR) ELSE '.' END AS droplets_low"

OUTLIERS_CORRECTED_SQL = (
    CORRECTED_CHAIN_SQL
    + f"SELECT export_id, {_REPORT_POS}, well, sample, {_CORRECTED_CELLS} FROM flagged WHERE NOT kept"
)
OUTLIERS_BASIC_SQL = (
    BASIC_CHAIN_SQL + f"SELECT export_id, {_REPORT_POS}, well, sample, {_BASIC_CELLS} FROM flagged WHERE NOT kept"
)
WELLS_CORRECTED_SQL = (
    CORRECTED_CHAIN_SQL + f"SELECT export_id, {_REPORT_POS}, well, sample, {_CORRECTED_CELLS}, {_LOW} FROM flagged"
)
WELLS_BASIC_SQL = BASIC_CHAIN_SQL + f"SELECT export_id, {_REPORT_POS}, well, sample, {_BASIC_CELLS}, {_LOW} FROM flagged"
RUN_METADATA_SQL = (
    CORRECTED_CHAIN_SQL
    + """, exports AS (SELECT DISTINCT export_id FROM well_channels),
ts AS (SELECT strftime(max(ingest_ts) AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') AS time_text FROM well_channels)
SELECT e.export_id, p.profile,
       CASE WHEN p.profile = 'corrected' THEN 'ddPCR pipeline version V.04.2018.02'
            ELSE 'version: ddpcr v.3.1' END AS version_text,
       ts.time_text,
       CASE WHEN p.profile = 'corrected' THEN '%IS correction Parameter:0.89 ' END AS factor_text,
       CASE WHEN p.profile = 'corrected' THEN c.background END AS background
FROM exports e CROSS JOIN (VALUES ('basic'), ('corrected')) p(profile) CROSS JOIN ts
LEFT JOIN ctl c ON c.export_id = e.export_id"""
)
