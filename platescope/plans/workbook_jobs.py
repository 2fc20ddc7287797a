"""Jobs over delivered workbook files: ingest, read errors, duplicates, analysis.

Parsing is the one step that runs Python on the executors; its output is
written once to a staging table, so the stored rows and the recorded errors
come from a single parse and later steps never re-read the file bytes.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platescope.config import BASIC, CORRECTED, AnalysisParams
from platescope.operators import report
from platescope.plans.chain import SUMMARY_CORRECTED_COLUMNS, Analysis
from platescope.plans.reports import build_reports, staged_analysis
from platescope.sources import store, tables
from platescope.sources import workbooks as wb


def ingest_files(
    spark: SparkSession, files: DataFrame, rows_path: str, errors_path: str, sheet: str = "Sheet"
) -> tuple[DataFrame, DataFrame]:
    """Parse ``files(file_id, path, content)`` once; store rows and errors; return both tables."""
    with store.staging(spark) as made:
        parsed = store.materialize(spark, wb.parse_workbooks(files, sheet), "workbook_parse", made)
        wb.workbook_rows(parsed).write.mode("overwrite").parquet(rows_path)
        wb.workbook_errors(parsed, files).write.mode("overwrite").parquet(errors_path)
    return spark.read.schema(wb.ROW_SCHEMA).parquet(rows_path), spark.read.schema(wb.ERROR_SCHEMA).parquet(errors_path)


def ingest_workbooks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered workbooks read into typed channel rows, stored as a table."""
    files = tables.plate_workbooks(spark, tables_dir)
    rows_path = store.store_path(spark, "ingest_workbooks", tables_dir, "rows")
    errors_path = store.store_path(spark, "ingest_workbooks", tables_dir, "errors")
    rows, _ = ingest_files(spark, files, rows_path, errors_path)
    return rows


def workbook_read_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Workbook files that cannot be used, with the reason: unreadable, no_sheet, missing_column."""
    files = tables.plate_workbooks(spark, tables_dir)
    return wb.workbook_errors(wb.parse_workbooks(files), files)


def workbook_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files delivered more than once with identical bytes.

    Files are grouped by a SHA-256 digest of their bytes and size, so only
    the 32-byte digest is shuffled, never the content; the per-digest
    aggregate is partially computed before the shuffle, so a file delivered
    very many times does not land in one task.
    """
    f = tables.plate_workbooks(spark, tables_dir).select(
        "file_id", F.sha2("content", 256).alias("digest"), F.length("content").alias("n_bytes")
    )
    groups = f.groupBy("digest", "n_bytes").agg(
        F.min("file_id").alias("first_file_id"), F.count(F.lit(1)).alias("n_copies")
    )
    return (
        f.join(groups.where(F.col("n_copies") > 1), ["digest", "n_bytes"])
        .select("file_id", "first_file_id", "n_copies")
    )


def workbook_summary(rows: DataFrame, params: AnalysisParams = CORRECTED) -> DataFrame:
    """Corrected summary of workbook rows, each file one plate."""
    raw = rows.withColumnRenamed("file_id", "export_id")
    s = Analysis(raw, params).summary_corrected
    cols = ["file_id" if c == "export_id" else c for c in SUMMARY_CORRECTED_COLUMNS]
    return s.withColumnRenamed("export_id", "file_id").select(*cols)


def workbook_corrected_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corrected summary for plates that arrive only as workbook files."""
    return workbook_summary(ingest_workbooks(spark, tables_dir))


def write_workbook_reports(
    spark: SparkSession,
    files: DataFrame,
    out_dir: str,
    profile: str = "corrected",
    run_ts: datetime | None = None,
    params: AnalysisParams | None = None,
) -> None:
    """Analyse ``files(file_id, path, content)`` and write a report per usable file.

    Reports go to ``out_dir/reports/export_id=<file_id>/`` and replace those of
    an earlier run; ``out_dir/summary`` holds the summaries of all files,
    ``out_dir/files`` maps file ids to paths and ``out_dir/errors`` lists
    unusable files with the reason. The basic profile never reads the dye
    column, so its files may lack it. ``run_ts`` defaults to now.
    """
    basic = profile == "basic"
    params = params or (BASIC if basic else CORRECTED)
    when = run_ts or datetime.now(timezone.utc)
    with store.staging(spark) as made:
        parsed = wb.parse_workbooks(files, params.sheet, optional=("dye",) if basic else ())
        parsed = store.materialize(spark, parsed, "workbook_reports", made)
        rows = wb.workbook_rows(parsed).withColumnRenamed("file_id", "export_id")
        a = staged_analysis(spark, rows, params, made)
        report.write_reports(build_reports(spark, rows, profile, when, analysis=a), f"{out_dir}/reports")
        summary = a.summary_basic if basic else a.summary_corrected
        summary.withColumnRenamed("export_id", "file_id").write.mode("overwrite").parquet(f"{out_dir}/summary")
        files.select("file_id", "path").write.mode("overwrite").csv(f"{out_dir}/files", header=True)
        wb.workbook_errors(parsed, files).write.mode("overwrite").csv(f"{out_dir}/errors", header=True)


def workbook_basic_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The basic job over delivered workbooks, older five-column ones included: stored reports, returned summaries."""
    out = store.store_path(spark, "workbook_basic_reports", tables_dir, "output")
    write_workbook_reports(spark, tables.plate_workbooks(spark, tables_dir), out, "basic")
    return spark.read.parquet(f"{out}/summary")


def reports_from_workbooks(
    spark: SparkSession,
    folder: str,
    out_dir: str,
    profile: str = "corrected",
    run_ts: datetime | None = None,
    params: AnalysisParams | None = None,
) -> DataFrame:
    """Read a folder of delivered .xlsx exports, write one report per file and return the written lines."""
    write_workbook_reports(spark, wb.files_from_folder(spark, folder), out_dir, profile, run_ts, params)
    return report.read_reports(spark, f"{out_dir}/reports")


# ---------------------------------------------------------------- reference SQL

WORKBOOK_DUPLICATES_SQL = """SELECT file_id, min(file_id) OVER d AS first_file_id, count(*) OVER d AS n_copies
FROM plate_workbooks
WINDOW d AS (PARTITION BY content)
QUALIFY count(*) OVER d > 1"""
