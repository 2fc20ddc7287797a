"""The complete result table: every registered export, from landed rows or from its workbook file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platescope.config import CORRECTED
from platescope.operators.sequence import with_latest_before
from platescope.plans.chain import Analysis
from platescope.plans.stored import SAMPLE_BLOCK, replace_exports
from platescope.sources import store, tables
from platescope.sources import workbooks as wb

# What a delivered file's path has before its name.
INCOMING = r"^exports/incoming/(dup/)?"
RESULT_COLUMNS = [
    "export_id",
    "plate_id",
    "run_ts",
    "source",
    "file_id",
    "sample_pos",
    "sample",
    "target_sum",
    "corr_target",
    "ref_sum",
    "corr_pct_ratio",
    "corr_pct_is",
    "droplets_sum",
    "status",
]


def files_of_exports(files: DataFrame, exports: DataFrame) -> DataFrame:
    """(file_id, modified_ts, export_id) of every file that belongs to an export.

    That is the export of the file's name that was exported last before the file
    was modified.
    """
    named = files.select("file_id", "modified_ts", F.regexp_replace("path", INCOMING, "").alias("file_name"))
    owned = with_latest_before(named, exports, "file_name", "modified_ts", "exported_ts", "export_id")
    return owned.where(F.col("export_id").isNotNull()).drop("file_name")


def update_plate_results(spark: SparkSession, raw: DataFrame, exports: DataFrame, files: DataFrame, out_dir: str) -> DataFrame:
    """Analyse every export and store its results in ``out_dir/results``; a rerun replaces them per export.

    Exports without landed rows are read from their latest readable workbook
    file. ``out_dir/missing`` lists those that have neither.
    """
    with store.staging(spark) as made:

        def stored(df: DataFrame) -> DataFrame:
            return store.materialize(spark, df, "plate_results", made)

        absent = stored(exports.join(raw.select("export_id").distinct(), "export_id", "left_anti"))
        sheets = absent.select("export_id", "sheet_name")
        owned = stored(files_of_exports(files, exports).join(sheets, "export_id"))
        wanted = files.select("file_id", "content").join(owned.select("file_id", "sheet_name"), "file_id")
        parsed = stored(wb.parse_workbooks(wanted, F.col("sheet_name")))
        readable = owned.join(parsed.where(F.col("error").isNotNull()).select("file_id"), "file_id", "left_anti")
        used = stored(readable.groupBy("export_id").agg(F.max(F.struct("modified_ts", "file_id")).alias("last")).select("export_id", "last.file_id"))
        delivered = Analysis(wb.workbook_rows(parsed).join(used, "file_id").drop("file_id"), CORRECTED).summary_corrected
        results = (
            Analysis(raw, CORRECTED)
            .summary_corrected.withColumn("source", F.lit("landed"))
            .unionByName(delivered.withColumn("source", F.lit("workbook")))
            .join(exports.select("export_id", "plate_id", "run_ts"), "export_id")
            .join(used, "export_id", "left")
            .select(*RESULT_COLUMNS)
        )
        kept = replace_exports(spark, results, f"{out_dir}/results", "plate_results", exports, SAMPLE_BLOCK)
        absent.join(used, "export_id", "left_anti").write.mode("overwrite").parquet(f"{out_dir}/missing")
    return kept.select(*RESULT_COLUMNS)


def all_plate_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Corrected summaries of every registered export, from its landed rows or, where none landed, from its workbook file."""
    return update_plate_results(
        spark,
        tables.well_channels(spark, tables_dir),
        tables.plate_exports(spark, tables_dir),
        tables.plate_workbooks(spark, tables_dir),
        store.store_path(spark, "all_plate_results", tables_dir, "tables"),
    )
