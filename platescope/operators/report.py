"""Report footers and report lines, one report per export.

A report is a table of lines keyed by ``(export_id, block, line_no)``: the
summary, outlier and well sections and a footer, each section a title row, a
header row and its data, followed by two rows holding one space. Writing
clusters the lines by export, sorts them inside each task and writes one text
file per export directory; a rerun replaces only the exports it covers.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platescope.config import CORRECTED, VERSION_TEXT, AnalysisParams
from platescope.sources import report_files

# Section titles, header rows and footer texts of the two report profiles,
# exactly as printed.
SUMMARY_TITLE = "Summary Results:"
OUTLIER_TITLE = "Detected Outlier Values + or -2 std:"
WELLS_TITLE = "Individual wells data:"
DATE_LABEL = "Date and Time:"
FACTOR_TEXT = "%IS correction Parameter:{} "
BACKGROUND_LABEL = "Negative control BCR-ABL1 background value:"
SPACER = " "
HEADERS = {
    "basic": {
        "summary": "SAMPLE_NO,SAMPLE_ID,BCR_ABL1_COPIES,ABL1_COPIES,RATIO,%_RATIO,DROPLETS_SUM",
        "outliers": "WELL,SAMPLE_ID,BCR_ABL1,ABL1,RATIO,%_RATIO,DROPLETS,OUTLIER_WELL",
        "wells": "WELL,SAMPLE_ID,BCR_ABL1,ABL1,RATIO,%_RATIO,DROPLETS,OUTLIER_WELL,DROPLETS<12000",
    },
    "corrected": {
        "summary": ",SAMPLE,BCR-ABL1,corr.BCR-ABL1,ABL1,corr.%RATIO,corr.%IS,DROPLETS",
        "outliers": "WELL,SAMPLE,BCR-ABL1,ABL1,%RATIO,%IS,DROPLETS,OUTLIERWELL",
        "wells": "WELL,SAMPLE,BCR-ABL1,ABL1,%RATIO,%IS,DROPLETS,OUTLIERWELL,DROPLETS<12000",
    },
}

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def format_time(ts: Column, zone: str, session_zone: str) -> Column:
    """Wall-clock text of an instant in ``zone``, with no offset."""
    local = F.convert_timezone(F.lit(session_zone), F.lit(zone), ts.cast("timestamp_ntz"))
    return F.date_format(local, TIME_FORMAT)


def run_metadata(
    exports: DataFrame,
    controls: DataFrame | None,
    run_ts: datetime | Column,
    zone: str,
    session_zone: str,
    params: AnalysisParams = CORRECTED,
) -> DataFrame:
    """Footer facts per export and profile: version, time, factor and printed background.

    ``exports`` has one row per export_id; ``controls`` is control_levels, or
    None where no background is printed.
    """
    ts = run_ts if isinstance(run_ts, Column) else F.lit(run_ts).cast("timestamp")
    time_text = format_time(ts, zone, session_zone)
    profiles = F.explode(F.array(F.lit("basic"), F.lit("corrected"))).alias("profile")
    base = exports.select("export_id")
    if controls is None:
        base = base.withColumn("background", F.lit(None).cast("double"))
    else:
        base = base.join(controls.select("export_id", "background"), "export_id", "left")
    rows = base.select("export_id", "background", profiles)
    corrected = F.col("profile") == F.lit("corrected")
    return rows.select(
        "export_id",
        "profile",
        F.when(corrected, F.lit(VERSION_TEXT["corrected"])).otherwise(F.lit(VERSION_TEXT["basic"])).alias("version_text"),
        time_text.alias("time_text"),
        F.when(corrected, F.lit(FACTOR_TEXT.format(params.is_factor))).alias("factor_text"),
        F.when(corrected, F.col("background")).alias("background"),
    )


def csv_cell(c: Column) -> Column:
    """A CSV cell with minimal quoting; null prints as empty."""
    text = F.coalesce(c.cast("string"), F.lit(""))
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(text.rlike('[",\r\n]'), quoted).otherwise(text)


def csv_line(*cells: Column) -> Column:
    return F.concat_ws(",", *[csv_cell(c) for c in cells])


def _line(export_df: DataFrame, block: int, line_no: Column, line: Column) -> DataFrame:
    return export_df.select("export_id", F.lit(block).alias("block"), line_no.cast("long").alias("line_no"), line.alias("line"))


def _fixed(meta: DataFrame, block: int, lines: list[Column]) -> DataFrame:
    items = F.array(*[F.struct(F.lit(i).cast("long").alias("n"), ln.alias("t")) for i, ln in enumerate(lines)])
    return meta.select("export_id", F.lit(block).alias("block"), F.inline(items)).select(
        "export_id", "block", F.col("n").alias("line_no"), F.col("t").alias("line")
    )


def _ratio_cell(value: str, undefined: str | None = None, nd: bool = False) -> Column:
    v = F.col(value).cast("string")
    if undefined is not None:
        v = F.coalesce(v, F.col(undefined))
    if nd:
        v = F.when(F.col("status") == "nd", F.lit("ND")).otherwise(v)
    return v


def report_lines(
    summary: DataFrame,
    outliers: DataFrame,
    wells: DataFrame,
    meta: DataFrame,
    profile: str,
    params: AnalysisParams = CORRECTED,
) -> DataFrame:
    """All lines of each export's report, keyed by (export_id, block, line_no).

    ``meta`` is run_metadata for this profile; it fixes the set of exports.
    """
    h = HEADERS[profile]
    if profile == "corrected":
        bg = F.coalesce(F.col("background").cast("string"), F.lit(""))
        factor = F.lit(str(params.is_factor))
        title = F.concat_ws(",", F.lit(SUMMARY_TITLE), F.lit(""), F.lit(""), bg, F.lit(""), F.lit(""), factor)
        summary_rows = _line(
            summary,
            1,
            F.col("sample_pos"),
            csv_line(
                F.lit(""),
                F.col("sample"),
                F.col("target_sum"),
                F.col("corr_target"),
                F.col("ref_sum"),
                _ratio_cell("corr_pct_ratio", nd=True),
                _ratio_cell("corr_pct_is", nd=True),
                F.col("droplets_sum"),
            ),
        )
        well_cells = ["bcr_abl1", "abl1", "pct_ratio", "pct_is", "droplets", "outlier_well"]
        footer = [
            F.lit(SPACER),
            F.lit(SPACER),
            F.col("version_text"),
            F.concat_ws(",", F.lit(DATE_LABEL), F.col("time_text")),
            F.col("factor_text"),
            F.concat(F.lit(BACKGROUND_LABEL), bg),
        ]
    else:
        title = F.lit(SUMMARY_TITLE)
        summary_rows = _line(
            summary,
            1,
            F.col("sample_no"),
            csv_line(
                F.col("sample_no"),
                F.col("sample"),
                F.col("bcr_abl1_copies"),
                F.col("abl1_copies"),
                _ratio_cell("ratio", "undefined"),
                _ratio_cell("pct_ratio", "undefined"),
                F.col("droplets_sum"),
            ),
        )
        well_cells = ["bcr_abl1", "abl1", "ratio", "pct_ratio", "droplets", "outlier_well"]
        footer = [
            F.lit(SPACER),
            F.lit(SPACER),
            F.lit(DATE_LABEL),
            F.concat_ws(",", F.col("version_text"), F.col("time_text")),
        ]
    head = _fixed(meta, 0, [title, F.lit(h["summary"])])
    mid1 = _fixed(meta, 2, [F.lit(SPACER), F.lit(SPACER), F.lit(OUTLIER_TITLE), F.lit(h["outliers"])])
    out_rows = _line(
        outliers, 3, F.col("report_pos"), csv_line(F.col("well"), F.col("sample"), *[F.col(c) for c in well_cells])
    )
    mid2 = _fixed(meta, 4, [F.lit(SPACER), F.lit(SPACER), F.lit(WELLS_TITLE), F.lit(h["wells"])])
    well_rows = _line(
        wells,
        5,
        F.col("report_pos"),
        csv_line(F.col("well"), F.col("sample"), *[F.col(c) for c in well_cells], F.col("droplets_low")),
    )
    tail = _fixed(meta, 6, footer)
    parts = [head, summary_rows, mid1, out_rows, mid2, well_rows, tail]
    lines = parts[0]
    for p in parts[1:]:
        lines = lines.unionByName(p)
    return lines


# Reports lie in folders of this many exports with consecutive ids; there are at most as many such folders.
BLOCK = 4096


def report_block(export_id: Column) -> Column:
    return F.pmod(F.floor(export_id / F.lit(BLOCK)), F.lit(BLOCK)).cast("int")


def write_reports(lines: DataFrame, path: str) -> None:
    """One text file per export under ``path/export_block=<block>/export_id=<id>/``; rerun exports are replaced.

    All lines of an export go to one task, sorted there, so each export
    directory holds exactly one file with its lines in report order. They are
    dealt by block and export: the sections are already spread by export, each
    in tasks of its own, and a shuffle by export alone would be left out.
    """
    ordered = (
        lines.withColumn("export_block", report_block(F.col("export_id")))
        .repartition("export_block", "export_id")
        .sortWithinPartitions("export_block", "export_id", "block", "line_no")
    )
    report_files.write_files(ordered.select("export_block", "export_id", "line"), path)


def read_reports(spark, path: str, exports: DataFrame | None = None) -> DataFrame:
    """Written reports read back as (export_id, line_no, line), line_no 1-based in file order.

    With ``exports``, only the reports of those export_ids are read, and no
    folder is listed. A run without any report gives no lines.
    """
    if exports is None:
        return report_files.read_files(report_files.stored_reports(spark, path), path)
    ids = exports.select(F.col("export_id").cast("long").alias("export_id")).distinct()
    return report_files.read_files(ids.select(report_block(F.col("export_id")).alias("block"), "export_id"), path)
