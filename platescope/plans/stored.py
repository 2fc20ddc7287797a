"""Jobs that keep stored tables: landed rows, current exports, analysis results.

Stored tables are Parquet folders under the shared checkpoint folder,
partitioned by blocks of consecutive export (or plate) ids. A run rewrites only the
buckets its input touches (see ``store.merge_buckets``), so reruns and
restarts are idempotent: the same input always leaves the same table.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from platescope.config import BASIC, CORRECTED
from platescope.functions import parse_plain_decimal, utc_day
from platescope.operators import sections
from platescope.plans.analysis import CORRECTED_CHAIN_SQL, SUMMARY_BASIC_SQL, latest_sql
from platescope.plans.chain import SUMMARY_BASIC_COLUMNS, SUMMARY_CORRECTED_COLUMNS, Analysis
from platescope.sources import store, tables
from platescope.sources.landing import land_channel_rows as landed_rows

# Consecutive export or plate ids stored per partition. An export has a few
# hundred channel rows (about 4 KB stored), a hundred wells and ten samples; the
# blocks are sized so that a full one fills files of 128 MB or more.
BLOCK = 1 << 16
WELL_BLOCK = 1 << 17
SAMPLE_BLOCK = 1 << 20
LANDED_COLUMNS = [
    "export_id",
    "plate_id",
    "row_no",
    "well",
    "sample",
    "target",
    "dye",
    "conc_raw",
    "conc_value",
    "droplets",
    "landed_ts",
]


def landed_rows_of(spark: SparkSession, path: str, exports: DataFrame, block: int = BLOCK) -> DataFrame:
    """Stored landed rows of the given exports, reading only their buckets."""
    ids = store.with_bucket(exports.select("export_id").distinct(), "export_id", block)
    near = store.in_buckets(spark.read.parquet(path), ids)
    return near.join(ids.select("export_id"), "export_id", "left_semi").select(*LANDED_COLUMNS)


def merge_landed(spark: SparkSession, batch: DataFrame, path: str, block: int = BLOCK) -> DataFrame:
    """Land a batch of raw channel rows into the stored table at ``path``.

    One row per (export_id, row_no): a repeat, identical or landed later,
    counts once and keeps its earliest landing time. Buckets follow
    export_id, so one export's rows are rewritten together.
    """
    new = store.with_bucket(landed_rows(batch), "export_id", block)

    def combine(old: DataFrame, fresh: DataFrame) -> DataFrame:
        return merge_landings(old.unionByName(fresh), [store.BUCKET])

    return store.merge_buckets(spark, new, path, combine, "land_channel_rows").select(*LANDED_COLUMNS)


def merge_landings(rows: DataFrame, extra_keys: list[str]) -> DataFrame:
    """Collapse landed rows of the same sheet row from several merges.

    Each column keeps its latest non-null value, as within one landing; the
    earliest and latest landing times are kept.
    """
    keys = ["export_id", "row_no", *extra_keys]
    keep = [c for c in rows.columns if c not in (*keys, "landed_ts", "last_landed_ts")]
    latest = [F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col("last_landed_ts"))).alias(c) for c in keep]
    merged = rows.groupBy(*keys).agg(
        *latest, F.min("landed_ts").alias("landed_ts"), F.max("last_landed_ts").alias("last_landed_ts")
    )
    return merged.withColumn("conc_value", parse_plain_decimal(F.col("conc_raw")))


def land_channel_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed channel rows, one per sheet row, landed into a stored table."""
    path = store.store_path(spark, "land_channel_rows", tables_dir, "landed")
    return merge_landed(spark, tables.well_channels(spark, tables_dir), path)


def merge_current_rows(
    spark: SparkSession, batch: DataFrame, exports: DataFrame, path: str, block: int = BLOCK
) -> DataFrame:
    """Merge channel rows of new exports into a table holding each plate's current export.

    ``exports`` are the export facts (export_id, plate_id, exported_ts) known
    to this merge. A plate's current export is its latest one (exported_ts,
    ties by the greater export_id) among those facts and the exports already
    stored; its rows replace the plate's stored rows as a whole. A plate whose
    current export has no rows keeps none. Merging in any order, or the same
    input twice, gives the same table. Only the buckets of plates in the batch,
    and of stored plates that ``exports`` supersedes, are rewritten.
    """
    facts = exports.select("export_id", "plate_id", "exported_ts")
    landed = landed_rows(batch).drop("plate_id").join(facts, "export_id")
    new = store.with_bucket(landed, "plate_id", block)
    latest = facts.groupBy("plate_id").agg(F.max(F.struct("exported_ts", "export_id")).alias("known"))
    plates = batch.select("export_id").distinct().join(facts, "export_id").select("plate_id")
    if store.path_exists(spark, path):
        kept = store.read_stored(spark, path, new.schema, "plate_id").select("plate_id", "exported_ts", "export_id")
        older = F.struct("exported_ts", "export_id") < F.col("known")
        plates = plates.union(kept.distinct().join(latest, "plate_id").where(older).select("plate_id"))
    touched = store.with_bucket(plates, "plate_id", block)

    def combine(old: DataFrame, fresh: DataFrame) -> DataFrame:
        rows = merge_landings(old.unionByName(fresh), [store.BUCKET])
        stored_max = F.max(F.struct("exported_ts", "export_id")).over(Window.partitionBy("plate_id"))
        rows = rows.join(latest, "plate_id", "left").withColumn(
            "cur", F.greatest(stored_max, F.coalesce(F.col("known"), stored_max))
        )
        return rows.where(F.col("export_id") == F.col("cur.export_id")).drop("known", "cur")

    merged = store.merge_buckets(spark, new, path, combine, "upsert_current_rows", touched, id_col="plate_id")
    return merged.select(*LANDED_COLUMNS)


def upsert_current_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored channel rows of each plate's current export only."""
    path = store.store_path(spark, "upsert_current_rows", tables_dir, "current")
    return merge_current_rows(
        spark, tables.well_channels(spark, tables_dir), tables.plate_exports(spark, tables_dir), path
    )


def replace_exports(
    spark: SparkSession,
    results: DataFrame,
    path: str,
    job: str,
    covered: DataFrame | None = None,
    block: int = BLOCK,
) -> DataFrame:
    """Store per-export results; a rerun replaces each covered export's rows whole.

    ``covered`` lists the export_ids this run recomputed (default: those in
    ``results``), so an export that now has no result rows loses its old ones.
    """
    new = store.with_bucket(results, "export_id", block)
    touched = None if covered is None else store.with_bucket(covered.select("export_id").distinct(), "export_id", block)

    def combine(old: DataFrame, fresh: DataFrame) -> DataFrame:
        ids = (fresh if covered is None else covered).select("export_id").distinct()
        return old.join(ids, "export_id", "left_anti").unionByName(fresh)

    return store.merge_buckets(spark, new, path, combine, job, touched).drop(store.BUCKET)


def run_corrected_analysis(spark: SparkSession, raw: DataFrame, out_dir: str) -> DataFrame:
    """The whole corrected job: summary, wells, outliers and quarantined wells, stored.

    The raw rows are paired once; well groups, flagged wells and the ids of the
    covered exports are written to staging, and all four outputs come from there.
    """
    a = Analysis(raw, CORRECTED)
    with store.staging(spark) as made:
        covered = store.materialize(spark, raw.select("export_id").distinct(), "corrected_analysis", made)
        a.well_groups = store.materialize(spark, a.well_groups, "corrected_analysis", made)
        a.flagged = store.materialize(spark, a.flagged, "corrected_analysis", made)
        for name, table, block in [
            ("wells", sections.well_section(a.flagged, "corrected"), WELL_BLOCK),
            ("outliers", sections.outlier_section(a.flagged, "corrected"), SAMPLE_BLOCK),
            ("rejected", a.rejected, SAMPLE_BLOCK),
            ("summary", a.summary_corrected, SAMPLE_BLOCK),
        ]:
            stored = replace_exports(spark, table, f"{out_dir}/{name}", f"corrected_{name}", covered, block)
    return stored.select(*SUMMARY_CORRECTED_COLUMNS)


def corrected_analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """From landed channel rows to stored corrected summaries, wells, outliers, quarantine."""
    out = store.store_path(spark, "corrected_analysis", tables_dir, "tables")
    return run_corrected_analysis(spark, tables.well_channels(spark, tables_dir), out)


def run_basic_analysis(spark: SparkSession, raw: DataFrame, out_dir: str) -> DataFrame:
    """The whole basic job: rounded summary, wells and outliers, stored."""
    a = Analysis(raw, BASIC)
    with store.staging(spark) as made:
        covered = store.materialize(spark, raw.select("export_id").distinct(), "basic_analysis", made)
        a.flagged = store.materialize(spark, a.flagged, "basic_analysis", made)
        for name, table, block in [
            ("wells", sections.well_section(a.flagged, "basic", BASIC), WELL_BLOCK),
            ("outliers", sections.outlier_section(a.flagged, "basic", BASIC), SAMPLE_BLOCK),
            ("summary", a.summary_basic, SAMPLE_BLOCK),
        ]:
            stored = replace_exports(spark, table, f"{out_dir}/{name}", f"basic_{name}", covered, block)
    return stored.select(*SUMMARY_BASIC_COLUMNS)


def basic_analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """From landed channel rows to stored basic summaries, wells and outliers."""
    out = store.store_path(spark, "basic_analysis", tables_dir, "tables")
    return run_basic_analysis(spark, tables.well_channels(spark, tables_dir), out)


def merge_run_days(
    spark: SparkSession, raw: DataFrame, exports: DataFrame, path: str, days: list[date] | None = None
) -> DataFrame:
    """Recompute the corrected summary of the given run days and merge it by export.

    Every export of those days loses its stored rows, also where they carry an
    earlier run day or where it now has no result. Running days in any order,
    any number of times, leaves the summary of all days. ``days=None`` runs
    every day in one job.
    """
    ex = exports.select("export_id", utc_day(F.col("run_ts")).alias("run_day"))
    if days is not None:
        ex = ex.where(F.col("run_day").isin(list(days)))
    picked = raw.join(ex.select("export_id"), "export_id", "left_semi")
    summary = Analysis(picked, CORRECTED).summary_corrected.join(ex, "export_id")
    stored = replace_exports(spark, summary, path, "run_days", ex, SAMPLE_BLOCK)
    return stored.select(*SUMMARY_CORRECTED_COLUMNS, "run_day")


def merge_run_days_from_landed(
    spark: SparkSession, landed_path: str, exports: DataFrame, path: str, days: list[date]
) -> DataFrame:
    """``merge_run_days`` reading the landed channel-row store instead of the raw table.

    The landed store is partitioned by export-id blocks, so only the blocks of
    the chosen days' exports are read.
    """
    ex = exports.select("export_id", utc_day(F.col("run_ts")).alias("run_day")).where(
        F.col("run_day").isin(list(days))
    )
    rows = landed_rows_of(spark, landed_path, ex).select(
        "export_id", "row_no", "well", "sample", "target", "dye", F.col("conc_value").alias("conc"), "droplets"
    )
    return merge_run_days(spark, rows, exports, path, days)


def daily_summary_upsert(spark: SparkSession, tables_dir: str, day: date | None = None) -> DataFrame:
    """Corrected summaries merged into a stored table one run day at a time.

    With ``day``, only that day's exports are recomputed, from the landed
    store that ``land_channel_rows`` keeps (landed first if there is none).
    Without it, all days run in one job over the raw table.
    """
    path = store.store_path(spark, "daily_summary_upsert", tables_dir, "summary")
    exports = tables.plate_exports(spark, tables_dir)
    if day is None:
        return merge_run_days(spark, tables.well_channels(spark, tables_dir), exports, path)
    landed = store.store_path(spark, "land_channel_rows", tables_dir, "landed")
    if not store.path_exists(spark, landed):
        land_channel_rows(spark, tables_dir)
    return merge_run_days_from_landed(spark, landed, exports, path, [day])


# ---------------------------------------------------------------- reference SQL

_CONC_TEXT = "regexp_replace(conc, '^[\\t\\n\\x{0B}\\f\\r\\x{1C}-\\x{20}\\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]+|[\\t\\n\\x{0B}\\f\\r\\x{1C}-\\x{20}\\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]+$', '', 'g')"
LAND_CHANNEL_ROWS_SQL = f"""SELECT export_id, plate_id, row_no, well, sample, target, dye, conc AS conc_raw,
       CASE WHEN regexp_full_match({_CONC_TEXT}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
            THEN TRY_CAST({_CONC_TEXT} AS DOUBLE) END AS conc_value,
       droplets, landed_ts
FROM (SELECT export_id, row_no, {latest_sql('plate_id')} AS plate_id, {latest_sql('well')} AS well,
             {latest_sql('sample')} AS sample, {latest_sql('target')} AS target, {latest_sql('dye')} AS dye,
             {latest_sql('conc')} AS conc, {latest_sql('droplets')} AS droplets, min(ingest_ts) AS landed_ts
      FROM well_channels GROUP BY export_id, row_no)"""
UPSERT_CURRENT_ROWS_SQL = f"""WITH cur AS (
  SELECT arg_max(export_id, (exported_ts, export_id)) AS export_id FROM plate_exports GROUP BY plate_id
)
SELECT * FROM ({LAND_CHANNEL_ROWS_SQL}) WHERE export_id IN (SELECT export_id FROM cur)"""
CORRECTED_ANALYSIS_SQL = CORRECTED_CHAIN_SQL + "SELECT " + ", ".join(SUMMARY_CORRECTED_COLUMNS) + " FROM summary"
BASIC_ANALYSIS_SQL = SUMMARY_BASIC_SQL
DAILY_SUMMARY_UPSERT_SQL = (
    CORRECTED_CHAIN_SQL
    + "SELECT "
    + ", ".join(f"s.{c}" for c in SUMMARY_CORRECTED_COLUMNS)
    + ", CAST(pe.run_ts AT TIME ZONE 'UTC' AS DATE) AS run_day FROM summary s JOIN plate_exports pe ON pe.export_id = s.export_id"
)
