"""Queries over exports, readers and time: current exports, run facts, trends.

Joins to ``plate_exports`` are left to Spark's planner: the table grows with
the data, so Spark broadcasts it only when its measured size is under the
broadcast threshold (AQE re-checks at run time) and sort-merge joins it
otherwise. ``instruments`` is a fixed table of a dozen readers, so it is
broadcast explicitly. Groupings by reader or month are hot by design (one
reader runs about a third of all plates) and rely on partial aggregation
before the shuffle; distinct counts are rewritten by Spark into a two-level
aggregation keyed by the distinct value, and the approximate ones use
mergeable sketches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from platescope.config import CORRECTED
from platescope.functions import utc_day, utc_month
from platescope.operators.correction import control_levels
from platescope.operators.pooling import pool_replicates
from platescope.operators.ranks import value_at_percent
from platescope.operators.sequence import number_in_time_order, number_runs_in_time_order
from platescope.plans.analysis import CORRECTED_CHAIN_SQL
from platescope.plans.audits import PLATE_QC_SUMMARY_SQL, export_quality
from platescope.plans.chain import Analysis
from platescope.sources import store, tables


def current_exports(exports: DataFrame) -> DataFrame:
    """Per plate: the export with the latest exported_ts (ties: greater export_id)."""
    g = exports.groupBy("plate_id").agg(
        F.max(F.struct("exported_ts", "export_id")).alias("cur"),
        F.count(F.lit(1)).alias("n_exports"),
        F.sort_array(F.collect_list("export_id")).alias("all_ids"),
    )
    return g.select(
        "plate_id",
        F.col("cur.export_id").alias("current_export_id"),
        F.col("cur.exported_ts").alias("exported_ts"),
        "n_exports",
        F.array_remove("all_ids", F.col("cur.export_id")).alias("superseded"),
    )


def latest_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per plate, the current export and the superseded ones."""
    return current_exports(tables.plate_exports(spark, tables_dir))


def _summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Analysis(tables.well_channels(spark, tables_dir), CORRECTED).summary_corrected


def summary_with_run_info(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Corrected summaries with their run facts: file, run time, reader, site, currency."""
    latest = F.max(F.struct("exported_ts", "export_id")).over(Window.partitionBy("plate_id"))
    pe = tables.plate_exports(spark, tables_dir).select(
        "export_id",
        "plate_id",
        "file_name",
        "run_ts",
        "exported_ts",
        "instrument_id",
        (F.col("export_id") == latest["export_id"]).alias("is_current"),
    )
    inst = F.broadcast(tables.instruments(spark, tables_dir).select("instrument_id", "site"))
    s = _summary(spark, tables_dir)
    j = s.join(pe, "export_id", "left").join(inst, "instrument_id", "left")
    return j.select(
        "export_id",
        "sample",
        "plate_id",
        "file_name",
        "run_ts",
        "exported_ts",
        "instrument_id",
        "site",
        "is_current",
        "corr_pct_is",
        "status",
    )


def sample_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every patient result of each plate's current export, with its run facts.

    ``measured`` tells whether a corrected percent could be computed at all.
    """
    latest = F.max(F.struct("exported_ts", "export_id", "run_ts", "instrument_id")).alias("latest")
    current = tables.plate_exports(spark, tables_dir).groupBy("plate_id").agg(latest).select("plate_id", "latest.*")
    results = Analysis(tables.well_channels(spark, tables_dir), CORRECTED).corrected.where(
        (F.col("sample") != CORRECTED.control) & (F.col("status") != "no_control")
    )
    measured = F.col("corr_pct_is_raw").isNotNull().alias("measured")
    return results.select("sample", "export_id", "corr_pct_is", "status", measured).join(current.drop("exported_ts"), "export_id")


def sample_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sample name followed across its plates' current exports over time.

    Visits are numbered per name by run time (ties by export_id) with the
    previous visit's %IS; names are split into run-hour buckets so a name with
    very many visits is never sorted in a single task.
    """
    numbered = number_in_time_order(
        sample_visits(spark, tables_dir),
        key="sample",
        ts="run_ts",
        tie="export_id",
        value="corr_pct_is",
        number_col="visit_no",
        prev_col="prev_pct_is",
    )
    return numbered.select(
        "sample",
        "export_id",
        "plate_id",
        "run_ts",
        "instrument_id",
        "visit_no",
        "corr_pct_is",
        "prev_pct_is",
        "status",
    )


# Percent on the international scale up to which a sample is in major response.
MAJOR_RESPONSE = 0.1


def episodes(visits: DataFrame, limit: float = MAJOR_RESPONSE) -> DataFrame:
    """Successive periods in and out of response per sample, over its measured visits."""
    measured = visits.where("measured").withColumn("in_response", F.col("corr_pct_is") <= F.lit(limit))
    numbered = number_runs_in_time_order(measured, "sample", "run_ts", "export_id", "in_response", number_col="episode_no")
    return numbered.groupBy("sample", "episode_no", "in_response").agg(
        F.min("run_ts").alias("first_run_ts"),
        F.max("run_ts").alias("last_run_ts"),
        F.count(F.lit(1)).alias("n_visits"),
        F.min("corr_pct_is").alias("min_pct_is"),
        F.max("corr_pct_is").alias("max_pct_is"),
    )


def response_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each sample name reached, held and lost major response."""
    return episodes(sample_visits(spark, tables_dir))


BLANK_PERCENT = 95


def within_blank(flagged: DataFrame, exports: DataFrame, made: list[str], percent: int = BLANK_PERCENT) -> DataFrame:
    """Positive samples whose mean target is no higher than most negative-control wells of the same reader.

    ``flagged`` are flagged wells, ``exports`` names the reader of each export.
    The limit of a reader is the exact value at rank ceil(percent / 100 x n) of
    its n control wells.
    """
    readers = exports.select("export_id", "instrument_id")
    control = F.col("sample") == CORRECTED.control
    blanks = flagged.where(control & F.col("target_conc").isNotNull()).join(readers, "export_id")
    limits = value_at_percent(blanks, "instrument_id", "target_conc", percent, made).select(
        F.col("instrument_id").alias("reader"), F.col("n").alias("n_blanks"), F.col("target_conc").alias("blank_limit")
    )
    positive = pool_replicates(flagged).where(~control & (F.col("target_sum") > 0)).join(readers, "export_id")
    compared = positive.withColumn("target_mean", F.col("target_sum") / F.col("n_kept")).join(
        limits, F.col("instrument_id").eqNullSafe(F.col("reader"))
    )
    mean, limit = F.col("target_mean"), F.col("blank_limit")
    return compared.where(mean - limit <= F.lit(1e-9) * F.greatest(F.abs(mean), F.abs(limit))).select(
        "export_id", "sample", "instrument_id", "target_mean", "blank_limit", "n_blanks"
    )


def results_within_blank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positive patient results that the same reader also shows in negative-control wells: likely false positives, stored."""
    path = store.store_path(spark, "results_within_blank", tables_dir, "results")
    with store.staging(spark) as made:
        flagged = store.materialize(spark, Analysis(tables.well_channels(spark, tables_dir), CORRECTED).flagged, "within_blank", made)
        within_blank(flagged, tables.plate_exports(spark, tables_dir), made).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def instrument_daily_qc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily quality per reader: exports, wells, flagged and low wells, flagged share."""
    raw = tables.well_channels(spark, tables_dir)
    q = export_quality(Analysis(raw, CORRECTED), raw)
    pe = tables.plate_exports(spark, tables_dir).select("export_id", "instrument_id", "run_ts")
    j = q.join(pe, "export_id").withColumn("run_day", utc_day(F.col("run_ts")))
    g = j.groupBy("instrument_id", "run_day").agg(
        F.count(F.lit(1)).alias("n_exports"),
        F.sum("n_wells").cast("long").alias("n_wells"),
        F.sum("n_flagged").cast("long").alias("n_flagged"),
        F.sum("n_low").cast("long").alias("n_low"),
    )
    return g.withColumn("flagged_share", F.try_divide(F.col("n_flagged").cast("double"), F.col("n_wells")))


def control_background_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly negative-control background per reader."""
    a = Analysis(tables.well_channels(spark, tables_dir), CORRECTED)
    ctl = a.samples.where(F.col("sample") == CORRECTED.control).select(
        "export_id", F.col("target_mean_all").alias("ctl_mean"), F.col("target_sum").alias("background")
    )
    pe = tables.plate_exports(spark, tables_dir).select("export_id", "instrument_id", "run_ts")
    j = ctl.join(pe, "export_id").withColumn("run_month", utc_month(F.col("run_ts")))
    return j.groupBy("instrument_id", "run_month").agg(
        F.count(F.lit(1)).alias("n_exports"),
        F.avg("ctl_mean").alias("mean_ctl"),
        F.max("ctl_mean").alias("max_ctl"),
        F.avg("background").alias("mean_background"),
    )


def lot_drift(controls: DataFrame, exports: DataFrame, lots: DataFrame) -> DataFrame:
    """Background per control lot and its drift, the least-squares slope of the control mean per day.

    ``controls`` are control levels per export. Plates without a record or
    with a null lot form one group; a lot whose measured controls share one
    run time has a null drift.
    """
    runs = controls.join(exports.select("export_id", "plate_id", "run_ts"), "export_id").join(
        lots.select("plate_id", "control_lot"), "plate_id", "left"
    )
    day = F.unix_micros("run_ts") / F.lit(86_400e6)
    return runs.groupBy("control_lot").agg(
        F.count(F.lit(1)).alias("n_exports"),
        F.min("run_ts").alias("first_run_ts"),
        F.max("run_ts").alias("last_run_ts"),
        F.avg("ctl_mean").alias("mean_ctl"),
        F.max("ctl_mean").alias("max_ctl"),
        F.avg("background").alias("mean_background"),
        F.regr_slope("ctl_mean", day).alias("drift_per_day"),
    )


def control_lot_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Negative-control background per control lot, to find contaminated or ageing lots."""
    samples = Analysis(tables.well_channels(spark, tables_dir), CORRECTED).samples
    exports, lots = tables.plate_exports(spark, tables_dir), tables.plate_controls(spark, tables_dir)
    return lot_drift(control_levels(samples), exports, lots)


def site_monthly_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly volume per site: current exports, patient results, distinct sample names."""
    raw = tables.well_channels(spark, tables_dir)
    with_rows = raw.select("export_id").distinct()
    latest = F.max(F.struct("exported_ts", "export_id", "instrument_id", "run_ts")).alias("latest")
    cur = tables.plate_exports(spark, tables_dir).groupBy("plate_id").agg(latest).select("latest.*")
    inst = F.broadcast(tables.instruments(spark, tables_dir).select("instrument_id", "site"))
    ex = (
        cur.join(with_rows, "export_id", "left_semi")
        .join(inst, "instrument_id", "left")
        .select("export_id", "site", utc_month(F.col("run_ts")).alias("run_month"))
    )
    results = Analysis(raw, CORRECTED).summary_corrected.where(F.col("sample") != CORRECTED.control)
    res = results.join(ex, "export_id").groupBy("site", "run_month").agg(
        F.count(F.lit(1)).alias("n_results"), F.count_distinct("sample").alias("n_distinct_samples")
    )
    vol = ex.groupBy("site", "run_month").agg(F.count(F.lit(1)).alias("n_exports"))
    cond = vol["site"].eqNullSafe(res["site"]) & (vol["run_month"] == res["run_month"])
    zero = F.lit(0).cast("long")
    return vol.join(res, cond, "left").select(
        vol["site"],
        vol["run_month"],
        "n_exports",
        F.coalesce(F.col("n_results"), zero).alias("n_results"),
        F.coalesce(F.col("n_distinct_samples"), zero).alias("n_distinct_samples"),
    )


def approx_is_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Monthly p50/p90/p99 of corrected %IS over patient results, from a quantile sketch."""
    pe = tables.plate_exports(spark, tables_dir).select("export_id", "run_ts")
    s = _summary(spark, tables_dir).where((F.col("status") == "ok") & (F.col("sample") != CORRECTED.control))
    j = s.join(pe, "export_id").withColumn("run_month", utc_month(F.col("run_ts")))
    g = j.groupBy("run_month").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("corr_pct_is", [0.5, 0.9, 0.99], accuracy).alias("q"),
    )
    return g.select("run_month", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def approx_distinct_samples(spark: SparkSession, tables_dir: str, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct sample names per reader and month.

    Uses a mergeable HyperLogLog sketch (Apache DataSketches): small groups are
    counted from the sketch's coupon list, nearly exactly, large ones from its
    registers with a relative standard error of about 1/sqrt(2^lg_config_k).
    """
    pe = tables.plate_exports(spark, tables_dir).select("export_id", "instrument_id", "run_ts")
    j = _summary(spark, tables_dir).join(pe, "export_id").withColumn("run_month", utc_month(F.col("run_ts")))
    g = j.groupBy("instrument_id", "run_month").agg(F.hll_sketch_agg("sample", lg_config_k).alias("sketch"))
    return g.select("instrument_id", "run_month", F.hll_sketch_estimate("sketch").alias("approx_samples"))


def reexport_changes(spark: SparkSession, tables_dir: str, rel_tol: float = 1e-9) -> DataFrame:
    """For re-exported plates: sample results added, removed or changed from one export to the next."""
    raw = tables.well_channels(spark, tables_dir)
    with_rows = raw.select("export_id").distinct()
    pe = tables.plate_exports(spark, tables_dir).select("export_id", "plate_id", "exported_ts")
    ex = pe.join(with_rows, "export_id", "left_semi")
    w = Window.partitionBy("plate_id").orderBy("exported_ts", "export_id")
    steps = ex.withColumn("prev_export_id", F.lag("export_id").over(w)).where(F.col("prev_export_id").isNotNull())
    steps = steps.select("plate_id", "export_id", "prev_export_id")
    s = Analysis(raw, CORRECTED).summary_corrected.select("export_id", "sample", "status", "target_sum", "ref_sum", "corr_pct_is")
    later = steps.join(s, "export_id")
    earlier = steps.join(
        s.select(
            F.col("export_id").alias("prev_export_id"),
            "sample",
            F.col("status").alias("p_status"),
            F.col("target_sum").alias("p_target_sum"),
            F.col("ref_sum").alias("p_ref_sum"),
            F.col("corr_pct_is").alias("p_corr_pct_is"),
        ),
        "prev_export_id",
    )
    j = later.join(earlier, ["plate_id", "export_id", "prev_export_id", "sample"], "full")

    def differs(a: str, b: str):
        x, y = F.col(a), F.col(b)
        bound = F.lit(rel_tol) * F.greatest(F.abs(x), F.abs(y))
        return F.when(x.isNull() & y.isNull(), F.lit(False)).when(x.isNull() | y.isNull(), F.lit(True)).otherwise(
            F.abs(x - y) > bound
        )

    changed = (
        ~F.col("status").eqNullSafe(F.col("p_status"))
        | differs("target_sum", "p_target_sum")
        | differs("ref_sum", "p_ref_sum")
        | differs("corr_pct_is", "p_corr_pct_is")
    )
    change = (
        F.when(F.col("p_status").isNull(), F.lit("added"))
        .when(F.col("status").isNull(), F.lit("removed"))
        .when(changed, F.lit("changed"))
    )
    return j.select(
        "plate_id",
        "export_id",
        "prev_export_id",
        "sample",
        change.alias("change"),
        F.col("p_corr_pct_is").alias("prev_corr_pct_is"),
        "corr_pct_is",
    ).where(F.col("change").isNotNull())


def retired_instrument_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exports whose reader is unknown or was not in service at run time."""
    pe = tables.plate_exports(spark, tables_dir).select("export_id", "instrument_id", "run_ts")
    inst = F.broadcast(
        tables.instruments(spark, tables_dir).select(
            F.col("instrument_id").alias("i_id"), "commissioned_ts", "retired_ts"
        )
    )
    j = pe.join(inst, pe["instrument_id"] == inst["i_id"], "left")
    issue = (
        F.when(F.col("i_id").isNull(), F.lit("unknown_instrument"))
        .when(F.col("run_ts") < F.col("commissioned_ts"), F.lit("before_commission"))
        .when(F.col("retired_ts").isNotNull() & (F.col("run_ts") >= F.col("retired_ts")), F.lit("after_retirement"))
    )
    return j.select("export_id", "instrument_id", "run_ts", issue.alias("issue")).where(F.col("issue").isNotNull())


# ---------------------------------------------------------------- reference SQL

_UTC_DAY = "CAST(run_ts AT TIME ZONE 'UTC' AS DATE)"
_UTC_MONTH = f"CAST(date_trunc('month', {_UTC_DAY}) AS DATE)"
_CURRENT = """cur AS (
  SELECT plate_id, arg_max(export_id, (exported_ts, export_id)) AS current_export_id,
         max(exported_ts) AS exported_ts, count(*) AS n_exports, list_sort(list(export_id)) AS all_ids
  FROM plate_exports GROUP BY plate_id
)"""

LATEST_EXPORTS_SQL = f"""WITH {_CURRENT}
SELECT plate_id, current_export_id, exported_ts, n_exports,
       list_filter(all_ids, lambda x: x <> current_export_id) AS superseded
FROM cur"""
SUMMARY_WITH_RUN_INFO_SQL = (
    CORRECTED_CHAIN_SQL
    + f""", {_CURRENT}
SELECT s.export_id, s.sample, pe.plate_id, pe.file_name, pe.run_ts, pe.exported_ts, pe.instrument_id, i.site,
       CASE WHEN pe.export_id IS NOT NULL THEN cur.current_export_id IS NOT NULL END AS is_current, s.corr_pct_is, s.status
FROM summary s LEFT JOIN plate_exports pe ON pe.export_id = s.export_id
LEFT JOIN cur ON cur.current_export_id = s.export_id
LEFT JOIN instruments i ON i.instrument_id = pe.instrument_id"""
)
SAMPLE_HISTORY_SQL = (
    CORRECTED_CHAIN_SQL
    + f""", {_CURRENT}, v AS (
  SELECT s.sample, s.export_id, pe.plate_id, pe.run_ts, pe.instrument_id, s.corr_pct_is, s.status
  FROM summary s JOIN plate_exports pe ON pe.export_id = s.export_id
  WHERE s.sample <> 'Negative' AND s.status <> 'no_control'
    AND s.export_id IN (SELECT current_export_id FROM cur)
)
SELECT sample, export_id, plate_id, run_ts, instrument_id,
       row_number() OVER (PARTITION BY sample ORDER BY run_ts, export_id) AS visit_no, corr_pct_is,
       lag(corr_pct_is) OVER (PARTITION BY sample ORDER BY run_ts, export_id) AS prev_pct_is, status
FROM v"""
)
RESPONSE_EPISODES_SQL = (
    CORRECTED_CHAIN_SQL
    + f""", {_CURRENT}, v AS (
  SELECT s.sample, s.export_id, pe.run_ts, s.corr_pct_is, s.corr_pct_is <= 0.1 AS in_response
  FROM summary s JOIN plate_exports pe ON pe.export_id = s.export_id
  WHERE s.sample <> 'Negative' AND s.status <> 'no_control' AND s.corr_pct_is_raw IS NOT NULL
    AND s.export_id IN (SELECT current_export_id FROM cur)
), turns AS (
  SELECT *, CASE WHEN in_response = lag(in_response) OVER w THEN 0 ELSE 1 END AS turned
  FROM v WINDOW w AS (PARTITION BY sample ORDER BY run_ts, export_id)
), runs AS (
  SELECT *, CAST(sum(turned) OVER (PARTITION BY sample ORDER BY run_ts, export_id) AS BIGINT) AS episode_no FROM turns
)
SELECT sample, episode_no, in_response, min(run_ts) AS first_run_ts, max(run_ts) AS last_run_ts, count(*) AS n_visits,
       min(corr_pct_is) AS min_pct_is, max(corr_pct_is) AS max_pct_is
FROM runs GROUP BY sample, episode_no, in_response"""
)
RESULTS_WITHIN_BLANK_SQL = (
    CORRECTED_CHAIN_SQL
    + """, blanks AS (
  SELECT pe.instrument_id, w.target_conc,
         row_number() OVER (PARTITION BY pe.instrument_id ORDER BY w.target_conc) AS place,
         count(*) OVER (PARTITION BY pe.instrument_id) AS n_blanks
  FROM wells w JOIN plate_exports pe ON pe.export_id = w.export_id
  WHERE w.sample = 'Negative' AND w.target_conc IS NOT NULL
), limits AS (
  SELECT instrument_id, target_conc AS blank_limit, n_blanks FROM blanks WHERE place = (95 * n_blanks + 99) // 100
)
SELECT p.export_id, p.sample, pe.instrument_id, p.target_sum / p.n_kept AS target_mean, l.blank_limit, l.n_blanks
FROM pooled p JOIN plate_exports pe ON pe.export_id = p.export_id
JOIN limits l ON l.instrument_id IS NOT DISTINCT FROM pe.instrument_id
WHERE p.sample <> 'Negative' AND p.target_sum > 0 AND p.target_sum / p.n_kept <= l.blank_limit * (1 + 1e-9)"""
)
INSTRUMENT_DAILY_QC_SQL = f"""SELECT instrument_id, run_day, count(*) AS n_exports, CAST(sum(n_wells) AS BIGINT) AS n_wells,
       CAST(sum(n_flagged) AS BIGINT) AS n_flagged, CAST(sum(n_low) AS BIGINT) AS n_low,
       CAST(sum(n_flagged) AS DOUBLE) / nullif(sum(n_wells), 0) AS flagged_share
FROM (SELECT q.*, pe.instrument_id, {_UTC_DAY} AS run_day
      FROM ({PLATE_QC_SUMMARY_SQL}) q JOIN plate_exports pe ON pe.export_id = q.export_id)
GROUP BY instrument_id, run_day"""
CONTROL_BACKGROUND_TREND_SQL = f"""SELECT instrument_id, run_month, count(*) AS n_exports, avg(ctl_mean) AS mean_ctl,
       max(ctl_mean) AS max_ctl, avg(background) AS mean_background
FROM (SELECT c.*, pe.instrument_id, {_UTC_MONTH} AS run_month
      FROM ({CORRECTED_CHAIN_SQL} SELECT * FROM ctl) c JOIN plate_exports pe ON pe.export_id = c.export_id)
GROUP BY instrument_id, run_month"""
CONTROL_LOT_DRIFT_SQL = (
    CORRECTED_CHAIN_SQL
    + """, runs AS (
  SELECT l.control_lot, pe.run_ts, epoch_us(pe.run_ts) / 86400e6 AS run_day, ctl.ctl_mean, ctl.background
  FROM ctl JOIN plate_exports pe ON pe.export_id = ctl.export_id LEFT JOIN plate_controls l ON l.plate_id = pe.plate_id
)
SELECT control_lot, count(*) AS n_exports, min(run_ts) AS first_run_ts, max(run_ts) AS last_run_ts,
       avg(ctl_mean) AS mean_ctl, max(ctl_mean) AS max_ctl, avg(background) AS mean_background,
       CASE WHEN count(DISTINCT run_ts) FILTER (WHERE ctl_mean IS NOT NULL) > 1
            THEN regr_slope(ctl_mean, run_day) END AS drift_per_day
FROM runs GROUP BY control_lot"""
)
SITE_MONTHLY_VOLUME_SQL = (
    CORRECTED_CHAIN_SQL
    + f""", {_CURRENT}, ex AS (
  SELECT pe.export_id, i.site, {_UTC_MONTH} AS run_month
  FROM plate_exports pe LEFT JOIN instruments i ON i.instrument_id = pe.instrument_id
  WHERE pe.export_id IN (SELECT current_export_id FROM cur)
    AND pe.export_id IN (SELECT export_id FROM well_channels)
), res AS (
  SELECT ex.site, ex.run_month, count(*) AS n_results, count(DISTINCT s.sample) AS n_distinct_samples
  FROM summary s JOIN ex ON ex.export_id = s.export_id WHERE s.sample <> 'Negative' GROUP BY ex.site, ex.run_month
), vol AS (SELECT site, run_month, count(*) AS n_exports FROM ex GROUP BY site, run_month)
SELECT vol.site, vol.run_month, vol.n_exports, coalesce(res.n_results, 0) AS n_results,
       coalesce(res.n_distinct_samples, 0) AS n_distinct_samples
FROM vol LEFT JOIN res ON vol.site IS NOT DISTINCT FROM res.site AND vol.run_month = res.run_month"""
)
REEXPORT_CHANGES_SQL = (
    CORRECTED_CHAIN_SQL
    + """, ex AS (
  SELECT export_id, plate_id, exported_ts FROM plate_exports WHERE export_id IN (SELECT export_id FROM well_channels)
), steps AS (
  SELECT * FROM (SELECT plate_id, export_id,
                        lag(export_id) OVER (PARTITION BY plate_id ORDER BY exported_ts, export_id) AS prev_export_id
                 FROM ex) WHERE prev_export_id IS NOT NULL
), later AS (
  SELECT st.*, s.sample, s.status, s.target_sum, s.ref_sum, s.corr_pct_is FROM steps st JOIN summary s USING (export_id)
), earlier AS (
  SELECT st.*, s.sample, s.status AS p_status, s.target_sum AS p_target_sum, s.ref_sum AS p_ref_sum,
         s.corr_pct_is AS p_corr_pct_is
  FROM steps st JOIN summary s ON s.export_id = st.prev_export_id
), j AS (
  SELECT coalesce(l.plate_id, e.plate_id) AS plate_id, coalesce(l.export_id, e.export_id) AS export_id,
         coalesce(l.prev_export_id, e.prev_export_id) AS prev_export_id, coalesce(l.sample, e.sample) AS sample,
         l.status, l.target_sum, l.ref_sum, l.corr_pct_is, e.p_status, e.p_target_sum, e.p_ref_sum, e.p_corr_pct_is
  FROM later l FULL OUTER JOIN earlier e ON l.export_id = e.export_id AND l.sample = e.sample
)
SELECT plate_id, export_id, prev_export_id, sample, change, p_corr_pct_is AS prev_corr_pct_is, corr_pct_is FROM (
  SELECT *, CASE WHEN p_status IS NULL THEN 'added' WHEN status IS NULL THEN 'removed'
    WHEN status IS DISTINCT FROM p_status
      OR (target_sum IS NULL) <> (p_target_sum IS NULL)
      OR abs(target_sum - p_target_sum) > 1e-9 * greatest(abs(target_sum), abs(p_target_sum))
      OR (ref_sum IS NULL) <> (p_ref_sum IS NULL)
      OR abs(ref_sum - p_ref_sum) > 1e-9 * greatest(abs(ref_sum), abs(p_ref_sum))
      OR (corr_pct_is IS NULL) <> (p_corr_pct_is IS NULL)
      OR abs(corr_pct_is - p_corr_pct_is) > 1e-9 * greatest(abs(corr_pct_is), abs(p_corr_pct_is))
    THEN 'changed' END AS change
  FROM j
) WHERE change IS NOT NULL"""
)
RETIRED_INSTRUMENT_RUNS_SQL = """SELECT * FROM (
  SELECT pe.export_id, pe.instrument_id, pe.run_ts,
         CASE WHEN i.instrument_id IS NULL THEN 'unknown_instrument'
              WHEN pe.run_ts < i.commissioned_ts THEN 'before_commission'
              WHEN i.retired_ts IS NOT NULL AND pe.run_ts >= i.retired_ts THEN 'after_retirement' END AS issue
  FROM plate_exports pe LEFT JOIN instruments i ON i.instrument_id = pe.instrument_id
) WHERE issue IS NOT NULL"""


# ---------------------------------------------------------------- landing latency

LATE_HOURS = 24


def landing_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long exports take to land, per reader and run month.

    Latency is the time from an export's exported_ts to its first landed row.
    Per reader (null or unknown its own group) and UTC run month: exports
    landed, mean and maximum latency in hours, and how many landed more than
    a day after export. Exports absent from plate_exports are left out.
    """
    first = tables.well_channels(spark, tables_dir).groupBy("export_id").agg(F.min("ingest_ts").alias("first_landed"))
    pe = tables.plate_exports(spark, tables_dir).select("export_id", "instrument_id", "run_ts", "exported_ts")
    hours = (F.unix_micros(F.col("first_landed")) - F.unix_micros(F.col("exported_ts"))) / F.lit(3.6e9)
    j = first.join(pe, "export_id").select(
        "instrument_id", utc_month(F.col("run_ts")).alias("run_month"), hours.alias("latency_h")
    )
    return j.groupBy("instrument_id", "run_month").agg(
        F.count(F.lit(1)).alias("n_exports"),
        F.avg("latency_h").alias("mean_latency_h"),
        F.max("latency_h").alias("max_latency_h"),
        F.count_if(F.col("latency_h") > LATE_HOURS).alias("n_late"),
    )


LANDING_LATENCY_SQL = f"""WITH first AS (SELECT export_id, min(ingest_ts) AS first_landed FROM well_channels GROUP BY export_id),
j AS (
  SELECT pe.instrument_id, {_UTC_MONTH} AS run_month,
         (epoch_us(f.first_landed) - epoch_us(pe.exported_ts)) / 3.6e9 AS latency_h
  FROM first f JOIN plate_exports pe ON pe.export_id = f.export_id
)
SELECT instrument_id, run_month, count(*) AS n_exports, avg(latency_h) AS mean_latency_h,
       max(latency_h) AS max_latency_h, count(*) FILTER (WHERE latency_h > 24) AS n_late
FROM j GROUP BY instrument_id, run_month"""
