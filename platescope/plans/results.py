"""Jobs that grade results, merge their droplet counts, keep their periods of validity and try out other rules."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from platescope.config import CORRECTED, AnalysisParams
from platescope.plans.analysis import CORRECTED_CHAIN_SQL, SUMMARY_CORRECTED_SQL
from platescope.plans.chain import Analysis
from platescope.sources import store, tables
from platescope.sources.landing import collapse_repeats

# Reaction volume of a well in µL: concentrations times this give copies.
REACTION_UL = 20
# Levels of molecular response from the shallowest: highest percent on the scale, least reference copies measured.
RESPONSE_LEVELS = {"MR3": (0.1, 10_000), "MR4": (0.01, 10_000), "MR4.5": (0.0032, 32_000), "MR5": (0.001, 100_000)}
# Relative distance within which a value counts as equal to a limit.
CLOSE = 1e-9


def response_level(pct_is: Column, ref_copies: Column) -> Column:
    """The deepest level that a result reaches; 'inadequate' with too few reference copies for any, else 'none'."""
    level = F.lit("none")
    for name, (most, least) in RESPONSE_LEVELS.items():
        reached = (pct_is <= F.lit(most * (1 + CLOSE))) & (ref_copies >= F.lit(least * (1 - CLOSE)))
        level = F.when(reached, F.lit(name)).otherwise(level)
    fewest = min(least for _, least in RESPONSE_LEVELS.values())
    return F.when(ref_copies >= F.lit(fewest * (1 - CLOSE)), level).otherwise("inadequate")


def response_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The level of molecular response of every patient result that has a control."""
    summary = Analysis(tables.well_channels(spark, tables_dir), CORRECTED).summary_corrected
    results = summary.where((F.col("sample") != CORRECTED.control) & (F.col("status") != "no_control"))
    results = results.select("export_id", "sample", "corr_pct_is", (F.col("ref_sum") * REACTION_UL).alias("ref_copies"))
    return results.withColumn("level", response_level(F.col("corr_pct_is"), F.col("ref_copies")))


# Standard normal quantile of two-sided 95 % limits.
Z = 1.96


def copies_per_droplet(positives: Column, negatives: Column) -> tuple[Column, Column, Column]:
    """Mean copies per droplet by the Poisson law, with the lower and upper limit of the Wilson score interval.

    Null where there are no droplets or the value is infinite.
    """
    n = F.nullif(positives + negatives, F.lit(0)).cast("double")
    share, spread = positives / n, Z * Z / n
    middle = (share + spread / 2) / (1 + spread)
    half = F.sqrt(spread * (share * (1 - share) + spread / 4)) / (1 + spread)
    # The limits multiply to share² / (1 + spread); their difference would lose digits for small shares.
    low = F.when(positives == 0, F.lit(0.0)).otherwise(-F.log1p(-share * share / (1 + spread) / (middle + half)))
    high = F.when(negatives > 0, -F.log1p(-(middle + half)))
    return -F.log1p(-share), F.when(n.isNotNull(), low), high


def merged_counts(raw: DataFrame, params: AnalysisParams = CORRECTED) -> DataFrame:
    """Percent ratio of every pooled sample from the summed droplet counts of its kept wells, with 95 % limits.

    A well counts if both of its channels have their numbers of positive and
    negative droplets; a sample without such a well has null values.
    """
    rows = collapse_repeats(raw.where(F.col("dye").isin(params.target_channel, params.ref_channel)), ["well", "dye", "positives", "negatives"])
    target, ref = F.col("dye") == params.target_channel, F.col("dye") == params.ref_channel
    names = {"tp": (target, "positives"), "tn": (target, "negatives"), "rp": (ref, "positives"), "rn": (ref, "negatives")}
    counts = rows.groupBy("export_id", "well").agg(*(F.max(F.when(own, F.col(c))).alias(name) for name, (own, c) in names.items()))
    counts = counts.where(" and ".join(f"{name} >= 0" for name in names))
    kept = Analysis(raw, params).flagged.where("kept").select("export_id", "well", "sample")
    pooled = kept.join(counts, ["export_id", "well"], "left").groupBy("export_id", "sample").agg(
        F.count("tp").alias("n_wells"), *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in names)
    )
    (t, t_low, t_high), (r, r_low, r_high) = (copies_per_droplet(F.col(p), F.col(n)) for p, n in (("tp", "tn"), ("rp", "rn")))

    def percent(part: Column, whole: Column) -> Column:
        return 100 * part / F.nullif(whole, F.lit(0.0))

    return pooled.select(
        "export_id", "sample", "n_wells", percent(t, r).alias("pct_ratio"), percent(t_low, r_high).alias("pct_low"), percent(t_high, r_low).alias("pct_high")
    )


def droplet_count_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uncorrected sample results from merged droplet counts, with their counting uncertainty."""
    return merged_counts(tables.well_channels(spark, tables_dir))


# Consecutive plates stored per partition of the table of valid results.
PLATE_BLOCK = 1 << 20
VALIDITY_COLUMNS = ["plate_id", "export_id", "sample", "valid_from", "valid_to", "corr_pct_is", "status"]


def with_periods(results: DataFrame) -> DataFrame:
    """Results of exports that were ever valid, each valid until a later export of its plate is complete.

    ``valid_from`` is when the export was complete. A plate has few exports, so
    each row can look at all of them.
    """
    export = F.struct("exported_ts", "export_id", "valid_from")
    exports = F.collect_set(export).over(Window.partitionBy("plate_id"))
    own = F.struct("exported_ts", "export_id")
    later = F.filter("exports", lambda e: F.struct(e["exported_ts"], e["export_id"]) > own)
    replaced = F.array_min(F.transform(later, lambda e: e["valid_from"]))
    timed = results.withColumn("exports", exports).withColumn("valid_to", replaced).drop("exports")
    return timed.where("valid_to is null or valid_from < valid_to")


def merge_validity(spark: SparkSession, raw: DataFrame, exports: DataFrame, path: str) -> DataFrame:
    """Put the results of the exports in ``raw`` into the stored table of periods at ``path``.

    ``raw`` holds all landed rows of each of its exports. An export that is
    merged again replaces its rows, and the periods of its plate are set anew.
    One without results is kept as a row without a sample, as it also ends the
    period of the export before it; such rows are not returned.
    """
    landed = raw.groupBy("export_id", "row_no").agg(F.min("ingest_ts").alias("landed_ts"))
    complete = landed.groupBy("export_id").agg(F.max("landed_ts").alias("valid_from"))
    facts = exports.select("export_id", "plate_id", "exported_ts").join(complete, "export_id")
    summary = Analysis(raw, CORRECTED).summary_corrected.select("export_id", "sample", "corr_pct_is", "status")
    new = facts.join(summary, "export_id", "left").withColumn("valid_to", F.lit(None).cast("timestamp"))
    new = store.with_bucket(new.select(*VALIDITY_COLUMNS, "exported_ts"), "plate_id", PLATE_BLOCK)

    def combine(old: DataFrame, fresh: DataFrame) -> DataFrame:
        kept = old.join(fresh.select("export_id").distinct(), "export_id", "left_anti").select(*fresh.columns)
        return with_periods(kept.unionByName(fresh))

    return store.merge_buckets(spark, new, path, combine, "result_validity").where("sample is not null").select(*VALIDITY_COLUMNS)


def result_validity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every result with the period in which it was its plate's valid one, from the stored table."""
    path = store.store_path(spark, "result_validity", tables_dir, "results")
    return merge_validity(spark, tables.well_channels(spark, tables_dir), tables.plate_exports(spark, tables_dir), path)


# Outlier and droplet rules to try: multiples of the standard deviation, and least accepted droplets of a well.
SD_FACTORS = (2.0, 2.5, 3.0)
DROPLET_MINIMA = (0, 10_000, 12_000)
MAJOR_RESPONSE = 0.1


def rule_changes(spark: SparkSession, raw: DataFrame, params: AnalysisParams = CORRECTED) -> DataFrame:
    """How many results of ``raw`` each pair of rules would lose, gain, leave without control or move across major response.

    The wells are paired and stored once; the summaries of all rules then meet
    in one aggregate per result.
    """
    settings = [(k, least) for k in SD_FACTORS for least in DROPLET_MINIMA]
    present = (F.col("sd_factor") == params.k) & (F.col("min_droplets") == 0)
    with store.staging(spark) as made:
        wells = store.materialize(spark, Analysis(raw, params).wells, "rule_changes", made)

        def results(k: float, least: int) -> DataFrame:
            a = Analysis(raw, params.with_(k=k))
            a.wells = wells.where(F.coalesce(F.col("droplets") >= least, F.lit(True)))
            own = F.struct(F.lit(k).alias("sd_factor"), F.lit(least).cast("long").alias("min_droplets"), "corr_pct_is", "status")
            return a.summary_corrected.select("export_id", "sample", own.alias("own")).select("export_id", "sample", "own.*")

        rows = reduce(DataFrame.unionByName, (results(*setting) for setting in settings))
        now = F.max(F.when(present, F.struct("status", "corr_pct_is"))).alias("now")
        each = F.collect_list(F.struct("sd_factor", "min_droplets", "status", "corr_pct_is")).alias("each")
        pairs = rows.groupBy("export_id", "sample").agg(now, each).select("now", F.inline("each"))
        crossed = (F.col("corr_pct_is") <= MAJOR_RESPONSE) != (F.col("now.corr_pct_is") <= MAJOR_RESPONSE)
        counts = pairs.groupBy("sd_factor", "min_droplets").agg(
            F.count(F.lit(1)).alias("n_results"),
            F.count("now").alias("n_both"),
            F.count_if((F.col("status") == "no_control") & (F.col("now.status") != "no_control")).alias("n_no_control"),
            F.count_if(crossed).alias("n_crossed"),
        )
        counts = store.materialize(spark, counts, "rule_changes")  # one row per pair of rules
    every = spark.createDataFrame(settings, "sd_factor double, min_droplets long")
    total = counts.where(present).agg(F.coalesce(F.max("n_results"), F.lit(0)).alias("n_now"))
    n = {c: F.coalesce(F.col(c), F.lit(0)) for c in ("n_results", "n_both", "n_no_control", "n_crossed")}
    return every.join(F.broadcast(counts), ["sd_factor", "min_droplets"], "left").crossJoin(F.broadcast(total)).select(
        "sd_factor",
        "min_droplets",
        n["n_results"].alias("n_results"),
        (F.col("n_now") - n["n_both"]).alias("n_lost"),
        (n["n_results"] - n["n_both"]).alias("n_gained"),
        n["n_no_control"].alias("n_no_control"),
        n["n_crossed"].alias("n_crossed"),
    )


def rule_change_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What other outlier and droplet rules would change in the results of all exports."""
    return rule_changes(spark, tables.well_channels(spark, tables_dir))


# ---------------------------------------------------------------- reference SQL

RESPONSE_LEVELS_SQL = f"""
SELECT export_id, sample, corr_pct_is, ref_sum * 20 AS ref_copies,
       CASE WHEN ref_sum * 20 < 10000 * (1 - 1e-9) THEN 'inadequate'
            WHEN corr_pct_is <= 0.001 * (1 + 1e-9) AND ref_sum * 20 >= 100000 * (1 - 1e-9) THEN 'MR5'
            WHEN corr_pct_is <= 0.0032 * (1 + 1e-9) AND ref_sum * 20 >= 32000 * (1 - 1e-9) THEN 'MR4.5'
            WHEN corr_pct_is <= 0.01 * (1 + 1e-9) THEN 'MR4'
            WHEN corr_pct_is <= 0.1 * (1 + 1e-9) THEN 'MR3' ELSE 'none' END AS level
FROM ({SUMMARY_CORRECTED_SQL}) WHERE sample <> 'Negative' AND status <> 'no_control'"""

DROPLET_COUNT_RESULTS_SQL = (
    CORRECTED_CHAIN_SQL
    + """, sheet AS (
  SELECT export_id, row_no, arg_max(well, ingest_ts) AS well, any_value(dye) AS dye,
         arg_max(positives, ingest_ts) AS p, arg_max(negatives, ingest_ts) AS n
  FROM well_channels WHERE dye IN ('FAM', 'HEX') GROUP BY ALL
), counted AS (
  SELECT t.export_id, t.well, t.p AS tp, t.n AS tn, r.p AS rp, r.n AS rn FROM sheet t JOIN sheet r USING (export_id, well)
  WHERE t.dye = 'FAM' AND r.dye = 'HEX' AND least(t.p, t.n, r.p, r.n) >= 0
    AND t.p IS NOT NULL AND t.n IS NOT NULL AND r.p IS NOT NULL AND r.n IS NOT NULL
), sums AS (
  SELECT f.export_id, f.sample, count(c.tp) AS n_wells, coalesce(sum(tp), 0)::DOUBLE AS tp, coalesce(sum(tn), 0)::DOUBLE AS tn,
         coalesce(sum(rp), 0)::DOUBLE AS rp, coalesce(sum(rn), 0)::DOUBLE AS rn
  FROM flagged f LEFT JOIN counted c USING (export_id, well) WHERE f.kept GROUP BY ALL
), long AS (
  SELECT export_id, sample, n_wells, tp AS p, tn AS n, 't' AS side FROM sums
  UNION ALL SELECT export_id, sample, n_wells, rp, rn, 'r' FROM sums
), limits AS (
  SELECT *, (p + 1.9208) / (p + n + 3.8416) AS mid, 1.96 / (p + n + 3.8416) * sqrt(p * n / nullif(p + n, 0) + 0.9604) AS half FROM long
), level AS (
  SELECT *, CASE WHEN n > 0 THEN 2 * atanh(p / (p + 2 * n)) END AS v,
         CASE WHEN p + n = 0 THEN NULL WHEN p = 0 THEN 0 ELSE 2 * atanh(lower / (2 - lower)) END AS lo,
         CASE WHEN n > 0 THEN 2 * atanh((mid + half) / (2 - mid - half)) END AS hi
  FROM (SELECT *, p * p / nullif((p + n) * (p + n + 3.8416) * (mid + half), 0) AS lower FROM limits)
)
SELECT t.export_id, t.sample, t.n_wells, 100 * t.v / nullif(r.v, 0) AS pct_ratio,
       100 * t.lo / nullif(r.hi, 0) AS pct_low, 100 * t.hi / nullif(r.lo, 0) AS pct_high
FROM level t JOIN level r USING (export_id, sample) WHERE t.side = 't' AND r.side = 'r'"""
)

RESULT_VALIDITY_SQL = f"""
WITH landed AS (
  SELECT export_id, row_no, min(ingest_ts) AS ts FROM well_channels GROUP BY ALL
), done AS (
  SELECT p.plate_id, export_id, p.exported_ts, max(ts) AS ts FROM landed JOIN plate_exports p USING (export_id) GROUP BY ALL
), periods AS (
  SELECT e.plate_id, e.export_id, e.ts AS valid_from, min(l.ts) AS valid_to
  FROM done e LEFT JOIN done l ON l.plate_id = e.plate_id AND (l.exported_ts, l.export_id) > (e.exported_ts, e.export_id)
  GROUP BY ALL HAVING min(l.ts) IS NULL OR min(l.ts) > e.ts
)
SELECT plate_id, export_id, sample, valid_from, valid_to, corr_pct_is, status
FROM periods JOIN ({SUMMARY_CORRECTED_SQL}) USING (export_id)"""
