"""Per-export analysis jobs over ``well_channels``: wells, replicates, samples.

Each job takes ``(spark, tables_dir)`` and returns a lazy DataFrame. Next to
the jobs, ``*_SQL`` constants state the same results in plain SQL over the
tables registered as views under their names; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from platescope.config import BASIC, CORRECTED, AnalysisParams
from platescope.functions.numeric import PLAIN_DECIMAL
from platescope.functions.text import EDGE_SPACE
from platescope.operators import channels, correction, pairing, pooling, qc
from platescope.plans.chain import SUMMARY_CORRECTED_COLUMNS, Analysis
from platescope.sources import tables


def _analysis(spark: SparkSession, tables_dir: str, params: AnalysisParams = CORRECTED, how: str = "well"):
    return Analysis(tables.well_channels(spark, tables_dir), params, how)


# ---------------------------------------------------------------- channel rows


def split_channels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """FAM/HEX sheet rows of each export, typed; unreadable concentrations are null."""
    return channels.split_channels(tables.well_channels(spark, tables_dir), CORRECTED)


def channel_ordinal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each channel's rows numbered in sheet order within the export."""
    return channels.channel_ordinal(tables.well_channels(spark, tables_dir), CORRECTED)


# ---------------------------------------------------------------- wells


def pair_by_well(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per analysable well: FAM and HEX values paired by well label."""
    return _analysis(spark, tables_dir).wells


def pair_by_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The n-th HEX row paired with the n-th FAM row of each export."""
    a = _analysis(spark, tables_dir)
    return pairing.pair_by_position(a.channels).select(
        "export_id", "ordinal", "well", "sample", "droplets", "target_conc", "ref_conc"
    )


def rejected_wells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined wells: a repeated channel row, or no sample name."""
    return _analysis(spark, tables_dir).rejected


def well_ratios(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per well: ratio, percent ratio and percent on the international scale."""
    w = qc.well_ratios(_analysis(spark, tables_dir).wells, CORRECTED)
    return w.select(
        "export_id", "well", "sample", "row_no", "target_conc", "ref_conc", "droplets", "ratio", "pct_ratio", "pct_is"
    )


def replicate_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replicate count, mean and twice the sample SD of percent ratio on each well."""
    w = qc.replicate_stats(qc.well_ratios(_analysis(spark, tables_dir).wells))
    return w.select("export_id", "well", "sample", "pct_ratio", "n_reps", "pct_mean", "two_sd")


FLAGGED_COLUMNS = [
    "export_id",
    "well",
    "sample",
    "row_no",
    "target_conc",
    "ref_conc",
    "droplets",
    "pct_ratio",
    "pct_is",
    "pct_mean",
    "two_sd",
    "kept",
    "outlier_well",
]


def flag_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each well marked kept or outlier by the mean +/- 2 SD rule over its replicates."""
    return _analysis(spark, tables_dir).flagged.select(*FLAGGED_COLUMNS)


def kept_wells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The wells that enter the pooled sample values."""
    return qc.kept_wells(_analysis(spark, tables_dir).flagged).select(
        "export_id", "well", "sample", "row_no", "target_conc", "ref_conc", "droplets", "pct_ratio"
    )


def low_droplets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Advisory mark for wells with fewer than the threshold of accepted droplets."""
    w = qc.low_droplets(_analysis(spark, tables_dir).wells, CORRECTED)
    return w.select("export_id", "well", "sample", "droplets", "low", "droplets_label")


# ---------------------------------------------------------------- samples


def pool_replicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept replicate wells pooled per sample, with counts and the all-well target mean."""
    return _analysis(spark, tables_dir).samples


def pooled_ratios(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uncorrected pooled ratio per sample: the ratio of summed copies."""
    p = pooling.pooled_ratios(_analysis(spark, tables_dir).samples, CORRECTED)
    return p.select("export_id", "sample", "target_sum", "ref_sum", "ratio", "pct_ratio", "pct_is", "undefined")


def number_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Basic-profile sample numbers, by first kept well within each export."""
    s = pooling.number_samples(_analysis(spark, tables_dir, BASIC).samples)
    return s.select("export_id", "sample", "first_kept_row", "sample_no")


def report_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Corrected-report sample positions, by first appearance among all wells."""
    s = pooling.report_order(_analysis(spark, tables_dir).samples)
    return s.select("export_id", "sample", "first_row", "sample_pos")


def control_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per export with a usable control: subtracted mean and printed background."""
    return correction.control_levels(_analysis(spark, tables_dir).samples, CORRECTED)


def attach_control(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every pooled sample with its own export's control mean (null without one)."""
    s = correction.attach_control(_analysis(spark, tables_dir).samples, CORRECTED)
    return s.select("export_id", "sample", "n_kept", "target_sum", "ctl_mean")


def correct_background(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unclamped corrected target copies per pooled sample."""
    s = correction.correct_background(_analysis(spark, tables_dir).samples, CORRECTED)
    return s.select("export_id", "sample", "target_sum", "n_kept", "ctl_mean", "corr_target_raw")


def corrected_ratios(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Corrected ratio, percent and %IS per sample, before clamping."""
    return _analysis(spark, tables_dir).corrected.select(
        "export_id",
        "sample",
        "corr_target_raw",
        "ref_sum",
        "corr_ratio_raw",
        "corr_pct_ratio_raw",
        "corr_pct_is_raw",
    )


def summary_corrected(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corrected summary: copies, corrected copies, corrected %ratio and %IS, status."""
    return _analysis(spark, tables_dir).summary_corrected


def summary_basic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The basic summary: truncated copies, ratios rounded to four places."""
    return _analysis(spark, tables_dir, BASIC).summary_basic


def corrected_summary_by_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corrected summary with channels paired by position in the sheet."""
    return _analysis(spark, tables_dir, CORRECTED, "position").summary_corrected


# ---------------------------------------------------------------- reference SQL

_EDGE = EDGE_SPACE.replace("'", "''")


def _strip_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '{_EDGE}', '', 'g')"


def latest_sql(col: str) -> str:
    """SQL twin of ``landing.latest_value``: the latest non-null landed value."""
    return f"arg_max({col}, ingest_ts) FILTER (WHERE {col} IS NOT NULL)"


def _wells_sql(pairing: str) -> str:
    if pairing == "well":
        return "SELECT export_id, well, row_no, sample, target_conc, ref_conc, droplets FROM groups WHERE reason IS NULL"
    return """SELECT * FROM (
    SELECT coalesce(r.export_id, t.export_id) AS export_id, coalesce(r.ordinal, t.ordinal) AS ordinal, r.well,
           coalesce(r.row_no, t.row_no) AS row_no, r.sample, t.conc AS target_conc, r.conc AS ref_conc, r.droplets
    FROM (SELECT *, row_number() OVER (PARTITION BY export_id ORDER BY row_no) AS ordinal
          FROM ch WHERE channel = 'ref') r
    FULL OUTER JOIN (SELECT *, row_number() OVER (PARTITION BY export_id ORDER BY row_no) AS ordinal
                     FROM ch WHERE channel = 'target') t
      ON r.export_id = t.export_id AND r.ordinal = t.ordinal
  ) WHERE sample IS NOT NULL"""


def chain_sql(channel_col: str, pairing: str = "well") -> str:
    """WITH-clause of the analysis chain over the ``well_channels`` view."""
    conc = _strip_sql("conc")
    return f"""
WITH landed AS (
  SELECT export_id, row_no, {latest_sql('well')} AS well, {latest_sql('sample')} AS sample,
         {latest_sql(channel_col)} AS dye, {latest_sql('conc')} AS conc, {latest_sql('droplets')} AS droplets
  FROM well_channels WHERE {channel_col} IN ('FAM', 'HEX') GROUP BY export_id, row_no
), ch AS (
  SELECT export_id, row_no, well, sample, dye,
         CASE WHEN dye = 'FAM' THEN 'target' ELSE 'ref' END AS channel,
         CASE WHEN regexp_full_match({conc}, '{PLAIN_DECIMAL}') THEN TRY_CAST({conc} AS DOUBLE) END AS conc,
         droplets
  FROM landed
), grp AS (
  SELECT export_id, well,
         count(*) FILTER (WHERE channel = 'target') AS n_target,
         count(*) FILTER (WHERE channel = 'ref') AS n_ref,
         max(conc) FILTER (WHERE channel = 'target') AS target_conc,
         max(conc) FILTER (WHERE channel = 'ref') AS ref_conc,
         max(sample) FILTER (WHERE channel = 'target') AS t_sample,
         max(sample) FILTER (WHERE channel = 'ref') AS r_sample,
         max(droplets) FILTER (WHERE channel = 'target') AS fam_droplets,
         max(droplets) FILTER (WHERE channel = 'ref') AS hex_droplets,
         max(row_no) FILTER (WHERE channel = 'target') AS t_row,
         max(row_no) FILTER (WHERE channel = 'ref') AS r_row
  FROM ch GROUP BY export_id, well
), grp2 AS (
  SELECT *,
         CASE WHEN n_ref > 0 THEN r_sample ELSE t_sample END AS sample,
         CASE WHEN n_ref > 0 THEN hex_droplets ELSE fam_droplets END AS droplets,
         CASE WHEN n_ref > 0 THEN r_row ELSE t_row END AS row_no
  FROM grp
), groups AS (
  SELECT *,
         CASE WHEN n_target >= 2 OR n_ref >= 2 THEN 'repeated_channel'
              WHEN sample IS NULL OR {_strip_sql('sample')} = '' THEN 'no_sample' END AS reason
  FROM grp2
), wells AS ({_wells_sql(pairing)}
), ratios AS (
  SELECT *, coalesce(target_conc / nullif(ref_conc, 0), 0.0) AS ratio,
         coalesce(target_conc / nullif(ref_conc, 0), 0.0) * 100.0 AS pct_ratio,
         coalesce(target_conc / nullif(ref_conc, 0), 0.0) * 100.0 * CAST(0.89 AS DOUBLE) AS pct_is
  FROM wells
), folded AS (
  SELECT *, len(v) AS n_reps, v[1] AS x0,
         list_reduce(list_transform(v, lambda x: x - v[1]), lambda a, b: a + b) AS s1,
         list_reduce(list_transform(v, lambda x: (x - v[1]) * (x - v[1])), lambda a, b: a + b) AS s2
  FROM (SELECT *, list_sort(list(pct_ratio) OVER (PARTITION BY export_id, sample)) AS v FROM ratios)
), stats AS (
  SELECT * EXCLUDE (v, x0, s1, s2), x0 + s1 / n_reps AS pct_mean,
         abs(pct_ratio - x0 - s1 / n_reps) AS deviation,
         CASE WHEN n_reps > 1 THEN 2.0 * sqrt(greatest((s2 - s1 * s1 / n_reps) / (n_reps - 1), 0.0)) END AS two_sd
  FROM folded
), flagged AS (
  SELECT *, CASE WHEN kept THEN '.' ELSE 'Yes' END AS outlier_well FROM (
    SELECT *, (pct_ratio = 0 OR coalesce(deviation < two_sd, false))
              AS kept FROM stats)
), pooled AS (
  SELECT export_id, sample,
         coalesce(CAST(CAST(sum(CAST(CAST(target_conc AS VARCHAR) AS DECIMAL(38,12))) FILTER (WHERE kept) AS VARCHAR) AS DOUBLE), 0.0)
           AS target_sum,
         coalesce(CAST(CAST(sum(CAST(CAST(ref_conc AS VARCHAR) AS DECIMAL(38,12))) FILTER (WHERE kept) AS VARCHAR) AS DOUBLE), 0.0)
           AS ref_sum,
         CAST(coalesce(sum(droplets) FILTER (WHERE kept), 0) AS BIGINT) AS droplets_sum,
         count(*) FILTER (WHERE kept) AS n_kept, count(*) AS n_all,
         CAST(CAST(sum(CAST(CAST(target_conc AS VARCHAR) AS DECIMAL(38,12))) AS VARCHAR) AS DOUBLE) / count(target_conc)
           AS target_mean_all, min(row_no) AS first_row,
         min(row_no) FILTER (WHERE kept) AS first_kept_row
  FROM flagged GROUP BY export_id, sample HAVING count(*) FILTER (WHERE kept) > 0
), ctl AS (
  SELECT export_id, target_mean_all AS ctl_mean, target_sum AS background, n_kept, n_all
  FROM pooled WHERE sample = 'Negative'
), corrected AS (
  SELECT p.*, c.ctl_mean, c.background, c.export_id IS NOT NULL AS has_control,
         CASE WHEN c.export_id IS NULL THEN NULL
              WHEN p.sample = 'Negative' AND p.n_kept = p.n_all THEN 0.0
              ELSE p.target_sum - p.n_kept * c.ctl_mean END AS corr_target_raw
  FROM pooled p LEFT JOIN ctl c ON p.export_id = c.export_id
), cratios AS (
  SELECT *, corr_target_raw / nullif(ref_sum, 0) AS corr_ratio_raw,
         corr_target_raw / nullif(ref_sum, 0) * 100.0 AS corr_pct_ratio_raw,
         corr_target_raw / nullif(ref_sum, 0) * 100.0 * CAST(0.89 AS DOUBLE) AS corr_pct_is_raw
  FROM corrected
), summary AS (
  SELECT *,
    CASE WHEN status = 'no_control' THEN NULL WHEN status = 'nd' THEN corr_target_raw
         WHEN corr_target_raw > 0 THEN corr_target_raw ELSE 0.0 END AS corr_target,
    CASE WHEN status = 'no_control' OR status = 'nd' THEN NULL
         WHEN corr_pct_ratio_raw > 0 THEN corr_pct_ratio_raw ELSE 0.0 END AS corr_pct_ratio,
    CASE WHEN status = 'no_control' OR status = 'nd' THEN NULL
         WHEN corr_pct_is_raw > 0 THEN corr_pct_is_raw ELSE 0.0 END AS corr_pct_is,
    row_number() OVER (PARTITION BY export_id ORDER BY first_row, sample) AS sample_pos
  FROM (SELECT *, CASE WHEN NOT has_control THEN 'no_control'
                       WHEN corr_target_raw > 0 AND ref_sum = 0 THEN 'nd' ELSE 'ok' END AS status
        FROM cratios)
)
"""


CORRECTED_CHAIN_SQL = chain_sql("dye")
POSITION_CHAIN_SQL = chain_sql("dye", "position")
BASIC_CHAIN_SQL = chain_sql("target")

SPLIT_CHANNELS_SQL = CORRECTED_CHAIN_SQL + "SELECT export_id, row_no, well, sample, channel, conc, droplets FROM ch"
CHANNEL_ORDINAL_SQL = (
    CORRECTED_CHAIN_SQL
    + "SELECT export_id, row_no, dye, row_number() OVER (PARTITION BY export_id, dye ORDER BY row_no) AS ordinal FROM ch"
)
PAIR_BY_WELL_SQL = CORRECTED_CHAIN_SQL + "SELECT * FROM wells"
PAIR_BY_POSITION_SQL = (
    CORRECTED_CHAIN_SQL
    + """, ord AS (
  SELECT *, row_number() OVER (PARTITION BY export_id, channel ORDER BY row_no) AS ordinal FROM ch
)
SELECT coalesce(r.export_id, t.export_id) AS export_id, coalesce(r.ordinal, t.ordinal) AS ordinal,
       r.well, r.sample, r.droplets, t.conc AS target_conc, r.conc AS ref_conc
FROM (SELECT * FROM ord WHERE channel = 'ref') r
FULL OUTER JOIN (SELECT * FROM ord WHERE channel = 'target') t
  ON r.export_id = t.export_id AND r.ordinal = t.ordinal"""
)
REJECTED_WELLS_SQL = (
    CORRECTED_CHAIN_SQL
    + "SELECT export_id, well, reason, n_target + n_ref AS n_rows FROM groups WHERE reason IS NOT NULL"
)
WELL_RATIOS_SQL = (
    CORRECTED_CHAIN_SQL
    + "SELECT export_id, well, sample, row_no, target_conc, ref_conc, droplets, ratio, pct_ratio, pct_is FROM ratios"
)
REPLICATE_STATS_SQL = (
    CORRECTED_CHAIN_SQL + "SELECT export_id, well, sample, pct_ratio, n_reps, pct_mean, two_sd FROM stats"
)
FLAG_OUTLIERS_SQL = (
    CORRECTED_CHAIN_SQL
    + "SELECT export_id, well, sample, row_no, target_conc, ref_conc, droplets, pct_ratio, pct_is, pct_mean, two_sd, "
    "kept, outlier_well FROM flagged"
)
KEPT_WELLS_SQL = (
    CORRECTED_CHAIN_SQL
    + "SELECT export_id, well, sample, row_no, target_conc, ref_conc, droplets, pct_ratio FROM flagged WHERE kept"
)
LOW_DROPLETS_SQL = (
    CORRECTED_CHAIN_SQL
    + "SELECT export_id, well, sample, droplets, coalesce(droplets < 12000, false) AS low, "
    "CASE WHEN droplets < 12000 THEN CAST(droplets AS VARCHAR) ELSE '.' END AS droplets_label FROM wells"
)
POOL_REPLICATES_SQL = CORRECTED_CHAIN_SQL + "SELECT * FROM pooled"
POOLED_RATIOS_SQL = (
    CORRECTED_CHAIN_SQL
    + """SELECT export_id, sample, target_sum, ref_sum, target_sum / nullif(ref_sum, 0) AS ratio,
       target_sum / nullif(ref_sum, 0) * 100.0 AS pct_ratio,
       target_sum / nullif(ref_sum, 0) * 100.0 * CAST(0.89 AS DOUBLE) AS pct_is,
       CASE WHEN ref_sum = 0 AND target_sum > 0 THEN 'inf' WHEN ref_sum = 0 AND target_sum = 0 THEN 'nan' END
         AS undefined
FROM pooled"""
)
NUMBER_SAMPLES_SQL = (
    BASIC_CHAIN_SQL
    + "SELECT export_id, sample, first_kept_row, "
    "row_number() OVER (PARTITION BY export_id ORDER BY first_kept_row, sample) AS sample_no FROM pooled"
)
REPORT_ORDER_SQL = (
    CORRECTED_CHAIN_SQL
    + "SELECT export_id, sample, first_row, "
    "row_number() OVER (PARTITION BY export_id ORDER BY first_row, sample) AS sample_pos FROM pooled"
)
CONTROL_LEVELS_SQL = CORRECTED_CHAIN_SQL + "SELECT * FROM ctl"
ATTACH_CONTROL_SQL = CORRECTED_CHAIN_SQL + "SELECT export_id, sample, n_kept, target_sum, ctl_mean FROM corrected"
CORRECT_BACKGROUND_SQL = (
    CORRECTED_CHAIN_SQL + "SELECT export_id, sample, target_sum, n_kept, ctl_mean, corr_target_raw FROM corrected"
)
CORRECTED_RATIOS_SQL = (
    CORRECTED_CHAIN_SQL
    + "SELECT export_id, sample, corr_target_raw, ref_sum, corr_ratio_raw, corr_pct_ratio_raw, corr_pct_is_raw "
    "FROM cratios"
)
SUMMARY_CORRECTED_SQL = CORRECTED_CHAIN_SQL + "SELECT " + ", ".join(SUMMARY_CORRECTED_COLUMNS) + " FROM summary"
CORRECTED_SUMMARY_BY_POSITION_SQL = (
    POSITION_CHAIN_SQL + "SELECT " + ", ".join(SUMMARY_CORRECTED_COLUMNS) + " FROM summary"
)
SUMMARY_BASIC_SQL = (
    BASIC_CHAIN_SQL
    + """SELECT export_id,
       row_number() OVER (PARTITION BY export_id ORDER BY first_kept_row, sample) AS sample_no, sample,
       CAST(trunc(target_sum) AS BIGINT) AS bcr_abl1_copies, CAST(trunc(ref_sum) AS BIGINT) AS abl1_copies,
       round_even(target_sum / nullif(ref_sum, 0) * 10000.0, 0) / 10000.0 AS ratio,
       round_even(target_sum / nullif(ref_sum, 0) * 100.0 * 10000.0, 0) / 10000.0 AS pct_ratio,
       CASE WHEN ref_sum = 0 AND target_sum > 0 THEN 'inf' WHEN ref_sum = 0 AND target_sum = 0 THEN 'nan' END
         AS undefined,
       droplets_sum
FROM pooled"""
)


def blank_sample_sql(expr: str) -> str:
    """SQL predicate: null, empty or all-white-space text."""
    return f"({expr} IS NULL OR {_strip_sql(expr)} = '')"

