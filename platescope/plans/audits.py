"""Per-export quality audits over ``well_channels``.

Every audit here aggregates export-clustered rows from the analysis chain, so
the per-export work runs after the one exchange on ``export_id``; the joins
between per-export aggregates are between tables partitioned the same way.
Grouping on a value that may be hot (a concentration text such as 'No Call')
is planned with partial aggregation before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platescope.config import CORRECTED
from platescope.functions import matches_ignoring_case_and_space
from platescope.operators import pairing, qc
from platescope.operators.pooling import align_by_rank, by_export, exact_sum
from platescope.plans.analysis import CORRECTED_CHAIN_SQL, _strip_sql, latest_sql
from platescope.plans.chain import Analysis
from platescope.sources import tables
from platescope.sources.landing import collapse_repeats


def _a(spark: SparkSession, tables_dir: str, how: str = "well") -> Analysis:
    return Analysis(tables.well_channels(spark, tables_dir), CORRECTED, how)


def export_quality(a: Analysis, raw: DataFrame) -> DataFrame:
    """One quality line per export of the raw rows (plate_qc_summary).

    Written as one linear pipeline over the well groups, so the channel rows
    are scanned, collapsed and shuffled once: quarantined wells travel with
    the analysable ones under a null sample (which no analysable well has),
    replicate flags and per-sample pools are computed as in the analysis, and
    one aggregate per export counts them. Only the list of exports (two
    columns) is read separately, to include exports without channel rows.
    """
    p = a.params
    usable = F.col("reason").isNull()
    groups = a.well_groups.withColumn("sample", F.when(usable, F.col("sample")))
    flagged = qc.flagged_wells(groups, p)
    kept = F.col("kept")
    samples = flagged.groupBy("export_id", "sample").agg(
        F.count(F.lit(1)).alias("n_all"),
        F.count_if(kept).alias("n_kept"),
        F.count_if(F.col("droplets") < p.min_droplets).alias("n_low"),
        F.count_if(F.col("reason").isNotNull()).alias("n_rejected"),
        F.sum("n_unreadable").alias("n_unreadable"),
        F.coalesce(exact_sum(F.when(kept, F.col("target_conc"))), F.lit(0.0)).alias("target_sum"),
        F.coalesce(exact_sum(F.when(kept, F.col("ref_conc"))), F.lit(0.0)).alias("ref_sum"),
        (exact_sum(F.col("target_conc")) / F.count("target_conc")).alias("target_mean_all"),
    )
    pooled = F.col("sample").isNotNull() & (F.col("n_kept") > 0)
    is_ctl = F.col("sample") == F.lit(p.control)
    ctl = F.max(F.when(is_ctl & pooled, F.col("target_mean_all"))).over(by_export())
    has_ctl = F.max(is_ctl & pooled).over(by_export())
    corr = F.when(is_ctl & (F.col("n_kept") == F.col("n_all")), F.lit(0.0)).otherwise(
        F.col("target_sum") - F.col("n_kept") * F.col("_ctl")
    )
    nd = F.col("_has_ctl") & (corr > 0) & (F.col("ref_sum") == 0)
    s = samples.withColumn("_ctl", ctl).withColumn("_has_ctl", F.coalesce(has_ctl, F.lit(False)))
    analysed = F.col("sample").isNotNull()
    per_export = s.groupBy("export_id").agg(
        F.sum(F.when(analysed, F.col("n_all"))).alias("n_wells"),
        F.sum("n_rejected").alias("n_rejected"),
        F.sum(F.when(analysed, F.col("n_all") - F.col("n_kept"))).alias("n_flagged"),
        F.sum(F.when(analysed, F.col("n_low"))).alias("n_low"),
        F.count_if(pooled).alias("n_samples"),
        F.count_if(pooled & nd).alias("n_nd"),
        F.max("_has_ctl").alias("has_control"),
        F.sum("n_unreadable").alias("n_unreadable_conc"),
    )
    exports = raw.groupBy("export_id").agg(F.min("plate_id").alias("plate_id"))
    out = exports.join(per_export, "export_id", "left")
    zero = F.lit(0).cast("long")
    counts = ["n_wells", "n_rejected", "n_flagged", "n_low", "n_samples", "n_nd"]
    return out.select(
        "export_id",
        "plate_id",
        *[F.coalesce(F.col(c).cast("long"), zero).alias(c) for c in counts],
        F.when(F.coalesce(F.col("has_control"), F.lit(False)), F.lit("ok")).otherwise(F.lit("no_control")).alias(
            "control_status"
        ),
        F.coalesce(F.col("n_unreadable_conc").cast("long"), zero).alias("n_unreadable_conc"),
    )


def plate_qc_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One quality line per export: wells, rejected, flagged, low, samples, ND, control, unreadable."""
    raw = tables.well_channels(spark, tables_dir)
    return export_quality(Analysis(raw, CORRECTED), raw)


def no_control_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exports with wells but no usable control, and why: 'missing' or 'all_flagged'."""
    is_ctl = F.col("sample") == CORRECTED.control
    g = _a(spark, tables_dir).flagged.groupBy("export_id").agg(
        F.count_if(is_ctl).alias("n_control_wells"), F.count_if(is_ctl & F.col("kept")).alias("n_control_kept")
    )
    return g.where(F.col("n_control_kept") == 0).select(
        "export_id",
        F.when(F.col("n_control_wells") == 0, F.lit("missing")).otherwise(F.lit("all_flagged")).alias("reason"),
        "n_control_wells",
    )


def control_name_lookalikes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sample names that equal the control's only after trimming and case folding."""
    w = _a(spark, tables_dir).wells
    hit = (F.col("sample") != CORRECTED.control) & matches_ignoring_case_and_space(F.col("sample"), CORRECTED.control)
    return w.where(hit).groupBy("export_id", "sample").agg(F.count(F.lit(1)).alias("n_wells"))


def pairing_disagreements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exports where positional pairing gives other wells than pairing by label.

    Both pairings are stacked, tagged by side, and compared per well label in
    one aggregate; a second aggregate counts per export. Both group on keys
    that start with export_id, so they run on the chain's partitioning with
    no join and no further exchange.
    """
    a = _a(spark, tables_dir)
    cols = ["export_id", "well", "sample", "target_conc", "ref_conc"]
    by_well = a.wells.select(*cols, F.lit("w").alias("side"))
    by_position = pairing.pair_by_position(a.channels).select(*cols, F.lit("p").alias("side"))
    both = by_well.unionByName(by_position)
    on_w, on_p = F.col("side") == "w", F.col("side") == "p"
    values = F.struct("sample", "target_conc", "ref_conc")
    labels = both.groupBy("export_id", "well").agg(
        F.count_if(on_w).alias("n_w"),
        F.count_if(on_p).alias("n_p"),
        F.max(F.when(on_w, values)).alias("w"),
        F.max(F.when(on_p, values)).alias("p"),
    )
    same = (
        (F.col("n_w") == 1)
        & (F.col("n_p") == 1)
        & F.col("p.sample").eqNullSafe(F.col("w.sample"))
        & F.col("p.target_conc").eqNullSafe(F.col("w.target_conc"))
        & F.col("p.ref_conc").eqNullSafe(F.col("w.ref_conc"))
    )
    disagree = F.when(F.col("well").isNull(), F.col("n_p")).when(same, F.lit(0)).otherwise(F.lit(1))
    per_export = labels.groupBy("export_id").agg(
        F.sum("n_w").cast("long").alias("n_wells"),
        F.sum("n_p").cast("long").alias("n_pairs"),
        F.sum(disagree).cast("long").alias("n_disagree"),
    )
    return per_export.where(F.col("n_disagree") > 0)


def legacy_ratio_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which samples the positional index alignment would divide by another sample's ABL1.

    The numerator list is ordered by first well, the denominator list by first
    kept well; the i-th of one is divided by the i-th of the other.
    """
    c = _a(spark, tables_dir).corrected.where(F.col("has_control"))
    j = align_by_rank(c, ["first_row", "sample"], ["first_kept_row", "sample"], ["sample", "ref_sum"])
    legacy = F.try_divide(F.col("corr_target_raw"), F.col("den_ref_sum")) * F.lit(100.0)
    return j.select(
        "export_id",
        "sample",
        F.col("corr_pct_ratio_raw").alias("own_pct_ratio"),
        legacy.alias("legacy_pct_ratio"),
        F.col("den_sample").alias("denominator_sample"),
        (F.col("den_sample") != F.col("sample")).alias("differs"),
    )


def channel_label_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exports whose target column holds gene names, unreadable by the basic profile."""
    rows = collapse_repeats(tables.well_channels(spark, tables_dir), ["target", "dye"])
    pair = ["FAM", "HEX"]
    g = rows.groupBy("export_id").agg(
        F.count_if(F.col("dye").isin(*pair)).alias("n_dye_rows"),
        F.count_if(F.col("target").isin(*pair)).alias("n_target_rows"),
        F.count_if(~F.col("target").eqNullSafe(F.col("dye"))).alias("n_mismatch"),
    )
    return g.withColumn("basic_usable", F.col("n_target_rows") > 0)


def duplicate_channel_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated landings per export: exact repeats and repeats that landed again later."""
    raw = tables.well_channels(spark, tables_dir)
    distinct_rows = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("copies"))
    per_row = distinct_rows.groupBy("export_id", "row_no").agg(
        F.sum("copies").alias("landed"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_distinct("ingest_ts").alias("n_ts"),
        F.min("ingest_ts").alias("first_ts"),
        F.max("ingest_ts").alias("last_ts"),
    )
    g = per_row.groupBy("export_id").agg(
        F.sum("landed").cast("long").alias("n_landed"),
        F.count(F.lit(1)).alias("n_sheet_rows"),
        F.sum("distinct_rows").cast("long").alias("n_distinct"),
        F.sum(F.col("n_ts") - 1).cast("long").alias("n_late_repeats"),
        F.min("first_ts").alias("first_landed"),
        F.max("last_ts").alias("last_landed"),
    )
    return g.select(
        "export_id",
        "n_landed",
        "n_sheet_rows",
        (F.col("n_landed") - F.col("n_distinct")).alias("n_exact_repeats"),
        "n_late_repeats",
        "first_landed",
        "last_landed",
    )


def control_outlier_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exports whose control lost wells to the outlier rule and no longer corrects to zero."""
    c = _a(spark, tables_dir).corrected
    return c.where((F.col("sample") == CORRECTED.control) & (F.col("n_kept") < F.col("n_all"))).select(
        "export_id",
        "n_all",
        "n_kept",
        "ctl_mean",
        F.col("target_sum").alias("background"),
        F.col("corr_target_raw").alias("control_corr"),
    )


def clamped_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Samples whose corrected target went negative and is reported as zero."""
    c = _a(spark, tables_dir).corrected
    return c.where(F.col("has_control") & (F.col("corr_target_raw") < 0)).select(
        "export_id", "sample", "target_sum", "n_kept", "ctl_mean", "corr_target_raw"
    )


def droplet_mismatch_wells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wells whose FAM and HEX rows report different droplet counts (HEX is used)."""
    g = _a(spark, tables_dir).well_groups.where(F.col("reason").isNull())
    both = (F.col("n_target") == 1) & (F.col("n_ref") == 1)
    return g.where(both & ~F.col("fam_droplets").eqNullSafe(F.col("hex_droplets"))).select(
        "export_id",
        "well",
        "fam_droplets",
        "hex_droplets",
        (F.col("hex_droplets") - F.col("fam_droplets")).alias("diff"),
    )


def unpaired_wells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wells with only one of the two channel rows."""
    g = _a(spark, tables_dir).well_groups.where(F.col("reason").isNull())
    missing = F.when(F.col("n_target") == 0, F.lit("FAM")).when(F.col("n_ref") == 0, F.lit("HEX"))
    return g.select("export_id", "well", "sample", missing.alias("missing")).where(F.col("missing").isNotNull())


def _sample_shapes(a: Analysis) -> DataFrame:
    return a.flagged.groupBy("export_id", "sample").agg(
        F.count(F.lit(1)).alias("n_reps"),
        F.min("pct_ratio").alias("min_pct"),
        F.max("pct_ratio").alias("max_pct"),
        F.count_if(F.col("kept")).alias("n_kept"),
    )


def unflaggable_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Samples of 2 to 5 differing wells: too few for the 2 SD rule ever to flag one."""
    s = _sample_shapes(_a(spark, tables_dir))
    return s.where(F.col("n_reps").between(2, 5) & (F.col("min_pct") < F.col("max_pct"))).select(
        "export_id", "sample", "n_reps", "min_pct", "max_pct"
    )


def dropped_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Samples with no kept well, which vanish from every summary, and why."""
    s = _sample_shapes(_a(spark, tables_dir)).where(F.col("n_kept") == 0)
    reason = (
        F.when(F.col("n_reps") == 1, F.lit("single_well"))
        .when((F.col("min_pct") == F.col("max_pct")) & (F.col("min_pct") != 0), F.lit("identical"))
        .otherwise(F.lit("all_flagged"))
    )
    return s.select("export_id", "sample", "n_reps", reason.alias("reason"))


def unreadable_concentrations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tally of concentration texts that are not plain decimals, per exact text."""
    ch = _a(spark, tables_dir).channels.where(F.col("conc").isNull())
    return ch.groupBy("conc_raw").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("export_id").alias("n_exports")
    )


# ---------------------------------------------------------------- reference SQL

PLATE_QC_SUMMARY_SQL = (
    CORRECTED_CHAIN_SQL
    + """, ex AS (SELECT export_id, min(plate_id) AS plate_id FROM well_channels GROUP BY export_id),
g AS (SELECT export_id, count(*) FILTER (WHERE reason IS NULL) AS n_wells,
             count(*) FILTER (WHERE reason IS NOT NULL) AS n_rejected FROM groups GROUP BY export_id),
f AS (SELECT export_id, count(*) FILTER (WHERE NOT kept) AS n_flagged,
             count(*) FILTER (WHERE droplets < 12000) AS n_low FROM flagged GROUP BY export_id),
s AS (SELECT export_id, count(*) AS n_samples, count(*) FILTER (WHERE status = 'nd') AS n_nd,
             bool_or(sample = 'Negative') AS has_control FROM summary GROUP BY export_id),
u AS (SELECT export_id, count(*) FILTER (WHERE conc IS NULL) AS n_unreadable_conc FROM ch GROUP BY export_id)
SELECT ex.export_id, ex.plate_id, coalesce(n_wells, 0) AS n_wells, coalesce(n_rejected, 0) AS n_rejected,
       coalesce(n_flagged, 0) AS n_flagged, coalesce(n_low, 0) AS n_low, coalesce(n_samples, 0) AS n_samples,
       coalesce(n_nd, 0) AS n_nd, CASE WHEN coalesce(has_control, false) THEN 'ok' ELSE 'no_control' END
         AS control_status, coalesce(n_unreadable_conc, 0) AS n_unreadable_conc
FROM ex LEFT JOIN g USING (export_id) LEFT JOIN f USING (export_id) LEFT JOIN s USING (export_id)
LEFT JOIN u USING (export_id)"""
)
NO_CONTROL_EXPORTS_SQL = (
    CORRECTED_CHAIN_SQL
    + """SELECT export_id, CASE WHEN n_control_wells = 0 THEN 'missing' ELSE 'all_flagged' END AS reason,
       n_control_wells
FROM (SELECT export_id, count(*) FILTER (WHERE sample = 'Negative') AS n_control_wells,
             count(*) FILTER (WHERE sample = 'Negative' AND kept) AS n_control_kept
      FROM flagged GROUP BY export_id)
WHERE n_control_kept = 0"""
)
CONTROL_NAME_LOOKALIKES_SQL = (
    CORRECTED_CHAIN_SQL
    + f"""SELECT export_id, sample, count(*) AS n_wells FROM wells
WHERE sample <> 'Negative' AND lower({_strip_sql('sample')}) = 'negative' GROUP BY export_id, sample"""
)
PAIRING_DISAGREEMENTS_SQL = (
    CORRECTED_CHAIN_SQL
    + """, ord AS (
  SELECT *, row_number() OVER (PARTITION BY export_id, channel ORDER BY row_no) AS ordinal FROM ch
), pairs AS (
  SELECT coalesce(r.export_id, t.export_id) AS export_id, r.well, r.sample, t.conc AS target_conc,
         r.conc AS ref_conc
  FROM (SELECT * FROM ord WHERE channel = 'ref') r
  FULL OUTER JOIN (SELECT * FROM ord WHERE channel = 'target') t
    ON r.export_id = t.export_id AND r.ordinal = t.ordinal
), p AS (
  SELECT export_id, well, count(*) AS p_n, any_value(sample) AS p_sample, any_value(target_conc) AS p_t,
         any_value(ref_conc) AS p_r
  FROM pairs WHERE well IS NOT NULL GROUP BY export_id, well
), lab AS (
  SELECT coalesce(p.export_id, w.export_id) AS export_id,
         NOT (w.export_id IS NOT NULL AND p.export_id IS NOT NULL AND p.p_n = 1
              AND p.p_sample IS NOT DISTINCT FROM w.sample AND p.p_t IS NOT DISTINCT FROM w.target_conc
              AND p.p_r IS NOT DISTINCT FROM w.ref_conc) AS disagree
  FROM p FULL OUTER JOIN wells w ON p.export_id = w.export_id AND p.well = w.well
), per_export AS (
  SELECT export_id, sum(n_pairs) AS n_pairs, sum(n_null) AS n_null, sum(n_dis) AS n_dis, sum(n_wells) AS n_wells
  FROM (
    SELECT export_id, count(*) AS n_pairs, count(*) FILTER (WHERE well IS NULL) AS n_null, 0 AS n_dis, 0 AS n_wells
    FROM pairs GROUP BY export_id
    UNION ALL SELECT export_id, 0, 0, count(*) FILTER (WHERE disagree), 0 FROM lab GROUP BY export_id
    UNION ALL SELECT export_id, 0, 0, 0, count(*) FROM wells GROUP BY export_id
  ) GROUP BY export_id
)
SELECT export_id, CAST(n_wells AS BIGINT) AS n_wells, CAST(n_pairs AS BIGINT) AS n_pairs,
       CAST(n_dis + n_null AS BIGINT) AS n_disagree
FROM per_export WHERE n_dis + n_null > 0"""
)
LEGACY_RATIO_DIFF_SQL = (
    CORRECTED_CHAIN_SQL
    + """, ranked AS (
  SELECT *, row_number() OVER (PARTITION BY export_id ORDER BY first_row, sample) AS num_rank,
         row_number() OVER (PARTITION BY export_id ORDER BY first_kept_row, sample) AS den_rank
  FROM cratios WHERE has_control
)
SELECT n.export_id, n.sample, n.corr_pct_ratio_raw AS own_pct_ratio,
       n.corr_target_raw / nullif(d.ref_sum, 0) * 100.0 AS legacy_pct_ratio,
       d.sample AS denominator_sample, d.sample <> n.sample AS differs
FROM ranked n LEFT JOIN ranked d ON n.export_id = d.export_id AND n.num_rank = d.den_rank"""
)
CHANNEL_LABEL_AUDIT_SQL = f"""
SELECT export_id, count(*) FILTER (WHERE dye IN ('FAM', 'HEX')) AS n_dye_rows,
       count(*) FILTER (WHERE target IN ('FAM', 'HEX')) AS n_target_rows,
       count(*) FILTER (WHERE target IS DISTINCT FROM dye) AS n_mismatch,
       count(*) FILTER (WHERE target IN ('FAM', 'HEX')) > 0 AS basic_usable
FROM (SELECT export_id, row_no, {latest_sql('target')} AS target, {latest_sql('dye')} AS dye
      FROM well_channels GROUP BY export_id, row_no)
GROUP BY export_id"""
DUPLICATE_CHANNEL_ROWS_SQL = """
WITH per_row AS (
  SELECT export_id, row_no, count(*) AS landed, count(DISTINCT ingest_ts) AS n_ts,
         min(ingest_ts) AS first_ts, max(ingest_ts) AS last_ts
  FROM well_channels GROUP BY export_id, row_no
), dist AS (
  SELECT export_id, count(*) AS n_distinct FROM (SELECT DISTINCT * FROM well_channels) GROUP BY export_id
)
SELECT p.export_id, CAST(sum(landed) AS BIGINT) AS n_landed, count(*) AS n_sheet_rows,
       CAST(sum(landed) - any_value(d.n_distinct) AS BIGINT) AS n_exact_repeats,
       CAST(sum(n_ts - 1) AS BIGINT) AS n_late_repeats, min(first_ts) AS first_landed, max(last_ts) AS last_landed
FROM per_row p JOIN dist d ON p.export_id = d.export_id GROUP BY p.export_id"""
CONTROL_OUTLIER_EXPORTS_SQL = (
    CORRECTED_CHAIN_SQL
    + """SELECT export_id, n_all, n_kept, ctl_mean, target_sum AS background, corr_target_raw AS control_corr
FROM corrected WHERE sample = 'Negative' AND n_kept < n_all"""
)
CLAMPED_SAMPLES_SQL = (
    CORRECTED_CHAIN_SQL
    + """SELECT export_id, sample, target_sum, n_kept, ctl_mean, corr_target_raw
FROM corrected WHERE has_control AND corr_target_raw < 0"""
)
DROPLET_MISMATCH_WELLS_SQL = (
    CORRECTED_CHAIN_SQL
    + """SELECT export_id, well, fam_droplets, hex_droplets, hex_droplets - fam_droplets AS diff
FROM groups WHERE reason IS NULL AND n_target = 1 AND n_ref = 1
  AND fam_droplets IS DISTINCT FROM hex_droplets"""
)
UNPAIRED_WELLS_SQL = (
    CORRECTED_CHAIN_SQL
    + """SELECT export_id, well, sample, CASE WHEN n_target = 0 THEN 'FAM' ELSE 'HEX' END AS missing
FROM groups WHERE reason IS NULL AND (n_target = 0 OR n_ref = 0)"""
)
_SHAPES = """, shapes AS (
  SELECT export_id, sample, count(*) AS n_reps, min(pct_ratio) AS min_pct, max(pct_ratio) AS max_pct,
         count(*) FILTER (WHERE kept) AS n_kept
  FROM flagged GROUP BY export_id, sample
)
"""
UNFLAGGABLE_SAMPLES_SQL = (
    CORRECTED_CHAIN_SQL
    + _SHAPES
    + "SELECT export_id, sample, n_reps, min_pct, max_pct FROM shapes WHERE n_reps BETWEEN 2 AND 5 AND min_pct < max_pct"
)
DROPPED_SAMPLES_SQL = (
    CORRECTED_CHAIN_SQL
    + _SHAPES
    + """SELECT export_id, sample, n_reps,
       CASE WHEN n_reps = 1 THEN 'single_well' WHEN min_pct = max_pct AND min_pct <> 0 THEN 'identical'
            ELSE 'all_flagged' END AS reason
FROM shapes WHERE n_kept = 0"""
)
UNREADABLE_CONCENTRATIONS_SQL = (
    CORRECTED_CHAIN_SQL
    + """SELECT conc_raw, count(*) AS n_rows, count(DISTINCT export_id) AS n_exports
FROM (SELECT l.export_id, l.conc AS conc_raw FROM landed l JOIN ch USING (export_id, row_no) WHERE ch.conc IS NULL)
GROUP BY conc_raw"""
)


# ---------------------------------------------------------------- plate positions

WELL_LABEL = r"^([A-P])0*([0-9]{1,2})$"


def well_position_effects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality by plate position across all exports, to spot edge or column effects.

    Well labels are read as a row letter and a column number ('A1' and 'A01'
    are the same position); labels that are not positions form their own
    group. Per position: wells analysed, the share flagged as outliers, the
    share under the droplet threshold and the mean percent ratio of wells with
    a reference reading above zero. Each position is a hot group by design;
    the aggregate is computed partially before its shuffle.
    """
    f = _a(spark, tables_dir).flagged
    label = F.upper(F.regexp_replace(F.col("well"), r"\s", ""))
    pos = f.select(
        F.regexp_extract(label, WELL_LABEL, 1).alias("row_letter"),
        F.regexp_extract(label, WELL_LABEL, 2).alias("col_text"),
        "kept",
        "droplets",
        "pct_ratio",
        "ref_conc",
    ).select(
        F.when(F.col("row_letter") != "", F.col("row_letter")).alias("row_letter"),
        F.when(F.col("col_text") != "", F.col("col_text").cast("int")).alias("col_no"),
        "kept",
        "droplets",
        "pct_ratio",
        "ref_conc",
    )
    g = pos.groupBy("row_letter", "col_no").agg(
        F.count(F.lit(1)).alias("n_wells"),
        F.count_if(~F.col("kept")).alias("n_flagged"),
        F.count_if(F.col("droplets") < CORRECTED.min_droplets).alias("n_low"),
        F.avg(F.when(F.col("ref_conc") > 0, F.col("pct_ratio"))).alias("mean_pct_ratio"),
    )
    return g.select(
        "row_letter",
        "col_no",
        "n_wells",
        (F.col("n_flagged") / F.col("n_wells")).alias("flagged_share"),
        (F.col("n_low") / F.col("n_wells")).alias("low_share"),
        "mean_pct_ratio",
    )


_LABEL_SQL = "upper(regexp_replace(well, '\\s', '', 'g'))"
WELL_POSITION_EFFECTS_SQL = (
    CORRECTED_CHAIN_SQL
    + f""", pos AS (
  SELECT nullif(regexp_extract({_LABEL_SQL}, '{WELL_LABEL}', 1), '') AS row_letter,
         CAST(nullif(regexp_extract({_LABEL_SQL}, '{WELL_LABEL}', 2), '') AS INTEGER) AS col_no,
         kept, droplets, pct_ratio, ref_conc
  FROM flagged
)
SELECT row_letter, col_no, count(*) AS n_wells,
       count(*) FILTER (WHERE NOT kept) / count(*) AS flagged_share,
       count(*) FILTER (WHERE droplets < 12000) / count(*) AS low_share,
       avg(CASE WHEN ref_conc > 0 THEN pct_ratio END) AS mean_pct_ratio
FROM pos GROUP BY row_letter, col_no"""
)
