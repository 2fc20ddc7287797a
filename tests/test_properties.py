"""Laws of the analysis on generated plates (hypothesis)."""

from __future__ import annotations

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from platescope.config import CORRECTED
from platescope.plans.chain import Analysis
from tests import plates

CONC = st.sampled_from(["0", "0.5", "1", "2.25", "10", "12.5", "40", "100", "250", "No Call", ""])
SAMPLE = st.sampled_from(["S1", "S2", "S3", "S4", "Negative"])


@st.composite
def plate(draw):
    n = draw(st.integers(min_value=2, max_value=14))
    wells = []
    for i in range(n):
        wells.append(
            (
                f"{'ABCDEFGH'[i % 8]}{i // 8 + 1:02d}",
                draw(SAMPLE),
                draw(CONC),
                draw(CONC),
                draw(st.integers(min_value=9000, max_value=20000)),
            )
        )
    return wells


SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def summary_rows(df):
    return sorted(map(tuple, df.collect()), key=str)


@SETTINGS
@given(wells=plate(), parts=st.integers(min_value=1, max_value=5))
def test_results_do_not_depend_on_partitioning_or_row_order(spark, wells, parts):
    df = plates.frame(spark, plates.channel_rows(wells))
    a = summary_rows(Analysis(df, CORRECTED).summary_corrected)
    shuffled = df.orderBy(F.rand(parts)).repartition(parts)
    b = summary_rows(Analysis(shuffled, CORRECTED).summary_corrected)
    assert a == b


@SETTINGS
@given(wells=plate())
def test_every_well_is_kept_or_flagged_and_corrected_values_are_not_negative(spark, wells):
    a = Analysis(plates.frame(spark, plates.channel_rows(wells)), CORRECTED)
    flagged = a.flagged.collect()
    assert len(flagged) == a.wells.count()
    assert all(isinstance(r["kept"], bool) for r in flagged)
    for r in a.summary_corrected.collect():
        for c in ("corr_target", "corr_pct_ratio", "corr_pct_is"):
            assert r[c] is None or r[c] >= 0


@SETTINGS
@given(wells=plate())
def test_zero_control_leaves_pooled_ratios(spark, wells):
    wells = [(w, s, "0" if s == "Negative" else f, h, d) for w, s, f, h, d in wells]
    wells.append(("H12", "Negative", "0", "100", 15000))
    a = Analysis(plates.frame(spark, plates.channel_rows(wells)), CORRECTED)
    for r in a.corrected.where("status = 'ok' AND ref_sum > 0").collect():
        pooled = r["target_sum"] / r["ref_sum"] * 100.0
        assert r["corr_pct_ratio"] == pytest.approx(pooled)


@SETTINGS
@given(wells=plate())
def test_pairings_agree_on_well_formed_plates(spark, wells):
    df = plates.frame(spark, plates.channel_rows(wells))
    by_well = summary_rows(Analysis(df, CORRECTED).summary_corrected)
    by_position = summary_rows(Analysis(df, CORRECTED, "position").summary_corrected)
    assert by_well == by_position


@SETTINGS
@given(wells=plate(), parts=st.integers(min_value=2, max_value=6))
def test_replicate_statistics_are_the_same_bits_under_any_partitioning(spark, wells, parts):
    df = plates.frame(spark, plates.channel_rows(wells))
    cols = ["export_id", "well", "pct_mean", "two_sd", "kept"]
    a = sorted(map(tuple, Analysis(df, CORRECTED).flagged.select(*cols).collect()), key=str)
    shuffled = df.orderBy(F.rand(parts + 7)).repartition(parts)
    b = sorted(map(tuple, Analysis(shuffled, CORRECTED).flagged.select(*cols).collect()), key=str)
    assert a == b
