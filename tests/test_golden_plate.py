"""The golden plate and its malformed variants, for both profiles."""

from __future__ import annotations

import pytest

from platescope.config import BASIC, CORRECTED
from platescope.operators import sections
from platescope.plans.chain import Analysis
from platescope.plans.legacy import legacy_summary
from tests import plates


def by_sample(df, key="sample"):
    return {r[key]: r.asDict() for r in df.collect()}


def test_corrected_summary(spark):
    a = Analysis(plates.golden(spark), CORRECTED)
    s = by_sample(a.summary_corrected)
    assert set(s) == {"S1", "S2", "S4", "S5", "Negative"}
    assert [k for k, _ in sorted(s.items(), key=lambda kv: kv[1]["sample_pos"])] == ["S1", "S2", "S4", "S5", "Negative"]
    assert s["S1"]["target_sum"] == 50 and s["S1"]["corr_target"] == pytest.approx(45)
    assert s["S1"]["ref_sum"] == 500 and s["S1"]["corr_pct_ratio"] == pytest.approx(9.0)
    assert s["S1"]["corr_pct_is"] == pytest.approx(8.01) and s["S1"]["droplets_sum"] == 68999
    assert s["S2"]["corr_target"] == pytest.approx(8) and s["S2"]["corr_pct_ratio"] == pytest.approx(2.0)
    assert s["S2"]["corr_pct_is"] == pytest.approx(1.78)
    assert s["S4"]["status"] == "nd" and s["S4"]["target_sum"] == 5.5 and s["S4"]["corr_target"] == pytest.approx(3.5)
    assert s["S4"]["corr_pct_ratio"] is None and s["S4"]["corr_pct_is"] is None
    assert s["S5"]["corr_target"] == 0 and s["S5"]["corr_pct_ratio"] == 0
    assert s["Negative"]["target_sum"] == 2 and s["Negative"]["corr_target"] == 0.0
    assert all(r["status"] in ("ok", "nd") for r in s.values())


def test_control_levels_subtract_mean_print_sum(spark):
    a = Analysis(plates.golden(spark), CORRECTED)
    c = a.corrected.where("sample = 'Negative'").first()
    assert c["ctl_mean"] == pytest.approx(1.0)
    assert c["background"] == pytest.approx(2.0)


def test_outliers_and_low_droplets(spark):
    a = Analysis(plates.golden(spark), CORRECTED)
    out = sections.outlier_section(a.flagged, "corrected")
    assert sorted(r["well"] for r in out.collect()) == ["A01", "A09", "B02", "B03"]
    wells = {r["well"]: r for r in sections.well_section(a.flagged, "corrected").collect()}
    assert wells["A04"]["droplets_low"] == "11999" and wells["A05"]["droplets_low"] == "."
    assert wells["A04"]["outlier_well"] == "." and wells["A01"]["outlier_well"] == "Yes"
    assert [wells[w]["report_pos"] for w in ["A01", "A02", "B05"]] == [1, 2, 17]


def test_basic_summary(spark):
    a = Analysis(plates.golden(spark), BASIC)
    s = by_sample(a.summary_basic)
    order = [k for k, _ in sorted(s.items(), key=lambda kv: kv[1]["sample_no"])]
    assert order == ["S2", "S1", "S4", "S5", "Negative"]
    assert (s["S2"]["bcr_abl1_copies"], s["S2"]["abl1_copies"], s["S2"]["ratio"], s["S2"]["pct_ratio"]) == (
        10,
        400,
        0.025,
        2.5,
    )
    assert (s["S1"]["ratio"], s["S1"]["pct_ratio"], s["S1"]["droplets_sum"]) == (0.1, 10.0, 68999)
    assert s["S4"]["bcr_abl1_copies"] == 5 and s["S4"]["ratio"] is None and s["S4"]["undefined"] == "inf"
    assert s["S5"]["ratio"] == 0.0 and s["S5"]["undefined"] is None
    assert (s["Negative"]["ratio"], s["Negative"]["pct_ratio"]) == (0.01, 1.0)


def test_basic_wells_round_half_even(spark):
    a = Analysis(plates.golden(spark), BASIC)
    wells = {r["well"]: r for r in sections.well_section(a.flagged, "basic", BASIC).collect()}
    assert wells["A11"]["bcr_abl1"] == 2 and wells["B04"]["bcr_abl1"] == 0 and wells["B05"]["bcr_abl1"] == 2


def test_legacy_summary_borrows_denominators(spark):
    a = Analysis(plates.golden(spark), CORRECTED, "position")
    s = by_sample(legacy_summary(a.samples))
    assert s["S1"]["corr_pct_ratio"] == pytest.approx(11.25)
    assert s["S2"]["corr_pct_ratio"] == pytest.approx(1.6)


def _without(wells, *names):
    return [w for w in wells if w[0] not in names]


@pytest.mark.parametrize("change", ["drop", "rename"])
def test_no_control(spark, change):
    wells = (
        _without(plates.GOLDEN, "B04", "B05")
        if change == "drop"
        else [(w, "negative" if s == "Negative" else s, f, h, d) for w, s, f, h, d in plates.GOLDEN]
    )
    s = Analysis(plates.frame(spark, plates.channel_rows(wells)), CORRECTED).summary_corrected.collect()
    assert s and all(r["status"] == "no_control" for r in s)
    assert all(r["corr_target"] is None and r["corr_pct_is"] is None for r in s)


def test_lone_control_well_is_flagged(spark):
    wells = _without(plates.GOLDEN, "B05")
    s = Analysis(plates.frame(spark, plates.channel_rows(wells)), CORRECTED).summary_corrected.collect()
    assert all(r["status"] == "no_control" for r in s)


def test_missing_fam_row(spark):
    rows = [r for r in plates.channel_rows(plates.GOLDEN) if not (r[3] == "A02" and r[6] == "FAM")]
    a = Analysis(plates.frame(spark, rows), CORRECTED)
    w = {r["well"]: r for r in a.flagged.collect()}
    assert w["A02"]["target_conc"] is None and w["A02"]["pct_ratio"] == 0.0 and w["A02"]["kept"]
    p = Analysis(plates.frame(spark, rows), CORRECTED, "position").flagged
    shifted = {r["well"]: r["target_conc"] for r in p.collect()}
    assert shifted["A02"] == 10.0 and shifted["A03"] == 10.0 and shifted["A09"] == 3.0


@pytest.mark.parametrize("text", ["", "NaN", "No Call", "#DIV/0!", "1,5", None])
def test_unreadable_concentration(spark, text):
    rows = [
        r[:7] + (text,) + r[8:] if (r[3] == "A03" and r[6] == "FAM") else r for r in plates.channel_rows(plates.GOLDEN)
    ]
    w = {r["well"]: r for r in Analysis(plates.frame(spark, rows), CORRECTED).flagged.collect()}
    assert w["A03"]["target_conc"] is None and w["A03"]["pct_ratio"] == 0.0 and w["A03"]["kept"]


def test_padded_concentration_is_read(spark):
    rows = [r[:7] + ("  10.0 ",) + r[8:] if (r[3] == "A03" and r[6] == "FAM") else r for r in plates.channel_rows(plates.GOLDEN)]
    w = {r["well"]: r for r in Analysis(plates.frame(spark, rows), CORRECTED).flagged.collect()}
    assert w["A03"]["target_conc"] == 10.0


def test_rejected_wells(spark):
    rows = plates.channel_rows(plates.GOLDEN)
    rows = [r[:4] + ("  ",) + r[5:] if r[3] == "A06" else r for r in rows]
    extra = (1, 10, 99, "A07", "S1", "FAM", "FAM", "10", 15000, plates.LANDED)
    a = Analysis(plates.frame(spark, rows + [extra]), CORRECTED)
    rej = {r["well"]: (r["reason"], r["n_rows"]) for r in a.rejected.collect()}
    assert rej == {"A06": ("no_sample", 2), "A07": ("repeated_channel", 3)}
    wells = {r["well"] for r in a.wells.collect()}
    assert "A06" not in wells and "A07" not in wells and len(wells) == 15


def test_third_dye_and_droplet_source(spark):
    rows = plates.channel_rows(plates.GOLDEN)
    rows = [r[:8] + (11000,) + r[9:] if (r[3] == "A03" and r[6] == "FAM") else r for r in rows]
    rows.append((1, 10, 200, "A03", "S1", "Cy5", "Cy5", "999", 1, plates.LANDED))
    w = {r["well"]: r for r in Analysis(plates.frame(spark, rows), CORRECTED).wells.collect()}
    assert w["A03"]["droplets"] == 15000 and w["A03"]["target_conc"] == 10.0


def test_gene_names_in_target(spark):
    df = plates.frame(spark, plates.channel_rows(plates.GOLDEN, fam_label="BCR-ABL1", hex_label="ABL1"))
    assert Analysis(df, BASIC).summary_basic.count() == 0
    assert Analysis(df, CORRECTED).summary_corrected.count() == 5


def test_plates_are_independent(spark):
    one = plates.channel_rows(plates.GOLDEN, export_id=1, plate_id=10)
    other = [(w, s, str(float(f) * 3), h, d) for w, s, f, h, d in plates.GOLDEN]
    two = plates.channel_rows(other, export_id=2, plate_id=10)
    both = Analysis(plates.frame(spark, one + two), CORRECTED).summary_corrected
    alone = Analysis(plates.frame(spark, one), CORRECTED).summary_corrected
    assert sorted(map(tuple, both.where("export_id = 1").collect())) == sorted(map(tuple, alone.collect()))


def test_repeated_landings_count_once(spark):
    rows = plates.channel_rows(plates.GOLDEN)
    again = [r[:9] + (plates.later(r[9], 5),) for r in rows[:10]]
    a = Analysis(plates.frame(spark, rows + rows[:6] + again), CORRECTED).summary_corrected
    b = Analysis(plates.frame(spark, rows), CORRECTED).summary_corrected
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
