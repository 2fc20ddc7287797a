"""Background and drift per control lot, on made-up control levels."""

from datetime import datetime

from platescope.plans.history import lot_drift


def test_drift_is_the_slope_per_day(spark):
    day = lambda n: datetime(2025, 3, n, 12)
    controls = spark.createDataFrame(
        [(1, 1.0, 2.0), (2, 2.0, 4.0), (3, None, 6.0), (4, 5.0, 5.0), (5, 7.0, 7.0), (6, 9.0, 9.0)],
        "export_id long, ctl_mean double, background double",
    )
    exports = spark.createDataFrame(
        [(1, 10, day(1)), (2, 20, day(3)), (3, 30, day(9)), (4, 40, day(5)), (5, 50, day(5))],
        "export_id long, plate_id long, run_ts timestamp",
    )
    lots = spark.createDataFrame([(10, "a"), (20, "a"), (30, "a"), (40, None)], "plate_id long, control_lot string")
    got = {r.control_lot: tuple(r)[1:] for r in lot_drift(controls, exports, lots).collect()}
    assert got == {
        "a": (3, day(1), day(9), 1.5, 2.0, 4.0, 0.5),
        None: (2, day(5), day(5), 6.0, 7.0, 6.0, None),
    }
