"""Time-ordered numbering per key against a brute-force numbering (events made up for the test)."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from pyspark.sql import types as T

from platescope.operators.sequence import number_in_time_order

SCHEMA = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("eid", T.LongType()),
        T.StructField("v", T.DoubleType()),
    ]
)


def brute(rows):
    out = {}
    by_key = {}
    for r in rows:
        by_key.setdefault(r[0], []).append(r)
    for key, rs in by_key.items():
        rs.sort(key=lambda r: (r[1], r[2]))
        prev = None
        for i, r in enumerate(rs, 1):
            out[(key, r[2])] = (i, prev)
            prev = r[3]
    return out


def test_matches_brute_force_with_hot_key(spark):
    rng = random.Random(7)
    t0 = datetime(2025, 1, 1)
    rows = []
    eid = 0
    for key, n in [("hot", 600), ("a", 3), ("b", 1), ("c ", 40)]:
        for _ in range(n):
            eid += 1
            ts = t0 + timedelta(minutes=rng.randrange(0, 60 * 24 * 5))
            v = None if rng.random() < 0.1 else round(rng.random() * 10, 3)
            rows.append((key, ts, eid, v))
    # Same run time on several events: ties are broken by the event id.
    rows += [("hot", t0, 10_000 + i, float(i)) for i in range(5)]
    df = spark.createDataFrame(rows, SCHEMA).repartition(7)
    got = number_in_time_order(df, "name", "ts", "eid", "v", bucket_seconds=3600)
    result = {(r["name"], r["eid"]): (r["seq_no"], r["prev_value"]) for r in got.collect()}
    assert result == brute(rows)


def test_single_bucket_and_one_event_per_bucket_agree(spark):
    t0 = datetime(2025, 1, 1)
    rows = [("k", t0 + timedelta(hours=i), i, float(i)) for i in range(30)]
    df = spark.createDataFrame(rows, SCHEMA)
    wide = {(r["name"], r["eid"]): (r["seq_no"], r["prev_value"]) for r in number_in_time_order(df, "name", "ts", "eid", "v", 10**9).collect()}
    narrow = {(r["name"], r["eid"]): (r["seq_no"], r["prev_value"]) for r in number_in_time_order(df, "name", "ts", "eid", "v", 60).collect()}
    assert wide == narrow == brute(rows)
