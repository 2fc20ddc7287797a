"""Numbering events in time order per key, without sorting a whole key in one task.

A plain ``row_number``/``lag`` window over a key puts every event of that key
into one task. Here events are cut into time buckets: within a bucket the
window is small; across buckets, each bucket's event count and its last event
are aggregated (one row per key and bucket) and carried forward by a window
over those aggregates, whose length is bounded by the number of buckets in
the time span, not by the number of events. The bucket aggregate is joined
back on (key, bucket), so a key holding a large share of all events is spread
over as many tasks as it has buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def number_in_time_order(
    events: DataFrame,
    key: str,
    ts: str,
    tie: str,
    value: str,
    bucket_seconds: int = 3600,
    number_col: str = "seq_no",
    prev_col: str = "prev_value",
) -> DataFrame:
    """Add ``number_col`` (1-based by ts, then tie, per key) and ``prev_col``
    (``value`` of the key's previous event, null for the first)."""
    b = F.floor(F.unix_seconds(F.col(ts)) / F.lit(bucket_seconds)).alias("_bucket")
    with_b = events.select("*", b)
    per_bucket = with_b.groupBy(key, "_bucket").agg(
        F.count(F.lit(1)).alias("_n"),
        F.max(F.struct(F.col(ts).alias("t"), F.col(tie).alias("i"), F.col(value).alias("v"))).alias("_last"),
    )
    across = Window.partitionBy(key).orderBy("_bucket")
    carried = per_bucket.select(
        key,
        "_bucket",
        F.coalesce(F.sum("_n").over(across.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"),
        F.lag(F.col("_last.v")).over(across).alias("_prev_bucket_value"),
    )
    within = Window.partitionBy(key, "_bucket").orderBy(ts, tie)
    j = with_b.join(carried, [key, "_bucket"])
    local_no = F.row_number().over(within)
    prev_local = F.lag(F.col(value)).over(within)
    return (
        j.withColumn("_local", local_no)
        .withColumn(number_col, (F.col("_before") + F.col("_local")).cast("long"))
        .withColumn(prev_col, F.when(F.col("_local") == 1, F.col("_prev_bucket_value")).otherwise(prev_local))
        .drop("_bucket", "_before", "_prev_bucket_value", "_local")
    )


def number_runs_in_time_order(
    events: DataFrame, key: str, ts: str, tie: str, state: str, bucket_seconds: int = 3600, number_col: str = "run_no"
) -> DataFrame:
    """Add ``number_col``: the 1-based number, per key and in time order, of the event's run of equal states.

    ``state`` is never null. A run may go on over many time buckets: each
    bucket counts its own changes of state, and a window over one row per
    bucket adds them up and notes whether a bucket goes on as the one before it
    ended. Rows of one run are then grouped like any others.
    """
    bucketed = events.select("*", F.floor(F.unix_seconds(F.col(ts)) / F.lit(bucket_seconds)).alias("_bucket"))
    within = Window.partitionBy(key, "_bucket").orderBy(ts, tie)
    turned = F.coalesce(F.col(state) != F.lag(state).over(within), F.lit(False)).cast("long")
    counted = bucketed.withColumn("_turned", turned).withColumn("_turns", F.sum("_turned").over(within)).drop("_turned")
    when = F.struct(F.col(ts), F.col(tie))
    per_bucket = counted.groupBy(key, "_bucket").agg(
        F.max("_turns").alias("_inside"), F.min_by(state, when).alias("_first"), F.max_by(state, when).alias("_last")
    )
    across = Window.partitionBy(key).orderBy("_bucket")
    opened = F.coalesce(F.col("_first") != F.lag("_last").over(across), F.lit(True)).cast("long")
    earlier = F.coalesce(F.sum("_inside").over(across.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    carried = per_bucket.withColumn("_opened", opened).select(key, "_bucket", (earlier + F.sum("_opened").over(across)).alias("_before"))
    numbered = counted.join(carried, [key, "_bucket"]).withColumn(number_col, F.col("_before") + F.col("_turns"))
    return numbered.drop("_bucket", "_before", "_turns")


def with_latest_before(
    events: DataFrame, facts: DataFrame, key: str, ts: str, fact_ts: str, fact_id: str, bucket_seconds: int = 86_400
) -> DataFrame:
    """``events`` with ``fact_id``: the fact of the same key with the latest ``fact_ts`` not after the event's ``ts``.

    Ties go to the greater id; an event before all facts of its key gets null.
    Events and facts are stacked and passed once in time order, never joined
    with each other, and a key is cut into time buckets as above.
    """
    fact = F.struct(F.col(fact_ts).alias("at"), F.col(fact_id).alias("id"))
    own = events.select(F.col(key).alias("_key"), F.col(ts).alias("_ts"), F.struct("*").alias("_event"))
    known = facts.select(F.col(key).alias("_key"), F.col(fact_ts).alias("_ts"), fact.alias("_fact"))
    both = own.unionByName(known, allowMissingColumns=True).withColumn("_bucket", F.floor(F.unix_seconds("_ts") / F.lit(bucket_seconds)))
    across = Window.partitionBy("_key").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = both.groupBy("_key", "_bucket").agg(F.max("_fact").alias("_in")).select("_key", "_bucket", F.max("_in").over(across).alias("_earlier"))
    so_far = Window.partitionBy("_key", "_bucket").orderBy("_ts", F.col("_event").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    latest = both.withColumn("_latest", F.max("_fact").over(so_far)).where(F.col("_event").isNotNull()).join(carried, ["_key", "_bucket"])
    return latest.select("_event.*", F.coalesce(F.col("_latest.id"), F.col("_earlier.id")).alias(fact_id))
