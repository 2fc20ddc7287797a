"""Exact values at a given rank per group, without sorting a group in one task.

The range of each group is cut into equal parts, whose rows are counted. The
part that holds the rank becomes the next range, until it holds one value only.
Counting aggregates before the shuffle, so a group may hold any share of all rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platescope.sources.store import materialize

PARTS = 1024


def value_at_percent(rows: DataFrame, group: str, value: str, percent: int, made: list[str], parts: int = PARTS) -> DataFrame:
    """(group, n, value) with the value at rank ceil(percent / 100 x n) of each group's ascending values.

    A null group is a group; rows with a null value are left out. Tables are
    stored in folders noted in ``made``.
    """
    spark = rows.sparkSession
    distinct = rows.where(F.col(value).isNotNull()).groupBy(F.col(group).alias("g"), F.col(value).alias("v")).agg(F.count(F.lit(1)).alias("c"))
    distinct = materialize(spark, distinct, "ranks", made)
    ranges = distinct.groupBy("g").agg(F.sum("c").alias("n"), F.min("v").alias("low"), F.max("v").alias("high"))
    ranges = ranges.withColumn("rank", F.expr(f"({percent} * n + 99) div 100"))
    while True:
        ranges = materialize(spark, ranges, "ranks", made)
        if ranges.where("low < high").isEmpty():
            return ranges.select(F.col("g").alias(group), "n", F.col("low").alias(value))
        own = ranges.withColumnRenamed("g", "own")
        inside = distinct.join(own, F.col("g").eqNullSafe(F.col("own")) & F.col("v").between(F.col("low"), F.col("high")))
        share = F.coalesce((F.col("v") / 2 - F.col("low") / 2) / F.nullif(F.col("high") / 2 - F.col("low") / 2, F.lit(0.0)), F.lit(0.0))
        cut = inside.groupBy("g", "n", "rank", F.least(F.floor(share * parts), F.lit(parts - 1)).alias("part")).agg(
            F.sum("c").alias("c"), F.min("v").alias("low"), F.max("v").alias("high")
        )
        up_to = F.sum("c").over(Window.partitionBy("g").orderBy("part"))
        held = cut.withColumn("up_to", up_to).where("rank <= up_to and rank > up_to - c")
        ranges = held.select("g", "n", "low", "high", (F.col("rank") - F.col("up_to") + F.col("c")).alias("rank"))
