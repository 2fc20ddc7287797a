"""Stored tables: where jobs keep their outputs, and how reruns replace them.

Outputs live under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), read from the session. A private folder is made
only in local mode when the setting is unset, as in tests.

Replacement is by partition: a job writes with dynamic partition overwrite,
so the partitions it produces replace their earlier versions while every
other partition stays as it was. Merges that must combine old and new rows
first write the combined rows of the affected partitions to a staging
folder, cutting the lineage to the table they overwrite.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_KEY = "spark.checkpoint.dir"
# Folder of all stored tables. Its number changes with their partitioning, so a merge never meets another layout.
STORE_FOLDER = "platescope-store-3"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and stored outputs (the configured base,
    so stores stay put across sessions)."""
    sc = spark.sparkContext
    base = spark.conf.get(CHECKPOINT_KEY, None)
    if base:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(base)
        return base.rstrip("/")
    if sc.getCheckpointDir():
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_KEY} to a folder every executor can reach")
    local = tempfile.mkdtemp(prefix="platescope-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


def store_path(spark: SparkSession, job: str, source: str, name: str) -> str:
    """Stable output folder of ``job`` for the tables at ``source``: reruns hit the same store."""
    tag = hashlib.sha1(source.encode("utf-8")).hexdigest()[:12]
    return f"{shared_dir(spark)}/{STORE_FOLDER}/{job}/{tag}/{name}"


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def overwrite_partitions(df: DataFrame, path: str, partition_cols: list[str], fmt: str = "parquet") -> None:
    """Write ``df``; the partitions it holds replace their stored versions, others stay.

    The rows are rebalanced by the partition columns first, so each partition
    is written by few tasks (few files), while adaptive execution still
    splits a partition that holds an outsized share of the rows.
    """
    (
        df.hint("rebalance", *partition_cols)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .format(fmt)
        .save(path)
    )


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a staging folder this process created (never a path from an argument)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def staging_path(spark: SparkSession, job: str) -> str:
    return f"{shared_dir(spark)}/platescope-staging/{job}/{uuid.uuid4().hex}"


def materialize(spark: SparkSession, df: DataFrame, job: str, made: list[str] | None = None) -> DataFrame:
    """Write ``df`` to a fresh staging folder and read it back: a lineage cut that
    survives executor loss, unlike a local checkpoint. The folder is appended
    to ``made`` so the caller can remove it once nothing reads it."""
    path = staging_path(spark, job)
    if made is not None:
        made.append(path)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def staging(spark: SparkSession) -> Iterator[list[str]]:
    """A list for ``materialize`` to note its folders in; they are removed at the end, also after a failure."""
    made: list[str] = []
    try:
        yield made
    finally:
        for path in made:
            remove_own(spark, path)


BUCKET = "bucket"


def with_bucket(df: DataFrame, id_col: str, block: int) -> DataFrame:
    """Add the storage bucket: the block of ``block`` consecutive ids holding ``id_col``.

    Ids are issued in order, so a batch of fresh exports or plates falls into
    few blocks and a merge rewrites only those; results never depend on it,
    only the amount rewritten does. A stored table keeps the block size it
    was first written with.
    """
    return df.withColumn(BUCKET, F.floor(F.col(id_col) / F.lit(block)).cast("long"))


def in_buckets(stored: DataFrame, buckets: DataFrame) -> DataFrame:
    """The stored rows in any of ``buckets``, read from those partitions.

    The lowest and highest bucket bound the partitions listed; within them the
    join on the partition column lets Spark skip the others at run time.
    """
    low, high = buckets.agg(F.min(BUCKET), F.max(BUCKET)).first()
    near = stored.where(F.col(BUCKET).between(F.lit(low), F.lit(high)))
    return near.join(buckets.select(BUCKET).distinct(), BUCKET, "left_semi")


def merge_buckets(
    spark: SparkSession,
    new: DataFrame,
    path: str,
    combine: Callable[[DataFrame, DataFrame], DataFrame],
    job: str,
    touched: DataFrame | None = None,
    id_col: str = "export_id",
) -> DataFrame:
    """Merge bucketed rows into the table at ``path``, rewriting only touched buckets.

    ``new`` carries the ``bucket`` column. ``combine(old, new)`` returns the
    rows each touched bucket should hold, given its stored rows and the new
    ones. ``touched`` lists the buckets to rewrite and must include those of
    ``new`` (the default). The combined rows are written to staging first, so
    the overwrite never reads the files it replaces. A touched bucket left
    without rows gets one placeholder row (null ``id_col``), so its old files
    are replaced too; readers skip it. Reruns with the same input give the
    same table.
    """
    if not path_exists(spark, path):
        first = combine(new.where(F.lit(False)), new).select(*new.columns)
        overwrite_partitions(first, path, [BUCKET])
        return read_stored(spark, path, first.schema, id_col)
    with staging(spark) as made:
        if touched is None:
            touched = new = materialize(spark, new, job, made)
        buckets = materialize(spark, touched.select(BUCKET).where(F.col(BUCKET).isNotNull()).distinct(), job, made)
        old = in_buckets(read_stored(spark, path, new.schema, id_col), buckets).select(*new.columns)
        rows = materialize(spark, combine(old, new).select(*new.columns), job, made)
        emptied = buckets.join(rows.select(BUCKET).distinct(), BUCKET, "left_anti")
        overwrite_partitions(rows.unionByName(emptied, allowMissingColumns=True), path, [BUCKET])
    return read_stored(spark, path, rows.schema, id_col)


def read_stored(spark: SparkSession, path: str, schema, id_col: str) -> DataFrame:
    """A stored table without its placeholder rows."""
    return spark.read.schema(schema).parquet(path).where(F.col(id_col).isNotNull())
