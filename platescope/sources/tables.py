"""Readers for the stored Parquet tables.

Each table lives at ``<tables_dir>/<name>.parquet``. Readers return the lazy
scan; Catalyst prunes columns and pushes filters into it, so callers select
only what they use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

WELL_CHANNELS = "well_channels"
PLATE_EXPORTS = "plate_exports"
INSTRUMENTS = "instruments"
PLATE_WORKBOOKS = "plate_workbooks"
PLATE_CONTROLS = "plate_controls"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def well_channels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, WELL_CHANNELS)


def plate_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, PLATE_EXPORTS)


def instruments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, INSTRUMENTS)


def plate_workbooks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, PLATE_WORKBOOKS)


def plate_controls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, PLATE_CONTROLS)
