"""Readers of the Parquet input tables.

Each table is one Parquet file ``<data_dir>/<name>.parquet``. Columns are
selected by name and cast to the library's fixed schema, so a reader never
relies on inference and later projections prune the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagewise.schema import TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its fixed schema."""
    df = spark.read.parquet(table_path(data_dir, name))
    schema = TABLE_SCHEMAS.get(name)
    if schema is None:
        return df
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "event_log")


def event_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "event_text")


def shoppers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "shoppers")


def visits(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "visits")


def channel_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "channel_spend")


def stream_glob(data_dir: str, name: str) -> str:
    """Files of one table for a file stream: ``<name>.parquet`` and any
    ``<name>*.parquet`` parts that arrive beside it."""
    return os.path.join(data_dir, f"{name}*.parquet")
