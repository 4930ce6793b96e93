"""Parquet table access by logical name.

A *table directory* holds one ``<name>.parquet`` per table (``sale_rows``,
``export_lines``, ``export_files``, ``export_manifests``, ``check_rules``). Reading through
``spark.read.parquet`` keeps filter pushdown and column pruning at the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

SALE_ROWS = "sale_rows"
EXPORT_LINES = "export_lines"
EXPORT_FILES = "export_files"
EXPORT_MANIFESTS = "export_manifests"
CHECK_RULES = "check_rules"


def table_path(table_dir: str, name: str) -> str:
    return os.path.join(table_dir, f"{name}.parquet")


def read_table(spark: SparkSession, table_dir: str, name: str) -> DataFrame:
    """Read one table of a table directory."""
    return spark.read.parquet(table_path(table_dir, name))


# Session setting: deal raw tables out to this many partitions after the scan. Unset, the
# scan's own splits are used; set it for tables written as a few files with one row group.
INPUT_PARTITIONS_CONF = "salesmart.input.partitions"


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Distribute ``df`` on ``keys`` if the session sets ``salesmart.input.partitions``."""
    partitions = df.sparkSession.conf.get(INPUT_PARTITIONS_CONF, None)
    return df.repartition(int(partitions), *keys) if partitions else df


def sale_rows(spark: SparkSession, table_dir: str) -> DataFrame:
    """Raw split export records."""
    return spread(read_table(spark, table_dir, SALE_ROWS), "file_id", "line_no")


def export_lines(spark: SparkSession, table_dir: str) -> DataFrame:
    """Raw text lines of exports."""
    return spread(read_table(spark, table_dir, EXPORT_LINES), "file_id")


def export_files(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_table(spark, table_dir, EXPORT_FILES)


def export_manifests(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_table(spark, table_dir, EXPORT_MANIFESTS)


def check_rules(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_table(spark, table_dir, CHECK_RULES)
