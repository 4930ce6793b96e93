"""Writing tables and reports.

Tables are written as Parquet with ``mode('overwrite')`` (a full refresh
replaces earlier contents) and can be registered as temporary views so each
layer is readable by name. Reports go out as comma-separated text with a
header, in parallel or, if the caller asks for it, as a single file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def publish(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Read a written table back and make it readable by name."""
    df = spark.read.parquet(path)
    df.createOrReplaceTempView(name)
    return df


def export_csv(df: DataFrame, path: str, single_file: bool = False) -> int:
    """Write a report as comma-separated text with a header; returns its row count."""
    written = Observation()
    counted = df.observe(written, F.count(F.lit(1)).alias("rows"))
    (
        (counted.coalesce(1) if single_file else counted)
        .write.mode("overwrite")
        .option("header", True)
        .option("sep", ",")
        .option("quote", '"')
        .option("escape", '"')
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
        .csv(path)
    )
    return written.get["rows"]
