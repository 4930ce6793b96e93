"""Pass every streamed export record on once, although retried loads deliver lines again.

A record is known by its file and line. Spark keeps the keys of recent records
as state and forgets each ``KEEP`` after its file landed, so memory follows
what lands in that time, not how long the stream runs. A line delivered again
later than that counts as new. The accepted records go to a Parquet table
whose log holds every batch once; with the stream's checkpoint, a restart
neither loses nor repeats any.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from salesmart.schema import RAW_SCHEMA, RECORD_KEY
from salesmart.streaming.sales_stream import FILES_PER_TRIGGER, record_stream

KEEP = "30 days"


def first_deliveries(records: DataFrame, keep: str = KEEP) -> DataFrame:
    """The streamed ``records`` without lines delivered before."""
    landed = records.withColumn("_landed", F.col("_metadata.file_modification_time")).withWatermark("_landed", keep)
    return landed.dropDuplicatesWithinWatermark(RECORD_KEY).drop("_landed")


def run_reload_filter(
    spark: SparkSession, landing_dir: str, out_dir: str, keep: str = KEEP, max_files_per_trigger: int = FILES_PER_TRIGGER, available_now: bool = True
) -> StreamingQuery:
    """Start the stream from ``landing_dir`` to the table ``<out_dir>/records``; with ``available_now`` it
    takes what has landed and stops."""
    unique = first_deliveries(record_stream(spark, landing_dir, max_files_per_trigger), keep)
    writer = unique.writeStream.format("parquet").option("checkpointLocation", os.path.join(out_dir, "_stream"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(os.path.join(out_dir, "records"))


def accepted_records(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.schema(RAW_SCHEMA).parquet(os.path.join(out_dir, "records"))
