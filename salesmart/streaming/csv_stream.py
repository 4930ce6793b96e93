"""Continuous loading of export text lines.

Lines of text exports land as Parquet files of ``(file_id, line_no, line)``.
Each micro-batch adds the headers it carries to a header table and parses its
data lines against every header seen so far, so a file's lines may arrive
over several batches once its header has arrived. Accepted records and
rejected lines are written as partition ``batch=N`` of their tables, and a
batch is skipped once its commit marker exists: every line is emitted once,
also across restarts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from salesmart.plans.incremental import BATCH, _exists, write_partition
from salesmart.sources import csv_lines
from salesmart.streaming.sales_stream import FILES_PER_TRIGGER

LINES_SCHEMA = "file_id bigint, line_no int, line string"


class LineLoader:
    def __init__(self, spark: SparkSession, state_dir: str):
        self.spark = spark
        self.headers_path = os.path.join(state_dir, "headers")
        self.records_path = os.path.join(state_dir, "records")
        self.rejected_path = os.path.join(state_dir, "rejected")
        self.commits_path = os.path.join(state_dir, "commits")

    def _read(self, path: str) -> DataFrame | None:
        if not _exists(self.spark, path):
            return None
        try:
            return self.spark.read.parquet(path)
        except AnalysisException:
            return None

    def last_batch(self) -> int | None:
        c = self._read(self.commits_path)
        return None if c is None else c.agg(F.max(BATCH)).first()[0]

    def process(self, lines: DataFrame, batch_id: int) -> None:
        """``foreachBatch`` handler."""
        last = self.last_batch()
        if last is not None and batch_id <= last:
            return
        found = csv_lines.header_positions(lines)
        write_partition(found, self.headers_path, batch_id)
        # The schema is given, since the first batches may hold no header.
        stored = self.spark.read.schema(found.withColumn(BATCH, F.lit(batch_id)).schema).parquet(self.headers_path)
        headers = stored.filter(F.col(BATCH) <= batch_id).drop(BATCH)
        ok, bad = csv_lines.parse_with_quarantine(lines, headers)
        write_partition(ok, self.records_path, batch_id)
        write_partition(bad, self.rejected_path, batch_id)
        write_partition(
            self.spark.createDataFrame([(batch_id,)], "done int"), self.commits_path, batch_id
        )

    def _committed(self, path: str) -> DataFrame | None:
        last = self.last_batch()
        df = self._read(path)
        if df is None or last is None:
            return None
        return df.filter(F.col(BATCH) <= last).drop(BATCH)

    def records(self) -> DataFrame:
        df = self._committed(self.records_path)
        if df is None:
            return csv_lines.parse_export_lines(self.spark.createDataFrame([], LINES_SCHEMA))
        return df

    def rejected(self) -> DataFrame:
        df = self._committed(self.rejected_path)
        if df is None:
            return csv_lines.rejected_lines(self.spark.createDataFrame([], LINES_SCHEMA))
        return df


def run_line_stream(
    spark: SparkSession,
    landing_dir: str,
    state_dir: str,
    max_files_per_trigger: int = FILES_PER_TRIGGER,
    available_now: bool = True,
) -> tuple[LineLoader, StreamingQuery]:
    loader = LineLoader(spark, state_dir)
    stream = (
        spark.readStream.schema(LINES_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(landing_dir)
    )
    writer = stream.writeStream.foreachBatch(loader.process).option(
        "checkpointLocation", os.path.join(state_dir, "_stream")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return loader, writer.start()
