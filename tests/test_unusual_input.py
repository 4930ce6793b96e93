"""Jobs keep going on input that is unusual but allowed. All rows are made up for the tests."""

from __future__ import annotations

import datetime
import os
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F
from salesmart.operators import graph, recognition
from salesmart.schema import EXPORT_HEADER, RAW_COLUMNS, RAW_SCHEMA
from salesmart.sources import csv_lines
from salesmart.streaming.csv_stream import LINES_SCHEMA, LineLoader


def test_very_long_csv_fields(spark):
    header = ";".join(EXPORT_HEADER)
    last = len(EXPORT_HEADER) - 1
    lines = [(1, 1, header), (1, 2, '"' + 'a""' * 400_000 + '"' + ";" * last), (1, 3, ";" * 200_000), (1, 4, "b" * 1_000_000 + ";" * last)]
    df = spark.createDataFrame(lines, LINES_SCHEMA)
    first = csv_lines.parse_export_lines(df).select("line_no", F.greatest(*(F.length(c) for c in RAW_COLUMNS)).alias("longest"))
    assert {tuple(r) for r in first.collect()} == {(2, 800_000), (4, 1_000_000)}
    assert [(r.line_no, r.reason) for r in csv_lines.rejected_lines(df).collect()] == [(3, "field_count")]


def test_long_chain_is_one_component(spark):
    pairs = [(k, k + 1) for k in range(150)]
    edges = spark.createDataFrame(pairs + [(b, a) for a, b in pairs], "a int, b int")
    found = graph.connected_components(edges.select(F.col("a").alias("node")), edges)
    assert {r.component for r in found.collect()} == {0}


def record(file_id: int, line_no: int, key: str | None):
    row = {"file_id": file_id, "line_no": line_no, "reference_id": key, "total_amount_usd": "5", "sales_agent_name": "Ann"}
    return tuple(row.get(f.name) for f in RAW_SCHEMA)


def test_first_lines_without_header(spark):
    loader = LineLoader(spark, tempfile.mkdtemp(prefix="headerless-"))
    loader.process(spark.createDataFrame([(1, 2, "a;b")], LINES_SCHEMA), 0)
    rejected = spark.read.parquet(loader.rejected_path)
    assert [r.reason for r in rejected.collect()] == ["no_header"]


def test_endless_subscriptions(spark):
    """A made-up sale of two billion months is spread up to the end of the calendar only."""
    start = datetime.datetime(2023, 5, 3)
    rows = [("a", start, 2_000_000_000, Decimal(8)), ("b", start, 2, Decimal(3))]
    fact = spark.createDataFrame(rows, "reference_id string, order_ts_kyiv timestamp_ntz, subscription_duration_months int, revenue_total decimal(22,4)")
    fact = fact.withColumn("subscription_start_ts_kyiv", F.lit(None).cast("timestamp_ntz"))
    got = recognition.recognised_revenue_by_month(fact).orderBy("month_kyiv").collect()
    assert len(got) == (9999 - 2023) * 12 + 8 and got[-1].month_kyiv.year == 9999
    assert (got[0].active_sales, got[0].recognised_revenue, got[0].deferred_revenue) == (2, Decimal("1.5"), Decimal("9.5"))
    assert got[-1].deferred_revenue == 8
