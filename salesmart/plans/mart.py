"""Full refresh of the sales mart and the export of its reports.

A refresh reads every delivered record (split rows and text lines alike),
writes the staged, per-sale and fact tables, replacing earlier contents,
registers each layer as a view, writes the quarantines and runs the fact
checks. Each layer is written before the next one reads it, which cuts the
lineage: a lost executor costs at most the layer being built.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.operators import quality, reports, sales, staging
from salesmart.session import materialise
from salesmart.sources import csv_files, csv_lines, sinks, tables
from salesmart.schema import RAW_COLUMNS, RECORD_KEY

STAGED_VIEW = "staged_sales"
SALES_VIEW = "sales_by_reference"
FACT_VIEW = "sales_fact"
CHECKS_VIEW = "sales_fact_checks"
# Column of the stored staged records that lists their malformed cells.
MALFORMED = "malformed"
# What the exported reports read of the fact.
REPORT_COLUMNS = ("reference_id", "order_ts_kyiv", "subscription_start_ts_kyiv", "revenue_total", "discount_amount", "agent_rows")


@dataclass
class MartPaths:
    root: str

    def __getattr__(self, name: str) -> str:
        if name.startswith("_"):
            raise AttributeError(name)
        return os.path.join(self.root, name)


def all_records(spark: SparkSession, table_dir: str) -> tuple[DataFrame, DataFrame]:
    """Every delivered record: split rows plus the records parsed from text lines,
    and the rejected text lines."""
    split = tables.sale_rows(spark, table_dir).select(*RECORD_KEY, *RAW_COLUMNS)
    parsed, rejected = csv_lines.parse_with_quarantine(tables.export_lines(spark, table_dir))
    return split.unionByName(parsed), rejected


def stage_with_quarantine(records: DataFrame, out_dir: str, on_error: str = staging.ON_ERROR_NULL) -> DataFrame:
    """Write the staged records to ``<out_dir>/staged`` and their malformed cells to
    ``<out_dir>/quarantine_values``; return the staged records.

    Every record is parsed and written once; the few malformed cells are kept with it, and listed from there.
    """
    p = MartPaths(out_dir)
    listed = staging.malformed_list().alias(MALFORMED)
    sinks.write_table(staging.staged_from_flagged(staging.flag_records(records), on_error, listed), p.staged)
    stored = records.sparkSession.read.parquet(p.staged)
    cells = stored.filter(F.col(MALFORMED).isNotNull()).select(*RECORD_KEY, F.inline(MALFORMED))
    sinks.write_table(cells.dropDuplicates([*RECORD_KEY, "column_name"]), p.quarantine_values)
    return stored.drop(MALFORMED)


def load_with_quarantine(lines: DataFrame, out_dir: str) -> DataFrame:
    """Write parsed records to ``<out_dir>/records`` and rejected lines, with the reason, to
    ``<out_dir>/quarantine_lines``; return the records."""
    p = MartPaths(out_dir)
    records, rejected = csv_lines.parse_with_quarantine(lines)
    sinks.write_table(records, p.records)
    sinks.write_table(rejected, p.quarantine_lines)
    return lines.sparkSession.read.parquet(p.records)


def save_table(df: DataFrame, schema: str, name: str, out_dir: str) -> DataFrame:
    """Save ``df`` under ``out_dir`` as table ``name`` of ``schema``, replacing earlier contents, and read it back."""
    spark = df.sparkSession
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{schema}`")
    df.write.mode("overwrite").option("path", os.path.join(out_dir, name)).saveAsTable(f"`{schema}`.{name}")
    return spark.table(f"`{schema}`.{name}")


def load_csv(spark: SparkSession, csv_path: str, out_dir: str, schema: str = "sales") -> DataFrame:
    """Load a CSV file, or all under a folder, into the table ``raw_sales`` of ``schema`` and return it.

    What can't be loaded goes to ``rejected_records``, with the reason. A large file is read by all workers.
    """
    records, rejected = csv_files.read_sales_csv(spark, csv_path)
    save_table(rejected, schema, "rejected_records", out_dir)
    return save_table(records, schema, "raw_sales", out_dir)


def refresh_from_csv_folder(spark: SparkSession, csv_dir: str, out_dir: str, schema: str = "sales", fail_on_check: bool = False) -> DataFrame:
    """Load every CSV export under ``csv_dir`` and save each layer as a table of ``schema``; return the fact.

    The tables ``raw_sales, rejected_records, staged_sales, sales_by_reference,
    sales_fact`` and ``sales_fact_checks`` lie under ``out_dir`` and replace earlier
    ones. Later sessions find them by name if the cluster has a persistent catalog.
    """
    save = lambda df, name: save_table(df, schema, name, out_dir)
    raw = load_csv(spark, csv_dir, out_dir, schema)
    merged = save(sales.collapse_sales(save(staging.stage_sales(raw), STAGED_VIEW)), SALES_VIEW)
    fact = save(sales.sales_fact(merged), FACT_VIEW)
    checks = save(quality.fact_quality_suite(fact), CHECKS_VIEW)
    quality.report_run(checks, fail_on_check)
    return fact


def refresh_sales_mart(
    spark: SparkSession,
    table_dir: str,
    out_dir: str,
    tz_mode: str = sales.TZ_CORRECT,
    on_error: str = staging.ON_ERROR_NULL,
    fail_on_check: bool = False,
) -> DataFrame:
    """Rebuild staged, per-sale and fact tables under ``out_dir`` and return the fact.

    The fact checks are written to ``<out_dir>/checks`` and the view
    ``sales_fact_checks``; with ``fail_on_check`` a failed error-level check
    fails the refresh after the tables are written.
    """
    p = MartPaths(out_dir)
    records, rejected = all_records(spark, table_dir)
    sinks.write_table(rejected, p.quarantine_lines)
    staged = stage_with_quarantine(records, out_dir, on_error)
    staged.createOrReplaceTempView(STAGED_VIEW)
    sinks.write_table(sales.collapse_sales(staged), p.sales)
    merged = sinks.publish(spark, SALES_VIEW, p.sales)
    sinks.write_table(sales.sales_fact(merged, tz_mode), p.fact)
    fact = sinks.publish(spark, FACT_VIEW, p.fact)
    sinks.write_table(quality.fact_quality_suite(fact), p.checks)
    checks = sinks.publish(spark, CHECKS_VIEW, p.checks)
    quality.report_run(checks, fail_on_check)
    return fact


def export_reports(fact: DataFrame, out_dir: str) -> DataFrame:
    """Write the monthly revenue, agent KPI and high-discount reports as CSV files.

    ``fact`` carries ``agent_rows`` (see :func:`salesmart.operators.sales.sales_fact_with_agents`).
    Returns one row per report: ``report, path, rows``.
    """
    spark = fact.sparkSession
    # Every report reads these columns, so they are computed once.
    fact = materialise(fact.select(*REPORT_COLUMNS), "report_fact")
    written = []
    for name, df in (
        ("monthly_revenue_growth", reports.monthly_revenue_growth(fact)),
        ("agent_kpis", reports.agent_kpis(None, fact)),
        ("high_discount_agents", reports.high_discount_agents(None, fact)),
    ):
        path = os.path.join(out_dir, name)
        rows = sinks.export_csv(df, path)
        written.append((name, path, rows))
    return spark.createDataFrame(written, "report string, path string, rows bigint")


def file_load_audit(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per delivered file: loaded records, reloaded copies, rejected lines and keyless records."""
    files = tables.export_files(spark, table_dir)
    rows = tables.sale_rows(spark, table_dir)
    keyless = F.col("reference_id").isNull() | (F.col("reference_id") == "")
    per_line = rows.groupBy("file_id", "line_no").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(keyless).alias("k")
    )
    per_rows_file = per_line.groupBy("file_id").agg(
        F.sum("n").alias("r_rows"),
        (F.sum("n") - F.count(F.lit(1))).alias("r_copies"),
        F.sum("k").alias("r_keyless"),
    )
    per_lines_file = csv_lines.line_audit(tables.export_lines(spark, table_dir)).select(
        "file_id",
        F.col("data_rows").alias("l_rows"),
        F.col("rejected_lines").alias("l_rejected"),
        F.col("keyless_rows").alias("l_keyless"),
    )
    is_rows = F.col("layout") == "rows"
    zero = F.lit(0).cast("bigint")

    def pick(r: str, l: str) -> F.Column:
        return F.coalesce(F.when(is_rows, F.col(r)).otherwise(F.col(l)), zero).cast("bigint")

    return files.join(per_rows_file, "file_id", "left").join(per_lines_file, "file_id", "left").select(
        "file_id",
        "layout",
        F.col("exported_at").cast("timestamp_ntz").alias("exported_at"),
        pick("r_rows", "l_rows").alias("data_rows"),
        F.coalesce(F.when(is_rows, F.col("r_copies")), zero).cast("bigint").alias("copies"),
        F.coalesce(F.when(~is_rows, F.col("l_rejected")), zero).cast("bigint").alias("rejected_lines"),
        pick("r_keyless", "l_keyless").alias("keyless_rows"),
    )
