"""Past states of sales and restated revenue, on hand-worked rows and against rebuilt facts."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from helpers import rows_of
from salesmart import jobs, session
from salesmart.operators import  reports, sales
from salesmart.schema import FACT_COLUMNS

FILES = [(1, datetime(2022, 1, 5)), (2, datetime(2022, 1, 5)), (3, datetime(2022, 3, 2)), (4, datetime(2022, 3, 2, 9))]


def test_current_states_equal_the_fact(spark, sf001):
    current = jobs.sale_history(spark, sf001).filter("valid_to IS NULL").select(*FACT_COLUMNS)
    fact = sales.sales_fact(sales.collapse_sales(jobs.all_staged(spark, sf001)))
    assert rows_of(current) == rows_of(fact)


def test_restatement_equals_rebuilt_facts(spark, sf001):
    found = jobs.revenue_restatement(spark, sf001).cache()
    files = spark.read.parquet(f"{sf001}/export_files.parquet")
    for month in (r.as_of_month for r in found.select("as_of_month").distinct().orderBy("as_of_month").collect()[::12]):
        then = files.filter(F.trunc(F.col("exported_at").cast("date"), "month") <= F.lit(month).cast("date")).select("file_id")
        fact = sales.sales_fact(sales.collapse_sales(jobs.all_staged(spark, sf001).join(then, "file_id")))
        known_then = found.filter(F.col("as_of_month") == F.lit(month)).select("month_kyiv", "revenue_total")
        assert rows_of(known_then) == rows_of(reports.monthly_revenue_growth(fact).select("month_kyiv", "revenue_total"))


def test_agent_figures_equal_rebuilt_ones(spark, sf001):
    found = session.materialise(jobs.agent_kpis_as_of(spark, sf001), "agents_as_of")
    staged_records = session.materialise(jobs.all_staged(spark, sf001), "all_staged")
    files = spark.read.parquet(f"{sf001}/export_files.parquet")
    months = [r.as_of_month for r in found.select("as_of_month").distinct().orderBy("as_of_month").collect()]
    for month in (months[5], months[25], months[-1]):
        then = files.filter(F.trunc(F.col("exported_at").cast("date"), "month") <= F.lit(month).cast("date")).select("file_id")
        fact = sales.sales_fact_with_agents(staged_records.join(then, "file_id"))
        assert rows_of(found.filter(F.col("as_of_month") == F.lit(month)).drop("as_of_month")) == rows_of(reports.agent_kpis(None, fact))
