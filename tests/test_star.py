"""The star schema: its joined rows against the fact, and keys that last from one refresh to the next."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from helpers import rows_of
from salesmart import jobs, session
from salesmart.operators import sales
from salesmart.plans import star

MEMBERS = {**star.DIMENSIONS, **star.AGENT}


@pytest.mark.parametrize("table_set", ["sf0.001", "odd"])
def test_joined_star_equals_the_fact(spark, data_root, table_set):
    table_dir = os.path.join(data_root, table_set)
    joined = session.materialise(jobs.build_star_schema(spark, table_dir), "joined_star")
    columns = ["reference_id", "product_code", "product_name", "country", "source", "campaign_name", "revenue_total"]
    fact = jobs.sales_fact(spark, table_dir)
    pairs = jobs.sale_agent_pairs(spark, table_dir).select("reference_id", "sales_agent_name")
    assert rows_of(joined.select(*columns, "sales_agent_name")) == rows_of(fact.select(*columns).join(pairs, "reference_id"))
    shared = joined.agg(F.sum(F.col("revenue_total").cast("double") * F.col("agent_share"))).first()[0]
    assert shared == pytest.approx(float(fact.agg(F.sum("revenue_total")).first()[0]))
    for name, members in MEMBERS.items():
        keys = joined.select(f"{name}_key", *members).distinct()
        assert keys.count() == keys.select(f"{name}_key").distinct().count() == keys.select(*members).distinct().count()


def test_members_keep_their_keys(spark, sf001):
    staged = session.materialise(jobs.staged_sales(spark, sf001).filter("file_id < 12"), "few_staged")
    root = session.run_folder(spark, "star_test")
    keys = []
    for records in (staged.limit(0), staged.filter("file_id < 6"), staged.unionByName(staged), staged.filter("file_id >= 6")):
        number = star.refresh_star(sales.sales_fact_with_agents(records), root)
        tables = star.star_tables(spark, root)
        assert number == len(keys) and tables["fact"].count() == records.select("reference_id").distinct().count()
        assert tables["sale_agents"].count() == records.select("reference_id", "sales_agent_name").distinct().count()
        keys.append({name: {tuple(r[1:]): r[0] for r in tables[name].collect()} for name in MEMBERS})
    for earlier, later in zip(keys, keys[1:]):
        for name in MEMBERS:
            assert earlier[name].items() <= later[name].items()
            assert len(set(later[name].values())) == len(later[name])
    assert not keys[0]["agent"] and len(keys[1]["agent"]) < len(keys[2]["agent"]) == len(keys[3]["agent"])


def test_failed_refresh_is_replaced(spark, sf001):
    staged = session.materialise(jobs.staged_sales(spark, sf001).filter("file_id < 3"), "few_staged")
    root = session.run_folder(spark, "star_test")
    spark.range(3).write.parquet(os.path.join(root, "refresh=0", "product"))
    assert star.last_refresh(spark, root) is None
    assert star.refresh_star(sales.sales_fact_with_agents(staged), root) == 0
    assert star.joined_star(spark, root).count() == staged.select("reference_id", "sales_agent_name").distinct().count()
