"""Approximate, sampled, graph and learned jobs, checked against exact answers."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from salesmart import jobs
from salesmart.operators import graph


@pytest.fixture(scope="module")
def staged(spark, sf001):
    return jobs.staged_sales(spark, sf001).cache()


@pytest.fixture(scope="module")
def fact(spark, sf001):
    return jobs.sales_fact(spark, sf001).cache()


def test_components_match_union_find(spark, staged):
    pairs = [(r[0], r[1]) for r in staged.select("reference_id", "sales_agent_name").distinct().collect()]
    parent: dict = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_sale: dict = {}
    for ref, agent in pairs:
        by_sale.setdefault(ref, []).append(agent)
    for agents in by_sale.values():
        for a in agents[1:]:
            ra, rb = find(agents[0]), find(a)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    groups: dict = {}
    for _, a in pairs:
        groups.setdefault(find(a), set()).add(a)
    want = {a: min(g) for g in groups.values() for a in g}
    got = {r[0]: r[1] for r in graph.agent_components(staged).collect()}
    assert got == want


def test_components_on_made_up_chain(spark):
    # Made-up sales: A-B share s1, B-C share s2, D alone, E-F share s3.
    rows = [("s1", "A"), ("s1", "B"), ("s2", "B"), ("s2", "C"), ("s4", "D"), ("s3", "F"), ("s3", "E")]
    staged = spark.createDataFrame(rows, "reference_id string, sales_agent_name string")
    got = {r[0]: r[1] for r in graph.agent_components(staged).collect()}
    assert got == {"A": "A", "B": "A", "C": "A", "D": "D", "E": "E", "F": "E"}
