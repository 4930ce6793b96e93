"""The sales fact as a star: fact, dimension and agent bridge tables for BI tools.

Every refresh writes all tables to a folder of its own under the target folder:

``refresh=N/product``, ``country``, ``campaign``, ``agent``
    the members of each dimension with their keys;
``refresh=N/fact``
    each sale once, with keys in place of its product, country and campaign;
``refresh=N/sale_agents``
    each pair of a sale and an agent once, with the agent's share of the sale;
``commits/refresh=N``
    the marker that refresh N is complete, written last.

Readers use the latest complete refresh. One that fails is run again under the
same number and replaces what it left. Members keep the keys they had in the
refresh before, also when no sale has them any more.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.session import materialise

DIMENSIONS = {
    "product": ("product_code", "product_name"),
    "country": ("country",),
    "campaign": ("source", "campaign_name"),
}
AGENT = {"agent": ("sales_agent_name",)}


def last_refresh(spark: SparkSession, root: str) -> int | None:
    """Number of the latest complete refresh under ``root``; None if there is none."""
    try:
        commits = spark.read.parquet(os.path.join(root, "commits", "*"))
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return commits.agg(F.max("refresh")).first()[0]


def _same(left: DataFrame, right: DataFrame, columns: tuple[str, ...]):
    """Equal in all ``columns``, where NULL equals NULL."""
    equal = F.lit(True)
    for c in columns:
        equal &= left[c].eqNullSafe(right[c])
    return equal


def with_keys(members: DataFrame, known: DataFrame | None, key: str) -> DataFrame:
    """The distinct ``members`` with a bigint ``key`` each, and all of ``known`` with the keys they have.

    New members are numbered from the highest known key on, each task in a range of its own, so no task
    sees them all. Keys have gaps, and only the written table fixes them.
    """
    new = members.distinct()
    columns = tuple(members.columns)
    if known is None:
        return new.select(F.monotonically_increasing_id().alias(key), *columns)
    new = new.join(known, _same(new, known, columns), "left_anti")
    start = known.agg(F.coalesce(F.max(key), F.lit(-1)) + 1).first()[0]
    return known.unionByName(new.select((F.monotonically_increasing_id() + start).alias(key), *columns))


def refresh_star(fact: DataFrame, root: str) -> int:
    """Write the star of ``fact`` (with ``agent_rows``, see :func:`salesmart.operators.sales.sales_fact_with_agents`)
    under ``root``; returns the number of the refresh. An empty fact gives empty tables."""
    spark = fact.sparkSession
    before = last_refresh(spark, root)
    number = 0 if before is None else before + 1
    fact = materialise(fact, "star_input")
    agents = F.explode(F.transform("agent_rows", lambda a: a["sales_agent_name"]))
    pairs = fact.select("reference_id", agents.alias("sales_agent_name"), (1 / F.size("agent_rows")).alias("agent_share"))

    def write(df: DataFrame, name: str) -> DataFrame:
        path = os.path.join(root, f"refresh={number}", name)
        df.write.mode("overwrite").parquet(path)
        return spark.read.parquet(path)

    def keyed(rows: DataFrame, name: str, columns: tuple[str, ...]) -> DataFrame:
        known = None if before is None else spark.read.parquet(os.path.join(root, f"refresh={before}", name))
        members = write(with_keys(rows.select(*columns), known, f"{name}_key"), name)
        return rows.join(members, _same(rows, members, columns)).select(*[rows[c] for c in rows.columns if c not in columns], f"{name}_key")

    sales = fact.drop("agent_rows")
    for name, columns in DIMENSIONS.items():
        sales = keyed(sales, name, columns)
    write(sales, "fact")
    write(keyed(pairs, "agent", AGENT["agent"]), "sale_agents")
    marker = os.path.join(root, "commits", f"refresh={number}")
    spark.range(1).select(F.lit(number).alias("refresh")).write.mode("overwrite").parquet(marker)
    return number


def star_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The tables of the latest complete refresh by name."""
    folder = os.path.join(root, f"refresh={last_refresh(spark, root)}")
    return {name: spark.read.parquet(os.path.join(folder, name)) for name in ("fact", "sale_agents", *DIMENSIONS, *AGENT)}


def joined_star(spark: SparkSession, root: str) -> DataFrame:
    """One row per sale and agent: keys and members of all dimensions, the agent's share, and the sale's revenue."""
    tables = star_tables(spark, root)
    rows = tables["fact"].join(tables["sale_agents"], "reference_id")
    members = []
    for name, columns in {**DIMENSIONS, **AGENT}.items():
        rows = rows.join(tables[name], f"{name}_key")
        members += [f"{name}_key", *columns]
    return rows.select("reference_id", *members, "agent_share", "revenue_total")
