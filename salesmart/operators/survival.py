"""How long subscriptions last, counting those still running as not yet ended."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.operators.sales import FACT_CTES, with_ctes


def subscription_survival(fact: DataFrame, files: DataFrame) -> DataFrame:
    """Per product and length in days at which subscriptions ended: how many were at risk, how many
    ended, and the share estimated to last longer (Kaplan-Meier).

    The observation day is that of the latest export. Subscriptions are first counted by length, so the
    running sums go over the distinct lengths of a product, not its sales. Without files there is no row.
    """
    seen = files.agg(F.max(F.col("exported_at").cast("timestamp_ntz")).cast("date")).scalar()
    day = lambda column: F.col(column).cast("date")
    dated = fact.select("product_name", day("subscription_start_ts_kyiv").alias("start"), day("subscription_end_ts_kyiv").alias("end"), seen.alias("seen"))
    over = F.coalesce(F.col("end") <= F.col("seen"), F.lit(False))
    lengths = dated.select("product_name", over.cast("long").alias("over"), F.datediff(F.when(over, F.col("end")).otherwise(F.col("seen")), "start").alias("days"))
    counted = lengths.filter("days >= 0").groupBy("product_name", "days").agg(F.count("days").alias("here"), F.sum("over").alias("ended"))
    by_length = Window.partitionBy("product_name").orderBy("days")
    at_risk = F.sum("here").over(by_length.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    steps = counted.withColumn("at_risk", at_risk).filter("ended > 0")
    survival = F.product(1 - F.col("ended") / F.col("at_risk")).over(by_length.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return steps.select("product_name", "days", "at_risk", "ended", survival.alias("survival"))


# Share of subscriptions that last beyond each length.
SUBSCRIPTION_SURVIVAL_SQL = with_ctes(
    "SELECT product_name, e.days, at_risk, ended, product(1 - ended / at_risk) OVER (PARTITION BY product_name ORDER BY e.days) AS survival FROM ("
    "SELECT product_name, days, count(*) FILTER (over) AS ended, "
    "(SELECT count(*) FROM lengths o WHERE o.product_name = l.product_name AND o.days >= l.days) AS at_risk "
    "FROM lengths l GROUP BY product_name, days) e WHERE ended > 0",
    **FACT_CTES,
    seen="SELECT CAST(max(exported_at) AS DATE) AS day FROM export_files",
    dated="SELECT product_name, CAST(subscription_start_ts_kyiv AS DATE) AS s, CAST(subscription_end_ts_kyiv AS DATE) AS e, day FROM fact, seen",
    lengths="SELECT * FROM (SELECT product_name, coalesce(e <= day, false) AS over, CASE WHEN e <= day THEN e - s ELSE day - s END AS days FROM dated) WHERE days >= 0",
)
