"""Revenue recognised over the months of a subscription."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions import dates
from salesmart.operators.sales import FACT_CTES, with_ctes
from salesmart.schema import SUM_TYPE

LAST_YEAR = 9999


def recognised_revenue_by_month(fact: DataFrame) -> DataFrame:
    """Per month: sales with a share in it, revenue recognised, and revenue those sales still defer.

    A sale's net revenue is split evenly over its subscription months, cut to
    four decimal places, and the last month takes the rest. Sales are summed by
    first month and length before they are spread over months. Months after the
    year 9999 aren't shown: what a longer subscription would earn then stays deferred.
    """
    start = dates.month_start(F.col("subscription_start_ts_kyiv"), F.col("order_ts_kyiv"))
    months = F.greatest(F.coalesce("subscription_duration_months", F.lit(1)), F.lit(1))
    share = F.expr("CAST((revenue_total - revenue_total % (months * 0.0001BD)) / months AS DECIMAL(22,4))")
    plans = (
        fact.select(start.alias("start"), months.alias("months"), "revenue_total")
        .filter("start IS NOT NULL")
        .withColumn("share", share)
        .groupBy("start", "months")
        .agg(F.count(F.lit(1)).alias("sales"), F.sum("share").cast(SUM_TYPE).alias("share"), F.sum("revenue_total").cast(SUM_TYPE).alias("total"))
    )
    left = (LAST_YEAR - F.year("start")) * 12 + 13 - F.month("start")  # months up to the end of the calendar
    spread = plans.select("*", F.explode(F.sequence(F.lit(1), F.least("months", left))).alias("at"))
    deferred = F.when(F.col("at") < F.col("months"), F.expr("total - share * at")).otherwise(0)
    recognised = F.when(F.col("at") < F.col("months"), F.col("share")).otherwise(F.expr("total - share * (months - 1)"))
    return spread.groupBy(F.add_months(F.col("start").cast("date"), F.col("at") - 1).cast("timestamp_ntz").alias("month_kyiv")).agg(
        F.sum("sales").alias("active_sales"),
        F.sum(recognised).cast(SUM_TYPE).alias("recognised_revenue"),
        F.sum(deferred).cast(SUM_TYPE).alias("deferred_revenue"),
    )


# Every share of every sale as its own row, then summed by month.
RECOGNISED_REVENUE_BY_MONTH_SQL = with_ctes(
    "SELECT CAST(start + to_months(CAST(k AS INTEGER)) AS TIMESTAMP) AS month_kyiv, count(*) AS active_sales, "
    "CAST(sum(CASE WHEN k < n - 1 THEN part ELSE cents - part * (n - 1) END) / 10000 AS DECIMAL(38,4)) AS recognised_revenue, "
    "CAST(sum(CASE WHEN k < n - 1 THEN cents - part * (k + 1) ELSE 0 END) / 10000 AS DECIMAL(38,4)) AS deferred_revenue "
    "FROM (SELECT *, cents // n AS part, unnest(range(n)) AS k FROM spans) GROUP BY 1",
    **FACT_CTES,
    spans="SELECT date_trunc('month', coalesce(subscription_start_ts_kyiv, order_ts_kyiv)) AS start, "
    "CAST(revenue_total * 10000 AS BIGINT) AS cents, greatest(coalesce(subscription_duration_months, 1), 1) AS n "
    "FROM fact WHERE coalesce(subscription_start_ts_kyiv, order_ts_kyiv) IS NOT NULL",
)
