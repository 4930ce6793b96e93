"""Refunds still to be expected, from how refunds of earlier months went on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.operators.sales import FACT_CTES, with_ctes
from salesmart.schema import SUM_TYPE
from salesmart.session import materialise

LEAST_REVENUE = -9_999_999_999


def _month_number(column: str) -> Column:
    return F.year(column) * 12 + F.month(column)


def refund_reserve(fact: DataFrame) -> DataFrame:
    """Per order month: money refunded up to the last month with orders, what it is expected to come to,
    and the difference, which is the reserve (chain ladder).

    From one age in months to the next, refunds are expected to grow as they did, in total, in all order
    months old enough to show it. Refunds before the order count as age 0, those after the last order month
    not at all. Sales without order date, or with a revenue below ``LEAST_REVENUE``, are left out.

    Sales are first summed by order and return month. A refund is known at all ages from its own up to that
    of its order month, so running sums over ages give the totals to compare, without a row for each
    order month and age.
    """
    sold = fact.filter(F.col("order_ts_kyiv").isNotNull() & (F.col("revenue_total") >= LEAST_REVENUE))
    month = F.date_trunc("month", "order_ts_kyiv").cast("timestamp_ntz")
    paid = sold.groupBy(month.alias("month_kyiv"), _month_number("order_ts_kyiv").alias("ordered"), _month_number("return_ts_kyiv").alias("returned"))
    sums = materialise(paid.agg(F.sum("returned_amount").cast(SUM_TYPE).alias("amount")), "refund_months")
    last = sums.agg(F.max("ordered")).scalar()
    age = F.when(F.col("returned").isNotNull(), F.greatest(F.col("returned") - F.col("ordered"), F.lit(0)))
    aged = sums.withColumns({"open": last - F.col("ordered"), "age": age})
    refunds = aged.filter("age <= open AND amount IS NOT NULL")

    def change(at: str, known: str, more: str) -> Column:
        return F.struct(F.expr(at).alias("at"), F.expr(known).cast(SUM_TYPE).alias("known"), F.expr(more).cast(SUM_TYPE).alias("more"))

    changes = refunds.select(F.inline(F.array(change("age", "amount", "0"), change("open", "-amount", "0"), change("age - 1", "0", "amount"))))
    ages = changes.filter("at >= 0").groupBy("at").agg(F.sum("known").alias("known"), F.sum("more").cast("double").alias("more"))
    # From here on there is at most one row per calendar month.
    known = F.sum("known").over(Window.orderBy("at")).cast("double")
    growth = ages.withColumn("known", known).select("at", F.when(F.col("known") == 0, 1.0).otherwise(1 + F.col("more") / F.col("known")).alias("factor"))
    months = aged.groupBy("month_kyiv", F.col("open").alias("at")).agg(
        F.coalesce(F.sum(F.when(F.col("age") <= F.col("open"), F.col("amount"))), F.lit(0)).cast(SUM_TYPE).alias("refunded_to_date")
    )
    still = F.product(F.coalesce("factor", F.lit(1.0))).over(Window.orderBy(F.desc("at")))
    expected = months.unionByName(growth, allowMissingColumns=True).withColumn("expected_total", F.col("refunded_to_date").cast("double") * still)
    return expected.filter("month_kyiv IS NOT NULL").select(
        "month_kyiv",
        "refunded_to_date",
        "expected_total",
        (F.col("expected_total") - F.col("refunded_to_date").cast("double")).cast("decimal(38,2)").alias("expected_open"),
    )


# Growth from each age to the next over a full table of order months and ages.
REFUND_RESERVE_SQL = with_ctes(
    "SELECT m AS month_kyiv, CAST(refunded AS DECIMAL(38,4)) AS refunded_to_date, refunded * f AS expected_total, "
    "CAST(refunded * f - CAST(refunded AS DOUBLE) AS DECIMAL(38,2)) AS expected_open FROM ("
    "SELECT m, coalesce((SELECT sum(amount) FROM paid p WHERE p.c = s.c), 0) AS refunded, "
    "coalesce((SELECT product(f) FROM factors WHERE a >= top - s.c), 1) AS f FROM (SELECT DISTINCT m, c FROM sold) s, latest)",
    **FACT_CTES,
    sold="SELECT CAST(date_trunc('month', order_ts_kyiv) AS TIMESTAMP) AS m, year(order_ts_kyiv) * 12 + month(order_ts_kyiv) AS c, "
    "year(return_ts_kyiv) * 12 + month(return_ts_kyiv) AS r, returned_amount AS amount FROM fact "
    f"WHERE order_ts_kyiv IS NOT NULL AND revenue_total >= {LEAST_REVENUE}",
    latest="SELECT max(c) AS top, min(c) AS first FROM sold",
    paid="SELECT c, greatest(r - c, 0) AS age, sum(amount) AS amount FROM sold, latest WHERE amount IS NOT NULL AND r <= top GROUP BY ALL",
    ages="SELECT top, unnest(range(0, top - first)) AS a FROM latest",
    sums="SELECT a, coalesce(sum(amount) FILTER (age <= a + 1), 0) AS later, coalesce(sum(amount) FILTER (age <= a), 0) AS here "
    "FROM ages LEFT JOIN paid ON c <= top - a - 1 GROUP BY a",
    factors="SELECT a, CASE WHEN here = 0 THEN 1 ELSE CAST(later AS DOUBLE) / CAST(here AS DOUBLE) END AS f FROM sums",
)
