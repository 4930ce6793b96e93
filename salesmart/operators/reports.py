"""Business reports on the sales fact and the staged records.

Every report is a ``DataFrame -> DataFrame`` function. Aggregations are
expressed with built-in functions so Spark combines partial results on the
map side before each shuffle. Where a report needs the sale-to-agent
relation, staged records are first reduced to distinct (sale, agent) pairs
(or pair counts), which bounds what a hot sale key can put into one task.

Windows without a partition column appear only over one row per calendar
month, a table that grows by twelve rows a year.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from salesmart.operators.sales import FACT_CTES as _F
from salesmart.operators.sales import with_ctes as _with

from salesmart.operators import ranking
from salesmart.operators.sales import sale_month
from salesmart.schema import SUM_TYPE
from salesmart.session import materialise


def _sum_money(c: str):
    return F.sum(c).cast(SUM_TYPE)


def _ratio(num, den):
    """num / den as double, NULL when den is NULL or 0."""
    return F.when(den.isNull() | (den == 0), F.lit(None).cast("double")).otherwise(
        num.cast("double") / den.cast("double")
    )


CUBE = ["month_kyiv", "country", "product_name", "source"]


def revenue_cube(fact: DataFrame) -> DataFrame:
    """Sales and net revenue with every subtotal by month, country, product and source.

    ``grouped_by`` names the columns that a row is grouped by; the others are null, as is the month of
    undated sales. Sales are first added up by all four, so the 16 groupings go over those sums only.
    """
    sums = lambda count: (count.alias("sales"), _sum_money("revenue_total").alias("revenue_total"))
    finest = fact.select(sale_month(fact).alias("month_kyiv"), *CUBE[1:], "revenue_total").groupBy(*CUBE).agg(*sums(F.count(F.lit(1))))
    names = F.concat_ws(",", *[F.when(F.grouping(c) == 0, F.lit(c)) for c in CUBE])
    cube = finest.cube(*CUBE).agg(names.alias("grouped_by"), F.count(F.lit(1)).alias("_groups"), *sums(F.sum("sales")))
    return cube.filter("_groups > 0").select("grouped_by", *CUBE, "sales", "revenue_total")


def dated_sales(fact: DataFrame, *columns: str) -> DataFrame:
    """Fact rows with ``month_kyiv`` (order month, else subscription-start month); undated sales dropped."""
    return fact.select(sale_month(fact).alias("month_kyiv"), *columns).filter(
        F.col("month_kyiv").isNotNull()
    )


def monthly_revenue(fact: DataFrame) -> DataFrame:
    """Net revenue per Kyiv month, months with sales only."""
    return (
        dated_sales(fact, "revenue_total")
        .groupBy("month_kyiv")
        .agg(_sum_money("revenue_total").alias("revenue_total"))
    )


def growth_pct(current, previous):
    """Percent change (current - previous) * 100 / previous; NULL when previous is NULL or 0."""
    return _ratio((current - previous) * 100, previous)


def monthly_revenue_growth(fact: DataFrame) -> DataFrame:
    """Monthly net revenue with the previous month present in the data and the change in percent."""
    w = Window.orderBy("month_kyiv")
    prev = F.lag("revenue_total").over(w)
    monthly = monthly_revenue(fact).withColumn("prev_rev", prev.cast(SUM_TYPE))
    return monthly.select(
        "month_kyiv",
        "revenue_total",
        "prev_rev",
        growth_pct(F.col("revenue_total"), F.col("prev_rev")).alias("mom_growth_pct"),
    ).orderBy("month_kyiv")


def running_monthly_revenue(fact: DataFrame) -> DataFrame:
    """Monthly revenue with a running total and a three-month moving average of months with sales."""
    w = Window.orderBy("month_kyiv")
    return (
        monthly_revenue(fact)
        .select(
            "month_kyiv",
            "revenue_total",
            F.sum("revenue_total")
            .over(w.rowsBetween(Window.unboundedPreceding, 0))
            .cast(SUM_TYPE)
            .alias("cumulative_revenue"),
            F.avg(F.col("revenue_total").cast("double"))
            .over(w.rowsBetween(-2, 0))
            .alias("moving_avg_3"),
        )
        .orderBy("month_kyiv")
    )


def sale_agent_pairs(staged: DataFrame) -> DataFrame:
    """Distinct (reference_id, sales_agent_name) pairs with their staged row counts."""
    return staged.groupBy("reference_id", "sales_agent_name").agg(F.count(F.lit(1)).alias("rows"))


def distinct_pairs(staged: DataFrame) -> DataFrame:
    return staged.select("reference_id", "sales_agent_name").distinct()


def agent_sales(fact_with_agents: DataFrame, *columns: str) -> DataFrame:
    """One row per (sale, agent) from a fact carrying ``agent_rows``
    (:func:`salesmart.operators.sales.sales_fact_with_agents`): the agent, its
    staged record count ``rows`` and the requested fact columns."""
    return fact_with_agents.select(
        "reference_id", *columns, F.inline("agent_rows")
    )


def pairs_with_fact(staged: DataFrame, fact: DataFrame, *columns: str, how: str = "left") -> DataFrame:
    """Distinct (sale, agent) pairs with fact columns: read from ``agent_rows`` when the
    fact carries it, otherwise the pairs of ``staged`` joined to the fact."""
    if "agent_rows" in fact.columns:
        return agent_sales(fact, *columns)
    return distinct_pairs(staged).join(fact.select("reference_id", *columns), "reference_id", how)


def agent_kpis(staged: DataFrame | None, fact: DataFrame) -> DataFrame:
    """Per agent: sales, total and mean revenue, mean discount and revenue rank.

    A sale with several agents counts fully for each of them. With a fact
    carrying ``agent_rows`` no join is needed and ``staged`` may be None.
    """
    agents = (
        pairs_with_fact(staged, fact, "revenue_total", "discount_amount")
        .groupBy("sales_agent_name")
        .agg(
            F.count(F.lit(1)).alias("sales_count"),
            _sum_money("revenue_total").alias("total_revenue"),
            F.avg("discount_amount").cast("double").alias("avg_discount_per_sale"),
        )
    )
    agents = agents.withColumn(
        "avg_revenue_per_sale", _ratio(F.col("total_revenue"), F.col("sales_count"))
    )
    ranked = ranking.competition_rank(agents, "total_revenue", "revenue_rank")
    return ranked.select(
        "sales_agent_name",
        "sales_count",
        "total_revenue",
        "avg_revenue_per_sale",
        "avg_discount_per_sale",
        "revenue_rank",
    ).orderBy("revenue_rank", "sales_agent_name")


def high_discount_agents(staged: DataFrame | None, fact: DataFrame) -> DataFrame:
    """Agents whose mean sale discount, weighted by their staged rows, exceeds the mean over sales.

    Staged rows are reduced to (sale, agent) row counts before the join, so
    the weighting is exact while a hot sale key joins as one row per agent.
    The comparison is made exactly on decimal sums; the output is double.

    With a fact carrying ``agent_rows``, agent and overall sums come from one
    aggregation (the overall figures as the group with a NULL agent and
    ``__all`` set), which is written once to the shared work folder and
    split, so the fact is computed once.
    """
    if "agent_rows" in fact.columns:
        entries = F.concat(
            F.transform(
                "agent_rows",
                lambda a: F.struct(
                    F.lit(False).alias("__all"), a["sales_agent_name"].alias("sales_agent_name"), a["rows"].alias("rows")
                ),
            ),
            F.array(F.struct(F.lit(True).alias("__all"), F.lit(None).cast("string").alias("sales_agent_name"), F.lit(1).cast("bigint").alias("rows"))),
        )
        sums = (
            fact.filter(F.col("discount_amount").isNotNull())
            .select(F.col("discount_amount").alias("sale_discount"), F.inline(entries))
            .groupBy("__all", "sales_agent_name")
            .agg(
                F.sum(F.col("sale_discount") * F.col("rows")).cast(SUM_TYPE).alias("a_sum"),
                F.sum("rows").alias("a_n"),
            )
        )
        sums = materialise(sums, "discount_sums")
        overall = sums.filter("__all").select(F.col("a_sum").alias("g_sum"), F.col("a_n").alias("g_n"))
        agents = sums.filter(~F.col("__all")).drop("__all")
    else:
        overall = fact.agg(
            F.sum("discount_amount").cast(SUM_TYPE).alias("g_sum"),
            F.count("discount_amount").alias("g_n"),
        )
        per_sale = fact.select("reference_id", F.col("discount_amount").alias("sale_discount"))
        agents = (
            sale_agent_pairs(staged)
            .join(per_sale, "reference_id")
            .filter(F.col("sale_discount").isNotNull())
            .groupBy("sales_agent_name")
            .agg(
                F.sum(F.col("sale_discount") * F.col("rows")).cast(SUM_TYPE).alias("a_sum"),
                F.sum("rows").alias("a_n"),
            )
        )
    # The overall figures are one row: scalar subqueries, evaluated once.
    g_sum, g_n = overall.select("g_sum").scalar(), overall.select("g_n").scalar()
    above = agents.filter(
        F.col("a_sum") * g_n.cast("decimal(20,0)") > g_sum * F.col("a_n").cast("decimal(20,0)")
    )
    avg_discount = F.col("a_sum").cast("double") / F.col("a_n").cast("double")
    global_avg = g_sum.cast("double") / g_n.cast("double")
    return above.select(
        "sales_agent_name",
        avg_discount.alias("avg_discount"),
        global_avg.alias("global_avg_discount"),
        (avg_discount - global_avg).alias("diff_vs_global"),
    ).orderBy(F.col("diff_vs_global").desc(), "sales_agent_name")


def order_date_parse_coverage(staged: DataFrame) -> DataFrame:
    """One row: staged records and how many got a parsed order date."""
    return staged.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.sum(F.col("order_ts_kyiv").isNotNull().cast("bigint")).alias("nonnull_order_ts"),
    )


def sample_order_date_values(raw: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` smallest distinct non-empty raw order-date texts, untrimmed, in code-point order."""
    values = raw.select(F.col("order_date_kyiv").alias("order_date_raw")).filter(
        F.col("order_date_raw") != ""
    )
    return ranking.smallest_distinct(values, "order_date_raw", k)


def revenue_by_country_month(fact: DataFrame) -> DataFrame:
    """Sales and net revenue per Kyiv month and country, with the country's share of the month."""
    per = (
        dated_sales(fact, "country", "revenue_total")
        .groupBy("month_kyiv", "country")
        .agg(F.count(F.lit(1)).alias("sales"), _sum_money("revenue_total").alias("revenue_total"))
    )
    month_total = F.sum("revenue_total").over(Window.partitionBy("month_kyiv"))
    return per.select(
        "month_kyiv",
        "country",
        "sales",
        "revenue_total",
        _ratio(F.col("revenue_total"), month_total).alias("share_of_month"),
    )


def revenue_by_product_month(fact: DataFrame) -> DataFrame:
    """Sales, net revenue and rebill revenue per Kyiv month and product name."""
    return (
        dated_sales(fact, "product_name", "revenue_total", "revenue_rebills_only")
        .groupBy("month_kyiv", "product_name")
        .agg(
            F.count(F.lit(1)).alias("sales"),
            _sum_money("revenue_total").alias("revenue_total"),
            _sum_money("revenue_rebills_only").alias("revenue_rebills_only"),
        )
    )


def refund_rate_by_product(fact: DataFrame) -> DataFrame:
    """Per product: sales, refunded, unknown refund flag and the refund rate of known flags."""
    per = fact.groupBy("product_name").agg(
        F.count(F.lit(1)).alias("sales"),
        F.count_if(F.col("has_refund")).alias("refunded"),
        F.count_if(F.col("has_refund").isNull()).alias("unknown"),
    )
    return per.withColumn(
        "refund_rate", _ratio(F.col("refunded"), F.col("sales") - F.col("unknown"))
    )


def chargeback_rate_by_agent(staged: DataFrame | None, fact: DataFrame) -> DataFrame:
    """Share of each agent's sales with a chargeback; shared sales count for every agent."""
    per = (
        pairs_with_fact(staged, fact, "has_chargeback")
        .groupBy("sales_agent_name")
        .agg(
            F.count(F.lit(1)).alias("sales"),
            F.count_if(F.col("has_chargeback")).alias("chargebacks"),
        )
    )
    return per.withColumn("chargeback_rate", _ratio(F.col("chargebacks"), F.col("sales")))


def days_to_refund_histogram(fact: DataFrame) -> DataFrame:
    """Sales per whole number of days from order to return, negative delays kept."""
    return (
        fact.filter(F.col("days_to_refund").isNotNull())
        .groupBy("days_to_refund")
        .agg(F.count(F.lit(1)).alias("sales"))
    )


QUANTILES_PCT = {"p50": 50, "p90": 90, "p99": 99}


def refund_delay_quantiles(fact: DataFrame) -> DataFrame:
    """Exact nearest-rank median, 90th and 99th percentile of days to refund per product.

    Values are first counted per (product, days), so the per-product window
    runs over distinct delays, not over sales.
    """
    counts = (
        fact.filter(F.col("days_to_refund").isNotNull())
        .groupBy("product_name", "days_to_refund")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    w = Window.partitionBy("product_name").orderBy("days_to_refund")
    cum = counts.select(
        "product_name",
        "days_to_refund",
        F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("cum"),
        F.sum("n").over(Window.partitionBy("product_name")).alias("refunds"),
    )
    # Smallest v with cum(v) >= q * refunds, compared in integers: cum * 100 >= pct * refunds.
    aggs = [
        F.min(
            F.when(F.col("cum") * 100 >= F.col("refunds") * pct, F.col("days_to_refund"))
        ).alias(name)
        for name, pct in QUANTILES_PCT.items()
    ]
    return cum.groupBy("product_name").agg(F.first("refunds").alias("refunds"), *aggs)


def agent_kpis_by_month(staged: DataFrame | None, fact: DataFrame) -> DataFrame:
    """Agent sales and revenue per Kyiv month, with the agent's revenue rank within the month."""
    keep = ("agent_rows",) if "agent_rows" in fact.columns else ()
    per_sale = dated_sales(fact, "reference_id", "revenue_total", *keep)
    per = (
        pairs_with_fact(staged, per_sale, "month_kyiv", "revenue_total", how="inner")
        .groupBy("month_kyiv", "sales_agent_name")
        .agg(
            F.count(F.lit(1)).alias("sales_count"),
            _sum_money("revenue_total").alias("total_revenue"),
        )
    )
    rank = F.rank().over(
        Window.partitionBy("month_kyiv").orderBy(F.col("total_revenue").desc())
    )
    return per.withColumn("month_rank", rank.cast("bigint"))


def campaign_performance(fact: DataFrame) -> DataFrame:
    """Sales, net revenue, mean discount and refunds per source and campaign."""
    return fact.groupBy("source", "campaign_name").agg(
        F.count(F.lit(1)).alias("sales"),
        _sum_money("revenue_total").alias("revenue_total"),
        F.avg("discount_amount").cast("double").alias("avg_discount"),
        F.count_if(F.col("has_refund")).alias("refunded"),
    )


RETENTION_MONTHS = 24


def cohort_retention(fact: DataFrame, months: int = RETENTION_MONTHS) -> DataFrame:
    """Share of each subscription-start cohort still active 0 to ``months`` months later.

    A sale is active at offset k when it has no end or does not end before
    the cohort month plus k months. Because those thresholds are month
    starts, comparing the end's month start is exact; sales are first counted
    per (cohort, end month), so the offset expansion multiplies a small table.
    """

    def month_of(c):
        return F.trunc(F.col(c).cast("date"), "month").cast("timestamp_ntz")

    started = fact.filter(F.col("subscription_start_ts_kyiv").isNotNull()).select(
        month_of("subscription_start_ts_kyiv").alias("cohort_month"),
        month_of("subscription_end_ts_kyiv").alias("end_ts"),
    )
    per_end = started.groupBy("cohort_month", "end_ts").agg(F.count(F.lit(1)).alias("n"))
    offsets = F.sequence(F.lit(0), F.lit(months))
    expanded = per_end.select(
        "cohort_month", "end_ts", "n", F.explode(offsets).alias("month_offset")
    )
    threshold = F.add_months(F.col("cohort_month").cast("date"), F.col("month_offset")).cast(
        "timestamp_ntz"
    )
    active = F.col("end_ts").isNull() | (F.col("end_ts") >= threshold)
    out = expanded.groupBy("cohort_month", "month_offset").agg(
        F.sum("n").alias("cohort_sales"),
        F.sum(F.when(active, F.col("n")).otherwise(F.lit(0))).alias("active_sales"),
    )
    return out.select(
        "cohort_month",
        F.col("month_offset").cast("int").alias("month_offset"),
        F.col("cohort_sales").cast("bigint").alias("cohort_sales"),
        F.col("active_sales").cast("bigint").alias("active_sales"),
        _ratio(F.col("active_sales"), F.col("cohort_sales")).alias("retention"),
    )


def rebill_summary_by_product(fact: DataFrame) -> DataFrame:
    """Per product: sales, sales that rebilled, total rebills and rebill revenue."""
    return fact.groupBy("product_name").agg(
        F.count(F.lit(1)).alias("sales"),
        F.count_if(F.col("number_of_rebills") > 0).alias("rebilled_sales"),
        F.sum("number_of_rebills").cast("bigint").alias("total_rebills"),
        _sum_money("revenue_rebills_only").alias("rebill_revenue"),
    )


def orders_by_local_hour(fact: DataFrame) -> DataFrame:
    """Sales per hour of the order on the Kyiv, UTC and New York clocks."""
    dated = fact.filter(F.col("order_ts_kyiv").isNotNull())
    clocks = F.array(
        F.struct(F.lit("Kyiv").alias("zone"), F.hour("order_ts_kyiv").alias("hour")),
        F.struct(F.lit("UTC").alias("zone"), F.hour("order_ts_utc").alias("hour")),
        F.struct(F.lit("New York").alias("zone"), F.hour("order_ts_ny").alias("hour")),
    )
    return (
        dated.select(F.inline(clocks))
        .groupBy("zone", "hour")
        .agg(F.count(F.lit(1)).alias("sales"))
        .select("zone", F.col("hour").cast("int").alias("hour"), "sales")
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) for the reports, over ``sale_rows``.
# ---------------------------------------------------------------------------

_MONTH = "CAST(date_trunc('month', coalesce(order_ts_kyiv, subscription_start_ts_kyiv)) AS TIMESTAMP)"
_MONTHLY = (
    f"SELECT {_MONTH} AS month_kyiv, CAST(sum(revenue_total) AS DECIMAL(38,4)) AS revenue_total "
    "FROM fact WHERE coalesce(order_ts_kyiv, subscription_start_ts_kyiv) IS NOT NULL GROUP BY 1"
)
_PAIRS = "SELECT DISTINCT reference_id, sales_agent_name FROM staged"

# Monthly net revenue with the previous month's revenue and the change in percent.
MONTHLY_REVENUE_GROWTH_SQL = _with(
    "SELECT month_kyiv, revenue_total, prev_rev, "
    "CASE WHEN prev_rev IS NULL OR prev_rev = 0 THEN NULL "
    "ELSE CAST(revenue_total - prev_rev AS DOUBLE) * 100 / CAST(prev_rev AS DOUBLE) END AS mom_growth_pct "
    "FROM (SELECT month_kyiv, revenue_total, lag(revenue_total) OVER (ORDER BY month_kyiv) AS prev_rev FROM monthly) "
    "ORDER BY month_kyiv",
    **_F,
    monthly=_MONTHLY,
)

# Monthly revenue with a running total and a three-month moving average.
RUNNING_MONTHLY_REVENUE_SQL = _with(
    "SELECT month_kyiv, revenue_total, "
    "CAST(sum(revenue_total) OVER (ORDER BY month_kyiv ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,4)) AS cumulative_revenue, "
    "avg(CAST(revenue_total AS DOUBLE)) OVER (ORDER BY month_kyiv ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS moving_avg_3 "
    "FROM monthly ORDER BY month_kyiv",
    **_F,
    monthly=_MONTHLY,
)

# Agent KPIs: distinct (sale, agent) pairs joined to the fact, ranked by revenue.
AGENT_KPIS_SQL = _with(
    "SELECT sales_agent_name, sales_count, total_revenue, "
    "CAST(total_revenue AS DOUBLE) / sales_count AS avg_revenue_per_sale, avg_discount_per_sale, "
    "rank() OVER (ORDER BY total_revenue DESC) AS revenue_rank FROM agents "
    "ORDER BY revenue_rank, sales_agent_name",
    **_F,
    pairs=_PAIRS,
    agents="SELECT p.sales_agent_name, count(*) AS sales_count, "
    "CAST(sum(f.revenue_total) AS DECIMAL(38,4)) AS total_revenue, "
    "CAST(avg(f.discount_amount) AS DOUBLE) AS avg_discount_per_sale "
    "FROM pairs p LEFT JOIN fact f USING (reference_id) GROUP BY p.sales_agent_name",
)

# Agents whose mean discount, each sale weighted by the agent's staged rows of it, exceeds the mean over sales.
HIGH_DISCOUNT_AGENTS_SQL = _with(
    "SELECT sales_agent_name, mean AS avg_discount, overall AS global_avg_discount, mean - overall AS diff_vs_global "
    "FROM (SELECT sales_agent_name, CAST(sum(weight * discount_amount) AS DOUBLE) / sum(weight) AS mean, "
    "(SELECT CAST(avg(discount_amount) AS DOUBLE) FROM fact) AS overall "
    "FROM weights NATURAL JOIN (SELECT reference_id, discount_amount FROM fact WHERE discount_amount IS NOT NULL) GROUP BY 1) "
    "WHERE mean > overall ORDER BY diff_vs_global DESC, sales_agent_name",
    **_F,
    weights="SELECT reference_id, sales_agent_name, count(*) AS weight FROM staged GROUP BY 1, 2",
)

# Staged records and how many have a parsed order date.
ORDER_DATE_PARSE_COVERAGE_SQL = _with(
    "SELECT count(*) AS total_rows, CAST(sum(CASE WHEN order_ts_kyiv IS NOT NULL THEN 1 ELSE 0 END) AS BIGINT) "
    "AS nonnull_order_ts FROM staged",
    staged=_F["staged"],
)

# The twenty smallest distinct non-empty raw order-date texts.
SAMPLE_ORDER_DATE_VALUES_SQL = (
    "SELECT DISTINCT order_date_kyiv AS order_date_raw FROM sale_rows "
    "WHERE order_date_kyiv IS NOT NULL AND order_date_kyiv <> '' ORDER BY 1 LIMIT 20"
)

# Distinct (sale, agent) pairs with their staged row counts.
SALE_AGENT_PAIRS_SQL = _with(
    "SELECT reference_id, sales_agent_name, count(*) AS rows FROM staged GROUP BY 1, 2",
    staged=_F["staged"],
)

# Sales and net revenue per month and country, with the share of the month.
REVENUE_BY_COUNTRY_MONTH_SQL = _with(
    "SELECT month_kyiv, country, sales, revenue_total, "
    "CASE WHEN sum(revenue_total) OVER (PARTITION BY month_kyiv) = 0 THEN NULL ELSE "
    "CAST(revenue_total AS DOUBLE) / CAST(sum(revenue_total) OVER (PARTITION BY month_kyiv) AS DOUBLE) END AS share_of_month "
    "FROM per",
    **_F,
    per=f"SELECT {_MONTH} AS month_kyiv, country, count(*) AS sales, "
    "CAST(sum(revenue_total) AS DECIMAL(38,4)) AS revenue_total FROM fact "
    "WHERE coalesce(order_ts_kyiv, subscription_start_ts_kyiv) IS NOT NULL GROUP BY 1, 2",
)

# Sales, net revenue and rebill revenue per month and product.
REVENUE_BY_PRODUCT_MONTH_SQL = _with(
    f"SELECT {_MONTH} AS month_kyiv, product_name, count(*) AS sales, "
    "CAST(sum(revenue_total) AS DECIMAL(38,4)) AS revenue_total, "
    "CAST(sum(revenue_rebills_only) AS DECIMAL(38,4)) AS revenue_rebills_only FROM fact "
    "WHERE coalesce(order_ts_kyiv, subscription_start_ts_kyiv) IS NOT NULL GROUP BY 1, 2",
    **_F,
)

# Refund share per product, unknown flags counted apart.
REFUND_RATE_BY_PRODUCT_SQL = _with(
    "SELECT product_name, count(*) AS sales, count(*) FILTER (WHERE has_refund) AS refunded, "
    "count(*) FILTER (WHERE has_refund IS NULL) AS unknown, "
    "CASE WHEN count(*) - count(*) FILTER (WHERE has_refund IS NULL) = 0 THEN NULL ELSE "
    "CAST(count(*) FILTER (WHERE has_refund) AS DOUBLE) / (count(*) - count(*) FILTER (WHERE has_refund IS NULL)) END AS refund_rate "
    "FROM fact GROUP BY product_name",
    **_F,
)

# Chargeback share of each agent's sales.
CHARGEBACK_RATE_BY_AGENT_SQL = _with(
    "SELECT p.sales_agent_name, count(*) AS sales, count(*) FILTER (WHERE f.has_chargeback) AS chargebacks, "
    "CAST(count(*) FILTER (WHERE f.has_chargeback) AS DOUBLE) / count(*) AS chargeback_rate "
    "FROM pairs p LEFT JOIN fact f USING (reference_id) GROUP BY p.sales_agent_name",
    **_F,
    pairs=_PAIRS,
)

# Sales per whole number of days to refund.
DAYS_TO_REFUND_HISTOGRAM_SQL = _with(
    "SELECT days_to_refund, count(*) AS sales FROM fact WHERE days_to_refund IS NOT NULL GROUP BY 1",
    **_F,
)

# Exact nearest-rank percentiles of days to refund per product.
REFUND_DELAY_QUANTILES_SQL = _with(
    "SELECT product_name, count(*) AS refunds, "
    "CAST(quantile_disc(days_to_refund, 0.5) AS INTEGER) AS p50, "
    "CAST(min(days_to_refund) FILTER (WHERE rn * 100 >= 90 * cnt) AS INTEGER) AS p90, "
    "CAST(min(days_to_refund) FILTER (WHERE rn * 100 >= 99 * cnt) AS INTEGER) AS p99 "
    "FROM (SELECT product_name, days_to_refund, row_number() OVER (PARTITION BY product_name ORDER BY days_to_refund) AS rn, "
    "count(*) OVER (PARTITION BY product_name) AS cnt FROM fact WHERE days_to_refund IS NOT NULL) GROUP BY product_name",
    **_F,
)

# Agent sales and revenue per month with the rank within the month.
AGENT_KPIS_BY_MONTH_SQL = _with(
    "SELECT month_kyiv, sales_agent_name, sales_count, total_revenue, "
    "rank() OVER (PARTITION BY month_kyiv ORDER BY total_revenue DESC) AS month_rank FROM per",
    **_F,
    pairs=_PAIRS,
    per=f"SELECT {_MONTH} AS month_kyiv, p.sales_agent_name, count(*) AS sales_count, "
    "CAST(sum(f.revenue_total) AS DECIMAL(38,4)) AS total_revenue FROM pairs p JOIN fact f USING (reference_id) "
    "WHERE coalesce(order_ts_kyiv, subscription_start_ts_kyiv) IS NOT NULL GROUP BY 1, 2",
)

# Sales, revenue, mean discount and refunds per source and campaign.
CAMPAIGN_PERFORMANCE_SQL = _with(
    "SELECT source, campaign_name, count(*) AS sales, CAST(sum(revenue_total) AS DECIMAL(38,4)) AS revenue_total, "
    "CAST(avg(discount_amount) AS DOUBLE) AS avg_discount, count(*) FILTER (WHERE has_refund) AS refunded "
    "FROM fact GROUP BY 1, 2",
    **_F,
)

# Retention of subscription-start cohorts over 0 to 24 months.
COHORT_RETENTION_SQL = _with(
    "SELECT c.cohort_month, CAST(o.k AS INTEGER) AS month_offset, count(*) AS cohort_sales, "
    "count(*) FILTER (WHERE c.end_ts IS NULL OR c.end_ts >= c.cohort_month + to_months(CAST(o.k AS INTEGER))) AS active_sales, "
    "CAST(count(*) FILTER (WHERE c.end_ts IS NULL OR c.end_ts >= c.cohort_month + to_months(CAST(o.k AS INTEGER))) AS DOUBLE) / count(*) AS retention "
    "FROM c, (SELECT range AS k FROM range(0, 25)) o GROUP BY 1, 2",
    **_F,
    c="SELECT CAST(date_trunc('month', subscription_start_ts_kyiv) AS TIMESTAMP) AS cohort_month, "
    "subscription_end_ts_kyiv AS end_ts FROM fact WHERE subscription_start_ts_kyiv IS NOT NULL",
)

# Rebilling per product.
REBILL_SUMMARY_BY_PRODUCT_SQL = _with(
    "SELECT product_name, count(*) AS sales, count(*) FILTER (WHERE number_of_rebills > 0) AS rebilled_sales, "
    "CAST(sum(number_of_rebills) AS BIGINT) AS total_rebills, "
    "CAST(sum(revenue_rebills_only) AS DECIMAL(38,4)) AS rebill_revenue FROM fact GROUP BY 1",
    **_F,
)

# Sales per hour of the order on three clocks.
ORDERS_BY_LOCAL_HOUR_SQL = _with(
    "SELECT zone, CAST(hour AS INTEGER) AS hour, count(*) AS sales FROM ("
    "SELECT 'Kyiv' AS zone, hour(order_ts_kyiv) AS hour FROM fact WHERE order_ts_kyiv IS NOT NULL "
    "UNION ALL SELECT 'UTC', hour(order_ts_utc) FROM fact WHERE order_ts_kyiv IS NOT NULL "
    "UNION ALL SELECT 'New York', hour(order_ts_ny) FROM fact WHERE order_ts_kyiv IS NOT NULL) GROUP BY 1, 2",
    **_F,
)

# Every subtotal of sales and revenue.
REVENUE_CUBE_SQL = _with(
    "SELECT concat_ws(',', CASE grouping(month_kyiv) WHEN 0 THEN 'month_kyiv' END, CASE grouping(country) WHEN 0 THEN 'country' END, "
    "CASE grouping(product_name) WHEN 0 THEN 'product_name' END, CASE grouping(source) WHEN 0 THEN 'source' END) AS grouped_by, "
    "month_kyiv, country, product_name, source, count(*) AS sales, CAST(sum(revenue_total) AS DECIMAL(38,4)) AS revenue_total "
    "FROM (SELECT date_trunc('month', coalesce(order_ts_kyiv, subscription_start_ts_kyiv)) AS month_kyiv, country, product_name, source, revenue_total FROM fact) "
    "GROUP BY CUBE (month_kyiv, country, product_name, source) HAVING count(*) > 0",
    **_F,
)
