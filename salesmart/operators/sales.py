"""Per-sale merge and the sales fact table.

``collapse_sales`` is the one shuffle of the build: a single hash
aggregation on ``reference_id``. Every aggregate in it (max, any-true,
distinct set) is partial-aggregation friendly and idempotent, so map-side
combining absorbs hot keys (a placeholder key holding a large share of all
records reaches the reducer as one partial row per map task) and repeated
records change nothing.

``sales_fact`` is a narrow projection over the merged sales.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions import dates, zones
from salesmart.schema import (
    FACT_COLUMNS,
    MONEY_TYPE,
    SALE_ANY_COLUMNS,
    SALE_COLUMNS,
    SALE_MAX_COLUMNS,
    SALE_MONEY_MAX_COLUMNS,
)
from salesmart.session import materialise

TZ_CORRECT = "correct"
TZ_AS_WRITTEN = "as_written"
AGENT_LIST_SEPARATOR = ", "
# A sale with more records than this is too large for one task.
MANY_RECORDS = 10_000


def by_size(records: DataFrame, many_records: int = MANY_RECORDS) -> tuple[DataFrame, DataFrame]:
    """The records of all sales with up to ``many_records``, those of a sale together, and the records of the few larger ones.

    Steps that group the first part by sale, or by more columns, need no further shuffle.
    """
    sizes = records.groupBy("reference_id").agg(F.count(F.lit(1)).alias("rows"))
    large = materialise(sizes.filter(F.col("rows") > many_records).select("reference_id"), "large_sales")
    return records.join(large, "reference_id", "left_anti").repartition("reference_id"), records.join(large, "reference_id", "left_semi")


def collapse_sales(staged: DataFrame) -> DataFrame:
    """One row per distinct ``reference_id`` (exact text).

    Each value column is its largest non-NULL value over the sale's records,
    column by column; flags are true if any record is true, else false if any
    is false, else NULL; ``sales_agent_list`` lists the distinct agents.
    """
    return with_agent_list(merge_sales(staged))


def merge_sales(staged: DataFrame, *keys: str) -> DataFrame:
    """One row per ``keys`` and ``reference_id``, merged as :func:`collapse_sales` does, with ``agents``, the sorted distinct names."""
    aggs = (
        [F.max(c).alias(c) for c in SALE_MAX_COLUMNS]
        + [F.bool_or(c).alias(c) for c in SALE_ANY_COLUMNS]
        + [F.max(c).alias(c) for c in SALE_MONEY_MAX_COLUMNS]
        + [F.array_sort(F.collect_set("sales_agent_name")).alias("agents")]
    )
    return staged.groupBy(*keys, "reference_id").agg(*aggs)


def merge_again(merged: DataFrame) -> DataFrame:
    """One row per ``reference_id`` of several rows that :func:`merge_sales` gave for it."""
    return merge_sales(merged.withColumn("sales_agent_name", F.explode_outer("agents")))


def with_agent_list(merged: DataFrame) -> DataFrame:
    """Merged sales with the agents as one text, joined by ', '."""
    return merged.withColumn("sales_agent_list", F.array_join("agents", AGENT_LIST_SEPARATOR)).select(*SALE_COLUMNS)


def net_revenue(total: Column, rebills: Column, returned: Column) -> Column:
    """Total plus rebills minus returns, each NULL read as 0; discounts play no part."""
    zero = F.lit(0).cast(MONEY_TYPE)
    return (F.coalesce(total, zero) + F.coalesce(rebills, zero) - F.coalesce(returned, zero)).cast(
        "decimal(22,4)"
    )


def rebill_revenue(rebills: Column) -> Column:
    return F.coalesce(rebills, F.lit(0).cast(MONEY_TYPE)).cast(MONEY_TYPE)


def sales_fact(sales: DataFrame, tz_mode: str = TZ_CORRECT, keep: tuple[str, ...] = ()) -> DataFrame:
    """The 27-column fact: zone columns, whole days to refund and net revenue.

    ``tz_mode='correct'`` gives true UTC and New York times of the Kyiv wall
    times; ``'as_written'`` reproduces the reversed conversion of the original
    models for comparison with their outputs. ``keep`` names extra columns
    of ``sales`` to carry through.
    """
    if tz_mode == TZ_CORRECT:
        to_utc, to_ny = zones.kyiv_to_utc, zones.kyiv_to_new_york
    elif tz_mode == TZ_AS_WRITTEN:
        to_utc, to_ny = zones.kyiv_to_utc_as_written, zones.kyiv_to_new_york_as_written
    else:
        raise ValueError(f"tz_mode must be 'correct' or 'as_written', not {tz_mode!r}")
    order, ret = F.col("order_ts_kyiv"), F.col("return_ts_kyiv")
    derived = {
        "order_ts_utc": to_utc(order),
        "order_ts_ny": to_ny(order),
        "return_ts_utc": to_utc(ret),
        "return_ts_ny": to_ny(ret),
        "days_to_refund": zones.whole_days(order, ret),
        "revenue_total": net_revenue(
            F.col("total_amount"), F.col("total_rebill_amount"), F.col("returned_amount")
        ),
        "revenue_rebills_only": rebill_revenue(F.col("total_rebill_amount")),
    }
    return sales.select(
        *[(derived[c] if c in derived else F.col(c)).alias(c) for c in FACT_COLUMNS], *keep
    )


def sale_month(fact: DataFrame) -> Column:
    """Kyiv month of a sale: its order month, else its subscription-start month."""
    return dates.month_start(F.col("order_ts_kyiv"), F.col("subscription_start_ts_kyiv"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) for the per-sale merge and the fact.
# ---------------------------------------------------------------------------


def with_ctes(final: str, **ctes: str) -> str:
    """``WITH name AS (sql), ... final`` in the given order."""
    return "WITH " + ",\n".join(f"{k} AS ({v})" for k, v in ctes.items()) + "\n" + final


_COLLAPSE_SELECT = (
    "SELECT reference_id, "
    + ", ".join(f"max({c}) AS {c}" for c in SALE_MAX_COLUMNS)
    + ", "
    + ", ".join(f"bool_or({c}) AS {c}" for c in SALE_ANY_COLUMNS)
    + ", "
    + ", ".join(f"max({c}) AS {c}" for c in SALE_MONEY_MAX_COLUMNS)
    + ", array_to_string(list_sort(list_distinct(list(sales_agent_name))), ', ') AS sales_agent_list"
    + " FROM staged GROUP BY reference_id"
)


def _fact_select(as_written: bool) -> str:
    def utc(c: str) -> str:
        if as_written:
            return f"timezone('Europe/Kyiv', {c} AT TIME ZONE 'UTC')"
        return f"timezone('UTC', {c} AT TIME ZONE 'Europe/Kyiv')"

    def ny(c: str) -> str:
        if as_written:
            return f"timezone('UTC', ({utc(c)}) AT TIME ZONE 'America/New_York')"
        return f"timezone('America/New_York', {c} AT TIME ZONE 'Europe/Kyiv')"

    derived = {
        "order_ts_utc": utc("order_ts_kyiv"),
        "order_ts_ny": ny("order_ts_kyiv"),
        "return_ts_utc": utc("return_ts_kyiv"),
        "return_ts_ny": ny("return_ts_kyiv"),
        "days_to_refund": "CAST(trunc(date_diff('second', order_ts_kyiv, return_ts_kyiv) / 86400) AS INTEGER)",
        "revenue_total": "CAST(coalesce(total_amount, 0) + coalesce(total_rebill_amount, 0) "
        "- coalesce(returned_amount, 0) AS DECIMAL(22,4))",
        "revenue_rebills_only": "CAST(coalesce(total_rebill_amount, 0) AS DECIMAL(20,4))",
    }
    return "SELECT " + ", ".join(
        f"{derived[c]} AS {c}" if c in derived else c for c in FACT_COLUMNS
    ) + " FROM sales"


def _reference_sql():
    from salesmart.operators.staging import STAGED_SALES_SQL

    collapsed = with_ctes(_COLLAPSE_SELECT, staged=STAGED_SALES_SQL)
    fact = with_ctes(_fact_select(False), staged=STAGED_SALES_SQL, sales=_COLLAPSE_SELECT)
    as_written = with_ctes(_fact_select(True), staged=STAGED_SALES_SQL, sales=_COLLAPSE_SELECT)
    ctes = {"staged": STAGED_SALES_SQL, "sales": _COLLAPSE_SELECT, "fact": _fact_select(False)}
    return collapsed, fact, as_written, ctes


# One merged row per sale, as DuckDB SQL over ``sale_rows``.
# The sales fact (correct zones and reversed zones).
# FACT_CTES holds the staged, sales and fact steps for reports to build on.
COLLAPSED_SALES_SQL, SALES_FACT_SQL, SALES_FACT_AS_WRITTEN_SQL, FACT_CTES = _reference_sql()


def collapse_sales_with_agents(staged: DataFrame) -> DataFrame:
    """Per-sale rows as :func:`collapse_sales`, plus ``agent_rows``: the sale's
    distinct agents with their staged record counts, sorted by name.

    Two aggregation levels: first per (sale, agent), which spreads a hot sale
    key over as many tasks as it has agents and combines partial results on
    the map side, then per sale over those few rows. Reports on the
    sale-to-agent relation read ``agent_rows`` instead of staging the
    records a second time and joining.
    """
    per_agent = staged.groupBy("reference_id", "sales_agent_name").agg(
        *[F.max(c).alias(c) for c in SALE_MAX_COLUMNS + SALE_MONEY_MAX_COLUMNS],
        *[F.bool_or(c).alias(c) for c in SALE_ANY_COLUMNS],
        F.count(F.lit(1)).alias("__rows"),
    )
    agents = F.array_sort(
        F.collect_list(F.struct(F.col("sales_agent_name"), F.col("__rows").alias("rows")))
    )
    per_sale = per_agent.groupBy("reference_id").agg(
        *[F.max(c).alias(c) for c in SALE_MAX_COLUMNS + SALE_MONEY_MAX_COLUMNS],
        *[F.bool_or(c).alias(c) for c in SALE_ANY_COLUMNS],
        agents.alias("agent_rows"),
    )
    listed = F.array_join(F.transform("agent_rows", lambda a: a["sales_agent_name"]), AGENT_LIST_SEPARATOR)
    return per_sale.select(*SALE_COLUMNS[:-1], listed.alias("sales_agent_list"), "agent_rows")


def sales_fact_with_agents(staged: DataFrame, tz_mode: str = TZ_CORRECT) -> DataFrame:
    """The fact plus ``agent_rows`` (see :func:`collapse_sales_with_agents`)."""
    return sales_fact(collapse_sales_with_agents(staged), tz_mode, keep=("agent_rows",))
