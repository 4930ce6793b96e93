"""How sales looked in the past: each sale's states over time, and monthly revenue and agent figures as known at each month end.

A record counts from the time its export file was written. Values of a sale
only ever grow in the per-sale merge (maxima, any-true flags, a set of agents),
so its state at a time is the largest value so far, column by column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions import dates
from salesmart.operators import sales
from salesmart.schema import FACT_COLUMNS, SALE_ANY_COLUMNS, SALE_MAX_COLUMNS, SALE_MONEY_MAX_COLUMNS, SUM_TYPE
from salesmart.session import materialise

EARLIER = (Window.unboundedPreceding, -1)


def with_earlier_max(rows: DataFrame, keys: list[str], order: list[str], columns: list[str]) -> DataFrame:
    """Add ``before_<column>``: its largest value in earlier rows of the same ``keys``.

    ``order`` starts with a timestamp that is never NULL. Rows are scanned day
    by day, then the days of a key, so a key with very many rows is spread over
    as many tasks as it has days.
    """
    day = [*keys, "_day"]
    rows = rows.withColumn("_day", F.col(order[0]).cast("date"))
    within = Window.partitionBy(*day).orderBy(*order).rowsBetween(*EARLIER)
    over_days = Window.partitionBy(*keys).orderBy("_day").rowsBetween(*EARLIER)
    days = rows.groupBy(*day).agg(*[F.max(c).alias(c) for c in columns])
    carried = days.select(*day, *[F.max(c).over(over_days).alias(f"_carried_{c}") for c in columns])
    found = rows.withColumns({f"before_{c}": F.max(c).over(within) for c in columns}).join(carried, day)
    both = {f"before_{c}": F.greatest(f"before_{c}", f"_carried_{c}") for c in columns}
    return found.withColumns(both).drop("_day", *[f"_carried_{c}" for c in columns])


def arrived(staged: DataFrame, files: DataFrame, at: Column, name: str) -> DataFrame:
    """Staged records with their arrival ``at`` (from ``exported_at``) as ``name``; records of unknown files go."""
    return staged.join(files.select("file_id", at.alias(name)), "file_id")


STATE_VALUES = [c for c in SALE_MAX_COLUMNS + SALE_ANY_COLUMNS + SALE_MONEY_MAX_COLUMNS if c in FACT_COLUMNS]
STATE_KEY = ["reference_id", "valid_from"]


def sale_history(staged: DataFrame, files: DataFrame, many_records: int = sales.MANY_RECORDS) -> DataFrame:
    """The fact columns of every state a sale has had, with ``valid_from`` and ``valid_to``.

    Only arrivals that change the fact start a state; the current one has a NULL ``valid_to``.
    The records of a sale are shuffled once, but for the few sales with over ``many_records``.
    """
    records = arrived(staged, files, F.col("exported_at").cast("timestamp_ntz"), "valid_from")
    small, large = sales.by_size(records.select(*STATE_KEY, "sales_agent_name", *STATE_VALUES), many_records)
    # Written first, so that filters on the result are not carried through the whole plan.
    states = materialise(_states(small).unionByName(_states_of_large(large)), "sale_states")
    return sales.sales_fact(states, keep=("valid_from", "valid_to")).select(*STATE_KEY, "valid_to", *FACT_COLUMNS[1:])


def _changes(steps: DataFrame, new_agent: Column) -> DataFrame:
    """``steps`` with each value as then known, if an arrival changed one or brought a new agent."""
    changed = new_agent
    for c in STATE_VALUES:
        changed |= ~F.col(c).eqNullSafe(F.col(f"before_{c}"))
    return steps.withColumns({c: F.greatest(c, f"before_{c}") for c in STATE_VALUES}).filter(changed)


def _states(records: DataFrame) -> DataFrame:
    """The states of sales whose records fit one task."""
    order = Window.partitionBy("reference_id").orderBy("valid_from")
    arrivals = records.groupBy(*STATE_KEY).agg(*[F.max(c).alias(c) for c in STATE_VALUES], F.collect_set("sales_agent_name").alias("_agents"))
    earlier = {f"before_{c}": F.max(c).over(order.rowsBetween(*EARLIER)) for c in STATE_VALUES}
    steps = arrivals.withColumns({**earlier, "_known": F.array_distinct(F.flatten(F.collect_list("_agents").over(order)))})
    new_agent = F.size("_known") > F.coalesce(F.lag(F.size("_known")).over(order), F.lit(0))
    return _changes(steps.withColumn("_new_agent", new_agent), F.col("_new_agent")).select(
        *STATE_KEY,
        *STATE_VALUES,
        F.array_join(F.array_sort("_known"), sales.AGENT_LIST_SEPARATOR).alias("sales_agent_list"),
        F.lead("valid_from").over(order).alias("valid_to"),
    )


def _states_of_large(records: DataFrame) -> DataFrame:
    """The states of sales with very many records. The final window holds a sale's changes, not its records."""
    key, values = STATE_KEY, STATE_VALUES
    by_agent = materialise(records.groupBy(*key, "sales_agent_name").agg(*[F.max(c).alias(c) for c in values]), "sale_arrivals")
    first_seen = by_agent.groupBy("reference_id", "sales_agent_name").agg(F.min("valid_from").alias("valid_from"))
    new_agents = first_seen.groupBy(*key).agg(F.collect_list("sales_agent_name").alias("_new"))
    steps = with_earlier_max(by_agent.groupBy(*key).agg(*[F.max(c).alias(c) for c in values]), ["reference_id"], ["valid_from"], values)
    states = _changes(steps.join(new_agents, key, "left"), F.col("_new").isNotNull())
    order = Window.partitionBy("reference_id").orderBy("valid_from")
    agents = F.array_sort(F.flatten(F.collect_list("_new").over(order)))
    return states.select(*key, *values, F.array_join(agents, sales.AGENT_LIST_SEPARATOR).alias("sales_agent_list"), F.lead("valid_from").over(order).alias("valid_to"))


def revenue_restatement(staged: DataFrame, files: DataFrame) -> DataFrame:
    """Per sales month and later month end: sales, net revenue as then known, and its change since first reported.

    Each sale gives one change per month in which records of it arrived: its
    old revenue leaves its old month and the new one enters. Running sums of
    these changes replace a rebuild of the fact for every month end.
    """
    month = lambda c: F.trunc(F.col(c).cast("date"), "month")
    inputs = ["order_ts_kyiv", "subscription_start_ts_kyiv", "total_amount", "total_rebill_amount", "returned_amount"]
    records = arrived(staged, files, month("exported_at"), "as_of")
    steps = records.groupBy("reference_id", "as_of").agg(*[F.max(c).alias(c) for c in inputs])
    order = Window.partitionBy("reference_id").orderBy("as_of")  # at most one row per calendar month

    def known(sign: int) -> Column:
        order_ts, start_ts, *money = (F.col(f"{c}_{sign}") for c in inputs)
        revenue = (sales.net_revenue(*money) * sign).cast(SUM_TYPE)
        return F.struct(dates.month_start(order_ts, start_ts).alias("month_kyiv"), F.lit(sign).alias("sales"), revenue.alias("revenue"))

    now, before = order.rowsBetween(Window.unboundedPreceding, 0), order.rowsBetween(*EARLIER)
    running = steps.select("as_of", *[F.max(c).over(w).alias(f"{c}_{sign}") for w, sign in ((now, 1), (before, -1)) for c in inputs])
    changes = running.select("as_of", F.inline(F.array(known(1), known(-1)))).filter("month_kyiv IS NOT NULL")
    changes = materialise(changes.groupBy("month_kyiv", "as_of").agg(F.sum("sales").alias("sales"), F.sum("revenue").alias("revenue")), "restatements")

    last = files.agg(F.max(month("exported_at")).alias("last")).scalar()
    months = changes.groupBy("month_kyiv").agg(F.min("as_of").alias("first")).withColumn("last", last)
    grid = months.select("month_kyiv", F.explode(F.expr("sequence(first, last, INTERVAL 1 MONTH)")).alias("as_of"))
    over_time = Window.partitionBy("month_kyiv").orderBy("as_of")
    known_then = grid.join(changes, ["month_kyiv", "as_of"], "left").select(
        "month_kyiv",
        F.col("as_of").cast("timestamp_ntz").alias("as_of_month"),
        F.sum("sales").over(over_time).alias("sales"),
        F.sum("revenue").over(over_time).cast(SUM_TYPE).alias("revenue_total"),
    ).filter("sales > 0")
    first_known = F.first("revenue_total").over(Window.partitionBy("month_kyiv").orderBy("as_of_month"))
    return known_then.withColumn("restated_by", (F.col("revenue_total") - first_known).cast(SUM_TYPE))


def agent_kpis_as_of(staged: DataFrame, files: DataFrame) -> DataFrame:
    """The agents' figures as known at the end of each month, from an agent's first records on.

    ``as_of_month`` is the first day of the month. Figures are those of
    :func:`salesmart.operators.reports.agent_kpis` on the records that had arrived
    by then; ranks are among the agents known at that time.

    A sale counts for an agent from the month in which a record first named them.
    It adds its revenue and discount as then known, and in later months only what
    changed. Running sums of these changes replace a rebuild for every month end.
    """
    key = ["reference_id", "as_of"]
    inputs = ["total_amount", "total_rebill_amount", "returned_amount", "discount_amount"]
    records = arrived(staged, files, F.trunc(F.col("exported_at").cast("date"), "month"), "as_of")
    by_agent = materialise(records.groupBy(*key, "sales_agent_name").agg(*[F.max(c).alias(c) for c in inputs]), "agent_arrivals")
    order = Window.partitionBy("reference_id").orderBy("as_of")  # at most one row per calendar month
    running = [F.max(c).over(order).alias(c) for c in inputs]
    known = by_agent.groupBy(*key).agg(*[F.max(c).alias(c) for c in inputs]).select(*key, *running)
    figures = known.select(*key, sales.net_revenue(*[F.col(c) for c in inputs[:3]]).alias("revenue"), F.col("discount_amount").alias("discount"))
    earlier = {f"old_{c}": F.lag(c).over(order) for c in ("revenue", "discount")}
    steps = figures.withColumns(earlier)

    joined = by_agent.groupBy("reference_id", "sales_agent_name").agg(F.min("as_of").alias("since"))
    parts = steps.join(joined, "reference_id").filter("as_of >= since")
    new = F.col("as_of") == F.col("since")
    old = lambda c: F.when(new, F.lit(0)).otherwise(F.coalesce(f"old_{c}", F.lit(0)))
    discounted = F.col("discount").isNotNull().cast("long") - F.when(new, 0).otherwise(F.col("old_discount").isNotNull().cast("long"))
    changes = materialise(
        parts.groupBy("sales_agent_name", "as_of").agg(
            F.sum(new.cast("long")).alias("sales"),
            F.sum(F.col("revenue") - old("revenue")).cast(SUM_TYPE).alias("revenue"),
            F.sum(F.coalesce("discount", F.lit(0)) - old("discount")).cast(SUM_TYPE).alias("discount"),
            F.sum(discounted).alias("discounted"),
        ),
        "agent_changes",
    )

    last = changes.agg(F.max("as_of")).scalar()
    agents = changes.groupBy("sales_agent_name").agg(F.min("as_of").alias("first")).withColumn("last", last)
    grid = agents.select("sales_agent_name", F.explode(F.expr("sequence(first, last, INTERVAL 1 MONTH)")).alias("as_of"))
    over_time = Window.partitionBy("sales_agent_name").orderBy("as_of")
    total = lambda c: F.sum(c).over(over_time)
    then = grid.join(changes, ["sales_agent_name", "as_of"], "left").select(
        F.col("as_of").cast("timestamp_ntz").alias("as_of_month"),
        "sales_agent_name",
        total("sales").alias("sales_count"),
        total("revenue").cast(SUM_TYPE).alias("total_revenue"),
        F.try_divide(total("discount").cast("double"), total("discounted")).alias("avg_discount_per_sale"),
    )
    rank = F.rank().over(Window.partitionBy("as_of_month").orderBy(F.desc("total_revenue"))).cast("long")
    mean = F.col("total_revenue").cast("double") / F.col("sales_count")
    return then.select(
        "as_of_month", "sales_agent_name", "sales_count", "total_revenue", mean.alias("avg_revenue_per_sale"), "avg_discount_per_sale", rank.alias("revenue_rank")
    )
