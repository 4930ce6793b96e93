"""Days on which the level of daily net revenue shifted lastingly."""

from __future__ import annotations

import datetime

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators.quality import FACT_CHECKS

LEAST_DAYS = 28


def cut(values: np.ndarray, least: int = LEAST_DAYS) -> list[int]:
    """Where each period of ``values`` begins, in the cut of least cost.

    A period costs its squared differences from its mean and a penalty that grows with the noise from day
    to day. The best cut up to each day builds on those before it; a beginning that is worse than
    the best cut by now can't become the best one later, so it is dropped. On a tie the fewest periods win.
    """
    n = len(values)
    if n < 2 * least:
        return [0]
    penalty = 2 * (np.mean(np.diff(values) ** 2) / 2) * np.log(n)
    centred = values - values.mean()
    total, squares = (np.concatenate([[0.0], np.cumsum(v)]) for v in (centred, centred**2))
    spread = lambda a, b: squares[b] - squares[a] - (total[b] - total[a]) ** 2 / (b - a)
    slack = 1e-9 * (squares[-1] + 1)  # sums closer than that count as equal
    cost, periods, last = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.zeros(n + 1, int)
    cost[0] = 0
    begins, expires = np.zeros(0, int), np.zeros(0)
    for end in range(least, n + 1):
        if np.isfinite(cost[end - least]):
            begins, expires = np.append(begins, end - least), np.append(expires, np.inf)
        so_far = cost[begins] + spread(begins, end)
        near = np.flatnonzero(so_far <= so_far.min() + slack)
        best = near[np.argmin(periods[begins[near]])]
        cost[end], periods[end], last[end] = so_far[best] + penalty, periods[begins[best]] + 1, begins[best]
        # A whole period from now, beginning here is at least as good.
        worse = (so_far > cost[end] + slack) | (so_far >= cost[end] - slack) & (periods[begins] >= periods[end])
        expires[worse] = np.minimum(expires[worse], end + least - 1)
        begins, expires = begins[expires > end], expires[expires > end]
    starts, end = [], n
    while end:
        end = int(last[end])
        starts.append(end)
    return starts[::-1]


def revenue_change_points(fact: DataFrame) -> DataFrame:
    """``start_day, end_day, mean_daily_revenue, change``: periods of at least 28 days with one level of revenue each.

    Spark adds up the revenue of each day; the series has one number for each calendar day, however many
    sales there are. Undated sales and absurdly negative ones are left out; days without sales count as 0.
    """
    spark = fact.sparkSession
    lowest = next(r.min_value for r in FACT_CHECKS if r.column_name == "revenue_total")
    day = F.coalesce("order_ts_kyiv", "subscription_start_ts_kyiv").cast("date")
    dated = fact.select(day.alias("day"), "revenue_total").filter(F.col("day").isNotNull() & (F.col("revenue_total") >= lowest))
    sums = {r.day: float(r.x) for r in dated.groupBy("day").agg(F.sum("revenue_total").alias("x")).collect()}
    rows = []
    if sums:
        first = min(sums)
        days = [first + datetime.timedelta(k) for k in range((max(sums) - first).days + 1)]
        values = np.array([sums.get(d, 0.0) for d in days])
        starts = cut(values)
        for start, end in zip(starts, [*starts[1:], len(values)], strict=True):
            mean = float(values[start:end].mean())
            rows.append((days[start], days[end - 1], mean, mean - rows[-1][2] if rows else None))
    return spark.createDataFrame(rows, "start_day date, end_day date, mean_daily_revenue double, change double")
