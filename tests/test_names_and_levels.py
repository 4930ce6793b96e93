"""Close names against all pairs, and cuts of a series against all cuts, on data made up for the test."""

from __future__ import annotations

import datetime
import random
from functools import lru_cache

import numpy as np
import pytest

from salesmart.operators import change_points, typos


def edits(a: str, b: str) -> int:
    @lru_cache(None)
    def left(i, j):
        if i == len(a) or j == len(b):
            return len(a) - i + len(b) - j
        return min(left(i + 1, j) + 1, left(i, j + 1) + 1, left(i + 1, j + 1) + (a[i] != b[j]))

    return left(0, 0)


def test_close_names_match_all_pairs(spark):
    draw = random.Random(2)
    names = {"".join(draw.choices("abé ", k=draw.randrange(1, 7))) for _ in range(120)} | {"\U0001f600nn", "nn", "a"}
    rows = {n: draw.randrange(1, 5) for n in names}
    want = {}
    for a in names:
        for b in names:
            if (rows[a], a) < (rows[b], b) and edits(a, b) <= 2:
                want[a, b] = (edits(a, b), rows[a], rows[b])
    got = typos.close_names(spark.createDataFrame(list(rows.items()), "name string, rows long")).collect()
    assert {(r.rare_name, r.common_name): (r.distance, r.rare_rows, r.common_rows) for r in got} == want and len(got) == len(want)


def best_cut(values, least):
    """All cuts, tried one after the other: the least cost, then the fewest periods."""
    penalty = np.mean(np.diff(values) ** 2) * np.log(len(values))

    @lru_cache(None)
    def rest(start):
        found = []
        for end in range(start + least, len(values) + 1):
            if end == len(values) or len(values) - end >= least:
                own = ((values[start:end] - values[start:end].mean()) ** 2).sum() + penalty
                cost, count, starts = rest(end) if end < len(values) else (0, 0, ())
                found.append((round(own + cost, 6), count + 1, (start, *starts)))
        return min(found)

    return rest(0)


@pytest.mark.parametrize("seed", range(12))
def test_cuts_match_all_cuts(seed):
    draw = np.random.default_rng(seed)
    levels = np.repeat(draw.choice([0, 3, 10], 6), draw.integers(3, 20, 6))
    values = levels + draw.standard_normal(len(levels)) * draw.choice([0, 0.5, 2])
    cost, count, _ = best_cut(values, 4)
    starts = change_points.cut(values, 4)
    periods = np.split(values, starts[1:])
    penalty = np.mean(np.diff(values) ** 2) * np.log(len(values))
    assert min(map(len, periods)) >= 4 and len(periods) == count
    assert abs(sum(((p - p.mean()) ** 2).sum() + penalty for p in periods) - cost) < 1e-4


def test_planted_shifts(spark):
    first = datetime.datetime(2023, 1, 1, 12)
    revenue = [100 + k % 3 for k in range(60)] + [200 + k % 3 for k in range(50)]
    rows = [(first + datetime.timedelta(k), None, v) for k, v in enumerate(revenue)] + [(None, None, 5), (first, None, -10_000_000_000)]
    fact = lambda found: spark.createDataFrame(found, "order_ts_kyiv timestamp_ntz, subscription_start_ts_kyiv timestamp_ntz, revenue_total long")
    got = change_points.revenue_change_points(fact(rows)).collect()
    assert [(r.start_day, r.end_day) for r in got] == [(datetime.date(2023, 1, 1), datetime.date(2023, 3, 1)), (datetime.date(2023, 3, 2), datetime.date(2023, 4, 20))]
    assert got[0].change is None and 99 < got[1].change < 101
    assert change_points.revenue_change_points(fact(rows[:40])).count() == 1
    assert change_points.revenue_change_points(fact([])).count() == 0
    assert change_points.cut(np.ones(3000)) == [0]
