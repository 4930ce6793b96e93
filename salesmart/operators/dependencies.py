"""Which descriptive columns determine others, and how many records break each such rule."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators.sales import with_ctes
from salesmart.operators.staging import STAGED_SALES_SQL
from salesmart.session import materialise

COLUMNS = (
    "country",
    "product_code",
    "product_name",
    "sales_agent_name",
    "source",
    "campaign_name",
    "subscription_duration_months",
)
MOST_DETERMINANTS = 3
MOST_BREAKING_PCT = 1
BLANK = "N/A"

RULE_SCHEMA = "determinants string, dependent string, checked_rows bigint, breaking_rows bigint"


def column_dependencies(
    records: DataFrame,
    columns: tuple[str, ...] = COLUMNS,
    most_determinants: int = MOST_DETERMINANTS,
    most_breaking_pct: int = MOST_BREAKING_PCT,
) -> DataFrame:
    """One row per smallest set of ``columns`` that determines another column, but for at most
    ``most_breaking_pct`` percent of the records checked.

    Records that are NULL or 'N/A' in a column of a rule aren't checked by it. ``breaking_rows`` is the least
    number of records to remove so that the rule has no exception: in each group with equal determinants,
    all but those with the commonest value. Without records there is no rule.

    Sets are tried from small to large, and those that hold a smaller set found before are left out. Each
    size takes one pass over the distinct combinations of values: a combination is counted once for each set
    of columns, and serves as many rules as the set has columns. Only the rules found reach the driver.
    Values are compared by their 128-bit digests, so long texts aren't shuffled.
    """
    spark = records.sparkSession
    digest = lambda c: F.unhex(F.md5(F.nullif(F.col(c).cast("string"), F.lit(BLANK)).cast("binary")))
    values = materialise(records.select(*[digest(c).alias(c) for c in columns]).groupBy(*columns).agg(F.count(F.lit(1)).alias("rows")), "column_values")

    found: list[tuple[str, str, int, int]] = []
    known: list[tuple[set[str], str]] = []
    for size in range(1, most_determinants + 1):
        open_rules = [
            (group, dependent)
            for group in combinations(columns, size + 1)
            for dependent in group
            if not any(dependent == other and smaller < set(group) for smaller, other in known)
        ]
        for row in _exceptions(values, open_rules).filter(F.col("breaking_rows") * 100 <= F.col("checked_rows") * most_breaking_pct).collect():
            group, dependent = open_rules[row.rule]
            determinants = [c for c in group if c != dependent]
            found.append((",".join(determinants), dependent, row.checked_rows, row.breaking_rows))
            known.append((set(determinants), dependent))
    return spark.createDataFrame(found, RULE_SCHEMA)


def _exceptions(values: DataFrame, rules: list[tuple[tuple[str, ...], str]]) -> DataFrame:
    """``rule`` (its place in ``rules``), ``checked_rows`` and ``breaking_rows`` of rules given as a group of
    columns and the one of them that the others determine."""
    groups = list(dict.fromkeys(group for group, _ in rules))
    if not groups:
        return values.sparkSession.createDataFrame([], "rule int, checked_rows bigint, breaking_rows bigint")
    no_value = F.lit(None).cast("array<binary>")
    cells = [
        F.struct(F.lit(at).alias("group"), F.when(F.concat(*group).isNotNull(), F.array(*group)).otherwise(no_value).alias("cells"))
        for at, group in enumerate(groups)
    ]
    counted = values.select("rows", F.inline(F.array(*cells))).filter("cells IS NOT NULL").groupBy("group", "cells").agg(F.sum("rows").alias("rows"))

    place = {group: at for at, group in enumerate(groups)}
    served: dict[int, list[tuple[int, int]]] = {}
    for rule, (group, dependent) in enumerate(rules):
        served.setdefault(place[group], []).append((rule, group.index(dependent)))
    uses = F.create_map(
        *[
            part
            for at, pairs in served.items()
            for part in (F.lit(at), F.array(*[F.struct(F.lit(rule).alias("rule"), F.lit(out).alias("out")) for rule, out in pairs]))
        ]
    )
    by_rule = counted.select("rows", "cells", F.inline(uses[F.col("group")]))
    same = F.filter("cells", lambda _, at: at != F.col("out"))
    by_determinants = by_rule.groupBy("rule", same.alias("same")).agg(F.sum("rows").alias("all"), F.max("rows").alias("commonest"))
    return by_determinants.groupBy("rule").agg(
        F.sum("all").alias("checked_rows"), F.sum(F.col("all") - F.col("commonest")).alias("breaking_rows")
    )


_CELLS = ", ".join(f"nullif(CAST({c} AS VARCHAR), '{BLANK}')" for c in COLUMNS)
_NAMES = ", ".join(f"'{c}'" for c in COLUMNS)

# Every rule checked against every record, then those with a smaller rule inside left out.
COLUMN_DEPENDENCIES_SQL = with_ctes(
    f"SELECT array_to_string(list_transform(s, lambda i: [{_NAMES}][i]), ',') AS determinants, [{_NAMES}][d] AS dependent, checked_rows, breaking_rows "
    "FROM holding h WHERE NOT EXISTS (SELECT 1 FROM holding o WHERE o.d = h.d AND len(o.s) < len(h.s) AND list_has_all(h.s, o.s))",
    staged=STAGED_SALES_SQL,
    cells=f"SELECT [{_CELLS}] AS v, count(*) AS n FROM staged GROUP BY 1",
    sets="SELECT DISTINCT list_sort(list_distinct([a, b, c])) AS s FROM range(1, 8) x(a), range(1, 8) y(b), range(1, 8) z(c)",
    rules="SELECT s, d FROM sets, range(1, 8) t(d) WHERE NOT list_contains(s, d)",
    counted="SELECT s, d, list_transform(s, lambda i: v[i]) AS k, v[d] AS w, sum(n) AS n FROM rules, cells "
    "WHERE v[d] IS NOT NULL AND len(list_filter(s, lambda i: v[i] IS NULL)) = 0 GROUP BY ALL",
    grouped="SELECT s, d, k, sum(n) AS n, max(n) AS top FROM counted GROUP BY ALL",
    holding="SELECT s, d, CAST(sum(n) AS BIGINT) AS checked_rows, CAST(sum(n - top) AS BIGINT) AS breaking_rows "
    "FROM grouped GROUP BY ALL HAVING sum(n - top) * 100 <= sum(n)",
)
