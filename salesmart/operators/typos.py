"""Names that are probably misspellings of others: one or two letters apart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def without_one(name: Column) -> Column:
    """All texts that deleting one character leaves."""
    at = F.when(F.length(name) > 0, F.sequence(F.lit(1), F.length(name))).otherwise(F.array().cast("array<int>"))
    return F.transform(at, lambda k: F.concat(F.substring(name, F.lit(1), k - 1), F.substring(name, k + 1, F.length(name))))


def close_names(names: DataFrame) -> DataFrame:
    """Pairs of ``names`` (``name, rows``, each name once) at an edit distance of 1 or 2.

    Two names at most two edits apart become equal once up to two characters
    are deleted from each. So every name is filed under what such deletions
    leave, and only names that meet there are compared: no name meets all others.
    ``rare_name`` has fewer rows; on a tie it is the smaller one in code-point order.
    """
    none = names.select("name", "rows", F.col("name").alias("left"))
    one = none.select("name", "rows", F.explode(without_one(F.col("left"))).alias("left")).distinct()
    two = one.select("name", "rows", F.explode(without_one(F.col("left"))).alias("left"))
    filed = none.unionByName(one).unionByName(two).distinct()
    other = filed.select("left", F.col("name").alias("common_name"), F.col("rows").alias("common_rows"))
    rarer = F.struct("rows", "name") < F.struct("common_rows", "common_name")
    pairs = filed.join(other, "left").filter(rarer).drop("left").distinct()
    distance = F.levenshtein("name", "common_name")
    found = pairs.select(F.col("name").alias("rare_name"), "common_name", distance.alias("distance"), F.col("rows").alias("rare_rows"), "common_rows")
    return found.filter(F.col("distance") <= 2)
