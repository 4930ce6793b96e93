"""URL filters: allow and block rules first, boosted trees on lexical features for the rest.

A rule names a host and the start of a path. It fits that host and all its
subdomains; the longest fitting rule decides. URLs that no rule fits are
scored by gradient-boosted trees trained on labelled URLs.

A null URL, or one without ``://``, has an empty host and path, fits no rule
and is scored like any other. Repeated rows are judged alike.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm import trees
from salesmart.session import materialise

FEATURES = ["length", "depth", "digit_ratio", "entropy", "params", "suffix_blocked"]
# The suffix rates start from this many imagined URLs with the overall rate.
PRIOR_WEIGHT = 20


@dataclass(frozen=True)
class UrlRule:
    verdict: str
    host: str
    path: str

    @property
    def text(self) -> str:
        return self.host + self.path


RULES = [
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
]


def with_parts(pages: DataFrame) -> DataFrame:
    """Add ``_host`` (A-Z lower-cased) and ``_path``."""
    url, parts = F.coalesce("url", F.lit("")), r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host = F.translate(F.regexp_extract(url, parts, 1), string.ascii_uppercase, string.ascii_lowercase)
    return pages.withColumns({"_host": host, "_path": F.regexp_extract(url, parts, 2)})


def longest_rule(rules: list[UrlRule], value) -> Column:
    """``value(rule)`` of the longest rule that fits ``_host`` and ``_path``, or null."""
    host, path = F.col("_host"), F.col("_path")
    ranked = sorted(rules, key=lambda r: len(r.text), reverse=True)
    fits = [F.when(((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path), F.lit(value(r))) for r in ranked]
    return F.coalesce(*fits, F.lit(None).cast("string"))


def with_features(pages: DataFrame) -> DataFrame:
    """Add the lexical features as columns named ``_<feature>``, and the host's last label as ``_suffix``."""
    url = F.coalesce("url", F.lit(""))
    length = F.length(url)
    share = lambda c: (length - F.length(F.replace(url, c))) / length
    entropy = F.aggregate(F.array_distinct(F.split(url, "")), F.lit(0.0), lambda total, c: F.when(c == "", total).otherwise(total - share(c) * F.log2(share(c))))
    query = F.regexp_extract(url, r"\?([^#]*)", 1)
    return pages.withColumns(
        {
            "_length": length.cast("double"),
            "_depth": F.size(F.array_remove(F.split("_path", "/"), "")).cast("double"),
            "_digit_ratio": F.coalesce(F.try_divide(F.regexp_count(url, F.lit("[0-9]")), length), F.lit(0.0)),
            "_entropy": F.when(length > 0, entropy).otherwise(0.0),
            "_params": F.size(F.array_remove(F.split(query, "&"), "")).cast("double"),
            "_suffix": F.substring_index("_host", ".", -1),
        }
    )


def suffix_rates(labelled: DataFrame) -> DataFrame:
    """Per host suffix, the smoothed share of labelled URLs that are blocked."""
    overall = labelled.agg(F.coalesce(F.avg("label"), F.lit(0.5))).first()[0]
    rate = (F.sum("label") + PRIOR_WEIGHT * overall) / (F.count("label") + PRIOR_WEIGHT)
    rates = labelled.groupBy("_suffix").agg(rate.alias("_suffix_blocked"))
    return materialise(rates.withColumnRenamed("_suffix", "_rated"), "url-suffixes"), overall


def judge(pages: DataFrame, labelled: DataFrame, rules: list[UrlRule] = RULES, max_labelled: int = 100_000) -> DataFrame:
    """``pages`` with ``_host``, ``_path``, ``_rule``, ``_score`` and ``_verdict``.

    ``labelled`` holds ``url`` and ``label`` (1 to block, 0 to allow). The
    suffix rates count all of it; the trees are fitted on about
    ``max_labelled`` rows chosen by a hash of the URL.
    """
    known = with_features(with_parts(labelled.select("url", "label")))
    rates, overall = suffix_rates(known)
    rate = {"_suffix_blocked": F.coalesce("_suffix_blocked", F.lit(overall))}
    share = min(1.0, max_labelled / max(1, labelled.count()))
    chosen = known.filter(F.pmod(F.xxhash64("url"), F.lit(1_000_000)) < share * 1_000_000)
    chosen = chosen.join(rates, F.col("_suffix") == F.col("_rated"), "left").withColumns(rate)
    names = [f"_{f}" for f in FEATURES]
    model = trees.fit(materialise(chosen.select("label", *names), "url-training"), names)

    known_pages = with_features(with_parts(pages)).join(rates, F.col("_suffix") == F.col("_rated"), "left").withColumns(rate)
    scored = known_pages.withColumns({"_score": model.probability(F.col), "_rule": longest_rule(rules, lambda r: r.text)})
    learned = F.when(F.col("_score") >= 0.5, "block").otherwise("allow")
    verdict = F.coalesce(longest_rule(rules, lambda r: r.verdict), learned)
    return scored.withColumn("_verdict", verdict).select(*pages.columns, "_host", "_path", "_rule", "_score", "_verdict")


def rule_labels(pages: DataFrame, rules: list[UrlRule] = RULES) -> DataFrame:
    """The URLs that the rules decide, as labelled examples for the URLs that they don't."""
    label = (longest_rule(rules, lambda r: r.verdict) == "block").cast("int")
    return with_parts(pages.select("url")).select("url", label.alias("label")).filter("label IS NOT NULL")


def page_url_verdicts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Host, path, rule and verdict of every page in ``pages``."""
    pages = spark.read.parquet(f"{table_dir}/pages.parquet").select("page_id", "url")
    return judge(pages, rule_labels(pages)).select(
        "page_id", F.col("_host").alias("host"), F.col("_path").alias("path"), F.col("_rule").alias("rule"),
        F.col("_verdict").alias("verdict"), F.col("_score").alias("block_score"),
    )
