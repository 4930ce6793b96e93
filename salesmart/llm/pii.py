"""Personal data: wide candidate patterns, selected by boosted trees.

E-mail addresses, IP addresses, payment cards and international phone numbers
have exact formats and are always reported. Further generators propose
spans loosely (numbers in groups, spelled-out addresses); gradient-boosted
trees score each by its format and the words before it, and a threshold
calibrated on held-out examples selects those to report. A proposal that
overlaps an exact match is part of it and isn't reported again.

Null text counts as empty. Repeated rows and null ids are scanned alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm import spans, texts, trees
from salesmart.session import materialise

# A match begins where a run of its first characters begins, or where the match before it ended;
# without this, a long run that leads to no match would be read again from each of its characters.
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"

BASE_KINDS = ["email", "ip", "card", "phone"]
# Loose generators for what the exact formats miss.
GENERATORS = {
    "number": r"(?<![0-9A-Za-z+.,/-])[(]?[0-9](?:[().\x20-]{0,2}[0-9]){6,14}(?![0-9A-Za-z])",
    "spoken_email": r"(?i)(?<![A-Z0-9._%+-])[A-Z0-9._%+-]{1,64}\x20?[\[(]\x20?at\x20?[\])]\x20?[A-Z0-9-]{1,64}(?:\x20?[\[(]\x20?dot\x20?[\])]\x20?[A-Z0-9-]{1,64}){1,5}",
}
CONTEXT = 24
FEATURES = ["digits", "length", "groups", "brackets", "dots", "letters", "longest_group", "private_words", "public_words", "year_first"]
PRIVATE_WORDS = r"(?i)phone|mobile|call|tel|fax|contact|ssn|social|mail|write"
PUBLIC_WORDS = r"(?i)order|invoice|isbn|page|version|date|ref|total|price|no\."
EXAMPLES = 4_000
PRECISION = 0.98


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def exact_spans(text: Column) -> list[Column]:
    """Spans of each exact kind; a match that fails its kind's test is dropped, not retried."""
    enough = lambda s, low, high: F.length(_digits(s["value"])).between(low, high)
    found = [
        spans.find_all(text, EMAIL),
        F.filter(spans.find_all(text, IP), lambda s: s["value"].rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$")),
        F.filter(spans.find_all(text, CARD), lambda s: enough(s, 14, 19) & F.call_function("luhn_check", _digits(s["value"]))),
        F.filter(spans.find_all(text, PHONE), lambda s: enough(s, 10, 15)),
    ]
    return [spans.of_kind(hits, kind, rank) for rank, (kind, hits) in enumerate(zip(BASE_KINDS, found, strict=True))]


def features(value: Column, before: Column) -> dict[str, Column]:
    groups = F.array_remove(F.split(value, "[^0-9]+"), "")
    figures = [
        F.length(_digits(value)), F.length(value), F.size(groups), F.regexp_count(value, F.lit(r"[()\[\]]")),
        F.regexp_count(value, F.lit(r"\.")), F.regexp_count(value, F.lit("[A-Za-z]")),
        F.coalesce(F.array_max(F.transform(groups, F.length)), F.lit(0)),
        before.rlike(PRIVATE_WORDS), before.rlike(PUBLIC_WORDS), value.rlike(r"^(?:19|20)[0-9]{2}[^0-9]"),
    ]
    return {name: figure.cast("double") for name, figure in zip(FEATURES, figures, strict=True)}


def made_up_examples(spark: SparkSession, rows: int = EXAMPLES) -> DataFrame:
    """Invented spans with the words before them: personal numbers (label 1) and other numbers (label 0).

    ``9`` in a format stands for any digit. About one example in four has no telling word before it.
    """
    private = ["(999) 999-9999", "999-999-9999", "999.999.9999", "999-99-9999", "999 999 9999", "jo9 (at) mail9 (dot) com", "a.b [at] host [dot] org"]
    public = ["2099-99-99", "1999-99-99 99", "99.99.2099", "99999999", "9999999999", "978-9-99-999999-9", "9 999 999.99", "99 99 99 99", "999999-999"]
    private_before, public_before = ["call ", "my phone: ", "contact me ", "tel. ", "SSN ", "and "], ["order ", "invoice no. ", "ISBN ", "page ", "total ", "and "]
    pick = lambda options, salt: F.element_at(F.lit(options), (F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(len(options))) + 1).cast("int"))
    digits = F.split(F.col("format"), "")
    filled = F.array_join(F.transform(digits, lambda c, i: F.when(c == "9", F.pmod(F.xxhash64("id", i), F.lit(10)).cast("string")).otherwise(c)), "")
    label = F.col("id") % 2
    drawn = spark.range(rows).withColumns(
        {
            "label": label,
            "format": F.when(label == 1, pick(private, 1)).otherwise(pick(public, 1)),
            "before": F.when(label == 1, pick(private_before, 2)).otherwise(pick(public_before, 2)),
        }
    )
    return drawn.select("id", "label", filled.alias("value"), "before")


def fit_selector(examples: DataFrame) -> tuple[trees.BoostedTrees, float]:
    """Trees, and the lowest threshold that keeps ``PRECISION`` on a held-out quarter of ``examples``.

    ``examples`` holds ``id``, ``value``, ``before`` and ``label``; it is a small table.
    """
    known = materialise(examples.select("id", "label", *(c.alias(n) for n, c in features(F.col("value"), F.col("before")).items())), "pii-examples")
    held_out = F.pmod(F.xxhash64("id"), F.lit(4)) == 0
    model = trees.fit(known.filter(~held_out), FEATURES)
    scored = known.filter(held_out).select("label", F.floor(model.probability(F.col) * 20).cast("int").alias("bin"))
    bins = {r["bin"]: (r["ones"], r["n"]) for r in scored.groupBy("bin").agg(F.sum("label").alias("ones"), F.count("*").alias("n")).collect()}
    threshold, ones, n = 1.0, 0, 0
    for b in sorted(bins, reverse=True):
        ones, n = ones + bins[b][0], n + bins[b][1]
        if ones < PRECISION * n:
            break
        threshold = b / 20
    return model, threshold


def find_personal_data(docs: DataFrame, selector: tuple[trees.BoostedTrees, float] | None = None) -> DataFrame:
    """``docs`` with ``_private``: spans ``(start, rank, end, kind, value)`` sorted by start, then kind."""
    model, threshold = selector or fit_selector(made_up_examples(docs.sparkSession))
    text = texts.whole_text()
    proposed = []
    for rank, (kind, pattern) in enumerate(GENERATORS.items(), len(BASE_KINDS)):
        described = F.transform(
            spans.find_all(text, pattern, CONTEXT),
            lambda s: F.struct(s.alias("span"), F.struct(*(c.alias(n) for n, c in features(s["value"], s["before"]).items())).alias("f")),
        )
        chosen = F.filter(described, lambda d: model.probability(lambda name: d["f"][name]) >= threshold)
        proposed.append(spans.of_kind(F.transform(chosen, lambda d: d["span"]), kind, rank))
    found = docs.withColumn("_private", F.array_sort(F.concat(*exact_spans(text), *proposed)))
    return found.withColumn("_private", spans.without_overlaps(F.col("_private"), len(BASE_KINDS)))


def document_personal_data(spark: SparkSession, table_dir: str) -> DataFrame:
    """Personal data in every document of ``documents``: counts, a digest of the exact kinds and all spans."""
    found = find_personal_data(texts.read_documents(spark, table_dir).select("doc_id", "text"))
    every = F.col("_private")
    base = F.filter(every, lambda s: s["kind"].isin(BASE_KINDS))
    return found.select(
        "doc_id",
        *(spans.count_kind(every, kind).alias(f"n_{kind}") for kind in BASE_KINDS),
        F.sha2(spans.listing(base), 256).alias("base_sha256"),
        spans.listing(every).alias("spans"),
    )
