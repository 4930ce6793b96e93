"""Secret scans over a trigram inverted index.

Every rule's pattern is turned into a Boolean query over trigrams that any
match must contain. Documents post the queried trigrams they hold; putting a
document's postings together answers the queries, and only candidate texts
are matched against the pattern itself. Rules without a mandatory trigram
scan every text.

Null text counts as empty. A null or repeated ``doc_id`` is safe: rows that
share an id share candidates, and each row is verified on its own text.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product
from re import _constants as ops
from re import _parser as parser

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm import spans, texts
from salesmart.session import materialise

MASK = "[SECRET]"


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` count if its group ``group`` has ``least`` characters or more."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


ASSIGNED = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
BASE_RULES = [
    Rule("assign", ASSIGNED, group=2, least=8),
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"[0-9a-f]{32,}"),
]

# A private key runs to its END line, if no other BEGIN or END line comes first.
KEY_LINE = r"[A-Z ]{0,30}PRIVATE KEY(?: BLOCK)?-----"
TO_END = rf"[^-]*+(?:-(?!----(?:BEGIN|END) )[^-]*+)*+-----END {KEY_LINE}"
# Without one it takes the key's own header lines and the base64 runs that follow. Line breaks may be escaped
# or quoted, as in source code. The last run can be short; it is at most one line break away.
GLUE = r"""(?:\\+[nrt]|[\s"'>#*|,\\])*+"""
HEADERS = rf"(?:{GLUE}[A-Z][A-Za-z-]{{3,20}}: [^\r\n\\]*+)*+"
LAST_RUN = r"""[\x20\t\r"']*+(?:(?:\\+r)?\\+n|\n)?[\x20\t>#"']*+[A-Za-z0-9+/]++={0,2}"""
BASE64_RUNS = rf"{HEADERS}(?:{GLUE}[A-Za-z0-9+/]{{20,}}+={{0,2}})++(?:{LAST_RUN})?"

RULES = [
    *BASE_RULES,
    Rule("private_key", rf"-----BEGIN {KEY_LINE}(?:{TO_END}|{BASE64_RUNS})?"),
    Rule("code_host", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
]

# Above this many spellings, a part of a pattern counts as unknown text, which only makes its query weaker.
MAX_SPELLINGS = 64


def _spellings(node) -> set[str] | None:
    """Every text that a node of a parsed pattern can match, in lower case; None if there are too many."""
    op, arg = node
    if op is ops.LITERAL:
        return {chr(arg).lower()}
    if op is ops.IN and all(kind is ops.LITERAL for kind, _ in arg):
        return {chr(c).lower() for _, c in arg}
    if op is ops.SUBPATTERN:
        return _join([_spellings(n) for n in arg[3]])
    if op is ops.BRANCH:
        options = [_join([_spellings(n) for n in branch]) for branch in arg[1]]
        return None if None in options else set().union(*options)
    if op in (ops.MAX_REPEAT, ops.MIN_REPEAT) and arg[1] <= 4:
        once = _join([_spellings(n) for n in arg[2]])
        counts = [_join([once] * n) for n in range(arg[0], arg[1] + 1)]
        return None if None in counts else set().union(*counts)
    return None


def _join(parts: list[set[str] | None]) -> set[str] | None:
    out = {""}
    for part in parts:
        if part is None or len(out) * len(part) > MAX_SPELLINGS:
            return None
        out = {a + b for a, b in product(out, part)}
    return out


def trigram_query(pattern: str) -> list[list[set[str]]]:
    """Trigrams, in lower case, that every match contains: all clauses hold, by any one of their sets.

    An empty list means that the pattern has no mandatory trigram.
    """
    clauses, run = [], {""}
    for node in [*parser.parse(pattern), None]:
        part = node and _spellings(node)
        longer = part and _join([run, part])
        if longer:
            run = longer
            continue
        if all(len(text) >= 3 for text in run):
            options = [{text[i : i + 3] for i in range(len(text) - 2)} for text in sorted(run)]
            # An option that asks for more than another one adds nothing.
            clauses.append([a for k, a in enumerate(options) if not any(b < a or (b == a and j < k) for j, b in enumerate(options))])
        run = part or {""}
    return clauses


def _holds(query: list[list[set[str]]], trigrams: Column) -> Column:
    answer = F.lit(True)
    for clause in query:
        either = F.lit(False)
        for needed in clause:
            either = either | (F.size(F.array_intersect(trigrams, F.lit(sorted(needed)))) == len(needed))
        answer = answer & either
    return answer


def postings(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """The inverted index of ``docs``: a row ``(trigram, doc_id)`` for each of ``trigrams`` in a text."""
    low = docs.select("doc_id", F.lower("text").alias("low"))
    held = F.filter(F.lit(trigrams), lambda t: F.contains(F.col("low"), t))
    return low.select(F.explode(held).alias("trigram"), "doc_id")


def candidates(index: DataFrame, queries: dict[str, list[list[set[str]]]]) -> DataFrame:
    """``doc_id`` and the kinds of rule whose queries its postings answer."""
    held = index.groupBy("doc_id").agg(F.collect_set("trigram").alias("held"))
    kinds = F.array_compact(F.array(*(F.when(_holds(q, F.col("held")), F.lit(kind)) for kind, q in queries.items())))
    return held.select("doc_id", kinds.alias("_kinds")).filter(F.size("_kinds") > 0)


def _long_enough(rule: Rule):
    return lambda span: F.length(F.regexp_extract(span["value"], rule.pattern, rule.group)) >= rule.least


def find_secrets(docs: DataFrame, rules: list[Rule] = RULES) -> DataFrame:
    """``docs`` with ``_secrets``: spans ``(start, rank, end, kind, value)`` sorted by start, then rule."""
    queries = {rule.kind: trigram_query(rule.pattern) for rule in rules}
    indexed = {kind: query for kind, query in queries.items() if query}
    trigrams = sorted({t for query in indexed.values() for clause in query for needed in clause for t in needed})
    # Written first, so that Spark knows the size of the list when it plans the join with the texts.
    listed = materialise(candidates(postings(docs, trigrams), indexed), "secret-candidates")
    listed = listed.withColumnRenamed("doc_id", "_candidate")
    joined = docs.join(listed, F.col("doc_id").eqNullSafe(F.col("_candidate")), "left")
    text = texts.whole_text()
    found = []
    for rank, rule in enumerate(rules):
        hits = spans.find_all(text, rule.pattern)
        if rule.least:
            hits = F.filter(hits, _long_enough(rule))
        if rule.kind in indexed:
            hits = F.when(F.array_contains("_kinds", rule.kind), hits).otherwise(F.expr(spans.NO_SPANS))
        found.append(spans.of_kind(hits, rule.kind, rank))
    return joined.withColumn("_secrets", F.array_sort(F.concat(*found))).drop("_candidate", "_kinds")


def mask_secrets(docs: DataFrame, rules: list[Rule] = RULES) -> DataFrame:
    """``docs`` with every secret replaced by ``[SECRET]`` and ``n_chars`` brought up to date."""
    found = find_secrets(docs, rules)
    hit = F.size("_secrets") > 0
    masked = found.withColumn("text", F.when(hit, spans.redact(F.col("text"), F.col("_secrets"), MASK)).otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        masked = masked.withColumn("n_chars", F.when(hit, F.length("text").cast("long")).otherwise(F.col("n_chars")))
    return masked.select(*docs.columns)


def document_secrets(spark: SparkSession, table_dir: str) -> DataFrame:
    """Secrets of every document in ``documents``: counts, a digest of the base kinds and all spans."""
    found = find_secrets(texts.read_documents(spark, table_dir).select("doc_id", "text"))
    every = F.col("_secrets")
    base = F.filter(every, lambda s: s["kind"].isin([rule.kind for rule in BASE_RULES]))
    return found.select(
        "doc_id",
        *(spans.count_kind(every, rule.kind).alias(f"n_{rule.kind}") for rule in BASE_RULES),
        F.sha2(spans.listing(base), 256).alias("base_sha256"),
        spans.listing(every).alias("spans"),
    )
