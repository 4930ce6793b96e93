"""Quality rules: a table of thresholds compiled into one projection.

Every document gets its length, symbol, stop-word and line figures from
built-in functions, and a verdict from ``RULES``. Nothing is shuffled.

Null text counts as empty: every figure is 0 and the document fails.
Repeated rows, null ids and extra columns pass through unchanged.

The stop-word rule judges texts in the languages whose stop words are listed.
Letters of other languages count as much as stop words, so their prose passes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm import texts

WINDOW = 8

# The commonest function words of English, German, French and Spanish prose.
STOP_WORDS = [
    "a", "and", "are", "as", "be", "by", "for", "in", "is", "it", "of", "on", "that", "the", "this", "to", "with",
    "aber", "das", "den", "der", "die", "ein", "eine", "ist", "mit", "nicht", "sie", "und", "von", "zu",
    "au", "dans", "de", "des", "elle", "en", "est", "et", "la", "le", "les", "ou", "par", "pour", "que", "qui", "un", "une",
    "como", "con", "del", "el", "es", "los", "no", "para", "por", "se", "su", "una", "y",
]

# Letters that none of these four languages uses. Prose in other languages has them, not these stop words.
OTHER_LETTER = r"[^\x00-\x7F\P{L}ÄÖÜäöüẞßÀÂÆÇÉÈÊËÎÏÔŒÙÛŸàâæçéèêëîïôœùûÿÁÍÑÓÚáíñóúªº]"

# (rule, figure or figures to add up, divisor or None, smallest and largest value allowed; None leaves that side open)
RULES = [
    ("words", "n_words", None, 20, None),
    ("repeated_words", "n_repeat_words", "n_words", None, 0.30),
    ("word_length", "word_chars", "n_words", 2.0, 12.0),
    ("symbols", "n_symbols", "n_words", None, 0.10),
    ("stop_words", ("n_stop_words", "n_other_letters"), "n_words", 0.05, None),
    ("repeated_lines", "n_dup_lines", "n_lines", None, 0.50),
]


def verdict(figures: str = "_quality", rules=RULES) -> Column:
    """True where every rule of the table holds. A ratio without a divisor is 0."""
    passes = F.lit(True)
    for _, counted, divisor, low, high in rules:
        value = sum(F.col(f"{figures}.{name}") for name in ([counted] if isinstance(counted, str) else counted))
        if divisor:
            value = F.coalesce(F.try_divide(value, F.col(f"{figures}.{divisor}")), F.lit(0.0))
        if low is not None:
            passes = passes & (value >= low)
        if high is not None:
            passes = passes & (value <= high)
    return passes


def base_failed(figures: str = "_quality") -> Column:
    """Too short, or more than 30% of the words in repeated windows: fails whatever the table says."""
    n, repeated = F.col(f"{figures}.n_words"), F.col(f"{figures}.n_repeat_words")
    return (n < 20) | (100 * repeated > 30 * n)


def measure(docs: DataFrame) -> DataFrame:
    """Add a struct column ``_quality`` with the figures that the rules use.

    Words in repeated windows: sorting (window hash, position) puts equal
    windows side by side; each repeated window then adds the words up to the
    next one, ``WINDOW`` at most. Texts without a repeated window skip the sort.
    """
    text = texts.whole_text()
    stops = [*STOP_WORDS, *(w.capitalize() for w in STOP_WORDS)]
    steps = [
        {"_words": texts.words(text), "_lines": F.split(text, "\n", -1)},
        {
            "_hashes": F.transform("_words", lambda w: F.xxhash64(w)),
            "_lines": F.filter("_lines", lambda line: line.rlike(r"[^\x20\x09-\x0D]")),
        },
        {
            "_windows": F.expr(
                f"""CASE WHEN size(_hashes) < {WINDOW} THEN cast(array() AS array<bigint>)
                ELSE transform(sequence(1, size(_hashes) - {WINDOW - 1}), i -> xxhash64(slice(_hashes, i, {WINDOW}))) END"""
            )
        },
        {
            "_ranked": F.expr(
                """CASE WHEN size(array_distinct(_windows)) < size(_windows)
                THEN array_sort(transform(_windows, (h, i) -> struct(h AS h, i AS i))) END"""
            )
        },
        {
            "_places": F.expr(
                """array_sort(transform(
                filter(_ranked, (x, k) -> get(_ranked, k - 1).h <=> x.h OR get(_ranked, k + 1).h <=> x.h), x -> x.i))"""
            )
        },
    ]
    covered = f"transform(_places, (x, k) -> least({WINDOW}, coalesce(get(_places, k + 1) - x, {WINDOW})))"
    figures = {
        "n_words": F.size("_words"),
        "word_chars": F.length(F.array_join("_words", "")),
        "n_symbols": F.regexp_count(text, F.lit(r"[#*$%&|<>]")),
        "n_lines": F.size("_lines"),
        "n_dup_lines": F.size("_lines") - F.size(F.array_distinct("_lines")),
        "n_stop_words": F.size(F.filter("_words", lambda w: w.isin(stops))),
        "n_other_letters": F.regexp_count(text, F.lit(OTHER_LETTER)),
        "n_repeat_words": F.coalesce(F.expr(f"aggregate({covered}, 0, (a, n) -> a + n)"), F.lit(0)),
    }
    measured = docs
    for columns in steps:
        measured = measured.withColumns(columns)
    found = F.struct(*(v.cast("long").alias(k) for k, v in figures.items()))
    # Exploding the one struct keeps later filters above this point; pushed below it, they would compute every figure again.
    return measured.select(*docs.columns, F.explode(F.array(found)).alias("_quality"))


def judge(docs: DataFrame, rules=RULES) -> DataFrame:
    """``doc_id``, the figures, ``base_failed`` and ``kept`` of every document."""
    failed = base_failed()
    return measure(docs.select("doc_id", "text")).select(
        "doc_id", "_quality.*", failed.alias("base_failed"), (~failed & verdict(rules=rules)).alias("kept")
    )


def keep_good(docs: DataFrame, rules=RULES) -> DataFrame:
    """The documents that pass, with their own columns."""
    return measure(docs).filter(~base_failed() & verdict(rules=rules)).select(*docs.columns)


def document_quality(spark: SparkSession, table_dir: str) -> DataFrame:
    """Figures and verdict of every document in ``documents``."""
    order = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judge(texts.read_documents(spark, table_dir)).select(*order, "n_lines", "n_stop_words", "n_other_letters")
