"""Language identification: known words first, then shorter and shorter character n-grams.

Training counts every word of the labelled texts, and in how many of a language's
words each n-gram of up to ``LONGEST`` letters occurs. A known word scores its log
frequency in each language. An unseen word scores the mean, over its letters, of
the longest known n-gram that begins there. The word scores of a text add up, and
a softmax gives the winner's share.

Both counts are tables that grow with the corpus. Texts are scored where they are
read with the ``COMMON`` commonest entries, which every task holds; their other
words are joined with the tables.

Texts without a letter, and null texts, are ``und`` with score 0. Rows without
a language, or whose text is null, teach nothing. Repeated rows count each time.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm import texts
from salesmart.session import materialise

# Longer runs of letters, as in scripts without spaces, count piece by piece.
WORD = regex.compile(r"\p{L}{1,40}")
# Entries that every task holds. They only save joins: results don't depend on their number.
COMMON = 60_000
# A task passes its counts on when it holds so many.
HELD_COUNTS = 500_000
LONGEST = 4
UNKNOWN = "und"


def words_of(text: str) -> list[str]:
    return WORD.findall(text.lower())


def grams_of(word: str) -> list[str]:
    marked = f"_{word}_"
    return [marked[at : at + size] for size in range(1, LONGEST + 1) for at in range(len(marked) - size + 1)]


def count_parts(labelled: DataFrame, cut: Callable[[str], list[str]]) -> DataFrame:
    """``lang, part, n`` over all rows ``lang, text``, counted where they are read before the shuffle."""

    def rows(counts: dict[str, Counter]) -> pa.RecordBatch:
        langs = [lang for lang, c in counts.items() for _ in c]
        parts, times = ([x for c in counts.values() for x in f(c)] for f in (Counter.keys, Counter.values))
        return pa.RecordBatch.from_arrays([pa.array(langs, pa.string()), pa.array(parts, pa.string()), pa.array(times, pa.int64())], ["lang", "part", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, Counter] = defaultdict(Counter)
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist(), strict=True):
                counts[lang].update(cut(text))
            if sum(map(len, counts.values())) > HELD_COUNTS:
                yield rows(counts)
                counts.clear()
        yield rows(counts)

    return labelled.select("lang", "text").mapInArrow(run, "lang string, part string, n bigint").groupBy("lang", "part").agg(F.sum("n").alias("n"))


@dataclass
class Scores:
    """``table`` has ``part, total, scores``: smoothed log frequencies in each language. Tasks hold the ``common`` ones."""

    table: DataFrame
    common: dict[str, int]
    values: np.ndarray


def _commonest(table: DataFrame) -> DataFrame:
    """At most ``COMMON`` rows of the highest ``total``, found by a threshold, so that no task sends on more than it has of them."""
    grade = F.floor(F.log2(F.col("total").cast("double")) * 16).cast("int")
    sizes = table.groupBy(grade.alias("grade")).agg(F.count("*").alias("n")).collect()  # 1024 grades at most
    lowest, held = None, 0
    for found, n in sorted(sizes, reverse=True):
        held += n
        if held > COMMON:
            break
        lowest = found
    return table.filter(F.lit(False) if lowest is None else grade >= lowest)


def _scores(counts: DataFrame, langs: list[str]) -> Scores:
    """The scores of all counted parts."""
    sums = {r["lang"]: r["n"] for r in counts.groupBy("lang").agg(F.sum("n").alias("n")).collect()}
    by_part = counts.groupBy("part").agg(F.sum("n").alias("total"), *(F.sum(F.when(F.col("lang") == lang, F.col("n")).otherwise(0)).alias(f"_{k}") for k, lang in enumerate(langs)))
    by_part = materialise(by_part, "language-counts")
    distinct = by_part.count()
    logs = [F.log(F.col(f"_{k}") + 0.5) - math.log(sums[lang] + 0.5 * distinct) for k, lang in enumerate(langs)]
    table = by_part.select("part", "total", F.array(*logs).cast("array<double>").alias("scores"))
    top = _commonest(table).select("part", "scores").collect()
    return Scores(table.drop("total"), {r["part"]: at for at, r in enumerate(top)}, np.array([r["scores"] for r in top], float).reshape(len(top), len(langs)))


@dataclass
class LanguageModel:
    langs: list[str]
    words: Scores
    grams: Scores

    def predict(self, text: str | None) -> tuple[str, float]:
        """Language and score of a single text."""
        one = self.words.table.sparkSession.createDataFrame([(0, text)], "doc_id long, text string")
        return tuple(predict(one, self).select("lang_pred", "score").first())


def learn(docs: DataFrame) -> LanguageModel:
    """A model from all labelled texts of ``docs``."""
    words = materialise(count_parts(docs.filter("lang IS NOT NULL AND text IS NOT NULL"), words_of), "language-words")
    langs = sorted(r["lang"] for r in words.select("lang").distinct().collect())
    # Each word counts once, so that common words don't rule.
    grams = materialise(count_parts(words.select("lang", F.col("part").alias("text")), grams_of), "language-grams")
    return LanguageModel(langs, _scores(words, langs), _scores(grams, langs))


def _added(scores: Column, langs: list[str], times: Column | int = 1) -> Column:
    """The sum of score arrays over the rows of a group."""
    return F.array(*(F.sum(F.get(scores, F.lit(k)) * times) for k in range(len(langs)))).cast("array<double>")


def _plus(a: Column, b: Column) -> Column:
    return F.when(b.isNull(), a).otherwise(F.zip_with(a, b, lambda x, y: x + y))


def unseen_scores(words: DataFrame, model: LanguageModel) -> DataFrame:
    """``part, scores`` of the distinct ``words`` (``part``) by n-grams."""
    common, values = model.grams.common, model.grams.values

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums, found, rest = [], [], []
            for word in batch["part"].to_pylist():
                marked = f"_{word}_"
                longest = [marked[at : at + LONGEST] for at in range(len(marked) - 1)]
                held = [common[g] for g in longest if g in common]
                sums.append(values[held].sum(axis=0).tolist())
                found.append(len(held))
                rest.append([g for g in longest if g not in common])
            columns = [batch["part"], pa.array(sums, pa.list_(pa.float64())), pa.array(found, pa.int64()), pa.array(rest, pa.list_(pa.string()))]
            yield pa.RecordBatch.from_arrays(columns, ["part", "sums", "found", "rest"])

    split = materialise(words.mapInArrow(run, "part string, sums array<double>, found bigint, rest array<string>"), "language-unseen")
    # Each n-gram that tasks don't hold is looked up once, with its beginnings.
    asked = split.select("part", F.explode("rest").alias("gram"))
    starts = F.explode(F.transform(F.sequence(F.lit(1), F.length("gram")), lambda size: F.substring("gram", F.lit(1), size)))
    looked_up = asked.select("gram").distinct().select("gram", starts.alias("part")).join(model.grams.table, "part")
    longest = looked_up.groupBy("gram").agg(F.max_by("scores", F.length("part")).alias("scores"))
    more = asked.join(longest, "gram").groupBy("part").agg(F.count("*").alias("more"), _added(F.col("scores"), model.langs).alias("added"))
    n = F.greatest(F.col("found") + F.coalesce("more", F.lit(0)), F.lit(1))
    return split.drop("rest").join(more, "part", "left").select("part", F.transform(_plus(F.col("sums"), F.col("added")), lambda x: x / n).alias("scores"))


def predict(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, lang_pred, score``, from the text alone."""
    common, values = model.words.common, model.words.values

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums, rest = [], []
            for text in batch["text"].to_pylist():
                counts = Counter(words_of(text or ""))
                held = [(common[w], n) for w, n in counts.items() if w in common]
                at, times = np.array(held, int).reshape(-1, 2).T
                sums.append((times @ values[at]).tolist() if counts else None)
                rest.append([{"part": w, "n": n} for w, n in counts.items() if w not in common])
            columns = [batch["row"], batch["doc_id"], pa.array(sums, pa.list_(pa.float64())), pa.array(rest, pa.list_(pa.struct({"part": pa.string(), "n": pa.int64()})))]
            yield pa.RecordBatch.from_arrays(columns, ["row", "doc_id", "sums", "rest"])

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    split = materialise(rows.mapInArrow(run, "row bigint, doc_id bigint, sums array<double>, rest array<struct<part:string,n:bigint>>"), "language-texts")
    asked = split.select("row", F.inline("rest"))
    unseen = asked.select("part").distinct().join(model.words.table, "part", "left_anti")
    scored = model.words.table.unionByName(unseen_scores(unseen, model))
    more = asked.join(scored, "part").groupBy("row").agg(_added(F.col("scores"), model.langs, F.col("n")).alias("added"))
    total = split.drop("rest").join(more, "row", "left").select("doc_id", _plus(F.col("sums"), F.col("added")).alias("total"))
    best = F.array_max("total")
    lang = F.get(F.lit(model.langs) if model.langs else F.array().cast("array<string>"), F.array_position("total", best).cast("int") - 1)
    share = 1 / F.aggregate("total", F.lit(0.0), lambda s, x: s + F.exp(x - best))
    return total.select("doc_id", F.coalesce(lang, F.lit(UNKNOWN)).alias("lang_pred"), F.when(best.isNull(), 0.0).otherwise(share).alias("score"))


def held_out() -> Column:
    """A fixed quarter of the documents that no model learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, table_dir: str) -> DataFrame:
    """Predicted language of every document in ``documents``, learned from those that aren't held out."""
    docs = texts.read_documents(spark, table_dir)
    found = predict(docs, learn(docs.filter(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
