"""Document fingerprints that add up: a homomorphic multiset hash of paragraphs.

Each paragraph hashes to ``WIDTH`` bits. A document's vector counts, per bit,
the paragraphs that have it set, less those that don't, modulo ``2**32``. The
order of paragraphs doesn't matter, and inserting or deleting a paragraph adds
or subtracts its own vector. As the bits act as random signs, the cosine of
two vectors estimates the share of paragraphs that two documents have in common.

Paragraphs count by sentence, and sentences in parts that end between certain
letters, so that an edit touches only the parts around it.
Null and empty texts have the zero vector, and are alike only to each other.
Rows may repeat: every row of the input gives one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm import texts

WIDTH = 128
MODULUS = 1 << 32
# Two bits are counted in the halves of one sum.
HALF = 32
PARTS = r"\n+|(?<=[.!?])\x20+|(?<=[dhlnry])\x20+(?=[a-hA-H])"
# Parts without such an end, as in repeated words or scripts without spaces, are cut after a few words.
LONG = 80
PIECES = r"(?:[^\x20]{1,40}+\x20*+){1,8}+|\x20++"


def fingerprint(docs: DataFrame, keys: list[str], text: str = "text") -> DataFrame:
    """``keys`` with ``vector`` (array of int) and ``fingerprint`` (its values in hex) for each row.

    ``keys`` must name a row uniquely. The parts of a text are counted where
    it is read, so one small row per document is shuffled.
    """
    return with_hex(vectors(docs, keys, text))


def vectors(docs: DataFrame, keys: list[str], text: str = "text") -> DataFrame:
    pieces = lambda part: F.when(F.length(part) > LONG, F.regexp_extract_all(part, F.lit(PIECES), F.lit(0))).otherwise(F.array(part))
    parts = F.array_remove(F.flatten(F.transform(F.split(texts.whole_text(text), PARTS), pieces)), "")
    exploded = docs.select(*keys, F.explode_outer(parts).alias("_part"))
    hashed = exploded.select(*keys, "_part", *(F.xxhash64("_part", F.lit(seed)).alias(f"_h{seed}") for seed in range(WIDTH // 64)))
    pair = (1 << HALF) | 1
    sums = {
        f"_s{seed}_{bit}": F.sum(F.shiftrightunsigned(f"_h{seed}", bit).bitwiseAND(F.lit(pair)))
        for seed in range(WIDTH // 64)
        for bit in range(HALF)
    }
    counted = hashed.groupBy(*keys).agg(F.count("_part").alias("_n"), *(F.when(F.count("_part") > 0, s).otherwise(0).alias(k) for k, s in sums.items()))
    halves = [h for k in sums for h in (F.col(k).bitwiseAND(F.lit((1 << HALF) - 1)), F.shiftrightunsigned(k, HALF))]
    return counted.select(*keys, F.array(*(_residue(2 * h - F.col("_n")) for h in halves)).alias("vector"))


def _residue(value: Column) -> Column:
    """The value modulo ``MODULUS``, nearest to 0."""
    return (F.pmod(value + MODULUS // 2, F.lit(MODULUS)) - MODULUS // 2).cast("int")


def in_hex(vector: Column) -> Column:
    return F.array_join(F.transform(vector, lambda v: F.lpad(F.hex(F.pmod(v, F.lit(MODULUS))), 8, "0")), "")


def with_hex(rows: DataFrame) -> DataFrame:
    return rows.withColumn("fingerprint", in_hex(F.col("vector")))


def combine(a: Column, b: Column, sign: int = 1) -> Column:
    """The vector of two texts put together, or with ``sign=-1`` of ``a`` without the paragraphs of ``b``."""
    return F.zip_with(a, b, lambda x, y: _residue(x.cast("long") + sign * y))


def likeness(a: Column, b: Column) -> Column:
    """Cosine of two vectors, from 0 to 1; equal vectors have 1, an empty text and another text 0."""
    dot = lambda x, y: F.aggregate(F.zip_with(x, y, lambda u, v: u.cast("double") * v), F.lit(0.0), lambda s, v: s + v)
    cosine = F.try_divide(dot(a, b), F.sqrt(dot(a, a) * dot(b, b)))
    return F.when(a == b, F.lit(1.0)).otherwise(F.least(F.greatest(F.coalesce(cosine, F.lit(0.0)), F.lit(0.0)), F.lit(1.0)))


PLACE = ["_range", "_place", "_extra"]


def in_order(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` (null read as empty) in ranges of ascending ``doc_id``, with ``next_text``, the text of the row after.

    The row after the last is the first. Rows without an id come first, and rows that share one go by a
    digest of their text. ``_range`` and ``_place`` name a row. The first row of each range also closes
    the range before it, marked ``_extra``, so that every row finds the next one in its own range.
    """
    ranges = 2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select("doc_id", texts.whole_text().alias("text")).withColumn("_digest", F.xxhash64("text"))
    steps = [k / ranges for k in range(1, ranges)]
    bounds = sorted(set(rows.agg(F.percentile_approx("doc_id", steps, 10_000)).first()[0] or []))
    number = F.size(F.filter(F.lit(bounds), lambda b: b < F.col("doc_id"))) if bounds else F.lit(0)
    placed = rows.withColumn("_range", number)
    # One small row for each range.
    firsts = sorted(placed.groupBy("_range").agg(F.min(F.struct("doc_id", "_digest"))).collect(), key=lambda r: r[0])
    heads = [(*first, firsts[k - 1][0]) for k, (_, first) in enumerate(firsts)]
    listed = docs.sparkSession.createDataFrame(heads, "_id bigint, _d bigint, _range int")
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_digest") == F.col("_d"))
    extra = rows.join(F.broadcast(listed), same).dropDuplicates(["_range"]).select(*rows.columns, "_range")
    both = placed.withColumn("_extra", F.lit(False)).unionByName(extra.withColumn("_extra", F.lit(True)))
    order = Window.partitionBy("_range").orderBy("_extra", "doc_id", "_digest")
    return both.withColumns({"_place": F.row_number().over(order), "next_text": F.lead("text").over(order)}).drop("_digest")


def compare_versions(placed: DataFrame, changed: str) -> DataFrame:
    """Fingerprints of each text and of its ``changed`` version, how alike the two are, and how alike the text is to the next row's.

    ``placed`` comes from :func:`in_order`; its other columns are kept. Both texts of a row, and the
    next row's, lie in one range, so nothing is shuffled to compare them.
    """
    kept = [c for c in placed.columns if c not in (*PLACE, "text", "next_text", changed)]
    version = lambda k, text: F.struct(F.lit(k).alias("_version"), F.col(text).alias("text"))
    both = placed.select(*PLACE, *kept, F.inline(F.array(version(0, "text"), version(1, changed))))
    found = vectors(both, [*PLACE, *kept, "_version"])
    order = Window.partitionBy("_range").orderBy("_place", "_version")
    after = {"_changed": F.lead("vector", 1).over(order), "_next": F.lead("vector", 2).over(order)}
    rows = found.withColumns(after).filter((F.col("_version") == 0) & ~F.col("_extra"))
    return rows.select(
        *kept, in_hex(F.col("vector")).alias("fingerprint"), in_hex(F.col("_changed")).alias("edited_fingerprint"),
        likeness(F.col("vector"), F.col("_changed")).alias("near_edited"), likeness(F.col("vector"), F.col("_next")).alias("near_next"),
    )
