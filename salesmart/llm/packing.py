"""Best-fit packing of documents into sequences of a fixed number of tokens.

Every document is encoded and closed with an end token; one longer than a
sequence is cut into full sequences and a shorter first piece. Packing goes in
bulk-synchronous rounds of best fit: pieces and gaps are sorted by size, each
piece takes the smallest gap that holds it, pieces that want the same gap are
served by rank, the gaps shrink, and what found none opens new sequences.

Pieces of one length are interchangeable, and so are gaps of one size, so a
round only moves counts per length, of which there are at most as many as a
sequence has tokens. The rounds give a list of layouts; each piece then finds
its place from its rank among the pieces of its length. Ranks are numbered in
``SALT`` parts, so that a length that many pieces share isn't one task.

Null text counts as empty: a document of one end token. Rows with null or
repeated ids are packed like any other.
"""

from __future__ import annotations

import os
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.llm import byte_bpe, texts
from salesmart.session import materialise

CAPACITY = 1024
END_TOKEN = 2
SALT = 64


def cut_pieces(docs: DataFrame, tokenizer_dir: str, capacity: int = CAPACITY) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32`` of every document's pieces; only the first may be shorter."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), strict=True):
                ids = np.append(byte_bpe.encode(text, tokenizer_dir), END_TOKEN).astype("<u4")
                first = len(ids) % capacity or capacity
                for piece, start in enumerate([0, *range(first, len(ids), capacity)]):
                    part = ids[start : first + piece * capacity]
                    rows.append((doc_id, piece, start, len(part), zlib.crc32(part.tobytes())))
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            columns = list(zip(*rows, strict=True)) or [()] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["doc_id", "piece", "start", "length", "ids_crc32"])

    plain = docs.select(F.col("doc_id").cast("long").alias("doc_id"), texts.whole_text().alias("text"))
    return plain.mapInArrow(run, "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint")


def layouts(lengths: dict[int, int], capacity: int = CAPACITY) -> list[tuple[tuple[int, ...], int]]:
    """Lists of piece lengths that share a sequence, each with the number of such sequences.

    ``lengths`` counts the pieces of each length. Lengths go from long to
    short; a layout with a gap takes one piece a round until no gap is left for that length.
    """
    gaps: dict[int, Counter] = {capacity: Counter()}  # size of the gap -> layouts that leave it
    for length in sorted(lengths, reverse=True):
        left = lengths[length]
        size = length
        while left:
            size = next((g for g in range(size, capacity) if gaps.get(g)), capacity)
            if size == capacity:  # no gap holds it: open as many sequences as whole groups of this length need
                fit = capacity // length
                for layout, count in (((length,) * fit, left // fit), ((length,) * (left % fit), 1)):
                    if layout and count:
                        gaps.setdefault(capacity - sum(layout), Counter())[layout] += count
                break
            layout, count = gaps[size].popitem()
            taken = min(left, count)
            if count > taken:
                gaps[size][layout] = count - taken
            gaps.setdefault(size - length, Counter())[(*layout, length)] += taken
            left -= taken
            size = length
    return [(layout, count) for held in gaps.values() for layout, count in held.items()]


def places(spark: SparkSession, plan: list[tuple[tuple[int, ...], int]]) -> DataFrame:
    """``length, low, high, base, step, offset``: where the pieces of a length with ranks from low to high - 1 go.

    The piece of rank r goes to sequence ``base + r - low``.
    """
    used: Counter = Counter()
    rows, base = [], 0
    for layout, count in plan:
        offset = 0
        for length in layout:
            rows.append((length, used[length], used[length] + count, base, offset))
            used[length] += count
            offset += length
        base += count
    return spark.createDataFrame(rows, "_length bigint, low bigint, high bigint, base bigint, offset bigint")


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``. ``pieces`` is read twice, so it should be a stored table."""
    spark = pieces.sparkSession
    salted = pieces.withColumn("_salt", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(SALT)).cast("int"))
    totals: Counter = Counter()
    before = []
    for row in sorted(salted.groupBy("length", "_salt").count().collect()):  # at most capacity * SALT rows
        before.append((row["length"], row["_salt"], totals[row["length"]]))
        totals[row["length"]] += row["count"]
    # Both lists are bounded by the capacity, whatever the number of documents.
    starts = F.broadcast(spark.createDataFrame(before, "length bigint, _salt int, _before bigint"))
    ranges = F.broadcast(places(spark, layouts(totals, capacity)))

    within = F.row_number().over(Window.partitionBy("length", "_salt").orderBy("doc_id", "piece")) - 1
    ranked = salted.withColumn("_within", within).join(starts, ["length", "_salt"]).withColumn("_rank", F.col("_within") + F.col("_before"))
    held = (F.col("length") == F.col("_length")) & (F.col("_rank") >= F.col("low")) & (F.col("_rank") < F.col("high"))
    placed = ranked.join(ranges, held)
    return placed.select(*pieces.columns, (F.col("base") + F.col("_rank") - F.col("low")).alias("sequence_id"), "offset")


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """Pieces of all ``docs`` with their places. ``tokenizer_dir`` defaults to the folder that ``TOKENIZER_DIR`` names."""
    pieces = cut_pieces(docs, tokenizer_dir or os.environ["TOKENIZER_DIR"], capacity)
    return pack(materialise(pieces, "pieces"), capacity)


def packed_sequences(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every document of ``documents`` packed into sequences of 1024 tokens."""
    return pack_documents(texts.read_documents(spark, table_dir))
