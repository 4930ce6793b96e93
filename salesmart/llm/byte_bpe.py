"""Byte-level BPE encoding and decoding of whole texts.

Texts are cut into overlapping chunks that are pre-tokenised one by one;
neighbours are stitched at a pre-token boundary that both found, and the
resulting pieces are encoded. Where an overlap holds no common boundary, the two
chunks stay one piece. An ordinary text's chunks stay in the task that reads it;
a very long text is first dealt out to many tasks, in chunks of ``SPREAD``
characters. Decoding joins the bytes of the tokens.

Null text counts as empty and has no tokens. Repeated rows and null ids are
encoded row by row. Special tokens in a text are ordinary text.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.llm import texts

RANKS = "byte_bpe_50k.tiktoken"
# How the vocabulary splits a text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PRE_TOKEN = regex.compile(PATTERN)
# The splitter backtracks over white space; very long runs are split off before it.
LONG_GAP = regex.compile(r"\p{White_Space}{1000,}")
# A pre-token never has white space after another character, so one always starts here.
RESYNC = regex.compile(r"(?<=\P{White_Space})(?=\p{White_Space})")

# Characters in the chunks of one task, and in those of a text that many tasks share; then their overlaps.
CHUNK, SPREAD = 1 << 12, 1 << 17
CHUNK_OVERLAP, SPREAD_OVERLAP = 1 << 7, 1 << 10


@lru_cache(maxsize=2)
def encodings(folder: str) -> tuple[tiktoken.Encoding, tiktoken.Encoding]:
    """The encoding, and one that takes white space as a single pre-token."""
    with open(os.path.join(folder, RANKS), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tuple(tiktoken.Encoding(name, pat_str=p, mergeable_ranks=ranks, special_tokens={}) for name, p in (("text", PATTERN), ("gaps", r"\s+")))


def encode(text: str, folder: str) -> np.ndarray:
    """Token ids of one text."""
    ordinary, gaps = encodings(folder)
    parts, at = [], 0
    for gap in LONG_GAP.finditer(text) if len(text) >= 1000 else ():
        end = gap.end() - (gap.end() < len(text))  # the last character belongs to what follows
        parts += [ordinary.encode_to_numpy(text[at : gap.start()], disallowed_special=()), gaps.encode_to_numpy(text[gap.start() : end], disallowed_special=())]
        at = end
    last = ordinary.encode_to_numpy(text[at:], disallowed_special=())
    return np.concatenate([*parts, last]) if parts else last


def resync_points(part: str, k: int, chunk: int, overlap: int) -> list[int]:
    """Places in the whole text, within the overlaps of its chunk ``k``, where pre-tokens start after a word."""
    starts = (m.start() for m in PRE_TOKEN.finditer(part))
    return [k * chunk + p for p in starts if (p < overlap or p >= chunk) and RESYNC.match(part, p)]


def stitched(text: str, chunk: int = CHUNK, overlap: int = CHUNK_OVERLAP) -> list[str]:
    """The text in pieces that can be encoded one by one."""
    if len(text) <= chunk:
        return [text]
    found = [set(resync_points(text[at : at + chunk + overlap], k, chunk, overlap)) for k, at in enumerate(range(0, len(text), chunk))]
    agreed = [min(both) for left, right in pairwise(found) if (both := left & right)]
    return [text[a:b] for a, b in pairwise([0, *agreed, len(text)])]


def _lists(arrays: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, arrays)])
    values = np.concatenate([*arrays, np.empty(0, np.uint32)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values))


def _encoder(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                ids = [np.concatenate([encode(piece, folder) for piece in stitched(t or "")]) for t in part["text"].to_pylist()]
                kept = [part[c] for c in part.schema.names if c != "text"]
                yield pa.RecordBatch.from_arrays([*kept, _lists(ids)], [*(c for c in part.schema.names if c != "text"), "ids"])

    return run


def _cut(chunk: int, overlap: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, doc_id, text in zip(*(batch[c].to_pylist() for c in ("row", "doc_id", "text")), strict=True):
                for k, start in enumerate(range(0, len(text), chunk)):
                    part = text[start : start + chunk + overlap]
                    yield pa.RecordBatch.from_pydict(
                        {"row": pa.array([row], pa.int64()), "doc_id": pa.array([doc_id], pa.int64()), "k": pa.array([k], pa.int64()), "text": [part]}
                    )

    return run


def _boundaries(chunk: int, overlap: int):
    """Adds ``cuts``, the ``resync_points`` of each chunk."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cuts = [resync_points(text, k, chunk, overlap) for k, text in zip(batch["k"].to_pylist(), batch["text"].to_pylist(), strict=True)]
            yield batch.append_column("cuts", pa.array(cuts, pa.list_(pa.int64())))

    return run


def pieces(docs: DataFrame, chunk: int = SPREAD, overlap: int = SPREAD_OVERLAP) -> DataFrame:
    """``row``, ``doc_id``, ``piece`` and ``text`` of texts longer than ``chunk``, cut where encoding may start anew."""
    long = docs.filter(F.length("text") > chunk).select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    fields = "row bigint, doc_id bigint, k bigint, text string"
    chunks = long.mapInArrow(_cut(chunk, overlap), fields).repartition("row", "k")
    found = chunks.mapInArrow(_boundaries(chunk, overlap), f"{fields}, cuts array<bigint>")
    by_text = Window.partitionBy("row").orderBy("k")
    stitched = found.withColumn("end", F.array_min(F.array_intersect("cuts", F.lead("cuts").over(by_text))))
    placed = stitched.withColumns(
        {
            "start": F.coalesce(F.lag("end").over(by_text), F.col("k") * chunk),
            "piece": F.count("end").over(by_text.rowsBetween(Window.unboundedPreceding, -1)),
        }
    )
    length = F.coalesce("end", (F.col("k") + 1) * chunk) - F.col("start")
    own = F.substring("text", (F.col("start") - F.col("k") * chunk + 1).cast("int"), length.cast("int"))
    joined = placed.groupBy("row", "doc_id", "piece").agg(F.array_sort(F.collect_list(F.struct("k", own.alias("part")))).alias("parts"))
    return joined.select("row", "doc_id", "piece", F.array_join("parts.part", "").alias("text"))


def encode_documents(docs: DataFrame, tokenizer_dir: str, chunk: int = SPREAD, overlap: int = SPREAD_OVERLAP) -> DataFrame:
    """``doc_id`` and ``ids`` (array of int) of every row."""
    plain = docs.select(F.col("doc_id").cast("long").alias("doc_id"), texts.whole_text().alias("text"))
    short = plain.filter(F.length("text") <= chunk).mapInArrow(_encoder(tokenizer_dir), "doc_id bigint, ids array<int>")
    fields = "row bigint, doc_id bigint, piece bigint, ids array<int>"
    encoded = pieces(plain, chunk, overlap).mapInArrow(_encoder(tokenizer_dir), fields)
    whole = encoded.groupBy("row", "doc_id").agg(F.array_sort(F.collect_list(F.struct("piece", "ids"))).alias("parts"))
    return short.unionByName(whole.select("doc_id", F.flatten("parts.ids").alias("ids")))


def decode_documents(encoded: DataFrame, tokenizer_dir: str) -> DataFrame:
    """``encoded`` with ``bytes``, the joined bytes of ``ids``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ordinary, _ = encodings(tokenizer_dir)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                yield part.append_column("bytes", pa.array([ordinary.decode_bytes(ids.values.tolist()) for ids in part["ids"]], pa.binary()))

    return encoded.mapInArrow(run, "doc_id bigint, ids array<int>, bytes binary")


def document_tokens(spark: SparkSession, table_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded bytes of every document in ``documents``.

    ``tokenizer_dir`` holds the vocabulary; it defaults to the folder that ``TOKENIZER_DIR`` names.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    decoded = decode_documents(encode_documents(texts.read_documents(spark, table_dir), folder), folder)
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("bytes", 256).alias("decoded_sha256"),
    )
