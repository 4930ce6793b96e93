"""Alignment of two tokenizers: which tokens of one cover the same bytes as tokens of the other.

Every text is encoded as a space and the text, by a byte-level BPE (A) and by
a SentencePiece model (B). Where tokens of both end at the same byte, the text
is cut into groups; two tokens are linked when their bytes overlap.

1. Documents are shuffled by their full text, and each distinct text is
   encoded and aligned once, in blocks. A block keeps its links as places in its
   own list of linked id pairs, which is short, as the same pairs come again and again.
2. The lists are added up to corpus-wide counts of each pair, weighted by how
   many documents have the text.
3. The counts go back to the blocks, which add them up for each text, and the
   measures join the documents by a digest of the text.

Null and empty texts have no tokens, nor have those that a tokenizer changes
(its bytes are not the text's): their measures are zero. Rows with null or
repeated ids are measured like any other.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from salesmart.llm import byte_bpe, texts
from salesmart.session import materialise

PIECES = "piece_bpe_32k.model"
SPACE = "▁"
# Texts and characters of a block, at most; a longer text is a block by itself.
BLOCK_TEXTS, BLOCK_CHARS = 4000, 1 << 22
# A pair of ids in one number: the id of A times this plus the id of B.
SECOND = 1 << 16
# What follows a token in the listing of groups.
COMMA, BAR, SEMICOLON = range(3)


def _flat(parts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All bytes joined, and the start and length of each part."""
    lengths = np.array([len(p) for p in parts], np.int64)
    return np.frombuffer(b"".join(parts), np.uint8), np.cumsum(lengths) - lengths, lengths


@lru_cache(maxsize=1)
def vocabularies(folder: str) -> tuple[SentencePieceProcessor, list[bytes], list[bytes]]:
    """Model B, and the bytes of every token of A and of B."""
    first, _ = byte_bpe.encodings(folder)
    model = SentencePieceProcessor(model_file=os.path.join(folder, PIECES))

    def piece_bytes(k: int) -> bytes:
        piece = model.id_to_piece(k)
        return bytes([int(piece[3:5], 16)]) if model.is_byte(k) else piece.replace(SPACE, " ").encode()

    return model, [first.decode_single_token_bytes(k) for k in range(first.n_vocab)], [piece_bytes(k) for k in range(model.vocab_size())]


@lru_cache(maxsize=1)
def tables(folder: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Token lengths of A and of B, and every decimal id followed by each separator, padded with zeros."""
    _, first, second = vocabularies(folder)
    most = max(len(first), len(second))
    written = np.array([f"{k}{mark}".encode() for mark in ",|;" for k in range(most)])
    return np.array(list(map(len, first))), np.array(list(map(len, second))), written.view(np.uint8).reshape(3, most, -1)


def listing(a: np.ndarray, b: np.ndarray, common_a: np.ndarray, common_b: np.ndarray, written: np.ndarray) -> bytes:
    """``a1,a2|b1;a3|b2,b3``: the ids by group. ``common_a`` and ``common_b`` mark the tokens that end a group."""
    before_a, before_b = np.cumsum(common_a) - common_a, np.cumsum(common_b) - common_b  # a token's group
    last_a, last_b = np.flatnonzero(common_a) + 1, np.flatnonzero(common_b) + 1
    out = np.empty((len(a) + len(b), written.shape[2]), np.uint8)
    out[np.arange(len(a)) + np.concatenate([[0], last_b])[before_a]] = written[np.where(common_a, BAR, COMMA), a]
    out[np.arange(len(b)) + last_a[before_b]] = written[np.where(common_b, SEMICOLON, COMMA), b]
    return out[out > 0].tobytes()[:-1]


def align(text: str, a: np.ndarray, b: np.ndarray, folder: str) -> tuple[int, str, np.ndarray] | None:
    """Number of groups, digest of their listing, and the id pair of every link; None where the bytes differ from the text's."""
    _, first, second = vocabularies(folder)
    a_lengths, b_lengths, written = tables(folder)
    data = (" " + text).encode()
    ends_a, ends_b = np.cumsum(a_lengths[a]), np.cumsum(b_lengths[b])
    if len(b) == 0 or ends_a[-1] != len(data) or ends_b[-1] != len(data):
        return None
    if b"".join([second[k] for k in b.tolist()]) != data or b"".join([first[k] for k in a.tolist()]) != data:
        return None
    # Each stretch between two ends, of whichever tokenizer, is the overlap of one pair.
    ends = np.union1d(ends_a, ends_b)
    pairs = a[np.searchsorted(ends_a, ends)].astype(np.int64) * SECOND + b[np.searchsorted(ends_b, ends)]
    common_a, common_b = np.isin(ends_a, ends_b, assume_unique=True), np.isin(ends_b, ends_a, assume_unique=True)
    return int(common_a.sum()), hashlib.sha256(listing(a, b, common_a, common_b, written)).hexdigest(), pairs


BLOCKS = "block bigint, at int, digest binary, n_a bigint, n_b bigint, n_groups bigint, groups_sha256 string, links binary, pairs array<bigint>, times array<bigint>"


def aligned_blocks(distinct: DataFrame, folder: str) -> DataFrame:
    """One row per text of ``distinct`` (``text, digest, copies``) that can be aligned.

    ``links`` are places in the pairs of the text's block. These stand, with the number of links
    that each has in all copies, in the block's first row.
    """

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends = np.cumsum([len(t) for t in batch["text"].to_pylist()])
            at = 0
            while at < batch.num_rows:
                before = ends[at - 1] if at else 0
                to = max(at + 1, min(at + BLOCK_TEXTS, int(np.searchsorted(ends, before + BLOCK_CHARS, "right"))))
                yield batch.slice(at, to - at)
                at = to

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, _, _ = vocabularies(folder)
        number = TaskContext.get().partitionId() << 32
        for batch in blocks(batches):
            rows, links, copies = [], [], []
            for text, digest, times in zip(*(batch[c].to_pylist() for c in ("text", "digest", "copies")), strict=True):
                a, b = byte_bpe.encode(" " + text, folder).astype(np.int64), np.array(model.encode(text), np.int64)
                found = align(text, a, b, folder)
                if found:
                    rows.append((digest, len(a), len(b), *found[:2]))
                    links.append(found[2])
                    copies.append(times)
            if not rows:
                continue
            pairs, place = np.unique(np.concatenate(links), return_inverse=True)
            sizes = [len(k) for k in links]
            times = np.zeros(len(pairs), np.int64)
            np.add.at(times, place, np.repeat(np.array(copies, np.int64), sizes))
            packed = [p.astype("<u4").tobytes() for p in np.split(place, np.cumsum(sizes)[:-1])]
            rest = [None] * (len(rows) - 1)
            columns = [[number] * len(rows), range(len(rows)), *zip(*rows, strict=True), packed, [pairs, *rest], [times, *rest]]
            yield pa.RecordBatch.from_pydict(dict(zip(SCHEMA.names, (pa.array(c, t) for c, t in zip(columns, SCHEMA.types, strict=True)), strict=True)))
            number += 1

    return distinct.mapInArrow(run, BLOCKS)


LIST = pa.list_(pa.int64())
SCHEMA = pa.schema(
    [("block", pa.int64()), ("at", pa.int32()), ("digest", pa.binary()), *((c, pa.int64()) for c in ("n_a", "n_b", "n_groups")),
     ("groups_sha256", pa.string()), ("links", pa.binary()), ("pairs", LIST), ("times", LIST)]
)


def pair_counts(lists: DataFrame) -> DataFrame:
    """``pair, count, best``: links of each id pair in the corpus, and whether no pair of the same B id has more."""
    counts = lists.groupBy("pair").agg(F.sum("times").alias("count"))
    stored = materialise(counts.withColumn("b", F.col("pair") % SECOND), "pair-counts")
    most = stored.groupBy("b").agg(F.max("count").alias("most"))
    return stored.join(most, "b").select("pair", "count", (F.col("count") == F.col("most")).alias("best"))


MEASURES = "digest binary, n_a bigint, n_b bigint, n_groups bigint, groups_sha256 string, n_links bigint, n_best bigint, count_sum bigint"


def _sums(texts_of_block: pa.Table, counts: pa.Table) -> pa.Table:
    """The corpus-wide counts of its links, added up for each text of a block."""
    order = np.argsort(counts["place"].to_numpy())
    count, best = counts["count"].to_numpy()[order], counts["best"].to_numpy(zero_copy_only=False)[order]
    links = [np.frombuffer(p, "<u4") for p in texts_of_block["links"].to_pylist()]
    sums = zip(*((len(k), int(best[k].sum()), int(count[k].sum())) for k in links), strict=True)
    kept = texts_of_block.select([f.split()[0] for f in MEASURES.split(", ")[:5]])
    for name, values in zip(("n_links", "n_best", "count_sum"), sums, strict=True):
        kept = kept.append_column(name, pa.array(values, pa.int64()))
    return kept


def align_documents(docs: DataFrame, tokenizer_dir: str) -> DataFrame:
    """Per row: ``doc_id``, tokens of either side, groups, links, links whose id pair is the
    commonest of its B id (``n_best``), the sum of the links' corpus-wide counts, and a digest of the groups."""
    digest = F.unhex(F.md5("text"))
    distinct = docs.filter("text <> ''").groupBy("text").agg(F.count("text").alias("copies")).withColumn("digest", digest)
    blocks = materialise(aligned_blocks(distinct, tokenizer_dir), "aligned-texts")
    zipped = F.transform(F.arrays_zip("pairs", "times"), lambda p, k: F.struct(k.alias("place"), p["pairs"].alias("pair"), p["times"].alias("times")))
    lists = blocks.filter("at = 0").select("block", F.inline(zipped))
    counts = lists.select("block", "place", "pair").join(pair_counts(lists), "pair").select(F.col("block").alias("of_block"), "place", "count", "best")
    kept = [f.split()[0] for f in MEASURES.split(", ")[:5]]
    sums = blocks.select("block", *kept, "links").groupBy("block").cogroup(counts.groupBy("of_block")).applyInArrow(_sums, MEASURES)
    measures = materialise(sums, "alignment-measures")
    keyed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), digest.alias("digest"))
    numbers = [F.coalesce(c, F.lit(0)).alias(c) for c in ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")]
    return keyed.join(measures, "digest", "left").select("doc_id", *numbers, F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256"))


def document_alignment(spark: SparkSession, table_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Both tokenizations of all ``documents``, aligned.

    ``tokenizer_dir`` holds the vocabularies; it defaults to the folder that ``TOKENIZER_DIR`` names.
    """
    return align_documents(texts.read_documents(spark, table_dir), tokenizer_dir or os.environ["TOKENIZER_DIR"])
