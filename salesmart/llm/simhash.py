"""Near-duplicate documents by SimHash fingerprints a few bits apart.

A fingerprint has 64 bits: bit k is set if more than half of the document's
word shingles, repeats included, have it set in their XXH64 hash.

Pairs are found by meeting in the middle. Every distinct fingerprint stands
for all variants with up to half of ``RADIUS`` bits flipped (2081 of them);
two fingerprints share a variant exactly when they differ in at most ``RADIUS``
bits. Variants are dealt to shards by the parities of groups of bits, so all
variants of one fingerprint lie in few shards: the fingerprint travels once to
each of those, which lists its own variants there and sorts them. All that
meet in one variant are similar to each other, so each is compared with the
smallest of them only, and a shard returns one link per fingerprint, to the
smallest that it reaches there. So no family of copies emits all its pairs.

Null texts and texts without words have the fingerprint zero, which links like
any other. Rows without an id belong to the component of their fingerprint but
never name it; a component that only they belong to has a null id. Rows may
repeat: each gives one row.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm import texts
from salesmart.operators.graph import connected_components
from salesmart.session import materialise

WORDS = 4
BITS = 64
RADIUS = 4
SEED = 42
# Hashes whose bits are counted at once.
HASHES = 1 << 14
# Variants that one shard sorts, about; their number decides how many shards there are.
SHARD_VARIANTS = 1 << 22
LEAST_GROUPS, MOST_GROUPS = 4, 16
BLOCK = 1 << 16


def shingle_hashes(text: str | None, words: int = WORDS) -> np.ndarray:
    """The hash of every shingle, in order; a text of fewer words is one shingle."""
    found = (text or "").encode().lower().split()
    if not found:
        return np.zeros(0, np.uint64)
    joined = b" ".join(found)
    ends = np.cumsum([len(word) + 1 for word in found]) - 1
    width = min(words, len(found))
    starts = np.concatenate([[0], ends[:-1] + 1])[: len(found) - width + 1]
    digest = xxhash.xxh64_intdigest
    return np.array([digest(joined[a:b], SEED) for a, b in zip(starts.tolist(), ends[width - 1 :].tolist(), strict=True)], np.uint64)


def simhash(text: str | None, words: int = WORDS) -> int:
    """The 64-bit fingerprint of a text."""
    hashes = shingle_hashes(text, words)
    total = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), HASHES):
        part = hashes[at : at + HASHES].astype("<u8")
        total += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * total > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words: int = WORDS) -> DataFrame:
    """``doc_id`` and ``bits``, the fingerprint as a signed long, of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([simhash(text.as_py(), words) for text in batch["text"]], np.uint64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(bits.view(np.int64))], ["doc_id", "bits"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id bigint, bits bigint")


@lru_cache(maxsize=4)
def flips(groups: int) -> tuple[np.ndarray, np.ndarray]:
    """For each change of a shard's number, the flips that make it: all masks in order of the change, and where each change starts.

    Bit k belongs to group ``k % groups``; bit g of a shard's number is the parity of group g.
    """
    masks = [sum(1 << k for k in chosen) for size in range(RADIUS // 2 + 1) for chosen in combinations(range(BITS), size)]
    change = [shard_change(mask, groups) for mask in masks]
    order = np.argsort(change, kind="stable")
    ordered = np.array(change)[order]
    starts = np.searchsorted(ordered, np.arange((1 << groups) + 1))
    return np.array(masks, np.uint64)[order], starts


def shard_change(mask: int, groups: int) -> int:
    found = 0
    for k in range(BITS):
        found ^= (mask >> k & 1) << k % groups
    return found


def shards_of(bits: np.ndarray, groups: int) -> np.ndarray:
    found = np.zeros(len(bits), np.int64)
    for k in range(BITS):
        found ^= (bits >> np.uint64(k) & np.uint64(1)).astype(np.int64) << k % groups
    return found


def _numbers(parts: list[np.ndarray]) -> np.ndarray:
    return np.concatenate([*parts, np.zeros(0, np.uint64)])


def similar(bits: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    near = np.bitwise_count(bits[a] ^ bits[b]) <= RADIUS
    return a[near], b[near]


def reach(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``size`` places the smallest one that it reaches over the links ``a``-``b``."""
    least = np.arange(size)
    while True:
        before = least.copy()
        np.minimum.at(least, a, before[b])
        np.minimum.at(least, b, before[a])
        least = least[least]
        if (least == before).all():
            return least


def meetings(distinct: DataFrame, groups: int) -> DataFrame:
    """``a, b``: fingerprints of ``distinct`` (one column, ``bits``) with the smallest that they reach within a shard."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, starts = flips(groups)
        reached = np.flatnonzero(np.diff(starts))
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                bits = batch["bits"].slice(at, BLOCK).to_numpy(zero_copy_only=False).view(np.uint64)
                shard = (shards_of(bits, groups)[:, None] ^ reached).ravel()
                order = np.argsort(shard, kind="stable")
                found, first = np.unique(shard[order], return_index=True)
                sent = bits[order // len(reached)].astype("<u8")
                packed = [sent[a:b].tobytes() for a, b in pairwise([*first, len(sent)])]
                yield pa.RecordBatch.from_arrays([pa.array(found, pa.int32()), pa.array(packed, pa.binary())], ["shard", "packed"])

    def meet(table: pa.Table) -> pa.Table:
        masks, starts = flips(groups)
        bits = np.sort(_numbers([np.frombuffer(p, "<u8") for p in table["packed"].to_pylist()]))
        change = shards_of(bits, groups) ^ table["shard"][0].as_py()
        variants, owners = [], []
        for step in np.unique(change):
            of_step = np.flatnonzero(change == step)
            own = masks[starts[step] : starts[step + 1]]
            variants.append((bits[of_step, None] ^ own).ravel())
            owners.append(np.repeat(of_step.astype(np.int32), len(own)))
        variant, owner = np.concatenate(variants), np.concatenate(owners)
        order = np.argsort(variant)
        variant, owner = variant[order], owner[order]
        new = np.flatnonzero(np.concatenate([[True], variant[1:] != variant[:-1]]))
        least = np.repeat(np.minimum.reduceat(owner, new), np.diff([*new, len(owner)]))
        pairs = np.unique(owner.astype(np.int64) << 32 | least)
        reached = reach(len(bits), *similar(bits, pairs >> 32, pairs & (2**32 - 1)))
        linked = np.flatnonzero(reached != np.arange(len(bits)))
        return pa.table({"a": bits[linked].view(np.int64), "b": bits[reached[linked]].view(np.int64)})

    return distinct.mapInArrow(send, "shard int, packed binary").groupBy("shard").applyInArrow(meet, "a bigint, b bigint")


def group_count(distinct: int) -> int:
    """Groups of bits whose parities make enough shards for ``distinct`` fingerprints."""
    variants = distinct * len(flips(LEAST_GROUPS)[0])
    return min(MOST_GROUPS, max(LEAST_GROUPS, (variants // SHARD_VARIANTS).bit_length()))


def linked(distinct: DataFrame, groups: int | None = None) -> DataFrame:
    """``a, b``, in both directions: pairs that connect just what links of at most ``RADIUS`` bits connect."""
    met = meetings(distinct, groups or group_count(distinct.count())).distinct()
    return met.select(F.inline(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))))


def near_duplicates(docs: DataFrame, words: int = WORDS, groups: int | None = None) -> DataFrame:
    """``doc_id, fingerprint, component_id`` of every row; ``component_id`` is the smallest id reachable by links."""
    prints = materialise(fingerprints(docs, words), "simhash")
    distinct = materialise(prints.groupBy("bits").agg(F.min("doc_id").alias("first")), "simhash-distinct")
    links = materialise(linked(distinct.select("bits"), groups), "simhash-links")
    parts = connected_components(links.select(F.col("a").alias("node")), links)
    # Fingerprints without a link stay out of the components and name themselves.
    named = distinct.join(parts, F.col("bits") == F.col("node"), "left").select("bits", "first", F.coalesce("component", "bits").alias("component"))
    least = named.filter("first IS NOT NULL").groupBy("component").agg(F.min("first").alias("component_id"))
    classes = materialise(named.join(least, "component", "left").select("bits", "component_id"), "simhash-classes")
    return prints.join(classes, "bits").select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def document_fingerprint_classes(spark: SparkSession, table_dir: str) -> DataFrame:
    """Fingerprint and class of near duplicates of all ``documents``."""
    return near_duplicates(texts.read_documents(spark, table_dir))
