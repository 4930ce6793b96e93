"""Line deduplication through a sharded minimal perfect hash of all lines.

A line's key is the line stripped of white space at both ends, with A-Z in
lower case. Keys of at least ``MIN_CHARS`` characters that occur in at least
``MIN_DOCS`` documents are kept only in the document with the largest id.

Every distinct line hash belongs to one shard. A shard numbers its lines by a
minimal perfect hash, which indexes arrays with a fingerprint, the number of
documents and the document that keeps the line. Documents send packed blocks
of line hashes to the shards and get back the ones to drop. Lines found in
more than one in ``COMMON`` documents are so few that every task holds them,
so no shard receives all copies of a very common line.

Null text is one empty line and stays null. Rows without an id count as the
smallest id; rows that share an id and a line both keep it or both lose it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm import texts
from salesmart.llm.membership import split_listed
from salesmart.session import materialise

MIN_CHARS, MIN_DOCS = 40, 5
COMMON = 1000
WHITE = " \t\n\v\f\r"
NO_ID = -(2**63)
# A line in a block: its hash, a fingerprint from further bits, the number of documents and the largest id.
LINE = np.dtype([("hash", "<u8"), ("print", "<u4"), ("docs", "<u4"), ("doc_id", "<i8")])


def line_hash(line: str) -> tuple[int, int] | None:
    """Hash and fingerprint of a line's key; None for keys too short to be dropped."""
    key = line.strip(WHITE)
    if len(key) < MIN_CHARS:
        return None
    value = xxhash.xxh3_128_intdigest(key.encode().lower())
    return value & (2**64 - 1), value >> 96


class PerfectHash:
    """Numbers distinct hashes from 0 to n - 1.

    Each level gives a bit to the hashes that have a place for themselves and
    passes the others on; a hash's number is the count of bits before its own.
    """

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels
        self.ranks = np.cumsum(np.concatenate([np.zeros(1, np.int64), *levels]))

    @staticmethod
    def _place(hashes: np.ndarray, level: int, size: int) -> np.ndarray:
        mixed = (hashes ^ np.uint64(level * 0x9E3779B97F4A7C15 % 2**64)) * np.uint64(0xBF58476D1CE4E5B9)
        mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0x94D049BB133111EB)
        return ((mixed ^ (mixed >> np.uint64(29))) % np.uint64(size)).astype(np.int64)

    @classmethod
    def build(cls, hashes: np.ndarray) -> PerfectHash:
        levels = []
        while len(hashes):
            size = 2 * len(hashes)
            place = cls._place(hashes, len(levels), size)
            alone = np.bincount(place, minlength=size) == 1
            levels.append(alone)
            hashes = hashes[~alone[place]]
        return cls(levels)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each hash; one that wasn't built in gets -1 or another's number."""
        found, before = np.full(len(hashes), -1), 0
        for level, bits in enumerate(self.levels):
            place = self._place(hashes, level, len(bits))
            new = (found < 0) & bits[place]
            found[new] = self.ranks[before + place[new]]
            before += len(bits)
        return found

    def packed(self) -> tuple[list[int], bytes]:
        return [len(b) for b in self.levels], np.packbits(np.concatenate([*self.levels, np.zeros(0, bool)])).tobytes()

    @classmethod
    def unpacked(cls, sizes: list[int], bits: bytes) -> PerfectHash:
        every = np.unpackbits(np.frombuffer(bits, np.uint8))[: sum(sizes)].astype(bool)
        return cls(np.split(every, np.cumsum(sizes)[:-1]) if sizes else [])


def _merged(lines: np.ndarray) -> np.ndarray:
    """One entry per hash, with the documents added up and the largest id."""
    if not len(lines):
        return lines
    lines = np.sort(lines, order=["hash", "doc_id"])
    last = np.append(lines["hash"][1:] != lines["hash"][:-1], True)
    out = lines[last]
    out["docs"] = np.diff(np.concatenate([[0], np.cumsum(lines["docs"].astype(np.int64))[last]]))
    return out


def _blocks(shards: int, lines: np.ndarray) -> pa.RecordBatch:
    lines = lines[np.argsort(lines["hash"] % np.uint64(shards), kind="stable")]
    shard, at = np.unique((lines["hash"] % np.uint64(shards)).astype(np.int32), return_index=True)
    parts = [part.tobytes() for part in np.split(lines, at[1:])] if len(lines) else []
    return pa.RecordBatch.from_arrays([pa.array(shard, pa.int32()), pa.array(parts, pa.binary())], ["shard", "lines"])


def line_blocks(docs: DataFrame, shards: int) -> DataFrame:
    """``shard, lines``: the distinct long lines of every document, packed by shard."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), strict=True):
                found = {h for h in map(line_hash, text.split("\n")) if h}
                rows += [(*h, 1, NO_ID if doc_id is None else doc_id) for h in found]
            yield _blocks(shards, np.array(rows, LINE))

    return docs.select("doc_id", texts.whole_text().alias("text")).mapInArrow(run, "shard int, lines binary")


INDEX = "shard int, sizes array<int>, bits binary, prints binary, docs binary, keepers binary, common binary"


def build_index(blocks: DataFrame, shards: int, common: int) -> DataFrame:
    """One row per shard: its perfect hash, the arrays it indexes, and its lines in over ``common`` documents."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:  # fewer and shorter blocks before the shuffle
            lines = [np.frombuffer(b, LINE) for b in batch["lines"].to_pylist()]
            yield _blocks(shards, _merged(np.concatenate([*lines, np.zeros(0, LINE)])))

    def build(table: pa.Table) -> pa.Table:
        lines = _merged(np.concatenate([np.frombuffer(b, LINE) for b in table["lines"].to_pylist()]))
        hashed = PerfectHash.build(lines["hash"])
        ordered = np.empty_like(lines)
        ordered[hashed.find(lines["hash"])] = lines
        sizes, bits = hashed.packed()
        often = lines[(lines["docs"] > common) & (lines["docs"] >= MIN_DOCS)]
        row = [table["shard"][0].as_py(), sizes, bits, *(ordered[f].tobytes() for f in ("print", "docs", "doc_id")), often.tobytes()]
        return pa.Table.from_arrays([pa.array([v], t) for v, t in zip(row, (pa.int32(), pa.list_(pa.int32()), *[pa.binary()] * 5), strict=True)], [f.split()[0] for f in INDEX.split(", ")])

    return blocks.mapInArrow(merge, "shard int, lines binary").groupBy("shard").applyInArrow(build, INDEX)


def probe(blocks: DataFrame, index: DataFrame, common: np.ndarray, shards: int) -> DataFrame:
    """``doc_id, hash`` of every line that its document must drop, the ones in ``common`` apart."""

    def rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines = np.concatenate([*(np.frombuffer(b, LINE) for b in batch["lines"].to_pylist()), np.zeros(0, LINE)])
            yield _blocks(shards, lines[~np.isin(lines["hash"], common["hash"])])

    def look_up(lines: pa.Table, shard: pa.Table) -> pa.Table:
        asked = np.concatenate([*(np.frombuffer(b, LINE) for b in lines["lines"].to_pylist()), np.zeros(0, LINE)])
        drop = np.zeros(len(asked), bool)
        for row in shard.to_pylist():
            prints, docs, keepers = (np.frombuffer(row[f], t) for f, t in (("prints", "<u4"), ("docs", "<u4"), ("keepers", "<i8")))
            at = PerfectHash.unpacked(row["sizes"], row["bits"]).find(asked["hash"])
            drop = (at >= 0) & (prints[at] == asked["print"]) & (docs[at] >= MIN_DOCS) & (keepers[at] != asked["doc_id"])
        return pa.table({"doc_id": asked["doc_id"][drop], "hash": asked["hash"][drop].view(np.int64)})

    sent = blocks.mapInArrow(rare, "shard int, lines binary").groupBy("shard")
    return sent.cogroup(index.drop("common").groupBy("shard")).applyInArrow(look_up, "doc_id bigint, hash bigint")


def drop_repeated_lines(docs: DataFrame, shards: int | None = None) -> DataFrame:
    """``docs`` without the repeated lines, with ``_lines`` and ``_dropped``, the counts before and of dropped lines.

    ``n_chars``, where there is one, follows the text. ``shards`` defaults to
    the number of shuffle partitions; a shard's distinct lines must fit in a task.
    """
    spark = docs.sparkSession
    shards = shards or int(spark.conf.get("spark.sql.shuffle.partitions"))
    blocks = materialise(line_blocks(docs, shards), "lines")
    index = materialise(build_index(blocks, shards, docs.count() // COMMON), "line-index")
    # Each document has few lines, so few lines can be in so large a share of the documents.
    packed = [r["common"] for r in index.select("common").collect()]
    common = np.concatenate([*(np.frombuffer(bytes(b), LINE) for b in packed), np.zeros(0, LINE)])
    keepers = dict(zip(common["hash"].tolist(), common["doc_id"].tolist(), strict=True))
    dropped = probe(blocks, index, common, shards).groupBy(F.col("doc_id").alias("_id")).agg(F.collect_set("hash").alias("_drop"))
    listed = materialise(dropped, "dropped-lines")
    # Few documents lose such lines, and only their texts are shuffled.
    own_id = F.coalesce("doc_id", F.lit(NO_ID))
    maybe, rest = split_listed(docs, own_id, listed.select("_id"))
    joined = maybe.join(listed, own_id == F.col("_id"), "left").drop("_id").unionByName(rest.withColumn("_drop", F.lit(None).cast("array<bigint>")))

    names = docs.columns

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, counts = [], []
            for doc_id, text, drop in zip(*(batch[c].to_pylist() for c in ("doc_id", "text", "_drop")), strict=True):
                own, drop = NO_ID if doc_id is None else doc_id, {h % 2**64 for h in drop or ()}
                lines = (text or "").split("\n")
                stay = []
                for line in lines:
                    h = line_hash(line)
                    if h is None or (h[0] not in drop and keepers.get(h[0], own) == own):
                        stay.append(line)
                kept.append(text if len(stay) == len(lines) else "\n".join(stay))
                counts.append((len(lines), len(lines) - len(stay)))
            before, gone = zip(*counts, strict=True) if counts else ((), ())
            changed = {"text": pa.array(kept, pa.string())}
            columns = [changed.get(c, batch[c]) for c in names]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(before, pa.int64()), pa.array(gone, pa.int64())], [*names, "_lines", "_dropped"])

    types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    out = joined.mapInArrow(rewrite, f"{types}, _lines bigint, _dropped bigint")
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.when(F.col("_dropped") > 0, F.length("text")).otherwise(F.col("n_chars")).cast("long"))
    return out


def document_lines(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per document of ``documents``: its lines, the dropped ones, and a digest of the text that stays."""
    kept = drop_repeated_lines(texts.read_documents(spark, table_dir).select("doc_id", "text"))
    return kept.select("doc_id", F.col("_lines").alias("n_lines"), F.col("_dropped").alias("n_dropped"), F.sha2(texts.whole_text(), 256).alias("kept_sha256"))
