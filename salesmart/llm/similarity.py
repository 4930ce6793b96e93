"""Near-duplicate documents by an exact Jaccard join on word shingles.

1. *Shared shingles.* A document can only be similar to another if enough of
   its shingles occur elsewhere. Packed blocks of shingle hashes are sorted by
   shard to find the shingles that at least two documents have; most documents
   end here. Documents with equal sets are then collapsed into one.
2. *Grouped prefix join.* With shingles ordered from rare to common, similar
   sets share one in a short prefix. Sets with the same prefix and size form a
   group, and only groups are joined on prefix shingles.
3. *Links.* Every set is first compared with the most typical set of its group
   and of each prefix shingle, which already connects large families of copies.
   The remaining group pairs are expanded to the members that are still
   unconnected, and these are compared in full. So no family emits all of its
   pairs, and no link between two components is missed.

Null or empty texts have no shingles and link with nothing. Rows without an id
belong to the class of their text. Rows may repeat: each gives one row.
Shingles and sets are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm import texts
from salesmart.llm.membership import split_listed
from salesmart.operators.graph import connected_components
from salesmart.session import materialise

WORDS = 5
# Similar means: intersection / union >= PERCENT / 100.
PERCENT = 75
BLOCK_DOCS = 500
PART_BYTES = 1 << 20
# Shingles that a shard compares, about; their number decides how many shards there are.
SHARD_SHINGLES = 1 << 21
COUNT = np.dtype([("key", "<i8"), ("times", "<u4")])


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


FACTOR = 0x9E3779B97F4A7C15
# Per byte: a random number for A-Z in lower case and all other characters, 0 for white space.
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint64)
IS_GAP = np.isin(np.arange(256), [32, *range(9, 14)])
CODES = np.where(IS_GAP, np.uint64(0), _mix((LOWER + np.uint64(1)) * np.uint64(FACTOR)))


@lru_cache(maxsize=2)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of FACTOR and of its inverse, modulo 2**64, up to 2**bits."""
    return tuple(np.multiply.accumulate(np.array([1] + [f] * (1 << bits), np.uint64)) for f in (FACTOR, pow(FACTOR, -1, 2**64)))


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash of each word, in order."""
    data, found, at = np.frombuffer(text, np.uint8), [], 0
    while at < len(data):
        end = at + PART_BYTES
        while end < len(data) and not IS_GAP[data[end]]:  # parts end at white space
            end += 1
        part = data[at:end]
        powers, inverse = _powers(max(14, len(part).bit_length()))
        edges = np.diff(np.concatenate([[True], IS_GAP[part], [True]]).astype(np.int8))
        starts, ends = np.flatnonzero(edges < 0), np.flatnonzero(edges > 0)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(CODES[part] * powers[: len(part)], dtype=np.uint64)])
        found.append(_mix((sums[ends] - sums[starts]) * inverse[starts]))
        at = end
    return np.concatenate(found) if found else np.zeros(0, np.uint64)


def shingles(text: str | None, words: int = WORDS) -> np.ndarray:
    """Sorted hashes of the distinct shingles; a text of fewer words is one shingle."""
    found = word_hashes((text or "").encode())
    if not len(found):
        return found
    width = min(words, len(found))
    total = np.full(len(found) - width + 1, width, np.uint64)
    for k in range(width):
        total = total * np.uint64(FACTOR) + found[k : len(found) - width + 1 + k]
    return np.unique(_mix(total))


def digest(tokens: np.ndarray) -> int:
    """64 bits that depend on the set alone."""
    return int(_mix(tokens ^ np.uint64(FACTOR)).sum(dtype=np.uint64).view(np.int64))


def shingle_sets(docs: DataFrame, words: int, with_tokens: bool = False) -> DataFrame:
    """``doc_id``, the size ``n`` of its set, the set's ``key``, and the set itself if asked for."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_DOCS):
                part = batch.slice(at, BLOCK_DOCS)
                sets = [shingles(t, words) for t in part["text"].to_pylist()]
                ends = np.cumsum([0, *map(len, sets)])
                columns = [part["doc_id"], pa.array(np.diff(ends), pa.int64()), pa.array(map(digest, sets), pa.int64())]
                if with_tokens:
                    columns.append(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(sets).view(np.int64))))
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n", "key", "tokens"][: len(columns)])

    schema = "doc_id bigint, n bigint, key bigint" + ", tokens array<bigint>" * with_tokens
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, schema)


def shared_shingles(docs: DataFrame, words: int, shards: int) -> DataFrame:
    """``key, shared``: how many shingles of a set other sets have too, at least.

    Shingles travel as 32 bits, in blocks of documents, to the shard that
    further bits name; two that agree in all of these only make ``shared``
    larger. A set that several documents have is sent once a block and counted once.
    """

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_DOCS):
                sets = {digest(s): s for s in (shingles(t, words) for t in batch["text"].slice(at, BLOCK_DOCS).to_pylist())}
                token = np.concatenate([*sets.values(), np.zeros(0, np.uint64)])
                doc = np.repeat(np.arange(len(sets), dtype="<u2"), [len(s) for s in sets.values()])
                shard = ((token >> np.uint64(32)) % np.uint64(shards)).astype(np.int32)
                order = np.argsort(shard, kind="stable")
                token, doc = token[order].astype("<u4"), doc[order]
                found, starts = np.unique(shard[order], return_index=True)
                keys = np.array(list(sets), "<i8").tobytes()
                parts = [(keys, t.tobytes(), d.tobytes()) for t, d in zip(np.split(token, starts[1:]), np.split(doc, starts[1:]), strict=True)][: len(found)]
                columns = [found, *(list(zip(*parts, strict=True)) or [()] * 3)]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int32(), *[pa.binary()] * 3), strict=True)], ["shard", "keys", "tokens", "docs"])

    def count(table: pa.Table) -> pa.Table:
        blocks = []
        for keys, tokens, docs in zip(*(table[c].to_pylist() for c in ("keys", "tokens", "docs")), strict=True):
            blocks.append((np.frombuffer(keys, "<i8")[np.frombuffer(docs, "<u2")], np.frombuffer(tokens, "<u4")))
        pairs = np.empty(sum(len(t) for _, t in blocks), [("token", "<u4"), ("key", "<i8")])
        pairs["key"], pairs["token"] = (np.concatenate([b[k] for b in blocks]) for k in (0, 1))
        order = np.argsort(pairs["token"], kind="stable")
        token = pairs["token"][order]
        same = np.concatenate([[False], token[1:] == token[:-1], [False]])
        pairs = np.unique(pairs[order[same[1:] | same[:-1]]])  # shingles sent more than once, once for each set
        same = np.concatenate([[False], pairs["token"][1:] == pairs["token"][:-1], [False]])
        keys, times = np.unique(pairs["key"][same[1:] | same[:-1]], return_counts=True)
        # Counts of one set come from many shards, so they go packed to the shard that the set's key names.
        found = np.empty(len(keys), COUNT)
        found["key"], found["times"] = keys, times
        to = (keys % shards).astype(np.int32)
        order = np.argsort(to, kind="stable")
        target, starts = np.unique(to[order], return_index=True)
        packed = [part.tobytes() for part in np.split(found[order], starts[1:])][: len(target)]
        return pa.table([pa.array(target, pa.int32()), pa.array(packed, pa.binary())], ["shard", "counts"])

    def add(table: pa.Table) -> pa.Table:
        found = np.sort(np.concatenate([np.frombuffer(p, COUNT) for p in table["counts"].to_pylist()]), order="key")
        keys, starts = np.unique(found["key"], return_index=True)
        return pa.table({"key": keys, "shared": np.add.reduceat(found["times"].astype(np.int64), starts)})

    sent = docs.select("text").mapInArrow(send, "shard int, keys binary, tokens binary, docs binary")
    counted = sent.groupBy("shard").applyInArrow(count, "shard int, counts binary")
    return counted.groupBy("shard").applyInArrow(add, "key bigint, shared bigint")


def least_overlap(n: Column) -> Column:
    """Shingles that a set of ``n`` shares with any set similar to it, at least."""
    return F.ceil(n * PERCENT / 100)


def similar(common: Column, n: Column, other_n: Column) -> Column:
    return 100 * common >= PERCENT * (n + other_n - common)


def candidate_sets(docs: DataFrame, sets: DataFrame, words: int, shards: int) -> DataFrame:
    """``key, n, tokens`` of the distinct sets that share enough with others to have a similar one."""
    distinct = sets.filter("n > 0").groupBy("key", "n").agg(F.min("doc_id").alias("_id"))
    enough = distinct.join(shared_shingles(docs, words, shards), "key").filter(F.col("shared") >= least_overlap(F.col("n")))
    chosen = materialise(enough.select(F.col("key").alias("_key"), "_id"), "similarity-candidates")
    rows = docs.select("doc_id", "text").join(chosen.select("_id").distinct(), F.col("doc_id") == F.col("_id"), "left_semi")
    found = shingle_sets(rows, words, with_tokens=True)
    held = found.join(chosen, (F.col("key") == F.col("_key")) & (F.col("doc_id") == F.col("_id")), "left_semi")
    return materialise(held.select("key", "n", "tokens").dropDuplicates(["key"]), "similarity-sets")


def with_prefixes(sets: DataFrame) -> DataFrame:
    """``key, n, shared, prefix``: similar sets have a prefix shingle in common.

    Shingles that no other set has come first in the order and join nothing,
    so the prefix keeps only what is left of its length after them.
    """
    spread = sets.select("key", "n", F.explode("tokens").alias("token"))
    common = spread.groupBy("token").count().filter("count > 1")
    ordered = spread.join(common, "token").groupBy("key", "n").agg(F.array_sort(F.collect_list(F.struct("count", "token"))).alias("ordered"))
    length = F.size("ordered") - least_overlap(F.col("n")) + 1
    kept = ordered.filter(length > 0)
    return kept.select("key", "n", F.size("ordered").alias("shared"), F.slice("ordered.token", 1, length.cast("int")).alias("prefix"))


def links(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The similar ones among ``pairs`` (``a, b``), in both directions."""
    side = lambda name: sets.select(F.col("key").alias(name), F.col("n").alias(f"n_{name}"), F.col("tokens").alias(f"t_{name}"))
    common = F.size(F.array_intersect("t_a", "t_b"))
    found = pairs.join(side("a"), "a").join(side("b"), "b").filter(similar(common, F.col("n_a"), F.col("n_b")))
    both = F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))
    return found.select(F.inline(both))


def similar_sets(sets: DataFrame) -> DataFrame:
    """``node, component`` of the sets that have a similar one among ``sets``."""
    prefixed = materialise(with_prefixes(sets), "similarity-prefixes")
    grouped = prefixed.groupBy("n", "prefix").agg(F.min("key").alias("group"), F.max("shared").alias("shared"))
    grouped = materialise(grouped, "similarity-groups")
    members = materialise(prefixed.join(grouped.drop("shared"), ["n", "prefix"]).select("key", "group"), "similarity-members")
    postings = grouped.select("group", "n", "shared", F.posexplode("prefix").alias("at", "token"))

    # The most typical set of a shingle has the fewest shingles of its own.
    typical = postings.groupBy("token").agg(F.max(F.struct(F.col("shared") / F.col("n"), "n", "shared", "group")).alias("hub"))
    hub = {f"hub_{c}": F.col(f"hub.{c}") for c in ("n", "shared", "group")}
    reach = F.least("shared", "hub_shared")
    to_hub = postings.join(typical.withColumns(hub).drop("hub"), "token").filter((F.col("group") != F.col("hub_group")) & similar(reach, F.col("n"), F.col("hub_n")))
    # One comparison for each group, with the most typical of its hubs; what that leaves unconnected is joined below.
    best = to_hub.groupBy("group").agg(F.max(F.struct(F.col("hub_shared") / F.col("hub_n"), "hub_group")).alias("hub"))
    stars = best.select(F.col("group").alias("a"), F.col("hub.hub_group").alias("b")).unionByName(
        members.filter("key != group").select(F.col("key").alias("a"), F.col("group").alias("b"))
    )
    linked = materialise(links(materialise(stars.distinct(), "similarity-pairs"), sets), "similarity-links")
    nodes = members.select(F.col("key").alias("node"))
    parts = connected_components(nodes, linked)

    # What may still be linked: members of groups that meet in a shingle, but lie in different components.
    placed = materialise(members.join(parts, F.col("key") == F.col("node")).select("key", "group", "component"), "similarity-members")
    spans = placed.groupBy("group").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    left = postings.join(spans, "group")
    right = left.select("token", *(F.col(c).alias(f"{c}_b") for c in ("group", "n", "shared", "at", "low", "high")))
    one = (F.col("low") == F.col("high_b")) & (F.col("high") == F.col("low_b")) & (F.col("low") == F.col("high"))
    # For two given sizes the prefixes can be shorter: they end where too few shingles are left to be similar.
    needed = F.ceil((F.col("n") + F.col("n_b")) * PERCENT / (100 + PERCENT))
    early = (F.col("shared") - F.col("at") >= needed) & (F.col("shared_b") - F.col("at_b") >= needed)
    close = left.join(right, "token").filter((F.col("group") <= F.col("group_b")) & ~one & early)
    first = placed.select("group", F.col("key").alias("a"), F.col("component").alias("_a"))
    second = placed.select(F.col("group").alias("group_b"), F.col("key").alias("b"), F.col("component").alias("_b"))
    apart = (F.col("_a") != F.col("_b")) & ((F.col("group") != F.col("group_b")) | (F.col("a") < F.col("b")))
    rest = close.select("group", "group_b").distinct().join(first, "group").join(second, "group_b").filter(apart).select("a", "b")
    # Stored first: otherwise the joins with the sets may be planned before pairs within a component are dropped.
    more = materialise(links(materialise(rest, "similarity-pairs"), sets), "similarity-links")
    if not more.head(1):
        return parts
    # Many of these links join the same two components, so whole components are connected, not their members.
    of = lambda name: parts.select(F.col("node").alias(name), F.col("component").alias(f"_{name}"))
    between = more.join(of("a"), "a").join(of("b"), "b").select(F.col("_a").alias("a"), F.col("_b").alias("b")).distinct()
    wider = connected_components(parts.select(F.col("component").alias("node")), materialise(between, "similarity-links"))
    return parts.join(wider.select(F.col("node").alias("component"), F.col("component").alias("_wider")), "component").select("node", F.col("_wider").alias("component"))


def near_duplicates(docs: DataFrame, words: int = WORDS, shards: int | None = None) -> DataFrame:
    """``doc_id, n_shingles, component_id`` of every row; ``component_id`` is the smallest id reachable by links.

    ``shards`` defaults to as many as keep each to some two million shingles.
    """
    sets = materialise(shingle_sets(docs, words), "shingle-sets")
    shards = shards or 1 + (sets.agg(F.sum("n")).first()[0] or 0) // SHARD_SHINGLES
    joined = similar_sets(candidate_sets(docs, sets, words, shards))
    # One row per distinct set, with the smallest id that has it, then the smallest in its component.
    smallest = sets.filter("n > 0").groupBy("key").agg(F.min("doc_id").alias("_first")).join(joined, F.col("key") == F.col("node"), "left")
    named = materialise(smallest.select("key", "_first", "component"), "similarity-names")
    ids = named.filter("component IS NOT NULL").groupBy("component").agg(F.min("_first").alias("_least"))
    classes = named.join(ids, "component", "left").select("key", F.coalesce("_least", "_first").alias("_class"))
    own = F.when(F.col("n") == 0, F.col("doc_id")).otherwise(F.col("_class"))
    return sets.join(classes, "key", "left").select("doc_id", F.col("n").alias("n_shingles"), own.alias("component_id"))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` without the near duplicates: of each component the row with the smallest id stays.

    Documents without words stay. Rows are told apart by a key of their own, so ids may be
    null or repeat; a row without an id stays only if no other row of its component has one.
    """
    # A key made of the row itself, so that no copy of the texts is needed to tell rows apart.
    rows = docs.withColumn("_row", F.xxhash64(F.col("doc_id").isNull(), "doc_id", texts.whole_text()))
    classes = materialise(near_duplicates(rows.select(F.col("_row").alias("doc_id"), "text")).filter("n_shingles > 0"), "row-classes")
    grouped = classes.groupBy(F.col("doc_id").alias("_row"), "component_id").count()
    named = grouped.join(rows.select("_row", "doc_id").distinct(), "_row")
    order = F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "_row")
    stay = named.groupBy("component_id").agg(F.min(order)["_row"].alias("_first"))
    # Few rows go; of those that stay, only equal ones need attention.
    stays = F.col("_row") == F.col("_first")
    listed = named.join(stay, "component_id").filter(~stays | (F.col("count") > 1)).select(F.col("_row").alias("_listed"), stays.alias("_stays"))
    listed = materialise(listed, "near-duplicates")
    maybe, rest = split_listed(rows, F.col("_row"), listed.select("_listed"))
    found = maybe.join(listed, F.col("_row") == F.col("_listed"), "left")
    others, equal = found.filter("_stays IS NULL"), found.filter("_stays").dropDuplicates(["_row"])
    return rest.unionByName(others.select(*rows.columns)).unionByName(equal.select(*rows.columns)).select(*docs.columns)


def document_components(spark: SparkSession, table_dir: str) -> DataFrame:
    """Near-duplicate classes of all ``documents``."""
    return near_duplicates(texts.read_documents(spark, table_dir))
