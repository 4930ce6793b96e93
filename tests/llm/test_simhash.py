"""Near duplicates by fingerprint, against all pairs on rows made up for the test."""

from __future__ import annotations

import random

import numpy as np
import xxhash

from salesmart.llm import simhash


def plain_fingerprint(text, words=4):
    found = [w for w in "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").translate(dict.fromkeys(range(9, 14), 32)).split(" ") if w]
    if not found:
        return 0
    hashes = [xxhash.xxh64(" ".join(found[k : k + words]), seed=42).intdigest() for k in range(max(1, len(found) - words + 1))]
    return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))


def classes(prints):
    """Smallest member that each fingerprint reaches over links of at most four bits."""
    parent = {p: p for p in prints}

    def root(p):
        while parent[p] != p:
            p = parent[p]
        return p

    for a in parent:
        for b in parent:
            if a < b and (a ^ b).bit_count() <= 4:
                x, y = sorted((root(a), root(b)))
                parent[y] = x
    return {p: root(p) for p in parent}


def test_links_match_all_pairs(spark):
    draw = random.Random(3)
    prints = {0, 1, 2**63, 2**64 - 1}
    for _ in range(12):
        at = draw.getrandbits(64)
        for _ in range(25):  # chains and dense families
            prints.add(at)
            at ^= sum({1 << draw.randrange(64) for _ in range(draw.choice([1, 2, 4, 5, 6]))})
    table = spark.createDataFrame([(int(np.uint64(p).view(np.int64)),) for p in prints], "bits long")
    want = classes(prints)
    for groups in (4, 7):
        got = [(int(np.int64(r.a).view(np.uint64)), int(np.int64(r.b).view(np.uint64))) for r in simhash.linked(table, groups).collect()]
        assert all(a != b for a, b in got) and len(got) < 40 * len(prints)
        reached = {p: p for p in prints}
        for _ in prints:
            for a, b in got:
                reached[a] = min(reached[a], reached[b])
        assert reached == want


def test_documents(spark):
    draw = random.Random(1)
    word = lambda: "".join(draw.choices("abcdefgh", k=5))
    base = [word() for _ in range(400)]
    rows = []
    for k in range(30):
        text = list(base)
        for _ in range(k % 4):
            text[draw.randrange(400)] = word()
        rows.append((100 - k, "\t".join(text).upper() if k % 2 else " ".join(text)))
    rows += [(k, " ".join(word() for _ in range(50))) for k in range(200, 220)]
    rows += [(7, None), (8, ""), (9, " \n"), (5, "two Words"), (None, "two\x0bwords"), (5, "two words"), (None, "É only rows without an id hold this")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, fingerprint string")
    got = sorted((r.doc_id is None, r.doc_id or 0, r.fingerprint, r.component_id or 0) for r in simhash.near_duplicates(docs).collect())
    prints = [plain_fingerprint(t) for _, t in rows]
    part = classes(set(prints))
    least = {}
    for (i, _), p in zip(rows, prints, strict=True):
        if i is not None:
            least[part[p]] = min(i, least.get(part[p], i))
    assert got == sorted((i is None, i or 0, f"{p:016x}", least.get(part[p], 0)) for (i, _), p in zip(rows, prints, strict=True))


def test_no_documents(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_long_texts_are_counted_in_parts(monkeypatch):
    text = " ".join(str(k * k % 977) for k in range(3000))
    whole = simhash.simhash(text)
    monkeypatch.setattr(simhash, "HASHES", 100)
    assert simhash.simhash(text) == whole == plain_fingerprint(text)
