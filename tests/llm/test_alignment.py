"""Token alignment against a plain count of overlapping tokens, on texts made up for the test."""

from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict

import pytest
from tokenizers import Tokenizer

from salesmart.llm import alignment

TEXTS = [
    "The licence of this programme", "It's  12,50 €\n\n for you", "naïve 漢字 \U0001f600 text", " leading space", "trailing  ",
    "<|endoftext|> and </s> are plain", "a▁b", "x" * 50, "tab\there", "The licence of this programme", "", None, "\r\n", "\x00 zero", "ﬁne print", "Zebra",
]


def token_spans(text, folder):
    """Ids with their byte ranges, from either library's own view of its tokens."""
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    model, a_bytes, b_bytes = alignment.vocabularies(folder)
    data = (" " + text).encode()
    sides = []
    for ids, table in ((first.encode(" " + text, add_special_tokens=False).ids, a_bytes), (model.encode(text), b_bytes)):
        at, spans = 0, []
        for k in ids:
            spans.append((k, at, at + len(table[k])))
            at += len(table[k])
        if b"".join(table[k] for k in ids) != data:
            return None
        sides.append(spans)
    return sides


def groups(a, b):
    both = sorted({e for *_, e in a} & {e for *_, e in b})
    parts, start = [], 0
    for end in both:
        parts.append("|".join(",".join(str(k) for k, s, e in side if start <= s and e <= end) for side in (a, b)))
        start = end
    return parts


@pytest.mark.parametrize("block", [3, 4000])
def test_alignment(spark, monkeypatch, block):
    monkeypatch.setattr(alignment, "BLOCK_TEXTS", block)
    folder = os.environ["TOKENIZER_DIR"]
    found = [token_spans(t, folder) if t else None for t in TEXTS]
    links = [[(i, j) for i, s, e in f[0] for j, u, v in f[1] if s < v and u < e] if f else [] for f in found]
    counts = Counter(pair for doc in links for pair in doc)
    most = defaultdict(int)
    for (_, j), times in counts.items():
        most[j] = max(most[j], times)
    docs = spark.createDataFrame([(k if k else None, t, 1) for k, t in enumerate(TEXTS)], "doc_id long, text string, n_a int").coalesce(1)
    got = {r.doc_id: r for r in alignment.align_documents(docs, folder).collect()}
    assert len(got) == len(TEXTS)
    for k, (sides, own) in enumerate(zip(found, links, strict=True)):
        r = got[k if k else None]
        if not sides:
            assert tuple(r)[1:] == (0, 0, 0, 0, 0, 0, "")
            continue
        parts = groups(*sides)
        assert (r.n_a, r.n_b, r.n_groups, r.n_links) == (len(sides[0]), len(sides[1]), len(parts), len(own))
        assert r.groups_sha256 == hashlib.sha256(";".join(parts).encode()).hexdigest()
        assert r.n_best == sum(counts[p] == most[p[1]] for p in own) and r.count_sum == sum(counts[p] for p in own)
    assert sum(f is not None for f in found) >= 8


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.align_documents(docs, os.environ["TOKENIZER_DIR"]).collect() == []
    only_empty = spark.createDataFrame([(1, None), (1, "")], "doc_id long, text string")
    assert alignment.align_documents(only_empty, os.environ["TOKENIZER_DIR"]).count() == 2
