"""Operators that compare, encode or place whole collections, against plain Python on rows made up for the test."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from salesmart.llm import byte_bpe, fingerprints, languages, line_dedup, packing, similarity
from salesmart.llm.membership import split_listed


def prose(seed: int, n: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choices("abcdefgh", k=4)) for _ in range(n)]


@pytest.fixture(scope="module")
def copies():
    """Exact and near copies of a few texts, chains of edits, and odd rows."""
    rows, draw = [], random.Random(5)
    for family in range(6):
        base = prose(family, 60 + 20 * family)
        for _ in range(12):
            words = list(base)
            for _ in range(draw.choice([0, 0, 1, 2, 3])):
                words[draw.randrange(len(words))] = draw.choice(["new", "word", "here"])
            rows.append(" ".join(words[: len(words) - draw.choice([0, 0, 5, 15])]))
    rows += ["", None, " \n", "two words", "Two  WORDS", "É two words", *[" ".join(prose(99 + k, 40)) for k in range(20)]]
    return list(enumerate(rows, 10))


def shingle_set(text):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").translate({9: 32, 10: 32, 11: 32, 12: 32, 13: 32}).split(" ")
    words = [w for w in words if w]
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def test_components_match_all_pairs(spark, copies):
    sets = {i: shingle_set(t) for i, t in copies}
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in sets:
        for j in sets:
            both = len(sets[i] & sets[j])
            if i < j and both and 100 * both >= 75 * len(sets[i] | sets[j]):
                a, b = sorted((root(i), root(j)))
                parent[b] = a
    docs = spark.createDataFrame([(i, t, 1) for i, t in copies], "doc_id long, text string, n int")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similarity.near_duplicates(docs, shards=3).collect()}
    assert got == {i: (len(s), root(i)) for i, s in sets.items()}
    kept = {r.doc_id for r in similarity.keep_one_of_each(docs).collect()}
    assert kept == {i for i in sets if root(i) == i}


def test_copies_go_whatever_their_ids(spark):
    a, b, c = (" ".join(prose(k, 40)) for k in (1, 2, 3))
    rows = [(None, a), (None, a), (7, b), (7, b), (7, c), (3, c), (None, b + " more"), (None, None)]
    kept = similarity.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {tuple(r) for r in kept} == {(None, a), (7, b), (3, c), (None, None)} and len(kept) == 4


def test_words_of_long_texts(monkeypatch):
    text = " ".join(prose(1, 500)) + " " + "x" * 300 + "\tEnd"
    whole = similarity.word_hashes(text.encode())
    monkeypatch.setattr(similarity, "PART_BYTES", 64)
    assert len(whole) == 502 and (similarity.word_hashes(text.encode()) == whole).all()


def test_lines_match_plain_rule(spark):
    common, rare = "This line of the licence is repeated in many documents.", "This one is long as well, but only four documents hold it."
    rows = [(i, f"own {i}\n  {common.upper() if i % 2 else common}\t\n" + (rare if i < 4 else "short")) for i in range(12)]
    rows += [(20, None), (21, ""), (22, common + "\n" + common), (None, common), (5, "again " + common)]
    docs = spark.createDataFrame([(i, t, len(t or ""), 3) for i, t in rows], "doc_id long, text string, n_chars long, docs int")
    got = {(r.doc_id, r._lines): r for r in line_dedup.drop_repeated_lines(docs, shards=3).collect()}
    assert len(got) == len(rows)
    assert all(got[i, 3].text == f"own {i}\n" + (rare if i < 4 else "short") and got[i, 3]._dropped == 1 for i in range(12))
    assert got[20, 1].text is None and got[22, 2].text == common + "\n" + common
    assert got[None, 1].text == "" and got[None, 1].n_chars == 0


def test_lines_match_brute_force(spark):
    """Digests of what stays, on made-up documents that share lines of all lengths."""
    draw = random.Random(8)
    pool = [" " * draw.randrange(3) + "x" * draw.choice([5, 39, 40, 60]) + str(k % 25) for k in range(60)] + ["", "\t"]
    rows = [(k, "\n".join(draw.choices(pool, k=draw.randrange(9)))) for k in range(150)]
    key = lambda line: "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in line.strip(" \t\n\v\f\r"))
    held = defaultdict(set)
    for i, text in rows:
        for line in text.split("\n"):
            held[key(line)].add(i)
    drops = lambda i, line: len(key(line)) >= 40 and len(held[key(line)]) >= 5 and i != max(held[key(line)])
    want = {i: "\n".join(line for line in text.split("\n") if not drops(i, line)) for i, text in rows}
    got = line_dedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in got} == want and sum(r._dropped > 0 for r in got) > 20


def test_listed_rows_are_never_missed(spark):
    rows = spark.range(50_000)
    maybe, rest = split_listed(rows, F.col("id"), rows.filter("id % 7 = 0"))
    assert rest.filter("id % 7 = 0").count() == 0
    assert maybe.count() + rest.count() == 50_000 and maybe.count() < 7200
    nothing, all_rows = split_listed(rows, F.col("id"), rows.limit(0))
    assert nothing.count() == 0 and all_rows.count() == 50_000


def test_perfect_hash_numbers_every_line():
    hashes = np.unique(np.random.default_rng(1).integers(0, 2**63, 5000, dtype=np.uint64))
    sizes, bits = line_dedup.PerfectHash.build(hashes).packed()
    assert sorted(line_dedup.PerfectHash.unpacked(sizes, bits).find(hashes)) == list(range(len(hashes)))


def test_encoding_round_trip_and_chunks(spark):
    folder = os.environ["TOKENIZER_DIR"]
    ordinary, _ = byte_bpe.encodings(folder)
    texts = ["it's we'll\n\n  'tis " * 60, "é ü  漢字 z  " * 70, "a" * 900 + "  x y" * 50, "", None, "short", "<|endoftext|>", " " * 700 + "b"]
    docs = spark.createDataFrame([(k, t, 0) for k, t in enumerate(texts)] + [(5, "short", 0), (None, "no id", 0)], "doc_id long, text string, ids int")
    encoded = byte_bpe.encode_documents(docs, folder, chunk=200, overlap=50)
    rows = byte_bpe.decode_documents(encoded, folder).collect()
    assert len(rows) == docs.count()
    for r in rows:
        text = "no id" if r.doc_id is None else texts[r.doc_id] or ""
        assert r.ids == ordinary.encode_ordinary(text) and bytes(r.bytes).decode() == text


def test_very_long_white_space():
    folder = os.environ["TOKENIZER_DIR"]
    ids = byte_bpe.encode("a" + " " * 1_000_000 + "b", folder)
    assert byte_bpe.encodings(folder)[0].decode(ids.tolist()) == "a" + " " * 1_000_000 + "b"


def test_ids_equal_the_other_library():
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    other = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    other.encode_special_tokens = True
    for text in ["it's  we'll\n\n x", "<|endoftext|> é 漢字 12,5", "  " * 30 + "b"]:
        assert other.encode(text, add_special_tokens=False).ids == byte_bpe.encode(text, folder).tolist()


def test_packing_places_every_token(spark):
    folder = os.environ["TOKENIZER_DIR"]
    texts = [" ".join(prose(k, (k * 37) % 90)) for k in range(120)] + ["", None, "same"]
    docs = spark.createDataFrame([(k, t, 1) for k, t in enumerate(texts)] + [(122, "same", 1)], "doc_id long, text string, offset int")
    rows = packing.pack_documents(docs, folder, capacity=64).collect()
    held, total = defaultdict(list), 0
    for r in rows:
        ids = [*byte_bpe.encode(texts[r.doc_id] or "", folder).tolist(), packing.END_TOKEN]
        part = np.array(ids[r.start : r.start + r.length], "<u4")
        assert len(part) == r.length and zlib.crc32(part.tobytes()) == r.ids_crc32 and (r.length == 64 or r.piece == 0)
        held[r.sequence_id].append((r.offset, r.length))
        total += r.length
    assert total == sum(len(byte_bpe.encode(t or "", folder)) + 1 for t in [*texts, "same"])
    for places in held.values():
        ends = np.cumsum([length for _, length in sorted(places)])
        assert [at for at, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 64
    assert len(held) <= 1.05 * total / 64 + 1


def test_layouts_hold_all_pieces():
    lengths = {10: 7, 6: 5, 4: 9, 3: 2, 1: 30}
    plan = packing.layouts(lengths, 10)
    assert {k: sum(layout.count(k) * n for layout, n in plan) for k in lengths} == lengths
    assert all(sum(layout) <= 10 for layout, _ in plan) and sum(n for _, n in plan) <= 18


def test_fingerprints_add_up(spark):
    a, b = "First part here.\nSecond part.", "Third one.\nAnd a fourth."
    rows = [(1, a + "\n" + b), (2, b + "\n" + a), (3, a), (4, b), (5, ""), (6, None), (7, a)]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, vector int")
    table = fingerprints.fingerprint(docs, ["doc_id"])
    got = {r.doc_id: r for r in table.collect()}
    assert got[1].fingerprint == got[2].fingerprint != got[3].fingerprint == got[7].fingerprint and got[5].fingerprint == got[6].fingerprint
    pair = table.filter("doc_id = 3").select(F.col("vector").alias("x")).crossJoin(table.filter("doc_id = 4").select(F.col("vector").alias("y")))
    r = pair.select(fingerprints.combine(F.col("x"), F.col("y")).alias("sum"), fingerprints.likeness(F.col("x"), F.col("y")).alias("far"), fingerprints.likeness(F.col("x"), F.col("x")).alias("same")).head()
    assert r["sum"] == got[1].vector and r["same"] == 1.0 and 0 <= r["far"] < 0.5


def test_fingerprints_of_many_equal_lines(spark):
    rows = [(f"{line}{n}", f"{line} line.\n" * n) for line in ("one", "another") for n in (2048, 3000, 4096)]
    rows += [("half", "one line.\n" * 1500 + "another line.\n" * 1500), ("empty", "")]
    table = fingerprints.fingerprint(spark.createDataFrame(rows, "id string, text string"), ["id"])
    assert table.select("fingerprint").distinct().count() == len(rows)
    pair = table.filter("id = 'one3000'").select(F.col("vector").alias("x")).crossJoin(table.filter("id = 'half'").select(F.col("vector").alias("y")))
    r = pair.select(fingerprints.likeness(F.col("x"), F.col("y")).alias("near"), fingerprints.combine(F.col("x"), F.col("x"), -1).alias("none")).head()
    assert r.near > 0.5 and set(r.none) == {0}


def test_edits_of_texts_without_sentences_stay_local(spark):
    words = prose(4, 400)
    for k, (text, edited) in enumerate([
        (" ".join(words), " ".join([*words[:200], *prose(5, 200)])),
        (" ".join(words), " ".join(["new", *words])),
        ("word " * 400, "word " * 200 + " ".join(prose(5, 200))),
        ("".join(words), "".join([*words[:200], *prose(5, 200)])),
    ]):
        table = fingerprints.fingerprint(spark.createDataFrame([(0, text), (1, edited)], "id int, text string"), ["id"])
        x, y = (table.filter(f"id = {i}").select(F.col("vector").alias(n)) for i, n in enumerate("xy"))
        assert x.crossJoin(y).select(fingerprints.likeness(F.col("x"), F.col("y"))).head()[0] > 0.3, k


def test_language_of_held_out_texts(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    found = languages.predict(docs.filter(languages.held_out()), languages.learn(docs.filter(~languages.held_out())))
    right = found.join(docs.select("doc_id", "lang"), "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right >= 0.98


def test_languages_of_odd_rows(spark):
    known = spark.createDataFrame([("the cat sat on the mat", "en"), ("die Katze und der Hund", "de"), (None, "en"), ("12", None)], "text string, lang string")
    model = languages.learn(known)
    rows = [(1, "the dog"), (2, "Hunde und Katzen"), (3, None), (4, "12 !"), (5, "x" * 100_000), (None, "the")]
    got = {r.doc_id: r for r in languages.predict(spark.createDataFrame(rows, "doc_id long, text string"), model).collect()}
    assert got[1].lang_pred == "en" and got[2].lang_pred == "de" and got[3].lang_pred == got[4].lang_pred == "und"
    assert all(0 <= r.score <= 1 for r in got.values())
    assert languages.learn(known.limit(0)).predict("the") == ("und", 0.0)


def test_all_of_a_long_run_of_letters_counts(spark):
    # Made up for the test: the runs differ only after their first 40 letters.
    runs = {"aa": "x" * 40 + "abcd" * 15, "bb": "x" * 40 + "efgh" * 15}
    model = languages.learn(spark.createDataFrame([(t, lang) for lang, t in runs.items()], "text string, lang string"))
    assert {lang: model.predict(t)[0] for lang, t in runs.items()} == {"aa": "aa", "bb": "bb"}


def test_rare_languages_keep_their_words(spark, monkeypatch):
    # Words made up for the test: one language has many common words, the other a few rare ones of the same letters.
    large, small = prose(1, 300), prose(2, 40)
    known = spark.createDataFrame([(" ".join(large * 5), "aa"), (" ".join(small), "bb")], "text string, lang string")
    rows = [(1, " ".join(small[:20])), (2, " ".join(large[:20])), (3, " ".join(w + "x" for w in small[:20])), (3, small[0])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    results = []
    for held in (50, 10_000):
        monkeypatch.setattr(languages, "COMMON", held)
        results.append(sorted((r.doc_id, r.lang_pred, round(r.score, 6)) for r in languages.predict(docs, languages.learn(known)).collect()))
    assert results[0] == results[1] and [r[:2] for r in results[0]] == [(1, "bb"), (2, "aa"), (3, "bb"), (3, "bb")]


def test_empty_collections(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    folder = os.environ["TOKENIZER_DIR"]
    assert not similarity.near_duplicates(docs).collect() and not line_dedup.drop_repeated_lines(docs).collect()
    assert not packing.pack_documents(docs, folder).collect() and not byte_bpe.encode_documents(docs, folder).collect()
    assert not fingerprints.fingerprint(docs, ["doc_id"]).collect()
