"""Text jobs against plain versions on small rows made up for the tests."""

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tunestack.llm import (
    components, decontamination, licenses, near_duplicates, packing, pages, quality, shards, toxicity,
)
from tunestack.llm.common import LETTERS, WORDS, hash_runs

# Texts that jobs must take as they are: null, empty, blank, very long, repeated, with odd characters.
ODD = [None, "", " \n\t ", "word", "a b c d", "x " * 30_000, "same text here for both rows", "same text here for both rows",
       "naïve 漢字 🙂   no-break\0nul", "UPPER upper"]


def words(seed, n, of=400):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(of)}" for _ in range(n))


def test_hash_runs_depends_on_the_run_alone():
    a, b = hash_runs("Some words, some", WORDS), hash_runs("x y\tsome\nWORDS, z", WORDS)
    assert a[0] == b[2] and a[1] == b[3] and a[2] == a[0]
    assert len(hash_runs("one,two;;é3", LETTERS)) == 3 and not len(hash_runs(None, WORDS))


def brute_components(texts):
    sets = []
    for t in texts:
        w = (t or "").encode().lower().split()
        sets.append({tuple(w[k:k + 5]) for k in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} if w else set())
    part = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                x, y = part[i], part[j]
                part = [min(x, y) if p in (x, y) else p for p in part]
    return {k: (len(s), p) for k, (s, p) in enumerate(zip(sets, part))}


def test_near_duplicates_match_brute_force(documents):
    rng = random.Random(1)
    texts = list(ODD)
    passage = words(99, 60)
    for k in range(12):
        base = words(k, 80).split()
        texts.append(" ".join(base))
        for _ in range(4):  # each copy differs from the last one, so that links form chains
            base[rng.randrange(80)] = "changed"
            texts.append(" ".join(base))
        texts.append(words(k + 50, 14) + " " + passage)
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates.with_components(documents(texts)).collect()}
    assert got == brute_components(texts)


def test_keep_one_keeps_columns_and_one_of_each_group(documents):
    docs = documents([words(1, 50), words(1, 50), words(2, 50), None])
    kept = near_duplicates.keep_one(docs)
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == {0, 2, 3}


def test_outline_never_rules_out_a_similar_pair():
    rng = np.random.default_rng(3)
    for n in (5, 100, 3000):
        a = np.unique(rng.integers(0, 1 << 63, n).astype(np.uint64) * np.uint64(2))
        b = np.sort(np.append(a[: int(0.9 * n)], np.uint64(1)))
        o = [np.frombuffer(near_duplicates.outline(x), np.uint8) for x in (a, b)]
        both = len(np.intersect1d(a, b))
        assert near_duplicates.room_by_outline(*o) or 100 * both < 80 * (len(a) + len(b) - both)


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    got = {r["node"]: r["component"] for r in components.components(links, "a", "b").collect()}
    assert got == {k: 0 for k in range(41)} | {100: 100, 101: 100}


def plain_tiles(item, doc, least):
    """The longest common unmarked run first, until none is long enough."""
    marks, used = [False] * len(item), [False] * len(doc)
    while True:
        best = (0, 0, 0)
        for i in range(len(item)):
            for d in range(len(doc)):
                n = 0
                while i + n < len(item) and d + n < len(doc) and item[i + n] == doc[d + n] and not marks[i + n] and not used[d + n]:
                    n += 1
                best = max(best, (n, -i, -d))
        n, i, d = best[0], -best[1], -best[2]
        if n < least:
            return sum(marks)
        marks[i:i + n] = used[d:d + n] = [True] * n


def test_tiling_matches_the_plain_greedy_rule():
    rng = np.random.default_rng(5)
    for _ in range(60):
        item, doc = rng.integers(1, 4, 14).astype(np.uint64), rng.integers(1, 4, 25).astype(np.uint64)
        assert decontamination.tiled_words(item, doc, 3) == plain_tiles(item.tolist(), doc.tolist(), 3)


def test_leaks_are_found_in_another_order(spark, documents):
    item = [w + "é" for w in words(7, 40).split()]
    moved = " ".join(item[20:] + ["between"] + item[:20]).upper()
    docs = documents([*ODD, f"{words(1, 30)} {moved} {words(2, 30)}", words(3, 90), " ".join(item[:10])])
    bench = spark.createDataFrame([(5, " ".join(item)), (6, None), (7, "a b"), (None, "")], "item_id long, text string")
    found = decontamination.leaks(docs, bench).collect()
    assert [(r["doc_id"], r["item_id"], r["covered"]) for r in found] == [(len(ODD), 5, 1.0)]
    assert decontamination.without_leaks(docs, bench).count() == docs.count() - 1


def test_packing_gives_back_every_id(spark, documents):
    from tokenizers import Tokenizer
    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    texts = ODD + [words(k, 37 * k) for k in range(40)]
    texts += ["one<|endoftext|> two <|endoftext|>", "a \n\n  b\x1c  c\x85 \u180e  d\u3000 e  "]
    rows = packing.pack(documents(texts), os.path.join(folder, "byte_bpe_50k.json")).toPandas()
    for doc_id, pieces in rows.sort_values("start").groupby("doc_id"):
        ids = np.frombuffer(b"".join(pieces["ids"]), "<u4").tolist()
        assert ids == tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids + [0]
        assert (pieces["doc_tokens"] == len(ids)).all()
    short = 0
    for _, placed in rows.sort_values("offset").groupby("sequence_id"):
        assert placed["offset"].tolist() == [0, *placed["length"].cumsum()[:-1]] and placed["length"].sum() <= 1024
        short += placed["length"].sum() < 1024
    assert set(rows["doc_id"]) == set(range(len(texts))) and short <= documents(texts).rdd.getNumPartitions()


def test_very_long_white_space_has_the_ids_of_the_tokenizer():
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    text = "a" + " " * 2_000_000
    ids = np.frombuffer(packing.ChunkIds(path).of(text), "<u4")
    assert np.array_equal(ids, Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids)


def test_recipes_are_all_ways_and_least_squares_solves_them():
    ways = packing.recipes(9)
    assert (ways @ np.arange(10) == 9).all() and len(np.unique(ways, axis=0)) == len(ways) == 1 + 4 + 7
    want = np.arange(len(ways)) % 3.0
    assert np.allclose(ways.T @ packing.least_squares(ways.T, ways.T @ want, 5000), ways.T @ want, atol=0.02)


def test_shards_hold_every_row_once(documents):
    docs = documents(ODD * 5)
    rows = shards.shuffled_shards(docs, 8, bucket_bytes=50_000).toPandas()
    assert sorted(rows["doc_id"]) == list(range(50)) and set(rows["shard"].value_counts()) == {6, 7}
    assert all(sorted(s) == list(range(len(s))) for _, s in rows.groupby("shard")["slot"])
    assert rows.sort_values(["slot", "shard"])["doc_id"].tolist() != sorted(rows["doc_id"])
    assert shards.shuffled_shards(docs.limit(0), 8).count() == 0


def test_classifiers_learn_on_held_out_rows(spark, documents):
    texts = [words(k, 60) + (" $$$ ### $$$" * 8 if k % 3 == 0 else "") + (" dolt and dunce" if k % 4 == 0 else "") for k in range(200)]
    docs = documents(ODD + texts)
    known = F.col("doc_id") - len(ODD)
    labels = docs.where((known >= 0) & (known < 150)).select("doc_id", (known % 3 != 0).cast("int").alias("good"), (known % 4 == 0).cast("int").alias("toxic"))
    rows = quality.with_score(docs, quality.train(docs, labels.select("doc_id", F.col("good").alias("label"))), "q")
    rows = toxicity.with_score(rows, toxicity.train(docs, labels.select("doc_id", F.col("toxic").alias("label"))), "t").toPandas()
    assert rows["q"].between(0, 1).all() and rows["t"].between(0, 1).all()
    held = rows[rows["doc_id"] >= len(ODD) + 150]
    assert ((held["q"] > 0.5) == ((held["doc_id"] - len(ODD)) % 3 != 0)).mean() > 0.95
    assert ((held["t"] > 0.5) == ((held["doc_id"] - len(ODD)) % 4 == 0)).mean() > 0.95


def test_factorization_machine_sums_all_pairs():
    rng = np.random.default_rng(2)
    w, v = rng.normal(size=6), rng.normal(size=(6, 4))
    pairs = sum(v[i] @ v[j] for i in range(6) for j in range(i))
    assert np.isclose(toxicity.machine_output(w, v), w.sum() + pairs)


def test_without_labels_scores_are_one_half(spark, documents):
    none = spark.createDataFrame([], "doc_id long, label int")
    docs = documents(["some text"])
    assert quality.with_score(docs, quality.train(docs, none)).first()["score"] == 0.5
    assert toxicity.with_score(docs, toxicity.train(docs, none)).first()["score"] == 0.5


def test_licenses_are_found_wherever_they_stand(documents):
    texts = [f"{words(k, k)} {t} {words(k + 1, 9)}" for k, (_, t) in enumerate(licenses.TEMPLATES * 6)]
    found = {(r["doc_id"], r["license"]) for r in licenses.find_licenses(documents(texts + ODD)).collect()}
    want = {(k, name) for k, (name, _) in enumerate(licenses.TEMPLATES * 6)}
    assert len(found & want) >= 0.97 * len(want) and {d for d, _ in found} <= set(range(len(texts)))


def test_short_templates_are_missed_by_chance_alone(documents):
    # Made-up statements of five words, each in ten documents: none may be missed in all, and few in any.
    made_up = [(f"L{k}", words(1000 + k, 5, of=10_000)) for k in range(60)]
    docs = documents([f"{words(k, 3 + k % 17)} {text} {words(k + 7, 20)}" for k, (_, text) in enumerate(made_up * 10)])
    found = {(r["doc_id"], r["license"]) for r in licenses.find_licenses(docs, made_up).collect()}
    hits = found & {(k, name) for k, (name, _) in enumerate(made_up * 10)}
    assert len(hits) >= 0.97 * 600 and {name for _, name in hits} == {name for name, _ in made_up}


PAGE = """<html><head><title>T</title></head><body><div class="top-nav"><a href=/>Home</a></div>%s<!-- <p>no</p> -->
<div class="post-%d"><h1>Head &amp; line</h1><p>First   <b>bold</b><br>text that is long enough to win.<p>Second &eacute;.
<ul><li>one<li>two</ul><script>var a = "</p>";</script><form>Name</form><div class="comments">Nice!</div></div>
<div class="sidebar"><p>Other things to read, at some length, every day.</p></div><footer>(c)</footer></body></html>"""


def test_page_text_by_the_path_of_the_host(spark):
    rows = [(k, "http://Host.example/a", PAGE % ("<p>Short.</p>", k)) for k in range(5)] + [(8, None, None), (9, "", "no tags & more")]
    got = {r["page_id"]: r["text"] for r in pages.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[0] == got[4] == "Head & line\nFirst bold text that is long enough to win.\nSecond é.\none\ntwo"
    assert got[8] == "" and got[9] == "no tags & more"


LONG = "A long run of text that holds most of the page. " * 9


@pytest.mark.parametrize("page, want", [
    ("<article><h1>Title</h1><div class=intro>Intro.</div><div class=content><p>%s</p></div><div class=content>End.</div></article>", "Title|Intro.|%s|End."),
    ("<main><h1>Title</h1><article><p>Before.</p><table><tr><td>%s</td></tr></table><p>After.</p></article></main>", "Title|Before.|%s|After."),
    ("<div class=page><ul><li><a href=/>All the other pages</a></ul><div class=post><h1>Title</h1><div class=text>%s</div></div></div>", "Title|%s"),
])
def test_page_text_has_all_blocks_of_the_article(spark, page, want):
    rows = [(k, "http://host.example/a", f"<body><p>Short.</p>{page % LONG}</body>") for k in range(3)]
    got = pages.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r["text"] for r in got} == {(want % LONG.strip()).replace("|", "\n")}


def test_checksums_are_plain_crc32(documents):
    row = packing.place_of_pieces(documents([""])).first()
    assert row["ids_crc32"] == zlib.crc32(b"\0\0\0\0") and row["length"] == 1


def test_many_near_copies_that_do_not_all_match_one(documents, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 64)  # so that frequent shingles need several blocks
    rng = random.Random(3)
    base, texts = words(5, 90, 10_000).split(), []
    for _ in range(400):  # two copies are similar only if they have few changes together
        copy = list(base)
        for _ in range(rng.randrange(1, 5)):
            copy[rng.randrange(90)] = f"new{rng.randrange(10_000)}"
        texts.append(" ".join(copy))
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates.with_components(documents(texts)).collect()}
    assert got == brute_components(texts)
