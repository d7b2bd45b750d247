"""URL templates, quality views, vector search, packing and the n-gram join against brute force."""

from __future__ import annotations

import os
import random
import struct
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quarry.llm import packing, quality_views, similar_sets, url_templates, vector_search

WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_urls_by_rule_and_by_purity(spark):
    urls = {
        1: "http://WWW.Example.NET/en/1?x=/de/", 2: "https://a.net/x", 3: "http://b.example.com/de/7", 4: "http://b.org/fr/#a", 5: None, 6: "no scheme",
        7: "http://a.net",
    }
    # an invented host with one clean and one bad section
    urls |= {100 + i: f"http://mixed.info/{'good' if i % 2 else 'bad'}/{i}" for i in range(200)}
    pages = spark.createDataFrame(list(urls.items()), "page_id long, url string").withColumn("rule", F.lit("x"))
    labels = spark.createDataFrame([(100 + i, i % 2 == 1) for i in range(150)], "page_id long, good boolean")
    found = {r.page_id: r for r in url_templates.judge_urls(pages, labels).collect()}
    assert [(found[i].host, found[i].path, found[i].rule, found[i].verdict) for i in range(1, 5)] == [
        ("www.example.net", "/en/1", "example.net/en/", "allow"), ("a.net", "/x", "net/", "block"),
        ("b.example.com", "/de/7", "example.com/de/", "block"), ("b.org", "/fr/", "org/fr/", "allow"),
    ]
    assert (found[5].host, found[6].path, found[7].rule) == ("", "", None)
    assert all(found[100 + i].verdict == ("allow" if i % 2 else "block") for i in range(200))
    assert url_templates.judge_urls(pages, labels.limit(0)).count() == len(urls)


def test_templates_of_deep_paths_and_many_names(spark):
    urls, good = {}, {}
    for i in range(1200):  # an invented host: one page per user, and sections that differ in the sixth segment
        urls[i], good[i] = f"http://site.info/user/{chr(97 + i % 26)}{chr(97 + i // 26)}x", True
    for i in range(1200, 1600):
        section = ("news", "casino", "sport", "pills")[i % 4]
        urls[i], good[i] = f"http://site.info/archive/2024/05/12/all/{section}/page/{i}", i % 2 == 0
    urls[1600], good[1600] = "http://site.info" + "/deep" * 1000, True
    pages = spark.createDataFrame(list(urls.items()), "page_id long, url string")
    labels = spark.createDataFrame([(i, g) for i, g in good.items() if i % 16 < 8], "page_id long, good boolean")
    found = {r.page_id: r for r in url_templates.judge_urls(pages, labels).collect()}
    assert {i for i, r in found.items() if r.verdict == "block"} == {i for i, g in good.items() if not g}
    assert {found[i].template for i in range(1200)} == {"site.info/user/*"}
    assert found[1201].purity == found[1203].purity  # both bad sections are one branch


def test_quality_views_agree_with_held_out_labels(spark, medium):
    docs, labels = (spark.read.parquet(f"{medium}/{t}.parquet") for t in ("documents", "labels"))
    training = labels.where("doc_id % 3 > 0")
    scored = quality_views.score_documents(docs, training).join(labels.where("doc_id % 3 = 0").withColumnRenamed("quality", "truth"), "doc_id")
    right, n = scored.agg(F.count_if((F.col("truth") == 1) == F.col("kept")), F.count("*")).first()
    assert right >= 0.93 * n > 0


def test_quality_of_odd_documents(spark):
    docs = spark.createDataFrame([(1, None, None, None), (2, "", "en", "a"), (2, "", "en", "a"), (None, "x", "en", "a")], "doc_id long, text string, lang string, source string")
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert [r.quality for r in quality_views.score_documents(docs, none).collect()] == [0.5] * 4
    assert quality_views.keep_good_documents(docs, none).count() == 4


def test_rows_are_kept_one_by_one(spark):
    # invented rows: clean sentences and shouted adverts, most without a label, some without an id
    rows = [(i if i % 5 else None, ("The river rises in the hills and runs to the sea. " if i % 2 else "BUY NOW!!! $$$ 777 ") * (3 + i % 7), "en", "web", i)
            for i in range(1200)]
    docs = spark.createDataFrame(rows + rows[:50], "doc_id long, text string, lang string, source string, kept long")
    labels = spark.createDataFrame([(i, i % 2) for i in range(0, 1200, 3)] + [(90_000 + i, 0) for i in range(5000)], "doc_id long, quality int")
    found = quality_views.keep_good_documents(docs, labels)
    assert found.columns == docs.columns
    assert sorted(r.kept for r in found.collect()) == sorted(r[4] for r in rows + rows[:50] if r[4] % 2)


def test_neighbours_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    vectors = [rng.normal(0, 0.1, 16).tolist() for _ in range(300)]
    vectors[50:120] = [vectors[7]] * 70  # ties
    rows = [(i, v) for i, v in enumerate(vectors)] + [(900, None), (950, [float("nan")] * 16), (951, [None] * 16), (7, vectors[7])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("score", F.lit(1))
    found = vector_search.top_neighbours(frame, frame.where("vec_id % 50 = 0")).collect()
    x = np.floor(256 * np.array(vectors)).astype(int)
    expected = set()
    for q in range(0, 300, 50):
        scores = x @ x[q]
        best = sorted((i for i in range(300) if i != q), key=lambda i: (-scores[i], i))[:5]
        expected |= {(q, r + 1, i, int(scores[i])) for r, i in enumerate(best)}
    assert {tuple(r) for r in found} == expected


def test_plan_is_close_to_the_least_number_of_sequences():
    rng = np.random.default_rng(1)
    for lengths in (rng.lognormal(6.5, 1, 20_000), rng.integers(1200, 2100, 5000), np.full(1000, 4096), rng.integers(1, 30, 3000)):
        counts = defaultdict(int)
        for length in np.clip(lengths, 1, 4096).astype(int).tolist():
            counts[length] += 1
        room, placed = defaultdict(list), defaultdict(int)
        for length, n, first, offset in packing.plan_sequences(counts):
            placed[length] += n
            for s in range(first, first + n):
                room[s].append((offset, length))
        assert placed == counts
        for parts in room.values():
            ends = [0, *(offset + length for offset, length in sorted(parts))]
            assert [offset for offset, _ in sorted(parts)] == ends[:-1] and ends[-1] <= 4096
        least = sum(length * n for length, n in counts.items()) / 4096
        pairs_only = min(counts) > 4096 / 4 and max(counts) < 4096
        assert len(room) <= (1.3 if pairs_only else 1.01) * least + 1
    assert packing.plan_sequences({}) == []


def test_pieces_hold_the_tokenizer_ids(spark):
    rng = random.Random(6)
    texts = [None, "", "don't Stop, ÉTÉ\x1c!", "word " * 9000, "<|endoftext|>", "ΟΔΟΣ İstanbul e\u0301te\u0301", *("".join(rng.choices("aB,.' é1\n", k=60)) for _ in range(200))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("length", F.lit("x"))
    tokenizer = Tokenizer.from_file(WORDS)
    tokenizer.encode_special_tokens = True
    rows = packing.pack_documents(docs, WORDS).collect()
    for r in rows:
        ids = [*tokenizer.encode(texts[r.doc_id] or "", add_special_tokens=False).ids, 1][r.start : r.start + r.length]
        assert r.ids_crc32 == zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)) and r.start == 4096 * r.piece
    assert {r.doc_id for r in rows} == set(range(len(texts))) and packing.pack_documents(docs.limit(0), WORDS).count() == 0


@pytest.mark.parametrize("node_size", [1024, 8])
def test_join_equals_brute_force(spark, monkeypatch, node_size):
    monkeypatch.setattr(similar_sets, "NODE_SIZE", node_size)
    monkeypatch.setattr(similar_sets, "BLOCK_SETS", 4 * node_size)
    rng = random.Random(8)
    word = lambda: "".join(rng.choices("abcdefghij", k=5))
    texts = [None, "", "one", "one", "one two three"]
    for n in (1, 2, 5, 60):  # groups of near copies, some exact
        base = [word() for _ in range(150)]
        for _ in range(n):
            copy = list(base)
            for _ in range(rng.randint(0, 2)):
                copy[rng.randrange(150)] = word()
            texts.append(" ".join(copy))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumns({"key": F.lit(1), "label": F.lit(1)})
    sets = [set(similar_sets.shingle_set(t or "").tolist()) for t in texts]
    links = {i: [j for j, b in enumerate(sets) if i != j and a and 10 * len(a & b) >= 8 * len(a | b)] for i, a in enumerate(sets)}
    classes = {}
    for i in links:
        if i not in classes:
            front = [i]
            while front:
                j = front.pop()
                if j not in classes:
                    classes[j] = i
                    front += links[j]
    found = {r.doc_id: (r.class_id, r.n_links) for r in similar_sets.join_similar(docs).collect()}
    assert {i: c for i, (c, _) in found.items()} == classes
    assert {i: n for i, (_, n) in found.items()} == {i: len(l) for i, l in links.items()}
    assert similar_sets.keep_one_per_class(docs).count() == len(set(classes.values()))


def test_pairs_are_found_among_texts_that_share_a_passage(spark, monkeypatch):
    monkeypatch.setattr(similar_sets, "NODE_SIZE", 16)
    rng = random.Random(9)
    words = lambda n: ["".join(rng.choices("abcdefghij", k=5)) for _ in range(n)]
    passage, texts = words(130), []
    for _ in range(200):  # pairs that differ in one word, all with the same passage
        text = passage + words(70)
        texts += [" ".join(text), " ".join(text[:165] + words(1) + text[166:])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {(r.doc_id, r.class_id, r.n_links) for r in similar_sets.join_similar(docs).collect()} == {(i, i - i % 2, 1) for i in range(400)}
