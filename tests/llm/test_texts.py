"""Main text, byte-pair encoding, licences, line rules and personal data on small invented rows."""

from __future__ import annotations

import math
import os
import random
import re
import struct
from collections import Counter

import pytest
import tiktoken
from pyspark.sql import functions as F

from quarry.llm import byte_pairs, licences, line_rules, main_text, personal_data, tagger

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
# Odd documents for every operator: null, empty, white space only, one word, repeated rows, no source.
ODD = [(1, None, "a"), (2, "", "a"), (3, " \n\t ", None), (4, "word", "b"), (4, "word", "b"), (None, "no id", "b")]


@pytest.fixture(scope="module")
def odd_documents(spark):
    """With columns whose names clash with those of results."""
    rows = spark.createDataFrame(ODD, "doc_id long, text string, source string")
    return rows.withColumns({c: F.lit("x") for c in ("lang", "kept", "length", "key", "row_no", "n_words", "spans", "host")})


# ---------------------------------------------------------------- main text

PAGE = """<html><head><title>T</title><script>var a = "</p><p>no";</script></head><body class="page">
<nav><a href="/">Home</a></nav><div class="cookie-notice">We use cookies and you can say no to all of them here.</div>
<article><header><h1>A &amp; B</h1></header><p>The  first
 part of the text is <a href="#">here</a> for you.<p>Short.<aside>See also the other part of this</aside>
<ul><li><a href="/x">One link</a></li></ul><p>And this is the last part of it, 3 &lt; 4.</p>
<section class="comments"><p>I think that this is the best of all the articles.</p></section></article>
<form>Name <input></form><footer>The end of the page and of the site.</footer></body></html>"""


def test_main_text_keeps_only_the_article():
    assert main_text.main_text(PAGE) == (
        "A & B\n\nThe first part of the text is here for you.\n\nShort.\n\nAnd this is the last part of it, 3 < 4."
    )


def test_pages_without_article_follow_the_block_rules():
    links = "".join(f"<div><a href=/{i}>Link to the page {i} of the list</a></div>" for i in range(3))
    page = f"<body>{links}<div>Title</div><div>This is the text that we want to have from the page.</div>"
    assert main_text.main_text(page) == "Title\n\nThis is the text that we want to have from the page."


@pytest.mark.parametrize("text", [
    "Wczoraj wieczorem mieszkańcy małego miasteczka spotkali się przy starym moście nad rzeką.",
    "Вчера вечером жители небольшого города собрались возле старого моста через реку.",
    "昨天晚上，小镇的居民聚集在河上的老桥旁边，讨论新的道路。",
])
def test_a_block_of_links_does_not_drop_text_in_other_languages(text):
    page = f"<article><p>{text}</p><ul><li><a href=/x>{text[:20]}</a></li></ul><p>{text}</p></article>"
    assert main_text.main_text(page) == f"{text}\n\n{text}"


LONG = "The council opened the new bridge over the river on Monday, after two years of work."
NEXT = "Many people came to see it, and the old ferry made its last trip in the evening."


@pytest.mark.parametrize("page", [
    f"<div><p class='notice'>We changed the terms of use for all readers today.<p>{LONG}<p>{NEXT}</div>",
    f"<ul><li class='ad'>Buy one<li>{LONG}<li>{NEXT}</ul>",
    f"<table><tr><td class='sidebar'>Weather<td>{LONG}<tr><td>{NEXT}</table>",
    f"<html><head><title>Bridge</title><body><a name='top'><p>{LONG}<p>{NEXT}",
    f"<div class='post has-sidebar'><p>{LONG}</p><p>{NEXT}</p></div>",
    f"<div class='main no-ads'><p>{LONG}</p><p>{NEXT}</p></div>",
    f"<div class='page-widget'><p>{LONG}</p><p>{NEXT}</p></div><div class='ad'>Buy one</div>",
    f"<form id='page'><div class='banner'>Daily news</div><main><p>{LONG}</p><p>{NEXT}</p></main></form>",
    f"<!--><p>{LONG}</p><!-- menu --><p>{NEXT}</p>",
    f"<article><p>{LONG}</p><p><a href='/ferry'>{NEXT}</a></p></article>",
    f"<article><p>{LONG} <span class='ad'>Buy one</span></p><p>{NEXT}</p></article>",
])
def test_careless_markup_keeps_the_whole_article(page):
    assert main_text.main_text(page) == f"{LONG}\n\n{NEXT}"


def test_pages_without_an_article_are_empty():
    page = f"<article></article><div class='ad'>{LONG}</div><form>{NEXT}</form><div class='comments list'><p>{NEXT}</div>"
    assert main_text.main_text(page) == ""


def test_reading_takes_one_step_per_tag():
    taken = Counter()

    class Counted(list):
        def pop(self):
            taken["pop"] += 1
            return super().pop()

    page = main_text.PageReader()
    page.opened = Counted()
    for tag in ["ul", "li", "b", "a"] * 10_000:
        page.open(tag, "")
        page.close(page.kind("i"))
    page.close((0, "ul"))
    assert taken["pop"] <= 40_000


def test_odd_pages(spark):
    rows = [(1, None, None), (2, "u", ""), (3, "u", "plain"), (3, "u", "plain"), (4, "u", "<p>" * 20_000 + "deep"), (5, "u", "<a <b"), (6, "u", "<li>" * 100_000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("text", F.lit(1))
    found = {(r.page_id, r.text, r.n_chars) for r in main_text.extract_main_text(pages).collect()}
    assert found >= {(1, "", 0), (2, "", 0), (3, "plain", 5), (4, "deep", 4)}
    assert main_text.extract_main_text(pages.limit(0)).count() == 0


# ---------------------------------------------------------------- byte pairs


def test_ids_equal_tiktoken_and_decode_back():
    ranks = byte_pairs.parse_ranks(byte_pairs.read_ranks(RANKS))
    expected = tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    codec, rng = byte_pairs.BytePairCodec(ranks), random.Random(3)
    texts = ["", "a" * 5000, " " * 900, "ab" * 999, "<|endoftext|>"] + [
        "".join(rng.choices(" \n\t\x1c\u0085abcz'sté漢🙂19²_-!\0", k=rng.randint(1, 40))) for _ in range(3000)
    ]
    for text in texts:
        ids = expected.encode_ordinary(text)
        assert codec.encode(text) == struct.pack(f"<{len(ids)}I", *ids)
        assert codec.decode(codec.encode(text)) == text.encode()


def test_odd_documents_encode(odd_documents):
    rows = byte_pairs.digest_round_trips(odd_documents, RANKS).collect()
    assert sorted((r.doc_id or 0, r.n_tokens) for r in rows)[:3] == [(0, 2), (1, 0), (2, 0)] and len(rows) == len(ODD)


# ---------------------------------------------------------------- licences


def test_licences_are_found_and_talk_about_them_is_not(spark):
    texts = [
        "Some words.\nReleased under the MIT License.", "Licensed under the Apache License, Version 2.0.\nAll rights reserved.",
        "This work is licensed under the GNU General Public License, version 2.", "The license of the driver was lost.",
        "Licensed under CC BY-NC 4.0.", None, "", "licensed", "He reserved a table; the copyright office was closed.",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("family", F.lit("x"))
    found = {(r.doc_id, r.family) for r in licences.find_licences(docs).collect()}
    assert found == {(0, "mit"), (1, "apache"), (1, "all-rights-reserved"), (2, "gpl"), (4, "cc-by-nc")}


def test_wrapped_notices_count_once_and_keep_their_family(spark):
    texts = [
        "Permission is hereby granted, free of charge, to any person\nobtaining a copy of this software and associated\ndocumentation files (the Software), to deal in it",
        "# Redistribution and use in source and binary forms, with\n# or without modification, are permitted provided that\n# the following conditions are met:",
        "This program is free software: you can redistribute it\nand/or modify it under the terms of the GNU\nGeneral Public License as published by the foundation",
        "This work is licensed under a Creative Commons Attribution-\nShareAlike 4.0 International License.",
        "Licensed under CC BY 4.0.\nLicensed under CC BY-SA 4.0.",
        "All rights reserved.\nAll rights reserved.\n\nAll rights reserved.",
        "The MIT License (MIT)",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {(r.doc_id, r.family, r.n_paragraphs) for r in licences.find_licences(docs).collect()}
    assert found == {
        (0, "mit", 1), (1, "bsd", 1), (2, "gpl", 1), (3, "cc-by-sa", 1), (4, "cc-by", 1), (4, "cc-by-sa", 1),
        (5, "all-rights-reserved", 3), (6, "mit", 1),
    }


def test_notices_without_the_word_licence_are_found(spark):
    docs = spark.createDataFrame([(1, "This text is available under CC BY-SA 4.0."), (2, "He sat under a tree by the sea.")], "doc_id long, text string")
    assert [(r.doc_id, r.family) for r in licences.find_licences(docs).collect()] == [(1, "cc-by-sa")]


def test_whatever_covers_a_template_passes_the_filter():
    rng = random.Random(4)
    for text in (text for texts in licences.TEMPLATES.values() for text in texts):
        words = licences.template_words(text)
        for _ in range(200):
            kept = rng.sample(words, math.ceil(licences.TEMPLATE_COVER * len(words)))
            assert not set(kept).isdisjoint(licences.anchor_words())


# ---------------------------------------------------------------- line rules


def test_repeated_windows_equal_brute_force():
    rng = random.Random(5)
    for _ in range(400):
        words = [w.encode() for w in rng.choices("ab", k=rng.randint(0, 40))]
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        counts = Counter(windows)
        inside = {j for i, w in enumerate(windows) if counts[w] > 1 for j in range(i, i + 8)}
        assert line_rules.repeated_window_words(words) == len(inside)


def test_boilerplate_counts_per_host_and_copies_do_not(spark):
    rng = random.Random(1)
    own = lambda n: " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(n))
    menu = "home news sport weather travel money about contact imprint terms privacy help jobs press shop blog forum login map faq rss more"
    copy = "\n".join(own(30) for _ in range(3))
    rows = [(i, f"{menu}\n{own(2)}", "a") for i in range(20)] + [(20 + i, f"{menu}\n{own(60)}", "a") for i in range(20)]
    rows += [(40 + i, copy, "a") for i in range(30)] + [(70, f"{menu}\n{own(2)}", "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = {r.doc_id for r in line_rules.judge_documents(docs).where("kept").collect()}
    assert kept == set(range(20, 71))
    assert {r.doc_id for r in line_rules.keep_good_documents(docs).collect()} == kept


def test_every_line_of_a_menu_is_boilerplate(spark):
    rng = random.Random(2)
    own = lambda n: "\n".join(" ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(10)) for _ in range(n))
    menu = "\n".join(f"{word} news and more of it" for word in ("home", "sport", "travel", "money", "weather"))
    copy = f"{own(12)}\n{menu}"
    rows = [(i, f"{own(12)}\n{menu}", "a") for i in range(15)] + [(100 + i, copy, "a") for i in range(60)] + [(200, menu, "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = {r.doc_id: (r.n_boilerplate_words, r.kept) for r in line_rules.judge_documents(docs).collect()}
    assert found == {i: (30, i != 200) for i, _, _ in rows}


def test_odd_documents_by_line_rules(odd_documents):
    rows = line_rules.judge_documents(odd_documents).collect()
    assert len(rows) == len(ODD) and not any(r.kept for r in rows)
    assert [r.doc_id for r in line_rules.keep_good_documents(odd_documents).collect()] == [None]


# ---------------------------------------------------------------- personal data


def test_rules_equal_plain_patterns():
    rng = random.Random(2)
    for _ in range(5000):
        text = "".join(rng.choices("a1.@+-( )25.@9", k=rng.randint(0, 60)))
        mails = [m.span() for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        ips = [m.span() for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if max(map(int, m[0].split("."))) <= 255]
        found = personal_data.rule_spans(text)
        assert [s[:2] for s in found if s[2] == 0] == mails and [s[:2] for s in found if s[2] == 1] == ips
    assert personal_data.passes_luhn("4111111111111111") and not personal_data.passes_luhn("4111111111111112")


def test_tagger_labels_held_out_spans(spark, odd_documents):
    carriers = ["the first part of a text that has only words and no numbers, of course"] * 3
    trained = tagger.train_tagger(carriers)
    windows, labels = tagger.labelled_windows(carriers, 300, random.Random(99))
    found = trained.tag(windows, tagger.TRAINED_WINDOW)
    right = sum((a == b).sum() for a, b in zip(found, labels)) / labels.size
    assert right > 0.95
    # invented data far apart in a long text, each found at its place
    text = "some words " * 50 + "write to jo.doe@example.com now " + "some words " * 50 + "or call (212) 555-0147 today"
    (base, added), = personal_data.find_spans([text], trained)
    assert [text[s:e] for s, e, _ in base] == ["jo.doe@example.com"] and "(212) 555-0147" in [text[s:e] for s, e, _ in added]
    assert "<email>" in personal_data.masked(text, base + added) and "555-0147" not in personal_data.masked(text, base + added)
    assert {r.spans for r in personal_data.find_personal_data(odd_documents).collect()} == {""}
    assert personal_data.mask_personal_data(odd_documents).collect() == odd_documents.collect()


def test_pages_that_are_mostly_menu_go_and_copies_stay(spark):
    menu = [f"menu entry number {i} of this made-up shop" for i in range(20)]
    letters = str.maketrans("0123456789", "abcdefghij")  # digits are evened out in lines
    words = lambda i, n: " ".join(f"w{i}x{j}".translate(letters) for j in range(n))
    rows = [(i, "\n".join([*menu, words(i, 12)]), "shop") for i in range(60)]  # 91 % menu
    article = "\n".join(words(i, 15) for i in range(1000, 1010))
    rows += [(100 + i, article, "news") for i in range(40)]  # exact copies of one ordinary document
    rows += [(200 + i, "\n".join([*menu[:2], *(words(300 + 9 * i + j, 12) for j in range(8))]), "news") for i in range(30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = {r.doc_id for r in line_rules.judge_documents(docs).where("kept").collect()}
    assert kept == {*range(100, 140), *range(200, 230)}
