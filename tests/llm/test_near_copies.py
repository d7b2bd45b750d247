"""Components of near copies against comparing every pair."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from quarry.llm import near_copies


def shingles(text: str | None) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set()


def components(rows: list[tuple]) -> dict[int, tuple]:
    """doc_id -> (set size, lowest doc_id reachable), from the overlaps of all pairs that share a sequence."""
    sets = {i: shingles(text) for i, text in rows}
    holders, shared = defaultdict(list), defaultdict(int)
    for i in sorted(sets):
        for s in sets[i]:
            for j in holders[s]:
                shared[j, i] += 1
            holders[s].append(i)
    low = {i: i for i in sets}

    def find(i: int) -> int:
        while low[i] != i:
            i = low[i]
        return i

    for (i, j), n in shared.items():
        if 100 * n >= 80 * (len(sets[i]) + len(sets[j]) - n):
            a, b = sorted((find(i), find(j)))
            low[b] = a
    return {i: (len(sets[i]), find(i)) for i in sets}


@pytest.mark.parametrize("part", [512, 4])
def test_components_equal_brute_force(spark, monkeypatch, part):
    monkeypatch.setattr(near_copies, "PART_SETS", part)
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdefghij", k=5))
    texts = [None, "", " \n", "one", "ONE", "one two three", "one two three four", "É", "é"]
    for n, size in ((2, 30), (5, 60), (60, 150), (40, 100)):  # variants of one text, often similar to only some of the others
        base = [word() for _ in range(size)]
        for _ in range(n):
            copy = list(base)
            for _ in range(rng.randint(0, size // 25)):
                copy[rng.randrange(size)] = word()
            texts.append(" ".join(copy))
    chain = [word() for _ in range(200)]  # each text is similar to the one before, the ends are not
    for i in range(20):
        chain[10 * i : 10 * i + 10] = [word() for _ in range(10)]
        texts.append(" ".join(chain))
    passage = [word() for _ in range(150)]  # shared by texts that are otherwise their own, in pairs
    for _ in range(50):
        own = [word() for _ in range(80)]
        texts += [" ".join(passage + own), " ".join(passage + own[:-2] + [word()])]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS key", "2 AS hub", "'x' AS digest")
    found = near_copies.find_near_copies(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == components(rows)
    assert len(found) == len(rows) and all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_odd_rows(spark):
    rows = [(None, "alone with some words"), (None, "a b c d"), (4, "A b c d"), (4, "A b c d"), (7, None), (None, None)]
    found = near_copies.find_near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((tuple(r) for r in found), key=str) == sorted(
        [(None, 1, None, True), (None, 1, 4, False), (4, 1, 4, True), (4, 1, 4, True), (7, 0, 7, True), (None, 0, None, True)], key=str
    )
    assert near_copies.find_near_copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_stored_documents(spark, medium):
    rows = [tuple(r) for r in spark.read.parquet(f"{medium}/documents.parquet").select("doc_id", "text").collect()]
    found = near_copies.document_near_copies(spark, medium).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == components(rows)


def test_a_stored_row_takes_no_more_room_than_its_text(spark):
    text = " ".join(f"{i:x}" for i in range(3000))  # made up: every sequence differs
    row = near_copies.sets_of(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert row.n_shingles == 2997
    assert sum(len(v) for v in row if isinstance(v, (str, bytes, bytearray))) < len(text) + 200 < 8 * row.n_shingles
