"""Differences between sources against plain counting."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from quarry.llm import source_divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def audit(rows: list[tuple]) -> set[tuple]:
    counts, holding, totals = defaultdict(Counter), defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        lang, source = lang or "", source or ""
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]
        counts[lang, source].update(terms)
        totals[lang].update(terms)
        holding[lang].update(set(terms))
    found = set()
    for lang, source in counts:
        kept = [t for t, n in holding[lang].items() if n >= 30]

        def shares(own: Counter) -> dict:
            total = sum(own[t] for t in kept)
            return {t: 1 + 1_000_000_000 * (own[t] + 5) // (total + 5 * len(kept)) for t in kept}

        p, q = shares(counts[lang, source]), shares(totals[lang])
        pairs = []
        for other_lang, other in counts:
            if other_lang == lang and other != source:
                r = shares(counts[lang, other])
                pairs.append((-sum(abs(p[t] - r[t]) for t in kept), other.encode(), other))
        terms = sorted((q[t] - p[t], t.encode(), t) for t in kept if counts[lang, source][t] and p[t] > q[t])[:50]
        for part, ranked in (("pair", sorted(pairs)), ("term", terms)):
            found |= {(lang, source, part, item, -value, i + 1) for i, (value, _, item) in enumerate(ranked)}
    return found


@pytest.mark.parametrize("stretch, tile", [(16_384, 64), (7, 2)])
def test_audit_equals_plain_counting(spark, monkeypatch, stretch, tile):
    monkeypatch.setattr(source_divergence, "STRETCH_TERMS", stretch)
    monkeypatch.setattr(source_divergence, "TILE_SOURCES", tile)
    rng = random.Random(3)
    words = [w + s for w in ("Ab", "ÉÇ", "été", "z", "\U0001f600", "ﬀ", "Ω") for s in "abcdefghi"]
    rows = [
        (rng.choice(["en", "en", "de", None]), rng.choice([None, "", "s1", "s2", "s3", "S3", "é"]),
         " ".join(rng.choices(words, weights=range(1, len(words) + 1), k=rng.randint(0, 40))) + "\x00_x1 {y}")
        for _ in range(600)
    ]
    rows += [("en", "empty", None), ("en", "empty", ""), ("xx", "alone", "few words"), ("yy", "a", "few"), ("yy", "b", None), rows[0]]
    docs = spark.createDataFrame(rows, "lang string, source string, text string").selectExpr("*", "1 AS n", "'t' AS term", "2 AS total")
    assert {tuple(r) for r in source_divergence.audit_sources(docs).collect()} == audit(rows)
    assert source_divergence.audit_sources(docs.limit(0)).count() == 0


def test_audit_of_stored_documents(spark, medium):
    rows = [tuple(r) for r in spark.read.parquet(f"{medium}/documents.parquet").select("lang", "source", "text").collect()]
    assert {tuple(r) for r in source_divergence.document_source_divergence(spark, medium).collect()} == audit(rows)
