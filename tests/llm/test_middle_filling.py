"""Fill-in-the-middle examples against plain slicing, and restored exactly."""

from __future__ import annotations

import hashlib

from quarry.llm import middle_filling


def example(doc_id: int | None, text: str) -> tuple:
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    if not text or any(marker in text for marker in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return len(text), "plain", None, None, text
    a, b = sorted((h[0] % (len(text) + 1), h[1] % (len(text) + 1)))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if h[3] % 100 < 20:
        return len(text), "spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(text), "psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_examples_equal_slicing_and_are_restored(spark):
    texts = [
        None, "", "a", "line\nbreak\r\n  $1 \\ end", "\U0001f600éé" * 700, "<S> inside", "almost <P <S", "x" * 1024, "long \U0001f600" * 60_000,
    ] * 8
    rows = [*enumerate(texts), (3, texts[3]), (None, "without id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS n", "'x' AS form", "'y' AS output", "array(1) AS draws")
    made = middle_filling.fill_in_middle(docs)
    found = made.withColumn("restored", middle_filling.restore(made["output"], made["form"])).collect()
    assert len(found) == len(rows) and {r.form for r in found} == {"plain", "psm", "spm"}
    for row, (doc_id, text) in zip(found, rows):
        assert tuple(row)[:-1] == (doc_id, *example(doc_id, text or ""))
        assert row.restored == (text or "")
    assert middle_filling.fill_in_middle(docs.limit(0)).count() == 0


def test_digests_of_stored_documents(spark, small):
    found = middle_filling.document_middle_filling(spark, small).collect()
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{small}/documents.parquet").collect()}
    assert len(found) == len(texts) > 0
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert all((r.output_sha256, r.restored_sha256) == (sha(example(r.doc_id, texts[r.doc_id])[-1]), sha(texts[r.doc_id])) for r in found)
