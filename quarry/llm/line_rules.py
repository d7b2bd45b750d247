"""Document quality rules, with lines that a host repeats across documents taken out.

Each text is measured by itself (words, symbols, repeated lines and windows).
Across documents, every normalised line is counted once per document of its
host; lines above the limits are boilerplate. A document that little else
remains of is rejected.
"""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from quarry.llm.batches import map_slices
from quarry.runtime import materialize
from quarry.sources.staging import scan_table

SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30

#: A host's line is boilerplate from this many documents on,
MIN_LINE_DOCUMENTS = 10
#: if the lines before it vary at least this much; copies of one document repeat their neighbours, too;
MIN_CONTEXTS_PER_DOCUMENT = 0.5
#: or if as many different documents hold it that have at least this share of words in lines of their own.
MIN_OWN_WORDS = 0.5
#: or if this share of the host's different documents holds it, whatever else they hold.
MOST_DOCUMENTS = 0.5
#: A document is depleted if boilerplate leaves less than this share of its words.
MIN_WORDS_LEFT = 0.2

DIGITS = re.compile(r"\d+")
SPACES = str.maketrans("", "", " \t\n\x0b\x0c\r")
MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def repeated_window_words(words: list[bytes], size: int = WINDOW_WORDS) -> int:
    """Words inside windows of ``size`` words that occur twice or more, the first occurrence included.

    Windows are compared exactly: equal neighbours are numbered, doubling the
    length each time, so ``size`` is a power of two.
    """
    n = len(words) - size + 1
    if n < 2:
        return 0
    numbers: dict[bytes, int] = {}
    ids = np.array([numbers.setdefault(word, len(numbers)) for word in words], dtype=np.int64)
    if len(numbers) == len(words):
        return 0
    length = 1
    while length < size:
        pairs = ids[:-length] * (len(words) + 1) + ids[length:]
        _, ids, counts = np.unique(pairs, return_inverse=True, return_counts=True)
        if len(counts) == len(ids):
            return 0
        length *= 2
    starts = np.flatnonzero(counts[ids] > 1)
    edges = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + size, -1)
    return int(np.count_nonzero(np.cumsum(edges)[:-1]))


def line_key(line: str) -> int:
    """A signed 64-bit hash of a line in lower case, with digits and white space evened out."""
    plain = DIGITS.sub("0", " ".join(line.lower().split()))
    return xxh3_64_intdigest(plain.encode("utf-8", "replace")) - (1 << 63)


def measure_text(text: str) -> dict:
    """The measures of one text, and for each different line its key, words and the key before it."""
    words = text.encode("utf-8", "replace").split()
    seen: set[str] = set()
    repeated, before = 0, 0
    lines: dict[int, dict] = {}
    for line in text.split("\n"):
        n = len(line.encode("utf-8", "replace").split())
        if not n:
            continue
        repeated += line in seen
        seen.add(line)
        key = line_key(line)
        if key in lines:
            lines[key]["words"] += n
        else:
            lines[key] = {"line": key, "words": n, "context": before}
        before = key
    if len(lines) > 1:  # the first line has none before it: take the one after it
        first, second, *_ = lines.values()
        first["context"] = second["line"]
    return {
        "n_words": len(words),
        "word_chars": len(text.translate(SPACES)),
        "n_symbols": sum(map(text.count, SYMBOLS)),
        "n_dup_lines": repeated,
        "n_repeat_words": repeated_window_words(words),
        "lines": list(lines.values()),
    }


def base_failed() -> Column:
    """Too short, or too much of it repeated word for word."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))


def lines_of_most_documents(shared: DataFrame, documents: DataFrame) -> DataFrame:
    """The shared lines that most different documents of their host hold; exact copies count once."""
    hosts = documents.select("host", "digest").distinct().groupBy("host").agg(F.count("*").alias("host_documents"))
    held = shared.select("host", "line", "digest").distinct().groupBy("host", "line").agg(F.count("*").alias("n"))
    most = (F.col("n") >= MIN_LINE_DOCUMENTS) & (F.col("n") >= MOST_DOCUMENTS * F.col("host_documents"))
    return held.join(hosts, "host").where(most).select("host", "line")


def lines_of_different_documents(lines: DataFrame, common: DataFrame, shared: DataFrame) -> DataFrame:
    """The lines of ``common`` that enough documents hold which differ in most of their other text.

    In a menu or notice of several lines, each line follows the same one
    wherever it stands, so the documents are told apart by a line that isn't
    common. Copies of one document have few words in such lines.
    """
    own = lines.join(common, ["host", "line"], "left_anti").groupBy("row_no").agg(
        F.sum("words").alias("own_words"), F.min("line").alias("mark")
    )
    marks = (
        shared.groupBy("row_no").agg(F.sum("words").alias("shared_words")).join(own, "row_no")
        .where(F.col("own_words") >= MIN_OWN_WORDS * (F.col("own_words") + F.col("shared_words")))
        .select("row_no", "mark")
    )
    return (
        shared.join(marks, "row_no").select("host", "line", "mark").distinct()
        .groupBy("host", "line").agg(F.count("*").alias("n"))
        .where(F.col("n") >= MIN_LINE_DOCUMENTS)
        .select("host", "line")
    )


def judge_documents(documents: DataFrame) -> DataFrame:
    """Measures and verdict of every row of ``documents``.

    Returns doc_id, the measures, n_boilerplate_words, base_failed and kept.
    Rows count one by one, also repeated ones; a null text has no words, a null
    source is a host of its own. Only doc_id, text and source are read.
    """
    schema = f"row_no long, doc_id long, host string, digest long, {MEASURES}, lines array<struct<line:long, words:long, context:long>>"

    def compute(rows, doc_ids, hosts, texts):
        made = [measure_text(text or "") for text in texts]
        digests = [xxh3_64_intdigest((text or "").encode("utf-8", "replace")) - (1 << 63) for text in texts]
        return {"row_no": rows, "doc_id": doc_ids, "host": hosts, "digest": digests} | {
            name: [m[name] for m in made]
            for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "lines")
        }

    rows = documents.select(
        F.monotonically_increasing_id().alias("row_no"), "doc_id", F.coalesce("source", F.lit("")).alias("host"), "text"
    )
    measured = materialize(map_slices(rows, schema, compute), "line-measures")
    lines = measured.select("row_no", "host", "digest", F.explode("lines").alias("l")).select("row_no", "host", "digest", "l.*")
    common = materialize(
        lines.groupBy("host", "line", "context")
        .agg(F.count("*").alias("n"))
        .groupBy("host", "line")
        .agg(F.sum("n").alias("documents"), F.count("*").alias("contexts"))
        .where(F.col("documents") >= MIN_LINE_DOCUMENTS),
        "common-lines",
    )
    varied = common.where(F.col("contexts") >= MIN_CONTEXTS_PER_DOCUMENT * F.col("documents")).select("host", "line")
    known = common.select("host", "line")
    shared = materialize(lines.join(known, ["host", "line"]).select("row_no", "host", "digest", "line", "words"), "shared-lines")
    frequent = (
        varied.unionByName(lines_of_different_documents(lines, known, shared))
        .unionByName(lines_of_most_documents(shared, measured)).distinct()
    )
    removed = lines.join(frequent, ["host", "line"]).groupBy("row_no").agg(F.sum("words").alias("n_boilerplate_words"))
    return (
        measured.drop("lines", "host", "digest")
        .join(removed, "row_no", "left")
        .withColumn("n_boilerplate_words", F.coalesce("n_boilerplate_words", F.lit(0)))
        .withColumn("base_failed", base_failed())
        .withColumn(
            "kept",
            ~F.col("base_failed")
            & (F.col("n_words") - F.col("n_boilerplate_words") >= MIN_WORDS_LEFT * F.col("n_words")),
        )
        .drop("row_no")
    )


def keep_good_documents(documents: DataFrame) -> DataFrame:
    """The rows of ``documents``, unchanged, whose doc_id no rule rejects; rows without doc_id stay."""
    rejected = judge_documents(documents).where(~F.col("kept")).select(F.col("doc_id").alias("rejected_id")).distinct()
    return documents.join(rejected, documents["doc_id"] == rejected["rejected_id"], "left_anti")


def document_line_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of every stored document."""
    return judge_documents(scan_table(spark, folder, "documents"))
