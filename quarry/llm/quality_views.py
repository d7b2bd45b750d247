"""Document quality by co-training two classifiers that see different views of a document.

One view is the text's content (hashed byte sequences, kinds of characters,
repetition), the other its metadata (source, language, and the sizes of text,
lines and words). Each round, each classifier scores all unlabelled documents
and labels those it is surest of for the other. At the end both are calibrated
on held-out labels, and their calibrated scores are combined.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.batches import SLICE_ROWS, map_slices
from quarry.sources.staging import scan_table

CONTENT_SIZE = 2048
NAME_SIZE = 32
#: Most labelled documents used for training; a sample by hash, the same on every run.
LABELLED_SAMPLE = 4000
ROUNDS = 3
#: Pseudo-labels that a view hands over per class and round, if it is at least this sure.
HANDED_OVER = 200
SURE = 0.97
#: Parts in which the surest documents of a class are looked for first.
SHARES = 64
#: Every fourth labelled document is held out for calibration.
HELD_OUT = 4
#: Documents whose combined probability of good quality is lower are rejected.
MIN_QUALITY = 0.5

DOCUMENT_VIEW = ("text", "lang", "source")


def content_features(text: bytes) -> np.ndarray:
    """Square roots of the shares of hashed three-byte sequences in the text, its kinds of characters, and how far it can be compressed."""
    b = np.frombuffer(text, dtype=np.uint8)
    n = len(text) + 1
    form = np.array([len(zlib.compress(text, 1)) / (n + 10), *(3 * np.sqrt(np.bincount(BYTE_KINDS[b], minlength=5) / n))], dtype=np.float32)
    if len(text) < 3:
        return np.concatenate([np.zeros(CONTENT_SIZE, dtype=np.float32), form])
    b = b.astype(np.uint32)
    codes = ((b[:-2] * np.uint32(65536) + b[1:-1] * np.uint32(256) + b[2:]) * np.uint32(2654435761)) >> np.uint32(21)
    return np.concatenate([np.sqrt(np.bincount(codes, minlength=CONTENT_SIZE) / len(codes)).astype(np.float32), form])


def name_features(name: str | None) -> np.ndarray:
    made = np.zeros(NAME_SIZE, dtype=np.float32)
    made[zlib.crc32((name or "").encode("utf-8", "replace")) % NAME_SIZE] = 0.3
    return made


def metadata_features(text: bytes, lang: str | None, source: str | None) -> np.ndarray:
    """Source and language by hash, and the sizes of the text, its lines and its words."""
    n = len(text) + 1
    words, lines = text.count(b" ") + 1, text.count(b"\n") + 1
    sizes = [np.log(n) / 5, np.log(n / lines) / 5, np.log(n / words)]
    squares = [size * size for size in sizes]  # very small and very large sizes may both be bad
    return np.concatenate([name_features(lang), name_features(source), np.array(sizes + squares, dtype=np.float32)])


#: 0 letter in lower case or beyond ASCII, 1 capital, 2 digit, 3 white space, 4 any other mark.
BYTE_KINDS = np.array(
    [1 if 65 <= b <= 90 else 2 if 48 <= b <= 57 else 3 if b in b" \t\n\r\x0b\x0c" else 0 if b >= 128 or 97 <= b <= 122 else 4 for b in range(256)]
)


@dataclass
class LinearView:
    """A logistic regression on one view, with its calibration."""

    weights: np.ndarray
    slope: float = 1.0
    shift: float = 0.0

    def logit(self, features: np.ndarray) -> np.ndarray:
        raw = features @ self.weights[:-1] + self.weights[-1]
        return np.clip(self.slope * raw + self.shift, -12, 12)


def fit(features: np.ndarray, good: np.ndarray, start: np.ndarray | None = None, steps: int = 150) -> np.ndarray:
    """Weights of a regularised logistic regression, both classes counting alike; the last is the bias."""
    x = np.hstack([features, np.ones((len(features), 1), dtype=np.float32)])
    share = np.clip(good.mean(), 1e-6, 1 - 1e-6) if len(good) else 0.5
    each = np.where(good > 0, 0.5 / share, 0.5 / (1 - share)) / max(1, len(good))
    w = np.zeros(x.shape[1]) if start is None else start.copy()
    ahead, rate = w.copy(), 4.0 / max(1e-9, float((each * (x * x).sum(axis=1)).sum()))
    for step in range(1, steps + 1):  # accelerated gradient descent
        p = 1 / (1 + np.exp(-np.clip(x @ ahead.astype(np.float32), -30, 30)))
        gradient = (each * (p - good)).astype(np.float32) @ x + 1e-5 * ahead
        new = ahead - rate * gradient
        ahead, w = new + (step - 1) / (step + 2) * (new - w), new
    return w


def calibrate(weights: np.ndarray, features: np.ndarray, good: np.ndarray) -> LinearView:
    """Scale and shift the scores so that they are log odds on held-out labels."""
    view = LinearView(weights)
    if len(set(good.tolist())) < 2:
        return view
    raw, slope, shift = view.logit(features), 1.0, 0.0
    target = (good * (good.sum() + 1) / (good.sum() + 2)) + (1 - good) / ((1 - good).sum() + 2)
    for _ in range(30):  # Newton's method, slightly damped
        p = 1 / (1 + np.exp(-np.clip(slope * raw + shift, -30, 30)))
        v = p * (1 - p) + 1e-9
        g = np.array([((p - target) * raw).sum(), (p - target).sum()])
        h = np.array([[(v * raw * raw).sum(), (v * raw).sum()], [(v * raw).sum(), v.sum()]]) + 1e-3 * np.eye(2)
        slope, shift = np.array([slope, shift]) - np.clip(np.linalg.solve(h, g), -1, 1)
    return LinearView(weights, max(float(slope), 0.0), float(shift))


def document_views(texts: list[str | None], langs: list[str | None], sources: list[str | None]) -> list[np.ndarray]:
    """Content and metadata features of some documents, one row each."""
    encoded = [(text or "").encode("utf-8", "replace") for text in texts]
    return [np.array([content_features(t) for t in encoded]), np.array([metadata_features(*row) for row in zip(encoded, langs, sources)])]


def views_of(documents: DataFrame, ids: DataFrame) -> dict[int, list[np.ndarray]]:
    """Both views of each document in ``ids`` (doc_id, a bounded number of rows); of repeated ids, one row counts."""

    def compute(doc_ids, *columns):
        content, metadata = document_views(*columns)
        return {"doc_id": doc_ids, "content": [v.tobytes() for v in content], "metadata": [v.tobytes() for v in metadata]}

    one = documents.select("doc_id", F.struct(*DOCUMENT_VIEW).alias("row")).join(F.broadcast(ids), "doc_id").groupBy("doc_id").agg(F.max("row").alias("row"))
    found = map_slices(one.select("doc_id", "row.*"), "doc_id long, content binary, metadata binary", compute).toArrow()
    return {row["doc_id"]: [np.frombuffer(row[view], dtype=np.float32) for view in ("content", "metadata")] for row in found.to_pylist()}


def surest_documents(documents: DataFrame, known: DataFrame, views: list[LinearView]) -> list[Row]:
    """doc_id, teacher and good of the HANDED_OVER documents of each class that each view is surest of, among all not in ``known``."""
    sure = np.log(SURE / (1 - SURE))

    def compute(doc_ids, *columns):
        logits = np.concatenate([view.logit(features) for view, features in zip(views, document_views(*columns))])
        chosen = np.flatnonzero(np.abs(logits) >= sure)
        return {
            "doc_id": [doc_ids[i % len(doc_ids)] for i in chosen], "teacher": chosen // len(doc_ids),
            "good": (logits[chosen] > 0).astype(int), "certainty": np.abs(logits[chosen]),
        }

    scored = map_slices(
        documents.where(F.col("doc_id").isNotNull()).select("doc_id", *DOCUMENT_VIEW), "doc_id long, teacher int, good int, certainty double", compute
    )
    # documents at the bound of certainty are taken by hash, so that they are a fair choice
    by_hash = F.xxhash64("doc_id")
    chosen = scored.join(known, "doc_id", "left_anti")
    # first within each of SHARES parts, so that the last step sees a bounded number of rows
    for part in ([F.pmod(by_hash, F.lit(SHARES))], []):
        order = Window.partitionBy("teacher", "good", *part).orderBy(F.desc("certainty"), by_hash)
        chosen = chosen.withColumn("place", F.row_number().over(order)).where(F.col("place") <= HANDED_OVER)
    return chosen.select("doc_id", "teacher", "good").collect()


def co_train(documents: DataFrame, known: DataFrame) -> tuple[list[LinearView], float]:
    """Both views, fitted on ``known`` (doc_id, good) and on what they label for each other, and the log odds of good labels."""
    by_hash = F.xxhash64("doc_id")
    present = known.join(documents.select("doc_id"), "doc_id", "left_semi")
    # as many of either class, so that the rarer one is seen
    sample = [present.where(F.col("good") == c).orderBy(by_hash).limit(LABELLED_SAMPLE // 2) for c in (0, 1)]
    marks = {row["doc_id"]: row["good"] for row in sample[0].unionByName(sample[1]).collect()}
    if len(set(marks.values())) < 2:
        none = document_views([None], [None], [None])
        return [LinearView(np.zeros(view.shape[1] + 1)) for view in none], 0.0

    def features(ids: list[int]) -> dict[int, list[np.ndarray]]:
        return views_of(documents, documents.sparkSession.createDataFrame([(i,) for i in ids], "doc_id long"))

    found = features(list(marks))
    ids = sorted(found)
    good = np.array([marks[i] for i in ids], dtype=float)
    views = [np.array([found[i][v] for i in ids]) for v in (0, 1)]
    held = np.arange(len(good)) % HELD_OUT == HELD_OUT - 1
    weights = [fit(view[~held], good[~held]) for view in views]

    def calibrated() -> list[LinearView]:
        return [calibrate(w, view[held], good[held]) for w, view in zip(weights, views)]

    for _ in range(ROUNDS):
        handed = surest_documents(documents, known, calibrated())
        if not handed:
            break
        found = features(sorted({row["doc_id"] for row in handed}))
        for teacher, student in ((0, 1), (1, 0)):
            taught = sorted({(row["doc_id"], row["good"]) for row in handed if row["teacher"] == teacher})
            rows = np.vstack([views[student][~held], *(found[i][student] for i, _ in taught)])
            weights[student] = fit(rows, np.concatenate([good[~held], [mark for _, mark in taught]]), weights[student], steps=40)
    return calibrated(), float(np.log(max(1, (good == 1).sum()) / max(1, (good == 0).sum())))


def trained_scores(documents: DataFrame, labels: DataFrame) -> Callable[..., list[np.ndarray]]:
    """A function that gives the content, metadata and combined probabilities of good quality of some documents."""
    known = labels.where(F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1)).groupBy("doc_id").agg(F.min("quality").alias("good"))
    views, prior = co_train(documents, known)

    def scores(*columns: list[str | None]) -> list[np.ndarray]:
        content, metadata = (view.logit(features) for view, features in zip(views, document_views(*columns)))
        # independent evidence adds up; the prior counts once
        return [1 / (1 + np.exp(-x)) for x in (content, metadata, content + metadata - prior)]

    return scores


def score_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, content, metadata and quality (probabilities of good quality) and kept for every row.

    ``labels`` has doc_id and quality (1 good, 0 bad) of some documents. Null
    text, lang and source count as empty; repeated rows score alike. Other
    columns aren't read. Without usable labels every document gets 0.5 and
    stays.
    """
    scores = trained_scores(documents, labels)

    def compute(doc_ids, *columns):
        chances = scores(*columns)
        return dict(zip(("content", "metadata", "quality"), chances)) | {"doc_id": doc_ids, "kept": chances[2] >= MIN_QUALITY}

    schema = "doc_id long, content double, metadata double, quality double, kept boolean"
    return map_slices(documents.select("doc_id", *DOCUMENT_VIEW), schema, compute)


def keep_good_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``documents``, unchanged, that the classifier keeps; each row is judged by itself, with or without doc_id."""
    scores = trained_scores(documents, labels)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(start, SLICE_ROWS)
                quality = scores(*(part.column(name).to_pylist() for name in DOCUMENT_VIEW))[2]
                yield part.filter(pa.array(quality >= MIN_QUALITY))

    return documents.mapInArrow(keep, documents.schema)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every stored document, learnt from the stored labels."""
    return score_documents(scan_table(spark, folder, "documents"), scan_table(spark, folder, "labels"))
