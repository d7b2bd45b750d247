"""Find and mask personal data: format rules, and a character tagger for what they miss.

E-mail addresses, IP addresses, card numbers and phone numbers in standard form
are found by rules. A bidirectional LSTM over characters with CRF transitions,
trained here on labelled spans, adds other spellings, such as phone numbers
without a country code or addresses written with "(at)". A text is tagged in
overlapping windows; each character takes its label from the window whose
middle is nearest, and spans are read off the whole text.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.batches import map_slices
from quarry.llm.tagger import CharacterTagger, train_tagger
from quarry.sources.staging import scan_table

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int, int]  # start, end, number of the kind

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGIT = re.compile(r"[0-9]")
NO_DIGITS = re.compile(r"[^0-9]+")

#: Characters that a span of any kind has; windows without one hold no personal data.
TRIGGER = re.compile(r"[0-9@]|[(\[] ?at ?[)\]]", re.IGNORECASE)
WINDOW = 96
STEP = WINDOW // 2
#: Digits that a span added by the tagger must have, by kind; e-mail addresses need none.
LEAST_DIGITS = (0, 4, 13, 9)
MOST_DIGITS = (1 << 30, 12, 19, 15)
#: What such a span may look like, by kind; it also stands between other characters than letters and digits.
ADDED_FORMS = (
    re.compile(r"[^\s@]+ ?(?:@|[(\[] ?at ?[)\]]) ?[^\s@]+", re.IGNORECASE),
    re.compile(r"[0-9]+(?:[. ]+[0-9]+)+"),
    re.compile(r"[0-9][0-9 -]+[0-9]"),
    re.compile(r"[+(]?[0-9][0-9 ().-]+[0-9]"),
)
#: Documents whose words surround the made-up training spans, and their greatest length.
CARRIERS = 200
CARRIER_CHARS = 5000


def passes_luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses by their at signs, which is linear also in very long words."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL_PART:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            yield start, end
        else:
            end = max(end, at + 1)
        at = text.find("@", max(end, at + 1))


def rule_spans(text: str) -> list[Span]:
    """What the rules find, by start and then kind; spans of different kinds may overlap."""
    found = [(start, end, 0) for start, end in emails(text)] if "@" in text else []
    if DIGIT.search(text):
        for m in IP.finditer(text):
            if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
                found.append((m.start(), m.end(), 1))
        for m in CARD.finditer(text):
            digits = NO_DIGITS.sub("", m[0])
            if 14 <= len(digits) <= 19 and passes_luhn(digits):
                found.append((m.start(), m.end(), 2))
        for m in PHONE.finditer(text):
            if 10 <= len(NO_DIGITS.sub("", m[0])) <= 15:
                found.append((m.start(), m.end(), 3))
    return sorted(found, key=lambda span: (span[0], span[2]))


def window_starts(text: str) -> list[int]:
    """Starts of the overlapping windows that hold a trigger."""
    starts: set[int] = set()
    for m in TRIGGER.finditer(text):
        last = m.start() // STEP * STEP
        starts.update((last, max(0, last - STEP)))
    return sorted(starts)


def read_spans(text: str, labels: dict[int, np.ndarray]) -> list[Span]:
    """Spans of the whole text from the labels of its windows, each trusted in its middle half."""
    runs: list[list[int]] = []
    for start, found in sorted(labels.items()):
        begin, end = (0 if start == 0 else STEP // 2), min(WINDOW - STEP // 2, len(text) - start)
        if start + STEP not in labels:
            end = min(WINDOW, len(text) - start)
        if start - STEP not in labels:
            begin = 0
        for i in np.flatnonzero(found[begin:end]) + begin:
            kind, at = int(found[i]) - 1, start + int(i)
            if runs and runs[-1][1] == at and runs[-1][2] == kind:
                runs[-1][1] = at + 1
            elif not runs or runs[-1][1] <= at:
                runs.append([at, at + 1, kind])
    spans = []
    for start, end, kind in runs:
        piece = text[start:end]
        start += len(piece) - len(piece.lstrip())
        end -= len(piece) - len(piece.rstrip())
        digits = len(NO_DIGITS.sub("", piece))
        apart = not (text[max(0, start - 1) : start].isalnum() or text[end : end + 1].isalnum())
        if apart and LEAST_DIGITS[kind] <= digits <= MOST_DIGITS[kind] and ADDED_FORMS[kind].fullmatch(text, start, end):
            spans.append((start, end, kind))
    return spans


def find_spans(texts: list[str], tagger: CharacterTagger) -> list[tuple[list[Span], list[Span]]]:
    """For each text, what the rules find, and what the tagger adds beside it."""
    starts = [window_starts(text) for text in texts]
    windows = [text[start : start + WINDOW] for text, own in zip(texts, starts) for start in own]
    tagged = iter(tagger.tag(windows, WINDOW))
    made = []
    for text, own in zip(texts, starts):
        base = rule_spans(text)
        added = read_spans(text, {start: next(tagged) for start in own}) if own else []
        made.append((base, [s for s in added if not any(s[0] < b[1] and b[0] < s[1] for b in base)]))
    return made


def written(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, end, kind in sorted(spans, key=lambda s: (s[0], s[2])))


def tagger_for(documents: DataFrame) -> CharacterTagger:
    """A tagger trained on made-up personal data between words of a bounded sample of the documents."""
    short = documents.where(F.length("text").between(1, CARRIER_CHARS))
    keys = short.select(F.xxhash64("doc_id", "text").alias("carrier")).orderBy("carrier").limit(CARRIERS)
    rows = short.select("text", F.xxhash64("doc_id", "text").alias("carrier")).join(F.broadcast(keys), "carrier", "left_semi")
    texts = {row["carrier"]: row["text"] for row in rows.dropDuplicates(["carrier"]).collect()}
    return train_tagger([text for _, text in sorted(texts.items())])


def find_personal_data(documents: DataFrame) -> DataFrame:
    """Spans of personal data in every row of ``documents``.

    Returns doc_id, the number of each kind that the rules find, the SHA-256 of
    those spans, and ``spans``: all of them as kind:start:end in code points.
    Null and empty texts have none. Only doc_id and text are read.
    """
    sent = documents.sparkSession.sparkContext.broadcast(tagger_for(documents))

    def compute(doc_ids, texts):
        found = find_spans([text or "" for text in texts], sent.value)
        counts = {f"n_{kind}": [sum(s[2] == k for s in base) for base, _ in found] for k, kind in enumerate(KINDS)}
        return counts | {
            "doc_id": doc_ids,
            "base_sha256": [hashlib.sha256(written(base).encode()).hexdigest() for base, _ in found],
            "spans": [written(base + added) for base, added in found],
        }

    schema = "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string"
    return map_slices(documents.select("doc_id", "text"), schema, compute)


def masked(text: str, spans: list[Span]) -> str:
    """The text with each span replaced by its kind in angle brackets; overlapping spans become one."""
    parts, end = [], 0
    for start, stop, kind in sorted(spans):
        if start >= end:
            parts += [text[end:start], f"<{KINDS[kind]}>"]
        end = max(end, stop)
    return "".join(parts) + text[end:]


def mask_personal_data(documents: DataFrame) -> DataFrame:
    """All rows and columns of ``documents`` with personal data in ``text`` masked; n_chars, if there, follows."""
    sent = documents.sparkSession.sparkContext.broadcast(tagger_for(documents))
    names = documents.columns
    text_at = names.index("text")

    def compute(*columns):
        texts = columns[text_at]
        found = find_spans([text or "" for text in texts], sent.value)
        clean = [text and masked(text, base + added) for text, (base, added) in zip(texts, found)]
        made = dict(zip(names, columns)) | {"text": clean}
        if "n_chars" in made:
            made["n_chars"] = [n if text is None else len(text) for n, text in zip(made["n_chars"], clean)]
        return made

    return map_slices(documents, documents.schema, compute)


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every stored document."""
    return find_personal_data(scan_table(spark, folder, "documents"))
