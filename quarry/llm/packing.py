"""Pack tokenised documents into sequences of a fixed length, with as few sequences as possible.

The plan needs only how many pieces there are of each length, so it doesn't
grow with the corpus. Linear grouping: long lengths, sorted, fall into groups
of equally many pieces and are rounded up to the longest of their group. For
these few sizes the best mix of sequence patterns is found. Actual pieces take
the places of their groups, and the room left over takes the short ones, each
where it fits best.
"""

from __future__ import annotations

import os
import re
import zlib
from collections import defaultdict
from collections.abc import Callable
from itertools import chain, combinations_with_replacement
from unicodedata import is_normalized

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quarry.llm.batches import map_slices
from quarry.runtime import materialize
from quarry.sources.staging import scan_table

SEQUENCE_TOKENS = 4096
#: The id that ends every document.
END_ID = 1
#: Pieces longer than this part of a sequence are grouped and placed by patterns.
LONG_PART = 1 / 4
GROUPS = 24
PATTERN_STEPS = 4000
#: Words whose ids a Python worker keeps in each of two generations; when the younger is full, the older goes.
CACHED_WORDS = 700_000
#: White space to Python but not to the tokenizer.
CONTROL_SPACES = re.compile("[\x1c-\x1f]")
TOKEN_SPACES = re.compile("[^\\S\x1c-\x1f]+")
#: Marks after the last letter or digit of a word; the tokenizer takes them apart from the word either way.
#: Only İ in lower case ends in a mark that belongs to those after it.
LAST_MARKS = re.compile(r"[!-&(-/:-@\[-^`{-~](?<=[^\W_İ].)[!-&(-/:-@\[-^`{-~]*(?!\S)")
#: How the vocabulary marks tokens that end a word.
WORD_END = "</w>"
#: Parts into which the pieces of one length are numbered side by side.
NUMBERING_PARTS = 64

Slot = tuple[int, int, int, int]  # length, pieces, first sequence, offset


def words_of(text: str) -> list[str]:
    """The text's words as the tokenizer sees them, as much alike as its own normalisation makes them."""
    if "Σ" not in text and is_normalized("NFC", text):  # a capital sigma depends on its place in Python only
        text = text.lower()
    text = LAST_MARKS.sub(r" \g<0>", text)
    return TOKEN_SPACES.split(text) if CONTROL_SPACES.search(text) else text.split()


class WordTokenizer:
    """Encodes texts with a tokenizer whose tokens never span white space, one new word at a time."""

    def __init__(self, definition: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, normalizers, pre_tokenizers

        # words in plain form need no normalising, and white space alone divides them
        self.plain = Tokenizer.from_str(definition)
        self.plain.normalizer = normalizers.Sequence([])
        self.plain.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)]
        )
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        self.words: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        vocabulary = self.tokenizer.get_vocab()
        self.ends = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.ends[[i for token, i in vocabulary.items() if token.endswith(WORD_END)]] = True

    def learn(self, words: list[str]) -> None:
        """Encode words in one call: those of letters only as one text, whose tokens tell where each word ends."""
        letters = [word for word in words if word.isalpha()]
        text = " ".join(letters)
        tokenizer = self.plain if text == text.lower() and is_normalized("NFC", text) else self.tokenizer
        # this call doesn't work out where each token stands in the text, which takes longer than finding the tokens
        found = tokenizer.encode_batch_fast([text], add_special_tokens=False)[0]
        ids = np.array(found.ids, dtype="<u4")
        bounds = np.concatenate([[0], np.flatnonzero(self.ends[ids]) + 1])
        if len(bounds) == len(letters) + 1:
            self.keep(letters, ids, bounds)
            others = [word for word in words if not word.isalpha()]
        else:  # the tokenizer knows other letters than Python does
            others = words
        if others:
            found = self.tokenizer.encode(others, is_pretokenized=True, add_special_tokens=False)
            bounds = np.searchsorted(np.array(found.word_ids, dtype=np.int64), np.arange(len(others) + 1))
            self.keep(others, np.array(found.ids, dtype="<u4"), bounds)

    def keep(self, words: list[str], ids: np.ndarray, bounds: np.ndarray) -> None:
        content, edges = ids.tobytes(), (4 * bounds).tolist()
        self.words.update(zip(words, [content[a:b] for a, b in zip(edges, edges[1:])], strict=True))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        if len(self.words) > CACHED_WORDS:
            self.older, self.words = self.words, {}
        split = [words_of(text) for text in texts]
        found = [list(map(self.words.get, words)) for words in split]
        gaps = [[i for i, ids in enumerate(made) if ids is None] for made in found]
        new = {words[i] for words, missing in zip(split, gaps) for i in missing}
        if known := new & self.older.keys():
            self.words.update({word: self.older[word] for word in known})
        if new := new - known:
            self.learn(list(new))
        for words, made, missing in zip(split, found, gaps):
            for i in missing:
                made[i] = self.words[words[i]]
        return list(map(b"".join, found))


TOKENIZERS: dict[str, WordTokenizer] = {}


def tokenizer_on_workers(spark: SparkSession, path: str) -> Callable[[], WordTokenizer]:
    """A function that gives each Python worker its tokenizer; the file is read here and sent out once."""
    with open(path, encoding="utf-8") as file:
        sent = spark.sparkContext.broadcast(file.read())

    def tokenizer() -> WordTokenizer:
        if path not in TOKENIZERS:
            TOKENIZERS[path] = WordTokenizer(sent.value)
        return TOKENIZERS[path]

    return tokenizer


def cut_pieces(documents: DataFrame, tokenizer_path: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """doc_id, piece, start, length and ids_crc32 of every piece; only documents over ``capacity`` tokens are cut."""
    tokenizer = tokenizer_on_workers(documents.sparkSession, tokenizer_path)
    end = END_ID.to_bytes(4, "little")

    def compute(doc_ids, texts):
        rows = []
        for doc_id, ids in zip(doc_ids, tokenizer().encode([text or "" for text in texts])):
            ids += end
            for piece, start in enumerate(range(0, len(ids), 4 * capacity)):
                part = ids[start : start + 4 * capacity]
                rows.append((doc_id, piece, start // 4, len(part) // 4, zlib.crc32(part)))
        names = ("doc_id", "piece", "start", "length", "ids_crc32")
        return dict(zip(names, zip(*rows)))

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long"
    return map_slices(documents.select("doc_id", "text"), schema, compute)


def best_patterns(sizes: list[int], wanted: list[int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """How often to use each pattern (group numbers) so that sequences are few; what rounding leaves over isn't placed.

    The covering programme over all patterns is solved by multiplicative
    weights: each step uses the pattern worth most, and makes its groups worth
    less, the more the fewer pieces they have.
    """
    per_sequence = capacity // min(sizes)
    patterns = [
        p
        for n in range(1, per_sequence + 1)
        for p in combinations_with_replacement(range(len(sizes)), n)
        if sum(sizes[g] for g in p) <= capacity
    ]
    held = np.zeros((len(patterns), len(sizes)))
    for row, pattern in enumerate(patterns):
        np.add.at(held[row], list(pattern), 1)
    per_piece = held / np.array(wanted, dtype=float)
    covered, used, rate = np.zeros(len(sizes)), np.zeros(len(patterns)), 0.05
    for _ in range(PATTERN_STEPS):
        worth = np.exp(-rate * (covered - covered.min()))
        best = int(np.argmax(per_piece @ worth))
        step = 1 / per_piece[best].max()
        used[best] += step
        covered += step * per_piece[best]
    used /= covered.min()
    left, chosen = np.array(wanted), []
    for row in np.argsort(-used):
        times = int(min(used[row], *(left[g] // held[row, g] for g in set(patterns[row]))))
        if times > 0:
            chosen.append((patterns[row], times))
            left -= (times * held[row]).astype(int)
    return chosen


def plan_sequences(counts: dict[int, int], capacity: int = SEQUENCE_TOKENS) -> list[Slot]:
    """Places for all pieces, given how many there are of each length (1 to ``capacity``).

    Each slot (length, pieces, first, offset) puts one piece of that length at
    ``offset`` in each of the sequences from ``first`` on.
    """
    slots: list[Slot] = []
    rooms: dict[int, list[tuple[int, int]]] = defaultdict(list)  # room left: runs of (first sequence, sequences)
    open_rooms, sequences = 0, 0

    def add_room(room: int, first: int, n: int) -> None:
        nonlocal open_rooms
        if room and n:
            rooms[room].append((first, n))
            open_rooms |= 1 << room

    left = {length: n for length, n in counts.items() if n}
    long_ones = sorted((length for length in left if length > LONG_PART * capacity), reverse=True)
    total = sum(left[length] for length in long_ones)
    groups: list[list[list[int]]] = []  # of each group, [length, pieces] from the longest on
    taken = 0
    for length in long_ones:
        n = left[length]
        while n:
            group = taken * GROUPS // total
            part = min(n, -(-(group + 1) * total // GROUPS) - taken)
            if group >= len(groups) or not groups:
                groups.append([])
            groups[-1].append([length, part])
            n, taken = n - part, taken + part
    if groups:
        sizes = [group[0][0] for group in groups]
        for pattern, times in best_patterns(sizes, [sum(n for _, n in group) for group in groups], capacity):
            while times:
                used: dict[int, int] = defaultdict(int)
                for g in pattern:
                    used[g] += 1
                run = min([times, *(max(1, groups[g][0][1] // used[g]) for g in used)])
                offset = 0
                for g in pattern:
                    length, n = groups[g][0]
                    run = min(run, n)
                    slots.append((length, run, sequences, offset))
                    groups[g][0][1] -= run
                    left[length] -= run
                    if not groups[g][0][1]:
                        groups[g].pop(0)
                    offset += length
                add_room(capacity - offset, sequences, run)
                sequences, times = sequences + run, times - run
    for length in sorted(left, reverse=True):
        n = left[length]
        while n:
            fitting = open_rooms >> length
            if not fitting:
                new = -(-n // (capacity // length))
                add_room(capacity, sequences, new)
                sequences += new
                continue
            room = length + (fitting & -fitting).bit_length() - 1
            first, width = rooms[room].pop()
            run = min(n, width)
            slots.append((length, run, first, capacity - room))
            add_room(room, first + run, width - run)
            if not rooms[room]:
                open_rooms &= ~(1 << room)
            add_room(room - length, first, run)
            n -= run
    return slots


def number_within_length(pieces: DataFrame) -> DataFrame:
    """Adds ``place``: 0, 1, 2 and so on within each length, also where one length holds most pieces."""
    parted = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32", "row_no"), F.lit(NUMBERING_PARTS)))
    sizes = parted.groupBy("length", "part").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    within = Window.partitionBy("length", "part").orderBy("row_no")
    return (
        parted.withColumn("place", F.row_number().over(within) - 1)
        .join(offsets, ["length", "part"])
        .withColumn("place", F.col("place") + F.col("earlier"))
        .drop("part", "earlier")
    )


def pack_documents(documents: DataFrame, tokenizer_path: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Every piece of every row of ``documents`` with its sequence_id and its offset there.

    A null text is an empty document of one token. Repeated rows are packed
    each. Only doc_id and text are read.
    """
    pieces = materialize(
        cut_pieces(documents, tokenizer_path, capacity).withColumn("row_no", F.monotonically_increasing_id()), "pieces"
    )
    counts = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}  # capacity rows at most
    slots = np.array(sorted(plan_sequences(counts, capacity)), dtype=np.int64).reshape(-1, 4)
    starts = np.concatenate([[0], np.cumsum(slots[:, 1])[:-1]]) if len(slots) else np.zeros(0, dtype=np.int64)
    lengths = slots[:, 0]
    first_of_length = np.searchsorted(lengths, np.arange(capacity + 2))
    sent = documents.sparkSession.sparkContext.broadcast((slots, starts, first_of_length))

    def compute(doc_ids, numbers, begins, sizes, checks, places):
        slots, starts, first_of_length = sent.value
        size, place = np.array(sizes), np.array(places)
        rank = starts[first_of_length[size]] + place
        at = np.searchsorted(starts, rank, side="right") - 1
        return {
            "doc_id": doc_ids, "piece": numbers, "start": begins, "length": sizes, "ids_crc32": checks,
            "sequence_id": slots[at, 2] + rank - starts[at], "offset": slots[at, 3],
        }

    columns = ("doc_id", "piece", "start", "length", "ids_crc32", "place")
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    return map_slices(number_within_length(pieces).select(*columns), schema, compute, rows=10_000)


def packed_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All stored documents packed into sequences; tokenizer_dir defaults to TOKENIZER_DIR."""
    return pack_documents(scan_table(spark, folder, "documents"), word_tokenizer_path(tokenizer_dir))


def word_tokenizer_path(tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
