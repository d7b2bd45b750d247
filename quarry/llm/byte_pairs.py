"""Byte-level BPE encoding and decoding with a vocabulary of merge ranks.

A pre-token is a linked list of byte pieces. Every neighbouring pair that the
vocabulary can merge waits in the bucket of its rank, and a bitmap in levels
tells which buckets hold something, so the lowest rank is found with a few
find-first-set steps however long the pre-token is. Entries whose pieces have
changed since are skipped when they come up.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
import struct
from collections.abc import Callable
from heapq import heappop, heappush

import regex
from pyspark.sql import DataFrame, SparkSession

from quarry.llm.batches import map_slices
from quarry.sources.staging import scan_table

#: How the vocabulary's texts are split before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A space within a run of white space that doesn't belong to the word after it.
INNER_SPACE = re.compile(r"\s (?:\s|\Z)")
#: Encoded words that a Python worker keeps in each of two generations; when the younger is full, the older goes.
CACHED_WORDS = 1_000_000
CACHED_LENGTH = 64

#: Ranks that one word of the lower bitmap covers; the upper bitmap has a bit for each such word.
WORD_BITS = 8
WORD_MASK = (1 << WORD_BITS) - 1


class PairMerger:
    """Merges one pre-token at a time; its queue is empty between calls and is used again."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self.lower = [0] * ((max(ranks.values(), default=0) >> WORD_BITS) + 1)
        self.buckets: dict[int, list[int]] = {}

    def merge(self, piece: bytes) -> list[int]:
        """The ids of one pre-token: always the lowest rank next, and of equal ranks the leftmost."""
        ranks, lower, buckets = self.ranks.get, self.lower, self.buckets
        whole = ranks(piece)
        if whole is not None:
            return [whole]
        n = len(piece)
        end = list(range(1, n + 1))  # where the part that starts here ends; 0 once an earlier part holds it
        before = list(range(-1, n))  # where the part before it starts
        upper = 0
        for i in range(n - 1):
            rank = ranks(piece[i : i + 2])
            if rank is None:
                continue
            if rank in buckets:
                buckets[rank].append(i)
            else:
                buckets[rank] = [i]
                lower[rank >> WORD_BITS] |= 1 << (rank & WORD_MASK)
                upper |= 1 << (rank >> WORD_BITS)
        while upper:
            word = (upper & -upper).bit_length() - 1
            held = lower[word]
            rank = word << WORD_BITS | (held & -held).bit_length() - 1
            bucket = buckets[rank]
            if len(bucket) > 1:
                i = heappop(bucket)
            else:
                i = bucket[0]
                del buckets[rank]
                lower[word] = held = held & (held - 1)
                if not held:
                    upper &= upper - 1
            middle = end[i]
            if not middle or middle >= n:
                continue
            stop = end[middle]
            if ranks(piece[i:stop]) != rank:
                continue  # stale: a part has grown since
            end[i], end[middle] = stop, 0
            if stop < n:
                before[stop] = i
                left, right = i, end[stop]
            elif i:
                left, right = before[i], stop
            else:
                continue
            while True:
                rank = ranks(piece[left:right])
                if rank is not None:
                    if rank in buckets:
                        heappush(buckets[rank], left)
                    else:
                        buckets[rank] = [left]
                        lower[rank >> WORD_BITS] |= 1 << (rank & WORD_MASK)
                        upper |= 1 << (rank >> WORD_BITS)
                if left < i or not i:
                    break
                left, right = before[i], stop
        ids, i = [], 0
        while i < n:
            ids.append(self.ranks[piece[i : end[i]]])
            i = end[i]
        return ids


class BytePairCodec:
    """Encode texts to ids, as little-endian unsigned 32-bit integers, and decode them."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> None:
        self.ranks = ranks
        self.split = regex.compile(pattern).findall
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.words: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.merge = PairMerger(ranks).merge

    def encode_word(self, word: str) -> bytes:
        """The ids of a word with what stands around it; kept for later unless it is long."""
        made = self.older.get(word)
        if made is None:
            parts = self.split(word)
            if len(parts) == 1:
                ids = self.merge(word.encode("utf-8", "replace"))
                made = struct.pack(f"<{len(ids)}I", *ids)
            else:
                made = b"".join([self.words.get(part) or self.encode_word(part) for part in parts])
        if len(word) <= CACHED_LENGTH:
            if len(self.words) >= CACHED_WORDS:
                self.older, self.words = self.words, {}
            self.words[word] = made
        return made

    def encode(self, text: str) -> bytes:
        """The ids of a whole text.

        Each space starts a new pre-token unless it stands inside a longer run
        of white space, so most texts can be cut before their spaces, and words
        seen before are taken from the cache.
        """
        if "\0" in text or INNER_SPACE.search(text):
            words = self.split(text)
        else:
            words = text.replace(" ", "\0 ").split("\0")
        encode = self.encode_word
        return b"".join([self.words.get(word) or encode(word) for word in words])

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, struct.unpack(f"<{len(ids) // 4}I", ids)))


def read_ranks(path: str) -> bytes:
    """The bytes of a rank file: per line, a token in base64 and its rank."""
    with open(path, "rb") as file:
        return file.read()


def parse_ranks(content: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}


def codec_on_workers(spark: SparkSession, path: str) -> Callable[[], BytePairCodec]:
    """A function that gives each Python worker its codec; the rank file is read here and sent out once."""
    sent = spark.sparkContext.broadcast(read_ranks(path))

    def codec() -> BytePairCodec:
        made = CODECS.get(path)
        if made is None:
            made = CODECS[path] = BytePairCodec(parse_ranks(sent.value))
        return made

    return codec


CODECS: dict[str, BytePairCodec] = {}


def encode_documents(documents: DataFrame, ranks_path: str) -> DataFrame:
    """doc_id and ids (binary, little-endian unsigned 32-bit integers) of every text; null counts as empty."""
    codec = codec_on_workers(documents.sparkSession, ranks_path)

    def compute(doc_ids, texts):
        encode = codec().encode
        return {"doc_id": doc_ids, "ids": [encode(text or "") for text in texts]}

    return map_slices(documents.select("doc_id", "text"), "doc_id long, ids binary", compute)


def digest_round_trips(documents: DataFrame, ranks_path: str) -> DataFrame:
    """Encode and decode every text; token counts and SHA-256 digests of the ids and of the decoded bytes.

    One row per input row: doc_id, n_tokens, ids_sha256, decoded_sha256. Null
    and empty texts have no tokens. Only doc_id and text are read.
    """
    codec = codec_on_workers(documents.sparkSession, ranks_path)

    def compute(doc_ids, texts):
        own = codec()
        made = [own.encode(text or "") for text in texts]
        return {
            "doc_id": doc_ids,
            "n_tokens": [len(ids) // 4 for ids in made],
            "ids_sha256": [hashlib.sha256(ids).hexdigest() for ids in made],
            "decoded_sha256": [hashlib.sha256(own.decode(ids)).hexdigest() for ids in made],
        }

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return map_slices(documents.select("doc_id", "text"), schema, compute)


def document_byte_tokens(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts and digests of every stored document; tokenizer_dir defaults to TOKENIZER_DIR."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return digest_round_trips(scan_table(spark, folder, "documents"), path)
