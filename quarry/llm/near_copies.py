"""Near copies by MinHash: one permutation, filled bins, banded buckets and star-shaped candidates.

Each text is the set of its four-word sequences. Hashed once, the set leaves
the lowest hash of every bin as its signature; an empty bin takes the value of
another bin, found by a fixed random search. Texts with equal bands of the
signature share a bucket, and a bucket links each of them only to its hub, so
candidates stay in proportion to the texts. Links are confirmed on full sets:
first every member of a candidate class against one of them, then only those
that aren't similar to it against the others.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from quarry.llm.batches import map_slices
from quarry.llm.similar_sets import connected, roots
from quarry.runtime import materialize
from quarry.sources.staging import scan_table

SHINGLE_WORDS = 4
#: Two texts are linked if 100 times the shared sequences are this many times all their sequences, or more.
SIMILAR_PERCENT = 80

#: Bins of a signature, and how many make a band. At the limit, a pair meets in no bucket with 1 in 20 million.
BINS = 128
BAND_BINS = 4
#: Candidates whose signatures agree in fewer bins than this share are dropped; at the limit, that is 4.5 standard deviations below.
SIGNATURE_SIMILARITY = 0.64
#: Sets of a class that a task compares at once with one of their class, or with as many others.
PART_SETS = 512

MIX = np.uint64(0x9E3779B97F4A7C15)
#: For each bin, all bins in the order in which it looks for a value: itself first, then a random order.
SEARCH = np.random.default_rng(5).permuted(np.tile(np.arange(BINS), (BINS, 1)), axis=1).T
SEARCH = np.concatenate([np.arange(BINS)[None, :], SEARCH])
#: Hashes of words that a Python worker keeps.
CACHED_WORDS = 500_000


class WordHashes(dict):
    """64-bit hashes of words, kept for later."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        made = self[word] = xxh3_64_intdigest(word)
        return made


WORD_HASHES = WordHashes()


def shingle_set(text: str) -> np.ndarray:
    """Sorted 64-bit hashes of the text's four-word sequences, A to Z in lower case; a shorter text is one sequence."""
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return np.zeros(0, dtype=np.uint64)
    codes = np.fromiter(map(WORD_HASHES.__getitem__, words), dtype=np.uint64, count=len(words))
    length = min(SHINGLE_WORDS, len(codes))
    made = np.full(len(codes) - length + 1, length, dtype=np.uint64)
    for i in range(length):
        made = (made ^ codes[i : i + len(made)]) * MIX
        made ^= made >> np.uint64(29)
    return np.unique(made * MIX)


def signature(members: np.ndarray) -> np.ndarray:
    """The lowest member of each bin, 32 bits of it; an empty bin takes the first value that its search finds."""
    shift = np.uint64(64 - (BINS.bit_length() - 1))
    bins, first = np.unique(members >> shift, return_index=True)
    lowest = np.zeros(BINS, dtype=np.uint32)
    filled = np.zeros(BINS, dtype=bool)
    lowest[bins.astype(np.int64)] = (members[first] >> np.uint64(20)).astype(np.uint32)
    filled[bins.astype(np.int64)] = True
    if len(bins) < BINS:
        lowest = lowest[SEARCH[filled[SEARCH].argmax(axis=0), np.arange(BINS)]]
    return lowest


def buckets(signed: np.ndarray) -> list[int]:
    """A 64-bit name for each band of a signature."""
    bands = signed.reshape(-1, BAND_BINS).astype(np.uint64)
    names = np.arange(len(bands), dtype=np.uint64)
    for column in bands.T:
        names = (names ^ column) * MIX
        names ^= names >> np.uint64(31)
    return names.view(np.int64).tolist()


def sets_of(documents: DataFrame) -> DataFrame:
    """doc_id, n_shingles, digest (equal for equal sets; null without words), buckets, signature and text of each row.

    A text takes less room than its set, so the few sets that are compared are made again from it.
    """

    def compute(doc_ids, texts):
        sets = [shingle_set(text or "") for text in texts]
        signed = [signature(s) if len(s) else None for s in sets]
        return {
            "doc_id": doc_ids,
            "n_shingles": [len(s) for s in sets],
            "digest": [xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets],
            "buckets": [[] if s is None else buckets(s) for s in signed],
            # one byte of each bin is enough to compare two signatures
            "signature": [None if s is None else s.astype(np.uint8).tobytes() for s in signed],
            "text": texts,
        }

    schema = "doc_id long, n_shingles long, digest binary, buckets array<long>, signature binary, text string"
    return map_slices(documents.select("doc_id", "text"), schema, compute)


def candidate_stars(different: DataFrame) -> DataFrame:
    """(key, hub) of sets that share a bucket with its hub and have a similar signature, the hub itself included."""
    placed = different.select("key", F.explode("buckets").alias("bucket"))
    hubs = placed.groupBy("bucket").agg(F.min("key").alias("hub"), F.count("*").alias("n")).where("n > 1").drop("n")
    met = placed.join(hubs, "bucket").where("key != hub").select("key", "hub").distinct()
    signed = different.select("key", "signature")
    both = met.join(signed, "key").join(signed.select(F.col("key").alias("hub"), F.col("signature").alias("hub_signature")), "hub")

    def keep_similar(keys, hubs, signatures, hub_signatures):
        left, right = (np.frombuffer(b"".join(s), dtype=np.uint8).reshape(-1, BINS) for s in (signatures, hub_signatures))
        similar = np.flatnonzero((left == right).mean(axis=1) >= SIGNATURE_SIMILARITY)
        return {"key": [keys[i] for i in similar], "hub": [hubs[i] for i in similar]}

    chosen = both.select("key", "hub", "signature", "hub_signature")
    stars = materialize(map_slices(chosen, "key long, hub long", keep_similar, rows=4096), "candidate-stars")
    return stars.unionByName(stars.select(F.col("hub").alias("key"), "hub").distinct())


def linked_sets(ones: list[np.ndarray], others: list[np.ndarray]) -> np.ndarray:
    """For each of ``ones`` and ``others``, whether the two sets are similar enough for a link."""
    values = np.concatenate(others)
    known, places = np.unique(values, return_inverse=True)
    sizes = np.array([len(s) for s in others])
    starts = np.cumsum(sizes) - sizes
    held = np.zeros(len(known) + 1, dtype=np.int64)
    linked = np.zeros((len(ones), len(others)), dtype=bool)
    for i, one in enumerate(ones):
        at = np.searchsorted(known, one)
        at[(at < len(known)) & (known[np.minimum(at, len(known) - 1)] != one)] = len(known)
        held[at] = 1
        held[-1] = 0
        shared = np.add.reduceat(held[places], starts)
        linked[i] = 100 * shared >= SIMILAR_PERCENT * (len(one) + sizes - shared)
        held[at] = 0
    return linked


def read_sets(rows: pd.DataFrame) -> list[np.ndarray]:
    return [shingle_set(text) for text in rows["text"]]


def confirmed_links(classes: DataFrame, texts: DataFrame) -> DataFrame:
    """(key, hub) rows that connect the sets of each candidate class exactly as links do.

    ``classes`` holds key and label (the lowest key of the class), ``texts``
    the whole text of each key. Classes are dealt into parts. The set that names
    the class visits every part; then those that it isn't linked to do.
    """
    parts = classes.groupBy("label").agg(F.ceil(F.count("*") / PART_SETS).alias("parts"))
    dealt = classes.join(parts, "label").withColumn("part", F.pmod(F.xxhash64("key"), F.col("parts")))
    every_part = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part")
    named = dealt.where("key = label").select("key", "label", every_part, F.lit(True).alias("visits"))
    own = dealt.where("key != label").select("key", "label", "part", F.lit(False).alias("visits"))

    def compare_with_first(rows: pd.DataFrame) -> pd.DataFrame:
        first, others = rows[rows["visits"]], rows[~rows["visits"]]
        if others.empty:
            return pd.DataFrame({"key": [], "label": [], "linked": []}).astype({"key": "int64", "label": "int64", "linked": "bool"})
        linked = linked_sets(read_sets(first), read_sets(others))[0]
        return pd.DataFrame({"key": others["key"], "label": others["label"], "linked": linked})

    compared = materialize(
        named.unionByName(own).join(texts, "key").groupBy("label", "part")
        .applyInPandas(compare_with_first, "key long, label long, linked boolean"),
        "first-links",
    )
    apart = compared.where(~F.col("linked")).select("key", "label")
    visits = apart.groupBy("label").agg(F.ceil(F.count("*") / PART_SETS).alias("visits"))
    # the sets apart, in groups, visit every part of their class
    guests = apart.join(parts, "label").join(visits, "label").select(
        "key", "label", every_part, F.pmod(F.xxhash64("key"), F.col("visits")).alias("visit"), F.lit(True).alias("guest")
    )
    hosts = dealt.join(visits, "label").join(compared.select("key", "linked"), "key", "left").select(
        "key", "label", "part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("visits") - 1)).alias("visit"),
        F.lit(False).alias("guest"), F.coalesce("linked", F.lit(True)).alias("linked"),
    )

    def compare_guests(rows: pd.DataFrame) -> pd.DataFrame:
        guests, hosts = rows[rows["guest"]], rows[~rows["guest"]]
        if guests.empty or hosts.empty:
            return pd.DataFrame({"key": [], "hub": []}).astype("int64")
        # sets that are linked to the first one stand for it
        ends = np.where(hosts["linked"], hosts["label"], hosts["key"]).astype(np.int64)
        keys, places = np.unique(np.concatenate([guests["key"].to_numpy(), ends]), return_inverse=True)
        linked = linked_sets(read_sets(guests), read_sets(hosts))
        square = np.zeros((len(keys), len(keys)), dtype=bool)
        from_, to = np.nonzero(linked)
        from_, to = places[from_], places[len(guests) + to]
        square[from_, to] = square[to, from_] = True
        return pd.DataFrame({"key": keys, "hub": keys[roots(square)]})

    further = guests.withColumn("linked", F.lit(False)).unionByName(hosts).join(texts, "key").groupBy("label", "part", "visit").applyInPandas(
        compare_guests, "key long, hub long"
    )
    near = compared.where("linked").select("key", F.col("label").alias("hub"))
    return near.unionByName(classes.where("key = label").select("key", F.col("label").alias("hub"))).unionByName(further)


def find_near_copies(documents: DataFrame) -> DataFrame:
    """doc_id, n_shingles, component_id and kept of every row of ``documents``.

    Rows whose sets overlap by 80 % or more are linked; component_id is the
    lowest doc_id that links lead to, and kept marks the rows that have it.
    Rows without words are linked with nothing. Rows without doc_id take part;
    their component_id is null, and they are kept, if no row with one is linked.
    Repeated rows of one doc_id are kept together. Only doc_id and text are read.
    """
    stored = materialize(sets_of(documents).withColumn("row_no", F.monotonically_increasing_id()), "shingle-sets")
    # one row per different set, under the number of its first row
    groups = materialize(
        stored.where(F.col("digest").isNotNull()).groupBy("digest").agg(F.min("row_no").alias("key"), F.min("doc_id").alias("lowest_id")),
        "different-sets",
    )
    firsts = stored.join(groups.select("key"), F.col("row_no") == F.col("key"))
    classes = connected(candidate_stars(firsts.select("key", "buckets", "signature")), "candidate-classes")
    texts = classes.select("key").join(stored.select(F.col("row_no").alias("key"), "text"), "key")
    components = connected(materialize(confirmed_links(classes, texts), "confirmed-links"), "components")
    named = groups.join(components, "key", "left").withColumn("label", F.coalesce("label", "key"))
    lowest = named.groupBy("label").agg(F.min("lowest_id").alias("component_id"))
    placed = stored.select("doc_id", "n_shingles", "digest").join(named.join(lowest, "label").select("digest", "component_id"), "digest", "left")
    component = F.when(F.col("digest").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return placed.select("doc_id", "n_shingles", component.alias("component_id")).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
    )


def document_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Near copies among the stored documents."""
    return find_near_copies(scan_table(spark, folder, "documents"))
