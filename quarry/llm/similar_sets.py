"""Join texts whose sets of word n-grams overlap: a chosen-path join with exact confirmation.

Each text is the set of its five-word sequences. Several runs follow sampled
members of the set down a tree: two similar sets often sample the same member,
so they tend to stay in one node. Nodes that are small are compared inside;
large ones are split by the next sampled member. Sketches decide who belongs
together for now; then the full sets of each such class are compared, so the
links returned are exact. Texts with equal sets are one node throughout, and
only classes and counts leave a task, never all pairs.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from quarry.llm.batches import map_slices
from quarry.runtime import materialize
from quarry.sources.staging import scan_table

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: A pair at the limit misses each run with 36 %, and all of them with 0.03 %.
RUNS = 8
#: Sets in large nodes follow longer paths, where a pair misses a run with up to 59 %, and all of both kinds with 0.02 %.
MORE_RUNS = 8
FIRST_DEPTH = 2
LAST_DEPTH = 4
#: Nodes up to this size are compared inside one task.
NODE_SIZE = 1024
#: Sketch positions, and the similarity from which two sketches are worth an exact comparison.
SKETCH_SIZE = 128
SKETCH_SIMILARITY = 0.62
#: Sets of one class that are compared at once in one task.
BLOCK_SETS = 2048
COMPARED_COLUMNS = 2048

MULTIPLIERS = np.random.default_rng(7).integers(1 << 32, 1 << 63, (RUNS + MORE_RUNS) * LAST_DEPTH, dtype=np.uint64) | np.uint64(1)
MIX = np.uint64(0x9E3779B97F4A7C15)


def shingle_set(text: str) -> np.ndarray:
    """Sorted 32-bit hashes of the text's five-word sequences in lower case; a shorter text is one sequence."""
    words = text.lower().encode("utf-8", "replace").split()
    if not words:
        return np.zeros(0, dtype=np.uint32)
    codes = np.fromiter(map(zlib.crc32, words), dtype=np.uint64, count=len(words))
    made = np.zeros(max(1, len(codes) - SHINGLE_WORDS + 1), dtype=np.uint64)
    for i in range(min(SHINGLE_WORDS, len(codes))):
        made = (made ^ codes[i : i + len(made)]) * MIX
        made ^= made >> np.uint64(29)
    return np.unique((made >> np.uint64(32)).astype(np.uint32))


def sketch(members: np.ndarray) -> np.ndarray:
    """The lowest member in each of equal ranges, 16 bits of it; 0 where a range is empty."""
    edges = np.arange(SKETCH_SIZE + 1, dtype=np.uint64) << np.uint64(32 - SKETCH_SIZE.bit_length() + 1)
    at = np.searchsorted(members, edges)
    lowest = members[np.minimum(at[:-1], len(members) - 1)]
    return np.where(at[:-1] < at[1:], lowest & np.uint32(0xFFFF) | np.uint32(1), 0).astype(np.uint16)


def chosen_paths(members: np.ndarray, runs: range = range(RUNS)) -> list[list[int]]:
    """For each of ``runs``, the node reached at each depth from FIRST_DEPTH to LAST_DEPTH."""
    wide, paths = members.astype(np.uint64), []
    for run in runs:
        node, path = run + 1, []
        for depth in range(LAST_DEPTH):
            token = int(((wide * MULTIPLIERS[run * LAST_DEPTH + depth]) >> np.uint64(32)).min())
            node = (node * 0x100000001B3 ^ token) * 0x9E3779B97F4A7C15 % (1 << 64)
            node ^= node >> 31
            if depth + 1 >= FIRST_DEPTH:
                path.append(node - (1 << 63))
        paths.append(path)
    return paths


def roots(linked: np.ndarray) -> np.ndarray:
    """The lowest index that each row of a symmetric boolean matrix is connected to."""
    root = np.arange(len(linked))
    seen = np.zeros(len(linked), dtype=bool)
    for start in range(len(linked)):
        if seen[start]:
            continue
        seen[start], front = True, np.array([start])
        while len(front):
            root[front] = start
            reached = linked[front].any(axis=0) & ~seen
            seen |= reached
            front = np.flatnonzero(reached)
    return root


def similar_sketches(sketches: np.ndarray) -> np.ndarray:
    same = np.zeros((len(sketches), len(sketches)), dtype=np.int16)
    either = np.zeros_like(same)
    for column in sketches.T:
        filled = column > 0
        same += (column[:, None] == column[None, :]) & filled[:, None]
        either += filled[:, None] | filled[None, :]
    return same >= SKETCH_SIMILARITY * either


def similar_sets(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Which sets of ``left`` and ``right`` have a Jaccard similarity of SIMILARITY or more."""
    sizes = [np.array([len(s) for s in side], dtype=np.float32) for side in (left, right)]
    values = [np.concatenate(side) for side in (left, right)]
    owners = [np.repeat(np.arange(len(side)), size.astype(int)) for side, size in zip((left, right), sizes)]
    both = np.intersect1d(*values)
    shared = np.zeros((len(left), len(right)), dtype=np.float32)
    columns = [np.searchsorted(both, v) for v in values]
    held = [(c < len(both)) & (both[np.minimum(c, len(both) - 1)] == v) if len(both) else np.zeros(len(v), bool) for c, v in zip(columns, values)]
    ordered = []
    for column, owner, keep in zip(columns, owners, held):
        column, owner = column[keep], owner[keep]
        order = np.argsort(column, kind="stable")
        ordered.append((column[order], owner[order]))
    for start in range(0, len(both), COMPARED_COLUMNS):
        parts = []
        for (column, owner), side in zip(ordered, (left, right)):
            a, b = np.searchsorted(column, [start, start + COMPARED_COLUMNS])
            part = np.zeros((len(side), COMPARED_COLUMNS), dtype=np.float32)
            part[owner[a:b], column[a:b] - start] = 1
            parts.append(part)
        if len(left) * len(right) > 4096:
            shared += parts[0] @ parts[1].T
        else:  # most classes are small; few rows need no matrix library
            shared += np.einsum("ik,jk->ij", *parts)
    # in whole numbers, so that a similarity of exactly the limit counts
    return shared * (1 + SIMILARITY) >= SIMILARITY * (sizes[0][:, None] + sizes[1][None, :]) - 1e-3


def linked_rows(linked: np.ndarray, copies: np.ndarray) -> np.ndarray:
    """How many rows each set is linked to, row by row so that the matrix isn't widened."""
    return np.array([copies[row].sum() for row in linked], dtype=np.int64)


def connected(members: DataFrame, label: str) -> DataFrame:
    """key and label (the lowest key connected to it) for rows (key, hub) that connect all keys of a hub."""
    lowest = members.groupBy("hub").agg(F.min("key").alias("low"))
    labels = materialize(members.join(lowest, "hub").groupBy("key").agg(F.min("low").alias("label")), label)
    while True:
        reached = members.join(labels, "key").groupBy("hub").agg(F.min("label").alias("low"))
        nearer = members.join(reached, "hub").groupBy("key").agg(F.min("low").alias("label"))
        # a label's own label is as good, which shortens long chains
        jumps = labels.select(F.col("key").alias("label"), F.col("label").alias("further"))
        new = materialize(
            nearer.join(jumps, "label", "left").select("key", F.least("label", "further").alias("label")), label
        )
        if new.join(labels.withColumnRenamed("label", "old"), "key").where(F.col("label") != F.col("old")).isEmpty():
            return new
        labels = new


def small_nodes(paths: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(node, part, key) for every node of two keys or more, split along the path until it is small; and the keys of split nodes.

    A node that is still large at the last depth is dealt into blocks, and each
    part holds two of them, so that all its keys meet.
    """
    depths = LAST_DEPTH - FIRST_DEPTH + 1
    found = split = None
    for depth in range(depths):
        sized = paths.withColumn("node", F.col("path")[depth])
        sized = sized.join(sized.groupBy("node").agg(F.count("*").alias("n")).where("n > 1"), "node")
        small = sized.where(F.col("n") <= NODE_SIZE).select("node", F.lit(0).cast("long").alias("part"), "key")
        found = small if found is None else found.unionByName(small)
        large = materialize(sized.where(F.col("n") > NODE_SIZE).select("key", "path", "node", "n"), "large-nodes")
        split = large.select("key").distinct() if split is None else split
        paths = large.select("key", "path")
    blocks = F.ceil(F.col("n") / NODE_SIZE)
    dealt = large.select("node", "key", blocks.alias("blocks"), F.pmod(F.xxhash64("key", "node"), blocks).alias("own"))
    cells = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))).where("own != other").select(
        "node", (F.least("own", "other") * F.col("blocks") + F.greatest("own", "other")).alias("part"), "key"
    )
    return found.unionByName(cells), split


def sets_of(documents: DataFrame) -> DataFrame:
    """doc_id, key (equal for equal sets; null without words), paths, sketch and members of each row."""

    def compute(doc_ids, texts):
        sets = [shingle_set(text or "") for text in texts]
        stored = [s.tobytes() for s in sets]
        return {
            "doc_id": doc_ids,
            "key": [xxh3_64_intdigest(b) - (1 << 63) if b else None for b in stored],
            "paths": [chosen_paths(s) if len(s) else [] for s in sets],
            "sketch": [sketch(s).tobytes() if len(s) else b"" for s in sets],
            "members": stored,
        }

    schema = "doc_id long, key long, paths array<array<long>>, sketch binary, members binary"
    return map_slices(documents.select("doc_id", "text"), schema, compute)


def further_paths(keys: list[int], members: list[bytes]) -> dict:
    """The paths of stored sets in the runs after the first ones."""
    runs = range(RUNS, RUNS + MORE_RUNS)
    return {"key": keys, "paths": [chosen_paths(np.frombuffer(m, dtype=np.uint32), runs) for m in members]}


def join_similar(documents: DataFrame) -> DataFrame:
    """doc_id, class_id and n_links of every row of ``documents``.

    n_links counts the other rows whose similarity to this one is 0.8 or more.
    class_id is the lowest doc_id among all rows that such links connect. Rows
    without words have no links and are classes of their own. Rows without
    doc_id take part. Only doc_id and text are read.
    """
    stored = materialize(sets_of(documents).withColumn("row_no", F.monotonically_increasing_id()), "ngram-sets")
    # one row per different set; equal texts are only counted
    different = materialize(
        stored.where(F.col("key").isNotNull())
        .groupBy("key")
        .agg(
            F.count("*").alias("copies"), F.min("doc_id").alias("lowest_id"), F.min("row_no").alias("row_no"),
            F.min(F.struct("paths", "sketch")).alias("s"),
        )
        .select("key", "copies", "lowest_id", "row_no", "s.*"),
        "different-sets",
    )
    nodes, split = small_nodes(different.select("key", F.explode("paths").alias("path")))
    if not split.isEmpty():
        crowded = split.join(different.select("key", "row_no"), "key").join(stored.select("row_no", "members"), "row_no")
        further = map_slices(crowded.select("key", "members"), "key long, paths array<array<long>>", further_paths)
        nodes = nodes.unionByName(small_nodes(materialize(further, "further-paths").select("key", F.explode("paths").alias("path")))[0])

    def link_sketches(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("key")
        keys = rows["key"].to_numpy()
        root = roots(similar_sketches(np.array([np.frombuffer(s, dtype=np.uint16) for s in rows["sketch"]])))
        linked = np.bincount(root, minlength=len(keys))[root] > 1
        # the hub's name holds node and lowest key; both are 64-bit hashes
        hub = (keys[root].astype(np.uint64) * MIX ^ rows["node"].to_numpy().astype(np.uint64) + rows["part"].to_numpy().astype(np.uint64)).astype(np.int64)
        return pd.DataFrame({"key": keys[linked], "hub": hub[linked]})

    hubs = materialize(
        nodes.join(different.select("key", "sketch"), "key").groupBy("node", "part").applyInPandas(link_sketches, "key long, hub long"),
        "sketch-links",
    )
    likely = connected(hubs, "likely-classes")
    blocks = likely.groupBy("label").agg(F.ceil(F.count("*") / BLOCK_SETS).alias("blocks"))
    own_block = F.pmod(F.xxhash64("key"), F.col("blocks"))
    dealt = likely.join(blocks, "label").select("key", "label", "blocks", own_block.alias("own"))
    # every block of a class meets every other one, and itself
    cells = dealt.select(
        "key", "label", "own", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other")
    ).select("key", "label", "own", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
    # the set of a class member is read from the first row that has it, however many copies there are
    chosen = dealt.select("key").join(different.select("key", "copies", "row_no"), "key")
    members = chosen.join(stored.select("row_no", "members"), "row_no").drop("row_no")
    full = members.join(cells, "key")

    def link_sets(rows: pd.DataFrame) -> pd.DataFrame:
        sides = [rows[rows["own"] == rows[side].iloc[0]].sort_values("key") for side in ("i", "j")]
        sets = [[np.frombuffer(m, dtype=np.uint32) for m in side["members"]] for side in sides]
        if not sets[0] or not sets[1]:
            return pd.DataFrame({"key": [], "hub": [], "links": []}).astype("int64")
        linked = similar_sets(*sets)
        keys, copies = [side["key"].to_numpy() for side in sides], [side["copies"].to_numpy() for side in sides]
        label = rows["label"].iloc[0]
        if rows["i"].iloc[0] == rows["j"].iloc[0]:
            return pd.DataFrame({"key": keys[0], "hub": keys[0][roots(linked)], "links": linked_rows(linked, copies[0]) - copies[0]})
        n = len(keys[0])
        square = np.zeros((n + len(keys[1]),) * 2, dtype=bool)
        square[:n, n:], square[n:, :n] = linked, linked.T
        every = np.concatenate(keys)
        return pd.DataFrame({"key": every, "hub": every[roots(square)], "links": np.concatenate([linked_rows(linked, copies[1]), linked_rows(linked.T, copies[0])])})

    linked = materialize(full.groupBy("label", "i", "j").applyInPandas(link_sets, "key long, hub long, links long"), "set-links")
    classes = connected(linked.select("key", "hub").distinct(), "classes")
    links = linked.groupBy("key").agg(F.sum("links").alias("links"))
    placed = different.select("key", "copies", "lowest_id").join(classes, "key", "left").join(links, "key", "left").select(
        "key", F.coalesce("label", "key").alias("label"), "lowest_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )
    lowest = placed.groupBy("label").agg(F.min("lowest_id").alias("class_id"))
    named = placed.join(lowest, "label").select("key", "class_id", "n_links")
    return stored.select("doc_id", "key").join(named, "key", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links")
    )


def keep_one_per_class(documents: DataFrame) -> DataFrame:
    """The rows of ``documents``, unchanged, that are the lowest doc_id of their class; rows without doc_id stay."""
    copies = join_similar(documents).where(F.col("doc_id") != F.col("class_id")).select(F.col("doc_id").alias("copy_id")).distinct()
    return documents.join(copies, documents["doc_id"] == copies["copy_id"], "left_anti")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Classes and link counts of the stored documents."""
    return join_similar(scan_table(spark, folder, "documents"))
