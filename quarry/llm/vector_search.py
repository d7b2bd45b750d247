"""Exact top-k search by inner product over integer vectors.

The stored vectors are dealt into blocks. Within a block, components are
posted in segments of falling impact (their size), and a batch of queries adds
up one segment after the other. What the rest can still add is bounded by the
length of the rest, so a query stops when the bound proves which vectors can
still belong to its best; only those get their exact score.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quarry.sources.staging import scan_table

SCALE = 256
NEIGHBOURS = 5
QUERY_STEP = 50
BLOCK_ROWS = 8192
QUERY_ROWS = 2048
#: Queries that are added up at once; bounds the memory of a task.
BATCH_QUERIES = 256
#: Share of a component's largest size at which each segment ends.
SEGMENT_ENDS = (0.4, 0.2, 0.1, 0.0)
#: Scores are computed exactly once this share of vectors or fewer can still be among the best.
RESCORED_SHARE = 0.02


def usable(vector: Column) -> Column:
    """Not null, and without null, NaN or infinite components."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & ~bad


def integer_rows(vectors: pd.Series) -> np.ndarray:
    """floor(256 x) of every component, in double precision; shorter vectors end in zeros."""
    rows = [np.floor(SCALE * np.asarray(v, dtype=np.float64)) for v in vectors]
    width = max(map(len, rows), default=0)
    made = np.zeros((len(rows), width))
    for i, row in enumerate(rows):
        made[i, : len(row)] = row
    return made


def impact_segments(rows: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """The components by falling size: each segment, and the length of what follows it in each row."""
    size = np.abs(rows)
    top = size.max(initial=0)
    segments, above = [], np.inf
    for share in SEGMENT_ENDS:
        held = (size >= share * top) & (size < above) if share else size < above
        above = share * top
        rest = np.where(size < above, rows, 0) if share else np.zeros((len(rows), 1))
        segments.append((np.where(held, rows, 0), np.sqrt((rest * rest).sum(axis=1))))
    return segments


def best_in_block(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, ids: np.ndarray, k: int) -> list[tuple]:
    """(query, id, score) of each query's ``k`` best rows, smaller ids first among equals; ``ids`` rise."""
    width = max(queries.shape[1], rows.shape[1])
    queries, rows = (np.pad(a, ((0, 0), (0, width - a.shape[1]))) for a in (queries, rows))
    segments, found = impact_segments(rows), []
    for start in range(0, len(queries), BATCH_QUERIES):
        batch, own = queries[start : start + BATCH_QUERIES], query_ids[start : start + BATCH_QUERIES]
        lengths = np.sqrt((batch * batch).sum(axis=1))
        itself = own[:, None] == ids[None, :]
        sums = np.where(itself, -np.inf, 0.0)
        for segment, rest in segments:
            sums += batch @ segment.T
            slack = lengths[:, None] * rest[None, :] * (1 + 1e-9)
            least = np.partition(sums - slack, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(batch), -np.inf)
            possible = (sums + slack >= least[:, None]) & ~itself
            if possible.sum() <= RESCORED_SHARE * possible.size:
                break
        for i, row in enumerate(possible):
            members = np.flatnonzero(row)
            scores = (rows[members] @ batch[i]).astype(np.int64)
            for j in np.lexsort((ids[members], -scores))[:k]:
                found.append((own[i], ids[members[j]], scores[j]))
    return found


def top_neighbours(vectors: DataFrame, queries: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """query_id, rank, vec_id and score of the ``k`` best rows of ``vectors`` for each row of ``queries``.

    Both have vec_id and embedding. A query never finds rows with its own id;
    equal scores rank by smaller vec_id. Rows with an unusable vector or no id
    take no part, and repeated rows count once. Scores are exact up to 2**53.
    """
    schema = "query_id long, vec_id long, score long"
    ready = F.col("vec_id").isNotNull() & usable(F.col("embedding"))
    stored = vectors.where(ready).select("vec_id", "embedding").dropDuplicates(["vec_id"])
    asked = queries.where(ready).select("vec_id", "embedding").dropDuplicates(["vec_id"])
    blocks = max(1, math.ceil(vectors.count() / BLOCK_ROWS))
    rounds = max(1, math.ceil(queries.count() / QUERY_ROWS))
    # every block of rows meets every block of queries: both are repeated by the other's number of blocks
    stored = stored.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks))).withColumn(
        "round", F.explode(F.sequence(F.lit(0), F.lit(rounds - 1)))
    )
    asked = asked.withColumn("round", F.pmod(F.xxhash64("vec_id"), F.lit(rounds)).cast("int")).withColumn(
        "block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))
    )

    def search(rows: pd.DataFrame, batch: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("vec_id")
        found = []
        if len(rows) and len(batch):
            found = best_in_block(
                integer_rows(batch["embedding"]), batch["vec_id"].to_numpy(), integer_rows(rows["embedding"]), rows["vec_id"].to_numpy(), k
            )
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"]).astype("int64")

    cells = stored.groupBy("block", "round").cogroup(asked.groupBy("block", "round")).applyInPandas(search, schema)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return cells.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest stored embeddings of every fiftieth one."""
    vectors = scan_table(spark, folder, "embeddings")
    return top_neighbours(vectors, vectors.where(F.col("vec_id") % QUERY_STEP == 0))
