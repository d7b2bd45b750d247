"""How far the sources of a language differ in their use of words.

Every source of a language gives each kept term a smoothed share of its words.
Sources are compared with each other over all terms, and with their whole
language to name the terms that mark them. Most terms are equally frequent in a
source (most of all: absent), so a source is a column of runs: terms stand in
an order that brings equal counts together, and a pair of sources is compared
run by run, each difference times the number of terms that share it.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quarry.operators.keys import assign_ordered_keys
from quarry.runtime import materialize
from quarry.sources.staging import scan_table

#: A language keeps the terms that this many of its documents hold.
MIN_DOCUMENTS = 30
#: Added to every count.
SMOOTHING = 5
#: Shares are whole numbers of this part.
SHARE_UNITS = 1_000_000_000
#: Terms named for each source.
TOP_TERMS = 50

#: Terms per stretch of a column, so that no task holds more of a source.
STRETCH_TERMS = 16_384
#: Sources that meet the same number of others in one task.
TILE_SOURCES = 64
#: The order of the terms follows their counts in this many of the largest sources; it changes only the number of runs.
ORDERING_SOURCES = 16
#: Different (source, term) entries that a task counts before it hands them on.
COUNTED_ENTRIES = 250_000

#: Letters A to Z in lower case, other ASCII as space; bytes of other code points stay.
LETTERS = bytes(b if b >= 0x80 or chr(b).isalpha() else 0x20 for b in range(256)).lower()
TERM_COUNTS = "lang string, source string, term string, n long, documents long"


def term_counts(documents: DataFrame) -> DataFrame:
    """Per lang, source and term: occurrences ``n``, and ``documents`` that hold it.

    Null texts, languages and sources count as empty. Every source also has a
    row with a null term, so that one without terms is known. Tasks count ahead,
    and the counts are added up after the shuffle.
    """
    declared = StructType.fromDDL(TERM_COUNTS)
    schema = to_arrow_schema(declared)

    def flush(counts: dict[tuple[str, str], tuple[Counter, Counter]]) -> Iterator[pa.RecordBatch]:
        for (lang, source), (occurrences, holding) in counts.items():
            size = len(occurrences) + 1
            columns = [
                [lang] * size, [source] * size, [None, *(term.decode() for term in occurrences)],
                [0, *occurrences.values()], [0, *map(holding.__getitem__, occurrences)],
            ]
            yield pa.RecordBatch.from_arrays([pa.array(c, type=f.type) for c, f in zip(columns, schema)], schema=schema)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[tuple[str, str], tuple[Counter, Counter]] = {}
        entries = 0
        for batch in batches:
            for lang, source, text in zip(*batch.columns):
                group = counts.setdefault((lang.as_py(), source.as_py()), (Counter(), Counter()))
                before = len(group[0])
                terms = text.as_py().encode().translate(LETTERS).split()
                group[0].update(terms)
                group[1].update(set(terms))
                entries += len(group[0]) - before
                if entries > COUNTED_ENTRIES:
                    yield from flush(counts)
                    counts, entries = {}, 0
        yield from flush(counts)

    texts = documents.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counted = texts.mapInArrow(count, declared)
    return counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))


def share(n: str, total: str, terms: str) -> Column:
    """The smoothed share of ``n`` out of ``total`` words of ``terms`` kinds, in exact whole numbers."""
    return F.expr(f"1 + cast({SHARE_UNITS} AS decimal(38, 0)) * ({n} + {SMOOTHING}) div ({total} + {SMOOTHING} * {terms})")


def describe_sources(counts: DataFrame, kept: DataFrame, held: DataFrame) -> DataFrame:
    """Per lang and source: words in kept terms (``total``), those of the language, its number of terms and of sources."""
    languages = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("lang_total"))
    totals = held.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = counts.where(F.col("term").isNull()).select("lang", "source")
    sources = groups.groupBy("lang").agg(F.count("*").alias("sources"))
    return (
        groups.join(totals, ["lang", "source"], "left").join(languages, "lang", "left").join(sources, "lang")
        .fillna(0, ["total", "terms", "lang_total"])
    )


def order_terms(kept: DataFrame, held: DataFrame, sources: DataFrame) -> DataFrame:
    """lang, term and ``position``: from 0 in each language, terms of equal counts in its largest sources side by side."""
    by_size = Window.partitionBy("lang").orderBy(F.desc("total"), "source")
    largest = sources.withColumn("place", -F.row_number().over(by_size)).where(F.col("place") >= -ORDERING_SOURCES)
    alike = held.join(largest.select("lang", "source", "place"), ["lang", "source"]).groupBy("lang", "term").agg(
        F.array_sort(F.collect_list(F.struct("place", "n"))).alias("counts")
    )
    # terms held by the same sources first come together, then those of equal counts; hashes are enough for that
    same = [F.xxhash64(F.transform("counts", lambda c: c["place"])).alias("held_in"), F.xxhash64("counts").alias("alike")]
    listed = kept.select("lang", "term").join(alike.select("lang", "term", *same), ["lang", "term"], "left")
    numbered = assign_ordered_keys(listed, "number", [F.col(c) for c in ("lang", "held_in", "alike", "term")])
    first = numbered.groupBy("lang").agg(F.min("number").alias("first"))
    return numbered.join(first, "lang").select("lang", "term", (F.col("number") - F.col("first")).alias("position"))


def run_columns(held: DataFrame, order: DataFrame, sources: DataFrame) -> DataFrame:
    """Each source as runs of equal shares, one row per stretch of terms: where runs start, and their shares."""
    stretches = F.greatest(F.ceil(F.col("terms") / STRETCH_TERMS), F.lit(1))
    blank = sources.select(
        "lang", "source", F.explode(F.sequence(F.lit(0).cast("long"), stretches - 1)).alias("stretch"),
        F.when(F.col("terms") > 0, share("0", "total", "terms")).alias("share"), F.lit(None).cast("long").alias("place"), "terms",
    ).withColumn("size", F.least(F.lit(STRETCH_TERMS), F.col("terms") - F.col("stretch") * STRETCH_TERMS)).drop("terms")
    filled = held.join(order, ["lang", "term"]).join(sources.select("lang", "source", "total", "terms"), ["lang", "source"]).select(
        "lang", "source", F.floor(F.col("position") / STRETCH_TERMS).alias("stretch"), F.lit(None).cast("long").alias("size"),
        share("n", "total", "terms").alias("share"), (F.col("position") % STRETCH_TERMS).alias("place"),
    )

    def encode(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        absent = rows["place"].isna()
        size = int(rows.loc[absent, "size"].iloc[0])
        shares = np.full(size, rows.loc[absent, "share"].fillna(0).iloc[0], dtype=np.int64)
        shares[rows.loc[~absent, "place"].to_numpy(dtype=np.int64)] = rows.loc[~absent, "share"].to_numpy(dtype=np.int64)
        starts = np.flatnonzero(np.diff(shares, prepend=-1))
        return pd.DataFrame({"lang": key[0], "source": key[1], "stretch": key[2], "size": size, "starts": [starts.tobytes()], "shares": [shares[starts].tobytes()]})

    schema = "lang string, source string, stretch long, size long, starts binary, shares binary"
    return blank.unionByName(filled).groupBy("lang", "source", "stretch").applyInPandas(encode, schema)


def difference(left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray], size: int) -> int:
    """The sum of differences between two columns of runs (starts, shares) over ``size`` terms."""
    starts = np.union1d(left[0], right[0])
    lengths = np.diff(starts, append=size)
    a, b = (shares[np.searchsorted(own, starts, side="right") - 1] for own, shares in (left, right))
    return int((np.abs(a - b) * lengths).sum())


def compare_sources(columns: DataFrame, sources: DataFrame) -> DataFrame:
    """lang, source, item and value: the difference of every two sources of a language, both ways.

    Sources are dealt into tiles, and each task compares two tiles over one
    stretch of terms; the parts are added up.
    """
    tiles = F.ceil(F.col("sources") / TILE_SOURCES)
    dealt = sources.select("lang", "source", tiles.alias("tiles"), F.pmod(F.xxhash64("source"), tiles).alias("own"))
    met = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1))).select(
        "lang", "source", "own", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")
    )

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        lang, size, i, j = rows[["lang", "size", "i", "j"]].iloc[0]
        runs = {
            r.source: (np.frombuffer(r.starts, dtype=np.int64), np.frombuffer(r.shares, dtype=np.int64)) for r in rows.itertuples()
        }
        first, second = (sorted(rows.loc[rows["own"] == tile, "source"]) for tile in (i, j))
        pairs = [(a, b) for a in first for b in second if i != j or a < b]
        values = [difference(runs[a], runs[b], size) if size else 0 for a, b in pairs]
        both = [(a, b, v) for (a, b), v in zip(pairs, values)] + [(b, a, v) for (a, b), v in zip(pairs, values)]
        return pd.DataFrame(both, columns=["source", "item", "value"]).assign(lang=lang)[["lang", "source", "item", "value"]]

    parts = columns.join(met, ["lang", "source"]).groupBy("lang", "stretch", "i", "j").applyInPandas(
        compare, "lang string, source string, item string, value long"
    )
    return parts.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def marking_terms(held: DataFrame, sources: DataFrame) -> DataFrame:
    """lang, source, item and value: terms with a larger share in a source than in its language, and by how much."""
    known = held.join(sources.select("lang", "source", "total", "terms", "lang_total"), ["lang", "source"])
    more = share("n", "total", "terms") - share("lang_n", "lang_total", "terms")
    return known.select("lang", "source", F.col("term").alias("item"), more.alias("value")).where(F.col("value") > 0)


def audit_sources(documents: DataFrame) -> DataFrame:
    """lang, source, part, item, value and rank: how the sources of each language differ.

    Part ``pair`` holds every other source of the language with the sum of
    differences over all kept terms (0 without any); part ``term`` the terms
    that mark the source, at most TOP_TERMS. The largest value comes first,
    equal ones by item. Null texts, languages and sources count as empty text;
    repeated rows count each. Only lang, source and text are read.
    """
    counts = materialize(term_counts(documents), "term-counts")
    kept = materialize(
        counts.where(F.col("term").isNotNull()).groupBy("lang", "term")
        .agg(F.sum("n").alias("lang_n"), F.sum("documents").alias("held_by")).where(F.col("held_by") >= MIN_DOCUMENTS).drop("held_by"),
        "kept-terms",
    )
    held = materialize(counts.join(kept, ["lang", "term"]).select("lang", "source", "term", "n", "lang_n"), "source-terms")
    sources = materialize(describe_sources(counts, kept, held), "sources")
    columns = materialize(run_columns(held, order_terms(kept, held, sources), sources), "source-runs")
    ranked = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    terms = marking_terms(held, sources).withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= TOP_TERMS)
    pairs = compare_sources(columns, sources).withColumn("rank", F.row_number().over(ranked))
    return pairs.withColumn("part", F.lit("pair")).unionByName(terms.withColumn("part", F.lit("term"))).select(
        "lang", "source", "part", "item", "value", "rank"
    )


def document_source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """The audit of all sources of the stored documents."""
    return audit_sources(scan_table(spark, folder, "documents"))
