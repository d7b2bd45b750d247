"""Prepare a document corpus for training: filter, remove near copies, mask personal data and pack.

Each stage takes (spark, docs, folder) and gives the documents it keeps, with
the columns of the documents table; the last gives the packed pieces. A stage
works on whatever the one before it has kept.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from quarry.llm import line_rules, packing, personal_data, quality_views, similar_sets
from quarry.runtime import materialize
from quarry.sources.staging import scan_table

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are very short, repetitive or little more than boilerplate lines."""
    return line_rules.keep_good_documents(docs)


def quality_classifier(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that two co-trained classifiers call bad."""
    return quality_views.keep_good_documents(docs, scan_table(spark, folder, "labels"))


def near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each class of similar texts."""
    return similar_sets.keep_one_per_class(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data in the texts."""
    return personal_data.mask_personal_data(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place every piece of every document in a training sequence."""
    return packing.pack_documents(docs, packing.word_tokenizer_path())


STAGES: list[tuple[str, Stage]] = [
    ("quality rules", quality_rules),
    ("quality classifier", quality_classifier),
    ("near copies", near_copies),
    ("personal data", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages in order over the stored documents; each stage's rows are stored before the next reads them."""
    docs = scan_table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
