"""Find licence notices: a paragraph classifier over word n-grams, confirmed against notice templates.

The classifier is a multinomial logistic regression on short word n-grams,
trained on variations of known notices and on paragraphs that only talk about
licences. Notices are often wrapped, so the classifier sees runs of
neighbouring lines. A run counts if the probability of its family passes a limit
set on held-out variations and if it holds most words of a template of that family.
Everything runs as DataFrame expressions and JVM models.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.staging import scan_table

#: Short notices by licence family; version numbers may differ.
TEMPLATES = {
    "apache": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License.",
        "Released under the Apache 2.0 license.",
    ],
    "mit": [
        "The MIT License (MIT)",
        "Released under the MIT License.",
        "Licensed under the MIT license.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files.",
    ],
    "gpl": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License.",
        "Licensed under the GPL, version 2 or later.",
    ],
    "lgpl": [
        "This library is licensed under the GNU Lesser General Public License, version 2.1.",
        "You can redistribute it under the terms of the GNU Lesser General Public License.",
    ],
    "bsd": [
        "Licensed under the BSD 3-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met.",
        "Use of this source code is governed by a BSD-style license.",
    ],
    "mpl": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Licensed under the Mozilla Public License, version 2.0.",
    ],
    "cc-by": [
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ],
    "cc-by-sa": [
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ],
    "cc-by-nc": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ],
    "all-rights-reserved": ["All rights reserved.", "Copyright 2020 by the authors. All rights reserved."],
}
#: Paragraphs that use the words of notices and grant nothing.
UNRELATED = [
    "The driver must carry a valid driving license at all times.",
    "The restaurant was licensed to serve wine after ten in the evening.",
    "Copyright law protects the authors of books and music.",
    "The public library opens at nine and closes at six.",
    "She bought a fishing license, version or no version, at the general store.",
    "The Apache helicopter landed near the village.",
    "Students at MIT released a new study on permission and trust.",
    "The committee reserved all its rights to speak at the meeting.",
    "He asked for permission to use the source of the river in the film.",
    "The license fee for public television rose by four percent.",
    "A creative person works in the commons, not under pressure.",
    "The company sold its software licenses to the general public.",
    "The court ruled on the terms of the agreement and its conditions.",
    "GNU and gazelle herds crossed the road in general confusion.",
    "Forms were filled in with or without modification by the clerks.",
    "Work under the old bridge is subject to the weather.",
]
UNKNOWN = "unknown"

#: Frequent words, which the pre-filter avoids where it can; the choice only affects its speed.
FREQUENT = frozenset(
    "a and any are by can charge code conditions copy files following form forms free governed in is it later may modify"
    " not obtaining of or person program provided source style subject terms that the this to under use version with"
    " without work you".split()
)
#: Words that a variation of a training paragraph leaves out, at each place in turn.
LEFT_OUT = 2
#: Share of a template's words that a paragraph must have for a prediction to stand.
TEMPLATE_COVER = 0.7
#: The probability limit is never set lower than this.
LEAST_PROBABILITY = 0.5
#: Wrapped notices of the second families can begin like a whole one of the first.
EXTENDED = {"cc-by": ["cc-by-sa", "cc-by-nc"], "gpl": ["lgpl"]}


def template_words(text: str) -> list[str]:
    """The different words of a template, cut like those of paragraphs."""
    return sorted(set("".join(c if c.isalpha() else " " for c in text.lower()).split()))


def anchor_words() -> list[str]:
    """Words of which every paragraph that covers a template has at least one.

    A paragraph may lack only so many words of a template; one more than that
    are taken from each, rare words first.
    """
    anchors: set[str] = set()
    for text in (text for texts in TEMPLATES.values() for text in texts):
        words = template_words(text)
        lacking = len(words) - math.ceil(TEMPLATE_COVER * len(words))
        anchors.update(sorted(words, key=lambda w: (w in FREQUENT, w not in anchors, -len(w), w))[: lacking + 1])
    return sorted(anchors)


#: Paragraphs without any of these words need no closer look.
ANCHORS = rf"(?i)(?<!\p{{L}})(?:{'|'.join(anchor_words())})(?!\p{{L}})"
LONGEST_TEMPLATE = max(len(text.split()) for texts in TEMPLATES.values() for text in texts)


def paragraph_words(text: Column) -> Column:
    """Lower-case words without numbers, so that versions and years don't matter."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}]+"), lambda w: w != "")


def word_ngrams(frame: DataFrame) -> DataFrame:
    """Adds ``terms``: the distinct one- and two-word sequences of ``words``."""
    pairs = F.transform(
        F.arrays_zip(F.slice("words", 1, F.greatest(F.size("words") - 1, F.lit(0))).alias("a"), F.slice("words", 2, F.size("words") + 1).alias("b")),
        lambda p: F.concat_ws(" ", p["a"], p["b"]),
    )
    return frame.withColumn("terms", F.array_distinct(F.concat("words", pairs)))


def training_paragraphs(spark: SparkSession) -> DataFrame:
    """family, words and held_out: each known paragraph whole, and with words left out at each place in turn."""
    rows = [(family, text) for family, texts in TEMPLATES.items() for text in texts] + [(UNKNOWN, t) for t in UNRELATED]
    whole = spark.createDataFrame(rows, "family string, text string").select("family", paragraph_words(F.col("text")).alias("words"))
    gaps = whole.select(
        "family", "words", F.explode(F.sequence(F.lit(0), F.greatest(F.size("words") - LEFT_OUT, F.lit(0)))).alias("gap")
    )
    varied = gaps.select(
        "family",
        F.when(F.size("words") <= 2 * LEFT_OUT, F.col("words"))
        .otherwise(F.concat(F.slice("words", F.lit(1), F.col("gap")), F.slice("words", F.col("gap") + LEFT_OUT + 1, F.size("words"))))
        .alias("words"),
        (F.col("gap") % 4 == 3).alias("held_out"),
    )
    return word_ngrams(whole.withColumn("held_out", F.lit(False)).unionByName(varied)).coalesce(1)


def train(spark: SparkSession) -> tuple[PipelineModel, list[str], float]:
    """The fitted model, its families by class number, and the least probability of a known family.

    The limit is the highest probability of a licence that a held-out
    paragraph without one gets, so none of those would pass.
    """
    names = [*TEMPLATES, UNKNOWN]
    number = F.array_position(F.array(*map(F.lit, names)), F.col("family")).cast("double") - 1
    rows = training_paragraphs(spark).withColumn("label", number).cache()
    model = Pipeline(stages=[
        CountVectorizer(inputCol="terms", outputCol="features", binary=True),
        LogisticRegression(family="multinomial", regParam=0.002, maxIter=40, standardization=False),
    ]).fit(rows.where("not held_out"))
    known = F.array_max(F.slice(vector_to_array("probability"), 1, len(TEMPLATES)))
    worst = model.transform(rows.where(F.col("held_out") & (F.col("family") == UNKNOWN))).agg(F.max(known)).first()[0]
    rows.unpersist()
    return model, names, max(LEAST_PROBABILITY, worst or 0.0)


def line_runs(lines: Column) -> Column:
    """first, last and words of every run of lines that one notice can fill, for an array of word arrays.

    A notice has at least a word in the first and the last line of its run, so
    the lines between them are shorter than the longest template.
    """

    def runs_from(first: Column) -> Column:
        lasts = F.sequence(first, F.least(first + LONGEST_TEMPLATE, F.size(lines)))
        between = lambda last: F.size(F.flatten(F.slice(lines, first + 1, F.greatest(last - first - 1, F.lit(0)))))
        return F.transform(
            F.filter(lasts, lambda last: between(last) < LONGEST_TEMPLATE),
            lambda last: F.struct(
                first.alias("first"), last.alias("last"), F.flatten(F.slice(lines, first, last - first + 1)).alias("words")
            ),
        )

    return F.flatten(F.transform(F.sequence(F.lit(1), F.size(lines)), runs_from))


def separate_notices(runs: Column) -> Column:
    """How many of ``runs``, sorted by last line, can be chosen so that no two share a line."""
    start = F.struct(F.lit(0).alias("last"), F.lit(0).cast("long").alias("n"))
    return F.aggregate(
        runs, start,
        lambda done, run: F.when(run["first"] > done["last"], F.struct(run["last"].alias("last"), (done["n"] + 1).alias("n"))).otherwise(done),
        lambda done: done["n"],
    )


def find_licences(documents: DataFrame) -> DataFrame:
    """One row per row of ``documents`` and licence family found in it.

    Returns doc_id, family, n_paragraphs (notices that share no line) and
    probability (the highest). Notices may be wrapped over several lines, but
    not contain an empty one. Texts that are null or have no notice give no
    row. Only doc_id and text are read.
    """
    spark = documents.sparkSession
    model, names, limit = train(spark)
    paragraphs = (
        documents.where(F.col("text").rlike(ANCHORS))
        .select("doc_id", F.explode(F.split("text", r"\n[^\p{L}\p{N}]*\n")).alias("paragraph"))
        .where(F.col("paragraph").rlike(ANCHORS))
        .withColumn("paragraph_no", F.monotonically_increasing_id())
        .withColumn("lines", F.filter(F.transform(F.split("paragraph", "\n"), paragraph_words), lambda words: F.size(words) > 0))
        .where(F.size("lines") > 0)
    )
    runs = paragraphs.select("doc_id", "paragraph_no", F.explode(line_runs(F.col("lines"))).alias("run")).select("doc_id", "paragraph_no", "run.*")
    covered = []
    for family, texts in TEMPLATES.items():
        enough = F.lit(False)
        for words in map(template_words, texts):
            enough = enough | (F.size(F.array_intersect("words", F.array(*map(F.lit, words)))) >= TEMPLATE_COVER * len(words))
        covered.append(F.when(enough, F.lit(family)))
    likely = runs.withColumn("covered", F.array_compact(F.array(*covered))).where(F.size("covered") > 0)
    scored = model.transform(word_ngrams(likely)).select(
        "doc_id", "paragraph_no", "first", "last", "covered",
        F.element_at(F.array(*map(F.lit, names)), (F.col("prediction") + 1).cast("int")).alias("family"),
        F.array_max(vector_to_array("probability")).alias("probability"),
    )
    # of the runs that end in one line, the shortest of a family stands for all
    found = (
        scored.where(F.array_contains("covered", F.col("family")) & (F.col("probability") >= limit))
        .groupBy("doc_id", "paragraph_no", "family", "last")
        .agg(F.max("first").alias("first"), F.max("probability").alias("probability"))
        .groupBy("doc_id", "paragraph_no")
        .agg(F.array_sort(F.collect_list(F.struct("last", "first", "family", "probability"))).alias("runs"))
    )
    return (
        found.select("doc_id", F.explode(F.array(*(family_notices(family) for family in TEMPLATES))).alias("f"))
        .where("f.n > 0")
        .groupBy("doc_id", "f.family")
        .agg(F.sum("f.n").alias("n_paragraphs"), F.max("f.probability").alias("probability"))
    )


def family_notices(family: str) -> Column:
    """family, n and probability of the notices of one family among a paragraph's ``runs``."""
    own = F.filter("runs", lambda run: run["family"] == family)
    if family in EXTENDED:
        longer = F.filter("runs", lambda run: run["family"].isin(EXTENDED[family]))
        # a longer run only explains this one if it needs its lines: no run of the same family lies inside it
        needed = F.filter(longer, lambda run: ~F.exists(longer, lambda other: (other["family"] == run["family"]) & (other["first"] >= run["first"]) & (other["last"] <= run["last"]) & (other["last"] - other["first"] < run["last"] - run["first"])))
        own = F.filter(own, lambda run: ~F.exists(needed, lambda other: (other["first"] <= run["first"]) & (other["last"] >= run["last"]) & (other["last"] - other["first"] > run["last"] - run["first"])))
    return F.struct(F.lit(family).alias("family"), separate_notices(own).alias("n"), F.array_max(F.transform(own, lambda run: run["probability"])).alias("probability"))


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licence families named in the stored documents."""
    return find_licences(scan_table(spark, folder, "documents"))
