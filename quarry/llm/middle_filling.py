"""Turn texts into fill-in-the-middle examples: the middle moves to the end, behind markers.

Every text is cut at two places drawn from a hash of its id, so a rerun gives
the same examples on any cluster. One regular expression, made for each row,
captures prefix, middle and suffix in a single match: it holds counted groups
of as many code points as the cuts ask for. All of it is built-in column
functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.staging import scan_table

#: The markers before prefix, suffix and middle.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Of 100 texts, this many are rearranged,
REARRANGED_PERCENT = 90
#: and of 100 rearranged texts, this many have their suffix first.
SUFFIX_FIRST_PERCENT = 20
SEED = 1

#: One unit of a text: a code point, line breaks included.
UNIT = "."
#: Units that are counted at once, so that counting a long text doesn't list each of its units.
COUNTED_UNITS = 1024


def count_units(text: Column) -> Column:
    """The number of code points: full blocks first, then the units after the last one."""
    block = f"{UNIT}{{{COUNTED_UNITS}}}"
    rest = F.regexp_extract(text, rf"(?s)\A(?:{block})*+(.*+)\z", 1)
    return (COUNTED_UNITS * F.regexp_count(text, F.lit(f"(?s){block}")) + F.regexp_count(rest, F.lit(f"(?s){UNIT}"))).cast("long")


def draws(doc_id: Column, seed: int) -> list[Column]:
    """Four whole numbers below 2**32 from the SHA-256 of the seed and the id; a null id counts as empty text."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]


def rearrange(text: Column, before: Column, middle: Column, form: Column) -> Column:
    """``text`` with markers, cut after ``before`` and ``middle`` more units; in form ``plain`` as it is."""
    groups = F.concat(
        F.lit(rf"(?s)\A({UNIT}{{"), before.cast("string"), F.lit(rf"}}+)({UNIT}{{"), middle.cast("string"), F.lit(r"}+)(.*+)\z")
    )
    order = F.when(form == "spm", F.lit(f"{SUFFIX}$3{PREFIX}$1{MIDDLE}$2")).otherwise(F.lit(f"{PREFIX}$1{SUFFIX}$3{MIDDLE}$2"))
    return F.when(form == "plain", text).otherwise(F.regexp_replace(text, groups, order))


def restore(output: Column, form: Column) -> Column:
    """The text that :func:`rearrange` got, from its output and form alone."""
    suffix_later = F.regexp_replace(output, rf"(?s)\A{PREFIX}(.*?){SUFFIX}(.*?){MIDDLE}(.*+)\z", "$1$3$2")
    suffix_first = F.regexp_replace(output, rf"(?s)\A{SUFFIX}(.*?){PREFIX}(.*?){MIDDLE}(.*+)\z", "$2$3$1")
    return F.when(form == "psm", suffix_later).when(form == "spm", suffix_first).otherwise(output)


def fill_in_middle(documents: DataFrame, seed: int = SEED) -> DataFrame:
    """doc_id, n, form, prefix_chars, middle_chars and output of every row of ``documents``.

    ``n`` is the text's number of code points and ``form`` the order of the
    parts in ``output``: ``psm`` (prefix, suffix, middle), ``spm`` or ``plain``.
    Texts stay plain, with null lengths, if they are empty, null (output then
    empty) or contain a marker, or if the draw says so. Repeated rows give
    equal examples; rows without doc_id are all cut by the same draws. Only
    doc_id and text are read.
    """
    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumns({"n": count_units(F.col("text")), "draws": F.array(*draws(F.col("doc_id"), seed))})
    first, second, kept, order = (F.col("draws")[i] for i in range(4))
    marked = F.contains("text", F.lit(PREFIX)) | F.contains("text", F.lit(SUFFIX)) | F.contains("text", F.lit(MIDDLE))
    rows = rows.withColumns({
        "form": F.when((F.col("n") == 0) | marked | (kept % 100 >= REARRANGED_PERCENT), "plain")
        .when(order % 100 < SUFFIX_FIRST_PERCENT, "spm").otherwise("psm"),
        "cuts": F.array_sort(F.array(first % (F.col("n") + 1), second % (F.col("n") + 1))),
    })
    cut = F.col("form") != "plain"
    rows = rows.withColumns({
        "prefix_chars": F.when(cut, F.col("cuts")[0]), "middle_chars": F.when(cut, F.col("cuts")[1] - F.col("cuts")[0]),
    })
    return rows.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        rearrange(F.col("text"), F.col("prefix_chars"), F.col("middle_chars"), F.col("form")).alias("output"),
    )


def document_middle_filling(spark: SparkSession, folder: str) -> DataFrame:
    """Forms, lengths and digests of the examples made of every stored document, and of the texts restored from them."""
    made = fill_in_middle(scan_table(spark, folder, "documents"))
    return made.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2(restore(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
