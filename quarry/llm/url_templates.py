"""Allow or block URLs by rules and, where no rule fits, by the purity of their path template.

Each host has a tree of path templates over all segments. Segments that vary
become wildcards: numbers, dates and hashes by their form, names by how many
values the host has at that place. Neighbouring branches whose labelled rates
don't differ are merged, and a branch that doesn't differ from its parent joins
it. The verdict follows the smoothed share of good labels in what remains.
Everything is DataFrame expressions.
"""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.sources.staging import scan_table

#: Host and path prefix of each rule, and its verdict.
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}

#: A place in a host's paths with more values keeps those that hold at least this part of its pages; others vary.
FIXED_VALUES = 100
#: A segment varies if it is a number, a date, a long hexadecimal string or a name with several digits.
VARIABLE_SEGMENT = r"^(?:[0-9][0-9._-]*(?:\.[A-Za-z]+)?|[0-9A-Fa-f-]{16,}|.*[0-9].*[0-9].*[0-9].*)$"
#: Labels that the overall rate counts for in each template.
PRIOR_LABELS = 10.0
#: Branches with fewer labels are never merged with their neighbours, as their rates are mostly chance.
MERGED_LABELS = 10
#: Standard errors between two branches' rates beyond which they differ.
SPLIT_ERRORS = 2.5
#: Templates whose smoothed share of good pages is lower are blocked.
MIN_PURITY = 0.5


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host with A to Z in lower case, and path; both empty without '://'."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    text = F.coalesce(url, F.lit(""))
    host = F.translate(F.regexp_extract(text, pattern, 1), string.ascii_uppercase, string.ascii_lowercase)
    return host, F.regexp_extract(text, pattern, 2)


def fitting_rule(host: Column, path: Column, rules: dict[str, str] = RULES) -> Column:
    """The longest rule whose host is ``host`` or a parent domain of it and whose path starts ``path``; else null."""
    fits = []
    for rule in sorted(rules, key=len, reverse=True):
        domain, slash, rest = rule.partition("/")
        same = (host == domain) | host.endswith("." + domain)
        fits.append(F.when(same & path.startswith(slash + rest), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def path_segments(path: Column) -> Column:
    """All segments of the path, with "*" for those that vary by their form."""
    segments = F.filter(F.split(path, "/"), lambda s: s != "")
    return F.transform(segments, lambda s: F.when(s.rlike(VARIABLE_SEGMENT), "*").otherwise(s))


def path_templates(paths: DataFrame) -> DataFrame:
    """``paths`` (host, segments, pages, one row each) with ``template``: segments of which a host has many values are "*".

    A place is the position in the path together with the segment before it.
    """
    place = ["host", "position", "before"]
    placed = paths.select("host", "segments", "pages", F.posexplode("segments").alias("position", "value")).withColumn(
        "before", F.when(F.col("position") > 0, F.get("segments", F.col("position") - 1)).otherwise("")
    )
    values = placed.groupBy(*place, "value").agg(F.sum("pages").alias("held"))
    crowded = values.groupBy(*place).agg(F.sum("held").alias("all_held"), F.count("*").alias("n_values")).where(F.col("n_values") > FIXED_VALUES)
    varying = values.join(crowded, place).where(F.col("held") * FIXED_VALUES < F.col("all_held")).select(*place, "value", F.lit(True).alias("varies"))
    named = F.struct("position", F.when(F.col("varies"), "*").otherwise(F.col("value")).alias("name"))
    templates = (
        placed.join(varying, [*place, "value"], "left")
        .groupBy("host", "segments")
        .agg(F.sort_array(F.collect_list(named))["name"].alias("template"))
    )
    return paths.join(templates, ["host", "segments"], "left").withColumn("template", F.coalesce("template", "segments"))


def ancestors(template: Column) -> Column:
    """The template itself and its parents, up to the whole host: depth, and hashes of the branch and its parent."""

    def branch(n: Column) -> Column:
        return F.xxhash64(F.slice(template, F.lit(1), n))

    return F.transform(
        F.sequence(F.lit(0), F.size(template)),
        lambda n: F.struct(n.alias("depth"), branch(n).alias("branch"), branch(F.greatest(n - 1, F.lit(0))).alias("parent")),
    )


def differs(good: Column, labels: Column, other_good: Column, other_labels: Column) -> Column:
    """Whether the shares of good labels in two branches differ by more than chance."""
    pooled = (good + other_good + 1) / (labels + other_labels + 2)
    error = F.sqrt(pooled * (1 - pooled) * (1 / labels + 1 / other_labels))
    return F.abs(good / labels - other_good / other_labels) > SPLIT_ERRORS * error


def merge_neighbours(branches: DataFrame) -> DataFrame:
    """``branches`` with the summed labels of those neighbours that have similar rates.

    The labelled branches of one parent are ordered by their rates; a group ends
    where the next rate differs. A branch that differs from its group as a whole
    keeps its own labels.
    """
    family = Window.partitionBy("host", "depth", "parent", F.col("labels") >= MERGED_LABELS)
    by_rate = family.orderBy(F.try_divide("good", "labels"), "branch")
    before = F.lag(F.struct("good", "labels")).over(by_rate)
    grouped = branches.withColumn("starts", F.coalesce(differs(F.col("good"), F.col("labels"), before["good"], before["labels"]), F.lit(True)))
    grouped = grouped.withColumn("group", F.sum(F.col("starts").cast("int")).over(by_rate))
    whole = Window.partitionBy("host", "depth", "parent", F.col("labels") >= MERGED_LABELS, "group")
    sums = {f"all_{c}": F.sum(c).over(whole) for c in ("good", "labels")}
    own = (F.col("labels") < MERGED_LABELS) | differs(F.col("good"), F.col("labels"), F.col("all_good"), F.col("all_labels"))
    return grouped.withColumns(sums).select(
        "host", "depth", "branch", *(F.when(own, F.col(c)).otherwise(F.col(f"all_{c}")).alias(c) for c in ("good", "labels"))
    )


def merged_rate(chain: Column, overall: Column) -> Column:
    """Smoothed good share of the branch that a template ends in after merging; ``chain`` runs from the host down."""

    def descend(kept: Column, branch: Column) -> Column:
        return F.when(
            (branch["labels"] > 0) & differs(branch["good"], branch["labels"], kept["good"], kept["labels"]), branch
        ).otherwise(kept)

    return F.aggregate(
        F.slice(chain, F.lit(2), F.size(chain)), chain[0], descend,
        lambda kept: (kept["good"] + PRIOR_LABELS * overall) / (kept["labels"] + PRIOR_LABELS),
    )


def template_purity(templates: DataFrame) -> DataFrame:
    """host, template and purity for every template in ``templates`` (host, template, labels, good), one row each."""
    counted = templates.groupBy("host", "template").agg(
        F.sum("labels").cast("double").alias("labels"), F.sum("good").cast("double").alias("good")
    )
    overall = counted.agg(
        F.coalesce((F.sum("good") + 1) / (F.sum("labels") + 2), F.lit(0.5)).alias("overall")
    )
    nodes = counted.select("host", "template", "labels", "good", F.inline(ancestors(F.col("template"))))
    # branches without labels can't differ from their parents
    labelled = nodes.where("labels > 0").groupBy("host", "depth", "branch", "parent").agg(F.sum("labels").alias("labels"), F.sum("good").alias("good"))
    step = F.struct("depth", F.coalesce("labels", F.lit(0.0)).alias("labels"), F.coalesce("good", F.lit(0.0)).alias("good"))
    chains = (
        nodes.select("host", "template", "depth", "branch")
        .join(merge_neighbours(labelled), ["host", "depth", "branch"], "left")
        .groupBy("host", "template")
        .agg(F.sort_array(F.collect_list(step)).alias("chain"))
    )
    return chains.join(F.broadcast(overall)).select(
        "host", "template", merged_rate(F.col("chain"), F.col("overall")).alias("purity")
    )


def judge_urls(pages: DataFrame, labels: DataFrame, rules: dict[str, str] = RULES) -> DataFrame:
    """The verdict on every row of ``pages`` (page_id, url).

    ``labels`` has page_id and good (boolean) for some pages. Returns page_id,
    host, path, rule, verdict, template and purity (the share of good labels,
    null where a rule decides). Null urls and those without '://' have an empty
    host and path, and are judged together. Repeated rows are judged alike.
    """
    host, path = url_parts(F.col("url"))
    parsed = pages.select("page_id", host.alias("host"), path.alias("path")).withColumn(
        "segments", path_segments(F.col("path"))
    )
    known = (
        labels.where(F.col("page_id").isNotNull() & F.col("good").isNotNull())
        .groupBy("page_id")
        .agg(F.min(F.col("good").cast("int")).alias("good"))
    )
    paths = parsed.join(known, "page_id", "left").groupBy("host", "segments").agg(
        F.count("*").alias("pages"), F.count("good").alias("labels"), F.coalesce(F.sum("good"), F.lit(0)).alias("good")
    )
    templates = path_templates(paths)
    purity = templates.select("host", "segments", "template").join(template_purity(templates), ["host", "template"])
    rule = fitting_rule(F.col("host"), F.col("path"), rules)
    by_rule = reduce(lambda made, item: made.when(F.col("rule") == item[0], item[1]), rules.items(), F.when(F.lit(False), ""))
    return (
        parsed.join(purity, ["host", "segments"], "left")
        .withColumn("rule", rule)
        .select(
            "page_id", "host", "path", "rule",
            F.coalesce(by_rule, F.when(F.col("purity") < MIN_PURITY, "block").otherwise("allow")).alias("verdict"),
            F.concat_ws("/", F.col("host"), F.array_join("template", "/")).alias("template"),
            F.when(F.col("rule").isNull(), F.col("purity")).alias("purity"),
        )
    )


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on every stored page's URL, learnt from the quality labels of documents.

    The number that ends a page's path is the doc_id of the document whose text the page shows.
    """
    pages = scan_table(spark, folder, "pages").select("page_id", "url")
    _, path = url_parts(F.col("url"))
    numbered = pages.select("page_id", F.regexp_extract(path, r"/([0-9]{1,18})(?:\.[a-z]+)?/?$", 1).try_cast("long").alias("doc_id"))
    labels = scan_table(spark, folder, "labels").select("doc_id", (F.col("quality") == 1).alias("good"))
    return judge_urls(pages, numbered.join(labels, "doc_id").select("page_id", "good"))
