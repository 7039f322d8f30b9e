"""What text filters remove together, and what each adds.

Filters run one after another, so what one removes depends on those before it.
For n filters there are n! orders, but only 2^n sets of filters that may have
run already. The sets form a lattice whose edges each add one filter. Documents
are counted once, by the set of filters that they fail; from these counts every
edge gets what its filter removes there:

* the steps of an order are the edges along its path through the lattice;
* the orders that use an edge are those that reach its lower end (forwards)
  times those that leave its upper end (backwards). Removals weighted by these
  counts add up to a filter's removals over all orders, its Shapley value.

A document is a duplicate if a smaller ``doc_id`` has the same text.
"""

from __future__ import annotations

from functools import reduce
from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedprep.session import stage
from feedprep.sources.tables import read_table

#: What separates words.
BLANKS = r"[\x20\x09-\x0D]+"
DUPLICATE = "E"


def failures(text: Column) -> dict[str, Column]:
    """Conditions under which a text fails the filters that look at it alone:
    short (A), repetitive (B), shouting (C) and symbols (D)."""
    words = F.filter(F.split(text, BLANKS), lambda word: word != "")
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    return {
        "A": F.size(words) < 200,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        "C": 100 * capitals > 3 * F.length(text),
        "D": text.rlike(r"[#$%&*|]"),
    }


def count_failures(docs: DataFrame, labels: DataFrame) -> tuple[list[str], DataFrame]:
    """The filters, and how many documents of each part fail exactly which of
    them: part, failed (bit i stands for filter i), docs, good and toxic."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    conditions = failures(text)
    names = [*conditions, DUPLICATE]
    failed = reduce(lambda a, b: a + b, (F.when(c, 1 << i).otherwise(0) for i, c in enumerate(conditions.values())))
    # A missing id is larger than all others.
    found = docs.select(
        "doc_id",
        F.coalesce("doc_id", F.lit(2**63 - 1)).alias("id"),
        F.coalesce("lang", F.lit("")).alias("part"),
        F.md5(text).alias("digest"),
        failed.alias("failed"),
    )
    marks = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("long")).alias("good"), F.max((F.col("toxic") == 1).cast("long")).alias("toxic"))
    found = stage(found.join(marks, "doc_id", "left").fillna(0, ["good", "toxic"]).drop("doc_id"), "failures")
    sums = [F.sum(c).alias(c) for c in ("docs", "good", "toxic")]
    # Rows with one id and text are added up first, so that the smallest id of
    # each text can be picked with its sums and copies never meet in one task.
    equal = found.groupBy("digest", "id", "part", "failed").agg(F.count("*").alias("docs"), F.sum("good").alias("good"), F.sum("toxic").alias("toxic"))
    parts = equal.groupBy("digest", "id").agg(F.collect_list(F.struct("part", "failed", "docs", "good", "toxic")).alias("rows"))
    first = parts.groupBy("digest").agg(F.min_by("rows", "id").alias("rows")).select(F.inline("rows"))
    duplicate = 1 << names.index(DUPLICATE)
    every = found.withColumn("docs", F.lit(1).cast("long")).groupBy("part", "failed").agg(*sums)
    copies = every.withColumn("failed", F.col("failed") + duplicate)
    first = stage(first.groupBy("part", "failed").agg(*sums), "first-copies")
    minus = first.select("part", (F.col("failed") + duplicate).alias("failed"), *[(-F.col(c)).alias(c) for c in ("docs", "good", "toxic")])
    return names, copies.unionByName(first).unionByName(minus).groupBy("part", "failed").agg(*sums)


def lattice_edges(spark: SparkSession, size: int) -> DataFrame:
    """before (the filters that have run), filter, and paths, the number of
    orders that go this way."""
    rows = [(before, f, factorial(before.bit_count()) * factorial(size - 1 - before.bit_count())) for before in range(1 << size) for f in range(size) if not before >> f & 1]
    return spark.createDataFrame(rows, "before int, filter int, paths long")


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per part, order of the filters and step: part, filter_order, step
    (from 1), and counts of the part's documents: kept after the step, removed
    in it, redundant (fail its filter and were removed before), unique_fails
    (fail its filter only), good_lost and toxic_lost (labelled so and removed
    here), and shapley, what its filter removes over all orders together.

    ``docs`` has doc_id, text and lang, ``labels`` doc_id, quality and toxic. A
    part is a language; null is the empty one. A null text is empty. Documents
    with one id and text are no duplicates of each other, and a missing id
    counts as the largest. Repeated labels count once, missing ones not at all.
    An empty table gives no rows.
    """
    spark = docs.sparkSession
    names, counts = count_failures(docs, labels)
    counts = stage(counts, "failure-counts")
    edges = lattice_edges(spark, len(names))

    def total(condition: Column, value: str = "docs") -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col(value))), F.lit(0))

    fails = F.col("failed").bitwiseAND(F.expr("shiftleft(1, filter)")) != 0
    alive = F.col("failed").bitwiseAND(F.col("before")) == 0
    removals = counts.join(F.broadcast(edges)).groupBy("part", "before", "filter", "paths").agg(
        total(alive & ~fails).alias("kept"),
        total(alive & fails).alias("removed"),
        total(~alive & fails).alias("redundant"),
        total(F.col("failed") == F.expr("shiftleft(1, filter)")).alias("unique_fails"),
        total(alive & fails, "good").alias("good_lost"),
        total(alive & fails, "toxic").alias("toxic_lost"),
    )
    removals = stage(removals, "removals")
    shapley = removals.groupBy("part", "filter").agg(F.sum(F.col("removed") * F.col("paths")).alias("shapley"))
    steps = [
        ("".join(names[f] for f in order), step + 1, sum(1 << f for f in order[:step]), order[step])
        for order in permutations(range(len(names)))
        for step in range(len(names))
    ]
    steps = F.broadcast(spark.createDataFrame(steps, "filter_order string, step int, before int, filter int"))
    found = removals.join(steps, ["before", "filter"]).join(shapley, ["part", "filter"])
    return found.select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"
    )


def audit_filters_job(spark: SparkSession, root: str) -> DataFrame:
    """The audit over all documents."""
    return audit_filters(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
