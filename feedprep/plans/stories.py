"""Press clips that carry the same story.

Outlets print one release under slightly different titles. Titles are compared
by their phrases of ``PHRASE`` neighbouring words. The search is exact and makes
no pairs of unrelated titles: two titles that share most of their phrases also
share one of their rarest, so titles only meet over those.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedprep.functions.dates import parse_iso_timestamp
from feedprep.operators.components import linked_groups
from feedprep.session import stage
from feedprep.sources.tables import read_table

PHRASE = 3
#: Share of the phrases of both titles, in percent, that alike titles have in common.
ALIKE = 70


def title_phrases(title: Column) -> Column:
    """Distinct phrases of a title in order, lower-cased; null for a blank one."""

    def of_words(words: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(words) - (PHRASE - 1), F.lit(1)))
        phrases = F.transform(starts, lambda i: F.array_join(F.slice(words, i, PHRASE), " "))
        return F.when(F.size(words) > 0, F.array_sort(F.array_distinct(phrases)))

    words = F.filter(F.split(F.lower(title), r"(?U)[\s\x{1c}-\x{1f}]+"), lambda word: word != "")
    # As the item of an array, the words are split once and not for each phrase.
    return F.transform(F.array(words), of_words)[0]


def alike_sets(sets: DataFrame, percent: int = ALIKE) -> DataFrame:
    """Pairs (a, b) of ``sets`` (id, phrases) with at least ``percent`` of the
    phrases of both in common."""
    words = sets.select("id", F.size("phrases").alias("size"), F.explode("phrases").alias("phrase"))
    uses = words.groupBy("phrase").agg(F.count("*").alias("uses"))
    rarest = F.array_sort(F.collect_list(F.struct("uses", "phrase")))
    ranked = words.join(uses, "phrase").groupBy("id", "size").agg(rarest.alias("ranked"))
    # Without any of these, too few phrases are left to reach the share.
    needed = F.ceil(F.col("size") * percent / 100)
    first = F.slice("ranked", F.lit(1), (F.col("size") - needed + 1).cast("int"))
    keys = stage(ranked.select("id", "size", F.explode(first).alias("key")).select("id", "size", "key.phrase"), "rare-phrases")
    a, b = keys.alias("a"), keys.alias("b")
    fits = (F.col("a.size") * percent <= F.col("b.size") * 100) & (F.col("b.size") * percent <= F.col("a.size") * 100)
    pairs = a.join(b, (F.col("a.phrase") == F.col("b.phrase")) & (F.col("a.id") < F.col("b.id")) & fits)
    pairs = pairs.select(F.col("a.id").alias("a"), F.col("b.id").alias("b")).distinct()
    for side in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("id").alias(side), F.col("phrases").alias(f"of_{side}")), side)
    shared = F.size(F.array_intersect("of_a", "of_b"))
    return pairs.where(shared * 100 >= percent * (F.size("of_a") + F.size("of_b") - shared)).select("a", "b")


def coverage_stories(rows: DataFrame) -> DataFrame:
    """One row per story: story (its smallest row_id), clips, outlets, first_date,
    last_date and pr_value. A clip without a title is a story of its own."""
    clips = rows.select(
        "row_id",
        title_phrases(F.col("title")).alias("phrases"),
        "media_name",
        F.to_date(parse_iso_timestamp("date", "press coverage date")).alias("day"),
        "pr_value",
    )
    clips = stage(clips.withColumn("key", F.sha2(F.array_join("phrases", "\n"), 256)), "clips")
    # Equal titles are one set from here on, however many clips have them.
    sets = clips.where(F.col("key").isNotNull()).groupBy("key").agg(F.min("row_id").alias("id"), F.first("phrases").alias("phrases"))
    sets = stage(sets, "titles")
    groups = linked_groups(alike_sets(sets))
    stories = sets.select("key", "id").join(groups, F.col("id") == F.col("node"), "left").select("key", F.coalesce("group", "id").alias("of_title"))
    found = clips.join(stories, "key", "left").groupBy(F.coalesce("of_title", "row_id").alias("story"))
    return found.agg(
        F.count("*").alias("clips"),
        F.count_distinct("media_name").alias("outlets"),
        F.min("day").alias("first_date"),
        F.max("day").alias("last_date"),
        F.sum("pr_value").alias("pr_value"),
    )


def coverage_stories_job(spark: SparkSession, root: str) -> DataFrame:
    return coverage_stories(read_table(spark, root, "coverage_rows"))


COVERAGE_STORIES_SQL = r"""
WITH RECURSIVE w AS MATERIALIZED (
  SELECT title, min(row_id) AS id, list_filter(regexp_split_to_array(lower(title), '[\s\x{85}\x{a0}\x{2000}-\x{200a}\x{3000}]+'), lambda x: x <> '') AS words
  FROM coverage_rows WHERE title IS NOT NULL GROUP BY title),
s AS MATERIALIZED (
  SELECT id, title, list_distinct(list_transform(range(1, greatest(len(words) - 2, 1) + 1), lambda i: array_to_string(words[i:i + 2], ' '))) AS phrases
  FROM w WHERE len(words) > 0),
e AS MATERIALIZED (
  SELECT a.id AS a, b.id AS b FROM s a JOIN s b ON len(a.phrases) * 0.7 <= len(b.phrases) AND len(b.phrases) * 0.7 <= len(a.phrases)
  WHERE 10 * len(list_intersect(a.phrases, b.phrases)) >= 7 * (len(a.phrases) + len(b.phrases) - len(list_intersect(a.phrases, b.phrases)))),
r AS (SELECT id, id AS reached FROM s UNION SELECT r.id, e.b FROM r JOIN e ON r.reached = e.a),
g AS (SELECT s.title, min(reached) AS story FROM r JOIN s ON r.id = s.id GROUP BY s.title)
SELECT coalesce(g.story, c.row_id) AS story, count(*) AS clips, count(DISTINCT media_name) AS outlets,
       min(try_cast(nullif(trim(date), '') AS DATE)) AS first_date, max(try_cast(nullif(trim(date), '') AS DATE)) AS last_date,
       sum(pr_value) AS pr_value
FROM coverage_rows c LEFT JOIN g ON c.title = g.title GROUP BY 1
"""
