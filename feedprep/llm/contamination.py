"""Benchmark passages in documents, found despite small edits.

A model that has read the test items of a benchmark can't be measured by it.
An item counts as present in a document if the document holds a passage within
a few edits of it (one per ``CHARS_PER_EDIT`` characters), after case,
punctuation and spacing are normalised.

The search is exact: an item with an error budget of k is cut into k + 1
pieces, and whatever k edits do, one piece stays whole. All pieces are searched
at once over each whole text by an automaton; around every hit the best edit
distance of the whole item is computed bit-parallel (Myers).

Short items would match too much of ordinary text that way. They are searched
without edits.

The benchmark is read in blocks of a bounded size, each searched over all
documents, so its size is not limited by memory.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedprep.session import limit_batch_bytes
from feedprep.sources.tables import read_table

CHARS_PER_EDIT = 20
#: Items with fewer characters only count where they stand unchanged and whole,
#: between the ends of words.
SHORT_CHARS = 30
#: A document isn't dropped for items with fewer characters: they are single
#: words or phrases that any text may hold.
LEAST_CHARS = 12
#: Characters of benchmark text that one automaton holds.
BLOCK_CHARS = 2_000_000
NOT_WORDS = r"[^\pL\pN]+"


def normalise(texts: pa.Array) -> list[str]:
    """Lower-cased words separated by single blanks; null is empty."""
    lowered = pc.utf8_lower(pc.fill_null(texts.cast(pa.large_string()), ""))
    return pc.utf8_trim(pc.replace_substring_regex(lowered, NOT_WORDS, " "), " ").to_pylist()


def edit_distance_ends(item: str, text: str) -> tuple[int, int]:
    """The least edit distance of ``item`` to any part of ``text``, and where
    the first such part ends. One step per character of ``text`` updates the
    whole column of the distance table, held as bits of two numbers."""
    bits: dict[str, int] = {}
    for i, c in enumerate(item):
        bits[c] = bits.get(c, 0) | 1 << i
    full, top = (1 << len(item)) - 1, 1 << len(item) - 1
    up, down, distance = full, 0, len(item)
    best, end = distance, 0
    for at, c in enumerate(text, 1):
        same = bits.get(c, 0)
        across = (((same & up) + up) ^ up) | same | down
        rise, fall = down | ~(across | up) & full, up & across
        if rise & top:
            distance += 1
        elif fall & top:
            distance -= 1
        rise, fall = rise << 1, fall << 1
        same |= down
        up, down = (fall | ~(same | rise)) & full, rise & same & full
        if distance < best:
            best, end = distance, at
    return best, end


class Searcher:
    """Finds the items of one block in normalised texts."""

    def __init__(self, items: tuple[str, ...]):
        self.items = items
        pieces: dict[str, list[tuple[int, int]]] = {}
        for n, item in enumerate(items):
            count = len(item) // CHARS_PER_EDIT + 1 if len(item) >= SHORT_CHARS else 1
            cuts = [len(item) * i // count for i in range(count + 1)]
            for a, b in zip(cuts, cuts[1:], strict=False):
                pieces.setdefault(item[a:b], []).append((n, a))
        self.automaton = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.automaton.add_word(piece, (len(piece), places))
        if pieces:
            self.automaton.make_automaton()

    def search(self, text: str) -> list[tuple[int, int, int]]:
        """(item, distance, end) of every item within its budget; the best
        place counts, and of equal ones the first."""
        starts: dict[int, list[int]] = {}
        if len(self.automaton):
            for end, (size, places) in self.automaton.iter(text):
                for n, offset in places:
                    starts.setdefault(n, []).append(end + 1 - size - offset)
        found = []
        for n, places in starts.items():
            item = self.items[n]
            if len(item) < SHORT_CHARS:
                ends = [s + len(item) for s in places if (s == 0 or text[s - 1] == " ") and text[s + len(item) : s + len(item) + 1] in ("", " ")]
                if ends:
                    found.append((n, 0, min(ends)))
                continue
            budget, best, last = len(item) // CHARS_PER_EDIT, None, None
            for start in sorted(set(places)):
                # One window serves all hits whose items begin near each other.
                if last is not None and start - last <= budget:
                    continue
                last = start
                a = max(0, start - budget)
                distance, end = edit_distance_ends(item, text[a : start + len(item) + 2 * budget])
                if distance <= budget and (best is None or distance < best[0]):
                    best = (distance, a + end)
                if distance == 0:
                    break
            if best:
                found.append((n, *best))
        return found


@lru_cache(maxsize=1)
def searcher(items: tuple[str, ...]) -> Searcher:
    """The automaton of this Python worker, kept from task to task."""
    return Searcher(items)


MATCHES = T.ArrayType(
    T.StructType([T.StructField("item", T.IntegerType()), T.StructField("distance", T.IntegerType()), T.StructField("end", T.LongType())])
)


def matches_column(text: Column, items: list[str]) -> Column:
    """Matches of one block of normalised ``items`` in each text."""
    block = tuple(items)

    @F.arrow_udf(MATCHES)
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("item", pa.int32()), ("distance", pa.int32()), ("end", pa.int64())]))
        for texts in batches:
            for_each = [searcher(block).search(t) for t in normalise(texts)]
            yield pa.array([[dict(zip(("item", "distance", "end"), m, strict=True)) for m in found] for found in for_each], kind)

    return find(text.cast("string"))


def item_blocks(benchmark: DataFrame, least_chars: int = 1) -> Iterator[tuple[list, list[str]]]:
    """Ids and normalised texts of the benchmark's items of ``least_chars`` or
    more characters, a bounded block at a time."""
    items = benchmark.select("item_id", F.col("text").cast("string").alias("text")).where("text IS NOT NULL")
    blocks = math.ceil((items.agg(F.sum(F.length("text"))).first()[0] or 0) / BLOCK_CHARS)
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).distinct().orderBy("item_id", "text").collect()
        texts = normalise(pa.array([r.text for r in rows], pa.string()))
        long = [(r.item_id, t) for r, t in zip(rows, texts, strict=True) if len(t) >= least_chars]
        if long:
            yield [i for i, _ in long], [t for _, t in long]


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and benchmark item found in it: doc_id, item_id,
    distance (edits), end (place in the normalised text) and chars (the item's
    normalised length, since a short item says little).

    ``docs`` has doc_id and text, ``benchmark`` item_id and text. Null and
    empty texts match nothing, and neither do items without letters and digits.
    Repeated documents are each reported.
    """
    docs = limit_batch_bytes(docs).select("doc_id", "text")
    found = None
    for ids, items in item_blocks(benchmark):
        hits = docs.select("doc_id", F.explode(matches_column(F.col("text"), items)).alias("m"))
        schema = T.StructType([T.StructField("item", T.IntegerType()), benchmark.schema["item_id"], T.StructField("chars", T.IntegerType())])
        names = docs.sparkSession.createDataFrame([(n, i, len(t)) for n, (i, t) in enumerate(zip(ids, items, strict=True))], schema)
        # One row per item of a block, whose size is bounded.
        hits = hits.select("doc_id", "m.*").join(F.broadcast(names), "item").select("doc_id", "item_id", "distance", "end", "chars")
        found = hits if found is None else found.unionByName(hits)
    if found is None:
        return docs.join(benchmark.select("item_id").limit(0)).select("doc_id", "item_id", F.lit(0).alias("distance"), F.lit(0).cast("long").alias("end"), F.lit(0).alias("chars"))
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, least_chars: int = LEAST_CHARS) -> DataFrame:
    """The rows of ``docs`` in which no benchmark item of ``least_chars`` or more
    characters is found, unchanged."""
    for _, items in item_blocks(benchmark, least_chars):
        docs = limit_batch_bytes(docs).where(F.size(matches_column(F.col("text"), items)) == 0)
    return docs


def find_benchmark_passages_job(spark: SparkSession, root: str) -> DataFrame:
    """Every benchmark item found in any document."""
    return find_benchmark_passages(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
