"""Near-duplicate documents by SimHash fingerprints and pivot distances.

Each text gets a 64-bit fingerprint in which similar texts differ in few bits.
Two fingerprints are linked if they differ in at most ``max_bits`` bits, and
linked documents form a group.

Links are found among distinct fingerprints only, so any number of exact
copies costs as much as one document:

1. A fingerprint has eight bytes. Two that differ in at most two bits agree in
   at least six of them, so each fingerprint joins one candidate set for every
   choice of six bytes. A set can hold at most 65,536 fingerprints, whatever
   the input.
2. Within a set, the Hamming distances to many fixed reference fingerprints
   (pivots) are tabulated. Two fingerprints whose distances to any pivot differ
   by more than ``max_bits`` cannot be linked, which discards most pairs by
   comparing small numbers; pairs further apart on the first pivot are never
   formed. The survivors are verified on the fingerprints themselves.
3. A set passes on one link per linked fingerprint, not one per pair, and the
   groups are closed over all sets by repeated joins on the smallest neighbour.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedprep.session import limit_batch_bytes, stage
from feedprep.sources.tables import read_table

SEED = 42
#: Reference fingerprints: many random ones, fixed so that every task agrees.
PIVOTS = np.random.default_rng(SEED).integers(0, 2**64, 24, dtype=np.uint64)
#: Shingles whose bits are counted at once.
CHUNK = 65_536


def fingerprint(text: str | None, words_per_shingle: int = 3) -> int:
    """The unsigned SimHash of one whole text.

    Words are runs of characters other than ASCII white space, with A-Z
    lower-cased. A text with fewer words than a shingle is one shingle; one
    without words has fingerprint zero.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1)).tolist()
    ends = ends[min(words_per_shingle, len(words)) - 1 :].tolist()
    ones = np.zeros(64, np.int64)
    for i in range(0, len(ends), CHUNK):
        spans = zip(starts[i:], ends[i : i + CHUNK], strict=False)
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans], ">u8")
        ones += np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(ends)).tobytes(), "big")


def add_fingerprint(docs: DataFrame, name: str, words_per_shingle: int = 3) -> DataFrame:
    """``docs`` with the fingerprint of ``text`` as a signed long column."""

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        found = [fingerprint(t, words_per_shingle) for t in texts.to_pylist()]
        return pa.array(np.array(found, np.uint64).view(np.int64))

    return limit_batch_bytes(docs).withColumn(name, simhash(F.col("text").cast("string")))


def linked_in_sets(values: np.ndarray, sets: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of linked pairs of ``values`` that lie in the same set."""
    table = np.bitwise_count(values[None, :] ^ PIVOTS[:, None]).astype(np.int16)
    order = np.lexsort((table[0], sets))
    values, sets, table = values[order], sets[order], table[:, order]
    near = np.arange(len(values) - 1)
    found: list[tuple[np.ndarray, np.ndarray]] = []
    step = 1
    while len(near):
        other = near + step
        keep = (sets[other] == sets[near]) & (table[0, other] - table[0, near] <= max_bits)
        near, other = near[keep], other[keep]
        a, b = near, other
        for distances in table[1:]:
            keep = np.abs(distances[a] - distances[b]) <= max_bits
            a, b = a[keep], b[keep]
        keep = np.bitwise_count(values[a] ^ values[b]) <= max_bits
        found.append((order[a[keep]], order[b[keep]]))
        step += 1
        near = near[near + step < len(values)]
    if not found:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    return np.concatenate([a for a, _ in found]), np.concatenate([b for _, b in found])


def spanning_links(values: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each linked value with the smallest value that the links reach."""
    nodes, at = np.unique(np.concatenate((values[a], values[b])), return_inverse=True)
    a, b, root = at[: len(a)], at[len(a) :], np.arange(len(nodes))
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        new = new[new]
        if (new == root).all():
            break
        root = new
    other = root != np.arange(len(nodes))
    return nodes[other], nodes[root[other]]


def fingerprint_links(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) between distinct fingerprints (column ``fp``) that connect
    the same groups as all pairs within ``max_bits`` do."""
    if not 0 <= max_bits <= 2:
        raise ValueError("candidate sets are complete for at most 2 differing bits")
    whole = (1 << 64) - 1
    masks = [whole ^ (255 << 8 * i) ^ (255 << 8 * j) for i, j in combinations(range(8), 2)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keys = [F.struct(F.lit(i).alias("choice"), F.col("fp").bitwiseAND(F.lit(m)).alias("kept")) for i, m in enumerate(signed)]
    sets = (
        distinct.select("fp", F.explode(F.array(*keys)).alias("key"))
        .groupBy("key.choice", "key.kept")
        .agg(F.collect_list("fp").alias("fps"))
        .where(F.size("fps") > 1)
        .select("fps")
    )

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(0)
            values = lists.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
            sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
            a, b = linked_in_sets(values, np.repeat(np.arange(len(sizes)), sizes), max_bits)
            found = spanning_links(values.view(np.int64), a, b)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], ["a", "b"])

    return sets.mapInArrow(link, "a long, b long").distinct()


def close_groups(links: DataFrame) -> DataFrame:
    """Each linked node ``a`` with the smallest node ``b`` of its group.

    Alternates two steps until nothing changes: every node passes its smallest
    neighbour to its larger neighbours, then to its smaller ones. Both only
    need the minimum per node, so a node with very many links is no hot spot.
    """
    links = stage(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")), "links")
    state = None
    while True:
        found = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == state or not found[0]:
            return links
        state = found
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = stage(small.unionByName(lowest.withColumnRenamed("low", "b")).distinct(), "links")


def group_fingerprints(prints: DataFrame, max_bits: int) -> DataFrame:
    """``prints`` (columns fp and key, staged) reduced to one row per distinct
    fingerprint with ``first``, the smallest key of its whole group."""
    distinct = stage(prints.groupBy("fp").agg(F.min("key").alias("key")), "prints")
    groups = close_groups(fingerprint_links(distinct, max_bits)).withColumnsRenamed({"a": "fp", "b": "root"})
    rooted = distinct.join(groups, "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    first = rooted.groupBy("root").agg(F.min("key").alias("first"))
    return rooted.join(first, "root").select("fp", "first")


def near_duplicate_groups(docs: DataFrame, words_per_shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """One row per row of ``docs`` (columns doc_id and text; others are
    ignored): doc_id, fingerprint (16 lowercase hex digits) and component_id,
    the smallest doc_id that links reach from it, itself included.

    Null, empty and blank texts share fingerprint zero and are linked like any
    other. A null doc_id never becomes a component_id unless its whole group
    has none. Repeated rows are returned as often as they occur.
    """
    prints = add_fingerprint(docs.select("doc_id", "text"), "fp", words_per_shingle)
    prints = stage(prints.select("doc_id", "fp"), "fingerprints")
    groups = group_fingerprints(prints.withColumn("key", F.col("doc_id")), max_bits)
    return prints.join(groups, "fp").select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), F.col("first").alias("component_id")
    )


def drop_near_duplicates(docs: DataFrame, words_per_shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: that with the
    smallest doc_id (null last), and of repeated ids an arbitrary one.

    All columns are kept as they are, whatever their names.
    """
    marked = docs.select(F.struct("*").alias("doc"), F.col("text"))
    marked = add_fingerprint(marked, "fp", words_per_shingle).select("doc", "fp", F.monotonically_increasing_id().alias("row"))
    marked = stage(marked, "documents")
    key = F.struct(F.col("doc.doc_id").isNull().alias("last"), F.col("doc.doc_id").alias("id"), F.col("row").alias("row"))
    groups = group_fingerprints(marked.select("fp", key.alias("key")), max_bits)
    kept = groups.select(F.col("first.row").alias("row")).distinct()
    return marked.join(kept, "row", "left_semi").select("doc.*")


def near_duplicate_groups_job(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents: 3-word shingles, 2 bits."""
    return near_duplicate_groups(read_table(spark, root, "documents"))
