"""Token ids of all documents in grammar-compressed files.

Documents are written in ascending doc_id order, each closed with an end
token. A shard of consecutive documents is compressed by replacing frequent
pairs of ids with new symbols again and again (Re-Pair): what remains is a
short sequence of symbols, the rule of each symbol (its two parts), and the
number of ids each rule expands to. A document always starts at a symbol, and
the expansion lengths lead to any position, so a few ids can be read without
expanding the rest.

The files are a Parquet dataset with one row per shard, written by Spark, so
a lost task is repeated and never leaves half a shard behind:

* ``part``, ``shard``: place of the shard in document order
* ``doc_ids``, ``n_tokens``: its documents and their lengths
* ``base``: the first id that stands for a rule
* ``rules``: pairs of symbols; ``expansions``: ids each rule stands for
* ``symbols``: the compressed sequence (16 bits a symbol where they suffice)
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedprep.llm.encoder import shared_encoder
from feedprep.session import limit_batch_bytes, work_path
from feedprep.sources.tables import read_table

#: Ids gathered in a shard before it is written.
SHARD_IDS = 2_000_000
#: Symbols that fit in two bytes.
SHORT = 2**16
#: Bytes of a rule in a file: its two parts and its expansion length.
RULE_BYTES = 12
#: Numbers that a round may use at least, so that the last ones go at once.
LEAST_TURN = 2048
#: Slots in which pairs are counted.
SLOT_BITS = 20


def frequent_pairs(symbols: np.ndarray, end_id: int, least: int, turn: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs of neighbours that occur ``least`` times or more, with their
    counts, and for each place the number of its pair there (-1 for others).

    Pairs are counted in hash slots. Of pairs that share a slot one waits, and
    ``turn`` deals the slots anew; when no slot holds a frequent pair, the
    pairs that may still be frequent are counted one by one.
    """
    pairs = symbols[:-1] << np.uint64(32) | symbols[1:]
    apart = (symbols[:-1] == end_id) | (symbols[1:] == end_id)
    slots = ((pairs * np.uint64(0x9E3779B97F4A7C15 + 2 * turn)) >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
    holder = np.zeros(1 << SLOT_BITS, np.uint64)
    holder[slots] = pairs
    held = (holder[slots] == pairs) & ~apart
    counts = np.bincount(slots[held], minlength=len(holder))
    found = np.flatnonzero(counts >= least)
    if len(found):
        number = np.full(len(holder), -1)
        number[found] = np.arange(len(found))
        return holder[found], counts[found], np.where(held, number[slots], -1)
    at = np.flatnonzero((np.bincount(slots, minlength=len(holder))[slots] >= least) & ~apart)
    distinct, own, counts = np.unique(pairs[at], return_inverse=True, return_counts=True)
    number = np.where(counts >= least, np.cumsum(counts >= least) - 1, -1)
    place = np.full(len(pairs), -1)
    place[at] = number[own]
    return distinct[counts >= least], counts[counts >= least], place


def compress(ids: np.ndarray, end_id: int) -> tuple[int, np.ndarray, np.ndarray]:
    """(base, rules, symbols) for one shard of ids.

    Each round gives new symbols to the frequent pairs of neighbours and
    replaces them from left to right, until no pair is frequent enough to save
    more than its rule takes. No rule holds the end token, so that documents
    stay apart.

    Symbols take two bytes while there are numbers left; half of these go to
    each round, the most frequent pairs first. Beyond that every symbol takes
    four bytes, which only pays if more than half of all symbols can still go.
    """
    base = top = int(ids.max(initial=0)) + 1
    width = 2 if base < SHORT else 4
    symbols = ids.astype(np.uint64)
    rules: list[np.ndarray] = []
    turn = 0
    while len(symbols) > 1:
        pairs, counts, place = frequent_pairs(symbols, end_id, RULE_BYTES // width + 1, turn)
        if not len(pairs):
            break
        if width == 2 and top == SHORT:
            # Later rounds can only join symbols that a frequent pair joins now.
            if 2 * np.count_nonzero(place >= 0) <= len(symbols):
                break
            width = 4
        if width == 2:
            room = SHORT - top
            chosen = np.argsort(-counts, kind="stable")[: min(room, max(room // 2, LEAST_TURN))]
            number = np.full(len(pairs) + 1, -1)
            number[chosen] = np.arange(len(chosen))
            pairs, place = pairs[chosen], number[place]
        at = np.flatnonzero(place >= 0)
        # Of places that follow one another, every second one overlaps.
        breaks = np.concatenate(([True], np.diff(at) > 1))
        run = np.maximum.accumulate(np.where(breaks, np.arange(len(at)), 0))
        at = at[(np.arange(len(at)) - run) % 2 == 0]
        rules.append(pairs)
        symbols[at] = (top + place[at]).astype(np.uint64)
        top += len(pairs)
        keep = np.ones(len(symbols), bool)
        keep[at + 1] = False
        symbols = symbols[keep]
        turn += 1
    found = np.concatenate(rules) if rules else np.empty(0, np.uint64)
    both = np.stack((found >> np.uint64(32), found & np.uint64(2**32 - 1)), axis=1).astype("<u4")
    return base, both, symbols.astype(f"<u{width}")


def expansion_lengths(base: int, rules: np.ndarray) -> np.ndarray:
    """How many ids each rule stands for; a rule only uses earlier ones."""
    sizes: list[int] = []
    for left, right in rules.tolist():
        sizes.append((sizes[left - base] if left >= base else 1) + (sizes[right - base] if right >= base else 1))
    return np.array(sizes, "<u4")


def expand(base: int, rules: np.ndarray, expansions: np.ndarray, symbols: np.ndarray, start: int = 0, stop: int | None = None) -> np.ndarray:
    """The ids from ``start`` to ``stop`` of a shard, expanding only the
    symbols that cover them."""
    sizes = np.concatenate((np.ones(base, np.int64), expansions))[symbols]
    ends = np.cumsum(sizes)
    stop = int(ends[-1]) if stop is None and len(ends) else stop or 0
    first, last = np.searchsorted(ends, start, "right"), np.searchsorted(ends, stop, "left") + 1
    skipped = start - int(ends[first - 1]) if first else start
    ids = symbols[first:last].astype(np.int64)
    while (open_ := ids >= base).any():
        parts = np.where(open_, 2, 1)
        at = np.cumsum(parts) - parts
        out = np.empty(parts.sum(), np.int64)
        out[at] = np.where(open_, 0, ids)
        out[at[open_]], out[at[open_] + 1] = rules[ids[open_] - base].T
        ids = out
    return ids[skipped : skipped + stop - start].astype("<u4")


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 2) -> None:
    """Encode ``docs`` (columns doc_id and text; others are ignored) and write
    the ids to a new folder.

    A null or empty text is one end token. Null ids come first; rows with
    equal ids follow each other in the order of a hash of their text. An empty
    table gives files without rows.
    """

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(tokenizer)
        part, shard = TaskContext.get().partitionId(), 0
        ids, sizes, names, held = [], [], [], 0

        def row() -> pa.RecordBatch:
            base, rules, symbols = compress(np.concatenate(ids), end_id)
            columns = {
                "part": pa.array([part], pa.int32()),
                "shard": pa.array([shard], pa.int32()),
                "doc_ids": pa.array([pa.concat_arrays(names).to_pylist()], pa.list_(names[0].type)),
                "n_tokens": pa.array([np.concatenate(sizes)], pa.list_(pa.int64())),
                "base": pa.array([base], pa.int64()),
                "rules": pa.array([rules.tobytes()], pa.binary()),
                "expansions": pa.array([expansion_lengths(base, rules).tobytes()], pa.binary()),
                "symbols": pa.array([symbols.tobytes()], pa.binary()),
                "symbol_bytes": pa.array([symbols.itemsize], pa.int32()),
            }
            return pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

        for batch in batches:
            found, at = encoder.encode(batch.column(1))
            found, at = np.insert(found, at[1:], end_id), at + np.arange(len(at))
            begin = 0
            while begin < len(batch):
                # Up to the document with which the shard is full.
                stop = min(len(batch), max(begin + 1, int(np.searchsorted(at, at[begin] + SHARD_IDS - held))))
                ids.append(found[at[begin] : at[stop]])
                sizes.append(np.diff(at[begin : stop + 1]))
                names.append(batch.column(0).slice(begin, stop - begin))
                held += int(at[stop] - at[begin])
                begin = stop
                if held >= SHARD_IDS:
                    yield row()
                    ids, sizes, names, held, shard = [], [], [], 0, shard + 1
        if ids:
            yield row()

    kind = docs.schema["doc_id"].dataType.simpleString()
    ordered = limit_batch_bytes(docs).select("doc_id", F.col("text").cast("string"))
    order = ["doc_id", F.xxhash64("text")]
    ordered.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        shards,
        f"part int, shard int, doc_ids array<{kind}>, n_tokens array<long>, base long, "
        "rules binary, expansions binary, symbols binary, symbol_bytes int",
    ).write.parquet(path)


def shard_starts(files: DataFrame) -> DataFrame:
    """part, shard and ``before``, the ids of all earlier shards.

    Shards are summed per part first, so the one window over all parts has a
    row per write task.
    """
    sizes = files.select("part", "shard", F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, n: a + n).alias("ids"))
    earlier = (Window.unboundedPreceding, -1)
    parts = sizes.groupBy("part").agg(F.sum("ids").alias("ids"))
    parts = parts.select("part", F.sum("ids").over(Window.orderBy("part").rowsBetween(*earlier)).alias("in_parts"))
    within = Window.partitionBy("part").orderBy("shard").rowsBetween(*earlier)
    before = F.coalesce("in_parts", F.lit(0)) + F.coalesce("in_part", F.lit(0))
    return sizes.withColumn("in_part", F.sum("ids").over(within)).join(parts, "part").select("part", "shard", before.alias("before"))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document, decoded from the files: doc_id, part, shard,
    start_in_shard and ids (little-endian unsigned 32-bit integers)."""
    files = spark.read.parquet(path)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, row in enumerate(batch.select(["part", "shard", "base", "rules", "expansions", "symbols", "symbol_bytes"]).to_pylist()):
                rules = np.frombuffer(row["rules"], "<u4").reshape(-1, 2)
                symbols = np.frombuffer(row["symbols"], f"<u{row['symbol_bytes']}")
                raw = expand(row["base"], rules, np.frombuffer(row["expansions"], "<u4"), symbols).tobytes()
                sizes = batch.column("n_tokens")[i].values.to_numpy()
                at = np.concatenate(([0], np.cumsum(sizes)))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_ids")[i].values,
                        pa.array(np.full(len(sizes), row["part"], np.int32)),
                        pa.array(np.full(len(sizes), row["shard"], np.int32)),
                        pa.array(at[:-1]),
                        pa.array([raw[4 * a : 4 * b] for a, b in zip(at[:-1], at[1:], strict=True)], pa.binary()),
                    ],
                    ["doc_id", "part", "shard", "start_in_shard", "ids"],
                )

    kind = files.schema["doc_ids"].dataType.elementType.simpleString()
    return files.mapInArrow(decode, f"doc_id {kind}, part int, shard int, start_in_shard long, ids binary")


def token_file_digest(spark: SparkSession, path: str) -> DataFrame:
    """What the files hold: per document doc_id, start (ids of all documents
    before it), n_tokens and ids_crc32."""
    starts = shard_starts(spark.read.parquet(path))
    docs = read_token_files(spark, path).withColumns(
        {"n_tokens": (F.length("ids") / 4).cast("long"), "ids_crc32": F.crc32("ids")}
    )
    return docs.drop("ids").join(starts, ["part", "shard"]).select(
        "doc_id", (F.col("before") + F.col("start_in_shard")).alias("start"), "n_tokens", "ids_crc32"
    )


def token_files_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the ids of all documents and return the digest of the files."""
    path = work_path(spark, "token-files")
    write_token_files(read_table(spark, root, "documents"), path, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return token_file_digest(spark, path)
