"""Packing documents into fixed-length token sequences for training.

Training reads sequences of a fixed token capacity; every unfilled place in
them is wasted compute. Documents are encoded, closed with an end token, cut
only where they exceed the capacity, and the pieces are placed so that few
sequences are needed.

A sequence has three capacities: tokens, documents, and attention cost (the
sum of squared piece lengths). Pieces are placed longest first, each into the
open sequence that it leaves with the smallest weighted residual norm (or that
has the largest weighted dot product with it), provided every capacity holds.
By default the last two capacities never bind, so only tokens decide how many
sequences there are.

Pieces are dealt evenly to shards of a bounded size which are packed
independently; a shard leaves at most a few sequences unfilled.
"""

from __future__ import annotations

import math
import os
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heapify, heappop, heappush

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedprep.llm.encoder import shared_encoder
from feedprep.session import limit_batch_bytes, stage
from feedprep.sources.tables import read_table

#: Pieces packed together in one task.
SHARD_PIECES = 200_000


@dataclass(frozen=True)
class Capacity:
    """What one sequence can hold, and how much each measure counts when a
    sequence is chosen. ``None`` leaves a measure unbounded in practice: a
    sequence of n tokens has at most n documents and a cost of n squared."""

    tokens: int = 1024
    documents: int | None = None
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 0.01, 0.01)
    rule: str = "norm"

    def limits(self) -> np.ndarray:
        documents = self.tokens if self.documents is None else self.documents
        attention = self.tokens**2 if self.attention is None else self.attention
        if self.tokens < 1 or documents < 1 or attention < self.tokens**2:
            raise ValueError("a sequence must be able to hold one full piece")
        return np.array([self.tokens, documents, attention], np.int64)


def token_pieces(docs: DataFrame, tokenizer: str, tokens: int, end_id: int) -> DataFrame:
    """One row per piece: doc_id, piece, start, length, ids_crc32, and
    ``slot``, a number that spreads pieces evenly over shards.

    A document longer than ``tokens`` is cut into full pieces after a first
    piece that takes the remainder.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(tokenizer)
        slot = TaskContext.get().partitionId() * 7919
        for batch in batches:
            ids, at = encoder.encode(batch.column(1))
            ids = np.insert(ids, at[1:], end_id).astype("<u4")
            at = at + np.arange(len(at))
            sizes = np.diff(at)
            pieces = -(-sizes // tokens)
            row = np.repeat(np.arange(len(sizes)), pieces)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            first = sizes[row] - (pieces[row] - 1) * tokens
            start = np.where(piece == 0, 0, first + (piece - 1) * tokens)
            length = np.where(piece == 0, first, tokens)
            raw = memoryview(ids).cast("B")
            crc = [zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip(at[row] + start, at[row] + start + length, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(row)),
                    pa.array(piece.astype(np.int32)),
                    pa.array(start),
                    pa.array(length),
                    pa.array(crc, pa.int64()),
                    pa.array(slot + np.arange(len(row))),
                ],
                ["doc_id", "piece", "start", "length", "ids_crc32", "slot"],
            )
            slot += len(row)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return limit_batch_bytes(docs).select("doc_id", F.col("text").cast("string")).mapInArrow(
        cut, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long, slot long"
    )


def best_fit(lengths: np.ndarray, capacity: Capacity) -> tuple[np.ndarray, np.ndarray]:
    """The sequence and the offset in it of each piece, placed longest first.

    Of equally good sequences the one opened first is taken.
    """
    place = place_by_dot_product if capacity.rule == "dot" else place_by_norm
    order = np.argsort(-lengths, kind="stable")
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    values, counts = np.unique(-lengths, return_counts=True)
    bins[order], offsets[order] = place(-values, counts, capacity.limits(), np.asarray(capacity.weights))
    return bins, offsets


def place_by_dot_product(values: np.ndarray, counts: np.ndarray, limits: np.ndarray, weights: np.ndarray) -> tuple[list[int], list[int]]:
    """Each piece goes where its needs and the room left have the largest
    weighted dot product. Placing it lowers that product, so the sequences
    wait in a heap and are weighed again one by one."""
    room, bins, offsets = np.empty((0, 3), np.int64), [], []
    for length, count in zip(values.tolist(), counts.tolist(), strict=True):
        need = np.array([length, 1, length * length])
        weight = weights * need / limits / limits
        fits = np.flatnonzero((room >= need).all(axis=1))
        waiting = list(zip((-(room[fits] @ weight)).tolist(), fits.tolist(), strict=True))
        heapify(waiting)
        fresh = []
        for _ in range(count):
            if waiting:
                at = heappop(waiting)[1]
            else:
                at = len(room) + len(fresh)
                fresh.append(limits.copy())
            left = room[at] if at < len(room) else fresh[at - len(room)]
            bins.append(at)
            offsets.append(int(limits[0] - left[0]))
            left -= need
            if (left >= need).all():
                heappush(waiting, (-float(left @ weight), at))
        room = np.concatenate((room, np.array(fresh, np.int64).reshape(-1, 3)))
    return bins, offsets


def place_by_norm(values: np.ndarray, counts: np.ndarray, limits: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each piece goes where it leaves the smallest weighted residual norm.

    Pieces of one length are interchangeable, and a sequence that has just
    taken one is left with a smaller residual, so it stays the best choice:
    all pieces of a length are placed in one pass over the open sequences.
    """
    bins, offsets = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    room = np.empty((0, 3), np.int64)  # of the sequences still open
    number = np.empty(0, np.int64)
    opened = 0
    for length, count in zip(values, counts, strict=True):
        need = np.array([length, 1, length * length])
        fits = np.flatnonzero((room >= need).all(axis=1))
        score = (weights * ((room[fits] - need) / limits) ** 2).sum(axis=1)
        fits = fits[np.argsort(score, kind="stable")]
        takes = (room[fits] // need).min(axis=1)
        takes = np.minimum(takes, np.maximum(0, count - (np.cumsum(takes) - takes)))
        each = int((limits // need).min())
        rest = count - int(takes.sum())
        fresh = -(-rest // each)
        room = np.concatenate((room, np.tile(limits, (fresh, 1))))
        number = np.concatenate((number, np.arange(opened, opened + fresh)))
        opened += fresh
        fits = np.concatenate((fits, np.arange(len(room) - fresh, len(room))))
        takes = np.concatenate((takes, np.minimum(each, rest - each * np.arange(fresh))))
        into = np.repeat(fits, takes)
        nth = np.arange(count) - np.repeat(np.cumsum(takes) - takes, takes)
        bins.append(number[into])
        offsets.append(limits[0] - room[into, 0] + nth * length)
        room[fits] -= takes[:, None] * need
        is_open = (room > 0).all(axis=1)
        room, number = room[is_open], number[is_open]
    return np.concatenate(bins), np.concatenate(offsets)


def pack_documents(docs: DataFrame, tokenizer: str, capacity: Capacity | None = None, end_id: int = 2) -> DataFrame:
    """Place every document of ``docs`` (columns doc_id and text; others are
    ignored) in sequences.

    Returns one row per piece: doc_id, piece (from 0), start (ids of the
    document before it), length, ids_crc32 (of its ids as little-endian
    unsigned 32-bit integers), sequence_id and offset (its place there,
    without gaps from 0).

    Null and empty texts are a piece of one end token. Repeated rows and null
    ids are packed as any other row. An empty table gives no rows.
    """
    capacity = capacity or Capacity()
    capacity.limits()
    pieces = stage(token_pieces(docs, tokenizer, capacity.tokens, end_id), "pieces")
    shards = max(1, math.ceil(pieces.count() / SHARD_PIECES))

    def place(pdf: pd.DataFrame) -> pd.DataFrame:
        bins, offsets = best_fit(pdf["length"].to_numpy(), capacity)
        return pdf.assign(sequence_id=pdf["shard"].astype("int64") * 2**40 + bins, offset=offsets)[schema.names]

    schema = pieces.drop("slot").selectExpr("*", "0L AS sequence_id", "0L AS offset").schema
    return pieces.withColumn("shard", F.pmod("slot", F.lit(shards))).groupBy("shard").applyInPandas(place, schema)


def pack_documents_job(spark: SparkSession, root: str) -> DataFrame:
    """All documents in sequences of 1,024 tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(read_table(spark, root, "documents"), path)
