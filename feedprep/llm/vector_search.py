"""Exact search for the vectors with the largest inner products.

Long vectors can reach large inner products and short ones can't, so rows are
searched by descending length. All vectors are turned by one rotation that
moves as much of them as possible into the first components (the right singular
vectors of the table). For a query q and a vector x, the product of these
``HEAD`` components plus the product of the lengths of what is left
(Cauchy-Schwarz) bounds the inner product from above; only pairs whose bound
reaches the query's threshold are computed in full.

The thresholds come from a first search among the longest vectors. With them,
a task passes on few rows for each query, however many tasks there are.

Queries are a stated set. They are handled in blocks of bounded size, each sent
to all tasks, so neither queries nor rows have to fit into memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedprep.errors import FeedError
from feedprep.session import stage, work_path
from feedprep.sources.tables import read_table

#: Bytes of query vectors sent to the tasks at once.
QUERY_BYTES = 32 << 20
#: Components behind which the rest of a vector is bounded by its length.
HEAD = 16
#: Share of the vectors, the longest ones, that give the first thresholds.
LONGEST = 1 / 32
#: Queries and vectors compared at once, and pairs held before the best are kept.
QUERIES, ROWS, HELD = 512, 2048, 1 << 20
#: Above this, doubles no longer hold every whole number.
LARGEST = 2.0**53


def whole_vectors(rows: DataFrame, vector: Column, scale: float) -> DataFrame:
    """vec_id, vector (each component times ``scale``, rounded down) and its
    squared length.

    Ids and vectors that are null, and vectors that hold a null, infinite or
    undefined component, are left out. Of several rows with one id the smallest
    vector counts."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double"))
    rows = rows.where(usable & F.col("vec_id").isNotNull()).select("vec_id", whole.alias("vector"))
    rows = rows.groupBy("vec_id").agg(F.min("vector").alias("vector"))
    return rows.withColumn("length2", F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))


def matrix(vectors: pa.Array, size: int) -> np.ndarray:
    """Vectors as rows of one table; shorter ones end in zeros."""
    counts = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(vectors), size))
    out[np.arange(size) < counts[:, None]] = vectors.flatten().to_numpy()
    return out


def rotation(rows: DataFrame, size: int) -> np.ndarray:
    """Right singular vectors of the table, the strongest first, from the sums
    of products of its components."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            part = matrix(batch.column(0), size)
            total += part.T @ part
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), pa.array(list(total))], ["row", "sums"])

    sums = rows.select("vector").mapInArrow(products, "row long, sums array<double>")
    # One row per component, however many tasks there are.
    total = sums.groupBy("row").agg(F.array(*[F.sum(F.col("sums")[i]) for i in range(size)]).alias("sums")).orderBy("row").collect()
    return np.linalg.eigh(np.array([r.sums for r in total]).reshape(size, size))[1][:, ::-1]


def best_pairs(found: list[np.ndarray], k: int) -> list[np.ndarray]:
    """The ``k`` best pairs of each query (query, vec_id, score), ordered by
    query, falling score and id."""
    query, vec_id, score = found
    order = np.lexsort((vec_id, -score, query))
    query, vec_id, score = query[order], vec_id[order], score[order]
    first = np.searchsorted(query, query)
    keep = np.arange(len(query)) - first < k
    return [query[keep], vec_id[keep], score[keep]]


class Searcher:
    """The queries of one block, with the lowest score each still asks for."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, turn: np.ndarray, least: np.ndarray, k: int):
        self.ids, self.queries, self.turn, self.least, self.k = ids, queries, turn, least, k

    def search(self, blocks: Iterator[tuple[np.ndarray, np.ndarray]]) -> list[np.ndarray]:
        """The best pairs among rows (ids and vectors), which come in blocks by
        descending length."""
        k, least, held, size = self.k, self.least.copy(), [[np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]], 0
        lengths = np.linalg.norm(self.queries, axis=1)
        turned = self.queries @ self.turn
        heads, rests = turned[:, :HEAD], np.linalg.norm(turned[:, HEAD:], axis=1)

        def merge() -> list[np.ndarray]:
            best = best_pairs([np.concatenate(c) for c in zip(*held, strict=True)], k)
            ends = np.flatnonzero(np.diff(best[0], append=-1))
            full = np.diff(ends, prepend=-1) == k
            least[best[0][ends[full]]] = np.maximum(least[best[0][ends[full]]], best[2][ends[full]])
            return best

        for ids, rows in blocks:
            longest = np.linalg.norm(rows, axis=1).max(initial=0) * (1 + 1e-9)
            turned_rows = rows @ self.turn
            head, rest = turned_rows[:, :HEAD].T, np.linalg.norm(turned_rows[:, HEAD:], axis=1)
            # Rounding must not hide a pair: scores are whole, so half a unit is spare.
            asking = np.flatnonzero(lengths * longest + 0.5 >= least)
            for start in range(0, len(asking), QUERIES):
                some = asking[start : start + QUERIES]
                near = heads[some] @ head + np.outer(rests[some], rest) + 0.5 >= least[some, None]
                if near.mean() < 0.05:
                    at, row = np.nonzero(near)
                    scores = np.einsum("ij,ij->i", self.queries[some[at]], rows[row])
                else:
                    table = self.queries[some] @ rows.T
                    if len(ids) > k + 1:
                        # The query's own row may be among the best.
                        cut = np.partition(table, -(k + 1), axis=1)[:, -(k + 1)]
                        near &= table >= cut[:, None]
                    at, row = np.nonzero(near)
                    scores = table[at, row]
                good = (scores >= least[some[at]]) & (self.ids[some[at]] != ids[row])
                held.append([some[at[good]], ids[row[good]], scores[good]])
                size += int(good.sum())
                if size > HELD:
                    held = [merge()]
                    size = len(held[0][0])
            if size > len(self.ids) * k:
                held = [merge()]
                size = 0
        return merge()


def search_block(rows: DataFrame, searcher: Searcher) -> DataFrame:
    """query (its place in the block), vec_id and score: the best of each task."""
    shared = rows.sparkSession.sparkContext.broadcast(searcher)
    size = searcher.queries.shape[1]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = ((b.column(0).to_numpy(), matrix(b.column(1), size)) for batch in batches for b in (batch.slice(i, ROWS) for i in range(0, len(batch), ROWS)))
        query, vec_id, score = shared.value.search(blocks)
        yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(vec_id), pa.array(score)], ["query", "vec_id", "score"])

    ordered = rows.sortWithinPartitions(F.desc("length2")).select("vec_id", "vector")
    return ordered.mapInArrow(find, "query long, vec_id long, score double")


def largest_products(rows: DataFrame, is_query: Column, k: int = 20, vector: str = "embedding", scale: float = 64.0) -> DataFrame:
    """For each query the ``k`` rows with the largest inner products, its own
    row left out: query_id, rank (from 1), vec_id and score. Of equal scores the
    smaller id comes first. With fewer than ``k`` other rows, all are returned.

    ``rows`` has vec_id (a whole number) and ``vector``; queries are the rows
    where ``is_query``, a condition on vec_id, holds. Components are multiplied
    by ``scale`` and rounded down, so products are whole and exact; vectors too
    long for that raise an error. A vector shorter than others ends in zeros.
    See ``whole_vectors`` for rows that take no part. An empty table gives no
    rows.
    """
    spark = rows.sparkSession
    rows = stage(whole_vectors(rows, F.col(vector), scale), "vectors")
    size, longest, cut = rows.agg(F.max(F.size("vector")), F.max("length2"), F.percentile_approx("length2", 1 - LONGEST, 1000)).first()
    if longest and longest >= LARGEST:
        raise FeedError(f"vectors as long as {longest ** 0.5:g} have no exact products")
    size = max(size or 1, 1)
    turn = rotation(rows, size) if longest is not None else np.eye(size)
    queries = rows.where(is_query)
    blocks = -(-queries.count() * size * 8 // QUERY_BYTES)
    path = work_path(spark, "neighbours")
    for block in range(blocks):
        part = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).select("vec_id", "vector").toArrow().combine_chunks()
        ids = part["vec_id"].to_numpy()
        vectors = matrix(pa.concat_arrays(part["vector"].chunks), size) if len(ids) else np.zeros((0, size))
        searcher = Searcher(ids, vectors, turn, np.full(len(ids), -np.inf), k)
        first = search_block(rows.where(F.col("length2") >= cut), searcher)
        order = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
        reached = first.withColumn("rank", F.row_number().over(order)).where(F.col("rank") == k).select("query", "score").toArrow()
        searcher.least[reached["query"].to_numpy()] = reached["score"].to_numpy()
        names = spark.createDataFrame(pa.table({"query": np.arange(len(ids)), "query_id": ids}))
        best = search_block(rows, searcher).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        best = best.join(names, "query").select("query_id", "rank", "vec_id", F.col("score").cast("long"))
        best.write.parquet(f"{path}/block={block}")
    schema = "query_id long, rank int, vec_id long, score long"
    return spark.read.schema(schema).parquet(path).select("query_id", "rank", "vec_id", "score") if blocks else spark.createDataFrame([], schema)


def nearest_vectors_job(spark: SparkSession, root: str) -> DataFrame:
    """The 20 largest inner products of every twentieth embedding with all others."""
    return largest_products(read_table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0)
