"""How the sources of a language differ in their words.

Every source of a language is compared with every other over the language's
vocabulary: how probable is each term in one and in the other? Most terms are
rare and many have equal counts, so the vocabulary is put into an order in which
equal counts lie together, and each source becomes a column of runs. For a pair
of sources the boundaries of their runs are intersected, and the divergence of
each stretch is computed once and multiplied by its length.

All probabilities are whole parts of ``UNITS`` and all sums exact, so results
don't depend on how Spark divides the work.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedprep.session import limit_batch_bytes, stage
from feedprep.sources.tables import read_table

#: Parts in which probabilities are counted.
UNITS = 1_000_000_000
#: Documents of a language that a term must occur in.
LEAST_DOCS = 3
#: Most distinctive terms reported per source.
TOP_TERMS = 200
#: A-Z are lower-cased; letters and all bytes of other characters form terms.
LOWER = np.arange(256, dtype=np.uint8) + 32 * np.isin(np.arange(256), np.arange(65, 91)).astype(np.uint8)
IN_TERMS = np.array([b >= 128 or chr(b).isalpha() for b in range(256)])
#: Bytes of text counted at once.
TEXT_BYTES = 1 << 23


def split_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All terms of a batch of texts, and the number of the text of each."""
    texts = pa.concat_arrays([texts.cast(pa.large_string())])
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[: len(texts) + 1]
    raw = np.frombuffer(data or b"", np.uint8)[: ends[-1]]
    inside = IN_TERMS[raw]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    cuts = ends[:-1][np.diff(ends) > 0]
    first[cuts] = inside[cuts]
    first = np.flatnonzero(first)
    kept = np.concatenate(([0], np.cumsum(inside)))
    spans = np.append(kept[first], kept[-1])
    terms = pa.Array.from_buffers(pa.large_string(), len(first), [None, pa.py_buffer(spans), pa.py_buffer(LOWER[raw[inside]])])
    return terms, np.searchsorted(ends, first, "right") - 1


def count_terms(docs: DataFrame) -> DataFrame:
    """lang, term, docs (of the language that hold it) and counts, an array of
    (source, n) in the order of sources, for every term in at least
    ``LEAST_DOCS`` documents of the language."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.cumsum(pc.binary_length(batch.column(2)).to_numpy(zero_copy_only=False).astype(np.int64)) // TEXT_BYTES
            cuts = [0, *(np.flatnonzero(np.diff(sizes)) + 1).tolist(), len(batch)]
            for a, b in zip(cuts, cuts[1:], strict=False):
                part = batch.slice(a, b - a)
                terms, text = split_terms(part.column(2))
                coded = terms.dictionary_encode()
                distinct = len(coded.dictionary) + 1
                groups = pa.StructArray.from_arrays([part.column(0), part.column(1)], ["lang", "source"]).to_pylist()
                number = {}
                group = np.array([number.setdefault((g["lang"], g["source"]), len(number)) for g in groups], np.int64)
                in_text, times = np.unique(text * distinct + coded.indices.to_numpy(), return_counts=True)
                key = group[in_text // distinct] * distinct + in_text % distinct
                order = np.argsort(key, kind="stable")
                key, times = key[order], times[order]
                first = np.flatnonzero(np.diff(key, prepend=-1))
                if not len(first):
                    continue
                names = list(number)
                at = pa.array(key[first] // distinct)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([n[0] for n in names]).take(at),
                        pa.array([n[1] for n in names]).take(at),
                        coded.dictionary.take(pa.array(key[first] % distinct)).cast(pa.string()),
                        pa.array(np.add.reduceat(times, first)),
                        pa.array(np.diff(first, append=len(key))),
                    ],
                    ["lang", "source", "term", "n", "docs"],
                )

    found = limit_batch_bytes(docs).select("lang", "source", "text").mapInArrow(count, "lang string, source string, term string, n long, docs long")
    found = found.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    counts = F.sort_array(F.collect_list(F.struct("source", "n"))).alias("counts")
    return found.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), counts).where(F.col("docs") >= LEAST_DOCS)


def share(count: Column, total: Column, size: Column) -> Column:
    """Parts of ``UNITS`` that a term has, one being added to every count."""
    units = F.lit(UNITS).cast("decimal(38,0)") * (count + 1)
    return 1 + F.call_function("div", units, (total + size).cast("decimal(20,0)"))


def difference(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), q)


def runs(values: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Run-length form of a column: where each run ends, and its value."""
    last = np.flatnonzero(np.append(values[1:] != values[:-1], True))
    return ends[last], values[last]


def compare_columns(columns: dict[str, tuple[np.ndarray, np.ndarray]]) -> Iterator[tuple[str, str, int]]:
    """Summed divergence of each ordered pair of run-length columns."""
    for source, (ends, shares) in columns.items():
        for other, (other_ends, other_shares) in columns.items():
            if source != other:
                both = np.union1d(ends, other_ends)
                p, q = shares[np.searchsorted(ends, both)], other_shares[np.searchsorted(other_ends, both)]
                yield source, other, int(((p - q) ** 2 // q * np.diff(both, prepend=0)).sum())


def compare_sources(terms: DataFrame, totals: DataFrame) -> DataFrame:
    """lang, source, item (another source) and value for the pairs of sources
    with terms to compare. ``totals`` has lang, source, total and size."""
    # Terms with equal counts everywhere are one row from here on.
    equal = terms.groupBy("lang", "counts").agg(F.count("*").alias("terms"))
    groups: dict[str, dict[str, int]] = {}
    for row in totals.collect():
        groups.setdefault(row.lang, {})[row.source] = row.total + row.size
    shared = terms.sparkSession.sparkContext.broadcast(groups)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = np.array(batch.column(0).to_pylist(), object)
            for lang in dict.fromkeys(langs):
                part = batch.filter(pa.array(langs == lang))
                ends = np.cumsum(part.column(2).to_numpy())
                counts = part.column(1)
                row = np.repeat(np.arange(len(part)), np.diff(counts.offsets.to_numpy()))
                found = counts.flatten()
                sources, n = found.field("source").dictionary_encode(), found.field("n").to_numpy()
                of_source = dict(zip(sources.dictionary.to_pylist(), range(len(sources.dictionary)), strict=True))
                codes, columns = sources.indices.to_numpy(), {}
                for source, total in shared.value[lang].items():
                    column = np.zeros(len(part), np.int64)
                    mine = codes == of_source.get(source, -1)
                    column[row[mine]] = n[mine]
                    stops, values = runs(column, ends)
                    distinct, at = np.unique(values, return_inverse=True)
                    shares = np.array([1 + UNITS * (c + 1) // total for c in distinct.tolist()], np.int64)
                    columns[source] = stops, shares[at]
                pairs = list(compare_columns(columns))
                if pairs:
                    source, item, value = zip(*pairs, strict=True)
                    yield pa.RecordBatch.from_arrays([pa.array([lang] * len(pairs)), pa.array(source), pa.array(item), pa.array(value, pa.int64())], names)

    names = ["lang", "source", "item", "value"]
    ordered = equal.repartitionByRange("lang", "counts").sortWithinPartitions("lang", "counts").select("lang", "counts", "terms")
    found = ordered.mapInArrow(compare, "lang string, source string, item string, value long")
    return found.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def distinctive_terms(terms: DataFrame, totals: DataFrame) -> DataFrame:
    """lang, source, item (a term) and value of the terms that a source uses more
    than its language does."""
    sizes = totals.groupBy("lang").agg(F.sum("total").alias("lang_total"))
    in_all = F.aggregate("counts", F.lit(0).cast("long"), lambda total, c: total + c["n"])
    rows = terms.select("lang", "term", in_all.alias("in_all"), F.inline("counts"))
    rows = rows.join(F.broadcast(totals), ["lang", "source"]).join(F.broadcast(sizes), "lang")
    rows = rows.withColumns({"p": share(F.col("n"), F.col("total"), F.col("size")), "q": share(F.col("in_all"), F.col("lang_total"), F.col("size"))})
    return rows.where("p > q").select("lang", "source", F.col("term").alias("item"), difference(F.col("p"), F.col("q")).alias("value"))


def ranked(rows: DataFrame, part: str, most: int | None = None) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    rows = rows.withColumn("rank", F.row_number().over(order))
    rows = rows.where(F.col("rank") <= most) if most else rows
    return rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", "rank")


def audit_sources(docs: DataFrame) -> DataFrame:
    """Divergence of each source of ``docs`` (text, lang, source) from the other
    sources of its language, and the terms that set it apart: lang, source, part,
    item, value and rank (from 1 per source and part).

    Part ``pair`` has every other source of the language as item. Part ``term``
    has the ``TOP_TERMS`` terms with the largest value among those that the
    source uses more than the whole language. A term is a run of letters and
    non-ASCII characters. Of equal values the item that comes first in UTF-8
    gets the smaller rank.

    Null texts, languages and sources are empty ones. A source without terms is
    still compared. Repeated rows count as often as they occur. An empty table
    gives no rows.
    """
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    terms = stage(count_terms(docs), "terms")
    used = terms.select("lang", F.inline("counts")).groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sizes = terms.groupBy("lang").agg(F.count("*").alias("size"))
    totals = docs.select("lang", "source").distinct().join(used, ["lang", "source"], "left").join(sizes, "lang", "left")
    # One row per source of a language; the result has one per pair of them.
    totals = stage(totals.fillna(0, ["total", "size"]), "source-totals")
    pairs = totals.select("lang", "source").join(totals.select("lang", F.col("source").alias("item")), "lang").where("source != item")
    pairs = pairs.join(compare_sources(terms, totals), ["lang", "source", "item"], "left").fillna(0, ["value"])
    return ranked(pairs, "pair").unionByName(ranked(distinctive_terms(terms, totals), "term", TOP_TERMS))


def audit_sources_job(spark: SparkSession, root: str) -> DataFrame:
    """The audit over all documents."""
    return audit_sources(read_table(spark, root, "documents"))
