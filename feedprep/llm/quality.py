"""Quality rules whose thresholds adapt to each language and source.

A fixed limit on word length or symbols that suits English prose rejects good
German prose or a good source of code. Here each rule's limits come from the
texts themselves: a quantile sketch per language and source summarises each
measure over all documents, sketches of a language's sources merge into one
for the language, and a document is rejected when a measure lies far outside
the middle half of its own group.

The measures of a text are words, characters per word, symbols per word, the
share of repeated lines and the share of words in repeated passages. Two
rules are fixed because they need no context: very short texts, and texts in
which over a fifth of the words stand in repeated five-word windows.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedprep.session import limit_batch_bytes, stage
from feedprep.sources.tables import read_table

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines"]
COUNTS_TYPE = T.StructType([T.StructField(c, T.LongType()) for c in COUNTS])
SYMBOLS = re.compile(r"[#*$%&|<>]")
WINDOW = 5
LEAST_WORDS = 10
MOST_REPEATED_PERCENT = 20
#: Interquartile ranges beyond a quartile at which a measure is far outside.
FENCE = 4.0
#: Fewest documents whose quartiles describe a source on its own.
LEAST_DOCS = 100
#: Length at which a text's averages are steady; shorter texts get wider limits.
STEADY_WORDS = 100
#: Measures, and the least range that counts as variation (many are constant).
MEASURES = {"chars_per_word": 0.35, "symbols_per_word": 0.05, "dup_line_share": 0.1, "repeat_share": 0.05}


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a five-word window found at least twice."""
    if len(words) <= WINDOW:
        return 0
    numbers: dict[bytes, int] = {}
    codes = np.array([numbers.setdefault(w, len(numbers)) for w in words], np.int64)
    windows = codes
    for i in range(1, WINDOW):
        # Renumbering after each word keeps the combined number exact.
        windows = windows[:-1] * len(numbers) + codes[i:]
        if i < WINDOW - 1 and len(numbers) ** (i + 2) >= 2**62:
            windows = np.unique(windows, return_inverse=True)[1]
    _, at, counts = np.unique(windows, return_inverse=True, return_counts=True)
    cover = np.zeros(len(words) + 1, np.int64)
    found = np.flatnonzero(counts[at] > 1)
    np.add.at(cover, found, 1)
    np.add.at(cover, found + WINDOW, -1)
    return int((np.cumsum(cover) > 0).sum())


def text_counts(text: str | None) -> tuple[int, ...]:
    """The counts of ``COUNTS`` for one whole text. Words are runs of
    characters other than ASCII white space."""
    raw = (text or "").encode()
    words = raw.split()
    chars = len(text or "") - (len(raw) - sum(map(len, words)))
    lines = [line for line in raw.split(b"\n") if line.split(None, 1)]
    symbols = len(SYMBOLS.findall(text or ""))
    return len(words), chars, symbols, len(lines) - len(set(lines)), repeated_words(words), len(lines)


@F.arrow_udf(COUNTS_TYPE)
def count_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in batches:
        rows = np.array([text_counts(t) for t in texts.to_pylist()], np.int64).reshape(-1, len(COUNTS))
        yield pa.StructArray.from_arrays([pa.array(c) for c in rows.T], COUNTS)


def measures(counts: Column) -> dict[str, Column]:
    words = F.greatest(counts["n_words"], F.lit(1))
    return {
        "chars_per_word": counts["word_chars"] / words,
        "symbols_per_word": counts["n_symbols"] / words,
        "dup_line_share": counts["n_dup_lines"] / F.greatest(counts["n_lines"], F.lit(1)),
        "repeat_share": counts["n_repeat_words"] / words,
    }


def failed_base(counts: Column) -> Column:
    """Too short, or too much of the text in repeated passages."""
    return (counts["n_words"] < LEAST_WORDS) | (100 * counts["n_repeat_words"] > MOST_REPEATED_PERCENT * counts["n_words"])


def group_limits(counted: DataFrame) -> DataFrame:
    """Lower and upper limits of every measure per (lang, source).

    ``counted`` has lang, source and counts. Texts that fail the fixed rules
    don't shape the limits. A source with few documents takes its language's
    limits, and a language with few documents those of all documents.
    """
    good = counted.where(~failed_base(F.col("counts"))).select("lang", "source", *[c.alias(m) for m, c in measures(F.col("counts")).items()])
    sketches = good.groupBy("lang", "source").agg(F.count("*").alias("n"), *[F.kll_sketch_agg_double(m).alias(m) for m in MEASURES])
    sketches = stage(sketches, "sketches")
    merged = [F.sum("n").alias("n"), *[F.kll_merge_agg_double(m).alias(m) for m in MEASURES]]
    packed = F.struct("n", *MEASURES)
    by_lang = sketches.groupBy("lang").agg(*merged).select(F.col("lang").alias("l"), packed.alias("by_lang"))
    overall = sketches.agg(*merged).select(packed.alias("overall"))
    groups = counted.select("lang", "source").distinct()
    own = sketches.select(F.col("lang").alias("ol"), F.col("source").alias("os"), packed.alias("own"))
    found = (
        groups.join(own, F.col("lang").eqNullSafe(F.col("ol")) & F.col("source").eqNullSafe(F.col("os")), "left")
        .join(by_lang, F.col("lang").eqNullSafe(F.col("l")), "left")
        .join(F.broadcast(overall), how="left")  # one row
    )
    enough = F.when(F.col("own.n") >= LEAST_DOCS, F.col("own")).when(F.col("by_lang.n") >= LEAST_DOCS, F.col("by_lang"))
    found = found.select("lang", "source", F.coalesce(enough, "overall").alias("s"))
    limits = []
    for m, least in MEASURES.items():
        low, high = (F.kll_sketch_get_quantile_double(F.col(f"s.{m}"), F.lit(q)) for q in (0.25, 0.75))
        limits.append(F.struct(low.alias("low"), high.alias("high"), F.greatest(high - low, F.lit(least)).alias("range")).alias(m))
    return found.select("lang", "source", F.struct(*limits).alias("limits"))


def judge(docs: DataFrame) -> DataFrame:
    """Columns doc (all columns of a row of ``docs`` as they are), counts,
    base_failed and kept.

    ``docs`` has text, lang and source. A null text has no words and is
    rejected as too short; null languages and sources are groups of their own.
    Repeated rows are judged alike. An empty table gives an empty result.
    """
    counted = limit_batch_bytes(docs).select(F.struct("*").alias("doc"), count_texts(F.col("text").cast("string")).alias("counts"))
    keys = counted.select(F.col("doc.lang").alias("lang"), F.col("doc.source").alias("source"), "counts")
    # Written out, the limits have a known size: Spark broadcasts them where
    # they are small and joins by shuffle where there are very many groups.
    limits = stage(group_limits(stage(keys, "counts")), "limits").select(
        F.struct("lang", "source").alias("group"), "limits"
    )
    wider = F.greatest(F.lit(1.0), F.sqrt(STEADY_WORDS / F.greatest(F.col("counts.n_words"), F.lit(1))))
    inside = F.lit(True)
    for m, value in measures(F.col("counts")).items():
        limit = F.col(f"limits.{m}")
        inside &= value <= limit["high"] + FENCE * wider * limit["range"]
        if m == "chars_per_word":
            inside &= value >= limit["low"] - FENCE * wider * limit["range"]
    base = failed_base(F.col("counts"))
    same = F.struct(F.col("doc.lang").alias("lang"), F.col("doc.source").alias("source")).eqNullSafe(F.col("group"))
    return counted.join(limits, same, "left").select(
        "doc", "counts", base.alias("base_failed"), (~base & F.coalesce(inside, F.lit(True))).alias("kept")
    )


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass all rules, unchanged."""
    return judge(docs).where("kept").select("doc.*")


def judge_documents_job(spark: SparkSession, root: str) -> DataFrame:
    """Counts and verdict of every document."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "lang", "source")
    return judge(docs).select("doc.doc_id", *[f"counts.{c}" for c in COUNTS[:5]], "base_failed", "kept", "counts.n_lines")
