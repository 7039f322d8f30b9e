"""Likelihood of texts under a byte-level context tree.

How many bits a model needs for a text tells ordinary prose from noise. The
model here is context-tree weighting. A text is read byte by byte, each byte as
eight binary decisions, and each decision is predicted from the bytes before it
in the text, across the ends of words: at every context length from none to
``DEPTH`` bytes a Krichevsky-Trofimov estimate counts what followed that
context, and the estimates of all lengths are mixed with the weights that the
training text itself gives them. The sum over a text is its code length.

A byte and the ``DEPTH`` bytes before it, its window, settle its probability.
So distinct windows are counted over the whole corpus and scored once, and
texts add up the scores of their windows. Windows that are used often are looked
up in a table of at most ``FREQUENT`` rows; the others are joined by shuffle.

A unigram model of whole words is returned beside it as a baseline.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedprep.session import limit_batch_bytes, stage
from feedprep.sources.tables import read_table

#: Longest context in bytes.
DEPTH = 5
#: Rows of the tables of frequent words and windows at most.
FREQUENT = 1 << 20
#: Closes each text; it never occurs in a word.
END = b"\n"
#: Distinct words a task counts before it passes them on.
HELD_WORDS = 300_000
#: Windows a task holds before it adds up equal ones, or passes them on.
HELD_WINDOWS = 1_000_000
#: Bytes whose windows are built at once.
PIECE = 1 << 20
SMOOTHING = 0.1


def split_words(text: bytes) -> list[bytes]:
    """Words between ASCII white space, A-Z lower-cased, and the end."""
    return [*text.lower().split(), END]


def count_words(docs: DataFrame) -> DataFrame:
    """Every distinct word of ``docs`` (learn, text) with ``n``, its count in
    the rows to learn from (0 for words that only others have)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[bytes] = Counter()

        def rows() -> pa.RecordBatch:
            out = pa.RecordBatch.from_arrays([pa.array(list(found), pa.binary()), pa.array(list(found.values()), pa.int64())], ["word", "n"])
            found.clear()
            return out

        for batch in batches:
            for learn, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.large_binary()).to_pylist(), strict=True):
                words = split_words(text or b"")
                if learn:
                    found.update(words)
                else:
                    found.update(dict.fromkeys(words, 0))
                if len(found) > HELD_WORDS:
                    yield rows()
        yield rows()

    return docs.select("learn", F.col("text").cast("string")).mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def byte_windows(texts: list[list[bytes]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each byte of each text (its words with one blank between them, and
    the end), the byte with the ``DEPTH`` bytes before it as one number; and
    the number of its text. Blanks stand before a text. Long input comes in
    pieces."""
    pad = b" " * DEPTH
    streams = [pad + b" ".join(words[:-1]) + words[-1] for words in texts]
    raw = np.frombuffer(b"".join(streams), np.uint8)
    sizes = np.fromiter(map(len, streams), np.int64, len(streams))
    text = np.repeat(np.arange(len(streams), dtype=np.int32), sizes)
    inside = np.ones(len(raw), bool)
    inside[((np.cumsum(sizes) - sizes)[:, None] + np.arange(DEPTH)).ravel()] = False
    for start in range(DEPTH, len(raw), PIECE):
        end = min(start + PIECE, len(raw))
        codes = np.zeros(end - start, np.int64)
        for back in range(DEPTH, -1, -1):
            codes <<= 8
            codes |= raw[start - back : end - back]
        yield codes[inside[start:end]], text[start:end][inside[start:end]]


def add_equal(codes: np.ndarray, *counts: np.ndarray) -> list[np.ndarray]:
    """Distinct ``codes`` with the sums of their counts."""
    order = np.argsort(codes)
    codes = codes[order]
    first = np.flatnonzero(np.diff(codes, prepend=-1))
    return [codes[first], *(np.add.reduceat(n[order], first) if len(first) else n for n in counts)]


def count_windows(docs: DataFrame) -> DataFrame:
    """Every distinct window of ``docs`` (learn, text) as ``code``, with
    ``uses``, its count in all rows, and ``n``, that in the rows to learn from."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[list[np.ndarray]] = []

        def merged() -> list[np.ndarray]:
            return add_equal(*(np.concatenate(c) for c in zip(*held, strict=True)))

        def rows(found: list[np.ndarray]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c) for c in found], ["code", "uses", "n"])

        for batch in batches:
            learn = np.array(batch.column(0).to_pylist(), bool)
            texts = [split_words(t or b"") for t in batch.column(1).cast(pa.large_binary()).to_pylist()]
            for codes, text in byte_windows(texts):
                for known in (False, True):
                    found, uses = np.unique(codes[learn[text] == known], return_counts=True)
                    held.append([found, uses, uses * known])
                if sum(len(h[0]) for h in held) > HELD_WINDOWS:
                    held = [merged()]
                    if len(held[0][0]) > HELD_WINDOWS // 2:
                        yield rows(held.pop())
        if held:
            yield rows(merged())

    found = docs.select("learn", F.col("text").cast("string")).mapInArrow(count, "code long, uses long, n long")
    return found.groupBy("code").agg(F.sum("uses").alias("uses"), F.sum("n").alias("n"))


def log_gamma(x: Column) -> Column:
    """Stirling's series, shifted to where it is exact enough."""
    x = x.cast("double")
    y = x + 6
    series = (y - 0.5) * F.log(y) - y + 0.5 * math.log(2 * math.pi) + 1 / (12 * y) - 1 / (360 * y * y * y)
    return series - F.log(x * (x + 1) * (x + 2) * (x + 3) * (x + 4) * (x + 5))


def log_estimate() -> Column:
    """Log probability that Krichevsky-Trofimov gives to the bits of a node."""
    zeros, ones = F.col("zeros"), F.col("ones")
    return F.when(zeros + ones == 0, 0.0).otherwise(log_gamma(zeros + 0.5) + log_gamma(ones + 0.5) - log_gamma(zeros + ones + 1) - math.log(math.pi))


def shorter(depth: int) -> Column:
    """The node of a context's last ``depth`` bytes, for the same decision."""
    return F.col("node").bitwiseAND(F.lit((1 << 8 * (depth + 1)) - 1))


def split_bits(windows: DataFrame) -> DataFrame:
    """The eight decisions of each window. A ``node`` is a context and the bits
    of the next byte that are known before the decision, as one number."""
    bits = windows.withColumn("bit", F.explode(F.array(*map(F.lit, range(8)))))
    return bits.select(
        "code",
        "n",
        F.expr("shiftleft(shiftright(code, 8), 8) | shiftleft(1L, bit) | shiftright(code & 255, 8 - bit)").alias("node"),
        F.expr("shiftright(code, 7 - bit) & 1").alias("one"),
    )


def weigh_nodes(bits: DataFrame) -> list[DataFrame]:
    """For each context length, its nodes with their counts of zeros and ones
    and ``itself`` and ``longer``: the log probabilities of these bits as the
    context codes them itself, and as its longer contexts do."""
    ones = F.sum(F.col("n") * F.col("one"))
    level = bits.groupBy("node").agg((F.sum("n") - ones).alias("zeros"), ones.alias("ones"))
    level = level.select("*", log_estimate().alias("itself"), log_estimate().alias("longer"))
    levels = [stage(level, f"contexts-{DEPTH}")]
    for depth in range(DEPTH - 1, -1, -1):
        more, less = F.greatest("itself", "longer"), F.least("itself", "longer")
        # Half of the weight each. The longest contexts have equal parts.
        coded = more + F.log1p(F.exp(less - more)) - math.log(2)
        sums = [F.sum("zeros").alias("zeros"), F.sum("ones").alias("ones"), F.sum(coded).alias("longer")]
        level = levels[0].groupBy(shorter(depth).alias("node")).agg(*sums)
        levels.insert(0, stage(level.select("node", "zeros", "ones", log_estimate().alias("itself"), "longer"), f"contexts-{depth}"))
    return levels


def mix_estimates(levels: list[DataFrame]) -> DataFrame:
    """The nodes of the longest contexts with ``chance``, their probability of a
    one: the estimates along each path, mixed. The weight that is left where
    the known part of a path ends goes to its last context."""
    above = None
    for depth, level in enumerate(levels):
        if above is None:
            level = level.select("*", F.lit(0.0).alias("mixed"), F.lit(1.0).alias("left"), F.lit(0.5).alias("last"))
        else:
            level = level.withColumn("above", shorter(depth - 1)).join(above, "above")
        n = F.col("zeros") + F.col("ones")
        estimate = (F.col("ones") + 0.5) / (n + 1)
        stay = 1 / (1 + F.exp(F.col("longer") - F.col("itself")))
        above = level.select(
            F.col("node").alias("above"),
            (F.col("mixed") + F.col("left") * stay * estimate).alias("mixed"),
            (F.col("left") * (1 - stay)).alias("left"),
            F.when(n > 0, F.col("mixed") + F.col("left") * estimate).otherwise(F.col("last")).alias("last"),
        )
    return above.select(F.col("above").alias("node"), F.col("last").alias("chance"))


def score_windows(windows: DataFrame) -> DataFrame:
    """``windows`` (code, uses, n) with score, the log10 probability of the last
    byte of each after the others.

    Windows that nothing was learned from (``n`` is 0) are nodes without counts,
    which leave all weights as they are. So every window finds its own node.
    """
    bits = split_bits(windows)
    chance = F.when(F.col("one") == 1, F.col("chance")).otherwise(1 - F.col("chance"))
    scores = bits.join(mix_estimates(weigh_nodes(bits)), "node").groupBy("code").agg(F.sum(F.log10(chance)).alias("score"))
    return windows.select("code", "uses").join(scores, "code")


class ScoreTable:
    """Scores of frequent windows, found by hashing.

    Windows are put into slots; those whose slot is taken go on to a further,
    smaller round of slots until all have one. It is built on first use, once
    per Python worker.
    """

    def __init__(self, codes: np.ndarray, scores: np.ndarray):
        # The last row stands for windows that aren't in the table.
        self.codes, self.scores = np.append(codes, -1), np.append(scores, 0.0)
        self.rounds: list[tuple[np.uint64, np.uint64, np.ndarray]] = []

    def _build(self) -> None:
        left = np.arange(len(self.codes) - 1, dtype=np.int32)
        while len(left) or not self.rounds:
            factor = np.uint64(0x9E3779B97F4A7C15 + 2 * len(self.rounds))
            bits = len(left).bit_length() + 1
            shift, place = np.uint64(64 - bits), np.full(1 << bits, len(self.codes) - 1, np.int32)
            slots = self.codes[left].astype(np.uint64) * factor >> shift
            place[slots] = left
            self.rounds.append((factor, shift, place))
            left = left[place[slots] != left]

    def find(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The score of each window (0 where it is unknown), and whether it is known."""
        if not self.rounds:
            self._build()
        scores, known = np.zeros(len(wanted)), np.zeros(len(wanted), bool)
        open_ = np.arange(len(wanted))
        for factor, shift, place in self.rounds:
            codes = wanted[open_]
            at = place[codes.astype(np.uint64) * factor >> shift]
            hit = self.codes[at] == codes
            scores[open_[hit]] = self.scores[at[hit]]
            known[open_[hit]] = True
            open_ = open_[~hit]
        return scores, known


def least_frequent(windows: DataFrame) -> int:
    """The least number of uses with which at most ``FREQUENT`` windows occur."""
    kept = 0
    for row in windows.groupBy(F.floor(F.log2("uses")).alias("size")).count().orderBy("size", ascending=False).collect():
        kept += row["count"]
        if kept > FREQUENT:
            return 2 ** (row["size"] + 1)
    return 1


def score_texts(docs: DataFrame, learn: Column) -> DataFrame:
    """Learn from the rows of ``docs`` (doc_id, text) where ``learn`` holds,
    and score all of them.

    Returns doc_id, learn, n_tokens (words and the end), n_known (those that
    occur in the rows learned from), train_tokens, base_score and score (log10
    probabilities of the whole text under the word unigrams and the context
    tree) and bits_per_byte (its code length under the tree).

    A null or empty text consists of its end. Repeated rows are each scored.
    With nothing to learn from, all bits are equally likely; an empty table
    gives an empty result.
    """
    docs = limit_batch_bytes(docs).select("doc_id", F.coalesce(learn, F.lit(False)).alias("learn"), F.col("text").cast("string").alias("text"))
    words = stage(count_words(docs), "words")
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0)).first()
    words = words.withColumn("base", F.log10((F.col("n") + SMOOTHING) / (total + SMOOTHING * (distinct + 1))))
    often = (F.col("n") > 0) & (F.col("n") * FREQUENT >= total)
    table = words.where(often).select("word", "base").toArrow().to_pydict()
    frequent_words = dict(zip(table["word"], table["base"], strict=True))
    windows = stage(score_windows(stage(count_windows(docs), "windows")), "scored-windows")
    used_often = F.col("uses") >= least_frequent(windows)
    found = windows.where(used_often).select("code", "score").toArrow()
    shared = docs.sparkSession.sparkContext.broadcast((frequent_words, ScoreTable(found["code"].to_numpy(), found["score"].to_numpy())))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (known, table), row = shared.value, TaskContext.get().partitionId() << 33
        for batch in batches:
            texts = [split_words(t or b"") for t in batch.column(2).cast(pa.large_binary()).to_pylist()]
            sums, rare, rare_times, rare_ends = [], [], [], [0]
            for found in texts:
                base, counted = 0.0, 0
                for word, times in Counter(found).items():
                    if (hit := known.get(word)) is not None:
                        counted += times
                        base += times * hit
                    else:
                        rare.append(word)
                        rare_times.append(times)
                sums.append((len(found), counted, base))
                rare_ends.append(len(rare))
            tree, n_bytes = np.zeros(len(texts)), np.zeros(len(texts), np.int64)
            rare_codes, rare_sizes = [np.zeros(0, np.int64)], np.zeros(len(texts), np.int64)
            for wanted, text in byte_windows(texts):
                scores, hit = table.find(wanted)
                tree += np.bincount(text, scores, len(texts))
                n_bytes += np.bincount(text, minlength=len(texts))
                rare_codes.append(wanted[~hit])
                rare_sizes += np.bincount(text[~hit], minlength=len(texts))
            columns = [pa.array(c, t) for c, t in zip(zip(*sums, strict=True), (pa.int64(), pa.int64(), pa.float64()), strict=True)]
            uses = pa.StructArray.from_arrays([pa.array(rare, pa.binary()), pa.array(rare_times, pa.int64())], ["word", "times"])
            ends = np.append(0, np.cumsum(rare_sizes)).astype(np.int32)
            columns += [pa.array(tree), pa.array(n_bytes), pa.ListArray.from_arrays(rare_ends, uses), pa.ListArray.from_arrays(ends, np.concatenate(rare_codes))]
            rows = pa.array(np.arange(row, row + len(batch)))
            row += len(batch)
            if len(batch):
                yield pa.RecordBatch.from_arrays([rows, batch.column(0), batch.column(1), *columns], names)

    names = ["row", "doc_id", "learn", "n_tokens", "n_known", "base", "tree", "n_bytes", "rare_words", "rare_windows"]
    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.mapInArrow(
        add_up,
        f"row long, doc_id {kind}, learn boolean, n_tokens long, n_known long, base double, tree double, n_bytes long, "
        "rare_words array<struct<word:binary,times:long>>, rare_windows array<long>",
    )
    texts = stage(texts, "texts")
    uses = texts.select("row", F.explode("rare_words").alias("use")).select("row", "use.word", "use.times")
    more_words = (
        uses.join(words.where(~often), "word")
        .groupBy("row")
        .agg(
            F.sum(F.when(F.col("n") > 0, F.col("times")).otherwise(0)).alias("more_known"),
            F.sum(F.col("times") * F.col("base")).alias("more_base"),
        )
    )
    more_windows = (
        texts.select("row", F.explode("rare_windows").alias("code"))
        .join(windows.where(~used_often), "code")
        .groupBy("row")
        .agg(F.sum("score").alias("more_tree"))
    )

    def both(first: str, second: str) -> Column:
        return F.col(first) + F.coalesce(second, F.lit(0))

    score = both("tree", "more_tree")
    texts = texts.drop("rare_words", "rare_windows").join(more_words, "row", "left").join(more_windows, "row", "left")
    return texts.select(
        "doc_id",
        "learn",
        "n_tokens",
        both("n_known", "more_known").cast("long").alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        both("base", "more_base").alias("base_score"),
        score.alias("score"),
        (-score * math.log2(10) / F.col("n_bytes")).alias("bits_per_byte"),
    )


def score_texts_job(spark: SparkSession, root: str) -> DataFrame:
    """Likelihood of every document. One document in ten, by a checksum of its
    id, is held out of training."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 10 == 0, F.lit(True))
    found = score_texts(read_table(spark, root, "documents"), ~held_out)
    return found.withColumn("learn", ~F.col("learn")).withColumnRenamed("learn", "held_out")
