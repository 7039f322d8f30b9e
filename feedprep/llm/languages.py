"""Language identification by nearest centroid.

A text becomes a vector of its three-byte sequences (lower-cased, everything
but letters folded to blanks), weighted by TF-IDF and normalised. Each language
is described by a few centroids, found by clustering its training texts, since
prose, lists and shouted text of one language differ. A text gets the language
of the centroid with the highest cosine; one that lies further from it than
nearly all training texts did is marked as rejected.

Training takes a sample of about ``SAMPLE`` texts of each language, chosen by
a hash of the document id. Prediction reads every text whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedprep.session import limit_batch_bytes, stage
from feedprep.sources.tables import read_table

#: Texts of each language that training looks at, about.
SAMPLE = 400
#: Centroids per language.
CLUSTERS = 4
#: Vector length; sequences are hashed to it.
DIMENSIONS = 4096
#: Texts turned into vectors at once, and bytes of them at once.
ROWS, BYTES = 1024, 1 << 22
#: Share of training texts that lie beyond the rejection distance.
REJECTED_SHARE = 0.01
UNDETERMINED = "und"

#: Byte classes: ASCII letters and all bytes of other scripts stand for
#: themselves, everything else is a blank.
FOLD = np.array([b if b >= 128 or chr(b).isalpha() else 32 for b in range(256)], np.uint64)


def sequence_counts(texts: pa.Array) -> np.ndarray:
    """Counts of hashed three-byte sequences, one row per text."""
    lowered = pc.utf8_lower(pc.fill_null(texts.cast(pa.large_string()), "")).cast(pa.large_binary())
    # Two blanks close each text; no sequence starts there and runs into the next.
    raw = np.frombuffer(b"".join([t + b"  " for t in lowered.to_pylist()]), np.uint8)
    ends = np.cumsum(pc.binary_length(lowered).to_numpy(zero_copy_only=False).astype(np.int64) + 2)
    inside = np.ones(len(raw), bool)
    inside[ends - 1] = inside[ends - 2] = False
    counts = np.zeros(len(texts) * DIMENSIONS, np.float32)
    for start in range(0, len(raw), BYTES):
        part = FOLD[raw[start : start + BYTES + 2]]
        codes = part[:-2] << np.uint64(16) | part[1:-1] << np.uint64(8) | part[2:]
        slots = (codes * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(52)).astype(np.int64)
        at = np.flatnonzero(inside[start : start + len(slots)])
        slots, row = slots[at], np.searchsorted(ends, start + at, "right")
        first, last = (int(row[0]), int(row[-1]) + 1) if len(row) else (0, 0)
        found = np.bincount((row - first) * DIMENSIONS + slots, minlength=(last - first) * DIMENSIONS)
        counts[first * DIMENSIONS : last * DIMENSIONS] += found
    return counts.reshape(-1, DIMENSIONS)


def normalised(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    weighted = np.log1p(counts) * idf
    return weighted / np.maximum(np.linalg.norm(weighted, axis=1, keepdims=True), 1e-9)


def cluster(vectors: np.ndarray, k: int, rounds: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """Spherical k-means: unit centroids and the cosine to its own of each
    vector. Starts from vectors far from each other."""
    centers = vectors[:1]
    while len(centers) < min(k, len(vectors)):
        centers = np.concatenate((centers, vectors[[(vectors @ centers.T).max(axis=1).argmin()]]))
    for _ in range(rounds):
        own = (vectors @ centers.T).argmax(axis=1)
        sums = np.stack([vectors[own == c].sum(axis=0) if (own == c).any() else centers[c] for c in range(len(centers))])
        centers = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
    return centers, (vectors @ centers.T).max(axis=1)


@dataclass(frozen=True)
class LanguageModel:
    """Centroids, their languages, and the lowest cosine that isn't rejected."""

    idf: np.ndarray
    centers: np.ndarray
    langs: list[str]
    least: np.ndarray

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Language, cosine and rejection of each text."""
        letters = pc.fill_null(pc.match_substring_regex(texts, r"\pL"), False).to_numpy(zero_copy_only=False)
        if not self.langs:
            return np.full(len(texts), UNDETERMINED, object), np.zeros(len(texts)), np.ones(len(texts), bool)
        cosines = normalised(sequence_counts(texts), self.idf) @ self.centers.T
        best = cosines.argmax(axis=1)
        score = np.where(letters, np.clip(cosines.max(axis=1), 0, 1), 0).astype(float)
        lang = np.where(letters, np.array(self.langs, object)[best], UNDETERMINED)
        return lang, score, ~letters | (score < self.least[best])


def train(labelled: DataFrame, sample: int = SAMPLE, clusters: int = CLUSTERS) -> LanguageModel:
    """Fit the model on ``labelled`` (doc_id, text, lang; rows with a null in
    any of them are skipped)."""
    labelled = limit_batch_bytes(labelled).select("doc_id", F.col("text").cast("string"), "lang").dropna()
    rates = labelled.groupBy("lang").count().select("lang", (F.lit(float(sample)) / F.col("count")).alias("rate"))
    # One row per language, so the texts stay where they are.
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30)
    chosen = stage(labelled.join(F.broadcast(rates), "lang").where(place < F.col("rate")).select("lang", "text"), "sample")

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, len(batch), ROWS):
                seen = (sequence_counts(batch.column(0).slice(i, ROWS)) > 0).sum(axis=0)
                yield pa.RecordBatch.from_arrays([pa.array([min(ROWS, len(batch) - i)]), pa.array([seen.tobytes()])], ["n", "seen"])

    parts = chosen.select("text").mapInArrow(frequencies, "n long, seen binary").collect()
    n = sum(r.n for r in parts)
    seen = sum((np.frombuffer(r.seen, np.int64) for r in parts), np.zeros(DIMENSIONS, np.int64))
    idf = np.log((1 + n) / (1 + seen)).astype(np.float32) + np.float32(0.05)

    def centroids(pdf: pd.DataFrame) -> pd.DataFrame:
        vectors = normalised(sequence_counts(pa.array(pdf["text"])), idf)
        centers, cosines = cluster(vectors, clusters)
        least = float(np.quantile(cosines, REJECTED_SHARE))
        return pd.DataFrame({"lang": pdf["lang"].iloc[0], "center": [c.tobytes() for c in centers], "least": least})

    rows = chosen.groupBy("lang").applyInPandas(centroids, "lang string, center binary, least double").orderBy("lang").collect()
    centers = np.array([np.frombuffer(r.center, np.float32) for r in rows]).reshape(-1, DIMENSIONS)
    return LanguageModel(idf, centers, [r.lang for r in rows], np.array([r.least for r in rows]))


PREDICTION = T.StructType(
    [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()), T.StructField("rejected", T.BooleanType())]
)


def add_language(docs: DataFrame, model: LanguageModel, name: str = "language") -> DataFrame:
    """``docs`` with a struct column of lang_pred, score (the cosine, 0 to 1)
    and rejected.

    A null text, or one without a letter, is ``und`` with score 0. A rejected
    text still names the nearest language, so that a caller may decide. Equal
    texts get equal results; an empty table stays empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf(PREDICTION)
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = [shared.value.predict(texts.slice(i, ROWS)) for i in range(0, len(texts), ROWS)]
            columns = [np.concatenate(c) for c in zip(*found, strict=True)] if found else [[], [], []]
            kinds = [pa.string(), pa.float64(), pa.bool_()]
            yield pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], PREDICTION.names)

    return limit_batch_bytes(docs).withColumn(name, predict(F.col("text").cast("string")))


def identify_languages_job(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document. One document in five, by a checksum of
    its id, is held out of training to measure accuracy."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(True))
    model = train(docs.where(~held_out))
    return add_language(docs.select("doc_id", "text"), model).select("doc_id", held_out.alias("held_out"), "language.*")
