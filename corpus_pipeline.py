"""From raw documents to packed training sequences.

The stages run in the order of ``STAGES``; each reads what the one before it
kept. All but the last return the columns of ``documents``:

1. quality rules drop documents that fail them,
2. near-duplicate groups keep one document each,
3. documents that hold a benchmark passage are dropped,
4. personal data is replaced by pseudonyms,
5. the texts are packed into token sequences.

A null text fails the quality rules, so later stages only see texts. Nulls in
other columns, repeated rows, extra columns and empty tables pass through.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from feedprep.llm.contamination import drop_contaminated
from feedprep.llm.fingerprints import drop_near_duplicates
from feedprep.llm.packing import pack_documents
from feedprep.llm.pseudonyms import pseudonym_key, pseudonymise
from feedprep.llm.quality import keep_good_documents
from feedprep.session import stage
from feedprep.sources.tables import read_table


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return keep_good_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return pseudonymise(docs, pseudonym_key(spark))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality rules", quality),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", decontamination),
    ("personal data", personal_data),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder, each written and reread."""
    docs = read_table(spark, sf_dir, "documents")
    return reduce(lambda kept, step: stage(step[1](spark, kept, sf_dir), "corpus"), STAGES, docs)
