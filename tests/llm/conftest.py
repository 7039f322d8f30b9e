"""Small document tables that tests of the text operators share."""

from __future__ import annotations

import pytest

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, fp long, shard int, length long, row string"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Builds a documents table from (doc_id, text) pairs, with extra columns
    whose names the operators also use inside."""

    def make(pairs, lang="en", source="web"):
        rows = [(i, t, lang, source, len(t) if t is not None else None, 7, 7, 7, "x") for i, t in pairs]
        return spark.createDataFrame(rows, COLUMNS)

    return make
