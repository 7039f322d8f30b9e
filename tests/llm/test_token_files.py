"""Token files: exact round trips through the grammar and the files."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from feedprep.llm import token_files
from feedprep.llm.token_files import compress, expand, expansion_lengths, token_file_digest, write_token_files

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.mark.parametrize("largest", [50, 49_000, 70_000])
def test_grammar_round_trip(largest):
    rng = np.random.default_rng(largest)
    phrases = [rng.integers(3, largest, rng.integers(1, 12)) for _ in range(40)]
    ids = np.concatenate([np.append(phrases[i], [2] * int(i % 5 == 0)) for i in rng.integers(0, 40, 9000)]).astype("<u4")
    base, rules, symbols = compress(ids, 2)
    sizes = expansion_lengths(base, rules)
    assert len(symbols) < len(ids) / 3
    assert (rules[:, 0] != 2).all()
    np.testing.assert_array_equal(expand(base, rules, sizes, symbols), ids)
    for a, b in rng.integers(0, len(ids), (40, 2)):
        np.testing.assert_array_equal(expand(base, rules, sizes, symbols, min(a, b), max(a, b)), ids[min(a, b) : max(a, b)])


@given(st.lists(st.integers(0, 3), max_size=400))
def test_runs_and_overlaps_round_trip(ids):
    ids = np.array(ids * 20, "<u4")
    base, rules, symbols = compress(ids, 2)
    np.testing.assert_array_equal(expand(base, rules, expansion_lengths(base, rules), symbols), ids)


def test_files_hold_all_documents_in_order(spark, make_docs, tmp_path):
    texts = ["One two", None, "", "again and again " * 50, "héllo wörld", "same", "a\n\nb  c", "same"]
    pairs = [(i * 37 % 101, texts[i % len(texts)]) for i in range(100)] + [(None, "no id"), (5, "twice")]
    write_token_files(make_docs(pairs), str(tmp_path / "files"), PATH)
    got = token_file_digest(spark, str(tmp_path / "files")).orderBy("start").collect()
    tokenizer = Tokenizer.from_file(PATH)
    want = []
    for i, text in pairs:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        want.append((i, len(ids), zlib.crc32(ids.tobytes())))
    assert sorted([(r.doc_id, r.n_tokens, r.ids_crc32) for r in got], key=str) == sorted(want, key=str)
    assert [r.doc_id for r in got] == sorted((i for i, _ in pairs), key=lambda i: (i is not None, i))
    assert [r.start for r in got] == [0, *np.cumsum([r.n_tokens for r in got])[:-1]]


def test_documents_longer_than_a_shard(spark, make_docs, tmp_path):
    long = "several words repeated for a long time " * 80_000
    write_token_files(make_docs([(1, "x"), (2, long), (3, long), (4, "y")]), str(tmp_path / "files"), PATH)
    got = token_file_digest(spark, str(tmp_path / "files")).orderBy("doc_id").collect()
    assert [r.start for r in got] == [0, *np.cumsum([r.n_tokens for r in got])[:-1]]
    assert got[1].ids_crc32 == got[2].ids_crc32
    assert got[1].n_tokens > token_files.SHARD_IDS / 4


def test_empty_table(spark, make_docs, tmp_path):
    write_token_files(make_docs([]), str(tmp_path / "files"), PATH)
    assert token_file_digest(spark, str(tmp_path / "files")).collect() == []
