"""The word cache must not change any id."""

from __future__ import annotations

import os

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from feedprep.llm.encoder import shared_encoder

ODD = ["a  b", "a \n b", " lead", "trail  ", "\n\n\na", "it's  John's", None, "a\x1cb !\x1c?", "", "é é", "<|endoftext|> hi"]
ODD += ["a\tb\r\nc", "日本 語　x", "  ́a b", "İ I ΣΑΣ Σ", "\x00a b", 'dog-cat, "cat" (a).b a.B! a:b \'x\', ', 'dog, cat. "x," a.b,c \'s. n\'t.', "x" * 500]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def both(request):
    path = os.path.join(os.environ["TOKENIZER_DIR"], request.param)
    plain = Tokenizer.from_file(path)
    plain.encode_special_tokens = True
    return shared_encoder(path), plain


def check(both, texts):
    encoder, plain = both
    ids, at = encoder.encode(pa.array(texts, pa.string()))
    for i, text in enumerate(texts):
        assert ids[at[i] : at[i + 1]].tolist() == plain.encode(text or "", add_special_tokens=False).ids, repr(text)


def test_odd_texts(both):
    check(both, ODD)
    check(both, [])
    both[0].cache_size = 3  # forgets words all the time
    check(both, ODD * 2)
    check(both, ["a b c d e f g", "a b x y", "a z"] * 700)


@settings(max_examples=200, deadline=None)
@given(texts=st.lists(st.text(st.sampled_from("aB'st.,! \n\t\r ​\x1féñ1́中"), max_size=30), max_size=5))
def test_random_texts(both, texts):
    check(both, texts)
