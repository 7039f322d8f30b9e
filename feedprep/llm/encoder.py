"""Whole-text encoding with a tokenizers file, one merge per distinct word.

Byte-pair encoders first cut a text into pieces and then merge within each
piece, and no piece runs from a visible character into white space, or from a
letter into a punctuation mark. A text may therefore be cut before every run
of white space, and before a mark after a plain letter, and encoded part by
part with the same result. Parts repeat, so a batch of texts is turned into part
numbers, each distinct part is encoded once, and the ids are gathered.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

#: White space that a text is cut before.
BLANKS = np.isin(np.arange(256), list(b" \t\n\r"))
#: Marks that a text is cut before if they follow an ASCII letter. (Apostrophes
#: belong to short forms such as 's.)
MARKS = np.isin(np.arange(256), list(b',.;:!?)"-'))
LETTERS = np.isin(np.arange(256), [b for b in range(128) if chr(b).isalpha()])
#: Control characters, and white space other than blank, tab and line ends:
#: regular-expression engines disagree on some of them and others could join
#: a run of plain white space, so such a text is encoded in one piece.
UNUSUAL = r"[\x00-\x08\x0b-\x0c\x0e-\x1f\x{7f}-\x{a0}\x{1680}\x{180e}\x{2000}-\x{200f}\x{2028}-\x{202f}\x{205f}-\x{206f}\x{3000}\x{feff}]"
#: Longest part worth remembering, in bytes.
CACHED_BYTES = 32
#: Bytes of text encoded at once, and parts merged at once: both bound the memory.
TEXT_BYTES, MERGED = 2_000_000, 8192
#: Parts handed to the tokenizer as one text, a special token between them.
JOINED = 16


class BatchEncoder:
    """Encodes batches of texts to token ids.

    Words and their ids are remembered in Arrow arrays. When more than
    ``cache_size`` are known, the half that was used least is forgotten.
    """

    def __init__(self, path: str, cache_size: int = 400_000):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        marks = {t.content: i for i, t in self.tokenizer.get_added_tokens_decoder().items() if t.special}
        self.mark, self.mark_id = next(iter(marks.items()), (None, None))
        #: A part that can be joined with others: no special token could begin
        #: in it, and its first character can't combine with the one before it.
        starts = "".join(sorted({f"\\x{{{ord(m[0]):x}}}" for m in marks}))
        self.joinable = rf"(?s)\A[^{starts}\x{{80}}-\x{{10ffff}}]" + (rf"[^{starts}]*\z" if marks else "")
        self.cache_size = cache_size
        self.words = pa.array([], pa.large_string())
        self.ids = pa.array([], pa.large_binary())
        self.uses = np.zeros(0, np.int64)

    def _merge(self, parts: pa.Array) -> pa.Array:
        """Ids of parts, each encoded as a text of its own."""
        out: list[bytes] = []
        for i in range(0, len(parts), MERGED):
            found = self.tokenizer.encode_batch_fast(parts.slice(i, MERGED).to_pylist(), add_special_tokens=False)
            out += [np.asarray(e.ids, "<u4").tobytes() for e in found]
        return pa.array(out, pa.large_binary())

    def _merge_joined(self, parts: pa.Array) -> pa.Array:
        """The same ids as from ``_merge``, with less work per part: the
        tokenizer splits a text at special tokens before anything else, so
        many parts go in as one text and their ids come apart at the token.
        """
        if not self.mark or not len(parts):
            return self._merge(parts)
        plain = pc.match_substring_regex(parts, self.joinable)
        joined = parts.filter(plain)
        found = [self._merge(parts.filter(pc.invert(plain)))]
        for i in range(0, len(joined), MERGED):
            some = joined.slice(i, MERGED)
            ends = pa.array(np.minimum(np.arange(0, len(some) + JOINED, JOINED), len(some)), pa.int32())
            # Each text ends with the token, so every part has one behind it.
            texts = pc.binary_join(pa.ListArray.from_arrays(ends, some.cast(pa.string())), self.mark)
            texts = pc.binary_join_element_wise(texts, "", self.mark).to_pylist()
            self.tokenizer.encode_special_tokens = False
            coded = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
            self.tokenizer.encode_special_tokens = True
            ids = np.fromiter(chain.from_iterable(e.ids for e in coded), "<u4")
            is_mark = ids == self.mark_id
            ends = np.flatnonzero(is_mark)
            ends = np.append(0, ends - np.arange(len(ends))) * 4
            found.append(pa.Array.from_buffers(pa.large_binary(), len(some), [None, pa.py_buffer(ends), pa.py_buffer(ids[~is_mark])]))
        order = np.argsort(plain.to_numpy(zero_copy_only=False), kind="stable")
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        return pa.concat_arrays(found).take(pa.array(place))

    def _lookup(self, parts: pa.Array, counts: np.ndarray) -> pa.Array:
        """Ids of distinct parts, which occur ``counts`` times, from memory
        where they are known."""
        at = pc.index_in(parts, value_set=self.words)
        known = at.is_valid().to_numpy(zero_copy_only=False)
        at = pc.fill_null(at, 0).to_numpy().astype(np.int64)
        self.uses[at[known]] += counts[known]
        new = parts.filter(pa.array(~known))
        merged = self._merge_joined(new)
        at[~known] = len(self.words) + np.arange(len(new))
        found = pa.concat_arrays([self.ids, merged])
        ids = found.take(pa.array(at))
        short = np.flatnonzero(pc.binary_length(new).to_numpy() <= CACHED_BYTES)
        self.words = pa.concat_arrays([self.words, new.take(pa.array(short))])
        self.ids = pa.concat_arrays([self.ids, merged.take(pa.array(short))])
        self.uses = np.append(self.uses, counts[~known][short])
        if len(self.words) > self.cache_size:
            kept = np.sort(np.argsort(-self.uses, kind="stable")[: self.cache_size // 2])
            self.words, self.ids = self.words.take(pa.array(kept)), self.ids.take(pa.array(kept))
            # Words that were frequent once and no longer are get forgotten.
            self.uses = self.uses[kept] // 2
        return ids

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in one array, and where each text starts in it (one more
        entry than texts). A null text has no ids."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        before = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False)) // TEXT_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(before)) + 1).tolist(), len(texts)]
        found = [self._encode(texts.slice(a, b - a)) for a, b in pairwise(cuts)]
        sizes = np.concatenate([[0], *[n for _, n in found]])
        return np.concatenate([ids for ids, _ in found]), np.cumsum(sizes, dtype=np.int64)

    def _encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in one array, and how many each text has."""
        whole = pc.match_substring_regex(texts, UNUSUAL)
        cut = pa.concat_arrays([pc.if_else(whole, "", texts)])
        whole = np.flatnonzero(whole.to_numpy(zero_copy_only=False))
        _, offsets, data = cut.buffers()
        ends = np.frombuffer(offsets, np.int64)[: len(cut) + 1]
        # A part starts at each run of white space, mark and text.
        raw = np.frombuffer(data or b"", np.uint8)[: ends[-1]]
        first = BLANKS[raw]
        first[1:] &= ~first[:-1]
        first[1:] |= MARKS[raw[1:]] & LETTERS[raw[:-1]]
        first[ends[:-1][np.diff(ends) > 0]] = True
        first = np.flatnonzero(first)
        spans = pa.py_buffer(np.append(first, ends[-1]))
        coded = pa.Array.from_buffers(pa.large_string(), len(first), [None, spans, data]).dictionary_encode()
        codes = coded.indices.to_numpy()
        ids = self._lookup(coded.dictionary, np.bincount(codes, minlength=len(coded.dictionary)))
        # A text encoded in one piece is a single part.
        at = np.searchsorted(first, ends)
        codes = np.insert(codes, at[whole], np.arange(len(ids), len(ids) + len(whole)))
        at[1:] += np.cumsum(np.bincount(whole, minlength=len(texts)))
        ids = pa.concat_arrays([ids, self._merge(texts.take(pa.array(whole)))])
        _, spans, pool = ids.take(pa.array(codes)).buffers()
        spans = np.frombuffer(spans, np.int64)[: len(codes) + 1] // 4
        return np.frombuffer(pool or b"", "<u4")[: spans[-1]], np.diff(spans[at])


@lru_cache(maxsize=1)
def shared_encoder(path: str) -> BatchEncoder:
    """The encoder of this Python worker, kept from task to task so that the
    words of earlier tasks are known. A Spark task has one core to work with."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return BatchEncoder(path)
