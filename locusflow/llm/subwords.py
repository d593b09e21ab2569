"""Subword ids of whole texts with a public byte-level BPE vocabulary.

Most words of a corpus occur again and again. Texts are cut where the tokenizer would begin
a new word in any case, each distinct part is encoded once, and the ids of the texts are
gathered from there.
"""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import numpy as np
import tiktoken

from locusflow.llm.words import SPACE, span_hashes

# How the vocabulary's tokenizer splits a text into words.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_SPECIAL = "<|endoftext|>"

_LETTER = np.zeros(256, bool)
_LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = True
_SOLID = np.zeros(256, bool)
_SOLID[0x21:0x7F] = True
_MARK = _SOLID & ~_LETTER
_MARK[0x30:0x3A] = False
_TWO_BYTE = np.zeros(256, bool)
_TWO_BYTE[0xC3:0xE0] = True  # leads of two-byte characters, none of which is white space


class Subwords:
    """The encoder, with the ids of the parts it has met, up to ``remembered`` of them."""

    def __init__(self, folder: str, remembered: int = 1 << 20):
        with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.bpe = tiktoken.Encoding("byte_bpe_50k", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={_SPECIAL: len(ranks)})
        self.remembered = remembered
        self.hashes, self.begin = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.length, self.ids = np.zeros(0, np.int64), np.zeros(0, np.uint32)

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """All ids in one array, and where each text's ids begin (one more than texts).

        The texts are UTF-8. The vocabulary's special token is one id wherever it stands.
        """
        if any(_SPECIAL.encode() in t for t in texts):
            each = [np.array(self.bpe.encode(t.decode(), allowed_special="all"), np.uint32) for t in texts]
            return np.concatenate(each), np.r_[0, np.cumsum([len(x) for x in each])]
        data = np.frombuffer(b"".join(texts) + b"\0" * 8, np.uint8)
        ends = np.cumsum([len(t) for t in texts])
        if not ends[-1]:
            return np.zeros(0, np.uint32), np.zeros(len(texts) + 1, np.int64)
        begin, length = self._parts(data, ends)
        distinct, first, which = np.unique(span_hashes(data, begin, length), return_index=True, return_inverse=True)
        at, size, ids = self._ids_of(distinct, data, begin[first], length[first])
        sizes = size[which]
        before = np.r_[0, np.cumsum(sizes)]
        out = ids[np.repeat(at[which] - before[:-1], sizes) + np.arange(before[-1])]
        return out, before[np.searchsorted(begin, np.r_[0, ends])]

    def _parts(self, data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Parts that the tokenizer never joins: cut before white space and after letters."""
        n = int(ends[-1])
        last, this = data[: n - 1], data[1:n]
        solid = _SOLID[last]
        solid[1:] |= _TWO_BYTE[data[: max(0, n - 2)]] & (last[1:] >= 0x80)
        cut = np.zeros(n, bool)
        cut[1:] = (SPACE[this] & solid) | (_MARK[this] & _LETTER[last])
        starts = np.r_[0, ends[:-1]]
        cut[starts[starts < n]] = True
        begin = np.flatnonzero(cut)
        return begin, np.diff(np.r_[begin, n])

    def _ids_of(self, distinct, data, begin, length) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where the ids of each distinct part begin, how many there are, and all ids."""
        place = np.minimum(np.searchsorted(self.hashes, distinct), max(0, len(self.hashes) - 1))
        known = self.hashes[place] == distinct if len(self.hashes) else np.zeros(len(distinct), bool)
        at, size = np.zeros(len(distinct), np.int64), np.zeros(len(distinct), np.int64)
        at[known], size[known] = self.begin[place[known]], self.length[place[known]]
        new = np.flatnonzero(~known)
        raw, encode = data.tobytes(), self.bpe.encode_ordinary
        found = [encode(raw[b : b + n].decode()) for b, n in zip(begin[new].tolist(), length[new].tolist())]
        size[new] = [len(x) for x in found]
        at[new] = len(self.ids) + np.r_[0, np.cumsum(size[new])][:-1]
        ids = np.concatenate([self.ids, np.fromiter((i for x in found for i in x), np.uint32, int(size[new].sum()))])
        if len(self.hashes) + len(new) <= self.remembered:
            hashes = np.r_[self.hashes, distinct[new]]
            order = np.argsort(hashes)
            self.hashes, self.ids = hashes[order], ids
            self.begin, self.length = np.r_[self.begin, at[new]][order], np.r_[self.length, size[new]][order]
        return at, size, ids


@lru_cache(maxsize=1)
def subwords(folder: str) -> Subwords:
    """This process's encoder for the vocabulary files in ``folder``."""
    return Subwords(folder)
