"""Words and lines of many texts at once, as numpy arrays over one byte buffer.

Python tasks that must look at every word of a corpus cannot afford a Python object per
word. These helpers lay the texts of one Arrow batch end to end (UTF-8, one line feed
between texts) and find, hash and count their words with array operations.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

# White space is the ASCII set: space, tab, line feed, vertical tab, form feed, return.
SPACE = np.zeros(256, bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32

_MASKS = np.array([(1 << (8 * n)) - 1 for n in range(9)], dtype=np.uint64)
_M1, _M2 = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
_32 = np.uint64(32)


def mixed(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> _32)) * _M2
    x = (x ^ (x >> _32)) * _M2
    return x ^ (x >> _32)


def blocks(texts: Iterable[str | None], max_bytes: int = 8 << 20) -> Iterator[tuple[int, list[bytes]]]:
    """``(position of the first, texts as UTF-8)`` for runs of texts of about ``max_bytes``.

    A text is never split; None becomes the empty text.
    """
    first, held, size = 0, [], 0
    for i, text in enumerate(texts):
        raw = b"" if text is None else text.encode("utf-8", "replace")
        if held and size + len(raw) > max_bytes:
            yield first, held
            first, held, size = i, [], 0
        held.append(raw)
        size += len(raw) + 1
    if held:
        yield first, held


def joined(texts: list[bytes], lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """The texts in one array, a line feed after each and 8 bytes of padding; text starts.

    ``starts`` has one more element than ``texts``; text ``i`` lies in
    ``starts[i] : starts[i + 1] - 1``.
    """
    data = np.frombuffer(b"\n".join(texts) + b"\n" + b"\0" * 8, np.uint8)
    if lower:
        data = _LOWER[data]
    starts = np.zeros(len(texts) + 1, np.int64)
    np.cumsum([len(t) + 1 for t in texts], out=starts[1:])
    return data, starts


def word_spans(data: np.ndarray, starts: np.ndarray, gaps: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(start, length, text number)`` of each maximal run of bytes that aren't ``gaps``.

    ``gaps`` tells for each of the 256 bytes whether it separates words; the line feed must.
    """
    solid = np.zeros(starts[-1] + 1, np.int8)
    solid[1:] = ~gaps[data[: starts[-1]]]
    edges = np.flatnonzero(np.diff(solid))
    begin, end = edges[::2], edges[1::2]
    counts = np.diff(np.searchsorted(begin, starts))
    return begin, end - begin, np.repeat(np.arange(len(starts) - 1), counts)


def span_hashes(data: np.ndarray, begin: np.ndarray, length: np.ndarray) -> np.ndarray:
    """64-bit hash of the bytes of each span, read eight bytes at a time."""
    eights = np.ndarray((len(data) - 7,), "<u8", buffer=np.ascontiguousarray(data), strides=(1,))
    out = length.astype(np.uint64) * _M1
    live, at, left = slice(None), begin, length
    while len(at):
        h = (out[live] ^ (eights[at] & _MASKS[np.minimum(left, 8)])) * _M1
        out[live] = h ^ (h >> _32)
        more = np.flatnonzero(left > 8)
        live = more if isinstance(live, slice) else live[more]
        at, left = at[more] + 8, left[more] - 8
    return mixed(out)
