"""Hashes of words and word shingles, computed for many texts at once with numpy.

A word is a maximal run of bytes other than space and ``\\t \\n \\v \\f \\r``;
A-Z count as a-z.  A word's hash is a polynomial over its bytes modulo 2**64,
read off one running sum, so the cost per byte does not depend on the number
of words.  Texts are worked through in windows, which bounds the memory for
texts of any length.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WINDOW_BYTES = 1 << 20
_UPPER_CASE, _LOWER_CASE = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz"
LOWER = bytes.maketrans(_UPPER_CASE, _LOWER_CASE)
_MARKS = bytes(c for c in range(33, 127) if not chr(c).isalnum())
# Reads ASCII punctuation as white space, too.
LOWER_NO_MARKS = bytes.maketrans(_UPPER_CASE + _MARKS, _LOWER_CASE + b" " * len(_MARKS))
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BASE = 0x9E3779B97F4A7C15
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)
_POWERS: dict[str, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result."""
    x = (x ^ (x >> np.uint64(30))) * _MIX_1
    x = (x ^ (x >> np.uint64(27))) * _MIX_2
    return x ^ (x >> np.uint64(31))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The base's powers 0..n-1 modulo 2**64, and those of its inverse."""
    if len(_POWERS.get("up", ())) < n:
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(max(n, WINDOW_BYTES + 1), base, dtype=np.uint64)
            steps[0] = 1
            _POWERS[name] = np.multiply.accumulate(steps)
    return _POWERS["up"], _POWERS["down"]


def word_hashes(texts: Sequence[str | None], reading: bytes = LOWER,
                first_bytes: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts in order, and where each text's words begin.

    The second array has one more element than there are texts: text ``i`` owns
    the hashes from ``offsets[i]`` to ``offsets[i + 1]``.  Null texts have no words.
    ``reading`` says what each byte counts as.  With ``first_bytes``, a word's
    hash covers only so many of its bytes.
    """
    parts = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    data = b"\n".join(parts).translate(reading)
    ends = np.cumsum([len(p) + 1 for p in parts], dtype=np.int64) if parts else np.zeros(0, np.int64)
    hashes, starts = [], []
    at, size = 0, len(data)
    while at < size:
        stop = min(size, at + WINDOW_BYTES)
        if stop < size:
            cut = max(data.rfind(s, at, stop) for s in (b" ", b"\n"))
            if cut <= at:  # one word fills the window: go on to its end
                later = [p for p in (data.find(s, stop) for s in (b" ", b"\n")) if p >= 0]
                cut = min(later, default=size - 1)
            stop = cut + 1
        raw = np.frombuffer(data, np.uint8, stop - at, at)
        inside = np.zeros(len(raw) + 2, dtype=np.int8)
        inside[1:-1] = ~_SPACE[raw]
        edge = np.diff(inside)
        first, last = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
        if first_bytes:
            last = np.minimum(last, first + first_bytes)
        up, down = _powers(len(raw) + 1)
        total = np.zeros(len(raw) + 1, dtype=np.uint64)
        np.cumsum((raw.astype(np.uint64) + np.uint64(1)) * up[: len(raw)], out=total[1:])
        hashes.append(mix((total[last] - total[first]) * down[first]))
        starts.append(first + at)
        at = stop
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(len(parts) + 1, np.int64)
    offsets = np.zeros(len(parts) + 1, dtype=np.int64)
    offsets[1:] = np.searchsorted(np.concatenate(starts), ends)
    return np.concatenate(hashes), offsets


def shingle_sets(texts: Sequence[str | None], words: int) -> Iterator[np.ndarray]:
    """Each text's distinct shingles of so many words, as sorted 64-bit hashes.

    A text with fewer words has one shingle, its whole word sequence; a text
    without words has none.
    """
    hashes, offsets = word_hashes(texts)
    rolled = _sequence_hashes(hashes, words)
    for begin, end in zip(offsets[:-1], offsets[1:]):
        count = end - begin
        if count >= words:
            yield np.unique(rolled[begin : end - words + 1])
        elif count:
            yield _sequence_hashes(hashes[begin:end], int(count))
        else:
            yield np.zeros(0, np.uint64)


def _sequence_hashes(hashes: np.ndarray, words: int) -> np.ndarray:
    """A hash of every run of so many consecutive words."""
    size = max(0, len(hashes) - words + 1)
    out = hashes[:size]
    for k in range(1, words):
        out = mix(out * _MIX_2 + hashes[k : k + size])
    return out


def text_slices(texts: pa.Array, most_chars: int = 1_000_000) -> Iterator[tuple[int, list[str | None]]]:
    """A column's texts in lists of about so many characters each (one text at least), and where each list begins.

    A whole batch of texts as Python strings would take tens of megabytes, which
    a worker process rarely gives back.
    """
    begin, chars = 0, 0
    for i, length in enumerate(pc.utf8_length(texts).to_pylist()):
        chars += length or 0
        if chars >= most_chars:
            yield begin, texts.slice(begin, i + 1 - begin).to_pylist()
            begin, chars = i + 1, 0
    if begin < len(texts):
        yield begin, texts.slice(begin).to_pylist()
