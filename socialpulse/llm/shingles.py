"""Sets of word shingles as 64-bit hashes, computed with numpy on whole texts.

The hash of a word comes from running sums over the bytes of the text, so a text costs a
few array operations however many words it has.  Long texts go through in pieces cut
between words, which bounds the memory for them.
"""

from __future__ import annotations

import numpy as np

SHINGLE_WORDS = 5
_PIECE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_MIX = tuple(np.uint64(x) for x in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB))
#: Odd factors, one for each place in a shingle.
_PLACES = tuple(np.uint64(x) for x in (0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3, 0x589965CC75374CC3))

_lower = np.arange(256, dtype=np.uint8)
_lower[ord("A") : ord("Z") + 1] += 32
_is_space = np.zeros(256, dtype=bool)
_is_space[[0x20, *range(0x09, 0x0E)]] = True
_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * _MIX[0]
    x ^= x >> np.uint64(27)
    x *= _MIX[1]
    return x ^ (x >> np.uint64(31))


def _power_table(base: int, size: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < size:
        table = np.full(max(size, 1 << 14), base, dtype=np.uint64)
        table[0] = 1
        np.multiply.accumulate(table, out=table)
        _powers[base] = table
    return table[:size]


def _pieces(raw: np.ndarray):
    start = 0
    while len(raw) - start > _PIECE_BYTES:
        gaps = np.flatnonzero(_is_space[raw[start : start + _PIECE_BYTES]])
        end = start + _PIECE_BYTES
        if len(gaps):
            end = start + gaps[-1] + 1
        else:  # a word longer than a piece stays whole
            while end < len(raw) and not _is_space[raw[end]]:
                end += 1
        yield raw[start:end]
        start = end
    yield raw[start:]


def word_hashes(text: str) -> np.ndarray:
    """Hashes of the words, runs of characters other than ASCII white space, with A-Z lower-cased."""
    found = []
    for raw in _pieces(np.frombuffer(text.encode("utf-8", "replace"), dtype=np.uint8)):
        inside = np.zeros(len(raw) + 2, dtype=np.int8)
        inside[1:-1] = ~_is_space[raw]
        edges = np.flatnonzero(np.diff(inside))
        starts, ends = edges[::2], edges[1::2]
        sums = np.zeros(len(raw) + 1, dtype=np.uint64)
        np.cumsum((_lower[raw].astype(np.uint64) + np.uint64(1)) * _power_table(_BASE, len(raw)), out=sums[1:])
        found.append(mix((sums[ends] - sums[starts]) * _power_table(_INVERSE, len(raw) + 1)[starts]))
    return np.concatenate(found)


def shingle_set(text: str | None, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``size`` words; all words as one when there are fewer, none for no words."""
    words = word_hashes(text) if text else np.zeros(0, dtype=np.uint64)
    if not len(words):
        return words
    size = min(size, len(words))
    runs = np.zeros(len(words) - size + 1, dtype=np.uint64)
    for i in range(size):
        runs += words[i : i + len(runs)] * _PLACES[i]
    return np.unique(mix(runs + np.uint64(size)))
