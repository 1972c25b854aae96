"""Hashes of words, word shingles and MinHash signatures, computed on numpy arrays.

Words are runs of bytes other than ASCII white space; A-Z count as a-z. A
text's shingle set holds the hashes of its distinct runs of ``k`` words; a
text with fewer words has one shingle, the whole word sequence; a text without
words has none. Hashes have 64 bits.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np

# Longest piece of one text whose bytes are turned into 8-byte numbers at once.
PIECE = 1 << 18

_BASE = 0x9E3779B97F4A7C15
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_NEXT_SPACE = re.compile(rb"[\x20\x09-\x0D]")
_powers: dict[str, np.ndarray] = {}


def _power_table(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, at least ``n`` of each."""
    if len(_powers.get("up", ())) < n:
        size = max(n, 1 << 16)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps, dtype=np.uint64)
    return _powers["up"], _powers["down"]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def polynomial_sums(tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Running sums and factors: ``(sums[b] - sums[a]) * factors[a]`` names the tokens from a to b."""
    up, down = _power_table(len(tokens) + 1)
    sums = np.zeros(len(tokens) + 1, np.uint64)
    np.cumsum((tokens.astype(np.uint64) + np.uint64(1)) * up[:len(tokens)], out=sums[1:])
    return sums, down


def _piece_words(piece: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    data = np.frombuffer(piece, np.uint8)
    edges = np.flatnonzero(np.diff(~_SPACE[data], prepend=False, append=False))
    starts, ends = edges[0::2], edges[1::2]
    sums, down = polynomial_sums(data)
    return mix((sums[ends] - sums[starts]) * down[starts]), starts, ends


def words_with_spans(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first byte and end byte of every word of ``text``."""
    parts, at = [], 0
    while at < len(text):
        end = at + PIECE
        if end < len(text):
            found = _NEXT_SPACE.search(text, end)
            end = found.start() if found else len(text)
        hashes, starts, ends = _piece_words(text[at:end])
        parts.append((hashes, starts + at, ends + at))
        at = end
    if not parts:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    return parts[0] if len(parts) == 1 else tuple(np.concatenate(p) for p in zip(*parts))


def shingle_sets(texts: Iterable[str | None], k: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text (null counts as empty), in order."""
    block: list[bytes] = []
    size = 0
    for text in texts:
        data = (text or "").encode("utf-8", "surrogatepass").lower()
        if size + len(data) > PIECE and block:
            yield from _block_sets(block, k)
            block, size = [], 0
        block.append(data)
        size += len(data) + 1
    if block:
        yield from _block_sets(block, k)


def _block_sets(texts: list[bytes], k: int) -> Iterator[np.ndarray]:
    """Hash the words of many texts in one pass, then cut the runs at the texts' borders."""
    words, starts, _ = words_with_spans(b" ".join(texts))
    borders = np.cumsum([len(t) + 1 for t in texts])
    last = np.searchsorted(starts, borders)
    runs = np.full(max(len(words) - k + 1, 0), k, np.uint64)
    for i in range(k):
        runs = runs * np.uint64(_BASE) + words[i:len(runs) + i]
    runs = mix(runs)
    first = 0
    for end in last:
        if end - first >= k:
            own = np.sort(runs[first:end - k + 1])
            yield own[np.concatenate(([True], own[1:] != own[:-1]))]
        elif end > first:
            short = np.full(1, end - first, np.uint64)
            for word in words[first:end]:
                short = short * np.uint64(_BASE) + word
            yield mix(short)
        else:
            yield np.zeros(0, np.uint64)
        first = end


class MinHash:
    """``size`` universal hash permutations of 32-bit values, ``a * x + b`` modulo 2**32."""

    def __init__(self, size: int = 128, seed: int = 1):
        rng = np.random.default_rng(seed)
        self.a = (rng.integers(0, 1 << 31, size, np.uint32) * np.uint32(2) + np.uint32(1))[:, None]
        self.b = rng.integers(0, 1 << 32, size, np.uint32)[:, None]
        self.size = size

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Least value of each permutation; all ones for an empty set."""
        out = np.full(self.size, 0xFFFFFFFF, np.uint32)
        values = (shingles >> np.uint64(32)).astype(np.uint32)
        for at in range(0, len(values), 1024):
            np.minimum(out, (self.a * values[at:at + 1024] + self.b).min(axis=1), out=out)
        return out
