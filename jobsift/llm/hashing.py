"""64-bit fingerprints of words, word shingles and byte strings, computed on whole arrays.

A word is a run of bytes other than ASCII white space; A-Z count as a-z. Equal words get
equal fingerprints wherever they stand, on every executor and in every run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_ODD = 0x9E3779B97F4A7C15
_INVERSE = pow(_ODD, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_ODD))


def powers(base: int, n: int) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)`` modulo 2 ** 64; the longest table asked for is kept."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, 1 << 20), base, dtype=np.uint64)
        steps[0] = 1
        have = _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return have[:n]


def encode(texts) -> list[bytes]:
    """UTF-8 bytes of each text; a null text is empty."""
    return [t.encode("utf-8", "surrogatepass") if isinstance(t, str) else b"" for t in texts]


def blocks(texts: list, size: int = 1 << 20) -> Iterator[tuple[int, int]]:
    """Consecutive index ranges of texts of about ``size`` length each, whole texts only."""
    start = total = 0
    for i, text in enumerate(texts):
        total += len(text) + 1
        if total >= size:
            yield start, i + 1
            start, total = i + 1, 0
    if start < len(texts):
        yield start, len(texts)


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of all words of the texts in order, and where each text's words begin.

    The second array has one entry more than there are texts.
    """
    a = np.frombuffer(b"\n".join(texts).lower() + b"\n", dtype=np.uint8)
    inside = np.zeros(len(a) + 1, dtype=bool)
    inside[1:] = (a != 32) & ((a < 9) | (a > 13))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    total = np.zeros(len(a) + 1, dtype=np.uint64)
    np.cumsum(BYTE_CODES[a] * powers(_ODD, len(a)), out=total[1:])
    hashes = mix((total[ends] - total[starts]) * powers(_INVERSE, len(a))[starts])
    firsts = np.cumsum([0] + [len(t) + 1 for t in texts])
    return hashes, np.searchsorted(starts, firsts)


def shingle_sets(texts: list[bytes], k: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct k-word shingles of each text, sorted within the text, and where each text begins.

    A text with fewer than ``k`` words has its whole word sequence as its one shingle; a text
    without words has none.
    """
    hashes, at = word_hashes(texts)
    counts = np.diff(at)
    full = np.zeros(len(hashes), dtype=np.uint64)
    for j in range(k):
        factor = np.uint64(pow(_ODD, j + 1, 1 << 64))
        full[: max(len(hashes) - j, 0)] += hashes[j:] * factor
    owner = np.repeat(np.arange(len(texts)), counts)
    keep = np.arange(len(hashes)) + k <= at[1:][owner]
    short = np.flatnonzero((counts > 0) & (counts < k))
    for i in short:
        own = hashes[at[i]: at[i + 1]]
        factors = np.array([pow(_ODD, j + 1, 1 << 64) for j in range(len(own))], dtype=np.uint64)
        full[at[i]] = (own * factors).sum(dtype=np.uint64) + np.uint64(len(own))
        keep[at[i]] = True
    values = mix(full[keep])
    at = np.concatenate(([0], np.cumsum(np.bincount(owner[keep], minlength=len(texts)))))
    first = np.ones(len(values), dtype=bool)
    for i, j in zip(at[:-1].tolist(), at[1:].tolist()):
        if j - i > 1:
            own = values[i:j]
            own.sort()
            np.not_equal(own[1:], own[:-1], out=first[i + 1: j])
    kept = np.concatenate(([0], np.cumsum(first)))
    return values[first], kept[at]


def set_ids(values: np.ndarray, at: np.ndarray) -> list[bytes]:
    """128-bit digests of the shingle sets that ``shingle_sets`` returns."""
    digest = np.zeros((len(at) - 1, 2), dtype=np.uint64)
    some = np.flatnonzero(np.diff(at))
    if len(some):
        digest[some, 0] = np.add.reduceat(values, at[some])
        digest[some, 1] = np.add.reduceat(mix(values), at[some])
    return [x.tobytes() for x in digest]
