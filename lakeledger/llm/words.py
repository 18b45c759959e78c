"""Words of many texts at once, as numpy arrays of 64-bit hashes.

Tasks work on chunks of a few megabytes of UTF-8, so memory stays bounded whatever the partition holds; a
single longer text makes a chunk of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

#: Characters that end a word: the space and the control characters from tab to carriage return.
SPACES = b"\x20\x09\x0a\x0b\x0c\x0d"
#: A word as a regular expression.
WORD = r"[^\x20\x09-\x0D]+"
CHUNK_BYTES = 1 << 21

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_POWERS: dict[int, np.ndarray] = {}


def encode(text: str | None) -> bytes:
    """UTF-8 bytes of a text; none for NULL."""
    return b"" if text is None else text.encode("utf-8", "surrogatepass")


def chunks(texts: list[bytes], size: int = CHUNK_BYTES) -> Iterator[slice]:
    """Slices of the list that hold about ``size`` bytes each, at least one text."""
    begin = held = 0
    for i, text in enumerate(texts):
        if held and held + len(text) > size:
            yield slice(begin, i)
            begin, held = i, 0
        held += len(text) + 1
    if begin < len(texts):
        yield slice(begin, len(texts))


def powers(n: int, inverse: bool = False) -> np.ndarray:
    """The first ``n`` powers of the hash base (or of its inverse) modulo 2**64."""
    known = _POWERS.get(inverse)
    if known is None or len(known) < n:
        steps = np.full(max(n, CHUNK_BYTES + (1 << 16)), _INVERSE if inverse else _BASE)
        steps[0] = 1
        known = np.multiply.accumulate(steps)
        if n <= 2 * CHUNK_BYTES:  # keep the usual size only, not that of one huge text
            _POWERS[inverse] = known
    return known[:n]


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all of them."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def window_hashes(symbols: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` consecutive 64-bit symbols."""
    if len(symbols) < length:
        return np.zeros(0, np.uint64)
    sums = np.zeros(len(symbols) + 1, np.uint64)
    np.cumsum(symbols * powers(len(symbols)), out=sums[1:])
    return mix((sums[length:] - sums[:-length]) * powers(len(symbols) - length + 1, inverse=True))


def byte_symbols(data: np.ndarray) -> np.ndarray:
    """A fixed random 64-bit number for each byte."""
    return _BYTE_CODES[data]


class Words(NamedTuple):
    """Words of a chunk: hash and byte range of each, and where each text's words begin (one more at the end)."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    data: bytes
    prefixes: list[np.ndarray]


def split_words(texts: list[bytes], lower: bool = False, separators: bytes = SPACES,
                prefixes: tuple[int, ...] = ()) -> Words:
    """Cut texts into words at ``separators``; ``lower`` hashes A-Z as a-z.

    ``prefixes`` asks for hashes of each word's first bytes too, one array for each length; a word that is not
    longer than that has the hash of the word.
    """
    data = b" ".join(texts) + b" "
    view = np.frombuffer(data, np.uint8)
    codes, inside = _BYTE_CODES.copy(), np.ones(256, np.int8)
    inside[list(separators)] = 0
    if lower:
        codes[65:91] = codes[97:123]
    within = inside[view]
    # Texts are joined by a space, which must end a word even if it is no separator.
    bounds = np.cumsum([0, *(len(t) + 1 for t in texts)])
    within[bounds[1:] - 1] = 0
    edges = np.diff(within, prepend=np.int8(0))
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    sums = np.zeros(len(view) + 1, np.uint64)
    np.cumsum(codes[view] * powers(len(view)), out=sums[1:])
    scale, before = powers(len(view), inverse=True)[starts], sums[starts]
    hashes = mix((sums[ends] - before) * scale)
    begun = [np.where(ends - starts > n, mix((sums[np.minimum(starts + n, ends)] - before) * scale + np.uint64(n)), hashes)
             for n in prefixes]
    return Words(hashes, starts, ends, np.searchsorted(starts, bounds), data, begun)
