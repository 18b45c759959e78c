"""Remove repeated byte strings, found as the maximal repeats of an enhanced suffix array.

Sorted suffixes and the lengths of their common prefixes form a tree of intervals: each interval holds all
places of one string that cannot grow to the right.  If the bytes before these places differ, it cannot grow to
the left either, and the interval is a maximal repeat with all its occurrences.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from lakeledger.llm.repeats import Unit, cut_bytes, repeated_spans, with_version, without_repeats
from lakeledger.llm.words import byte_symbols, window_hashes


def _common_prefixes(data: np.ndarray, places: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Bytes that each suffix, up to its end, has in common with the one before it; 0 for the first."""
    shared = np.zeros(len(places), np.int64)
    for begin in range(1, len(places), 1024):
        here = slice(begin, begin + 1024)
        before = slice(begin - 1, begin - 1 + len(places[here]))
        most = np.minimum(ends[here] - places[here], ends[before] - places[before])
        steps = np.arange(most.max() + 1)
        equal = data.take(places[here, None] + steps, mode="clip") == data.take(places[before, None] + steps, mode="clip")
        shared[here] = np.minimum(most, np.where(equal.all(1), len(steps), equal.argmin(1)))
    return shared


def interval_repeats(pieces: list[bytes], length: int) -> list[list[tuple[int, int, int]]]:
    """For each piece its places of maximal repeats of at least ``length`` bytes: (repeat, begin, bytes).

    A place is listed with the longest maximal repeat that begins there.
    """
    text = b"".join(pieces)
    data = np.frombuffer(text, np.uint8)
    first = np.cumsum([0, *map(len, pieces)])
    hashes = window_hashes(byte_symbols(data), length)
    ends = np.repeat(first[1:], np.diff(first))
    starts = np.flatnonzero(np.arange(len(hashes)) + length <= ends[:len(hashes)])
    before = np.concatenate([[-1], data[:-1]]).astype(np.int64)
    before[first[:-1]] = -1 - np.arange(len(pieces))  # nothing stands before a beginning: all differ

    # Only places that share their first bytes with another, and whose strings do not all follow the same byte
    # and so merely continue a longer one, can begin a maximal repeat.  The suffix array holds these.
    starts = starts[np.argsort(hashes[starts])]
    classes = np.flatnonzero(np.diff(hashes[starts], prepend=~hashes[starts[:1]]))
    left = before[starts]
    varied = np.minimum.reduceat(left, classes) != np.maximum.reduceat(left, classes)
    order = starts[np.repeat(varied, np.diff(np.append(classes, len(starts))))]
    order = np.array(sorted(order.tolist(), key=lambda i: text[i:ends[i]]), np.int64)
    if not len(order):
        return [[] for _ in pieces]
    left, shared = before[order], np.append(_common_prefixes(data, order, ends[order]), 0)
    classes = np.flatnonzero(shared[:-1] < length)
    varied = np.minimum.reduceat(left, classes) != np.maximum.reduceat(left, classes)
    spans: list[list[tuple[int, int, int]]] = [[] for _ in pieces]
    sizes = np.diff(np.append(classes, len(order)))
    longest = np.zeros(len(order), np.int64)
    names = np.zeros(len(order), np.int64)
    for begin, size in zip(classes[varied & (sizes > 1)].tolist(), sizes[varied & (sizes > 1)].tolist(), strict=True):
        found = []
        stack: list[list] = []  # [depth, first place, the one byte before all places, or None]
        bytes_before, depths = left[begin:begin + size].tolist(), [*shared[begin + 1:begin + size].tolist(), 0]
        for at, depth in enumerate(depths):
            start, byte = at, bytes_before[at]
            if not stack or depth > stack[-1][0]:
                stack.append([depth, start, byte])
                continue
            while stack and stack[-1][0] > depth:
                top = stack.pop()
                byte = byte if byte == top[2] else None
                start = top[1]
                if byte is None:
                    found.append((top[0], start, at + 1))
            if stack and stack[-1][0] == depth:
                stack[-1][2] = stack[-1][2] if stack[-1][2] == byte else None
            elif depth:
                stack.append([depth, start, byte])
        for depth, start, end in sorted(found):  # longer repeats lie within shorter ones and come later
            longest[begin + start:begin + end] = depth
            names[begin + start:begin + end] = begin + start
    kept = np.flatnonzero(longest)
    owner = np.searchsorted(first, order[kept], "right") - 1
    for i, row, at in zip(kept.tolist(), owner.tolist(), (order[kept] - first[owner]).tolist(), strict=True):
        spans[row].append((int(names[i]), at, int(longest[i])))
    return spans


def repeated_strings(documents: DataFrame, length: int = 400) -> DataFrame:
    """(doc_id, version, repeat, first_symbol, symbols): the places of repeated strings of at least ``length`` bytes.

    Strings longer than about twice ``length`` are reported as overlapping repeats that cover them.
    """
    return repeated_spans(with_version(documents), Unit(length, max(1, length // 8), cut_bytes), interval_repeats)


def remove_repeated_strings(documents: DataFrame, length: int = 400) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept_sha256) for every row, once repeated strings are removed.

    A byte goes if some string of ``length`` bytes that covers it also starts anywhere else, in the same text or
    another.  NULL texts count as empty; repeated rows repeat each other and are judged like other copies.
    """
    def finish(rows: Iterator[tuple]) -> pd.DataFrame:
        out = []
        for doc_id, text, begins, ends in rows:
            kept, done = hashlib.sha256(), 0
            for a, b in zip(begins.tolist(), ends.tolist(), strict=True):
                kept.update(text[done:a])
                done = b
            kept.update(text[done:])
            out.append((doc_id, len(text), int((ends - begins).sum()), len(begins), kept.hexdigest()))
        return pd.DataFrame(out, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return without_repeats(with_version(documents), repeated_strings(documents, length), finish,
                           f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
