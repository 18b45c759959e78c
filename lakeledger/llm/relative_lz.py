"""Remove repeated word sequences by parsing texts relative to reference blocks.

Each text is written greedily as factors, each the longest sequence that also occurs elsewhere in the reference
block.  Long factors are repeats.  A repeat can also lie across the place where one factor ends and the next
begins, so the starts shortly before each such boundary are looked up too.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from lakeledger.llm.repeats import Unit, cut_words, repeated_spans, with_version, without_repeats


class Suffixes(NamedTuple):
    """Ranks of all suffixes of some sequences by their first 1, 2, 4, ... symbols, and where each sequence begins."""

    ranks: list[np.ndarray]
    first: np.ndarray


def rank_suffixes(sequences: list[np.ndarray], length: int) -> Suffixes:
    """Sort suffixes by prefix doubling until ``length`` symbols are compared.

    Each sequence is followed by a symbol of its own, so common prefixes never run over its end.
    """
    first = np.cumsum([0, *(len(s) + 1 for s in sequences)])
    ends = first[1:] - 1
    symbols = np.zeros(first[-1], np.uint64)
    inner = np.ones(len(symbols), bool)
    inner[ends] = False
    symbols[inner] = np.concatenate(sequences)
    known, ranks = np.unique(symbols[inner], return_inverse=True)
    rank = np.zeros(len(symbols), np.int64)
    rank[inner], rank[ends] = ranks, len(known) + np.arange(len(ends))
    levels, span = [rank], 1
    while span < length:
        following = np.zeros_like(rank)
        following[:-span] = rank[span:] + 1
        order = np.argsort(pair := rank * (rank.max() + 2) + following)
        rank = np.empty_like(rank)
        rank[order] = np.cumsum(np.diff(pair[order], prepend=pair[order[0]]) != 0)
        levels.append(rank)
        span *= 2
    return Suffixes(levels, first)


def common_prefixes(suffixes: Suffixes, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Number of symbols that pairs of suffixes have in common."""
    n, total = len(suffixes.ranks[0]), np.zeros(len(left), np.int64)
    for level in range(len(suffixes.ranks) - 1, -1, -1):
        rank = suffixes.ranks[level]
        a, b = left + total, right + total
        inside = (a < n) & (b < n)
        total += (inside & (rank[np.minimum(a, n - 1)] == rank[np.minimum(b, n - 1)])) * (1 << level)
    return total


def factor_repeats(pieces: list[bytes], length: int) -> list[list[tuple[int, int, int]]]:
    """For each piece its spans of at least ``length`` words that occur elsewhere: (factor, begin, words)."""
    cut = cut_words(pieces)
    sequences = np.split(cut.hashes, cut.first[1:-1])
    suffixes = rank_suffixes(sequences, 2 * length)
    order = np.argsort(suffixes.ranks[-1], kind="stable")
    shared = common_prefixes(suffixes, order[:-1], order[1:])
    # The reference's index: the longest match of every place with any other place is that with a sorted neighbour.
    match = np.zeros(len(order), np.int64)
    match[order[:-1]] = shared
    match[order[1:]] = np.maximum(match[order[1:]], shared)

    spans: list[list[tuple[int, int, int]]] = [[] for _ in sequences]
    rows = np.arange(len(sequences))
    at, ends = suffixes.first[:-1].copy(), suffixes.first[1:] - 1
    while len(rows):  # all texts are parsed side by side, one factor each
        going = at < ends
        rows, at, ends = rows[going], at[going], ends[going]
        size = np.maximum(match[at], 1)
        for row, begin, n in zip(rows[size >= length].tolist(), at[size >= length].tolist(), size[size >= length].tolist(), strict=True):
            spans[row].append((begin, begin - int(suffixes.first[row]), n))
        after = at + size
        for back in range(1, length):  # starts before the boundary whose runs reach over it
            start = after - back
            inside = (start >= suffixes.first[rows]) & (start > at)
            over = inside & (match[np.maximum(start, 0)] >= length)
            for row, begin in zip(rows[over].tolist(), start[over].tolist(), strict=True):
                spans[row].append((begin, begin - int(suffixes.first[row]), int(match[begin])))
        at = after
    return spans


def repeated_sequences(documents: DataFrame, words: int = 35) -> DataFrame:
    """(doc_id, version, repeat, first_symbol, symbols): the places of repeated sequences of at least ``words`` words."""
    return repeated_spans(with_version(documents), Unit(words, max(1, words // 4), cut_words), factor_repeats)


def remove_repeated_sequences(documents: DataFrame, words: int = 35) -> DataFrame:
    """(doc_id, n_words, n_removed, kept_sha256) for every row, once repeated word sequences are removed.

    A word goes if some window of ``words`` words that covers it also starts anywhere else, in the same text or
    another.  The kept words are joined by one space.  NULL texts have no words; repeated rows repeat each other.
    """
    def finish(rows: Iterator[tuple]) -> pd.DataFrame:
        out = []
        for doc_id, text, begins, ends in rows:
            all_words, kept, done = text.split(), [], 0
            for a, b in zip(begins.tolist(), ends.tolist(), strict=True):
                kept += all_words[done:a]
                done = b
            kept += all_words[done:]
            out.append((doc_id, len(all_words), len(all_words) - len(kept), hashlib.sha256(b" ".join(kept)).hexdigest()))
        return pd.DataFrame(out, columns=["doc_id", "n_words", "n_removed", "kept_sha256"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return without_repeats(with_version(documents), repeated_sequences(documents, words), finish,
                           f"doc_id {kind}, n_words long, n_removed long, kept_sha256 string")
