"""Find benchmark passages in training documents, also when single words were replaced.

Words are hashed under spaced seeds: fixed masks that look at a few words within a short span and ignore the
ones between.  Positions of a document and of a benchmark item with an equal seed hash fix how the two align;
the words around such a hit are then compared one by one, and windows that agree in enough words are reported.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeledger.llm.words import chunks, encode, mix, split_words

#: Word positions that each seed looks at.  The short ones find any five words of which one was replaced; an item
#: with a fifth of its words replaced always has five such words.
LONG_SEEDS = ((0, 1, 2, 3, 4), (0, 1, 3, 4, 6), (0, 2, 3, 5, 6), (0, 1, 4, 6, 7))
SHORT_SEEDS = ((0, 1, 2, 3), (0, 1, 2, 4), (0, 1, 3, 4), (0, 2, 3, 4))
SEEDS = LONG_SEEDS + SHORT_SEEDS
#: Items of fewer words are looked up by the short seeds too; in longer ones some long seed always fits.
SHORT_ITEM = 12
_SEPARATORS = bytes(b for b in range(128) if not chr(b).isalnum())
_FACTORS = np.random.default_rng(11).integers(1, 1 << 62, (len(SEEDS), 8), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FILTER_BITS = 22


class _Index(NamedTuple):
    ids: list
    words: np.ndarray
    first: np.ndarray
    seeds: list[tuple[np.ndarray, np.ndarray]]
    maybe: np.ndarray


def _seed_hashes(words: np.ndarray, seed: int) -> np.ndarray:
    """Hash of the looked-at words at every position where the seed fits."""
    n = max(0, len(words) - SEEDS[seed][-1])
    hashes = np.zeros(n, np.uint64)
    for offset, factor in zip(SEEDS[seed], _FACTORS[seed], strict=False):
        hashes += words[offset:offset + n] * factor
    return mix(hashes)


def _index(ids: list, texts: list[str | None]) -> _Index:
    words = split_words([encode(t) for t in texts], lower=True, separators=_SEPARATORS)
    maybe, seeds = np.zeros(1 << _FILTER_BITS, bool), []
    sizes = np.diff(words.first)
    short = np.repeat(sizes < SHORT_ITEM, sizes)
    for seed in range(len(SEEDS)):
        hashes = _seed_hashes(words.hashes, seed)
        order = np.argsort(hashes, kind="stable")
        if seed >= len(LONG_SEEDS):
            order = order[short[order]]
        seeds.append((hashes[order], order))
        maybe[hashes[order] >> np.uint64(64 - _FILTER_BITS)] = True
    return _Index(ids, words.hashes, words.first, seeds, maybe)


def _alignments(index: _Index, words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Distinct (text, item, shift) that some seed proposes; shift is the text position minus the item position."""
    found = []
    for seed, (known, positions) in enumerate(index.seeds):
        if not len(known):
            continue
        hashes = _seed_hashes(words, seed)
        at = np.flatnonzero(index.maybe[hashes >> np.uint64(64 - _FILTER_BITS)])
        low, high = np.searchsorted(known, hashes[at]), np.searchsorted(known, hashes[at], "right")
        times = high - low
        if not times.sum():
            continue
        here = np.repeat(at, times)
        within = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        there = positions[np.repeat(low, times) + within]
        text = np.searchsorted(first, here, "right") - 1
        item = np.searchsorted(index.first, there, "right") - 1
        # Kept small at once: a repeated phrase proposes the same alignment again and again.
        found.append(np.unique(np.stack([text, item, here - there], 1), axis=0))
    return np.unique(np.concatenate(found), axis=0) if found else np.zeros((0, 3), np.int64)


def _overlap(left: np.ndarray, right: np.ndarray, window: int, similarity: float) -> tuple[int, int, int] | None:
    """(begin, end, equal words) from the first to the last window that agrees in enough words."""
    window = min(window, len(left))
    sums = np.concatenate([[0], np.cumsum(left == right)])
    good = np.flatnonzero(sums[window:] - sums[:-window] >= similarity * window)
    return (int(good[0]), int(good[-1]) + window, int(sums[good[-1] + window] - sums[good[0]])) if len(good) else None


def contaminated_passages(documents: DataFrame, benchmark: DataFrame, window: int = 13, min_words: int = 5,
                          similarity: float = 0.8, block_bytes: int = 32 << 20) -> DataFrame:
    """(doc_id, item_id, first_word, end_word, equal_words): where documents repeat benchmark items.

    One row per document row, item and alignment at which some ``window`` words (the whole item, if shorter)
    agree in at least ``similarity`` of them.  Words are compared without case and punctuation; positions count
    these words from 0, the end is exclusive.  Items of fewer than ``min_words`` words, empty and NULL texts
    match nothing.  Repeated documents and items give repeated rows.

    The benchmark (item_id, text) is broadcast in blocks of about ``block_bytes`` of text, each matched in a
    pass of its own, so its size has no limit.
    """
    id_type, item_type = (d.schema[c].dataType.simpleString() for d, c in ((documents, "doc_id"), (benchmark, "item_id")))
    schema = f"doc_id {id_type}, item_id {item_type}, first_word long, end_word long, equal_words long"
    total = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = total // block_bytes + 1
    spark = documents.sparkSession

    def matches(block: int) -> DataFrame:
        rows = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).select(
            "item_id", "text").collect()
        shared = spark.sparkContext.broadcast(_index([r[0] for r in rows], [r[1] for r in rows]))

        def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            index = shared.value
            for frame in frames:
                texts = [encode(t) for t in frame["text"]]
                for part in chunks(texts):
                    words = split_words(texts[part], lower=True, separators=_SEPARATORS)
                    ids, out = frame["doc_id"].iloc[part], []
                    for text, item, shift in _alignments(index, words.hashes, words.first):
                        item_begin, item_end = index.first[item], index.first[item + 1]
                        begin = max(words.first[text], item_begin + shift)
                        end = min(words.first[text + 1], item_end + shift)
                        needed = min(window, item_end - item_begin)
                        if end - begin < needed or needed < min_words:
                            continue
                        span = _overlap(words.hashes[begin:end], index.words[begin - shift:end - shift], needed, similarity)
                        if span:
                            at = int(begin - words.first[text])
                            out.append((ids.iloc[text], index.ids[item], at + span[0], at + span[1], span[2]))
                    yield pd.DataFrame(out, columns=["doc_id", "item_id", "first_word", "end_word", "equal_words"])

        return documents.select("doc_id", "text").mapInPandas(run, schema)

    return reduce(DataFrame.unionAll, map(matches, range(blocks)))
