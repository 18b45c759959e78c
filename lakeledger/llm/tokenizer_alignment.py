"""Align the tokens that two tokenizers make of the same texts.

Byte positions where tokens of both end cut a text into groups.  Mostly one token meets one token, so the two lists
of ends agree along a diagonal: from a common end on, ever longer stretches are compared at the current shift between
the lists, and a whole stretch is passed at once.  Where they disagree, the list that lags behind advances until the
next common end, which gives the new shift.

Which token stands for which is told by how many documents link them.  Tasks count links by chunk of documents first,
and each chunk gets the totals of its own pairs back, so the links of single documents are never joined one by one.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lakeledger.llm.words import chunks, encode
from lakeledger.storage import store

#: How byte-level vocabularies cut running text before they look for pieces.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Characters of a text that are aligned at once; longer texts are cut before a single space, where a token begins.
PART_CHARS = 1 << 19
#: Links of one group that are listed singly; larger groups count equal tokens first.
_LISTED_LINKS = 1 << 12
_BREAK = re.compile(r"(?<=\S) (?=\S)")
_LONG_SPACE = re.compile(r"\s{200}")


class Tokens:
    """A tokenizer: token ids of a text that begins with a space, and the bytes that each id stands for."""

    def __init__(self, ids: Callable[[str], list[int]], pieces: list[bytes]):
        self.ids, self.pieces = ids, pieces
        self.sizes = np.array([len(p) for p in pieces])


def byte_level_tokens(vocabulary: bytes) -> Tokens:
    """Tokens of a byte-level vocabulary in JSON, whose ids rise in the order of its merges; special tokens are plain text."""
    exact = Tokenizer.from_str(vocabulary.decode())
    exact.encode_special_tokens = True
    # Bytes that are no printable character of their own are written as the characters from 256 on.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    model = json.loads(vocabulary)["model"]
    ranks = {bytes(byte_of[c] for c in piece): i for piece, i in model["vocab"].items() if set(piece) <= byte_of.keys()}
    merged = [model["vocab"]["".join(pair.split() if isinstance(pair, str) else pair)] for pair in model["merges"]]
    if merged != sorted(merged):
        raise ValueError("this vocabulary does not list its pieces in the order of its merges")
    pieces = [b""] * (max(ranks.values()) + 1)
    for piece, i in ranks.items():
        pieces[i] = piece
    fast = tiktoken.Encoding("byte level", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={})

    def ids(text: str) -> list[int]:
        # The fast library has no room on its stack for very long runs of spaces.
        return exact.encode(text, add_special_tokens=False).ids if _LONG_SPACE.search(text) else fast.encode_ordinary(text)

    return Tokens(ids, pieces)


def piece_tokens(model: bytes) -> Tokens:
    """Tokens of a sentence-piece model whose pieces hold a space at their beginning only, as if before each text."""
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    names = [processor.id_to_piece(i) for i in range(processor.get_piece_size())]
    if any(re.search("[^▁]▁", name) for name in names):
        raise ValueError("this model has pieces that reach over several words")
    pieces = [bytes([int(name[3:5], 16)]) if processor.is_byte(i) else name.replace("▁", " ").encode()
              for i, name in enumerate(names)]
    return Tokens(lambda text: processor.encode(text[1:]), pieces)


def common_ends(left: list[int], right: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Indexes in both lists of the ends that they share; the lists rise and have their last end in common."""
    i = j = 0
    runs = []
    while i < len(left):
        a, b = left[i], right[j]
        while a != b:
            if a < b:
                i += 1
                a = left[i]
            else:
                j += 1
                b = right[j]
        size, probe = 1, 4
        while (more := left[i + size:i + size + probe]) and more == right[j + size:j + size + probe]:
            size += len(more)
            probe *= 2
        while probe > 1:
            probe //= 2
            if (more := left[i + size:i + size + probe]) and more == right[j + size:j + size + probe]:
                size += len(more)
        runs.append((i, j, size))
        i += size
        j += size
    begins, others, sizes = np.array(runs, np.int64).reshape(-1, 3).T
    steps = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    return np.repeat(begins, sizes) + steps, np.repeat(others, sizes) + steps


def _parts(text: str) -> Iterator[str]:
    """A text that begins with a space, cut before single spaces if it is very long."""
    begin = 0
    while len(text) - begin > PART_CHARS and (cut := _BREAK.search(text, begin + PART_CHARS)):
        yield text[begin:cut.start()]
        begin = cut.start()
    yield text[begin:]


def _sums(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Different keys, sorted, with the sum of each one's values."""
    if not len(keys):
        return keys, values
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.diff(keys, prepend=keys[0] - 1))
    return keys[first], np.add.reduceat(values[order], first)


def _links(a: np.ndarray, b: np.ndarray, a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(group, pair, times) of all links between tokens ``a`` and ``b`` of the same group; a pair is both ids in one number."""
    a_first, b_first = np.append(0, a_ends[:-1]), np.append(0, b_ends[:-1])
    wide = b_ends - b_first
    counts = (a_ends - a_first) * wide
    large = np.flatnonzero(counts > _LISTED_LINKS)
    listed = counts.copy()
    listed[large] = 0
    group = np.repeat(np.arange(len(counts)), listed)
    step = np.arange(len(group)) - np.repeat(np.cumsum(listed) - listed, listed)
    found = [(group, a[a_first[group] + step // wide[group]] << 32 | b[b_first[group] + step % wide[group]], np.ones(len(group), np.int64))]
    for g in large.tolist():
        own, times = np.unique(a[a_first[g]:a_ends[g]], return_counts=True)
        other, other_times = np.unique(b[b_first[g]:b_ends[g]], return_counts=True)
        found.append((np.full(len(own) * len(other), g), (own[:, None] << 32 | other).ravel(), np.outer(times, other_times).ravel()))
    return tuple(map(np.concatenate, zip(*found, strict=True)))


class _Aligner:
    """Aligns texts by two tokenizers."""

    def __init__(self, left: Tokens, right: Tokens):
        self.left, self.right = left, right
        n, m = range(len(left.pieces)), range(len(right.pieces))
        self.written = [*(f"{i}," for i in n), *(f"{i}|" for i in n), *(f"{i}," for i in m), *(f"{i};" for i in m)]

    def _part(self, text: str) -> tuple | None:
        a, b, data = self.left.ids(text), self.right.ids(text), encode(text)
        if b"".join(map(self.left.pieces.__getitem__, a)) != data or b"".join(map(self.right.pieces.__getitem__, b)) != data:
            return None
        a, b = np.array(a, np.int64), np.array(b, np.int64)
        a_at, b_at = common_ends(np.cumsum(self.left.sizes[a]).tolist(), np.cumsum(self.right.sizes[b]).tolist())
        a_ends, b_ends = a_at + 1, b_at + 1
        group, pair, times = _links(a, b, a_ends, b_ends)
        # Each token's place in the written form: after all tokens of earlier groups, and B's after A's of its own group.
        order = np.empty(len(a) + len(b), np.int64)
        before = np.repeat(np.append(0, b_ends[:-1]), np.diff(a_ends, prepend=0))
        own = np.repeat(a_ends, np.diff(b_ends, prepend=0))
        last_a, last_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        last_a[a_at] = len(self.left.pieces)
        last_b[b_at] = len(self.right.pieces)
        order[np.arange(len(a)) + before] = a + last_a
        order[np.arange(len(b)) + own] = b + last_b + 2 * len(self.left.pieces)
        return len(a), len(b), len(a_ends), *_sums(pair, times), "".join(map(self.written.__getitem__, order.tolist()))

    def text(self, text: str | None) -> tuple:
        """(tokens of the one, of the other, groups, links, digest, pairs, times) of a text; zeros if it has no tokens."""
        sizes, pairs, times, digest, ending = np.zeros(3, np.int64), [], [], hashlib.sha256(), ""
        for part in _parts(f" {text}") if text else ():
            if not (found := self._part(part)):
                pairs = []
                break
            sizes += found[:3]
            pairs.append(found[3])
            times.append(found[4])
            digest.update((ending + found[5][:-1]).encode())
            ending = ";"
        if not pairs:
            return 0, 0, 0, 0, "", np.zeros(0, np.int64), np.zeros(0, np.int64)
        pair, times = _sums(np.concatenate(pairs), np.concatenate(times)) if len(pairs) > 1 else (pairs[0], times[0])
        return *sizes.tolist(), int(times.sum()), digest.hexdigest(), pair, times


def align_tokens(documents: DataFrame, byte_level: bytes, piece_model: bytes) -> DataFrame:
    """(doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256) for every row.

    A are the tokens of a space and the text by a byte-level vocabulary (the content of its JSON file), B those of the
    text by a sentence-piece model (the content of its file), which adds the space itself.  Every token of A is linked
    to every token of B in its group.  The count of a pair of ids is the number of rows that hold it linked;
    ``count_sum`` adds the counts of a row's links, and ``n_best`` is how many of them have the highest count of their
    A id.  The digest is that of the groups written as ``a1,a2|b1;a3|b2,b3``.

    Texts that are NULL or empty, or that a tokenizer cannot give back byte by byte, have no tokens: all numbers are 0
    and the digest is ''.  Repeated rows count as rows of their own.  Other columns are ignored; an empty table gives
    an empty result.
    """
    # Two fixed files of a few megabytes.
    files = documents.sparkSession.sparkContext.broadcast((byte_level, piece_model))
    kind = documents.schema["doc_id"].dataType.simpleString()

    def align(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        aligner = _Aligner(byte_level_tokens(files.value[0]), piece_tokens(files.value[1]))
        chunk = TaskContext.get().partitionId() << 32
        for frame in frames:
            texts = frame["text"].tolist()
            for part in chunks([encode(t) for t in texts]):
                found = list(map(aligner.text, texts[part]))
                pairs, place = np.unique(np.concatenate([f[5] for f in found]), return_inverse=True)
                out = pd.DataFrame([f[:5] for f in found], columns=["n_a", "n_b", "n_groups", "n_links", "groups_sha256"])
                out.insert(0, "doc_id", frame["doc_id"].iloc[part].to_numpy())
                out["chunk"] = chunk
                out["links"] = np.split(place.astype(np.int32), np.cumsum([len(f[5]) for f in found])[:-1])
                out["times"] = [f[6] for f in found]
                # The first row of a chunk also lists its pairs, and how many of its rows hold each.
                out["pairs"] = [pairs] + [None] * (len(out) - 1)
                out["holders"] = [np.bincount(place, minlength=len(pairs))] + [None] * (len(out) - 1)
                yield out
                chunk += 1

    aligned = store(documents.select("doc_id", "text").mapInPandas(
        align, f"doc_id {kind}, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, chunk long, "
               "links array<int>, times array<long>, pairs array<long>, holders array<long>"))
    pairs = aligned.where("pairs is not null").select(
        "chunk", F.posexplode(F.arrays_zip("pairs", "holders")).alias("place", "pair")).select(
        "chunk", "place", F.col("pair.pairs").alias("pair"), F.col("pair.holders").alias("holders"))
    counts = store(pairs.groupBy("pair").agg(F.sum("holders").alias("count")))
    token = F.shiftright("pair", 32)
    highest = counts.groupBy(token.alias("token")).agg(F.max("count").alias("highest"))
    counts = counts.join(highest, token == F.col("token")).select("pair", "count", (F.col("count") == F.col("highest")).alias("best"))
    known = pairs.join(counts.hint("merge"), "pair").select(
        F.col("chunk").alias("of_chunk"), "place", "count", "best")

    def total(rows: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        known = known.sort_values("place")
        count, best = known["count"].to_numpy(), known["best"].to_numpy(bool)
        rows["n_best"] = [int(times[best[links]].sum()) for links, times in zip(rows["links"], rows["times"], strict=True)]
        rows["count_sum"] = [int((times * count[links]).sum()) for links, times in zip(rows["links"], rows["times"], strict=True)]
        return rows[columns]

    columns = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    return aligned.drop("pairs", "holders").groupBy("chunk").cogroup(known.groupBy("of_chunk")).applyInPandas(
        total, f"doc_id {kind}, " + ", ".join(f"{c} long" for c in columns[1:-1]) + ", groups_sha256 string")
