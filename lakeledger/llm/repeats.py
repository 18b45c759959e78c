"""Passages that occur more than once anywhere in a corpus: the common ground of the substring operators.

Comparing all places with all others is done in four steps that keep data small and tasks bounded:

1. Every run of ``length`` symbols (bytes or words) has an anchor: its short key with the smallest hash.  Equal
   runs have equal anchors, and neighbouring runs mostly share theirs, so a text has few anchors.
2. Anchors that occur once in the corpus are dropped; no run around them repeats.
3. The text that the runs of each remaining anchor cover is cut out.  Every run lies in one piece only, so a
   run that shows up twice does occur twice.  Equal pieces are kept once.
4. Pieces are grouped into blocks by anchor, and an operator compares those of each block by its own method.
   Anchors with very many different pieces would fill a task; their runs are counted by hash instead, spread
   over all tasks.

The result holds the repeated spans of every document; nothing is sampled or left out.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeledger.llm.words import Words, byte_symbols, chunks, encode, split_words, window_hashes
from lakeledger.storage import store

#: Pieces of one anchor that a block compares at most; beyond that their runs are counted by hash.
MOST_PIECES = 2000
BLOCK_BYTES = 1 << 20
#: Symbols searched for anchors at once, and bits of a position among them in a key that also holds the hash.
_STEP = 1 << 22
_PLACE_BITS = 28


class Unit(NamedTuple):
    """What a passage is made of: the length of a run and of its key, and how texts are cut into symbols."""

    length: int
    key: int
    cut: Callable[[list[bytes]], Words]


def cut_bytes(texts: list[bytes]) -> Words:
    """Every byte as a symbol."""
    data = b"".join(texts)
    places = np.arange(len(data) + 1)
    return Words(byte_symbols(np.frombuffer(data, np.uint8)), places[:-1], places[1:],
                 np.cumsum([0, *map(len, texts)]), data, [])


def cut_words(texts: list[bytes]) -> Words:
    """Every word as a symbol, unchanged."""
    return split_words(texts)


def _anchors(symbols: np.ndarray, first: np.ndarray, unit: Unit) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first run, number of runs, hash) of every anchor, for all runs that lie within one text.

    Long texts are searched in steps, so memory stays small; an anchor whose runs lie in two steps is listed twice.
    """
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64))]
    place, width = np.uint64((1 << _PLACE_BITS) - 1), unit.length - unit.key + 1
    for begin in range(0, len(symbols) - unit.length + 1, _STEP):
        part = symbols[begin:begin + _STEP + unit.length - 1]
        starts = len(part) - unit.length + 1
        hashes = window_hashes(part, unit.key)
        lowest, span = (hashes & ~place) | np.arange(len(hashes), dtype=np.uint64), 1
        while 2 * span <= width:
            lowest = np.minimum(lowest[:-span], lowest[span:])
            span *= 2
        lowest = np.minimum(lowest[:starts], lowest[width - span:width - span + starts])
        at = np.arange(begin, begin + starts)
        runs = np.flatnonzero(at + unit.length <= first[np.searchsorted(first, at, "right")])
        chosen = (lowest[runs] & place).astype(np.int64)
        new = np.flatnonzero(np.diff(chosen, prepend=-1))
        found.append((runs[new] + begin, np.diff(np.append(new, len(runs))), hashes[chosen[new]]))
    places, runs, hashes = (np.concatenate(parts) for parts in zip(*found, strict=True))
    return places, runs, hashes


def _same_text(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
    """Join on the document's id and the hash of its text, so repeated and missing ids do no harm."""
    renamed = right.withColumnsRenamed({"doc_id": "_id", "version": "_version"})
    return left.join(renamed.hint("merge"), F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("version") == F.col("_version")),
                     how).drop("_id", "_version")


def with_version(documents: DataFrame) -> DataFrame:
    """(doc_id, version, text): version is a hash of the text."""
    return documents.select("doc_id", F.xxhash64("text").alias("version"), "text")


def _pieces(documents: DataFrame, unit: Unit) -> DataFrame:
    """(doc_id, version, start, symbols, anchor, piece_id, piece): the text under the runs of every anchor that repeats."""
    kind = documents.schema["doc_id"].dataType.simpleString()

    def find(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            texts = [encode(t) for t in frame["text"]]
            for part in chunks(texts):
                cut = unit.cut(texts[part])
                places, runs, hashes = _anchors(cut.hashes, cut.first, unit)
                bounds = np.searchsorted(places, cut.first[1:-1])
                yield pd.DataFrame({"doc_id": frame["doc_id"].iloc[part], "version": frame["version"].iloc[part],
                                    "place": [p - f for p, f in zip(np.split(places, bounds), cut.first, strict=False)],
                                    "runs": np.split(runs, bounds), "anchor": np.split(hashes.view(np.int64), bounds)})

    def surround(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            texts = [encode(t) for t in frame["text"]]
            for part in chunks(texts, 1 << 19):
                cut, own = unit.cut(texts[part]), frame.iloc[part]
                row = np.repeat(np.arange(len(own)), own["place"].map(len))
                begin = np.concatenate(own["place"].tolist()) + cut.first[row]
                end = begin + np.concatenate(own["runs"].tolist()) + unit.length - 1
                yield pd.DataFrame({
                    "doc_id": own["doc_id"].to_numpy()[row], "version": own["version"].to_numpy()[row],
                    "start": begin - cut.first[row], "symbols": end - begin, "anchor": np.concatenate(own["anchor"].tolist()),
                    "piece": [cut.data[a:b] for a, b in zip(cut.starts[begin], cut.ends[end - 1], strict=True)]})

    found = store(documents.mapInPandas(find, f"doc_id {kind}, version long, place array<long>, runs array<long>, anchor array<long>")
                  .where("size(place) > 0"))
    each = found.select("doc_id", "version", F.explode(F.arrays_zip("place", "runs", "anchor")).alias("hit")).select(
        "doc_id", "version", "hit", F.col("hit.anchor").alias("anchor"))
    repeated = store(each.groupBy("anchor").count().where("count > 1").select("anchor"))
    # Python gets three arrays of numbers for each text: as structs, the hits of a batch would fill its memory.
    hits = each.join(repeated.hint("merge"), "anchor").groupBy("doc_id", "version").agg(F.collect_set("hit").alias("hits")).select(
        "doc_id", "version", "hits.place", "hits.runs", "hits.anchor")
    pieces = _same_text(documents, hits, "inner").mapInPandas(
        surround, f"doc_id {kind}, version long, start long, symbols long, anchor long, piece binary")
    return store(pieces.withColumn("piece_id", F.xxhash64("piece")))


def _by_counting(pieces: DataFrame, unit: Unit) -> DataFrame:
    """Repeated spans of pieces whose anchors have very many of them, by counting the hashes of their runs."""
    def runs(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            pieces = frame["piece"].tolist()
            for part in chunks(pieces):
                cut, own = unit.cut(pieces[part]), frame.iloc[part]
                hashes = window_hashes(cut.hashes, unit.length)
                places = np.arange(len(hashes))
                places = places[places + unit.length <= np.repeat(cut.first[1:], np.diff(cut.first))[:len(hashes)]]
                row = np.searchsorted(cut.first, places, "right") - 1
                yield pd.DataFrame({"anchor": own["anchor"].to_numpy()[row], "piece_id": own["piece_id"].to_numpy()[row],
                                    "run": hashes[places].view(np.int64), "first_symbol": places - cut.first[row],
                                    "copies": own["copies"].to_numpy()[row]})

    each = pieces.mapInPandas(runs, "anchor long, piece_id long, run long, first_symbol long, copies long")
    often = store(each.groupBy("run").agg(F.sum("copies").alias("n")).where("n > 1").select("run"))
    return each.join(often.hint("merge"), "run").select(
        "anchor", "piece_id", F.col("run").alias("repeat"), "first_symbol", F.lit(unit.length).cast("long").alias("symbols"))


def repeated_spans(documents: DataFrame, unit: Unit,
                   compare: Callable[[list[bytes], int], list[list[tuple[int, int, int]]]]) -> DataFrame:
    """(doc_id, version, repeat, first_symbol, symbols): where documents hold passages that also occur elsewhere.

    ``documents`` is the result of :func:`with_version`.  ``compare`` gets the different pieces of a block
    and the length of a run, and returns for each piece its repeated spans as (name, begin, length).
    """
    pieces = _pieces(documents, unit)
    distinct = store(pieces.groupBy("anchor", "piece_id").agg(
        F.first("piece").alias("piece"), F.first("symbols").alias("symbols"), F.count(F.lit(1)).alias("copies")).withColumn(
        "bytes", F.octet_length("piece")))
    many = store(distinct.groupBy("anchor").agg(F.count(F.lit(1)).alias("n"), F.sum("bytes").alias("bytes")))
    whole = distinct.where("copies > 1").select(
        "anchor", "piece_id", F.col("piece_id").alias("repeat"), F.lit(0).cast("long").alias("first_symbol"), "symbols")
    usual = many.where(F.col("n").between(2, MOST_PIECES))
    blocks = (usual.agg(F.sum("bytes")).first()[0] or 0) // BLOCK_BYTES + 1

    def block(frame: pd.DataFrame) -> pd.DataFrame:
        # A piece with copies repeats as a whole; here it only serves the others.
        found = [(i, *span) for i, (spans, copies) in enumerate(zip(
            compare(frame["piece"].tolist(), unit.length), frame["copies"], strict=True)) if copies == 1 for span in spans]
        owner = [f[0] for f in found]
        return pd.DataFrame({"anchor": frame["anchor"].to_numpy()[owner], "piece_id": frame["piece_id"].to_numpy()[owner],
                             "repeat": [f[1] for f in found], "first_symbol": [f[2] for f in found],
                             "symbols": [f[3] for f in found]})

    schema = "anchor long, piece_id long, repeat long, first_symbol long, symbols long"
    chosen = distinct.drop("bytes").join(usual.select("anchor"), "anchor")
    compared = chosen.withColumn("block", F.pmod("anchor", F.lit(blocks))).groupBy("block").applyInPandas(block, schema)
    often = many.where(F.col("n") > MOST_PIECES).select("anchor")
    # The join brings all pieces of an anchor into one task; they are dealt out again before Python reads them.
    tasks = int(distinct.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counted = _by_counting(distinct.drop("bytes").join(often, "anchor").repartition(tasks, "piece_id"), unit)
    spans = store(whole.unionAll(compared).unionAll(counted))
    return pieces.select("doc_id", "version", "start", "anchor", "piece_id").join(spans.hint("merge"), ["anchor", "piece_id"]).select(
        "doc_id", "version", "repeat", (F.col("start") + F.col("first_symbol")).alias("first_symbol"), "symbols")


def without_repeats(documents: DataFrame, spans: DataFrame, finish: Callable[[Iterator[tuple]], pd.DataFrame], schema: str) -> DataFrame:
    """One row per document row from ``finish``, which gets (doc_id, text, begins, ends) of its merged spans."""
    merged = spans.groupBy("doc_id", "version").agg(F.collect_set(F.struct(
        F.col("first_symbol").alias("begin"), (F.col("first_symbol") + F.col("symbols")).alias("end"))).alias("spans"))

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield finish((doc_id, encode(text), *_merged(begins, ends)) for doc_id, text, begins, ends in zip(
                frame["doc_id"], frame["text"], frame["begin"], frame["end"], strict=True))

    return _same_text(documents, merged, "left").select("doc_id", "text", "spans.begin", "spans.end").mapInPandas(run, schema)


def _merged(begins: np.ndarray | None, ends: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    """Spans joined where they touch or overlap."""
    if begins is None or not len(begins):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    order = np.argsort(begins)
    begins, reach = begins[order], np.maximum.accumulate(ends[order])
    new = np.concatenate([[True], begins[1:] > reach[:-1]])
    return begins[new], reach[np.concatenate([np.flatnonzero(new)[1:] - 1, [len(begins) - 1]])]
