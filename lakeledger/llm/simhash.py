"""Near-duplicate documents by SimHash fingerprints.

A fingerprint bit is set if over half of the document's shingle hashes have it.  Fingerprints that differ in
at most ``max_bits`` bits are linked.  Candidates meet in the middle: for any two linked fingerprints there is
a value that one reaches by flipping up to half of the bits and the other by flipping the rest, so all emit
these variants and are grouped by them.  Within a group every fingerprint is compared with one centre only, so
the links stay linear in the fingerprints, however many near copies there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeledger.llm.words import chunks, encode
from lakeledger.operators.components import linked_components
from lakeledger.storage import store

#: A-Z to a-z, for bytes.
_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
_BITS = 64


def _fingerprints(texts: list[bytes], shingle_words: int, seed: int) -> np.ndarray:
    result, hashes, sizes = np.zeros(len(texts), np.int64), [], []
    for text in texts:
        words = text.translate(_LOWER).split()
        if len(words) > shingle_words:
            shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)), strict=False))
            own = list(map(xxhash.xxh64_intdigest, shingles, repeat(seed)))
        else:
            own = [xxhash.xxh64_intdigest(b" ".join(words), seed)] if words else []
        hashes.append(np.array(own, np.uint64))
        sizes.append(len(own))
    for i, own in enumerate(hashes):
        if sizes[i]:
            ones = np.zeros(_BITS, np.int64)
            for begin in range(0, sizes[i], 1 << 16):
                bits = np.unpackbits(own[begin:begin + (1 << 16)].view(np.uint8), bitorder="little")
                ones += bits.reshape(-1, _BITS).sum(0, dtype=np.int32)
            result[i] = np.packbits(2 * ones > sizes[i], bitorder="little").view(np.int64)[0]
    return result


def simhash_fingerprints(documents: DataFrame, shingle_words: int = 3, seed: int = 42) -> DataFrame:
    """(doc_id, fingerprint long) for every row; repeated rows repeat.

    Texts are taken whole, A-Z lower-cased, and cut at white space.  A text with fewer words than a shingle has
    one hash, that of all its words; one without words, empty or NULL, has fingerprint 0.
    """
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            texts = [encode(t) for t in frame["text"]]
            for part in chunks(texts):
                yield pd.DataFrame({"doc_id": frame["doc_id"].iloc[part],
                                    "fingerprint": _fingerprints(texts[part], shingle_words, seed)})

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInPandas(run, f"doc_id {kind}, fingerprint long")


def _signed(value: int) -> int:
    return value - (1 << 64) if value >= 1 << 63 else value


def _flips(bits: range, count: int) -> list[int]:
    return [_signed(sum(1 << b for b in chosen)) for chosen in combinations(bits, count)]


def _spread(rows: DataFrame) -> DataFrame:
    """Deal few narrow rows to all tasks before each of them is turned into very many."""
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def _with_neighbours(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """Fingerprints that may have a neighbour: another one is near enough in one of their two halves."""
    half = _BITS // 2
    radius = max_bits // 2
    masks = [m for n in range(radius + 1) for m in _flips(range(half), n)]
    halves = _spread(fingerprints).select("fingerprint", F.explode(F.array(
        F.struct(F.lit(0).alias("side"), F.col("fingerprint").bitwiseAND((1 << half) - 1).alias("value")),
        F.struct(F.lit(1).alias("side"), F.shiftrightunsigned("fingerprint", half).alias("value")))).alias("_half")
    ).select("fingerprint", "_half.*")
    reached = halves.select("side", "value", F.explode(F.array(*map(F.lit, masks))).alias("mask")).select(
        "side", F.col("value").bitwiseXOR(F.col("mask")).alias("value"), (F.col("mask") == 0).alias("own"))
    shared = reached.groupBy("side", "value").agg(F.count(F.lit(1)).alias("n"), F.max("own").alias("own")).where(
        "own and n > 1").select("side", "value")
    # The planner does not foresee how many rows an explode makes, so it must not choose to broadcast them.
    return halves.join(shared.hint("merge"), ["side", "value"], "left_semi").select("fingerprint").distinct()


def fingerprint_links(fingerprints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links (a, b) that connect exactly the fingerprints within ``max_bits`` bits, directly or through others.

    Every fingerprint emits all variants within half the distance.  For an odd distance one side has to flip
    one bit more; two fingerprints at an odd distance differ in the parity of their bits, so only those with
    an odd number of set bits do it.  Of an odd number of differing bits more than half lie in one half of
    the fingerprint, so the extra bit is flipped together with others of the same half only.
    """
    near = max_bits // 2
    close = [m for n in range(near + 1) for m in _flips(range(_BITS), n)]
    nodes = store(_with_neighbours(fingerprints.select("fingerprint").distinct(), max_bits))

    def variants(rows: DataFrame, masks: list[int], inner: bool) -> DataFrame:
        return _spread(rows).select("fingerprint", F.explode(F.array(*map(F.lit, masks))).alias("mask")).select(
            F.col("fingerprint").bitwiseXOR(F.col("mask")).alias("variant"), "fingerprint", F.lit(inner).alias("inner"))

    emitted = variants(nodes, close, True)
    if max_bits % 2:
        far = _flips(range(_BITS // 2), near + 1) + _flips(range(_BITS // 2, _BITS), near + 1)
        emitted = emitted.unionAll(variants(nodes.where(F.bit_count("fingerprint") % 2 == 1), far, False))
    # All that reach a variant within ``near`` bits are within reach of each other and of those one bit further,
    # so a link to one of them says as much as all pairs would.
    centres = emitted.groupBy("variant").agg(
        F.min(F.when(F.col("inner"), F.col("fingerprint"))).alias("centre"), F.count(F.lit(1)).alias("n")).where(
        "n > 1 and centre is not null")
    links = emitted.join(centres.hint("merge"), "variant").select(F.col("fingerprint").alias("a"), F.col("centre").alias("b"))
    return links.where((F.col("a") != F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)).distinct()


def near_duplicate_groups(documents: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """(doc_id, fingerprint long, component_id) for every row: the smallest doc_id of the document's group.

    Documents are grouped if their fingerprints are linked, directly or through others; a document without
    links is its own group.  Empty and NULL texts share fingerprint 0 and so a group.  Other columns are
    ignored.  An empty table gives an empty result.
    """
    prints = store(simhash_fingerprints(documents, shingle_words))
    lowest = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("lowest"))
    groups = linked_components(fingerprint_links(prints, max_bits))
    labelled = lowest.join(groups, lowest["fingerprint"] == groups["node"], "left").select(
        "fingerprint", "lowest", F.coalesce("component", "fingerprint").alias("component"))
    ids = labelled.groupBy("component").agg(F.min("lowest").alias("component_id"))
    return prints.join(labelled.join(ids, "component").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id")
