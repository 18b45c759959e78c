"""Toxicity as severity grades, predicted by cumulative-link ordinal regression.

One weight vector over words is shared by all grades; ordered thresholds cut its score into grades, so that
P(grade >= k) = sigmoid(score - threshold_k).  The expected severity is the sum of these probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeledger.llm.words import chunks, encode, split_words
from lakeledger.storage import store

#: Punctuation and spaces end a word here, so that "word," counts as "word".
_SEPARATORS = bytes(b for b in range(128) if not chr(b).isalnum())
#: Besides whole words, features are their first bytes: insults are inflected and joined with other syllables.
_PREFIXES = (5, 6, 7, 8)
_FEATURE_BITS = 22


class SeverityModel(NamedTuple):
    """Weight of each hashed word and the threshold of each grade above 0."""

    weights: np.ndarray
    thresholds: np.ndarray


def _features(texts: list[bytes]) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """(first text, words of each text, text number, feature) for the words of a chunk and their prefixes."""
    for part in chunks(texts):
        words = split_words(texts[part], lower=True, separators=_SEPARATORS, prefixes=_PREFIXES)
        rows = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
        hashes = np.concatenate([words.hashes, *words.prefixes])
        features = (hashes >> np.uint64(64 - _FEATURE_BITS)).astype(np.int64)
        yield part.start, np.diff(words.first), np.tile(rows, 1 + len(_PREFIXES)), features


def _shares(sizes: np.ndarray, rows: np.ndarray, features: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's distinct features with a value that grows with their share of the text's words."""
    pairs, counts = np.unique((rows << _FEATURE_BITS) | features, return_counts=True)
    rows, features = pairs >> _FEATURE_BITS, pairs & ((1 << _FEATURE_BITS) - 1)
    return rows, features, np.log1p(200 * counts / sizes[rows]).astype(np.float32)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_severity(documents: DataFrame, labels: DataFrame, sample_rows: int = 8_000, steps: int = 300,
                 min_documents: int = 3, min_surprise: float = 4.0) -> SeverityModel:
    """Fit the model on labelled documents: ``labels`` holds (doc_id, grade), grades from 0 up.

    At most ``sample_rows`` labelled rows are used, chosen by a hash of their id, which bounds the driver's
    memory.  Only words that occur in ``min_documents`` of them and whose share
    of documents above grade 0 lies ``min_surprise`` standard deviations above the mean get a weight, so that
    long clean texts do not add up small random weights.  Rows with a NULL grade are ignored; without rows
    above grade 0 every text gets severity 0.
    """
    chosen = labels.where("doc_id is not null and grade is not null").select(
        F.col("doc_id").alias("_id"), F.col("grade").cast("int").alias("grade")).orderBy(
        F.xxhash64("_id"), "_id", "grade").limit(sample_rows)
    # Broadcast: two numbers for each of at most ``sample_rows`` rows.
    sample = documents.join(F.broadcast(chosen), F.col("doc_id") == F.col("_id")).select("grade", "text")

    def word_sets(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            texts = [encode(t) for t in frame["text"]]
            for begin, sizes, rows, features in _features(texts):
                rows, features, values = _shares(sizes, rows, features)
                ends = np.searchsorted(rows, np.arange(1, len(sizes)))
                yield pd.DataFrame({"grade": frame["grade"].iloc[begin:begin + len(sizes)],
                                    "words": np.split(features, ends), "shares": np.split(values, ends)})

    sets = store(sample.mapInPandas(word_sets, "grade int, words array<int>, shares array<float>"))
    toxic_share, top = sets.agg(F.avg((F.col("grade") > 0).cast("int")), F.max("grade")).first()
    weights = np.zeros(1 << _FEATURE_BITS, np.float32)
    if not top:
        return SeverityModel(weights, np.array([30.0]))
    each = sets.select((F.col("grade") > 0).cast("int").alias("toxic"), F.explode("words").alias("word"))
    expected = F.col("seen") * F.lit(float(toxic_share))
    chosen = each.groupBy("word").agg(F.count(F.lit(1)).alias("seen"), F.sum("toxic").alias("toxic")).where(
        (F.col("seen") >= min_documents) & (F.col("toxic") - expected >= min_surprise * F.sqrt(expected + 0.1)))
    kept = np.sort(chosen.select("word").toPandas()["word"].to_numpy(np.int64))

    def known_words(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            known = [np.isin(w, kept) for w in frame["words"]]
            yield pd.DataFrame({"grade": frame["grade"], "words": [w[k] for w, k in zip(frame["words"], known, strict=True)],
                                "shares": [v[k] for v, k in zip(frame["shares"], known, strict=True)]})

    gathered = sets.mapInPandas(known_words, sets.schema).toPandas()
    grades = gathered["grade"].to_numpy(np.int64)
    rows = np.repeat(np.arange(len(grades)), [len(w) for w in gathered["words"]])
    columns = np.searchsorted(kept, np.concatenate(gathered["words"].tolist()))
    values = np.concatenate(gathered["shares"].tolist())

    # Gradient steps (Adam) on the likelihood of the observed grades, P(y) = P(>= y) - P(>= y + 1).
    cuts = np.array([np.log(((grades < k).sum() + 1) / ((grades >= k).sum() + 1)) for k in range(1, top + 1)])
    parameters = np.concatenate([np.zeros(len(kept)), cuts])
    first, second = np.zeros_like(parameters), np.zeros_like(parameters)
    n = len(grades)
    for step in range(1, steps + 1):
        score = np.bincount(rows, values * parameters[columns], minlength=n)
        upto = np.hstack([np.ones((n, 1)), _sigmoid(score[:, None] - parameters[len(kept):]), np.zeros((n, 1))])
        reach, over = upto[np.arange(n), grades], upto[np.arange(n), grades + 1]
        share = np.maximum(reach - over, 1e-9)
        by_cut = np.zeros((n, top + 2))
        by_cut[np.arange(n), grades] = reach * (1 - reach) / share
        by_cut[np.arange(n), grades + 1] -= over * (1 - over) / share
        slope = np.concatenate([np.bincount(columns, values * (reach + over - 1)[rows], minlength=len(kept)),
                                by_cut[:, 1:-1].sum(0)]) / n
        slope[:len(kept)] += 1e-5 * parameters[:len(kept)]
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope ** 2
        parameters -= 0.1 * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
        parameters[len(kept):] = np.maximum.accumulate(parameters[len(kept):])
    weights[kept] = parameters[:len(kept)]
    return SeverityModel(weights, parameters[len(kept):])


def score_severity(documents: DataFrame, model: SeverityModel) -> DataFrame:
    """Add ``severity`` (expected grade), ``toxic_probability`` (of any grade above 0) and ``grade`` (most likely).

    Every row is scored by its whole text; a word weighs more the larger its share of the text.  NULL and empty texts get the score
    of a text without known words.  Columns of these three names are replaced, all others pass through.
    """
    documents = documents.drop("severity", "toxic_probability", "grade")
    # The model has a fixed size: one number for each of 2**22 features.
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def severities(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        weights, thresholds = shared.value
        for batch in batches:
            texts, scores = [encode(t) for t in batch], np.zeros(len(batch))
            for begin, sizes, rows, features in _features(texts):
                known = weights[features] != 0
                rows, features, values = _shares(sizes, rows[known], features[known])
                scores[begin:begin + len(sizes)] = np.bincount(rows, values * weights[features], minlength=len(sizes))
            upto = _sigmoid(scores[:, None] - thresholds)
            each = -np.diff(np.hstack([np.ones((len(batch), 1)), upto, np.zeros((len(batch), 1))]), axis=1)
            yield pd.DataFrame({"severity": upto.sum(1), "toxic_probability": upto[:, 0],
                                "grade": each.argmax(1).astype(np.int32)})

    score = F.pandas_udf(severities, "severity double, toxic_probability double, grade int")
    return documents.withColumn("_scored", score("text")).select(*documents.columns, "_scored.*")
