"""Score texts with a small causal self-attention model over subwords and the word counts of a corpus.

The model predicts the subword that the next word begins with from the subwords before it; the counts say how
likely each word is among those that begin so.  Their product is the probability of the word.  Texts are read
in overlapping windows, so that each word is scored once, with at least half a window of context before it.

Everything is learned from all words of all training texts, the counts as well as the attention model.  Tasks
train side by side from the same start and their weights are averaged.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeledger.llm.words import chunks, encode, split_words
from lakeledger.storage import store

#: Bytes of a word's beginning that make its subword; the most frequent ones have an id, all others share one.
SUBWORD_BYTES = 3
SUBWORDS = 254
OTHER, END, PAD = SUBWORDS, SUBWORDS + 1, SUBWORDS + 2
#: Subwords of one group of the output layer.
GROUP = 16
#: Words scored by a window, with as many words of context before the first of them.
STEP = 32
WIDTH = 16
#: Words whose counts every task holds; those of rarer words are joined.
COMMON_WORDS = 1 << 18
#: Windows of a training step, and of a scoring step, whose numbers then fit the processor's cache.
_BATCH = 32
_SCORED = 16


class Attention(NamedTuple):
    """Weights of one attention layer with a residual connection, and the output layer over subwords."""

    embedding: np.ndarray
    query: np.ndarray
    key: np.ndarray
    value: np.ndarray
    distance: np.ndarray
    groups: np.ndarray
    group_bias: np.ndarray
    output: np.ndarray
    bias: np.ndarray


def start_weights(frequencies: np.ndarray) -> Attention:
    """Weights that predict the plain frequencies of subwords, ready to be trained."""
    random = np.random.default_rng(3)
    shapes = ((PAD + 1, WIDTH), (WIDTH, WIDTH), (WIDTH, WIDTH), (WIDTH, WIDTH))
    drawn = [(random.normal(size=s) * 0.25).astype(np.float32) for s in shapes]
    # Choosing among groups and within a group by their frequencies gives the subwords' frequencies.
    logs = np.log((frequencies + 1).reshape(-1, GROUP))
    return Attention(*drawn, np.zeros(2 * STEP, np.float32), np.zeros((WIDTH, PAD // GROUP), np.float32),
                     np.log(np.exp(logs).sum(1)).astype(np.float32), np.zeros((WIDTH, PAD), np.float32),
                     logs.ravel().astype(np.float32))


#: Distance from each scored word's input back to each word of the window; negative ones lie ahead and are masked.
_BACK = np.arange(STEP, 2 * STEP)[:, None] - np.arange(2 * STEP)


_AHEAD = np.where(_BACK < 0, np.float32(-1e9), np.float32(0))


def _normalised(logits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probabilities along the last axis, in place, and the logarithm of what they were divided by."""
    # Maxima down columns and sums by a product are faster than max() and sum() along short rows.
    columns = np.ascontiguousarray(logits.reshape(-1, logits.shape[-1]).T)
    highest = columns.max(0).reshape(*logits.shape[:-1], 1)
    logits -= highest
    np.exp(logits, out=logits)
    total = logits @ np.ones((logits.shape[-1], 1), logits.dtype)
    logits /= total
    return logits, highest + np.log(total)


def _forward(w: Attention, windows: np.ndarray, targets: np.ndarray) -> tuple:
    """Natural log-probability of each target after the inputs before it, and the steps on the way.

    A subword is predicted in two choices, its group and its place in the group, so that few exponentials are
    needed for each.  Targets are put in the order of their groups, each of which has its part of the output layer.
    """
    x = w.embedding.take(windows, 0)
    last = x[:, STEP:]
    q, k, v = last @ w.query, x @ w.key, x @ w.value
    scores = q @ k.transpose(0, 2, 1)
    scores += w.distance[np.maximum(_BACK, 0)] + _AHEAD
    if (padded := (windows == PAD).any(1)).any():
        scores[padded] -= np.float32(1e9) * (windows[padded] == PAD)[:, None, :]
    scores, _ = _normalised(scores)
    hidden = (scores @ v + last).reshape(-1, WIDTH)
    group, place = np.divmod(np.minimum(targets, END).ravel(), GROUP)
    order, rows = np.argsort(group, kind="stable"), np.arange(len(group))
    hidden, group, place = hidden[order], group[order], place[order]
    bounds = np.searchsorted(group, np.arange(PAD // GROUP + 1)).tolist()
    among_groups = hidden @ w.groups + w.group_bias
    within = w.bias.reshape(-1, GROUP)[group]
    for i, (begin, end) in enumerate(pairwise(bounds)):
        within[begin:end] += hidden[begin:end] @ w.output[:, i * GROUP:(i + 1) * GROUP]
    found = among_groups[rows, group] + within[rows, place]
    among_groups, one = _normalised(among_groups)
    within, other = _normalised(within)
    result = np.empty_like(found)
    result[order] = found - (one + other)[:, 0]
    return result.reshape(targets.shape), (x, last, q, k, v, scores, hidden, order, bounds, group, place, among_groups, within)


def _slopes(w: Attention, windows: np.ndarray, targets: np.ndarray) -> Attention:
    """Gradient of the mean negative log-likelihood of the targets."""
    x, last, q, k, v, scores, hidden, order, bounds, group, place, among_groups, within = _forward(w, windows, targets)[1]
    rows, used = np.arange(len(order)), (targets != PAD).ravel()[order, None] / np.float32(max(1, (targets != PAD).sum()))
    among_groups[rows, group] -= 1
    within[rows, place] -= 1
    among_groups *= used
    within *= used
    d_output, d_bias = np.zeros_like(w.output), np.zeros_like(w.bias)
    back = among_groups @ w.groups.T
    for i, (begin, end) in enumerate(pairwise(bounds)):
        own, error = slice(i * GROUP, (i + 1) * GROUP), within[begin:end]
        back[begin:end] += error @ w.output[:, own].T
        d_output[:, own], d_bias[own] = hidden[begin:end].T @ error, error.sum(0)
    d_hidden = np.empty_like(back)
    d_hidden[order] = back
    d_hidden = d_hidden.reshape(last.shape)
    d_scores = d_hidden @ v.transpose(0, 2, 1)
    d_scores = scores * (d_scores - np.einsum("ijk,ijk->ij", d_scores, scores)[..., None])
    d_distance = np.bincount(np.maximum(_BACK, 0).ravel(), d_scores.sum(0).ravel(), minlength=2 * STEP)
    d_q, d_k, d_v = d_scores @ k, d_scores.transpose(0, 2, 1) @ q, scores.transpose(0, 2, 1) @ d_hidden

    def product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return a.reshape(-1, a.shape[-1]).T @ b.reshape(-1, b.shape[-1])

    d_x = d_k @ w.key.T + d_v @ w.value.T
    d_x[:, STEP:] += d_hidden + d_q @ w.query.T
    d_embedding, places = np.zeros_like(w.embedding), np.argsort(windows, None)
    seen, begins = np.unique(windows.ravel()[places], return_index=True)
    d_embedding[seen] = np.add.reduceat(d_x.reshape(-1, WIDTH)[places], begins)
    return Attention(d_embedding, product(last, d_q), product(x, d_k), product(x, d_v), d_distance.astype(np.float32),
                     product(hidden, among_groups), among_groups.sum(0), d_output, d_bias)


def train(w: Attention, parts: Iterable[tuple[np.ndarray, np.ndarray]], least_steps: int = 150, most_passes: int = 4,
          rate: float = 0.01) -> Attention:
    """Adam steps over all windows of all parts, (inputs, targets), each part in mixed order.

    Parts are read once, one at a time; until ``least_steps`` are done, a part is used up to ``most_passes`` times.
    Steps become smaller, so that weights settle instead of following the last texts.
    """
    w = Attention(*(a.copy() for a in w))
    first, second = [np.zeros_like(a) for a in w], [np.zeros_like(a) for a in w]
    step = 0
    for windows, targets in parts:
        order = np.random.default_rng(5).permutation(len(windows))  # neighbours are much alike
        batches = -(-len(windows) // _BATCH)
        for turn in range(min(max(batches, least_steps - step), most_passes * batches)):
            step += 1
            pace = rate / np.sqrt(1 + step / 300)
            part = order[turn % batches * _BATCH:(turn % batches + 1) * _BATCH]
            for a, slope, m, s in zip(w, _slopes(w, windows[part], targets[part]), first, second, strict=True):
                m += 0.1 * (slope - m)
                s += 0.01 * (slope ** 2 - s)
                a -= pace * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.99 ** step)) + 1e-8)
    return w


def windows_of(subwords: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(inputs, targets, text) of the windows that score every word of some texts, and the end of each, once."""
    sizes = np.diff(first) + 1
    steps = -(-sizes // STEP)
    begins = np.cumsum([0, *(steps + 1)[:-1]]) * STEP + STEP
    inputs = np.full(int((steps + 1).sum()) * STEP, PAD, np.int64)
    targets = inputs.copy()
    places = np.repeat(begins, sizes - 1) + np.arange(len(subwords)) - np.repeat(first[:-1], sizes - 1)
    targets[places], inputs[places + 1] = subwords, subwords
    inputs[begins] = END  # a text begins where another one ended
    targets[begins + sizes - 1] = END
    text = np.repeat(np.arange(len(sizes)), steps)
    half = np.arange(len(text)) + text  # each text has one half-window of padding before it
    return (inputs[half[:, None] * STEP + np.arange(2 * STEP)], targets[(half[:, None] + 1) * STEP + np.arange(STEP)], text)


class Subwords(NamedTuple):
    """Known word beginnings by hash, in order, and their ids."""

    hashes: np.ndarray
    ids: np.ndarray

    def of(self, hashes: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[at] == hashes, self.ids[at], OTHER)


def word_counts(documents: DataFrame) -> DataFrame:
    """(word, subword, count) over all texts: 64-bit hashes of words, A-Z lower-cased, and of their beginnings."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            texts, found = [encode(t) for t in frame["text"]], []
            for part in chunks(texts):
                words = split_words(texts[part], lower=True, prefixes=(SUBWORD_BYTES,))
                known, at, counts = np.unique(words.hashes.view(np.int64), return_index=True, return_counts=True)
                found.append(pd.DataFrame({"word": known, "subword": words.prefixes[0].view(np.int64)[at], "count": counts}))
            if found:  # chunks share most of their words
                yield pd.concat(found).groupby("word", as_index=False).agg({"subword": "first", "count": "sum"})

    return documents.select("text").mapInPandas(run, "word long, subword long, count long").groupBy("word").agg(
        F.min("subword").alias("subword"), F.sum("count").alias("count"))


def _fit_attention(documents: DataFrame, subwords: Subwords, start: Attention) -> Attention:
    """Train on every window of every text, in all tasks at once; average their weights."""
    def windows(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for part in chunks(texts):
            words = split_words(texts[part], lower=True, prefixes=(SUBWORD_BYTES,))
            yield windows_of(subwords.of(words.prefixes[0].view(np.int64)), words.first)[:2]

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = 0

        def parts() -> Iterator[tuple[np.ndarray, np.ndarray]]:
            nonlocal seen
            for frame in frames:
                for inputs, targets in windows([encode(t) for t in frame["text"]]):
                    seen += len(inputs)
                    yield inputs, targets

        weights = train(common, parts(), rate=0.003)
        if seen:
            yield pd.DataFrame({"windows": [seen], "weights": [np.concatenate([a.ravel() for a in weights])]})

    # Weights that leave the same trained ones in small steps stay alike, so that their mean is as good as each of them.
    few = [encode(t) for t, in documents.select(F.substring("text", 1, 1 << 12)).take(512)]
    common = train(start, windows(few))
    trained = documents.select("text").mapInPandas(run, "windows long, weights array<float>")
    # Averaged by Spark, so that the driver gets one model and not one from each task.
    mean = trained.select("windows", F.posexplode("weights")).groupBy("pos").agg(
        (F.sum(F.col("windows") * F.col("col")) / F.sum("windows")).alias("mean")).orderBy("pos").toPandas()["mean"].to_numpy(np.float32)
    if not len(mean):
        return start
    cuts = np.cumsum([a.size for a in start])[:-1]
    return Attention(*(part.reshape(a.shape) for part, a in zip(np.split(mean, cuts), start, strict=True)))


def score_texts(documents: DataFrame) -> DataFrame:
    """Score every text by a model learned from those that are not held out.

    ``documents`` holds (doc_id, text, held_out).  Returns (doc_id, held_out, n_tokens, n_known, train_tokens,
    base_score, score) for every row.  Tokens are the words, A-Z lower-cased, and one end; ``n_known`` of them
    occur in training texts.  ``base_score`` is the log10 probability by add-one word frequencies alone,
    ``score`` that of the model.  NULL and empty texts have only their end.  Without training texts all words
    are unknown.  Words are told apart by 64-bit hashes.
    """
    documents = documents.select("doc_id", "text", F.coalesce("held_out", F.lit(False)).alias("held_out"))
    learned = documents.where("not held_out")
    counts = store(word_counts(learned))
    texts = learned.count()
    total, distinct = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count(F.lit(1))).first()
    total, distinct = total + texts, distinct + (texts > 0)
    groups = store(counts.groupBy("subword").agg(F.sum("count").alias("count"), F.count(F.lit(1)).alias("words")))
    named = groups.orderBy(F.col("count").desc(), "subword").limit(SUBWORDS).toPandas()
    rest = groups.agg(F.sum("count"), F.sum("words")).first()
    order = np.argsort(named["subword"].to_numpy())
    subwords = Subwords(np.append(named["subword"].to_numpy(np.int64)[order], np.iinfo(np.int64).max), np.append(order, OTHER))
    frequencies, kinds = np.zeros(PAD), np.zeros(PAD)
    frequencies[:len(named)], kinds[:len(named)] = named["count"], named["words"]
    frequencies[OTHER], kinds[OTHER] = (rest[0] or 0) - named["count"].sum(), (rest[1] or 0) - named["words"].sum()
    frequencies[END] = texts
    # A word's share of its subword: add-one, with one place for unknown words.  The end is the only one of its kind.
    size = np.log10(frequencies + kinds + 1)
    size[END] = 0
    weights = _fit_attention(learned, subwords, start_weights(frequencies))

    # The commonest words, cut at a count that leaves at most COMMON_WORDS of them.
    level = F.floor(F.log2("count") * 8)
    held, least = 0, None
    for row in counts.groupBy(level.alias("level")).count().orderBy(F.col("level").desc()).collect():
        if held + row[1] > COMMON_WORDS:
            break
        held, least = held + row[1], row[0]
    common = counts.where(level >= least if least is not None else F.lit(False)).select("word", "count").toPandas().sort_values("word")
    shared = documents.sparkSession.sparkContext.broadcast((
        np.append(common["word"].to_numpy(np.int64), np.iinfo(np.int64).max),
        np.append(np.log10(common["count"].to_numpy(np.float64) + 1), 0.0), weights, subwords, size))
    kind = documents.schema["doc_id"].dataType.simpleString()

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        common, logs, weights, subwords, size = shared.value
        row = TaskContext.get().partitionId() << 36
        for frame in frames:
            texts = [encode(t) for t in frame["text"]]
            for part in chunks(texts):
                words = split_words(texts[part], lower=True, prefixes=(SUBWORD_BYTES,))
                n, own = len(words.first) - 1, words.hashes.view(np.int64)
                text = np.repeat(np.arange(n), np.diff(words.first))
                at = np.minimum(np.searchsorted(common, own), len(common) - 2)
                known = common[at] == own if len(common) > 1 else np.zeros(len(own), bool)
                inputs, targets, window = windows_of(subwords.of(words.prefixes[0].view(np.int64)), words.first)
                model = np.zeros(len(window))
                for begin in range(0, len(window), _SCORED):
                    x, y = inputs[begin:begin + _SCORED], targets[begin:begin + _SCORED]
                    found = _forward(weights, x, y)[0] / np.log(10) - size[np.minimum(y, END)]
                    model[begin:begin + _SCORED] = np.where(y == PAD, 0, found).sum(1)
                rare, bounds = own[~known], np.searchsorted(text[~known], np.arange(1, n))
                yield pd.DataFrame({
                    "row": row + np.arange(n), "doc_id": frame["doc_id"].iloc[part].to_numpy(),
                    "held_out": frame["held_out"].iloc[part].to_numpy(), "n_tokens": np.diff(words.first) + 1,
                    "n_common": np.bincount(text[known], minlength=n), "common": np.bincount(text[known], logs[at[known]], minlength=n),
                    "model": np.bincount(window, model, minlength=n), "rare": np.split(rare, bounds)})
                row += n

    scored = store(documents.mapInPandas(run, f"row long, doc_id {kind}, held_out boolean, n_tokens long, n_common long, "
                                              "common double, model double, rare array<long>"))
    rare = scored.select("row", F.explode("rare").alias("word")).groupBy("row", "word").agg(F.count(F.lit(1)).alias("times"))
    joined = rare.join(counts.hint("merge"), "word").groupBy("row").agg(
        F.sum("times").alias("n_rare"), F.sum(F.col("times") * F.log10(F.col("count") + 1)).alias("rare_log"))
    words = F.col("common") + F.coalesce("rare_log", F.lit(0.0))
    end = F.log10(F.lit(float(texts + 1)))
    return scored.drop("rare").join(joined.hint("merge"), "row", "left").select(
        "doc_id", "held_out", "n_tokens",
        (F.col("n_common") + F.coalesce("n_rare", F.lit(0)) + F.lit(int(texts > 0))).cast("long").alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (words + end - F.col("n_tokens") * F.log10(F.lit(float(total + distinct + 1)))).alias("base_score"),
        (words + F.col("model")).alias("score"))
