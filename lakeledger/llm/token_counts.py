"""Count the word pieces of texts without building the pieces.

A word is cut greedily into the longest pieces of a vocabulary.  The vocabulary becomes a trie with failure
links: where no longer piece fits, the link leads to the node of the text that is still open, and a count made
beforehand says how many pieces were closed on the way.  Each byte of a word is then read once.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from lakeledger.llm.words import encode

#: Words whose count a task remembers; beyond that it starts anew.
REMEMBERED_WORDS = 1 << 19


def read_vocabulary(path: str) -> list[bytes]:
    """Pieces of a vocabulary file with one base64-encoded piece and its rank on each line."""
    with open(path, "rb") as lines:
        return [base64.b64decode(line.split()[0]) for line in lines if line.strip()]


class PieceCounter(dict):
    """Number of pieces of a word, by word; counts words as they are asked for.

    A byte that starts no piece counts as one piece of its own.
    """

    def __init__(self, pieces: Iterable[bytes]):
        super().__init__()
        self.step: dict[int, int] = {}  # node * 256 + byte -> node
        ends, depth, parents = [False], [0], [(0, 0)]
        for piece in {*pieces, *(bytes([b]) for b in range(256))} - {b""}:
            node = 0
            for byte in piece:
                following = self.step.get(node << 8 | byte)
                if following is None:
                    following = self.step[node << 8 | byte] = len(ends)
                    ends.append(False)
                    depth.append(depth[node] + 1)
                    parents.append((node, byte))
                node = following
            ends[node] = True
        # Breadth first, so the links of shorter texts are known.  A node that is a piece closes it and leads to
        # the root; any other leads to where its parent's link goes on with the last byte.
        self.link, self.closed = [0] * len(ends), [0] * len(ends)
        for node in np.argsort(depth, kind="stable")[1:].tolist():
            if ends[node]:
                self.closed[node] = 1
                continue
            parent, byte = parents[node]
            open_node, count = self.link[parent], self.closed[parent]
            while (following := self.step.get(open_node << 8 | byte)) is None:
                count += self.closed[open_node]
                open_node = self.link[open_node]
            self.link[node], self.closed[node] = following, count

    def __missing__(self, word: bytes) -> int:
        node = count = 0
        step, link, closed = self.step, self.link, self.closed
        for byte in word:
            while (following := step.get(node << 8 | byte)) is None:
                count += closed[node]
                node = link[node]
            node = following
        while node:
            count += closed[node]
            node = link[node]
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[word] = count
        return count


def count_tokens(documents: DataFrame, pieces: list[bytes]) -> DataFrame:
    """(doc_id, n_words, n_tokens) for every row.

    Words are cut at white space; each is counted with a space before it, as vocabularies of running text hold
    word beginnings in that form.  NULL and empty texts have no words.  Other columns are ignored.
    """
    # The vocabulary is a fixed file of some thousand pieces.
    shared = documents.sparkSession.sparkContext.broadcast(pieces)
    kind = documents.schema["doc_id"].dataType.simpleString()

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter = PieceCounter(shared.value)
        for frame in frames:
            words, tokens = [], []
            for text in frame["text"]:
                own = [b" " + word for word in encode(text).split()]
                words.append(len(own))
                tokens.append(sum(map(counter.__getitem__, own)))
            yield pd.DataFrame({"doc_id": frame["doc_id"], "n_words": words, "n_tokens": tokens})

    return documents.select("doc_id", "text").mapInPandas(run, f"doc_id {kind}, n_words long, n_tokens long")
