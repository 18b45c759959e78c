"""Find e-mail addresses, IP addresses, card numbers and phone numbers in texts.

Two finders work together.  Exact patterns, checked by their digits, find the well-formed ones.  A linear-chain
conditional random field over word shapes, trained on the small labelled table below and decoded by Viterbi,
adds those that are written otherwise, such as a phone number without its country code.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")

_SPACE = " \t\n\x0b\x0c\r"
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
#: A number starts where no digit stands before it; a later start in the same digits could only fail again.
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT = re.compile("[0-9]")
#: From the first digit or @ of a word to its end: only such words can be personal data here.
_MARKED = re.compile(r"[0-9@][^\x20\x09-\x0D]*")

#: Made-up sentences; personal data stands in brackets after its kind.  A word of context before it helps.
EXAMPLES = (
    "call me at phone[555-201-3344] before noon", "my number is phone[(555) 555-0142] at home",
    "phone[555-555-0199] is the office line", "ring phone[555 555 0123] or phone[555-555-0124] tonight",
    "fax phone[(212) 555-0187] and wait", "reach us on phone[020-5555-0134] daily", "tel phone[0171-555-0163] from nine",
    "text phone[555.555.0178] for help", "the desk answers phone[(331) 555-0110] always",
    "write to email[ann.lee@localhost] today", "mail email[bob_77@intranet] about it", "ask email[ops-team@mailhub] first",
    "contact email[j.doe@server5] please", "send it to email[kim+news@relay] now",
    "in 1999 there were 12 of them", "chapter 3 has 250 pages", "version 2.0.1 came out in 2021", "it costs 19.99 or 20.50 now",
    "the 2nd of 14 runs took 3.5 hours", "page 12-14 and table 7", "on 2024-05-17 at 10:30 it began", "between 1914-1918 many left",
    "order 4711 has 3 items", "see section 4.2.1 of part 9", "isbn 978-3-16-148410-0 is a book", "room 101 seats 1,200 people",
    "the score was 3-2 after 90 minutes", "id 8839201 belongs to row 17", "from 10-12 we met 5 times", "add 100 200 300 and 400",
    "follow @home and @news for more", "price @ 5 each", "code x86-64 and utf-8 differ", "05/06/2023 was a day", "a1b2c3d4e5 is a key",
    "license 3.0 of 2004 applies", "sum 12345678 87654321 by hand", "build 2023.10.04 failed 2 tests", "0.25 of 1000 is 250",
)
#: Words that are labelled side by side; a longer run of words makes a batch of its own.
BATCH_WORDS = 1 << 16
_LABELS = ("other", *(f"{p}-{k}" for k in ("email", "phone") for p in ("begin", "in")))


class Span(NamedTuple):
    """A piece of personal data: its place in the text, in characters, the end exclusive."""

    start: int
    kind: int
    end: int


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost non-overlapping addresses, found from their @ so that long words cost no more than short ones."""
    free = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            free = domain.end()
            yield start, free
        at = text.find("@", max(at + 1, free))


def _luhn(digits: str) -> bool:
    """True if the card number's check digit is right."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def pattern_spans(text: str) -> list[Span]:
    """Well-formed personal data of a text, by start and kind."""
    spans = [Span(a, 0, b) for a, b in _emails(text)]
    if _DIGIT.search(text):
        for m in _IP.finditer(text):
            if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
                spans.append(Span(m.start(), 1, m.end()))
        for m in _CARD.finditer(text):
            if m.end() - m.start() >= 12 and 12 <= len(digits := _digits(m[0])) <= 19 and _luhn(digits):
                spans.append(Span(m.start(), 2, m.end()))
        spans += [Span(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return sorted(spans)


def _shape(word: str) -> str:
    """The word with its digits as 9 and letters as a; runs of letters are cut to one."""
    return re.sub("a+", "a", "".join("9" if "0" <= c <= "9" else "a" if c.isalpha() else c for c in word[:40]))


def _clues(words: list[str], i: int) -> list[str]:
    """Features of a word: its shape, its neighbours' shapes and the signs in it."""
    word = words[i].strip(",;:!?")
    before, after = (_shape(words[j]) if 0 <= j < len(words) else "" for j in (i - 1, i + 1))
    return ["always", f"shape {_shape(word)}", f"before {before}", f"after {after}",
            f"digits {min(len(_digits(word)), 12)}", f"at {word.find('@') > 0}", f"groups {len(re.findall('[0-9]+', word))}",
            f"opens {word[:1] if not word[:1].isalnum() else ''}"]


class ChainModel(NamedTuple):
    """Weights of a linear-chain conditional random field: one row for each clue, and label to label."""

    clues: dict[str, int]
    emission: np.ndarray
    transition: np.ndarray


def _labelled(example: str) -> tuple[list[str], list[int]]:
    words, labels = [], []
    for piece in re.findall(r"\w+\[[^\]]*\]|\S+", example):
        kind, _, inner = piece.partition("[")
        parts = inner[:-1].split() if inner else [piece]
        words += parts
        labels += [_LABELS.index(f"{'in' if i else 'begin'}-{kind}") if inner else 0 for i in range(len(parts))]
    return words, labels


def fit_chain(examples: tuple[str, ...] = EXAMPLES, steps: int = 200) -> ChainModel:
    """Train on marked sentences by gradient ascent on their likelihood (forward-backward)."""
    data = [_labelled(e) for e in examples]
    clues: dict[str, int] = {}
    rows = [[[clues.setdefault(c, len(clues)) for c in _clues(words, i)] for i in range(len(words))] for words, _ in data]
    n = len(_LABELS)
    emission, transition = np.zeros((len(clues), n)), np.zeros((n, n))
    squares = [np.full_like(emission, 1e-3), np.full_like(transition, 1e-3)]
    for _ in range(steps):
        slopes = [-0.02 * emission, -0.02 * transition]
        for found, (_, labels) in zip(rows, data, strict=True):
            scores = np.exp(np.array([emission[f].sum(0) for f in found]))
            move = np.exp(transition)
            ahead, back = [scores[0] * move[0]], [np.ones(n)]  # a text begins after an ordinary word
            for s in scores[1:]:
                ahead.append(s * (ahead[-1] @ move))
            for s in scores[:0:-1]:
                back.insert(0, move @ (s * back[0]))
            total = ahead[-1].sum()
            for i, f in enumerate(found):
                slope = -ahead[i] * back[i] / total
                slope[labels[i]] += 1
                np.add.at(slopes[0], f, slope)
                if i:
                    slopes[1] -= ahead[i - 1][:, None] * move * (scores[i] * back[i]) / total
                    slopes[1][labels[i - 1], labels[i]] += 1
        for weights, slope, square in zip((emission, transition), slopes, squares, strict=True):
            square += slope ** 2
            weights += 0.5 * slope / np.sqrt(square)
    for kind in ("email", "phone"):  # an entity never starts in its middle
        inner = _LABELS.index(f"in-{kind}")
        allowed = [_LABELS.index(f"begin-{kind}"), inner]
        transition[[i for i in range(n) if i not in allowed], inner] = -1e9
    return ChainModel(clues, emission, transition)


def _viterbi(chains: list[np.ndarray], transition: np.ndarray) -> list[np.ndarray]:
    """Best labels of many chains of scores at once; chains of like length share a batch, of bounded size in all."""
    result: list[np.ndarray] = [np.zeros(0, np.int64)] * len(chains)
    order = sorted(range(len(chains)), key=lambda i: -len(chains[i]))
    begin = 0
    while begin < len(order):
        longest = len(chains[order[begin]])
        batch = order[begin:begin + max(1, min(1024, BATCH_WORDS // longest))]
        begin += len(batch)
        scores = np.zeros((len(batch), longest, transition.shape[0]))
        for row, i in enumerate(batch):
            scores[row, :len(chains[i])] = chains[i]
            scores[row, len(chains[i]):, 1:] = -1e9  # the words after a chain are ordinary ones
        best, steps = scores[:, 0] + transition[0], []
        for at in range(1, longest):
            ways = best[:, :, None] + transition
            steps.append(ways.argmax(1))
            best = ways.max(1) + scores[:, at]
        labels = [(best + transition[:, 0]).argmax(1)]
        for step in reversed(steps):
            labels.append(step[np.arange(len(batch)), labels[-1]])
        path = np.stack(labels[::-1], 1)
        for row, i in enumerate(batch):
            result[i] = path[row, :len(chains[i])]
    return result


def _marked_runs(text: str) -> Iterator[list[tuple[int, int]]]:
    """Runs of neighbouring words that hold a digit or @.

    All other words are ordinary by definition, so the best labelling of a text falls apart into that of its runs.
    """
    run: list[tuple[int, int]] = []
    for m in _MARKED.finditer(text):
        start, floor = m.start(), run[-1][1] if run else 0
        while start > floor and text[start - 1] not in _SPACE:
            start -= 1
        if run and text[run[-1][1]:start].strip(_SPACE):
            yield run
            run = []
        run.append((start, m.end()))
    if run:
        yield run


def _neighbour(text: str, at: int, step: int) -> str:
    """The word before (-1) or after (1) a place, at most 40 characters of it."""
    piece = text[max(0, at - 41):at] if step < 0 else text[at:at + 41]
    words = piece.split()
    return words[-1 if step < 0 else 0] if words else ""


def chain_spans(texts: list[str], model: ChainModel) -> list[list[Span]]:
    """Personal data that the random field finds in each text."""
    places, chains, known = [], [], model.clues
    for number, text in enumerate(texts):
        for run in _marked_runs(text):
            words = [_neighbour(text, run[0][0], -1), *(text[a:b] for a, b in run), _neighbour(text, run[-1][1], 1)]
            scores = [model.emission[[known[c] for c in _clues(words, i) if c in known]].sum(0) for i in range(1, len(words) - 1)]
            places.append((number, run))
            chains.append(np.array(scores))
    found: list[list[Span]] = [[] for _ in texts]
    for (number, run), labels in zip(places, _viterbi(chains, model.transition), strict=True):
        i = 0
        while i < len(run):
            begin = i
            i += 1
            if labels[begin]:
                while i < len(run) and labels[i] == labels[begin] + 1:
                    i += 1
                start, end = run[begin][0], run[i - 1][1]
                end -= len(text := texts[number][start:end]) - len(text.rstrip(",;:.!?"))
                email = _LABELS[labels[begin]] == "begin-email"
                if email or 9 <= len(_digits(text)) <= 15:
                    found[number].append(Span(start, 0 if email else 3, end))
    return found


def all_spans(texts: list[str], model: ChainModel) -> Iterator[tuple[list[Span], list[Span]]]:
    """For each text the well-formed spans, and these together with those the random field adds beside them."""
    for text, more in zip(texts, chain_spans(texts, model), strict=True):
        base = pattern_spans(text)
        added = [s for s in more if all(s.end <= b.start or b.end <= s.start for b in base)]
        yield base, sorted(base + added)


def find_personal_data(documents: DataFrame, model: ChainModel | None = None) -> DataFrame:
    """(doc_id, base, spans) for every row: arrays of (kind, start, end), in characters, by start and kind.

    ``base`` holds the well-formed spans, ``spans`` all of them.  Texts are read whole; NULL and empty texts
    have none.  Other columns are ignored.
    """
    model = model or fit_chain()
    kind = documents.schema["doc_id"].dataType.simpleString()
    span = "array<struct<kind:string,start:long,end:long>>"

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def rows(spans: list[Span]) -> list[dict]:
            return [{"kind": KINDS[s.kind], "start": s.start, "end": s.end} for s in spans]

        for frame in frames:
            both = list(all_spans([t or "" for t in frame["text"]], model))
            yield pd.DataFrame({"doc_id": frame["doc_id"], "base": [rows(b) for b, _ in both], "spans": [rows(s) for _, s in both]})

    return documents.select("doc_id", "text").mapInPandas(run, f"doc_id {kind}, base {span}, spans {span}")


def mask_personal_data(documents: DataFrame, model: ChainModel | None = None) -> DataFrame:
    """Replace personal data in ``text`` by its kind in angle brackets, such as <email>; all else stays as it is.

    Overlapping spans are replaced together, by the kind of the first.  NULL texts stay NULL.
    """
    model = model or fit_chain()

    def masked(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            texts, result = [t or "" for t in batch], []
            for original, text, (_, spans) in zip(batch, texts, all_spans(texts, model), strict=True):
                pieces, done = [], 0
                for span in spans:
                    if span.start >= done:
                        pieces += [text[done:span.start], f"<{KINDS[span.kind]}>"]
                    done = max(done, span.end)
                result.append("".join(pieces) + text[done:] if spans else original)
            yield pd.Series(result, dtype=object)

    return documents.withColumn("text", F.pandas_udf(masked, "string")("text"))
