"""Tokenizer alignment, near-duplicate vectors and spelling variants against brute-force versions on made-up rows."""

import hashlib
import math
import os
import random
import re
from collections import Counter, defaultdict
from itertools import product
from pathlib import Path

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from lakeledger.llm import tokenizer_alignment
from lakeledger.llm.spelling import near_words, spelling_variants
from lakeledger.llm.tokenizer_alignment import align_tokens, byte_level_tokens, common_ends, piece_tokens
from lakeledger.llm.vector_duplicates import near_duplicate_vectors, passes_needed

TEXTS = [None, "", " ", "a ", "  a   b  ", "plain words, don't they run on?", "plain words, don't they run on?", "tab\t\tand\r\nline \n\n end",
         "<s> </s> <unk> <0x0A> <|endoftext|>", "naïve café 漢字仮名 é🙂 12345.678", "a▁b", "a\0b", "=" * 5000 + " " * 3000 + "x" * 4000,
         "0123456789" * 300 + " " + "ab" * 900]


@pytest.fixture(scope="module")
def files():
    return [Path(os.environ["TOKENIZER_DIR"], name).read_bytes() for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def expected_alignment(texts, files):
    """All rows by the plain rules: whole texts encoded at once, every link listed."""
    left, right = Tokenizer.from_str(files[0].decode()), sentencepiece.SentencePieceProcessor(model_proto=files[1])
    left.encode_special_tokens = True
    pieces = [byte_level_tokens(files[0]).pieces, piece_tokens(files[1]).pieces]
    documents = []
    for text in texts:
        ids = [left.encode(f" {text}", add_special_tokens=False).ids, right.encode(text)] if text else [[], []]
        groups = []
        if text and all(b"".join(p[i] for i in own) == f" {text}".encode() for own, p in zip(ids, pieces, strict=True)):
            ends = [np.cumsum([len(p[i]) for i in own]).tolist() for own, p in zip(ids, pieces, strict=True)]
            begun = [0, 0]
            for end in sorted(set(ends[0]) & set(ends[1])):
                upto = [e.index(end) + 1 for e in ends]
                groups.append([own[a:b] for own, a, b in zip(ids, begun, upto, strict=True)])
                begun = upto
        documents.append((groups, Counter(pair for a, b in groups for pair in product(a, b))))
    counts = Counter(pair for _, links in documents for pair in links)
    highest = defaultdict(int)
    for (a, _), n in counts.items():
        highest[a] = max(highest[a], n)
    for groups, links in documents:
        written = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups)
        yield (sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), links.total(),
               sum(n for pair, n in links.items() if counts[pair] == highest[pair[0]]), sum(n * counts[pair] for pair, n in links.items()),
               hashlib.sha256(written.encode()).hexdigest() if groups else "")


@pytest.mark.parametrize("part_chars", [1 << 19, 20])
def test_tokens_are_aligned(spark, monkeypatch, files, part_chars):
    monkeypatch.setattr(tokenizer_alignment, "PART_CHARS", part_chars)
    made_up = random.Random(3)
    texts = TEXTS + [" ".join("".join(made_up.choices("aeilnrst", k=made_up.randint(1, 7))) for _ in range(60)) for _ in range(30)]
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, pairs string").repartition(3)
    if part_chars == 20:  # the setting must reach the workers: align here instead
        aligner = tokenizer_alignment._Aligner(byte_level_tokens(files[0]), piece_tokens(files[1]))
        found = [aligner.text(t)[:5] for t in texts]
        assert found == [(*e[:4], e[6]) for e in expected_alignment(texts, files)]
    else:
        found = sorted(map(tuple, align_tokens(rows, *files).collect()))
        assert found == [(i, *e) for i, e in enumerate(expected_alignment(texts, files))]
        assert align_tokens(rows.limit(0), *files).count() == 0


def test_common_ends():
    made_up = random.Random(4)
    for _ in range(2000):
        left, right = (sorted({*made_up.sample(range(1, 60), made_up.randint(0, 50)), 60}) for _ in range(2))
        i, j = common_ends(left, right)
        assert [left[x] for x in i] == [right[x] for x in j] == sorted({*left} & {*right})


def test_near_vectors_are_linked(spark):
    made_up = np.random.default_rng(6)
    centres = made_up.standard_normal((60, 16))
    vectors = [(c + made_up.standard_normal(16) * s).tolist() for c, s in zip(centres[made_up.integers(0, 60, 500)], made_up.uniform(0, .4, 500), strict=True)]
    vectors += [centres[0].tolist()] * 300 + [(centres[1] + made_up.standard_normal(16) * .05).tolist() for _ in range(400)]
    odd = [None, [], [0.0] * 16, [1.0, None], [math.nan] * 16, [math.inf] + [1.0] * 15]
    rows = [(int(i), v, 1) for i, v in zip(made_up.permutation(len(vectors)) + 10, vectors, strict=True)]
    table = spark.createDataFrame(rows + [(i, v, 1) for i, v in enumerate(odd)], "vec_id long, vector array<double>, core int")

    rows.sort()
    units = np.array([v for _, v, _ in rows])
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    linked = units @ units.T >= 0.9
    component = np.arange(len(rows))
    while (lower := np.where(linked, component, len(rows)).min(1)).tolist() != component.tolist():
        component = lower
    expected = {i + 10: (int(n) - 1, int(c) + 10) for i, (n, c) in enumerate(zip(linked.sum(1), component, strict=True))}
    expected |= {i: (0, i) for i in range(len(odd))}
    whole = {r.vec_id: r for r in near_duplicate_vectors(table).collect()}  # all in one window: exact
    assert {i: (r.n_links, r.component_id) for i, r in whole.items()} == expected
    assert all(r.kept == (r.vec_id == r.component_id) for r in whole.values())

    narrow = {r.vec_id: r.n_links for r in near_duplicate_vectors(table, window=100).collect()}
    assert all(narrow[i] <= n for i, (n, _) in expected.items())
    assert sum(narrow.values()) >= 0.9 * sum(n for n, _ in expected.values())
    assert near_duplicate_vectors(table.limit(0)).count() == 0


def test_more_vectors_take_more_passes():
    assert [passes_needed(n, 0.9, 1024, 0.98) for n in (0, 1024, 50_000, 10 ** 9)] == sorted(
        passes_needed(n, 0.9, 1024, 0.98) for n in (0, 1024, 50_000, 10 ** 9))
    assert passes_needed(1024, 0.9, 1024, 0.98) == 1 < passes_needed(10 ** 9, 0.9, 1024, 0.98)


def near(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))
    return a[same + (len(a) >= len(b)):] == b[same + (len(b) >= len(a)):]


def test_spelling_variants(spark):
    made_up = random.Random(8)
    words = {"".join(made_up.choices("abé", k=made_up.randint(4, 7))) for _ in range(500)} | {"aaaaa", "aaaaaa", "aaaaaaaa"}
    texts = [None, "", "12 --"] + ["-".join([w.upper().replace("É", "é")] * made_up.choice([1, 2, 3, 5, 9, 40, 200])) for w in sorted(words)] * 2
    rows = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n int").repartition(5)
    counts = Counter(w.lower() for t in texts if t for w in re.findall("[A-Za-zÀ-ÿ]+", t))
    counts = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    around = {w: [v for v in counts if near(v, w)] for w in counts}
    assert sum(map(len, around.values())) > 500
    best = {w: min(around[w], key=lambda v: (-counts[v], v), default=None) for w in counts}
    form = {w: v if v and counts[v] >= 2 * counts[w] else None for w, v in best.items()}

    def root(word):
        return root(form[word]) if form[word] else word

    found = {r.word: tuple(r) for r in spelling_variants(rows).collect()}
    assert found == {w: (w, form[w], root(w), n, len(around[w]), counts.get(form[w])) for w, n in counts.items()}
    assert near_words(spark.createDataFrame([], "word string, n long")).count() == 0
    assert spelling_variants(rows.limit(0)).count() == 0
