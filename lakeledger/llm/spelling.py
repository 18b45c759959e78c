"""Group spelling variants: find for every word the commoner word that it most likely misspells.

Words one letter apart have nearly the same letters.  Seen as a binary vector (does the word have a first "a", a
second "a", ...), a replaced letter changes two places and an added or dropped one a single place.  The alphabet is
dealt into parts, and each word emits one signature for every choice of as many parts as places may differ, made of
its letters in all other parts.  Two near words agree in at least one signature, so an equality join finds them all;
the edit distance then decides.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import combinations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeledger.storage import store

#: Runs of Latin letters, accented ones included.
LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
#: A-Z to a-z; other capitals stay.
LOWER = {c: c + 32 for c in range(65, 91)}
#: Parts of the alphabet: more make signatures longer, and so fewer words share one, but also more numerous.
PARTS = 8
#: Different words that a task counts before it passes them on, and characters of a text whose words it lists at once.
_COUNTED, _LISTED = 1 << 17, 1 << 22
_OTHER = re.compile("[^A-Za-zÀ-ÿ]")


def _portions(text: str) -> Iterator[str]:
    """The text, cut outside of words if it is very long."""
    begin = 0
    while len(text) - begin > _LISTED and (cut := _OTHER.search(text, begin + _LISTED)):
        yield text[begin:cut.start()]
        begin = cut.start()
    yield text[begin:]


def word_counts(documents: DataFrame) -> DataFrame:
    """(word, n): how often each run of letters occurs in all texts, A-Z lower-cased; NULL texts have none."""
    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter[str] = Counter()
        for frame in frames:
            for text in frame["text"]:
                for portion in _portions(text or ""):
                    seen.update(LETTERS.findall(portion.translate(LOWER)))
                if len(seen) > _COUNTED:
                    yield pd.DataFrame(seen.items(), columns=["word", "n"])
                    seen.clear()
        yield pd.DataFrame(seen.items(), columns=["word", "n"])

    return documents.select("text").mapInPandas(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _signatures(words: DataFrame, dropped: int, size: Column) -> DataFrame:
    """(signature, word, n): one for every choice of ``dropped`` parts, of ``size`` and the letters in the other parts.

    Letters are summed as 40-bit hashes, so their order does not matter and a letter counts as often as it occurs.
    """
    def total(of: Callable[[Column], Column]) -> Column:
        return F.aggregate("letters", F.lit(0).cast("long"), lambda sum_, c: sum_ + F.when(of(c), c["code"]).otherwise(0))

    letters = F.transform(F.split("word", ""), lambda c: F.struct(
        F.pmod(F.ascii(c), F.lit(PARTS)).alias("part"), F.xxhash64(c).bitwiseAND((1 << 40) - 1).alias("code")))
    parts = F.array(*(total(lambda c, part=part: c["part"] == part) for part in range(PARTS)))
    summed = words.select("word", "n", size.alias("size"), letters.alias("letters")).select("word", "n", "size", parts.alias("parts"))
    whole = summed.withColumn("whole", sum(F.col("parts")[part] for part in range(PARTS)))
    kept = [F.col("whole") - sum(F.col("parts")[part] for part in gone) for gone in combinations(range(PARTS), dropped)]
    return whole.select(F.explode(F.array(*(F.xxhash64(F.lit(i), "size", own) for i, own in enumerate(kept)))).alias("signature"), "word", "n")


def near_words(words: DataFrame) -> DataFrame:
    """(word, near, near_n) for all ordered pairs of words with exactly one letter added, dropped or replaced."""
    def joined(left: DataFrame, right: DataFrame, only: Column | bool) -> DataFrame:
        pairs = left.join(right.toDF("signature", "near", "near_n").hint("merge"), "signature")
        return pairs.where(only & (F.levenshtein("word", "near", 1) == 1)).select("word", "n", "near", "near_n").distinct()

    size = F.char_length("word")
    same = _signatures(words, 2, size)
    replaced = joined(same, same, F.col("word") < F.col("near"))
    added = joined(_signatures(words, 1, size), _signatures(words, 1, size - 1), F.lit(True))
    pairs = store(replaced.unionAll(added))
    return pairs.select("word", "near", "near_n").unionAll(pairs.select("near", "word", "n"))


def spelling_variants(documents: DataFrame, min_letters: int = 5, min_count: int = 3, times: int = 2) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every word with enough letters and occurrences.

    ``n_near`` counts the near words: exactly one letter added, dropped or replaced.  The commonest of them (of equally
    common ones the first by code points) is the word's ``form`` if it occurs at least ``times`` as often, and
    ``form_n`` is how often.  ``root`` follows forms to the last one; a word without a form is its own root.  Texts that
    are NULL or hold no letters add nothing; repeated rows count again; other columns are ignored.
    """
    words = store(word_counts(documents).where((F.char_length("word") >= min_letters) & (F.col("n") >= min_count)))
    best = near_words(words).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct(-F.col("near_n"), "near")).alias("best"))
    commoner = -F.col("best.col1") >= F.col("n") * times
    forms = store(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(commoner, F.col("best.near")).alias("form"),
        F.when(commoner, -F.col("best.col1")).alias("form_n")))

    # Forms are at least twice as common as their words, so chains are short; each round doubles the steps taken.
    chains = forms.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        onward = chains.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = store(chains.join(onward, "root", "left"))
        chains = moved.select("word", F.coalesce("next", "root").alias("root"))
        if moved.where("next is not null").isEmpty():
            break
    return forms.join(chains, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
