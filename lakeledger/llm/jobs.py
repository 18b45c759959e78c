"""Ready-to-run jobs over a folder of Parquet tables: each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeledger.llm.decontamination import contaminated_passages
from lakeledger.llm.language_model import score_texts
from lakeledger.llm.mixing import mix_sources, source_targets
from lakeledger.llm.personal_data import KINDS, find_personal_data
from lakeledger.llm.relative_lz import remove_repeated_sequences
from lakeledger.llm.simhash import near_duplicate_groups
from lakeledger.llm.suffix_repeats import remove_repeated_strings
from lakeledger.llm.token_counts import count_tokens, read_vocabulary
from lakeledger.llm.tokenizer_alignment import align_tokens
from lakeledger.llm.top_k import top_k
from lakeledger.llm.toxicity import SeverityModel, fit_severity, score_severity
from lakeledger.llm.vector_duplicates import near_duplicate_vectors
from lakeledger.llm.words import WORD
from lakeledger.operators.ranking import global_row_number
from lakeledger.storage import store


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def word_count(text: str = "text") -> Column:
    """Number of words of a text; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Where documents repeat passages of the benchmark, one row per document, item and place."""
    return contaminated_passages(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of all documents takes from each, with sources weighing 5, 2 and 1 in turn by name."""
    numbered = _table(spark, folder, "documents").select("doc_id", "source", "text", F.monotonically_increasing_id().alias("row"))
    return mix_by_source_order(numbered).drop("row")


def mix_by_source_order(documents: DataFrame) -> DataFrame:
    """Mix documents (row, doc_id, source, text), their sources weighing 5, 2, 1, 5, ... in order of their names, NULL last.

    ``row`` is a number of each row's own, by which the result tells repeated and missing ids apart.
    """
    sizes = store(documents.select("row", "doc_id", "source", word_count().alias("size")))
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = global_row_number(sources, [F.col("source").asc_nulls_last()], "place")
    weights = F.element_at(F.array(F.lit(5), F.lit(2), F.lit(1)), (F.pmod(F.col("place") - 1, F.lit(3)) + 1).cast("int"))
    return mix_sources(sizes, source_targets(store(ranked.select("source", "source_size", weights.alias("weight")))))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 largest whole-number inner products of every twentieth embedding with all others."""
    vectors = _table(spark, folder, "embeddings").select(
        "vec_id", F.transform("embedding", lambda x: x.cast("double")).alias("vector")).where(
        F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    whole = vectors.select("vec_id", F.transform("vector", lambda x: F.floor(x * 64)).alias("vector"))
    return top_k(whole, whole.where("vec_id % 20 = 0"))


def document_tokens(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Words and word pieces of every document, by a vocabulary file (default: in the folder TOKENIZER_DIR)."""
    pieces = read_vocabulary(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return count_tokens(_table(spark, folder, "documents"), pieces)


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint in hexadecimal and the smallest id of its near-duplicate group."""
    groups = near_duplicate_groups(_table(spark, folder, "documents"), shingle_words=3, max_bits=3)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def severity_model(documents: DataFrame, labels: DataFrame) -> SeverityModel:
    """Fit severity on labels (quality, toxic): 0 for clean texts, 1 for toxic ones, 2 if they are also of low quality."""
    grade = F.when(F.col("toxic") == 0, 0).when(F.col("toxic") == 1, F.when(F.col("quality") == 0, 2).otherwise(1))
    return fit_severity(documents, labels.select("doc_id", grade.alias("grade")))


def document_severity(spark: SparkSession, folder: str) -> DataFrame:
    """Expected toxicity grade of every document."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    return score_severity(documents, severity_model(documents, _table(spark, folder, "labels"))).drop("text")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: well-formed items counted by kind and digested, all spans listed."""
    def joined(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return find_personal_data(_table(spark, folder, "documents")).select(
        "doc_id", *map(number, KINDS), F.sha2(joined("base"), 256).alias("base_sha256"), joined("spans").alias("spans"))


def repeated_bytes_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the 400-byte strings that occur more than once."""
    return remove_repeated_strings(_table(spark, folder, "documents"), length=400)


def repeated_words_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the 35-word sequences that occur more than once."""
    return remove_repeated_sequences(_table(spark, folder, "documents"), words=35)


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document by a language model that a fixed seventh of them is held out from."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return score_texts(_table(spark, folder, "documents").select("doc_id", "text", held_out.alias("held_out")))


def tokenizer_links(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers match in every document (their files: default in the folder TOKENIZER_DIR)."""
    tokenizers = tokenizers or os.environ["TOKENIZER_DIR"]
    files = [Path(tokenizers, name).read_bytes() for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    return align_tokens(_table(spark, folder, "documents"), *files)


def vector_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's near duplicates, those at a cosine of 0.9 or more, and the smallest id of their group."""
    return near_duplicate_vectors(_table(spark, folder, "embeddings").select("vec_id", F.col("embedding").alias("vector")))
