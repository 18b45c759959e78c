"""Clean a corpus for training: drop toxic texts, near copies and benchmark leaks, mask personal data, mix sources.

Each stage takes (spark, documents, folder) and works on what the one before kept; its result is written as
Parquet and read back, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeledger.llm.decontamination import contaminated_passages
from lakeledger.llm.jobs import mix_by_source_order, severity_model
from lakeledger.llm.personal_data import mask_personal_data
from lakeledger.llm.simhash import near_duplicate_groups
from lakeledger.llm.toxicity import score_severity
from lakeledger.storage import store


def _numbered(documents: DataFrame) -> DataFrame:
    """(row, document): every document under a number of its own, so that repeated and missing ids do no harm.

    Stored, so that the numbers stay; the document's columns keep apart from those of the operators.
    """
    return store(documents.select(F.monotonically_increasing_id().alias("row"), F.struct(*documents.columns).alias("document")))


def drop_toxic(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that are more likely clean than toxic; NULL and empty texts stay, repeated rows share their fate."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    model = severity_model(documents.select("doc_id", "text"), labels)
    scored = score_severity(documents.select(F.struct(*documents.columns).alias("document"), "text"), model)
    return scored.where("toxic_probability < 0.5").select("document.*")


def drop_near_copies(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies, that with the smallest id; a missing id comes last.

    Texts without words are copies of each other, and so are repeated rows.
    """
    numbered = _numbered(documents)
    groups = near_duplicate_groups(numbered.select(F.col("row").alias("doc_id"), "document.text"), shingle_words=3, max_bits=3)
    ids = numbered.select("row", F.col("document.doc_id").alias("id"))
    kept = groups.select(F.col("doc_id").alias("row"), "component_id").join(ids, "row").groupBy("component_id").agg(
        F.min(F.struct(F.col("id").isNull(), "id", "row")).alias("first")).select("first.row")
    return numbered.join(kept, "row", "left_semi").select("document.*")


def drop_benchmark_leaks(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Drop documents that repeat a benchmark passage, with or without an id; NULL and empty texts stay."""
    numbered = _numbered(documents)
    leaks = contaminated_passages(numbered.select(F.col("row").alias("doc_id"), "document.text"),
                                  spark.read.parquet(f"{folder}/benchmark.parquet"))
    return numbered.join(leaks.select(F.col("doc_id").alias("row")).distinct(), "row", "left_anti").select("document.*")


def mask_private(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Replace personal data in the texts by the name of its kind."""
    return mask_personal_data(documents)


def mix(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """The documents that the mix takes, with ``repeats``: how many times each is to be read.

    Texts without words are never taken; repeated rows and those without an id are mixed like all others.  The new column
    is called ``mix_repeats`` if the documents have a column ``repeats``.
    """
    numbered = _numbered(documents)
    name = "mix_repeats" if "repeats" in documents.columns else "repeats"
    mixed = mix_by_source_order(numbered.select("row", "document.doc_id", "document.source", "document.text"))
    times = mixed.where("taken > 0").select("row", (F.col("taken") / F.col("size")).cast("int").alias("times"))
    return numbered.join(times, "row").select("document.*", F.col("times").alias(name))


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("personal data", mask_private),
    ("source mix", mix),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Run all stages over the documents of the folder and return the mix."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        documents = store(stage(spark, documents, folder))
    return documents
