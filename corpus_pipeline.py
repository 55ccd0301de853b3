"""The corpus pipeline: named stages over ``documents``, each writing what the next one reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars.llm import decontamination, near_duplicates, personal_data, pieces, quality_rules
from marketbars.llm.queries import piece_model
from marketbars.llm.text import read
from marketbars.session import scratch_dir


def good_texts(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that the voting quality rules keep."""
    return quality_rules.keep_good(docs)


def first_of_each_group(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return near_duplicates.keep_first(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    return decontamination.drop_contaminated(docs, read(spark, tables, "benchmark"))


def without_personal_data(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """All documents, with personal data replaced by its kind and lengths brought up to date."""
    docs = docs.withColumn("text", personal_data.redact(F.col("text")))
    return docs.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else docs


def as_pieces(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The piece ids of all documents, ready for training."""
    return pieces.encode_documents(docs, piece_model())


STAGES = [
    ("quality rules", good_texts),
    ("near-duplicates", first_of_each_group),
    ("benchmark decontamination", without_benchmark),
    ("personal data", without_personal_data),
    ("pieces", as_pieces),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Applies all stages to the ``documents`` of a folder and returns the last result."""
    folder = scratch_dir(spark, "corpus")
    docs = read(spark, tables, "documents")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
