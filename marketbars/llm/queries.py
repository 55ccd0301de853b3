"""The corpus operators over the tables of a folder, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars.llm import (byte_model, decontamination, fingerprints, hard_negatives, near_duplicates, personal_data, perspectives,
                            pieces, quality_ranker, quality_rules, repeated_passages, sharding, token_alignment)
from marketbars.llm.text import read


def quality_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Measures of every text and whether the voting quality rules keep it."""
    judged = quality_rules.judge(read(spark, tables, "documents"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                         "n_repeat_words", "base_failed", "kept", "quality")


def shard_assignment(spark: SparkSession, tables: str) -> DataFrame:
    """A uniform shuffle of all documents into 24 shards with equal row counts."""
    dealt = sharding.shard_documents(read(spark, tables, "documents"), shards=24)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Documents holding passages of benchmark items, with those items."""
    return decontamination.contaminated(read(spark, tables, "documents"), read(spark, tables, "benchmark"))


def personal_data_spans(spark: SparkSession, tables: str) -> DataFrame:
    """All personal data found in every document."""
    return personal_data.find_personal_data(read(spark, tables, "documents"))


def _fold(folds: int) -> Column:
    """The fold of a document, from its id alone."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds))


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Quality of every document, learned from preferences between those outside fold 1 of 3."""
    docs, labels = read(spark, tables, "documents"), read(spark, tables, "labels")
    ranking = quality_ranker.learn(docs, labels.where(_fold(3) != 1))
    return quality_ranker.score(docs, ranking).select(
        "doc_id", F.coalesce(_fold(3) == 1, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def speaker_perspectives(spark: SparkSession, tables: str) -> DataFrame:
    """Every dialogue rendered once for each of its speakers, with the spans to learn from."""
    return perspectives.rotate(read(spark, tables, "conversations"))


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """The group of near-duplicates that every document belongs to."""
    return near_duplicates.near_duplicate_groups(read(spark, tables, "documents"))


def piece_model() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encoded_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Piece ids of every document, and a checksum of the text that they decode to."""
    encoded = pieces.encode_documents(read(spark, tables, "documents"), piece_model())
    decoded = pieces.decode_chunks(encoded, piece_model())
    return decoded.withColumn("text_crc32", F.crc32(F.col("text").cast("binary"))).drop("text")


def text_likelihoods(spark: SparkSession, tables: str) -> DataFrame:
    """How likely every document is, learned from those outside fold 1 of 5."""
    return byte_model.score(read(spark, tables, "documents"), F.coalesce(_fold(5) == 1, F.lit(False)))


def without_repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of every document without the passages that occur earlier."""
    return repeated_passages.remove_repeats(read(spark, tables, "documents"))


def hard_negatives_of_anchors(spark: SparkSession, tables: str) -> DataFrame:
    """Hard negatives for every hundredth vector; a part of the labels is moved on by one to have wrong ones."""
    vectors = read(spark, tables, "embeddings")
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.mine(vectors.select("vec_id", moved.alias("label"), "embedding"), F.col("vec_id") % 100 == 0)


def fingerprint_components(spark: SparkSession, tables: str) -> DataFrame:
    """The SimHash fingerprint of every document and the component it belongs to."""
    return fingerprints.fingerprint_components(read(spark, tables, "documents"))


def aligned_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """How the tokens of a byte-level BPE and a SentencePiece model correspond in every document."""
    byte_level = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_alignment.align_documents(read(spark, tables, "documents"), byte_level, piece_model())
