"""Prepares ``documents`` for training: each stage reads what the one before it has written."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift.llm import bpe, decontamination, near_dedup, quality_classifier, substring_dedup
from jobsift.llm.tables import read
from jobsift.storage import arrow_batches, run_dir, write_parquet

TEXTS_AT_ONCE = 1000
PASSAGE_WORDS = 50


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier scores below 0.3.

    The result is written here, so that texts reach the Python tasks in small batches.
    """
    with arrow_batches(spark, TEXTS_AT_ONCE):
        trees = quality_classifier.train(docs, read(spark, sf_dir, "labels"))
        return write_parquet(docs.where(quality_classifier.quality_score(trees) >= 0.3),
                             f"{run_dir(spark, 'corpus_quality')}/kept")


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near-duplicates, that with the smallest id."""
    return near_dedup.keep_one_of_each_group(docs)


def cut_repeated_strings(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut strings of 400 bytes and passages of 50 words that occur more than once out of the texts.

    Most passages of 50 words are shorter than 400 bytes. Texts without either stay as they are, null ones included.
    """
    name = "rest"
    while name in docs.columns:
        name += "_"
    rest = substring_dedup.remove_repeats(docs, into=name, words=PASSAGE_WORDS)
    cut = F.col(f"{name}.n_removed") > 0
    text = F.when(cut, F.col(f"{name}.text")).otherwise(F.col("text"))
    return (rest.withColumn("text", text)
            .withColumn("n_chars", F.when(cut, F.length("text")).otherwise(F.col("n_chars"))
                        .cast(docs.schema["n_chars"].dataType))
            .select(*docs.columns))


def drop_leaked_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item.

    Documents are told apart by a digest of their text, so each row is judged by what it holds, also where ids
    are null or repeated.
    """
    digest = F.unhex(F.md5(F.coalesce("text", F.lit("")).cast("binary")))
    leaks = decontamination.find_leaks(docs.select(digest.alias("doc_id"), "text"), read(spark, sf_dir, "benchmark"))
    leaks = leaks.select(F.col("doc_id").alias("leak")).distinct()
    return docs.join(leaks, digest == leaks.leak, "left_anti")


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every text, with the decoded text; the tokenizer file lies in ``$TOKENIZER_DIR``."""
    return bpe.encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality", keep_good_quality),
    ("near_copies", keep_one_of_near_copies),
    ("repeated_strings", cut_repeated_strings),
    ("benchmarks", drop_leaked_benchmarks),
    ("tokens", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written to the shared folder and reread."""
    folder, docs = run_dir(spark, "corpus_pipeline"), read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_parquet(stage(spark, docs, sf_dir), f"{folder}/{name}")
    return docs
