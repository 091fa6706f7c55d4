"""One job per operator: each reads its table in a folder and returns a row per document or page."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift.llm import (
    bpe,
    decontamination,
    filter_audit,
    html_text,
    language_id,
    near_dedup,
    ngram_join,
    ngram_lm,
    quality_classifier,
    quality_rules,
    substring_dedup,
    url_trust,
)
from jobsift.llm.tables import fold, read


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learnt from the labels of four in five ids."""
    documents = read(spark, folder, "documents")
    trees = quality_classifier.train(documents, read(spark, folder, "labels").where(fold("doc_id", 5) != 0))
    return (documents.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"),
                             quality_classifier.quality_score(trees).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.3).cast("int")))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document, and whether the document stands for its group."""
    groups = near_dedup.near_duplicate_groups(read(spark, folder, "documents"), shingle_words=4)
    return groups.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def encode_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number of tokens of every document, with digests of its ids and of its decoded text.

    The tokenizer file is looked for in ``tokenizer_dir``, by default ``$TOKENIZER_DIR``.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return (bpe.encode(read(spark, folder, "documents"), path)
            .select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                    F.sha2("decoded", 256).alias("decoded_sha256")))


def remove_repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without strings of 400 bytes that occur more than once."""
    return (substring_dedup.remove_repeats(read(spark, folder, "documents").select("doc_id", "text"))
            .select("doc_id", "rest.n_bytes", "rest.n_removed", "rest.n_spans",
                    F.sha2("rest.kept", 256).alias("kept_sha256")))


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item."""
    return decontamination.find_leaks(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learnt from three in four ids."""
    documents = read(spark, folder, "documents")
    model = language_id.train(documents.where(fold("doc_id", 4) != 2))
    return (documents.select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"),
                             language_id.language(model).alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"))


def apply_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of every document's text and the verdict of the quality rules."""
    documents = read(spark, folder, "documents").select("doc_id", "text")
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    base_failed = F.expr("n_words < 20 or 100 * n_repeat_words > 30 * n_words")
    return (quality_rules.apply_rules(documents)
            .select("doc_id", *[f"quality.{c}" for c in counts], F.col("quality.failed").alias("failed_rules"))
            .select("doc_id", *counts, base_failed.alias("base_failed"),
                    (~base_failed & (F.size("failed_rules") == 0)).alias("kept"), "failed_rules"))


def judge_page_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the URL of every page is allowed, by rule or by the links between hosts."""
    rules = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block",
             "com/fr/": "allow", "com/de/": "block"}
    return url_trust.judge_urls(read(spark, folder, "pages"), rules)


def score_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model score of every document, learnt from nine in ten ids."""
    scores = ngram_lm.score_texts(read(spark, folder, "documents"), fold("doc_id", 10) != 0)
    return scores.select("doc_id", (fold("doc_id", 10) == 0).alias("held_out"), "n_tokens", "n_known",
                         "train_tokens", "base_score", "score")


def extract_page_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return html_text.extract_text(read(spark, folder, "pages")).withColumn(
        "n_chars", F.length("text").cast("long"))


def audit_filters(spark: SparkSession, folder: str) -> DataFrame:
    """What five text filters remove from each source, in each of their 120 orders.

    A: few words; B: words often repeated; C: many capitals; D: special characters; E: repeated text.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.filter(F.split(F.translate(text, "\t\n\x0b\f\r", " " * 5), " "), lambda w: w != "")
    sizes = F.transform(F.array(words), lambda w: F.struct(
        F.size(w).alias("words"), F.size(F.array_distinct(w)).alias("distinct")))[0]
    documents = read(spark, folder, "documents").select("doc_id", "source", "text", sizes.alias("sizes"))
    capitals = F.length(text) - F.length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    return filter_audit.audit(documents, read(spark, folder, "labels"), {
        "A": F.col("sizes.words") < 50, "B": 100 * F.col("sizes.distinct") < 65 * F.col("sizes.words"),
        "C": 100 * capitals > 5 * F.length(text), "D": text.rlike("[#$%&*|]"), "E": None})


def join_similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group of every document, by links between documents that share 85 per cent of their 4-word shingles."""
    return ngram_join.similar_groups(read(spark, folder, "documents"), shingle_words=4, percent=85)
