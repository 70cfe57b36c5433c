"""The text operators as jobs over a folder of tables, with production parameters.

Every job is a function of ``(spark, folder)`` and covers its whole table. Jobs that need a
tokenizer take its file from the folder ``tokenizers``, by default the one that the environment
variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lavka.llm import (
    byte_bpe,
    collocations,
    decontamination,
    host_rules,
    language_id,
    line_dedup,
    quality_classifier,
    secret_scan,
    simhash,
    substring_dedup,
    token_counts,
    url_filter,
    whitening,
)
from lavka.llm.tables import id_remainder, read_table, sampled, stored

URL_LISTS = [
    url_filter.ListRule("block", "net"),
    url_filter.ListRule("allow", "example.net", "/en/"),
    url_filter.ListRule("block", "example.com", "/de/"),
    url_filter.ListRule("allow", "org", "/fr/"),
]
# Labelled documents that the quality rules are learned from, about.
QUALITY_LABELS = 8_000


def tokenizer_file(name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def line_dedup_job(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with passages that repeat across documents taken out."""
    return line_dedup.remove_repeated_chunks(read_table(spark, folder, "documents"))


def byte_bpe_job(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded bytes of every document."""
    ranks = byte_bpe.read_ranks(spark, tokenizer_file("byte_bpe_multi_50k.tiktoken", tokenizers))
    return byte_bpe.encode_and_check(read_table(spark, folder, "documents"), ranks)


def quality_job(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; a quarter of the ids (``held_out``) is never learned from."""
    docs, split = read_table(spark, folder, "documents"), id_remainder("doc_id", 4)
    labels = read_table(spark, folder, "labels").where(F.col("quality").isNotNull() & (split != 2))
    chosen = sampled(labels.select("doc_id", F.col("quality").alias("label")), "doc_id", QUALITY_LABELS)
    model = quality_classifier.train(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"))
    return quality_classifier.score(docs, model).select("doc_id", (split == 2).alias("held_out"), "score", "predicted")


def secret_scan_job(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in all documents; the forest learns from findings whose format is known."""
    docs = read_table(spark, folder, "documents")
    found = stored(secret_scan.candidates(docs, secret_scan.learn_lexicon(docs)), "secret-candidates")
    return secret_scan.scan(found, secret_scan.train(secret_scan.label_known_formats(found)))


def host_rules_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rule counts and the keep-or-drop verdict of every document, with its source as the host."""
    return host_rules.judged(read_table(spark, folder, "documents"))


def token_counts_job(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 1,024 tokens."""
    vocabulary = token_counts.read_vocabulary(spark, tokenizer_file("byte_bpe_50k.json", tokenizers))
    return token_counts.count_tokens(read_table(spark, folder, "documents"), vocabulary)


def url_filter_job(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on every page's URL, by the lists and by combinations mined from pages labelled as poor."""
    pages, labels = read_table(spark, folder, "pages"), read_table(spark, folder, "labels")
    labelled = pages.select("page_id", "url").join(
        labels.select(F.col("doc_id").alias("page_id"), (F.col("quality") == 0).alias("bad")), "page_id")
    return url_filter.judge(pages, URL_LISTS, url_filter.mine_rules(labelled))


def language_id_job(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a fifth of the ids (``held_out``) is never learned from."""
    docs, split = read_table(spark, folder, "documents"), id_remainder("doc_id", 5)
    found = language_id.identify(docs, language_id.train(docs.where(split != 0)))
    return found.select("doc_id", (split == 0).alias("held_out"), "lang_pred", "score")


def simhash_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, folder, "documents"), shingle_words=3, max_distance=3)


def decontamination_job(spark: SparkSession, folder: str) -> DataFrame:
    """The benchmark items that documents contain, exactly or slightly changed."""
    return decontamination.contaminated(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def whitening_job(spark: SparkSession, folder: str) -> DataFrame:
    """The 16 strongest whitened components of every usable embedding."""
    found = whitening.whiten(read_table(spark, folder, "embeddings"))
    return found.withColumn("deviation", F.col("deviation").cast("long"))


def collocations_job(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 best phrases of every language."""
    return collocations.collocations(read_table(spark, folder, "documents"))


def substring_dedup_job(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document, how many of them repeat an earlier document, and a digest of the others."""
    kept = substring_dedup.remove_repeated(read_table(spark, folder, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256"))
