"""From raw documents to token ids: language, repeated passages, near duplicates, benchmark leaks, encoding.

Each stage is a function of ``(spark, docs, folder)`` over everything that the stage before it
kept. ``run`` applies them in order and writes each result as Parquet into the folder that the
session names in ``spark.checkpoint.dir``, so a failed run repeats at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lavka.llm import byte_bpe, decontamination, language_id, line_dedup, simhash
from lavka.llm.jobs import tokenizer_file
from lavka.llm.tables import id_remainder, read_table, stored


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in one of the known languages; texts without letters and unclear mixtures go."""
    model = language_id.train(docs.where(id_remainder("doc_id", 5) != 0))
    found = language_id.identify(docs, model, keep=tuple(docs.columns), language="__language", score="__score")
    return found.where((F.col("__language") != language_id.NO_LANGUAGE) & (F.col("__score") >= 0.5)).select(*docs.columns)


def unrepeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages that an earlier document has; those with nothing else go."""
    stripped = line_dedup.remove_repeated_chunks(docs)
    emptied = (F.col("removed_lines") > 0) & ~F.col("text").rlike(r"\S")
    return stripped.where(~F.coalesce(emptied, F.lit(False))).select(*docs.columns).withColumn(
        "n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates."""
    return simhash.first_of_each_group(docs, shingle_words=3, max_distance=3)


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return decontamination.without_contaminated(docs, read_table(spark, folder, "benchmark"))


def token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of every document with digests of the ids and of the bytes they decode to."""
    ranks = byte_bpe.read_ranks(spark, tokenizer_file("byte_bpe_multi_50k.tiktoken", None))
    return byte_bpe.encode_and_check(docs, ranks, with_ids=True)


STAGES = [
    ("language ID", known_language),
    ("line dedup", unrepeated_passages),
    ("SimHash near-dedup", one_of_each_group),
    ("benchmark decontamination", without_benchmarks),
    ("byte-level BPE", token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table in ``folder``; returns the last one's result."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
