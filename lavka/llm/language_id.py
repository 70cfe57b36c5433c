"""Language identification with multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lavka.llm.tables import fields, per_text

BUCKETS = 1 << 16
NO_LANGUAGE = "und"


@cache
def _letters() -> np.ndarray:
    """For every code point, whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def ngram_buckets(text: str | None) -> np.ndarray:
    """Buckets of the character bigrams and trigrams of a text; empty if it has no letter.

    Case is ignored, and everything that is not a letter counts as a space. Grams that start
    with two spaces say nothing about a language and are left out.
    """
    points = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), np.uint32)
    letter = _letters()[points]
    if not letter.any():
        return np.empty(0, np.uint16)
    points = np.concatenate(([0], np.where(letter, points, 0), [0])).astype(np.uint32)
    filled = (points[:-1] | points[1:]) > 0
    pairs = points[:-1] * np.uint32(0x9E3779B1) + points[1:] * np.uint32(0x85EBCA77)
    triples = pairs[:-1] * np.uint32(0xC2B2AE3D) + points[2:]
    return np.concatenate([((x ^ (x >> np.uint32(15))) * np.uint32(0x2C1B3C6D) >> np.uint32(16)).astype(np.uint16)
                           for x in (pairs[filled], triples[filled[:-1]])])


class LanguageModel:
    """Log-probabilities of the gram buckets in each language: one row of 256 KB per language."""

    def __init__(self, languages: list[str], log_gram: np.ndarray, log_prior: np.ndarray):
        self.languages, self.log_gram, self.log_prior = languages, log_gram, log_prior

    def predict(self, text: str | None, evidence: int = 40) -> tuple[str, float]:
        """The likeliest language and its posterior probability.

        The grams of a text repeat each other, so for the probability their evidence is scaled down
        to that of ``evidence`` independent ones; otherwise every long text would score 1.
        """
        buckets = ngram_buckets(text)
        if not len(buckets) or not self.languages:
            return NO_LANGUAGE, 0.0
        fit = np.array([row.take(buckets).sum(dtype=np.float64) for row in self.log_gram])
        best = int((fit + self.log_prior).argmax())
        fit = fit * min(1.0, evidence / len(buckets)) + self.log_prior
        share = np.exp(fit - fit.max())
        return self.languages[best], float(share[best] / share.sum())


def train(labelled: DataFrame, text: str = "text", language: str = "lang",
          texts_per_language: int = 3000, smoothing: float = 0.5) -> LanguageModel:
    """Learn from rows with a known language; rows without one are ignored.

    About ``texts_per_language`` texts of each language are read, or all if it has fewer, so a
    rare language is never sampled away. Spark counts the grams; the driver receives at most
    65,536 counts per language. Without any labelled text the model knows no language.
    """
    known = labelled.select(F.col(text).alias("text"), F.col(language).alias("lang")).where("lang is not null")
    sizes = {r["lang"]: r["n"] for r in known.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.empty((0, BUCKETS), np.float32), np.empty(0))
    share = F.create_map(*(F.lit(x) for k in languages for x in (k, min(1.0, texts_per_language / sizes[k]))))
    draw = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) / 1_000_000

    def counts(batches):
        for batch in batches:
            totals: dict[str, np.ndarray] = {}
            for lang, words in zip(batch["lang"].to_pylist(), batch["text"].to_pylist(), strict=True):
                total = totals.setdefault(lang, np.zeros(BUCKETS, np.int64))
                total += np.bincount(ngram_buckets(words), minlength=BUCKETS)
            for lang, total in totals.items():
                used = np.flatnonzero(total)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(used), pa.string()), pa.array(used.astype(np.int32)), pa.array(total[used])],
                    names=["lang", "bucket", "n"])

    found = (per_text(known.where(draw < share[F.col("lang")]), counts, "lang string, bucket int, n long")
             .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow())
    grams = np.full((len(languages), BUCKETS), smoothing)
    row = np.array([languages.index(x) for x in found["lang"].to_pylist()], np.int64)
    if len(row):
        grams[row, found["bucket"].to_numpy()] += found["n"].to_numpy()
    log_gram = np.log(grams / grams.sum(axis=1, keepdims=True)).astype(np.float32)
    return LanguageModel(languages, log_gram, np.log(np.array([sizes[x] for x in languages]) / sum(sizes.values())))


def identify(docs: DataFrame, model: LanguageModel, text: str = "text", keep: tuple[str, ...] = ("doc_id",),
             language: str = "lang_pred", score: str = "score") -> DataFrame:
    """One row per row of ``docs``: the columns in ``keep``, then ``language`` and ``score`` (0 to 1).

    A text that is NULL, empty or without any letter gets ``und`` with score 0. Of equally
    likely languages the first in alphabetical order wins.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches):
        for batch in batches:
            found = [shared.value.predict(x) for x in batch["__text"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in keep), pa.array([x for x, _ in found], pa.string()), pa.array([y for _, y in found], pa.float64())],
                names=[*keep, language, score])

    source = docs.select(*keep, F.col(text).alias("__text"))
    return per_text(source, predict, f"{fields(docs, keep)}, `{language}` string, `{score}` double")
