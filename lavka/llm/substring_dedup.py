"""Removal of word sequences that an earlier document already has, wherever they begin.

Every window of a fixed number of words is hashed and counted over the collection. Windows that
also start in a document with a smaller id are marked, and overlapping ones merge into the
longest intervals, which are taken out.

Most windows occur once. To spare them the way through the count, each window names the smallest
hash among the shorter windows inside it. Equal windows name the same one, and neighbours mostly
do too, so these few are counted first; a window whose name occurs once occurs once itself.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lavka.llm.bits import BitFilter
from lavka.llm.tables import fields, per_text, stored, utf8
from lavka.llm.windows import Windows

WINDOW_WORDS = 13


def _names(windows: Windows, width: int) -> np.ndarray:
    """For every window, the smallest hash among the windows of half its size inside it."""
    part = (width + 1) // 2
    inner = windows.hashes(part)
    n = max(len(windows.words) - width + 1, 0)
    least = inner[:n].copy()
    for k in range(1, width - part + 1):
        np.minimum(least, inner[k:k + n], out=least)
    return least


def _name_counts(source: DataFrame, width: int) -> DataFrame:
    def run(batches):
        for batch in batches:
            windows = Windows(batch["text"])
            names, whole = _names(windows, width), windows.whole(width)
            new = whole.copy()
            new[1:] &= (names[1:] != names[:-1]) | (windows.row[1:len(names)] != windows.row[:len(names) - 1])
            found, n = np.unique(names[new], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], names=["hash", "n"])

    return per_text(source.select("text"), run, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n"))


def _candidates(source: DataFrame, width: int, names: BitFilter) -> DataFrame:
    """``(hash, id, digest, at)`` of the windows whose name occurs more than once."""
    shared = source.sparkSession.sparkContext.broadcast(names)

    def run(batches):
        for batch in batches:
            windows = Windows(batch["text"])
            at = np.flatnonzero(windows.whole(width) & shared.value.holds(_names(windows, width)))
            row = pa.array(windows.row[at])
            yield pa.RecordBatch.from_arrays(
                [pa.array(windows.hashes(width)[at].view(np.int64)), batch["id"].take(row), batch["digest"].take(row),
                 pa.array((at - windows.first[windows.row[at]]).astype(np.int32))], names=["hash", "id", "digest", "at"])

    return per_text(source, run, f"hash long, id {source.schema['id'].dataType.simpleString()}, digest long, at int")


def repeated_spans(docs: DataFrame, text: str = "text", key: str = "doc_id", window_words: int = WINDOW_WORDS) -> DataFrame:
    """``(id, digest, spans)`` of the documents that repeat an earlier one.

    ``spans`` are the longest runs of repeated words as ``(start, end)``, counted from 0 without the
    end; ``digest`` is ``xxhash64`` of the text, as rows that share an id may differ.
    """
    source = docs.select(F.col(key).alias("id"), F.xxhash64(text).alias("digest"), F.col(text).alias("text"))
    names = BitFilter.of(_name_counts(source, window_words).where("n > 1").select("hash"))
    found = _candidates(source, window_words, names)
    repeated = stored(found.groupBy("hash").agg(F.min("id").alias("first"), F.max("id").alias("last"))
                      .where("first < last").select("hash", "first"), "repeated-windows")
    later = found.join(repeated, "hash").where("id > first")
    at, width = F.col("at"), F.lit(window_words)
    starts = F.filter(at, lambda x, i: (i == 0) | (x > F.get(at, i - 1) + width))
    ends = F.transform(F.filter(at, lambda x, i: (i == F.size(at) - 1) | (F.get(at, i + 1) > x + width)), lambda x: x + width)
    return (later.groupBy("id", "digest").agg(F.array_sort(F.collect_set("at")).alias("at"))
            .select("id", "digest", F.arrays_zip(starts.alias("start"), ends.alias("end")).alias("spans")))


def remove_repeated(docs: DataFrame, text: str = "text", key: str = "doc_id", window_words: int = WINDOW_WORDS) -> DataFrame:
    """All rows and columns of ``docs`` with ``text`` as its remaining words, joined by one space.

    A word goes if it lies in a run of ``window_words`` words that also starts in a document with a
    smaller id. Adds ``n_words`` and ``n_removed`` (long); columns of these names are replaced. A
    NULL text stays NULL and has no words. Rows that share an id do not repeat each other, and rows
    without an id neither lose words nor take any from others.
    """
    rest = docs.drop("n_words", "n_removed")
    columns = rest.columns
    spans = stored(repeated_spans(docs, text, key, window_words), "repeated-spans").select(
        F.col("id").alias("__id"), F.col("digest").alias("__digest"), F.col("spans").alias("__spans"))

    def run(batches):
        for batch in batches:
            texts, sizes, gone = [], [], []
            for x, cuts in zip(utf8(batch[text]), batch["__spans"].to_pylist(), strict=True):
                words = x.split()
                sizes.append(len(words))
                for cut in reversed(cuts or ()):
                    del words[cut["start"]:cut["end"]]
                texts.append(b" ".join(words)), gone.append(sizes[-1] - len(words))
            left = pa.array(texts, pa.binary()).cast(pa.string())
            left = pc.if_else(batch[text].is_valid(), left, pa.scalar(None, pa.string()))
            yield pa.RecordBatch.from_arrays([left if c == text else batch[c] for c in columns] + [pa.array(sizes, pa.int64()), pa.array(gone, pa.int64())],
                                             names=[*columns, "n_words", "n_removed"])

    joined = rest.join(spans, (F.col(key) == F.col("__id")) & (F.xxhash64(text) == F.col("__digest")), "left").drop("__id", "__digest")
    return per_text(joined, run, f"{fields(rest, columns)}, n_words long, n_removed long")
