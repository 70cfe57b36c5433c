"""Phrases whose words occur together far more often than apart, per language.

Counts of word sequences are kept as sorted streams. In prefix order every phrase directly
follows its beginnings, so one pass over the stream tells each phrase how often its first words
occur and whether some word always comes after it. In suffix order, the same pass answers for its
last words and the word before. No count is looked up in a hash table.

Sequences are counted once for each length, as the hash of their beginning and that of their last
word. Only the frequent ones are then spelled out, from the phrases that are one word shorter.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lavka.llm.bits import BitFilter, hashes_of
from lavka.llm.tables import per_text, stored

MAX_WORDS = 5
MIN_COUNT = 100
PHRASES = 2000
NO_LANGUAGE = "und"
# Phrases that begin with the same word are spread over so many groups by their second word.
SLICES = 16
TEXT_BYTES = 4 << 20
ROWS_PER_BATCH = 1 << 16
PARTS = 64
# Odd, so that up to 64 words of a sequence are each turned by another number of bits.
_TURN = 11
_PIECE_END = r"[.,;:!?\n\x0B\f\r]"


class _Tokens:
    """The words of many texts: ids into ``vocabulary``, and the piece and row each stands in."""

    def __init__(self, text: pa.Array):
        pieces = pc.split_pattern_regex(pc.ascii_lower(text.fill_null("")), _PIECE_END)
        words = pc.ascii_split_whitespace(pieces.flatten())
        flat, piece = words.flatten(), pc.list_parent_indices(words)
        real = pc.not_equal(flat, "")
        self.piece = piece.filter(real).to_numpy()
        self.row = pc.list_parent_indices(pieces).to_numpy()[self.piece]
        coded = flat.filter(real).dictionary_encode()
        self.ids, self.vocabulary = coded.indices.to_numpy(), coded.dictionary

    def longer(self, lang: np.ndarray, filters: list[BitFilter]) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of beginning and last word of each sequence one word longer than ``filters`` know, if its parts may be frequent.

        A beginning starts with the language, whose hash ``lang`` has for every token.
        """
        own = hashes_of(self.vocabulary)[self.ids]
        hashes = _joined(lang, own)
        alive = filters[0].holds(hashes)
        for k, longer in enumerate([*filters[1:], None], 1):
            head, last = hashes[:-1], own[k:]
            at = np.flatnonzero(alive[:-1] & alive[1:] & (self.piece[:len(head)] == self.piece[k:]))
            if longer is None:
                return head[at], last[at]
            hashes, alive = _joined(head, last), np.zeros(len(head), bool)
            alive[at[longer.holds(hashes[at])]] = True


def _joined(head: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The hashes of sequences from those of their beginnings and last words."""
    return (head << np.uint64(_TURN) | head >> np.uint64(64 - _TURN)) ^ last


def _hash_of(head: Column, last: Column) -> Column:
    """:func:`_joined` for columns."""
    return F.shiftleft(head, _TURN).bitwiseOR(F.shiftrightunsigned(head, 64 - _TURN)).bitwiseXOR(last)


def _gathered(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Batches joined until they hold ``TEXT_BYTES``: the more text is counted at once, the fewer rows come out."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.nbytes
        if size >= TEXT_BYTES:
            yield pa.Table.from_batches(held).combine_chunks()
            held, size = [], 0
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def _texts(docs: Iterable[pa.RecordBatch]) -> Iterator[tuple[_Tokens, np.ndarray, pa.Array]]:
    """The tokens of many texts, the language number of each token, and the names of the languages."""
    for table in _gathered(docs):
        if len(table):
            tokens, lang = _Tokens(table["text"].chunk(0)), table["lang"].chunk(0).dictionary_encode()
            yield tokens, lang.indices.to_numpy()[tokens.row], lang.dictionary


def _counted(lang: np.ndarray, item: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each distinct pair first stands, its number for every row, and how often it occurs."""
    _, first, number, n = np.unique(lang.astype(np.int64) * (int(item.max(initial=0)) + 1) + item,
                                    return_index=True, return_inverse=True, return_counts=True)
    return first, number, n


def word_counts(docs: DataFrame) -> DataFrame:
    """``(lang, word, n)`` over all texts of ``docs(lang, text)``."""
    def run(batches):
        for tokens, lang, names in _texts(batches):
            first, _, n = _counted(lang, tokens.ids)
            yield pa.RecordBatch.from_arrays([names.take(pa.array(lang[first])), tokens.vocabulary.take(pa.array(tokens.ids[first])), pa.array(n)],
                                             names=["lang", "word", "n"])

    return per_text(docs, run, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))


def longer_sequences(docs: DataFrame, filters: list[BitFilter]) -> DataFrame:
    """``(head, last, n)`` of the sequences one word longer than ``filters`` know, whose parts may all be frequent.

    ``head`` is the hash of the language and all words but the last, ``last`` that of the last word.
    """
    shared = docs.sparkSession.sparkContext.broadcast(filters)

    def run(batches):
        for tokens, lang, names in _texts(batches):
            head, last = tokens.longer(hashes_of(names)[lang], shared.value)
            hashes = _joined(head, last)
            order = np.argsort(hashes)
            first = np.flatnonzero(np.append(True, np.diff(hashes[order]) != 0)[:len(order)])
            n, at = np.diff(np.append(first, len(order))), order[first]
            counted = pa.table({"head": head[at].view(np.int64), "last": last[at].view(np.int64), "n": n})
            yield from counted.to_batches(ROWS_PER_BATCH)

    return per_text(docs, run, "head long, last long, n long").groupBy("head", "last").agg(F.sum("n").alias("n"))


def frequent_phrases(docs: DataFrame, words: DataFrame, min_count: int, max_words: int) -> DataFrame:
    """``(lang, words, f)`` of all sequences of up to ``max_words`` words that occur ``min_count`` times, from the counts of single words."""
    common = words.where(F.col("n") >= min_count).select("lang", "word", F.xxhash64("word").alias("last"), F.col("n").alias("f"))
    found = [common.select("lang", F.array("word").alias("words"), "f", _hash_of(F.xxhash64("lang"), F.col("last")).alias("hash"))]
    filters = []
    # A phrase is never more frequent than its parts, so longer ones are counted only where all parts are frequent.
    while len(found) < max_words:
        filters.append(BitFilter.of(found[-1]))
        heads = found[-1].select(F.col("hash").alias("head"), "lang", "words")
        longer = (longer_sequences(docs, filters).where(F.col("n") >= min_count)
                  .join(heads, "head").join(common.drop("f"), ["lang", "last"])
                  .select("lang", F.array_append("words", F.col("word")).alias("words"), F.col("n").alias("f"),
                          _hash_of(F.col("head"), F.col("last")).alias("hash")))
        found.append(stored(longer, "frequent-phrases"))
    return reduce(DataFrame.unionByName, found).drop("hash")


def _along(stream: DataFrame, words: Column, side: str, max_words: int) -> DataFrame:
    """One pass over the counts in the order of ``words``.

    Adds ``side``, the counts of the first 1, 2, ... words, and ``<side>_always``: whether every
    occurrence goes on with the same word. That phrase then comes next in the order.
    """
    second = F.pmod(F.xxhash64(F.coalesce(F.get(words, F.lit(1)), F.lit(""))), F.lit(SLICES))
    # Single words go to every slice, as their phrases may be in any; only one copy is a row of the result.
    slices = F.when(F.size("words") == 1, F.sequence(F.lit(0), F.lit(SLICES - 1))).otherwise(F.array(second.cast("int")))
    spread = stream.withColumn("order", words).withColumn("slice", F.explode(slices))
    order = Window.partitionBy("lang", F.col("order")[0], "slice").orderBy("order")
    before = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    size = F.size("order")
    counts = F.array(*(F.last(F.when(size == k, F.col("f")), ignorenulls=True).over(before) for k in range(1, max_words)))
    following = F.lead(F.struct("order", "f")).over(order)
    always = (following["f"] == F.col("f")) & (F.slice(following["order"], F.lit(1), size) == F.col("order"))
    return (spread.withColumn(side, counts).withColumn(f"{side}_always", F.coalesce(always, F.lit(False)))
            .where((size > 1) | (F.col("slice") == 0)).drop("order", "slice"))


def collocations(docs: DataFrame, text: str = "text", lang: str = "lang", min_count: int = MIN_COUNT,
                 max_words: int = MAX_WORDS, phrases: int = PHRASES) -> DataFrame:
    """Each language's best ``phrases`` phrases: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.

    Words end at spaces and tabs, phrases do not cross punctuation or line ends, and A-Z are
    lower-cased. ``a`` counts a phrase of 2 to ``max_words`` words, ``l`` and ``r`` its two parts at the
    cut that explains it best, ``n`` all words of the language; ``score`` is
    ``floor(1000 * a * n / (l * r))``. Phrases with fewer than ``min_count`` occurrences are left out,
    and so are those that only occur inside one longer phrase. A NULL language is ``und``; NULL
    texts have no words. Repeated rows count each time.
    """
    source = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit(NO_LANGUAGE)).alias("lang"), F.col(text).alias("text"))
    words = stored(word_counts(source), "word-counts")
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    streams = frequent_phrases(source, words, min_count, max_words)

    both = _along(_along(streams, F.col("words"), "left", max_words), F.reverse("words"), "right", max_words)
    size, a, n = F.size("words"), F.col("f").cast("decimal(19,0)"), F.col("n").cast("decimal(19,0)")

    def cut(k: Column) -> Column:
        """The phrase as its first ``k`` words and the rest; products may pass 64 bits."""
        first, rest = F.get("left", k - 1), F.get("right", size - k - 1)
        score = F.call_function("div", a * n * F.lit(1000), first.cast("decimal(19,0)") * rest.cast("decimal(19,0)"))
        return F.struct(score.alias("score"), k.alias("k"), first.alias("l"), rest.alias("r"))

    # One row per language is as small as a table gets.
    scored = (both.where((size > 1) & ~F.col("left_always") & ~F.col("right_always")).join(F.broadcast(totals), "lang")
              .withColumn("cut", F.array_min(F.transform(F.sequence(F.lit(1), size - 1), cut)))
              .select("lang", F.array_join("words", " ").alias("phrase"), F.col("f").alias("a"), "cut.l", "cut.r", "n", "cut.score"))
    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # The best of every part first, so that no task sorts a whole language.
    part = F.pmod(F.xxhash64("phrase"), F.lit(PARTS))
    few = scored.withColumn("rank", F.row_number().over(Window.partitionBy("lang", part).orderBy(*best))).where(F.col("rank") <= phrases)
    return (few.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("long")).where(F.col("rank") <= phrases)
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
