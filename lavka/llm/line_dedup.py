"""Removal of passages that repeat across a collection, by content-defined chunks of lines.

A text is read as lines, and a line of prose as its clauses. A rolling hash over the hashes of
neighbouring lines says where a chunk ends; the cuts depend on the lines around them only, so a
passage is cut alike wherever it stands, also in the middle of a paragraph. A chunk that occurs
more than once in the collection marks a copy of its first occurrence (smallest document id,
then position). From there the copy is followed to both sides, line by line, and taken out if it
is long enough to be a passage; the first occurrence stays.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lavka.llm.tables import UNSPACED, fields, per_text, stored

# Short chunks find short passages and make more rows to compare.
LINES_PER_CHUNK = 2
# Fewer words are a stock phrase, which does not show that a passage was copied. A shorter chunk
# is compared together with the lines after it, unless one of the chunks just before it is longer:
# copies are followed from there.
CHUNK_WORDS = 5
FOLLOWED_CHUNKS = 2
# A long line is a chunk of its own, so that it is found between any neighbours.
LONG_LINE_WORDS = 20
PASSAGE_WORDS = 30
# Bits of the filter of repeated hashes that every task receives: 8 MB whatever the input. False
# hits only cost transfer; the comparison of bytes sorts them out.
FILTER_BITS = 1 << 26
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_CLAUSE_ENDS = ".!?…,;:"
# Without spaces between words, punctuation needs none after it, and a space ends a clause.
_UNSPACED = re.compile(f"[{UNSPACED}]")
_UNSPACED_LINE_END = re.compile(rf"(\n|(?<=[.!?…,;:。！？，、；：．{UNSPACED}]) |(?<=[。！？，、；：．])(?!\s|$))")


class Lines:
    """A text as lines and clauses with their hashes, and its chunks as ``(start, end)`` over them."""

    def __init__(self, text: str, lines_per_chunk: int = LINES_PER_CHUNK):
        self._text = text
        self._unspaced = not text.isascii() and _UNSPACED.search(text) is not None
        if self._unspaced:
            self.lines = _UNSPACED_LINE_END.split(text)[::2]
        else:
            for end in _CLAUSE_ENDS:
                text = text.replace(end + " ", end + "\n")
            self.lines = text.split("\n")
        n = len(self.lines)
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, self.lines), np.uint64, n) ^ np.uint64(1 << 63)
        self._hashed = hashes.tobytes()
        sizes = [x.count(" ") + 1 if x else 0 for x in self.lines]
        if self._unspaced:  # every character of such a script counts as a word
            sizes = [max(n, len(_UNSPACED.findall(x))) for n, x in zip(sizes, self.lines, strict=True)]
        self.words_before = [0, *accumulate(sizes)]
        # Where a chunk ends depends on a line and the one before it, unless that one stands alone.
        alone = np.array(sizes) >= LONG_LINE_WORDS
        before = np.zeros(n, np.uint64)
        before[1:] = np.where(alone[:-1], np.uint64(0), hashes[:-1])
        rolled = (before * _MULTIPLIER + hashes) * _MULTIPLIER >> np.uint64(40)
        ends = np.zeros(n + 1, bool)
        ends[1:] = alone | (rolled < (1 << 24) // lines_per_chunk)
        ends[1:-1] |= alone[1:]
        ends[n] = True
        edges = np.flatnonzero(ends).tolist()
        self.chunks = list(zip([0, *edges], edges, strict=False))
        self._choose()

    def _joined(self, runs: list[tuple[int, int]]) -> str:
        """The lines of some runs, each with what stands before it but for the first."""
        if self._unspaced:
            gaps = [0, *map(len, _UNSPACED_LINE_END.split(self._text)[1::2]), 0]
        else:
            gaps = [0, *[1] * (len(self.lines) - 1), 0]
        at = [0, *accumulate(len(line) + gap for line, gap in zip(self.lines, gaps[1:], strict=True))]
        return "".join([self._text[at[start] - (gaps[start] if n else 0):at[end] - gaps[end]] for n, (start, end) in enumerate(runs)])

    def _choose(self) -> None:
        """Choose the chunks to compare, and let them reach over the lines after them until they have ``CHUNK_WORDS`` words.

        ``back`` says for each where the chunks before it begin that are too short to be found for
        certain, and the one before them.
        """
        words, chunks, last = self.words_before, self.chunks, len(self.words_before) - 1
        self.compared, self.back = compared, back = [], []
        reach = short = 0
        for n, (start, end) in enumerate(chunks):
            if end > reach:
                reach = end
            if words[end] - words[start] < CHUNK_WORDS:
                while words[reach] - words[start] < CHUNK_WORDS and reach < last:
                    reach += 1
                chunks[n] = start, reach
                if short < FOLLOWED_CHUNKS:
                    short += 1
                    continue
                compared.append(n)
                back.append(chunks[max(n - 1 - short, 0)][0])
            else:
                compared.append(n)
                back.append(chunks[max(n - 1 - short, 0)][0])
                short = 0

    def words(self, start: int, end: int) -> int:
        return self.words_before[end] - self.words_before[start]

    def text(self, start: int, end: int) -> str:
        """The lines joined by newlines, whatever stood between them."""
        return "\n".join(self.lines[start:end])

    def beside(self, n: int) -> tuple[bytes, bytes]:
        """Hashes of the lines before and after the ``n``-th compared chunk as far as the next ones.

        Before it there is one line more, as the first cut in a copied passage also depends on
        the line before the passage.
        """
        start, end = self.chunks[self.compared[n]]
        after = self.chunks[self.compared[n + 1]][1] if n + 1 < len(self.compared) else len(self.lines)
        return self._hashed[8 * max(self.back[n] - 1, 0):8 * start], self._hashed[8 * end:8 * after]

    def without(self, copies: list[tuple[int, int, bytes, bytes]], passage_words: int = PASSAGE_WORDS) -> tuple[str, int]:
        """The text without the passages around ``copies``, and how many lines they had.

        A copy is the start and end of a chunk, and the lines beside its first occurrence.
        """
        gone = np.zeros(len(self.lines) + 2, bool)  # shifted by one, with an edge on both sides
        for start, end, before, after in copies:
            left = _same_lines(self._hashed[max(8 * start - len(before), 0):8 * start], before, from_end=True)
            gone[start - left + 1:end + _same_lines(self._hashed[8 * end:8 * end + len(after)], after) + 1] = True
        edges = np.flatnonzero(gone[1:] != gone[:-1]).reshape(-1, 2).tolist()
        for start, end in edges:
            if self.words(start, end) < passage_words:
                gone[start + 1:end + 1] = False
        kept = np.concatenate(([False], ~gone[1:-1], [False]))
        runs = np.flatnonzero(kept[1:] != kept[:-1]).reshape(-1, 2).tolist()
        return self._joined(runs), len(self.lines) - int(kept.sum())

    def marks(self) -> Iterator[tuple[int, int, int, int]]:
        """Number, start, end and hash of every compared chunk."""
        words = self.words_before
        for n, chunk in enumerate(self.compared):
            start, end = self.chunks[chunk]
            if words[end] - words[start] >= CHUNK_WORDS:
                yield n, start, end, self.hash(start, end)

    def hash(self, start: int, end: int) -> int:
        """A hash of the hashes of some lines."""
        return xxhash.xxh64_intdigest(self._hashed[8 * start:8 * end]) - (1 << 63)


def _same_lines(own: bytes, other: bytes, from_end: bool = False) -> int:
    """How many line hashes are the same on both sides, one after another from the front or the end."""
    n = min(len(own), len(other))
    own, other = (own[len(own) - n:], other[len(other) - n:]) if from_end else (own[:n], other[:n])
    if own == other:
        return n // 8
    apart = np.flatnonzero(np.frombuffer(own, np.int64) != np.frombuffer(other, np.int64))
    return n // 8 - 1 - int(apart[-1]) if from_end else int(apart[0])


def remove_repeated_chunks(docs: DataFrame, text: str = "text", key: str = "doc_id",
                           lines_per_chunk: int = LINES_PER_CHUNK, passage_words: int = PASSAGE_WORDS) -> DataFrame:
    """All rows and columns of ``docs`` with repeated passages taken out of ``text``, plus ``removed_lines``.

    A passage is a run of lines or clauses with at least ``passage_words`` words together.
    Texts without a repeated passage come back unchanged, NULL as NULL; a text that wholly
    repeats earlier ones becomes empty. NULL is the smallest id. Rows that share an id are told
    apart by their texts; rows equal in both count as one document. A column of ``docs`` named
    ``removed_lines`` is replaced.
    """
    source = docs.select(F.col(key).alias("id"), F.xxhash64(text).alias("digest"), F.col(text).alias("text"))
    id_type = docs.schema[key].dataType.simpleString()

    def places(batches):
        for batch in batches:
            rows, at, hashes = [], [], []
            for row, x in enumerate(batch["text"].to_pylist()):
                for _, start, _, h in Lines(x or "", lines_per_chunk).marks():
                    rows.append(row), at.append(start), hashes.append(h)
            row = pa.array(rows, pa.int64())
            yield pa.RecordBatch.from_arrays([batch["id"].take(row), batch["digest"].take(row), pa.array(at, pa.int32()), pa.array(hashes, pa.int64())],
                                             names=["id", "digest", "at", "hash"])

    placed = stored(per_text(source, places, f"id {id_type}, digest long, at int, hash long"), "chunk-places")
    wanted = docs.sparkSession.sparkContext.broadcast(_filter(placed))

    def bodies(batches):
        bits = np.frombuffer(wanted.value, np.uint8)
        for batch in batches:
            rows, found = [], []
            for row, x in enumerate(batch["text"].to_pylist()):
                own = Lines(x or "", lines_per_chunk)
                for n, start, end, h in own.marks():
                    if bits[h % FILTER_BITS >> 3] >> (h & 7) & 1:
                        rows.append(row), found.append((start, h, own.text(start, end), *own.beside(n)))
            at, hashes, chunks, before, after = zip(*found, strict=True) if found else [()] * 5
            row = pa.array(rows, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch["id"].take(row), batch["digest"].take(row), pa.array(at, pa.int32()), pa.array(hashes, pa.int64()), pa.array(chunks, pa.string()),
                 pa.array(before, pa.binary()), pa.array(after, pa.binary())],
                names=["id", "digest", "at", "hash", "chunk", "before", "after"])

    same_bytes = (per_text(source, bodies, f"id {id_type}, digest long, at int, hash long, chunk string, before binary, after binary")
                  .groupBy("hash", "chunk").agg(F.count("*").alias("n"), F.min(F.struct("id", "digest", "at", "before", "after")).alias("first")))
    # A hash that stands for two different chunks (never seen in practice) removes neither.
    # Stored, so that the join below reads both sides from a shuffle and can split a hot chunk.
    repeated = stored(same_bytes.groupBy("hash").agg(F.count("*").alias("bodies"), F.sum("n").alias("n"), F.min("first").alias("first"))
                      .where("bodies = 1 and n > 1").select("hash", "first"), "repeated-chunks")
    later = placed.join(repeated, "hash").where(~F.struct("id", "digest", "at").eqNullSafe(F.struct("first.id", "first.digest", "first.at")))
    copies = (later.groupBy(F.col("id").alias("__id"), F.col("digest").alias("__digest"))
              .agg(F.collect_set(F.struct("at", "first.before", "first.after")).alias("__copies")))

    rest = docs.drop("removed_lines")
    columns = rest.columns

    def strip(batches):
        for batch in batches:
            texts, gone = [], []
            for x, listed in zip(batch[text].to_pylist(), batch["__copies"].to_pylist(), strict=True):
                lost = 0
                if listed and x:
                    own = Lines(x, lines_per_chunk)
                    ends = dict(own.chunks)
                    left, lost = own.without([(r["at"], ends[r["at"]], r["before"], r["after"]) for r in listed], passage_words)
                    x = left if lost else x
                texts.append(x), gone.append(lost)
            yield pa.RecordBatch.from_arrays(
                [pa.array(texts, pa.string()) if c == text else batch[c] for c in columns] + [pa.array(gone, pa.int64())],
                names=[*columns, "removed_lines"])

    same = F.col(key).eqNullSafe(F.col("__id")) & (F.xxhash64(text) == F.col("__digest"))
    joined = rest.join(copies, same, "left").drop("__id", "__digest")
    return per_text(joined, strip, f"{fields(rest, columns)}, removed_lines long")


def _filter(places: DataFrame) -> bytes:
    """One bit per slot, set where some repeated hash falls."""
    slot = F.pmod("hash", F.lit(FILTER_BITS)) + 1
    parts = (places.groupBy("hash").count().where("count > 1").select(slot.alias("slot"))
             .groupBy(F.bitmap_bucket_number("slot").alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits"))
             .toArrow())
    bits = bytearray(FILTER_BITS // 8)
    for part, own in zip(parts["part"].to_pylist(), parts["bits"].to_pylist(), strict=True):
        bits[(part - 1) * len(own):part * len(own)] = own
    return bytes(bits)
