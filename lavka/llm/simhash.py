"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Candidates meet in the middle: two fingerprints at most 2r bits apart share a variant that is
at most r bit flips from either. Every distinct fingerprint emits all its variants within r
flips; a shuffle on the variants brings the relatives together, and as all who share a variant
are within 2r of each other, linking each to the next in order keeps the groups whole without
forming pairs. An odd distance of 2r + 1 needs one bit more: some block of the fingerprint
holds a differing bit, so with that block masked the rest is again at most 2r apart. Those
candidates are verified bit by bit, and only between groups that are not linked yet.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lavka.llm.components import connected_components
from lavka.llm.tables import fields, per_text, stored, utf8

BITS = 64
HASH_SEED = 42
# Blocks masked in turn for odd distances: few blocks emit few variants, small ones few false candidates.
BLOCKS = 3


def fingerprint(text: bytes, shingle_words: int) -> int:
    """The SimHash of a text's word shingles, repeats included, as a signed 64-bit integer.

    A-Z are lower-cased and words are separated by ASCII white space. A text with fewer words
    than a shingle is one shingle; a text without words has fingerprint zero. A bit is set if
    more than half of the shingle hashes have it set.
    """
    words = text.lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    n = len(words) - width + 1
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width)), strict=False))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64, n)
    ones = np.zeros(BITS, np.int64)
    for part in range(0, n, 255 * 64):  # sums of up to 255 bits fit in a byte
        bits = np.unpackbits(hashes[part:part + 255 * 64].view(np.uint8), bitorder="little").reshape(-1, BITS)
        ones += np.add.reduceat(bits, np.arange(0, len(bits), 255), axis=0, dtype=np.uint8).sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > n, bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``(key, bits)`` for every row of ``docs``."""
    def run(batches):
        for batch in batches:
            bits = pa.array([fingerprint(x, shingle_words) for x in utf8(batch["text"])], pa.int64())
            yield pa.RecordBatch.from_arrays([batch[key], bits], names=[key, "bits"])

    return per_text(docs.select(F.col(key).cast("long").alias(key), F.col(text).alias("text")), run, f"`{key}` long, bits long")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3, text: str = "text",
                    key: str = "doc_id") -> DataFrame:
    """One row per row of ``docs``: id, ``fingerprint`` (16 hex digits) and ``component_id``.

    Fingerprints that differ in at most ``max_distance`` bits are linked; the component is the
    smallest id reachable over links. Texts without words share fingerprint zero and are linked
    like any others. Repeated ids and rows are kept; a NULL id is never a component unless the
    whole component has no other.
    """
    marked = stored(fingerprints(docs, shingle_words, text, key), "fingerprints")
    member = _members(marked, max_distance, key)
    smallest = member.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = member.join(smallest, "component").select("bits", "component_id")
    return marked.join(named, "bits").select(
        key, F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")


def first_of_each_group(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3, text: str = "text",
                        key: str = "doc_id") -> DataFrame:
    """The row of ``docs`` with the smallest id of each group of near duplicates, NULL last.

    Rows are told apart by id and fingerprint, so different texts that share an id, or have
    none, do not remove each other.
    """
    columns = docs.columns

    def run(batches):
        for batch in batches:
            bits = pa.array([fingerprint(x, shingle_words) for x in utf8(batch[text])], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns, bits], names=[*columns, "__bits"])

    member = _members(stored(fingerprints(docs, shingle_words, text, key), "fingerprints"), max_distance, key)
    first = member.groupBy("component").agg(F.min(F.struct(F.col("first_id").isNull(), "first_id", "bits")).alias("first")).select(
        F.col("first.first_id").alias("__first_id"), F.col("first.bits").alias("__first_bits"))
    marked = per_text(docs, run, f"{fields(docs, columns)}, `__bits` long")
    return (marked.join(first, (F.col("__bits") == F.col("__first_bits")) & F.col(key).cast("long").eqNullSafe(F.col("__first_id")), "left_semi")
            .dropDuplicates([key, "__bits"]).drop("__bits"))


def _members(marked: DataFrame, max_distance: int, key: str) -> DataFrame:
    """``(bits, first_id, component)`` of every distinct fingerprint, with its smallest id and its group."""
    distinct = stored(marked.groupBy("bits").agg(F.min(key).alias("first_id")), "distinct-fingerprints")
    groups = _groups(distinct.select("bits"), max_distance)
    # Fingerprints without any link are their own group.
    return distinct.join(groups, F.col("bits") == F.col("node"), "left").select(
        "bits", "first_id", F.coalesce("component", "bits").alias("component"))


def _groups(distinct: DataFrame, max_distance: int) -> DataFrame:
    """``(node, component)`` of the fingerprints that have a link."""
    radius = max_distance // 2
    groups = connected_components(_shared_variants(distinct, radius)) if radius else distinct.selectExpr("bits as node", "bits as component").limit(0)
    if max_distance % 2 == 0:
        return groups
    labelled = stored(distinct.join(groups, F.col("bits") == F.col("node"), "left")
                      .select("bits", F.coalesce("component", "bits").alias("component")), "groups")
    between = connected_components(_odd_links(labelled, max_distance))
    found = labelled.join(between.withColumnRenamed("component", "whole"), F.col("component") == F.col("node"), "left")
    return found.select(F.col("bits").alias("node"), F.coalesce("whole", "component").alias("component"))


def _flips(positions: list[int], radius: int) -> list[int]:
    """Every way to flip at most ``radius`` of the bits, as signed masks to xor with."""
    return [_signed(sum(1 << b for b in chosen)) for n in range(radius + 1) for chosen in combinations(positions, n)]


def _variants(of: Column, positions: list[int], radius: int) -> Column:
    return F.explode(F.transform(F.array(*map(F.lit, _flips(positions, radius))), lambda m: of.bitwiseXOR(m)))


def _shared_variants(distinct: DataFrame, radius: int) -> DataFrame:
    """Links ``(a, b)`` between fingerprints that follow each other among those with the same variant."""
    emitted = distinct.select("bits", _variants(F.col("bits"), list(range(BITS)), radius).alias("variant"))
    previous = F.lag("bits").over(Window.partitionBy("variant").orderBy("bits"))
    return emitted.select(F.col("bits").alias("a"), previous.alias("b")).where("b is not null")


def _odd_links(labelled: DataFrame, distance: int) -> DataFrame:
    """Links ``(a, b)`` between groups whose nearest fingerprints are exactly ``distance`` (odd) apart.

    At an odd distance one fingerprint has an odd number of set bits and the other an even one,
    so each emits its variants for one side of the join only.
    """
    edges = [round(i * BITS / BLOCKS) for i in range(BLOCKS + 1)]
    sides = []
    for odd in (0, 1):
        own = labelled.where(F.bit_count("bits") % 2 == odd)
        emitted = []
        for low, high in zip(edges, edges[1:], strict=False):
            rest = [b for b in range(BITS) if not low <= b < high]
            kept = sum(1 << b for b in rest)
            # A mark in place of the masked block keeps variants of different blocks apart.
            keep, mark = _signed(kept), _signed(0x5555555555555555 << low & ~kept & (1 << BITS) - 1)
            emitted.append(own.select("bits", "component", _variants(
                F.col("bits").bitwiseAND(F.lit(keep)).bitwiseOR(F.lit(mark)), rest, distance // 2).alias("variant")))
        side = reduce(DataFrame.unionByName, emitted)
        sides.append(side.select("variant", F.col("bits").alias(f"bits{odd}"), F.col("component").alias(f"group{odd}")))
    apart = F.bit_count(F.col("bits0").bitwiseXOR(F.col("bits1")))
    return (sides[0].join(sides[1], "variant").where((F.col("group0") != F.col("group1")) & (apart == distance))
            .select(F.col("group0").alias("a"), F.col("group1").alias("b")).distinct())


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask
