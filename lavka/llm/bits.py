"""A set of hashes in a fixed amount of memory, small enough to send to every task."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# 8 MB, whatever the input.
BITS = 1 << 26


def hashes_of(texts: pa.Array) -> np.ndarray:
    """What Spark's ``xxhash64`` gives for these texts, unsigned."""
    return np.fromiter((xxhash.xxh64_intdigest(x, 42) for x in texts.cast(pa.binary()).to_pylist()), np.uint64, len(texts))


@dataclass(frozen=True)
class BitFilter:
    """Holds every hash it was made of, and by chance some others: few while most of ``BITS`` are unset."""

    data: bytes

    @classmethod
    def of(cls, hashes: DataFrame) -> BitFilter:
        """From the column ``hash`` (long); Spark sets the bits, only the finished bitmaps are collected."""
        slot = F.pmod("hash", F.lit(BITS)) + 1
        parts = (hashes.select(slot.alias("slot")).groupBy(F.bitmap_bucket_number("slot").alias("part"))
                 .agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits")).toArrow())
        data = bytearray(BITS // 8)
        for part, own in zip(parts["part"].to_pylist(), parts["bits"].to_pylist(), strict=True):
            data[(part - 1) * len(own):part * len(own)] = own
        return cls(bytes(data))

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        """Whether each 64-bit hash may be in the set."""
        h = hashes.view(np.uint64)
        return np.frombuffer(self.data, np.uint8)[(h % BITS >> 3).astype(np.int64)] >> (h & 7).astype(np.uint8) & 1 == 1
