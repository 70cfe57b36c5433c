"""Byte-level BPE encoding and decoding as a tree reduction over the halves of a text.

Encodings form a monoid: two neighbouring texts' tokens can be joined into those of the whole
text. Joining rests on one property of the split pattern: none of its alternatives matches a
white-space character after another kind of character. Where a non-space is followed by a
space, one match therefore ends and the next begins, whatever stands further away, so tokens
on the far side of such a place are final. A join re-encodes only what lies between the
nearest such places on either side of the seam.
"""

from __future__ import annotations

import base64
import hashlib
import os

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lavka.llm.tables import per_text

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LEAF_CHARS = 16_384


def read_ranks(spark: SparkSession, path: str) -> dict[bytes, int]:
    """The vocabulary of a ``.tiktoken`` file: one base64 token and its rank per line."""
    if os.path.exists(path):
        with open(path, encoding="ascii") as file:
            lines = file.read().splitlines()
    else:
        lines = [r[0] for r in spark.read.text(path).collect()]
    return {base64.b64decode(token): int(rank) for token, rank in (x.split() for x in lines if x)}


class TreeCodec:
    """Encodes a text by halves and decodes ids by halves."""

    def __init__(self, ranks: dict[bytes, int], leaf_chars: int = LEAF_CHARS):
        self.leaf_chars = leaf_chars
        self.base = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.lengths = np.zeros(max(ranks.values()) + 1, np.int64)
        for token, rank in ranks.items():
            self.lengths[rank] = len(token)

    def encode(self, text: str) -> np.ndarray:
        return self._encode(text, 0, len(text))

    def _encode(self, text: str, start: int, end: int) -> np.ndarray:
        if end - start <= self.leaf_chars:
            return self.base.encode_to_numpy(text[start:end], disallowed_special=())
        middle = (start + end) // 2
        return self._join(text, start, middle, end, self._encode(text, start, middle), self._encode(text, middle, end))

    def _join(self, text: str, start: int, middle: int, end: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The tokens of text[start:end] from those of its halves."""
        a, b = _last_break(text, start, middle), _first_break(text, middle, end)
        window = self.base.encode_to_numpy(text[a:b], disallowed_special=())
        keep = len(left) - self._tokens_of(left[::-1], len(text[a:middle].encode()))
        drop = self._tokens_of(right, len(text[middle:b].encode()))
        return np.concatenate((left[:keep], window, right[drop:]))

    def _tokens_of(self, ids: np.ndarray, n_bytes: int) -> int:
        """How many leading tokens make up exactly ``n_bytes``."""
        return int(np.searchsorted(np.cumsum(self.lengths[ids[:n_bytes]]), n_bytes)) + 1 if n_bytes else 0

    def decode(self, ids: np.ndarray) -> bytes:
        if len(ids) <= self.leaf_chars:
            return self.base.decode_bytes(ids.tolist())
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])


def _is_break(text: str, at: int) -> bool:
    return text[at] in " \t\n\r" and not text[at - 1].isspace()


def _last_break(text: str, start: int, middle: int) -> int:
    """The last place before ``middle`` where a match always ends, or ``start``."""
    return next((i for i in range(middle - 1, start, -1) if _is_break(text, i)), start)


def _first_break(text: str, middle: int, end: int) -> int:
    """The first place after ``middle`` where a match always ends, or ``end``."""
    return next((i for i in range(middle + 1, end) if _is_break(text, i)), end)


def encode(docs: DataFrame, ranks: dict[bytes, int], text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row per row of ``docs``: its id and ``ids``, the token ids of the whole text.

    A NULL text has no tokens, like an empty one.
    """
    return _code(docs, ranks, text, key, "ids array<int>",
                 lambda codec, texts: [pa.array([codec.encode(x).astype(np.int32) for x in texts], pa.list_(pa.int32()))])


def decode(tokens: DataFrame, ranks: dict[bytes, int], ids: str = "ids", key: str = "doc_id") -> DataFrame:
    """One row per row of ``tokens``: its id and ``data``, the bytes that the ids stand for.

    NULL ids give no bytes. Ids that the vocabulary lacks fail the job.
    """
    return _code(tokens, ranks, ids, key, "data binary",
                 lambda codec, rows: [pa.array([codec.decode(np.array(x or (), np.uint32)) for x in rows], pa.binary())])


def encode_and_check(docs: DataFrame, ranks: dict[bytes, int], text: str = "text", key: str = "doc_id",
                     with_ids: bool = False) -> DataFrame:
    """Encode every whole text, decode the ids again and return digests of both.

    ``n_tokens``, ``ids_sha256`` (of the ids as little-endian unsigned 32-bit integers) and
    ``decoded_sha256`` (of the decoded bytes) are computed beside each other in one pass, so
    the ids of a large collection need not be written to be checked. ``with_ids`` adds them.
    """
    def digests(codec, texts):
        n, encoded, decoded, kept = [], [], [], []
        for x in texts:
            ids = codec.encode(x).astype("<u4")
            n.append(len(ids))
            encoded.append(hashlib.sha256(ids.tobytes()).hexdigest())
            decoded.append(hashlib.sha256(codec.decode(ids)).hexdigest())
            if with_ids:
                kept.append(ids.view(np.int32))
        columns = [pa.array(n, pa.int64()), pa.array(encoded, pa.string()), pa.array(decoded, pa.string())]
        return columns + [pa.array(kept, pa.list_(pa.int32()))] * with_ids

    return _code(docs, ranks, text, key, "n_tokens long, ids_sha256 string, decoded_sha256 string" + ", ids array<int>" * with_ids, digests)


def _code(df: DataFrame, ranks, column: str, key: str, schema: str, columns) -> DataFrame:
    shared = df.sparkSession.sparkContext.broadcast(ranks)
    is_text = df.schema[column].dataType.typeName() == "string"

    def run(batches):
        codec = None
        for batch in batches:
            codec = codec or TreeCodec(shared.value)
            values = batch["value"].to_pylist()
            found = columns(codec, [x or "" for x in values] if is_text else values)
            yield pa.RecordBatch.from_arrays([batch[key], *found], names=[key, *(x.split()[0] for x in schema.split(", "))])

    return per_text(df.select(F.col(key).cast("long").alias(key), F.col(column).alias("value")), run, f"`{key}` long, {schema}")
