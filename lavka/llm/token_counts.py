"""Token counts by the whole-token shortcut.

Most words of a text are tokens themselves. A vocabulary entry that encodes alone to just
itself is proved once, offline; a pre-token that equals such an entry counts as one token
without being merged, and only the other pre-tokens are merged.
"""

from __future__ import annotations

import json
import os
from functools import cache

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lavka.llm.byte_bpe import SPLIT_PATTERN
from lavka.llm.tables import per_text

# Counts of recent words each worker remembers, about 40 MB; when full it starts afresh.
REMEMBERED = 250_000


@cache
def _byte_of() -> dict[str, int]:
    """Byte-level vocabularies write each byte as a printable character; this maps them back.

    Printable Latin-1 characters stand for themselves, the other bytes for 256, 257 and so on.
    """
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(rest)}


def read_vocabulary(spark: SparkSession, path: str) -> dict:
    """What counting needs of a byte-level BPE ``tokenizer.json``: merge order and special strings."""
    if os.path.exists(path):
        with open(path, encoding="utf-8") as file:
            found = json.load(file)
    else:
        found = json.loads(spark.read.text(path, wholetext=True).first()[0])
    as_bytes = lambda x: bytes(map(_byte_of().__getitem__, x))
    order = {bytes([b]): b for b in range(256)}
    for merge in found["model"]["merges"]:
        a, b = merge.split(" ") if isinstance(merge, str) else merge
        order.setdefault(as_bytes(a + b), len(order))
    return {"order": order, "special": [x["content"] for x in found["added_tokens"]]}


class TokenCounter(dict):
    """Token counts by word; a missing word is split, looked up and, where needed, merged."""

    def __init__(self, vocabulary: dict):
        super().__init__()
        self.special = regex.compile("|".join(map(regex.escape, sorted(vocabulary["special"], key=len, reverse=True))) or r"(?!)")
        self.pieces = regex.compile(SPLIT_PATTERN).findall
        self.merge = tiktoken.Encoding("order", pat_str=SPLIT_PATTERN, mergeable_ranks=vocabulary["order"],
                                       special_tokens={})._encode_single_piece
        self.whole = whole_tokens(vocabulary["order"], self.merge)

    def __missing__(self, word: str) -> int:
        n = sum(1 if x in self.whole else len(self.merge(x)) for x in self.pieces(word))
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = n
        return n

    def count(self, text: str) -> int:
        """Tokens of a whole text; each special string in it is one token."""
        if (n := len(self.special.findall(text))) == 0:
            return self._ordinary(text)
        return n + sum(map(self._ordinary, self.special.split(text)))

    def _ordinary(self, text: str) -> int:
        # A match always ends before a space that follows another kind of character, so words
        # split at such spaces can be counted apart. Texts with other spaces are split whole.
        if not text:
            return 0
        if text[0] == " " or _SPACE_RUN.search(text):
            return sum(1 if x in self.whole else len(self.merge(x)) for x in self.pieces(text))
        first, *rest = text.split(" ")
        return self[first] + sum(map(self.__getitem__, map(" ".__add__, rest)))


_SPACE_RUN = regex.compile(r"\s ")


def whole_tokens(order: dict[bytes, int], merge) -> frozenset[str]:
    """The vocabulary strings that alone encode to exactly one token."""
    found = []
    for token in order:
        try:
            word = token.decode()
        except UnicodeDecodeError:  # part of a character, never a pre-token
            continue
        if len(merge(word)) == 1:
            found.append(word)
    return frozenset(found)


def count_tokens(docs: DataFrame, vocabulary: dict, limit: int = 1024, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row per row of ``docs``: its id, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit``.

    ``over_limit`` is true above ``limit`` tokens. A NULL text counts as empty: no bytes, no tokens.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches):
        counter = None
        for batch in batches:
            counter = counter or TokenCounter(shared.value)
            n = pa.array([counter.count(x or "") for x in batch["text"].to_pylist()], pa.int64())
            yield pa.RecordBatch.from_arrays([batch[key], batch["n_bytes"], n], names=[key, "n_bytes", "n_tokens"])

    source = docs.select(F.col(key).cast("long").alias(key), F.col(text).alias("text"),
                         F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"))
    return per_text(source, run, f"`{key}` long, n_bytes long, n_tokens long").withColumn("over_limit", F.col("n_tokens") > limit)
