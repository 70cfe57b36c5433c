"""Benchmark passages inside documents, found even where words were changed, added or left out.

Texts are compared as sequences of words, without case or punctuation. A random walk (the CGK
embedding) reads a window of words and at each step either stays on its word or moves on, as a
random bit of that word says; two windows at a small edit distance then agree at most steps.
Each sampling of a few steps gives a key, and a document window that shares a key with a window
of a benchmark item is a candidate. Walks and samplings are repeated until edited copies of the
items themselves are found at the wanted rate. Each candidate is verified by its exact edit
distance. Items too short for an edit are looked up as they are, at every word.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lavka.llm.tables import UNSPACED, fields, per_text, stored

MAX_WINDOW_WORDS = 32
SAMPLED_STEPS = 5
SAMPLINGS_PER_WALK = 4
# Different words that a key of an item must read. A walk can stay on one word for long; a key that reads
# only a frequent word would make nearly every text a candidate for nearly every item.
TELLING_WORDS = 3
# Walks tried first; more are added while edited copies are missed.
WALKS = 8
MOST_WALKS = 64
# Edited copies that measure the recall.
TRIALS = 600
# A document that holds a shorter item is reported, but not removed: a few common words show no leak.
REMOVING_WORDS = 8
# Items searched in one pass over the documents; about 20 MB of keys in every task.
ITEMS_PER_PASS = 10_000
# Bytes of text worked on at once.
BLOCK_BYTES = 1 << 21

_rng = np.random.default_rng(7)
_BYTE = _rng.integers(1, 1 << 63, 256, np.uint64) | np.uint64(1)
_POWER = np.multiply.accumulate(np.full(256, 0x9E3779B97F4A7C15, np.uint64))
_IN_WORD = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
_BYTE[~_IN_WORD] = 0
# A character of a script without spaces, or punctuation that such scripts use.
_APART = f"([{UNSPACED}])|[\u3000-\u3004\u3008-\u3020\u3030\u30fb\uff01-\uff0f\uff1a-\uff20\uff3b-\uff40\uff5b-\uff65]"


def comparable(texts: pa.Array) -> pa.Array:
    """The texts in lower case as UTF-8, with every character of a script without spaces as a word of its own."""
    return pc.replace_substring_regex(pc.utf8_lower(pc.fill_null(texts, "")), _APART, r" \1 ").cast(pa.binary())


def word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and start of every word in lower-cased UTF-8; words are runs of letters, digits and non-ASCII."""
    inside = _IN_WORD.take(data)
    starts = np.flatnonzero(inside & np.concatenate(([True], ~inside[:-1]))) if len(data) else np.empty(0, np.int64)
    if not len(starts):
        return np.empty(0, np.uint64), starts
    place = np.arange(len(data), dtype=np.int32)
    place[starts[0]:] -= np.repeat(starts.astype(np.int32), np.diff(np.append(starts, len(data))))
    np.bitwise_and(place, 255, out=place)
    sums = _BYTE.take(data)
    sums *= _POWER.take(place)
    return _mixed(np.add.reduceat(sums, starts)), starts


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


class Sampler:
    """Keys of word windows: ``SAMPLINGS_PER_WALK`` samplings of each of several random walks."""

    def __init__(self, window: int, walks: int):
        rng = np.random.default_rng(11)
        self.window, self.steps = window, 2 * window
        self.plans = [[np.sort(rng.choice(self.steps, min(SAMPLED_STEPS, self.steps), replace=False)) for _ in range(SAMPLINGS_PER_WALK)]
                      for _ in range(walks)]

    def keys(self, words: np.ndarray, starts: np.ndarray):
        """For each sampling, the keys of the windows that begin at ``starts``, and the words that each key reads."""
        padded = np.append(words, np.zeros(self.steps + 1, np.uint64))
        for walk, plans in enumerate(self.plans):
            bits = _mixed(padded * np.uint64(2 * walk + 3))
            at, seen = starts.copy(), {}
            wanted = {int(s) for plan in plans for s in plan}
            for step in range(max(wanted) + 1):
                if step in wanted:
                    seen[step] = padded[at]
                at += ((bits[at] >> np.uint64(step)) & np.uint64(1)).view(np.int64)
            for n, plan in enumerate(plans):
                key = np.full(len(starts), walk * SAMPLINGS_PER_WALK + n + 1, np.uint64)
                for step in plan:
                    key = _mixed(key ^ seen[int(step)])
                yield key, [seen[int(step)] for step in plan]


def edits_to_find(item: np.ndarray, text: np.ndarray) -> int:
    """The smallest number of word edits that turn the item into some stretch of the text.

    Works on all words of the item at once: bits mark where a column of the edit table rises or falls.
    """
    n = len(item)
    everywhere, last = (1 << n) - 1, 1 << (n - 1)
    where: dict[int, int] = {}
    for i, word in enumerate(item.tolist()):
        where[word] = where.get(word, 0) | 1 << i
    up, down, score = everywhere, 0, n
    best = n
    for word in text.tolist():
        equal = where.get(word, 0)
        carried = (((equal & up) + up) ^ up) | equal | down
        rise, fall = down | ~(carried | up) & everywhere, up & carried
        score += bool(rise & last) - bool(fall & last)
        rise, fall = rise << 1 & everywhere, fall << 1 & everywhere
        up, down = fall | ~(carried | rise) & everywhere, rise & carried
        best = min(best, score)
    return best


class ItemIndex:
    """Items of similar length, by number, with the keys of all their windows."""

    def __init__(self, items: dict[int, tuple[np.ndarray, int]], recall: float):
        self.items = items
        # Somewhat shorter than the shortest item, so that a window that begins a few words late still fits.
        self.window = min(MAX_WINDOW_WORDS, min(len(words) for words, _ in items.values()) * 2 // 3)
        self.stride = max(1, self.window // 4)
        walks = WALKS
        self._index(walks)
        while (enough := self._walks_for(recall)) is None:
            walks *= 2
            if walks > MOST_WALKS:
                raise ValueError(f"{MOST_WALKS} walks do not find edited items at the rate {recall}")
            self._index(walks)
        self._index(enough)

    def _index(self, walks: int) -> None:
        self.sampler = Sampler(self.window, walks)
        listed = {i: words.tolist() for i, (words, _) in self.items.items()}
        places = [(i, at) for i, (words, _) in self.items.items() for at in range(0, len(words) - self.window // 2)]
        joined = np.concatenate([np.append(words, np.zeros(self.sampler.steps, np.uint64)) for words, _ in self.items.values()])
        first = dict(zip(self.items, np.cumsum([0] + [len(words) + self.sampler.steps for words, _ in self.items.values()]).tolist(), strict=False))
        # A window of fewer different words has no better keys; one that overhangs the end counts as the last whole one.
        needed = np.array([min(TELLING_WORDS, len(set(words[min(at, len(words) - self.window):at + self.window])))
                           for words, at in ((listed[i], at) for i, at in places)])
        keys, own = [], []
        for key, read in self.sampler.keys(joined, np.array([first[i] + at for i, at in places], np.int64)):
            telling = np.count_nonzero(np.diff(np.sort(read, axis=0), axis=0), axis=0) + 1 >= needed
            keys.append(key[telling]), own.append(np.array(places, np.int32)[telling])
        keys, own = np.concatenate(keys), np.concatenate(own)
        order = np.argsort(keys, kind="stable")
        self.keys, self.place = keys[order], own[order]
        self.sieve = np.zeros(1 << 20, bool)
        self.sieve[self.keys >> np.uint64(44)] = True

    def _walks_for(self, recall: float) -> int | None:
        """The fewest walks that find copies with all allowed edits at the rate ``recall``; None if these do not."""
        rng = np.random.default_rng(5)
        found = np.zeros(len(self.sampler.plans), np.int64)
        for i in rng.choice(list(self.items), TRIALS).tolist():
            words, most = self.items[i]
            copy = words.tolist()
            for _ in range(most):
                at, other = int(rng.integers(len(copy))), int(rng.integers(1, 1 << 62, dtype=np.uint64))
                copy[at:at + 1] = ([other], [], [copy[at], other])[int(rng.integers(3))]  # changed, left out or added
            lead = int(rng.integers(self.stride))
            # Other words follow, as in a document; otherwise the ends would match by their padding.
            around = rng.integers(1, 1 << 62, lead + self.sampler.steps, np.uint64).tolist()
            text = np.array([*around[:lead], *copy, *around[lead:]], np.uint64)
            hit = [any(self.place[k][0] == i for k, _ in self._matches(key, np.arange(len(key))))
                   for key, _ in self.sampler.keys(text, np.arange(0, len(text), self.stride))]
            walks = np.flatnonzero(hit) // SAMPLINGS_PER_WALK
            if len(walks):
                found[walks[0]:] += 1
        enough = np.flatnonzero(found >= recall * TRIALS)
        return int(enough[0]) + 1 if len(enough) else None

    def _matches(self, keys: np.ndarray, rows: np.ndarray):
        """``(index entry, row)`` for every key that the index holds."""
        near = np.flatnonzero(self.sieve[keys >> np.uint64(44)])
        low, high = (np.searchsorted(self.keys, keys[near], side) for side in ("left", "right"))
        for row, a, b in zip(rows[near].tolist(), low.tolist(), high.tolist(), strict=True):
            for entry in range(a, b):
                yield entry, row

    def search(self, words: np.ndarray, document: np.ndarray, bounds: np.ndarray, found: dict[tuple[int, int], int]) -> None:
        """Add the edits by (document, item) to ``found``."""
        starts, tried = np.arange(0, len(words), self.stride), set()
        for keys, _ in self.sampler.keys(words, starts):
            for entry, start in self._matches(keys, starts):
                item, offset = self.place[entry].tolist()
                doc = int(document[start])
                if (start - offset, item) in tried:
                    continue
                tried.add((start - offset, item))
                own, most = self.items[item]
                begin = max(int(bounds[doc]), start - offset - most)
                end = min(int(bounds[doc + 1]), start - offset + len(own) + most)
                edits = edits_to_find(own, words[begin:end])
                if edits <= min(most, found.get((doc, item), most)):
                    found[doc, item] = edits


class Benchmark:
    """The items' words, and indexes to search for them."""

    def __init__(self, items: list[tuple[int, str]], similarity: float, recall: float):
        self.items: list[tuple[int, np.ndarray]] = []
        self.exact: dict[int, dict[int, list[int]]] = {}  # items that allow no edit, by number of words and key
        edited = []
        for (item_id, _), text in zip(items, comparable(pa.array([x for _, x in items], pa.string())).to_pylist(), strict=True):
            words = word_hashes(np.frombuffer(text, np.uint8))[0]
            most = math.floor(len(words) * (1 - similarity) + 1e-9)
            if most:
                edited.append((len(words), len(self.items), (words, most)))
            elif len(words):
                self.exact.setdefault(len(words), {}).setdefault(int(_sequences(words, len(words))[0]), []).append(len(self.items))
            self.items.append((item_id, words))
        # Items up to twice as long as the shortest share an index, so that short ones do not shorten the windows of others.
        groups: list[dict] = []
        shortest = 0
        for size, i, item in sorted(edited, key=lambda x: x[:2]):
            if not groups or (size >= 2 * shortest and shortest * 2 // 3 < MAX_WINDOW_WORDS):
                groups.append({})
                shortest = size
            groups[-1][i] = item
        self.indexes = [ItemIndex(group, recall) for group in groups]

    def search(self, words: np.ndarray, document: np.ndarray, bounds: np.ndarray) -> dict[tuple[int, int], int]:
        """Edits by (document, item) for the documents whose words lie one after another in ``words``."""
        found = self._word_for_word(words, document)
        for index in self.indexes:
            index.search(words, document, bounds, found)
        return found

    def _word_for_word(self, words: np.ndarray, document: np.ndarray) -> dict[tuple[int, int], int]:
        """The items that allow no edit, in every document."""
        found = {}
        for n, by_key in self.exact.items():
            if len(words) < n:
                continue
            keys = _sequences(words, n)
            known = np.sort(np.fromiter(by_key, np.uint64, len(by_key)))
            place = np.minimum(np.searchsorted(known, keys), len(known) - 1)
            hit = np.flatnonzero((known[place] == keys) & (document[:len(keys)] == document[n - 1:]))
            for pair in np.unique(document[hit].astype(np.int64) * len(known) + place[hit]).tolist():
                doc, key = divmod(pair, len(known))
                found |= {(doc, item): 0 for item in by_key[int(known[key])]}
        return found


def _sequences(words: np.ndarray, n: int) -> np.ndarray:
    """A key for every run of ``n`` words."""
    keys = words[:len(words) - n + 1]
    for k in range(1, n):
        keys = _mixed(keys * np.uint64(3) ^ words[k:len(words) - n + 1 + k])
    return keys


def contaminated(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8, recall: float = 0.99, text: str = "text",
                 key: str = "doc_id", item_text: str = "text", item_key: str = "item_id") -> DataFrame:
    """``(key, item_id, edits, item_words)`` for each benchmark item that a document contains.

    An item counts as contained if some stretch of the document is at most ``1 - similarity``
    of the item's words in edits away; an item of four words or fewer must stand word for word.
    NULL and empty texts contain nothing. In scripts without spaces every character is a word. A benchmark of any size is searched in
    passes of about 10,000 items. Repeated documents and items each give their own rows.
    """
    source = docs.select(F.col(key).cast("long").alias(key), F.col(text).alias("text"))

    def report(batch, found, items):
        rows, ids, edits, sizes = [], [], [], []
        for (row, item), n in sorted(found.items()):
            rows.append(row), ids.append(items[item][0]), edits.append(n), sizes.append(len(items[item][1]))
        return [batch[key].take(pa.array(rows, pa.int64())), pa.array(ids, pa.int64()), pa.array(edits, pa.int32()), pa.array(sizes, pa.int32())]

    parts = [_search(source, items, "text", f"`{key}` long, item_id long, edits int, item_words int", report)
             for items in _passes(benchmark, similarity, recall, item_text, item_key)]
    return reduce(DataFrame.unionByName, parts)


def without_contaminated(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8, recall: float = 0.99,
                         text: str = "text", item_text: str = "text", item_key: str = "item_id",
                         min_words: int = REMOVING_WORDS) -> DataFrame:
    """The rows of ``docs`` that contain no benchmark item of ``min_words`` or more, by the rules of ``contaminated``."""
    def clean(batch, found, items):
        keep = np.ones(batch.num_rows, bool)
        keep[[row for row, item in found if len(items[item][1]) >= min_words]] = False
        return batch.filter(pa.array(keep)).columns

    for items in _passes(benchmark, similarity, recall, item_text, item_key):
        docs = _search(docs, items, text, fields(docs, docs.columns), clean)
    return docs


def _passes(benchmark: DataFrame, similarity: float, recall: float, text: str, key: str) -> Iterator[Benchmark]:
    listed = stored(benchmark.select(F.col(key).cast("long").alias("item_id"), F.col(text).alias("text")), "benchmark")
    passes = max(1, math.ceil(listed.count() / ITEMS_PER_PASS))
    for n in range(passes):
        part = listed.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == n).collect()
        yield Benchmark([(r["item_id"], r["text"]) for r in part], similarity, recall)


def _search(docs: DataFrame, items: Benchmark, text: str, schema: str, columns) -> DataFrame:
    """``columns(batch, edits by (row, item), items)`` for every batch of ``docs``."""
    shared = docs.sparkSession.sparkContext.broadcast(items)

    def run(batches):
        own = shared.value
        for batch in batches:
            texts = comparable(batch[text])
            sizes = pc.binary_length(texts).to_numpy(zero_copy_only=False)
            found = {}
            for low, high in _runs(np.cumsum(sizes) // BLOCK_BYTES) if own.items else ():
                data = b"\n".join([*texts[low:high].to_pylist(), b""])
                words, at = word_hashes(np.frombuffer(data, np.uint8))
                bounds = np.searchsorted(at, np.cumsum([0, *(sizes[low:high] + 1)]))
                document = np.repeat(np.arange(high - low), np.diff(bounds))
                found |= {(low + doc, item): n for (doc, item), n in own.search(words, document, bounds).items()}
            yield pa.RecordBatch.from_arrays(columns(batch, found, own.items), names=names)

    names = StructType.fromDDL(schema).names
    return per_text(docs, run, schema)


def _runs(values: np.ndarray) -> Iterator[tuple[int, int]]:
    """(start, end) of each run of equal values."""
    ends = [*(np.flatnonzero(np.diff(values)) + 1).tolist(), len(values)] if len(values) else []
    return zip([0, *ends[:-1]], ends, strict=True) if ends else iter(())
