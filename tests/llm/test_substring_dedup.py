import random

import numpy as np
import pyarrow as pa

from lavka.llm import substring_dedup
from lavka.llm.windows import Windows


def _plain(rows, width):
    """Every window of every document looked up in a dictionary."""
    first, out = {}, []
    for i, text in rows:
        words = (text or "").encode().split()
        for at in range(len(words) - width + 1):
            window = tuple(words[at:at + width])
            if i is not None:
                first[window] = min(first.get(window, i), i)
    for i, text in rows:
        words, gone = (text or "").encode().split(), set()
        for at in range(len(words) - width + 1):
            if i is not None and first[tuple(words[at:at + width])] < i:
                gone |= set(range(at, at + width))
        kept = b" ".join(w for k, w in enumerate(words) if k not in gone).decode()
        out.append((i, None if text is None else kept, len(words), len(gone)))
    return out


def _sorted(rows):
    return sorted(map(tuple, rows), key=repr)


def test_matches_plain_python(spark):
    rng = random.Random(5)
    passages = [" ".join(rng.choice("abcdefgh") * rng.randrange(1, 3) for _ in range(40)) for _ in range(5)]  # invented texts
    rows = [(None, passages[0]), (None, passages[0]), (0, None), (-1, ""), (1, " \n\t "), (2, "é x " * 3000), (3, "é x " * 40), (4, "é x " * 4)]
    rows += [(5, passages[1]), (5, passages[2]), (6, passages[1] + " " + passages[2]), (6, passages[3]), (6, passages[3])]
    for i in range(7, 300):
        words = " ".join(rng.choice(passages) for _ in range(rng.randrange(1, 4))).split(" ")
        start = rng.randrange(len(words))
        rows.append((i, f"{i} " + rng.choice(["\n", "  ", " "]).join(words[start:start + rng.randrange(60)])))
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, hash string, n_words int").repartition(7)
    for width in (13, 4, 1):
        found = substring_dedup.remove_repeated(docs, window_words=width)
        assert found.columns == ["doc_id", "text", "hash", "n_words", "n_removed"]
        assert _sorted(found.select("doc_id", "text", "n_words", "n_removed").collect()) == _sorted(_plain(rows, width))


def test_empty_table(spark):
    assert substring_dedup.remove_repeated(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_equal_hashes_mean_equal_words():
    rng = random.Random(6)
    texts = [None, "", " ", "a", "a\x00", "\x00a", "ab ba", "ba ab"] + ["".join(rng.choice("ab \n\x00é") for _ in range(rng.randrange(80))) for _ in range(2000)]
    array = pa.array(["other"] + texts)[1:]
    windows, words = Windows(array), [(t or "").encode().split() for t in texts]
    assert np.diff(windows.first).tolist() == [len(w) for w in words]
    flat = [w for own in words for w in own]
    for width in (1, 2, 5):
        hashes, names = windows.hashes(width) if width > 1 else windows.words, [tuple(flat[i:i + width]) for i in range(len(flat) - width + 1)]
        assert len(set(zip(hashes.tolist(), names, strict=True))) == len(set(hashes.tolist())) == len(set(names))
