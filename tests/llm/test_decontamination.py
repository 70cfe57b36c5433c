import random

import numpy as np
import pytest

from lavka.llm import decontamination as dc

DRAW = random.Random(6)
WORDS = [f"{a}{b}{c}" for a in "bdfgklm" for b in "aeiou" for c in "nrst"]


def prose(n):
    return [DRAW.choice(WORDS) for _ in range(n)]


def changed(words, edits):
    words = list(words)
    for _ in range(edits):
        at = DRAW.randrange(len(words))
        other = DRAW.choice(WORDS)
        words[at:at + 1] = DRAW.choice([[other], [], [words[at], other]])
    return words


def test_edit_distance_to_the_best_stretch():
    for _ in range(500):
        a, b = ([DRAW.randrange(4) for _ in range(n)] for n in (DRAW.randint(1, 80), DRAW.randint(0, 90)))
        row = [0] * (len(b) + 1)
        for i, x in enumerate(a, 1):
            new = [i]
            for j, y in enumerate(b, 1):
                new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
            row = new
        assert dc.edits_to_find(np.array(a, np.uint64), np.array(b, np.uint64)) == min(row)


@pytest.fixture(scope="module")
def planted(spark):
    """Invented items, and documents that hold them with up to a fifth of their words changed."""
    items = [prose(DRAW.randint(15, 60)) for _ in range(40)]
    docs, holds = [], {}
    for i in range(600):
        body = prose(DRAW.randint(0, 400))
        if i % 3 == 0:
            item = DRAW.randrange(len(items))
            edits = DRAW.randint(0, len(items[item]) // 5)
            at = DRAW.randint(0, len(body))
            body[at:at] = changed(items[item], edits)
            holds[i] = item
        docs.append((i, ", ".join(body).title()))
    return (spark.createDataFrame(docs, "doc_id long, text string"),
            spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)], "item_id long, text string"), holds)


def test_planted_items_are_found_and_nothing_else(planted):
    docs, items, holds = planted
    found = {r["doc_id"]: r["item_id"] for r in dc.contaminated(docs, items).collect()}
    assert set(found.items()) <= set(holds.items())
    assert len(found) >= 0.97 * len(holds)
    clean = {r["doc_id"] for r in dc.without_contaminated(docs, items).collect()}
    assert clean == set(range(600)) - set(found)


def test_several_passes_find_the_same(planted, monkeypatch):
    docs, items, _ = planted
    once = sorted(r[:2] for r in dc.contaminated(docs, items).where("edits = 0").collect())
    monkeypatch.setattr(dc, "ITEMS_PER_PASS", 15)
    assert sorted(r[:2] for r in dc.contaminated(docs, items).where("edits = 0").collect()) == once


def test_odd_inputs(spark, odd_docs, no_docs):
    items = spark.createDataFrame([(1, None), (2, ""), (3, "too short"), (None, " ".join(["word"] * 20))], "item_id long, text string")
    found = dc.contaminated(odd_docs, items).collect()
    assert [(r["doc_id"], r["item_id"]) for r in found] == [(6, None)]
    assert dc.without_contaminated(odd_docs, items).columns == odd_docs.columns
    assert dc.contaminated(no_docs, items).count() == 0
    assert dc.contaminated(odd_docs, items.limit(0)).count() == 0


def test_short_items_are_found_word_for_word(spark):
    items = spark.createDataFrame([(1, "Which river is longest?"), (2, "which river is longest"), (3, "Basalt"), (4, "...")], "item_id long, text string")
    texts = ["Say: which river, is LONGEST today", "which river was longest", "grey basalt and basalt", "which river", "is longest", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert sorted(tuple(r) for r in dc.contaminated(docs, items).collect()) == [(0, 1, 0, 4), (0, 2, 0, 4), (2, 3, 0, 1)]
    assert sorted(r["doc_id"] for r in dc.without_contaminated(docs, items, min_words=1).collect()) == [1, 3, 4, 5]
    assert dc.without_contaminated(docs, items).count() == 6  # so few words show no leak


def test_every_allowed_edit_is_found(spark):
    """Copies with as many edits as allowed, compared with the edit distance of every pair."""
    items = [prose(n) for n in [*range(5, 30), 48, 60, 100] for _ in range(8)]
    docs = [prose(DRAW.randint(0, 9)) + changed(x, len(x) // 5) + prose(DRAW.randint(0, 9)) for x in items]
    found = {(r["doc_id"], r["item_id"]): r["edits"] for r in dc.contaminated(*(
        spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(rows)], f"{key} long, text string")
        for rows, key in ((docs, "doc_id"), (items, "item_id")))).collect()}
    coded = {w: i for i, w in enumerate({w for x in docs + items for w in x}, 1)}
    hashed = [[np.array([coded[w] for w in x], np.uint64) for x in rows] for rows in (docs, items)]
    real = {(d, i): n for d, x in enumerate(hashed[0]) for i, item in enumerate(hashed[1]) if (n := dc.edits_to_find(item, x)) <= len(item) // 5}
    assert found.keys() <= real.keys() and len(found) >= 0.98 * len(real)


def test_scripts_without_spaces(spark):
    texts = {}
    for n, first in enumerate((0x4E00, 0x3042, 0x0E01)):  # random characters, not real sentences
        texts[n] = "".join(chr(first + DRAW.randrange(40)) for _ in range(30))
    items = spark.createDataFrame(list(texts.items()), "item_id long, text string")
    around = "".join(chr(0x5000 + i) for i in range(50))
    docs = spark.createDataFrame([(i, f"{around}{x[:12]}，{x[12:20]}{around[0]}{x[21:]}{around}") for i, x in texts.items()] + [(9, around)],
                                 "doc_id long, text string")
    assert sorted(tuple(r) for r in dc.contaminated(docs, items).collect()) == [(i, i, 1, 30) for i in texts]


def test_frequent_words_alone_make_no_candidates(monkeypatch):
    """Items and a long text that share only 200 frequent words; every other word is rare."""
    draw = random.Random(2)

    def text(pairs):
        return " ".join(f"frequent{draw.randrange(200)} rare{draw.randrange(10**6)}" for _ in range(pairs))

    items = dc.Benchmark([(i, text(15)) for i in range(50)], similarity=0.8, recall=0.99)
    words, _ = dc.word_hashes(np.frombuffer(text(10_000).encode(), np.uint8))
    compared, compare = [], dc.edits_to_find
    monkeypatch.setattr(dc, "edits_to_find", lambda *pair: compared.append(pair) or compare(*pair))
    assert items.search(words, np.zeros(len(words), np.int64), np.array([0, len(words)])) == {}
    assert len(compared) < 10


def test_items_of_one_or_two_words_repeated(spark):
    texts = ["stone " * 12, "stone water " * 7, "stone " * 15 + "grey water"]
    items = spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")
    docs = spark.createDataFrame([(i, f"so they sang {x} and left") for i, x in enumerate(texts)], "doc_id long, text string")
    found = {tuple(r)[:3] for r in dc.contaminated(docs, items).collect()}
    assert {(i, i, 0) for i in range(3)} <= found
