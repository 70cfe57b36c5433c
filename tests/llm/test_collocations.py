import random
import re
from collections import Counter, defaultdict

from lavka.llm import collocations


def _plain(rows, min_count, most):
    """The definition word for word, on Python integers."""
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for i in range(len(words)):
                for k in range(1, 6):
                    if i + k <= len(words):
                        counts[lang or "und"][tuple(words[i:i + k])] += 1
    out = []
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if a >= min_count and len(p) > 1}
        inside = {p[i:j] for p, a in frequent.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                  if j - i < len(p) and a >= f[p[i:j]]}
        found = []
        for p, a in frequent.items():
            if p not in inside:
                score, _, left, right = min((1000 * a * totals[lang] // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), left, right))
        out += [(lang, i + 1, p.decode(), -a, x, y, totals[lang], -s) for i, (s, a, p, x, y) in enumerate(sorted(found)[:most])]
    return sorted(out)


def test_matches_plain_python(spark):
    rng = random.Random(3)
    words = ["The", "the", "of", "a", "a\x01", "é", "É", "naïve x", "sea", "x y", "\x00", "z"]  # invented texts
    rows = [(None, "en"), ("", None), (" \t ,,\n", "en"), ("b " * 5000, "en"), ("never  seen\tbefore, ever", None)] * 3
    for i in range(400):
        parts = [rng.choice(words[:3 + i % 10]) for _ in range(rng.randrange(60))] + ["red", "as", "a", "rose"] * (i % 3)
        rows.append(("".join(w + rng.choice([" ", "  ", "\t", ", ", "\n"][:1 + 4 * (rng.random() < 0.2)]) for w in parts), rng.choice(["en", "de", None])))
    docs = spark.createDataFrame([(t, lang, 1, "x") for t, lang in rows], "text string, lang string, n int, phrase string").repartition(6)
    for min_count, most in ((10, 2000), (60, 7)):
        assert sorted(map(tuple, collocations.collocations(docs, min_count=min_count, phrases=most).collect())) == _plain(rows, min_count, most)


def test_one_phrase_and_none(spark):
    docs = spark.createDataFrame([("a b",), (None,)], "text string").selectExpr("text", "cast(null as int) as lang")
    assert collocations.collocations(docs).collect() == []
    assert collocations.collocations(docs.limit(0)).collect() == []
    found = collocations.collocations(docs, min_count=1).collect()
    assert [tuple(r) for r in found] == [("und", 1, "a b", 1, 1, 1, 2, 2000)]


def test_each_length_is_counted_once(spark, monkeypatch):
    """Frequent phrases stand in every part of the texts, so a second count would make a row for each phrase and part."""
    docs = spark.createDataFrame([("so it goes on and on", "en")] * 40, "text string, lang string").repartition(4)
    made, per_text = [], collocations.per_text
    monkeypatch.setattr(collocations, "per_text", lambda df, rows, schema: made.append(per_text(df, rows, schema)) or made[-1])
    found = collocations.collocations(docs, min_count=10).collect()
    assert {r["phrase"] for r in found} == {"so it goes on and", "it goes on and on"}
    assert [x.count() for x in made] == [4 * n for n in (5, 5, 4, 3, 2)]  # distinct sequences of 1 to 5 words, in 4 parts
