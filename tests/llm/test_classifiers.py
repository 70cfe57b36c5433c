"""Held-out accuracy on invented texts, and odd inputs."""

import random

from pyspark.sql import functions as F

from lavka.llm import language_id, quality_classifier, secret_scan

DRAW = random.Random(8)
SYLLABLES = {"aa": ["lo", "mi", "ra", "tu"], "bb": ["sch", "ung", "ein", "tz"], "cc": ["é", "eau", "oui", "ç"]}


def prose(language, words=60):
    return " ".join("".join(DRAW.choices(SYLLABLES[language], k=DRAW.randint(1, 4))) for _ in range(words)) + "."


def test_languages_of_unseen_texts(spark, odd_docs, no_docs):
    rows = [(i, prose(k), k) for i, k in enumerate(["aa", "bb", "cc"] * 60)]
    docs = spark.createDataFrame([*rows, (999, "ra mi lo", None)], "doc_id long, text string, lang string")
    model = language_id.train(docs.where("doc_id % 3 <> 0 or doc_id < 90"), texts_per_language=40)
    found = {r["doc_id"]: r for r in language_id.identify(docs, model).collect()}
    assert all(found[i]["lang_pred"] == k for i, _, k in rows)
    assert all(0 <= r["score"] <= 1 for r in found.values())
    odd = language_id.identify(odd_docs, model).collect()
    assert len(odd) == odd_docs.count()
    assert {r["lang_pred"] for r in odd if r["doc_id"] in (0, 1, 2, 7)} == {"und"}
    assert language_id.identify(no_docs, model).count() == 0
    untaught = language_id.train(odd_docs.where("lang is null"))
    assert {r["lang_pred"] for r in language_id.identify(odd_docs, untaught).collect()} == {"und"}


def test_quality_of_unseen_texts(spark, odd_docs, no_docs):
    junk = [lambda: " ".join(f"{w}$$$" for w in prose("aa").split()), lambda: "mira " * 80, lambda: prose("aa").upper()]
    rows = [(i, junk[i % 3]() if i % 4 == 0 else prose("aa", DRAW.randint(20, 90)), int(i % 4 > 0)) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int")
    model = quality_classifier.train(docs.where("doc_id < 250"))
    assert model.weights
    rated = quality_classifier.score(docs.where("doc_id >= 250"), model).collect()
    assert sum(r["predicted"] == int(r["doc_id"] % 4 > 0) for r in rated) > 0.97 * len(rated)
    odd = quality_classifier.score(odd_docs, model).collect()
    assert len(odd) == odd_docs.count() and all(0 <= r["score"] <= 1 for r in odd)
    assert quality_classifier.score(no_docs, model).count() == 0
    only_good = quality_classifier.train(docs.where("label = 1"))
    assert quality_classifier.score(docs, only_good).agg(F.min("score")).first()[0] > 0.99


def test_secrets_among_false_findings(spark, odd_docs, no_docs):
    """The keys are random characters made up for this test."""
    rows = []
    for i in range(300):
        key = "".join(DRAW.choices("ABCDEFGHJKLMNPQRSTUVWXYZ23456789", k=24))
        other = "".join(DRAW.choices("0123456789", k=16)) if i % 4 else "miratulo" * 3
        rows.append((i, f"{prose('aa', 20)} {key if i % 2 else other} {prose('aa', 20)}", "notes.txt"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    lexicon = secret_scan.learn_lexicon(docs)
    found = secret_scan.candidates(docs, lexicon)
    labelled = found.where("doc_id < 200").withColumn("label", (F.col("doc_id") % 2).cast("int"))
    kept = secret_scan.scan(found.where("doc_id >= 200"), secret_scan.train(labelled))
    assert sorted({r["doc_id"] for r in kept.collect()}) == list(range(201, 300, 2))
    assert secret_scan.train(labelled.where("label = 1")) is None
    assert secret_scan.scan(found, None).count() == found.count()
    assert secret_scan.candidates(no_docs, lexicon).count() == 0
    assert secret_scan.scan(secret_scan.candidates(odd_docs, lexicon), None).count() == 0
