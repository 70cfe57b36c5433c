"""The secret scan on made-up keys and passwords; none of them opens anything."""

import random
import re

from lavka.llm import secret_scan
from lavka.llm.jobs import secret_scan_job
from tests.conftest import data_dir


def test_known_formats_are_found_and_numbers_left_alone(spark):
    folder = data_dir("sf0.01")
    found = {(r["doc_id"], r["start"]) for r in secret_scan_job(spark, folder).collect()}
    pattern = re.compile(r'AKIA[A-Z2-7]{16}|(?<=password=)[0-9a-f]{12,}|(?<=token = ")[0-9a-f]{12,}')
    rows = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    assert found == {(r["doc_id"], m.start()) for r in rows for m in pattern.finditer(r["text"] or "")}


def test_verdicts_on_findings_never_learned_from(spark):
    """Random keys against compound words and file names, learned on one half and judged on the other."""
    rng = random.Random(8)
    words = ["river", "stone", "garden", "letter", "window", "silver", "morning", "paper"]
    texts, secret = [], {}
    for i in range(600):
        secret[i] = i % 2 == 1
        key = "".join(rng.choice("abcdefghijkmnpqrstuvwxyzABCDEFGHJKLMNPQRSTUVWXYZ23456789") for _ in range(rng.randrange(20, 40)))
        name = "-".join(rng.choice(words) for _ in range(4)) + f"-{rng.randrange(2000, 2030)}"
        texts.append((i, " ".join(rng.choices(words, k=30)) + (f" secret = {key}" if secret[i] else f" see {name}"), "notes"))
    docs = spark.createDataFrame(texts, "doc_id long, text string, source string")
    found = secret_scan.candidates(docs, secret_scan.learn_lexicon(docs))
    labelled = found.where("doc_id < 300").selectExpr("*", "cast(doc_id % 2 as int) as label")
    judged = {r["doc_id"] for r in secret_scan.scan(found, secret_scan.train(labelled)).where("doc_id >= 300").collect()}
    right = sum((i in judged) == secret[i] for i in range(300, 600))
    assert right >= 0.97 * 300


def test_odd_documents(spark, odd_docs, no_docs):
    lexicon = secret_scan.learn_lexicon(no_docs)
    assert secret_scan.train(secret_scan.label_known_formats(secret_scan.candidates(no_docs, lexicon))) is None
    assert secret_scan.scan(secret_scan.candidates(odd_docs, lexicon), None).count() >= 0
