"""Search for secrets (keys, tokens, passwords) with a random forest that removes false findings.

A broad pattern finds candidates; a forest trained on labelled findings decides from a
candidate's length, its character transitions, how much of it is made of dictionary words, the
path of its document and the words before it.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass
from itertools import pairwise

import pyarrow as pa
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lavka.llm.tables import per_text, sampled, stored, text_of
from lavka.runtime import new_run_dir

# Runs of key characters that hold a digit, and longer ones without.
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_-]{12,}={0,2}")
_NAMING = re.compile(r"(?i)pass|pwd|secret|token|key|auth|cred|bearer")
_TEST_PATH = re.compile(r"(?i)test|example|sample|fixture|mock|demo")
FEATURES = ["length", "class_changes", "familiar_pairs", "dictionary_cover", "digits", "test_path", "named", "assigned", "word_before"]
CONTEXT_CHARS = 40


@dataclass(frozen=True)
class Lexicon:
    """Common words and how often one letter follows another in them; a few hundred KB."""

    words: frozenset[str]
    pairs: dict[str, float]


def learn_lexicon(docs: DataFrame, text: str = "text", words: int = 20_000) -> Lexicon:
    """The ``words`` most common words of 4 to 12 letters in all texts."""
    counted = (docs.select(text_of(text).alias("text")).select(F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"(?<![\w+/-])[a-z]{4,12}(?![\w+/-])"), 0)).alias("word"))
               .groupBy("word").count().where("count > 2").orderBy(F.desc("count"), "word").limit(words).collect())
    pairs = Counter()
    for row in counted:
        for a, b in pairwise(row["word"]):
            pairs[a + b] += row["count"]
    total = sum(pairs.values())
    return Lexicon(frozenset(r["word"] for r in counted), {k: math.log(n * 676 / total) for k, n in pairs.items()})


def _kind(c: str) -> int:
    return 0 if c.isdigit() else 1 if c.islower() else 2 if c.isupper() else 3


def features(candidate: str, before: str, path: str, lexicon: Lexicon) -> list[float]:
    """The values of ``FEATURES`` for a candidate, the text just before it and its document's path."""
    low, n = candidate.lower(), len(candidate)
    covered, at = 0, 0
    while at < n:  # the longest dictionary word at each place
        size = next((k for k in range(12, 3, -1) if low[at:at + k] in lexicon.words), 0)
        covered, at = covered + size, at + (size or 1)
    near = before.split()[-3:]
    return [float(n), sum(_kind(a) != _kind(b) for a, b in pairwise(candidate)) / n,
            sum(lexicon.pairs.get(a + b, -3.0) for a, b in pairwise(low)) / n, covered / n,
            sum(map(str.isdigit, candidate)) / n, float(bool(_TEST_PATH.search(path))), float(bool(_NAMING.search(" ".join(near)))),
            float(before.rstrip(" \"'")[-1:] in ("=", ":")), float(bool(near) and near[-1].lower().strip(".,") in lexicon.words)]


def candidates(docs: DataFrame, lexicon: Lexicon, text: str = "text", key: str = "doc_id", path: str = "source") -> DataFrame:
    """Every candidate in every whole text: id, ``start``, ``candidate``, ``before`` and the features.

    NULL texts have none; a NULL path counts as empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)

    def run(batches):
        for batch in batches:
            rows, found, values = [], [], []
            for row, (x, where) in enumerate(zip(batch["text"].to_pylist(), batch["path"].to_pylist(), strict=True)):
                for m in _CANDIDATE.finditer(x or ""):
                    word = m[0]
                    if len(word) < 20 and not any(map(str.isdigit, word)):
                        continue
                    before = x[max(0, m.start() - CONTEXT_CHARS):m.start()]
                    rows.append(row), found.append((m.start(), word, before))
                    values.append(features(word, before, where or "", shared.value))
            columns = list(zip(*found, strict=True)) or [(), (), ()]
            measures = list(zip(*values, strict=True)) or [()] * len(FEATURES)
            yield pa.RecordBatch.from_arrays(
                [batch[key].take(pa.array(rows, pa.int64())), pa.array(columns[0], pa.int32()), pa.array(columns[1], pa.string()),
                 pa.array(columns[2], pa.string()), *(pa.array(m, pa.float64()) for m in measures)],
                names=[key, "start", "candidate", "before", *FEATURES])

    source = docs.select(F.col(key).cast("long").alias(key), F.col(text).alias("text"), F.col(path).cast("string").alias("path"))
    return per_text(source, run, f"`{key}` long, start int, candidate string, before string, " + ", ".join(f"{f} double" for f in FEATURES))


def train(findings: DataFrame, label: str = "label", most: int = 20_000, trees: int = 30) -> PipelineModel | None:
    """A forest from rows of ``candidates`` with a ``label`` (1: secret, 0: false finding, NULL: ignored).

    About ``most`` findings of each label are used, or all if there are fewer. Without both
    labels there is nothing to tell apart and no model.
    """
    known = stored(findings.select(*FEATURES, F.col(label).cast("double").alias("label"), "candidate").where("label in (0, 1)"), "findings")
    parts = [sampled(known.where(F.col("label") == x), "candidate", most) for x in (0, 1)]
    if any(part.isEmpty() for part in parts):
        return None
    steps = [VectorAssembler(inputCols=FEATURES, outputCol="features"), RandomForestClassifier(numTrees=trees, maxDepth=6, seed=1)]
    # A fitted forest carries a summary that refers to its training data; the saved one does not, so only that goes to the tasks.
    path = new_run_dir(findings.sparkSession, "secret-forest")
    Pipeline(stages=steps).fit(parts[0].unionByName(parts[1])).save(path)
    return PipelineModel.load(path)


def label_known_formats(found: DataFrame) -> DataFrame:
    """Rows of ``candidates`` with a ``label`` where the format alone decides, NULL elsewhere.

    Cloud access keys and assigned hexadecimal passwords or tokens are secrets; pure numbers and
    long words are not.
    """
    word, before = F.col("candidate"), F.col("before")
    assigned = before.rlike("(password=|token = \")$") & word.rlike("^[0-9a-f]+$")
    return found.withColumn("label", F.when(word.rlike("^AKIA[A-Z2-7]{16}$") | assigned, 1)
                            .when(word.rlike("^[0-9-]+$") | word.rlike("^[A-Za-z]+$"), 0))


def scan(found: DataFrame, model: PipelineModel | None, threshold: float = 0.5, key: str = "doc_id") -> DataFrame:
    """The candidates judged to be secrets: id, ``start``, ``length``, ``score`` and a masked ``preview``.

    Without a model every candidate is reported with score 1, so that nothing slips through.
    """
    scored = found.withColumn("score", F.lit(1.0)) if model is None else model.transform(found).withColumn(
        "score", vector_to_array("probability")[1])
    return scored.where(F.col("score") >= threshold).select(
        key, "start", F.char_length("candidate").alias("length"), "score", F.concat(F.left("candidate", F.lit(4)), F.lit("…")).alias("preview"))
