"""A text quality classifier made of readable rules (a sparse rule ensemble).

Shallow trees over text statistics propose conditions such as "many symbols and few distinct
words". Every path of a tree becomes a rule, a lasso-penalised logistic regression keeps the
rules that help, and the result is an ordinary Spark column expression.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lavka.llm.tables import stored, text_of

# (statistic, whether it is above the threshold, threshold)
Condition = tuple[str, bool, float]


def with_statistics(docs: DataFrame, text: str = "text") -> tuple[DataFrame, list[str]]:
    """``docs`` without its text but with numeric statistics of it, and their names.

    A NULL text counts as empty; all statistics of an empty text are zero.
    """
    keep = [c for c in docs.columns if c != text]
    split = docs.select(*keep, text_of(text).alias("__body")).withColumn("__words", F.filter(
        F.split("__body", r"\s+"), lambda w: w != ""))
    n, chars = F.greatest(F.size("__words"), F.lit(1)), F.greatest(F.char_length("__body"), F.lit(1))
    share = lambda pattern: F.regexp_count("__body", F.lit(pattern)) / chars
    found = {
        "words": F.size("__words").cast("double"),
        "word_length": F.char_length(F.array_join("__words", "")) / n,
        "distinct_words": F.size(F.array_distinct("__words")) / n,
        "upper_case": share(r"\p{Lu}"),
        "symbols": share(r"[^\p{L}\p{N}\s.,;:'\"()-]"),
        "digits": share(r"\p{N}"),
        "bare_signs": F.regexp_count("__body", F.lit(r"(?<=\s)[^\p{L}\p{N}\s]+(?=\s)")) / n,
        "sentence_ends": F.regexp_count("__body", F.lit(r"[.?!](?=\s|$)")) / n,
        "lines": F.regexp_count("__body", F.lit(r"\n")) / n,
    }
    names = [f"stat_{k}" for k in found]
    return split.select(*keep, *(v.alias(f"stat_{k}") for k, v in found.items())), names


@dataclass(frozen=True)
class RuleEnsemble:
    """Weighted rules; each is a conjunction of conditions on statistics."""

    intercept: float
    weights: tuple[tuple[tuple[Condition, ...], float], ...]

    def score(self) -> Column:
        """The probability of label 1, over columns made by ``with_statistics``."""
        total = reduce(Column.__add__, (F.when(_holds(rule), w).otherwise(0.0) for rule, w in self.weights), F.lit(self.intercept))
        return 1 / (1 + F.exp(-total))


def _holds(rule: tuple[Condition, ...]) -> Column:
    return reduce(Column.__and__, (F.col(name) > at if above else F.col(name) <= at for name, above, at in rule))


def tree_rules(description: str, names: list[str]) -> set[tuple[Condition, ...]]:
    """The path to every node but the root, from the printed form of a tree ensemble."""
    rules, path = set(), []
    for line in description.splitlines():
        found = re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line)
        if line.lstrip().startswith("Tree"):
            path = []
        if not found:
            continue
        indent = len(found[1])
        path = [x for x in path if x[0] < indent] + [(indent, (names[int(found[2])], found[3] == ">", float(found[4])))]
        rules.add(tuple(sorted({condition for _, condition in path})))
    return rules


def train(labelled: DataFrame, text: str = "text", label: str = "label", trees: int = 20, depth: int = 3,
          penalty: float = 0.001) -> RuleEnsemble:
    """Fit rules and weights on the rows with label 0 or 1; others are ignored.

    Meant for a bounded sample of labelled rows, which the caller draws. If only one label
    occurs, its share is the score of every text; without rows the score is 0.5.
    """
    rows, names = with_statistics(labelled.where(F.col(label).isin(0, 1)).select(
        F.col(text).alias("text"), F.col(label).cast("double").alias("label")))
    rows = stored(rows, "quality-statistics")
    shares = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    if len(shares) < 2:
        return RuleEnsemble({(): 0.0, (1.0,): 20.0, (0.0,): -20.0}[tuple(shares)], ())
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=1, featuresCol="stats", subsamplingRate=0.7,
                                    featureSubsetStrategy="0.5").fit(VectorAssembler(inputCols=names, outputCol="stats").transform(rows))
    rules = sorted(tree_rules(forest.toDebugString, names))
    columns = [f"rule_{i}" for i in range(len(rules))]
    held = rows.select("label", *(F.when(_holds(r), 1.0).otherwise(0.0).alias(c) for r, c in zip(rules, columns, strict=True)))
    fitted = LogisticRegression(featuresCol="rules", elasticNetParam=1.0, regParam=penalty, standardization=False).fit(
        VectorAssembler(inputCols=columns, outputCol="rules").transform(held))
    weights = tuple((r, float(w)) for r, w in zip(rules, fitted.coefficients, strict=True) if abs(w) > 1e-6)
    return RuleEnsemble(float(fitted.intercept), weights)


def score(docs: DataFrame, model: RuleEnsemble, threshold: float = 0.7, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row per row of ``docs``: id, ``score`` (0 to 1, higher is better) and ``predicted`` (1 from ``threshold`` on)."""
    rows, _ = with_statistics(docs.select(F.col(key).cast("long").alias(key), F.col(text).alias("text")))
    return rows.select(key, model.score().alias("score")).withColumn("predicted", (F.col("score") >= threshold).cast("int"))
