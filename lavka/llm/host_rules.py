"""Quality rules per document and per host, in built-in Spark expressions only.

Hosts whose documents mostly fail the rules are dropped whole. A host with few documents says
little about itself, so its failure rate is shrunk towards that of all hosts by a beta prior
whose strength comes from how much the hosts differ.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lavka.llm.tables import stored, text_of

WINDOW_WORDS = 5
_SPACE = r"[\x20\x09-\x0D]"


def measured(docs: DataFrame, text: str = "text", key: str = "doc_id", host: str = "source") -> DataFrame:
    """One row per row of ``docs``: id, host and the counts that the rules look at.

    Words are separated by ASCII white space. ``n_repeat_words`` counts the words in windows of
    five that occur at least twice in the text, the first occurrence included. A NULL text has
    no words, so all its counts are zero.
    """
    body = docs.select(F.col(key).cast("long").alias(key), F.col(host).cast("string").alias("host"), text_of(text).alias("body"))
    split = body.select(
        "*", F.filter(F.split("body", _SPACE + "+"), lambda w: w != "").alias("words"),
        F.filter(F.split("body", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")).alias("lines"))
    counted = split.select(
        key, "host", F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("body", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _windows(F.col("words")).alias("windows"))
    # Few texts repeat a window; only theirs are sorted, so that equal windows become neighbours.
    has_repeat = F.size(F.array_distinct("windows")) < F.size("windows")
    by_hash = F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    ordered = counted.withColumn("windows", F.when(has_repeat, by_hash))
    placed = ordered.withColumn("windows", _repeated_places(F.col("windows")))
    covered = F.zip_with("windows", F.slice("windows", 2, F.size("windows")), lambda a, b: F.least(b - a, F.lit(WINDOW_WORDS)))
    total = F.aggregate(covered, F.lit(0).cast("long"), lambda n, x: n + x)
    return placed.withColumn("n_repeat_words", F.coalesce(total, F.lit(0))).drop("windows")


def _windows(words: Column) -> Column:
    """A 64-bit hash of each window of five words."""
    last = F.size(words) - WINDOW_WORDS
    return F.when(last >= 0, F.transform(F.sequence(F.lit(0), last),
                                         lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(WINDOW_WORDS)))))


def _repeated_places(ordered: Column) -> Column:
    """Rising positions of the windows that equal the one before or after them in ``ordered``."""
    before = F.concat(F.array(F.lit(None).cast("struct<h:bigint,i:int>")), ordered)
    after = F.slice(ordered, 2, F.size(ordered))
    trios = F.arrays_zip(ordered.alias("own"), before.alias("before"), after.alias("after"))
    same = F.filter(trios, lambda x: (x["own"]["h"] == x["before"]["h"]) | (x["own"]["h"] == x["after"]["h"]))
    return F.sort_array(F.transform(same, lambda x: x["own"]["i"]))


def judged(docs: DataFrame, text: str = "text", key: str = "doc_id", host: str = "source",
           most_failing: float = 0.5) -> DataFrame:
    """The counts of every document with ``base_failed``, ``host_failure_rate`` and ``kept``.

    ``base_failed``: under ten words, or over a fifth of the words in repeated windows. For the
    host's rate a document also fails with many symbols, mostly repeated lines or odd word
    lengths. A document is kept if it passes the base rules and its host's shrunk rate is at
    most ``most_failing``. Without a host (NULL) only the base rules count.
    """
    words = F.greatest("n_words", F.lit(1))
    base = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    length = F.col("word_chars") / words
    fails = base | (F.col("n_symbols") > 0.1 * words) | (F.col("n_dup_lines") > 0.1 * words) | (length < 2.5) | (length > 12)
    rows = stored(measured(docs, text, key, host).withColumn("base_failed", base).withColumn("failed", fails), "rule-counts")
    hosts = (rows.where("host is not null").groupBy("host")
             .agg(F.count("*").alias("n"), F.count_if("failed").alias("n_failed")))
    prior_failed, prior_kept = beta_prior(hosts)
    # Stored, so that Spark knows its size before it plans the join and a small table costs no shuffle.
    rates = stored(hosts.select(F.col("host").alias("of_host"), (
        (F.col("n_failed") + prior_failed) / (F.col("n") + prior_failed + prior_kept)).alias("host_failure_rate")), "host-rates")
    return (rows.join(rates, F.col("host") == F.col("of_host"), "left")
            .select(key, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                    (~F.col("base_failed") & (F.coalesce("host_failure_rate", F.lit(0.0)) <= most_failing)).alias("kept"),
                    "host_failure_rate"))


def beta_prior(hosts: DataFrame) -> tuple[float, float]:
    """Both parameters of the beta distribution of failure rates over ``hosts`` (``n``, ``n_failed``).

    Matches the mean rate and the part of the spread between hosts that chance alone does not
    explain. With no hosts, or without any difference between them, the prior is strong.
    """
    sums = hosts.agg(F.sum("n").alias("n"), F.sum("n_failed").alias("failed"), F.count("*").alias("hosts"),
                     F.sum(F.col("n_failed") * F.col("n_failed") / F.col("n")).alias("squares"),
                     F.sum(F.col("n").cast("double") ** 2).alias("n_squares")).first()
    if not sums["n"]:
        return 1.0, 1.0
    mean = min(max(sums["failed"] / sums["n"], 1e-6), 1 - 1e-6)
    spread = sums["squares"] - mean * sums["failed"] - (sums["hosts"] - 1) * mean * (1 - mean)
    room = (sums["n"] - sums["n_squares"] / sums["n"]) * mean * (1 - mean)
    alike = min(max(spread / room if room > 0 else 0.0, 1e-3), 0.99)
    strength = 1 / alike - 1
    return mean * strength, (1 - mean) * strength
