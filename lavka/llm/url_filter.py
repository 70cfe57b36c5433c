"""URL filtering by lists and by mined association rules, in built-in Spark operations only.

List rules name a host and the beginning of a path. For pages that no list decides, frequent
combinations of URL words are mined from labelled pages, and combinations that mostly lead to
bad pages block a page.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lavka.llm.tables import sampled, stored, text_of

_BAD = "label:bad"
# Standard deviations that a rule's share of bad pages must lie above the usual one.
CERTAINTY = 3.0
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class ListRule:
    """A verdict (``allow`` or ``block``) for a host with its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, A-Z lower-cased; else empty."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(F.regexp_extract(url, _PARTS, 1), upper, upper.lower())


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.regexp_extract(url, _PARTS, 2)


def url_words(url: Column) -> Column:
    """The distinct words of a URL: host labels, path words and parameter names, without pure numbers."""
    rest = F.regexp_replace(F.lower(url), r"(?s)^.*?://|=[^&#]*", " ")
    return F.array_distinct(F.filter(F.split(rest, r"[^\p{L}\p{N}_-]+"), lambda x: x.rlike(r"\p{L}")))


def _lower_bound(bad: Column, pages: Column) -> Column:
    """A share of bad pages that the true one exceeds with near certainty (Wilson's bound)."""
    share = bad / pages
    return ((share + CERTAINTY ** 2 / (2 * pages) - CERTAINTY * F.sqrt(share * (1 - share) / pages + CERTAINTY ** 2 / (4 * pages * pages)))
            / (1 + CERTAINTY ** 2 / pages))


def _fitting(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Rows of ``pages`` (with ``own``, their URL words) beside every rule whose words they all hold."""
    return (pages.withColumn("lead", F.explode("own")).join(rules, "lead").where(F.size(F.array_except("words", "own")) == 0).drop("lead"))


def mine_rules(labelled: DataFrame, url: str = "url", bad: str = "bad", min_pages: int = 20,
               min_confidence: float = 0.6, most_pages: int = 50_000) -> DataFrame:
    """``(lead, words, confidence)``: word combinations of which ``min_confidence`` lead to bad pages.

    Learns from about ``most_pages`` of the labelled pages, or all if there are fewer; NULL
    labels are ignored. Combinations are mined from two thirds of them, and must lead to at least
    ``min_pages`` bad ones. Of these, only those stay that also hold on the other third: there, the
    share of bad pages must lie above that of all pages, beyond what chance explains.
    ``lead`` is the rarest word of a combination, under which the index lists it.
    """
    pages = sampled(labelled.where(F.col(bad).isNotNull()).select(F.col(url).alias("url"), F.col(bad).alias("bad")), "url", most_pages)
    known = stored(pages.select("bad", url_words(text_of("url")).alias("own"), (F.pmod(F.xxhash64("url", F.lit("check")), F.lit(3)) == 0).alias("aside"))
                   .where("size(own) > 0"), "url-words")
    baskets = known.where("not aside").select(F.when(F.col("bad"), F.concat("own", F.array(F.lit(_BAD)))).otherwise(F.col("own")).alias("items"))
    n, rate = known.agg(F.count_if(~F.col("aside")), F.avg(F.col("bad").cast("double"))).first()
    if n < min_pages:
        return known.selectExpr("'' as lead", "own as words", "0D as confidence").limit(0)
    model = FPGrowth(itemsCol="items", minSupport=min_pages / n, minConfidence=min_confidence).fit(baskets)
    found = model.associationRules.where(F.col("consequent")[0] == _BAD).select(F.sort_array("antecedent").alias("words"), "confidence")
    often = model.freqItemsets.where("size(items) = 1").select(F.col("items")[0].alias("lead"), "freq")
    rarest = Window.partitionBy("words").orderBy("freq", "lead")
    rules = stored(found.select("words", "confidence", F.explode("words").alias("lead")).join(often, "lead")
                   .withColumn("place", F.row_number().over(rarest)).where("place = 1").select("lead", "words", "confidence"), "url-rules")
    held = (_fitting(known.where("aside"), rules).groupBy("words").agg(F.count_if("bad").alias("bad"), F.count("*").alias("pages"))
            .where(_lower_bound(F.col("bad"), F.col("pages")) > rate))
    return rules.join(held, "words", "left_semi").select("lead", "words", "confidence")


def judge(pages: DataFrame, lists: list[ListRule], mined: DataFrame, url: str = "url", key: str = "page_id") -> DataFrame:
    """One row per row of ``pages``: id, ``host``, ``path``, ``rule``, ``verdict`` and ``confidence``.

    The longest fitting list rule decides and is named in ``rule``. Otherwise the page is
    blocked if it holds all words of a mined combination, whose ``confidence`` is given, and
    allowed if not. A URL that is NULL or has no ``://`` has an empty host and path and is allowed.
    """
    parts = pages.select(F.col(key).cast("long").alias(key), text_of(url).alias("url"))
    parts = parts.select(key, "url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    fits = [(F.lit(f".{r.host}").eqNullSafe(F.right(F.concat(F.lit("."), F.col("host")), F.lit(len(r.host) + 1)))
             & F.startswith("path", F.lit(r.path)), r)
            for r in sorted(lists, key=lambda r: (-len(r.name), r.name))]
    pick = lambda of: F.coalesce(*(F.when(fit, F.lit(of(r))) for fit, r in fits), F.lit(None).cast("string"))
    listed = parts.withColumn("rule", pick(lambda r: r.name)).withColumn("listed", pick(lambda r: r.verdict))

    open_urls = listed.where("rule is null and host <> ''").select(F.col("url").alias("matched")).distinct()
    words = open_urls.withColumn("own", url_words(F.col("matched")))
    hits = _fitting(words, mined).groupBy("matched").agg(F.max("confidence").alias("confidence"))
    return (listed.join(hits, (F.col("url") == F.col("matched")) & F.col("rule").isNull(), "left")
            .select(key, "host", "path", "rule",
                    F.coalesce("listed", F.when(F.col("confidence").isNotNull(), "block").otherwise("allow")).alias("verdict"),
                    "confidence"))
