"""Host rules and URL filters, both in built-in expressions, against plain Python."""

import re
from collections import Counter

from lavka.llm import host_rules, url_filter


def plain_counts(text):
    words = [x for x in re.split("[\x20\x09-\x0d]+", text or "") if x]
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
    lines = [x for x in (text or "").split("\n") if re.search("[^\x20\x09-\x0d]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered))


def test_counts_equal_plain_python(spark, odd_docs, no_docs):
    more = ["a b c d e f a b c d e", "x x x x x x x", "p q r s t\np q r s t\n \n \n|#|", "é語 " * 9, "  a\x1cb"]
    docs = odd_docs.select("doc_id", "text", "source").unionByName(
        spark.createDataFrame([(100 + i, x, "host") for i, x in enumerate(more)], "doc_id long, text string, source string"))
    got = sorted(tuple(r)[1:6] for r in host_rules.judged(docs).collect())
    assert got == sorted(plain_counts(r["text"]) for r in docs.collect())
    assert host_rules.judged(no_docs).count() == 0


def test_bad_hosts_fall_and_small_ones_get_the_benefit(spark):
    good, bad = " ".join(f"word{i}" for i in range(40)), " ".join(f"w{i} ###" for i in range(40))
    rows = [("good", good)] * 200 + [("bad", bad)] * 180 + [("bad", good)] * 20 + [("tiny", bad)] + [(None, good)] * 3
    rows += [(f"h{i}", good) for i in range(30) for _ in range(20)]
    docs = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, source string, text string")
    kept = host_rules.judged(docs).join(docs, "doc_id").groupBy("source").agg({"kept": "min", "host_failure_rate": "max"}).collect()
    verdict = {r["source"]: r["min(kept)"] for r in kept}
    rate = {r["source"]: r["max(host_failure_rate)"] for r in kept}
    assert verdict["good"] and verdict[None] and verdict["h3"] and not verdict["bad"]
    assert rate["tiny"] < 1 and rate["bad"] > 0.8


def test_url_lists_and_mined_rules(spark):
    lists = [url_filter.ListRule("block", "net"), url_filter.ListRule("allow", "example.net", "/en/")]
    urls = ["https://A.Example.NET/en/1", "http://example.net/de/", "http://notexample.net/en/", "http://x.org/en/?u=net/", None,
            "no scheme", "", "http://internet", "https://pills.org/cheap/3#top", "https://pills.org/notes/3", "http://net/x"]
    labelled = spark.createDataFrame([(f"http://{h}.org/{p}/{i}", h == "pills" and p == "cheap") for i in range(90)
                                      for h in ("pills", "news") for p in ("cheap", "notes")] + [(None, True), ("http://a", None)], "url string, bad boolean")
    mined = url_filter.mine_rules(labelled, min_confidence=0.9)
    pages = spark.createDataFrame([(i, u, "x", "y") for i, u in enumerate(urls)], "page_id long, url string, rule string, host string")
    got = [(r["host"], r["path"], r["rule"], r["verdict"]) for r in url_filter.judge(pages, lists, mined).orderBy("page_id").collect()]
    assert got == [
        ("a.example.net", "/en/1", "example.net/en/", "allow"), ("example.net", "/de/", "net/", "block"),
        ("notexample.net", "/en/", "net/", "block"), ("x.org", "/en/", None, "allow"), ("", "", None, "allow"),
        ("", "", None, "allow"), ("", "", None, "allow"), ("internet", "", None, "allow"),
        ("pills.org", "/cheap/3", None, "block"), ("pills.org", "/notes/3", None, "allow"), ("net", "/x", "net/", "block")]
    assert url_filter.judge(pages.limit(0), lists, url_filter.mine_rules(labelled.limit(0))).count() == 0


def test_labels_unrelated_to_urls_give_no_rules(spark):
    pages = spark.range(6000).selectExpr("concat('http://h', id % 40, '.org/', id % 7, 'x/y', id % 11, 'z') as url", "crc32(cast(id as string)) % 7 = 0 as bad")
    for confidence in (0.6, 0.1):
        assert url_filter.mine_rules(pages, min_confidence=confidence).count() == 0
