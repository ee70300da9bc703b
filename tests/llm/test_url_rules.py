"""The sweep judges urls as a comparison with every rule does."""

import random

from starmart.llm.url_rules import judge_urls

RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("a.example.net", "/", "block"),
         ("example.com", "/de/", "block"), ("org", "/fr/", "allow"), ("example.net", "/", "allow")]
SCHEMA = "page_id long, url string, key string, part int"


def _expected(url):
    rest = url.partition("://")[2] if url and "://" in url else ""
    cut = min((rest.find(c) for c in "/?#" if c in rest), default=len(rest))
    host, path = rest[:cut].lower(), rest[cut:].split("#")[0].split("?")[0]
    fit = [(h.count("."), len(h), len(p), h + p, v) for h, p, v in RULES
           if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fit)[3:] if fit else (None, "allow")))


def test_equals_every_rule(spark):
    rng = random.Random(2)
    hosts = ["net", "example.net", "a.example.net", "b.A.example.NET", "xexample.net", "example.com", "de.example.com",
             "org", "x.org", "organ", "", "net.org", "example.net.", "a..net"]
    paths = ["", "/", "/en", "/en/", "/en/1?x=/de/", "/de/2#top", "/fr/", "?q", "#f", "//", "/EN/"]
    urls = [f"{rng.choice(['http', 'https', ''])}://{rng.choice(hosts)}{rng.choice(paths)}" for _ in range(800)]
    urls += ["http://hot.example.net/en/1"] * 600 + [None, "", "no scheme", "a://b://c/", "://"]
    pages = spark.createDataFrame([(i if i else None, u, "k", 1) for i, u in enumerate(urls)], SCHEMA)
    out = judge_urls(pages.repartition(5), spark.createDataFrame(RULES, "host string, path string, verdict string")).collect()
    assert len(out) == len(urls)
    assert {tuple(r) for r in out} == {(i if i else None, *_expected(u)) for i, u in enumerate(urls)}


def test_empty_tables(spark):
    none = spark.createDataFrame([], "host string, path string, verdict string")
    assert judge_urls(spark.createDataFrame([], SCHEMA), none).count() == 0
    assert judge_urls(spark.createDataFrame([(1, "http://a.net/", "", 1)], SCHEMA), none).first().verdict == "allow"


def test_rules_reach_later_ranges(spark):
    """A rule that opened in one range covers the hosts of the ranges after it."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    try:
        urls = [f"http://h{i % 700}.{'a.' if i % 3 else ''}example.{'net' if i % 5 else 'com'}/{('en/', 'de/', 'fr/')[i % 3]}{i}"
                for i in range(3000)]
        pages = spark.createDataFrame([(i, u, "k", 1) for i, u in enumerate(urls)], SCHEMA)
        out = judge_urls(pages, spark.createDataFrame(RULES, "host string, path string, verdict string")).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert {tuple(r) for r in out} == {(i, *_expected(u)) for i, u in enumerate(urls)}
