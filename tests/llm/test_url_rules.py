import re

from custlytics.llm.url_rules import judge_urls
from tests.llm.helpers import LOWER

RULES = [
    ("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "a.example.net", "/en/x"),
    ("block", "example.com", "/de/"), ("allow", "org", "/fr/"), ("allow", "org", "/fr/"),
]
URLS = [
    None, "", "no host", "http://", "http://EXAMPLE.net", "http://example.net/", "http://Example.NET/en/1?x=/de/",
    "https://b.a.example.net/en/xy", "http://notexample.net/en/", "http://example.com/de/#a", "http://example.com/de",
    "http://x.org/fr/", "http://org/fr/a", "http://example.network/", "ftp://example.net?en/", "a://b://c.net/d",
    "http://net./", "http://..net/", "http://example.net:80/en/",
]


def judge(url):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    host = re.split("[/?#]", rest)[0]
    path = re.split("[?#]", rest[len(host) :])[0]
    host = host.translate(LOWER)
    fits = [r for r in RULES if f".{host}".endswith(f".{r[1]}") and path.startswith(r[2])]
    best = max(fits, key=lambda r: len(r[1] + r[2]), default=("allow", None, None))
    return host, path, best[1] and best[1] + best[2], best[0]


def test_equals_brute_force(spark):
    pages = spark.createDataFrame(list(enumerate(URLS * 40)), "page_id long, url string")
    rules = spark.createDataFrame(RULES, "verdict string, host string, path string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, rules).collect()}
    assert got == {i: judge(url) for i, url in enumerate(URLS * 40)}
    assert judge_urls(pages.limit(0), rules).count() == 0
    assert {r.verdict for r in judge_urls(pages, rules.limit(0), "block").collect()} == {"block"}


def test_large_ids_stay_exact(spark):
    ids = [None, *range(2**63 - 40, 2**63), *range(-(2**63), 40 - 2**63)]
    pages = spark.createDataFrame([(i, "http://example.net/en/") for i in ids], "page_id long, url string")
    rules = spark.createDataFrame(RULES, "verdict string, host string, path string")
    judged = judge_urls(pages, rules)
    assert judged.schema["page_id"].dataType == pages.schema["page_id"].dataType
    assert sorted((r.page_id for r in judged.collect()), key=repr) == sorted(ids, key=repr)
