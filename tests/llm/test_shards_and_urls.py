import re
import zlib
from collections import Counter

from carlytics.llm.sharding import shard_documents
from carlytics.llm.url_rules import judge_urls
from tests.llm.helpers import odd_texts, table


def test_shards_are_even_and_hold_the_mixture(spark):
    texts = odd_texts() + [f"text {i % 50}" for i in range(700)]
    rows = shard_documents(table(spark, texts), shards=7).collect()
    sizes = Counter(r.shard for r in rows)
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    assert set(sizes) == set(range(7)) and max(sizes.values()) - min(sizes.values()) <= 1
    for shard, n in sizes.items():
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(n))
    by_source = Counter((r.source, r.shard) for r in rows)
    for source in (None, "s0", "s1", "s2"):
        own = [by_source[source, shard] for shard in range(7)]
        assert max(own) - min(own) <= 2
    assert all(r.size == len((texts[r.doc_id] or "").encode()) + 16 for r in rows)
    assert all(r.text_crc32 == zlib.crc32((texts[r.doc_id] or "").encode()) for r in rows)
    assert shard_documents(table(spark, texts), shards=7).exceptAll(spark.createDataFrame(rows)).count() == 0


def test_few_or_no_rows(spark):
    assert shard_documents(table(spark, []), shards=3).count() == 0
    assert sorted(r.slot for r in shard_documents(table(spark, ["a", "a"]), shards=3).collect()) == [0, 0]


RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("www.example.com", "/en/x/", "block"),
    ("net", "/es/", "block"),
    ("net", "", "allow"),
]


def test_longest_rule_wins(spark):
    hosts = ["com", "example.com", "WWW.Example.com", "a.www.example.com", "notexample.com", "x.net", "net", "network", "example.org", "com:80", ""]
    paths = ["", "/", "/en/", "/en", "/en/x/1", "/es/a?b=/en/", "/EN/", "?q=/en/", "#/en/", "/e//s://"]
    urls = [f"http://{h}{p}" for h in hosts for p in paths] + [None, "", "example.com/en/", "http://example.com/en/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
    rows = judge_urls(pages, RULES).collect()
    assert len(rows) == len(urls)
    for row in rows:
        rest = (urls[row.page_id] or "").partition("://")[2]
        host = re.match(r"[^/?#]*", rest)[0]
        path = re.match(r"[^?#]*", rest[len(host) :])[0]
        host = host.lower()
        fit = [(len(h + p), h + p, v) for h, p, v in RULES if f".{host}".endswith(f".{h}") and path.startswith(p)]
        expected = max(fit)[1:] if fit else (None, "allow")
        assert (row.host, row.path, row.rule, row.verdict) == (host, path, *expected), urls[row.page_id]


def test_no_pages_or_no_rules(spark):
    pages = spark.createDataFrame([(1, "http://a.com/")], "page_id bigint, url string")
    assert judge_urls(pages.limit(0), RULES).count() == 0
    assert judge_urls(pages, []).first().verdict == "allow"
