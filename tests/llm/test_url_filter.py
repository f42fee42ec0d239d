"""Test that the Bloom filter cascade is exact and URL verdicts match a brute-force rule scan."""

import random
import re

from pyspark.sql import functions as F

from barolake.llm import bloom_cascade, url_filter
from barolake.llm.bloom_cascade import BloomCascade
from barolake.llm.jobs import URL_RULES
from barolake.llm.url_filter import filter_urls
from tests.compare import assert_same_rows, get_physical_plan
from tests.llm.texts import with_conflicting_columns

RULES_SCHEMA = "host string, path string, verdict string"


def expected_verdict(url, rules):
    match = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (match[1].encode().lower().decode(), match[2]) if match else ("", "")
    matching_rules = [
        (len(domain + prefix), len(domain), verdict, domain + prefix)
        for domain, prefix, verdict in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    *_, verdict, rule = max(matching_rules, default=("allow", None))
    return url, host, path, rule, verdict


def run_url_filter(spark, urls, rules):
    pages = with_conflicting_columns(
        spark.createDataFrame([(url,) for url in urls], "url string")
    )
    result = filter_urls(
        pages.withColumn("best", F.lit(1)), spark.createDataFrame(rules, RULES_SCHEMA)
    )
    assert result.columns == [*pages.columns, "best", "host", "path", "rule", "verdict"]
    return result.select("url", "host", "path", "rule", "verdict")


def test_cascade_eliminates_first_level_false_positives(spark, monkeypatch):
    monkeypatch.setattr(bloom_cascade, "KEYS_PER_WORD", 10)
    universe = spark.range(60_000).select("id", F.col("id").cast("string").alias("key"))
    is_member = F.col("id") % 30 == 0
    cascade = BloomCascade.of(universe.filter(is_member), universe)
    assert len(cascade.levels) >= 3
    assert universe.filter(cascade.contains(F.col("key")) != is_member).count() == 0


def test_first_level_grows_until_second_fits_size_limit(spark, monkeypatch):
    monkeypatch.setattr(bloom_cascade, "MAX_WORDS", 200)
    universe = spark.range(400_000).select("id", F.col("id").alias("key"))
    cascade = BloomCascade.of(universe.filter("id < 160"), universe)
    assert cascade.levels[0].n_words > 160 // bloom_cascade.KEYS_PER_WORD + 1
    assert universe.filter(cascade.contains(F.col("key"))).count() == 160


def test_filters_edge_case_urls_without_joins_shuffles_or_udfs(spark):
    urls = [
        None,
        "",
        "example.org/es/",
        "://",
        "http://org",
        "http://org/",
        "x://ORG/?a://b/c",
    ]
    urls += [
        "http://A.Example.ORG/es/1#x",
        "http://badexample.org/es/",
        "http://example.org/ES/",
    ]
    urls += [
        "http://example.org/en/1",
        "http://example.org/en/1",
        "http://example.org:80/es/",
    ]
    urls += [
        "http://É.com/fr/é",
        "http://com?/de/",
        "http://a\nb.com/de/\n",
        "http://.com/de/",
    ]
    urls += [
        "http://" + "a." * 50_000 + "com/de/" + "x" * 200_000,
        "http://example.org./es/",
    ]
    invalid_rules = [
        (None, "/", "block"),
        ("com", "de", "block"),
        ("com", "/", None),
        ("", "", "block"),
    ]
    result = run_url_filter(spark, urls, [*URL_RULES, *URL_RULES, *invalid_rules])
    assert_same_rows(result, [expected_verdict(url, URL_RULES) for url in urls])
    assert not re.search("Join|Exchange|Python|Arrow", get_physical_plan(result))


def test_rules_split_across_multiple_cascades(spark, monkeypatch):
    monkeypatch.setattr(url_filter, "RULES_PER_CASCADE", 150)
    rng = random.Random(2)

    def generate_host_and_path():
        path = "".join(rng.choices("/xy", k=rng.randrange(4)))
        return (
            ".".join(rng.choices("abcdefgh", k=rng.randint(2, 4))),
            path and f"/{path}",
        )

    rules = [
        (*generate_host_and_path(), rng.choice(["allow", "block"])) for _ in range(250)
    ]
    urls = ["https://" + "".join(generate_host_and_path()) for _ in range(3000)]
    assert_same_rows(
        run_url_filter(spark, urls, rules),
        [expected_verdict(url, rules) for url in urls],
    )


def test_empty_pages_or_rules(spark):
    assert run_url_filter(spark, [], list(URL_RULES)).collect() == []
    assert_same_rows(
        run_url_filter(spark, ["a://b/c"], []), [("a://b/c", "b", "/c", None, "allow")]
    )
