"""Test the Bloom filter cascade against exact set membership, and URL verdicts against brute-force rule matching."""

import re

import pyarrow as pa
import pytest

from tests.llm.texts import sort_rows
from tripmart.llm.bloom_cascade import BloomCascade
from tripmart.llm.queries import URL_RULES
from tripmart.llm.url_filter import RULE_SCHEMA, classify_urls

RULES = [
    *URL_RULES,
    ("allow", "Tie.net", None),
    ("block", "tie.net", ""),
    ("allow", "tie.net", "/é"),
]
RULES += [("block", None, "/")]
HOSTS = [
    "example.org",
    "A.Example.ORG",
    "badexample.org",
    "org",
    "x.com",
    "x.com:80",
    "tie.net",
    "É.net",
    "",
    "x.com.",
]
PATHS = [
    "",
    "/",
    "/es/",
    "/ES/",
    "/es",
    "/en/1",
    "/en/12?x",
    "/en/2#/en/1",
    "/fr/\n",
    "/de/x",
]
PATHS += ["?/de/", "/é", "/r?u=http://x.com/de/"]
URLS = [f"https://{host}{path}" for host in HOSTS for path in PATHS]
URLS += [None, "", "example.org/es/", "://org/", f"x://org/{'a' * 10**6}"]


def brute_force_verdict(page_id, url):
    host, path = (
        url_match.groups()
        if (url_match := re.search(r"://([^/?#]*)([^?#]*)", url or ""))
        else ("", "")
    )
    host = re.sub("[A-Z]", lambda match: match[0].lower(), host)
    rules = [
        (verdict, rule_host.lower(), path_prefix or "")
        for verdict, rule_host, path_prefix in RULES
        if rule_host
    ]
    matching_rules = [
        (len(rule_host + path_prefix), verdict, rule_host + path_prefix)
        for verdict, rule_host, path_prefix in rules
        if f".{host}".endswith(f".{rule_host}") and path.startswith(path_prefix)
    ]
    _, verdict, rule = max(matching_rules, default=(0, "allow", None))
    return page_id, host, path, rule, verdict


def test_bloom_cascade_is_exact_for_keys_in_universe(spark):
    universe_df = spark.range(6000).selectExpr("string(id) AS key")
    cascade = BloomCascade.build(
        universe_df.filter("key % 3 = 0"), universe_df, rate=1 / 8
    )
    assert len(cascade.levels) > 2
    assert cascade.contains(pa.array(map(str, range(6000)))).tolist() == [
        key % 3 == 0 for key in range(6000)
    ]


@pytest.mark.parametrize("max_rules", [100, 3])
def test_verdicts_match_brute_force(spark, max_rules):
    rows = [*enumerate(URLS), (0, URLS[0]), (None, URLS[2])]
    pages_df = spark.createDataFrame(rows, "page_id long, url string").selectExpr(
        "*", "1 AS host", "2 AS key"
    )
    classified_df = classify_urls(
        pages_df, spark.createDataFrame(RULES, RULE_SCHEMA), max_rules=max_rules
    )
    assert sort_rows(classified_df.collect()) == sort_rows(
        brute_force_verdict(*row) for row in rows
    )


def test_handles_empty_tables_and_rejects_invalid_rules(spark):
    pages_df = spark.createDataFrame([(1, "x://a/")], "page_id long, url string")
    rules_df = spark.createDataFrame(RULES, RULE_SCHEMA)
    assert classify_urls(pages_df.limit(0), rules_df).isEmpty()
    assert tuple(
        classify_urls(pages_df, rules_df.limit(0), default="block").first()
    ) == (1, "a", "/", None, "block")
    with pytest.raises(ValueError):
        classify_urls(
            pages_df, spark.createDataFrame([("block", "a", "no-slash")], RULE_SCHEMA)
        )
