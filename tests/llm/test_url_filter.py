"""Test URL filtering against a brute-force check of every rule on every URL. All URLs are synthetic."""

import re
from random import Random

import pyarrow as pa

from tests.llm.support import collect_by_id, make_df, reference_url_verdict
from tests.support import get_physical_plan, settings, sorted_rows
from tillroll.llm.queries import URL_RULES
from tillroll.llm.url_filter import apply_url_rules, build_rule_table

PAGES_SCHEMA = (("page_id", pa.int64()), ("url", pa.string()))
EDGE_CASE_URLS = [
    None,
    "",
    "example.net/en/",
    "http://example.net",
    "http://net/",
    "HTTP://WWW.Example.NET/en/a?b#c",
    "http://example.net/EN/",
    "http://example.net/en",
    "http://badexample.net/en/",
    "http://example.net:80/en/",
    "http://example.net./en/",
    "http://example.network/",
    "http://a.org?x=http://b.net/",
    "http://ÄÖ.org/fr/\n😀",
    "://.net/" + "x" * 100_000,
]


def collect_verdicts(spark, urls, rules):
    result = apply_url_rules(
        make_df(spark, list(enumerate(urls)), schema=PAGES_SCHEMA),
        build_rule_table(spark, rules),
    )
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", get_physical_plan(result))
    return collect_by_id(result, "host", "path", "rule", "verdict")


def test_edge_case_urls_match_reference(spark):
    assert collect_verdicts(spark, EDGE_CASE_URLS, URL_RULES) == {
        page_id: reference_url_verdict(url, URL_RULES)
        for page_id, url in enumerate(EDGE_CASE_URLS)
    }


def test_nested_rules_apply_across_range_partitions(spark):
    rng = Random(1)

    def generate_address(max_labels, max_segments):
        host = ".".join(
            rng.choices(["a", "ab", "a-", "b"], k=rng.randint(1, max_labels))
        )
        return host + "".join(
            rng.choices(["/", "/x", "/xy"], k=rng.randint(0, max_segments))
        )

    rules = {generate_address(3, 2): rng.choice(["allow", "block"]) for _ in range(60)}
    urls = [
        *(f"http://{generate_address(4, 3)}" for _ in range(600)),
        *(f"http://a.b/x/{i}" for i in range(400)),
    ]
    conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "23",
    }
    with settings(spark, conf):
        assert collect_verdicts(spark, urls, rules) == {
            page_id: reference_url_verdict(url, rules)
            for page_id, url in enumerate(urls)
        }


def test_handles_conflicting_rules_incomplete_rules_and_duplicate_rows(spark):
    rules = [
        ("A.org", None, "allow"),
        ("a.org", "", "block"),
        (None, "/", "block"),
        ("org", "/", None),
    ]
    pages = make_df(
        spark,
        [(1, "x://a.org"), (1, "x://a.org"), (None, "x://b.org/")],
        schema=PAGES_SCHEMA,
    )
    result = apply_url_rules(
        pages, spark.createDataFrame(rules, "host string, path string, verdict string")
    )
    assert sorted_rows(result, "page_id", "rule", "verdict") == [
        (None, None, "allow"),
        *[(1, "a.org", "block")] * 2,
    ]


def test_handles_empty_inputs(spark):
    assert collect_verdicts(spark, [], URL_RULES) == {}
    assert collect_verdicts(spark, ["http://a.net/"], {}) == {
        0: ("a.net", "/", None, "allow")
    }
