"""Compare URL allow/block verdicts with a linear scan of all rules."""

import re
from itertools import product

import pytest

from lullwatch.llm.queries import URL_RULES
from lullwatch.llm.url_rules import apply_url_rules
from tests.builders import make_df
from tests.compare import sort_rows, collect_sorted
from tests.llm.corpus import with_conflicting_columns

PAGES = "page_id long, url string"
RULES = "verdict string, host string, path string"


def run_url_rules(spark, pages, rules, **kwargs) -> list[tuple]:
    return collect_sorted(
        apply_url_rules(
            with_conflicting_columns(make_df(spark, PAGES, pages)),
            with_conflicting_columns(make_df(spark, RULES, rules)),
            **kwargs,
        )
    )


def reference_url_verdict(url: str | None, rules: list[tuple]) -> tuple:
    parts = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (parts[1].encode().lower().decode(), parts[2]) if parts else ("", "")
    matching_rules = [
        (len(suffix + prefix), len(suffix), verdict, suffix + prefix)
        for verdict, suffix, prefix in rules
        if f".{host}".endswith(f".{suffix}") and path.startswith(prefix)
    ]
    *_, verdict, rule = max(matching_rules, default=("allow", None))
    return host, path, rule, verdict


@pytest.mark.parametrize("prefix_bytes", [1, 4])
def test_applies_longest_matching_rule_despite_hash_prefix_collisions(
    spark, as_if_large, prefix_bytes
):
    hosts = [
        "com",
        "example.com",
        "WWW.Example.COM",
        "a.www.example.com",
        "notexample.com",
        "example.com:80",
    ]
    hosts += [".net", "É.net", ""]
    paths = [
        "",
        "/",
        "/en",
        "/en/",
        "/EN/",
        "/en/a/b?x=/es/",
        "/es/#top",
        "?/fr/",
        "/private-notes",
        "/x://net/es/",
    ]
    urls = [f"https://{host}{path}" for host, path in product(hosts, paths)]
    urls += [
        None,
        "",
        "example.com/en/",
        "http://" + "a." * 20_000 + "net/fr" + "/b" * 20_000,
    ]
    rules = [
        *URL_RULES,
        ("block", "com", "/priv"),
        ("allow", "com", "/priv"),
        ("block", "notexample.com", ""),
    ]
    rules += [("block", f"site{n}.org", "/") for n in range(600)]
    expected = sort_rows(
        (n, *reference_url_verdict(url, rules)) for n, url in enumerate(urls)
    )
    assert (
        run_url_rules(spark, enumerate(urls), rules, prefix_bytes=prefix_bytes)
        == expected
    )


def test_handles_nulls_and_duplicate_rows(spark):
    pages = [
        (None, "http://a.org/x"),
        (1, "http://a.org/x"),
        (1, "http://a.org/x"),
        (1, "http://b.org"),
    ]
    rules = [("allow", "A.org", None), ("allow", "a.org", None)]
    rules += [("allow", None, "/"), (None, "b.org", ""), ("?", "org", "")]
    assert run_url_rules(spark, pages, rules, default="block") == [
        (None, "a.org", "/x", "a.org", "allow"),
        (1, "a.org", "/x", "a.org", "allow"),
        (1, "b.org", "", None, "block"),
    ]


def test_empty_inputs(spark):
    assert run_url_rules(spark, [], URL_RULES) == []
    assert run_url_rules(spark, [(1, "http://a.org/")], []) == [
        (1, "a.org", "/", None, "allow")
    ]
