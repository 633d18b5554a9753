"""Tests that compare URL filtering with a brute-force reference. All hosts are fictional."""

from __future__ import annotations

import random
import re

import pytest

from martflow.llm.url_filter import filter_urls, create_rule_table
from tests.llm.corpus import assert_extra_columns_preserved, with_colliding_columns
from tests.support import assert_same_rows, create_dataframe

PAGES = "page_id bigint, url string"
RULES = "verdict string, host string, path string"


def brute_force_url_filter(url: str | None, rules: list[tuple], default: str) -> tuple:
    match = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (match[1].encode().lower().decode(), match[2]) if match else ("", "")
    matching_rules = [
        (len(domain + path_prefix), verdict, len(domain), domain + path_prefix)
        for verdict, domain, path_prefix in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(path_prefix)
    ]
    _, verdict, _, rule = max(matching_rules, default=(0, default, 0, None))
    return host, path, rule, verdict


def test_matches_brute_force_with_colliding_prefixes_and_host_skew(spark, no_broadcast):
    rng = random.Random(1)

    def random_address(n_labels: int, path_length: int) -> tuple[str, str]:
        host = ".".join(rng.choices(["a", "b", "ab", "é"], k=n_labels))
        return host, "/" * (path_length > 0) + "".join(
            rng.choices("xy//", k=max(path_length - 1, 0))
        )

    rules = [
        (
            rng.choice(["allow", "block"]),
            *random_address(rng.randrange(2, 5), rng.randrange(7)),
        )
        for _ in range(250)
    ]
    addresses = (
        random_address(rng.randrange(1, 6), rng.randrange(9)) for _ in range(900)
    )
    urls = [
        f"x://{host if n % 3 else 'a.b'}{path}?q"
        for n, (host, path) in enumerate(addresses)
    ]
    pages = create_dataframe(spark, enumerate(urls), PAGES)
    result = filter_urls(
        pages, create_dataframe(spark, rules, RULES), "block", prefix_bytes=1
    )
    expected = [
        (n, url, *brute_force_url_filter(url, rules, "block"))
        for n, url in enumerate(urls)
    ]
    assert len({row[4] for row in expected}) > 40
    assert_same_rows(result, expected)


def test_handles_edge_case_rows(spark):
    rules = [
        ("block", "test", "/"),
        ("allow", "ok.test", "/en/"),
        ("block", "any.invalid", ""),
    ]
    raw_rules = [
        *rules[:1] * 2,
        ("allow", "OK.test", "en/"),
        ("block", "any.invalid", None),
    ]
    raw_rules += [
        ("block", None, "/"),
        ("block", "", ""),
        ("maybe", "a.test", "/"),
        (None, "a", "/"),
    ]
    urls = [
        None,
        None,
        "",
        "a.test/",
        "://",
        "h://a.test",
        "h://A.TEST/?x://b",
        "h://É.test/\n#/",
    ]
    urls += [
        "h://ok.test/EN/",
        "h://w.OK.test/en/",
        "h://notok.test/en/",
        "h://a.test:80/",
    ]
    urls += [
        "h://any.invalid#a",
        "h://a.test./",
        f"h://{'a.' * 20_000}ok.test/en{'/b' * 50_000}",
    ]
    pages = with_colliding_columns(
        create_dataframe(spark, [(None, url) for url in urls], PAGES)
    )
    result = filter_urls(pages, create_dataframe(spark, raw_rules, RULES))
    actual = result.collect()
    assert_extra_columns_preserved(result, actual, "host", "verdict")
    assert_same_rows(
        [(row.url, row.host, row.path, row.rule, row.verdict) for row in actual],
        [(url, *brute_force_url_filter(url, rules, "allow")) for url in urls],
    )


def test_uses_default_verdict_without_rules(spark):
    pages = create_dataframe(spark, [(1, "h://a.test/b")], PAGES)
    assert filter_urls(pages, create_rule_table(spark, [])).first()[2:] == (
        "a.test",
        "/b",
        None,
        "allow",
    )
    with pytest.raises(ValueError, match="default"):
        filter_urls(pages, create_rule_table(spark, []), "perhaps")
