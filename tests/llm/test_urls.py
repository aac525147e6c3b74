"""Tests for URL filter rules and their token index. All URLs are synthetic test data."""

import random
import re

from pyspark.sql import functions as F

from raresift.llm import jobs, urls
from tests.llm.corpus import CONFLICTING_COLUMNS, load_table_rows
from tests.support import make_df, rows

PAGES_SCHEMA = "page_id long, url string"


def reference_verdict(url):
    host, path = re.match(r"(?s)(?:.*?://([^/?#]*)([^?#]*))?", url or "").groups("")
    host = re.sub("[A-Z]", lambda match: match[0].lower(), host)
    for site in sorted(jobs.SITE_VERDICTS, key=len, reverse=True):
        domain, _, path_prefix = site.partition("/")
        if f".{host}".endswith(f".{domain}") and path.startswith(f"/{path_prefix}"):
            return host, path, site, jobs.SITE_VERDICTS[site]
    return host, path, None, "block" if "/casino/" in path else "allow"


def matches(pattern, address):
    wildcard_regexes = {"*": ".*", "^": r"(?:[^\w.%-]|$)"}
    body = "".join(
        wildcard_regexes.get(char, re.escape(char)) for char in pattern.strip("|")
    )
    domain_anchor = r"^(?:[^/?]*\.)?" if pattern.startswith("||") else ""
    return re.search(
        domain_anchor + body + ("$" if pattern.endswith("|") else ""), address
    )


def test_site_rules_take_precedence_over_patterns(spark, tmp_path):
    page_urls = [row["url"] for row in load_table_rows("pages")] + [
        None,
        "",
        "example.com/en/",
        "://",
        "http://example.com",
        "http://example.com?/en/",
        "HTTP://WWW.Example.COM/en/É#/x",
        "http://notexample.com/en/",
        "http://example.com/EN/",
        "http://example.com:80/en/",
        "http://a.org/example.com/en/",
        "http://a.org?u=b://c.net/es/",
        "http://net/es/",
        "http://a\n.net/fr/" + "x/" * 50_000,
        "http://É.org/casino/",
        "http://a.com/casino/",
        "http://a.com/casino/",
    ]
    make_df(spark, PAGES_SCHEMA, enumerate(page_urls)).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    actual = rows(jobs.url_verdicts(spark, str(tmp_path)).drop("pattern"))
    assert actual == [(n, *reference_verdict(url)) for n, url in enumerate(page_urls)]


def test_token_index_agrees_with_brute_force_matching(spark):
    rng = random.Random(1)

    def random_text(symbols, n):
        return "".join(rng.choices(["ab", "c", "ad", *symbols], k=n))

    addresses = [f"{random_text('.', 4)}/{random_text('/.-?=', 6)}" for _ in range(400)]
    anchor_templates = ("{}", "||{}", "{}|", "||{}|")
    patterns = {
        rng.choice(anchor_templates).format(random_text("/.*^?", 5)) for _ in range(300)
    }
    rules = [(pattern, "block", n) for n, pattern in enumerate(sorted(patterns))]
    pages = make_df(
        spark,
        PAGES_SCHEMA,
        [(n, f"http://{address}") for n, address in enumerate(addresses)],
    )
    actual = rows(
        urls.filter_urls(pages, urls.rule_table(spark, rules)), "page_id", "pattern"
    )
    expected_patterns = [
        max((p for p in patterns if matches(p, a)), default=None) for a in addresses
    ]
    assert actual == list(enumerate(expected_patterns))
    assert len(set(expected_patterns)) > 20


def test_rule_is_indexed_by_least_frequent_complete_token(spark):
    tokens_df = make_df(
        spark, "token string", zip([""] * 4 + ["com"] * 3 + ["en"] * 2 + ["shop"])
    )
    token_by_pattern = {
        "||shop.com/en/": "shop",
        "shop.com/en/": "en",
        ".com/x*": "com",
        "ad*s": "",
    }
    rules = urls.rule_table(
        spark, [(pattern, "block", 0) for pattern in token_by_pattern]
    )
    assert (
        dict(rows(urls.index_rules(rules, tokens_df), "pattern", "token"))
        == token_by_pattern
    )


def test_handles_ties_null_rule_fields_and_column_name_conflicts(spark):
    rules = [
        ("/a/", "allow", 0),
        ("/a/", "block", None),
        (None, "block", 9),
        ("/b", None, 9),
    ]
    pages = make_df(
        spark, PAGES_SCHEMA, [(None, "x://h/a/"), (None, "x://h/a/"), (1, "x://h/b")]
    )
    pages = pages.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("mine")))
    verdicts_df = urls.filter_urls(pages, urls.rule_table(spark, rules))
    assert rows(verdicts_df, "verdict", "token") == [
        ("allow", "mine"),
        *[("block", "mine")] * 2,
    ]


def test_empty_tables(spark):
    empty_rules = urls.rule_table(spark, [])
    assert (
        urls.filter_urls(make_df(spark, PAGES_SCHEMA, []), empty_rules).collect() == []
    )
    single_page_df = make_df(spark, PAGES_SCHEMA, [(1, "x://h")])
    assert urls.filter_urls(single_page_df, empty_rules).first().verdict == "allow"
