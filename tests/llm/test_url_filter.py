"""Test the URL filter's hash-prefix join against brute-force matching. All URLs are synthetic."""

from __future__ import annotations

import posixpath
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from dockcast import frames
from dockcast.llm.url_filter import ALLOW, BLOCK, UrlFilter, canonicalize_path
from tests.llm.corpora import get_physical_plan

CONFLICTING_COLUMNS = (
    "host path page rule verdict prefix digest expression key salt winner".split()
)
RULES = [
    ("com", "/", ALLOW),
    ("Example.com", "/en/", BLOCK),
    ("www.example.com", "/en/", ALLOW),
    ("example.com", "/fr/a", BLOCK),
    ("a.example.com", "/fr", ALLOW),
    ("test", None, BLOCK),
    ("example.org", "/", ALLOW),
    ("example.org", "/", BLOCK),
]


def tables(spark, pages, rules):
    pages_df = spark.createDataFrame(list(pages), "page_id long, url string").coalesce(
        3
    )
    rules_df = spark.createDataFrame(
        list(rules), "host string, path string, verdict string"
    )
    extra_columns = dict.fromkeys(CONFLICTING_COLUMNS, lit("extra"))
    return pages_df.withColumns(extra_columns), rules_df.coalesce(2).withColumn(
        "prefix", lit("extra")
    )


def lowercase_ascii(text):
    return re.sub("[A-Z]", lambda match: match[0].lower(), text)


def reference_verdict(url, rules, default=ALLOW):
    host_and_path = re.split("[?#]", (url or "").partition("://")[2])[0]
    host, slash, tail = host_and_path.partition("/")
    host, path = lowercase_ascii(host), slash + tail
    matching_rules = [
        (
            len(rule := lowercase_ascii(rule_host) + (path_prefix or "")),
            len(rule_host),
            verdict == BLOCK,
            rule,
            verdict,
        )
        for rule_host, path_prefix, verdict in rules
        if rule_host
        and verdict
        and f".{host}".endswith(f".{lowercase_ascii(rule_host)}")
        if path.startswith(path_prefix or "")
    ]
    return (host, path, *max(matching_rules, default=(None, default))[-2:])


def assert_verdicts_match(verdicts_df, pages, rules, default=ALLOW):
    expected = [
        (page_id, *reference_verdict(url, rules, default), url)
        for page_id, url in pages
    ]
    assert Counter(map(tuple, verdicts_df.collect())) == Counter(expected)


def test_rule_precedence_and_host_and_path_boundaries(spark):
    cases = {
        "https://a.com/x": ("com/", ALLOW),
        "https://a.com": (None, ALLOW),
        "https://a.com?next=/x": (None, ALLOW),
        "HTTP://B.EXAMPLE.COM/en/1#top": ("example.com/en/", BLOCK),
        "http://example.com/EN/1": ("com/", ALLOW),
        "http://notexample.com/en/": ("com/", ALLOW),
        "http://m.www.example.com/en/": ("www.example.com/en/", ALLOW),
        "http://example.com/fr/abc": ("example.com/fr/a", BLOCK),
        "http://a.example.com/fr/abc": ("a.example.com/fr", ALLOW),
        "ftp://x.test": ("test", BLOCK),
        "http://example.org/?u=http://a.com/": ("example.org/", BLOCK),
    }
    pages_df, rules_df = tables(spark, enumerate(cases), RULES)
    verdicts_df = UrlFilter(rules_df).judge(pages_df)
    assert {row.url: (row.rule, row.verdict) for row in verdicts_df.collect()} == cases
    assert not re.search("Python|Cartesian|NestedLoop", get_physical_plan(verdicts_df))


@pytest.mark.parametrize(
    "broadcast_bytes", [2**26, 4_000, 0], ids=["rules", "prefixes", "none"]
)
def test_handles_hash_collisions_and_host_skew_for_each_broadcast_strategy(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(frames, "BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(12)

    def generate_host_and_path():
        host = ".".join(rng.choices(["a", "b", "ab", "C", ""], k=rng.randint(1, 4)))
        return host, "".join(rng.choices(["/", "/x", "/xy", "/é"], k=rng.randint(0, 3)))

    rules = [
        (*generate_host_and_path(), rng.choice([ALLOW, BLOCK])) for _ in range(300)
    ] + [("b", "/", BLOCK)]
    urls = [
        "http://a.b/x" if n % 3 == 0 else "http://" + "".join(generate_host_and_path())
        for n in range(900)
    ]
    pages_df, rules_df = tables(spark, enumerate(urls), rules)
    verdicts_df = UrlFilter(rules_df, prefix_bytes=1, key_rows=50).judge(pages_df)
    assert bool(
        re.search(r"SortMergeJoin \[prefix\S+ salt", get_physical_plan(verdicts_df))
    ) == (broadcast_bytes < 2**26)
    assert_verdicts_match(verdicts_df, list(enumerate(urls)), rules)


@pytest.mark.parametrize("default", [ALLOW, BLOCK])
def test_handles_edge_case_pages_and_rules(spark, default):
    long_url = "http://" + "a." * 50_000 + "example.com/en/" + "b/" * 200_000
    urls = [
        None,
        "",
        "example.com/en/",
        "://",
        "x:///en/",
        "http://İ.com/\n😀",
        long_url,
    ]
    pages = [
        *enumerate(urls),
        (None, "http://x.test"),
        (9, "http://x.test"),
        (9, "http://a.com/"),
    ]
    pages += pages[-3:]
    invalid_rules = [
        (None, "/", BLOCK),
        ("", "", BLOCK),
        ("com", "/", None),
        ("co", "m/", BLOCK),
    ]
    pages_df, rules_df = tables(spark, pages, RULES + RULES + invalid_rules)
    url_filter = UrlFilter(rules_df, default)
    assert_verdicts_match(url_filter.judge(pages_df), pages, RULES, default)
    allowed_df = url_filter.drop_blocked(pages_df)
    expected = [
        page
        for page in pages
        if reference_verdict(page[1], RULES, default)[-1] == ALLOW
    ]
    assert allowed_df.columns == pages_df.columns
    assert Counter(row[:2] for row in allowed_df.collect()) == Counter(expected)


def test_handles_empty_tables_and_rejects_unknown_verdicts(spark):
    pages = [(1, "http://x.test")]
    pages_df, rules_df = tables(spark, pages, RULES)
    assert UrlFilter(rules_df).judge(pages_df.limit(0)).isEmpty()
    assert_verdicts_match(UrlFilter(rules_df.limit(0)).judge(pages_df), pages, [])
    with pytest.raises(ValueError, match="not 'deny'"):
        UrlFilter(rules_df.withColumn("verdict", lit("deny"))).judge(pages_df)


def test_url_variants_match_rules_after_canonicalization(spark):
    cases = {
        "http://me:x@EXAMPLE.com.:8080/en/": "example.com/en/",
        "http://www.example.com@example.com/en/": "example.com/en/",
        "http://example.com//x/%2E%2e/./%65n/.": "example.com/en/",
        "http://example.com"
        + "/a" * 100_000
        + "/.." * 100_001
        + "/en/": "example.com/en/",
        "http://example.com/en/..": "com/",
        "http://example.com/en%2F": "com/",
        "http://a.com?x": "com/",
        "http://" + "." * 200_000 + "x": None,
        "": None,
        None: None,
    }
    pages_df, rules_df = tables(spark, enumerate(cases), RULES)
    rows = UrlFilter(rules_df, canonical=True).judge(pages_df).collect()
    assert {row.url: row.rule for row in rows} == cases
    assert all(
        (row.host, row.path) == reference_verdict(row.url, [])[:2] for row in rows
    )


def test_canonical_paths_match_standard_library(spark):
    def reference_canonicalize(path):
        def decode_unreserved(match):
            character = chr(int(match[1], 16))
            return character if re.fullmatch("[A-Za-z0-9._~-]", character) else match[0]

        path = re.sub("%([0-9a-fA-F]{2})", decode_unreserved, path)
        resolved = posixpath.normpath("/" + path.lstrip("/"))
        return resolved + "/" * (resolved != "/" and path.endswith(("/", "/.", "/..")))

    rng = random.Random(4)
    fragments = ["/", "/", "/.", "/..", "/a", "é+", ".", "%2e", "%", "%25"]
    paths = [
        "/" + "".join(rng.choices(fragments, k=rng.randint(0, 8))) for _ in range(2_000)
    ]
    paths += ["", *(f"/x%{code:02X}" for code in range(256))]
    paths_df = spark.createDataFrame([(path,) for path in paths], "path string")
    actual = paths_df.select(
        canonicalize_path("path", 99), canonicalize_path("path", 3)
    ).collect()
    assert actual == [
        (reference_canonicalize(path), reference_canonicalize(path)[:3])
        for path in paths
    ]
