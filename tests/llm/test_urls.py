"""Test URL filtering on synthetic URLs and rules against a brute-force reference."""

import random

import pytest

from barloom.llm.urls import apply_url_rules, parse_rules
from tests.llm.corpus import table

PAGES = "page_id bigint, url string"
RULES = "host string, path string, verdict string"
PARAMETRIZE_TRIE_AND_JOIN = pytest.mark.parametrize(
    "trie_bytes", [1 << 27, 0], ids=["trie", "join"]
)


def collect_url_verdicts(spark, urls, rules, **options):
    result = apply_url_rules(
        table(spark, urls, PAGES), table(spark, rules, RULES), **options
    )
    return [row[2:] for row in result.orderBy("page_id").collect()]


def reference_url_verdict(host, path, rules):
    matches = [
        (
            len(domain + prefix),
            len(domain),
            verdict == "block",
            domain + prefix,
            verdict,
        )
        for domain, prefix, verdict in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    return (host, path, *max(matches, default=(None, "allow"))[-2:])


@PARAMETRIZE_TRIE_AND_JOIN
def test_longest_matching_rule_takes_precedence(spark, trie_bytes):
    rng = random.Random(5)

    def random_address(max_labels, max_chars):
        host = ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(1, max_labels)))
        return (
            host,
            ("/" + "".join(rng.choices("ab/", k=max_chars)))[
                : rng.randint(0, max_chars)
            ],
        )

    rules = [(*random_address(3, 4), rng.choice(["allow", "block"])) for _ in range(60)]
    addresses = [random_address(4, 7) for _ in range(1500)]
    urls = [
        f"https://{host}{path}{rng.choice(['', '?a/b', '#/a'])}"
        for host, path in addresses
    ]
    expected = [reference_url_verdict(host, path, rules) for host, path in addresses]
    assert collect_url_verdicts(spark, urls, rules, trie_bytes=trie_bytes) == expected
    assert len({rule for _, _, rule, _ in expected}) > 30


@PARAMETRIZE_TRIE_AND_JOIN
def test_edge_case_urls_and_rules(spark, trie_bytes):
    deep_path = "/x" * 3000
    rules = [
        *[("Example.COM", None, "allow")] * 2,
        *(("tie.org", "/", verdict) for verdict in ("allow", "block")),
        *[
            (None, "/", "allow"),
            ("", "", "allow"),
            ("net", "/", None),
            ("deep.org", deep_path, "allow"),
        ],
    ]
    cases = {
        None: ("", "", None, "block"),
        "": ("", "", None, "block"),
        "example.com/": ("", "", None, "block"),
        "HTTP://M.Example.com?to=http://tie.org/": (
            "m.example.com",
            "",
            "example.com",
            "allow",
        ),
        "http://notexample.com/A": ("notexample.com", "/A", None, "block"),
        "http://É.net/\n": ("É.net", "/\n", None, "block"),
        "http://tie.org/": ("tie.org", "/", "tie.org/", "block"),
        f"http://deep.org{deep_path}y": (
            "deep.org",
            f"{deep_path}y",
            f"deep.org{deep_path}",
            "allow",
        ),
    }
    actual = collect_url_verdicts(
        spark, list(cases), rules, default="block", trie_bytes=trie_bytes
    )
    assert actual == list(cases.values())


def test_bare_hosts_ignores_userinfo_port_and_trailing_dot(spark):
    urls = ["http://me@ads.example.com:8080/", "http://ads.example.com./"]
    rules = [("ads.example.com", "", "block")]
    assert {row[-1] for row in collect_url_verdicts(spark, urls, rules)} == {"allow"}
    assert {
        row[-1] for row in collect_url_verdicts(spark, urls, rules, bare_hosts=True)
    } == {"block"}


@PARAMETRIZE_TRIE_AND_JOIN
def test_empty_tables_duplicate_pages_and_conflicting_columns(spark, trie_bytes):
    assert (
        collect_url_verdicts(spark, [], [("com", "/", "block")], trie_bytes=trie_bytes)
        == []
    )
    assert collect_url_verdicts(spark, ["a://b/c"], [], trie_bytes=trie_bytes) == [
        ("b", "/c", None, "allow")
    ]

    extra_columns = (
        f"0 AS `{name}`" for name in ("HOST", "verdict", "rule", "slice", "a.b")
    )
    pages = table(spark, [(1, "a://com/")] * 2, PAGES).selectExpr("*", *extra_columns)
    result = apply_url_rules(
        pages, table(spark, [("com", "/", "block")], RULES), trie_bytes=trie_bytes
    )
    assert result.columns == [
        "page_id",
        "url",
        "slice",
        "a.b",
        "host",
        "path",
        "rule",
        "verdict",
    ]
    assert result.collect() == [(1, "a://com/", 0, 0, "com", "/", "com/", "block")] * 2


@PARAMETRIZE_TRIE_AND_JOIN
def test_scales_to_many_rules_and_pages_on_one_host(spark, trie_bytes):
    """A cross join of this single directory's rules and pages would take five billion comparisons."""
    path_expr = "'/user' || lpad(id, 6, '0')"
    rules = spark.range(0, 100_000, 2).selectExpr(
        "'example.com' AS host", f"{path_expr} AS path", "'block' AS verdict"
    )
    pages = spark.range(100_000).selectExpr(
        "id", f"'a://m.example.com' || {path_expr} || '/a' AS url"
    )
    result = apply_url_rules(pages, rules, trie_bytes=trie_bytes)
    outcomes = result.selectExpr(
        "id % 2", "verdict", f"rule = 'example.com' || {path_expr}"
    )
    assert sorted(outcomes.distinct().collect()) == [
        (0, "block", True),
        (1, "allow", None),
    ]


def test_trie_lookup_avoids_shuffle(spark):
    rules = table(spark, [("com", "", "block")], RULES)
    result = apply_url_rules(table(spark, ["a://com/"], PAGES), rules)
    assert "Exchange" not in result._jdf.queryExecution().executedPlan().toString()


def test_parses_rules_from_lines(spark):
    lines = zip(
        ["# made up", " block ads.example.com/banner ", "allow org", None, "deny x"]
    )
    assert parse_rules(table(spark, lines, "value string")).collect() == [
        ("block", "ads.example.com", "/banner"),
        ("allow", "org", ""),
    ]
