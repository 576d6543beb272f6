"""The sites and pages in these tests are synthetic."""

import random

import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.url_filter import apply_url_rules
from tests.llm.support import run_reference_sql, table, with_clashing_columns
from tests.support.tables import assert_same_rows, collect_values

RULES = [
    ("block", "bad.test", ""),
    ("allow", "bad.test", "/fine/"),
    ("allow", "GOOD.test", "/"),
]


def canonical_link_html(href: str) -> str:
    return f"<head><LINK href='{href}' rel=canonical></head>"


def run_url_filter(spark, pages, *columns, rules=RULES, redirects=()):
    pages_df = table(
        spark,
        "page_id bigint, url string, html string",
        [(n, *page) for n, page in enumerate(pages)],
    )
    rules = table(spark, "verdict string, host string, path string", rules)
    result_df = apply_url_rules(
        with_clashing_columns(pages_df),
        rules,
        table(spark, "source string, target string", redirects),
    )
    return collect_values(result_df.orderBy("page_id"), *columns)


def test_query_matches_reference_sql_without_python_udfs(spark, sample, capsys):
    result_df = queries.page_verdicts(spark, sample)
    result_df.explain()
    assert not any(
        keyword in capsys.readouterr().out for keyword in ("Python", "Arrow")
    )
    direct_verdicts_df = result_df.selectExpr(
        "page_id", "host", "path", "rule", "IF(rule IS NULL, NULL, verdict) AS verdict"
    )
    assert_same_rows(direct_verdicts_df, run_reference_sql(sample, "own_url_rules"))


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    cases = {
        "https://A.Bad.TEST/x?y#z": ("a.bad.test", "/x", "bad.test", "block"),
        "http://bad.test?/fine/": ("bad.test", "", "bad.test", "block"),
        "http://bad.test/fine/1": ("bad.test", "/fine/1", "bad.test/fine/", "allow"),
        "http://bad.test/FINE/": ("bad.test", "/FINE/", "bad.test", "block"),
        "http://notbad.test/?to=http://bad.test/": ("notbad.test", "/", None, "allow"),
        "http://tied.test/a\nb": ("tied.test", "/a\nb", "tied.test/", "allow"),
        "://É.test": ("É.test", "", None, "allow"),
        "http://"
        + "a." * 100_000
        + "bad.test": ("a." * 100_000 + "bad.test", "", "bad.test", "block"),
        "bad.test/x": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rules = [*RULES, *RULES, ("block", "tied.test", "/"), ("allow", "tied.test", "/")]
    pages = [
        (url, canonical_link_html("http://bad.test/") if not url else None)
        for url in cases
    ] * 2
    assert (
        run_url_filter(spark, pages, "host", "path", "rule", "verdict", rules=rules)
        == list(cases.values()) * 2
    )


def test_blocks_propagate_to_aliases_unless_allow_rule_takes_precedence(
    spark, as_if_large
):
    meta_refresh = '<meta http-equiv="Refresh" content="0; URL=http://hop.test/0">'
    cases = [
        ("http://mirror.test/a/b/page", canonical_link_html("//bad.test/1"), "block"),
        ("https://www.mirror.test/a/b/page/?utm_source=x#top", None, "block"),
        ("http://mirror.test/a/c/other", canonical_link_html("../b/./page"), "block"),
        ("http://mirror.test/z", canonical_link_html("/a/b/page"), "block"),
        ("http://mirror.test/a/b/page?id=2", "", "allow"),
        ("http://far.test/", meta_refresh, "block"),
        (
            "http://quoted.test/",
            f"<!-- {canonical_link_html('//bad.test/')} --><body>{canonical_link_html('//bad.test/')}",
            "allow",
        ),
        ("http://good.test/", canonical_link_html("http://bad.test/2"), "allow"),
        ("http://between.test/", canonical_link_html("http://good.test/"), "allow"),
        ("http://bad.test/2", None, "block"),
        ("http://loop.test/", canonical_link_html("#self"), "allow"),
        *[
            (f"http://hub.test/{n}", canonical_link_html("http://hop.test/7"), "block")
            for n in range(20)
        ],
    ]
    hops = [
        (f"http://hop.test/{n}", f"http://hop.test/{(n + 1) % 30}") for n in range(30)
    ]
    redirects = [
        *hops,
        ("http://bad.test/3", "http://hop.test/29"),
        (None, "http://loop.test/"),
    ]
    actual = run_url_filter(
        spark,
        [case[:2] for case in cases],
        "verdict",
        "inherited_rule",
        redirects=redirects,
    )
    inherited_rules = [
        "bad.test" if verdict == "block" and "bad.test" not in url else None
        for url, _, verdict in cases
    ]
    assert actual == list(zip([verdict for *_, verdict in cases], inherited_rules))


def test_matches_union_find_on_random_graph_with_cycles_and_hub(spark):
    rng = random.Random(1)
    verdict_by_prefix = {
        "plain.test/": None,
        "bad.test/": "block",
        "bad.test/fine/": "allow",
        "good.test/": "allow",
    }
    prefixes = rng.choices(list(verdict_by_prefix), weights=[80, 14, 3, 3], k=900)
    urls = [f"http://{prefix}{n}" for n, prefix in enumerate(prefixes)]
    direct_verdicts = [verdict_by_prefix[prefix] for prefix in prefixes]
    edges = [
        (n, rng.randrange(n // 30 * 30, n // 30 * 30 + 30))
        for n in rng.sample(range(600), 330)
    ]
    edges += [(n, 600) for n in range(600, 860) if direct_verdicts[n] != "allow"]
    edges += [(n, 860 + (n + 1) % 20) for n in range(860, 880)]
    parent = list(range(len(urls)))

    def find_root(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for source, target in edges:
        parent[find_root(source)] = find_root(target)
    blocked, allowed = (
        {find_root(n) for n, verdict in enumerate(direct_verdicts) if verdict == kind}
        for kind in ("block", "allow")
    )

    # Some URLs appear only in redirects. The remaining edges come from the pages' canonical links.
    crawled = [n for n in range(len(urls)) if n % 7]
    canonical_links = {source: target for source, target in edges if source % 7 > 3}
    pages = [
        (
            urls[n],
            (
                canonical_link_html(urls[canonical_links[n]])
                if n in canonical_links
                else None
            ),
        )
        for n in crawled
    ]
    redirects = [
        (urls[source], urls[target])
        for source, target in edges
        if source not in canonical_links
    ]
    verdicts, classes = zip(
        *run_url_filter(spark, pages, "verdict", "alias_class", redirects=redirects)
    )
    assert list(verdicts) == [
        direct_verdicts[n]
        or ("block" if find_root(n) in blocked - allowed else "allow")
        for n in crawled
    ]
    assert (
        len(set(classes))
        == len(set(zip(classes, map(find_root, crawled))))
        == len(set(map(find_root, crawled)))
    )


def test_handles_empty_tables_and_rejects_invalid_verdicts(spark):
    assert run_url_filter(spark, [], "verdict") == []
    assert run_url_filter(spark, [("http://bad.test/", None)], "verdict", rules=[]) == [
        "allow"
    ]
    with pytest.raises(ValueError, match="allow or block"):
        run_url_filter(spark, [], "verdict", rules=[("maybe", "bad.test", "/")])
