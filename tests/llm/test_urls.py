"""Test URL allow/block verdicts against a pure Python reference. All hosts are fake."""

from __future__ import annotations

import random
from collections import Counter

from tests.llm.corpus import reference_connected_components, table
from tillhouse.llm.urls import classify_pages, build_rule_table

PAGES_SCHEMA = "page_id long, url string, html string"
REDIRECTS_SCHEMA = "url string, target string"


def test_verdicts_match_graph_search_reference(spark):
    rng = random.Random(0)
    rules = {
        "allow": ["good.test/", "x.bad.test/a/1", "test/c/"],
        "block": ["bad.test/", "good.test/b", "test/c/"],
    }
    hosts = [
        "good.test",
        "bad.test",
        "x.bad.test",
        "notbad.test",
        *(f"h{i}.test" for i in range(12)),
    ]
    urls = sorted(
        {
            (rng.choice(hosts), f"/{rng.choice('aaabbbc')}/{rng.randrange(30)}")
            for _ in range(500)
        }
    )
    edges = [rng.sample(urls, 2) for _ in range(170)]

    def match_rule(host: str, path: str) -> tuple:
        matches = [
            (-len(rule), verdict, rule)
            for verdict, rule_list in rules.items()
            for rule in rule_list
            if f".{host}".endswith("." + rule.split("/")[0])
            and path.startswith(rule[rule.index("/") :])
        ]
        return min(matches, default=(0, None, None))[1:]

    components = reference_connected_components(urls, edges)
    component_verdicts = {(components[url], match_rule(*url)[0]) for url in urls}
    expected = []
    for page_id, url in enumerate(urls[::2]):
        verdict, rule = match_rule(*url)
        is_blocked_by_alias = (components[url], "block") in component_verdicts and (
            components[url],
            "allow",
        ) not in component_verdicts
        expected.append(
            (
                page_id,
                *url,
                rule,
                verdict or ("block" if is_blocked_by_alias else "allow"),
            )
        )
    assert any(row[3:] == (None, "block") for row in expected)

    pages_df = table(
        spark,
        [
            (i, f"https://{h.upper()}{p}#top", None)
            for i, (h, p) in enumerate(urls[::2])
        ],
        PAGES_SCHEMA,
    )
    redirects_df = table(
        spark,
        [[f"http://{host}{path}" for host, path in edge] for edge in edges],
        REDIRECTS_SCHEMA,
    )
    classified_df = classify_pages(
        pages_df, build_rule_table(spark, **rules), redirects_df
    )
    assert (
        sorted(
            classified_df.select("page_id", "host", "path", "rule", "verdict").collect()
        )
        == expected
    )


def test_html_links_create_aliases_and_allow_takes_precedence(spark):
    def build_canonical_html(href: str) -> str:
        return f'<head><link rel="icon" href="/i"><LINK href="{href}" rel=canonical></head>'

    cases = [
        (
            "http://a.test/dir/sub/p",
            "x" * 500_000 + build_canonical_html("https://bad.test/1?a=1&amp;b=2"),
            "block",
            "bad.test/",
        ),
        ("http://a.test/dir/sub/q", build_canonical_html("./p"), "block", "bad.test/"),
        (
            "http://a.test/dir/other/r",
            build_canonical_html("../sub/p"),
            "block",
            "bad.test/",
        ),
        (
            "http://a.test/s",
            build_canonical_html("/dir/sub/p?utm_source=feed"),
            "block",
            "bad.test/",
        ),
        ("http://a.test/dir/sub/p?page=2", "", "allow", None),
        (
            "http://b.test",
            '<meta content="0; URL=//a.test/s" http-equiv="Refresh">',
            "block",
            "bad.test/",
        ),
        (
            "http://c.test/",
            f"<!-- {build_canonical_html('http://bad.test/1')} -->",
            "allow",
            None,
        ),
        ("http://bad.test/2", build_canonical_html("http://good.test/"), "block", None),
        (
            "http://d.test/",
            build_canonical_html("http://bad.test/2"),
            "allow",
            "good.test/",
        ),
    ]
    pages_df = table(
        spark,
        [(page_id, *case[:2]) for page_id, case in enumerate(cases)],
        PAGES_SCHEMA,
    )
    classified_rows = (
        classify_pages(pages_df, build_rule_table(spark, ["good.test/"], ["bad.test/"]))
        .orderBy("page_id")
        .collect()
    )
    assert [(row.verdict, row.alias_rule) for row in classified_rows] == [
        case[2:] for case in cases
    ]


def test_handles_edge_case_rows(spark):
    cases = [
        (None, "", "", "allow"),
        ("bad.test/no-scheme", "", "", "allow"),
        ("x://Bad.TEST?q=/a://b", "bad.test", "", "block"),
        ("x://Bad.TEST?q=/a://b", "bad.test", "", "block"),
        ("://É.bad.test/P\nq#f?g", "É.bad.test", "/P\nq", "block"),
        ("http://bad.test:80/", "bad.test:80", "/", "allow"),
        (
            "http://" + "a." * 50_000 + "bad.test/",
            "a." * 50_000 + "bad.test",
            "/",
            "block",
        ),
        ("http:///path", "", "/path", "allow"),
    ]
    edge_case_rules = [
        ("BAD.test", None, "block"),
        ("bad.test", "", "block"),
        (None, "/", "block"),
        ("test", "/", None),
    ]
    rules_df = table(spark, edge_case_rules, "host string, path string, verdict string")
    redirects_df = table(
        spark,
        [(None, "http://bad.test/"), ("nonsense", "http://bad.test/"), ("x://a", None)],
        REDIRECTS_SCHEMA,
    )
    classified_df = classify_pages(
        table(spark, [(None, case[0], None) for case in cases], PAGES_SCHEMA),
        rules_df,
        redirects_df,
    )
    assert Counter(
        map(tuple, classified_df.select("url", "host", "path", "verdict").collect())
    ) == Counter(cases)


def test_handles_empty_tables(spark):
    assert classify_pages(
        table(spark, [], PAGES_SCHEMA), build_rule_table(spark, block=["test/"])
    ).isEmpty()
    assert (
        classify_pages(
            table(spark, [(1, "http://a.test/", "")], PAGES_SCHEMA),
            build_rule_table(spark),
        )
        .first()
        .verdict
        == "allow"
    )
