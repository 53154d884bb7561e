import random
import re
from urllib.parse import urljoin

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from strongroom.llm import queries, urls
from strongroom.llm.stars import find_component_roots
from strongroom.llm.url_filter import ALLOW, BLOCK, UrlRule, filter_urls
from tests.llm.support import with_conflicting_columns
from tests.support import assert_rows_equal, get_executed_plan, table

RULES = [
    UrlRule(BLOCK, "bad.test"),
    UrlRule(ALLOW, "good.test"),
    UrlRule(BLOCK, "good.test"),
]


def make_pages(*rows):
    return with_conflicting_columns(
        table("page_id long, url string, html string", rows), "host", "verdict"
    )


def make_canonical_link_html(target):
    return f"<head><LINK href='{target}' rel=canonical></head>"


def expected_verdict(key, url):
    url_match = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (
        (url_match[1].encode().lower().decode(), url_match[2])
        if url_match
        else ("", "")
    )
    matching_rules = [
        (len(rule.host + rule.path), rule.host + rule.path, rule.verdict)
        for rule in queries.URL_RULES
        if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
    ]
    return key, host, path, *max(matching_rules, default=(0, None, ALLOW))[1:]


def test_applies_longest_matching_rule_without_python_udfs(spark, corpus, tmp_path):
    edge_case_urls = [
        None,
        "",
        "example.org/es/",
        "://",
        "x://org",
        "http://ORG/",
        "http://notorg/",
    ]
    edge_case_urls += [
        "HTTP://É.Example.ORG/en/12?a#b",
        "a://com?/de/",
        "a://b.com:80/de/",
        "?a://com/de/\n",
    ]
    corpus_urls = pq.read_table(corpus / "pages.parquet")["url"].to_pylist()
    rows = [
        *enumerate(corpus_urls + edge_case_urls),
        (None, corpus_urls[0]),
        (0, corpus_urls[0]),
        (0, corpus_urls[1]),
    ]
    make_pages(*((*row, None) for row in rows)).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    verdicts_df = queries.url_verdicts(spark, str(tmp_path))
    assert_rows_equal(
        verdicts_df.select(verdicts_df.columns[:5]),
        [expected_verdict(*row) for row in rows],
    )
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(verdicts_df))


def test_blocks_propagate_to_aliases_unless_one_is_allowlisted():
    meta_refresh = (
        '<meta content="0; URL=//a.test/1?utm_source=x" http-equiv="Refresh">'
    )
    expected = {
        (
            "http://a.test/1",
            "<p>" * 200_000 + make_canonical_link_html("https://bad.test/x"),
        ): (BLOCK, "alias"),
        ("http://b.test/2", meta_refresh): (BLOCK, "alias"),
        ("https://www.b.test/2/#top", ""): (BLOCK, "alias"),
        ("http://b.test/deep/3", make_canonical_link_html("../2")): (BLOCK, "alias"),
        ("http://short.test/4", None): (BLOCK, "alias"),
        (
            "http://c.test/5",
            f"<!-- {make_canonical_link_html('https://bad.test/x')} -->",
        ): (ALLOW, "default"),
        ("http://bad.test/6", make_canonical_link_html("http://good.test/7")): (
            BLOCK,
            "rule",
        ),
        ("http://good.test/7", None): (ALLOW, "rule"),
        ("http://d.test/8", make_canonical_link_html("http://bad.test/6")): (
            ALLOW,
            "alias",
        ),
        (None, make_canonical_link_html("https://bad.test/x")): (ALLOW, "default"),
    }
    redirect_chain = [
        ("http://short.test/4", "http://hop.test/"),
        ("http://hop.test", "http://a.test/1"),
    ]
    redirects_df = table(
        "source string, target string", [*redirect_chain, (None, "http://bad.test/x")]
    )
    pages_df = make_pages(*((key, *page) for key, page in enumerate(expected)))
    verdicts_df = filter_urls(pages_df, RULES, redirects_df)
    expected_rows = [(key, *outcome) for key, outcome in enumerate(expected.values())]
    assert_rows_equal(
        verdicts_df.select("page_id", "verdict", "decided_by"), expected_rows
    )


def test_resolve_url_matches_urljoin():
    bases = ["http://a.test/b/c/d?q#f", "https://a.test"]
    links = [
        "g",
        "./g/",
        "/g",
        "//h.test/g",
        "?y",
        "#s",
        "../g?x=/../y",
        "../../../g",
        "ftp://h/",
    ]
    pairs = [(base, link) for base in bases for link in links]
    resolved_df = table("base string, link string", pairs).select(
        "*", urls.resolve_url(col("base"), col("link"))
    )
    assert_rows_equal(resolved_df, [(*pair, urljoin(*pair)) for pair in pairs])


def test_connected_components_of_shuffled_chain_and_high_degree_star(as_if_large):
    chain = random.Random(1).sample(range(24), 24)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((500, leaf) for leaf in range(100, 300)),
    ]
    roots_df = find_component_roots(
        table("a int, b int", [*edges, (7, 7), (900, None)]), "a", "b"
    )
    assert_rows_equal(
        roots_df,
        [(n, 0) for n in range(1, 24)] + [(n, 100) for n in (*range(101, 300), 500)],
    )


def test_filter_urls_handles_empty_inputs_and_rejects_invalid_verdict():
    assert_rows_equal(filter_urls(make_pages(), RULES), [])
    assert_rows_equal(
        filter_urls(make_pages((1, "a://b/", None)), []).select("verdict"), [(ALLOW,)]
    )
    with pytest.raises(ValueError, match="allow or block"):
        filter_urls(make_pages(), [UrlRule("maybe", "a.test")])
