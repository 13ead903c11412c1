"""Test URL filtering with manual rules and learned path templates. All URLs are synthetic."""

from pyspark.sql.functions import col, format_string, when

from shelfledger.llm.queries import URL_RULES, url_verdicts
from shelfledger.llm.url_filter import TreeSettings, filter_urls, learn_templates
from shelfledger.operators.rows import create_report_df
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    generate_words,
    text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows


def run_url_filter(spark, urls, labels=(), rules=(), settings=TreeSettings()):
    pages_df = create_report_df(
        spark, [(None, url) for url in urls], "page_id long, url string"
    )
    pages_df = with_conflicting_columns(pages_df)
    labels_df = create_report_df(spark, labels, "url string, bad boolean")
    return filter_urls(pages_df, learn_templates(pages_df, labels_df, settings), rules)


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    deep_path = "/x" * 20_000
    cases = [
        (None, "", "", None, "allow"),
        ("", "", "", None, "allow"),
        ("example.net/a", "", "", None, "allow"),
        (
            "http://A.Example.NET/en/X?q=/#f",
            "a.example.net",
            "/en/X",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://notexample.net/en/", "notexample.net", "/en/", "net/", "block"),
        ("http://example.net?u=http://org/fr/", "example.net", "", None, "allow"),
        ("http://example.com/de", "example.com", "/de", None, "allow"),
        (
            "http://example.com/de/\n",
            "example.com",
            "/de/\n",
            "example.com/de/",
            "block",
        ),
        ("http://É.cabinet/", "É.cabinet", "/", None, "allow"),
        (f"://org/fr{deep_path}", "org", f"/fr{deep_path}", "org/fr/", "allow"),
    ]
    urls = [url for url, *_ in cases]
    rows = run_url_filter(
        spark, urls, [(None, None)], URL_RULES, TreeSettings(depth=2)
    ).collect()
    assert_conflicting_columns_preserved(rows)
    assert_same_rows([(r.url, r.host, r.path, r.rule, r.verdict) for r in rows], cases)


def test_templates_generalize_to_unlabeled_pages(spark):
    names = sorted(set(generate_words(0, 60)))[:40]
    url_patterns = {
        "http://a.test/en/news/{n}.html": ("/{de,...}/news/{n}.html", False),
        "http://a.test/de/news/{n}.html": ("/{de,...}/news/{n}.html", False),
        "http://a.test/en/tag/{name}/": ("/{de,...}/tag/*", True),
        "http://a.test/de/tag/{name}": ("/{de,...}/tag/*", True),
        "http://b.test/{name}/posts": ("/*/posts", False),
        "http://b.test/{name}/login": ("/*/login", True),
        "http://c.test/en/tag/{name}": ("/en/tag/*", False),
    }
    pages = [
        (pattern.format(n=n, name=name), template, is_bad, n % 2)
        for pattern, (template, is_bad) in url_patterns.items()
        for n, name in enumerate(names)
    ]
    # A single bad label is not enough evidence to block a template.
    pages += [(f"http://d.test/{n}", "/{n}", False, False) for n in range(9)]
    labels = [(url, is_bad) for url, _, is_bad, is_labeled in pages if is_labeled]
    result = run_url_filter(
        spark, [url for url, *_ in pages], [*labels, ("http://d.test/1", True)]
    )
    assert_same_rows(
        result.select("url", "template", "verdict"),
        [
            (url, template, "block" if is_bad else "allow")
            for url, template, is_bad, _ in pages
        ],
    )


def test_manual_rule_overrides_blocked_template(spark_at_scale):
    urls = [
        f"http://x.org/{language}/{n}" for language in ("fr", "es") for n in range(20)
    ]
    result = run_url_filter(
        spark_at_scale, urls, [(url, True) for url in urls], URL_RULES
    )
    expected = [(url, "allow" if "/fr/" in url else "block") for url in urls]
    assert_same_rows(result.select("url", "verdict"), expected)


def test_blocks_small_spam_host_despite_host_skew(spark, tmp_path):
    is_spam = col("id") < 5
    spark.range(100_005).select(
        "id",
        format_string(
            "http://%s.test/%d", when(is_spam, "junk").otherwise("big"), "id"
        ),
        when(is_spam, "<p>buy now</p>").otherwise(f"<p>{text(0, 50)}</p>"),
    ).toDF("page_id", "url", "html").write.parquet(f"{tmp_path}/pages.parquet")
    verdict_counts_df = (
        url_verdicts(spark, str(tmp_path)).groupBy("host", "verdict").count()
    )
    assert_same_rows(
        verdict_counts_df, [("junk.test", "block", 5), ("big.test", "allow", 100_000)]
    )


def test_handles_empty_input(spark):
    assert run_url_filter(spark, []).isEmpty()
