import pytest
from pyspark.sql import Observation
from pyspark.sql.functions import count, lit

from footfall.llm.url_filter import ALLOW, BLOCK, UrlRule, UrlClassifier, classify_urls
from tests.llm.support import generate_text
from tests.support import make_df, collect_sorted_rows

LABELLED_URL_SCHEMA = "url string, verdict string"


def make_urls_df(spark, urls):
    return make_df(spark, list(enumerate(urls)), "page_id bigint, url string")


def generate_labelled_urls(seeds) -> list[tuple[str, str]]:
    """Generate URLs labelled BLOCK for "casino" in the host or "pills" in the path, else ALLOW."""
    templates = [
        ("https://{}casino.example/{}", BLOCK),
        ("http://{}.example/pills/{}", BLOCK),
        ("https://{}.example/casino/{}", ALLOW),
        ("http://{}.example/news/{}?pills", ALLOW),
    ]
    return [
        (url.format(*generate_text(2, seed).split()), verdict)
        for seed in seeds
        for url, verdict in templates
    ]


@pytest.fixture(scope="module")
def untrained(spark):
    return UrlClassifier(make_df(spark, [], LABELLED_URL_SCHEMA))


def test_held_out_accuracy_and_edge_case_urls(spark):
    invalid_rows = [
        (None, ALLOW),
        ("https://a.example/", None),
        ("https://a.example/", "maybe"),
    ]
    train_df = make_df(
        spark, generate_labelled_urls(range(60)) + invalid_rows, LABELLED_URL_SCHEMA
    ).coalesce(1)
    held_out = generate_labelled_urls(range(100, 150))
    urls = [url for url, _ in held_out] + [
        None,
        "",
        f"http://a.example/news/{'é' * 200_000}",
    ]
    pages_df = make_urls_df(spark, urls).withColumns(
        dict.fromkeys(["features", "host"], lit(0))
    )
    rows = collect_sorted_rows(
        classify_urls(pages_df, UrlClassifier(train_df)),
        "page_id",
        "verdict",
        "block_probability",
    )
    assert (
        sum(row[1] == verdict for row, (_, verdict) in zip(rows, held_out))
        >= 0.97 * 200
    )
    assert len(rows) == len(urls) and all(0 < row[2] < 1 for row in rows)


def test_classifies_urls_in_session_with_observed_metrics(spark):
    spark.range(1).observe(Observation(), count("*")).collect()
    urls, verdicts = zip(*generate_labelled_urls([0]))
    classifier = UrlClassifier(
        make_df(spark, generate_labelled_urls(range(5)), LABELLED_URL_SCHEMA).coalesce(
            1
        )
    )
    classified_df = classify_urls(make_urls_df(spark, urls), classifier)
    assert collect_sorted_rows(classified_df, "page_id", "verdict") == list(
        enumerate(verdicts)
    )


def test_parses_urls_and_applies_longest_matching_rule(spark, untrained):
    rules = [UrlRule(BLOCK, "net", "/"), UrlRule(ALLOW, "example.net", "/en/")]
    cases = {
        "HTTP://WWW.Example.NET/en/A?x#y": (
            "www.example.net",
            "/en/A",
            "example.net/en/",
            ALLOW,
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", BLOCK),
        "http://myexample.net/en/": ("myexample.net", "/en/", "net/", BLOCK),
        "http://net/\n": ("net", "/\n", "net/", BLOCK),
        "http://example.net?/en/": ("example.net", "", None, ALLOW),
        "http://É.planet/#/": ("É.planet", "/", None, ALLOW),
        "a://b.org/://c.net/": ("b.org", "/://c.net/", None, ALLOW),
        "example.net/x": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    rows = collect_sorted_rows(
        classify_urls(make_urls_df(spark, cases), untrained, rules)
    )
    assert [row[1:5] for row in rows] == list(cases.values())


def test_tied_rules_duplicate_rows_and_empty_input(spark, untrained):
    rules = [UrlRule(ALLOW, "org", "/"), UrlRule(BLOCK, "org", "/")]
    page_df = make_urls_df(spark, ["http://example.org/"])
    assert (
        collect_sorted_rows(
            classify_urls(page_df.union(page_df), untrained, rules), "verdict"
        )
        == [(BLOCK,)] * 2
    )
    assert classify_urls(make_urls_df(spark, []), untrained).collect() == []
