"""Test URL rules and path templates against hand-computed results. All URLs are synthetic."""

from itertools import product

import pytest
from pyspark.sql.functions import lit

from reviewlake.llm.jobs import URL_RULES, url_verdicts
from reviewlake.llm.url_filter import UrlRule, judge_urls, contains_any_word
from reviewlake.session import settings
from tests.llm.corpus import write_corpus
from tests.support import LARGE_DATA_SETTINGS, assert_rows, table

SLUGS = ["".join(letters) for letters in product("pqrs", repeat=2)]


def test_longest_matching_rule_takes_precedence(spark):
    cases = [
        (None, "", "", None, "allow"),
        ("example.org/es/", "", "", None, "allow"),
        ("http://example.org", "example.org", "", None, "allow"),
        ("http://example.org?to=http://x/es/", "example.org", "", None, "allow"),
        (
            "HTTP://WWW.Example.ORG/es/A#x/y",
            "www.example.org",
            "/es/A",
            "example.org/es/",
            "block",
        ),
        ("://ÉXAMPLE.org/ES/\n", "Éxample.org", "/ES/\n", "org/", "allow"),
        ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        (
            "http://example.org/en/17?q",
            "example.org",
            "/en/17",
            "example.org/en/1",
            "block",
        ),
        ("http://example.org:80/es/", "example.org:80", "/es/", None, "allow"),
        *[("http://com/de/", "com", "/de/", "com/de/", "block")] * 2,
        ("http://a.com" + "/deep" * 5000, "a.com", "/deep" * 5000, None, "allow"),
    ]
    pages = table(spark, [case[:1] for case in cases], "url string")
    pages_with_collisions = pages.withColumns(
        dict.fromkeys(["host", "rule", "purity", "leaf", "rejected"], lit(1))
    )
    result = judge_urls(
        pages_with_collisions, [*URL_RULES, UrlRule("allow", "com", "/de/")]
    ).filter("leaf = 1 AND rejected = 1")
    assert_rows(result.select("url", "host", "path", "rule", "verdict"), cases)


def test_templates_propagate_labels_to_unlabelled_urls_on_same_host(spark):
    labelled = [
        *((f"a/tag/{slug}/feed", True) for slug in SLUGS),
        *(
            (f"a/{section}/{number}.html", False)
            for section in ("news", "sport")
            for number in range(40)
        ),
        *((f"a/forum/{number}.html", number < 4) for number in range(10)),
        *(
            (f"a/{section}/{number}", True)
            for section in ("ads", "promo")
            for number in range(3)
        ),
        ("a/once/1", True),
    ]
    unlabelled = {
        "a/tag/unseen/feed": ("/?bad/?/feed", 17 / 18, "block"),
        "a/promo/77": ("/?bad/#", 7 / 8, "block"),
        "a/sport/77.html": ("/?good/#.html", 1 / 82, "allow"),
        "a/forum/77.html": ("/forum/#.html", 5 / 12, "allow"),
        "a/once/2": ("/once/#", 2 / 3, "allow"),
        "a/file/0123456789abcdef-ab.pdf": ("/file/#id.pdf", 0.5, "allow"),
        "b/promo/77": ("/promo/#", 0.5, "allow"),
    }
    rows = [
        (f"http://{url}", is_bad)
        for url, is_bad in [*labelled, *((url, None) for url in unlabelled)]
    ]
    with settings(spark, LARGE_DATA_SETTINGS):
        result = judge_urls(
            table(spark, rows, "url string, bad boolean"), is_bad="bad"
        ).filter("bad IS NULL")
        expected = [(f"http://{url}", *outcome) for url, outcome in unlabelled.items()]
        assert_rows(result.select("url", "template", "purity", "verdict"), expected)


def test_keywords_match_only_whole_words_in_host_and_path(spark):
    cases = {
        "http://Poker24.test": True,
        "http://a.test/x_bet.html": True,
        "http://alphabet.test/beté": False,
        "http://a.test/?q=poker#bet": False,
        "poker": False,
        None: False,
    }
    urls = table(spark, zip(cases), "url string")
    assert_rows(
        urls.select("url", contains_any_word("url", ["bet", "poker"])),
        list(cases.items()),
    )


def test_job_blocks_spam_templates_but_not_isolated_keyword_matches(spark, tmp_path):
    verdicts = {
        **{f"http://a.test/offers/poker-{slug}": "block" for slug in SLUGS},
        "http://a.test/offers/harmless-name": "block",
        **{f"http://a.test/news/{slug}": "allow" for slug in SLUGS},
        "http://a.test/news/casino-closes": "allow",
        **{f"http://poker.example.org/fr/{number}": "allow" for number in range(20)},
    }
    pages = [(page_id, url, None) for page_id, url in enumerate(verdicts)]
    result = url_verdicts(spark, write_corpus(tmp_path, pages=pages))
    assert_rows(result.select("page_id", "verdict"), list(enumerate(verdicts.values())))


def test_unknown_verdict_raises(spark):
    with pytest.raises(ValueError, match="maybe"):
        judge_urls(table(spark, [], "url string"), [UrlRule("maybe", "org", "/")])
