"""Tests for URL filtering. All URLs are synthetic."""

import random
from fnmatch import fnmatchcase

from starloom.llm.tables import read_pages
from starloom.llm.urls import (
    UrlRule,
    find_candidate_rules,
    classify_urls,
    create_rule_table,
    url_verdicts,
)
from tests.llm.corpus import table, write_corpus
from tests.support import create_df

# Maps each URL to its expected (host, path, site rule, verdict).
URL_CASES = {
    "https://example.com/en/1": ("example.com", "/en/1", "example.com/en/", "block"),
    "https://A.Example.COM/en/?x=/fr/": (
        "a.example.com",
        "/en/",
        "example.com/en/",
        "block",
    ),
    "https://m.www.example.com/en/1#x": (
        "m.www.example.com",
        "/en/1",
        "www.example.com/en/",
        "allow",
    ),
    "https://example.com/EN/1": ("example.com", "/EN/1", "com/", "allow"),
    "https://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
    "https://casino.com/": ("casino.com", "/", "com/", "allow"),
    "https://casino.com?/": ("casino.com", "", None, "block"),
    "https://a.net/fr/"
    + "x/" * 50_000: ("a.net", "/fr/" + "x/" * 50_000, "net/fr/", "block"),
    "://net/es/\n": ("net", "/es/\n", "net/es/", "block"),
    "https://a.net/es": ("a.net", "/es", None, "allow"),
    "https://a.net:80/es/": ("a.net:80", "/es/", None, "allow"),
    "https://a.org/b.net/es/http://c.com/": (
        "a.org",
        "/b.net/es/http://c.com/",
        None,
        "allow",
    ),
    "http://blog.free-bets.example.org/x": (
        "blog.free-bets.example.org",
        "/x",
        None,
        "block",
    ),
    "http://alphabets.example.org/bets": (
        "alphabets.example.org",
        "/bets",
        None,
        "allow",
    ),
    "http://É.org/a/login.php": ("É.org", "/a/login.php", None, "block"),
    "http://a.org/logins": ("a.org", "/logins", None, "allow"),
    "example.com/en/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def test_site_rules_override_keywords_and_longest_match_wins(spark, tmp_path):
    verdicts_df = url_verdicts(
        spark, write_corpus(tmp_path, pages=list(enumerate(URL_CASES)))
    ).orderBy("page_id")
    assert [tuple(row[1:5]) for row in verdicts_df.collect()] == list(
        URL_CASES.values()
    )


def test_handles_duplicate_rows_tied_rules_and_null_rule_fields(
    spark, tmp_path, results_of
):
    pages = read_pages(
        spark,
        write_corpus(
            tmp_path, pages=[(1, "http://a.org/x")] * 2 + [(None, "http://a.org/")]
        ),
    )
    tied_rules = [
        UrlRule("allow", "a.org", "/x"),
        UrlRule("block", "A.org", "/x"),
        UrlRule("block", "a.org", "/x"),
    ]
    incomplete_rules = [
        UrlRule(None, "a.org", "/", 9),
        UrlRule("block", None),
        UrlRule("allow", "org", None, None),
    ]
    rules_df = create_rule_table(spark, tied_rules + incomplete_rules)
    classified_rows = results_of(pages, classify_urls(pages, rules_df))
    assert {(row.page_id, row.rule, row.verdict) for row in classified_rows} == {
        (1, "a.org/x", "block"),
        (None, "org", "allow"),
    }
    assert {
        row.verdict
        for row in classify_urls(
            pages, create_rule_table(spark, []), default="block"
        ).collect()
    } == {"block"}


def test_rule_index_matches_brute_force(spark, no_broadcast):
    rng = random.Random(1)

    def random_string(alphabet, max_length):
        return "".join(rng.choices(alphabet, k=rng.randint(1, max_length)))

    url_parts = [
        (random_string("ab.-", 7), "/" + random_string("ab/.", 6)) for _ in range(400)
    ]
    rules = [
        UrlRule(
            "block",
            random_string("aabb.-*", 5),
            "/" + random_string("ab/.*", 4),
            priority,
        )
        for priority in range(150)
    ]
    pages = table(
        spark,
        "pages",
        [
            (index, f"http://{host}{path}")
            for index, (host, path) in enumerate(url_parts)
        ],
    )
    classified_rows = classify_urls(pages, create_rule_table(spark, rules)).collect()
    assert 50 < sum(row.rule is not None for row in classified_rows) < 400
    for row in classified_rows:
        host_rules = [
            rule
            for rule in rules
            if any(fnmatchcase(row.host, prefix + rule.host) for prefix in ("", "*."))
        ]
        matching_rules = [
            rule.host + rule.path
            for rule in host_rules
            if fnmatchcase(row.path, f"{rule.path}*")
        ]
        assert row.rule == (matching_rules[-1] if matching_rules else None)


def test_candidate_lookup_returns_only_rules_indexed_by_rare_url_tokens(spark):
    urls_df = create_df(
        spark,
        {"host": "string", "path": "string"},
        [(f"s{n}.example.com", "/en/") for n in range(200)],
    )
    rules_df = create_rule_table(
        spark, [UrlRule("block", f"s{n}.example.com", "/en/") for n in range(100, 1100)]
    )
    candidates = find_candidate_rules(urls_df, rules_df).collect()
    assert sorted(row.token for row in candidates) == [f"s{n}" for n in range(100, 200)]
