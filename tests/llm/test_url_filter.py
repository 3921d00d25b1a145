import random
import re
from importlib import resources
from urllib.parse import unquote

import pytest

from tallydock.llm import queries
from tallydock.llm.url_filter import (
    SOFT_TERMS,
    STRICT_TERMS,
    Rule,
    Vocabulary,
    classify_urls,
)
from tests.helpers import frame
from tests.llm.corpora import read_sample_rows, sort_rows, with_clashing_columns


def collect_url_verdicts(spark, urls, columns, *classify_args):
    pages = with_clashing_columns(
        spark.createDataFrame([(url,) for url in urls], "url string").coalesce(1)
    )
    return {
        row[0]: tuple(row[1:])
        for row in classify_urls(pages, *classify_args)
        .select("url", *columns)
        .collect()
    }


def brute_force_verdict(url, rules, weights):
    """Return the expected verdict for a URL by checking every rule and every term."""
    host, path = (
        re.search(r"://([^/?#]*)([^?#]*)", url or "") or re.match("()()", "")
    ).groups()
    dotted_host = f".{host}".encode().lower().decode()
    matched_rules = [
        rule
        for rule in rules
        if path.startswith(rule.path) and dotted_host.endswith(f".{rule.host}")
    ]
    if matched_rules:
        return max(
            (len(rule.host + rule.path), len(rule.host), rule.verdict)
            for rule in matched_rules
        )[2]
    decoded_url = unquote(url or "").lower()
    matched_terms = [
        term
        for term in weights
        if re.search(rf"(?<![^\W\d_]){re.escape(term)}(?![^\W\d_])", decoded_url)
    ]
    return "block" if sum(weights[term] for term in matched_terms) >= 1 else "allow"


def test_large_rule_table_and_weighted_terms_match_brute_force(spark, any_size):
    # All URLs are synthetic.
    rng = random.Random(0)
    rules = [
        Rule(rng.choice(["allow", "block"]), f"h{n}.org", "") for n in range(50_000)
    ]
    rules += [
        Rule(rng.choice(["allow", "block"]), "forum.h7.org", f"/r/{n}")
        for n in range(50_000)
    ]
    weights = {"red": 0.25, "red fox": 0.5, "fox": 0.25, "owl": 0.75, "wolf": 1.0}
    hosts = ["h7.org", "a.forum.h7.org", "H49999.org", "h50000.org", "xh7.org", "org"]
    path_parts = [
        "r/1",
        "r/4999",
        "9",
        "red",
        "%20",
        "fox",
        "OWL",
        "wolf",
        "/",
        "-",
        "/",
        "-",
        "é",
    ]
    urls = [
        f"x://{rng.choice(hosts)}/{''.join(rng.choices(path_parts, k=6))}"
        for _ in range(150)
    ]
    terms_df = frame(
        spark,
        "term string, weight double",
        [*weights.items(), ("Owl", 0.1), (None, 1.0), ("x", None)],
    )
    pages = frame(spark, "url string", [(url,) for url in urls * 2])
    rules_df = frame(
        spark, "verdict string, host string, path string", map(vars, rules)
    )
    verdicts_df = classify_urls(
        pages, rules_df, Vocabulary.from_table(terms_df, max_terms=5)
    ).select("url", "verdict")
    assert sort_rows(verdicts_df.collect()) == sort_rows(
        [(url, brute_force_verdict(url, rules, weights)) for url in urls] * 2
    )
    with pytest.raises(ValueError, match="too many"):
        Vocabulary.from_table(terms_df, max_terms=4)


def test_sample_page_verdicts_match_brute_force(spark, sample):
    weights = dict.fromkeys(SOFT_TERMS, 0.5) | dict.fromkeys(STRICT_TERMS, 1)
    pages = read_sample_rows(sample, "pages", "page_id", "url")
    expected = [
        (page_id, brute_force_verdict(url, queries.URL_RULES, weights))
        for page_id, url in pages
    ]
    assert sort_rows(
        queries.url_verdicts(spark, sample).select("page_id", "verdict").collect()
    ) == sort_rows(expected)


def test_longest_matching_rule_takes_precedence(spark):
    # All URLs are synthetic.
    expected = {
        "https://WWW.Example.com/en/porn": (
            "www.example.com",
            "/en/porn",
            "www.example.com/en/",
            "allow",
        ),
        "https://m.example.com/en/?q=/x": (
            "m.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "https://notexample.com/en/1#top": ("notexample.com", "/en/1", "com/", "allow"),
        "https://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "https://example.com?to=http://a.net/es/": ("example.com", "", None, "allow"),
        "ftp://net/fr/a\nb": ("net", "/fr/a\nb", "net/fr/", "block"),
        "http://É.planet/es/": ("É.planet", "/es/", None, "allow"),
        "http://a.net:80/es/": ("a.net:80", "/es/", None, "allow"),
        "a.net/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    assert (
        collect_url_verdicts(
            spark, expected, ["host", "path", "rule", "verdict"], queries.URL_RULES
        )
        == expected
    )


def test_blocks_on_one_strict_term_or_multiple_distinct_soft_terms(spark):
    # All URLs are synthetic.
    expected = {
        "http://a.org/XXX": (1, 0, "block"),
        "http://a.org/%70orn-1": (1, 0, "block"),
        "http://casino.org/?bonus=1": (0, 2, "block"),
        "http://casino.org/casino/casino": (0, 1, "allow"),
        "http://essex.org/alphabet/better/xxxl": (0, 0, "allow"),
        "http://a.org/" + "a/" * 100_000 + "warez": (1, 0, "block"),
    }
    assert (
        collect_url_verdicts(spark, expected, ["strict_hits", "soft_hits", "verdict"])
        == expected
    )


def test_ties_empty_vocabularies_and_no_rows(spark):
    rules = [Rule("allow", "a.org"), Rule("block", "a.org")]
    actual = collect_url_verdicts(
        spark, ["x://a.org", "x://xxx"], ["verdict"], rules, Vocabulary((), ())
    )
    assert actual == {"x://a.org": ("block",), "x://xxx": ("allow",)}
    assert collect_url_verdicts(spark, [], ["verdict"]) == {}
    with pytest.raises(ValueError):
        Rule("maybe", "a.org")


def test_sample_pages_match_reference_sql(spark, sample, duck):
    columns = ("page_id", "host", "path", "rule", "if(rule IS NULL, NULL, verdict)")
    expected = duck.sql(
        resources.files("tallydock.llm")
        .joinpath("sql/url_rule_matches.sql")
        .read_text()
    ).fetchall()
    assert sort_rows(
        queries.url_verdicts(spark, sample).selectExpr(*columns).collect()
    ) == sort_rows(expected)
