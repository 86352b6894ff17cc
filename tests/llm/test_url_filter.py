"""Tests for URL filtering on hand-written cases, and for the glob automaton against regexes."""

from __future__ import annotations

import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cupel.llm.recipe import URL_RULES
from cupel.llm.url_filter import ALLOW, BLOCK, GlobAutomaton, UrlRule, apply_url_rules
from tests.comparing import assert_same_rows, get_physical_plan

PAGES_SCHEMA = "page_id long, url string"


def test_longest_matching_rule_takes_precedence(cluttered):
    www = "www.example.com"
    long_host = "a." * 5_000 + "net"
    # These URLs are synthetic test data.
    cases = [
        ("https://WWW.Example.com/en/a?x#y", www, "/en/a", f"{www}/en/", ALLOW),
        ("http://m.example.com/en/", "m.example.com", "/en/", "example.com/en/", BLOCK),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", ALLOW),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", ALLOW),
        ("http://example.com", "example.com", "", None, ALLOW),
        ("http://example.com?/en/", "example.com", "", None, ALLOW),
        ("http://a.org/b.net/es/", "a.org", "/b.net/es/", None, ALLOW),
        ("http://a.net:80/es/", "a.net:80", "/es/", None, ALLOW),
        ("x?://É.NET/fr/\n://b.com/", "É.net", "/fr/\n://b.com/", "net/fr/", BLOCK),
        (
            f"://{long_host}/es/{'x' * 500_000}",
            long_host,
            f"/es/{'x' * 500_000}",
            "net/es/",
            BLOCK,
        ),
        ("example.com/en/", "", "", None, ALLOW),
        ("", "", "", None, ALLOW),
        (None, "", "", None, ALLOW),
    ]
    page_ids = [*range(len(cases)), None, None]
    rows = list(zip(page_ids, cases + cases[:1] * 2))
    actual = apply_url_rules(
        cluttered(PAGES_SCHEMA, *((n, case[0]) for n, case in rows)), URL_RULES
    )
    assert_same_rows(actual, [(n, *case[1:]) for n, case in rows])


def test_wildcards_ties_and_default_verdict(table):
    rules = [UrlRule(ALLOW, "a.org"), UrlRule(BLOCK, "?.org")]
    rules.append(UrlRule(ALLOW, "Wiki*.org", "/**.txt"))
    urls = ["s://a.org/", "s://de.wikix.org/a/b.txt", "s://wiki.org/a/b.pdf"]
    actual = apply_url_rules(
        table(PAGES_SCHEMA, *enumerate(urls)), rules, default=BLOCK
    )
    assert_same_rows(
        actual.select("page_id", "rule", "verdict"),
        [(0, "?.org/", BLOCK), (1, "Wiki*.org/**.txt", ALLOW), (2, None, BLOCK)],
    )
    assert "Exchange" not in get_physical_plan(actual)


def test_empty_input_empty_rules_and_invalid_rule(table):
    assert apply_url_rules(table(PAGES_SCHEMA), URL_RULES).collect() == []
    assert_same_rows(
        apply_url_rules(table(PAGES_SCHEMA, (1, "s://a/")), []),
        [(1, "a", "/", None, ALLOW)],
    )
    with pytest.raises(ValueError, match="bare host"):
        UrlRule(BLOCK, "example.com/en")


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.text("aabbé/*?", min_size=3, max_size=9), max_size=60),
    st.lists(st.text("abé/𠮷", max_size=12)),
)
def test_glob_automaton_matches_equivalent_regexes(globs, texts):
    wildcards = {"**": ".*", "*": "[^/]*", "?": "[^/]"}
    patterns = [
        re.sub(r"\*\*|[*?]", lambda match: wildcards[match[0]], glob) for glob in globs
    ]
    expected = [
        next(
            (n for n, pattern in enumerate(patterns) if re.match(pattern, text)),
            len(globs),
        )
        for text in texts
    ]
    assert (
        GlobAutomaton(globs).first_matches(pa.array(texts, pa.string())).tolist()
        == expected
    )


def test_globs_match_across_state_bitset_word_boundaries():
    globs = [f"{'x' * 70}*{i}." for i in range(300)]
    texts = pa.array(f"{'x' * 70}{i}." for i in range(10))
    assert GlobAutomaton(globs[::-1]).first_matches(texts).tolist() == list(
        range(299, 289, -1)
    )
