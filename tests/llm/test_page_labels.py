"""Tests for content-based page labels. All pages are synthetic."""

from collections import Counter

import pytest

from tests.llm.support import with_conflicting_columns
from tests.support import collect_multiset, make_df
from windrow.llm.page_labels import label_by_content

PAGES_SCHEMA = "url STRING, html STRING"


def test_matches_only_whole_words_outside_html_tags(spark):
    cases = [
        ("<p>Our <b>CASINO</b>!</p>", True),
        ("<p>Alphabets, spills and écasino</p>", False),
        ('<a href="/casino">News</a>', False),
        ("< " * 100_000 + "poker", True),
        ("", False),
        (None, None),
    ]
    rows = [(str(i), html) for i, (html, _) in enumerate(cases)] * 2
    expected = Counter([(str(i), label) for i, (_, label) in enumerate(cases)] * 2)
    assert (
        collect_multiset(
            label_by_content(
                with_conflicting_columns(make_df(spark, rows, PAGES_SCHEMA))
            )
        )
        == expected
    )


def test_custom_keywords_are_matched_literally(spark):
    pages_df = make_df(
        spark, [("a", "get 1.5 million"), ("b", "get 125 million")], PAGES_SCHEMA
    )
    assert dict(label_by_content(pages_df, ["1.5 million"]).collect()) == {
        "a": True,
        "b": False,
    }
    with pytest.raises(ValueError):
        label_by_content(pages_df, [])
