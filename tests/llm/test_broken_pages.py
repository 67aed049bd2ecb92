"""Large pages with broken markup, made up for the test: a parser that rescans them would take hours."""

from __future__ import annotations

import pytest

from geodemand.llm.pages import main_text

ARTICLE = "<article><p>Bread is baked here.</p></article>"


@pytest.mark.parametrize(
    "rest",
    [
        "<a " * 300_000,
        "<!--" * 200_000,
        "<div><section></p></li>" * 40_000,
        "<section>" * 50_000 + "</div>" * 50_000,
    ],
    ids=["unfinished tags", "unfinished comments", "wrong end tags", "stray end tags"],
)
def test_broken_markup_after_the_article(rest):
    assert main_text(ARTICLE + rest) == "Bread is baked here."


def test_text_after_the_last_tag_stays():
    assert main_text("<p>one</p> 2 < 3 and more") == "one\n2 < 3 and more"


def test_cut_off_tag_is_dropped():
    assert main_text('<p>one</p>two <a href="x') == "one\ntwo"
