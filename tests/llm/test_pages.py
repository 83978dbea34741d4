"""Operations on web pages.  Addresses and pages are made up for the tests."""

from __future__ import annotations

import random
import re

import pytest

from keywise.llm import html_text, urls

RULES = (urls.Rule("allow", "com"), urls.Rule("block", "example.com", "/en/"), urls.Rule("allow", "www.example.com", "/en/"))


@pytest.mark.parametrize(
    ("url", "host", "path", "rule", "verdict"),
    [
        ("https://A.Example.com/en/x?q#f", "a.example.com", "/en/x", "example.com/en/", "block"),
        ("https://www.example.com/en/", "www.example.com", "/en/", "www.example.com/en/", "allow"),
        ("http://myexample.com/en/", "myexample.com", "/en/", "com/", "allow"),
        ("http://example.com", "example.com", "", None, "allow"),
        ("http://porn.com/", "porn.com", "/", "com/", "allow"),
        ("http://x.org/free/PORN", "x.org", "/free/PORN", None, "block"),
        ("http://x.org/casino-bonus", "x.org", "/casino-bonus", None, "block"),
        ("http://x.org/casino/casino", "x.org", "/casino/casino", None, "allow"),
        ("http://x.org/sussex/pornic", "x.org", "/sussex/pornic", None, "allow"),
        ("no address", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ],
)
def test_judged_urls(spark, url, host, path, rule, verdict):
    pages = spark.createDataFrame([(1, url, "x")], "page_id long, url string, key string")
    row = urls.judge_urls(pages, RULES).first()
    assert (row.host, row.path, row.rule, row.verdict) == (host, path, rule, verdict)


def test_terms_match_a_plain_search(spark, tmp_path):
    """Random addresses against one regular expression per term."""
    (tmp_path / "terms").write_text("!bad\n! worse-still\n\nbonus\nBet\nbe\n  spiel \n!\n")
    strict, soft = urls.read_terms(spark, str(tmp_path / "terms"))
    assert (sorted(strict), sorted(soft)) == (["bad", "worse-still"], ["Bet", "be", "bonus", "spiel"])
    rng = random.Random(3)
    parts = ["bad", "worse-still", "worse", "bonus", "BET", "be", "Spiel", "ß", "7", "x"]
    found = ["http://h.org/" + "".join(rng.choice(parts) + rng.choice(["", "-", "/", ".", "?"]) for _ in range(4)) for _ in range(400)]
    pages = spark.createDataFrame(list(enumerate(found)), "page_id long, url string")
    verdicts = set()
    for row in urls.judge_urls(pages, strict=strict, soft=soft).collect():
        hits = [
            sum(bool(re.search(rf"(?<![^\W_]){re.escape(t.lower())}(?![^\W_])", found[row.page_id].lower())) for t in terms)
            for terms in (strict, soft)
        ]
        assert [row.strict_hits, row.soft_hits] == hits, found[row.page_id]
        assert row.verdict == ("block" if hits[0] or hits[1] >= 2 else "allow")
        verdicts.add(row.verdict)
    assert len(verdicts) == 2
    assert urls.judge_urls(pages.limit(0), strict=strict).count() == 0


def page(body):
    return f"<!DOCTYPE html><html><head><title>T</title><script>var t='</p>';</script></head><body>{body}"


FRAME = '<nav><ul><li><a href="/a">Menu</a></ul></nav><div class="ad">{ad}</div>{main}<footer>&copy; us</footer>'


def test_main_text_follows_the_host(spark):
    long = "Long enough to be taken for the main text of this page. " * 3
    article = '<div class="story-{n}"><h1>Head &amp; line</h1><p>First <b>bold</b>\n line<br>more<p>Second 1 < 2</div>'
    rows = [(i, f"http://h.example/{i}", page(FRAME.format(ad="buy", main=article.format(n=i)))) for i in range(3)]
    rows.append((3, "http://H.example/3", page(f'<div class="story-3"><p>Brief.</div><div class="ad-box"><p>{long}</div>')))
    rows.append((4, "http://other.example/", page(f'<div class="box"><p>{long}</div><section id="comments"><p>{long * 9}</section>')))
    rows += [(5, None, None), (6, "http://h.example/6", ""), (7, "http://h.example/7", "plain words &eacute;"), (7, "http://h.example/7", "plain words &eacute;")]
    pages = spark.createDataFrame([(*r, "x", "y") for r in rows], "page_id long, url string, html string, path string, host string")
    got = {r.page_id: r for r in html_text.extract_main_text(pages).collect()}
    assert got[0].text == got[2].text == "Head & line\nFirst bold line more\nSecond 1 < 2"
    assert got[3].text == "Brief."
    assert got[4].text == long.strip()
    assert (got[5].text, got[6].text, got[7].text) == ("", "", "plain words é")
    assert all(r.n_chars == len(r.text) for r in got.values())
    assert html_text.extract_main_text(pages.limit(0)).count() == 0


STORY = "<p>" + "A sentence of the story that the page was made for. " * 5


@pytest.mark.parametrize(
    "body",
    [
        '<div class="content-sidebar-wrap"><div class="entry">{}</div><div class="sidebar"><p>Other things</div></div>',
        '<form action="/"><nav>Menu</nav><div class="entry">{}</div></form>',
        '<p>Site of stories</p><div class="has-sidebar"><article>{}</article></div>',
        '<div class="entry"><img class="banner" src="x"><hr class="ad">{}</div>',
    ],
)
def test_text_in_marked_wrappers_and_after_void_elements(body):
    found = html_text.blocks(page(body.format(STORY)))
    assert html_text.main_text(found, html_text.best_path(found)[0]) == STORY[3:].strip()


def test_long_comments_are_not_the_main_text():
    comments = '<div id="comments"><article class="comment"><div>{0}</div></article><div class="comment"><div>{0}</div></div></div>'
    found = html_text.blocks(page(f'<div class="entry">{STORY}</div>' + comments.format(STORY * 4)))
    assert html_text.main_text(found, html_text.best_path(found)[0]) == STORY[3:].strip()


@pytest.mark.parametrize(
    "body",
    [
        '<article><section class="intro">{0}</section><section class="body">{0}{0}</section></article>',
        '<main><p>First words<blockquote>{0}</blockquote></main>',
        '<div class="post"><div class="intro">{0}</div><div class="body">{0}{0}</div></div>',
        '<div class="post"><p>First words<table><tr><td>{0}</table></div>',
    ],
)
def test_all_parts_of_an_article_are_read(body):
    found = html_text.blocks(page(body.format(STORY) + '<div class="ad-box"><p>Another thing</div>'))
    text = html_text.main_text(found, html_text.best_path(found)[0])
    assert text == "\n".join(t for _, t, _ in found if t != "Another thing")


LINKS = '<div class="left"><a href="/">Home</a> <a href="/a">About us</a></div>'


@pytest.mark.parametrize(
    ("body", "expected"),
    [
        ('<div class="lead">Short lead.</div><div class="post">{0}</div><div class="end">The end.</div>', "Short lead.\n{0}\nThe end."),
        ('<h1>Headline</h1><div class="post">{0}</div>', "Headline\n{0}"),
        ('<div class="wrap"><h1>Headline</h1><div class="post">{0}</div></div>', "Headline\n{0}"),
        ("<section>First.</section><section>{0}{0}</section>", "First.\n{0}\n{0}"),
        ('<article><p class="social">A social question.</p>{0}<div class="recipe-menu">Soup, then fish.</div></article>', "A social question.\n{0}\nSoup, then fish."),
        ('<article>{0}<div class="social"><a href="#">Share</a> this. <a href="#">Follow us</a></div><div class="share">Share</div></article>', "{0}"),
        ('<article>{0}<div class="comments"><p>I liked it.</div><div class="ad">Buy now.</div></article>', "{0}"),
    ],
)
def test_short_parts_stay_and_furniture_goes(body, expected):
    found = html_text.blocks(page(LINKS + body.format(STORY) + '<div class="ad">Buy this.</div>'))
    assert html_text.main_text(found, html_text.best_path(found)[0]) == expected.format(STORY[3:].strip())
