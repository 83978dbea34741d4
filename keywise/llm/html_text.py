"""Main text of web pages by consensus on each host.

Pages of one host share a template.  On every page the containers (``div``,
``article``, ``section`` and the like) are scored by the text they hold
outside links and known page furniture, and the page votes for the path of
its best one, written as tags and classes without numbers.  The path with most
votes on a host then shows where the text is on all of its pages, so a page with
a short article and a long advert still gives its article.  All text in the
page part around that path is read (the article or, without one, the body),
however short; only furniture and lists of links stay out.

Furniture is known by its tag or by words in its names, and such words also
name wrappers of whole pages (``content-sidebar-wrap``).  So furniture stays in
the paths as marked steps, and where a marked wrapper holds the page's main
text, the page votes for a path inside it.  Names of link lists (``menu``,
``social``) may also be the topic of a paragraph, so inside an article they count
only where the element holds links or no sentence.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keywise.llm.storage import join_lookup
from keywise.llm.urls import split_url
from keywise.workspace import stored

_TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)"""
    r"""|<(?P<raw>script|style|title|noscript|template|textarea|iframe|svg|math|object)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"""
    r"""|<(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<attributes>(?:[^>"']++|"[^"]*"|'[^']*')*+)>"""
    r"""|<(?P<end2>/?)(?P<tag2>[a-z][a-z0-9:-]*)[^>]*>"""
    r"""|<[!?/][^>]*>|<[a-z/!][^>]*\Z""",
    re.S | re.I,
)
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)

CONTAINERS = frozenset("article blockquote body center div main section table".split())
FURNITURE_TAGS = frozenset("aside button dialog footer form header menu nav select".split())
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q ruby rt rp s samp small span"
    " strike strong sub sup time tt u var wbr".split()
)
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Words in an element's class, id or role that mark it as page furniture.
FURNITURE_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus"
    " footer masthead menu nav navbar navigation newsletter notice popup promo recommended related replies respond"
    " share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
#: Those of them that name lists of links.
LINK_NAMES = frozenset(
    "breadcrumb breadcrumbs menu nav navbar navigation recommended related share sharing social toolbar".split()
)

Block = tuple[str, str, int]


def blocks(html: str) -> list[Block]:
    """``(container path, text, characters in links)`` of a page's text blocks
    in page order.  Steps of the path that are page furniture begin with ``!``."""
    page = list(_scan(html))
    doubtful: dict[str, list[Block]] = defaultdict(list)
    for block in page:
        for m in re.finditer(r"/\?[^/]*", block[0]):
            doubtful[block[0][: m.end()]].append(block)
    # Inner steps are longer paths, so they are settled before the ones around them.
    for path in sorted(doubtful, key=len, reverse=True):
        held = doubtful[path]
        links = 2 * sum(linked for _, _, linked in held) > sum(len(text) for _, text, _ in held)
        prose = any(re.search(r"[.!?\u2026\u3002][\"')\]\u00bb\u201d\u2019]*$", text) for _, text, _ in held)
        above, _, step = path.rpartition("/?")
        settled = f"{above}/{'' if prose and not links else '!'}{step}"
        page = [(settled + p[len(path) :] if p == path or p.startswith(path + "/") else p, t, n) for p, t, n in page]
    return page


def _scan(html: str) -> Iterator[Block]:
    """As ``blocks``; steps that may be lists of links inside an article begin with ``?``."""
    open_tags: list[tuple[str, str]] = []
    parts: list[str] = []
    linked, link_start, size, at = 0, None, 0, 0

    def block() -> Iterator[tuple[str, str, int]]:
        nonlocal linked, size
        text = " ".join(unescape("".join(parts)).split()) if parts else ""
        if text:
            yield open_tags[-1][1] if open_tags else "", text, min(linked, len(text))
        parts.clear()
        linked = size = 0

    for m in _TAG.finditer(html):
        if m.start() > at:
            parts.append(html[at : m.start()])
            size += m.start() - at
            if link_start is not None:
                linked += m.start() - at
        at = m.end()
        tag = (m["tag"] or m["tag2"] or "").lower()
        if not tag:
            continue
        closing = bool(m["end"] or m["end2"])
        if tag == "a":
            link_start = None if closing else at
        if tag == "br":
            parts.append(" ")
            continue
        names = m["attributes"] or ""
        is_open = any(t == tag for t, _ in open_tags)
        if tag in INLINE_TAGS and not is_open and (closing or tag in VOID_TAGS or not names or not _furniture(names)):
            continue
        yield from block()
        if tag in VOID_TAGS:
            continue
        if closing:
            for i in range(len(open_tags) - 1, -1, -1):
                if open_tags[i][0] == tag:
                    del open_tags[i:]
                    break
            continue
        if tag == "body":
            open_tags.clear()
        above = open_tags[-1][1] if open_tags else ""
        # An article may be named after its topic, but among furniture it can be a comment.
        by_name = tag not in ("html", "body", "main") and (tag != "article" or "/!" in above)
        if tag in FURNITURE_TAGS or by_name and _furniture(names):
            doubtful = tag not in FURNITURE_TAGS and _ARTICLE.search(above) and "/!" not in above and not _furniture(names, FURNITURE_NAMES - LINK_NAMES)
            open_tags.append((tag, f"{above}/{'?' if doubtful else '!'}{_general(tag, names)}"))
        elif tag in CONTAINERS:
            open_tags.append((tag, f"{above}/{_general(tag, names)}"))
        elif is_open:
            open_tags.append((tag, above))
    parts.append(html[at:])
    yield from block()


def _names(attributes: str) -> list[str]:
    return [n.strip("\"'").lower() for n in _NAMED.findall(attributes)] if "=" in attributes else []


def _furniture(attributes: str, words: frozenset[str] = FURNITURE_NAMES) -> bool:
    return any(not words.isdisjoint(re.split(r"[\s_-]+", n)) for n in _names(attributes))


def _general(tag: str, attributes: str) -> str:
    """The tag with its classes, numbers left out."""
    found = re.search(r"""\bclass\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", attributes, re.I) if attributes else None
    names = re.sub(r"\d+", "", found[1].strip("\"'")).lower().split() if found else []
    return ".".join([tag, *sorted(set(names))])


def _main_zone(page: list[Block]) -> str:
    """The marked wrapper that holds the page's main text; mostly there is none (``""``).

    That takes an article or ``main`` with more unlinked text than there is
    outside furniture, where no other article is, or ten times that text in
    containers of any kind.  Long comments below a short text have neither.
    """
    inside: dict[str, int] = defaultdict(int)
    articles: dict[str, int] = defaultdict(int)
    for path, text, linked in page:
        zone, steps = _split(path)
        if not zone or steps and not _FIXED.search(zone):
            inside[zone] += len(text) - linked
            if _ARTICLE.search(steps):
                articles[zone] += len(text) - linked
    plain = inside.pop("", 0)
    found = [z for z, n in inside.items() if n > 10 * plain or articles[z] > plain and not articles[""]]
    return max(found, key=lambda z: (inside[z], z), default="")


_ARTICLE = re.compile(r"/(?:article|main)(?![^./])")
_FIXED = re.compile(r"/!(?:aside|button|dialog|footer|header|menu|nav|select)(?![^./])")


def _split(path: str) -> tuple[str, str]:
    """A path up to its last marked step, and the steps below that."""
    mark = path.rfind("/!")
    end = path.find("/", mark + 1) if mark >= 0 else 0
    return (path, "") if end < 0 else (path[:end], path[end:])


def page_part(path: str) -> str:
    """The article or ``main`` around ``path``; without one, the body or the marked wrapper around it."""
    zone, steps = _split(path)
    if m := re.search(r"^.*?/article(?![^./])[^/]*", steps) or re.search(r"^.*?/main(?![^./])[^/]*", steps):
        return zone + m[0]
    body = re.match(r"(?:/(?:html|center))*/body(?![^./])[^/]*", steps)
    return zone + (body[0] if body else "")


def best_path(page: list[Block]) -> tuple[str | None, int]:
    """The container path with most unlinked text; half of a container's text
    also counts for the one around it.  None for a page without text."""
    zone = _main_zone(page)
    scores: dict[str, float] = defaultdict(float)
    for path, text, linked in page:
        own, path = _split(path)
        weight = float(len(text) - linked) if own == zone else 0.0
        while weight >= 0:
            scores[path] += weight
            if not path or weight < 1:
                break
            path, weight = path.rpartition("/")[0], weight / 2
    if not scores:
        return None, 0
    path = max(scores, key=lambda p: (scores[p], p))
    return zone + path, int(scores[path])


def main_text(page: list[Block], path: str | None) -> str:
    """All blocks of the page part around ``path``, one per line, without
    furniture and, outside articles, without containers that are mostly links.
    Empty if the page has no text at ``path``."""

    def under(top: str) -> list[Block]:
        return [b for b in page if (b[0] == top or b[0].startswith(top + "/")) and "/!" not in b[0][len(top) :]]

    if path is None or not under(path):
        return ""
    part = page_part(path)
    found = under(part)
    if not _ARTICLE.search(_split(part)[1]):
        unlinked: dict[str, int] = defaultdict(int)
        for p, text, linked in found:
            unlinked[p] += len(text) - 2 * linked
        found = [b for b in found if unlinked[b[0]] >= 0 or b[0] == path or b[0].startswith(path + "/")]
    return "\n".join(text for _, text, _ in found)


def extract_main_text(pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """One row per page: ``key``, url, text, n_chars.

    A block is the text between two block-level tags, with character
    references decoded and white space collapsed; blocks are joined by line
    feeds.  Where a page lacks its host's winning path, its own best container
    is read.  A null or empty page gives an empty text; pages without a host
    vote together.
    """
    source = pages.select(pages[key].alias("key"), pages[url].alias("url"), pages[html].alias("html"))

    def vote(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            best = [best_path(blocks(h or "")) for h in batch["html"]]
            frame = pd.DataFrame({"host": [split_url(u)[0] for u in batch["url"]]})
            yield frame.assign(path=[b[0] for b in best], score=[b[1] for b in best]).dropna(subset=["path"])

    votes = source.select("url", "html").mapInPandas(vote, "host string, path string, score long")
    counted = votes.groupBy("host", "path").agg(F.count("*").alias("votes"), F.sum("score").alias("score"))
    winners = stored(counted.groupBy("host").agg(F.max(F.struct("votes", "score", "path"))["path"].alias("path")), "host-paths")

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = []
            for h, path in zip(batch["html"], batch["path"]):
                page = blocks(h or "")
                texts.append(main_text(page, path) or main_text(page, best_path(page)[0]))
            yield batch[["key", "url"]].assign(text=texts, n_chars=[len(t) for t in texts])

    host = F.when(F.instr("url", "://") > 0, F.translate(F.regexp_extract("url", r"(?s)^.*?://([^/?#]*)", 1), _UPPER, _UPPER.lower()))
    with_path = join_lookup(source.withColumn("host", F.coalesce(host, F.lit(""))), winners, ["host"])
    kind = dict(pages.dtypes)[key]
    return with_path.select("key", "url", "html", "path").mapInPandas(
        read, f"key {kind}, url string, text string, n_chars long"
    ).withColumnRenamed("key", key)


_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
