"""Judging web addresses before their pages are read.

Rules on hosts and paths decide first.  An address without a rule is searched
for terms of a weighted vocabulary with one Aho-Corasick automaton: a single
strict term blocks it, soft terms block it only when several different ones
occur.  A term counts only as a whole word of the address, so ``sussex`` does
not hold ``sex``.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

ALLOW, BLOCK = "allow", "block"

#: Terms that block an address on their own: English, German, French, Spanish.
STRICT_TERMS = (
    "bestiality", "camgirl", "camgirls", "escort-service", "hardcore-sex", "hentai", "milf", "onlyfans-leak",
    "porn", "porno", "pornhub", "pornography", "sexcam", "sexcams", "sexshop", "webcam-sex", "xvideos", "xxx",
    "erotikchat", "hobbyhuren", "pornofilme", "pornos", "sexkontakte", "sextreffen",
    "film-x", "plan-cul", "pornographie", "sexe-gratuit", "videos-x",
    "pornografia", "sexo-gratis", "videos-porno", "webcam-sexo",
)
#: Terms that also occur in harmless addresses, in the same languages.
SOFT_TERMS = (
    "adult", "babes", "bet", "bets", "betting", "bingo", "bonus", "casino", "cheap", "crack", "dating", "erotic", "escort",
    "free", "gambling", "girls", "hot", "jackpot", "keygen", "loan", "loans", "lottery", "nude", "pills", "poker", "sex",
    "sexy", "slots", "torrent", "viagra", "warez", "webcam", "win",
    "erotik", "gluecksspiel", "kostenlos", "kredit", "lotto", "nackt", "potenzmittel", "spielautomaten", "sportwetten", "wetten",
    "adulte", "erotique", "gratuit", "jeux-argent", "loterie", "machines-a-sous", "nue", "paris-sportifs", "rencontres", "sexe",
    "adultos", "apuestas", "citas", "desnuda", "erotico", "gratis", "loteria", "prestamos", "sexo", "tragaperras",
)


class Rule(NamedTuple):
    """``verdict`` for ``host`` and its subdomains where the path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


_LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


def split_url(url: str | None) -> tuple[str, str]:
    """Host (A-Z in lower case) and path; both empty without ``://``."""
    _, found, rest = (url or "").partition("://")
    if not found:
        return "", ""
    rest = rest.partition("#")[0].partition("?")[0]
    host, slash, path = rest.partition("/")
    return host.translate(_LOWER), slash + path


def find_rule(host: str, path: str, rules: dict[str, list[tuple[str, str]]]) -> tuple[str, str] | None:
    """Longest fitting rule as ``(text, verdict)``."""
    best = None
    while host:
        for start, verdict in rules.get(host, ()):
            if path.startswith(start) and (best is None or len(host + start) > len(best[0])):
                best = (host + start, verdict)
        host = host.partition(".")[2]
    return best


def term_hits(url: str, automaton: ahocorasick.Automaton) -> tuple[int, int]:
    """Number of different strict and soft terms that are whole words of ``url``."""
    found: dict[str, bool] = {}
    for end, (term, strict) in automaton.iter(url):
        first = end - len(term) + 1
        if (first == 0 or not url[first - 1].isalnum()) and not url[end + 1 : end + 2].isalnum():
            found[term] = strict
    strict = sum(found.values())
    return strict, len(found) - strict


def read_terms(spark: SparkSession, path: str) -> tuple[list[str], list[str]]:
    """Strict and soft terms from text files with one term a line; a ``!`` in
    front makes it strict.  Blank lines are skipped.  A vocabulary is a setting:
    all of it goes to every task."""
    terms = sorted({row.value.strip() for row in spark.read.text(path).collect()} - {"", "!"})
    strict = [t[1:].strip() for t in terms if t.startswith("!")]
    return strict, [t for t in terms if not t.startswith("!")]


def judge_urls(
    pages: DataFrame,
    rules: Sequence[Rule] = (),
    strict: Sequence[str] = STRICT_TERMS,
    soft: Sequence[str] = SOFT_TERMS,
    soft_limit: int = 2,
    key: str = "page_id",
    url: str = "url",
) -> DataFrame:
    """One row per page: ``key``, host, path, rule, verdict, strict_hits, soft_hits.

    ``soft_limit`` different soft terms block.  A null or malformed address
    has no host and no terms and is allowed.  Rules and terms are small
    settings that travel with the tasks.
    """
    by_host: dict[str, list[tuple[str, str]]] = {}
    for rule in rules:
        by_host.setdefault(rule.host, []).append((rule.path, rule.verdict))
    terms = {t.lower(): False for t in soft} | {t.lower(): True for t in strict}

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        automaton = ahocorasick.Automaton()
        for term, is_strict in terms.items():
            automaton.add_word(term, (term, is_strict))
        automaton.make_automaton()
        for batch in batches:
            rows = []
            for address in batch["url"]:
                host, path = split_url(address)
                rule = find_rule(host, path, by_host)
                hits = term_hits((address or "").lower(), automaton) if terms else (0, 0)
                blocked = hits[0] > 0 or hits[1] >= soft_limit
                rows.append((host, path, *(rule or (None, BLOCK if blocked else ALLOW)), *hits))
            columns = ["host", "path", "rule", "verdict", "strict_hits", "soft_hits"]
            yield pd.concat([batch[["key"]], pd.DataFrame(rows, columns=columns, index=batch.index)], axis=1)

    kind = dict(pages.dtypes)[key]
    schema = f"key {kind}, host string, path string, rule string, verdict string, strict_hits int, soft_hits int"
    return (
        pages.select(pages[key].alias("key"), pages[url].alias("url"))
        .mapInPandas(judge, schema)
        .withColumnRenamed("key", key)
    )
