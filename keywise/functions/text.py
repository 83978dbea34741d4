"""Splitting lines into fields and tagged messages into tokens and words."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed by trim_space: space, tab, line feed, carriage return,
# form feed and vertical tab.
WHITE_SPACE = " \t\n\r\f\u000b"

TAG = "//"


def trim_space(text: Column) -> Column:
    """Remove surrounding white space (not only the space character)."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def split_fields(line: Column, sep: str = " ") -> Column:
    """Split at each occurrence of a one-character separator, keeping empty
    fields, so two spaces in a row give an empty field."""
    pattern = "\\" + sep if sep in ".[]{}()\\*+?^$|" else sep
    return F.split(line, pattern, -1)


def field(fields: Column, index: int) -> Column:
    """Field ``index`` (0-based) of a split line; null when the line is shorter."""
    return F.get(fields, index)


class Tagged(NamedTuple):
    valid: Column
    sender: Column
    body: Column


def tagged_parts(line: Column) -> Tagged:
    """Split ``sender // body`` at the first ``//`` with both parts trimmed.

    Valid when the line has a ``//`` and a non-empty sender; later ``//`` stay
    in the body, which may be empty.
    """
    at = F.instr(line, TAG)
    sender = trim_space(F.substring_index(line, TAG, 1))
    body = trim_space(F.substr(line, at + len(TAG)))
    valid = (at > 0) & (F.length(sender) > 0)
    return Tagged(valid, F.when(valid, sender), F.when(valid, body))


def raw_tagged_parts(line: Column) -> Tagged:
    """Split as a plain ``split("//")`` reader does: the sender keeps its
    spaces, the body ends before a second ``//`` and loses trailing spaces
    only, so a leading space survives."""
    at = F.instr(line, TAG)
    valid = at > 0
    sender = F.substring_index(line, TAG, 1)
    body = F.rtrim(F.substring_index(F.substr(line, at + len(TAG)), TAG, 1))
    return Tagged(valid, F.when(valid, sender), F.when(valid, body))


def non_empty_tokens(body: Column) -> Column:
    """Pieces of the body between single spaces, empty pieces dropped.
    Tabs and punctuation stay inside tokens."""
    return F.filter(F.split(body, " ", -1), lambda t: t != "")


def all_pieces(body: Column) -> Column:
    """Pieces of the body between single spaces, empty pieces kept."""
    return F.split(body, " ", -1)


def longest_token(tokens: Column) -> Column:
    """Largest token length in code points, 0 for no tokens."""
    return F.coalesce(F.array_max(F.transform(tokens, lambda t: F.length(t))), F.lit(0))


def token_hits(tokens: Column, word: str) -> Column:
    """Tokens exactly equal to ``word`` (case and punctuation count)."""
    return F.size(F.filter(tokens, lambda t: t == F.lit(word)))


def capitalize_first(text: Column) -> Column:
    """Upper-case the first character only; the rest is unchanged
    (``initcap`` would change every word)."""
    return F.concat(F.upper(F.substring(text, 1, 1)), F.substr(text, F.lit(2)))
