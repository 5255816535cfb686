"""Allowing and blocking web addresses by rules, all of them tried at once.

Two kinds of rules are packed into one automaton.  A site rule names a host
and the start of a path; it also holds for the host's subdomains, and of
those that fit the longest decides.  Where none fits, the address is blocked
if any of the block patterns fits, and allowed otherwise.

A pattern is text in which ``*`` stands for any characters and ``?`` for one.
In its host, the part before its first ``/``, they don't stand for a ``/``,
except for a ``*`` at the very end.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"


class SiteRule(NamedTuple):
    verdict: str
    host: str
    path: str


SITE_RULES = (
    SiteRule(ALLOW, "com", "/"),
    SiteRule(BLOCK, "example.com", "/en/"),
    SiteRule(ALLOW, "www.example.com", "/en/"),
    SiteRule(BLOCK, "net", "/es/"),
    SiteRule(BLOCK, "net", "/fr/"),
)

# Hosts of adverts, trackers, gambling and pornography, and pages that hold a
# form or a program instead of a text.  Every host starts with a dot.
BLOCK_PATTERNS = (
    "*.ads.*",
    "*.ads-*",
    "*-ads.*",
    "*.adserver.*",
    "*.tracker.*",
    "*casino*",
    "*.poker*",
    "*.porn*",
    "*.xxx/*",
    "*/login",
    "*/signin",
    "*/cgi-bin/*",
    "*/wp-admin/*",
    "*/*.exe",
)


class _Any(NamedTuple):
    """A wildcard of a pattern: one character, or any number of them."""

    many: bool


def _tokens(pattern: str) -> list:
    return [_Any(c == "*") if c in "*?" else c for c in pattern]


def _site_tokens(rule: SiteRule) -> list:
    return [_Any(True), *f".{rule.host}{rule.path}", _Any(True)]


class UrlAutomaton:
    """Shift-And over all patterns: every token of a pattern is a bit of one long mask.

    The mask is an integer of as many machine words as the patterns need.  A
    set bit means that the text so far fits its pattern up to that token, and
    a character moves all bits with one shift.  Each pattern also has a bit
    for its start.  A ``*`` has no bit: it lets the one before it stay set.
    Later patterns have higher bits, so the highest final bit that is left
    names the last pattern that fits.
    """

    def __init__(self, patterns: Sequence[list]):
        self._start = self._final = 0
        self._owner: dict[int, int] = {}
        exact: dict[str, int] = {}
        one, one_in_path, stay, stay_in_path = 0, 0, 0, 0
        at = 1
        for number, tokens in enumerate(patterns):
            self._start |= at
            in_path = False
            for i, token in enumerate(tokens):
                if isinstance(token, _Any) and token.many:
                    stay |= at
                    if in_path or i == len(tokens) - 1:
                        stay_in_path |= at
                    continue
                at <<= 1
                if isinstance(token, _Any):
                    one |= at
                    one_in_path |= at if in_path else 0
                else:
                    exact[token] = exact.get(token, 0) | at
                    in_path = in_path or token == "/"
            self._final |= at
            self._owner[at.bit_length()] = number
            at <<= 1
        # What the first slash and what any other character does: moved and kept bits.
        self._first_slash = exact.get("/", 0) | one_in_path, stay_in_path
        self._moves = {c: bits | one for c, bits in exact.items()}
        self._other, self._stay = one, stay

    def last_match(self, text: str) -> int | None:
        """Number of the last pattern that fits the whole text."""
        state, moves, other, stay = self._start, self._moves, self._other, self._stay
        host, slash, path = text.partition("/")
        for c in host:
            state = (state << 1) & moves.get(c, other) | state & stay
        if slash:
            move, keep = self._first_slash
            state = (state << 1) & move | state & keep
        for c in path:
            state = (state << 1) & moves.get(c, other) | state & stay
        return self._owner.get((state & self._final).bit_length())


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case (A-Z) and path of an address; both empty if it has no ``://``."""
    rest = F.coalesce(F.get(F.split(url, "://", 2), F.lit(1)), F.lit(""))
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    path = F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def judge_urls(
    pages: DataFrame,
    site_rules: Sequence[SiteRule] = SITE_RULES,
    block_patterns: Sequence[str] = BLOCK_PATTERNS,
) -> DataFrame:
    """Host, path and verdict of every row's ``url``, with the rule or pattern behind it.

    Returns page_id, host, path, rule, pattern, verdict.  ``rule`` is the
    deciding site rule's host and path, ``pattern`` the deciding block
    pattern; each is null if the other or nothing decided.  Of site rules of
    one length the one with the longer host decides, of equal ones the one
    that blocks.  A null url, one without ``://`` and one with an empty host
    fit no rule and are allowed.  Repeated rows are judged one by one, and
    other columns of ``pages`` are left out.
    """
    ranked = sorted(site_rules, key=lambda r: (len(r.host) + len(r.path), len(r.host), r.verdict))
    outcomes = [(None, pattern, BLOCK) for pattern in block_patterns]
    outcomes += [(rule.host + rule.path, None, rule.verdict) for rule in ranked]
    automaton = UrlAutomaton([*map(_tokens, block_patterns), *map(_site_tokens, ranked)])

    @F.pandas_udf("rule string, pattern string, verdict string")
    def judge(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for part in texts:
            found = map(automaton.last_match, part)
            rows = [(None, None, ALLOW) if n is None else outcomes[n] for n in found]
            yield pd.DataFrame(rows, columns=["rule", "pattern", "verdict"])

    host, path = host_and_path(F.col("url"))
    return (
        pages.select("page_id", host.alias("host"), path.alias("path"))
        .withColumn("judged", judge(F.concat(F.lit("."), "host", "path")))
        .select("page_id", "host", "path", "judged.*")
    )
