"""URL filter: host and path rules first, then a weighted vocabulary.

All vocabulary terms are found in one pass by an Aho-Corasick automaton. A
hit counts only if no letter or digit touches it, so ``sex`` does not fire
in ``essex``. A URL is blocked by one strict term, or by several different
soft terms. Rules for known hosts overrule the vocabulary: a rule fits its
host and all subdomains if the path starts with the rule's path, and the
longest fitting rule wins.

A null URL, or one without ``://``, has an empty host and path, fits no rule
and is allowed unless its text is blocked by the vocabulary.
"""

from __future__ import annotations

from functools import cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: One of these is enough.
STRICT_TERMS = ("porn", "porno", "pornhub", "xxx", "xvideos", "hentai", "camgirls", "onlinecasino", "escorts", "warez")

#: Harmless alone; several different ones together are not.
SOFT_TERMS = tuple(
    "sex sexy nude nudes adult adults cam cams webcam dating hookup casino poker slots betting jackpot bonus viagra "
    "cialis pills crack keygen torrent torrents serial proxy payday loans".split()
)

Rules = dict[str, str]


@cache
def automaton(strict: tuple[str, ...], soft: tuple[str, ...]) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for term in soft:
        found.add_word(term, (term, False))
    for term in strict:
        found.add_word(term, (term, True))
    found.make_automaton()
    return found


def count_terms(url: str, strict: tuple[str, ...], soft: tuple[str, ...]) -> tuple[int, int]:
    """Distinct strict and soft terms that stand alone in ``url``."""
    text = url.lower()
    hits: tuple[set[str], set[str]] = (set(), set())
    for end, (term, is_strict) in automaton(strict, soft).iter(text):
        start = end - len(term) + 1
        before, after = text[max(start - 1, 0) : start], text[end + 1 : end + 2]
        if not before.isalnum() and not after.isalnum():
            hits[not is_strict].add(term)
    return len(hits[0]), len(hits[1])


def vocabulary_hits(
    url: Column, strict: tuple[str, ...] = STRICT_TERMS, soft: tuple[str, ...] = SOFT_TERMS
) -> Column:
    """A struct of the distinct ``strict`` and ``soft`` terms of a URL."""

    def batch(urls: pa.Array) -> pa.Array:
        counts = [count_terms(u or "", strict, soft) for u in urls.to_pylist()]
        return pa.StructArray.from_arrays(
            [pa.array([c[k] for c in counts], pa.int32()) for k in (0, 1)], names=["strict", "soft"]
        )

    return F.arrow_udf(batch, "struct<strict: int, soft: int>").asNondeterministic()(url)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z lower-cased, and path of a URL; both empty without ``://``."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def fitting_rule(host: Column, path: Column, rules: Rules) -> Column:
    """The longest rule (``host/path``) that fits, or null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + start)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def judge_urls(pages: DataFrame, rules: Rules, url: str = "url", soft_limit: int = 2) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``strict_terms``, ``soft_terms`` and ``verdict``.

    ``rules`` maps ``host/path`` to ``allow`` or ``block``. Columns of these
    names that the table already has are replaced.
    """
    host, path = host_and_path(pages[url])
    hits = vocabulary_hits(pages[url])
    added = {"host": host, "path": path, "_hits": hits}
    judged = pages.withColumns(added).withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules))
    by_words = F.when((F.col("_hits.strict") > 0) | (F.col("_hits.soft") >= soft_limit), "block").otherwise("allow")
    by_rule = F.lit(None).cast("string")
    for rule, verdict in rules.items():
        by_rule = F.when(F.col("rule") == rule, F.lit(verdict)).otherwise(by_rule)
    return judged.withColumns(
        {
            "strict_terms": F.col("_hits.strict"),
            "soft_terms": F.col("_hits.soft"),
            "verdict": F.coalesce(by_rule, by_words),
        }
    ).drop("_hits")
