"""Judges page addresses by host rules and by a weighted vocabulary.

An address is its host and path. A rule names a host and the beginning of a
path; it fits the host and all its subdomains, and the longest fitting rule
decides. Without one, an Aho-Corasick automaton finds all vocabulary terms in
one pass over host and path. A term counts only between boundaries (no letter
or digit beside it). One strict term, or several different soft terms, block.

Null addresses and those without ``://`` have an empty host and path and are
allowed. Every row is judged by itself; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Terms of hosts and paths that carry no text worth training on, by topic: gambling,
# adult content, pills, copied software and fraud.
STRICT_TERMS = (
    "bet", "bets", "betting", "bookmaker", "bookmakers", "casino", "casinos", "gambling", "lotto", "poker", "roulette", "sportsbook",
    "adult", "erotic", "erotica", "escort", "escorts", "hentai", "milf", "nudes", "porn", "porno", "pornography", "xxx",
    "cialis", "pill", "pills", "viagra",
    "keygen", "torrent", "torrents", "warez",
    "malware", "phishing", "scam", "scams", "spam", "spammer", "spyware")
# Terms that mark such pages only together: selling, advertising and prizes.
SOFT_TERMS = (
    "bargain", "bargains", "cheap", "cheapest", "coupon", "coupons", "deal", "deals", "discount", "discounts", "free", "loan", "loans",
    "payday", "promo", "promos", "voucher", "vouchers",
    "ad", "ads", "adserver", "affiliate", "affiliates", "click", "clicks", "farm", "popup", "track", "tracker", "trackers", "tracking",
    "bonus", "bonuses", "giveaway", "jackpot", "jackpots", "prize", "prizes", "slots", "win", "winner", "winners",
    "crack", "cracked", "cracks", "download", "downloads", "dating", "nude", "sex", "sexy")


def find_terms(strict: Sequence[str], soft: Sequence[str]):
    """A function from text to its numbers of distinct strict and soft terms."""
    import ahocorasick
    automaton = ahocorasick.Automaton()
    for terms, is_strict in ((soft, False), (strict, True)):
        for term in terms:
            automaton.add_word(term.lower(), (term.lower(), is_strict))
    if len(automaton):
        automaton.make_automaton()

    def count(text: str) -> tuple[int, int]:
        found = {}
        for last, (term, is_strict) in automaton.iter(text) if len(automaton) else ():
            first = last - len(term) + 1
            if not (text[first - 1:first].isalnum() or text[last + 1:last + 2].isalnum()):
                found[term] = is_strict
        return sum(found.values()), len(found) - sum(found.values())
    return count


def longest_rule(host: str, path: str, rules: dict[tuple[str, str], str]) -> tuple[str, str] | None:
    """The fitting rule with the longest host and path together."""
    fits = [r for r in rules if (host == r[0] or host.endswith("." + r[0])) and path.startswith(r[1])]
    return max(fits, key=lambda r: (len(r[0]) + len(r[1]), r), default=None)


def judge(rules: dict[tuple[str, str], str], strict: Sequence[str], soft: Sequence[str], soft_limit: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = find_terms(strict, soft)
        for b in batches:
            out = []
            for host, path in zip(b["host"].to_pylist(), b["path"].to_pylist()):
                rule = longest_rule(host, path, rules)
                hard, mild = count((host + path).lower())
                bad = hard > 0 or mild >= soft_limit
                out.append(("".join(rule) if rule else None, rules[rule] if rule else "block" if bad else "allow", hard, mild))
            rule, verdict, hard, mild = zip(*out) if out else [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [b["page_id"], b["host"], b["path"], pa.array(rule, pa.string()), pa.array(verdict, pa.string()),
                 pa.array(hard, pa.int32()), pa.array(mild, pa.int32())],
                ["page_id", "host", "path", "rule", "verdict", "strict_terms", "soft_terms"])
    return run


def filter_urls(pages: DataFrame, rules: dict[tuple[str, str], str] | None = None, strict: Sequence[str] = STRICT_TERMS,
                soft: Sequence[str] = SOFT_TERMS, soft_limit: int = 2) -> DataFrame:
    """Host, path, deciding rule (null: none) and verdict of every row of
    ``pages`` (``page_id``, ``url``). ``rules`` maps (host, path) to ``allow``
    or ``block``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    ascii_lower = lambda c: F.translate(c, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    url = F.coalesce("url", F.lit(""))
    return (pages.select(F.col("page_id").cast("long").alias("page_id"), ascii_lower(F.regexp_extract(url, parts, 1)).alias("host"),
                         F.regexp_extract(url, parts, 2).alias("path"))
            .mapInArrow(judge(rules or {}, strict, soft, soft_limit),
                        "page_id long, host string, path string, rule string, verdict string, strict_terms int, soft_terms int"))
