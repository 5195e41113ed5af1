"""Judge URLs by pattern rules, running only the rules that a URL's own words call for.

Each rule is filed under one literal token of its pattern: the one that the fewest URLs of
the table contain. A URL's tokens then fetch the few candidate rules, and only their regular
expressions run. Rules without a literal token are tried on every URL.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
TOKEN = re.compile(r"[a-z0-9]+")


@dataclass(frozen=True)
class UrlRule:
    """A regular expression over ``host`` + ``path``, with literal tokens that any match contains.

    ``tokens`` must stand in a matching URL as whole runs of letters and digits, lower-cased.
    Of the rules that match a URL, the one of the highest ``weight`` decides.
    """

    name: str
    pattern: str
    verdict: str
    tokens: tuple[str, ...] = ()
    weight: int = 0


def site_rule(host: str, path: str, verdict: str) -> UrlRule:
    """Rule for a host with all its subdomains, and the paths that start with ``path``.

    The longest such rule that fits a URL wins.
    """
    name = host + path
    whole = name if not path or re.fullmatch(r".*[^A-Za-z0-9]", path) else re.sub(r"[A-Za-z0-9]+$", "", name)
    pattern = rf"^(?:[^/]*\.)?{re.escape(host)}{re.escape(path) if path else '(?:/|$)'}"
    return UrlRule(name, pattern, verdict, tuple(TOKEN.findall(whole.lower())), len(name))


def word_rule(word: str, verdict: str = BLOCK) -> UrlRule:
    """Rule for URLs with ``word`` as a whole token of the host; weaker than any site rule."""
    return UrlRule(word, rf"^[^/]*(?<![a-z0-9]){re.escape(word)}(?![a-z0-9])", verdict, (word,), -1)


#: Whole host words that mark sites without useful text.
SPAM_WORDS = ("ads", "bets", "betting", "casino", "gambling", "jackpot", "lottery", "porn", "slots", "viagra", "xxx")


class RuleIndex:
    """Rules by their rarest literal token."""

    def __init__(self, rules: Iterable[UrlRule], token_counts: dict[str, int]):
        self.by_token: dict[str, list[tuple[UrlRule, re.Pattern]]] = defaultdict(list)
        for rule in rules:
            key = min(rule.tokens, key=lambda t: (token_counts.get(t, 0), -len(t), t), default="")
            self.by_token[key].append((rule, re.compile(rule.pattern)))

    def match(self, address: str) -> UrlRule | None:
        """The heaviest rule whose pattern is found in ``host + path``; ties go to the first name."""
        tokens = {"", *TOKEN.findall(address.lower())}
        fits = [rule for t in tokens if t in self.by_token for rule, pattern in self.by_token[t] if pattern.search(address)]
        return min(fits, key=lambda rule: (-rule.weight, rule.name), default=None)


def split_url(url: F.Column) -> tuple[F.Column, F.Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty if it is null or has no ``://``."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(host, upper, upper.lower()), path


def count_tokens(addresses: DataFrame, column: str, tokens: set[str]) -> dict[str, int]:
    """How many rows hold each of the given tokens."""
    held = F.array_intersect(F.split(F.lower(column), "[^a-z0-9]+"), F.array(*map(F.lit, sorted(tokens))))
    rows = addresses.select(F.explode(held).alias("token")).groupBy("token").count().collect()
    return {row["token"]: row["count"] for row in rows}


def judge_urls(urls: DataFrame, rules: list[UrlRule], url_col: str = "url") -> DataFrame:
    """Add ``host``, ``path``, the deciding ``rule`` and its ``verdict``.

    Where no rule fits, ``rule`` is null and the URL is allowed; so are null URLs and those
    without ``://``, whose host and path are empty. Existing columns of these names are replaced.
    """
    host, path = split_url(F.col(url_col))
    split = urls.withColumns({"host": host, "path": path, "rule": F.lit(None).cast("string"), "verdict": F.lit(ALLOW)})
    tokens = {t for rule in rules for t in rule.tokens}
    address = split.select(F.concat("host", "path").alias("address"))
    index = RuleIndex(rules, count_tokens(address, "address", tokens) if tokens else {})
    shared = urls.sparkSession.sparkContext.broadcast(index)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        for batch in batches:
            pairs = zip(batch.column("host").to_pylist(), batch.column("path").to_pylist(), strict=True)
            found = [index.match(host + path) if host else None for host, path in pairs]
            values = {"rule": [r and r.name for r in found], "verdict": [r.verdict if r else ALLOW for r in found]}
            for name, column in values.items():
                at = batch.schema.get_field_index(name)
                batch = batch.set_column(at, batch.schema.field(at), pa.array(column, batch.schema.field(at).type))
            yield batch

    return split.mapInArrow(judge, split.schema)
