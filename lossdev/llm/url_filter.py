"""URL filter: host and path rules first, then a weighted vocabulary.

A rule such as ``example.org/en/`` fits its host and every subdomain where the path
starts with the rule's path; the longest fitting rule decides. Other URLs are searched
for the vocabulary with one Aho-Corasick automaton. A term counts only where no letter
or digit touches it. One strict term blocks the URL, and so do several distinct soft
terms whose weights reach a threshold. A null URL has no host, path or terms and is allowed.
"""

from __future__ import annotations

import string
from collections.abc import Iterator, Mapping, Sequence

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: (host and path, verdict)
RULES = (
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
)

#: Terms that block a URL alone.
STRICT = ("casino", "cheap-pills", "escort", "hardcore", "malware", "phishing", "porn", "spam-farm", "viagra", "xxx")

#: Weights of terms that block only together.
SOFT = {
    "adult": 1.0, "ads": 0.5, "bet": 0.5, "bets": 0.5, "bonus": 0.5, "cheap": 0.5, "crack": 0.5, "dating": 0.5,
    "free": 0.5, "keygen": 1.0, "loan": 0.5, "nude": 1.0, "pills": 0.5, "poker": 0.5, "sex": 1.0, "slots": 0.5,
    "spam": 0.5, "torrent": 0.5, "track": 0.5, "warez": 1.0, "win": 0.5,
}
SOFT_LIMIT = 1.0
SOFT_TERMS = 2

PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_of(url: Column) -> Column:
    """From the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z in lower case."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), PARTS, 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), PARTS, 2)


def longest_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]] = RULES) -> Column:
    """Struct (rule, verdict) of the longest fitting rule, or null."""
    found = F
    for rule, verdict in sorted(rules, key=lambda r: -len(r[0])):
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + rest)
        found = found.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict")))
    return found


def vocabulary_verdict(strict: Sequence[str] = STRICT, soft: Mapping[str, float] = SOFT, limit: float = SOFT_LIMIT, terms: int = SOFT_TERMS):
    """A vectorised function from URLs to ``block`` or ``allow`` by the weighted vocabulary."""
    strict, soft = tuple(strict), dict(soft)

    @F.pandas_udf("string")
    def verdict(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        import ahocorasick

        automaton = ahocorasick.Automaton()
        for term in (*soft, *strict):
            automaton.add_word(term, term)
        automaton.make_automaton()
        always = set(strict)

        def judge(url: str | None) -> str:
            text, hits = (url or "").lower(), set()
            for end, term in automaton.iter(text):
                start = end - len(term) + 1
                if (start == 0 or not text[start - 1].isalnum()) and not text[end + 1 : end + 2].isalnum():
                    if term in always:
                        return "block"
                    hits.add(term)
            return "block" if len(hits) >= terms and sum(soft[t] for t in hits) >= limit else "allow"

        for urls in batches:
            yield urls.map(judge).astype(object)

    return verdict
