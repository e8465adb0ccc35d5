"""Quality rules for documents, run as a short-circuit cascade of SQL expressions.

Each rule is a Boolean expression over a few measures of the text. The cascade is
one CASE expression, so a document that fails a rule never pays for the rules
behind it. Which rule stands first is decided by a small sample: every rule is
timed on it and its rejections are counted, and rules run in falling order of
rejections per second. The order changes the cost alone: a document is rejected
if and only if some rule fails, whatever the order.

A null text counts as empty, and an empty text has no words and fails for being short.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = r"[\x20\x09-\x0D]+"
NOT_SPACE = r"[^\x20\x09-\x0D]"
SYMBOLS = r"[#*$%&|<>]"
WINDOW = 3


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once for each row however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def words_of(text: Column) -> Column:
    """The text's words: runs of characters other than ASCII white space."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACES), "")


def repeated_window_words(words: Column) -> Column:
    """Number of words inside some three-word window that the text holds twice or more.

    Windows are compared by a 64-bit hash. After sorting them by hash, equal windows
    are neighbours, so the work is n log n for a text of any length.
    """
    hashes = F.when(
        F.size(words) >= WINDOW,
        F.transform(
            F.sequence(F.lit(0), F.size(words) - WINDOW),
            lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(WINDOW)]),
        ),
    ).otherwise(F.array().cast("array<bigint>"))

    def covered(starts: Column) -> Column:
        steps = F.transform(starts, lambda p, i: F.coalesce(F.least(F.get(starts, i + 1) - p, F.lit(WINDOW)), F.lit(WINDOW)))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    def repeated_starts(windows: Column) -> Column:
        same = lambda x, i: (F.get(windows, i - 1)["h"] == x["h"]) | (F.get(windows, i + 1)["h"] == x["h"])
        return F.sort_array(F.transform(F.filter(windows, lambda x, i: F.coalesce(same(x, i), F.lit(False))), lambda x: x["p"]))

    def count(h: Column) -> Column:
        by_hash = F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("p"))))
        return F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(
            bind(by_hash, lambda windows: bind(repeated_starts(windows), covered))
        )

    return bind(hashes, count)


def lines_of(text: Column) -> Column:
    """The text's lines that hold a word."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: line.rlike(NOT_SPACE))


#: What the rules measure, each from the text and its words.
MEASURES: dict[str, Callable[[Column, Column], Column]] = {
    "n_words": lambda text, words: F.size(words),
    "word_chars": lambda text, words: F.length(F.array_join(words, "")),
    "n_symbols": lambda text, words: F.regexp_count(F.coalesce(text, F.lit("")), F.lit(SYMBOLS)),
    "n_lines": lambda text, words: F.size(lines_of(text)),
    "n_dup_lines": lambda text, words: bind(lines_of(text), lambda x: F.size(x) - F.size(F.array_distinct(x))),
    "n_repeat_words": lambda text, words: repeated_window_words(words),
    "n_capitals": lambda text, words: F.regexp_count(F.coalesce(text, F.lit("")), F.lit("[A-Z]")),
}


@dataclass(frozen=True)
class Rule:
    """``fails`` takes a lookup from a measure's name to its column."""

    name: str
    fails: Callable[[Callable[[str], Column]], Column]


#: Documents under 50 words or half made of repeated passages fail; so do texts thick with
#: symbols, repeated lines or capitals, and texts whose words are on average far too short or long.
RULES = (
    Rule("too_short", lambda m: m("n_words") < 50),
    Rule("repeated_passages", lambda m: 100 * m("n_repeat_words") > 50 * m("n_words")),
    Rule("symbols", lambda m: 100 * m("n_symbols") > 10 * m("n_words")),
    Rule("repeated_lines", lambda m: 100 * m("n_dup_lines") > 50 * m("n_lines")),
    Rule("capitals", lambda m: 100 * m("n_capitals") > 30 * m("word_chars")),
    Rule("word_length", lambda m: ~m("word_chars").between(2 * m("n_words"), 15 * m("n_words"))),
)


def computed(text: Column, words: Column) -> Callable[[str], Column]:
    """Measures as expressions, computed only where a rule asks for them."""
    return lambda name: MEASURES[name](text, words)


def measured(docs: DataFrame, text: str = "text", keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Columns ``keep`` and every measure as a column of its own."""
    both = docs.select(*keep, F.col(text).alias("_text"), words_of(F.col(text)).alias("_words"))
    return both.select(*keep, *[f(F.col("_text"), F.col("_words")).cast("long").alias(k) for k, f in MEASURES.items()])


def order_rules(docs: DataFrame, text: str = "text", rules: Sequence[Rule] = RULES, sample_rows: int = 500) -> list[Rule]:
    """The rules by falling rejections per second, as seen on the first ``sample_rows`` documents.

    ``take`` reads only as many partitions as it needs. Without documents the given order stays.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(text).cast("string")).take(sample_rows)
    if not rows:
        return list(rules)
    sample = spark.createDataFrame([(r[0],) for r in rows], "text string").coalesce(1)

    def run(fails: Column) -> tuple[int, float]:
        query = sample.agg(F.count_if(fails))
        query.first()  # compiles the expression, which is no cost of the rule
        began = time.perf_counter()
        return query.first()[0], time.perf_counter() - began

    idle = run(F.lit(False))[1]
    value = {}
    for rule in rules:
        rejected, seconds = run(verdict_on(F.col("text"), [rule]).isNotNull())
        value[rule.name] = rejected / max(seconds - idle, 1e-3)
    return sorted(rules, key=lambda r: -value[r.name])


def first_failure(rules: Sequence[Rule], measure: Callable[[str], Column]) -> Column:
    """Name of the first rule that fails, or null; later rules are not evaluated."""
    verdict = F
    for rule in rules:
        verdict = verdict.when(rule.fails(measure), F.lit(rule.name))
    return verdict


def verdict_on(text: Column, rules: Sequence[Rule]) -> Column:
    """``first_failure`` straight from a text, which measures nothing that no rule asks for."""
    return bind(words_of(text), lambda words: first_failure(rules, computed(text, words)))


def keep_good(docs: DataFrame, text: str = "text", rules: Sequence[Rule] = RULES) -> DataFrame:
    """The documents that pass every rule, with their columns as they are."""
    return docs.where(verdict_on(F.col(text), order_rules(docs, text, rules)).isNull())


def judge(docs: DataFrame, text: str = "text", keep: Sequence[str] = ("doc_id",), rules: Sequence[Rule] = RULES) -> DataFrame:
    """Columns ``keep``, every measure, and ``rejected_by``: the first failing rule in cascade order, or null."""
    ordered = order_rules(docs, text, rules)
    return measured(docs, text, keep).withColumn("rejected_by", first_failure(ordered, F.col))
