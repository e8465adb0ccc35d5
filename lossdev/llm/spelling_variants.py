"""Spelling variants: each word of a vocabulary, its neighbours one letter away and its likely right form.

The words' beginnings are the nodes of one trie, their ends those of a second trie over the reversed
words, and all nodes are numbered. A word with one letter skipped is then a pair of integers: the node
before the letter and the node behind it. Two words that share such a pair differ in that letter alone.
A word that isn't skipped anywhere also has a pair for each place between its letters; where another
word's skipped letter gives the same pair, that word has one letter more. So a join by pairs finds
exactly the neighbours. No pair has more words than the alphabet has letters, so no group grows large.

Nodes are found by a hash of their path, which takes a long word no more time than its length; what two
nodes with one hash would bring together is removed when the words themselves are compared at the end.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lossdev.llm.components import stored

LETTERS = "[A-Za-zÀ-ÿ]+"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
PRIME, BASE = (1 << 61) - 1, 1_000_003_000_009
BATCH = 100_000


def words_of(text: Column) -> Column:
    """The text's longest runs of Latin letters, as they stand; null for a null text."""
    return F.regexp_extract_all(text, F.lit(f"({LETTERS})"), F.lit(1))


def lower_ascii(word: Column) -> Column:
    """The word with only A-Z in lower case."""
    return F.when(F.octet_length(word) == F.length(word), F.lower(word)).otherwise(F.translate(word, UPPER, UPPER.lower()))


def paths(word: str) -> list[int]:
    """A number for each of the word's beginnings, the empty one first."""
    found = [0]
    for letter in word:
        found.append((found[-1] * BASE + ord(letter) + 1) % PRIME)
    return found


def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each word (number, word) the paths before and behind each letter (skipped) and each place between letters.

    ``first``: the letter isn't the same as the one before it. Skipping either gives the same word.
    """
    names, rows = ["number", "front", "back", "skipped", "first"], []

    def batch() -> pa.RecordBatch:
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.bool_(), pa.bool_())
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)

    for given in batches:
        for number, word in zip(given.column(0).to_pylist(), given.column(1).to_pylist(), strict=True):
            front, back = paths(word), paths(word[::-1])[::-1]
            for i, letter in enumerate(word):
                rows.append((number, front[i], back[i], False, False))
                rows.append((number, front[i], back[i + 1], True, i == 0 or letter != word[i - 1]))
                if len(rows) >= BATCH:
                    yield batch()
                    rows.clear()
            rows.append((number, front[-1], back[-1], False, False))
    if rows:
        yield batch()


def numbered(found: DataFrame, side: str) -> DataFrame:
    """The trie's nodes (``side``: their path) with a number each."""
    return stored(found.select(side).distinct()).select(side, F.monotonically_increasing_id().alias(f"{side}_node"))


def near_words(vocabulary: DataFrame) -> DataFrame:
    """(number, other): both directions of each pair of words that differ by one inserted, deleted or replaced letter.

    ``vocabulary`` has a number and a word in each row, no word twice.
    """
    found = stored(vocabulary.select("number", "word").mapInArrow(places, "number long, front long, back long, skipped boolean, first boolean"))
    pairs = stored(found.join(numbered(found, "front"), "front").join(numbered(found, "back"), "back").drop("front", "back"))
    node = ["front_node", "back_node"]
    skipped, whole = pairs.where("skipped"), pairs.where("not skipped").select(*node, F.col("number").alias("other"))
    replaced = skipped.join(skipped.select(*node, F.col("number").alias("other")), node).where("number != other").select("number", "other")
    longer = skipped.where("first").join(whole, node).select("number", "other")
    return replaced.union(longer).union(longer.select("other", "number"))


def last_forms(forms: DataFrame) -> DataFrame:
    """(word, root): the end of the chain of forms that starts at each word of ``forms`` (word, form).

    Each turn doubles the steps that a row has taken. Chains have no loops, as each form is more frequent than its word.
    """
    roots = stored(forms.select("word", F.col("form").alias("root")))
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(roots.join(ahead, "root", "left"))
        if moved.where("next is not null").isEmpty():
            return roots
        roots = moved.select("word", F.coalesce("next", "root").alias("root"))


def group_variants(words: DataFrame, least_length: int = 6, least_n: int = 5, ratio: int = 5, word: str = "word") -> DataFrame:
    """One row for each distinct word of at least ``least_length`` letters that ``words`` holds ``least_n`` times or more.

    ``words`` has a row for each occurrence; nulls count for nothing. n: occurrences. n_near: neighbours in the
    vocabulary. form: the most frequent neighbour (of equals the smallest by code points), if it has at least
    ``ratio`` times as many occurrences, else null; form_n: its occurrences. root: what the forms lead to, the word
    itself if it has none. ``ratio`` must exceed 1.
    """
    if ratio <= 1:
        raise ValueError("a form must be more frequent than its variants: ratio must exceed 1")
    counted = words.select(F.col(word).alias("word")).where(F.length("word") >= least_length).groupBy("word").agg(F.count("*").alias("n"))
    vocabulary = stored(counted.where(F.col("n") >= least_n)).withColumn("number", F.monotonically_increasing_id())
    other = vocabulary.select(F.col("number").alias("other"), F.col("word").alias("other_word"), F.col("n").alias("other_n"))
    near = near_words(vocabulary).join(vocabulary.select("number", "word"), "number").join(other, "other")
    near = near.where(F.levenshtein("word", "other_word", 1) == 1)
    best = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("n"), F.col("other_word").alias("word"))).alias("best"))
    joined = vocabulary.join(best, "word", "left").withColumn("has_form", F.coalesce(-F.col("best.n") >= ratio * F.col("n"), F.lit(False)))
    found = stored(joined.select(
        "word", F.when(F.col("has_form"), F.col("best.word")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(F.col("has_form"), -F.col("best.n")).alias("form_n"),
    ))
    roots = last_forms(found.where("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def variants_in_texts(docs: DataFrame, text: str = "text") -> DataFrame:
    """``group_variants`` over all words of the texts, A-Z in lower case."""
    runs = docs.select(F.explode(words_of(F.col(text))).alias("run"))
    return group_variants(runs.select(lower_ascii(F.col("run")).alias("word")))
