"""Secret scan: fixed patterns, and a linear-chain conditional random field that adds to them.

The field tags each word of a text as the begin of a secret, inside one, or outside. Its
features are the word's shape, the shapes of the words beside it, and how much of the file
isn't plain prose; Viterbi decoding finds the best tags. It learns from the patterns' own
finds in at most ``TRAINING_ROWS`` documents with a find and as many without, so it carries
their surroundings over to secrets that no pattern describes.

Where "outside" leads by more than all transitions could make up, the best tag is certain,
and decoding runs only on the stretches between such words. That gives the same tags as
decoding the whole text.

A null or empty text has no spans.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lossdev.llm.components import in_small_batches

TRAINING_ROWS = 400
WINDOW = 12
SPANS = "array<struct<kind:string,start:int,end:int>>"

#: Kinds in the order in which spans with one start are listed, each with its pattern and least length.
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
KINDS = (("assign", ASSIGN, 2, 6), ("access", ACCESS, 0, 20), ("hex", HEX, 0, 24))
MODEL = "model"
SOME_SECRET = r"(?i)(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]|(?-i)AKIA[A-Z0-9]{16}|[0-9a-f]{24}"

KEYWORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
# Hexadecimal digits as 1, other characters as 0: a quick way to see whether a text has a long run of them.
HEX_BYTES = bytes(49 if chr(b) in "0123456789abcdef" else 48 for b in range(256))


def pattern_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of every match of the patterns that is long enough, sorted by start, then kind as listed."""
    lower = text.lower()
    maybe = {
        "assign": any(word in lower for word in KEYWORDS),
        "access": "AKIA" in text,
        "hex": b"1" * 24 in text.encode("utf-8", "replace").translate(HEX_BYTES),
    }
    found = [
        (match.start(), rank, match.end(), kind)
        for rank, (kind, pattern, group, least) in enumerate(KINDS) if maybe[kind]
        for match in pattern.finditer(text) if match.end(group) - match.start(group) >= least
    ]
    return [(start, end, kind) for start, _, end, kind in sorted(found)]


#: Shapes of words, from plain prose to random strings.
SHAPES = ("edge", "plain", "keyword", "sign", "pair", "number", "mixed", "address", "random", "long random", "other")
RANDOM = re.compile(r"(?=.*[0-9])(?=.*[A-Za-z])[A-Za-z0-9+/_=-]{12,}")


def shape(word: str) -> int:
    core = word.strip("\"'`.,;:()[]{}<>!?")
    lower = core.lower()
    if core.isalpha():
        name = "keyword" if lower in KEYWORDS else "plain"
    elif not core:
        name = "sign" if set(word) & set(":=") else "other"
    elif core == "=":
        name = "sign"
    elif "@" in core or "://" in core:
        name = "address"
    elif any(k in lower for k in KEYWORDS):
        name = "pair" if set(core) & set(":=") else "keyword"
    elif RANDOM.fullmatch(core):
        name = "long random" if len(core) >= 24 else "random"
    elif not any(c.isalpha() for c in core):
        name = "number"
    else:
        name = "mixed" if core.isalnum() else "other"
    return SHAPES.index(name)


class Shapes(dict):
    """The shape of each word, found once while it stays in the bounded table."""

    def __missing__(self, word: str) -> int:
        if len(self) >= 300_000:
            self.clear()
        self[word] = value = shape(word)
        return value


def features(shapes: np.ndarray) -> np.ndarray:
    """For each word the numbers of its four features: own shape, shapes on the left and right, and the file's kind."""
    padded = np.concatenate([[0], shapes, [0]])
    odd = int(np.searchsorted((0.02, 0.2), (shapes != 1).mean())) if len(shapes) else 0
    n = len(SHAPES)
    return np.stack([shapes, n + padded[:-2], 2 * n + padded[2:], np.full(len(shapes), 3 * n + odd)], axis=1)


class TagField:
    """Weights of a linear-chain conditional random field; tags are 0 outside, 1 begin, 2 inside."""

    def __init__(self, emit: np.ndarray, step: np.ndarray):
        self.emit, self.step = emit, step
        self.sure = 2 * (step.max() - step.min())

    @classmethod
    def fit(cls, windows: np.ndarray, tags: np.ndarray, rounds: int = 300, rate: float = 2.0, decay: float = 1e-3) -> TagField:
        """Gradient ascent on the likelihood. windows: (sequence, word, feature); tags: (sequence, word). Equal sequences are fitted once, by their number."""
        usual = np.zeros((3 * len(SHAPES) + 3, 3))
        usual[: len(SHAPES), 0] = 3  # a word of a shape that no example holds counts as outside
        emit, step = usual.copy(), np.zeros((3, 3))
        if not len(windows):
            return cls(emit, step)
        total, length = tags.shape
        _, first, number = np.unique(np.concatenate([windows.reshape(total, -1), tags], axis=1), axis=0, return_index=True, return_counts=True)
        windows, tags, number = windows[first], tags[first], number[:, None, None].astype(float)
        true = np.eye(3)[tags]
        true_step = np.einsum("nta,ntb->ab", true[:, :-1] * number, true[:, 1:])
        for _ in range(rounds):
            scores, moves = np.exp(emit[windows].sum(axis=2)), np.exp(step)
            ahead, back = np.empty_like(scores), np.ones_like(scores)
            ahead[:, 0] = scores[:, 0] / scores[:, 0].sum(axis=1, keepdims=True)
            for t in range(1, length):
                ahead[:, t] = (ahead[:, t - 1] @ moves) * scores[:, t]
                ahead[:, t] /= ahead[:, t].sum(axis=1, keepdims=True)
            for t in range(length - 2, -1, -1):
                back[:, t] = (back[:, t + 1] * scores[:, t + 1]) @ moves.T
                back[:, t] /= back[:, t].sum(axis=1, keepdims=True)
            chance = ahead * back
            chance /= chance.sum(axis=2, keepdims=True)
            both = ahead[:, :-1, :, None] * moves * (scores * back)[:, 1:, None, :]
            both /= both.sum(axis=(2, 3), keepdims=True)
            slope = np.zeros_like(emit)
            np.add.at(slope, windows, (number * (true - chance))[:, :, None, :])
            emit += rate * (slope / total - decay * (emit - usual))
            step += rate * ((true_step - (number[..., None] * both).sum(axis=(0, 1))) / total - decay * step)
        return cls(emit, step)

    def tags(self, found: np.ndarray) -> np.ndarray:
        """The best tags of a text, given its words' features."""
        scores = self.emit[found].sum(axis=1)
        tags = np.zeros(len(scores), np.int64)
        unsure = np.flatnonzero(scores[:, 0] - scores[:, 1:].max(axis=1) <= self.sure)
        for run in np.split(unsure, np.flatnonzero(np.diff(unsure) > 1) + 1) if len(unsure) else ():
            tags[run] = self.viterbi(scores[run], run[0] > 0, run[-1] < len(scores) - 1)
        return tags

    def viterbi(self, scores: np.ndarray, after: bool, before: bool) -> list[int]:
        """The best path; ``after`` and ``before``: an outside word stands in front of it and behind it."""
        best, came = scores[0] + (self.step[0] if after else 0), []
        for score in scores[1:]:
            paths = best[:, None] + self.step
            came.append(paths.argmax(axis=0))
            best = paths.max(axis=0) + score
        path = [int((best + (self.step[:, 0] if before else 0)).argmax())]
        for origin in reversed(came):
            path.append(int(origin[path[-1]]))
        return path[::-1]


def word_places(text: str) -> list[tuple[int, int]]:
    return [m.span() for m in re.finditer(r"\S+", text)]


def examples(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Windows round all of the text's finds and other unusual words, and in its middle, with tags from the patterns."""
    places = word_places(text)
    shapes = np.array([shape(text[a:b]) for a, b in places], np.int64)
    if len(shapes) < WINDOW:
        return np.zeros((0, WINDOW, 4), np.int64), np.zeros((0, WINDOW), np.int64)
    tags, reached = np.zeros(len(places), np.int64), -1
    for start, end, _ in pattern_spans(text):
        inside = [i for i, (a, b) in enumerate(places) if a < end and b > start]
        if start >= reached:
            tags[inside] = 2
            tags[inside[0]] = 1
        reached = max(reached, end)
    found = features(shapes)
    at = {min(max(i - WINDOW // 2, 0), len(places) - WINDOW) for i in [*np.flatnonzero((shapes != 1) | (tags == 1)), len(places) // 2]}
    windows = [slice(i, i + WINDOW) for i in sorted(at)]
    return np.stack([found[w] for w in windows]), np.stack([tags[w] for w in windows])


def train(docs: DataFrame, text: str = "text", rows: int = TRAINING_ROWS) -> TagField:
    """A field fitted on at most ``rows`` documents with a find and ``rows`` without, as the table lists them."""
    source = in_small_batches(docs).select(F.col(text).cast("string").alias("text")).where("text is not null")
    has = F.col("text").rlike(SOME_SECRET)
    taken = [examples(r["text"]) for part in (source.where(has), source.where(~has)) for r in part.take(rows)]
    if not taken:
        return TagField.fit(np.zeros((0, WINDOW, 4), np.int64), np.zeros((0, WINDOW), np.int64))
    return TagField.fit(np.concatenate([x[0] for x in taken]), np.concatenate([x[1] for x in taken]))


#: What may stand before and after a secret in its word without being part of it.
BEFORE, AFTER = r"""[(\[{<]*["'`]?""", r"""["'`]?[)\]}>,;.]*"""
ROUND, BETWEEN = re.compile(f"{BEFORE}\n{AFTER}"), re.compile(rf"{AFTER}\s*{BEFORE}")


def adds(text: str, start: int, end: int, spans: list[tuple[int, int, str]]) -> bool:
    """Whether text[start:end] holds more than the sorted ``spans`` and the quotes, brackets and separators round them."""
    parts, at = [], start
    for a, b, _ in spans:
        if a < end and b > at:
            parts.append(text[at:a])
            at = b
    if not parts:
        return True
    first, *between = parts
    return not (ROUND.fullmatch(f"{first}\n{text[at:end]}") and all(map(BETWEEN.fullmatch, between)))


def text_spans(text: str, field: TagField, shapes: Shapes) -> list[tuple[int, int, str]]:
    """(start, end, kind): the patterns' spans, and the field's where they hold more than those."""
    spans = pattern_spans(text)
    words = text.split()
    if not words:
        return spans
    tags = field.tags(features(np.fromiter(map(shapes.__getitem__, words), np.int64, len(words))))
    if not tags.any():
        return spans
    places, added = word_places(text), []
    for i in np.flatnonzero(tags):
        start, end = places[i]
        if tags[i] == 2 and added and added[-1][2] == i - 1:
            added[-1] = (added[-1][0], end, i)
        else:
            added.append((start, end, i))
    more = [(a, b, MODEL) for a, b, _ in added if adds(text, a, b, spans)]
    rank = {kind: i for i, kind in enumerate([*(k[0] for k in KINDS), MODEL])}
    return sorted(spans + more, key=lambda s: (s[0], rank[s[2]]))


def spans_of(text: Column, field: TagField) -> Column:
    """All spans of a text: an array of (kind, start, end) in code points, by start and kind."""

    @F.pandas_udf(SPANS)
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        shapes = Shapes()
        for texts in batches:
            yield pd.Series([[{"kind": k, "start": a, "end": b} for a, b, k in text_spans(t or "", field, shapes)] for t in texts])

    return scan(text)


def redacted(text: Column, field: TagField, mask: str = "[secret]") -> Column:
    """The text with each span, or group of overlapping spans, replaced by ``mask``."""

    @F.pandas_udf("string")
    def hide(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        shapes = Shapes()

        def clean(text: str | None) -> str | None:
            spans = text_spans(text, field, shapes) if text else []
            parts, reached = [], 0
            for start, end, _ in spans:
                if start >= reached:
                    parts += [text[reached:start], mask]
                reached = max(reached, end)
            return "".join([*parts, text[reached:]]) if spans else text

        for texts in batches:
            yield pd.Series([clean(t) for t in texts], dtype=object)

    return hide(text)
