"""Scoring documents by a two-word language model that learns from the corpus itself.

A text's tokens are its words with A-Z in lower case, and one end. With c(w) the training
count of w, N all training tokens and V their distinct number, the plain probability is
p(w) = (c(w) + 1) / (N + V + 1). After the word v, Dirichlet smoothing gives

    p(w | v) = (c(v w) + strength * p(w)) / (c(v) + strength)

which sums to one for each v. Its logarithm falls into a part that needs only c(w), a part
that needs only c(v), and a gain for pairs seen in training. So tokens are dealt out by the
predicted word, each shard builds the trie of its words and scores its tokens, and a
document's score is the sum of what the shards found. A shard gets about ``SHARD_TOKENS``
tokens; words with more than a part of that are spread over all shards by the word before.
Pairs with more than that part are counted first and then spread token by token, and each
shard gets their total counts.

Rows are read twice and must come in the same order both times, as they do from a table.
A null or empty text consists of its end alone; repeated rows are scored one by one.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lossdev.llm.ngram_trie import CODE_BITS, NgramTrie, save

SHARD_TOKENS = 1_500_000
BLOCK_TOKENS = 1_000_000
END, START = np.uint64(1), np.uint64(2)
CODE = np.uint64((1 << CODE_BITS) - 1)
PACKED = "shard int, block long, words binary, runs binary, code_low binary, code_high binary, docs binary, held binary, ids binary, tokens binary, held_docs binary"


#: How a shard states a document's place in its block, known tokens, base score and (from eight-bit codes) score.
#: It states only documents that it has tokens of, so this takes at most so many bytes for each token, whatever the number of shards.
SUMS = ("<u2", "<u4", "<f8", "<f4")


class WordHashes(dict):
    """A 64-bit hash of each word, computed once while it stays in the bounded table."""

    def __missing__(self, word: bytes) -> int:
        import xxhash

        if len(self) >= 500_000:
            self.clear()
        self[word] = value = xxhash.xxh64_intdigest(word)
        return value


def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, np.ndarray, np.ndarray, np.ndarray]]:
    """Ids, held-out flags, numbers of tokens and tokens of about ``BLOCK_TOKENS`` tokens at a time."""
    table, ids, held, counts, parts, total = WordHashes(), [], [], [], [], 0

    def block():
        return ids, np.array(held, np.uint8), np.array(counts, np.int64), np.concatenate(parts)

    for batch in batches:
        for key, text, out in zip(batch.column(0), batch.column(1).cast(pa.binary()), batch.column(2), strict=True):
            words = (text.as_py() or b"").lower().split()
            tokens = np.fromiter(map(table.__getitem__, words), np.uint64, len(words))
            parts += [tokens, np.array([END])]
            ids.append(key.as_py())
            held.append(out.as_py())
            counts.append(len(words) + 1)
            total += len(words) + 1
            if total >= BLOCK_TOKENS or len(ids) == 65_535:
                yield block()
                ids, held, counts, parts, total = [], [], [], [], 0
    if ids:
        yield block()


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each word's number of training tokens (n) and of all tokens (size)."""
    for _, held, counts, tokens in blocks(batches):
        words, at, size = np.unique(tokens, return_inverse=True, return_counts=True)
        n = np.bincount(at[np.repeat(held == 0, counts)], minlength=len(words))
        yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n), pa.array(size)], ["word", "n", "size"])


def contexts(counts: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """The word before each token."""
    before = np.concatenate([[START], tokens[:-1]])
    before[np.cumsum(counts)[:-1]] = START
    return before


def count_pairs(common: np.ndarray):
    """The same numbers for pairs of two common words; no other pair can be common."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, held, counts, tokens in blocks(batches):
            before = contexts(counts, tokens)
            both = np.flatnonzero(np.isin(tokens, common) & np.isin(before, np.append(common, START)))
            words, code, learn = tokens[both], mixed(before[both]) & CODE, np.repeat(held == 0, counts)[both]
            _, first, at, size = np.unique(words ^ code, return_index=True, return_inverse=True, return_counts=True)
            n = np.bincount(at[learn], minlength=len(first))
            columns = words[first].view(np.int64), code[first].view(np.int64), n, size
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["word", "code", "n", "size"])

    return run


def packed_ids(ids: list) -> bytes:
    """The ids, then a byte for each that is 1 where the id is null."""
    return np.array([x or 0 for x in ids], np.int64).tobytes() + bytes(x is None for x in ids)


def mixed(values: np.ndarray) -> np.ndarray:
    values = values * np.uint64(0x9E3779B97F4A7C15)
    return values ^ values >> np.uint64(32)


def deal(shards: int, common: np.ndarray, pairs: np.ndarray):
    """Packs each block's tokens into a row for each shard, sorted by word. ``pairs``: the common ones, word ^ code."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        first = TaskContext.get().partitionId() << 32
        for number, (ids, held, counts, tokens) in enumerate(blocks(batches)):
            code = mixed(contexts(counts, tokens)) & CODE
            spread = np.isin(tokens, common)
            place = mixed(np.where(spread, tokens ^ code, tokens))
            single = np.flatnonzero(spread & np.isin(tokens ^ code, pairs))
            place[single] = mixed(place[single] + np.uint64(first + number) * np.uint64(0xD6E8FEB86659FD93) + single.astype(np.uint64))
            shard = (place % np.uint64(shards)).astype(np.int64)
            docs = np.repeat(np.arange(len(ids), dtype=np.uint16), counts)
            order = np.lexsort((tokens, shard))
            shard, tokens, code, docs = shard[order], tokens[order], code[order], docs[order]
            here, starts = np.unique(shard, return_index=True)
            rows = []
            for k, (s, a, b) in enumerate(zip(here, starts, [*starts[1:], len(shard)], strict=True)):
                words, at = np.unique(tokens[a:b], return_index=True)
                own = k == 0  # one row carries what belongs to the documents themselves
                rows.append((
                    int(s), first + number, words.tobytes(), np.diff(at, append=b - a).astype(np.uint32).tobytes(),
                    code[a:b].astype(np.uint32).tobytes(), (code[a:b] >> np.uint64(32)).astype(np.uint8).tobytes(),
                    docs[a:b].tobytes(), np.packbits(held[docs[a:b]]).tobytes(),
                    packed_ids(ids) if own else None, counts.tobytes() if own else None, np.packbits(held).tobytes() if own else None,
                ))
            kinds = [pa.int32(), pa.int64(), *[pa.binary()] * 9]
            names = [x.split()[0] for x in PACKED.split(", ")]
            yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*rows, strict=True), kinds, strict=True)], names)

    return run


def shard_scorer(total: int, distinct: int, documents: int, strength: float, common: np.ndarray, common_counts: np.ndarray, common_pairs: tuple[np.ndarray, np.ndarray, np.ndarray]):
    """Builds one shard's trie and scores the shard's tokens; sums by document go back to each block.

    ``common_pairs``: word, code and training count of each common pair."""

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        join = lambda name, kind: np.frombuffer(b"".join(rows[name]), kind)
        words = np.repeat(join("words", np.uint64), join("runs", np.uint32))
        code = join("code_high", np.uint8).astype(np.uint64) << np.uint64(32) | join("code_low", np.uint32)
        sizes = [len(x) // 2 for x in rows["docs"]]
        held = np.concatenate([np.unpackbits(np.frombuffer(h, np.uint8), count=n) for h, n in zip(rows["held"], sizes, strict=True)])

        learn = np.flatnonzero((held == 0) & ~np.isin(words ^ code, common_pairs[0] ^ common_pairs[1]))
        learn = learn[np.lexsort((code[learn], words[learn]))]
        w, c = words[learn], code[learn]
        new = np.flatnonzero(np.concatenate([[True], (w[1:] != w[:-1]) | (c[1:] != c[:-1])])) if len(w) else np.zeros(0, np.int64)
        w, c, pairs = (np.concatenate(x) for x in zip((w[new], c[new], np.diff(new, append=len(w))), common_pairs, strict=True))
        order = np.lexsort((c, w))
        w, c, pairs = w[order], c[order], pairs[order].astype(np.int64)
        known, first, children = np.unique(w, return_index=True, return_counts=True)
        counts = np.add.reduceat(pairs, first) if len(first) else np.zeros(0, np.int64)
        if len(common):
            at = np.minimum(np.searchsorted(common, known), len(common) - 1)
            counts = np.where(common[at] == known, common_counts[at], counts)
        plain = (counts + 1) / (total + distinct + 1)
        gains = np.log10(1 + pairs / (strength * np.repeat(plain, children)))

        with tempfile.TemporaryDirectory() as folder:
            save(folder, known, counts, children, c, gains)
            trie = NgramTrie(folder)
            distinct_words, back = np.unique(words, return_inverse=True)
            at, there = trie.find(distinct_words)
            count = np.where(there, trie.counts[at], 0) if len(known) else np.zeros(len(distinct_words), np.int64)
            if len(common):  # a common word may have no training pair in this very shard
                k = np.minimum(np.searchsorted(common, distinct_words), len(common) - 1)
                count = np.where(common[k] == distinct_words, common_counts[k], count)
            base = np.log10((count + 1) / (total + distinct + 1))
            context = np.where(distinct_words == END, np.log10(documents + strength), np.log10(count + strength))
            score = (base + np.log10(strength) - context)[back]
            seen = np.flatnonzero(there[back])
            score[seen] += trie.gains(at[back[seen]], code[seen])
            del trie

        out, start = [], 0
        for docs, size in zip(rows["docs"], sizes, strict=True):
            (here, doc), part = np.unique(np.frombuffer(docs, np.uint16), return_inverse=True), back[start : start + size]
            sums = here, *(np.bincount(doc, x) for x in ((count > 0)[part], base[part], score[start : start + size]))
            out.append(b"".join(x.astype(kind).tobytes() for x, kind in zip(sums, SUMS, strict=True)))
            start += size
        return pd.DataFrame({"block": rows["block"], "sums": out, "held": rows["held_docs"], "ids": rows["ids"], "tokens": rows["tokens"]})

    return run


def gather(rows: pd.DataFrame) -> pd.DataFrame:
    """One block's documents, with the sums of all shards."""
    own = rows[rows["tokens"].notna()].iloc[0]
    tokens = np.frombuffer(own["tokens"], np.int64)
    ids = pd.array(np.frombuffer(own["ids"][: 8 * len(tokens)], np.int64), "Int64")
    ids[np.frombuffer(own["ids"][8 * len(tokens) :], bool)] = pd.NA
    sums = np.zeros((3, len(tokens)))
    for part in rows.sort_values("sums")["sums"]:  # in a fixed order, so that rounding never differs
        sizes = [np.dtype(kind).itemsize for kind in SUMS]
        n = len(part) // sum(sizes)
        here, *values = (np.frombuffer(part, kind, n, n * sum(sizes[:i])) for i, kind in enumerate(SUMS))
        for total, value in zip(sums, values, strict=True):
            total[here] += value
    held = np.unpackbits(np.frombuffer(own["held"], np.uint8))[: len(tokens)].astype(bool)
    return pd.DataFrame({"id": ids, "held_out": held, "n_tokens": tokens, "n_known": sums[0].astype(np.int64), "base_score": sums[1], "score": sums[2]})


def score_documents(docs: DataFrame, held_out, strength: float = 1000.0, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``key`` (a whole number), held_out, n_tokens, n_known (tokens seen in training),
    train_tokens, base_score (by p(w)) and score (by the model), both log10 probabilities.

    ``held_out``: a Boolean column; documents where it is true are scored but not learned from.
    """
    source = docs.select(F.col(key).cast("long"), F.col(text).cast("string"), F.coalesce(held_out, F.lit(False)).cast("tinyint").alias("_held"))
    sums = F.sum("n").alias("n"), F.sum("size").alias("size")
    counts = source.mapInArrow(count_words, "word long, n long, size long").groupBy("word").agg(*sums)
    end = int(END)
    stats = F.sum("n"), F.count(F.when(F.col("n") > 0, 1)), F.sum(F.when(F.col("word") == end, F.col("n"))), F.sum("size")
    # A word or pair that fills an eighth of a shard is common; there can be at most 8 such words, and pairs, for each shard.
    often = F.col("size") > SHARD_TOKENS // 8
    counts.persist()
    total, distinct, documents, size = (x or 0 for x in counts.agg(*stats).first())
    shards = max(1, -(-size // SHARD_TOKENS))
    top = counts.where(often).collect() if shards > 1 else []
    counts.unpersist()
    common = np.array([r["word"] for r in top], np.int64).view(np.uint64)
    order = np.argsort(common)
    common, common_counts = common[order], np.array([r["n"] for r in top], np.int64)[order]
    top = source.mapInArrow(count_pairs(common), "word long, code long, n long, size long").groupBy("word", "code").agg(*sums).where(often).collect() if top else []
    word, code, n = (np.array([r[name] for r in top], np.int64) for name in ("word", "code", "n"))
    pairs = word.view(np.uint64), code.view(np.uint64), n

    packed = source.mapInArrow(deal(shards, common, pairs[0] ^ pairs[1]), PACKED)
    scorer = shard_scorer(total, distinct, documents, strength, common, common_counts, pairs)
    parts = packed.groupBy("shard").applyInPandas(scorer, "block long, sums binary, held binary, ids binary, tokens binary")
    found = parts.groupBy("block").applyInPandas(gather, "id long, held_out boolean, n_tokens long, n_known long, base_score double, score double")
    return found.select(F.col("id").alias(key), "held_out", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score")
