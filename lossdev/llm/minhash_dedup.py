"""Near-duplicate documents: banded MinHash, sequential Bayesian verification, exact confirmation.

A document is the set of its distinct five-word shingles. Documents with equal sets become
one node. Nodes that agree in a whole band of their signatures are candidates, and all
candidates of a bucket are gathered under its smallest node, so that two near copies which
share many bands meet once or twice and not once for each band.

In a group, signatures are compared a batch of hashes at a time. After each batch a pair is
dropped if, given its matches so far, the chance that its similarity reaches the threshold
has fallen under the chosen miss probability. What survives is confirmed on the full sets.
Pairs that are already connected needn't be compared, so a large group of near copies costs
little more than its size, and only a spanning forest of links leaves the task.

A group beyond ``BLOCK_ROWS`` nodes is dealt into blocks that share some pivots. Any link that is
then still missing has a node outside the group's main component at one end. So those nodes are
dealt into blocks of their own, and each of these meets every block of the group, two at a time.
No task holds more than two blocks, also if nothing in the group is linked.

A text without words, or null, has no shingles and links with nothing. Repeated rows are copies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lossdev.llm.components import connected_components, in_small_batches, stored, written

SHINGLE = 5
BANDS, ROWS, BATCH = 32, 5, 32
BLOCK_ROWS = 2_000
PIVOTS = 64
PARTS = 64


class WordHashes(dict):
    """A 64-bit hash of each word, computed once while it stays in the bounded table."""

    def __missing__(self, word: bytes) -> int:
        import xxhash

        if len(self) >= 500_000:
            self.clear()
        self[word] = value = xxhash.xxh64_intdigest(word)
        return value


def shingles(text: bytes, hashes: WordHashes) -> np.ndarray:
    """The sorted distinct hashes of the text's five-word shingles, A-Z in lower case; of all its words if they are fewer."""
    words = text.lower().split()
    codes = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    size = min(SHINGLE, len(codes))
    if not size:
        return codes
    mixed = np.full(len(codes) - size + 1, size, np.uint64)
    for k in range(size):
        mixed = (mixed ^ codes[k : len(codes) - size + 1 + k]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def signature(values: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """The least value of the set under each hash function."""
    least = np.full(len(factors), np.iinfo(np.uint32).max, np.uint32)
    for start in range(0, len(values), 4096):
        hashed = (values[start : start + 4096] * factors[:, None]) >> np.uint64(32)
        least = np.minimum(least, hashed.min(axis=1).astype(np.uint32))
    return least


def fingerprint(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For (id, text): the set's size, a hash of the set and its signature; the last two are null for an empty set."""
    import xxhash

    hashes = WordHashes()
    factors = np.random.default_rng(1).integers(1, 1 << 63, BANDS * ROWS, np.uint64) * np.uint64(2) + np.uint64(1)
    for batch in batches:
        rows = []
        for text in batch.column(1).cast(pa.binary()):
            values = shingles(text.as_py() or b"", hashes)
            full = len(values) > 0
            rows.append((len(values), xxhash.xxh64_intdigest(values.tobytes()) - (1 << 63) if full else None, signature(values, factors).tobytes() if full else None))
        columns = [pa.array([r[i] for r in rows], kind) for i, kind in enumerate((pa.int64(), pa.int64(), pa.binary()))]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), *columns], ["id", "text_key", "n_shingles", "node", "signature"])


def least_matches(threshold: float, miss: float) -> list[int]:
    """For each number of compared hashes (a batch more each time), the fewest matches with which a pair stays.

    With m of n hashes equal and no earlier knowledge, the similarity follows a Beta(m + 1, n - m + 1) distribution.
    """
    s = (np.arange(20_000) + 0.5) / 20_000
    fewest = []
    for n in range(BATCH, BANDS * ROWS + 1, BATCH):
        for m in range(n + 1):
            log = m * np.log(s) + (n - m) * np.log1p(-s)
            weight = np.exp(log - log.max())
            if weight[s >= threshold].sum() >= miss * weight.sum():
                fewest.append(m)
                break
    return fewest


def group_links(percent: int, miss: float):
    """A spanning forest of the links between a group's components, inside one block or between two: (a, b)."""
    fewest = least_matches(percent / 100, miss)

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates("node").sort_values("node")
        node, own = rows["node"].to_numpy(), pd.factorize(rows["component"])[0]
        block, across = rows["block"].to_numpy(), rows["low"].iloc[0] != rows["high"].iloc[0]
        signatures = np.stack([np.frombuffer(x, np.uint32) for x in rows["signature"]])
        texts, hashes, sets, links = rows["text"].to_list(), WordHashes(), {}, []

        def full(i: int) -> np.ndarray:
            if i not in sets:
                sets[i] = shingles(texts[i].encode(), hashes)
            return sets[i]

        for i in range(1, len(node)):
            others = np.flatnonzero((own[:i] != own[i]) & (block[:i] != block[i]) if across else own[:i] != own[i])
            matches = np.zeros(len(others), np.int64)
            for k, least in enumerate(fewest):
                part = slice(k * BATCH, (k + 1) * BATCH)
                matches += (signatures[others, part] == signatures[i, part]).sum(axis=1)
                others, matches = others[matches >= least], matches[matches >= least]
            for j in others[np.argsort(-matches, kind="stable")]:
                if own[j] != own[i]:
                    a, b = full(i), full(int(j))
                    both = len(np.intersect1d(a, b, assume_unique=True))
                    if 100 * both >= percent * (len(a) + len(b) - both):
                        links.append((node[i], node[j]))
                        own[own == own[j]] = own[i]
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    return run


def link_documents(docs: DataFrame, percent: int = 75, miss: float = 1e-4, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``key``, text_key (a hash of the text), n_shingles, component_id (the smallest ``key``
    that it reaches by links of at least ``percent`` similarity) and kept (it is that document)."""
    source = in_small_batches(docs).select(F.col(key).alias("id"), F.col(text).cast("string").alias("text"), F.xxhash64(text).alias("text_key"))
    kind = source.schema["id"].dataType.simpleString()
    prints = stored(source.mapInArrow(fingerprint, f"id {kind}, text_key long, n_shingles long, node long, signature binary"))
    nodes = prints.where("node is not null").groupBy("node").agg(
        F.min(F.struct("id", "text_key")).alias("first"), F.first("signature").alias("signature")
    )

    width = 4 * ROWS
    band = F.explode(F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda i: F.xxhash64(i, F.substring(F.col("signature"), i * width + 1, F.lit(width)))))
    banded = nodes.select("node", band.alias("bucket"))
    leaders = banded.groupBy("bucket").agg(F.min("node").alias("leader"), F.count("*").alias("n")).where("n > 1")
    members = stored(banded.join(leaders, "bucket").select("leader", "node").distinct())
    wanted = members.select("node").distinct().join(nodes, "node").select("node", "signature", "first.*")
    same = source["id"].eqNullSafe(wanted["id"]) & (source["text_key"] == wanted["text_key"])
    texts = written(source.join(wanted, same).select("node", "signature", source["text"]))

    fields = "a long, b long"
    # What concerns large groups meets their members part by part, so that no task joins a whole group.
    parts = F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))).alias("part")
    dealt = members.withColumn("part", F.pmod(F.xxhash64("node", F.lit(2)), F.lit(PARTS)).cast("int"))
    sizes = members.groupBy("leader").agg(F.count("*").alias("n")).where(F.col("n") > BLOCK_ROWS)
    blocks = F.ceil(F.col("n") / BLOCK_ROWS).cast("int").alias("blocks")
    placed = dealt.join(sizes.select("*", blocks, parts), ["leader", "part"], "left").fillna(1, ["n", "blocks"]).withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    every = F.sequence(F.lit(0), F.col("blocks") - 1)
    pivot = F.pmod(F.xxhash64("node", F.lit(1)), F.col("n")) < PIVOTS
    first = placed.select("leader", "node", F.col("node").alias("component"), F.explode(F.when(pivot, every).otherwise(F.array("own"))).alias("block"))
    match = group_links(percent, miss)
    pair = ["leader", "low", "high"]
    links = stored(first.withColumns({"low": F.col("block"), "high": F.col("block")}).join(texts, "node").groupBy(pair).applyInPandas(match, fields))
    groups = connected_components(links)
    if not sizes.isEmpty():
        large = placed.where("blocks > 1").select("leader", "part", "node").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
        main = large.groupBy("leader", "component").agg(F.count("*").alias("c")).groupBy("leader").agg(F.max(F.struct("c", "component")).alias("main"), F.sum("c").alias("n"))
        # Blocks from 0 hold the nodes outside the main component, those from ``outer`` on the main component.
        outer, inner = (F.ceil(n / BLOCK_ROWS).cast("int") for n in (F.col("n") - F.col("main.c"), F.col("main.c")))
        main = main.select("leader", F.col("main.component").alias("main"), outer.alias("outer"), inner.alias("inner"), parts).where("outer > 0")
        outside, code = F.col("component") != F.col("main"), F.xxhash64("node", F.lit(3))
        block = F.when(outside, F.pmod(code, F.col("outer"))).otherwise(F.col("outer") + F.pmod(code, F.col("inner"))).cast("int")
        others = F.explode(F.sequence(F.lit(0), F.col("outer") - 1 + F.when(outside, F.col("inner")).otherwise(0)))
        rest = large.join(main, ["leader", "part"]).select("leader", "node", "component", block.alias("block"), others.alias("other"))
        rest = rest.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}).drop("other")
        links = groups.select(F.col("node").alias("a"), F.col("component").alias("b"))
        groups = connected_components(links.union(rest.join(texts, "node").groupBy(pair).applyInPandas(match, fields)))

    joined = prints.select("id", "text_key", "n_shingles", "node").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = joined.where("component is not null").groupBy("component").agg(F.min("id").alias("least"))
    return joined.join(least, "component", "left").select(
        F.col("id").alias(key), "text_key", "n_shingles", F.coalesce("least", "id").alias("component_id"),
        F.col("id").eqNullSafe(F.coalesce("least", "id")).alias("kept"),
    )
