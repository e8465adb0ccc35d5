"""Near-duplicate embeddings: Euclidean p-stable hashing, then exact cosines.

Between unit vectors a high cosine is a small Euclidean distance. Each table projects the
vectors on a few random Gaussian directions and cuts the projections into equal steps; near
vectors mostly fall into the same steps. Every pair that shares a bucket in some table is
checked by its exact cosine in double precision. With the default 22 tables of 6
projections, a pair right at cosine 0.93 is missed about once in 2,000, closer pairs hardly ever.

Equal vectors are hashed once. Each bucket is compared by matrix products, in blocks if it
is large, and only counts and a spanning forest of its links leave the task, never its pairs.

Vectors are compared only under equal labels that aren't null. Null, zero and non-finite
vectors, and vectors of different lengths, link with nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lossdev.llm.components import connected_components, spanning, stored

BLOCK_ROWS = 2_000


def hash_tables(tables: int, projections: int, width: float, kind: str):
    """Each vector with its bucket in every table; one row for each table. ``place`` tells tables and lengths apart."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for size, part in rows.groupby(rows["vector"].map(len)):
                raw = np.stack(part["vector"]).astype(kind)
                unit = raw.astype(np.float64)
                unit /= np.abs(unit).max(axis=1, keepdims=True)
                unit /= np.linalg.norm(unit, axis=1, keepdims=True)
                random = np.random.default_rng(size)
                directions = random.standard_normal((size, tables * projections))
                shift = random.uniform(0, width, tables * projections)
                steps = np.floor((unit @ directions + shift) / width).astype(np.int64).reshape(len(part), tables, projections)
                places = size * tables + np.arange(tables)
                code = part["label_hash"].to_numpy()[:, None] + places
                for k in range(projections):
                    code = (code ^ steps[:, :, k]) * np.int64(0x2545F4914F6CDD1D)
                    code ^= code >> 29
                every = [c.tobytes() for c in code]
                for t in range(tables):
                    yield pd.DataFrame({"bucket": code[:, t], "place": places[t], "node": part["node"], "copies": part["copies"], "vector": [x.tobytes() for x in raw], "codes": every})

    return run


def bucket_links(threshold: float, tables: int, kind: str):
    """Links inside one bucket, or between two blocks of it: (node, links, root)."""

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["node"]).reset_index(drop=True)
        vectors = np.stack([np.frombuffer(x, kind) for x in rows["vector"]]).astype(np.float64)
        vectors /= np.abs(vectors).max(axis=1, keepdims=True)
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        codes = np.stack([np.frombuffer(x, np.int64) for x in rows["codes"]])[:, : rows["place"][0] % tables]
        copies, block, across = rows["copies"].to_numpy(), rows["block"].to_numpy(), rows["low"][0] != rows["high"][0]
        links, pairs = np.zeros(len(rows), np.int64), []
        for start in range(0, len(rows), 500):
            a, b = np.nonzero(vectors[start : start + 500] @ vectors.T >= threshold)
            a += start
            keep = (a < b) & ((block[a] != block[b]) if across else True)
            a, b = a[keep], b[keep]
            for at in range(0, len(a), 200_000):  # a pair counts in the first table where it meets
                x, y = a[at : at + 200_000], b[at : at + 200_000]
                new = ~(codes[x] == codes[y]).any(axis=1)
                x, y = x[new], y[new]
                np.add.at(links, x, copies[y])
                np.add.at(links, y, copies[x])
                pairs.append((x, y))
        a, b = (np.concatenate([p[i] for p in pairs]) if pairs else np.zeros(0, np.int64) for i in (0, 1))
        root = rows["node"].to_numpy()[spanning(a, b, len(rows))]
        found = links > 0
        return pd.DataFrame({"node": rows["node"][found], "links": links[found], "root": root[found]})

    return run


def link_vectors(vectors: DataFrame, threshold: float = 0.93, tables: int = 22, projections: int = 6, width: float = 1.6, key: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """One row per vector: ``key``, n_links (other vectors at ``threshold`` or above), component_id (the smallest
    ``key`` that it reaches by links) and kept (it is that vector)."""
    kind = "f4" if "float" in vectors.schema[vector].dataType.simpleString() else "f8"
    x = F.col(vector)
    usable = F.col(label).isNotNull() & F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & F.exists(x, lambda v: v != 0)
    rows = vectors.select(F.col(key).alias("id"), F.when(usable, F.xxhash64(label, x)).alias("node"), F.xxhash64(label).alias("label_hash"), x.alias("vector"))
    nodes = rows.where("node is not null").groupBy("node").agg(
        F.first("label_hash").alias("label_hash"), F.first("vector").alias("vector"), F.count("*").alias("copies"), F.min("id").alias("least")
    )
    fields = "bucket long, place long, node long, copies long, vector binary, codes binary"
    hashed = nodes.drop("least").mapInPandas(hash_tables(tables, projections, width, kind), fields)
    sizes = hashed.groupBy("bucket", "place").agg(F.count("*").alias("n")).where("n > 1").withColumn("blocks", F.ceil(F.col("n") / BLOCK_ROWS).cast("int"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    # Each block meets every block of its bucket, itself included; nearly all buckets are one block.
    blocks = hashed.join(sizes.drop("n"), ["bucket", "place"]).withColumn("block", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    blocks = blocks.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}).drop("other", "blocks")
    found = stored(blocks.groupBy("bucket", "place", "low", "high").applyInPandas(bucket_links(threshold, tables, kind), "node long, links long, root long"))

    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    members = nodes.select("node", "copies", "least").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = members.groupBy("component").agg(F.min("least").alias("component_id"))
    members = members.join(least, "component").join(links, "node", "left")
    members = members.select("node", "component_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    result = rows.select("id", "node").join(members, "node", "left").select(
        F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "id").alias("component_id")
    )
    return result.withColumn("kept", F.col(key).eqNullSafe(F.col("component_id")))
