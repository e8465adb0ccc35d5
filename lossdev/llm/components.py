"""Connected components of a graph that is too large for one machine, cutting of lineage, and the size of batches."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lossdev.session import ensure_checkpoint_dir


BATCH_ROWS = 1_000
PART_LINKS = 1_000_000


def in_small_batches(texts: DataFrame) -> DataFrame:
    """``texts``, after asking its session to hand rows to Python at most ``BATCH_ROWS`` at a time.

    Spark's own batches suit narrow rows. With whole texts they take tens of megabytes, and each task
    holds several copies of one, in the JVM and in Python. A smaller setting of the session stays.
    """
    conf, name = texts.sparkSession.conf, "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(conf.get(name)) <= BATCH_ROWS:
        conf.set(name, str(BATCH_ROWS))
    return texts


def stored(df: DataFrame) -> DataFrame:
    """``df`` as computed once and written to the session's checkpoint folder, so that lost executors cost nothing."""
    ensure_checkpoint_dir(df.sparkSession)
    df = df.persist()
    try:
        return df.checkpoint()
    finally:
        df.unpersist()


def written(df: DataFrame) -> DataFrame:
    """``df`` as a Parquet table in the session's checkpoint folder: for rows with whole texts, which ``stored`` would also hold in memory."""
    path = f"{ensure_checkpoint_dir(df.sparkSession)}/table-{uuid.uuid4()}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def spanning(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """For each of n nodes the smallest one that it reaches by the links a-b."""
    low = np.arange(n)
    while True:
        new = low.copy()
        np.minimum.at(new, a, low[b])
        np.minimum.at(new, b, low[a])
        new = new[new]
        if (new == low).all():
            return low
        low = new


def stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The links of one partition as stars: each node (a) hangs on the smallest node (b) that it reaches there.

    At most about ``PART_LINKS`` links are held at a time; more give several sets of stars.
    """
    held, links = [], 0

    def joined() -> pa.RecordBatch:
        ends = np.concatenate(held)
        nodes, at = np.unique(ends, return_inverse=True)
        at = at.reshape(ends.shape)
        low = spanning(at[:, 0], at[:, 1], len(nodes))
        rest = low != np.arange(len(nodes))
        return pa.RecordBatch.from_arrays([pa.array(nodes[rest]), pa.array(nodes[low[rest]])], ["a", "b"])

    for batch in batches:
        held.append(np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns], axis=1))
        links += batch.num_rows
        if links >= PART_LINKS:
            yield joined()
            held, links = [], 0
    if links:
        yield joined()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for each node of ``links`` (columns a and b, long): component is the smallest node it reaches.

    The links lie in as few partitions as ``PART_LINKS`` allows, and each partition first joins its own.
    Once all fit into one partition, that is the answer. Until then two steps alternate that hang each
    node's neighbours on its smallest neighbour, first the larger ones and then the smaller ones, until
    the graph consists of stars. The number of steps grows with the logarithm of the longest path.
    """
    links, state = stored(links.where(F.col("a") != F.col("b")).select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))), None
    while True:
        now = links.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if now == state or not now[0]:
            break
        state, parts = now, -(-now[0] // PART_LINKS)
        links = links.coalesce(parts).mapInArrow(stars, "a long, b long")
        if parts == 1:
            links = stored(links)
            break
        both = links.union(links.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = stored(small.union(lowest).distinct())
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b").distinct())
