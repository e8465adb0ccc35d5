"""Shards of near equal size, with equal texts together: longest processing time first.

The longest-processing-time rule takes groups from the largest to the smallest and gives
each to the least-loaded shard, kept on a heap. A corpus has too many groups for one heap,
so only groups above a fixed share of all bytes are scheduled alone; there are at most
``items`` of them by that definition. All smaller groups are first gathered by hash into
``items`` bundles. The heap therefore sees at most twice ``items`` sizes for any corpus,
and no bundle is more than a small part of a shard.

A null text has no bytes and stands for itself. Repeated rows are placed like any others.
An empty table gives an empty result.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROW_BYTES = 16
CELL_ROWS = 20_000


def schedule(sizes: list[tuple[int, int]], shards: int) -> list[int]:
    """The shard of each (tie-breaker, size): largest first, always to the least-loaded shard."""
    heap, placed = [(0, s) for s in range(shards)], [0] * len(sizes)
    for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i][1], sizes[i][0])):
        load, shard = heap[0]
        heapq.heapreplace(heap, (load + sizes[i][1], shard))
        placed[i] = shard
    return placed


def assign_shards(docs: DataFrame, shards: int = 40, items: int = 20_000, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``key``, size (UTF-8 bytes and 16 for the row), text_crc32, shard, slot.

    Slots count from 0 without a gap in each shard.
    """
    spark, source = docs.sparkSession, F.col(text)
    sized = docs.select(
        F.col(key),
        (F.coalesce(F.octet_length(source), F.lit(0)) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(F.coalesce(source, F.lit("")).cast("binary")).alias("text_crc32"),
        F.when(source.isNull(), F.xxhash64(F.lit("null"), key)).otherwise(F.xxhash64(source)).alias("group"),
    )
    groups = sized.groupBy("group").agg(F.sum("size").alias("bytes"))
    total = sized.agg(F.sum("size")).first()[0] or 0
    alone = F.when(F.col("bytes") * items > total, F.col("group"))
    bundle = F.pmod("group", F.lit(items))
    loads = groups.groupBy(alone.alias("alone"), F.when(alone.isNull(), bundle).alias("bundle")).agg(F.sum("bytes").alias("bytes")).collect()
    placed = schedule([(r["alone"] if r["bundle"] is None else r["bundle"], r["bytes"]) for r in loads], shards)
    plan = [(r["alone"], r["bundle"], s) for r, s in zip(loads, placed, strict=True)]
    lone = spark.createDataFrame([(a, s) for a, b, s in plan if b is None], "group long, lone_shard int")
    bundled = spark.createDataFrame([(b, s) for a, b, s in plan if b is not None], "bundle long, bundle_shard int")

    # At most `items` rows each, so both fit any executor.
    sharded = (
        sized.withColumn("bundle", bundle)
        .join(F.broadcast(lone), "group", "left")
        .join(F.broadcast(bundled), "bundle", "left")
        .withColumn("shard", F.coalesce("lone_shard", "bundle_shard"))
    )
    # Slots: rows are numbered inside small cells, and each cell starts where the cells before it end.
    cells = max(1, -(-docs.count() // CELL_ROWS))
    sharded = sharded.withColumn("cell", F.pmod(F.xxhash64(key, "text_crc32"), F.lit(cells)))
    counts = sharded.groupBy("shard", "cell").agg(F.count("*").alias("rows"))
    before = Window.partitionBy("shard").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("shard", "cell", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("start"))
    inside = Window.partitionBy("shard", "cell").orderBy(key, "text_crc32")
    numbered = sharded.withColumn("place", F.row_number().over(inside) - 1)
    return numbered.join(starts, ["shard", "cell"]).select(
        key, "size", "text_crc32", "shard", (F.col("start") + F.col("place")).alias("slot")
    )
