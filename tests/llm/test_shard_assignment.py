import zlib
from collections import defaultdict

from lossdev.llm.shard_assignment import assign_shards, schedule
from tests.llm.conftest import prose


def test_schedule_gives_the_largest_first_to_the_least_loaded():
    assert schedule([(0, 5), (1, 9), (2, 4), (3, 4)], 2) == [1, 0, 1, 0]


def test_sizes_slots_and_groups(spark, docs):
    rows = docs.collect() + [(1000 + i, prose(i % 150, 40 + i % 7 if i % 150 else 60), *[None] * 5) for i in range(600)]
    placed = assign_shards(spark.createDataFrame(rows, docs.schema), shards=5, items=50).collect()
    assert sorted((r["size"], r["text_crc32"]) for r in placed) == sorted((len((r[1] or "").encode()) + 16, zlib.crc32((r[1] or "").encode())) for r in rows)
    slots, loads, where = defaultdict(list), defaultdict(int), defaultdict(set)
    for r in placed:
        slots[r["shard"]].append(r["slot"])
        loads[r["shard"]] += r["size"]
        if r["size"] > 16:
            where[r["text_crc32"], r["size"]].add(r["shard"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and len(slots) == 5
    assert all(len(s) == 1 for s in where.values())
    assert max(loads.values()) < 1.1 * min(loads.values())


def test_empty_table(none):
    assert assign_shards(none).count() == 0
