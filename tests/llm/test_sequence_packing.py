import zlib
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lossdev.llm.sequence_packing import GROUP_BITS, SumOfSquares, pack_documents
from lossdev.llm.word_ids import tokenizer_json

CONTENT = tokenizer_json("word_bpe_49k.json")


def test_pieces_hold_the_library_ids_and_fill_sequences_without_gaps(docs):
    library, capacity = Tokenizer.from_str(CONTENT), 300
    rows = pack_documents(docs, CONTENT, capacity, with_ids=True).collect()
    texts, whole, places = defaultdict(list), defaultdict(list), defaultdict(list)
    for r in docs.collect():
        texts[r["doc_id"]].append(library.encode(r["text"] or "", add_special_tokens=False).ids + [0])
    for r in rows:
        assert r["start"] == r["piece"] * capacity and r["length"] * 4 == len(r["token_ids"]) and r["ids_crc32"] == zlib.crc32(r["token_ids"])
        whole[r["doc_id"], r["piece"]].append(np.frombuffer(r["token_ids"], "<u4").tolist())
        places[r["sequence_id"]].append((r["offset"], r["length"]))
    for doc, wanted in texts.items():
        pieces = sorted(p for ids in wanted for p in (ids[i : i + capacity] for i in range(0, len(ids), capacity)))
        assert sorted(p for (d, _), ps in whole.items() if d == doc for p in ps) == pieces
    for place in places.values():
        ends = [0, *np.cumsum([n for _, n in sorted(place)])]
        assert [at for at, _ in sorted(place)] == ends[:-1] and ends[-1] <= capacity
    assert len(places) <= 1.1 * sum(r["length"] for r in rows) / capacity + 1


def test_each_piece_takes_the_place_with_the_smallest_sum_of_squares():
    random, packer, gaps = np.random.default_rng(2), SumOfSquares(20), defaultdict(int)
    for length in random.integers(1, 21, 400).tolist():
        def after(gap):
            new = {**gaps}
            if gap < 20:
                new[gap] -= 1
            if gap > length:
                new[gap - length] = new.get(gap - length, 0) + 1
            return sum(n * n for n in new.values())

        choices = {g: after(g) for g in [20, *[g for g, n in gaps.items() if n and g >= length]]}
        gap = 20 - packer.place(length)[1]
        assert choices[gap] == min(choices.values())
        gaps[gap] -= gap < 20
        if gap > length:
            gaps[gap - length] += 1


def test_long_texts_make_more_groups_each_in_a_task_of_its_own(spark):
    rows = spark.range(6).select(F.col("id").alias("doc_id"), F.repeat(F.lit("amber birch "), 2000).alias("text"))
    packed = pack_documents(rows, CONTENT, 100, group_bytes=24_000)
    found = packed.select(F.spark_partition_id().alias("task"), F.shiftright("sequence_id", GROUP_BITS).alias("group")).distinct().collect()
    assert sorted(map(tuple, found)) == [(i, i) for i in range(6)]


def test_empty_table(none):
    assert pack_documents(none, CONTENT).count() == 0
