"""Packing documents into training sequences by the sum-of-squares rule.

A document is its token ids and one end id. Only documents longer than a sequence are cut,
into full pieces and a rest. Each piece then goes where it makes the sum of squared counts
of open sequences per remaining gap smallest, which keeps gaps of every size in stock and
so leaves little room unused. Of equal choices the tightest gap wins.

Pieces are dealt by hash into groups, and each group is packed in a task of its own, longest pieces
first. The number of groups follows both the number of documents and the bytes of their texts, so a
group has a bounded size whether texts are many or long. A packer holds only its group's open
sequences. A null text is an empty document: its end id alone.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lossdev.llm.components import in_small_batches
from lossdev.llm.word_ids import word_table

END = bytes(4)
GROUP_BITS = 40


def words_of(text: bytes) -> list[bytes]:
    """The words between white space, with A-Z in lower case unless a special token may stand in the text."""
    return (text if b"<|" in text else text.lower()).split()


def cut_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, with_ids: bool = False, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per piece: ``key``, piece, start, length, ids_crc32, and token_ids (little-endian 32-bit) on demand.

    The tokenizer must lower-case its input and drop white space: each word between ASCII white space can then be
    encoded on its own, in lower case.
    """
    source = in_small_batches(docs.select(key, text))
    names = [key, "piece", "start", "length", "ids_crc32", *["token_ids"] * with_ids]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = word_table(tokenizer, lower=True)
        for batch in batches:
            row, piece, start, ids = [], [], [], []
            for i, x in enumerate(batch.column(1).cast(pa.binary())):
                whole = b"".join(map(table.__getitem__, words_of(x.as_py() or b""))) + END
                for k, at in enumerate(range(0, len(whole), 4 * capacity)):
                    row.append(i)
                    piece.append(k)
                    start.append(at // 4)
                    ids.append(whole[at : at + 4 * capacity])
            columns = [
                batch.column(0).take(pa.array(row, pa.int64())), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array([zlib.crc32(x) for x in ids], pa.int64()),
                *[pa.array(ids, pa.binary())] * with_ids,
            ]
            yield pa.RecordBatch.from_arrays(columns, names)

    kind = source.schema[key].dataType.simpleString()
    return source.mapInArrow(cut, f"`{key}` {kind}, piece int, start long, length long, ids_crc32 long" + ", token_ids binary" * with_ids)


class SumOfSquares:
    """Places pieces one by one; ``open[g]`` holds the open sequences with g free places."""

    def __init__(self, capacity: int):
        self.capacity, self.begun = capacity, 0
        self.open: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.count = np.zeros(capacity + 1)

    def place(self, length: int) -> tuple[int, int]:
        """The sequence and the offset that a piece gets."""
        count, full = self.count, self.capacity
        gap, cheapest = full, 2 * count[full - length] + 1 if length < full else 0
        if length < full:
            here = count[length:full]
            change = 2 * (count[: full - length] - here) + 2
            change[0] = 1 - 2 * here[0]  # the sequence becomes full, and full ones aren't counted
            change[here == 0] = np.inf
            best = int(change.argmin())
            if change[best] <= cheapest:
                gap = best + length
        if gap == full:
            sequence, self.begun = self.begun, self.begun + 1
        else:
            sequence = self.open[gap].pop()
            count[gap] -= 1
        if gap > length:
            self.open[gap - length].append(sequence)
            count[gap - length] += 1
        return sequence, full - gap


def pack(pieces: DataFrame, groups: int, capacity: int = 2048, key: str = "doc_id") -> DataFrame:
    """``pieces`` with sequence_id and offset, packed in so many groups, each in its own partition."""
    names = pieces.columns
    dealt = pieces.withColumn("_group", F.pmod(F.xxhash64(key, "piece", "ids_crc32"), F.lit(groups)).cast("int"))
    dealt = dealt.repartitionById(groups, "_group").sortWithinPartitions("_group", F.desc("length"), key, "piece")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, packer = None, None
        for batch in batches:
            places = []
            for at, length in zip(batch.column("_group").to_pylist(), batch.column("length").to_pylist(), strict=True):
                if at != group:
                    group, packer = at, SumOfSquares(capacity)
                sequence, offset = packer.place(length)
                places.append(((group << GROUP_BITS) + sequence, offset))
            columns = [batch.column(n) for n in names] + [pa.array([p[i] for p in places], pa.int64()) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays(columns, [*names, "sequence_id", "offset"])

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema]
    return dealt.mapInArrow(place, ", ".join([*fields, "sequence_id long", "offset long"]))


def pack_documents(
    docs: DataFrame, tokenizer: str, capacity: int = 2048, with_ids: bool = False,
    group_rows: int = 50_000, group_bytes: int = 1 << 26, key: str = "doc_id", text: str = "text",
) -> DataFrame:
    """One row per piece with its place: see ``cut_documents`` and ``pack``.

    A group gets about ``group_rows`` documents or ``group_bytes`` bytes of text, whichever makes more groups.
    """
    rows, size = docs.agg(F.count("*"), F.coalesce(F.sum(F.octet_length(text)), F.lit(0))).first()
    groups = max(1, -(-rows // group_rows), -(-size // group_bytes))
    return pack(cut_documents(docs, tokenizer, capacity, with_ids, key, text), groups, capacity, key)
