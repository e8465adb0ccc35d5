"""Byte-level BPE through a table of distinct words, and back through a table of pieces.

The tokenizer never merges across the start of a run of white space, so a text can be cut
there into words (with the white space before them), and plain ASCII text also where letters,
digits and marks meet. Documents are dealt into blocks of some 32 MB. Each block sends its
distinct words to the word table, where all places of a word meet in one task and the word is
encoded once. The ids go back to the blocks that asked for them, and are put at the word's
positions. What moves is each text once, compressed, and each word once for a block.

Decoding joins each id with its piece, by position, and reads the pieces' bytes as UTF-8. The
table of pieces is as long as the tokenizer's vocabulary, so each task gets it whole. A null
text is encoded as the empty text; null ids decode to the empty text. Repeated rows stay.
"""

from __future__ import annotations

import re
from array import array
from collections import defaultdict
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lossdev.llm.components import in_small_batches
from lossdev.llm.word_ids import WordTable, pieces_of

#: Bytes of text whose words are looked up together.
BLOCK_BYTES = 32 << 20

#: Bytes of text that a task sorts by block before they leave it: the more lie together, the better they compress.
BUNDLED_BYTES = 8 << 20

#: Places of words whose ids leave a task together, in one row for each block.
PLACES = 500_000

#: Bytes of words that are looked up at a time, within a block.
PART_BYTES = 2 << 20

#: Words kept to encode longer ones by: words come in order, so those that begin alike are near each other.
KEPT_WORDS = 10_000

#: Unicode's white space, in which the tokenizer parts words.
WHITE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
WORD = re.compile(f"[{WHITE}]*[^{WHITE}]+|[{WHITE}]+")
# In UTF-8 a text without other white space than ASCII's can be cut as bytes, which is faster.
PLAIN_WORD = re.compile(rb"[\t-\r ]*[^\t-\r ]+|[\t-\r ]+")
OTHER_WHITE = re.compile(b"\xc2[\x85\xa0]|\xe1\x9a\x80|\xe2\x80[\x80-\x8a\xa8\xa9\xaf]|\xe2\x81\x9f|\xe3\x80\x80")
# The tokenizer's own parts, as far as ASCII goes.
ASCII_PART = re.compile(rb"'(?:[stmd]|re|ve|ll)| ?[A-Za-z]+| ?[0-9]+| ?[^\sA-Za-z0-9]+|\s+(?!\S)|\s+")


def give_back() -> None:
    """Return to the system what Arrow keeps of freed memory: a worker process goes from task to task, and idle ones would hold their peak."""
    pa.default_memory_pool().release_unused()


def words_of(text: bytes) -> list[bytes]:
    """The text in order, in parts that can be encoded one by one."""
    if text.isascii() and b"<|" not in text:  # special tokens such as <|endoftext|> must stay in one part
        return ASCII_PART.findall(text)
    if OTHER_WHITE.search(text):
        return [w.encode() for w in WORD.findall(text.decode("utf-8"))]
    return PLAIN_WORD.findall(text)


def bundled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows (key, block, text) to rows of texts for the same block: their keys, their sizes, and the texts, joined and compressed."""
    pack = zstandard.ZstdCompressor(level=3).compress

    def rows(waiting: list[pa.RecordBatch]) -> pa.RecordBatch:
        key, block, text = pa.Table.from_batches(waiting).sort_by("block").combine_chunks().columns
        text = pa.concat_arrays(x.cast(pa.large_binary()) for x in text.chunks)
        ends, data = np.frombuffer(text.buffers()[1], np.int64)[: len(text) + 1], memoryview(text.buffers()[2] or b"")
        numbers = block.to_numpy()
        cuts = np.concatenate([[0], np.flatnonzero(np.diff(numbers)) + 1, [len(numbers)]]).astype(np.int32)
        lists = [pa.ListArray.from_arrays(pa.array(cuts), x) for x in (key.combine_chunks(), pa.array(np.diff(ends)))]
        texts = pa.array([pack(data[ends[a] : ends[b]]) for a, b in pairwise(cuts)], pa.binary())
        return pa.RecordBatch.from_arrays([pa.array(numbers[cuts[:-1]]), *lists, texts], ["block", "keys", "sizes", "texts"])

    waiting, size = [], 0
    for batch in batches:
        waiting.append(batch)
        size += batch.nbytes
        if size >= BUNDLED_BYTES:
            yield rows(waiting)
            waiting, size = [], 0
    if sum(map(len, waiting)):
        yield rows(waiting)


def words_of_each(block: pa.Table) -> Iterator[list[bytes]]:
    """The words of each of a block's texts, in order."""
    unpack = zstandard.ZstdDecompressor().decompress
    for sizes, texts in zip(block["sizes"], block["texts"], strict=True):
        data, ends = unpack(texts.as_py()), np.cumsum([0, *sizes.as_py()]).tolist()
        yield from (words_of(data[a:b]) for a, b in pairwise(ends))


def distinct_words(block: pa.Table) -> pa.Table:
    """The block's number and each of its distinct words, in order, so that neighbours compress well."""
    give_back()
    found = set()
    for words in words_of_each(block):
        found.update(words)
    words = sorted(found)
    return pa.table({"block": pa.repeat(block["block"][0], len(words)), "word": pa.array(words, pa.binary())})


def encode_words(places: DataFrame, tokenizer: str) -> DataFrame:
    """For each block in ``places`` (block, word), rows of words and of their ids: each joined and compressed, with the sizes in bytes.

    A word's places follow each other in one task, which encodes it once.
    """
    names = ["block", "words", "word_sizes", "ids", "id_sizes"]

    def rows(waiting: dict[int, tuple[bytearray, array, bytearray, array]]) -> pa.RecordBatch:
        pack = zstandard.ZstdCompressor(level=1).compress
        columns = [pa.array([pack(found[i]) for found in waiting.values()], pa.binary()) for i in range(4)]
        return pa.RecordBatch.from_arrays([pa.array(waiting, pa.int64()), *columns], names)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        give_back()
        table, last, ids = WordTable(tokenizer, lower=False, limit=KEPT_WORDS), None, b""
        # Joined at once: as objects of their own, words and ids would take ten times the memory.
        waiting, n = defaultdict(lambda: (bytearray(), array("I"), bytearray(), array("I"))), 0
        for batch in batches:
            for block, word in zip(batch.column("block").to_pylist(), batch.column("word").to_pylist(), strict=True):
                if word != last:
                    last, ids = word, table.encode(word)
                words, word_sizes, joined, id_sizes = waiting[block]
                words += word
                word_sizes.append(len(word))
                joined += ids
                id_sizes.append(len(ids))
            n += batch.num_rows
            if n >= PLACES:
                yield rows(waiting)
                waiting.clear()
                n = 0
        yield rows(waiting)

    return places.repartition("word").sortWithinPartitions("word").mapInArrow(encode, ", ".join(["block long", *[f"{name} binary" for name in names[1:]]]))


def parted(found: pa.Table, data: str, sizes: str) -> pa.Array:
    """The joined values of column ``data``, one by one."""
    unpack, parts = zstandard.ZstdDecompressor().decompress, [pa.array([], pa.large_binary())]
    for joined, each in zip(found[data], found[sizes], strict=True):
        ends = np.concatenate([[0], np.cumsum(np.frombuffer(unpack(each.as_py()), "<u4"), dtype=np.int64)])
        parts.append(pa.Array.from_buffers(pa.large_binary(), len(ends) - 1, [None, pa.py_buffer(ends), pa.py_buffer(unpack(joined.as_py()))]))
    return pa.concat_arrays(parts)


def place_ids(block: pa.Table, found: pa.Table) -> pa.Table:
    """The block's documents with the ids of their words, in the words' order.

    Words are looked up, and their ids laid side by side, in Arrow and for some texts at a time: Python objects
    for all of a block's words would take several times its size.
    """
    give_back()
    table, ids = parted(found, "words", "word_sizes").cast(pa.binary()), parted(found, "ids", "id_sizes")
    keys = block["keys"].combine_chunks().flatten()
    done, waiting, size = [], [], 0
    for n, words in enumerate(words_of_each(block), 1):
        waiting.append(pa.array(words, pa.binary()))
        size += waiting[-1].nbytes
        if size < PART_BYTES and n < len(keys):
            continue
        joined = ids.take(pc.index_in(pa.concat_arrays(waiting), value_set=table))
        if joined.null_count:
            raise KeyError("a word came back without ids")
        starts = np.frombuffer(joined.buffers()[1], np.int64)[np.cumsum([0, *map(len, waiting)])]
        texts = pa.Array.from_buffers(pa.large_binary(), len(waiting), [None, pa.py_buffer(starts), joined.buffers()[2]])
        done.append(pa.table({"key": keys.slice(n - len(waiting), len(waiting)), "token_ids": texts.cast(pa.binary()), "n_tokens": pa.array(np.diff(starts) // 4)}))
        waiting, size = [], 0
        del joined
        give_back()
    return pa.concat_tables(done)


def encode_texts(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``key``, token_ids (binary: little-endian 32-bit ids) and n_tokens, by a byte-level BPE tokenizer file's content."""
    source = docs.select(F.col(key).alias("key"), F.col(text).cast("binary").alias("text"))
    kind = source.schema["key"].dataType.simpleString()
    blocks = (source.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block_bytes + 1
    numbered = in_small_batches(source).select("key", F.pmod(F.xxhash64("key", "text"), F.lit(blocks)).alias("block"), "text")
    dealt = numbered.mapInArrow(bundled, f"block long, keys array<{kind}>, sizes array<long>, texts binary").repartition("block")
    places = dealt.groupBy("block").applyInArrow(distinct_words, "block long, word binary")
    encoded = dealt.groupBy("block").cogroup(encode_words(places, tokenizer).groupBy("block")).applyInArrow(
        place_ids, f"key {kind}, token_ids binary, n_tokens long"
    )
    return encoded.withColumnRenamed("key", key)


def join_pieces(ids: list[bytes | None], pieces: pa.Array) -> list[str]:
    """The text of each list of ids: one look-up for all of them, which lays their pieces side by side."""
    counts = [len(x or b"") // 4 for x in ids]
    joined = pieces.take(pa.array(np.frombuffer(b"".join(x or b"" for x in ids), "<u4")))
    starts = np.frombuffer(joined.buffers()[1], np.int64)[np.cumsum([0, *counts])]
    data = memoryview(joined.buffers()[2] or b"")
    return [str(data[a:b], "utf-8", "replace") for a, b in zip(starts[:-1], starts[1:], strict=True)]


def decode_ids(encoded: DataFrame, tokenizer: str, ids: str = "token_ids", into: str = "decoded") -> DataFrame:
    """``encoded`` with a further column ``into``: the text of its ids."""
    names = [*encoded.columns, into]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = pa.array(pieces_of(tokenizer), pa.large_binary())
        give_back()
        for batch in batches:
            texts = join_pieces(batch.column(names.index(ids)).to_pylist(), pieces)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names)

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema]
    return in_small_batches(encoded).mapInArrow(decode, ", ".join([*fields, f"`{into}` string"]))
