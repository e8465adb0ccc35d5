import resource
import tracemalloc
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
import zstandard
from tokenizers import Tokenizer

from lossdev.llm import bpe_codec
from lossdev.llm.word_ids import WordTable, tokenizer_json

CONTENT = tokenizer_json("byte_bpe_50k.json")


@pytest.mark.parametrize("block_bytes", [bpe_codec.BLOCK_BYTES, 3000])
def test_ids_and_text_match_the_library(docs, block_bytes):
    library = Tokenizer.from_str(CONTENT)
    encoded = bpe_codec.encode_texts(docs, CONTENT, block_bytes=block_bytes)
    rows = bpe_codec.decode_ids(encoded, CONTENT).collect()
    texts = sorted((r["text"] or "" for r in docs.collect()))
    assert sorted(r["decoded"] for r in rows) == texts
    for row in rows:
        ids = library.encode(row["decoded"], add_special_tokens=False).ids
        assert np.frombuffer(row["token_ids"], "<u4").tolist() == ids and row["n_tokens"] == len(ids)
        assert library.decode(ids, skip_special_tokens=False) == row["decoded"]


def test_words_are_parted_where_the_library_parts_them():
    library, table = Tokenizer.from_str(CONTENT), WordTable(CONTENT, lower=False, limit=50)
    for code in [*range(1, 0x250), *range(0x1FF0, 0x2070), 0x1680, 0x180E, 0x3000, 0xFEFF, 0x1F600]:
        c = chr(code)
        text = f"a{c} {c}b {c}{c}1\n{c}. {c}, x.{c}  {c} \n it's"
        ids = b"".join(map(table.__getitem__, bpe_codec.words_of(text.encode())))
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids, hex(code)


def test_ascii_text_is_parted_where_the_library_parts_it():
    library, table = Tokenizer.from_str(CONTENT), WordTable(CONTENT, lower=False)
    for code in range(128):
        c = chr(code)
        text = f"it's{c}s {c}ve''ll 12{c}ab'{c}  {c} {c}{c}\n\n{c}I'M we'd{c}\t x <{c}endoftext|> '{c}re  "
        ids = b"".join(map(table.encode, bpe_codec.words_of(text.encode())))
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids, hex(code)


def test_pieces_that_end_within_a_letter_decode_as_the_library_does():
    library, pieces = Tokenizer.from_str(CONTENT), pa.array(bpe_codec.pieces_of(CONTENT), pa.large_binary())
    rows = [[], [163], [163, 64, 257], library.encode("naïve 😀").ids[:-1], [50256, 11]]
    found = bpe_codec.join_pieces([None, *[np.array(r, "<u4").tobytes() for r in rows]], pieces)
    assert found == ["", *[library.decode(r, skip_special_tokens=False) for r in rows]]


def test_empty_table(none):
    assert bpe_codec.decode_ids(bpe_codec.encode_texts(none, CONTENT), CONTENT).count() == 0


def test_ids_are_placed_without_an_object_for_each_word():
    """The made-up words all differ, so that an object for each of them and of their ids would take some 90 MB."""
    letters = str.maketrans("0123456789", "ghijklmnop")
    texts = [" ".join(f"{i:x}" for i in range(n, n + 1000)).translate(letters).encode() for n in range(2**20, 2**20 + 700_000, 1000)]
    rows = pa.record_batch({"key": pa.array(range(700)), "block": pa.array([0] * 700), "text": pa.array(texts, pa.binary())})
    block = pa.Table.from_batches(bpe_codec.bundled(iter([rows])))
    words = bpe_codec.distinct_words(block)["word"].to_pylist()
    pack, four = zstandard.compress, np.full(len(words), 4, "<u4").tobytes()
    sizes = np.array([len(w) for w in words], "<u4").tobytes()
    columns = {"words": b"".join(words), "word_sizes": sizes, "ids": np.arange(len(words), dtype="<u4").tobytes(), "id_sizes": four}
    found = pa.table({name: pa.array([pack(data)], pa.binary()) for name, data in columns.items()})
    tracemalloc.start()
    placed = bpe_codec.place_ids(block, found)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    back = [b"".join(words[i] for i in np.frombuffer(ids, "<u4")) for ids in placed["token_ids"].to_pylist()]
    assert back == texts and placed["key"].to_pylist() == list(range(700))
    assert peak < 45 << 20


def test_a_task_gives_back_what_arrow_kept_of_the_one_before():
    """The arrays stand for an earlier task's texts. A worker process that held them would add them to its next task's memory."""
    resident = lambda: int(Path("/proc/self/statm").read_text().split()[1]) * resource.getpagesize()
    rows = pa.record_batch({"key": pa.array([1]), "block": pa.array([0]), "text": pa.array([b"a word"], pa.binary())})
    block = pa.Table.from_batches(bpe_codec.bundled(iter([rows])))
    earlier = [pc.add(pa.array(np.arange(30_000)), 1) for _ in range(800)]
    held = resident()
    del earlier
    assert bpe_codec.distinct_words(block)["word"].to_pylist() == [b" word", b"a"]
    assert held - resident() > 150 << 20
