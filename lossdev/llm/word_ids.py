"""Token ids of words, found once for each distinct word that a worker process meets."""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Callable
from functools import lru_cache

LONGEST_KEPT = 64


def tokenizer_json(name: str, folder: str | None = None) -> str:
    """A tokenizer file's content, which tasks get from the driver: executors need no copy of the file."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def byte_letters() -> dict[str, int]:
    """The byte that each letter of byte-level BPE stands for: printable bytes are themselves, the rest follow from 256."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def pieces_of(content: str, end: bytes = b"") -> list[bytes]:
    """The bytes of each id's piece, special tokens included; ``end`` stands for a piece's mark of a word's end."""
    parsed, letters = json.loads(content), byte_letters()
    mark = parsed["model"].get("end_of_word_suffix") or "\0"
    vocabulary = {i: bytes(letters[c] for c in p.removesuffix(mark)) + end * p.endswith(mark) for p, i in parsed["model"]["vocab"].items()}
    vocabulary |= {t["id"]: t["content"].encode() for t in parsed["added_tokens"]}
    return [vocabulary.get(i, b"") for i in range(max(vocabulary) + 1)]


# A byte that no UTF-8 text holds.
WORD_END = b"\xff"


def merger(content: str) -> Callable[[bytes], list[int]]:
    """Merges one unparted run of letters into ids, by the order of merges that the ids themselves have."""
    import tiktoken

    parsed = json.loads(content)
    special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
    ranks = {piece: i for i, piece in enumerate(pieces_of(content, WORD_END)) if i not in special.values()}
    merge = tiktoken.Encoding("words", pat_str=r"\S+", mergeable_ranks=ranks, special_tokens=special)._core_bpe.encode_single_piece
    return (lambda run: merge(run + WORD_END)) if parsed["model"].get("end_of_word_suffix") else merge


class WordTable(dict):
    """From a word (UTF-8) to its ids as little-endian 32-bit numbers.

    A word is encoded when it is first asked for. The table starts anew at ``limit``
    words, so its memory is bounded whatever the vocabulary; the ids stay the same.
    ``lower``: the tokenizer lower-cases and composes letters before it encodes them.
    """

    def __init__(self, content: str, lower: bool, limit: int = 500_000):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(content)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.merge, self.lower, self.limit = merger(content), lower, limit

    def __missing__(self, word: bytes) -> bytes:
        ids = self.encode(word)
        if len(word) <= LONGEST_KEPT:
            if len(self) >= self.limit:
                self.clear()
            self[word] = ids
        return ids

    def encode(self, word: bytes) -> bytes:
        """The ids; a run of Latin letters needs no search for the places where a word is parted."""
        text = word.decode("latin-1" if word.isascii() else "utf-8")
        run = text if self.lower else text.removeprefix(" ")
        if run.isalpha() and (not self.lower or max(text) < "Ā"):
            return array("I", self.merge(text.lower().encode() if self.lower else word)).tobytes()
        if text[-1] in ".," and text[-2:-1].isalnum() and text[-2] < "Ā":  # a lone mark is a part of its own
            return self[word[:-1]] + self[word[-1:]]
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()


@lru_cache(maxsize=2)
def word_table(content: str, lower: bool) -> WordTable:
    """The table that a worker process keeps from task to task."""
    return WordTable(content, lower)
