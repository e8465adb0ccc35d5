import re

import pytest

WORDS = ("amber birch cedar delta ember flint grove haven inlet jetty knoll larch maple north ochre pearl quartz "
         "ridge slate thorn umber vale willow yarrow zephyr anchor beacon copper dune elm").split()  # fmt: skip


def prose(seed: int, n: int) -> str:
    """n words of invented prose, the same for the same seed."""
    out, x = [], seed * 7919 + 1
    for _ in range(n):
        x = (x * 1103515245 + 12345) % 2**31
        out.append(WORDS[(x >> 16) % len(WORDS)] + str((x >> 8) % 10))
    return " ".join(out)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


ODD_TEXTS = [None, "", "   \n\t ", "one", "Straße ünï çode. naïve ΑΣ  x　y", "a\x00b \x1cc", "<|endoftext|> in text", "x" * 5000, "same same same " * 40]


@pytest.fixture(scope="session")
def docs(spark):
    """Invented documents: prose, exact and near copies, odd texts and a repeated row, with clashing column names."""
    texts = [prose(i, 60 + 11 * i) for i in range(25)]
    near = [" ".join([*t.split()[:-2], "changed", "end"]) for t in texts[10:15]]
    rows = [(i, t) for i, t in enumerate([*texts, *near, texts[3], texts[3].upper(), *ODD_TEXTS])]
    rows += [rows[5], (None, prose(99, 70)), (None, None)]
    columns = "doc_id long, text string, kept string, words int, shard string, node int, _text string"
    return spark.createDataFrame([(i, t, "x", 1, "y", 2, "z") for i, t in rows], columns)


@pytest.fixture(scope="session")
def none(docs):
    return docs.limit(0)
