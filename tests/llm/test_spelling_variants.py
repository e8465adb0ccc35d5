from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from lossdev.llm import spelling_variants as s
from tests.llm.conftest import ODD_TEXTS


def one_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def expected(words, length=6, least=5, ratio=5):
    n = {w: c for w, c in Counter(w for w in words if w is not None).items() if len(w) >= length and c >= least}
    near = {w: [v for v in n if one_apart(w, v)] for w in n}
    form = {}
    for w in n:
        best = min(near[w], key=lambda v: (-n[v], v), default=None)
        form[w] = best if best is not None and n[best] >= ratio * n[w] else None

    def root(w):
        while form[w]:
            w = form[w]
        return w

    return {w: (form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n}


def test_variants_match_all_pairs(spark):
    """Few letters, so that many words are neighbours, with runs of one letter and chains of forms."""
    random = np.random.default_rng(2)
    words = ["".join(random.choice(list("abé"), random.integers(5, 9), p=[0.48, 0.48, 0.04])) for _ in range(8000)]
    words += ["letter"] * 5 + ["lettter"] * 25 + ["lettters"] * 125 + ["lettersx"] * 5 + ["x" * 3000] * 5 + ["x" * 3001] * 30 + [None] * 9
    found = s.group_variants(spark.createDataFrame([(w, "y") for w in words], "word string, number string")).collect()
    wanted = expected(words)
    assert len(found) == len(wanted) > 200 and wanted["letter"][1] == "lettters"
    assert {r["word"]: (r["form"], r["root"], r["n"], r["n_near"], r["form_n"]) for r in found} == wanted


def test_words_of_odd_texts(spark, none):
    texts = [*ODD_TEXTS, "ÀÉtoile's STRASSE_x×y 3abcÿ", "Hello hello HELLO hello Hello Étudier étudier"]
    df = spark.createDataFrame([(t,) for t in texts], "text string").select(F.explode(s.words_of(F.col("text"))).alias("w"))
    found = [r[0] for r in df.select(s.lower_ascii(F.col("w"))).collect()]
    assert found[-12:] == ["ÀÉtoile", "s", "strasse", "x×y", "abcÿ", *["hello"] * 5, "Étudier", "étudier"]
    assert s.variants_in_texts(none).count() == 0
    with pytest.raises(ValueError):
        s.group_variants(none, ratio=1)
