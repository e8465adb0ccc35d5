import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from lossdev.llm import language_model
from lossdev.llm.ngram_trie import EliasFano
from tests.llm.conftest import prose


def tokens(text):
    low = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", low) + [None]


def brute(rows, strength):
    """The same model with dictionaries."""
    train = [tokens(t) for i, t in rows if i % 7 != 2]
    count = Counter(w for t in train for w in t)
    pairs = Counter(p for t in train for p in zip(["<start>", *t], t))
    total, distinct = sum(count.values()), len(count)
    context = {**count, "<start>": len(train)}
    plain = lambda w: (count[w] + 1) / (total + distinct + 1)
    model = lambda v, w: (pairs[v, w] + strength * plain(w)) / (context.get(v, 0) + strength)
    return {
        i: (i % 7 == 2, len(t), sum(count[w] > 0 for w in t), total, sum(math.log10(plain(w)) for w in t), sum(math.log10(model(v, w)) for v, w in zip(["<start>", *t], t)))
        for i, t in ((i, tokens(t)) for i, t in rows)
    }


@pytest.mark.parametrize(("shard", "block"), [(3_000_000, 1_000_000), (1_500, 700)])
def test_scores_match_a_model_of_dictionaries(spark, docs, monkeypatch, shard, block):
    """Also with many shards, blocks and common words."""
    monkeypatch.setattr(language_model, "SHARD_TOKENS", shard)
    monkeypatch.setattr(language_model, "BLOCK_TOKENS", block)
    rows = [(i, r["text"]) for i, r in enumerate(docs.collect())] + [(100, "the " * 300 + "end"), (101, "The end")]
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = language_model.score_documents(df, F.col("doc_id") % 7 == 2, strength=20.0).collect()
    wanted = brute(rows, 20.0)
    assert sorted(r["doc_id"] for r in found) == sorted(wanted)
    for r in found:
        assert tuple(r)[1:5] == wanted[r["doc_id"]][:4]
        assert r["base_score"] == pytest.approx(wanted[r["doc_id"]][4], rel=1e-9)
        assert r["score"] == pytest.approx(wanted[r["doc_id"]][5], abs=0.01 * r["n_tokens"])  # eight-bit codes


def test_a_very_common_pair_is_spread_over_the_shards(spark, monkeypatch):
    """Also where it stands in held-out text alone."""
    monkeypatch.setattr(language_model, "SHARD_TOKENS", 2_000)
    monkeypatch.setattr(language_model, "BLOCK_TOKENS", 1_500)
    shard_scorer = language_model.shard_scorer

    def bounded(*settings):
        run = shard_scorer(*settings)

        def checked(rows):
            size = sum(len(x) // 2 for x in rows["docs"])
            assert size <= 4_000, f"{size} tokens in a shard"
            found = run(rows)
            for tokens, sums in zip(rows["docs"], found["sums"], strict=True):  # what returns grows with the tokens, not with the shards
                assert len(sums) <= 18 * len(tokens) // 2
            return found

        return checked

    monkeypatch.setattr(language_model, "shard_scorer", bounded)
    rows = [(i, "the " * 300 + prose(i, 40)) for i in range(40)] + [(100, "held " * 5_000)]  # 100 % 7 == 2
    found = language_model.score_documents(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") % 7 == 2, strength=20.0).collect()
    wanted = brute(rows, 20.0)
    assert len(found) == len(rows)
    for r in found:
        assert tuple(r)[1:5] == wanted[r["doc_id"]][:4]
        assert r["score"] == pytest.approx(wanted[r["doc_id"]][5], abs=0.01 * r["n_tokens"])


def test_held_out_text_is_better_predicted_than_by_single_words(spark):
    rows = [(i, prose(i % 40, 80)) for i in range(200)]
    found = language_model.score_documents(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") % 7 == 2).where("held_out")
    assert found.agg(F.min(F.col("score") - F.col("base_score"))).first()[0] > 0


def test_null_ids_and_empty_tables(spark, none):
    df = spark.createDataFrame([(None, "a b"), (2**60 + 1, None)], "doc_id long, text string")
    assert {r["doc_id"]: r["n_tokens"] for r in language_model.score_documents(df, F.lit(False)).collect()} == {None: 3, 2**60 + 1: 1}
    assert language_model.score_documents(none, F.lit(False)).count() == 0


@pytest.mark.parametrize("top", [1, 50, 10**4, 10**9])
def test_monotone_sequences_read_back(top):
    values = np.sort(np.random.default_rng(top).integers(0, top, 500))
    assert (EliasFano(*EliasFano.parts(values))[np.arange(500)] == values).all()
