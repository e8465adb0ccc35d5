"""All credentials here are made up for the tests."""

import itertools

import numpy as np
from pyspark.sql import functions as F

from lossdev.llm import secret_scan as s
from tests.llm.conftest import prose

KEY = "0123456789abcdef0123456789abcdef01234567"


def secret_docs(spark):
    with_secret = [f'{prose(i, 30)} token = "{KEY[i % 9:]}{i}" {prose(i + 50, 20)}' for i in range(40)]
    return spark.createDataFrame([(i, t) for i, t in enumerate(with_secret + [prose(i, 60) for i in range(100, 140)])], "doc_id long, text string")


def test_pattern_spans():
    assert s.pattern_spans('x Password: "abc123!" y') == [(2, 19, "assign")]
    assert s.pattern_spans("token=abc; API_KEY = 'abcdef'") == [(11, 28, "assign")]
    assert s.pattern_spans("paſſword=abcdef") == []
    assert s.pattern_spans("ü AKIA" + "A" * 16 + " AKIAB") == [(2, 22, "access")]
    assert s.pattern_spans(f"secret={KEY}") == [(0, 47, "assign"), (7, 47, "hex")]
    assert s.pattern_spans("a" * 23) == [] and s.pattern_spans("a" * 24) == [(0, 24, "hex")]


def test_tags_are_the_best_path_over_the_whole_text():
    random = np.random.default_rng(4)
    field = s.TagField(random.standard_normal((3 * len(s.SHAPES) + 3, 3)) * 2, random.standard_normal((3, 3)))
    for n in (1, 2, 6):
        for _ in range(30):
            found = s.features(random.integers(1, len(s.SHAPES), n))
            scores = field.emit[found].sum(axis=1)
            total = lambda tags: sum(scores[i, t] for i, t in enumerate(tags)) + sum(field.step[a, b] for a, b in itertools.pairwise(tags))
            assert tuple(field.tags(found)) == max(itertools.product(range(3), repeat=n), key=total)


def test_model_finds_what_patterns_miss_and_leaves_prose_alone(spark):
    df = secret_docs(spark)
    field, shapes = s.train(df), s.Shapes()
    for i in range(200, 230):  # held out: columns parted by tabs, which no pattern describes
        start = len(prose(i, 20)) + 1
        spans = s.text_spans(f'{prose(i, 20)} token\t=\t"{KEY.upper()}" {prose(i + 1, 20)}', field, shapes)
        assert any(kind == s.MODEL and a < start + 20 < b for a, b, kind in spans)
        assert s.text_spans(prose(i, 300), field, shapes) == []


def test_a_secret_that_reaches_beyond_its_pattern_is_masked_whole(spark):
    texts = [f"{prose(i, 30)} password={KEY[i % 9 : 20]}{i} {prose(i + 50, 20)}" for i in range(40)] + [prose(i, 60) for i in range(100, 140)]
    field = s.train(spark.createDataFrame([(t,) for t in texts], "text string"))
    before, after = prose(300, 20), prose(301, 20)
    found = s.text_spans(f"{before} password=abcdef!ghijk99 {after}", field, s.Shapes())
    start = len(before) + 1
    assert found == [(start, start + 15, "assign"), (start, start + 23, s.MODEL)]
    df = spark.createDataFrame([(f"{before} {x} {after}",) for x in ("password=abcdef!ghijk99", "{'password':'abcdef99'},")], "text string")
    masked = [r[0] for r in df.select(s.redacted(F.col("text"), field)).collect()]
    assert masked == [f"{before} [secret] {after}", f"{before} {{'[secret]'}}, {after}"]


def test_what_a_span_adds_to_others():
    spans = [(2, 6, "hex"), (3, 8, "hex")]
    assert not s.adds('("secret"),', 0, 11, [(2, 8, "hex")]) and not s.adds("x secret", 2, 8, spans)
    assert s.adds("x secret!", 2, 9, spans) and s.adds("x-secret", 0, 8, spans) and s.adds("x secret more", 9, 13, spans)
    assert s.adds("abcd!efgh", 0, 9, [(0, 4, "hex"), (5, 9, "hex")]) and not s.adds("abcd, efgh", 0, 10, [(0, 4, "hex"), (6, 10, "hex")])


def test_spans_and_masked_text(spark, docs, none):
    field = s.train(secret_docs(spark))
    df = spark.createDataFrame([("a token=abcdef b",), (None,), ("",)], "text string")
    rows = df.select("text", s.spans_of(F.col("text"), field).alias("s"), s.redacted(F.col("text"), field).alias("r")).collect()
    assert [(r["r"], [tuple(x) for x in r["s"]]) for r in rows] == [("a [secret] b", [("assign", 2, 14)]), (None, []), ("", [])]
    assert docs.select(s.spans_of(F.col("text"), s.train(docs))).count() == docs.count()
    assert none.select(s.spans_of(F.col("text"), s.train(none))).count() == 0
