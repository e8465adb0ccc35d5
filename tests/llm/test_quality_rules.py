import re
from collections import Counter

from pyspark.sql import functions as F

from lossdev.llm import quality_rules as q
from tests.llm.conftest import prose, words


def measures(text):
    text, w = text or "", words(text)
    seen = Counter(zip(w, w[1:], w[2:]))
    covered = {i + k for i in range(len(w) - 2) if seen[tuple(w[i : i + 3])] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if words(x)]
    return {"n_words": len(w), "word_chars": sum(map(len, w)), "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
            "n_lines": len(lines), "n_dup_lines": len(lines) - len(set(lines)), "n_repeat_words": len(covered),
            "n_capitals": len(re.findall("[A-Z]", text))}


def test_measures_match_counting_in_python(spark, docs):
    extra = ["a b c a b c a b", "a a a a", "x y z\nx y z\n\n \nx y z", "| # | $\n|", "a b a b a b a", "p q r s p q r t q r s"]
    rows = [(i, r["text"]) for i, r in enumerate(docs.collect())] + [(1000 + i, t) for i, t in enumerate(extra)]
    found = q.measured(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: {k: r[k] for k in q.MEASURES} for r in found} == {i: measures(t) for i, t in rows}


def test_each_rule_rejects_its_case_and_prose_stays(spark):
    good = prose(1, 200)
    cases = {
        None: good, "too_short": "few words here", "repeated_passages": "again and again " * 60, "symbols": good.replace(" ", " | "),
        "repeated_lines": "\n".join([prose(i, 30) for i in range(3)] + ["short line"] * 9), "capitals": prose(2, 200).upper().translate({i: 65 for i in range(48, 58)}),
        "word_length": " ".join("q" * 20 + str(i) for i in range(80)),
    }
    df = spark.createDataFrame([(str(k), t) for k, t in cases.items()], "doc_id string, text string")
    assert {r["doc_id"]: str(r["rejected_by"]) for r in q.judge(df).collect()} == {str(k): str(k) for k in cases}
    assert [r["text"] for r in q.keep_good(df).collect()] == [good]


def test_order_never_changes_the_verdict(docs):
    kept = lambda rules: sorted(str(r) for r in docs.where(q.verdict_on(F.col("text"), rules).isNull()).collect())
    assert kept(q.RULES) == kept(q.RULES[::-1]) == sorted(str(r) for r in q.keep_good(docs).collect())


def test_rules_that_reject_much_for_little_come_first(spark):
    df = spark.createDataFrame([("| | |" * 40,)] * 50, "text string")
    assert q.order_rules(df)[-1].name != "symbols"


def test_empty_table(none):
    assert q.judge(none).count() == 0
    assert q.keep_good(none).columns == none.columns
