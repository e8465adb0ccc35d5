from pyspark.sql import functions as F

from lossdev.llm import url_filter as u

CASES = [
    ("http://a.Example.ORG/es/1?x#y", "a.example.org", "/es/1", "example.org/es/", "block"),
    ("https://example.org/en/17", "example.org", "/en/17", "example.org/en/1", "block"),
    ("https://example.org/en/27", "example.org", "/en/27", "org/", "allow"),
    ("https://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
    ("https://casino.com/fr/x", "casino.com", "/fr/x", "com/fr/", "allow"),
    ("https://x.com/de/x", "x.com", "/de/x", "com/de/", "block"),
    ("https://x.org", "x.org", "", None, "allow"),
    ("https://casino.net/", "casino.net", "/", None, "block"),
    ("https://casinos.net/", "casinos.net", "/", None, "allow"),
    ("https://free-bets.net/", "free-bets.net", "/", None, "block"),
    ("https://free-free.net/", "free-free.net", "/", None, "allow"),
    ("https://x.net?u=http://y.org/", "x.net", "", None, "allow"),
    ("no scheme.org/es/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def judged(df):
    parts = df.select("*", u.host_of(F.col("url")).alias("h"), u.path_of(F.col("url")).alias("p"), u.vocabulary_verdict()("url").alias("v"))
    return parts.withColumn("found", u.longest_rule(F.col("h"), F.col("p")))


def test_rules_and_vocabulary(spark):
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(CASES)], "i int, url string")
    rows = judged(df).orderBy("i").collect()
    found = [(r["url"], r["h"], r["p"], r["found"] and r["found"]["rule"], r["found"]["verdict"] if r["found"] else r["v"]) for r in rows]
    assert found == CASES
    assert judged(df.limit(0)).count() == 0
