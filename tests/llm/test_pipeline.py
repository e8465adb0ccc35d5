"""All credentials here are made up for the tests."""

import corpus_pipeline
from tests.llm.conftest import prose


def test_stages_drop_merge_mask_and_pack(spark, tmp_path):
    copy = prose(1, 200)
    texts = [copy, copy + " more", copy, prose(2, 100) + " password=abcdef123", "too short", None, prose(3, 90)]
    rows = [(i, t, "en", "src", len(t or "")) for i, t in enumerate(texts)]
    rows.append(rows[6])
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:3]:
        columns, docs = docs.columns, stage(spark, docs, str(tmp_path))
        assert docs.columns == columns
    kept = {r["doc_id"]: r for r in docs.collect()}
    assert sorted(kept) == [0, 3, 6] and docs.count() == 3
    assert kept[3]["text"].endswith(" [secret]") and kept[3]["n_chars"] == len(kept[3]["text"]) and kept[0]["text"] == copy
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r["doc_id"] for r in packed} == {0, 3, 6}
