"""From raw documents to packed training sequences.

Stages: quality rules drop poor documents, one document of each near-duplicate group stays,
secrets are masked, and what remains is packed into sequences. Each stage takes (spark,
docs, folder of the tables) and returns a DataFrame; all but the last keep the documents'
columns. Between stages the result is written as Parquet and read again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lossdev.llm import minhash_dedup, quality_rules, secret_scan, sequence_packing
from lossdev.llm.queries import PACKING_FILE, table
from lossdev.llm.word_ids import tokenizer_json
from lossdev.session import ensure_checkpoint_dir


def drop_poor_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that pass every quality rule."""
    return quality_rules.keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest id. Repeated rows count as one."""
    # One key that is never null serves the join and the removal of repeated rows, so that documents move once.
    ref = lambda text_key: F.xxhash64("doc_id", F.isnull("doc_id"), text_key).alias("ref")
    kept = minhash_dedup.link_documents(docs).where("kept").select(ref("text_key")).distinct()
    rows = docs.select(F.struct("*").alias("row"), ref(F.xxhash64("text")))
    return rows.join(kept, "ref", "left_semi").dropDuplicates(["ref"]).select("row.*")


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with secrets masked in their text and the number of characters brought up to date."""
    masked = docs.withColumn("text", secret_scan.redacted(F.col("text"), secret_scan.train(docs)))
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document's token ids, cut into pieces and placed in sequences of 2,048 tokens."""
    return sequence_packing.pack_documents(docs, tokenizer_json(PACKING_FILE), with_ids=True)


STAGES = [
    ("quality rules", drop_poor_documents),
    ("near duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table of documents."""
    docs, shared = table(spark, folder, "documents"), f"{ensure_checkpoint_dir(spark)}/corpus-{uuid.uuid4()}"
    for number, (_, stage) in enumerate(STAGES):
        path = f"{shared}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
