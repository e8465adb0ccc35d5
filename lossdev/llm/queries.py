"""Jobs over the tables of web text: each takes a session and the tables' folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lossdev.llm import (
    bpe_codec, embedding_dedup, language_model, license_scan, minhash_dedup, quality_rules, secret_scan,
    sequence_packing, shard_assignment, url_filter, warc, whitening,
)
from lossdev.llm.word_ids import tokenizer_json
from lossdev.session import ensure_checkpoint_dir

CODEC_FILE = "byte_bpe_50k.json"
PACKING_FILE = "word_bpe_49k.json"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of each document and whether it passes the quality rules."""
    judged = quality_rules.judge(table(spark, folder, "documents"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), F.col("rejected_by").isNull().alias("kept"),
    )


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's token ids and of the text that they decode to."""
    tokenizer = tokenizer_json(CODEC_FILE)
    encoded = bpe_codec.encode_texts(table(spark, folder, "documents"), tokenizer)
    return bpe_codec.decode_ids(encoded, tokenizer).select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256")
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, deciding rule and verdict of each page's URL."""
    pages = table(spark, folder, "pages").select("page_id", "url")
    parts = pages.select("page_id", "url", url_filter.host_of(F.col("url")).alias("host"), url_filter.path_of(F.col("url")).alias("path"))
    found = parts.withColumns({"found": url_filter.longest_rule(F.col("host"), F.col("path")), "words": url_filter.vocabulary_verdict()("url")})
    return found.select("page_id", "host", "path", F.col("found.rule").alias("rule"), F.coalesce("found.verdict", "words").alias("verdict"))


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of each document under a model of six sevenths of them."""
    docs = table(spark, folder, "documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(7)) == 2
    return language_model.score_documents(docs, held_out)


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate links and group of each embedding."""
    return embedding_dedup.link_vectors(table(spark, folder, "embeddings"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's pieces stand in sequences of 2,048 tokens."""
    return sequence_packing.pack_documents(table(spark, folder, "documents"), tokenizer_json(PACKING_FILE))


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in each document."""
    return license_scan.scan_licenses(table(spark, folder, "documents"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of each document, in 40 shards of near equal bytes."""
    placed = shard_assignment.assign_shards(table(spark, folder, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def joined_spans(spans) -> F.Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Places of secrets in each document."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    found = docs.select("doc_id", secret_scan.spans_of(F.col("text"), secret_scan.train(docs)).alias("spans"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    patterns = F.filter("spans", lambda s: s["kind"] != secret_scan.MODEL)
    return found.select(
        "doc_id", *[count(k[0]).alias(f"n_{k[0]}") for k in secret_scan.KINDS],
        F.sha2(joined_spans(patterns).cast("binary"), 256).alias("base_sha256"), joined_spans(F.col("spans")).alias("spans"),
    )


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of each document."""
    return minhash_dedup.link_documents(table(spark, folder, "documents")).select("doc_id", "n_shingles", "component_id", "kept")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the pages as web archives, reads these back and lists each page's record."""
    archives = warc.write_archives(table(spark, folder, "pages"), f"{ensure_checkpoint_dir(spark)}/archives-{uuid.uuid4()}")
    key = lambda record: warc.key_of(F.col(record)).cast("long")
    return warc.read_archives(archives, with_data=False).where("last").select(
        key("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", key("refers_to").alias("refers_to")
    )


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Each embedding's coordinates on the four main components. The deviation is null where it exceeds 64 bits."""
    return whitening.whiten(table(spark, folder, "embeddings")).withColumn("deviation", F.col("deviation").try_cast("long"))
