"""Corpus jobs over a folder of tables, each as ``job(spark, source_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.llm import fingerprints, language_model, mixing, near_texts, near_vectors, phrases, pieces, secrets, sharding, toxicity, url_filter

PIECE_MODEL = "piece_bpe_32k.model"

#: Decisions on hosts (with their subdomains) and path starts; the longest fitting one holds.
URL_RULES = [
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
]


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def piece_model_path() -> str:
    """The SentencePiece model in the folder that the environment names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)


def _spans(found: Column) -> Column:
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def scan_document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets in every document: counts by pattern, all spans, and a digest of the pattern spans."""
    found = F.col("secrets")

    def count(kind: str) -> Column:
        return F.size(F.filter(found, lambda s: s["kind"] == kind)).cast("long")

    return secrets.scan_secrets(_table(spark, source_dir, "documents")).select(
        "doc_id",
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(_spans(F.filter(found, lambda s: s["kind"] != "literal")).cast("binary"), 256).alias("base_sha256"),
        _spans(found).alias("spans"),
        count("literal").alias("n_literal"),
    )


def grade_document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Expected toxicity grade of every document, learned from the labelled ones."""
    docs = _table(spark, source_dir, "documents")
    model = toxicity.train_severity(docs, _table(spark, source_dir, "labels"))
    return toxicity.score_toxicity(docs.select("doc_id", "text"), model).drop("text")


def fingerprint_edited_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprints of every document and its edited version, and their likeness."""
    return fingerprints.fingerprint_documents(_table(spark, source_dir, "documents"))


def mix_document_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents repeated to their source's target weight, in random order."""
    return mixing.mix_sources(_table(spark, source_dir, "documents"))


def encode_document_pieces(spark: SparkSession, source_dir: str) -> DataFrame:
    """Piece counts of every document with digests of its ids and of the text decoded from them."""
    return pieces.encode_documents(_table(spark, source_dir, "documents"), piece_model_path()).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
        F.coalesce(F.try_element_at("ends", F.lit(-1)), F.lit(0)).alias("n_bytes"),
    )


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group of near-duplicate texts that every document belongs to."""
    return near_texts.near_duplicates(_table(spark, source_dir, "documents"))


def near_duplicate_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Links and groups of near-equal vectors."""
    return near_vectors.near_vectors(_table(spark, source_dir, "embeddings"))


def judge_page_urls(spark: SparkSession, source_dir: str) -> DataFrame:
    """A verdict for every page by its URL."""
    return url_filter.judge_urls(_table(spark, source_dir, "pages"), URL_RULES)


def score_document_language(spark: SparkSession, source_dir: str) -> DataFrame:
    """Log probability of every document; a tenth of them, by a hash of the id, is held out of training."""
    docs = _table(spark, source_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    return language_model.score_texts(docs.withColumn("held_out", F.coalesce(held_out, F.lit(False))))


def shard_document_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shard and slot of every document, 16 shards of nearly equal bytes."""
    return sharding.shard_documents(_table(spark, source_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def mine_document_phrases(spark: SparkSession, source_dir: str) -> DataFrame:
    """The phrases of each language whose words attract each other most."""
    return phrases.mine_phrases(_table(spark, source_dir, "documents"))
