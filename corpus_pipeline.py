"""Prepare a document table for training: filter, deduplicate, redact, mix and encode it.

``STAGES`` lists the steps in order. Each takes (spark, docs, source_dir) and returns
the documents it keeps, in the columns of the table; the last returns their tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.llm import mixing, near_texts, pieces, secrets, toxicity
from platewise.llm.queries import piece_model_path
from platewise.llm.sizing import join_measured
from platewise.sources.lake import lake_path


def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents whose expected toxicity grade stays below the limit."""
    model = toxicity.train_severity(docs, spark.read.parquet(f"{source_dir}/labels.parquet"))
    return toxicity.score_toxicity(docs, model).where("not toxic").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of near-duplicates; rows with a null id stay.

    Different texts that share an id are documents of their own.
    """
    repeated = docs.where("doc_id is not null").groupBy("doc_id").agg(F.count("*").alias("_n")).where("_n > 1")
    if repeated.isEmpty():
        dropped = near_texts.near_duplicates(docs).where("not kept").select("doc_id")
        return join_measured(docs, dropped, "doc_id", "left_anti", near_texts.ID_ROWS)
    text_key = F.xxhash64("doc_id", F.coalesce("text", F.lit("")))
    rows = join_measured(docs, repeated, "doc_id", "left").withColumn("_key", F.when(F.col("_n") > 1, text_key).otherwise(F.col("doc_id")))
    groups = near_texts.near_duplicates(rows.select(F.col("_key").alias("doc_id"), "text"))
    left = join_measured(rows, groups.where("not kept").select(F.col("doc_id").alias("_key")), "_key", "left_anti", near_texts.ID_ROWS)
    return left.where("_key is null").union(left.where("_key is not null").dropDuplicates(["_key"])).select(*docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """All documents, with secrets in their texts replaced by a mark."""
    return secrets.redact_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources reach their target weights."""
    return mixing.mix_sources(docs).select(*docs.columns)


def encode_pieces(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token ids of every document, with the byte offset at which each piece ends."""
    return pieces.encode_documents(docs, piece_model_path()).select("doc_id", "ids", "ends")


STAGES = [
    ("drop_toxic", drop_toxic),
    ("drop_near_duplicates", drop_near_duplicates),
    ("redact_secrets", redact_secrets),
    ("mix_sources", mix_sources),
    ("encode_pieces", encode_pieces),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder, storing what each one keeps."""
    run_id = spark.range(1).select(F.expr("uuid()")).first()[0]
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for number, (name, stage) in enumerate(STAGES):
        path = lake_path(spark, "corpus", run_id, f"{number}_{name}")
        stage(spark, docs, source_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
