"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, folder)``, where ``docs`` is what the stage
before it kept and ``folder`` holds the input tables, and returns a DataFrame.
``run`` stores every stage's result as Parquet below the session's shared
checkpoint folder before the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.lines import drop_common_lines
from ledgerlens.llm.mixing import LANGUAGE_WEIGHTS, document_levels, draw_mix
from ledgerlens.llm.neardup import near_duplicates
from ledgerlens.llm.packing import pack_documents
from ledgerlens.llm.stored import stored
from ledgerlens.llm.toxicity import learn_toxicity


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops the documents that a classifier chain, learned from ``labels``, finds toxic."""
    return learn_toxicity(spark, folder).score(docs).where(~F.col("is_toxic")).select(*docs.columns)


def without_common_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Removes lines that ten or more documents share and counts the characters anew."""
    return drop_common_lines(docs, batch_bytes=4 << 20).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the document with the smallest id of every group of near duplicates, and one row of it.

    Rows without an id, and rows whose id stands for several texts, are grouped
    under a hash of their content, which comes after ordinary ids.
    """
    texts = F.xxhash64("text")
    reused = stored(docs.where("doc_id is not null").groupBy(F.col("doc_id").alias("reused_id")).agg(
        (F.min(texts) != F.max(texts)).alias("differs")).where("differs").select("reused_id"), "reused-ids")
    content = F.xxhash64(*docs.columns).bitwiseAND(F.lit((1 << 62) - 1)) + F.lit(1 << 62)
    unclear = F.col("doc_id").isNull() | F.col("reused_id").isNotNull()
    named = docs.join(reused, F.col("doc_id") == F.col("reused_id"), "left").withColumn(
        "row_key", F.when(unclear, content).otherwise(F.col("doc_id")))
    kept = near_duplicates(named, "row_key", block=256).where("kept").select(F.col("doc_id").alias("row_key"))
    return named.join(kept.hint("merge"), "row_key", "left_semi").dropDuplicates(["row_key"]).select(*docs.columns)


def at_target_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Draws documents so that languages have their target weights; a document drawn twice appears twice.

    Rows are known by their content, so missing and shared ids change nothing; equal rows are drawn together.
    """
    keyed = docs.withColumn("row_key", F.xxhash64(*docs.columns))
    drawn = draw_mix(keyed, document_levels(), {"lang": LANGUAGE_WEIGHTS}, doc_id="row_key").groupBy(
        F.col("doc_id").alias("row_key")).count()
    times = F.explode(F.sequence(F.lit(1), F.col("count").cast("int")))
    return keyed.join(drawn.hint("merge"), "row_key").select(*docs.columns, times.alias("time")).drop("time")


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token pieces with their training sequence and their place in it."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("line dedup", without_common_lines),
    ("near-duplicate removal", without_near_duplicates),
    ("source mixing", at_target_weights),
    ("sequence packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the ``documents`` table and returns the packed sequences."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
