"""From raw documents to packed training sequences, one stage after the other.

Every stage takes (spark, docs, sf_dir) and returns a DataFrame. Its result is written as
Parquet and read again as the next stage's ``docs``. All stages but the last return the
columns of ``documents``; rows that a stage rejects are gone for the later ones.

Null and empty texts pass the toxicity stage, and deduplication keeps one of them. Other columns keep their
values, whatever their names. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from gridspike.llm import exact_dups, jobs, near_dups, packing, repeats, toxicity
from gridspike.llm.staging import one_of_each, read_table, staged, with_row_hashes, without


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Rows whose text the toxicity model does not reject."""
    docs = with_row_hashes(docs)
    model = toxicity.learned(docs, read_table(spark, sf_dir, "labels"))
    found = toxicity.scored(docs.select(F.col("_row").alias("doc_id"), "text"), model)
    return without(docs, found.where("score >= 0.5").select(F.col("doc_id").alias("_row")))


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of equal texts, also among rows that share a doc_id."""
    docs = with_row_hashes(docs)
    found = exact_dups.exact_duplicates(docs.select(F.col("_row").alias("doc_id"), "text"))
    return one_of_each(docs, found.select(F.col("doc_id").alias("_row"), F.col("text_sha256").alias("_group")), largest=True)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group that shares 80 % of its five-word shingles, also among rows that share a doc_id."""
    docs = with_row_hashes(docs)
    found = near_dups.near_duplicates(docs.select(F.col("_row").alias("doc_id"), "text"), shingle_words=5, percent=80)
    return one_of_each(docs, found.select(F.col("doc_id").alias("_row"), F.col("component_id").alias("_group")))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that others repeat; emptied documents go."""
    own = {c: f"_own_{c}" for c in docs.columns if c not in ("doc_id", "text")}
    cut = repeats.without_repeats(docs.withColumnsRenamed(own), keep_text=True)
    length = (F.when(F.col("n_removed") > 0, F.length("kept_text")).otherwise(F.col("_own_n_chars"))
              .cast(docs.schema["n_chars"].dataType))
    left = cut.where("n_removed = 0 or n_words > n_removed").withColumn("_own_n_chars", length)
    return left.select(*[F.col({"text": "kept_text"}.get(c, own.get(c, c))).alias(c) for c in docs.columns])


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all documents with their places in sequences of 4096 tokens."""
    return packing.packed_documents(docs, jobs.tokenizer_file(jobs.SEQUENCE_TOKENIZER))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_duplicates", drop_exact_duplicates),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace("_", "-"))
    return docs
