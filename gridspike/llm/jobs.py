"""The text operators applied to whole tables of a folder of ``<name>.parquet`` tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from gridspike.llm import balanced_packing, byte_bpe, exact_dups, licenses, near_dups, packing, repeats, toxicity as toxicity_model, vector_dups, warc
from gridspike.llm.staging import read_table

SEQUENCE_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, or in the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score every document for toxicity."""
    return toxicity_model.toxicity(read_table(spark, root, "documents"), read_table(spark, root, "labels"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Group documents whose word pairs agree to 80 % or more."""
    return near_dups.near_duplicates(read_table(spark, root, "documents"), shingle_words=2, percent=80)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages to WARC archives and read them back."""
    return warc.archived(read_table(spark, root, "pages"))


def near_duplicate_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Group embeddings of one label whose cosine is 0.98 or more."""
    return vector_dups.near_duplicate_vectors(read_table(spark, root, "embeddings"))


def license_scan(spark: SparkSession, root: str) -> DataFrame:
    """Find license mentions in every document."""
    return licenses.license_mentions(read_table(spark, root, "documents"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Pack all documents into sequences of 4096 tokens."""
    return packing.packed_documents(read_table(spark, root, "documents"), tokenizer_file(SEQUENCE_TOKENIZER))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Remove passages of 35 words or more that occur elsewhere too."""
    return repeats.without_repeats(read_table(spark, root, "documents"))


def exact_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Find equal documents and the one of each group that stays."""
    return exact_dups.exact_duplicates(read_table(spark, root, "documents"))


def byte_bpe_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Encode all documents with the byte-level vocabulary and decode them again."""
    ranks = byte_bpe.read_ranks(spark, tokenizer_file(byte_bpe.RANK_FILE))
    return byte_bpe.encode(read_table(spark, root, "documents"), ranks, digests=True)


def balanced_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens with next to no padding."""
    return balanced_packing.balanced_digests(read_table(spark, root, "documents"), tokenizer_file(BYTE_TOKENIZER))
