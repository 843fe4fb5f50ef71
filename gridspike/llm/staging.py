"""Intermediate tables on the cluster's shared folder, and filters that reject single rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from gridspike.session import new_work_dir


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to the shared folder and return the stored rows.

    The written table cuts the lineage: later steps read it instead of
    recomputing ``df``, also after executors are lost.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table of a folder of ``<name>.parquet`` tables, in any store Spark can read."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def texts_as_bytes(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, text) with the text as UTF-8 bytes; a null text becomes the empty one."""
    return docs.select(F.col(key).cast("long").alias(key),
                       F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"))


def with_row_hashes(docs: DataFrame) -> DataFrame:
    """``docs`` with _row, a hash of doc_id and text that only repeated rows share."""
    return docs.withColumn("_row", F.xxhash64("doc_id", "text"))


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The rows of ``docs`` (with _row) whose _row is not in ``rejected``."""
    return docs.join(rejected.select("_row"), "_row", "left_anti").drop("_row")


def one_of_each(docs: DataFrame, groups: DataFrame, largest: bool = False) -> DataFrame:
    """One row of ``docs`` (with _row) for each group in ``groups`` (_row, _group).

    The smallest doc_id stays, or the largest; a null one only if the group has no other.
    Of a row that occurs several times, one stays.
    """
    ids = docs.groupBy("_row").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("places"))
    members = staged(groups.distinct().join(ids, "_row"), "group-members")
    order = F.max(F.struct("doc_id", "_row")) if largest else F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row"))
    chosen = members.groupBy("_group").agg(order.alias("one")).select("one._row")
    rejected = members.join(chosen, "_row", "left_anti").select("_row")
    repeated = members.where("places > 1").select("_row")
    single = without(docs, rejected.union(repeated))
    first = docs.join(repeated.join(chosen, "_row", "left_semi"), "_row", "left_semi").dropDuplicates(["_row"])
    return single.unionByName(first.drop("_row"))
