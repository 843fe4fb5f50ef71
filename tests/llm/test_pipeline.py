"""The chain from raw documents to packed sequences on small made-up rows."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def made_up_text(seed: int, words: int = 80) -> str:
    """Random words, made up for the tests."""
    return " ".join("w" + str(random.Random(seed * 1000 + i).randrange(5000)) for i in range(words))


def table(spark, cases):
    return spark.createDataFrame([(i, t, "en", "x", len(t or "")) for i, t in cases], SCHEMA)


def left(df):
    return sorted(((r.doc_id, r.text) for r in df.collect()), key=str)


def test_a_repeated_row_stays_once_in_the_whole_chain(spark, tmp_path):
    cases = [(i, made_up_text(i)) for i in range(6)]
    table(spark, [*cases, cases[2], cases[2], cases[4]]).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "doc_id bigint, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted(r.doc_id for r in packed) == list(range(6))


@pytest.mark.parametrize("stage, stays", [(corpus_pipeline.drop_exact_duplicates, 9), (corpus_pipeline.drop_near_duplicates, 3)])
def test_one_row_of_each_group_stays(spark, stage, stays):
    copied, other, unnamed, shared = (made_up_text(i) for i in range(4))
    cases = [(3, copied), (9, copied), (9, copied), (None, copied), (9, other), (None, unnamed), (None, unnamed), (5, shared), (5, shared.upper())]
    found = left(stage(spark, table(spark, cases), ""))
    assert len(found) == 4 and {(stays, copied), (9, other), (None, unnamed)} < set(found)
    assert [i for i, t in found if t.lower() == shared] == [5]


def test_only_the_toxic_row_goes(spark, tmp_path):
    # "zorgface" is made up and stands for an insult.
    def toxic(seed: int) -> str:
        return " ".join(w if i % 12 else "zorgface" for i, w in enumerate(made_up_text(seed).split()))

    learned = [(i, toxic(i) if i % 3 == 0 else made_up_text(i)) for i in range(300)]
    spark.createDataFrame([(i, int(i % 3 == 0)) for i, _ in learned], "doc_id bigint, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    clean = [(None, made_up_text(1000)), (None, made_up_text(1001)), (7000, made_up_text(1002))]
    found = left(corpus_pipeline.drop_toxic(spark, table(spark, [*learned, *clean, (None, toxic(1003)), (7000, toxic(1004))]), str(tmp_path)))
    assert [row for row in found if row[0] is None or row[0] >= 300] == sorted(clean, key=str)


def test_clashing_columns_and_odd_texts(spark, tmp_path):
    extra = {"n_words": F.lit(5), "n_removed": F.lit("x"), "spans": F.lit(1.5), "kept_text": F.col("doc_id"), "_text_id": F.lit(0)}
    docs = table(spark, [(1, made_up_text(1)), (2, None), (3, ""), (4, made_up_text(1) + " " + made_up_text(2))]).withColumns(extra)
    found = corpus_pipeline.cut_repeated_passages(spark, docs, "")
    assert found.columns == docs.columns
    rows = {r.doc_id: r for r in found.collect()}
    assert all((r.n_words, r.n_removed, r.spans, r.kept_text) == (5, "x", 1.5, i) for i, r in rows.items())
    assert rows[4].text == made_up_text(2)
    spark.createDataFrame([], "doc_id bigint, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    docs.limit(0).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
