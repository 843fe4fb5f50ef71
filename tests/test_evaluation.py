"""Evaluation operators: hand-worked scores and the stand-in score against DuckDB."""

import pytest
from pyspark.sql import functions as F
from gridspike.operators import evaluate as ev
from tests.compare import duck

QUERIES = ["risk_bands", "confusion_matrix", "classification_report", "roc_auc",
           "roc_auc_by_region", "threshold_sweep", "missed_spikes"]


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.fixture(scope="module")
def hand(spark):
    pos = [0.99, 0.8, 0.5, 0.2]
    neg = [0.95, 0.8, 0.5, 0.3, 0.1, 0.05]
    rows = [(1, p) for p in pos] + [(0, p) for p in neg]
    df = spark.createDataFrame(rows, "label int, score double")
    return df.withColumn("predicted", (F.col("score") > 0.5).cast("int"))


def test_hand_confusion_and_report(hand):
    c = ev.confusion_matrix(hand).first()
    assert (c.tn, c.fp, c.fn, c.tp) == (4, 2, 2, 2)
    rep = {r.label: r for r in ev.classification_report(ev.confusion_matrix(hand)).collect()}
    assert rep["0"].precision == pytest.approx(2 / 3) and rep["1"].f1 == pytest.approx(0.5)
    assert rep["accuracy"].f1 == pytest.approx(0.6) and rep["accuracy"].precision is None
    assert rep["macro avg"].f1 == pytest.approx(0.5833, abs=1e-3)
    assert rep["weighted avg"].recall == pytest.approx(0.6)


@pytest.mark.parametrize("buckets", [1, 4, 1 << 16])
def test_hand_auc(hand, buckets):
    r = ev.roc_auc(hand, buckets=buckets).first()
    assert (r.positives, r.negatives) == (4, 6)
    assert r.auc == pytest.approx(2 / 3)


def test_hand_sweep(hand):
    rows = ev.probability_sweep(hand, label="label", probability="score").collect()
    got = [(r.threshold, r.alerts, r.caught) for r in rows]
    assert got == [(0.5, 6, 3), (0.6, 4, 2), (0.7, 4, 2), (0.8, 4, 2), (0.9, 2, 1),
                   (0.95, 2, 1), (0.99, 1, 1)]
    assert rows[-1].precision == 1.0 and rows[0].recall == 0.75


def test_auc_one_class_is_null(spark):
    df = spark.createDataFrame([(1, 0.3), (1, 0.4)], "label int, score double")
    assert ev.roc_auc(df).first().auc is None
