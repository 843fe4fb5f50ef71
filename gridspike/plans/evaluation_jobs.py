"""Jobs scoring the stored rows with the deterministic stand-in spike score.

The stand-in score (demand above 3000 MW in 50 MW steps) exercises every
evaluation operator without a model, so the metrics can be checked exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridspike.operators import evaluate as ev
from gridspike.operators import series
from gridspike.sources import tables


def _scored(spark, root):
    return ev.stand_in_scored(tables.price_store(spark, root))


def risk_bands(spark: SparkSession, root: str) -> DataFrame:
    return ev.risk_bands(_scored(spark, root))


def confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    return ev.confusion_matrix(ev.risk_bands(_scored(spark, root)))


def classification_report(spark: SparkSession, root: str) -> DataFrame:
    return ev.classification_report(ev.confusion_matrix(ev.risk_bands(_scored(spark, root))))


def roc_auc(spark: SparkSession, root: str) -> DataFrame:
    return ev.roc_auc(_scored(spark, root))


def roc_auc_by_region(spark: SparkSession, root: str) -> DataFrame:
    return ev.roc_auc(_scored(spark, root), keys=("region",))


def threshold_sweep(spark: SparkSession, root: str) -> DataFrame:
    return ev.stand_in_sweep(_scored(spark, root))


def missed_spikes(spark: SparkSession, root: str) -> DataFrame:
    """Spikes the stand-in score misses, with the previous price over the full series."""
    prices = tables.price_store(spark, root).select("id", "region", "settlement_date",
                                                    "total_demand", "rrp")
    lagged = series.lag_and_rolling(prices)
    scored = ev.stand_in_scored(lagged)
    missed = scored.where((F.col("label") == 1) & (F.col("k") <= F.lit(50)))
    return (missed.select("region", "settlement_date", "rrp", "rrp_prev_interval",
                          "total_demand", "score")
            .orderBy("settlement_date", "region"))
