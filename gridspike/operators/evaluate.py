"""Evaluation of spike scores: confusion counts, class report, exact ROC AUC, sweeps.

All metrics take any table with a 0/1 label and a score in [0, 1], so they
apply alike to model probabilities and to the deterministic stand-in score.
Each is one aggregation pass; the exact AUC is a rank sum computed with a
two-level running total (per score bucket, then within a bucket), so no task
ever sorts the whole scored set and the result is exact, not binned.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridspike.functions import flags

# Alert thresholds swept for precision and recall.
THRESHOLDS = (0.5, 0.6, 0.7, 0.8, 0.9, 0.95, 0.99)
# Risk bands: low below the first edge, medium below the second, else high.
BAND_EDGES = (0.3, 0.7)
ALERT_AT = 0.5

# Stand-in score: demand steps of 50 MW above 3000 MW, in hundredths, capped at 1.
STAND_IN_BASE = 3000
STAND_IN_STEP = 50
STAND_IN_STEPS = 100

AUC_BUCKETS = 1 << 16


def stand_in_scored(prices: DataFrame) -> DataFrame:
    """Rows with a demand, with ``label`` (spike), integer ``k`` and ``score = k / 100``.

    Thresholds are compared through ``k`` (``score > t`` is ``k > 100 t``), so
    no floating-point rounding can move a row across a cut.
    """
    k = F.floor((F.col("total_demand") - F.lit(STAND_IN_BASE)) / F.lit(STAND_IN_STEP))
    k = F.least(F.greatest(k, F.lit(0)), F.lit(STAND_IN_STEPS)).cast("int")
    return (prices.where(F.col("total_demand").isNotNull())
            .withColumn("label", flags.spike_flag("rrp"))
            .withColumn("k", k)
            .withColumn("score", (F.col("k") / F.lit(STAND_IN_STEPS)).cast("double")))


def _k_cut(t: float) -> int:
    return int(round(t * STAND_IN_STEPS))


def risk_bands(scored: DataFrame) -> DataFrame:
    """Stand-in prediction (strictly above 0.5) and lower-inclusive risk bands."""
    k = F.col("k")
    lo, hi = (_k_cut(e) for e in BAND_EDGES)
    return scored.select(
        "region", "settlement_date", "label", "score",
        F.when(k > F.lit(_k_cut(ALERT_AT)), F.lit(1)).otherwise(F.lit(0)).alias("predicted"),
        F.when(k < F.lit(lo), F.lit("low")).when(k < F.lit(hi), F.lit("medium"))
         .otherwise(F.lit("high")).alias("risk_band"))


def band_of(p: Column, edges: Sequence[float] = BAND_EDGES) -> Column:
    return (F.when(p < F.lit(edges[0]), F.lit("low")).when(p < F.lit(edges[1]), F.lit("medium"))
            .otherwise(F.lit("high")))


def confusion_matrix(scored: DataFrame, label: str = "label",
                     predicted: str = "predicted") -> DataFrame:
    """One row: tn, fp (false alarms), fn (missed spikes), tp. Empty cells are 0."""
    y, p = F.col(label), F.col(predicted)
    return scored.agg(F.count_if((y == 0) & (p == 0)).alias("tn"),
                      F.count_if((y == 0) & (p == 1)).alias("fp"),
                      F.count_if((y == 1) & (p == 0)).alias("fn"),
                      F.count_if((y == 1) & (p == 1)).alias("tp"))


def classification_report(confusion: DataFrame) -> DataFrame:
    """Per-class precision, recall, F1 and support, accuracy, macro and weighted means.

    A ratio with a zero denominator is 0. Built from the four confusion counts.
    """
    def ratio(a: Column, b: Column) -> Column:
        return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))

    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    total = tn + fp + fn + tp
    p0, r0 = ratio(tn, tn + fn), ratio(tn, tn + fp)
    p1, r1 = ratio(tp, tp + fp), ratio(tp, tp + fn)
    f0 = ratio(F.lit(2.0) * p0 * r0, p0 + r0)
    f1 = ratio(F.lit(2.0) * p1 * r1, p1 + r1)
    s0, s1 = tn + fp, tp + fn
    acc = ratio(tn + tp, total)
    w0, w1 = ratio(s0, total), ratio(s1, total)

    def row(name, p, r, f, s):
        return F.struct(F.lit(name).alias("label"), p.cast("double").alias("precision"),
                        r.cast("double").alias("recall"), f.cast("double").alias("f1"),
                        s.cast("long").alias("support"))

    null = F.lit(None).cast("double")
    rows = F.array(
        row("0", p0, r0, f0, s0),
        row("1", p1, r1, f1, s1),
        row("accuracy", null, null, acc, total),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, total),
        row("weighted avg", p0 * w0 + p1 * w1, r0 * w0 + r1 * w1, f0 * w0 + f1 * w1, total))
    return confusion.select(F.inline(rows))


def roc_auc(scored: DataFrame, keys: Sequence[str] = (), label: str = "label",
            score: str = "score", buckets: int = AUC_BUCKETS) -> DataFrame:
    """Exact, unweighted ROC AUC per group: P(score_pos > score_neg) + half the ties.

    Counts per distinct score are summed over negatives scored lower with a
    running total: first across score buckets (at most ``buckets + 1`` rows per
    group), then within a bucket. Integer arithmetic throughout; NULL when a
    group lacks a class.
    """
    keys = list(keys)
    y = F.col(label)
    per_score = (scored.groupBy(*keys, score)
                 .agg(F.count_if(y == 1).alias("_pos"), F.count_if(y == 0).alias("_neg"))
                 .withColumn("_b", F.least(F.greatest(
                     F.floor(F.col(score) * F.lit(buckets)), F.lit(0)), F.lit(buckets))))
    per_bucket = (per_score.groupBy(*keys, "_b").agg(F.sum("_neg").alias("_bneg")))
    below_b = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    bucket_off = per_bucket.select(*keys, "_b",
                                   F.coalesce(F.sum("_bneg").over(below_b), F.lit(0))
                                   .alias("_negoff"))
    below_s = (Window.partitionBy(*keys, "_b").orderBy(score)
               .rowsBetween(Window.unboundedPreceding, -1))
    ranked = (per_score
              .withColumn("_inb", F.coalesce(F.sum("_neg").over(below_s), F.lit(0)))
              .join(bucket_off, [*keys, "_b"]))
    dec = "decimal(38,0)"
    twice = (F.lit(2).cast(dec) * F.col("_pos").cast(dec)
             * (F.col("_negoff") + F.col("_inb")).cast(dec)
             + F.col("_pos").cast(dec) * F.col("_neg").cast(dec))
    agg = ranked.groupBy(*keys).agg(F.sum("_pos").alias("positives"),
                                    F.sum("_neg").alias("negatives"),
                                    F.sum(twice).alias("_twice"))
    pairs = F.col("positives").cast(dec) * F.col("negatives").cast(dec)
    auc = F.when(pairs > 0, F.col("_twice").cast("double") / (F.lit(2.0) * pairs.cast("double")))
    return agg.select(*keys, F.coalesce(F.col("positives").cast("long"), F.lit(0)).alias("positives"),
                      F.coalesce(F.col("negatives").cast("long"), F.lit(0)).alias("negatives"), auc.alias("auc"))


def threshold_sweep(scored: DataFrame, at_or_above: Sequence[Column],
                    thresholds: Sequence[float] = THRESHOLDS, label: str = "label") -> DataFrame:
    """Alerts, caught spikes, precision and recall at each threshold, in one pass.

    ``at_or_above[i]`` is the alert test for ``thresholds[i]``.
    """
    y = F.col(label)
    aggs = [F.count_if(y == 1).alias("_spikes")]
    for i, cond in enumerate(at_or_above):
        aggs += [F.count_if(cond).alias(f"_a{i}"), F.count_if(cond & (y == 1)).alias(f"_c{i}")]
    wide = scored.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(float(t)).alias("threshold"),
                              F.col(f"_a{i}").alias("alerts"),
                              F.col(f"_c{i}").alias("caught"))
                     for i, t in enumerate(thresholds)])
    long = wide.select("_spikes", F.inline(rows))
    def ratio(a: str, b: str) -> Column:
        return F.coalesce(F.try_divide(F.col(a).cast("double"), F.col(b).cast("double")),
                          F.lit(0.0))

    return (long.select("threshold", "alerts", "caught",
                        ratio("caught", "alerts").alias("precision"),
                        ratio("caught", "_spikes").alias("recall"))
            .orderBy("threshold"))


def stand_in_sweep(scored: DataFrame, thresholds: Sequence[float] = THRESHOLDS) -> DataFrame:
    return threshold_sweep(scored, [F.col("k") >= F.lit(_k_cut(t)) for t in thresholds],
                           thresholds)


def probability_sweep(scored: DataFrame, thresholds: Sequence[float] = THRESHOLDS,
                      label: str = "is_spike", probability: str = "probability") -> DataFrame:
    return threshold_sweep(scored, [F.col(probability) >= F.lit(t) for t in thresholds],
                           thresholds, label)


def risk_calibration(scored: DataFrame, label: str = "is_spike", probability: str = "probability") -> DataFrame:
    """Per ten-percent band of the stated risk: rows, spikes, mean stated risk and true spike rate."""
    band = (F.least(F.floor(F.col(probability) * 10), F.lit(9)) * 10).cast("int")
    spikes = F.count_if(F.col(label) == 1)
    return (scored.groupBy(band.alias("band"))
            .agg(F.count(F.lit(1)).alias("rows"), spikes.alias("spikes"),
                 F.avg(probability).alias("mean_probability"), (spikes / F.count(F.lit(1))).alias("spike_rate")))
