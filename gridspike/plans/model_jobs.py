"""Training, evaluation, scoring and live-risk jobs for the spike models.

Trained models are saved under the session's shared folder, at a path fixed by
the table folder and the feature set, so the scoring and dashboard jobs load
what the training job saved. Training also writes its evaluation (class
report, AUC, confusion counts, missed spikes, importances) next to the model.
"""

from __future__ import annotations

import hashlib
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridspike.models import spike_model as sm
from gridspike.operators import evaluate as ev
from gridspike.operators import features as feat
from gridspike.plans import feature_jobs
from gridspike.session import shared_dir
from gridspike.sources import store

log = logging.getLogger("gridspike.models")

OUTPUT = ["region", "settlement_date", "is_spike", "probability", "predicted"]


def model_dir(spark: SparkSession, root: str, fs: sm.FeatureSet) -> str:
    """Folder of the trained versions of ``fs`` for the tables under ``root``."""
    tag = hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/models/{tag}/{fs.name}"


def latest_model_path(spark: SparkSession, root: str, fs: sm.FeatureSet) -> str | None:
    """The newest complete training run (its input order written last), if any."""
    base = model_dir(spark, root, fs)
    done = [n for n, _ in store.versions(spark, base)
            if all(store.exists(spark, f"{store.version_path(base, n)}/{part}/_SUCCESS") for part in ("trees", "inputs"))]
    return store.version_path(base, done[-1]) if done else None


def _features(spark, root):
    return feature_jobs.features_frame(spark, root)


def train_and_evaluate(spark: SparkSession, root: str, fs: sm.FeatureSet,
                       learner: sm.Learner = sm.Learner(), rows: DataFrame | None = None) -> DataFrame:
    """Fit ``fs`` on train rows, save it with its reports, return scored test rows.

    ``rows`` may pass feature rows with a ``split`` of their own.
    """
    rows = (sm.model_rows(_features(spark, root), fs) if rows is None else rows).persist()
    try:
        return _train_together(spark, root, {fs: rows}, learner)[0]
    finally:
        rows.unpersist()


def _train_together(spark: SparkSession, root: str, rows: dict[sm.FeatureSet, DataFrame],
                    learner: sm.Learner = sm.Learner()) -> list[DataFrame]:
    """Fit all feature sets at the same time, then save and evaluate each. ``rows`` should be cached."""
    if not rows:
        return []
    train = {fs: frame.where(F.col("split") == "train") for fs, frame in rows.items()}
    models = sm.fit_together(train, learner)
    return [_save_and_evaluate(spark, root, fs, learner, model, train[fs], rows[fs].where(F.col("split") == "test"))
            for fs, model in zip(rows, models)]


def _save_and_evaluate(spark: SparkSession, root: str, fs: sm.FeatureSet, learner: sm.Learner,
                       model: sm.BoostedTrees, train: DataFrame, test: DataFrame) -> DataFrame:
    base = model_dir(spark, root, fs)
    taken = [n for n, _ in store.versions(spark, base)]
    path = store.version_path(base, (max(taken) + 1) if taken else 1)
    sm.save(model, f"{path}/trees")
    spark.createDataFrame([sm.trained_on(train, fs, learner)], "settings string, rows bigint, hash string").write.parquet(
        f"{path}/trained_on")
    spark.createDataFrame([(i, n) for i, n in enumerate(sm.input_names(model))],
                          "position int, name string").coalesce(1).write.parquet(
        f"{path}/inputs")
    scored = sm.score(model, test)
    reports = f"{path}/reports"
    scored.write.parquet(f"{reports}/test_scores")
    result = spark.read.parquet(f"{reports}/test_scores")
    confusion = ev.confusion_matrix(result, label="is_spike")
    confusion.write.parquet(f"{reports}/confusion")
    ev.classification_report(confusion).write.parquet(f"{reports}/classification")
    ev.roc_auc(result, label="is_spike", score="probability").write.parquet(
        f"{reports}/roc_auc")
    (result.where((F.col("is_spike") == 1) & (F.col("predicted") == 0))
     .select("region", "settlement_date", "rrp", "rrp_prev_interval", "total_demand",
             "probability")
     .write.parquet(f"{reports}/missed_spikes"))
    sm.importances(model, fs.name).write.parquet(f"{reports}/importances")
    log.info("trained %s, saved to %s", fs.name, path)
    return result.select(*OUTPUT)


def saved_model(spark: SparkSession, root: str, fs: sm.FeatureSet) -> sm.BoostedTrees:
    return saved_models(spark, root, fs)[0]


def saved_models(spark: SparkSession, root: str, *sets: sm.FeatureSet) -> list[sm.BoostedTrees]:
    """Load the models saved for ``root`` and each feature set with their input order.

    Those that are absent are trained and saved first, together. The saved input order must
    match the order inside the loaded model.
    """
    absent = [fs for fs in sets if latest_model_path(spark, root, fs) is None]
    if absent:
        features = _features(spark, root).persist()
        try:
            _train_together(spark, root, {fs: sm.model_rows(features, fs) for fs in absent})
        finally:
            features.unpersist()
    return [_load_model(spark, latest_model_path(spark, root, fs)) for fs in sets]


def _load_model(spark: SparkSession, base: str) -> sm.BoostedTrees:
    model = sm.load(f"{base}/trees")
    order = [r.name for r in spark.read.parquet(f"{base}/inputs").orderBy("position").collect()]
    if order != sm.input_names(model):
        raise RuntimeError(f"saved input order {order} does not match the model at {base}")
    return model


def current_model(spark: SparkSession, root: str, fs: sm.FeatureSet, rows: DataFrame,
                  learner: sm.Learner = sm.Learner()) -> sm.BoostedTrees:
    """The saved model, if it was fitted with these settings on the train part of ``rows``; else a new one."""
    rows = rows.persist()
    try:
        return current_models(spark, root, {fs: rows}, learner)[0]
    finally:
        rows.unpersist()


def current_models(spark: SparkSession, root: str, rows: dict[sm.FeatureSet, DataFrame],
                   learner: sm.Learner = sm.Learner()) -> list[sm.BoostedTrees]:
    """As :func:`current_model`, for several feature sets. New models are fitted together; ``rows`` should be cached."""
    def is_current(fs: sm.FeatureSet) -> bool:
        base = latest_model_path(spark, root, fs)
        return (base is not None and store.exists(spark, f"{base}/trained_on/_SUCCESS")
                and tuple(spark.read.parquet(f"{base}/trained_on").first())
                == sm.trained_on(rows[fs].where(F.col("split") == "train"), fs, learner))

    _train_together(spark, root, {fs: frame for fs, frame in rows.items() if not is_current(fs)}, learner)
    return saved_models(spark, root, *rows)


def train_nowcast_model(spark: SparkSession, root: str) -> DataFrame:
    return train_and_evaluate(spark, root, sm.NOWCAST)


def train_forecast_only_model(spark: SparkSession, root: str) -> DataFrame:
    return train_and_evaluate(spark, root, sm.FORECAST_ONLY)


def train_hour_ahead_model(spark: SparkSession, root: str, learner: sm.Learner = sm.Learner()) -> DataFrame:
    """Train a classifier for a spike within the next 12 rows, from what is known now."""
    rows = feat.scoreable(feat.with_spike_ahead(_features(spark, root)))
    scored = train_and_evaluate(spark, root, sm.HOUR_AHEAD, learner, rows)
    return scored.withColumnRenamed("is_spike", "spike_ahead")


def class_weights(spark: SparkSession, root: str) -> DataFrame:
    rows = sm.model_rows(_features(spark, root), sm.NOWCAST)
    train = rows.where(F.col("split") == "train")
    sm.positive_weight(train)
    return sm.class_counts(train)


def encode_categories(spark: SparkSession, root: str) -> DataFrame:
    rows = sm.model_rows(_features(spark, root), sm.NOWCAST)
    levels = sm.category_levels(rows.where(F.col("split") == "train"))
    cols = [f"{c}_{v}" for c, values in levels.items() for v in values]
    return sm.indicators(rows, levels).select("region", "settlement_date", "split", *cols)


def score_feature_table(spark: SparkSession, root: str) -> DataFrame:
    model = saved_model(spark, root, sm.NOWCAST)
    rows = feat.scoreable(_features(spark, root))
    return sm.score(model, rows).select(*OUTPUT)


def live_spike_risk(spark: SparkSession, root: str) -> DataFrame:
    """Risk in percent, band and alert for the newest scoreable interval of each series."""
    model = saved_model(spark, root, sm.NOWCAST)
    scored = sm.score(model, feature_jobs.latest_features(spark, root))
    risk = F.col("probability") * F.lit(100.0)
    return scored.select("region", "settlement_date", "rrp", risk.alias("risk_pct"),
                         ev.band_of(risk, (30.0, 70.0)).alias("risk_band"),
                         (risk > F.lit(50.0)).alias("alert"))


def feature_importance_report(spark: SparkSession, root: str) -> DataFrame:
    now, fore = saved_models(spark, root, sm.NOWCAST, sm.FORECAST_ONLY)
    return sm.importances(now, sm.NOWCAST.name).unionByName(sm.importances(fore, sm.FORECAST_ONLY.name))


def compare_feature_sets(spark: SparkSession, root: str, learner: sm.Learner = sm.Learner()) -> DataFrame:
    """Hold-out AUC of the same learner, weighting and split on three input sets.

    A saved model is used only if it was fitted on the same rows with the same settings.
    """
    features = _features(spark, root).persist()
    try:
        results = []
        sets = {fs: sm.model_rows(features, fs) for fs in (sm.NOWCAST, sm.FORECAST_ONLY, sm.FORECAST_NO_TEMP)}
        for (fs, rows), model in zip(sets.items(), current_models(spark, root, sets, learner)):
            scored = sm.score(model, rows.where(F.col("split") == "test"))
            auc = ev.roc_auc(scored, label="is_spike", score="probability").first()
            counts = rows.agg(F.count_if(F.col("split") == "train").alias("train"),
                              F.count_if(F.col("split") == "test").alias("test")).first()
            results.append((fs.name, counts.train, counts.test, auc.auc))
        return spark.createDataFrame(results, "feature_set string, train_rows bigint, test_rows bigint, auc double")
    finally:
        features.unpersist()


def forecast_threshold_tuning(spark: SparkSession, root: str, learner: sm.Learner = sm.Learner()) -> DataFrame:
    """Alert-threshold sweep on the forecast-only model's test probabilities."""
    fs = sm.FORECAST_ONLY
    rows = sm.model_rows(_features(spark, root), fs)
    model = current_model(spark, root, fs, rows, learner)
    scored = sm.score(model, rows.where(F.col("split") == "test"))
    return ev.probability_sweep(scored)


def risk_calibration(spark: SparkSession, root: str) -> DataFrame:
    """How often spikes occur at each risk the saved models state, on their test rows."""
    features, out, sets = _features(spark, root), [], (sm.NOWCAST, sm.FORECAST_ONLY)
    for fs, model in zip(sets, saved_models(spark, root, *sets)):
        test = sm.model_rows(features, fs).where(F.col("split") == "test")
        bands = ev.risk_calibration(sm.score(model, test))
        out.append(bands.select(F.lit(fs.name).alias("model"), *bands.columns))
    return out[0].unionByName(out[1])
