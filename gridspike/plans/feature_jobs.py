"""Jobs deriving per-row features from the stored price and weather tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from gridspike.functions import calendar as cal
from gridspike.operators import features as feat
from gridspike.operators import series
from gridspike.session import new_work_dir
from gridspike.sources import store, tables

FEATURE_VIEW = "spike_features"

# The known spike replayed by the dashboard.
REPLAY_AT = dt.datetime(2025, 6, 26, 20, 0)


def _prices(spark, root):
    return tables.price_store(spark, root)


def calendar_features(spark: SparkSession, root: str) -> DataFrame:
    return feat.calendar_features(_prices(spark, root))


def price_flags(spark: SparkSession, root: str) -> DataFrame:
    return feat.price_flags(_prices(spark, root))


def join_hourly_weather(spark: SparkSession, root: str) -> DataFrame:
    joined = feat.join_hourly(_prices(spark, root).select("region", "settlement_date"),
                              tables.weather_store(spark, root))
    return joined.select("region", "settlement_date", "nem_hour", "temperature_2m",
                         "is_temp_extreme")


def weather_coverage_by_month(spark: SparkSession, root: str) -> DataFrame:
    joined = feat.join_hourly(_prices(spark, root).select("region", "settlement_date"),
                              tables.weather_store(spark, root))
    return feat.weather_coverage_by_month(joined)


def lag_and_rolling_price(spark: SparkSession, root: str) -> DataFrame:
    base = _prices(spark, root).select("id", "region", "settlement_date", "rrp")
    return (series.lag_and_rolling(base)
            .select("region", "settlement_date", "rrp", "rrp_prev_interval",
                    "rrp_rolling_1hr", "frame_rows"))


def rolling_mean_excluding_current(spark: SparkSession, root: str) -> DataFrame:
    base = _prices(spark, root).select("id", "region", "settlement_date", "rrp")
    return (series.rolling_excluding_current(base)
            .select("region", "settlement_date", "prev_rows", "rrp_rolling_prev"))


def _lagged(spark, root):
    base = _prices(spark, root).select("id", "region", "settlement_date", "total_demand", "rrp")
    return series.lag_and_rolling(base)


def latest_scoreable_interval(spark: SparkSession, root: str) -> DataFrame:
    cols = ["region", "settlement_date", "total_demand", "rrp", "rrp_prev_interval",
            "rrp_rolling_1hr"]
    return series.latest_scoreable(_lagged(spark, root).select("id", *cols)).select(*cols)


def interval_at_or_latest(spark: SparkSession, root: str) -> DataFrame:
    cols = ["region", "settlement_date", "total_demand", "rrp", "rrp_prev_interval"]
    return (series.row_at_or_latest(_lagged(spark, root).select("id", *cols), REPLAY_AT)
            .select(*cols, "picked"))


def interval_gaps(spark: SparkSession, root: str) -> DataFrame:
    return series.interval_gaps(_prices(spark, root))


def spike_episodes(spark: SparkSession, root: str) -> DataFrame:
    return series.spike_episodes(_prices(spark, root))


def features_frame(spark: SparkSession, root: str) -> DataFrame:
    """The feature table computed lazily from the stored tables under ``root``."""
    return feat.build_features(_prices(spark, root), tables.weather_store(spark, root))


def latest_features(spark: SparkSession, root: str) -> DataFrame:
    """The feature row of each series' newest scoreable interval, without a window over its history."""
    recent = series.recent_rows(_prices(spark, root))
    return series.latest_scoreable(feat.build_features(recent, tables.weather_store(spark, root)), tiebreak=())


def write_feature_table(features: DataFrame, path: str) -> None:
    """Write the feature table partitioned by month, rows of a series together.

    Rows are dealt out by ranges of month and series, so a month is written by
    as many tasks as its size needs and no task writes files for every month.
    """
    (features
     .withColumn("month", cal.year_month("settlement_date"))
     .repartitionByRange("month", "region", "settlement_date")
     .sortWithinPartitions("month", "region", "settlement_date")
     .write.mode("errorifexists").partitionBy("month").parquet(path))


def read_feature_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*feat.FEATURE_COLUMNS)


def build_feature_table(spark: SparkSession, root: str, out_path: str | None = None,
                        view_name: str = FEATURE_VIEW) -> DataFrame:
    """Compute, write and publish the feature table; return it as read back."""
    path = out_path or new_work_dir(spark, "features")
    write_feature_table(features_frame(spark, root), path)
    return store.register_view(read_feature_table(spark, path), view_name)


def split_summary(spark: SparkSession, root: str) -> DataFrame:
    return feat.split_summary(features_frame(spark, root))


def extreme_temperature_prices(spark: SparkSession, root: str) -> DataFrame:
    return feat.extreme_temperature_prices(features_frame(spark, root))


def temperature_band_prices(spark: SparkSession, root: str) -> DataFrame:
    joined = feat.join_hourly(_prices(spark, root).select("region", "settlement_date", "rrp"),
                              tables.weather_store(spark, root))
    return feat.temperature_band_prices(joined)


def hourly_price_by_temperature_band(spark: SparkSession, root: str) -> DataFrame:
    joined = feat.join_hourly(_prices(spark, root).select("region", "settlement_date", "rrp"),
                              tables.weather_store(spark, root))
    return feat.hourly_price_by_temperature_band(joined)


def spike_episode_profile(spark: SparkSession, root: str) -> DataFrame:
    return series.episode_profile(series.spike_episodes(_prices(spark, root)))


def input_correlations(spark: SparkSession, root: str) -> DataFrame:
    return feat.input_correlations(features_frame(spark, root))
