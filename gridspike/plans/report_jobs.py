"""Report jobs over the stored price table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridspike.operators import reports
from gridspike.sources import tables


def _prices(spark: SparkSession, root: str) -> DataFrame:
    return tables.price_store(spark, root)


def hourly_price_profile(spark: SparkSession, root: str) -> DataFrame:
    return reports.hourly_price_profile(_prices(spark, root))


def hourly_profile_by_region(spark: SparkSession, root: str) -> DataFrame:
    return reports.hourly_profile_by_region(_prices(spark, root))


def monthly_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.monthly_summary(_prices(spark, root))


def monthly_summary_by_region(spark: SparkSession, root: str) -> DataFrame:
    return reports.monthly_summary_by_region(_prices(spark, root))


def price_by_demand_bucket(spark: SparkSession, root: str) -> DataFrame:
    return reports.price_by_demand_bucket(_prices(spark, root))


def demand_bucket_by_region(spark: SparkSession, root: str) -> DataFrame:
    return reports.demand_bucket_by_region(_prices(spark, root))


def top_thursday_days(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_weekday_days(_prices(spark, root), weekday="Thursday")


def price_kpis(spark: SparkSession, root: str) -> DataFrame:
    return reports.price_kpis(_prices(spark, root))


def monthly_price_trend(spark: SparkSession, root: str) -> DataFrame:
    return reports.monthly_price_trend(_prices(spark, root))


def hourly_price_curve(spark: SparkSession, root: str) -> DataFrame:
    return reports.hourly_price_curve(_prices(spark, root))


def daily_price_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.daily_price_summary(_prices(spark, root))


def negative_price_profile(spark: SparkSession, root: str) -> DataFrame:
    return reports.negative_price_profile(_prices(spark, root))


def outage_period_comparison(spark: SparkSession, root: str) -> DataFrame:
    return reports.outage_period_comparison(_prices(spark, root))


def peak_offpeak_by_month(spark: SparkSession, root: str) -> DataFrame:
    return reports.peak_offpeak_by_month(_prices(spark, root))


def spike_rate_by_season_daytype(spark: SparkSession, root: str) -> DataFrame:
    return reports.spike_rate_by_season_daytype(_prices(spark, root))


def region_spike_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    return reports.region_spike_leaderboard(_prices(spark, root))


def price_percentiles_by_month(spark: SparkSession, root: str) -> DataFrame:
    return reports.price_percentiles_by_month(_prices(spark, root))


def price_store_profile(spark: SparkSession, root: str) -> DataFrame:
    return reports.table_profile(_prices(spark, root))
