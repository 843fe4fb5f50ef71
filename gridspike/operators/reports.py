"""Grouped price reports over the stored price table.

Every report is one aggregate: Spark plans it as a partial (map-side) hash
aggregate, a shuffle of the partial rows only, and a final aggregate, so the
shuffle grows with the number of groups, not with the number of price rows.
Group keys here are low-cardinality (hours, months, buckets, series), so a hot
series never concentrates raw rows in one task. Means are exact (see
:mod:`gridspike.functions.numeric`); sorts happen once, at the output.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridspike.functions import calendar as cal
from gridspike.functions import flags
from gridspike.functions.numeric import count_where, mean_double, mean_rounded

TS = "settlement_date"
PRICE = "rrp"
DEMAND = "total_demand"

# The trailing partial month left out of the dashboard trend line.
TREND_EXCLUDED_MONTHS = ("2026-07",)


def _spikes(threshold: float = flags.SPIKE_PRICE):
    return count_where(F.col(PRICE) > F.lit(threshold))


def _negatives():
    return count_where(F.col(PRICE) < F.lit(0))


def hourly_price_profile(prices: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Per hour of day: rounded exact mean price and spike count, dearest hour first."""
    out = (prices
           .groupBy(*keys, cal.hour_of_day(TS).alias("hour_of_day"))
           .agg(mean_rounded(PRICE).alias("avg_price"),
                _spikes().alias("spike_count")))
    return out.orderBy(*keys, F.desc_nulls_first("avg_price"), F.asc("hour_of_day"))


def hourly_profile_by_region(prices: DataFrame) -> DataFrame:
    """Per series and hour of day: rounded mean price, spike count and row count."""
    return (prices
            .groupBy("region", cal.hour_of_day(TS).alias("hour_of_day"))
            .agg(mean_rounded(PRICE).alias("avg_price"),
                 _spikes().alias("spike_count"),
                 F.count(F.lit(1)).alias("rows")))


def monthly_summary(prices: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Per ``yyyy-MM`` month: rounded mean price and demand, spike and negative counts."""
    out = (prices
           .groupBy(*keys, cal.year_month(TS).alias("month"))
           .agg(mean_rounded(PRICE).alias("avg_price"),
                mean_rounded(DEMAND, scale=0).alias("avg_demand"),
                _spikes().alias("spike_count"),
                _negatives().alias("negative_count"),
                F.count(F.lit(1)).alias("rows")))
    if not keys:
        out = out.drop("rows")
    return out.orderBy(*keys, "month")


def monthly_summary_by_region(prices: DataFrame) -> DataFrame:
    return monthly_summary(prices, keys=("region",))


def price_by_demand_bucket(prices: DataFrame) -> DataFrame:
    """Per demand bucket: rounded mean price and interval count, dearest first."""
    return (prices
            .groupBy(flags.demand_bucket(DEMAND).alias("demand_bucket"))
            .agg(mean_rounded(PRICE).alias("avg_price"),
                 F.count(F.lit(1)).alias("interval_count"))
            .orderBy(F.desc_nulls_first("avg_price"), F.asc("demand_bucket")))


def demand_bucket_by_region(prices: DataFrame) -> DataFrame:
    return (prices
            .groupBy("region", flags.demand_bucket(DEMAND).alias("demand_bucket"))
            .agg(mean_rounded(PRICE).alias("avg_price"),
                 F.count(F.lit(1)).alias("interval_count"),
                 _spikes().alias("spike_count")))


def top_weekday_days(prices: DataFrame, weekday: str = "Thursday",
                     extreme: float = flags.EXTREME_PRICE, k: int = 10) -> DataFrame:
    """The ``k`` dearest days falling on ``weekday``, with their extreme-spike count.

    The weekday test is a pushed-down-friendly filter on the wall clock; the
    top-k is planned as TakeOrderedAndProject (a per-partition top-k, then a
    merge of at most ``k`` rows per partition), never a full sort.
    """
    day_index = {"Sunday": 1, "Monday": 2, "Tuesday": 3, "Wednesday": 4,
                 "Thursday": 5, "Friday": 6, "Saturday": 7}[weekday]
    return (prices
            .where(F.dayofweek(TS) == F.lit(day_index))
            .groupBy(cal.calendar_day(TS).alias("day"))
            .agg(mean_rounded(PRICE).alias("avg_price"),
                 count_where(F.col(PRICE) > F.lit(extreme)).alias("extreme_spikes"))
            .orderBy(F.desc_nulls_first("avg_price"), F.asc("day"))
            .limit(k))


def price_kpis(prices: DataFrame) -> DataFrame:
    """One row: exact mean price, maximum price, spike count and interval count."""
    return prices.agg(mean_double(PRICE).alias("avg_price"),
                      F.max(PRICE).alias("max_price"),
                      _spikes().alias("spike_count"),
                      F.count(F.lit(1)).alias("interval_count"))


def monthly_price_trend(prices: DataFrame,
                        exclude: Sequence[str] = TREND_EXCLUDED_MONTHS) -> DataFrame:
    """Unrounded mean price per month, without the excluded (partial) months."""
    ym = cal.year_month(TS)
    return (prices
            .where(~ym.isin(*exclude))
            .groupBy(ym.alias("year_month"))
            .agg(mean_double(PRICE).alias("avg_price"))
            .orderBy("year_month"))


def hourly_price_curve(prices: DataFrame) -> DataFrame:
    """Unrounded mean price per hour with a boolean evening-peak marker."""
    return (prices
            .groupBy(cal.hour_of_day(TS).alias("hour_of_day"))
            .agg(mean_double(PRICE).alias("avg_price"))
            .withColumn("is_peak", F.col("hour_of_day").between(cal.PEAK_FIRST_HOUR,
                                                                 cal.PEAK_LAST_HOUR))
            .orderBy("hour_of_day"))


def daily_price_summary(prices: DataFrame) -> DataFrame:
    """Per series and calendar day: count, exact mean, low, high, spikes and negatives."""
    return (prices
            .groupBy("region", cal.calendar_day(TS).alias("day"))
            .agg(F.count(F.lit(1)).alias("intervals"),
                 mean_double(PRICE).alias("avg_price"),
                 F.min(PRICE).alias("min_price"),
                 F.max(PRICE).alias("max_price"),
                 _spikes().alias("spike_count"),
                 _negatives().alias("negative_count")))


def negative_price_profile(prices: DataFrame) -> DataFrame:
    """Per hour of day: share and mean depth of negative prices."""
    neg = F.when(F.col(PRICE) < F.lit(0), F.col(PRICE))
    return (prices
            .groupBy(cal.hour_of_day(TS).alias("hour_of_day"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 _negatives().alias("negative_count"),
                 mean_double(neg).alias("avg_negative_price"))
            .select("hour_of_day", "rows", "negative_count",
                    (F.col("negative_count") / F.col("rows")).cast("double").alias("negative_share"),
                    "avg_negative_price"))


def outage_period_comparison(prices: DataFrame) -> DataFrame:
    """Price level and spike rate inside against outside the known outage month."""
    return (prices
            .groupBy(cal.period_flag(TS).alias("is_known_outage_period"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 mean_double(PRICE).alias("avg_price"),
                 F.max(PRICE).alias("max_price"),
                 _spikes().alias("spikes"))
            .withColumn("spike_rate", (F.col("spikes") / F.col("rows")).cast("double")))


def peak_offpeak_by_month(prices: DataFrame) -> DataFrame:
    """Per month, rows, exact mean price and spikes inside and outside the evening peak."""
    peak = cal.peak_flag(TS) == F.lit(1)
    price = F.col(PRICE)
    spike = price > F.lit(flags.SPIKE_PRICE)
    return (prices
            .groupBy(cal.year_month(TS).alias("month"))
            .agg(count_where(peak).alias("peak_rows"),
                 mean_double(F.when(peak, price)).alias("peak_avg"),
                 count_where(peak & spike).alias("peak_spikes"),
                 count_where(~peak).alias("offpeak_rows"),
                 mean_double(F.when(~peak, price)).alias("offpeak_avg"),
                 count_where(~peak & spike).alias("offpeak_spikes"))
            .orderBy("month"))


def spike_rate_by_season_daytype(prices: DataFrame) -> DataFrame:
    """Spike count and rate per southern season and day type."""
    return (prices
            .groupBy(cal.season(TS).alias("season"), cal.day_type(TS).alias("day_type"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.sum(flags.spike_flag(PRICE)).cast("long").alias("spikes"),
                 mean_double(PRICE).alias("avg_price"))
            .select("season", "day_type", "rows", "spikes",
                    (F.col("spikes") / F.col("rows")).cast("double").alias("spike_rate"),
                    "avg_price"))


def region_spike_leaderboard(prices: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` series with most spikes (ties by region), ranked 1..k."""
    per_region = (prices
                  .groupBy("region")
                  .agg(_spikes().alias("spike_count"), F.count(F.lit(1)).alias("rows"))
                  .withColumn("spike_rate",
                              (F.col("spike_count") / F.col("rows")).cast("double")))
    top = per_region.orderBy(F.desc("spike_count"), F.asc("region")).limit(k)
    # At most k rows reach this window, so its single partition is bounded.
    rank = F.row_number().over(Window.orderBy(F.desc("spike_count"), F.asc("region")))
    return (top.select(rank.cast("int").alias("rank"), "region", "spike_count", "rows",
                       "spike_rate")
            .orderBy("rank"))


def price_percentiles_by_month(prices: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile price per month.

    ``percentile_approx`` keeps a bounded quantile summary per group and merges
    the partial summaries, so it never sorts a month's prices; with the default
    accuracy its rank error is 1/10000, well inside one percent.
    """
    price = F.col(PRICE)
    return (prices
            .where(price.isNotNull())
            .groupBy(cal.year_month(TS).alias("month"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.percentile_approx(price, [0.5, 0.9, 0.99], accuracy).alias("q"))
            .select("month", "rows",
                    F.col("q")[0].cast("decimal(10,2)").alias("p50"),
                    F.col("q")[1].cast("decimal(10,2)").alias("p90"),
                    F.col("q")[2].cast("decimal(10,2)").alias("p99"))
            .orderBy("month"))


def table_profile(prices: DataFrame, key: str = "region", ts: str = TS) -> DataFrame:
    """Row count, first and last stamp and NULL counts per series, plus a total row.

    The total row has a NULL key; ``rollup`` computes both levels in one pass.
    """
    return (prices
            .rollup(key)
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.min(ts).alias("first_stamp"),
                 F.max(ts).alias("last_stamp"),
                 count_where(F.col(PRICE).isNull()).alias("null_rrp"),
                 count_where(F.col(DEMAND).isNull()).alias("null_demand")))
