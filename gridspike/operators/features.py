"""The 15-column spike feature table, one row per stored price row.

Calendar parts come from the stored wall clock; previous and rolling prices are
row-based per series (:mod:`gridspike.operators.series`); the temperature is
the hourly value of the row's market hour (:func:`join_hourly`).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from gridspike.functions import calendar as cal
from gridspike.functions import flags
from gridspike.functions.numeric import mean_double
from gridspike.operators import series

TS = "settlement_date"

FEATURE_COLUMNS = (
    "settlement_date", "region", "total_demand", "rrp", "hour_of_day", "month_num",
    "day_type", "season", "is_peak_hour", "rrp_prev_interval", "rrp_rolling_1hr",
    "is_known_outage_period", "is_spike", "temperature_2m", "is_temp_extreme",
)

# The inputs whose correlations are compared, in name order.
COMPARED_COLUMNS = (
    "hour_of_day", "is_known_outage_period", "is_peak_hour", "is_spike", "is_temp_extreme", "month_num",
    "rrp", "rrp_prev_interval", "rrp_rolling_1hr", "temperature_2m", "total_demand",
)

# The chronological train/test cut of both spike models.
SPLIT_AT = dt.datetime(2026, 5, 1)


def calendar_features(prices: DataFrame) -> DataFrame:
    """Calendar parts and flags of each stamp, read from the stored wall clock."""
    ts = F.col(TS)
    return prices.select(
        "region", TS,
        cal.hour_of_day(ts).alias("hour_of_day"),
        cal.month_num(ts).alias("month_num"),
        cal.day_of_week(ts).alias("day_of_week"),
        cal.calendar_day(ts).alias("calendar_day"),
        cal.year_month(ts).alias("year_month"),
        cal.weekday_name(ts).alias("weekday_name"),
        cal.day_type(ts).alias("day_type"),
        cal.season(ts).alias("season"),
        cal.peak_flag(ts).alias("is_peak_hour"),
        cal.period_flag(ts).alias("is_known_outage_period"),
    )


def price_flags(prices: DataFrame) -> DataFrame:
    """Spike, negative and extreme-price flags and the demand bucket of each row."""
    return prices.select(
        "region", TS,
        flags.spike_flag("rrp").alias("is_spike"),
        flags.negative_flag("rrp").alias("is_negative"),
        flags.extreme_price_flag("rrp").alias("is_extreme"),
        flags.demand_bucket("total_demand").alias("demand_bucket"),
    )


def join_hourly(prices: DataFrame, weather: DataFrame, ts: str = TS) -> DataFrame:
    """Left-join each row to the temperature of its wall-clock hour.

    A missing hour gives NULL; nothing is carried over from neighbouring hours.
    The hourly table grows with the span of time, not with the number of
    series, so the planner broadcasts it whenever its measured size is under
    ``spark.sql.autoBroadcastJoinThreshold`` and falls back to a sort-merge
    join beyond that. Adds ``nem_hour``, ``temperature_2m`` and
    ``is_temp_extreme``.
    """
    hourly = weather.select(F.col("nem_hour").alias("_wh"),
                            F.col("temperature_2m").alias("_wt"))
    joined = (prices
              .withColumn("nem_hour", cal.floor_hour(ts))
              .join(hourly, F.col("nem_hour") == F.col("_wh"), "left")
              .drop("_wh")
              .withColumnRenamed("_wt", "temperature_2m"))
    return joined.withColumn("is_temp_extreme", flags.temp_extreme_flag("temperature_2m"))


def build_features(prices: DataFrame, weather: DataFrame,
                   keys: Sequence[str] = series.KEYS,
                   block_rows: int | None = series.DEFAULT_BLOCK_ROWS) -> DataFrame:
    """The feature table: one row per price row, in :data:`FEATURE_COLUMNS` order."""
    base = prices.select("id", "region", TS, "total_demand", "rrp")
    windowed = series.lag_and_rolling(base, keys=keys, block_rows=block_rows)
    with_weather = join_hourly(windowed, weather)
    ts = F.col(TS)
    return with_weather.select(
        TS, "region", "total_demand", "rrp",
        cal.hour_of_day(ts).alias("hour_of_day"),
        cal.month_num(ts).alias("month_num"),
        cal.day_type(ts).alias("day_type"),
        cal.season(ts).alias("season"),
        cal.peak_flag(ts).alias("is_peak_hour"),
        "rrp_prev_interval", "rrp_rolling_1hr",
        cal.period_flag(ts).alias("is_known_outage_period"),
        flags.spike_flag("rrp").alias("is_spike"),
        "temperature_2m", "is_temp_extreme",
    )


def with_split(features: DataFrame, at: dt.datetime = SPLIT_AT) -> DataFrame:
    """Label rows ``train`` before ``at`` and ``test`` from ``at`` on.

    Applied after the windows, so early test rows see their train history.
    """
    return features.withColumn(
        "split", F.when(F.col(TS) < cal.ntz_literal(at), F.lit("train")).otherwise(F.lit("test")))


def with_spike_ahead(features: DataFrame, rows: int = 12, at: dt.datetime = SPLIT_AT) -> DataFrame:
    """Rows with at least ``rows`` later rows in their series, labelled for a warning ahead.

    ``is_spike`` becomes 1 if any of the next ``rows`` rows is a spike; the row itself doesn't count.
    ``split`` is ``train`` if all of them lie before ``at``, ``test`` for rows from ``at`` on, else NULL.
    The last of the next rows sees the others and the row itself behind it, so no window looks ahead.
    """
    columns = features.columns

    def build(w: WindowSpec) -> dict[str, Column]:
        return {"_row": F.lag(F.struct(*columns), rows).over(w),
                "_ahead": F.max("is_spike").over(w.rowsBetween(-(rows - 1), Window.currentRow))}

    seen = series.over_preceding_rows(features, build, rows, tiebreak=()).where(F.col("_row").isNotNull())
    cut = cal.ntz_literal(at)
    split = F.when(F.col(TS) < cut, F.lit("train")).when(F.col(f"_row.{TS}") >= cut, F.lit("test"))
    return seen.select(*[F.col("_ahead" if c == "is_spike" else f"_row.{c}").alias(c) for c in columns], split.alias("split"))


def scoreable(features: DataFrame) -> DataFrame:
    """Rows with a known previous price, the rows both spike models use."""
    return features.where(F.col("rrp_prev_interval").isNotNull())


def split_summary(features: DataFrame, at: dt.datetime = SPLIT_AT) -> DataFrame:
    """Rows, time range and spike rate of the train and test sets."""
    return (with_split(scoreable(features), at)
            .groupBy("split")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.min(TS).alias("first_stamp"),
                 F.max(TS).alias("last_stamp"),
                 F.avg(F.col("is_spike").cast("double")).alias("spike_rate")))


def extreme_temperature_prices(features: DataFrame) -> DataFrame:
    """Mean price and spike rate for extreme against mild temperatures, peak and off-peak."""
    return (features
            .groupBy("is_temp_extreme", "is_peak_hour")
            .agg(F.count(F.lit(1)).alias("rows"),
                 mean_double("rrp").alias("avg_price"),
                 F.avg(F.col("is_spike").cast("double")).alias("spike_rate"),
                 F.count_if(F.col("temperature_2m").isNull()).alias("no_weather_rows")))


def weather_coverage_by_month(joined: DataFrame) -> DataFrame:
    """Per month: price rows with and without an hourly temperature, and extreme rows."""
    return (joined
            .groupBy(cal.year_month(TS).alias("month"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count("temperature_2m").alias("with_weather"),
                 F.count_if(F.col("is_temp_extreme") == 1).alias("extreme_rows"))
            .select("month", "rows", "with_weather",
                    (F.col("rows") - F.col("with_weather")).alias("without_weather"),
                    "extreme_rows")
            .orderBy("month"))


def temperature_band_prices(joined: DataFrame, width: int = 5) -> DataFrame:
    """Mean price and spike rate per temperature band and peak flag.

    ``band_low`` is the band's lower edge (``floor(t / width) * width``);
    rows without a temperature form the NULL band.
    """
    band = (F.floor(F.col("temperature_2m") / F.lit(width)) * F.lit(width)).cast("int")
    return (joined
            .groupBy(band.alias("band_low"), cal.peak_flag(TS).alias("is_peak_hour"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 mean_double("rrp").alias("avg_price"),
                 F.avg(flags.spike_flag("rrp").cast("double")).alias("spike_rate")))


def hourly_price_by_temperature_band(joined: DataFrame, width: int = 5) -> DataFrame:
    """Mean price and spike rate per hour of day and temperature band.

    Bands are those of :func:`temperature_band_prices`; they show at which hours heat and
    cold drive prices.
    """
    band = (F.floor(F.col("temperature_2m") / F.lit(width)) * F.lit(width)).cast("int")
    spikes = F.count_if(flags.spike_flag("rrp") == 1)
    return (joined
            .groupBy(cal.hour_of_day(TS).alias("hour_of_day"), band.alias("band_low"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 mean_double("rrp").alias("avg_price"),
                 spikes.alias("spike_count"),
                 (spikes / F.count(F.lit(1))).alias("spike_rate")))


def input_correlations(features: DataFrame, columns: Sequence[str] = COMPARED_COLUMNS) -> DataFrame:
    """Pearson correlation of every two ``columns`` over the rows that have both.

    One pass sums values and products per combination of missing columns. Each pair then adds up
    the few combinations that have both of its columns. NULL when a column has a single value there.
    """
    pairs = list(combinations(columns, 2))
    values = features.select(*[F.col(c).cast("double").alias(c) for c in columns])
    sums = [F.count(F.lit(1)).alias("rows")]
    for c in columns:
        sums += [F.sum(c).alias(f"_sum_{c}"), F.sum(F.col(c) * F.col(c)).alias(f"_square_{c}"),
                 F.min(c).alias(f"_low_{c}"), F.max(c).alias(f"_high_{c}")]
    sums += [F.sum(F.col(a) * F.col(b)).alias(f"_product_{a}_{b}") for a, b in pairs]
    parts = values.groupBy(*[F.col(c).isNull().alias(f"_no_{c}") for c in columns]).agg(*sums)

    def side(column: str, name: str) -> list[Column]:
        return [F.col(f"_{part}_{column}").alias(f"{name}_{part}") for part in ("sum", "square", "low", "high")]

    both = parts.select(F.inline(F.array(*[
        F.struct(F.lit(a).alias("column_a"), F.lit(b).alias("column_b"),
                 F.when(~F.col(f"_no_{a}") & ~F.col(f"_no_{b}"), F.col("rows")).alias("rows"),
                 F.col(f"_product_{a}_{b}").alias("product"), *side(a, "a"), *side(b, "b")) for a, b in pairs])))
    present = F.col("rows").isNotNull()

    def total(name: str) -> Column:
        return F.sum(F.when(present, F.col(name)))

    n = F.sum("rows")
    shared = n * total("product") - total("a_sum") * total("b_sum")
    spread_a = n * total("a_square") - total("a_sum") * total("a_sum")
    spread_b = n * total("b_square") - total("b_sum") * total("b_sum")
    varies = [F.min(F.when(present, F.col(f"{s}_low"))) < F.max(F.when(present, F.col(f"{s}_high"))) for s in "ab"]
    ratio = F.try_divide(shared, F.sqrt(spread_a) * F.sqrt(spread_b))
    return (both.groupBy("column_a", "column_b")
            .agg(F.coalesce(n, F.lit(0)).alias("rows"),
                 F.when(varies[0] & varies[1], F.greatest(F.least(ratio, F.lit(1.0)), F.lit(-1.0))).alias("correlation")))
