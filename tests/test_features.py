"""Per-row features and series windows against their DuckDB reference SQL."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from gridspike import reference_sql
from gridspike.functions import calendar as cal
from gridspike.operators import series
from gridspike.plans import feature_jobs
from tests.compare import assert_same, duck

QUERIES = ["calendar_features", "price_flags", "join_hourly_weather", "weather_coverage_by_month",
           "lag_and_rolling_price", "rolling_mean_excluding_current",
           "latest_scoreable_interval", "interval_at_or_latest", "interval_gaps",
           "spike_episodes", "split_summary", "extreme_temperature_prices",
           "temperature_band_prices", "input_correlations", "spike_episode_profile",
           "hourly_price_by_temperature_band"]


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


def test_feature_table_written_and_published(spark, sf001, con, tmp_path):
    df = feature_jobs.build_feature_table(spark, sf001, out_path=str(tmp_path / "features"))
    assert spark.table(feature_jobs.FEATURE_VIEW).count() == df.count()
    assert_same(df, con, reference_sql.load("gridspike.operators", "build_feature_table"))


def _one_series(spark, prices):
    rows = [(i + 1, "A", dt.datetime(2025, 6, 1) + dt.timedelta(minutes=5 * i + (60 if i >= 6 else 0)),
             None if p is None else Decimal(p)) for i, p in enumerate(prices)]
    return spark.createDataFrame(rows, "id long, region string, settlement_date timestamp_ntz, rrp decimal(10,2)")


@pytest.mark.parametrize("block_rows", [None, 13, 20, 1 << 16])
def test_lag_and_rolling_hand_case(spark, block_rows):
    prices = [10 * (i + 1) if i != 2 else None for i in range(14)]
    out = (series.lag_and_rolling(_one_series(spark, prices), block_rows=block_rows)
           .orderBy("settlement_date").collect())
    lag = [None if r.rrp_prev_interval is None else float(r.rrp_prev_interval) for r in out]
    assert lag[:4] == [None, 10, 20, None] and lag[11:] == [110, 120, 130]
    roll = [r.rrp_rolling_1hr for r in out]
    assert roll[:3] == [10, 15, 15]
    assert roll[3] == pytest.approx(23.333333, abs=1e-6)
    assert roll[11] == pytest.approx(68.181818, abs=1e-6)
    assert roll[12] == pytest.approx(79.090909, abs=1e-6)
    assert roll[13] == 90


def test_blocked_equals_plain_window(spark, sf001):
    base = spark.read.parquet(f"{sf001}/price_store.parquet").select(
        "id", "region", "settlement_date", "rrp")
    a = series.lag_and_rolling(base, block_rows=37)
    b = series.lag_and_rolling(base, block_rows=None)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize("zone", ["UTC", "Australia/Melbourne", "America/New_York"])
def test_calendar_ignores_session_zone(spark, zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([("2025-10-05 02:30:00",), ("2025-06-01 00:00:00",),
                                    ("2025-06-26 21:00:00",)], "s string").select(
            F.col("s").cast("timestamp_ntz").alias("t"))
        out = df.select(cal.hour_of_day("t").alias("h"), cal.floor_hour("t").alias("f"),
                        cal.year_month("t").alias("ym"), cal.day_type("t").alias("dt"),
                        cal.season("t").alias("se"), cal.peak_flag("t").alias("pk"),
                        cal.period_flag("t").alias("o"), cal.weekday_name("t").alias("wn")).collect()
        assert out[0].h == 2 and out[0].f == dt.datetime(2025, 10, 5, 2) and out[0].se == "spring"
        assert out[1].dt == "weekend" and out[1].se == "winter" and out[1].o == 1
        assert out[2].pk == 0 and out[2].wn == "Thursday" and out[2].ym == "2025-06"
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_latest_features_need_no_history(spark, sf001, tmp_path):
    latest = series.latest_scoreable(feature_jobs.features_frame(spark, sf001), tiebreak=())
    found = feature_jobs.latest_features(spark, sf001)
    assert found.exceptAll(latest).count() == 0 and found.count() == latest.count()
    # Made-up series: few rows a day, and the newest prices are missing.
    prices = [(i, r, dt.datetime(2025, 6, 1) + dt.timedelta(hours=7 * i), None if i % 9 == 0 or i > last else Decimal(i))
              for r, last in (("A", 99), ("B", 90), ("C", 60), ("D", 0)) for i in range(100)]
    frame = spark.createDataFrame(prices, "id long, region string, settlement_date timestamp_ntz, rrp decimal(10,2)")
    whole, recent = (series.latest_scoreable(series.lag_and_rolling(f)) for f in (frame, series.recent_rows(frame)))
    assert sorted(whole.drop("frame_rows").collect()) == sorted(recent.drop("frame_rows").collect()) and whole.count() == 3
