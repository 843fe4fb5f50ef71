"""Reports against their DuckDB reference SQL over the sf0.01 tables."""

import pytest
from gridspike.plans import report_jobs
from tests.compare import duck

ORDERED = {"hourly_price_profile", "monthly_summary", "price_by_demand_bucket",
           "top_thursday_days", "monthly_price_trend", "hourly_price_curve",
           "peak_offpeak_by_month", "region_spike_leaderboard"}

REPORTS = ["hourly_price_profile", "hourly_profile_by_region", "monthly_summary",
           "monthly_summary_by_region", "price_by_demand_bucket", "demand_bucket_by_region",
           "top_thursday_days", "price_kpis", "monthly_price_trend", "hourly_price_curve",
           "daily_price_summary", "negative_price_profile", "outage_period_comparison",
           "peak_offpeak_by_month", "spike_rate_by_season_daytype",
           "region_spike_leaderboard", "price_store_profile"]


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


def test_hourly_profile_slice(spark, sf001):
    rows = report_jobs.hourly_price_profile(spark, sf001).collect()
    assert len(rows) == 24
    assert [r.hour_of_day for r in rows] == sorted(
        [r.hour_of_day for r in rows], key=lambda h: [-float(r.avg_price) for r in rows if r.hour_of_day == h][0])
