"""Spike models: training, saving, reloading, scoring, importances and class weights."""

import datetime as dt
import random
import threading

import pytest
from gridspike.operators import features as feat


@pytest.fixture(scope="module")
def planted(spark):
    """Made-up feature rows with a spike signal planted in demand."""
    rnd = random.Random(7)
    rows = []
    start = dt.datetime(2026, 4, 25)
    for i in range(3000):
        ts = start + dt.timedelta(minutes=5 * i)
        demand = rnd.uniform(3000, 9000)
        spike = 1 if demand > 7000 and rnd.random() < 0.9 else 0
        rows.append((ts, "A", demand, 100.0 + 400 * spike, ts.hour, ts.month,
                     "weekend" if ts.weekday() >= 5 else "weekday",
                     "autumn" if ts < dt.datetime(2026, 5, 1) else "winter",
                     int(17 <= ts.hour <= 20), 90.0, 95.0, 0, spike,
                     None if i % 50 == 0 else 15.0, 0))
    schema = ("settlement_date timestamp_ntz, region string, total_demand double, rrp double, "
              "hour_of_day int, month_num int, day_type string, season string, is_peak_hour int, "
              "rrp_prev_interval double, rrp_rolling_1hr double, is_known_outage_period int, "
              "is_spike int, temperature_2m double, is_temp_extreme int")
    return spark.createDataFrame(rows, schema)


def test_spike_ahead_looks_at_the_next_rows_only(spark):
    # Made-up series: spikes at rows 20 and 40 of 60, five minutes apart, ending after the cut.
    start = dt.datetime(2026, 4, 30, 21, 5)
    rows = [(region, start + dt.timedelta(minutes=5 * i), i, int(i in (20, 40))) for region in "AB" for i in range(60)]
    frame = spark.createDataFrame(rows, "region string, settlement_date timestamp_ntz, n int, is_spike int")
    found = {r.n: r for r in feat.with_spike_ahead(frame).where("region = 'A'").collect()}
    assert sorted(found) == list(range(48))
    assert [n for n in found if found[n].is_spike] == [n for n in found if any(n < s <= n + 12 for s in (20, 40))]
    cut = dt.datetime(2026, 5, 1)
    for n, row in found.items():
        last = start + dt.timedelta(minutes=5 * (n + 12))
        assert row.split == ("train" if last < cut else "test" if row.settlement_date >= cut else None)
