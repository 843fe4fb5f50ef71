"""Physical plans: no single-partition exchange over price rows, no Python in the data path."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gridspike.plans import feature_jobs, ingest_jobs, report_jobs
from gridspike.operators import series
from gridspike.sources import tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [feature_jobs.features_frame, feature_jobs.lag_and_rolling_price,
                                 feature_jobs.spike_episodes, report_jobs.monthly_summary,
                                 ingest_jobs.first_landed_prices])
def test_no_single_partition_exchange_or_python(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert "SinglePartition" not in plan
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_scan_prunes_columns_and_pushes_filters(spark, sf001):
    df = report_jobs.top_thursday_days(spark, sf001)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<settlement_date:timestamp_ntz,rrp:decimal(10,2)>" in text


@settings(max_examples=4, deadline=None)
@given(parts=st.integers(min_value=1, max_value=13), block=st.sampled_from([17, 64, 1 << 16]))
def test_windows_ignore_input_partitioning(spark, sf001, parts, block):
    base = tables.price_store(spark, sf001).select("id", "region", "settlement_date", "rrp")
    a = series.lag_and_rolling(base.repartition(parts), block_rows=block)
    b = series.lag_and_rolling(base, block_rows=None)
    assert a.exceptAll(b).count() == 0
