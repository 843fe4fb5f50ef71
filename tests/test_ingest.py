"""Landed price lines and weather replies against their DuckDB reference SQL."""

import datetime as dt

import pytest
from gridspike.functions import parsing as P
from gridspike.operators import ingest
from tests.compare import duck

QUERIES = ["parse_price_lines", "price_line_violations", "batch_quality_report",
           "first_landed_prices", "ignored_price_revisions", "conflicting_revisions",
           "file_latency", "rejected_file_losses", "revision_impact_by_month", "explode_weather_payloads", "weather_payload_violations",
           "load_weather_payloads", "weather_revision_report", "weather_gaps"]


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


def test_number_and_stamp_parsing(spark):
    texts = ["300.004", "300.005", "-0.005", "12,5", "123456789.00", "1e12", "", "4 512.30",
             "00042.1", "99999999.994", "99999999.995", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    out = df.select(P.parse_decimal("t").alias("v"), P.number_status("t").alias("s")).collect()
    got = [(None if r.v is None else str(r.v), r.s) for r in out]
    assert got == [("300.00", "ok"), ("300.01", "ok"), ("-0.01", "ok"), (None, "bad"),
                   (None, "out_of_range"), (None, "bad"), (None, "bad"), (None, "bad"),
                   ("42.10", "ok"), ("99999999.99", "ok"), (None, "out_of_range"),
                   (None, "null")]
    stamps = ["2025-06-01 00:05:00", "2025/06/01 00:05:00", "2025-02-30 00:00:00",
              "31/05/2025 10:00:00", "2025-6-1 00:05:00", "N/A", ""]
    sd = spark.createDataFrame([(t,) for t in stamps], "t string")
    parsed = [r.v for r in sd.select(P.parse_stamp("t").alias("v")).collect()]
    assert [p is not None for p in parsed] == [True, True, False, False, False, False, False]


@pytest.fixture
def typed(spark):
    """Made-up lines: files 1 and 4 are sound, files 2 and 3 each have a bad price and share the interval 00:10."""
    lines = [(1, 1, "00:05", "50"), (2, 1, "00:05", "60"), (2, 2, "00:10", "400"), (2, 3, "00:15", "70"), (2, 4, "00:20", "x"),
             (3, 1, "00:10", "80"), (3, 2, "00:25", "x"), (4, 1, "00:05", "55")]
    return ingest.type_lines(spark.createDataFrame(
        [(b, n, dt.datetime(2026, 1, 2, b), "A", f"2026-01-01 {at}:00", "5000", price, "TRADE") for b, n, at, price in lines],
        "batch_id bigint, line_no int, landed_at timestamp_ntz, region string, settlement_date string, "
        "total_demand string, rrp string, period_type string"))


def test_conflicting_revisions_do_not_multiply_lines(typed):
    conflicts = ingest.conflicting_revisions(typed)
    assert [(r.versions, r.files) for r in conflicts.collect()] == [(2, 2)]
    assert "Expand" not in conflicts._jdf.queryExecution().optimizedPlan().toString()


def test_rejected_file_losses_read_the_lines_twice(spark, typed):
    names = spark.createDataFrame([(2, "two.csv")], "batch_id bigint, file_name string")
    losses = ingest.rejected_file_losses(typed, names, typed.select("region", "settlement_date").limit(0))
    assert {tuple(r) for r in losses.collect()} == {(2, "two.csv", 1, 2, 1, 1), (3, None, 1, 1, 0, 0)}
    # Once for the status of the files (needed at two places) and once for the intervals; the names are one more.
    assert losses._jdf.queryExecution().optimizedPlan().toString().count("LogicalRDD") <= 4


def test_numbers_parsed_together_equal_those_of_the_column_functions(spark):
    texts = ["1", "-1.005", "1.005", "-0.00", "00000000012.5", "12345678.99", "99999999.995", "99999999.994", "123456789",
             "-12345678.1", "0" * 40 + "7.125", "1" * 40, "1.", "-", ".5", "", " 1", "1\n", "+1", "1e3", "\u0663", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    together = P.with_parsed_number(df, "t", "v", "s").select("t", "v", "s")
    assert together.collect() == df.select("t", P.parse_decimal("t").alias("v"), P.number_status("t").alias("s")).collect()
