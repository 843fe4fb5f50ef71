"""Cases that ordinary tables do not hold: uneven stamps, unusable readings, folders as tables."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import functions as F

from gridspike.functions import parsing
from gridspike.operators import evaluate, series
from gridspike.plans import ingest_jobs
from gridspike.sources import tables


def test_line_breaks_are_no_part_of_numbers_and_stamps(spark):
    row = spark.range(1).select(
        parsing.parse_decimal(F.lit("12.50\n")), parsing.parse_stamp(F.lit("2025-06-01 00:05:00\n")),
        parsing.parse_decimal(F.lit("12.50")), parsing.parse_stamp(F.lit("2025-06-01 00:05:00"))).first()
    assert [value is None for value in row] == [True, True, False, False]


def test_spikes_at_uneven_stamps_are_separate_episodes(spark):
    start = dt.datetime(2025, 6, 1)
    at = lambda *minutes: [(i, "A", start + dt.timedelta(minutes=m), 400.0) for i, m in enumerate(minutes)]
    schema = "id long, region string, settlement_date timestamp_ntz, rrp decimal(10,2)"
    frame = lambda rows: spark.createDataFrame([(*r[:3], Decimal(400)) for r in rows], schema)
    assert series.spike_episodes(frame(at(0, 4, 10))).count() == 3
    assert [r.intervals for r in series.spike_episodes(frame(at(0, 5, 10))).collect()] == [3]


def test_auc_of_no_rows_counts_zero(spark):
    row = evaluate.roc_auc(spark.createDataFrame([], "label int, score double")).first()
    assert (row.positives, row.negatives, row.auc) == (0, 0, None)


def test_distinct_landed_intervals_are_exact(spark, sf001):
    valid = ingest_jobs._typed(spark, sf001).where("valid")
    want = {r.region: (r.n, r.d) for r in valid.groupBy("region").agg(
        F.count_distinct("batch_id", "line_no").alias("n"), F.count_distinct("settlement_date").alias("d")).collect()}
    got = {r.region: (r.lines, r.distinct_intervals) for r in ingest_jobs.distinct_landed_intervals(spark, sf001).collect()}
    assert got == want
