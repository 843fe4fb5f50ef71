"""Streaming loads: increments, files split across increments, restarts and replays.

The landed lines are the sf0.01 table, delivered here as several files in
landing order so the stream sees many increments; the final stored table must
equal the batch load.
"""

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from gridspike.sources import tables
from gridspike.streaming.price_stream import PriceLandingStream

COLS = ["region", "settlement_date", "total_demand", "rrp", "period_type"]


def _deliver(spark, root, folder, parts, split_files=True):
    """Write the landed lines as ``parts`` files in landing order.

    With ``split_files`` the cut points ignore file boundaries, so the lines of
    some files arrive in two increments.
    """
    lines = tables.price_landing(spark, root)
    ranked = lines.withColumn("_r", F.percent_rank().over(
        Window.orderBy("landed_at", "batch_id", "line_no")))
    key = (F.floor(F.col("_r") * parts) if split_files
           else F.floor(F.percent_rank().over(Window.orderBy("landed_at")) * parts))
    ranked = ranked.withColumn("_part", F.least(key, F.lit(parts - 1)).cast("int"))
    for p in range(parts):
        (ranked.where(F.col("_part") == p).drop("_r", "_part")
         .coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"part-{p:03d}")))
    return [os.path.join(folder, f"part-{p:03d}") for p in range(parts)]


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_a_late_bad_line_takes_its_file_back(spark, tmp_path):
    # Made-up lines: file 1 lands first and wins both keys, until its last line turns out bad.
    def lines(*rows):
        return spark.createDataFrame([(b, n, "A", f"2026-03-01 00:{m}:00", "10", p, "TRADE", dt.datetime(2026, 3, day))
                                      for b, n, m, p, day in rows], tables.PRICE_LANDING)

    def prices():
        return {r.settlement_date.minute: int(r.rrp) for r in stream.published().collect()}

    stream = PriceLandingStream(spark, str(tmp_path / "state"), spark.createDataFrame([], tables.PRICE_STORE))
    stream.apply(lines((1, 1, "05", "400", 2), (1, 2, "10", "2", 2), (2, 1, "05", "500", 3), (3, 1, "15", "3", 4)), "e000000000000", flush=False)
    assert prices() == {5: 400, 10: 2}
    ids = {r.settlement_date: r.id for r in stream.stored().collect()}
    stream.apply(lines((1, 3, "20", "much", 2), (4, 1, "10", "7", 5)), "e000000000001", flush=False)
    assert prices() == {5: 500, 15: 3}
    stream.flush()
    assert prices() == {5: 500, 10: 7, 15: 3}
    assert {t: i for t, i in ((r.settlement_date, r.id) for r in stream.stored().collect()) if t in ids} == ids
