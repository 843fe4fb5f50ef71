"""Typing, checking and merging landed price lines.

The landed table holds one row per delivered CSV data line, as text. The load
accepts a file (``batch_id``) only if every line is valid, collapses the
accepted lines to one row per (series, interval) with the first line in load
order winning, and inserts only keys the stored table lacks: the stored row
always wins, so a rerun inserts nothing.

Plan shape: typing is a narrow projection; file acceptance is a per-file
partial aggregate (one row per file) joined back, which the adaptive planner
broadcasts when it is small; the collapse is one shuffle on the
(series, interval) key, whose hash spreads a hot series over all tasks; the
anti-join against the stored table reuses that partitioning. Lines landed
twice are identical (same file, same line number), so nothing here has to
deduplicate them first: a minimum over load order and a distinct count ignore
copies.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridspike.functions import calendar as cal
from gridspike.functions import flags
from gridspike.functions import parsing as P
from gridspike.functions.numeric import mean_double

KEY = ("region", "settlement_date")
STORED_COLUMNS = ("id", "region", "settlement_date", "total_demand", "rrp", "period_type",
                  "created_at")
LOAD_ORDER = ("landed_at", "batch_id", "line_no")

# Reasons a landed line is invalid, in the order they are checked.
REASONS = ("missing_region", "bad_timestamp", "bad_demand", "demand_out_of_range",
           "bad_price", "price_out_of_range")


def type_lines(landing: DataFrame) -> DataFrame:
    """Add typed columns, ``valid``, the first failing ``reason`` and its ``raw_value``.

    One output row per input row: copies stay copies. Each field is parsed
    once per row (see :func:`parsing.with_parsed_number`).
    """
    d = landing.select("batch_id", "line_no", "landed_at", "region",
                       F.col("settlement_date").alias("settlement_text"),
                       F.col("total_demand").alias("_demand_text"),
                       F.col("rrp").alias("_price_text"), "period_type")
    d = d.withColumn("settlement_date", P.parse_stamp("settlement_text"))
    d = P.with_parsed_number(d, "_demand_text", "total_demand", "_demand_status")
    d = P.with_parsed_number(d, "_price_text", "rrp", "_price_status")
    demand_status, price_status = F.col("_demand_status"), F.col("_price_status")
    region_missing = F.col("region").isNull()
    stamp_bad = F.col("settlement_date").isNull()
    reason = (F.when(region_missing, F.lit(REASONS[0]))
              .when(stamp_bad, F.lit(REASONS[1]))
              .when(demand_status == P.NUMBER_BAD, F.lit(REASONS[2]))
              .when(demand_status == P.NUMBER_OUT_OF_RANGE, F.lit(REASONS[3]))
              .when(price_status == P.NUMBER_BAD, F.lit(REASONS[4]))
              .when(price_status == P.NUMBER_OUT_OF_RANGE, F.lit(REASONS[5])))
    d = d.withColumn("reason", reason)
    raw = (F.when(F.col("reason") == F.lit(REASONS[1]), F.col("settlement_text"))
           .when(F.col("reason").isin(REASONS[2], REASONS[3]), F.col("_demand_text"))
           .when(F.col("reason").isin(REASONS[4], REASONS[5]), F.col("_price_text")))
    return d.select(
        "batch_id", "line_no", "landed_at", "region", "settlement_text", "settlement_date",
        "total_demand", "rrp", "period_type", "reason", raw.alias("raw_value"),
        F.col("reason").isNull().alias("valid"))


def parse_price_lines(landing: DataFrame) -> DataFrame:
    """One typed row per distinct (batch_id, line_no), with ``valid``."""
    return (type_lines(landing)
            .dropDuplicates(["batch_id", "line_no"])
            .select("batch_id", "line_no", "region", "settlement_date", "total_demand", "rrp",
                    "period_type", "valid"))


def file_status(typed: DataFrame) -> DataFrame:
    """Per landed file: its landing time, line counts and whether the load accepts it."""
    return (typed.groupBy("batch_id")
            .agg(F.count(F.lit(1)).alias("landed_lines"),
                 F.count_distinct("line_no").alias("distinct_lines"),
                 F.count_distinct(F.when(~F.col("valid"), F.col("line_no"))).alias("bad_lines"),
                 F.min("landed_at").alias("file_landed_at"))
            .withColumn("accepted", F.col("bad_lines") == F.lit(0)))


def accepted_lines(typed: DataFrame) -> DataFrame:
    """Typed lines of accepted files (all their lines are valid).

    Validity is counted per file by an aggregate and joined back: a filter on
    ``valid`` would be pushed below the typing projection and re-evaluate the
    whole parse inside the scan.
    """
    good_files = (typed.groupBy("batch_id")
                  .agg(F.count_if(~F.col("valid")).alias("_bad"))
                  .where(F.col("_bad") == 0)
                  .select("batch_id"))
    return typed.join(good_files, "batch_id", "left_semi")


def _load_order():
    return F.struct(*[F.col(c) for c in LOAD_ORDER])


def first_landed(typed: DataFrame) -> DataFrame:
    """One row per key from accepted files: the first line in load order wins.

    ``lines`` counts landed rows with the key (copies included); ``versions``
    counts distinct (demand, price) pairs, a NULL being a value of its own.
    """
    winner = F.min(F.struct(*[F.col(c) for c in LOAD_ORDER],
                            "total_demand", "rrp", "period_type"))
    return (accepted_lines(typed)
            .groupBy(*KEY)
            .agg(winner.alias("_w"),
                 F.count(F.lit(1)).alias("lines"),
                 F.count_distinct(F.struct("total_demand", "rrp")).alias("versions"))
            .select(*KEY, "_w.total_demand", "_w.rrp", "_w.period_type", "_w.batch_id",
                    "_w.line_no", "_w.landed_at", "lines", "versions"))


def new_rows(first: DataFrame, stored: DataFrame) -> DataFrame:
    """Keys of ``first`` the stored table lacks (insert-if-absent)."""
    return first.join(stored.select(*KEY), list(KEY), "left_anti")


def id_offsets(lines: DataFrame) -> DataFrame:
    """(batch_id, id_offset): how many line numbers the files that landed earlier take up.

    A running total in two levels: over landing days, whose totals are few enough to add up
    in one place, and over the files of each day. ``lines`` is read twice and should be stored.
    """
    files = (lines.groupBy("batch_id")
             .agg(F.max("line_no").cast("long").alias("_span"), F.min("landed_at").alias("_landed"))
             .withColumn("_day", F.to_date("_landed")))
    days = files.groupBy("_day").agg(F.sum("_span").alias("n")).sort("_day").collect()
    starts = itertools.accumulate((d.n for d in days), initial=0)
    before_day = lines.sparkSession.createDataFrame(
        [(day._day, start) for day, start in zip(days, starts)], "_day date, _start bigint")
    in_day = (Window.partitionBy("_day").orderBy("_landed", "batch_id")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (files.withColumn("_end", F.sum("_span").over(in_day)).join(before_day, "_day")
            .select("batch_id", (F.col("_start") + F.col("_end") - F.col("_span")).alias("id_offset")))


def stamp_ids(rows: DataFrame, lines: DataFrame, last_id: int, loaded_at) -> DataFrame:
    """Give new rows ids above ``last_id``, and ``created_at``.

    ``id = last_id + line numbers of earlier landed files + line_no``. Each winning line is one
    (file, line), so ids are unique and deterministic: recomputing a lost task gives the same ids.
    """
    return (rows.join(id_offsets(lines), "batch_id")
            .withColumn("id", F.lit(last_id).cast("long") + F.col("id_offset")
                        + F.col("line_no").cast("long"))
            .withColumn("created_at", cal.ntz_literal(loaded_at) if loaded_at is not None
                        else F.localtimestamp())
            .drop("id_offset"))


def rows_to_insert(stored: DataFrame, typed: DataFrame, loaded_at) -> DataFrame:
    """Stored-table rows for the unseen keys of accepted landed files.

    ``typed`` holds the lines of :func:`type_lines` and should be a stored table. Only stored
    rows within the time span of the landed lines are compared.
    """
    span = typed.agg(F.min("settlement_date").alias("lo"), F.max("settlement_date").alias("hi")).first()
    if span.lo is None:
        return stored.select(*STORED_COLUMNS).limit(0)
    near = stored.where(F.col("settlement_date").between(cal.ntz_literal(span.lo), cal.ntz_literal(span.hi)))
    last_id = stored.agg(F.max("id")).first()[0] or 0
    return stamp_ids(new_rows(first_landed(typed), near), typed, last_id, loaded_at).select(*STORED_COLUMNS)


def price_line_violations(landing: DataFrame, batches: DataFrame,
                          typed: DataFrame | None = None) -> DataFrame:
    """Every distinct invalid line with its first failing check and raw text."""
    typed = type_lines(landing) if typed is None else typed
    bad = (typed.dropDuplicates(["batch_id", "line_no"])
           .where(~F.col("valid")))
    names = batches.select("batch_id", "file_name")
    return (bad.join(names, "batch_id", "left")
            .select("batch_id", "line_no", "file_name", "reason", "raw_value"))


def batch_quality_report(landing: DataFrame, batches: DataFrame) -> DataFrame:
    """Per delivered file: declared against landed lines, repeats, bad lines and status."""
    status = file_status(type_lines(landing))
    manifest = batches.select("batch_id", "file_name",
                              F.col("landed_at").alias("_m_landed"), "declared_lines")
    j = manifest.join(status, "batch_id", "full_outer")
    landed = F.coalesce(F.col("landed_lines"), F.lit(0)).cast("long")
    distinct = F.coalesce(F.col("distinct_lines"), F.lit(0)).cast("long")
    bad = F.coalesce(F.col("bad_lines"), F.lit(0)).cast("long")
    return j.select(
        "batch_id", "file_name",
        F.coalesce("_m_landed", "file_landed_at").alias("landed_at"),
        "declared_lines",
        landed.alias("landed_lines"),
        distinct.alias("distinct_lines"),
        (landed - distinct).alias("repeated_lines"),
        bad.alias("bad_lines"),
        F.when(landed == 0, F.lit("missing"))
         .when(bad > 0, F.lit("rejected"))
         .otherwise(F.lit("accepted")).alias("status"),
        F.when(F.col("declared_lines").isNotNull(),
               F.col("declared_lines") != distinct).alias("count_mismatch"),
    )


def ignored_revisions(first: DataFrame, stored: DataFrame) -> DataFrame:
    """Stored keys whose first landed values differ (NULL-safe) and were ignored."""
    s = stored.select(*KEY, F.col("total_demand").alias("stored_demand"),
                      F.col("rrp").alias("stored_rrp"))
    f = first.select(*KEY, F.col("total_demand").alias("landed_demand"),
                     F.col("rrp").alias("landed_rrp"), "batch_id")
    differ = (~F.col("stored_demand").eqNullSafe(F.col("landed_demand"))
              | ~F.col("stored_rrp").eqNullSafe(F.col("landed_rrp")))
    return (s.join(f, list(KEY)).where(differ)
            .select(*KEY, "stored_demand", "landed_demand", "stored_rrp", "landed_rrp", "batch_id"))


def conflicting_revisions(typed: DataFrame) -> DataFrame:
    """Keys whose accepted lines carry more than one (demand, price) pair.

    Sets are counted, not distinct values: those would send each line through the shuffle three times.
    """
    order = _load_order()
    return (accepted_lines(typed)
            .groupBy(*KEY)
            .agg(F.size(F.collect_set(F.struct("total_demand", "rrp"))).cast("long").alias("versions"),
                 F.size(F.collect_set("batch_id")).cast("long").alias("files"),
                 F.min_by("rrp", order).alias("first_rrp"),
                 F.max_by("rrp", order).alias("last_rrp"),
                 F.min("rrp").alias("min_rrp"),
                 F.max("rrp").alias("max_rrp"))
            .where(F.col("versions") > 1))


def file_latency(typed: DataFrame) -> DataFrame:
    """Per file: parsed-stamp range, landing time and delay after the last interval."""
    lines = (typed.dropDuplicates(["batch_id", "line_no"])
             .where(F.col("settlement_date").isNotNull()))
    return (lines.groupBy("batch_id")
            .agg(F.min("region").alias("region"),
                 F.count(F.lit(1)).alias("lines"),
                 F.min("settlement_date").alias("first_stamp"),
                 F.max("settlement_date").alias("last_stamp"),
                 F.min("landed_at").alias("landed_at"))
            .withColumn("delay_hours", cal.hours_between("last_stamp", "landed_at")))


def distinct_landed_intervals(typed: DataFrame) -> DataFrame:
    """Per series: distinct valid landed lines against the distinct intervals they cover."""
    per_interval = (typed.dropDuplicates(["batch_id", "line_no"]).where(F.col("valid"))
                    .groupBy("region", "settlement_date").agg(F.count(F.lit(1)).alias("_lines")))
    return (per_interval.groupBy("region")
            .agg(F.sum("_lines").alias("lines"), F.count(F.lit(1)).alias("distinct_intervals"))
            .withColumn("redundancy", (F.col("lines") / F.col("distinct_intervals")).cast("double")))


def rejected_file_losses(typed: DataFrame, batches: DataFrame, stored: DataFrame) -> DataFrame:
    """Per rejected file: the intervals on its valid lines that neither ``stored`` nor an accepted file has.

    ``only_here`` counts those that no other rejected file has either, ``missing_spikes`` those
    for which the file has a spike price.
    """
    rejected = file_status(typed).where("not accepted").select("batch_id", "bad_lines")
    # Per interval, one row for each rejected file and one, without a file, for all accepted ones.
    intervals = (typed.join(rejected.select("batch_id", F.col("batch_id").alias("_file")), "batch_id", "left")
                 .groupBy(*KEY, "_file", "valid").agg(F.max(flags.spike_flag("rrp")).alias("_spike")).where("valid"))
    missing = (intervals.groupBy(*KEY)
               .agg(F.count_if(F.col("_file").isNull()).alias("_accepted"),
                    F.collect_list(F.struct(F.col("_file").alias("batch_id"), "_spike")).alias("_files"))
               .where(F.col("_accepted") == 0)
               .join(stored.select(*KEY), list(KEY), "left_anti"))
    losses = (missing.select(F.size("_files").alias("_sharing"), F.inline("_files"))
              .groupBy("batch_id")
              .agg(F.count(F.lit(1)).alias("missing_intervals"),
                   F.count_if(F.col("_sharing") == 1).alias("only_here"),
                   F.sum("_spike").alias("missing_spikes")))
    return (rejected.join(losses, "batch_id", "left").join(batches.select("batch_id", "file_name"), "batch_id", "left")
            .select("batch_id", "file_name", "bad_lines",
                    *[F.coalesce(c, F.lit(0)).alias(c) for c in ("missing_intervals", "only_here", "missing_spikes")]))


def revision_impact_by_month(prices: DataFrame, typed: DataFrame) -> DataFrame:
    """Per series and month: how means and spikes of ``prices`` change if the newest landed price replaced each.

    Only accepted files and lines with a price count; a row without such a line keeps its price.
    """
    newest = (accepted_lines(typed).groupBy(*KEY)
              .agg(F.max_by("rrp", F.when(F.col("rrp").isNotNull(), _load_order())).alias("_newest")))
    newer = F.coalesce(F.col("_newest"), F.col("rrp"))
    is_spike, becomes_spike = flags.spike_flag("rrp"), flags.spike_flag("newest")
    return (prices.select(*KEY, "rrp").join(newest, list(KEY), "left").withColumn("newest", newer)
            .groupBy("region", cal.year_month("settlement_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(~F.col("newest").eqNullSafe(F.col("rrp"))).alias("revised"),
                 mean_double("rrp").alias("avg_price"),
                 mean_double("newest").alias("newest_avg_price"),
                 F.count_if(becomes_spike > is_spike).alias("spikes_gained"),
                 F.count_if(is_spike > becomes_spike).alias("spikes_lost")))
