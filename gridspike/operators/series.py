"""Row-ordered windows over many price series, without a one-task-per-series plan.

A window partitioned by series alone puts all rows of a series in one task; a
series holding a third of the data would then be one task over a third of the
data. The operators here number the rows of every series exactly and cheaply
(``row_number`` within each (series, day), plus a running total of the
per-day counts), cut each series into blocks of ``block_rows`` rows, and copy
the last ``lookback`` rows of each block into the next one. A window over
(series, block) then sees every row a row-based frame needs, so lag and
rolling means are exact across gaps in time, and no task holds more than
``block_rows + lookback`` rows.

Rows of one series with the same stamp are ordered by ``tiebreak`` columns.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from gridspike.functions import calendar as cal
from gridspike.functions import flags
from gridspike.functions.numeric import mean_double, mean_double_over

TS = "settlement_date"
PRICE = "rrp"
KEYS = ("region",)
TIEBREAK = ("id",)
DEFAULT_BLOCK_ROWS = 1 << 16
INTERVAL_SECONDS = 300

IDX = "_idx"


def with_series_index(df: DataFrame, keys: Sequence[str] = KEYS, ts: str = TS,
                      tiebreak: Sequence[str] = TIEBREAK,
                      counters: Mapping[str, Column] | None = None) -> DataFrame:
    """Add ``_idx``, the 1-based position of each row in its series.

    ``counters`` maps a name to a boolean column; for each, ``_<name>`` counts
    the rows up to and including this one where it holds. The only windows are
    per (series, day), bounded by a day's rows, and per series over one row per
    day.
    """
    counters = dict(counters or {})
    keys = list(keys)
    day = "_day"
    d = df.withColumn(day, F.to_date(ts))
    for name, cond in counters.items():
        d = d.withColumn(f"_c_{name}", F.when(cond, F.lit(1)).otherwise(F.lit(0)))
    in_day = Window.partitionBy(*keys, day).orderBy(ts, *tiebreak)
    running = in_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    d = d.withColumn("_pos", F.row_number().over(in_day))
    for name in counters:
        d = d.withColumn(f"_r_{name}", F.sum(f"_c_{name}").over(running))

    totals = d.groupBy(*keys, day).agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.sum(f"_c_{name}").alias(f"_n_{name}") for name in counters])
    before = Window.partitionBy(*keys).orderBy(day).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *keys, day,
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"),
        *[F.coalesce(F.sum(f"_n_{name}").over(before), F.lit(0)).alias(f"_off_{name}")
          for name in counters])
    d = d.join(offsets, [*keys, day])
    d = d.withColumn(IDX, (F.col("_off") + F.col("_pos")).cast("long"))
    for name in counters:
        d = d.withColumn(f"_{name}", (F.col(f"_off_{name}") + F.col(f"_r_{name}")).cast("long"))
    drop = [day, "_pos", "_off"] + [c for name in counters
                                     for c in (f"_c_{name}", f"_r_{name}", f"_off_{name}")]
    return d.drop(*drop)


def over_preceding_rows(df: DataFrame, build: Callable[[WindowSpec], Mapping[str, Column]],
                        lookback: int, keys: Sequence[str] = KEYS, ts: str = TS,
                        tiebreak: Sequence[str] = TIEBREAK,
                        block_rows: int | None = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Add the columns ``build(window)`` returns, for frames reaching ``lookback`` rows back.

    ``window`` is ordered by series position; frames built on it must not look
    more than ``lookback`` rows back or any row forward. ``block_rows=None``
    gives the plain window partitioned by series (one task per series).
    """
    keys = list(keys)
    if block_rows is None:
        w = Window.partitionBy(*keys).orderBy(ts, *tiebreak)
        cols = build(w)
        return df.select("*", *[c.alias(n) for n, c in cols.items()])
    if block_rows <= lookback:
        raise ValueError("block_rows must exceed lookback")
    d = with_series_index(df, keys, ts, tiebreak)
    blk = F.expr(f"({IDX} - 1) div {int(block_rows)}")
    tail = ((F.col(IDX) - 1) % F.lit(block_rows)) >= F.lit(block_rows - lookback)
    shifts = F.when(tail, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))
    d = (d.withColumn("_shift", F.explode(shifts))
          .withColumn("_blk", (blk + F.col("_shift")).cast("long")))
    w = Window.partitionBy(*keys, "_blk").orderBy(IDX)
    cols = build(w)
    out = d.select(*df.columns, "_shift", *[c.alias(n) for n, c in cols.items()])
    return out.where(F.col("_shift") == 0).drop("_shift")


def lag_and_rolling(prices: DataFrame, keys: Sequence[str] = KEYS, price: str = PRICE,
                    rows: int = 12, block_rows: int | None = DEFAULT_BLOCK_ROWS,
                    tiebreak: Sequence[str] = TIEBREAK) -> DataFrame:
    """Previous row's price and the mean of the current and ``rows - 1`` previous prices.

    Counted in rows of the series, so a gap in time never changes a value.
    Adds ``rrp_prev_interval``, ``rrp_rolling_1hr`` and ``frame_rows``.
    """
    def build(w: WindowSpec):
        frame = w.rowsBetween(-(rows - 1), Window.currentRow)
        return {
            "rrp_prev_interval": F.lag(price, 1).over(w),
            "rrp_rolling_1hr": mean_double_over(price, frame),
            "frame_rows": F.count(F.lit(1)).over(frame).cast("int"),
        }
    return over_preceding_rows(prices, build, rows - 1, keys, TS, tiebreak, block_rows)


def rolling_excluding_current(prices: DataFrame, keys: Sequence[str] = KEYS, price: str = PRICE,
                              rows: int = 12, block_rows: int | None = DEFAULT_BLOCK_ROWS,
                              tiebreak: Sequence[str] = TIEBREAK) -> DataFrame:
    """Mean of the ``rows`` previous prices, leaving out the current (labelled) row."""
    def build(w: WindowSpec):
        frame = w.rowsBetween(-rows, -1)
        return {
            "prev_rows": F.count(F.lit(1)).over(frame).cast("int"),
            "rrp_rolling_prev": mean_double_over(price, frame),
        }
    return over_preceding_rows(prices, build, rows, keys, TS, tiebreak, block_rows)


def recent_rows(prices: DataFrame, rows: int = 12, keys: Sequence[str] = KEYS, ts: str = TS,
                price: str = PRICE) -> DataFrame:
    """The newest days of each series, enough for the ``rows``-row window of its newest scoreable row.

    That row follows a known price, so it lies on or after the second newest day with prices.
    Days are chosen by their row counts; the only window runs over one row per series and day.
    """
    keys = list(keys)
    days = (prices.groupBy(*keys, F.to_date(ts).alias("_day"))
            .agg(F.count(F.lit(1)).alias("_rows"), F.max(F.when(F.col(price).isNotNull(), 1).otherwise(0)).alias("_priced")))
    newest_first = Window.partitionBy(*keys).orderBy(F.desc("_day"))
    days = days.withColumn("_priced_days", F.sum("_priced").over(newest_first.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    counted = F.sum(F.when(F.col("_priced_days") >= 2, F.col("_rows")).otherwise(0))
    newer = F.coalesce(counted.over(newest_first.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    chosen = days.withColumn("_newer", newer).where(F.col("_newer") < rows).select(*keys, "_day")
    return prices.withColumn("_day", F.to_date(ts)).join(chosen, [*keys, "_day"], "left_semi").drop("_day")


def latest_scoreable(features: DataFrame, keys: Sequence[str] = KEYS, ts: str = TS,
                     tiebreak: Sequence[str] = TIEBREAK) -> DataFrame:
    """Per series, the newest row whose previous price is known.

    A ``max_by`` aggregate: partial per task, so a hot series costs one row of
    shuffle per task, never a sort of the series.
    """
    cols = [c for c in features.columns if c not in keys]
    order = F.struct(*[F.col(c) for c in (ts, *tiebreak)])
    return (features
            .where(F.col("rrp_prev_interval").isNotNull())
            .groupBy(*keys)
            .agg(F.max_by(F.struct(*cols), order).alias("_r"))
            .select(*keys, "_r.*"))


def row_at_or_latest(features: DataFrame, at, keys: Sequence[str] = KEYS, ts: str = TS,
                     tiebreak: Sequence[str] = TIEBREAK) -> DataFrame:
    """Per series, the row stamped exactly ``at``, or else its newest scoreable row.

    Adds ``picked``: ``at`` or ``latest``.
    """
    stamp = cal.ntz_literal(at)
    exact = features.where(F.col(ts) == stamp).withColumn("picked", F.lit("at"))
    latest = latest_scoreable(features, keys, ts, tiebreak).withColumn("picked", F.lit("latest"))
    both = exact.unionByName(latest.select(*exact.columns))
    cols = [c for c in exact.columns if c not in keys]
    pref = F.struct((F.col("picked") == F.lit("at")).alias("a"),
                    *[F.col(c) for c in (ts, *tiebreak)])
    return (both.groupBy(*keys)
            .agg(F.max_by(F.struct(*cols), pref).alias("_r"))
            .select(*keys, "_r.*"))


def interval_gaps(prices: DataFrame, keys: Sequence[str] = KEYS, ts: str = TS,
                  step_seconds: int = INTERVAL_SECONDS,
                  block_rows: int | None = DEFAULT_BLOCK_ROWS,
                  tiebreak: Sequence[str] = TIEBREAK) -> DataFrame:
    """One row per run of missing intervals between consecutive stamps of a series."""
    def build(w: WindowSpec):
        return {"_prev_ts": F.lag(ts, 1).over(w)}
    d = over_preceding_rows(prices.select(*keys, ts, *tiebreak), build, 1, keys, ts,
                            tiebreak, block_rows)
    secs = cal.epoch_seconds(ts) - cal.epoch_seconds("_prev_ts")
    step = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(step_seconds))
    return (d.where(secs > F.lit(step_seconds))
            .select(*keys,
                    (F.col("_prev_ts") + step).alias("gap_start"),
                    (F.col(ts) - step).alias("gap_end"),
                    (F.floor(secs / F.lit(step_seconds)) - 1).cast("long").alias("missing")))


def spike_episodes(prices: DataFrame, keys: Sequence[str] = KEYS, ts: str = TS,
                   price: str = PRICE, threshold: float = flags.SPIKE_PRICE,
                   step_seconds: int = INTERVAL_SECONDS,
                   tiebreak: Sequence[str] = TIEBREAK) -> DataFrame:
    """Maximal runs of spike rows, each exactly one interval after the row before it.

    A row starts a run unless the row before it is a spike one interval earlier.
    Counting the starts so far numbers the runs, so no unbounded window over a
    series is needed.
    """
    def build(w: WindowSpec):
        return {"_prev_ts": F.lag(ts, 1).over(w), "_prev_price": F.lag(price, 1).over(w)}
    d = over_preceding_rows(prices.select(*keys, ts, price, *tiebreak), build, 1, keys, ts, tiebreak)
    is_spike = F.col(price) > F.lit(threshold)
    follows = ((F.col("_prev_price") > F.lit(threshold))
               & (cal.epoch_seconds(ts) - cal.epoch_seconds("_prev_ts") == F.lit(step_seconds)))
    d = with_series_index(d, keys, ts, tiebreak,
                          counters={"starts": is_spike & ~F.coalesce(follows, F.lit(False))})
    return (d.where(is_spike)
            .groupBy(*keys, "_starts")
            .agg(F.min(ts).alias("episode_start"),
                 F.max(ts).alias("episode_end"),
                 F.count(F.lit(1)).alias("intervals"),
                 F.max(price).alias("max_rrp"),
                 mean_double(price).alias("avg_rrp"))
            .drop("_starts"))


def episode_profile(episodes: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Per series and season of the episode start: count and length of spike episodes."""
    length = F.col("intervals")
    return (episodes
            .groupBy(*keys, cal.season("episode_start").alias("season"))
            .agg(F.count(F.lit(1)).alias("episodes"),
                 F.sum(length).cast("long").alias("spike_intervals"),
                 F.avg(length.cast("double")).alias("avg_intervals"),
                 F.max(length).alias("max_intervals"),
                 F.count_if(length >= F.lit(3)).alias("episodes_3_plus")))
