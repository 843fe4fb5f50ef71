"""Strict parsers for landed text fields.

Landed price files carry stamps and numbers as text. These parsers accept only
the documented forms and never guess: a stamp is ``yyyy-MM-dd HH:mm:ss`` or
``yyyy/MM/dd HH:mm:ss`` naming a real calendar time; a number is a plain
decimal (optional minus, digits, optional point and digits). Everything is
built from regular expressions and ``try_cast``, so it runs inside whole-stage
code generation and a junk field thousands of characters long costs one regex.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STAMP_DASH = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
STAMP_SLASH = r"^[0-9]{4}/[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
HOUR_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}\z"
PLAIN_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?\z"

# Status codes of a parsed number field.
NUMBER_NULL = "null"
NUMBER_OK = "ok"
NUMBER_BAD = "bad"
NUMBER_OUT_OF_RANGE = "out_of_range"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_stamp(text) -> Column:
    """Text to TIMESTAMP_NTZ in either accepted form; NULL if not a real time."""
    t = _col(text)
    shaped = t.rlike(STAMP_DASH) | t.rlike(STAMP_SLASH)
    return F.when(shaped, F.translate(t, "/", "-").try_cast("timestamp_ntz"))


def parse_hour_text(text) -> Column:
    """``yyyy-MM-ddTHH:mm`` text to TIMESTAMP_NTZ; NULL if unreadable."""
    t = _col(text)
    iso = F.concat(F.regexp_replace(t, "T", " "), F.lit(":00"))
    return F.when(t.rlike(HOUR_TEXT), iso.try_cast("timestamp_ntz"))


def _rounded_plain_decimal(text: Column, scale: int, int_digits: int) -> Column:
    """Half-away-from-zero rounding of a plain decimal text, or NULL if too long.

    Half-away rounding to ``scale`` places depends only on the next digit, so
    the fraction is cut to ``scale + 1`` digits before the cast; the integer
    part loses its leading zeros and anything longer than ``int_digits + 1``
    digits is out of any range we accept.
    """
    sign = F.when(text.startswith("-"), F.lit("-")).otherwise(F.lit(""))
    int_part = F.regexp_extract(text, r"^-?0*([0-9]*)", 1)
    frac = F.regexp_extract(text, r"\.([0-9]+)\z", 1)
    frac_cut = F.rpad(F.substring(frac, 1, scale + 1), scale + 1, "0")
    int_text = F.when(int_part == F.lit(""), F.lit("0")).otherwise(int_part)
    fits = F.length(int_part) <= F.lit(int_digits + 1)
    exact = F.concat(sign, int_text, F.lit("."), frac_cut).cast(
        f"decimal({int_digits + 1 + scale + 1},{scale + 1})")
    return F.when(fits, F.round(exact, scale))


def number_status(text, precision: int = 10, scale: int = 2) -> Column:
    """``null``, ``ok``, ``bad`` (not a plain decimal) or ``out_of_range``."""
    t = _col(text)
    int_digits = precision - scale
    rounded = _rounded_plain_decimal(t, scale, int_digits)
    limit = F.lit(10 ** int_digits)
    return (F.when(t.isNull(), F.lit(NUMBER_NULL))
            .when(~t.rlike(PLAIN_DECIMAL), F.lit(NUMBER_BAD))
            .when(rounded.isNull() | (F.abs(rounded) >= limit), F.lit(NUMBER_OUT_OF_RANGE))
            .otherwise(F.lit(NUMBER_OK)))


def parse_decimal(text, precision: int = 10, scale: int = 2) -> Column:
    """Plain decimal text rounded half away from zero to DECIMAL(precision, scale).

    NULL when the text is NULL, not a plain decimal, or out of range.
    """
    t = _col(text)
    rounded = _rounded_plain_decimal(t, scale, precision - scale)
    ok = number_status(t, precision, scale) == F.lit(NUMBER_OK)
    return F.when(ok, rounded.cast(f"decimal({precision},{scale})"))


def with_parsed_number(df: DataFrame, text: str, value: str, status: str,
                       precision: int = 10, scale: int = 2) -> DataFrame:
    """Add ``value`` (:func:`parse_decimal`) and ``status`` (:func:`number_status`).

    Same results as the two column functions, but each regular expression runs
    once per row: the parts are computed in one projection and combined in the
    next. (The optimizer keeps projections apart when merging them would
    repeat an expensive expression.) A number that fits as it is written, as
    nearly all do, needs one expression and a cast; only others are taken apart.
    """
    int_digits = precision - scale
    p_fits = f"_{value}_fits"
    df = df.withColumn(p_fits, F.col(text).rlike(rf"^-?[0-9]{{1,{int_digits}}}(\.[0-9]{{1,{scale}}})?\z"))
    as_written = F.col(p_fits)
    t = F.when(~as_written, F.col(text))
    p_plain, p_int, p_frac = f"_{value}_plain", f"_{value}_int", f"_{value}_frac"
    p_round = f"_{value}_round"
    d = df.select("*",
                  t.rlike(PLAIN_DECIMAL).alias(p_plain),
                  F.regexp_extract(t, r"^-?0*([0-9]*)", 1).alias(p_int),
                  F.rpad(F.substring(F.regexp_extract(t, r"\.([0-9]+)\z", 1), 1, scale + 1),
                         scale + 1, "0").alias(p_frac))
    sign = F.when(t.startswith("-"), F.lit("-")).otherwise(F.lit(""))
    int_text = F.when(F.col(p_int) == F.lit(""), F.lit("0")).otherwise(F.col(p_int))
    exact = F.concat(sign, int_text, F.lit("."), F.col(p_frac)).cast(
        f"decimal({int_digits + 1 + scale + 1},{scale + 1})")
    fits = F.col(p_plain) & (F.length(F.col(p_int)) <= F.lit(int_digits + 1))
    d = d.withColumn(p_round, F.when(as_written, F.col(text).try_cast(f"decimal({precision},{scale})"))
                     .when(fits, F.round(exact, scale)))
    limit = F.lit(10 ** int_digits)
    st = (F.when(F.col(text).isNull(), F.lit(NUMBER_NULL))
          .when(as_written, F.lit(NUMBER_OK))
          .when(~F.col(p_plain), F.lit(NUMBER_BAD))
          .when(F.col(p_round).isNull() | (F.abs(F.col(p_round)) >= limit),
                F.lit(NUMBER_OUT_OF_RANGE))
          .otherwise(F.lit(NUMBER_OK)))
    d = d.withColumn(status, st)
    d = d.withColumn(value, F.when(F.col(status) == F.lit(NUMBER_OK),
                                   F.col(p_round).cast(f"decimal({precision},{scale})")))
    return d.drop(p_fits, p_plain, p_int, p_frac, p_round)
