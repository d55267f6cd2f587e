"""Text and number parsing expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading/trailing ASCII white space: space, tab, line feed, carriage return,
# form feed and vertical tab.
_ASCII_SPACE = r"[ \t\n\r\f\x0B]"
# A decimal number: optional sign, digits with an optional fraction (or a bare
# fraction), and an optional exponent.
_DECIMAL = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"
# Unicode white space (the White_Space property) plus the byte-order mark,
# which typed input often carries at its start.
_UNICODE_SPACE = r"[\p{IsWhite_Space}\x{FEFF}]"


def strip_ascii_space(c: Column) -> Column:
    return F.regexp_replace(c, rf"^{_ASCII_SPACE}+|{_ASCII_SPACE}+\z", "")


def parse_score(c: Column) -> Column:
    """Read rating text as a FLOAT.

    Surrounding ASCII white space is ignored and an exponent is allowed; the
    text ``NaN`` reads as NaN. Anything else (words, units, empty text) gives
    null. There is no range check.
    """
    s = strip_ascii_space(c)
    return (
        F.when(s == F.lit("NaN"), F.lit(float("nan")).cast("float"))
        .when(s.rlike(_DECIMAL), s.try_cast("float"))
        .otherwise(F.lit(None).cast("float"))
    )


def is_blank_id(c: Column) -> Column:
    """True for a missing id: null or the empty string (padding is kept)."""
    return c.isNull() | (c == F.lit(""))


def strip_unicode_space(c: Column) -> Column:
    """Remove leading and trailing Unicode white space and byte-order marks;
    null when nothing remains. Inner text and case are kept."""
    s = F.regexp_replace(c, f"^{_UNICODE_SPACE}+|{_UNICODE_SPACE}+$", "")
    return F.when(s == F.lit(""), F.lit(None).cast("string")).otherwise(s)


def split_bucket(user: Column, product: Column, salt: str, modulus: int) -> Column:
    """Stable bucket of a user-product pair.

    The first 8 hexadecimal digits of MD5('<salt>|' + user + '|' + product),
    read as an unsigned integer, modulo ``modulus``. It depends only on the
    pair, never on row order, partitioning or run.
    """
    digest = F.md5(F.concat(F.lit(f"{salt}|"), user, F.lit("|"), product))
    return F.pmod(F.conv(F.substring(digest, 1, 8), 16, 10).cast("long"), F.lit(modulus)).cast("int")


# Epoch seconds of 0001-01-01 and 9999-12-31 23:59:59 UTC, the range of
# Spark's DATE and TIMESTAMP types.
MIN_EPOCH_SECONDS = -62135596800
MAX_EPOCH_SECONDS = 253402300799


def in_timestamp_range(epoch_seconds: Column) -> Column:
    return epoch_seconds.between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS)


def utc_day_of_seconds(epoch_seconds: Column) -> Column:
    """UTC calendar date of an epoch-seconds value, independent of session time
    zone; null outside the representable date range."""
    day = F.date_from_unix_date(F.floor(epoch_seconds / F.lit(86400)).cast("int"))
    return F.when(in_timestamp_range(epoch_seconds), day)


def utc_day_of_timestamp(ts: Column) -> Column:
    """UTC calendar date of a timestamp, independent of session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86400 * 1_000_000)).cast("int"))


def format_score_text(score: Column) -> Column:
    """Score with exactly two decimals, rounded half-up; 'N/A' when missing."""
    rounded = F.round(score.cast("double").cast("decimal(38,10)"), 2).cast("decimal(38,2)")
    return F.when(score.isNull(), F.lit("N/A")).otherwise(rounded.cast("string"))
