"""Expressions over log times: parsing, shards and time buckets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from logweave.functions.digits import ALL_DIGITS, ASCII_EQUIVALENTS, NON_ASCII_DIGITS, code_point_ranges

# A whole line that is an optional sign and one or more decimal digits, nothing else: no white
# space, point, exponent, separator or prefix. \A and \z anchor at the very start and end (a
# plain $ would also match before a final line break). The digit class is written as ranges
# (each script's digits are contiguous), which Java's regex engine tests far faster than a
# class of single characters.
ASCII_TIME_SPELLING = r"\A[+-]?[0-9]+\z"
TIME_SPELLING = (
    r"\A[+-]?["
    + "".join(f"\\x{{{lo:X}}}-\\x{{{hi:X}}}" for lo, hi in code_point_ranges(ALL_DIGITS))
    + r"]+\z"
)

# The largest number of distinct times one bucket of time_bucket can hold is 2**TIME_BUCKET_BITS,
# and a 32-bit time falls into one of 2**(32 - TIME_BUCKET_BITS) buckets.
TIME_BUCKET_BITS = 16


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_time(value) -> Column:
    """The INT time a raw line spells, or NULL when the line is not a 32-bit integer.

    Accepts a sign, leading zeros and non-ASCII decimal digits; rejects NULL, padding and
    anything outside [-2147483648, 2147483647]. Plain ASCII spellings take the first branch;
    only the remaining lines are matched against all decimal digits and translated.
    """
    v = _col(value)
    ascii_digits = F.translate(v, NON_ASCII_DIGITS, ASCII_EQUIVALENTS)
    return F.when(v.rlike(ASCII_TIME_SPELLING), v.try_cast("int")).when(
        v.rlike(TIME_SPELLING), ascii_digits.try_cast("int")
    )


def is_time(value) -> Column:
    """TRUE when the line is a valid time (see parse_time), FALSE otherwise, never NULL."""
    return parse_time(value).isNotNull()


def time_of_valid(value) -> Column:
    """The INT time of a line already known to be valid, without re-running the checks.

    Used after filtering on is_time, so a query evaluates the spelling checks once per row:
    Catalyst would otherwise copy a parsed column into the filter below it and parse twice.
    """
    v = _col(value)
    return F.coalesce(v.try_cast("int"), F.translate(v, NON_ASCII_DIGITS, ASCII_EQUIVALENTS).try_cast("int"))


def parse_time_or_fail(value) -> Column:
    """As parse_time, but a line that does not parse fails the query instead of giving NULL."""
    v = _col(value)
    return F.coalesce(
        parse_time(v),
        F.raise_error(
            F.concat(F.lit("not a 32-bit log time: "), F.coalesce(v, F.lit("NULL")))
        ),
    )


def shard_of(t, num_shards: int = 4) -> Column:
    """Hash shard of a time: (t AND 0x7FFFFFFF) mod num_shards, i.e. (t + 2^31) mod n for t < 0."""
    return (_col(t).bitwiseAND(F.lit(0x7FFFFFFF)) % F.lit(num_shards)).cast("int")


def time_bucket(t, bits: int = TIME_BUCKET_BITS) -> Column:
    """Range bucket of a time: its high bits. Monotone in t and bounded in count."""
    return F.shiftright(_col(t), bits)


def minutes_since(ts, anchor: str) -> Column:
    """Whole minutes from the TIMESTAMP_NTZ ``anchor`` to ``ts``, rounded down, as INT."""
    micros = F.timestamp_diff("MICROSECOND", F.lit(anchor).cast("timestamp_ntz"), _col(ts))
    minute = F.lit(60_000_000)
    return ((micros - F.pmod(micros, minute)) / minute).cast("int")
