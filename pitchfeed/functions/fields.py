"""Parse a post's flags and counts into typed columns."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    btrim,
    lit,
    lower,
    rlike,
    sha2,
    substring_index,
    to_json,
    trim,
    unhex,
    when,
)

WHITE_SPACE = " \t\n\r\f\v"

# String literals accepted by a SQL boolean column.
TRUE_VALUES = ("true", "t", "yes", "y", "on", "1")
FALSE_VALUES = ("false", "f", "no", "n", "off", "0")

# Exports that passed through a float column write 12 as 12.0. Fifteen digits still fit a double exactly.
_COUNT_PATTERN = r"\A[0-9]{1,15}(?:\.0)?\z"


def is_true(flag: Column | str) -> Column:
    """Return whether the flag equals ``true``, ignoring case and surrounding spaces. Never null."""
    return lower(trim(flag)).eqNullSafe("true")


def is_exactly_true(flag: Column | str) -> Column:
    """Return whether the untrimmed flag equals ``true``, ignoring case (the verified consumer's stricter check)."""
    return lower(flag).eqNullSafe("true")


def is_verified() -> Column:
    return is_true("user_verified")


def database_boolean(flag: Column | str) -> Column:
    """Parse the flag as a SQL boolean, returning null for null or unrecognized values."""
    normalized = lower(btrim(flag, lit(WHITE_SPACE)))
    return when(normalized.isin(*TRUE_VALUES), True).when(
        normalized.isin(*FALSE_VALUES), False
    )


def parse_count(text: Column | str) -> Column:
    """Parse a follower, friend or favourite count; return null for values like ``-1``, ``1,204`` and ``3.4K``."""
    # Validating first is much cheaper than try_cast, which creates an exception for every invalid value.
    return when(
        rlike(text, lit(_COUNT_PATTERN)), substring_index(text, ".", 1).cast("long")
    )


def fingerprint(*cols: Column | str) -> Column:
    """Return a 32-byte SHA-256 hash of the columns, to shuffle or store in place of long strings.

    The encoding distinguishes nulls from empty strings and preserves column boundaries.
    """
    return unhex(sha2(to_json(array(*cols)), 256))
