"""Extract cities from free-text locations."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, lit, lower, replace, rlike, when

# Built-in cities and their regexes, applied to the lower-cased location. The first match wins.
CITY_PATTERNS = {"Delhi": r"(new\s*)?delhi", "Mumbai": r"mumbai"}
CITIES = tuple(CITY_PATTERNS)
OTHER_CITY = "Other"

# Use explicit word boundaries because \b handles non-ASCII text differently across Java versions.
_WORD_START = r"(?<![\p{L}\p{N}_])"
_WORD_END = r"(?![\p{L}\p{N}_])"


def city_of(location: Column | str = "user_location") -> Column:
    """Return ``Delhi`` or ``Mumbai`` on a whole-word match, otherwise null. Delhi takes precedence."""
    normalized = lower(location)
    # The substring check is much cheaper than the regex and short-circuits for most rows.
    return coalesce(
        *[
            when(
                normalized.contains(city.lower())
                & normalized.rlike(_WORD_START + pattern + _WORD_END),
                city,
            )
            for city, pattern in CITY_PATTERNS.items()
        ]
    )


def city_or_other(location: Column | str = "user_location") -> Column:
    return coalesce(city_of(location), lit(OTHER_CITY))


def names_city(location: Column | str = "user_location") -> Column:
    return city_of(location).isNotNull()


def has_whole_word(text: Column, term: Column) -> Column:
    """Return whether the literal ``term`` occurs with no adjacent letter, digit or underscore."""
    escaped_term = replace(term, lit(r"\E"), lit(r"\E\\E\Q"))
    return rlike(
        text, concat(lit(_WORD_START + r"\Q"), escaped_term, lit(r"\E" + _WORD_END))
    )
