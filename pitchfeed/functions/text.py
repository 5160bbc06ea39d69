"""Extract mentions, retweet prefixes and words from post text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    rlike,
    startswith,
    trim,
)

_MENTION = r"@(?<![A-Za-z0-9_]@)([A-Za-z0-9_]+)"
_RETWEET_PREFIX = r"\ART @([A-Za-z0-9_]+): "
_MARKUP = r"https?://\S+|[@#]\S+|&\w+;"
_WORD = r"\p{L}[\p{L}\p{M}]{2,}"
# Matches any run of whitespace except a single space.
_IRREGULAR_WHITESPACE = r"\s(?:\s+|(?<! ))"


def mentions(text: Column | str = "text") -> Column:
    """Extract usernames from ``@name`` mentions, preserving case and ignoring email addresses."""
    return regexp_extract_all(text, lit(_MENTION), 1)


def has_retweet_prefix(text: Column | str = "text") -> Column:
    return startswith(text, lit("RT @"))


def is_retweet(text: Column | str = "text") -> Column:
    """Return whether the text starts with a complete ``RT @name: `` prefix."""
    return has_retweet_prefix(text) & rlike(text, lit(_RETWEET_PREFIX))


def retweeted_author(text: Column | str = "text") -> Column:
    return lower(regexp_extract(text, _RETWEET_PREFIX, 1))


def retweeted_text(text: Column | str = "text") -> Column:
    return regexp_replace(text, _RETWEET_PREFIX, "")


def slogan(text: Column | str = "text") -> Column:
    """Normalize text by lower-casing it, collapsing whitespace and trimming."""
    return trim(regexp_replace(lower(text), _IRREGULAR_WHITESPACE, " "))


def tokenize(text: Column | str = "text") -> Column:
    """Split text on whitespace into lower-cased tokens."""
    return regexp_extract_all(lower(text), lit(r"\S+"), 0)


def plain_words(text: Column | str = "text") -> Column:
    """Extract lower-cased words of three or more letters in any script, excluding URLs, mentions and hashtags."""
    return regexp_extract_all(regexp_replace(lower(text), _MARKUP, " "), lit(_WORD), 0)
