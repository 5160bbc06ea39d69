"""Parse hashtags from list literals such as ``['RCB', 'MatchDay']`` and detect team mentions."""

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    concat,
    contains,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    rlike,
    transform,
    when,
)

# Built-in teams and their keywords, matched as substrings of the lower-cased hashtags.
TEAM_KEYWORDS = {"RCB": "rcb", "CSK": "csk"}
TEAMS = tuple(TEAM_KEYWORDS)
# The stream job also requires the keyword to be between brackets on one line. Checking a line's first bracket and
# the first keyword after it is sufficient, so atomic groups prevent backtracking and keep matching linear.
BRACKETED_TEAM_PATTERN = r"(?m)^(?>.*?\[)(?>.*?(?:rcb|csk)).*\]"

# Possessive quantifiers keep matching linear and avoid stack overflows on long lists.
_QUOTED = r"""'(?:[^'\\\n\r]++|\\[^\n\r])*+'|"(?:[^"\\\n\r]++|\\[^\n\r])*+\""""
_LIST = rf"\A\[\s*+(?:(?:{_QUOTED})\s*+(?:,\s*+|(?=\])))*+\]\z"
# These two patterns are applied to valid lists only.
_ELEMENT = r"""(?s)(['"])((?:[^'"\\]++|\\.|(?!\1)['"])*+)\1"""
_ESCAPE = r"""\\(['"\\])"""
_BARE_TAG = r"[\p{L}\p{M}\p{N}_]+"


def is_tag_list(hashtags: Column | str = "hashtags") -> Column:
    """Return whether the entire value is a bracketed list of quoted strings. A trailing comma is allowed."""
    return coalesce(rlike(hashtags, lit(_LIST)), lit(False))


def tag_list(hashtags: Column | str = "hashtags") -> Column:
    """Return the unescaped tags, preserving order and case, or null if the value is not a valid list."""
    raw_tags = regexp_extract_all(hashtags, lit(_ELEMENT), 2)
    unescaped_tags = transform(raw_tags, lambda tag: regexp_replace(tag, _ESCAPE, "$1"))
    tags = when(contains(hashtags, lit("\\")), unescaped_tags).otherwise(raw_tags)
    return when(is_tag_list(hashtags), tags)


def tag_set(hashtags: Column | str = "hashtags") -> Column:
    """Return the distinct, lower-cased, non-empty tags, or null if the value is not a valid list."""
    return array_remove(array_distinct(tag_list(lower(hashtags))), "")


def mentions_team(team: str, text: Column | str = "hashtags") -> Column:
    """Return whether the text contains the team's keyword as a case-insensitive substring. Never null."""
    return coalesce(lower(text).contains(TEAM_KEYWORDS[team]), lit(False))


def names_any_team(text: Column | str = "hashtags") -> Column:
    return reduce(or_, [mentions_team(team, text) for team in TEAMS])


def names_team_in_brackets(hashtags: Column | str = "hashtags") -> Column:
    return names_any_team(hashtags) & lower(hashtags).rlike(BRACKETED_TEAM_PATTERN)


def extract_teams(hashtags: Column | str = "hashtags") -> Column:
    """Return an array of the teams mentioned, or null if there are none."""
    has_rcb = mentions_team("RCB", hashtags)
    has_csk = mentions_team("CSK", hashtags)
    return (
        when(has_rcb & has_csk, lit(["RCB", "CSK"]))
        .when(has_rcb, lit(["RCB"]))
        .when(has_csk, lit(["CSK"]))
    )


def extract_single_team(hashtags: Column | str = "hashtags") -> Column:
    """Return the team if exactly one is mentioned, otherwise null."""
    has_rcb = mentions_team("RCB", hashtags)
    has_csk = mentions_team("CSK", hashtags)
    return when(has_rcb & ~has_csk, "RCB").when(has_csk & ~has_rcb, "CSK")


def team_class(hashtags: Column | str = "hashtags") -> Column:
    """Classify each post as exactly one of ``RCB``, ``CSK``, ``both`` or ``none``."""
    return coalesce(
        extract_single_team(hashtags),
        when(names_any_team(hashtags), "both"),
        lit("none"),
    )


def team_tags_text(hashtags: Column | str = "hashtags") -> Column:
    """Format the tags that mention a team for the team table: ``[RCB, GoCSK]``, with apostrophes removed."""
    return _team_tags_text(tag_list(hashtags))


def salvaged_team_tags_text(hashtags: Column | str = "hashtags") -> Column:
    """Format a malformed list like :func:`team_tags_text`, treating each word as a tag."""
    return _team_tags_text(regexp_extract_all(hashtags, lit(_BARE_TAG), 0))


def _team_tags_text(tags: Column) -> Column:
    team_tags = F.filter(tags, lambda tag: names_any_team(tag))
    return concat(lit("["), replace(array_join(team_tags, ", "), lit("'")), lit("]"))
