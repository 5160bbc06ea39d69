"""Unit tests for the column functions."""

import random
from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, lit, lower, size

from pitchfeed.functions import fields, places, tags, text, times
from tests.support import evaluate, make_df, rows


@pytest.fixture
def check(spark):
    """Provide a helper that asserts a column function maps each key of a dict to its value."""

    def assert_outputs(column_fn, expected):
        assert (
            dict(zip(expected, evaluate(spark, column_fn("value"), list(expected))))
            == expected
        )

    return assert_outputs


def test_is_true_ignores_only_case_and_surrounding_spaces(check):
    check(
        fields.is_true,
        {
            "True": True,
            " TRUE ": True,
            "\ttrue": False,
            "yes": False,
            "": False,
            None: False,
        },
    )


def test_is_exactly_true_does_not_trim(check):
    check(fields.is_exactly_true, {"TRUE": True, " true": False, None: False})


def test_database_boolean_accepts_common_literals(check):
    check(
        fields.database_boolean,
        {"\tYes\n": True, "1": True, "off": False, "F": False, "2": None, "": None},
    )


def test_parse_count_accepts_digits_with_optional_zero_fraction(check):
    valid = {"0": 0, "012": 12, "12.0": 12, "9" * 15: 10**15 - 1}
    invalid = dict.fromkeys(
        [None, "", "-1", "1,204", "3.4K", "12.00", "12\n", " 12", "9" * 16, "١٢"]
    )
    check(fields.parse_count, valid | invalid)


def test_fingerprint_distinguishes_nulls_empty_strings_and_column_boundaries(spark):
    pairs_df = make_df(
        spark,
        [(None, ""), ("", None), ("", ""), ("a", "b"), ("ab", ""), ("null", "")],
        "a string, b string",
    )
    assert len(set(rows(pairs_df.select(fields.fingerprint("a", "b"))))) == 6


def test_parse_time_accepts_only_valid_timestamps_in_exact_format(check):
    valid = [
        "2022-05-01 10:00:00",
        "2020-02-29 23:59:59",
        "1969-12-31 23:59:59",
        "1582-10-10 00:00:00",
    ]
    invalid = [
        *[
            None,
            "",
            "2022-02-29 10:00:00",
            "2022-05-01 24:00:00",
            "2022-05-01 10:00:60",
            "2022-5-1 10:00:00",
        ],
        *[
            "2022-05-01T10:00:00",
            "2022-05-01 10:00:00.5",
            "2022-05-01 10:00:00+00:00",
            "2022-05-01 10:00:00\n",
        ],
    ]
    check(
        times.parse_time,
        {ts: datetime.fromisoformat(ts) for ts in valid} | dict.fromkeys(invalid),
    )
    check(
        lambda value: times.format_time(times.parse_time(value)),
        {ts: ts for ts in valid},
    )


def test_periods_days_and_weeks_are_in_utc(check):
    check(
        lambda value: times.period_start(times.parse_time(value), 10),
        {
            "2022-05-01 10:00:19": datetime(2022, 5, 1, 10, 0, 10),
            "1969-12-31 23:59:55": datetime(1969, 12, 31, 23, 59, 50),
        },
    )
    check(
        lambda value: times.start_of_week(times.to_utc_date(times.parse_time(value))),
        {
            "2022-05-01 23:59:59": date(2022, 4, 25),
            "2022-05-02 00:00:00": date(2022, 5, 2),
        },
    )


def test_city_of_matches_whole_words_and_prefers_delhi(check):
    delhi = [
        "Delhi",
        "NEW DELHI, India",
        "newdelhi",
        "new\n delhi",
        "Mumbai-Delhi",
        "Delhi🏏",
    ]
    mumbai = ["navi mumbai", "Mumbai, not old_delhi"]
    unmatched = [
        None,
        "",
        "mumbaikar",
        "old_delhi",
        "édelhi",
        "delhi6",
        "renewdelhi",
        "कmumbai",
    ]
    check(
        places.city_of,
        dict.fromkeys(delhi, "Delhi")
        | dict.fromkeys(mumbai, "Mumbai")
        | dict.fromkeys(unmatched),
    )


def test_has_whole_word_matches_term_literally(check):
    expected = {"in st. louis": True, "stx louis": False, "st. louisa": False}
    check(lambda value: places.has_whole_word(col(value), lit("st. louis")), expected)


def test_tag_list_parses_only_lists_of_quoted_strings(check):
    valid = {
        "[]": [],
        "['RCB', 'rcb', '']": ["RCB", "rcb", ""],
        "[ \"O'Neil\" ,\n'a, b', ]": ["O'Neil", "a, b"],
        r"""['it\'s', 'a\\', "q\"", 'b\n']""": ["it's", "a\\", 'q"', r"b\n"],
    }
    invalid = [
        None,
        "",
        "RCB",
        "['RCB'",
        "('a',)",
        "[None]",
        "[1, 'a']",
        "[,]",
        "['a' 'b']",
        "['a\nb']",
        "['a'] ",
    ]
    check(tags.tag_list, valid | dict.fromkeys(invalid))


def test_tag_list_parses_long_list_without_truncation(spark):
    long_list = str([f"tag{i}" for i in range(20_000)] + ["x" * 100_000])
    assert evaluate(
        spark, size(tags.tag_list("value")), [long_list, long_list[:-1]]
    ) == [20_001, None]


def test_tag_set_lowercases_and_deduplicates_without_trimming(check):
    check(
        tags.tag_set,
        {"['RCB', 'rcb', '', ' Rcb', 'É']": ["rcb", " rcb", "é"], "no list": None},
    )


def test_streaming_team_filter_is_stricter_than_batch_filter(check):
    matched_by_both = ["['RCB']", "[ArcBall]", "x [csk] y"]
    batch_only = ["RCB", "['rcb'", "('csk',)", "['a\nrcb']", "[] rcb"]
    unmatched = [None, "['MI']", "['r', 'cb']"]
    values = matched_by_both + batch_only + unmatched
    check(tags.names_any_team, {value: value not in unmatched for value in values})
    check(
        tags.names_team_in_brackets,
        {value: value in matched_by_both for value in values},
    )


def test_linear_time_bracket_filter_matches_reference_regex(spark):
    rng = random.Random(0)
    tokens = [
        "[",
        "]",
        "rcb",
        "CSK",
        "r",
        "cb",
        " ",
        "\n",
        "\r",
        "\r\n",
        "\x85",
        "\u2028",
    ]
    values = ["".join(rng.choices(tokens, k=rng.randrange(14))) for _ in range(20_000)]
    expected = evaluate(spark, lower("value").rlike(r"\[.*?(rcb|csk).*?\]"), values)
    assert sum(expected) > 100
    assert evaluate(spark, tags.names_team_in_brackets("value"), values) == expected


def test_team_class_assigns_one_class_per_post(check):
    check(
        tags.team_class,
        {
            "['RCB']": "RCB",
            "csk": "CSK",
            "['CSKvsRCB']": "both",
            "[]": "none",
            None: "none",
        },
    )


def test_team_tags_text_preserves_order_and_case_and_strips_apostrophes(check):
    check(
        tags.team_tags_text,
        {"['GoCSK', 'IPL', \"O'RCB\", 'GoCSK']": "[GoCSK, ORCB, GoCSK]", "rcb": None},
    )
    check(
        tags.salvaged_team_tags_text,
        {"[None, 'GoCSK', 'IP": "[GoCSK]", "#RCB #IPL #csk": "[RCB, csk]"},
    )


def test_mentions_excludes_email_addresses(check):
    check(
        text.mentions,
        {"@Asha, a@b.in (@b_2)@c é@d @": ["Asha", "b_2", "c", "d"], "@a@b": ["a"]},
    )


def test_retweet_prefix_must_match_exactly_and_is_stripped_once(check):
    check(
        text.is_retweet,
        {"RT @a: x": True, "RT @a:x": False, "rt @a: x": False, "RT @: x": False},
    )
    check(text.retweeted_text, {"RT @A: RT @b: x\ny": "RT @b: x\ny"})


def test_slogan_normalizes_case_and_ascii_whitespace(check):
    check(text.slogan, {" Go \t\n TEAM\r": "go team", "a\tb c": "a b c", "a b": "a b"})


def test_plain_words_excludes_urls_mentions_and_hashtags(check):
    check(
        text.plain_words,
        {
            "What a SIX @asha #RCB https://x.example/abc &amp; छक्का": [
                "what",
                "six",
                "छक्का",
            ]
        },
    )
