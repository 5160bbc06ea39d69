"""Message payload decoding and encoding. The malformed payloads are synthetic."""

import json
import math
import random

from pyspark.sql.functions import col

from pitchfeed.operators.messages import (
    decode,
    decode_routed,
    decode_windows,
    encode_routed_payload,
)
from pitchfeed.operators.windows import decode_verified_events
from pitchfeed.schemas import POST_FIELDS
from tests.support import archive, at, make_messages_df, make_timestamp, rows


def decode_texts(spark, payloads):
    return [
        row[1:]
        for row in rows(
            decode(make_messages_df(spark, payloads)), "msg_id", "readable", "text"
        )
    ]


def test_payload_must_be_a_single_valid_json_object(spark):
    invalid_payloads = [
        *[
            None,
            "",
            " ",
            "null",
            "12",
            "NaN",
            '"text"',
            "[]",
            '[{"text": "a"}]',
            '{"text": "a"',
            '{"text": "a"} x',
        ],
        *[
            '{"text": "a"},{}',
            '{"text": "a"}{}',
            '{"text": "a"}]',
            "{'text': 'a'}",
            '{"text": "a",}',
            "{text: 1}",
        ],
        *[
            '{"text": "a\nb"}',
            '{"text": "\\NaN"}',
            '{"text": Infinity}',
            '{"text": -NaN}',
            b'{"text": "\xff"}',
        ],
        '{"text": "a"}],"seal":0}',
    ]
    assert decode_texts(spark, invalid_payloads) == [(False, None)] * len(
        invalid_payloads
    )


def test_decode_preserves_literal_values(spark):
    expected = {
        "{}": None,
        ' {"text" : null}\n': None,
        '{"text": NaN}': None,
        '{"Text": "a", "other": {"text": "b"}}': None,
        '{"text": "NaN", "date": NaN}': "NaN",
        '{"text": "a \\": NaN, null"}': 'a ": NaN, null',
        '{"text": true}': "true",
        '{"text": 12}': "12",
        '{"text": 12.0}': "12.0",
        '{"text": -9999999.0 }': "-9999999.0",
        '{"text": 10000000.0}': "10000000.0",
        '{"text":12.00}': "12.00",
        '{"text": 12.0e0}': "12.0e0",
        '{"text": 12345678.50}': "12345678.50",
        '{"text": 1e3}': "1e3",
        '{"text": 99999999999999999999}': "99999999999999999999",
        '{"text": {"a": [1, "x"]}}': '{"a":[1,"x"]}',
        '{"text":{"date":1.5},"user_name":"NaN"}': '{"date":1.5}',
        '{"text": {"a": 12345678.0}}': '{"a":12345678.0}',
        '{"text": [-0, 1E+2, NaN, "1.50 \\"2\\""]}': '[-0,1E+2,null,"1.50 \\"2\\""]',
        '{"text": 1e999}': "1e999",
        '{"text": -1e-999}': "-1e-999",
        '{"text": -0}': "-0",
        '{"text": "\\u00e9\\ud83c\\udfcf\\/"}': "é🏏/",
    }
    assert decode_texts(spark, list(expected)) == [
        (True, text) for text in expected.values()
    ]


def test_decode_matches_json_module_on_random_payloads(spark):
    rng = random.Random(0)
    fragments = [
        '"',
        "\\",
        "NaN",
        " null",
        "1.50",
        '"text": 1.0',
        ":",
        ",",
        "}",
        "\n",
        "é",
        "🏏",
        "a",
        "\\uD83C",
    ]

    def random_value():
        text = "".join(rng.choices(fragments, k=rng.randrange(6)))
        if rng.random() < 0.15:
            return rng.choice(
                [
                    [random_value(), random_value()],
                    {rng.choice([text, *POST_FIELDS]): random_value()},
                ]
            )
        return rng.choice(
            [
                text,
                text,
                None,
                math.nan,
                True,
                rng.randrange(10**9),
                rng.randrange(10**9) / 4,
            ]
        )

    posts = [
        {name: random_value() for name in rng.sample(POST_FIELDS, rng.choice([1, 10]))}
        for _ in range(1000)
    ]
    payloads = [json.dumps(post, ensure_ascii=rng.random() < 0.5) for post in posts]

    def decode_with_stdlib(payload):
        values = map(
            json.loads(payload, parse_constant=lambda _: None).get, POST_FIELDS
        )
        encode_compact = json.JSONEncoder(
            ensure_ascii=False, separators=(",", ":")
        ).encode
        return tuple(
            value if isinstance(value, str | None) else encode_compact(value)
            for value in values
        )

    decoded = rows(decode(make_messages_df(spark, payloads)), "msg_id", *POST_FIELDS)
    assert [row[1:] for row in decoded] == [
        decode_with_stdlib(payload) for payload in payloads
    ]


def test_long_text_with_many_escapes_is_fully_decoded(spark):
    text = 'NaN "quoted" \\' * 20_000
    assert decode_texts(spark, [{"text": text, "date": math.nan}]) == [(True, text)]


def test_routed_messages_are_compact_and_omit_nulls(spark):
    posts = [
        {},
        {"text": '"\\/\n\x1fé', "user_name": "", "date": at("10:00:00")},
        {"date": "soon"},
    ]
    assert [
        row[1]
        for row in rows(archive(spark, posts).select("row_id", encode_routed_payload()))
    ] == [
        "{}",
        '{"user_name":"","date":"2022-05-01 10:00:00","text":"\\"\\\\/\\n\\u001Fé",'
        '"timestamp":"2022-05-01T10:00:00.000Z"}',
        '{"date":"soon"}',
    ]


def test_routed_messages_round_trip(spark):
    posts = archive(
        spark, [{"text": "NaN", "user_followers": "12.0", "date": at("10:00:00")}]
    )
    decoded = decode_routed(
        posts.select(encode_routed_payload().cast("binary").alias("payload"))
    )
    assert rows(decoded, *POST_FIELDS) == rows(posts, *POST_FIELDS)
    assert rows(decoded, "timestamp") == [(make_timestamp("10:00:00"),)]


def test_verified_posts_are_detected_regardless_of_flag_formatting(spark):
    flags = ["true", '" tRuE "', '"\\u0074rue"', "false", '"yes"']
    payloads = [
        f'{{"user_verified": {flag}, "date": "{at("10:00:00")}"}}' for flag in flags
    ]
    assert rows(
        decode_verified_events(make_messages_df(spark, payloads)), "msg_id"
    ) == [(1,), (2,), (3,)]


def test_window_fields_with_wrong_type_decode_to_null(spark):
    payloads = [
        {
            "start_time": "a",
            "count": 2,
            "usernames": ["y", "x", "y", 7, 12345678.0, [1e-07]],
        },
        {"start_time": "b", "count": 2.0, "usernames": []},
        {"start_time": "c", "count": 2**63, "usernames": "x"},
        '{"start_time": "d", "count": 1',
    ]
    windows = decode_windows(make_messages_df(spark, payloads)).orderBy(col("msg_id"))
    assert rows(windows, "start_time", "count", "usernames", ordered=True) == [
        ("a", 2, ["y", "x", "y", "7", "12345678.0", "[1e-07]"]),
        ("b", None, []),
        ("c", None, None),
        (None, None, None),
    ]
