"""Small test tables of edge-case values. All posts and names are synthetic."""

import csv
import io
import json
import math
import random
from datetime import datetime, timedelta

import pyarrow.parquet as pq

from pitchfeed.schemas import GEO_TOPIC, POST_FIELDS, POST_TOPICS, VERIFIED_TOPIC
from pitchfeed.sources.tables import SCHEMAS
from tests.support import make_arrow_table

START = datetime(2022, 4, 24, 23, 50)
SKEWED_AUTHOR = "busy_one"

NAMES = [
    None,
    "",
    " ",
    "NaN",
    "null",
    "Asha",
    "asha",
    "ASHA",
    "o'neil",
    'say "hi"',
    "#first",
    "राहुल",
    "🏏",
    "ｚ",
    "b_2",
]
LOCATIONS = [
    *[
        None,
        "",
        "Delhi",
        "NEW\nDELHI",
        "newdelhi",
        "Mumbai / Delhi",
        "navi mumbai",
        "Mumbai🏏",
    ],
    *[
        "st. louis",
        "stX louis",
        "mumbaikar",
        "old_delhi",
        "édelhi",
        "delhi6",
        "Bombay",
        "Chennai, India",
        "a\\E(b",
    ],
]
FLAGS = [
    None,
    "",
    "True",
    "True",
    "true",
    " TRUE ",
    "\ttrue",
    "False",
    "False",
    "yes",
    "0",
    "unknown",
]
COUNTS = [
    None,
    "",
    "0",
    "7",
    "12.0",
    "250",
    "90000",
    "12.5",
    "-1",
    "1,204",
    "3.4K",
    "9" * 15,
    "9" * 20,
    "١٢",
]
BAD_DATES = [
    *[
        None,
        "",
        "yesterday",
        "2022-02-30 10:00:00",
        "2022-04-25 24:00:00",
        "2022-4-25 10:00:00",
    ],
    *[
        "2022-04-25 10:00:00+00:00",
        "2022-04-25 10:00:00.5",
        "2022-04-25T10:00:00",
        "2022-04-25 10:00:00\n",
    ],
]
TEXTS = [
    *[
        None,
        "",
        "  ",
        "Go team",
        "go   TEAM\n",
        "GO TEAM",
        "RT @Asha: Go team",
        "RT @asha: RT @b_2: x",
        "RT @: broken",
    ],
    *[
        'a, "b"\r\nc\\',
        'NaN, "x": NaN',
        "@asha @B_2 mail@host.in",
        "@busy_one/@nobody",
        "\x01\x1f /é🏏",
        "ends\r",
    ],
]
HASHTAGS = [
    *[
        None,
        "",
        "[]",
        "['RCB']",
        "['csk', 'IPL']",
        "['RCB', 'rcb', 'CSK', '']",
        "['MatchDay', 'IPL',]",
        "['ArcBall']",
    ],
    *[
        "[\"O'RCB\", 'it\\'s', 'a\\\\']",
        "[ 'Whistle' ,\n'MatchDay' ]",
        "['Whistle', 'CSK', 'CSKvsMI']",
    ],
    *["['MI', 'Paltan']", "['solo']"],
    *[
        "RCB no brackets",
        "['RCB'",
        "('csk',)",
        "[None, 'rcb']",
        "[1, 'csk']",
        "['a\nrcb']",
        "['rcb'] x",
        "['r', 'cb']",
    ],
]
BAD_PAYLOADS = [
    *[None, b"", b"null", b"[{}]", b'"text"', b"12"],
    *[b'{"text": "cut', b'{"text": "a"} x', b'{"text": "\xff"}'],
]
FILE_NAMES = [
    "plain.csv",
    "_hidden.csv",
    ".dot",
    "a b+c%20.csv",
    "x/y:z=1*?.csv",
    "मैच.csv",
    "",
    "plain.csv",
]
WATCH_TERMS = [
    *[
        ("city", "Delhi", "DELHI"),
        ("city", "Mumbai", "bombay"),
        ("city", "Mumbai", "mumbai"),
    ],
    *[("city", "Odd", "a\\E(b"), ("city", "St Louis", "st. louis")],
    *[("city", "Nowhere", None), ("city", "Empty", ""), ("city", "India", "india")],
    *[
        ("team", "RCB", "rcb"),
        ("team", "RCB", "RCB"),
        ("team", "CSK", "csk"),
        ("team", "CSK", "whistle"),
    ],
    *[("team", "MI", "mi"), ("team", "a/b=c", "ipl"), ("team", "", "solo")],
    *[("team", "None", "zzz"), ("team", "Null", None)],
]


def generate_tables(seed=1):
    """Generate rows for every table, with many duplicate posts and a third of the posts skewed to one author."""
    rng = random.Random(seed)
    posts = [_generate_post(rng, index) for index in range(500)]
    posts += [dict.fromkeys(POST_FIELDS)] * 2 + rng.choices(posts, k=60)
    pre_epoch_post = posts[0] | {
        "date": "1969-12-31 23:59:55",
        "user_verified": "True",
        "hashtags": "['RCB']",
    }
    return {
        "tweets": [
            post | {"row_id": 3 * index - 20}
            for index, post in enumerate([*posts, pre_epoch_post])
        ],
        "tweet_files": _generate_exports(rng, posts),
        "raw_messages": _messages(
            rng, [(None, post) for post in [pre_epoch_post, *posts]]
        ),
        "topic_messages": _messages(
            rng,
            [
                (topic, post)
                for post in posts
                for topic in rng.sample([*POST_TOPICS, "Other"], 2)
            ],
        ),
        "window_messages": _generate_window_messages(rng),
        "group_offsets": [
            *_generate_non_monotonic_commits(random.Random(seed)),
            (1, "verified_tweets_group", VERIFIED_TOPIC, 0, 90, START),
            (2, "verified_tweets_group", VERIFIED_TOPIC, 0, 40, START),
            (3, "verified_tweets_group", VERIFIED_TOPIC, 1, 10**6, START),
            (4, "verified_tweets_group", GEO_TOPIC, 2, 5, START),
            (5, "other_group", VERIFIED_TOPIC, 9, 5, START),
        ],
        "stored_geo_posts": [
            (
                row_id,
                rng.choice(NAMES[1:5]),
                rng.choice(TEXTS[1:6]),
                "Delhi",
                rng.choice([None, START]),
            )
            for row_id in rng.sample(range(-5, 400), 80)
        ],
        "batch_metrics": [(3, 1.5, None, 0.0, START), (9, None, None, None, None)],
        "watch_terms": [(index, *term) for index, term in enumerate(WATCH_TERMS)],
    }


def write_tables(output_dir, rows_by_table):
    """Write each table as two Parquet files with interleaved rows, and return the output directory."""
    for name, schema in SCHEMAS.items():
        (output_dir / f"{name}.parquet").mkdir()
        for part in (0, 1):
            rows = rows_by_table.get(name, [])[part::2]
            pq.write_table(
                make_arrow_table(rows[::-1], schema),
                output_dir / f"{name}.parquet" / f"{part}.parquet",
            )
    return str(output_dir)


def to_csv(records, line_terminator="\n"):
    """Serialize records as CSV with a header row. Records may have any number of fields."""
    lines = []
    for record in [POST_FIELDS, *records]:
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator="\r\n").writerow(record)
        lines.append(buffer.getvalue().removesuffix("\r\n") + line_terminator)
    return "".join(lines)


def _generate_post(rng, index):
    offset_seconds = rng.choice(
        [index * 2, index * 2, 600, 600 + rng.randrange(30), index * 1800, -400 * 86400]
    )
    valid_date = str(START + timedelta(seconds=offset_seconds))
    return {
        "user_name": SKEWED_AUTHOR if index % 3 == 0 else rng.choice(NAMES),
        "user_location": rng.choice(LOCATIONS),
        "user_description": rng.choice([None, "fan", "line\nbreak " * 40]),
        "user_created": rng.choice(
            [*BAD_DATES, "1970-01-01 00:00:00", "2012-02-29 23:59:59"]
        ),
        **{
            f"user_{name}": rng.choice(COUNTS)
            for name in ("followers", "friends", "favourites")
        },
        "user_verified": rng.choice(FLAGS),
        "date": rng.choice(BAD_DATES) if rng.random() < 0.1 else valid_date,
        "text": rng.choice(TEXTS),
        "hashtags": rng.choice(HASHTAGS),
        "source": rng.choice(["App", "app"]),
        "is_retweet": rng.choice(FLAGS),
    }


def _generate_exports(rng, posts):
    contents = ["", to_csv([])]
    while len(contents) < len(FILE_NAMES):
        sampled_posts = [
            post | {"user_followers": rng.choice(COUNTS)}
            for post in rng.choices(posts, k=40)
        ]
        sampled_posts += [_generate_post(rng, index) for index in range(15)]
        records = [
            [*post.values(), "extra"][: rng.choice([13, 13, 13, 14, 9])]
            for post in sampled_posts
        ]
        line_terminator = rng.choice(["\n", "\r\n"])
        content = to_csv([*records[:20], [], *records[20:]], line_terminator)
        contents.append(
            content.removesuffix(line_terminator) if len(contents) % 2 else content
        )
    return [
        (7 - index, name, content)
        for index, (name, content) in enumerate(zip(FILE_NAMES, contents[::-1]))
    ]


def _generate_payload(rng, post):
    if rng.random() < 0.08:
        return rng.choice(BAD_PAYLOADS)
    typed_values = {
        None: rng.choice([None, math.nan]),
        "True": True,
        "False": False,
        "7": 7,
        "12.0": 12.0,
    }
    fields = [
        (name, typed_values.get(value, value))
        for name, value in post.items()
        if rng.random() > 0.02
    ]
    fields += rng.choice(
        [[], [("lang", "en")], [("extra", {"text": "inner", "list": [1, None]})]]
    )
    rng.shuffle(fields)
    return json.dumps(dict(fields), ensure_ascii=rng.random() < 0.5).encode()


def _messages(rng, topics_and_posts):
    messages, offsets = [], {}
    for index, (topic, post) in enumerate(topics_and_posts):
        partition = rng.choice([0, 0, 0, 1, 2])
        offset = offsets[topic, partition] = offsets.get(
            (topic, partition), 10
        ) + rng.choice([1, 1, 1, 1, 4])
        messages.append(
            {
                "msg_id": 5 * index + 1,
                "topic": topic,
                "partition_no": partition,
                "msg_offset": offset,
                "received_at": START
                + timedelta(seconds=index * 3 + rng.choice([0, 0.25, 57, 58])),
                "payload": _generate_payload(rng, post),
            }
        )
    return messages


def _generate_non_monotonic_commits(rng):
    """Yield offset commits for a consumer group that rewinds as often as it advances."""
    for commit_id in range(10, 60):
        topic_partition_offset = (
            rng.choice(POST_TOPICS),
            rng.randrange(3),
            rng.randrange(400),
        )
        yield (
            commit_id,
            "wandering_group",
            *topic_partition_offset,
            START + timedelta(seconds=commit_id * 70.5),
        )


def _generate_window_messages(rng):
    def generate_window_payload():
        window = {
            "start_time": rng.choice(
                [None, "", "2022-04-25 10:00:00", "2022-04-25 10:00:10", "soon", 5]
            ),
            "end_time": rng.choice([None, "2022-04-25 10:00:10"]),
            "count": rng.choice([None, 3, 3, -1, 2**63 - 1, 2**63, 2.0, "4", math.nan]),
            "usernames": rng.choice(
                [None, [], ["b", "a", "b"], ["a", None, 7, "NaN"], "a", {}]
            ),
        }
        return (
            rng.choice(BAD_PAYLOADS)
            if rng.random() < 0.1
            else json.dumps(window).encode()
        )

    return [(2 * index, START, generate_window_payload()) for index in range(150)]
