"""SQL fragments for the DuckDB reference queries that define each plan's expected output.

Each query is defined next to its plan and reads the input tables as views. The queries reimplement the rules as
simply as possible, ignoring scalability, so tests can validate each plan against an independent implementation.
"""

from pitchfeed.schemas import POST_FIELDS

FIELDS = ", ".join(POST_FIELDS)
TIME_FORMAT = "'%Y-%m-%d %H:%M:%S'"
WINDOW_START = "time_bucket(INTERVAL 10 SECOND, event_time)"
TEAM_TAGS_TEXT = "'[' || replace(array_to_string(team_tags, ', '), '''', '') || ']'"

_NON_WORD_CHAR = r"[^\pL\pN_]"
_QUOTED = r"""(?:''(?:[^''\\\n\r]|\\[^\n\r])*''|"(?:[^"\\\n\r]|\\[^\n\r])*")"""
_SPACE = r"[\t-\r ]*"


def parse_time(expr: str) -> str:
    parsed = f"try_strptime({expr}, {TIME_FORMAT})"
    matches_format = (
        rf"regexp_full_match({expr}, '\d{{4}}-.{{14}}') AND {expr} >= '0001'"
    )
    return f"CASE WHEN {matches_format} AND strftime({parsed}, {TIME_FORMAT}) = {expr} THEN {parsed} END"


def parse_count(expr: str) -> str:
    return rf"CASE WHEN regexp_full_match({expr}, '[0-9]{{1,15}}(\.0)?') THEN split_part({expr}, '.', 1)::BIGINT END"


def is_list(expr: str) -> str:
    elements = f"{_QUOTED}(?:{_SPACE},{_SPACE}{_QUOTED})*(?:{_SPACE},)?"
    return rf"coalesce(regexp_full_match({expr}, '\[{_SPACE}(?:{elements})?{_SPACE}\]'), false)"


def to_utc(expr: str) -> str:
    return f"make_timestamp(epoch_us({expr}))"


def with_derived_columns(source: str) -> str:
    """Add the derived columns used by the reference queries to ``source``, which must have the 13 post fields."""
    return rf"""(
SELECT *,
    list_distinct([lower(tag) FOR tag IN tags IF tag <> '']) AS tag_set,
    [tag FOR tag IN tags IF regexp_matches(lower(tag), 'rcb|csk')] AS team_tags,
    [team FOR team IN [if(rcb, 'RCB', NULL), if(csk, 'CSK', NULL)] IF team IS NOT NULL] AS teams,
    user_verified IS NOT NULL AND flag IS NULL AS bad_flag
FROM (
    SELECT *,
        coalesce(regexp_full_match(lower(user_verified), ' *true *'), false) AS verified,
        coalesce(lower(user_verified) = 'true', false) AS strictly_verified,
        CASE WHEN regexp_full_match(lower(user_verified), '{_SPACE}(true|t|yes|y|on|1){_SPACE}') THEN true
             WHEN regexp_full_match(lower(user_verified), '{_SPACE}(false|f|no|n|off|0){_SPACE}') THEN false
        END AS flag,
        {parse_time("date")} AS event_time,
        {parse_count("user_followers")} AS followers,
        CASE WHEN regexp_matches(lower(user_location), '(^|{_NON_WORD_CHAR})(new{_SPACE})?delhi($|{_NON_WORD_CHAR})')
             THEN 'Delhi'
             WHEN regexp_matches(lower(user_location), '(^|{_NON_WORD_CHAR})mumbai($|{_NON_WORD_CHAR})') THEN 'Mumbai'
        END AS city,
        coalesce(lower(hashtags) LIKE '%rcb%', false) AS rcb,
        coalesce(lower(hashtags) LIKE '%csk%', false) AS csk,
        coalesce(regexp_matches(lower(hashtags), '\[[^\n\r]*(rcb|csk)[^\n\r]*\]'), false) AS bracketed_team,
        CASE WHEN {is_list("hashtags")} THEN
            [regexp_replace(q[2:-2], '\\([''"\\])', '\1', 'g') FOR q IN regexp_extract_all(hashtags, '{_QUOTED}')]
        END AS tags
    FROM {source}))"""


def with_json_body(table: str) -> str:
    """Add a ``body`` column to the table's messages: the decoded payload if it is a JSON object, otherwise null."""
    return f"""(
SELECT * EXCLUDE (decoded) REPLACE ({to_utc("received_at")} AS received_at),
    CASE WHEN json_type(CASE WHEN json_valid(decoded) THEN decoded END) = 'OBJECT' THEN decoded END AS body
FROM (SELECT *, try(decode(payload)) AS decoded FROM {table}))"""


def extract_json_field(name: str) -> str:
    return (
        f"CASE WHEN (body -> '$.{name}')::VARCHAR <> 'NaN' THEN body ->> '$.{name}' END"
    )


def decode_messages(table: str) -> str:
    """Decode every message in the table, adding ``readable``, the 13 post fields and the derived columns."""
    fields = ", ".join(f"{extract_json_field(name)} AS {name}" for name in POST_FIELDS)
    return with_derived_columns(
        f"(SELECT *, body IS NOT NULL AS readable, {fields} FROM {with_json_body(table)})"
    )


_CELLS = ", ".join(
    f"nullif(cells[{index}], '') AS {name}" for index, name in enumerate(POST_FIELDS, 1)
)

ARCHIVE = with_derived_columns("tweets")
RAW_POSTS = f"(SELECT * FROM {decode_messages('raw_messages')} WHERE readable)"
TOPIC_POSTS = f"(SELECT * FROM {decode_messages('topic_messages')} WHERE readable)"
RECORDS = with_derived_columns(rf"""(
SELECT file_id, file_name, record_no, {_CELLS}
FROM (
    SELECT *, [if(cell LIKE '"%', replace(cell[2:-2], '""', '"'), cell)
               FOR cell IN regexp_extract_all(record || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS cells
    FROM (
        SELECT file_id, file_name, unnest(lines) AS record, generate_subscripts(lines, 1) - 1 AS record_no
        FROM (SELECT *, regexp_extract_all(content, '(?:"[^"]*"|[^"\r\n])+') AS lines FROM tweet_files))
    WHERE record_no > 0))""")
WINDOWS = f"""(
SELECT msg_id, received_at, {extract_json_field("start_time")} AS start_time, {extract_json_field("end_time")} AS end_time,
    CASE WHEN json_type(body, '$.count') LIKE '%BIGINT' THEN try_cast(body ->> '$.count' AS BIGINT) END AS count,
    CASE WHEN json_type(body, '$.usernames') = 'ARRAY' THEN body ->> '$.usernames[*]' END AS usernames
FROM {with_json_body("window_messages")} WHERE start_time IS NOT NULL)"""


def window_summaries(posts: str) -> str:
    """Build a query for the count and usernames of verified ``posts`` in each 10-second window."""
    return f"""
SELECT strftime({WINDOW_START}, {TIME_FORMAT}) AS start_time,
    strftime({WINDOW_START} + INTERVAL 10 SECOND, {TIME_FORMAT}) AS end_time,
    count(*) AS count,
    coalesce(list(user_name ORDER BY user_name) FILTER (user_name IS NOT NULL), []) AS usernames
FROM {posts} WHERE verified AND event_time IS NOT NULL GROUP BY 1, 2"""


def team_bursts(posts: str) -> str:
    """Build a query for each team's bursts of ``posts``.

    A burst is a run of consecutive windows, each with at least three posts and at least five times the mean count
    of its preceding 30 windows.
    """
    return f"""
WITH events AS (SELECT event_time, unnest(teams) AS team FROM {posts} WHERE event_time IS NOT NULL),
counted AS (SELECT team, {WINDOW_START} AS start, count(*) AS n FROM events GROUP BY ALL),
hot AS (
    SELECT * FROM counted
    QUALIFY n >= 3 AND 30 * n >= 5 * coalesce(sum(n) OVER (
        PARTITION BY team ORDER BY epoch(start) RANGE BETWEEN 300 PRECEDING AND 10 PRECEDING), 0)),
paced AS (SELECT *, epoch(start) - epoch(lag(start) OVER (PARTITION BY team ORDER BY start)) AS pause FROM hot),
runs AS (SELECT *, count(*) FILTER (pause > 10) OVER (PARTITION BY team ORDER BY start) AS run FROM paced)
SELECT team, min(start) AS burst_start, max(start) + INTERVAL 10 SECOND AS burst_end, sum(n)::BIGINT AS posts,
    max(n) AS peak_posts, first(start ORDER BY n DESC, start) AS peak_start
FROM runs GROUP BY team, run"""
