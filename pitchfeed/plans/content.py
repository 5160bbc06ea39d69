"""Reports on hashtags and post text."""

from pyspark.sql import DataFrame, SparkSession

from pitchfeed.operators import hashtags, leanings, spread
from pitchfeed.plans import sql
from pitchfeed.sources.tables import read_table

_TAG_USES_SQL = f"SELECT row_id, user_name, city, event_time, unnest(tag_set) AS tag FROM {sql.ARCHIVE}"


def top_team_tags_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten team hashtags per day for Delhi and Mumbai."""
    return hashtags.rank_team_tags(read_table(spark, data_dir, "tweets"))


TOP_TEAM_TAGS_BY_CITY_SQL = f"""
WITH counted AS (
    SELECT event_time::DATE AS day, city, tag, count(*) AS posts, count(DISTINCT user_name) AS authors
    FROM ({_TAG_USES_SQL})
    WHERE city IS NOT NULL AND event_time IS NOT NULL AND regexp_matches(tag, 'rcb|csk') GROUP BY ALL)
SELECT day, city, row_number() OVER (PARTITION BY day, city ORDER BY posts DESC, tag)::INT AS place,
    tag, posts, authors
FROM counted QUALIFY place <= 10"""


def tag_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute co-occurrence counts and lift for hashtag pairs."""
    return hashtags.compute_tag_cooccurrence(read_table(spark, data_dir, "tweets"))


TAG_PAIRS_SQL = f"""
WITH uses AS (SELECT row_id, tag, count(*) OVER (PARTITION BY tag) AS tag_posts FROM ({_TAG_USES_SQL}))
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS posts, a.tag_posts AS posts_a, b.tag_posts AS posts_b,
    count(*) * (SELECT count(DISTINCT row_id) FROM uses) / (a.tag_posts * b.tag_posts) AS lift
FROM uses a JOIN uses b ON a.row_id = b.row_id AND a.tag < b.tag
GROUP BY a.tag, b.tag, a.tag_posts, b.tag_posts"""


def tag_team_leaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each hashtag's affinity to RCB and CSK, including hashtags that the team filter misses."""
    return leanings.compute_team_affinity(read_table(spark, data_dir, "tweets"))


TAG_TEAM_LEANING_SQL = f"""
WITH RECURSIVE uses AS MATERIALIZED ({_TAG_USES_SQL}),
neighbours AS MATERIALIZED (
    SELECT a.tag, b.tag AS other, count(*) AS weight
    FROM uses a JOIN uses b ON a.row_id = b.row_id AND a.tag <> b.tag GROUP BY ALL),
named AS (SELECT DISTINCT tag, contains(tag, 'rcb')::INT AS rcb, contains(tag, 'csk')::INT AS csk FROM uses),
scores AS (
    SELECT 0 AS step, tag, rcb + csk > 0 AS anchored,
        rcb / greatest(rcb + csk, 1) AS rcb_score, csk / greatest(rcb + csk, 1) AS csk_score
    FROM named
    UNION ALL
    SELECT own.step + 1, own.tag, own.anchored,
        coalesce(sum(weight * beside.rcb_score) / sum(weight), own.rcb_score),
        coalesce(sum(weight * beside.csk_score) / sum(weight), own.csk_score)
    FROM scores own
    LEFT JOIN neighbours ON neighbours.tag = if(own.anchored, NULL, own.tag)
    LEFT JOIN scores beside ON beside.tag = neighbours.other
    WHERE own.step < 10 GROUP BY own.step, own.tag, own.anchored, own.rcb_score, own.csk_score)
SELECT * EXCLUDE (step) FROM scores WHERE step = 10"""


def retweet_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match retweets to their original posts and count retweets and retweeters per original."""
    return spread.count_retweets_per_original(read_table(spark, data_dir, "tweets"))


RETWEET_REACH_SQL = f"""
WITH reach AS (
    SELECT lower(text[5:instr(text, ':') - 1]) AS original_author, text[instr(text, ':') + 2:] AS original_text,
        count(*) AS retweets, count(DISTINCT user_name) AS retweeters,
        count(*) FILTER (verified) AS verified_retweets
    FROM {sql.ARCHIVE} WHERE regexp_matches(text, '^RT @[A-Za-z0-9_]+: ') GROUP BY 1, 2)
SELECT *,
    (SELECT min(row_id) FROM tweets WHERE lower(user_name) = original_author AND text = original_text)
    AS original_row_id
FROM reach"""


def copied_text_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate non-retweet texts posted by several accounts, which inflate the team counts."""
    return spread.find_copied_texts(read_table(spark, data_dir, "tweets"))


COPIED_TEXT_CAMPAIGNS_SQL = rf"""
SELECT trim(regexp_replace(lower(text), '[\t-\r ]+', ' ', 'g'), ' ') AS slogan,
    count(DISTINCT user_name) AS authors, count(*) AS posts, count(*) FILTER (rcb OR csk) AS team_posts,
    min(row_id) AS first_row_id
FROM {sql.ARCHIVE} WHERE text NOT LIKE 'RT @%' AND slogan <> '' GROUP BY slogan HAVING authors >= 3"""
