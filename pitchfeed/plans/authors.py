"""Reports on authors."""

from pyspark.sql import DataFrame, SparkSession

from pitchfeed.operators import authors
from pitchfeed.plans import sql
from pitchfeed.sources.tables import read_table

_AUTHORED_EVENTS_SQL = f"(SELECT * FROM {sql.ARCHIVE} WHERE user_name IS NOT NULL AND event_time IS NOT NULL)"


def author_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of each author's city and verified status."""
    return authors.status_periods(read_table(spark, data_dir, "tweets"))


AUTHOR_STATUS_HISTORY_SQL = f"""
WITH marked AS (
    SELECT user_name, event_time, row_id, coalesce(city, 'Other') AS place, verified,
        lag(verified) OVER history IS DISTINCT FROM verified OR lag(city) OVER history IS DISTINCT FROM city AS changed
    FROM {_AUTHORED_EVENTS_SQL} WINDOW history AS (PARTITION BY user_name ORDER BY event_time, row_id)),
numbered AS (
    SELECT *, count(*) FILTER (changed) OVER (PARTITION BY user_name ORDER BY event_time, row_id) AS version
    FROM marked)
SELECT user_name, version, place AS city, verified, min(event_time) AS valid_from,
    lead(min(event_time)) OVER (PARTITION BY user_name ORDER BY version) AS valid_to, count(*) AS posts
FROM numbered GROUP BY user_name, version, place, verified"""


def author_allegiance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which of the two teams each author posts about and how often they switch."""
    return authors.team_affinities(read_table(spark, data_dir, "tweets"))


AUTHOR_ALLEGIANCE_SQL = f"""
WITH posts AS (
    SELECT user_name, rcb, csk, lag(rcb) OVER (PARTITION BY user_name, rcb = csk ORDER BY row_id) AS rcb_before
    FROM {sql.ARCHIVE} WHERE user_name IS NOT NULL AND (rcb OR csk))
SELECT user_name, count(*) FILTER (NOT csk) AS rcb_only, count(*) FILTER (NOT rcb) AS csk_only,
    count(*) FILTER (rcb AND csk) AS both_teams,
    CASE WHEN rcb_only > csk_only THEN 'RCB' WHEN csk_only > rcb_only THEN 'CSK' ELSE 'split' END AS side,
    count(*) FILTER (rcb <> rcb_before) AS switches
FROM posts GROUP BY user_name"""


def top_verified_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each day's ten most active verified authors, with their share of verified posts."""
    return authors.most_active_verified(read_table(spark, data_dir, "tweets"))


TOP_VERIFIED_AUTHORS_SQL = f"""
WITH counted AS (
    SELECT day, user_name, count(*) AS posts, count(DISTINCT {sql.WINDOW_START}) AS active_windows,
        count(*) / sum(count(*)) OVER (PARTITION BY day) AS share
    FROM (SELECT *, event_time::DATE AS day FROM {sql.ARCHIVE} WHERE verified AND event_time IS NOT NULL)
    GROUP BY day, user_name)
SELECT day, row_number() OVER (PARTITION BY day ORDER BY posts DESC, user_name)::INT AS place,
    user_name, posts, active_windows, share
FROM counted WHERE user_name IS NOT NULL QUALIFY place <= 10"""


def follower_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change in each verified author's follower count over the season."""
    return authors.follower_changes(read_table(spark, data_dir, "tweets"))


FOLLOWER_GROWTH_SQL = f"""
SELECT user_name, first(followers ORDER BY event_time, row_id) AS first_followers,
    last(followers ORDER BY event_time, row_id) AS last_followers, max(followers) AS peak_followers,
    last_followers - first_followers AS gain,
    gain::DOUBLE * 86400 / nullif(date_diff('second', min(event_time), max(event_time)), 0) AS gain_per_day
FROM {_AUTHORED_EVENTS_SQL} WHERE followers IS NOT NULL GROUP BY user_name HAVING bool_or(verified)"""


def weekly_fan_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly cohort retention for the authors posting about each team."""
    return authors.fan_retention(read_table(spark, data_dir, "tweets"))


WEEKLY_FAN_RETENTION_SQL = f"""
WITH active AS (
    SELECT DISTINCT unnest(teams) AS team, user_name, date_trunc('week', event_time)::DATE AS week
    FROM {_AUTHORED_EVENTS_SQL}),
members AS (SELECT team, user_name, min(week) AS cohort_week FROM active GROUP BY ALL),
sizes AS (SELECT team, cohort_week, count(*) AS cohort_size FROM members GROUP BY ALL)
SELECT team, cohort_week, ((week - cohort_week) // 7)::INT AS weeks_later, count(*) AS active_authors,
    cohort_size, count(*) / cohort_size AS retention
FROM active JOIN members USING (team, user_name) JOIN sizes USING (team, cohort_week)
GROUP BY team, cohort_week, week, cohort_size"""


def shared_user_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find user names shared by multiple accounts, which per-author reports treat as a single author."""
    return authors.find_shared_names(read_table(spark, data_dir, "tweets"))


SHARED_USER_NAMES_SQL = f"""
WITH accounts AS (
    SELECT user_name, count(*) AS n FROM tweets
    WHERE user_name IS NOT NULL AND {sql.parse_time("user_created")} IS NOT NULL GROUP BY user_name, user_created)
SELECT user_name, count(*) AS accounts, sum(n)::BIGINT AS posts, max(n) / sum(n) AS main_account_share
FROM accounts GROUP BY user_name HAVING count(*) > 1"""


def rapid_posters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find authors with at least three posts within a minute, who can inflate a window's count on their own."""
    return authors.find_posting_bursts(read_table(spark, data_dir, "tweets"))


RAPID_POSTERS_SQL = f"""
WITH spans AS (
    SELECT user_name, event_time, count(*) OVER (
        PARTITION BY user_name ORDER BY event_time RANGE BETWEEN CURRENT ROW AND INTERVAL 59 SECOND FOLLOWING) AS n
    FROM {_AUTHORED_EVENTS_SQL})
SELECT user_name, count(*) AS posts, max(n) AS peak_posts, first(event_time ORDER BY n DESC, event_time) AS peak_start
FROM spans GROUP BY user_name HAVING peak_posts >= 3"""
