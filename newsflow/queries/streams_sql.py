"""DuckDB queries for the expected output of the streams after they have processed an entire table."""

from newsflow.queries.shared_sql import (
    ARCHIVED,
    ARTICLES,
    LANDED,
    clean_keywords,
    daily_top_ten,
)

HOURLY_MESSAGE_COUNTS = f"""
WITH {ARTICLES}
SELECT date_trunc('hour', sent_at) AS hour_start, sum(deliveries)::BIGINT AS deliveries, count(*) AS messages,
    count(*) FILTER (NOT is_valid) AS invalid,
    count(*) FILTER (is_valid AND coalesce(author, '') = '') AS no_author,
    count(*) FILTER (is_valid AND coalesce(content, '') = '') AS no_content,
    count(*) FILTER (is_valid AND published_at IS NULL) AS bad_date
FROM dated GROUP BY hour_start"""

MESSAGES_WITH_REPLIES = """
SELECT m.seq, sent_at, r.seq IS NOT NULL AS answered, replied_at, category_reply, keyword_reply
FROM (SELECT DISTINCT seq, sent_at FROM topic_messages) m
LEFT JOIN model_replies r
    ON m.seq = r.seq AND replied_at BETWEEN sent_at - INTERVAL 1 MINUTE AND sent_at + INTERVAL 5 MINUTE"""

LANDED_DAILY_TOP_TEN = f"""
WITH {LANDED}, {daily_top_ten("landed")}
SELECT * FROM daily_top_ten"""

SLIDING_KEYWORD_COUNTS = f"""
WITH {LANDED},
on_time AS (
    SELECT written_at, unnest({clean_keywords("items")}) AS keyword FROM landed
    WHERE written_at BETWEEN landed_at - INTERVAL 24 HOUR AND landed_at + INTERVAL 1 HOUR)
SELECT window_start, keyword, count(*) AS files
FROM (SELECT date_trunc('hour', written_at) - to_hours(unnest(range(6))) AS window_start, keyword FROM on_time)
GROUP BY ALL HAVING files >= 2"""

KEYWORD_BURSTS = f"""
WITH {ARCHIVED},
moments AS (
    SELECT keyword, landed_at, count(*) AS n,
        landed_at > lag(landed_at) OVER (PARTITION BY keyword ORDER BY landed_at) + INTERVAL 6 HOUR AS after_gap
    FROM (SELECT landed_at, unnest({clean_keywords("items")}) AS keyword FROM archived) GROUP BY keyword, landed_at)
SELECT keyword, min(landed_at) AS started_at, max(landed_at) AS ended_at, sum(n)::BIGINT AS mentions
FROM (SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY keyword ORDER BY landed_at) AS burst FROM moments)
GROUP BY keyword, burst HAVING sum(n) >= 3"""
