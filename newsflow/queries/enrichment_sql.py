"""DuckDB reference SQL for the enrichment queries."""

from newsflow.queries.shared_sql import (
    LEXICON_SCORES,
    is_valid_vector,
    model_input,
    parse_category_reply,
    strip,
    term_counts,
    words,
)
from newsflow.rules import UNCLASSIFIED

WORD_LIMITED_INPUTS = f"""
SELECT id, len({words("content")})::INT AS tokens, tokens > 5000 AS truncated, {model_input("content")} AS model_input
FROM article_store"""

LEXICON_CATEGORIES = f"""
WITH {LEXICON_SCORES}
SELECT id, coalesce(s.category, '{UNCLASSIFIED}') AS category, coalesce(score, 0) AS score
FROM article_store LEFT JOIN lexicon_scores s USING (id)"""

FREQUENT_KEYWORDS = f"""
WITH {term_counts("article_store", "id")}
SELECT id, row_number() OVER (PARTITION BY id ORDER BY occurrences DESC, term)::INT AS rank,
    term AS keyword, occurrences
FROM term_counts QUALIFY rank <= 5"""

TFIDF_KEYWORDS = f"""
WITH {term_counts("article_store", "id")},
scored AS (
    SELECT id, term,
        occurrences * (1 + ln((1 + (SELECT count(*) FROM article_store)) / (1 + count(*) OVER (PARTITION BY term))))
            AS score
    FROM term_counts)
SELECT id, row_number() OVER (PARTITION BY id ORDER BY score DESC, term)::INT AS rank, term AS keyword, score
FROM scored QUALIFY rank <= 5"""

HASHED_EMBEDDINGS = f"""
WITH {term_counts("article_store", "id")},
sums AS (
    SELECT id, (('0x' || md5(term)[1:8])::BIGINT % 1536)::INT AS slot,
        sum(if(md5(term)[9] < '8', occurrences, -occurrences))::DOUBLE AS total
    FROM term_counts GROUP BY ALL)
SELECT id, slot, total / sqrt(sum(total * total) OVER (PARTITION BY id)) AS weight FROM sums WHERE total != 0"""

LEAD_WORD_REPLIES = f"""
WITH calls AS (
    SELECT id, {words("content")}[1:5] AS lead,
        CASE WHEN len(lead) = 0 THEN 'empty input' WHEN length({model_input("content")}) > 10000 THEN 'timeout' END
            AS error
    FROM article_store)
SELECT id, if(error IS NULL, array_to_string(lead, ', '), NULL) AS reply, error FROM calls"""

MODEL_CALL_HEALTH = f"""
WITH calls AS (
    SELECT replied_at, 'category' AS task, category_reply IS NULL AS failed,
        {parse_category_reply("category_reply")} IS NULL AS odd
    FROM model_replies
    UNION ALL
    SELECT replied_at, 'keywords', items IS NULL, len(items) != 5 OR list_contains([{strip("k")} FOR k IN items], '')
    FROM (SELECT replied_at, string_split(keyword_reply, ',') AS items FROM model_replies)
    UNION ALL
    SELECT replied_at, 'embedding', embedding IS NULL, NOT {is_valid_vector("embedding")} FROM model_replies)
SELECT replied_at::DATE AS day, task, count(*) AS calls, count(*) FILTER (calls.failed) AS failed,
    count(*) FILTER (odd AND NOT calls.failed) AS off_format
FROM calls GROUP BY day, task"""
