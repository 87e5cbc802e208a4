"""DuckDB reference SQL for the analytics queries that have exact results."""

from newsflow.queries.shared_sql import (
    MENTIONS,
    SPACE,
    clean_keywords,
    is_valid_vector,
    strip,
    terms,
)

WEEKLY_CATEGORY_TOP_TEN = f"""
WITH {MENTIONS},
totals AS (SELECT date_trunc('week', write_date)::DATE AS week_start, category, count(*) AS total
           FROM article_store GROUP BY ALL),
counts AS (SELECT date_trunc('week', write_date)::DATE AS week_start, category, keyword, count(*) AS articles
           FROM mentions GROUP BY ALL)
SELECT week_start, category,
    row_number() OVER (PARTITION BY week_start, category ORDER BY articles DESC, keyword)::INT AS rank,
    keyword, articles, articles / total AS share
FROM counts JOIN totals USING (week_start, category) QUALIFY rank <= 10"""

TRENDING_KEYWORDS = f"""
WITH {MENTIONS},
counts AS (SELECT write_date::DATE AS day, keyword, count(*) AS articles FROM mentions GROUP BY ALL),
lifts AS (
    SELECT a.day, a.keyword, a.articles, coalesce(sum(b.articles), 0)::BIGINT AS prior,
        7 * a.articles / (prior + 7) AS lift
    FROM counts a LEFT JOIN counts b ON a.keyword = b.keyword AND b.day BETWEEN a.day - 7 AND a.day - 1
    WHERE a.articles >= 2 GROUP BY a.day, a.keyword, a.articles)
SELECT day, row_number() OVER (PARTITION BY day ORDER BY lift DESC, articles DESC, keyword)::INT AS rank,
    keyword, articles, prior, lift
FROM lifts QUALIFY rank <= 10"""

SPELLING_VARIANTS = f"""
WITH spellings AS (
    SELECT spelling, count(*) AS n,
        regexp_replace({strip("lower(nfc_normalize(spelling))")}, '[{SPACE}]+', ' ', 'g') AS canonical
    FROM (SELECT unnest(keywords) AS spelling FROM article_store) GROUP BY spelling)
SELECT canonical, count(*) AS spellings, sum(n)::BIGINT AS occurrences,
    first(spelling ORDER BY n DESC, spelling) AS top_spelling, max(n) AS top_occurrences
FROM spellings WHERE canonical != '' GROUP BY canonical HAVING count(*) > 1"""

KEYWORD_PAIRS = f"""
WITH {MENTIONS},
counted AS (SELECT id, keyword, count(*) OVER (PARTITION BY keyword) AS total FROM mentions)
SELECT a.keyword AS keyword_a, b.keyword AS keyword_b, count(*) AS articles,
    count(*) * (SELECT count(DISTINCT id) FROM mentions) / (a.total * b.total) AS lift
FROM counted a JOIN counted b ON a.id = b.id AND a.keyword < b.keyword
GROUP BY a.keyword, b.keyword, a.total, b.total HAVING count(*) >= 2"""

VOLUME_ROLLUP = """
SELECT ['day_category', 'day', 'category', 'all'][grouping(d, c) + 1] AS level,
    coalesce(d, '*') AS day, coalesce(c, '*') AS category, count(*) AS articles,
    count(DISTINCT nullif(writer, 'Unknown')) AS writers, sum(length(content))::BIGINT AS characters,
    count(*) FILTER (coalesce(len(keywords), 0) = 0) AS without_keywords
FROM (SELECT write_date::DATE::VARCHAR AS d, category AS c, writer, content, keywords FROM article_store)
GROUP BY CUBE (d, c) HAVING count(*) > 0"""

WRITER_PROFILES = f"""
WITH signed AS (SELECT * REPLACE (coalesce(nullif({strip("writer")}, ''), 'Unknown') AS writer) FROM article_store),
categories AS (
    SELECT writer, first(category ORDER BY n DESC, category) AS main_category
    FROM (SELECT writer, category, count(*) AS n FROM signed GROUP BY ALL) GROUP BY writer),
subjects AS (
    SELECT writer, list(keyword ORDER BY n DESC, keyword)[1:3] AS leading_three
    FROM (SELECT writer, keyword, count(*) AS n
          FROM (SELECT writer, unnest({clean_keywords("keywords")}) AS keyword FROM signed) GROUP BY ALL)
    GROUP BY writer)
SELECT writer, count(*) AS articles, count(DISTINCT write_date::DATE) AS active_days, min(write_date) AS first_written,
    max(write_date) AS last_written, main_category, coalesce(leading_three, []) AS top_keywords
FROM signed JOIN categories USING (writer) LEFT JOIN subjects USING (writer)
GROUP BY writer, main_category, leading_three"""

BEST_MATCHES = f"""
WITH documents AS (SELECT index_id, {terms("coalesce(doc.content, '')")} AS found FROM search_index),
corpus AS (SELECT count(*) AS n, avg(len(found)) AS mean_length FROM documents),
phrases AS (
    SELECT keyword FROM (SELECT unnest({clean_keywords("doc.keywords")}) AS keyword FROM search_index)
    GROUP BY keyword ORDER BY count(*) DESC, keyword LIMIT 10),
postings AS (
    SELECT index_id, length, term, count(*) AS tf, count(*) OVER (PARTITION BY term) AS df
    FROM (SELECT index_id, len(found) AS length, unnest(found) AS term FROM documents) GROUP BY index_id, length, term),
scores AS (
    SELECT keyword, index_id,
        sum(ln(1 + ((SELECT n FROM corpus) - df + 0.5) / (df + 0.5)) * 2.2 * tf
            / (tf + 1.2 * (0.25 + 0.75 * length / (SELECT mean_length FROM corpus))) ORDER BY term) AS score
    FROM (SELECT keyword, unnest(list_distinct({terms("keyword")})) AS term FROM phrases) JOIN postings USING (term)
    GROUP BY keyword, index_id)
SELECT keyword, row_number() OVER (PARTITION BY keyword ORDER BY score DESC, index_id)::INT AS rank, index_id, score
FROM scores QUALIFY rank <= 10"""

RECENT_NEIGHBOURS = f"""
WITH usable AS MATERIALIZED (
    SELECT id, category, write_date, embedding::DOUBLE[] AS vector FROM article_store
    WHERE {is_valid_vector("embedding")} AND len(list_filter(embedding, lambda x: x != 0)) > 0),
pairs AS (
    SELECT a.id, b.id AS related_id, list_cosine_similarity(a.vector, b.vector) AS similarity
    FROM usable a JOIN usable b ON a.category = b.category AND a.id != b.id
        AND b.write_date BETWEEN a.write_date - INTERVAL 72 HOUR AND a.write_date)
SELECT id, row_number() OVER (PARTITION BY id ORDER BY similarity DESC, related_id)::INT AS rank, related_id, similarity
FROM pairs QUALIFY rank <= 5"""
