"""DuckDB SQL for the message and load queries. Queries that assign IDs are omitted because the IDs may vary."""

from newsflow.queries.shared_sql import (
    ARTICLES,
    DECODED,
    ENRICHED,
    OUTCOMES,
    format_iso_timestamp,
)

DECODED_MESSAGES = f"""
WITH {DECODED}
SELECT seq, is_valid, title, link, summary, published, author, content FROM decoded"""

QUARANTINED_MESSAGES = f"""
WITH {DECODED}
SELECT seq,
    CASE WHEN doc IS NULL THEN 'not_json'
         WHEN json_type(doc) != 'OBJECT' THEN 'not_object'
         WHEN coalesce(json_type(doc, '$.' || checked.bad_field), 'NULL') = 'NULL' THEN 'missing'
         ELSE 'wrong_type' END AS reason,
    if(json_type(doc) = 'OBJECT', checked.bad_field, NULL) AS bad_field, payload, deliveries
FROM checked WHERE checked.bad_field IS NOT NULL"""

NORMALIZED_ARTICLES = f"""
WITH {ARTICLES}
SELECT seq, title, url AS link, writer, content, write_date, date_defaulted, {format_iso_timestamp("write_date")} AS write_date_text
FROM articles"""

ENRICHED_ARTICLES = f"""
WITH {ENRICHED}
SELECT seq, category, keywords, len(embedding)::INT AS embedding_size, failed_calls FROM enriched"""

REJECTED_ARTICLES = f"""
WITH {ENRICHED}
SELECT seq, url, reason FROM enriched WHERE reason IS NOT NULL"""

NEW_LANDING_RECORDS = f"""
WITH {OUTCOMES}
SELECT file_name, seq, title, writer, {format_iso_timestamp("write_date")} AS write_date, category, content, url AS link, keywords,
    len(embedding)::INT AS embedding_size
FROM outcomes WHERE landed"""

LOAD_OUTCOMES = f"""
WITH {OUTCOMES}
SELECT seq, url, write_date, store_status, store_status = 'inserted' AS indexed, file_name, landed FROM outcomes"""

LOAD_OUTCOME_COUNTS = f"""
WITH {OUTCOMES},
events AS (
    SELECT unnest(
        [store_status, if(store_status = 'inserted', 'indexed', 'skipped'), if(landed, 'landed', 'name_taken')])
        AS status
    FROM outcomes)
SELECT sink, status, count(events.status) AS n
FROM (VALUES ('store', 'inserted'), ('store', 'duplicate'), ('store', 'rejected'), ('index', 'indexed'),
             ('index', 'skipped'), ('landing', 'landed'), ('landing', 'name_taken')) AS kinds(sink, status)
LEFT JOIN events USING (status) GROUP BY ALL"""

NAME_COLLISIONS = f"""
WITH {ARTICLES}
SELECT file_name, count(*) AS messages, count(DISTINCT url) AS links, min(seq) AS first_seq,
    arg_min(url, seq) AS kept_link
FROM articles WHERE is_valid GROUP BY file_name HAVING links > 1"""
