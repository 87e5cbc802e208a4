"""DuckDB SQL for the landing, report and archive queries."""

from newsflow.queries.shared_sql import (
    ALL_RECORDS,
    ARCHIVED,
    LANDED,
    daily_top_ten,
    parse_json_array,
)
from newsflow.queries.workspace import REPORT_DATE

_REPORT_DATE = f"DATE '{REPORT_DATE}'"

PREVIOUS_DAY_TOP_TEN = f"""
WITH {LANDED}
SELECT day + 1 AS report_date, day AS data_date, row_number() OVER (ORDER BY count(keyword) DESC, keyword)::INT AS rank,
    keyword, count(keyword) AS count
FROM (SELECT day, unnest(items) AS keyword FROM landed WHERE day = {_REPORT_DATE} - 1)
GROUP BY day, keyword QUALIFY rank <= 10"""

TYPED_LANDING_RECORDS = f"""
WITH {LANDED}
SELECT file_name, readable, title, writer, written_at AS write_date, category, content, link, items AS keywords,
    len({parse_json_array("embedding", "FLOAT")})::INT AS embedding_size
FROM landed"""

LANDING_KEYWORD_COUNTS = f"""
WITH {LANDED}
SELECT keyword, count(keyword) AS count, count(DISTINCT file_name) AS files
FROM (SELECT file_name, unnest(items) AS keyword FROM landed) GROUP BY keyword"""

ALL_DAILY_REPORTS = f"""
WITH {ALL_RECORDS}, {daily_top_ten("records")}
SELECT data_date + 1 AS report_date, * FROM daily_top_ten"""

MERGED_KEYWORD_TOTALS = f"""
WITH {ALL_RECORDS}
SELECT day, keyword, count(*) AS count, count(*) FILTER (origin = 'landing') AS added,
    CASE added WHEN 0 THEN 'unchanged' WHEN count(*) THEN 'inserted' ELSE 'updated' END AS action
FROM (SELECT origin, day, unnest(items) AS keyword FROM records) WHERE day IS NOT NULL AND keyword IS NOT NULL
GROUP BY day, keyword"""

MISSED_ARTICLES = f"""
WITH {ARCHIVED}
SELECT file_name, link, day AS data_date,
    CASE WHEN day IS NULL THEN 'undated'
         WHEN landed_at >= day + INTERVAL 25 HOUR THEN 'landed_late'
         WHEN archived_at < day + INTERVAL 25 HOUR THEN 'archived_early' END AS reason
FROM archived WHERE reason IS NOT NULL"""

FOLDERS_AFTER_ARCHIVING = f"""
WITH {ALL_RECORDS}
SELECT 'archive' AS folder, file_name, origin = 'landing' AS moved, landed_at, link, write_date FROM records
UNION ALL
SELECT 'landing', file_name, false, landed_at, link, write_date
FROM landed SEMI JOIN archive_records USING (file_name)"""

COMPACTED_ARCHIVE = f"""
WITH {ALL_RECORDS}
SELECT file_name, day, origin, written_at AS write_date, link, len(items)::INT AS keyword_items
FROM records WHERE origin = 'archive' OR day < {_REPORT_DATE}"""

NIGHTLY_COUNTS = f"""
WITH {LANDED}, {daily_top_ten("landed")},
files AS (
    SELECT file_name NOT IN (SELECT file_name FROM archive_records)
        AND EXISTS (FROM landed WHERE day = {_REPORT_DATE} - 1) AS moved
    FROM landing_files),
documents AS (SELECT coalesce(id IN (SELECT id FROM article_store), false) AS kept FROM search_index)
SELECT 'report' AS step, keyword AS item, count AS n FROM daily_top_ten WHERE data_date = {_REPORT_DATE} - 1
UNION ALL SELECT 'archive', 'moved', count(*) FROM files WHERE moved
UNION ALL SELECT 'archive', 'left', count(*) FROM files WHERE NOT moved
UNION ALL SELECT 'reconcile', 'deleted', count(*) FROM documents WHERE NOT kept
UNION ALL SELECT 'reconcile', 'kept', count(*) FROM documents WHERE kept"""
