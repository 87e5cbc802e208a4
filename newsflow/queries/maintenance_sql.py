"""DuckDB SQL for the audit and repair queries."""

from newsflow.queries.shared_sql import (
    ARCHIVED,
    LANDED,
    LEXICON_SCORES,
    format_iso_timestamp,
    parse_iso_timestamp,
)
from newsflow.rules import UNCLASSIFIED
from newsflow.schemas import ARTICLE_FIELDS

_FIELD_DIFF_EXPRESSIONS = ", ".join(
    f"if(d.{name} IS DISTINCT FROM s.{name}, '{name}', NULL)" for name in ARTICLE_FIELDS
)
_COMPARISON_CTES = f"""documents AS (
    SELECT * REPLACE ({parse_iso_timestamp("write_date")} AS write_date) FROM (SELECT index_id, id, doc.* FROM search_index)),
compared AS (
    SELECT id, count(index_id) AS docs, count(s.id) > 0 AS stored, min(index_id) AS first_index_id,
        list_sort(list_distinct(flatten(list([{_FIELD_DIFF_EXPRESSIONS}])))) AS differing,
        arg_min(len(list_distinct([{_FIELD_DIFF_EXPRESSIONS}])), index_id) AS differing_in_first
    FROM documents d FULL JOIN article_store s USING (id) WHERE id IS NOT NULL GROUP BY id)"""

RECONCILED_DOCUMENTS = """
SELECT index_id, id, if(id IN (SELECT id FROM article_store), 'kept', 'deleted') AS action FROM search_index"""

REBUILT_INDEX = f"""
SELECT id, 'article-' || id AS index_id, title, writer, {format_iso_timestamp("write_date")} AS write_date, category, content, url,
    keywords, embedding
FROM article_store"""

INDEX_DRIFT = f"""
WITH {_COMPARISON_CTES}
SELECT id, 'orphan' AS problem, docs, '' AS fields FROM compared WHERE NOT stored
UNION ALL SELECT id, 'missing', docs, '' FROM compared WHERE docs = 0
UNION ALL SELECT id, 'doubled', docs, '' FROM compared WHERE stored AND docs > 1
UNION ALL SELECT id, 'stale', docs, array_to_string(differing, ',') FROM compared
    WHERE stored AND docs > 0 AND len(differing) > 0"""

REPAIRED_INDEX = f"""
WITH {_COMPARISON_CTES}
SELECT id, CASE WHEN docs = 0 THEN 'inserted' WHEN differing_in_first = 0 THEN 'unchanged' ELSE 'updated' END AS action,
    first_index_id AS kept_index_id, greatest(docs - 1, 0) AS copies_deleted, title, category
FROM compared JOIN article_store USING (id)"""

ENGINE_CHANGES = f"""
WITH {_COMPARISON_CTES}
SELECT 'delete' AS action, index_id AS item, id, NULL AS title, NULL AS category FROM search_index
    WHERE index_id NOT IN (SELECT first_index_id FROM compared WHERE stored AND docs > 0)
UNION ALL
SELECT if(docs = 0, 'create', 'update'), coalesce(first_index_id, id::VARCHAR), id, title, category
    FROM compared JOIN article_store USING (id) WHERE docs = 0 OR differing_in_first > 0"""

PURGED_ITEMS = f"""
WITH {LANDED}, {ARCHIVED},
orphans AS (SELECT index_id, id, doc.url FROM search_index ANTI JOIN article_store USING (id)),
withdrawn AS (SELECT url FROM orphans ANTI JOIN article_store USING (url) WHERE id IS NOT NULL AND url != ''),
copies AS (
    SELECT 'index' AS sink, index_id AS item, url, NULL::DATE AS data_date FROM orphans
    UNION ALL SELECT 'landing', file_name, link, day FROM landed
    UNION ALL SELECT 'archive', file_name, link, day FROM archived)
FROM copies SEMI JOIN withdrawn USING (url)"""

PARTIALLY_LOADED_URLS = f"""
WITH {LANDED},
places AS (
    SELECT url, id, 'store' AS place FROM article_store
    UNION ALL SELECT doc.url, NULL, 'index' FROM search_index
    UNION ALL SELECT link, NULL, 'landing' FROM landed
    UNION ALL SELECT link, NULL, 'archive' FROM archive_records)
SELECT url, min(id) AS id, count(*) FILTER (place = 'index') AS index_docs,
    count(*) FILTER (place = 'landing') AS landed_files, count(*) FILTER (place = 'archive') AS archived_files
FROM places WHERE url IS NOT NULL GROUP BY url
HAVING count(places.id) = 0 OR index_docs = 0 OR landed_files + archived_files = 0"""

RECLASSIFIED_STORE = f"""
WITH {LEXICON_SCORES}
SELECT a.id, coalesce(s.category, a.category) AS category, s.id IS NOT NULL AS changed,
    (SELECT count(*) FROM search_index d WHERE d.id = s.id AND doc IS NOT NULL) AS docs_updated
FROM article_store a LEFT JOIN lexicon_scores s ON a.id = s.id AND a.category = '{UNCLASSIFIED}'"""
