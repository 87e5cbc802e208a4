"""SQL expressions and CTEs shared by the DuckDB queries."""

from newsflow.rules import (
    CATEGORIES,
    PLACEHOLDER_SUMMARY,
    PLACEHOLDER_TITLE,
    UNCLASSIFIED,
)
from newsflow.schemas import RECORD_FIELDS

SPACE = r"\t-\r\x1c-\x1f\x{85}\p{Z}"
CATEGORY_LITERALS = ", ".join(f"'{label}'" for label in CATEGORIES)


def strip(text: str) -> str:
    return f"regexp_replace({text}, '^[{SPACE}]+|[{SPACE}]+$', '', 'g')"


def words(text: str) -> str:
    return f"regexp_extract_all({text}, '[^{SPACE}]+')"


def terms(text: str) -> str:
    return rf"regexp_extract_all(lower({text}), '\p{{L}}{{2,}}')"


def model_input(text: str) -> str:
    spaced_words = f"regexp_extract_all({text}, '[{SPACE}]*[^{SPACE}]+')"
    return f"CASE WHEN len({words(text)}) > 5000 THEN array_to_string({spaced_words}[1:5000], '') ELSE {text} END"


def parse_iso_timestamp(text: str) -> str:
    hh_mm_pattern = r"([01]\d|2[0-3]):[0-5]\d"
    return rf"""CASE WHEN regexp_full_match({text},
            '\d{{4}}-\d\d-\d\d([T ]{hh_mm_pattern}(:[0-5]\d(\.\d{{1,6}})?)?(Z|[+-]{hh_mm_pattern})?)?') AND {text} NOT LIKE '0000%'
        THEN try_cast(regexp_replace({text}, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP) + to_minutes(CASE
            WHEN {text} LIKE '%Z' THEN 540
            WHEN {text} LIKE '%+__:__' THEN 540 - 60 * {text}[-5:-4]::INT - {text}[-2:]::INT
            WHEN {text} LIKE '%-__:__' THEN 540 + 60 * {text}[-5:-4]::INT + {text}[-2:]::INT
            ELSE 0 END) END"""


def format_iso_timestamp(timestamp: str) -> str:
    return f"replace(strftime({timestamp}, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '')"


def is_valid_vector(vector: str) -> str:
    return f"coalesce(len({vector}) = 64 AND len(list_filter({vector}, lambda x: isfinite(x))) = 64, false)"


def parse_json_array(text: str, item_type: str = "VARCHAR") -> str:
    return f"""CASE WHEN json_type(try_cast({text} AS JSON)) = 'ARRAY' THEN from_json({text}, '["{item_type}"]') END"""


def clean_keywords(keywords: str) -> str:
    return (
        f"list_distinct([nullif({strip('k')}, '') FOR k IN coalesce({keywords}, [])])"
    )


def parse_category_reply(reply: str) -> str:
    raw_label = f"coalesce(string_split({reply}, '카테고리:')[2], {reply})"
    label = strip(f"translate({raw_label}, chr(34) || chr(39), '')")
    return f"CASE WHEN {label} IN ({CATEGORY_LITERALS}) THEN {label} END"


def term_counts(table: str, key: str) -> str:
    return f"""term_counts AS (
    SELECT {key}, term, count(*) AS occurrences
    FROM (SELECT {key}, unnest({terms(model_input("content"))}) AS term FROM {table}) GROUP BY ALL)"""


LEXICON_SCORES = f"""{term_counts("article_store", "id")},
lexicon_scores AS (
    SELECT id, category, sum(occurrences * weight)::BIGINT AS score
    FROM term_counts JOIN (SELECT DISTINCT * FROM category_terms WHERE category IN ({CATEGORY_LITERALS})) USING (term)
    GROUP BY id, category HAVING score > 0
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY score DESC, category) = 1)"""

DECODED = f"""deliveries AS (
    SELECT seq, sent_at, payload, count(*) AS deliveries, try_cast(payload AS JSON) AS doc
    FROM topic_messages GROUP BY seq, sent_at, payload),
checked AS (
    SELECT *, list_concat(
        [f FOR f IN ['title', 'link', 'summary', 'published'] IF json_type(doc, '$.' || f) IS DISTINCT FROM 'VARCHAR'],
        [f FOR f IN ['author', 'content'] IF json_type(doc, '$.' || f) NOT IN ('VARCHAR', 'NULL')])[1] AS bad_field
    FROM deliveries),
decoded AS (
    SELECT seq, sent_at, deliveries, bad_field IS NULL AS is_valid,
        if(is_valid, doc ->> 'title', '{PLACEHOLDER_TITLE}') AS title,
        if(is_valid, doc ->> 'link', '') AS link,
        if(is_valid, doc ->> 'summary', '{PLACEHOLDER_SUMMARY}') AS summary,
        if(is_valid, doc ->> 'published', '') AS published,
        if(is_valid, doc ->> 'author', '') AS author,
        if(is_valid, doc ->> 'content', '') AS content
    FROM checked)"""

ARTICLES = rf"""{DECODED},
dated AS (SELECT *, {parse_iso_timestamp("published")} AS published_at FROM decoded),
articles AS (
    SELECT seq, is_valid, title, link AS url,
        coalesce(nullif(author, ''), 'Unknown') AS writer,
        coalesce(nullif(content, ''), summary) AS content,
        coalesce(published_at, sent_at) AS write_date,
        published_at IS NULL AS date_defaulted,
        strftime(write_date, '%Y%m%d_')
            || replace(regexp_replace(title[1:50], '[^\p{{L}}\p{{N}} _-]', '', 'g'), ' ', '_') || '.json' AS file_name
    FROM dated)"""

ENRICHED = f"""{ARTICLES},
enriched AS (
    SELECT articles.*,
        coalesce({parse_category_reply("category_reply")}, '{UNCLASSIFIED}') AS category,
        coalesce(string_split({strip("keyword_reply")}, ','), []) AS keywords,
        coalesce(r.embedding, []) AS embedding,
        (category_reply IS NULL)::INT + (keyword_reply IS NULL)::INT + (r.embedding IS NULL)::INT AS failed_calls,
        CASE WHEN length(title) > 200 THEN 'title_too_long'
             WHEN length(writer) > 255 THEN 'writer_too_long'
             WHEN length(url) > 200 THEN 'url_too_long'
             WHEN coalesce(len(r.embedding), 0) = 0 THEN 'no_embedding'
             WHEN NOT {is_valid_vector("r.embedding")} THEN 'bad_embedding' END AS reason
    FROM articles LEFT JOIN model_replies r USING (seq))"""

OUTCOMES = f"""{ENRICHED},
outcomes AS (
    SELECT *,
        CASE WHEN reason IS NOT NULL THEN 'rejected'
             WHEN url IN (SELECT url FROM article_store) THEN 'duplicate'
             WHEN seq > min(seq) OVER (PARTITION BY url, reason) THEN 'duplicate'
             ELSE 'inserted' END AS store_status,
        seq = min(seq) OVER (PARTITION BY file_name)
            AND file_name NOT IN (SELECT file_name FROM landing_files) AS landed
    FROM enriched)"""

_RECORD_COLUMNS = ", ".join(f"doc ->> '{name}' AS {name}" for name in RECORD_FIELDS)
_PARSED_COLUMNS = f"{parse_iso_timestamp('write_date')} AS written_at, written_at::DATE AS day, {parse_json_array('keywords')} AS items"

LANDED = f"""landed AS (
    SELECT *, {_PARSED_COLUMNS}
    FROM (SELECT file_name, landed_at, coalesce(json_type(doc) = 'OBJECT', false) AS readable, {_RECORD_COLUMNS}
          FROM (SELECT *, try_cast(body AS JSON) AS doc FROM landing_files)))"""

ARCHIVED = f"archived AS (SELECT *, {_PARSED_COLUMNS} FROM archive_records)"

ALL_RECORDS = f"""{LANDED}, {ARCHIVED},
records AS (
    SELECT 'archive' AS origin, * FROM archived
    UNION ALL BY NAME
    SELECT 'landing' AS origin, * FROM landed ANTI JOIN archive_records USING (file_name))"""

MENTIONS = f"""mentions AS (
    SELECT id, writer, category, write_date, unnest({clean_keywords("keywords")}) AS keyword FROM article_store)"""


def daily_top_ten(table: str) -> str:
    return f"""daily_top_ten AS (
    SELECT day AS data_date, row_number() OVER (PARTITION BY day ORDER BY count(*) DESC, keyword)::INT AS rank,
        keyword, count(*) AS count
    FROM (SELECT day, unnest(items) AS keyword FROM {table}) WHERE day IS NOT NULL AND keyword IS NOT NULL
    GROUP BY day, keyword QUALIFY rank <= 10)"""
