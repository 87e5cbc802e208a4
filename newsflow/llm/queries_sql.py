"""DuckDB reference SQL for the results that the corpus queries compute exactly."""

_WORDS_CTE = r"""texts AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words FROM documents),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)"""


def _windows_cte(size: int) -> str:
    return f"""windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS phrase FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND {size - 1} FOLLOWING)
    QUALIFY count(*) OVER ahead = {size})"""


QUALITY_COUNTS_SQL = rf"""
WITH {_WORDS_CTE}, {_windows_cte(3)},
repeated AS (
    SELECT DISTINCT doc_id, unnest(range(place, place + 3))
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1)),
lines AS (
    SELECT *, [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM texts)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    length(regexp_replace(body, '[^#*$%&|<>]', '', 'g')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(repeats, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM lines LEFT JOIN (SELECT doc_id, count(*) AS repeats FROM repeated GROUP BY doc_id) USING (doc_id)"""

SUBSTRING_DEDUP_SQL = f"""
WITH {_WORDS_CTE}, {_windows_cte(20)},
removed AS (
    SELECT DISTINCT doc_id, unnest(range(place, place + 20)) AS place
    FROM (FROM windows QUALIFY row_number() OVER (PARTITION BY phrase ORDER BY doc_id, place) > 1)),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS kept
    FROM words ANTI JOIN removed USING (doc_id, place) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(kept, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (doc_id)"""
