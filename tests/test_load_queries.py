"""Tests for queries that assign ids: validate the ids and compare other columns with SQL or Python references."""

from statistics import mean

from newsflow.queries import ingest, learning, maintenance, streams
from newsflow.queries.shared_sql import (
    ARCHIVED,
    ARTICLES,
    ENRICHED,
    OUTCOMES,
    is_valid_vector,
    parse_json_array,
)
from newsflow.rules import CATEGORIES
from tests.support import plain
from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    run_sql,
)


def assert_new_ids(ids: list[int], data_dir: str, *tables: str) -> None:
    existing_ids = [
        row.id
        for name in tables
        for row in plain.table(data_dir, name)
        if row.id is not None
    ]
    assert len(set(ids)) == len(ids)
    assert not (ids and existing_ids) or min(ids) > max(existing_ids)


def assert_ids_increase_with_seq(result, data_dir: str, *tables: str) -> None:
    ids = [id for _, id in sorted(collect_rows(result.select("seq", "id")))]
    assert ids == sorted(ids)
    assert_new_ids(ids, data_dir, *tables)


def test_store_inserts_first_valid_article_per_url(spark, data_dir):
    result = ingest.store_insert_new(spark, data_dir)
    sql = f"""WITH {OUTCOMES} SELECT url, seq, title, writer, write_date, category, content, keywords, embedding
              FROM outcomes WHERE store_status = 'inserted'"""
    assert_matches_sql(result.drop("id"), data_dir, sql)
    assert_ids_increase_with_seq(result, data_dir, "article_store")


def test_streaming_load_matches_batch_load(spark, data_dir):
    result = streams.ingest_messages_stream(spark, data_dir)
    sql = f"""WITH {OUTCOMES} SELECT url, seq, title, writer, write_date, 1 AS index_docs
              FROM outcomes WHERE store_status = 'inserted'"""
    assert_matches_sql(result.drop("id"), data_dir, sql)
    assert_ids_increase_with_seq(result, data_dir, "article_store", "search_index")


def test_offline_load(spark, data_dir):
    result = ingest.ingest_messages_offline(spark, data_dir)
    sql = f"""WITH {ARTICLES} SELECT url, min(seq), arg_min(content, seq)
              FROM articles ANTI JOIN article_store USING (url)
              WHERE length(title) <= 200 AND length(url) <= 200 AND length(writer) <= 255 GROUP BY url"""
    classify = plain.build_lexicon_classifier(data_dir)
    expected = [
        (
            url,
            seq,
            classify(text),
            plain.frequent_terms(text),
            plain.hashed_embedding(text, 64),
        )
        for url, seq, text in run_sql(data_dir, sql)[1]
    ]
    assert_same_rows(result.drop("id"), expected)
    assert_ids_increase_with_seq(result, data_dir, "article_store", "search_index")


def test_load_with_trained_models_enriches_same_articles_as_offline_load(
    spark, awkward
):
    result = learning.ingest_messages_trained(spark, awkward)
    assert_same_rows(
        result.select("url", "seq"),
        ingest.ingest_messages_offline(spark, awkward).select("url", "seq"),
    )
    assert all(
        row.category in CATEGORIES and plain.is_full(row.embedding)
        for row in result.collect()
    )
    assert_ids_increase_with_seq(result, awkward, "article_store", "search_index")


def test_load_with_trained_models_mostly_agrees_with_hosted_model(spark, samples):
    data_dir = str(samples / "sf0.1")
    replies = run_sql(
        data_dir, f"WITH {ENRICHED} SELECT seq, category, keywords FROM enriched"
    )[1]
    hosted_by_seq = {
        seq: outputs for seq, *outputs in replies if outputs[0] in CATEGORIES
    }
    loaded = [
        row
        for row in learning.ingest_messages_trained(spark, data_dir).collect()
        if row.seq in hosted_by_seq
    ]
    assert mean(row.category == hosted_by_seq[row.seq][0] for row in loaded) >= 0.75
    assert (
        mean(
            len(plain.clean_keywords(hosted_by_seq[row.seq][1]) & set(row.keywords))
            for row in loaded
        )
        >= 1.5
    )
    assert mean(any(row.embedding) for row in loaded) >= 0.95


def test_crash_recovery_writes_each_record_exactly_once(spark, data_dir):
    rows = collect_rows(ingest.ingest_crash_recovery(spark, data_dir))
    sql = f"""WITH {OUTCOMES}
              SELECT unnest(['store', 'index']), url, title, 1 FROM outcomes WHERE store_status = 'inserted'
              UNION ALL SELECT 'landing', file_name, title, 1 FROM outcomes WHERE landed"""
    assert_same_rows([row[:4] for row in rows], run_sql(data_dir, sql)[1])
    ids = {
        sink: {row[1]: row[4] for row in rows if row[0] == sink}
        for sink in ("store", "index", "landing")
    }
    assert ids["store"] == ids["index"]
    assert set(ids["landing"].values()) <= {None}
    assert_new_ids(
        list(ids["store"].values()), data_dir, "article_store", "search_index"
    )


def test_corrections_are_upserted_into_store(spark, data_dir, as_if_large):
    result = ingest.store_upsert_corrections(spark, data_dir)
    sql = f"""
        WITH {ENRICHED},
        winners AS (FROM enriched WHERE is_valid AND reason IS NULL QUALIFY seq = max(seq) OVER (PARTITION BY url)),
        stored AS (FROM article_store QUALIFY id = min(id) OVER (PARTITION BY url)),
        changes AS (FROM winners ANTI JOIN stored USING (url, title, content))
        SELECT url, id, CASE WHEN id IS NULL THEN 'inserted' WHEN seq IS NULL THEN 'unchanged' ELSE 'updated' END,
            seq, coalesce(c.title, s.title), coalesce(c.content, s.content)
        FROM stored s FULL JOIN changes c USING (url)"""
    rows = collect_rows(result)
    without_new_ids = [
        (url, None if action == "inserted" else id, action, *rest)
        for url, id, action, *rest in rows
    ]
    assert_same_rows(without_new_ids, run_sql(data_dir, sql)[1])
    assert_new_ids(
        [row[1] for row in rows if row[2] == "inserted"], data_dir, "article_store"
    )


def test_restore_from_archive(spark, data_dir, as_if_large):
    result = maintenance.store_restore_from_archive(spark, data_dir)
    sql = f"""
        WITH {ARCHIVED}
        SELECT link AS url, file_name, title, writer, written_at AS write_date, category,
            coalesce(items, []) AS keywords
        FROM archived
        WHERE length(title) <= 200 AND length(link) <= 200 AND length(writer) <= 255 AND length(category) <= 50
            AND content IS NOT NULL AND written_at IS NOT NULL AND {is_valid_vector(parse_json_array("embedding", "FLOAT"))}
            AND link NOT IN (SELECT url FROM article_store)
        QUALIFY row_number() OVER (PARTITION BY link ORDER BY landed_at, file_name) = 1"""
    assert_matches_sql(result.drop("id"), data_dir, sql)
    assert_new_ids([row.id for row in result.collect()], data_dir, "article_store")
