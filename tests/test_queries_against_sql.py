"""Check that each query with a SQL equivalent matches DuckDB on the sample, edge-case and empty datasets."""

import pytest

from newsflow.queries import (
    analytics,
    analytics_sql,
    enrichment,
    enrichment_sql,
    ingest,
    ingest_sql,
    maintenance,
    maintenance_sql,
    reports,
    reports_sql,
    streams,
    streams_sql,
)
from tests.support.compare import assert_matches_sql

STATEMENTS = {
    ingest.message_decode: ingest_sql.DECODED_MESSAGES,
    ingest.message_quarantine: ingest_sql.QUARANTINED_MESSAGES,
    ingest.article_normalize: ingest_sql.NORMALIZED_ARTICLES,
    ingest.article_enrich: ingest_sql.ENRICHED_ARTICLES,
    ingest.store_rejects: ingest_sql.REJECTED_ARTICLES,
    ingest.landing_write: ingest_sql.NEW_LANDING_RECORDS,
    ingest.ingest_messages: ingest_sql.LOAD_OUTCOMES,
    ingest.load_status: ingest_sql.LOAD_OUTCOME_COUNTS,
    ingest.landing_name_collisions: ingest_sql.NAME_COLLISIONS,
    enrichment.token_truncate_words: enrichment_sql.WORD_LIMITED_INPUTS,
    enrichment.classify_category_lexicon: enrichment_sql.LEXICON_CATEGORIES,
    enrichment.extract_keywords_frequent: enrichment_sql.FREQUENT_KEYWORDS,
    enrichment.extract_keywords_tfidf: enrichment_sql.TFIDF_KEYWORDS,
    enrichment.embed_text_hashed: enrichment_sql.HASHED_EMBEDDINGS,
    enrichment.model_hook_apply: enrichment_sql.LEAD_WORD_REPLIES,
    enrichment.model_call_health: enrichment_sql.MODEL_CALL_HEALTH,
    reports.daily_keyword_report: reports_sql.PREVIOUS_DAY_TOP_TEN,
    reports.landing_scan: reports_sql.TYPED_LANDING_RECORDS,
    reports.keyword_counts: reports_sql.LANDING_KEYWORD_COUNTS,
    reports.report_backfill: reports_sql.ALL_DAILY_REPORTS,
    reports.keyword_totals_merge: reports_sql.MERGED_KEYWORD_TOTALS,
    reports.report_missed_articles: reports_sql.MISSED_ARTICLES,
    reports.archive_landing: reports_sql.FOLDERS_AFTER_ARCHIVING,
    reports.archive_compact_by_day: reports_sql.COMPACTED_ARCHIVE,
    reports.nightly_run: reports_sql.NIGHTLY_COUNTS,
    maintenance.reconcile_index: maintenance_sql.RECONCILED_DOCUMENTS,
    maintenance.index_rebuild: maintenance_sql.REBUILT_INDEX,
    maintenance.index_drift_audit: maintenance_sql.INDEX_DRIFT,
    maintenance.index_repair_merge: maintenance_sql.REPAIRED_INDEX,
    maintenance.search_engine_sync: maintenance_sql.ENGINE_CHANGES,
    maintenance.deleted_article_purge: maintenance_sql.PURGED_ITEMS,
    maintenance.sink_consistency_audit: maintenance_sql.PARTIALLY_LOADED_URLS,
    maintenance.store_reclassify_merge: maintenance_sql.RECLASSIFIED_STORE,
    analytics.weekly_category_keywords: analytics_sql.WEEKLY_CATEGORY_TOP_TEN,
    analytics.keyword_trending: analytics_sql.TRENDING_KEYWORDS,
    analytics.keyword_spelling_variants: analytics_sql.SPELLING_VARIANTS,
    analytics.keyword_cooccurrence: analytics_sql.KEYWORD_PAIRS,
    analytics.article_volume_rollup: analytics_sql.VOLUME_ROLLUP,
    analytics.writer_profile: analytics_sql.WRITER_PROFILES,
    analytics.report_keyword_search: analytics_sql.BEST_MATCHES,
    analytics.related_articles: analytics_sql.RECENT_NEIGHBOURS,
    streams.stream_ingest_monitor: streams_sql.HOURLY_MESSAGE_COUNTS,
    streams.stream_reply_join: streams_sql.MESSAGES_WITH_REPLIES,
    streams.stream_daily_top_keywords: streams_sql.LANDED_DAILY_TOP_TEN,
    streams.stream_keyword_windows: streams_sql.SLIDING_KEYWORD_COUNTS,
    streams.stream_keyword_bursts: streams_sql.KEYWORD_BURSTS,
}

WITH_MEASURED_BROADCASTS = [
    ingest.ingest_messages,
    enrichment.classify_category_lexicon,
    enrichment.extract_keywords_tfidf,
    reports.archive_landing,
    maintenance.reconcile_index,
    maintenance.index_repair_merge,
    maintenance.deleted_article_purge,
    maintenance.store_reclassify_merge,
    analytics.keyword_cooccurrence,
    analytics.report_keyword_search,
]


@pytest.mark.parametrize("query", STATEMENTS)
def test_query_matches_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), data_dir, STATEMENTS[query])


@pytest.mark.parametrize("query", WITH_MEASURED_BROADCASTS)
def test_query_matches_sql_above_broadcast_threshold(
    spark, awkward, as_if_large, query
):
    assert_matches_sql(query(spark, awkward), awkward, STATEMENTS[query])
