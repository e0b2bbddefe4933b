"""Batch jobs against independent DuckDB statements over the same tables (sf0.01)."""

import pytest

from moodline.plans import batch, batch_sql
from tests.compare import duck_rows, same_rows

PAIRS = {
    "bronze_posts": batch_sql.BRONZE_POSTS_SQL,
    "silver_posts": batch_sql.SILVER_POSTS_SQL,
    "silver_prices": batch_sql.SILVER_PRICES_SQL,
    "daily_sentiment": batch_sql.DAILY_SENTIMENT_SQL,
    "daily_prices": batch_sql.DAILY_PRICES_SQL,
    "daily_prices_first_candle": batch_sql.DAILY_PRICES_FIRST_CANDLE_SQL,
    "sentiment_price_fact": batch_sql.SENTIMENT_PRICE_FACT_SQL,
    "alignment_kpi": batch_sql.ALIGNMENT_KPI_SQL,
    "alignment_by_month": batch_sql.ALIGNMENT_BY_MONTH_SQL,
    "alignment_by_weekend": batch_sql.ALIGNMENT_BY_WEEKEND_SQL,
    "divergence_days": batch_sql.DIVERGENCE_DAYS_SQL,
    "daily_alignment_stats": batch_sql.DAILY_ALIGNMENT_STATS_SQL,
    "next_day_alignment": batch_sql.NEXT_DAY_ALIGNMENT_SQL,
    "rolling_sentiment_7d": batch_sql.ROLLING_SENTIMENT_7D_SQL,
    "top_mention_days": batch_sql.TOP_MENTION_DAYS_SQL,
    "symbol_daily_share": batch_sql.SYMBOL_DAILY_SHARE_SQL,
    "coverage_gaps": batch_sql.COVERAGE_GAPS_SQL,
    "daily_ohlc": batch_sql.DAILY_OHLC_SQL,
    "candle_sanity": batch_sql.CANDLE_SANITY_SQL,
    "sentiment_by_community": batch_sql.SENTIMENT_BY_COMMUNITY_SQL,
    "keyword_symbol_coverage": batch_sql.KEYWORD_SYMBOL_COVERAGE_SQL,
    "lexicon_term_hits": batch_sql.LEXICON_TERM_HITS_SQL,
    "keyword_daily_mentions": batch_sql.KEYWORD_DAILY_MENTIONS_SQL,
    "keyword_cooccurrence": batch_sql.KEYWORD_COOCCURRENCE_SQL,
    "community_daily_activity": batch_sql.COMMUNITY_DAILY_ACTIVITY_SQL,
    "fetch_run_stats": batch_sql.FETCH_RUN_STATS_SQL,
    "newest_posts_per_community": batch_sql.NEWEST_POSTS_PER_COMMUNITY_SQL,
    "decode_price_payloads": batch_sql.DECODE_PRICE_PAYLOADS_SQL,
    "late_posts_report": batch_sql.LATE_POSTS_REPORT_SQL,
    "annotator_agreement": batch_sql.ANNOTATOR_AGREEMENT_SQL,
    "quality_report": batch_sql.QUALITY_REPORT_SQL,
    "collect_posts": batch_sql.COLLECT_POSTS_SQL,
    "collect_prices": batch_sql.COLLECT_PRICES_SQL,
}


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_job_matches_sql(spark, sf001, name):
    df = getattr(batch, name)(spark, sf001)
    cols, rows = duck_rows(sf001, PAIRS[name])
    assert df.columns == cols
    same_rows(df.collect(), rows)
