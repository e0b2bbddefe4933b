"""Independent DuckDB statements of what some jobs of ``research`` return, used to test them."""

from __future__ import annotations

from moodline import config
from moodline.plans.batch_sql import (
    _SCORE, _quoted, _round2, ANNOTATOR_AGREEMENT_SQL, DAILY_PRICES_CTE, DAILY_SENTIMENT_CTE, DECODE_PRICE_PAYLOADS_SQL, FACT_CTE,
    SILVER_POSTS_CTE,
)

TITLE_CAMPAIGNS_SQL = r"""
WITH p AS (
  SELECT DISTINCT post_id, subreddit, created_utc, trim(regexp_replace(lower(title), '[^\p{L}\p{Nd}]+', ' ', 'g')) AS message FROM forum_posts
),
o AS (
  SELECT *, CASE WHEN created_utc - lag(created_utc) OVER (PARTITION BY message ORDER BY created_utc, post_id) <= 86400 THEN 0 ELSE 1 END AS opens
  FROM p WHERE message <> ''
),
s AS (SELECT *, sum(opens) OVER (PARTITION BY message ORDER BY created_utc, post_id) AS series FROM o)
SELECT message, make_timestamp(CAST(min(created_utc) * 1000000 AS BIGINT)) AS started_at, make_timestamp(CAST(max(created_utc) * 1000000 AS BIGINT)) AS ended_at,
       count(*) AS posts, count(DISTINCT subreddit) AS communities
FROM s GROUP BY message, series HAVING count(DISTINCT subreddit) >= 3"""

LEXICON_FROM_ANNOTATIONS_SQL = rf"""
WITH {SILVER_POSTS_CTE}, majority AS ({ANNOTATOR_AGREEMENT_SQL}),
p AS (
  SELECT post_id, majority, regexp_extract_all(lower(text), '[\p{{L}}\p{{Nd}}]+') AS w
  FROM silver_posts JOIN majority USING (post_id) WHERE text IS NOT NULL AND majority IN ('positive', 'negative')
),
n AS (SELECT count(*) FILTER (WHERE majority = 'positive') AS pos, count(*) FILTER (WHERE majority = 'negative') AS neg FROM p),
places AS (SELECT post_id, majority, w, unnest(range(1, len(w) + 1)) AS i FROM p),
t AS (
  SELECT DISTINCT post_id, majority, array_to_string(w[i : i + k - 1], ' ') AS term
  FROM places, (VALUES (1), (2), (3)) AS sizes(k) WHERE i + k - 1 <= len(w)
),
c AS (SELECT term, count(*) FILTER (WHERE majority = 'positive') AS positive, count(*) FILTER (WHERE majority = 'negative') AS negative FROM t GROUP BY term)
SELECT term, positive, negative, ln((positive + 1) / (pos + 2)) - ln((negative + 1) / (neg + 2)) AS weight,
       CASE WHEN term IN ({_quoted(t.lower() for t in config.BULLISH_TERMS)}) THEN 'bullish'
            WHEN term IN ({_quoted(t.lower() for t in config.BEARISH_TERMS)}) THEN 'bearish' END AS listed
FROM c, n"""


COIN_WATCHLIST_SQL = rf"""
WITH k AS (SELECT coin_id, unnest([lower(symbol), lower(regexp_extract(coin_name, '\S+'))]) AS word FROM coins),
posts AS (SELECT DISTINCT post_id, subreddit, created_utc, title AS text FROM forum_posts),
naming AS (
  SELECT DISTINCT coin_id, post_id, subreddit, created_utc, {_SCORE} AS score FROM posts JOIN k ON word <> '' AND contains(lower(text), word)
),
silver_posts AS (
  SELECT coin_id AS symbol, CAST(make_timestamp(CAST(created_utc * 1000000 AS BIGINT)) AS DATE) AS event_date_reddit,
         (['negative', 'neutral', 'positive'])[score + 2] AS sentiment_label
  FROM naming
),
decoded AS ({DECODE_PRICE_PAYLOADS_SQL}),
silver_prices AS (
  SELECT coin_id AS symbol, timezone('UTC', candle_ts) AS "timestamp", open, close FROM decoded JOIN price_responses USING (request_id, coin_id)
  QUALIFY row_number() OVER (PARTITION BY coin_id, candle_ts ORDER BY requested_at, request_id) = 1
),
{DAILY_SENTIMENT_CTE}, {DAILY_PRICES_CTE}, {FACT_CTE},
talk AS (SELECT coin_id, count(*) AS posts, count(DISTINCT subreddit) AS communities FROM naming GROUP BY coin_id),
agreed AS (SELECT symbol AS coin_id, count(*) AS days, sum(aligned_flag) AS aligned_days FROM fact GROUP BY symbol)
SELECT coin_id, symbol, ifnull(posts, 0) AS posts, ifnull(communities, 0) AS communities, ifnull(days, 0) AS days,
       CAST(ifnull(aligned_days, 0) AS BIGINT) AS aligned_days, {_round2("aligned_days * 100.0 / days")} AS alignment_pct
FROM coins LEFT JOIN talk USING (coin_id) LEFT JOIN agreed USING (coin_id)"""
