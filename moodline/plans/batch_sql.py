"""Independent DuckDB statements of what some batch jobs return, used to test them.

Each constant is one query over the input tables registered as views under their
own names (``landed_posts``, ``landed_candles``, ``forum_posts``, ...). They are
written with window functions and plain SQL, a different route from the jobs'
aggregate-based plans, so agreement is evidence both are right. Rounding follows
the jobs: half away from zero on the decimal value of the double.
"""

from __future__ import annotations

from moodline import config


def _quoted(values) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


def _any_term(expr: str, terms) -> str:
    return "(" + " OR ".join(f"contains({expr}, '{t}')" for t in terms) + ")"


def _round2(expr: str) -> str:
    return f"CAST(round(CAST(CAST(({expr}) AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE)"


_SYMBOL_CASE = (
    "CASE "
    + " ".join(f"WHEN lower(keyword) IN ({_quoted(kws)}) THEN '{sym}'" for sym, kws, *_ in config.TRACKED_COINS)
    + f" ELSE '{config.UNKNOWN_SYMBOL}' END"
)

_SCORE = (
    f"CASE WHEN {_any_term('lower(text)', config.BULLISH_TERMS)} THEN 1 "
    f"WHEN {_any_term('lower(text)', config.BEARISH_TERMS)} THEN -1 ELSE 0 END"
)

_UTC_DATE = "CAST(timezone('UTC', {}) AS DATE)"

_PCT = _round2("(close_price - open_price) / nullif(open_price, 0) * 100")

SILVER_POSTS_CTE = f"""
ranked_posts AS (
  SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY landing_file, text NULLS FIRST, created_utc NULLS FIRST, subreddit NULLS FIRST, keyword NULLS FIRST) AS rn
  FROM landed_posts WHERE post_id IS NOT NULL AND created_utc IS NOT NULL
),
bronze_posts AS (
  SELECT post_id, text, created_utc AS created_ts, subreddit, keyword, 'reddit' AS record_source,
         {_UTC_DATE.format('created_utc')} AS event_date_reddit
  FROM ranked_posts WHERE rn = 1
),
scored_posts AS (
  SELECT *, CAST(CASE WHEN text IS NULL THEN 0 ELSE {_SCORE} END AS INTEGER) AS sentiment_score,
         {_SYMBOL_CASE} AS symbol
  FROM bronze_posts
),
silver_posts AS (
  SELECT *, CASE WHEN text IS NULL THEN NULL WHEN sentiment_score = 1 THEN 'positive'
                 WHEN sentiment_score = -1 THEN 'negative' ELSE 'neutral' END AS sentiment_label
  FROM scored_posts
)"""

SILVER_PRICES_CTE = """
ranked_candles AS (
  SELECT *, row_number() OVER (PARTITION BY symbol, "timestamp" ORDER BY landing_file, open NULLS FIRST, high NULLS FIRST, low NULLS FIRST, close NULLS FIRST) AS rn
  FROM landed_candles WHERE symbol IS NOT NULL AND "timestamp" IS NOT NULL
),
silver_prices AS (
  SELECT symbol, open, high, low, close, "timestamp", 'CoinGecko' AS record_source
  FROM ranked_candles WHERE rn = 1
)"""

DAILY_SENTIMENT_CTE = """
daily_sentiment AS (
  SELECT symbol, event_date_reddit AS event_date,
         CAST(count(*) FILTER (WHERE lower(sentiment_label) = 'positive') AS BIGINT) AS positive_mentions,
         CAST(count(*) FILTER (WHERE lower(sentiment_label) = 'negative') AS BIGINT) AS negative_mentions,
         CAST(count(*) FILTER (WHERE lower(sentiment_label) = 'neutral') AS BIGINT) AS neutral_mentions,
         CAST(count(*) AS BIGINT) AS total_mentions
  FROM silver_posts GROUP BY ALL
)"""

DAILY_PRICES_CTE = f"""
daily_open_close AS (
  SELECT symbol, {_UTC_DATE.format('"timestamp"')} AS event_date,
         arg_min(open, "timestamp") FILTER (WHERE open IS NOT NULL) AS open_price,
         arg_max(close, "timestamp") FILTER (WHERE close IS NOT NULL) AS close_price
  FROM silver_prices GROUP BY ALL
),
daily_prices AS (
  SELECT symbol, event_date, open_price, close_price, {_PCT} AS price_change_pct FROM daily_open_close
)"""

#: Signs of the mood and of the move decide both directions and, multiplied, their agreement.
FACT_CTE = f"""
moods AS (
  SELECT symbol, event_date, COLUMNS('_mentions$'), sign(positive_mentions - negative_mentions) AS mood FROM daily_sentiment
),
signs AS (
  SELECT * REPLACE (ifnull(positive_mentions, 0) AS positive_mentions, ifnull(negative_mentions, 0) AS negative_mentions,
                    ifnull(neutral_mentions, 0) AS neutral_mentions, ifnull(total_mentions, 0) AS total_mentions,
                    ifnull(mood, 0) AS mood),
         ifnull(sign(price_change_pct), 0) AS move
  FROM daily_prices LEFT JOIN moods USING (symbol, event_date)
),
fact AS (
  SELECT symbol, event_date, COLUMNS('_mentions$'), open_price, close_price, price_change_pct,
         (['negative_day', 'neutral_day', 'positive_day'])[CAST(mood AS INTEGER) + 2] AS sentiment_direction,
         (['negative_day', 'price_flat', 'positive_day'])[CAST(move AS INTEGER) + 2] AS price_direction,
         CAST(mood * move = 1 AS INTEGER) AS aligned_flag
  FROM signs WHERE event_date >= DATE '{config.FACT_CUTOFF}' + INTERVAL 1 DAY
)"""

_GOLD = f"WITH {SILVER_POSTS_CTE}, {SILVER_PRICES_CTE}, {DAILY_SENTIMENT_CTE}, {DAILY_PRICES_CTE}, {FACT_CTE}"

SILVER_POSTS_SQL = f"WITH {SILVER_POSTS_CTE} SELECT * FROM silver_posts"

SILVER_PRICES_SQL = f"WITH {SILVER_PRICES_CTE} SELECT * FROM silver_prices"

BRONZE_POSTS_SQL = f"WITH {SILVER_POSTS_CTE} SELECT * FROM bronze_posts"

DAILY_SENTIMENT_SQL = f"WITH {SILVER_POSTS_CTE}, {DAILY_SENTIMENT_CTE} SELECT * FROM daily_sentiment"

DAILY_PRICES_SQL = f"WITH {SILVER_PRICES_CTE}, {DAILY_PRICES_CTE} SELECT * FROM daily_prices"

DAILY_PRICES_FIRST_CANDLE_SQL = f"""
WITH {SILVER_PRICES_CTE},
firsts AS (
  SELECT symbol, {_UTC_DATE.format('"timestamp"')} AS event_date, open AS open_price, close AS close_price,
         row_number() OVER (PARTITION BY symbol, {_UTC_DATE.format('"timestamp"')} ORDER BY "timestamp") AS k
  FROM silver_prices
)
SELECT symbol, event_date, open_price, close_price, {_PCT} AS price_change_pct FROM firsts WHERE k = 1"""

SENTIMENT_PRICE_FACT_SQL = f"{_GOLD} SELECT * FROM fact"

ALIGNMENT_KPI_SQL = f"""{_GOLD}
SELECT symbol, CAST(count(*) AS BIGINT) AS days, CAST(sum(aligned_flag) AS BIGINT) AS aligned_days,
       {_round2('100.0 * sum(aligned_flag) / count(*)')} AS alignment_pct
FROM fact GROUP BY symbol"""

ALIGNMENT_BY_MONTH_SQL = f"""{_GOLD}
SELECT symbol, CAST(year(event_date) AS INTEGER) AS year, CAST(month(event_date) AS INTEGER) AS month,
       CAST(count(*) AS BIGINT) AS days, CAST(sum(aligned_flag) AS BIGINT) AS aligned_days,
       {_round2('100.0 * sum(aligned_flag) / count(*)')} AS alignment_pct
FROM fact GROUP BY ALL"""

ALIGNMENT_BY_WEEKEND_SQL = f"""{_GOLD}
SELECT symbol, dayofweek(event_date) IN (0, 6) AS is_weekend,
       CAST(count(*) AS BIGINT) AS days, CAST(sum(aligned_flag) AS BIGINT) AS aligned_days,
       {_round2('100.0 * sum(aligned_flag) / count(*)')} AS alignment_pct
FROM fact GROUP BY ALL"""

DIVERGENCE_DAYS_SQL = f"""{_GOLD}
SELECT symbol, event_date, sentiment_direction, price_direction, positive_mentions, negative_mentions,
       total_mentions, price_change_pct
FROM fact
WHERE (sentiment_direction = 'positive_day' AND price_direction = 'negative_day')
   OR (sentiment_direction = 'negative_day' AND price_direction = 'positive_day')"""

DAILY_ALIGNMENT_STATS_SQL = f"""{_GOLD}
SELECT event_date, CAST(count(*) AS BIGINT) AS symbols, CAST(sum(aligned_flag) AS BIGINT) AS aligned,
       CAST(count(*) FILTER (WHERE sentiment_direction = 'positive_day') AS BIGINT) AS positive_sentiment,
       CAST(count(*) FILTER (WHERE sentiment_direction = 'negative_day') AS BIGINT) AS negative_sentiment,
       CAST(count(*) FILTER (WHERE price_direction = 'positive_day') AS BIGINT) AS rising,
       CAST(count(*) FILTER (WHERE price_direction = 'negative_day') AS BIGINT) AS falling,
       {_round2('100.0 * sum(aligned_flag) / count(*)')} AS alignment_pct
FROM fact GROUP BY event_date"""

NEXT_DAY_ALIGNMENT_SQL = f"""{_GOLD},
pairs AS (
  SELECT a.symbol, a.sentiment_direction AS sd, b.price_direction AS pd
  FROM fact a JOIN fact b ON a.symbol = b.symbol AND b.event_date = a.event_date + INTERVAL 1 DAY
)
SELECT symbol, CAST(count(*) AS BIGINT) AS pairs,
       CAST(count(*) FILTER (WHERE sd = pd AND sd IN ('positive_day', 'negative_day')) AS BIGINT) AS aligned_pairs,
       {_round2("100.0 * count(*) FILTER (WHERE sd = pd AND sd IN ('positive_day', 'negative_day')) / count(*)")} AS alignment_pct
FROM pairs GROUP BY symbol"""

ROLLING_SENTIMENT_7D_SQL = f"""WITH {SILVER_POSTS_CTE}, {DAILY_SENTIMENT_CTE}
SELECT a.symbol, a.event_date,
       CAST(sum(b.positive_mentions) AS BIGINT) AS pos_w, CAST(sum(b.negative_mentions) AS BIGINT) AS neg_w,
       CAST(sum(b.neutral_mentions) AS BIGINT) AS neu_w, CAST(sum(b.total_mentions) AS BIGINT) AS total_w,
       CASE WHEN sum(b.total_mentions) = 0 THEN NULL
            ELSE (sum(b.positive_mentions) - sum(b.negative_mentions)) / sum(b.total_mentions) END AS net_w
FROM daily_sentiment a JOIN daily_sentiment b
  ON a.symbol = b.symbol AND b.event_date BETWEEN a.event_date - INTERVAL 6 DAY AND a.event_date
GROUP BY a.symbol, a.event_date"""

TOP_MENTION_DAYS_SQL = f"""WITH {SILVER_POSTS_CTE}, {DAILY_SENTIMENT_CTE},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY total_mentions DESC, event_date) AS r
  FROM daily_sentiment
)
SELECT symbol, CAST(r AS INTEGER) AS rank, event_date, total_mentions, positive_mentions, negative_mentions
FROM ranked WHERE r <= 5"""

SYMBOL_DAILY_SHARE_SQL = f"""WITH {SILVER_POSTS_CTE}, {DAILY_SENTIMENT_CTE}
SELECT symbol, event_date, total_mentions,
       CAST(sum(total_mentions) OVER (PARTITION BY event_date) AS BIGINT) AS day_total,
       total_mentions / sum(total_mentions) OVER (PARTITION BY event_date) AS share
FROM daily_sentiment WHERE symbol <> 'UNKNOWN'"""

COVERAGE_GAPS_SQL = f"""WITH {SILVER_POSTS_CTE}, {SILVER_PRICES_CTE}, {DAILY_SENTIMENT_CTE}, {DAILY_PRICES_CTE}
SELECT s.symbol, s.event_date, 'posts_only' AS side, s.total_mentions FROM daily_sentiment s
WHERE NOT EXISTS (SELECT 1 FROM daily_prices p WHERE p.symbol = s.symbol AND p.event_date = s.event_date)
UNION ALL
SELECT p.symbol, p.event_date, 'prices_only', CAST(NULL AS BIGINT) FROM daily_prices p
WHERE NOT EXISTS (SELECT 1 FROM daily_sentiment s WHERE p.symbol = s.symbol AND p.event_date = s.event_date)"""

DAILY_OHLC_SQL = f"""WITH {SILVER_PRICES_CTE}
SELECT symbol, {_UTC_DATE.format('"timestamp"')} AS day,
       arg_min(open, "timestamp") FILTER (WHERE open IS NOT NULL) AS open,
       max(high) AS high, min(low) AS low,
       arg_max(close, "timestamp") FILTER (WHERE close IS NOT NULL) AS close,
       CAST(count(*) AS BIGINT) AS candles
FROM silver_prices GROUP BY ALL"""

CANDLE_SANITY_SQL = f"""WITH {SILVER_PRICES_CTE}
SELECT * FROM (
  SELECT symbol, "timestamp", open, high, low, close,
         CASE WHEN open <= 0 OR high <= 0 OR low <= 0 OR close <= 0 THEN 'non_positive'
              WHEN high < greatest(open, close) THEN 'high_below_body'
              WHEN low > least(open, close) THEN 'low_above_body'
              WHEN high < low THEN 'high_below_low' END AS issue
  FROM silver_prices
  WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
) WHERE issue IS NOT NULL"""

SENTIMENT_BY_COMMUNITY_SQL = f"""WITH {SILVER_POSTS_CTE}
SELECT subreddit, symbol, event_date_reddit AS event_date,
       CAST(count(*) FILTER (WHERE lower(sentiment_label) = 'positive') AS BIGINT) AS positive,
       CAST(count(*) FILTER (WHERE lower(sentiment_label) = 'negative') AS BIGINT) AS negative,
       CAST(count(*) FILTER (WHERE lower(sentiment_label) = 'neutral') AS BIGINT) AS neutral,
       CAST(count(*) AS BIGINT) AS total
FROM silver_posts GROUP BY ALL"""

KEYWORD_SYMBOL_COVERAGE_SQL = f"""WITH {SILVER_POSTS_CTE}
SELECT keyword, any_value(symbol) AS symbol, CAST(count(*) AS BIGINT) AS posts FROM silver_posts GROUP BY keyword"""

_DISTINCT_FORUM = "SELECT DISTINCT post_id, subreddit, title, created_utc FROM forum_posts"

LEXICON_TERM_HITS_SQL = (
    f"WITH posts AS ({_DISTINCT_FORUM}), terms AS (SELECT * FROM (VALUES "
    + ", ".join(f"('{t}', 'bullish')" for t in config.BULLISH_TERMS)
    + ", "
    + ", ".join(f"('{t}', 'bearish')" for t in config.BEARISH_TERMS)
    + """) AS t(term, polarity))
SELECT t.term, t.polarity, CAST(count(p.post_id) AS BIGINT) AS posts
FROM terms t LEFT JOIN posts p ON contains(lower(p.title), t.term)
GROUP BY t.term, t.polarity"""
)

_MENTIONS = " UNION ALL ".join(
    f"SELECT post_id, subreddit, created_utc, '{sym}' AS symbol FROM posts WHERE {_any_term('lower(title)', kws)}"
    for sym, kws, *_ in config.TRACKED_COINS
)

KEYWORD_DAILY_MENTIONS_SQL = f"""WITH posts AS ({_DISTINCT_FORUM}), m AS ({_MENTIONS})
SELECT symbol, CAST(to_timestamp(created_utc) AT TIME ZONE 'UTC' AS DATE) AS day,
       CAST(count(DISTINCT post_id) AS BIGINT) AS posts, CAST(count(DISTINCT subreddit) AS BIGINT) AS communities
FROM m GROUP BY ALL"""

KEYWORD_COOCCURRENCE_SQL = f"""WITH posts AS ({_DISTINCT_FORUM}), m AS ({_MENTIONS})
SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, CAST(count(DISTINCT a.post_id) AS BIGINT) AS posts
FROM m a JOIN m b ON a.post_id = b.post_id AND a.symbol < b.symbol
GROUP BY ALL"""

COMMUNITY_DAILY_ACTIVITY_SQL = f"""
SELECT subreddit, CAST(to_timestamp(created_utc) AT TIME ZONE 'UTC' AS DATE) AS day,
       CAST(count(DISTINCT post_id) AS BIGINT) AS posts, CAST(count(*) AS BIGINT) AS fetch_rows,
       CAST(count(DISTINCT CASE WHEN {_any_term('lower(title)', config.KEYWORDS)} THEN post_id END) AS BIGINT) AS keyword_posts
FROM forum_posts GROUP BY ALL"""

FETCH_RUN_STATS_SQL = """
WITH firsts AS (SELECT post_id, min(fetched_at) AS first_fetch FROM forum_posts GROUP BY post_id)
SELECT f.fetched_at, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT f.post_id) AS BIGINT) AS posts,
       CAST(count(DISTINCT CASE WHEN f.fetched_at = x.first_fetch THEN f.post_id END) AS BIGINT) AS new_posts,
       CAST(count(DISTINCT f.post_id) - count(DISTINCT CASE WHEN f.fetched_at = x.first_fetch THEN f.post_id END) AS BIGINT) AS refetched,
       max((epoch_us(f.fetched_at) - f.created_utc * 1000000) / 3600000000.0) AS max_age_hours
FROM forum_posts f JOIN firsts x USING (post_id)
GROUP BY f.fetched_at"""

NEWEST_POSTS_PER_COMMUNITY_SQL = f"""
WITH posts AS ({_DISTINCT_FORUM}),
ranked AS (SELECT *, row_number() OVER (PARTITION BY subreddit ORDER BY created_utc DESC, post_id) AS r FROM posts)
SELECT subreddit, post_id, title, to_timestamp(created_utc) AS created_utc, CAST(r AS INTEGER) AS rank
FROM ranked WHERE r <= {config.POST_LIMIT}"""

DECODE_PRICE_PAYLOADS_SQL = """
WITH parsed AS (
  SELECT request_id, coin_id, TRY_CAST(payload AS JSON) AS j FROM price_responses
  WHERE payload IS NOT NULL AND json_valid(payload) AND json_type(TRY_CAST(payload AS JSON)) = 'ARRAY'
),
good AS (
  SELECT request_id, coin_id, TRY_CAST(j AS DOUBLE[][]) AS arr FROM parsed
),
valid AS (
  SELECT * FROM good WHERE arr IS NOT NULL
    AND len(list_filter(arr, lambda e: e IS NULL OR len(e) <> 5 OR len(list_filter(e, lambda v: v IS NULL)) > 0)) = 0
)
SELECT request_id, coin_id, make_timestamp(CAST(e[1] AS BIGINT) * 1000) AS candle_ts,
       e[2] AS open, e[3] AS high, e[4] AS low, e[5] AS close
FROM (SELECT request_id, coin_id, unnest(arr) AS e FROM valid)"""

LATE_POSTS_REPORT_SQL = """
WITH f AS (
  SELECT *, strptime(regexp_extract(landing_file, '(\\d{8}_\\d{6})', 1), '%Y%m%d_%H%M%S') AT TIME ZONE 'UTC' AS landed_at
  FROM landed_posts
)
SELECT landing_file, any_value(landed_at) AS landed_at, CAST(count(*) AS BIGINT) AS records,
       CAST(count(*) FILTER (WHERE created_utc IS NULL) AS BIGINT) AS null_created,
       CAST(count(*) FILTER (WHERE epoch_us(landed_at) - epoch_us(created_utc) > 24 * 3600000000) AS BIGINT) AS late_records,
       max((epoch_us(landed_at) - epoch_us(created_utc)) / 3600000000.0) AS max_late_hours
FROM f GROUP BY landing_file"""

ANNOTATOR_AGREEMENT_SQL = """
WITH l AS (SELECT post_id, lower(trim(label)) AS label FROM post_labels),
c AS (SELECT post_id, label, count(*) AS n FROM l WHERE label IS NOT NULL GROUP BY ALL),
t AS (SELECT post_id, max(n) AS top, count(*) FILTER (WHERE TRUE) AS k FROM c GROUP BY post_id),
w AS (SELECT c.post_id, count(*) AS tops, min(c.label) AS lab FROM c JOIN t USING (post_id) WHERE c.n = t.top GROUP BY c.post_id),
p AS (SELECT post_id, count(*) AS annotations, count(label) AS labeled, count(DISTINCT label) AS distinct_labels FROM l GROUP BY post_id)
SELECT p.post_id, CAST(p.annotations AS BIGINT) AS annotations, CAST(p.labeled AS BIGINT) AS labeled,
       CAST(p.distinct_labels AS BIGINT) AS distinct_labels,
       CASE WHEN w.tops > 1 THEN 'tie' ELSE w.lab END AS majority,
       CASE WHEN w.tops > 1 THEN NULL ELSE t.top / p.labeled END AS agreement
FROM p JOIN t USING (post_id) JOIN w USING (post_id)
WHERE p.labeled > 0"""

QUALITY_REPORT_SQL = f"""WITH {SILVER_POSTS_CTE}, {SILVER_PRICES_CTE},
rp AS (SELECT count(*) AS n, count(*) FILTER (WHERE post_id IS NULL) AS a, count(*) FILTER (WHERE created_utc IS NULL) AS b FROM landed_posts),
bp AS (SELECT count(*) AS n,
              count(*) FILTER (WHERE text IS NULL) AS a,
              count(*) FILTER (WHERE coalesce(length(trim(text, ' ')) > 0, false) = false) AS b,
              count(*) FILTER (WHERE subreddit IS NULL) AS c,
              count(*) FILTER (WHERE keyword IS NULL) AS d,
              count(*) FILTER (WHERE post_id IS NULL) AS e,
              count(*) FILTER (WHERE created_ts IS NULL) AS f
       FROM bronze_posts),
rc AS (SELECT count(*) AS n, count(*) FILTER (WHERE symbol IS NULL) AS a, count(*) FILTER (WHERE "timestamp" IS NULL) AS b FROM landed_candles),
bc AS (SELECT count(*) AS n,
              count(*) FILTER (WHERE "timestamp" IS NULL) AS a, count(*) FILTER (WHERE open IS NULL) AS b,
              count(*) FILTER (WHERE high IS NULL) AS c, count(*) FILTER (WHERE low IS NULL) AS d,
              count(*) FILTER (WHERE close IS NULL) AS e, count(*) FILTER (WHERE symbol IS NULL) AS f
       FROM silver_prices)
SELECT table_name, rule, action, CAST(violations AS BIGINT) AS violations, CAST(checked AS BIGINT) AS checked FROM (
  SELECT 'raw_posts' AS table_name, 'non_null_post_id' AS rule, 'drop' AS action, a AS violations, n AS checked FROM rp
  UNION ALL SELECT 'raw_posts', 'valid_created_utc', 'drop', b, n FROM rp
  UNION ALL SELECT 'bronze_posts', 'non_null_text', 'warn', a, n FROM bp
  UNION ALL SELECT 'bronze_posts', 'non_empty_text', 'warn', b, n FROM bp
  UNION ALL SELECT 'bronze_posts', 'non_null_subreddit', 'warn', c, n FROM bp
  UNION ALL SELECT 'bronze_posts', 'non_null_keyword', 'warn', d, n FROM bp
  UNION ALL SELECT 'silver_posts', 'non_null_post_id', 'fail', e, n FROM bp
  UNION ALL SELECT 'silver_posts', 'valid_created_ts', 'fail', f, n FROM bp
  UNION ALL SELECT 'raw_prices', 'non_null_symbol', 'drop', a, n FROM rc
  UNION ALL SELECT 'raw_prices', 'valid_timestamp', 'drop', b, n FROM rc
  UNION ALL SELECT 'bronze_prices', 'non_null_timestamp', 'warn', a, n FROM bc
  UNION ALL SELECT 'bronze_prices', 'non_null_open', 'warn', b, n FROM bc
  UNION ALL SELECT 'bronze_prices', 'non_null_high', 'warn', c, n FROM bc
  UNION ALL SELECT 'bronze_prices', 'non_null_low', 'warn', d, n FROM bc
  UNION ALL SELECT 'bronze_prices', 'non_null_close', 'warn', e, n FROM bc
  UNION ALL SELECT 'bronze_prices', 'non_null_symbol', 'warn', f, n FROM bc
  UNION ALL SELECT 'silver_prices', 'non_null_symbol', 'fail', f, n FROM bc
  UNION ALL SELECT 'silver_prices', 'valid_timestamp', 'fail', a, n FROM bc
)"""

_FIRST_KEYWORD = "CASE " + " ".join(f"WHEN contains(lower(title), '{k}') THEN '{k}'" for k in config.KEYWORDS) + " END"

COLLECT_POSTS_SQL = f"""
WITH posts AS ({_DISTINCT_FORUM} WHERE subreddit IN ({_quoted(config.COMMUNITIES)})),
ranked AS (SELECT *, row_number() OVER (PARTITION BY subreddit ORDER BY created_utc DESC, post_id) AS r FROM posts)
SELECT post_id, title AS text, to_timestamp(created_utc) AS created_utc, subreddit, {_FIRST_KEYWORD} AS keyword
FROM ranked WHERE r <= {config.POST_LIMIT} AND {_any_term('lower(title)', config.KEYWORDS)}"""

COLLECT_PRICES_SQL = f"""
WITH decoded AS ({DECODE_PRICE_PAYLOADS_SQL}),
as_of AS (SELECT max(requested_at) AS t FROM price_responses)
SELECT c.symbol, d.candle_ts AS "timestamp", d.open, d.high, d.low, d.close
FROM decoded d JOIN coins c ON c.coin_id = d.coin_id, as_of
WHERE d.coin_id IN ({_quoted(config.TRACKED_COIN_IDS)})
  AND d.candle_ts <= timezone('UTC', as_of.t) AND d.candle_ts > timezone('UTC', as_of.t) - INTERVAL 30 DAY"""
