"""Default vocabularies, run parameters and quality rules of the job.

Every operator takes these as arguments; the values here are the defaults.
"""

from __future__ import annotations

from dataclasses import dataclass

# Tracked coins, in keyword priority order (long form before the short one):
# (ticker, title keywords, price-service coin id, display name, category).
TRACKED_COINS = (
    ("BTC", ("bitcoin", "btc"), "bitcoin", "Bitcoin", "Layer 1"),
    ("ETH", ("ethereum", "eth"), "ethereum", "Ethereum", "Layer 1"),
    ("BNB", ("binance", "bnb"), "binancecoin", "Binance Coin", "Exchange"),
    ("SOL", ("solana", "sol"), "solana", "Solana", "Layer 1"),
    ("XRP", ("ripple", "xrp"), "ripple", "Ripple", "Payments"),
    ("DOGE", ("dogecoin", "doge"), "dogecoin", "Dogecoin", "Meme"),
    ("ADA", ("cardano", "ada"), "cardano", "Cardano", "Layer 1"),
    ("DOT", ("polkadot", "dot"), "polkadot", "Polkadot", "Interoperability"),
)

# Title keywords in matching order; the first one a title contains is its tag.
KEYWORDS = tuple(k for _, kws, *_ in TRACKED_COINS for k in kws)

# Keyword (lower case) -> ticker.
KEYWORD_SYMBOL = {k: sym for sym, kws, *_ in TRACKED_COINS for k in kws}

# Price-service coin ids of the tracked coins.
TRACKED_COIN_IDS = tuple(cid for _, _, cid, _, _ in TRACKED_COINS)

UNKNOWN_SYMBOL = "UNKNOWN"

# Forum communities the post collector lists, matched case-sensitively.
COMMUNITIES = (
    "CryptoCurrency", "Bitcoin", "CryptoMarkets", "Ethereum", "Dogecoin", "Altcoin",
    "DeFi", "BitcoinBeginners", "NFT", "CryptoMoonShots",
)

# Newest posts taken per community and fetch run.
POST_LIMIT = 500

# Bullish lexicon terms, matched as written against the lower-cased title, so the
# capitalised ones (ATH, HODL) can never match.
BULLISH_TERMS = (
    "bullish", "pump", "moon", "rocket", "breakout", "rally", "green", "ATH",
    "accumulation", "strong support", "moonshot", "buy", "uptrend", "HODL", "bullrun",
    "new high", "diamond hands", "parabolic", "squeeze", "massive gains",
    "bullish reversal", "holding", "entry point", "support level", "oversold",
    "undervalued", "next leg up", "break resistance", "price discovery",
    "bullish sentiment", "run up", "skyrocket",
)

# Bearish lexicon terms, matched the same way (FUD never matches).
BEARISH_TERMS = (
    "bearish", "crash", "dump", "fear", "FUD", "selloff", "red", "capitulation",
    "breakdown", "resistance failure", "liquidation", "rug pull", "scam", "manipulation",
    "bloodbath", "panic", "sell pressure", "fake pump", "trend reversal", "weak hands",
    "market crash", "bear flag", "sell wall", "overbought", "price rejection",
    "failed breakout", "bearish divergence", "short squeeze fail", "downtrend",
    "lower low", "death cross", "bleeding",
)

# Day directions with their display label and chart colour.
DIRECTIONS = (
    ("positive_day", "Positive", "#2ecc71"),
    ("negative_day", "Negative", "#e74c3c"),
    ("neutral_day", "Neutral", "#95a5a6"),
)

POSITIVE_DAY = "positive_day"
NEGATIVE_DAY = "negative_day"
NEUTRAL_DAY = "neutral_day"
PRICE_FLAT = "price_flat"

# Look-back values the candle service accepts (compared case-insensitively).
ALLOWED_LOOKBACK = ("1", "7", "14", "30", "90", "180", "365", "max")
DEFAULT_LOOKBACK = "30"

# Fact rows keep days strictly after this date.
FACT_CUTOFF = "2025-06-01"

# Calendar dimension bounds, both included.
CALENDAR_START = "2025-01-01"
CALENDAR_END = "2025-12-31"

POSTS_SOURCE = "reddit"
PRICES_SOURCE = "CoinGecko"

POSTS_LANDING_PREFIX = "reddit_sentiment"
PRICES_LANDING_PREFIX = "coingecko_ohlc"

# Type hints applied over JSON inference of the landing files.
POSTS_HINTS = {"post_id": "STRING", "created_utc": "TIMESTAMP"}
PRICES_HINTS = {"timestamp": "TIMESTAMP"}


@dataclass(frozen=True)
class Rule:
    """A named data-quality predicate (Spark SQL) with what to do on a violation.

    ``action`` is ``drop`` (remove the row), ``warn`` (keep it, count it) or
    ``fail`` (abort the update). A predicate that evaluates to NULL is a violation.
    """

    name: str
    predicate: str
    action: str


RAW_POSTS_RULES = (
    Rule("non_null_post_id", "post_id IS NOT NULL", "drop"),
    Rule("valid_created_utc", "created_utc IS NOT NULL", "drop"),
)

BRONZE_POSTS_RULES = (
    Rule("non_null_text", "text IS NOT NULL", "warn"),
    Rule("non_empty_text", "length(trim(text)) > 0", "warn"),
    Rule("non_null_subreddit", "subreddit IS NOT NULL", "warn"),
    Rule("non_null_keyword", "keyword IS NOT NULL", "warn"),
)

SILVER_POSTS_RULES = (
    Rule("non_null_post_id", "post_id IS NOT NULL", "fail"),
    Rule("valid_created_ts", "created_ts IS NOT NULL", "fail"),
)

RAW_PRICES_RULES = (
    Rule("non_null_symbol", "symbol IS NOT NULL", "drop"),
    Rule("valid_timestamp", "timestamp IS NOT NULL", "drop"),
)

BRONZE_PRICES_RULES = (
    Rule("non_null_timestamp", "timestamp IS NOT NULL", "warn"),
    Rule("non_null_open", "open IS NOT NULL", "warn"),
    Rule("non_null_high", "high IS NOT NULL", "warn"),
    Rule("non_null_low", "low IS NOT NULL", "warn"),
    Rule("non_null_close", "close IS NOT NULL", "warn"),
    Rule("non_null_symbol", "symbol IS NOT NULL", "warn"),
)

SILVER_PRICES_RULES = (
    Rule("non_null_symbol", "symbol IS NOT NULL", "fail"),
    Rule("valid_timestamp", "timestamp IS NOT NULL", "fail"),
)

# Rows the quarantine tables copy from raw (any warn rule broken).
POSTS_QUARANTINE_RULES = BRONZE_POSTS_RULES
PRICES_QUARANTINE_RULES = BRONZE_PRICES_RULES
