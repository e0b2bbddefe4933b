"""Column expressions over post titles: keyword tags, coin mentions, lexicon score.

All are built-in Spark expressions (plain substring tests on the lower-cased
text), so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from moodline import config


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def contains_any(text: Column | str, terms: Iterable[str]) -> Column:
    """True when ``lower(text)`` contains any term as written (NULL text gives NULL)."""
    lowered = F.lower(_col(text))
    tests = [lowered.contains(F.lit(t)) for t in terms]
    out = tests[0]
    for t in tests[1:]:
        out = out | t
    return out


def first_keyword(text: Column | str, keywords: Sequence[str] = config.KEYWORDS) -> Column:
    """The first keyword, in list order, that ``lower(text)`` contains; NULL if none."""
    lowered = F.lower(_col(text))
    return F.coalesce(*[F.when(lowered.contains(F.lit(k)), F.lit(k)) for k in keywords])


def mentioned_symbols(
    text: Column | str, coins: Sequence[tuple] = config.TRACKED_COINS
) -> Column:
    """Array of tickers whose keywords ``lower(text)`` contains, in coin order."""
    hits = F.array(*[F.when(contains_any(text, kws), F.lit(sym)) for sym, kws, *_ in coins])
    return F.filter(hits, lambda s: s.isNotNull())


def mentions(text: Column | str, keywords: Iterable[str]) -> Column:
    """Boolean: ``lower(text)`` contains one of ``keywords``; False for NULL text."""
    return F.coalesce(contains_any(text, keywords), F.lit(False))


def lexicon_score(
    text: Column | str,
    bullish: Sequence[str] = config.BULLISH_TERMS,
    bearish: Sequence[str] = config.BEARISH_TERMS,
) -> Column:
    """+1 on a bullish term, else -1 on a bearish term, else 0 (NULL text scores 0)."""
    return (
        F.when(contains_any(text, bullish), F.lit(1))
        .when(contains_any(text, bearish), F.lit(-1))
        .otherwise(F.lit(0))
        .cast("int")
    )


def keyword_symbol(
    keyword: Column | str, mapping: dict[str, str] | None = None
) -> Column:
    """Ticker of a keyword, ignoring case; anything else (NULL included) is UNKNOWN."""
    mapping = config.KEYWORD_SYMBOL if mapping is None else mapping
    lookup = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    return F.coalesce(F.try_element_at(lookup, F.lower(_col(keyword))), F.lit(config.UNKNOWN_SYMBOL))


def score_label(score: Column | str, text: Column | str) -> Column:
    """Default classifier: score 1, -1, 0 -> positive, negative, neutral; NULL text -> NULL."""
    s = _col(score)
    return (
        F.when(_col(text).isNull(), F.lit(None).cast("string"))
        .when(s > 0, F.lit("positive"))
        .when(s < 0, F.lit("negative"))
        .otherwise(F.lit("neutral"))
    )


def normalized_label(label: Column | str) -> Column:
    """Annotation label lower-cased with surrounding spaces removed."""
    return F.lower(F.trim(_col(label)))
