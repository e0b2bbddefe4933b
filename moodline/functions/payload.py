"""Parsing of candle-service reply payloads (JSON arrays of ``[epoch_ms, o, h, l, c]``)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CANDLE_ARRAY = "array<array<double>>"

NUMBER = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
GAP = r"[ \t\r\n]*"
#: One candle: a JSON array of five numbers.
CANDLE = rf"\[{GAP}{NUMBER}(?:{GAP},{GAP}{NUMBER}){{4}}{GAP}\]"


def parsed_candles(payload: Column) -> Column:
    """The payload as ``array<array<double>>``; NULL when it is not a JSON array of
    five-number arrays (NULL text, an error object, cut-off text, a short element,
    a quoted number, text or brackets after the end)."""
    parsed = F.from_json(F.trim(F.regexp_replace(payload, r"[\t\r\n]", " ")), CANDLE_ARRAY, {"mode": "PERMISSIVE"})
    # JSON readers pass over what follows the first value, so the text is checked by
    # itself: with every candle written as "c", what is left must be "[c,c,...,c]".
    left = F.regexp_replace(F.regexp_replace(payload, CANDLE, "c"), r"[ \t\r\n]", "")
    expected = F.concat(F.lit("["), F.array_join(F.array_repeat(F.lit("c"), F.size(parsed)), ","), F.lit("]"))
    return F.when(left == expected, parsed)


def candle_time(element: Column) -> Column:
    """Epoch milliseconds of a decoded element as a TIMESTAMP."""
    return F.timestamp_millis(element.getItem(0).cast("long"))
