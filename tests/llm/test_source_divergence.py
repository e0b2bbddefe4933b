"""The source audit against a brute-force version in Python's whole numbers, on texts made up for the test."""

import random
import re
from collections import Counter, defaultdict

from moodline.llm.source_divergence import audit_sources, share

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def brute_force(rows, top):
    groups, seen = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        terms = [t.translate(ASCII_LOWER) for t in TERM.findall(text or "")]
        groups[lang or "", source or ""].update(terms)
        seen[lang or ""].update(set(terms))
    out = set()
    for lang in seen:
        kept = [t for t, n in seen[lang].items() if n >= 3]
        sources = {s: c for (g, s), c in groups.items() if g == lang}
        whole = sum(sources.values(), Counter())

        def p(counts):
            total = sum(counts[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (counts[t] + 1) // total for t in kept}

        shares, q = {s: p(c) for s, c in sources.items()}, p(whole)
        for s in sources:
            pairs = [(o, sum((shares[s][t] - shares[o][t]) ** 2 // shares[o][t] for t in kept)) for o in sources if o != s]
            marks = [(t, (shares[s][t] - q[t]) ** 2 // q[t]) for t in kept if sources[s][t] and shares[s][t] > q[t]]
            for part, found, limit in (("pair", pairs, None), ("term", marks, top)):
                found = sorted(found, key=lambda x: (-x[1], x[0].encode()))[:limit]
                out |= {(lang, s, part, item, value, rank) for rank, (item, value) in enumerate(found, 1)}
    return out


def test_equals_brute_force(spark):
    random.seed(5)
    words = [f"w{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(200)] + ["Éa", "漢字", "ÀB", "THE", "the"]
    rows = [
        (random.choice(["en", "en", "de", None]), random.choice(["a", "b", "é", "", None]), " ".join(random.choices(words, range(205, 0, -1), k=random.randrange(120))) + "\x00x_y'z9")
        for _ in range(300)
    ]
    rows += [("fr", "a", "one"), ("fr", "b", None), ("en", "silent", ""), ("xx", "alone", "a a a")]
    table = spark.createDataFrame([(*r, 1, "x") for r in rows], "lang string, source string, text string, n bigint, term string").repartition(5)
    found = [tuple(r) for r in audit_sources(table, top=20).collect()]
    assert len(found) == len(set(found))
    assert set(found) == brute_force(rows, 20)


def test_without_documents(spark):
    assert audit_sources(spark.createDataFrame([], "lang string, source string, text string")).count() == 0


def test_share_is_exact_where_products_exceed_64_bits():
    for count, total in ((1, 3), (10**12 + 7, 10**13 + 9), (5, 5), (0, 1)):
        assert share(count, total) == 1 + 10**9 * count // total
