"""Toxic texts, read through their disguises.

Writers hide abuse by look-alike signs, spaces between letters and repeated letters. The
signs of a suspicious span form a lattice of the letters they may stand for; a Viterbi
search under a character model of the corpus picks the likeliest reading. The restored
words are then scored by word beginnings that labelled toxic texts favour.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodline.llm.batches import release_after, text_slices
from moodline.llm.labelled import calibrate, labelled_sample, sigmoid
from moodline.session import run_folder
from moodline.sources.storage import materialize

#: Letters of the character model after the word boundary; all other signs share one more symbol.
LETTERS = "abcdefghijklmnopqrstuvwxyzàáâãäåæçèéêëìíîïñòóôõöøœùúûüßÿ"
OTHER = len(LETTERS) + 1
SYMBOLS = OTHER + 1
CODE = {c: i for i, c in enumerate(LETTERS, 1)}

#: Letters that a sign may stand for.
LOOKALIKES = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "bg", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "il", "|": "il", "+": "t", "€": "e", "£": "l", "(": "c", "¡": "i", "§": "s", "µ": "u",
}
SUBSTITUTE_COST = 1.0  # in nats, as are the next two
DROP_SIGN_COST = 5.0
DROP_REPEAT_COST = 0.7

SIGNS = re.escape("".join(LOOKALIKES))
PUNCTUATION = "".join(c for c in LOOKALIKES if not c.isalnum())  # at the ends of a word it may be just that
#: What a token in lower case looks like if it may be a disguise: a look-alike beside a letter,
#: a letter three times, or single letters with signs between them.
DISGUISED = re.compile(rf"[^\W\d_][{SIGNS}]|[{SIGNS}][^\W\d_]|([^\W\d_])\1\1|(?<![^\W_])[^\W_](?:[^\w\s]|_)+[^\W_](?![^\W_])")
#: Letters with signs between them, and doubled ones: both are common in honest words too.
SPLIT = re.compile(r"[^\W\d_](?:[^\w\s]|_)+[^\W\d_]")
DOUBLED = re.compile(r"([^\W\d_])\1")
#: Four or more single signs with spaces between them, and punctuation at either end.
SPACED = re.compile(r"(?<!\S)[^\w\s]*\S(?: \S){3,}[^\w\s]*(?!\S)")
GAP = "\u2423"  # stands for such a space, which may end a word or not
#: What a sign of a span may be read as, with the letter's code and the cost.
READINGS = {c: [(c, code, 0.0)] for c, code in CODE.items()}
READINGS |= {sign: [(c, CODE[c], SUBSTITUTE_COST) for c in letters] for sign, letters in LOOKALIKES.items()}
READINGS[GAP] = [(" ", 0, 0.0)]
WORD = re.compile(r"[^\W\d_]{3,}")
BEGINNINGS = (4, 5, 6, 7)

PER_CLASS = 4_000
EVIDENCE = 18.0
EXPLAINED = 0.25
#: Words that a task remembers at a time; each takes a few hundred bytes.
CACHED_WORDS = 100_000
#: Text that letters are counted in at a time; each byte takes about thirty meanwhile.
COUNTED_BYTES = 1 << 20


# ------------------------------------------------------------------ character model


def character_model(df: DataFrame, text: str = "text") -> np.ndarray:
    """Log-probabilities of each letter after two others, counted over all whole texts.

    Each task sums its trigrams in one array; what reaches the driver is bounded by the
    cube of the number of symbols.
    """
    table = np.full(0x110000, OTHER, np.int32)
    for space in " \t\r\n\x0b\x0c\xa0":
        table[ord(space)] = 0
    for letter, code in CODE.items():
        table[ord(letter)] = table[ord(letter.upper()[0])] = code

    @release_after
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SYMBOLS**3, np.int64)
        for batch in text_slices(batches, "_text", COUNTED_BYTES):
            joined = "  ".join(["", *pc.drop_null(batch.column("_text")).to_pylist(), ""])
            codes = table[np.frombuffer(joined.encode("utf-32-le"), np.uint32)]
            total += np.bincount((codes[:-2] * SYMBOLS + codes[1:-1]) * SYMBOLS + codes[2:], minlength=len(total))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["gram", "n"])

    grams = df.select(df[text].alias("_text")).mapInArrow(count, "gram bigint, n bigint").groupBy("gram").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(SYMBOLS**3)
    counts[grams["gram"].to_numpy(np.int64)] = grams["n"].to_numpy(np.float64)
    counts = counts.reshape((SYMBOLS,) * 3)
    pairs = counts.sum(axis=0) + 0.1
    pairs /= pairs.sum(axis=1, keepdims=True)
    return np.log((counts + 5 * pairs[None]) / (counts.sum(axis=2, keepdims=True) + 5))


def restore_span(span: str, model: list[list[list[float]]]) -> str:
    """The likeliest words behind a disguised span: the best path through its lattice of letters.

    A path is known by its last two letters; each letter points back to the one before it, so
    that time and memory grow with the length of the span only.
    """
    paths: dict[tuple[int, int], tuple[float, tuple | None]] = {(0, 0): (0.0, None)}
    last = ""
    for sign in span:
        readings = READINGS.get(sign, ())
        drop = None if sign in CODE else DROP_SIGN_COST if sign in LOOKALIKES else 0.0
        step: dict[tuple[int, int], tuple[float, tuple | None]] = {}
        for (a, b), (score, word) in paths.items():
            following = model[a][b]
            for letter, code, cost in readings:
                total = score - cost + following[code]
                if (b, code) not in step or total > step[b, code][0]:
                    step[b, code] = (total, (letter, word))
            cost = DROP_REPEAT_COST if sign == last and word else drop  # what is repeated may be said once
            if cost is not None and ((a, b) not in step or score - cost > step[a, b][0]):
                step[a, b] = (score - cost, word)
        paths, last = step, last if sign == GAP else sign
    word = max(((score + model[a][b][0], word) for (a, b), (score, word) in paths.items()), key=lambda path: path[0])[1]
    letters = []
    while word:
        letter, word = word
        letters.append(letter)
    return "".join(reversed(letters))


class Reader(dict):
    """The words of whole texts in lower case, disguised ones restored.

    Split words and those with doubled letters count both as written and as restored.
    Each distinct token is read once and remembered, up to a bound.
    """

    def __init__(self, model: np.ndarray):
        super().__init__()
        self._model = model.tolist()

    def __missing__(self, token: str) -> tuple[str, ...]:
        if len(self) > CACHED_WORDS:
            self.clear()
        disguised, split = GAP in token or DISGUISED.search(token), SPLIT.search(token)
        found = [] if disguised and not split else WORD.findall(token)
        if disguised or split or DOUBLED.search(token):
            for span in {token, token.strip(PUNCTUATION)}:
                found += WORD.findall(restore_span(span, self._model))
        words = self[token] = tuple(found)
        return words

    def words(self, text: str) -> set[str]:
        text = SPACED.sub(lambda m: m[0].replace(" ", GAP), text.lower())
        return set(chain.from_iterable(map(self.__getitem__, set(text.split()))))


# ------------------------------------------------------------------ toxic words


def word_features(word: str) -> list[str]:
    """The word itself, marked as whole, and its longer beginnings."""
    return [word + " ", *(word[:n] for n in BEGINNINGS if len(word) >= n)]


@dataclass(frozen=True)
class ToxicityModel:
    characters: np.ndarray
    weights: dict[str, float]  # of words and word beginnings
    slope: float
    intercept: float


class WordWeights(dict):
    """The largest weight among a word's features, found when first asked for."""

    def __init__(self, weights: dict[str, float]):
        super().__init__()
        self._weights = weights

    def __missing__(self, word: str) -> float:
        if len(self) > CACHED_WORDS:
            self.clear()
        weight = self[word] = max(self._weights.get(f, 0.0) for f in word_features(word))
        return weight

    def evidence(self, words: Iterable[str]) -> float:
        """Logarithm of one plus the summed weight of distinct words: the first one says most."""
        return math.log1p(sum(map(self.__getitem__, words)))


def log_likelihood_ratio(k1: np.ndarray, k0: np.ndarray, n1: int, n0: int) -> np.ndarray:
    """Evidence that a feature in ``k1`` of ``n1`` and ``k0`` of ``n0`` texts has different shares in the two."""
    share = (k1 + k0) / (n1 + n0)
    total = np.zeros(len(share))
    for k, n in ((k1, n1), (k0, n0)):
        for seen, expected in ((k, share * n), (n - k, (1 - share) * n)):
            total += seen * np.log(np.maximum(seen, 1e-9) / np.maximum(expected, 1e-9))
    return 2 * total


def explaining_features(texts: list[np.ndarray], others: np.ndarray, n0: int) -> list[int]:
    """Features that explain why texts are toxic, strongest first.

    ``texts`` holds each toxic text's features by number, ``others`` how many of the ``n0``
    other texts have each feature. Each feature found leaves its texts a quarter of their
    say in what comes next: else every word of a toxic text with a dozen near copies would
    seem toxic.
    """
    owner = np.repeat(np.arange(len(texts)), list(map(len, texts)))
    feature = np.concatenate([np.empty(0, np.int64), *texts]).astype(np.int64)
    say = np.ones(len(texts))
    chosen: list[int] = []
    while len(feature):
        left = np.bincount(feature, weights=say[owner], minlength=len(others))
        evidence = np.where(left / len(texts) > 5 * others / n0, log_likelihood_ratio(left, others, len(texts), n0), 0.0)
        best = int(evidence.argmax())
        if evidence[best] < EVIDENCE:
            break
        chosen.append(best)
        say[owner[feature == best]] *= EXPLAINED
        owner, feature = owner[feature != best], feature[feature != best]
    return chosen


def train(df: DataFrame, labels: DataFrame, label: str = "toxic", per_class: int = PER_CLASS) -> ToxicityModel:
    """Learn the character model from all texts and toxic words from a labelled sample.

    The sample holds at most ``per_class`` texts of each class, none from the held-out fold.
    A word or word beginning counts when its share of toxic texts, less what stronger ones
    explain, exceeds that of others with a log-likelihood ratio of ``EVIDENCE`` or more;
    its weight is the log ratio of the shares. With no labelled text every text scores one half.
    The sample's words are stored, so that its texts are read once and by one Python worker per task.
    """
    characters = character_model(df)
    sample = labelled_sample(df, labels, label, per_class)
    shipped = df.sparkSession.sparkContext.broadcast(characters)

    @F.pandas_udf("array<string>")
    @release_after
    def read(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        reader = Reader(shipped.value)
        for texts in batches:
            yield texts.map(lambda t: sorted(reader.words(t)))

    @F.pandas_udf("array<string>")
    @release_after
    def features(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = lru_cache(CACHED_WORDS)(word_features)  # texts share the features of their common words
        for words in batches:
            yield words.map(lambda ws: sorted({f for w in ws for f in known(w)}))

    rows = materialize(sample.rows.select("label", read("text").alias("words")), run_folder(df.sparkSession, "toxicity"))
    sizes = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    n1, n0 = max(sizes.get(1, 0), 1), max(sizes.get(0, 0), 1)
    counts = rows.select("label", F.explode(features("words")).alias("feature")).groupBy("feature")
    counts = counts.agg(F.sum("label").cast("double").alias("k1"), F.sum(1 - F.col("label")).cast("double").alias("k0"))
    # Half as many toxic texts as EVIDENCE takes where no other text has the feature.
    fewest = EVIDENCE / (4 * math.log((n1 + n0) / n1))
    telling = counts.filter((F.col("k1") >= fewest) & (F.col("k1") / n1 > 5 * F.col("k0") / n0)).toPandas()
    telling = telling[log_likelihood_ratio(telling["k1"].to_numpy(float), telling["k0"].to_numpy(float), n1, n0) >= EVIDENCE]
    telling = telling.assign(size=-telling["feature"].str.len()).sort_values(["size", "feature"])  # of equals, the most specific wins
    number = {f: i for i, f in enumerate(telling["feature"])}

    @F.pandas_udf("array<int>")
    def numbers(words: pd.Series) -> pd.Series:
        return words.map(lambda ws: sorted({number[f] for w in ws for f in word_features(w) if f in number}))

    toxic = rows.filter("label = 1").select(numbers("words").alias("features")).toPandas()["features"]
    k1, k0 = telling["k1"].to_numpy(np.float64), telling["k0"].to_numpy(np.float64)
    weight = np.log((k1 + 0.1) / n1) - np.log((k0 + 0.1) / n0)
    names = telling["feature"].to_numpy()
    weights = {names[i]: float(weight[i]) for i in explaining_features(list(toxic), k0, n0)}
    evidence = WordWeights(weights).evidence

    @F.pandas_udf("double")
    def found(words: pd.Series) -> pd.Series:
        return words.map(evidence).astype(float)

    scored = rows.select("label", found("words").alias("margin")).toPandas()
    slope, intercept = calibrate(scored["margin"].to_numpy(np.float64), scored["label"].to_numpy(np.int64), sample.totals)
    return ToxicityModel(characters, weights, slope, intercept)


def toxicity_score(df: DataFrame, model: ToxicityModel, text: str = "text") -> Column:
    """Probability that a whole text is toxic, between 0 and 1; NULL counts as an empty text."""
    shipped = df.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    @release_after
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        fitted = shipped.value
        reader, weights = Reader(fitted.characters), WordWeights(fitted.weights)
        for texts in batches:
            margins = np.array([weights.evidence(reader.words(t)) for t in texts], np.float64)
            yield pd.Series(sigmoid(fitted.slope * margins + fitted.intercept))

    return score(F.coalesce(df[text], F.lit("")))
