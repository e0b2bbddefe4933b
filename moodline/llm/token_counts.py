"""Token counts of whole texts without making tokens: heap-driven byte-pair merging.

Repeatedly the best-scored adjacent pair of a word is merged, kept in a heap over a
linked list of symbols. The count is the number of initial symbols less the merges.
"""

from __future__ import annotations

import heapq
import re
from functools import lru_cache

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from moodline.llm.batches import map_text, ship_file

SPACE = "▁"  # how pieces write a space
SPACED_WORD = re.compile(" +[^ ]*")
MAX_WORDS = 1_000_000


class WordCounts(dict):
    """Number of tokens by word, counted when first asked for.

    A word is what stands after one space, without it; a word after several spaces is
    asked for with all of them but the first. Emptied beyond ``max_words`` entries.
    """

    def __init__(self, model: bytes, max_words: int = MAX_WORDS):
        super().__init__()
        pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        plain = [i for i in range(pieces.vocab_size()) if not (pieces.is_control(i) or pieces.is_unknown(i) or pieces.is_byte(i))]
        self.scores = {pieces.id_to_piece(i): pieces.get_score(i) for i in plain}
        letters = {p for p in self.scores if len(p) == 1}
        if any(SPACE in p.lstrip(SPACE) or not letters.issuperset(p) for p in self.scores):
            raise ValueError("only vocabularies whose pieces stay within a word and its leading spaces are read")
        self.letters = letters
        self.max_words = max_words

    def __missing__(self, word: str) -> int:
        if len(self) >= self.max_words:
            self.clear()
        count = self[word] = self.count(SPACE + word.replace(" ", SPACE))
        return count

    def count(self, word: str) -> int:
        """Initial symbols (a letter outside the vocabulary counts its UTF-8 bytes) less merges."""
        symbols: list[str] = list(word)
        total = len(symbols)
        if not self.letters.issuperset(symbols):
            total += sum(len(c.encode()) - 1 for c in symbols if c not in self.letters)
        get = self.scores.get
        before, after = list(range(-1, len(symbols) - 1)), list(range(1, len(symbols) + 1))
        after[-1] = -1
        heap = [(-score, i, 2) for i in range(len(symbols) - 1) if (score := get(symbols[i] + symbols[i + 1])) is not None]
        heapq.heapify(heap)
        while heap:
            _, left, size = heapq.heappop(heap)
            right = after[left]
            if right < 0 or not symbols[left] or len(symbols[left]) + len(symbols[right]) != size:
                continue  # one of the two has been merged since
            total -= 1
            joined = symbols[left] = symbols[left] + symbols[right]
            symbols[right] = ""
            following = after[left] = after[right]
            if following >= 0:
                before[following] = left
                if (score := get(joined + symbols[following])) is not None:
                    heapq.heappush(heap, (-score, left, size + len(symbols[following])))
            previous = before[left]
            if previous >= 0 and (score := get(symbols[previous] + joined)) is not None:
                heapq.heappush(heap, (-score, previous, size + len(symbols[previous])))
        return total

    def text(self, text: str) -> int:
        if not text:
            return 0
        if SPACE in text:
            text = text.replace(SPACE, " ")
        if "  " in text or text[0] == " " or text[-1] == " ":
            return sum(self[w[1:]] for w in SPACED_WORD.findall(" " + text))
        return sum(map(self.__getitem__, text.split(" ")))


@lru_cache(maxsize=2)
def _word_counts(model: bytes) -> WordCounts:
    return WordCounts(model)


def count_tokens(df: DataFrame, model: str, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Columns ``keep``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every whole text, by a sentencepiece BPE model.

    Begin and end tokens are not counted. NULL and empty texts have 0 bytes and 0 tokens.
    One row per input row.
    """
    shipped = ship_file(df.sparkSession, model)

    def work(texts: list[str]) -> list[pa.Array]:
        counts = _word_counts(shipped.value)
        return [pa.array([len(t.encode()) for t in texts], pa.int64()), pa.array(map(counts.text, texts), pa.int64())]

    return map_text(df, text, work, "n_bytes bigint, n_tokens bigint", keep)
